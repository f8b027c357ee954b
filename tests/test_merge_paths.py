"""The cell merge gives the same table whether the touched cells are broadcast or shuffled."""

from __future__ import annotations

from rosterflow.operators import patch
from rosterflow.session import broadcast_limit
from rosterflow.sources import tables


def test_broadcast_limit_reads_the_session_setting(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        for raw, want in [("10485760b", 10485760), ("20MB", 20 << 20), ("1g", 1 << 30), ("-1", -1)]:
            spark.conf.set(key, raw)
            assert broadcast_limit(spark) == want
    finally:
        spark.conf.set(key, before)


def test_merge_without_broadcast_equals_merge_with_it(spark, folder):
    def merged():
        cells = tables.sheet_cells(spark, folder)
        blocks = tables.cell_writes(spark, folder)
        out = patch.apply_block_writes(cells, blocks, tables.sheet_layouts(spark, folder))
        return sorted(tuple(r) for r in out.collect())

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    with_broadcast = merged()
    try:
        spark.conf.set(key, "-1")
        without = merged()
    finally:
        spark.conf.set(key, before)
    assert without == with_broadcast


def test_a_large_patch_shuffles_only_cells_in_columns_that_it_writes_to(spark):
    columns = "book_id long, tab string, row_no int, col_no int, value string"
    stored = [(b, tab, r, c, f"{b} {r} {c}") for b in (1, 2) for tab in ("A", "B") for r in range(1, 40) for c in range(1, 9)]
    odd = [(None, "A", 1, 2, "no book"), (1, None, 1, 2, "no tab"), (1, "A", None, 2, "no row"), (1, "A", 1, None, "no column")]
    repeated = [(3, "A", 1, 2, "twice")] * 2
    written = [(1, "A", r, 2, "" if r % 2 else "new", r) for r in range(1, 60)] + [(1, None, 1, 2, "also new", 1)]
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "1000b")  # more than the written columns take, less than the written cells
        cells = spark.createDataFrame(stored + odd + repeated, columns)
        merged = patch.merge_patch(cells, spark.createDataFrame(written, f"{columns}, ord int"))
        got = [tuple(r) for r in merged.collect()]
        plan = merged._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(key, before)
    touched = {w[:4] for w in written if w[1] is not None}
    want = [c for c in stored + odd + repeated if c[:4] not in touched] + [w[:5] for w in written if w[4]]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert sum("rightHint=(strategy=broadcast)" in line for line in joins) == 2 and len(joins) == 3
