"""Every text that a workbook cell has held, from its stored content and the queued writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.ordinals import in_pieces, range_pieces
from rosterflow.operators.patch import CELL_KEY, accepted_blocks, block_elements
from rosterflow.session import broadcast_if_small, materialize

ORDER = ["valid_from", "write_id"]


def cell_history(cells: DataFrame, blocks: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row for each stretch in which a cell's content stayed the same.

    The stored text comes first, with null ``write_id`` and ``valid_from``. Each accepted write that changes the
    cell, in order of time and id, begins a new version; its ``value`` is null if it deleted the cell. ``valid_to``
    is the start of the next version, null for the last. Cells that no write touches are not shuffled where
    the touched ones are few, and a cell with very many writes is worked on in pieces.
    """
    written = block_elements(accepted_blocks(blocks, layouts), layouts).select(
        *(F.col(c).cast(cells.schema[c].dataType).alias(c) for c in CELL_KEY), "write_id", F.col("written_at").alias("valid_from"),
        F.when(F.col("value") != "", F.col("value")).alias("value"))
    written = materialize(written)
    touched = broadcast_if_small(materialize(written.select(*CELL_KEY).distinct()))
    none = [F.lit(None).cast(written.schema[c].dataType).alias(c) for c in ("write_id", "valid_from")]
    stored = cells.select(*CELL_KEY, *none, "value")
    steps = stored.join(touched, CELL_KEY, "left_semi").unionByName(written)
    steps = in_pieces(range_pieces(steps, CELL_KEY, ORDER), CELL_KEY, ORDER, "value", "before")
    # nothing stored and deleted are both null
    changes = materialize(steps.where(~F.col("value").eqNullSafe(F.col("before"))).drop("before"))
    versions = in_pieces(changes, CELL_KEY, ORDER, "valid_from", "valid_to", following=True)
    untouched = stored.join(touched, CELL_KEY, "left_anti").withColumn("valid_to", F.col("valid_from"))
    names = [*CELL_KEY, "write_id", "valid_from", "valid_to", "value"]
    return versions.select(names).unionByName(untouched.select(names))


CELL_HISTORY_SQL = """
WITH block AS (
    SELECT DISTINCT w.*, l.r0, l.c0, l.r1, l.c1
    FROM (SELECT DISTINCT * FROM cell_writes) w LEFT JOIN (SELECT DISTINCT * FROM sheet_layouts) l USING (tab, region)),
element AS (
    SELECT write_id, written_at, book_id, tab, r0 + row_idx AS row_no, c0 + j - 1 AS col_no, vals[j] AS value,
        r0 IS NULL OR coalesce(r0 + row_idx > r1, false) OR c0 + j - 1 > c1 AS bad
    FROM (SELECT *, unnest(range(1, len(vals) + 1)) AS j FROM block)
    WHERE vals[j] IS NOT NULL),
rejected AS (SELECT write_id FROM element WHERE bad UNION SELECT write_id FROM block WHERE r0 IS NULL),
step AS (
    SELECT book_id, tab, row_no, col_no, write_id, written_at AS valid_from, nullif(value, '') AS value
    FROM element WHERE write_id NOT IN (SELECT write_id FROM rejected)
    UNION ALL SELECT book_id, tab, row_no, col_no, NULL, NULL, value FROM sheet_cells),
change AS (
    SELECT *, lag(value) OVER cell AS before FROM step
    WINDOW cell AS (PARTITION BY book_id, tab, row_no, col_no ORDER BY valid_from NULLS FIRST, write_id NULLS FIRST))
SELECT book_id, tab, row_no, col_no, write_id, valid_from,
    lead(valid_from) OVER (PARTITION BY book_id, tab, row_no, col_no ORDER BY valid_from NULLS FIRST, write_id NULLS FIRST) AS valid_to,
    value
FROM change WHERE value IS DISTINCT FROM before
"""
