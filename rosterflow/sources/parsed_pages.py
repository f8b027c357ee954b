"""Parsed pages kept between runs, so that a job that needs all pages parses each of them once.

Every run writes the pages it had to parse as an addition of its own. Now and then all additions are written
as one whole table, which takes their place. Nothing is overwritten, so runs at the same time do no harm
beyond parsing a page twice.
"""

from __future__ import annotations

import hashlib
import inspect
import os

from pyspark.sql import DataFrame

from rosterflow.functions import html_extract, html_tree
from rosterflow.session import broadcast_if_small, materialize
from rosterflow.sources import pages, store

#: Additions that are read one by one before they are merged into a whole table.
MOST_ADDITIONS = 20

#: What tells a saved page from all others. Its html is not read to find out whether it was parsed.
_KEY = "xxhash64(snapshot_id, event_id, fetched_at) AS page"


def _table(source: str) -> str:
    """Where the results for ``source`` lie; another version of the parser has a place of its own."""
    parser = "".join(inspect.getsource(module) for module in (html_tree, html_extract))
    tags = (hashlib.sha1(x.encode()).hexdigest()[:12] for x in (source.rstrip("/"), parser))
    return "parsed_pages/" + "-".join(tags)


def _stored(snapshots: DataFrame, name: str) -> tuple[DataFrame, int]:
    """The parsed pages stored so far, and the number of additions since they were last merged."""
    spark = snapshots.sparkSession
    whole = store.newest_version(spark, f"{name}/whole")
    since = os.path.basename(whole) if whole else ""
    added = [path for path in store.complete_versions(spark, f"{name}/added") if os.path.basename(path) > since]
    schema = pages.parsed_schema(snapshots.schema["fetched_at"].dataType)
    paths = added + ([whole] if whole else [])
    return (spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)), len(added)


def parsed_once(snapshots: DataFrame, source: str) -> DataFrame:
    """Parsed pages, one row for each snapshot_id of ``snapshots``, the rows of the table at ``source``.

    Only pages that no earlier run over ``source`` has parsed are parsed and stored. Pages that are no longer in
    ``snapshots`` are left out.
    """
    name = _table(source)
    known, _ = _stored(snapshots, name)
    keys = known.selectExpr(_KEY)
    present = snapshots.selectExpr(_KEY).distinct()
    new = materialize(present.join(keys, "page", "left_anti"))
    if not new.isEmpty():
        unseen = snapshots
        if not known.isEmpty():
            unseen = snapshots.selectExpr("*", _KEY).join(broadcast_if_small(new), "page", "left_semi").drop("page")
        parsed = pages.distinct_pages(unseen, reuse=False)
        parsed.write.mode("errorifexists").parquet(store.new_path(snapshots.sparkSession, f"{name}/added"))
    found, additions = _stored(snapshots, name)
    if additions > 1 and not found.groupBy("snapshot_id").count().where("count > 1").isEmpty():
        found = found.dropDuplicates(["snapshot_id"])  # two runs parsed the same pages at the same time
    if additions > MOST_ADDITIONS:
        found.write.mode("errorifexists").parquet(store.new_path(snapshots.sparkSession, f"{name}/whole"))
        found, _ = _stored(snapshots, name)
    gone = materialize(found.selectExpr(_KEY).join(present, "page", "left_anti"))
    if gone.isEmpty():
        return found
    return found.selectExpr("*", _KEY).join(broadcast_if_small(gone), "page", "left_anti").drop("page")
