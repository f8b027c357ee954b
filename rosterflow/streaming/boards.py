"""Structured Streaming over page snapshots: the current page of every event, kept up to date.

Each micro-batch is parsed once. Its rejected pages are appended to the quarantine table, and the
best usable page of each event in the batch (greatest fetched_at, then snapshot_id) is appended to
the ``best`` table. The current page of an event is the greatest row of that table, so

* a late page with an older fetch time never replaces a newer current page,
* repeated rows and re-delivered batches change nothing (the maximum is idempotent),
* a stop at any point loses nothing: the stream checkpoint records which files were processed,
  and a batch replayed after a failure only appends rows that are already dominated.

Files are known by path, size and time, so a file that was rewritten with more rows is read again,
from the latest load time seen. The tables are Parquet folders under the stream's state root, which
stays the same between applications. After each run the best pages are merged into one new version
of the ``current`` table, so a run reads that version and the batches since.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources import pages, store

BEST_STRUCT = ["fetched_at", "snapshot_id", "board_reason", "board", "cut_reason", "cuts"]


def state_root(spark: SparkSession, name: str, source: str) -> str:
    """Stable folder for one stream over one source: its checkpoint and its tables."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{store.output_root(spark)}/streams/{name}-{tag}"


def snapshot_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None):
    """Page snapshots as a stream of new files.

    ``source`` is a table folder, or a single Parquet file whose folder is then watched for that
    file name only.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    # Old files may land late: none is passed over for its age.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in source and os.path.isfile(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def batch_best(parsed: DataFrame) -> DataFrame:
    """The best usable page of each event among ``parsed``."""
    usable = parsed.where(F.col("board_reason").isNull() & F.col("event_id").isNotNull())
    best = usable.groupBy("event_id").agg(F.max(F.struct(*BEST_STRUCT)).alias("b"))
    return best.select("event_id", *[F.col(f"b.{c}").alias(c) for c in BEST_STRUCT])


def _process_batch(root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = pages.parse_pages(batch).persist()
        try:
            tag = f"attempt={store.run_id()}"
            pages.page_quarantine(parsed).write.parquet(f"{root}/quarantine/{tag}")
            batch_best(parsed).write.parquet(f"{root}/best/{tag}")
            batch.agg(F.max("loaded_at").alias("loaded_at")).write.parquet(f"{root}/loaded/{tag}")
        finally:
            parsed.unpersist()

    return process


def _listing(spark: SparkSession, source: str) -> DataFrame:
    """Path, size and modification time of every stored file of ``source``."""
    files = [
        (s.getPath().toString(), f"{s.getLen()} {s.getModificationTime()}")
        for s in store.list_files(spark, source)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    ]
    return spark.createDataFrame(files, "path string, state string")


def known_files(spark: SparkSession, source: str, table: str) -> tuple[DataFrame, int, bool]:
    """The files of ``source`` now, the checkpoint to use, and whether it is new.

    ``table`` keeps the files of the last run with their checkpoint. A stream reads each file once, so when
    one of them has changed since, the source is streamed again under a new checkpoint.
    """
    files, seen = _listing(spark, source), store.current_table(spark, table)
    if seen is None:
        return files, 0, False
    number = seen.agg(F.max("checkpoint").alias("n")).first().n or 0
    changed = files.join(seen.select("path", F.col("state").alias("old")), "path").where("state != old")
    return (files, number, False) if changed.isEmpty() else (files, number + 1, True)


def run_page_stream(spark: SparkSession, source: str, name: str = "pages") -> str:
    """Process every snapshot not yet seen by this stream, then stop. Returns the root.

    When a file seen before has changed, the source is streamed again under a new checkpoint, but
    only rows at or after the latest load time seen are parsed.
    """
    root = state_root(spark, name, source)
    table = f"streams/{os.path.basename(root)}/files"
    files, number, changed = known_files(spark, source, table)
    seen, since = store.current_table(spark, table), None
    if changed:
        since = spark.read.parquet(f"{root}/loaded").agg(F.max("loaded_at").alias("m")).first().m
    elif seen is not None:
        since = seen.agg(F.max("since").alias("since")).first().since
    snapshots = snapshot_stream(spark, source)
    if since is not None:
        snapshots = snapshots.where(F.col("loaded_at") >= F.lit(since))
    query = (
        snapshots.writeStream.foreachBatch(_process_batch(root))
        .option("checkpointLocation", f"{root}/checkpoint-{number}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    loaded_type = snapshots.schema["loaded_at"].dataType
    store.write_new_table(
        files.select("path", "state", F.lit(number).alias("checkpoint"), F.lit(since).cast(loaded_type).alias("since")),
        table,
    )
    store.write_new_table(current_parsed_pages(spark, root), f"streams/{os.path.basename(root)}/current")
    return root


def current_parsed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Current page of every event seen so far, in the parsed-page shape."""
    best = spark.read.parquet(f"{root}/best")
    merged = store.newest_version(spark, f"streams/{os.path.basename(root)}/current")
    if merged:
        since = best.where(F.col("attempt") > os.path.basename(merged)).drop("attempt")
        best = since.unionByName(spark.read.parquet(merged))
    else:
        best = best.drop("attempt")
    top = best.groupBy("event_id").agg(F.max(F.struct(*BEST_STRUCT)).alias("b"))
    return top.select("b.snapshot_id", "event_id", *[F.col(f"b.{c}") for c in BEST_STRUCT if c != "snapshot_id"])


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    q = spark.read.parquet(f"{root}/quarantine").drop("attempt")
    return q.dropDuplicates(["snapshot_id", "extractor"])
