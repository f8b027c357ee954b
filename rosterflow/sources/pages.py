"""Saved live pages: parse once, quarantine bad pages, pick each event's current page.

``parse_pages`` is the single Python pass of the library (``mapInArrow`` over Arrow batches). Its
output keeps one row per page with the board and the cut line as arrays, so the pages are parsed
once and every later step is a built-in Spark operator over the parsed rows.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.functions import html_extract, html_tree
from rosterflow.operators.ordinals import group_row_numbers
from rosterflow.session import broadcast_if_small, materialize

# Workers need only the standard library and pyarrow to run the extractor.
cloudpickle.register_pickle_by_value(html_tree)
cloudpickle.register_pickle_by_value(html_extract)

BOARD_ROW = T.StructType([T.StructField(f, T.StringType()) for f in html_extract.BOARD_ROW_FIELDS])
CUT_ROW = T.StructType([T.StructField(f, T.StringType()) for f in html_extract.CUT_ROW_FIELDS])


def parsed_schema(fetched_at_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("snapshot_id", T.LongType()),
            T.StructField("event_id", T.LongType()),
            T.StructField("fetched_at", fetched_at_type),
            T.StructField("board_reason", T.StringType()),
            T.StructField("board", T.ArrayType(BOARD_ROW)),
            T.StructField("cut_reason", T.StringType()),
            T.StructField("cuts", T.ArrayType(CUT_ROW)),
        ]
    )


TASKS_PER_CORE = 4
#: The most pages that a task parses, about.
PAGES_PER_TASK = 500


def _spread_for_parsing(src: DataFrame) -> tuple[DataFrame, bool]:
    """Give the CPU-bound parse enough tasks to keep every core busy, each with a bounded number of pages.

    Pages stored in as many splits as the session has cores, and few in each, are parsed where they
    lie, with no shuffle of raw html. Html compresses so well, though, that a split can hold tens of
    thousands of pages, and a small table may be stored in one. Then the pages are spread by
    snapshot_id, which also puts all copies of a snapshot in one partition. Returns the pages and
    whether they were spread.
    """
    spark = src.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        splits = src.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        return src, False
    tasks = cores * TASKS_PER_CORE  # several per core even out pages of uneven size
    held = src.groupBy(F.spark_partition_id()).count().agg(F.sum("count").alias("all"), F.max("count").alias("most")).first()
    if splits >= cores and (held["most"] or 0) <= PAGES_PER_TASK:
        return src, False
    return src.repartition(max(tasks, -(-(held["all"] or 0) // PAGES_PER_TASK)), "snapshot_id"), True


#: The last event number in a path, so that a parent folder's name doesn't count.
EVENT_IN_PATH = r".*event[=_-]?([0-9]+)"


def read_page_files(spark, path: str, event_pattern: str = EVENT_IN_PATH) -> DataFrame:
    """Saved page files (one page per file, UTF-8) as page snapshot rows.

    Each file is read whole. event_id is the first group of ``event_pattern`` in the file path
    (NULL when it does not match), snapshot_id a stable hash of the path, and fetched_at and
    loaded_at the file's modification time. The result has the columns the page jobs read from
    the stored snapshot table.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("html"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    event = F.regexp_extract("_path", event_pattern, 1)
    fetched = F.to_timestamp_ntz(F.date_format("_mtime", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    return files.select(
        F.xxhash64("_path").alias("snapshot_id"),
        F.when(event != "", event.cast("bigint")).alias("event_id"),
        fetched.alias("fetched_at"),
        fetched.alias("loaded_at"),
        F.col("_path").alias("source_url"),
        "html",
    )


def save_page_files(snapshots: DataFrame, path: str) -> None:
    """Save pages (``event_id``, ``html``) as one UTF-8 file each, ``<path>/event=<id>/``.

    Spark ends every text file with a line break; ``read_saved_pages`` takes it off again. ``path``
    must not exist yet.
    """
    pages = snapshots.select(F.col("event_id").alias("event"), F.col("html").alias("value"))
    pages.write.partitionBy("event").mode("errorifexists").text(path)


def read_saved_pages(spark, path: str) -> DataFrame:
    """Pages saved by ``save_page_files`` as page snapshot rows, text unchanged."""
    html = F.substr("html", F.lit(1), F.length("html") - 1)
    return read_page_files(spark, path).withColumn("html", html)


def _parse(snapshots: DataFrame) -> tuple[DataFrame, bool]:
    src, spread = _spread_for_parsing(
        snapshots.select("snapshot_id", "event_id", "fetched_at", "html")
    )
    schema = parsed_schema(src.schema["fetched_at"].dataType)
    return src.mapInArrow(html_extract.parse_arrow_batches, schema), spread


def parse_pages(snapshots: DataFrame) -> DataFrame:
    """One parsed row per page; the html column is dropped.

    Copies of a snapshot within one partition are parsed once; copies in different partitions
    each give a row, which ``distinct_pages`` collapses.
    """
    return _parse(snapshots)[0]


def distinct_pages(snapshots: DataFrame, reuse: bool = True) -> DataFrame:
    """Parsed pages, one row per snapshot_id.

    Copies met in one partition are skipped by the parse itself. When the pages were spread by
    snapshot_id before parsing, every copy met its first in the same partition and nothing is
    left to remove; otherwise the parsed rows (not the raw html) are deduplicated. With ``reuse``
    the result is stored once (see ``session.materialize``) for the several branches that read
    it.
    """
    parsed, spread = _parse(snapshots)
    if not spread:
        parsed = parsed.dropDuplicates(["snapshot_id"])
    return materialize(parsed) if reuse else parsed


def leaderboard_rows(parsed: DataFrame) -> DataFrame:
    """One row per board row of every page whose board is not rejected, in page order."""
    rows = parsed.where(F.col("board_reason").isNull()).select(
        "snapshot_id", "event_id", "fetched_at", F.posexplode("board").alias("pos", "r")
    )
    return rows.select(
        "snapshot_id",
        "event_id",
        "fetched_at",
        F.col("pos").cast("bigint").alias("row_pos"),
        *[F.col(f"r.{f}").alias(f) for f in html_extract.BOARD_ROW_FIELDS],
    )


def cutline_rows(parsed: DataFrame) -> DataFrame:
    """One row per cut-line candidate of every page whose cut block is not rejected."""
    rows = parsed.where(F.col("cut_reason").isNull()).select(
        "snapshot_id", "event_id", F.posexplode("cuts").alias("pos", "c")
    )
    return rows.select(
        "snapshot_id",
        "event_id",
        F.col("pos").cast("int").alias("cut_pos"),
        F.col("c.cut_value").alias("cut_value"),
        F.col("c.cut_percent").alias("cut_percent"),
    )


def page_quarantine(parsed: DataFrame) -> DataFrame:
    """Every (snapshot, extractor) that is rejected, with the reason."""
    both = parsed.select(
        "snapshot_id",
        "event_id",
        F.explode(
            F.array(
                F.struct(F.lit("leaderboard").alias("extractor"), F.col("board_reason").alias("reason")),
                F.struct(F.lit("cutline").alias("extractor"), F.col("cut_reason").alias("reason")),
            )
        ).alias("q"),
    )
    return both.where(F.col("q.reason").isNotNull()).select(
        "snapshot_id", "event_id", "q.extractor", "q.reason"
    )


def current_page_keys(parsed: DataFrame) -> DataFrame:
    """(event_id, snapshot_id) of each event's current page.

    The current page is the one with a usable board and the greatest fetched_at, ties by the
    greatest snapshot_id. This is a map-side-combined aggregate over two light columns, so an
    event with a very large share of the pages does not overload one task.
    """
    best = (
        parsed.where(F.col("board_reason").isNull() & F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("m"))
    )
    return best.select("event_id", F.col("m.snapshot_id").alias("snapshot_id"))


def current_pages(parsed: DataFrame, stored: bool = False) -> DataFrame:
    """The parsed row of each event's current page.

    With ``stored`` the result is stored once, for several branches that read few pages of many. The
    keys are measured first, so that no boards of other pages are shuffled to find these.
    """
    if not stored:
        return parsed.join(current_page_keys(parsed), ["event_id", "snapshot_id"], "left_semi")
    keys = broadcast_if_small(materialize(current_page_keys(parsed)))
    return materialize(parsed.join(keys, ["event_id", "snapshot_id"], "left_semi"))


def _parsed_choice(snapshots: DataFrame, keys: DataFrame) -> DataFrame:
    """The parsed usable pages among the snapshots that ``keys`` (event_id, snapshot_id) name."""
    wanted = broadcast_if_small(keys.select("event_id", "snapshot_id"))
    return current_pages(distinct_pages(snapshots.join(wanted, ["event_id", "snapshot_id"], "left_semi")))


def newest_usable_pages(snapshots: DataFrame) -> DataFrame:
    """The parsed row of each event's current page, parsing no more pages than needed.

    Each event's newest snapshot is parsed first. Only events whose newest page was rejected have their
    other snapshots numbered by their light columns. They try the next two, then four, and so on, until every
    event has a usable page or no pages left.
    """
    light = snapshots.where(F.col("event_id").isNotNull()).select("event_id", "fetched_at", "snapshot_id")
    newest = light.groupBy("event_id").agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("newest"))
    newest = materialize(newest.select("event_id", "newest.*"))
    found = _parsed_choice(snapshots, newest)
    events = materialize(newest.select("event_id").join(found.select("event_id"), "event_id", "left_anti"))
    if events.isEmpty():
        return found

    older = light.distinct().join(broadcast_if_small(events), "event_id", "left_semi")
    at = F.col("fetched_at")  # taken apart, since going through seconds since 1970 would need a time zone
    seconds = (F.date_diff(at.cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)) * 60 + F.minute(at)
    micros = seconds.cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")
    older = older.select("event_id", "snapshot_id", (-micros).alias("_age"), (-F.col("snapshot_id")).alias("_id"))
    left = materialize(group_row_numbers(older, ["event_id"], ["_age", "_id"], "nth").select("event_id", "snapshot_id", "nth"))
    first, number = 1, 2
    while True:
        tried = materialize(left.where(F.col("nth").between(first, first + number - 1)))
        if tried.isEmpty():
            return found
        usable = _parsed_choice(snapshots, tried)
        found = found.unionByName(usable)
        left = left.join(usable.select("event_id"), "event_id", "left_anti")
        first, number = first + number, 2 * number


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each event's latest fetched page with html, the raw row unchanged (for the archive).

    The choice is made on light columns; only the chosen snapshot ids are then joined back to
    the html, and the copies of a chosen snapshot collapse to one row.
    """
    with_html = snapshots.where(F.col("html").isNotNull())
    keys = (
        with_html.groupBy("event_id")
        .agg(F.max(F.struct("fetched_at", "snapshot_id")).alias("m"))
        .select("event_id", F.col("m.snapshot_id").alias("snapshot_id"))
    )
    chosen = with_html.join(keys, ["event_id", "snapshot_id"], "left_semi")
    return chosen.dropDuplicates(["snapshot_id"]).select(
        "event_id", "snapshot_id", "fetched_at", "loaded_at", "html"
    )


def null_html_quarantine(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose fetch failed (NULL html), one row per snapshot_id."""
    return (
        snapshots.where(F.col("html").isNull())
        .select("snapshot_id", "event_id")
        .dropDuplicates(["snapshot_id"])
        .withColumn("reason", F.lit(html_extract.NULL_HTML))
    )
