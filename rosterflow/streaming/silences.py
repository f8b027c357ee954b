"""Watch saved pages arrive and report when a running tournament's live page stopped coming.

The stream keeps, for each event and hour, the first and last time at which a page was fetched. That is all a
report needs, whatever the order in which pages arrive, and it stays small however many pages there are.
Spark's checkpoint holds it, so a restarted stream goes on where it stopped. Every batch writes a new report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.sources import store
from rosterflow.streaming import boards

REPORT = "silent_events"


def silences(hours_seen: DataFrame, tournaments: DataFrame, least_hours: int = 12) -> DataFrame:
    """Stretches of more than ``least_hours`` (1 or more) of a tournament's play without a page.

    ``hours_seen`` has ``event_id``, the ``first`` and ``last`` fetch of an hour and the latest ``loaded_at``. Play
    lasts from the start date for a day each round, but not beyond the latest load of all. A stretch that
    still lasts ends there. Play without any page is one stretch.
    """
    latest = hours_seen.agg(F.max("loaded_at").cast("string").alias("now")).first().now
    begin = F.col("start_date").cast("timestamp_ntz")
    end = F.least(begin + F.expr("make_dt_interval(rounds)"), F.lit(latest).cast("timestamp_ntz"))
    play = tournaments.select("event_id", begin.alias("begin"), end.alias("end"))
    play = play.where("begin < end")  # without any page there is no latest load, and no row
    pages = hours_seen.select("event_id", F.explode(F.array("first", "last")).alias("at"))
    inside = play.join(pages, "event_id").where("at between begin and end").select("event_id", "at")
    ends = play.select("event_id", F.explode(F.array("begin", "end")).alias("at"))
    after = F.lead("at").over(Window.partitionBy("event_id").orderBy("at"))  # a few moments for each hour of play
    stretches = ends.unionByName(inside).distinct().select(
        "event_id", F.col("at").alias("silent_from"), after.alias("silent_to"))
    return stretches.where(F.col("silent_to") - F.col("silent_from") > F.expr(f"make_dt_interval(0, {int(least_hours)})"))


def watch_pages(spark: SparkSession, source: str, tournaments: DataFrame, least_hours: int = 12) -> DataFrame:
    """Take in all pages that arrived at ``source`` since the last call, and return the current report.

    ``store.current_table(spark, "silent_events")`` reads the newest report while a stream runs.
    """
    root = boards.state_root(spark, "silences", source)
    name = f"streams/{os.path.basename(root)}"
    files, number, _ = boards.known_files(spark, source, f"{name}/files")
    fetched = F.when(F.col("html").isNotNull(), F.col("fetched_at"))
    hours = boards.snapshot_stream(spark, source).groupBy(
        "event_id", F.to_date("fetched_at").alias("day"), F.hour("fetched_at").alias("hour")).agg(
        F.min(fetched).alias("first"), F.max(fetched).alias("last"), F.max("loaded_at").alias("loaded_at"))

    def report(batch: DataFrame, _: int) -> None:
        seen = store.write_new_table(batch, f"{name}/hours")
        store.write_new_table(silences(seen, tournaments, least_hours), REPORT)

    query = (
        hours.writeStream.outputMode("complete").foreachBatch(report)
        .option("checkpointLocation", f"{root}/checkpoint-{number}").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    store.write_new_table(files.select("path", "state", F.lit(number).alias("checkpoint")), f"{name}/files")
    return silences(store.current_table(spark, f"{name}/hours"), tournaments, least_hours)
