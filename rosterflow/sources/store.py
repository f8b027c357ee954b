"""Where jobs write their results: new cells tables, the page archive and stream state.

Results go under ``spark.rosterflow.output.dir`` when the session sets it, else under the configured
checkpoint folder, else under the warehouse folder. The root is the same in every application with
the same settings. Every run writes a version of its own, which counts from the moment its
``_SUCCESS`` marker is there. The newest such version is the current table, so readers never see a
run that stopped half-way.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from rosterflow.session import checkpoint_dir


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.rosterflow.output.dir", None)
    if root:
        return root.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return (shared or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/") + "/rosterflow-tables"


def run_id() -> str:
    """Sortable, unique id of one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def new_path(spark: SparkSession, name: str) -> str:
    """The folder of a new version of table ``name``."""
    return f"{output_root(spark)}/{name}/{run_id()}"


def write_new_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder ``<root>/<name>/<run id>`` and read it back."""
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def list_files(spark: SparkSession, path: str) -> list:
    """Status of the files and folders directly under ``path``, or of ``path`` if it is a file."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = where.getFileSystem(spark._jsc.hadoopConfiguration())
    return list(system.listStatus(where)) if system.exists(where) else []


def complete_versions(spark: SparkSession, name: str) -> Iterator[str]:
    """Folders of the complete versions of table ``name``, newest first."""
    found = [s.getPath().toString() for s in list_files(spark, f"{output_root(spark)}/{name}") if s.isDirectory()]
    for path in sorted(found, reverse=True):
        if any(s.getPath().getName() == "_SUCCESS" for s in list_files(spark, path)):
            yield path


def newest_version(spark: SparkSession, name: str) -> str | None:
    """Folder of the newest complete version of table ``name``."""
    return next(complete_versions(spark, name), None)


def current_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest complete version of table ``name``, or None before the first."""
    path = newest_version(spark, name)
    return spark.read.parquet(path) if path else None
