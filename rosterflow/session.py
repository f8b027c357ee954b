"""Session helpers: a local session for development and tests, and lineage cutting.

On a cluster the session comes from the platform; the library only reads its settings. The
checkpoint folder is taken from ``spark.checkpoint.dir`` (or a directory already set on the
context); a folder of our own is created only for a local master where nothing is configured.
"""

from __future__ import annotations

import atexit
import logging
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "rosterflow"):
    """A local session tuned for small inputs: AQE on, UI off, UTC wall-clock timestamps."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when none is configured.

    A local master with nothing configured gets a fresh folder of its own, since there the
    driver's disk is the executors' disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterflow-ckpt-"))
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for reuse by several branches of a plan.

    With a shared checkpoint folder the rows are written there as a Parquet table and read back:
    one job, the lineage is cut, the result survives lost executors, and later reads prune
    columns and push filters down (a plain ``checkpoint`` would compute the plan twice, once to
    count and once to save). Without one the rows are persisted to memory and disk and can be
    recomputed from their lineage.

    The written table is removed when the application ends, or earlier by ``release``.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if root is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{root.rstrip('/')}/rosterflow-stages/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.stage_path = path
    _stages[path] = spark
    return stored


_stages: dict[str, SparkSession] = {}


def _remove_stage(path: str) -> None:
    """Delete one table that ``materialize`` wrote in this run; other paths are left alone."""
    spark = _stages.pop(path, None)
    if spark is None or spark.sparkContext._jsc is None:
        return
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def release(*stored: DataFrame) -> None:
    """Give back the storage of materialized tables that nothing will read again."""
    for df in stored:
        path = getattr(df, "stage_path", None)
        if path is not None:
            _remove_stage(path)
        else:
            df.unpersist()


@atexit.register
def _remove_stages() -> None:
    for path in list(_stages):
        try:
            _remove_stage(path)
        except Exception as error:  # the JVM may already be gone when Python exits
            logging.getLogger(__name__).warning("stage %s was not removed: %s", path, error)


_BYTE_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30,
               "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast join threshold in bytes (-1 when broadcasting is switched off)."""
    raw = (spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB") or "").strip().lower()
    digits = raw.rstrip("abcdefghijklmnopqrstuvwxyz")
    unit = raw[len(digits):] or "b"
    try:
        return int(float(digits) * _BYTE_UNITS[unit])
    except (KeyError, ValueError):
        return -1


def is_small(df: DataFrame) -> bool:
    """Whether the measured size of ``df`` is under the broadcast threshold.

    Meant for stored (checkpointed) results, whose size the planner cannot see: one aggregate
    over the stored rows measures their bytes (string lengths plus eight bytes per other column
    and row overhead).
    """
    limit = broadcast_limit(df.sparkSession)
    if limit <= 0:
        return False
    per_col = [
        F.coalesce(F.length(F.col(f.name)).cast("long"), F.lit(0))
        if isinstance(f.dataType, T.StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    size_expr = F.lit(16)
    for c in per_col:
        size_expr = size_expr + c
    size = df.agg(F.sum(size_expr).alias("bytes")).first()["bytes"] or 0
    return size <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it ``is_small``; otherwise the planner keeps its shuffle join."""
    return F.broadcast(df) if is_small(df) else df
