"""Whiten embeddings: project them on their leading principal components, each scaled to variance one.

Every distinct vector counts once when the statistics are fitted, so copies don't bend them. The work on all
vectors is distributed. Only sums over them meet on the driver, one number for each pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.eigen import leading_eigenvectors
from rosterflow.session import materialize, release

#: Variances below this share of the largest are rounding, not components.
LEAST_VARIANCE = 1e-12


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(False).reshape(-1, width)


def _product_sums(vectors: DataFrame, width: int, features: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of all products of two features over ``vectors`` (one array column).

    Each task adds up its own vectors and sends one row for each feature; those are added by feature.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = features(_matrix(batch.column(0), width))
                total = found.T @ found + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist())], ["row", "sums"])

    def add(parts: pa.Table) -> pa.Table:
        sums = _matrix(parts["sums"].combine_chunks(), len(parts["sums"][0])).sum(0)
        return pa.table({"row": parts["row"][:1], "sums": [sums.tolist()]})

    kind = "row int, sums array<double>"
    rows = vectors.mapInArrow(partial, kind).groupBy("row").applyInArrow(add, kind).collect()
    return np.array([r.sums for r in sorted(rows)])


def whiten(rows: DataFrame, components: int = 4, steps: int = 256, vector: str = "embedding",
           key: str = "vec_id") -> DataFrame:
    """Each row's coordinates on the ``components`` directions in which the vectors vary most.

    Entries are first rounded down to whole ``steps``-ths, which makes sums and equality exact. Returns for
    each row and component: ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance from their mean, in steps, times ``n`` squared; null if too large for a
    long), ``whitened``, ``explained`` (the component's share of all variance), and ``identity_error`` (how far
    the covariance of the whitened distinct vectors is from the identity at most).

    Rows whose vector is null or empty, holds a null or an entry that isn't finite, or has another length than
    most give nothing. Repeated rows and keys, and null keys, are kept as they are. There are fewer components
    if the vectors vary in fewer directions, and no rows if there is just one distinct vector or none.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(key).alias("key"), F.transform(vector, lambda x: F.floor(x.cast("double") * steps)).alias("x"))
    common = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 1
    usable = usable.where(F.size("x") == width)
    fit = materialize(usable.select("x").distinct())

    n = fit.count()
    totals = fit.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum(F.col("x").cast("decimal(20,0)")))
    sums = [int(total) for _, total in sorted(map(tuple, totals.collect()))] or [0] * width
    mean = np.array([total / max(n, 1) for total in sums])
    varies = n > 1
    if varies:
        covariance = _product_sums(fit, width, lambda x: x - mean) / n
        variances, directions = leading_eigenvectors(covariance, components)
        real = variances > LEAST_VARIANCE * variances[0]
        explained = variances[real] / np.trace(covariance)
        scaled = directions[:, real] / np.sqrt(variances[real])

        def with_one(x: np.ndarray) -> np.ndarray:
            return np.column_stack(((x - mean) @ scaled, np.ones(len(x))))

        second = _product_sums(fit, width, with_one) / n
        left = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1]) - np.eye(len(explained))
        error = float(np.abs(left).max())
    release(fit)

    wrapped = np.array([total % (1 << 64) for total in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not varies:
                continue
            x = _matrix(batch.column(1), width)
            fits = ((x * float(n) - n * mean) ** 2).sum(1) < 2.0**62
            deviation = ((x * np.int64(n) - wrapped) ** 2).sum(1)
            number = scaled.shape[1]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), number))),
                 pa.array(np.tile(np.arange(1, number + 1, dtype=np.int32), len(x))),
                 pa.array(np.repeat(deviation, number), mask=np.repeat(~fits, number)),
                 pa.array(((x - mean) @ scaled).ravel()),
                 pa.array(np.tile(explained, len(x)))],
                ["key", "component", "deviation", "whitened", "explained"],
            )

    kind = usable.schema["key"].dataType.simpleString()
    found = usable.mapInArrow(
        project, f"key {kind}, component int, deviation long, whitened double, explained double")
    return found.select(F.col("key").alias(key), "component", F.lit(n).cast("long").alias("n"), "deviation",
                        "whitened", "explained", F.lit(error if varies else None).cast("double").alias("identity_error"))
