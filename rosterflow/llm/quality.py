"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import Words, distinct_in_rows, row_slices, row_sums
from rosterflow.session import materialize

#: Byte classes whose share of a text is a statistic.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,",
    "shout": b"!?",
    "bar": b"|",
    "symbol": b"*&$%#@^~=+<>{}[]\\/_",
    "newline": b"\n",
    "other_punctuation": b"-:;'\"()`",
}
FEATURES = [*BYTE_CLASSES, "not_ascii", "words", "word_length", "word_spread", "distinct_words",
            "short_words", "repeated_pairs"]
#: Added to shares before their logarithm, so that absent and very rare lie close together.
FLOOR = 0.002


def statistics(column: pa.Array) -> np.ndarray:
    """The transformed statistics of a batch of texts, one row each; an empty text has zero counts."""
    words = Words(column)
    n_bytes = np.diff(words.offsets)
    size = np.maximum(n_bytes, 1)
    kinds = np.zeros(256, np.int64)
    for k, members in enumerate(BYTE_CLASSES.values()):
        kinds[list(members)] = k + 1
    kinds[128:] = len(BYTE_CLASSES) + 1
    width = len(BYTE_CLASSES) + 2
    row = np.repeat(np.arange(len(n_bytes)) * width, n_bytes)
    counts = np.bincount(row + kinds[words.data], minlength=len(n_bytes) * width)
    shares = counts.reshape(-1, width)[:, 1:] / size[:, None]
    n_words = np.diff(words.rows)
    some = np.maximum(n_words, 1)
    lengths = (words.ends - words.starts).astype(float)
    mean = row_sums(lengths, words.rows) / some
    spread = np.sqrt(np.maximum(row_sums(lengths**2, words.rows) / some - mean**2, 0))
    short = row_sums((lengths <= 3).astype(float), words.rows) / some
    distinct = np.diff(distinct_in_rows(words.ids, words.rows)[1]) / np.sqrt(some)
    pairs = words.ids + np.uint64(3) * np.concatenate((words.ids[1:], words.ids[:1]))
    repeated = 1 - np.diff(distinct_in_rows(pairs, words.rows)[1]) / some
    return np.column_stack((np.log(shares + FLOOR), np.log1p(n_words), np.log1p(mean), np.log1p(spread),
                            np.log1p(distinct), short, np.log(np.maximum(repeated, 0) + 0.02)))


def document_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``stats``, the transformed statistics of each whole text."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            values = statistics(batch.column(1))
            stats = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), len(FEATURES))
            yield pa.record_batch([batch.column(0), stats.cast(pa.list_(pa.float64()))], ["key", "stats"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, stats array<double>").withColumnRenamed("key", key)


class Discriminant:
    """Two Gaussian classes, each with its Cholesky factor, log determinant and prior.

    A class covariance is shrunk towards the pooled one, and both towards its diagonal. The score
    is the logistic function of the difference between the log densities for each statistic, which
    keeps far-off texts in order. ``offset`` moves the point where the score is 0.5.
    """

    offset = 0.0

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray,
                 to_pooled: float = 0.1, to_diagonal: float = 0.1):
        counts = counts.astype(float)
        means = sums / counts[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / counts.sum()
        self.means, self.log_priors = means, np.log(counts / counts.sum())
        self.factors, self.log_dets = [], []
        for c in range(2):
            own = (1 - to_pooled) * scatter[c] / counts[c] + to_pooled * pooled
            own = (1 - to_diagonal) * own + np.diag(to_diagonal * np.diag(own) + 1e-6)
            factor = np.linalg.cholesky(own)
            self.factors.append(np.linalg.inv(factor))
            self.log_dets.append(2 * np.log(np.diag(factor)).sum())

    def margin(self, x: np.ndarray) -> np.ndarray:
        """How much likelier class 1 is, as a log density difference for each statistic."""
        logs = [
            self.log_priors[c] - 0.5 * self.log_dets[c]
            - 0.5 * (((x - self.means[c]) @ self.factors[c].T) ** 2).sum(1)
            for c in range(2)
        ]
        return (logs[1] - logs[0]) / x.shape[1]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The weight of class 1, between 0 and 1."""
        return 1 / (1 + np.exp(np.clip(self.offset - self.margin(x), -700, 700)))


def fit(labelled: DataFrame, label: str) -> Discriminant | None:
    """Fit on all rows of ``stats`` with a 0/1 ``label``; None unless both classes have rows.

    Tasks sum the statistics and their products, so the sums that meet have a fixed size.
    """
    d = len(FEATURES)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(False).reshape(-1, d)
                y = batch.column(1).to_numpy(False)
                for c in range(2):
                    own = x[y == c]
                    total[c] += np.concatenate(([len(own)], own.sum(0), (own.T @ own).ravel()))
        cells = np.arange(total.size, dtype=np.int32)
        yield pa.record_batch([pa.array(cells), pa.array(total.ravel())], ["cell", "value"])

    rows = labelled.where(F.col(label).isin(0, 1)).select("stats", F.col(label).cast("int"))
    sums = rows.mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("v"))
    total = np.zeros((2, 1 + d + d * d))
    for r in sums.collect():
        total.flat[r.cell] = r.v
    if not total[:, 0].all():
        return None
    model = Discriminant(total[:, 0], total[:, 1 : 1 + d], total[:, 1 + d :].reshape(2, d, d))
    model.offset = _best_offset(model, rows)
    return model


def _best_offset(model: Discriminant, rows: DataFrame) -> float:
    """The margin that parts the learned rows with the fewest errors, each class weighing the same.

    Statistics of short texts scatter more than a Gaussian allows for, so the densities alone would
    reject too many of them. Margins are counted in fixed steps.
    """
    edges = np.linspace(-8, 8, 801)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(edges) + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(False).reshape(-1, len(FEATURES))
                step = np.searchsorted(edges, model.margin(x), "right")
                np.add.at(total, (batch.column(1).to_numpy(False), step), 1)
        yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())],
                              ["cell", "n"])

    total = np.zeros((2, len(edges) + 1))
    for r in rows.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        total.flat[r.cell] = r.n
    share = total / total.sum(1, keepdims=True)
    wrong = np.cumsum(share[1])[:-1] + 1 - np.cumsum(share[0])[:-1]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(edges[best].mean())


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  label: str = "quality", folds: int = 3, held_fold: int = 1) -> DataFrame:
    """Score every whole text for quality, learning from the labelled ones that are not held out.

    ``labels`` has ``key`` and a 0/1 ``label``; other labels are ignored, and of a key labelled
    twice both count. A text is held out if the CRC-32 of its key as text leaves ``held_fold`` when
    divided by ``folds``; a null key is not. Returns for each row ``key``, ``held_out``, ``score``
    (0 to 1, higher is better) and ``predicted`` (1 from 0.5). Null and empty texts are scored by
    their zero counts. Without labels of both classes every score is 0.5.
    """
    held = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    stats = materialize(document_statistics(docs, text, key).withColumn("held_out", held))
    learned = labels.select(F.col(key), F.col(label).alias("_label"))
    model = fit(stats.where(~F.col("held_out")).join(learned, key), "_label")

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(2).flatten().to_numpy(False).reshape(-1, len(FEATURES))
            found = model.score(x) if model else np.full(len(x), 0.5)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found)],
                                  ["key", "held_out", "score"])

    kind = stats.schema[key].dataType.simpleString()
    scored = stats.select(F.col(key).alias("key"), "held_out", "stats").mapInArrow(
        scores, f"key {kind}, held_out boolean, score double"
    )
    return scored.select(F.col("key").alias(key), "held_out", "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
