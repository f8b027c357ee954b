"""Identify languages by fusing what the text, its markup, its address and its host say."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import _LOWER, row_slices, row_sums, text_bytes
from rosterflow.session import broadcast_limit, materialize

#: Groups of three-byte runs that a language's text model tells apart.
RUNS = 1 << 14
#: Runs of the whole corpus that each language's own are added to, so that a few rows can be learned from.
BORROWED = RUNS / 2
#: Three-byte runs overlap and repeat, so a text counts as at most so many independent ones.
INDEPENDENT = 40
#: How many rows of its own a host needs to weigh as much as its domain, and so on upwards.
PRIOR_WEIGHT = 10.0
EVIDENCE = ["text", "declared", "suffix", "host"]


def primary_tag(declared: Column) -> Column:
    """``en`` for ``en``, ``EN-us`` or ``en_GB``; null when nothing is declared."""
    tag = F.lower(F.regexp_extract(declared.cast("string"), r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    return F.when(F.length(tag) > 0, tag)


def page_evidence(pages: DataFrame) -> DataFrame:
    """``text``, ``declared``, ``suffix`` and ``host`` of web pages (``url``, ``html``), and all their columns."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    host = F.when(F.length(host) > 0, host)
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return pages.withColumns({
        "text": F.regexp_replace("html", hidden, " "),
        "declared": F.regexp_extract("html", r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z_-]+)", 1),
        "suffix": F.substring_index(host, ".", -1),
        "host": host,
    })


def _runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of each three-byte run of letters, its row, and the rows' offsets among them."""
    data, offsets = text_bytes(column)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    letter = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    low = np.where(letter, _LOWER[data], np.uint8(32)).astype(np.uint32)
    code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    keep = letter[1:-1].copy()
    cuts = offsets[1:-1]
    for back in (1, 2):
        at = cuts - back
        keep[at[(at >= 0) & (at < len(keep))]] = False
    at = np.flatnonzero(keep)
    group = ((code[at] * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)
    ends = np.searchsorted(at, offsets)
    return group, np.repeat(np.arange(len(offsets) - 1), np.diff(ends)), ends


def text_models(rows: DataFrame, languages: list[str]) -> np.ndarray:
    """Log probability of each run group in each language, counted over all rows that declare it.

    The fewer runs a language has, the more its model leans on the whole corpus.
    """
    names = pa.array(languages, pa.string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        total = np.zeros(len(languages) * RUNS, np.int64)
        for batch in row_slices(batches):
            group, row, _ = _runs(batch.column(0))
            spoken = pc.index_in(batch.column(1), names).to_numpy(False)
            total += np.bincount(spoken[row].astype(np.int64) * RUNS + group, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    declared = rows.where(F.col("declared").isin(languages)).select("text", "declared")
    found = declared.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(languages) * RUNS)
    total[found["cell"].to_numpy()] = found["n"].to_numpy()
    total = total.reshape(-1, RUNS)
    corpus = total.sum(0) + 0.5
    total += BORROWED * corpus / corpus.sum()
    return np.log(total / total.sum(1, keepdims=True))


def _counts_by(scored: DataFrame, level: str, size: int) -> DataFrame:
    """How many rows of each value of ``level`` read as each language."""
    counts = scored.where(F.col(level).isNotNull() & F.col("best").isNotNull()).groupBy(level, "best").count()
    by_language = F.map_from_entries(F.collect_list(F.struct("best", "count")))
    every = F.sequence(F.lit(0), F.lit(size - 1))
    return counts.groupBy(level).agg(by_language.alias("_n")).select(
        level, F.transform(every, lambda i: F.coalesce(F.col("_n")[i], F.lit(0))).alias(f"{level}_n"))


def _by_declared(scored: DataFrame, size: int) -> dict[str, np.ndarray]:
    """For each declared language, how likely each language's rows declare it."""
    found = {r[0]: np.array(r[1], float) for r in _counts_by(scored, "declared", size).collect()}
    total = sum(found.values(), np.zeros(size)) + 1
    return {value: np.log((n + 0.5) / (total + 0.5 * len(found))) for value, n in found.items()}


def identify(rows: DataFrame, keys: list[str], least: float = 0.5) -> DataFrame:
    """The likeliest language of each row and whether it can be accepted.

    ``rows`` has ``EVIDENCE``: the text, the language its markup or source declares, the suffix of its
    address and its host, each of which may be null. Texts are learned from the declared languages
    of all rows, however few declare one. How far a declaration or a suffix can be trusted, and which languages a host
    serves, is counted from how the texts read: a host's shares lean on its domain's, and those on
    the corpus'. Returns ``keys``, ``language``, ``confidence`` (its posterior) and ``accepted``:
    the text has letters and the confidence is at least ``least``. A text without letters has a null
    language. Where no row declares any language, there is none to tell: every text with letters is accepted
    with a null language.
    """
    rows = rows.select(*(F.col(k).alias(f"key{i}") for i, k in enumerate(keys)), F.col("text").cast("string"),
                       primary_tag(F.col("declared")).alias("declared"), "suffix",
                       F.col("host").cast("string").alias("host"))
    domain = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    rows = rows.withColumn("domain", F.when(F.length(domain) > 0, domain))
    tags = rows.where("declared is not null").groupBy("declared").count().orderBy(F.desc("count"), "declared")
    declared = tags.collect()
    languages = [r.declared for r in declared]
    size = len(languages)
    named = [f"key{i}" for i in range(len(keys))]
    kinds = [f"{k} {rows.schema[k].dataType.simpleString()}" for k in named]
    if not size:
        return rows.select(*(F.col(n).alias(k) for n, k in zip(named, keys)), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("confidence"), F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)).alias("accepted"))
    share = np.array([r["count"] for r in declared], float)
    share = np.log(share / share.sum())
    sent = rows.sparkSession.sparkContext.broadcast(text_models(rows, languages))
    carried = [*named, "declared", "suffix", "host", "domain"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = sent.value
        for batch in row_slices(batches):
            group, _, ends = _runs(batch.column(len(carried)))
            n = np.diff(ends)
            logs = np.column_stack([row_sums(m[group], ends) for m in models])
            logs *= (np.minimum(n, INDEPENDENT) / np.maximum(n, 1))[:, None]
            best = pa.array((logs + share).argmax(1).astype(np.int32), mask=n == 0)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(logs.ravel()), size).cast(pa.list_(pa.float64()))
            yield pa.record_batch([*batch.columns[: len(carried)], lists, best], [*carried, "logs", "best"])

    schema = ", ".join([*kinds, "declared string, suffix string, host string, domain string",
                        "logs array<double>, best int"])
    scored = materialize(rows.select(*carried, "text").mapInArrow(read, schema))
    by_declared = _by_declared(scored, size)
    suffixes = materialize(_counts_by(scored, "suffix", size))
    different = suffixes.count()
    with_suffix = np.ones(size) + 0.5 * different
    for r in suffixes.select(F.posexplode("suffix_n").alias("best", "n")).groupBy("best").agg(F.sum("n").alias("n")).collect():
        with_suffix[r.best] += r.n
    if 8 * size * different <= broadcast_limit(rows.sparkSession):
        suffixes = F.broadcast(suffixes)
    overall = np.ones(size)
    for r in scored.where("best is not null").groupBy("best").count().collect():
        overall[r.best] += r["count"]
    overall /= overall.sum()
    with_priors = scored.join(_counts_by(scored, "host", size), "host", "left").join(
        _counts_by(scored, "domain", size), "domain", "left").join(suffixes, "suffix", "left")

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(languages)
        for batch in batches:
            logs = np.array(batch["logs"].to_pylist()).reshape(-1, size)
            best = batch["best"].to_numpy(False)
            some = batch["best"].is_valid().to_numpy(False)
            prior = np.broadcast_to(overall, logs.shape)
            own = np.zeros(logs.shape)
            own[np.flatnonzero(some), best[some].astype(int)] = 1
            for level in ("domain_n", "host_n"):
                counts = np.array([x or [0] * size for x in batch[level].to_pylist()], float).reshape(-1, size)
                counts = np.maximum(counts - own, 0)
                prior = (counts + PRIOR_WEIGHT * prior) / (counts.sum(1, keepdims=True) + PRIOR_WEIGHT)
            logs = logs + np.log(prior)
            flat = np.zeros(size)
            logs += np.array([by_declared.get(x, flat) for x in batch["declared"].to_pylist()]).reshape(-1, size)
            known = batch["suffix_n"].is_valid().to_numpy(False)
            counts = np.array(batch["suffix_n"].drop_null().to_pylist(), float).reshape(-1, size)
            logs[known] += np.log((counts + 0.5) / with_suffix)
            weight = np.exp(logs - logs.max(1, keepdims=True))
            sure = weight.max(1) / weight.sum(1)
            chosen = pa.array(logs.argmax(1), mask=~some)
            yield pa.record_batch(
                [*(batch[k] for k in named), names.take(chosen), pa.array(np.where(some, sure, 0)),
                 pa.array(some & (sure >= least))],
                [*named, "language", "confidence", "accepted"],
            )

    schema = ", ".join([*kinds, "language string, confidence double, accepted boolean"])
    found = with_priors.select(*named, "declared", "suffix_n", "logs", "best", "host_n", "domain_n").mapInArrow(fuse, schema)
    return found.withColumnsRenamed(dict(zip(named, keys)))
