"""Score texts with a class-based bigram language model learned from the corpus.

Exchange clustering assigns words to classes. A word's probability is that of its class after the
previous word's class, times that of the word within its class. The most frequent words move between
classes one after another. Every other word of the corpus then chooses, from the classes of its own
neighbours, the class that makes the corpus likeliest. Counts and classes beyond a table of frequent
words are joined, so the vocabulary may grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import Words, list_column, row_slices, row_sums, text_bytes
from rosterflow.session import materialize, release

#: Words that move between classes one after another. All others choose among the classes these form.
LEADING = 4096
#: Words whose counts and classes are broadcast. The others' are joined.
FREQUENT = 1 << 17
CLASSES = 48
#: The class of words that have none yet.
OPEN = CLASSES
#: How often each leading word may move.
SWEEPS = 8
#: Weight of the class bigram; the rest is the word's share of the corpus.
CLASS_WEIGHT = 0.97
#: Distinct entries that a task adds up before it sends them on.
HELD = 2_000_000
END = np.uint64(0)
#: Low bits of a word's fingerprint that are left free for the classes around it, and those of one class.
AROUND, SIDE = 12, 6


def word_ids(words: Words) -> np.ndarray:
    """Fingerprints whose low ``AROUND`` bits are 0. None is that of an end."""
    return np.maximum(words.ids >> np.uint64(AROUND), np.uint64(1)) << np.uint64(AROUND)


def with_ends(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same sequences with an end after each, and their offsets."""
    offsets = rows + np.arange(len(rows))
    out = np.full(offsets[-1], END)
    at = np.ones(len(out), bool)
    at[offsets[1:] - 1] = False
    out[at] = ids
    return out, offsets


class Sums:
    """Counts by 64-bit code, merged when many have gathered."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, codes: np.ndarray) -> None:
        self.parts.append(np.unique(codes, return_counts=True))

    def full(self) -> bool:
        if sum(len(c) for c, _ in self.parts) < HELD:
            return False
        self.parts = [self.merged()]
        return len(self.parts[0][0]) >= HELD // 2

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        codes = np.concatenate([c for c, _ in self.parts] or [np.zeros(0, np.uint64)])
        counts = np.concatenate([n for _, n in self.parts] or [np.zeros(0, np.int64)])
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(len(codes), 1), bool), codes[1:] != codes[:-1])))
        return codes[first], np.add.reduceat(counts, first) if len(first) else counts

    def batch(self) -> pa.RecordBatch:
        codes, counts = self.merged()
        self.parts = []
        return pa.record_batch([pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))], ["code", "n"])


def _counted(texts: DataFrame, codes_of) -> DataFrame:
    """``code`` and ``n``: how often ``codes_of(words)`` gives each code, added up within each task only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = Sums()
        for batch in row_slices(batches):
            sums.add(codes_of(Words(batch.column(0))))
            if sums.full():
                yield sums.batch()
        yield sums.batch()

    return texts.select("text").mapInArrow(count, "code long, n long")


def _summed(texts: DataFrame, codes_of) -> DataFrame:
    """``code`` and ``n``: how often ``codes_of(words)`` gives each code over all texts."""
    found = _counted(texts, codes_of)
    return materialize(found.groupBy("code").agg(F.sum("n").alias("n")))


class Known:
    """Words (and the end of a text) in fingerprint order, with their counts and what each stands for."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, kinds: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.counts, self.kinds = ids[order], counts[order], kinds[order]

    def find(self, ids: np.ndarray, other: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each id what it stands for (``other`` if not known), its count, and whether it is known."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        found = self.ids[at] == ids
        return np.where(found, self.kinds[at], other), np.where(found, self.counts[at], 0), found

    def with_frequent(self, chosen: DataFrame) -> Known:
        """These and the ``FREQUENT`` commonest words of ``chosen`` with their classes."""
        more = _top(chosen, FREQUENT, "class")
        return Known(*(np.concatenate(x) for x in zip((self.ids, self.counts, self.kinds), more)))


def _top(counts: DataFrame, most: int, *more: str) -> list[np.ndarray]:
    """The ``most`` frequent words of ``counts``: their ids, counts and columns ``more``."""
    top = counts.where("code != 0").orderBy(F.desc("n"), "code").limit(most).select("code", "n", *more).toArrow()
    ids, *rest = (top[name].to_numpy() for name in top.column_names)
    return [ids.view(np.uint64), *rest]


def _histories(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The item before each; a text begins as if another had just ended."""
    before = np.concatenate((np.zeros(1, items.dtype), items[:-1]))
    before[offsets[:-1]] = 0
    return before


def _neighbours(pairs: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each item follows, and is followed by, each class: two tables of fixed size."""
    items = len(classes)
    shape = (2, items, CLASSES + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(np.prod(shape))
        for batch in batches:
            code, n = (batch.column(i).to_numpy(False) for i in (0, 1))
            a, b = code // items, code % items
            total += np.bincount(b * (CLASSES + 1) + classes[a], n, len(total))
            total += np.bincount((a + items) * (CLASSES + 1) + classes[b], n, len(total))
        cells = np.flatnonzero(total)
        yield pa.record_batch([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = pairs.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(shape)
    total.flat[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total[0], total[1]


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def _class_pairs(after: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Transition counts between classes, from how often each item follows each class."""
    total = np.zeros((CLASSES + 1, CLASSES + 1))
    np.add.at(total, classes, after)
    return total.T


def _likelihood(pairs: np.ndarray) -> float:
    return float(_xlogx(pairs).sum() - _xlogx(pairs.sum(0)).sum() - _xlogx(pairs.sum(1)).sum())


def _exchange(classes: np.ndarray, after: np.ndarray, before: np.ndarray, movable: np.ndarray) -> np.ndarray:
    """Move each item, the most frequent first, to the class that makes the corpus likeliest.

    The gain of class ``c`` weighs the row and column of ``c`` with the item against those without
    it. The neighbours' classes are those of the last count.
    """
    classes, pairs = classes.copy(), _class_pairs(after, classes)
    size = np.bincount(classes, after.sum(1), CLASSES + 1)
    for w in movable[np.argsort(-after[movable].sum(1), kind="stable")].tolist():
        n = after[w].sum()
        if not n:
            continue
        own = classes[w]
        pairs[:, own] -= after[w]
        pairs[own] -= before[w]
        size[own] -= n
        np.maximum(pairs, 0, out=pairs)
        gain = (_xlogx(pairs + after[w][:, None]) - _xlogx(pairs)).sum(0)
        gain += (_xlogx(pairs + before[w]) - _xlogx(pairs)).sum(1)
        left = np.maximum(size, 0)
        gain -= 2 * (_xlogx(left + n) - _xlogx(left))
        gain[[0, OPEN]] = -np.inf
        best = int(np.argmax(gain))
        classes[w] = best
        pairs[:, best] += after[w]
        pairs[best] += before[w]
        size[best] += n
    return classes


def cluster(pairs: DataFrame, items: int) -> tuple[np.ndarray, np.ndarray]:
    """The items' classes and the transition counts between classes, by exchange clustering.

    ``pairs`` counts successive items. Item 0 is the end of a text and the last one all words beyond
    the leading ones; both keep a class of their own. Each sweep counts every item's neighbouring
    classes in Spark. Then items change class one after another. The best sweep by likelihood is taken.
    """
    classes = np.arange(items) % (CLASSES - 1) + 1
    classes[0], classes[-1] = 0, OPEN
    best = None
    for sweep in range(SWEEPS + 1):
        after, before = _neighbours(pairs, classes)
        found = _class_pairs(after, classes)
        gained = _likelihood(found)
        if best is None or gained > best[0]:
            best = gained, classes, found
        if sweep < SWEEPS:
            classes = _exchange(classes, after, before, np.arange(1, items - 1))
    return best[1], best[2]


def _classes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The classes in a batch of stored texts, and the texts' offsets among them."""
    data, offsets = text_bytes(batch["classes"])
    return data.astype(np.int64), offsets


def _transitions(stored: DataFrame) -> np.ndarray:
    """How often each class follows each in the texts of column ``classes``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in row_slices(batches, column="classes"):
            classes, offsets = _classes_of(batch)
            total += np.bincount(_histories(classes, offsets) * CLASSES + classes, minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

    counted = stored.select("classes").mapInArrow(count, "cell long, n long")
    found = counted.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((CLASSES, CLASSES))
    total.flat[found["cell"].to_numpy()] = found["n"].to_numpy()
    return total


def class_gains(moves: np.ndarray) -> np.ndarray:
    """How much likelier each class makes the corpus for a word between two classes.

    Row ``before << SIDE | after`` has a number for each class. A class gains by how often it follows the
    one and precedes the other, and loses by its size. Each pair of classes counts as seen once more.
    """
    seen = moves + 1
    steps, size = np.log(seen), np.log(seen.sum(0))
    gains = np.zeros((1 << SIDE, 1 << SIDE, CLASSES))
    gains[: CLASSES + 1, : CLASSES + 1] = (steps[:, None] + steps.T[None] - 2 * size)[:, :, :CLASSES]
    gains[:, :, 0] = -np.inf
    return gains.reshape(-1, CLASSES)


def _choose(training: DataFrame, leading: Broadcast, moves: np.ndarray) -> DataFrame:
    """``code``, ``n`` and ``class`` of every word that isn't ``leading``: its best class between its neighbours'.

    Neighbours that aren't leading either count as of class ``OPEN``.
    """
    gains, low = class_gains(moves), (1 << AROUND) - 1

    def around(words: Words) -> np.ndarray:
        ids, offsets = with_ends(word_ids(words), words.rows)
        classes, _, found = leading.value.find(ids, OPEN)
        after = np.concatenate((classes[1:], np.zeros(1, classes.dtype)))
        own = np.flatnonzero(~found)
        return ids[own] | (_histories(classes, offsets)[own] << SIDE | after[own]).astype(np.uint64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the last word so far, of which more may follow
        last, last_n, last_gain = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, CLASSES))

        def chosen(ids: np.ndarray, n: np.ndarray, gain: np.ndarray) -> pa.RecordBatch:
            best = np.round(gain, 6).argmax(1).astype(np.int32)
            return pa.record_batch([pa.array(ids), pa.array(n), pa.array(best)], ["code", "n", "class"])

        for batch in batches:
            code, n = (batch.column(i).to_numpy(False) for i in (0, 1))
            ids = np.concatenate((last, code & ~low))
            gain = np.concatenate((last_gain, gains[code & low] * n[:, None]))
            if not len(ids):
                continue
            first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
            n, gain = np.add.reduceat(np.concatenate((last_n, n)), first), np.add.reduceat(gain, first)
            ids = ids[first]
            last, last_n, last_gain = ids[-1:], n[-1:], gain[-1:]
            yield chosen(ids[:-1], n[:-1], gain[:-1])
        yield chosen(last, last_n, last_gain)

    word = F.col("code").bitwiseAND(F.lit(~low))
    dealt = _counted(training, around).repartition(word).sortWithinPartitions("code")
    return materialize(dealt.mapInArrow(choose, "code long, n long, class int"))


def learn_classes(training: DataFrame) -> tuple[Known, DataFrame]:
    """The classes of all words of column ``text``.

    Returns the end and the leading words with their classes, and ``code``, ``n`` and ``class`` of
    every other word.
    """
    counts = _summed(training, lambda words: with_ends(word_ids(words), words.rows)[0])
    ends = counts.where("code = 0").first()
    ids, n = _top(counts, LEADING)
    release(counts)
    ids, n = np.append(ids, END), np.append(n, ends.n if ends else 0)
    numbers = np.append(np.arange(1, len(ids)), 0)
    items = len(ids) + 1
    broadcast = training.sparkSession.sparkContext.broadcast
    numbered = broadcast(Known(ids, n, numbers))

    def successive(words: Words) -> np.ndarray:
        own, offsets = with_ends(word_ids(words), words.rows)
        found = numbered.value.find(own, items - 1)[0]
        return (_histories(found, offsets) * items + found).astype(np.uint64)

    pairs = _summed(training, successive)
    classes, moves = cluster(pairs, items)
    release(pairs)
    first = Known(ids, n, classes[numbers])
    return first, _choose(training, broadcast(first), moves)


def class_steps(moves: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """Log10 of what a class' words are multiplied by after each class, from transition counts and class sizes."""
    share = mass / mass.sum()
    moves = (moves + share) / (moves.sum(1, keepdims=True) + 1)
    return np.log10(CLASS_WEIGHT * moves / np.maximum(mass, 0.5) + (1 - CLASS_WEIGHT) / mass.sum())


def score_texts(docs: DataFrame, text: str = "text", key: str = "doc_id", folds: int = 5,
                held_fold: int = 1) -> DataFrame:
    """Log probability of every whole text under class bigrams learned from the others' fold.

    Texts whose key's CRC-32, as text, leaves ``held_fold`` divided by ``folds`` are held out from
    learning; those with a null key are not. Tokens are the text's words and one end. Returns for
    each row ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (smoothed single-word model) and ``score`` (class bigrams),
    both log10, and ``perplexity`` for each token. A null or empty text is an end alone. Repeated
    rows are learned from and returned each time. A word that training lacks takes the class that most words
    seen once have.
    """
    held = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == held_fold, F.lit(False))
    rows = docs.select(F.col(key).alias("key"), held.alias("held_out"), F.col(text).cast("string").alias("text"))
    leading, others = learn_classes(rows.where(~F.col("held_out")))

    # Each class' smoothed number of tokens, with room for words never seen.
    mass = np.bincount(leading.kinds, leading.counts + 0.5, CLASSES)
    tokens, types, once = int(leading.counts.sum()), int((leading.counts > 0).sum()), np.zeros(CLASSES)
    for r in others.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types"),
                                         F.count_if(F.col("n") == 1).alias("once")).collect():
        mass[r["class"]] += r.n + 0.5 * r.types
        once[r["class"]] = r.once
        tokens, types = tokens + r.n, types + r.types
    unseen = int(once[1:].argmax()) + 1
    mass[unseen] += 0.5
    sent = docs.sparkSession.sparkContext.broadcast(leading.with_frequent(others))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            words = Words(batch.column(2))
            ids, offsets = with_ends(word_ids(words), words.rows)
            classes, n, frequent = sent.value.find(ids, OPEN)
            rare = np.concatenate(([0], np.cumsum(~frequent)))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(np.diff(offsets)),
                 pa.array(row_sums((n > 0).astype(np.int64), offsets)),
                 pa.array(row_sums(np.where(frequent, np.log10(n + 0.5), 0), offsets)),
                 _bytes_column(classes, offsets),
                 list_column(pa.array(ids[~frequent].view(np.int64)), rare[offsets])],
                ["key", "held_out", "n_tokens", "n_known", "words", "classes", "rare"],
            )

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, held_out boolean, n_tokens long, n_known long, words double, classes binary"
    found = materialize(rows.mapInArrow(read, f"{schema}, rare array<long>")
                        .withColumn("_row", F.monotonically_increasing_id()))
    placed = F.shiftleft(F.col("place").cast("long"), SIDE) + F.coalesce("class", F.lit(unseen))
    rare = (
        found.select("_row", F.posexplode("rare").alias("place", "code")).join(others, "code", "left")
        .groupBy("_row").agg(F.count("n").alias("more_known"),
                             F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                             F.collect_list(placed).alias("placed"))
    )

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, column="classes"):
            data, offsets = text_bytes(batch.column(5))
            classes, placed = data.copy(), batch.column(6)
            row = np.repeat(np.arange(len(placed)), pc.fill_null(pc.list_value_length(placed), 0).to_numpy(False))
            placed = placed.flatten().to_numpy(False)
            classes[classes == OPEN] = placed[np.lexsort((placed, row))] & (1 << SIDE) - 1
            yield pa.record_batch([*batch.columns[:5], _bytes_column(classes, offsets)], batch.schema.names[:6])

    filled = materialize(found.join(rare, "_row", "left").select(
        "key", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("words") + F.coalesce("more", F.lit(0.0))).alias("words"), "classes", "placed",
    ).mapInArrow(fill, schema))

    step = class_steps(_transitions(filled.where(~F.col("held_out"))), mass)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, column="classes"):
            classes, offsets = _classes_of(batch)
            sums = pa.array(row_sums(step[_histories(classes, offsets), classes], offsets))
            yield pa.record_batch([*batch.columns[:5], sums], [*batch.schema.names[:5], "transitions"])

    total = float(np.log10(tokens + 0.5 * (types + 1)))
    scored = filled.mapInArrow(score, schema.replace("classes binary", "transitions double"))
    return scored.select(
        F.col("key").alias(key), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("n_tokens") * total).alias("base_score"),
        (F.col("words") + F.col("transitions")).alias("score"),
        F.pow(F.lit(10.0), -(F.col("words") + F.col("transitions")) / F.col("n_tokens")).alias("perplexity"),
    )


def _bytes_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``, a byte for each."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.astype(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
