"""Remove lines that repeat across a corpus, also with small differences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.linking import BLOCK, components, confirmed_links, in_blocks, key_links, likely_among
from rosterflow.llm.textscan import NOT_WORD, Words, mix, powers, row_slices, row_sums
from rosterflow.session import materialize, release

#: Keys of a line, and how many words drawn from it make one.
KEYS, IN_KEY = 16, 4
#: Words with at least this share of all words are drawn less often, the more so the commoner.
COMMON, DAMPING = 1e-4, 0.7
#: Lines drawn from at a time, so that their words stay in the processor's cache.
AT_ONCE = 200
#: Columns of an edit distance after which it is looked at whether it can still be small enough.
COLUMNS = 32
#: Longest lines in characters whose distances are taken side by side, and characters and pairs taken together.
SIDE_BY_SIDE, CHARACTERS, OPEN = 4000, 200_000, 20_000
#: Groups of three-character runs that are counted before an edit distance is taken.
RUNS = 1024
#: From this number on, a line's edit distances are taken together, which can't stop early.
TOGETHER = 3
#: Words to pass over in two lines, in this order, to find where they go on alike.
STEPS = (1, 1), (0, 1), (1, 0), (2, 2), (1, 2), (2, 1), (0, 2), (2, 0), (3, 3)
#: Work of comparing a line, in words marked.
LINE_WORK = 2000
_FACTORS = np.random.default_rng(20240602).integers(0, 1 << 63, KEYS * IN_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Lines:
    """The lines of a batch of texts and their words (runs of letters and digits, lower-cased).

    ``starts``, ``ends``: each line's bytes; ``of_row``: line offsets of the texts; ``at``: word
    offsets of the lines; ``ids``: fingerprints of their word sequences, 0 for a line without words.
    """

    def __init__(self, column: pa.Array):
        self.words = words = Words(column, NOT_WORD)
        breaks = np.flatnonzero(words.data == 10)
        row = np.searchsorted(words.offsets, breaks, "right") - 1
        rows = np.arange(len(words.offsets) - 1)
        starts, owner = np.concatenate((words.offsets[:-1], breaks + 1)), np.concatenate((rows, row))
        order = np.lexsort((starts, owner))
        self.starts, owner = starts[order], owner[order]
        self.of_row = np.searchsorted(owner, np.arange(len(words.offsets)))
        self.ends = np.concatenate((self.starts[1:] - 1, [len(words.data)]))
        last = self.of_row[1:] - 1
        self.ends[last] = words.offsets[1:]
        self.at = np.concatenate((np.searchsorted(words.starts, self.starts), [len(words.ids)]))
        size = np.diff(self.at)
        place = np.arange(len(words.ids)) - np.repeat(self.at[:-1], size)
        sums = row_sums(words.ids * powers(int(size.max(initial=0)) + 1)[place], self.at)
        self.ids = np.where(size > 0, mix(sums + size.astype(np.uint64)), np.uint64(0)).view(np.int64)


def common_words(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of the corpus' common words, and what their ranks are multiplied by (others: 64)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            ids, n = np.unique(Words(batch.column(0), NOT_WORD).ids, return_counts=True)
            often = n >= COMMON / 10 * n.sum()
            ids, n = np.append(ids[often].view(np.int64), 0), np.append(n[often], n.sum())
            yield pa.record_batch([pa.array(ids), pa.array(n)], ["id", "n"])

    counts = materialize(rows.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")))
    total = (counts.where("id = 0").first() or [0, 0])[1]
    found = counts.where((F.col("id") != 0) & (F.col("n") > COMMON * total)).toArrow()
    release(counts)
    ids, n = found["id"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(ids)
    return ids[order], (64 * (n[order] / (COMMON * max(total, 1))) ** DAMPING).astype(np.uint64)


def line_keys(lines: Lines, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each line with words ``KEYS`` keys, each of ``IN_KEY`` words drawn from it.

    Every draw ranks all words in an order of its own and takes the line's first, so two lines draw
    the same word as often as they share words. Common words rank low: they alone don't make lines alike.
    """
    filled = np.flatnonzero(np.diff(lines.at))
    drawn = np.zeros((len(filled), KEYS * IN_KEY), np.uint64)
    ids, damped = common
    for at in range(0, len(filled), AT_ONCE):
        some = filled[at : at + AT_ONCE]
        start = lines.at[some[0]]
        words = lines.words.ids[start : lines.at[some[-1] + 1]]
        factor = np.full(len(words), 64, np.uint64)
        if len(ids):
            place = np.minimum(np.searchsorted(ids, words), len(ids) - 1)
            factor = np.where(ids[place] == words, damped[place], np.uint64(64))
        rank, first = np.empty_like(words), lines.at[some] - start
        for i, odd in enumerate(_FACTORS):
            np.multiply(words, odd, out=rank)
            np.right_shift(rank, np.uint64(24), out=rank)
            np.multiply(rank, factor, out=rank)
            drawn[at : at + AT_ONCE, i] = np.minimum.reduceat(rank, first)
    parts = drawn.reshape(-1, KEYS, IN_KEY)
    keys = np.broadcast_to(np.arange(1, KEYS + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(IN_KEY):
        keys = mix(keys * np.uint64(3) + parts[:, :, i])
    return keys.view(np.int64)


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Levenshtein distance, all rows of a column at once in the bits of an integer.

    Beyond ``most``, if given, any number above it may come back: every column left brings the distance down by
    one at best, so it can be told early.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    end = 0
    while end < min(len(a), len(b)) and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    bit = 1
    for c in a:
        where[c] = where.get(c, 0) | bit
        bit <<= 1
    every = bit - 1
    up, down, distance = every, 0, len(a)
    most = len(a) + len(b) if most is None else most
    for at in range(0, len(b), COLUMNS):
        part = b[at : at + COLUMNS]
        for c in part:
            match = where.get(c, 0) | down
            flat = (((match & up) + up) ^ up | match) & every
            rise = (down | every ^ (flat | up)) << 1 | 1
            up = ((flat & up) << 1 | every ^ (flat | rise) & every) & every
            down = rise & flat
        done = at + len(part)
        distance = done + up.bit_count() - down.bit_count()
        if distance > most + len(b) - done:
            break
    return distance


def few_edits(a: list[str], b: list[str], most: int) -> bool:
    """Whether changing whole words turns one line into the other with at most ``most`` edits.

    If so, their edit distance is no larger. Where the words differ, both lines go on at a near word that they share.
    """
    i = j = edits = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            i, j = i + 1, j + 1
            continue
        for x, y in STEPS:
            if a[i + x : i + x + 1] == b[j + y : j + y + 1]:
                break
        edits += max(len(" ".join(a[i : i + x])) + (x > 0), len(" ".join(b[j : j + y])) + (y > 0))
        if edits > most:
            return False
        i, j = i + x, j + y
    return edits + sum(len(word) + 1 for word in a[i:] + b[j:]) <= most


def edit_distances(text: str, others: list[str]) -> np.ndarray:
    """Levenshtein distances of a text from each of ``others``, all of them side by side in the bits of one integer."""
    sizes = np.array([len(t) for t in others])
    widths = sizes // 8 * 8 + 8  # at least one bit stays free after each text, which takes up the carry
    starts = np.cumsum(widths) - widths
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    codes = np.full(widths.sum(), -1, np.int64)
    codes[at] = np.frombuffer("".join(others).encode("utf-32-le", "surrogatepass"), np.uint32)
    as_integer = lambda bits: int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    where = {c: as_integer(codes == ord(c)) for c in set(text)}
    every, first = as_integer(codes >= 0), np.zeros(len(codes), bool)
    first[starts[sizes > 0]] = True
    low, up, down = as_integer(first), every, 0
    for c in text:
        match = where[c]
        flat = (((match & up) + up) ^ up) | match | down
        rise, fall = down | every & ~(flat | up), up & flat
        rise, fall = (rise << 1 | low) & every, fall << 1 & every
        up, down = fall | every & ~(flat | rise), rise & flat
    ups, downs = (np.unpackbits(np.frombuffer(x.to_bytes(len(codes) // 8, "little"), np.uint8), bitorder="little").astype(np.int64)
                  for x in (up, down))
    return len(text) + np.add.reduceat(ups - downs, starts)


def within(pairs: list[tuple[str, str]], most: np.ndarray) -> np.ndarray:
    """Whether the Levenshtein distance of each pair is at most ``most``.

    Pairs of about one length are taken side by side, diagonal by diagonal, as far from the main one as ``most`` lets.
    """
    found = np.zeros(len(pairs), bool)
    sizes = np.array([(len(a), len(b)) for a, b in pairs]).reshape(-1, 2)
    longest = sizes.max(1, initial=0)
    order, at = np.argsort(longest, kind="stable"), 0
    while at < len(order):
        size = int(longest[order[at]])
        if size > SIDE_BY_SIDE:
            a, b = pairs[order[at]]
            found[order[at]] = edit_distance(a, b, int(most[order[at]])) <= most[order[at]]
            at += 1
            continue
        some = order[at : at + max(1, CHARACTERS // (size + 8))]
        some = some[longest[some] <= min(size * 5 // 4 + 8, SIDE_BY_SIDE)]
        found[some] = _distances([pairs[i] for i in some], sizes[some], most[some]) <= most[some]
        at += len(some)
    return found


def _distances(pairs: list[tuple[str, str]], sizes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Levenshtein distances of all pairs; any number above its limit for one that is beyond it."""
    (m, n), most = sizes.max(0).tolist(), int(limits.max())
    far = np.int16(most + 1)
    a, b = np.zeros((m, len(pairs)), np.uint32), np.zeros((n, len(pairs)), np.uint32)
    for i, (x, y) in enumerate(pairs):
        a[: len(x), i] = np.frombuffer(x.encode("utf-32-le", "surrogatepass"), np.uint32)
        b[n - len(y) :, i] = np.frombuffer(y.encode("utf-32-le", "surrogatepass"), np.uint32)[::-1]
    if max(a.max(initial=0), b.max(initial=0)) < 256:
        a, b = a.astype(np.uint8), b.astype(np.uint8)
    # Row i of a diagonal holds the distance of the first i characters of one text from the first d - i of the other.
    before, last, now = (np.full((m + 2, len(pairs)), far) for _ in range(3))
    last[0] = 0
    out = np.where(sizes.sum(1) == 0, 0, far).astype(np.int16)
    left, end_at = np.arange(len(pairs)), sizes.sum(1)
    ending = set(end_at.tolist())
    for d in range(1, m + n + 1):
        low, high = max(0, d - n, (d - most + 1) // 2), min(d, m, (d + most) // 2)
        start, stop = max(low, 1), min(high, d - 1)
        if start <= stop:
            new = now[start : stop + 1]
            np.minimum(last[start - 1 : stop], last[start : stop + 1], out=new)
            new += np.int16(1)
            other = a[start - 1 : stop] != b[n - d + start : n - d + stop + 1]
            np.minimum(new, before[start - 1 : stop] + other.view(np.int8), out=new)
        if low == 0:
            now[0] = d
        else:
            now[low - 1] = far
        if high == d:
            now[d] = d
        now[high + 1] = far
        if d in ending:
            i = np.flatnonzero(end_at[left] == d)
            row = sizes[left[i], 0]
            out[left[i]] = np.where((low <= row) & (row <= high), now[row, i], far)
        before, last, now = last, now, before
        if d % (4 * COLUMNS) == 0:
            # Every way to the end passes one of the last two diagonals, and distances never fall along it.
            least = np.minimum(last[low : high + 1].min(0), before[max(low - 1, 0) : high + 1].min(0))
            open_ = (least <= limits[left]) & (end_at[left] > d)
            if 8 * open_.sum() < 7 * len(left):
                left, a, b, before, last, now = left[open_], *(x.compress(open_, 1) for x in (a, b, before, last, now))
                if not len(left):
                    break
    return out


class OpenPairs:
    """Pairs of lines whose distance is still to be taken, which is far cheaper for many at once."""

    def __init__(self, percent: int):
        self.percent, self.pairs, self.ids, self.links = percent, [], [], []

    def add(self, a: str, b: str, ids: tuple[int, int]) -> None:
        self.pairs.append((a, b))
        self.ids.append(ids)
        if len(self.pairs) == OPEN:
            self._settle()

    def _settle(self) -> None:
        most = np.array([(100 - self.percent) * max(len(a), len(b)) // 100 for a, b in self.pairs], np.int64)
        self.links += [self.ids[i] for i in np.flatnonzero(within(self.pairs, most))]
        self.pairs, self.ids = [], []

    def take(self, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The links among all pairs added since the last call, but for those that ``known`` links connect."""
        root = {b: a for a, b in known}
        left = [i for i, (a, b) in enumerate(self.ids) if root.get(a, a) != root.get(b, b)]
        self.pairs, self.ids = [self.pairs[i] for i in left], [self.ids[i] for i in left]
        self._settle()
        links, self.links = self.links, []
        return links


def _run_counts(text: str) -> np.ndarray:
    """How many three-character runs of a text fall into each of ``RUNS`` groups."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    runs = (codes[:-2] * np.uint32(31) + codes[1:-1]) * np.uint32(31) + codes[2:]
    return np.bincount(runs * np.uint32(2654435761) >> np.uint32(22), minlength=RUNS).astype(np.int32)


def _edit_linker(percent: int, later: OpenPairs | None = None):
    """Links texts by edit distance. One edit changes at most three runs of each text, which rules most pairs out.

    Pairs that need an exact distance go to ``later``, if given, and don't link here.
    """

    def linker(lines: list[tuple[str, np.ndarray]], ids: list[int] | None = None):
        texts = [text for text, _ in lines]
        words = [text.split(" ") for text in texts]
        sizes = np.array([len(t) for t in texts])
        runs = np.array([counts for _, counts in lines])

        def linked(row: int, others: np.ndarray) -> np.ndarray:
            most = np.maximum(sizes[others], sizes[row])
            hit = 100 * np.minimum(sizes[others], sizes[row]) >= percent * most
            near = np.flatnonzero(hit)
            apart = np.abs(runs[others[near]] - runs[row]).sum(1)
            hit[near] = 100 * apart <= 6 * (100 - percent) * most[near]
            near = np.flatnonzero(hit)
            # Most of these differ in a few words. Only where that doesn't settle it, the exact distance is taken.
            near = near[[not few_edits(words[row], words[others[i]], (100 - percent) * int(most[i]) // 100) for i in near]]
            if later is not None:
                for i in near:
                    later.add(texts[row], texts[others[i]], (ids[row], ids[others[i]]))
                hit[near] = False
                return hit
            if len(near) < TOGETHER:
                distance = [edit_distance(texts[row], texts[others[i]], (100 - percent) * int(most[i]) // 100) for i in near]
            else:
                distance = edit_distances(texts[row], [texts[i] for i in others[near]])
            hit[near] = 100 * (most[near] - distance) >= percent * most[near]
            return hit

        return linked

    return linker


def _keyed_linker(percent: int, later: OpenPairs):
    """Links lines that share a key, by edit distance. Which lines meet in a task doesn't change what links."""

    def linker(lines: list[tuple[str, np.ndarray, np.ndarray, int]]):
        near = _edit_linker(percent, later)([line[:2] for line in lines], [line[3] for line in lines])
        keys = np.array([line[2] for line in lines])

        def linked(row: int, others: np.ndarray) -> np.ndarray:
            hit = (keys[others] == keys[row]).any(1)
            if hit.any():
                hit[hit] = near(row, others[hit])
            return hit

        return linked

    return linker


def _prepared(common: tuple[np.ndarray, np.ndarray]):
    """What is kept of each line to compare: its words with a space between, counts of its runs, its keys and id.

    Two lines that are alone in a cell share a key, so theirs aren't drawn again.
    """

    def prepare(batch: pa.RecordBatch) -> list[tuple[str, np.ndarray, np.ndarray, int]]:
        cell = batch.column(0).to_numpy(False)
        edges = np.concatenate(([0], np.flatnonzero(np.diff(cell)) + 1, [len(cell)]))
        size = np.diff(edges)
        size[[0, -1]] = len(cell) + 2  # these may go on in another batch
        more = np.repeat(size > 2, np.diff(edges))
        keys = np.zeros((len(cell), KEYS), np.int64)
        keys[more] = line_keys(Lines(batch.column(2).filter(pa.array(more))), common)
        texts = _normalised(batch.column(2))
        return [(text, _run_counts(text), own, i) for text, own, i in zip(texts, keys, batch.column(1).to_pylist())]

    return prepare


def _cells(worded: DataFrame) -> DataFrame:
    """``id`` and ``cell`` of the lines to compare. Any two lines with a common key meet in a cell.

    Lines that a chain of shared keys connects meet in one, so that each two are compared once. Where that
    is more than one task compares, each key has a cell of its own, but only one of the keys that the same lines share.
    """
    near = components(key_links(worded.select("id", "keys")))
    long = near.groupBy("component").count().where(F.col("count") * LINE_WORK > BLOCK).select("component")
    in_long = near.join(long, "component", "left_semi").select("id")
    each = F.expr(f"transform(sequence(0, {KEYS - 1}), i -> xxhash64(substring(keys, 8 * i + 1, 8)))")
    keyed = likely_among(worded.select("id", "keys"), in_long).join(in_long, "id", "left_semi").select("id", F.explode(each).alias("component")).distinct()
    lines = keyed.groupBy("component").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("lines"))
    shared = lines.where("n > 1").groupBy("n", "lines").agg(F.min("component").alias("component"))
    members = near.join(long, "component", "left_anti").select("id", "component").unionByName(
        keyed.join(shared, "component", "left_semi").select("id", "component"))
    return in_blocks(members.withColumn("size", F.lit(LINE_WORK))).select("id", "cell")


def _normalised(column: pa.Array) -> list[str]:
    """The lower-cased words of each line, with a space between."""
    words = Words(column, NOT_WORD)
    if not len(words.ids):
        return [""] * len(column)
    size = words.ends - words.starts + 1
    ends = np.cumsum(size)
    at = np.arange(ends[-1]) + np.repeat(words.starts - ends + size, size)
    data = words.data[np.minimum(at, len(words.data) - 1)]
    data[ends - 1] = 32
    data, ends = data.tobytes().lower(), np.concatenate(([0], ends))[words.rows].tolist()
    return [data[start : max(start, end - 1)].decode("utf-8", "replace") for start, end in zip(ends, ends[1:])]


def repeated_lines(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Which lines of each document repeat an earlier one, word for word or nearly.

    Lines end at ``\\n`` and are compared by their lower-cased words. Two link if their edit
    distance is at most ``100 - percent`` percent of the longer one; chains of links form a group.
    Pairs are found by words drawn from both: nearly all with a word replaced, fewer where many
    words have small changes. Its first line, by ``key`` and place, stays. Lines without
    words always stay. Returns for each row ``key``, ``n_lines``, ``n_removed`` and ``removed``, the
    sorted numbers (from 0) of the lines to remove, which ``without_lines`` applies. A null text
    counts as one empty line; null keys come last.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    common = common_words(rows)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            lines = Lines(batch.column(1))
            some = np.flatnonzero(np.diff(lines.at))
            keys = np.zeros((len(lines.ids), KEYS), np.int64)
            keys[some] = line_keys(lines, common)
            number = np.diff(lines.of_row)
            row = np.repeat(np.arange(len(number)), number)
            line = np.arange(len(row)) - lines.of_row[row]
            yield pa.record_batch(
                [batch.column(0).take(pa.array(row)), batch.column(2).take(pa.array(row)), pa.array(line.astype(np.int32)),
                 pa.array(lines.ids), pa.FixedSizeBinaryArray.from_buffers(
                     pa.binary(8 * KEYS), len(keys), [None, pa.py_buffer(keys)]).cast(pa.binary())],
                ["key", "_row", "line", "id", "keys"])

    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    with_keys = materialize(numbered.mapInArrow(split, f"key {kind}, _row long, line int, id long, keys binary"))
    cells = materialize(_cells(with_keys.where("id != 0")))
    stored = materialize(with_keys.drop("keys"))
    release(with_keys)  # the keys take far more room than the rest
    place = F.struct(F.col("key").isNull().alias("none"), "key", "_row", "line")
    worded = stored.where("id != 0")
    distinct = materialize(worded.groupBy("id").agg(F.min(place).alias("first"), F.count("*").alias("n")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            lines = Lines(batch.column(0))
            ids, at = np.unique(lines.ids, return_index=True)
            at = np.sort(at[ids != 0])
            data = lines.words.data.tobytes()
            texts = [data[start:end] for start, end in zip(lines.starts[at].tolist(), lines.ends[at].tolist())]
            yield pa.record_batch([pa.array(lines.ids[at]), pa.array(texts, pa.binary())], ["id", "text"])

    texts = likely_among(rows.select("text").mapInArrow(cut, "id long, text binary"), cells).dropDuplicates(["id"])
    picked = cells.join(texts, "id").select("cell", "id", "text")
    later = OpenPairs(percent)
    links = confirmed_links(picked, _prepared(common), _keyed_linker(percent, later), later.take)
    groups = components(links)
    grouped = distinct.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"), F.sum("n").alias("n")).where("n > 1")
    repeated = grouped.join(firsts.select("component", F.col("first").alias("keep")), "component").select("id", "keep")
    removed = (
        worded.join(repeated, "id")
        .where(~((F.col("_row") == F.col("keep._row")) & (F.col("line") == F.col("keep.line"))))
        .groupBy("_row").agg(F.sort_array(F.collect_list("line")).alias("removed"))
    )
    counted = stored.groupBy("_row", "key").agg(F.count("*").alias("n_lines"))
    none = F.array().cast("array<int>")
    return counted.join(removed, "_row", "left").select(
        F.col("key").alias(key), "n_lines", F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        F.coalesce("removed", none).alias("removed"),
    )


def without_lines(text: str, removed: str) -> Column:
    """The text of column ``text`` without the lines that column ``removed`` numbers."""
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i))
    return F.array_join(kept, "\n")
