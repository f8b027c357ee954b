"""Remove long byte strings that occur more than once in a corpus, by sorting suffixes.

Sorting every suffix of a corpus would move it a hundred times over. So each window of ``length``
bytes is sent where its least 40-byte hash belongs; equal windows have the same. Successive windows
with the same hash travel as one run. Equal runs need no sorting. What is left, mostly runs at the
edges of copied passages, is sorted exactly: by their first bytes, then in blind tries. A passage that
very many documents share would bring all their edges to one task, so those are dealt out by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.linking import likely_among
from rosterflow.llm.textscan import _WEIGHTS, INVERSE, SEGMENT, mix, powers, row_slices, text_bytes
from rosterflow.session import broadcast_if_small, materialize

#: Bytes that a window's deciding hash covers.
GRAM = 40
#: Bytes by which suffixes are sorted before the blind tries take over.
SHALLOW = 32
#: Runs that a task brings together before it sends them on.
HELD = 1_000_000
#: Different runs with one hash that a task may bring together; more are spread over ``SPREAD`` tasks.
COMMON, SPREAD = 8, 256
#: Different runs with one hash that are sorted in one task. More are compared window by window.
SORTED = 1_000
_SALT = 0xD6E8FEB86659FD93


def _totals(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span follows."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WEIGHTS[data] * powers(len(data)), out=total[1:])
    return total


def _all_hashes(total: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` bytes at every place."""
    return mix((total[size:] - total[:-size]) * powers(len(total) - size, INVERSE))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` successive values at every place."""
    out, have = values, 1
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Runs of windows with the same least hash.

    Columns: row, first window, windows, that hash, the bytes' hash, and whether the least hash has
    several places in the run. Only then can the run hold the same window twice.
    """
    found = []
    for low in range(0, len(data) - length + 1, SEGMENT):
        part = data[low : low + SEGMENT + length - 1]
        total = _totals(part)
        hashes = _all_hashes(total, GRAM)
        width = length - GRAM + 1
        least = _least(hashes, width)
        inside = np.ones(len(least), bool)
        cuts = offsets[(offsets > low) & (offsets < low + len(part))] - low
        for cut in cuts.tolist():
            inside[max(0, cut - length + 1) : cut] = False
        new = inside.copy()
        new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
        cuts = cuts[cuts < len(new)]
        new[cuts] = inside[cuts]
        start = np.flatnonzero(new)
        if not len(start):
            continue
        count = np.add.reduceat(inside.astype(np.int64), start)
        end = start + count + length - 1
        content = mix((total[end] - total[start]) * powers(len(part), INVERSE)[start] + count.astype(np.uint64))
        seen = np.lib.stride_tricks.sliding_window_view(hashes, width)
        final = start + count - 1
        place = start + (seen[start] == least[start, None]).argmax(1)
        last_place = final + width - 1 - (seen[final] == least[start, None])[:, ::-1].argmax(1)
        row = np.searchsorted(offsets, start + low, "right") - 1
        found.append(np.column_stack((row, start + low - offsets[row], count, least[start].view(np.int64),
                                      content.view(np.int64), place != last_place)))
    return np.concatenate(found) if found else np.zeros((0, 6), np.int64)


def blind_trie(strings: list[bytes]) -> list[tuple[int, int]]:
    """The strings' sorted order, each with the length of the prefix it shares with the one before.

    Inner nodes hold only the place where their strings first differ and the bytes there. A string
    goes down by those bytes alone, is compared once with the leaf it meets, and branches off where
    they differ. Strings have the same length; equal ones share a leaf.
    """
    root: list = [None, [0]]  # a leaf: None and its strings; else the place and children by byte
    for i in range(1, len(strings)):
        own, node = strings[i], root
        while node[0] is not None:
            node = node[1].get(own[node[0]]) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        if own == other:
            node[1].append(i)
            continue
        differing = int.from_bytes(own, "big") ^ int.from_bytes(other, "big")
        place = len(own) - (differing.bit_length() + 7) // 8
        node = root
        while node[0] is not None and node[0] < place:
            node = node[1][own[node[0]]]
        if node[0] == place:
            node[1][own[place]] = [None, [i]]
        else:
            node[:] = [place, {other[place]: node[:], own[place]: [None, [i]]}]
    out, stack = [], [(root, 0)]
    while stack:
        node, shared = stack.pop()
        if node[0] is None:
            out += [(i, len(strings[i]) if k else shared) for k, i in enumerate(node[1])]
        else:
            below = sorted(node[1].items())
            stack += [(child, node[0] if k else shared) for k, (_, child) in reversed(list(enumerate(below)))]
    return out


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` agree with another one in their first ``length`` bytes.

    Deep-shallow sorting: a radix form of multikey quicksort orders the suffixes by eight bytes at a
    time to a shallow depth. Groups that still agree there have long common prefixes and are
    ordered by a blind trie.
    """
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        if not len(order):
            break
        word = data[(starts[order] + depth)[:, None] + np.arange(8)]
        word = np.ascontiguousarray(word).view(">u8")[:, 0].astype(np.uint64)
        by = np.lexsort((word, group))
        order, word, group = order[by], word[by], group[by]
        new = np.concatenate(([True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])))
        group = np.cumsum(new) - 1
        shared = np.bincount(group)[group] > 1  # alone in its group: ordered
        order, group = order[shared], group[shared]
    hit = np.zeros(len(starts), bool)
    cuts = np.flatnonzero(np.diff(group)) + 1
    for own in np.split(order, cuts) if len(order) else []:
        ranked = blind_trie([data[s : s + length].tobytes() for s in starts[own].tolist()])
        for (a, _), (b, shared) in zip(ranked, ranked[1:]):
            if shared >= length:
                hit[own[a]] = hit[own[b]] = True
    return hit


def repeated_spans(runs: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """Spans of ``runs`` covered by windows that occur in two places among them: run, start, end.

    Window hashes tell where repeated stretches may begin and end. The suffixes at those ends, and
    one match for each, are sorted to settle it; the windows between lie within the two.
    """
    data = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.array([len(r) for r in runs])
    first = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    run = np.repeat(np.arange(len(runs)), windows)
    at = np.arange(windows.sum()) + np.repeat(first - np.cumsum(windows) + windows, windows)
    hashes = np.concatenate([_all_hashes(_totals(data[i : i + n]), length) for i, n in zip(first, sizes)])
    _, which, number = np.unique(hashes, return_inverse=True, return_counts=True)
    again = number[which] > 1
    if not again.any():
        return []
    before = np.concatenate(([False], again[:-1] & (run[1:] == run[:-1])))
    after = np.concatenate((again[1:] & (run[1:] == run[:-1]), [False]))
    place = at - first[run]
    ends = again & (~before | ~after | (place % (length // 2) == 0))
    wanted = np.zeros(len(number), bool)
    wanted[which[ends]] = True
    # of the other windows with those hashes, the first and last of each are enough as matches
    index = np.arange(len(which))
    low, high = np.full(len(number), len(which)), np.full(len(number), -1)
    np.minimum.at(low, which, index)
    np.maximum.at(high, which, index)
    match = wanted[which] & ((low[which] == index) | (high[which] == index))
    chosen = np.flatnonzero(ends | match)
    sure = chosen[repeated_suffixes(data, at[chosen], length)]
    return list(zip(run[sure].tolist(), place[sure].tolist(), (place[sure] + length).tolist()))


def _single_windows(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Each window of the listed ``runs`` as a run of its own, known by the hash of all its bytes."""
    found = [np.zeros((0, 6), np.int64)]
    for row, (text, runs) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
        for r in runs:
            part = np.frombuffer(text, np.uint8)[r["start"] : r["start"] + r["windows"] + length - 1]
            hashes = _all_hashes(_totals(part), length).view(np.int64)
            own = np.zeros((len(hashes), 6), np.int64)
            own[:, 0], own[:, 1], own[:, 2] = row, r["start"] + np.arange(len(hashes)), 1
            own[:, 3] = own[:, 4] = hashes
            found.append(own)
    return np.concatenate(found)


def _match_runs(rows: DataFrame, runs_of: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """Compare the runs that ``runs_of`` finds in the batches of ``rows`` (``doc``, ``text``, ...).

    Runs with ``state`` 2 equal another one. Those with 3 may still share windows with others of the same
    ``least`` hash, and those with 4 are only to be compared with. The rest is unique and left out.

    Each task sends on one of its equal runs. Where it holds many different runs with one hash, it
    spreads them by content, and a mark tells the other tasks' runs with that hash that there are more.
    """
    fields = ["deal", "content", "doc", "start", "windows", "several", "state", "least"]
    mark = 5

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> pa.RecordBatch:
            doc, start, count, least, content, several = np.concatenate(held).T
            order = np.lexsort((content, least))
            doc, start, count, least, content, several = (
                x[order] for x in (doc, start, count, least, content, several))
            same = (least[1:] == least[:-1]) & (content[1:] == content[:-1])
            again = np.concatenate(([False], same))
            equal = again | np.concatenate((same, [False]))
            # 0: not matched yet, 1: matched, still to be compared with others, 2: matched, a copy
            state = np.where(again, 2, np.where(equal, 1, 0))
            group = np.cumsum(np.concatenate(([True], least[1:] != least[:-1]))) - 1
            common = ~again & (np.bincount(group, ~again)[group] > COMMON)
            salted = least.view(np.uint64) + np.uint64(_SALT) * (content.view(np.uint64) % np.uint64(SPREAD) + np.uint64(1))
            deal = np.where(common, mix(salted).view(np.int64), least)
            deal = np.where(again, mix((doc + start).astype(np.uint64)).view(np.int64), deal)
            rows = np.column_stack((deal, content, doc, start, count, several | common, state, least))
            marks = np.zeros((len(marked := np.unique(least[common])), len(fields)), np.int64)
            marks[:, 0], marks[:, 1], marks[:, 6] = marked, mix(marked.view(np.uint64)).view(np.int64), mark
            rows = np.concatenate((rows, marks))
            return pa.record_batch([pa.array(rows[:, i]) for i in range(len(fields))], fields)

        for batch in row_slices(batches):
            runs = runs_of(batch)
            runs[:, 0] = batch.column(0).to_numpy(False)[runs[:, 0]]
            held.append(runs)
            size += len(runs)
            if size >= HELD:
                yield sent()
                held, size = [], 0
        if size:
            yield sent()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, len(fields)), np.int64)

        def settled(rows: np.ndarray) -> pa.RecordBatch:
            plain = np.flatnonzero(rows[:, 6] != 2)
            kept = [rows[rows[:, 6] == 2]]
            if len(plain):
                own = rows[plain]
                new_least = np.concatenate(([True], own[1:, 0] != own[:-1, 0]))
                new = new_least | np.concatenate(([True], own[1:, 1] != own[:-1, 1]))
                kind = np.cumsum(new) - 1
                copies = np.bincount(kind)[kind] > 1
                real = own[:, 6] != mark
                matched = own[real & (copies | (own[:, 6] == 1))].copy()
                matched[:, 6] = 2
                group = np.cumsum(new_least) - 1
                several = (np.bincount(group, new)[group] > 1) | (own[:, 5] == 1)
                several &= new & real
                opened = own[several].copy()
                opened[:, 6] = np.where((copies | (own[:, 6] == 1))[several], 4, 3)
                kept += [matched, opened]
            out = np.concatenate(kept)
            return pa.record_batch([pa.array(out[:, i]) for i in range(len(fields))], fields)

        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy(False) for i in range(len(fields))])
            held = np.concatenate((held, rows))
            if len(held):
                cut = int(np.searchsorted(held[:, 0], held[-1, 0]))
                if cut:
                    yield settled(held[:cut])
                    held = held[cut:]
        if len(held):
            yield settled(held)

    schema = ", ".join(f"{f} long" for f in fields)
    dealt = rows.mapInArrow(gather, schema).repartition("deal").sortWithinPartitions("deal", "content")
    return materialize(dealt.mapInArrow(settle, schema).drop("deal", "content", "several"))


def _run_lists(runs: DataFrame) -> DataFrame:
    """Each text's ``runs`` in one row."""
    return runs.groupBy("doc").agg(F.collect_set(F.struct("least", "start", "windows", "state")).alias("runs"))


def _with_runs(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts that have some of the ``chosen`` runs, with these. Hardly any other text is moved."""
    ids = chosen.select(F.col("doc").alias("id"))
    texts = likely_among(rows.select(F.col("doc").alias("id"), "text"), ids).withColumnRenamed("id", "doc")
    return texts.join(_run_lists(chosen), "doc").select("doc", "text", "runs")


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    Texts are UTF-8 bytes. All strings are judged on the texts as they come, so every copy goes, also
    within one text and where copies overlap. Returns for each row ``key``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (stretches removed), ``kept_sha256`` and ``kept``, the remaining bytes.
    Null and shorter texts lose nothing; null counts as empty.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("key", "text"))
    runs = _match_runs(rows.where(F.length("text") >= length).select("doc", "text"),
                       lambda batch: window_runs(*text_bytes(batch.column(1)), length))
    opened = runs.where("state > 2")
    crowds = materialize(opened.groupBy("least").count().where(F.col("count") > SORTED).select("least"))
    crowded = broadcast_if_small(crowds)

    equal = runs.where("state = 2")
    if not crowds.isEmpty():
        windows = _match_runs(_with_runs(rows, opened.join(crowded, "least", "left_semi")),
                              lambda batch: _single_windows(batch, length))
        equal = equal.union(windows.where("state = 2"))
    matched = equal.select("doc", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            out = []
            for doc, own, runs in zip(*(c.to_pylist() for c in batch.columns[:3])):
                out += [(r["least"], doc, r["start"], r["state"], own[r["start"] : r["start"] + r["windows"] + length - 1])
                        for r in runs]
            yield pa.record_batch([pa.array(x) for x in zip(*out)], ["least", "doc", "start", "state", "bytes"])

    schema = "least long, doc long, start long, state long, bytes binary"
    # With the key, these are the same columns as in the last join, so the texts are shuffled once for both.
    uncrowded = _run_lists(opened.join(crowded, "least", "left_anti"))
    edges = rows.join(uncrowded, "doc").select("doc", "text", "runs", "key").mapInArrow(cut, schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, held = None, []

        def spans() -> list[tuple[int, int, int]]:
            found = repeated_spans([r[4] for r in held], length) if held else []
            return [(held[i][1], held[i][2] + a, held[i][2] + b) for i, a, b in found if held[i][3] == 3]

        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != least:
                    out += spans()
                    least, held = row[0], []
                held.append(row)
            yield _span_batch(out)
        yield _span_batch(spans())

    sorted_runs = edges.repartition("least").sortWithinPartitions("least")
    spans = matched.union(sorted_runs.mapInArrow(sort, "doc long, start long, end long"))
    spans = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    kind = rows.schema["key"].dataType.simpleString()

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches):
            out = [_without(t, s) for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            size = pa.array([len(t) for t in batch.column(1).to_pylist()], pa.int64())
            removed, number, digest, kept = zip(*out)
            yield pa.record_batch(
                [batch.column(0), size, pa.array(removed, pa.int64()), pa.array(number, pa.int64()), pa.array(digest),
                 pa.array(kept, pa.binary())],
                ["key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    schema = f"key {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    found = rows.join(spans, "doc", "left").select("key", "text", "spans").mapInArrow(strip, schema)
    return found.withColumnRenamed("key", key)


def _span_batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    rows = np.array(spans, np.int64).reshape(-1, 3)
    return pa.record_batch([pa.array(rows[:, i]) for i in range(3)], ["doc", "start", "end"])


def _without(text: bytes, spans: list[dict] | None) -> tuple[int, int, str, bytes]:
    """Bytes removed, stretches removed, and the rest with its digest."""
    kept, end, number = [], 0, 0
    merged_end = -1
    for start, stop in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > merged_end:
            kept.append(text[end:start])
            number += 1
        merged_end = end = max(end, stop)
    kept.append(text[end:])
    rest = b"".join(kept)
    return len(text) - len(rest), number, hashlib.sha256(rest).hexdigest(), rest
