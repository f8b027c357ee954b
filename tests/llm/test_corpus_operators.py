"""The corpus operators against brute force over small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import (brown, decontaminate, exact_dedup, language, line_dedup, linking, near_dedup, packing, quality,
                            substring_dedup, textscan, tokens)

SPACES = re.compile(r"[\x20\x09-\x0d]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "river", "Straße", "été", "of", "niño", "bank", "42", "stone,", "LIGHT", "x", "under"]
    say = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    long = say(400)
    near = long.split()
    near[200] = "changed"
    passage = say(60)
    return [None, "", " \t\n", "one", "one", "one two", long, long, long.replace(" ", "\n ", 3), " ".join(near),
            f"{say(30)} {passage} {say(20)}", f"{say(10)}\n{passage}\n{say(50)}", "a" * 900, "<|endoftext|> hi<|x",
            *(say(n) for n in (3, 4, 5, 90, 3000))]


@pytest.fixture(scope="module")
def docs(spark):
    # columns named like the operators' own, and a null key
    rows = [(i * 3 if i != 4 else None, t, "x", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, id int, kept int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i * 3 if i != 4 else None: t or "" for i, t in enumerate(_texts())}


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _shingles(words: list, n: int) -> set:
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[SPACES.sub(" ", t)].append(i)
    for r in exact_dedup.exact_groups(docs).collect():
        same = SPACES.sub(" ", texts[r.doc_id])
        ids = groups[same]
        keep = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(same.encode()).hexdigest()


def test_fingerprints_combine():
    data = np.frombuffer(os.urandom(5000), np.uint8)
    whole, _ = exact_dedup.fingerprint_chunks(data, 5000)
    assert exact_dedup.fingerprint_chunks(data, 700)[0] == whole
    left, right = (exact_dedup.fingerprint_chunks(x, 300)[0] for x in (data[:1234], data[1234:]))
    assert exact_dedup.combine(left, 1234, right) == whole


def test_near_duplicates(docs, texts):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs, 4, 80).collect()}
    sets = {i: _shingles(_words(t), 4) for i, t in texts.items()}
    group = {i: i for i in texts if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for i, own in sets.items():
        assert found[i].n_shingles == len(own)
        assert found[i].component_id == group.get(i) and found[i].kept == (i is None or group[i] == i)


@pytest.mark.parametrize("common, in_one_task", [(8, 10_000), (1, 10_000), (0, 1), (8, 0)])
def test_remove_repeats(docs, texts, monkeypatch, common, in_one_task):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    monkeypatch.setattr(substring_dedup, "SORTED", in_one_task)
    count = Counter(t[i : i + 200] for x in texts.values() for t in [x.encode()] for i in range(len(t) - 199))
    for r in substring_dedup.remove_repeats(docs).collect():
        text = texts[r.doc_id].encode()
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if count[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        assert (r.n_bytes, r.n_removed) == (len(text), sum(gone))
        assert r.n_spans == len(re.findall(rb"\x01+", gone))
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g)


def test_windows_of_common_hashes_move_only_their_texts(docs, monkeypatch):
    moved = []

    def picked(rows, ids):
        found = linking.likely_among(rows, ids)
        moved.append((found.count(), rows.count()))
        return found

    monkeypatch.setattr(substring_dedup, "likely_among", picked, raising=False)
    monkeypatch.setattr(substring_dedup, "SORTED", 1)
    substring_dedup.remove_repeats(docs).collect()
    assert len(moved) == 1 and 0 < moved[0][0] < moved[0][1]


def test_blind_trie_sorts():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab", k=9)) for _ in range(300)]
    order = substring_dedup.blind_trie(strings)
    assert [strings[i] for i, _ in order] == sorted(strings)
    for (a, _), (b, shared) in zip(order, order[1:]):
        assert len(os.path.commonprefix([strings[a], strings[b]])) == shared


def test_contained_items(spark, docs, texts):
    passage = " ".join(texts[30].split()[31:60])
    items = spark.createDataFrame([(1, passage), (2, "one"), (3, None), (4, "??"), (5, "not there at all, no")],
                                  "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, items).collect()}
    assert found == {(30, 1), (33, 1), (9, 2), (None, 2), (15, 2)}


def test_token_counts_and_packing(docs, texts, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    for r in tokens.count_tokens(docs, tokenizer_path).collect():
        assert (r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(ids[r.doc_id]))
    pieces = packing.pack(packing.token_pieces(docs, tokenizer_path, capacity=512), capacity=512).collect()
    cut = {(i, n // 512): (all_ids := own + [1])[n : n + 512] for i, own in ids.items() for n in range(0, len(own) + 1, 512)}
    assert len(pieces) == len(cut) and all_ids
    bins = defaultdict(list)
    for r in pieces:
        own = cut[r.doc_id, r.piece]
        assert (r.start, r.length) == (512 * r.piece, len(own))
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own))
        bins[r.sequence_id].append((r.offset, r.length))
    for own in bins.values():
        assert sum(n for _, n in own) <= 512
        assert [o for o, _ in sorted(own)] == [sum(n for _, n in sorted(own)[:k]) for k in range(len(own))]
    alone = packing.best_fit(np.array([len(x) for x in cut.values()]), 512)[2]
    assert len(bins) <= len(alone) + 1


def test_language_model(docs, texts):
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    count = Counter(w for i, t in texts.items() if not held[i] for w in [*_words(t), None])
    total = sum(count.values())
    for r in brown.score_texts(docs).collect():
        own = [*_words(texts[r.doc_id]), None]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(count[w] > 0 for w in own) and math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def _class_scores(texts, held, classes):
    """Each text's log10 probability under class bigrams, word by word, from the words' classes."""
    tokens = {i: [*_words(t), None] for i, t in texts.items()}
    count = Counter(w for i in tokens if not held[i] for w in tokens[i])
    once = Counter(classes[w] for w in sorted(set(count) - {None}, key=str) if count[w] == 1 and w in classes["others"])
    unseen = min(once, key=lambda c: (-once[c], c), default=1)
    of = lambda w: 0 if w is None else classes.get(w, unseen)
    mass = Counter({unseen: 0.5})
    for w, n in count.items():
        mass[of(w)] += n + 0.5
    moves = Counter(pair for i in tokens if not held[i] for pair in zip([0, *map(of, tokens[i])], map(of, tokens[i])))
    total, before = sum(mass.values()), Counter()
    for (a, _), n in moves.items():
        before[a] += n

    def chance(a, w):
        share = mass[of(w)] / total
        of_class = (moves[a, of(w)] + share) / (before[a] + 1)
        return (count[w] + 0.5) * (brown.CLASS_WEIGHT * of_class / mass[of(w)] + (1 - brown.CLASS_WEIGHT) / total)

    return {i: sum(math.log10(chance(a, w)) for a, w in zip([0, *map(of, own)], own)) for i, own in tokens.items()}


@pytest.mark.parametrize("leading, frequent", [(4096, 1 << 17), (20, 30), (3, 1)])
def test_class_bigrams_equal_a_plain_count(spark, docs, texts, monkeypatch, leading, frequent):
    monkeypatch.setattr(brown, "LEADING", leading)
    monkeypatch.setattr(brown, "FREQUENT", frequent)
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    learned = [i for i in texts if not held[i]]
    first, others = brown.learn_classes(docs.where(F.col("doc_id").isin(learned) | F.col("doc_id").isNull()))
    by_id = dict(zip(first.ids.tolist(), first.kinds.tolist()))
    rest = {r.code % (1 << 64): r["class"] for r in others.collect()}
    assert len(first.ids) <= leading + 1 and not set(by_id) & set(rest)
    words = sorted({w for i in learned for w in _words(texts[i])})
    ids = brown.word_ids(textscan.Words(pa.array(words))).tolist()
    classes = {w: {**by_id, **rest}[i] for w, i in zip(words, ids)}
    assert all(0 < c < brown.CLASSES for c in classes.values())
    classes["others"] = {w for w, i in zip(words, ids) if i in rest}
    expected = _class_scores(texts, held, classes)
    for r in brown.score_texts(docs).collect():
        assert math.isclose(r.score, expected[r.doc_id], rel_tol=1e-9)


def test_rare_words_join_the_class_of_words_used_alike(spark, monkeypatch):
    # made-up sentences: an adjective, a noun, a verb; most words are beyond the leading ones
    monkeypatch.setattr(brown, "LEADING", 12)
    rng = random.Random(3)
    kinds = [[f"{kind}{i}" for i in range(60)] for kind in ("adjective", "noun", "verb")]
    pick = lambda kind: kind[min(int(rng.expovariate(0.2)), 59)]
    texts = [" ".join(pick(kind) for _ in range(30) for kind in kinds) for _ in range(200)]
    _, others = brown.learn_classes(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = {r.code % (1 << 64): r["class"] for r in others.where("n >= 10").collect()}
    words = [w for kind in kinds for w in kind]
    ids = brown.word_ids(textscan.Words(pa.array(words))).tolist()
    of_kind = [{found[i] for i, w in zip(ids, words) if i in found and w in kind} for kind in kinds]
    assert all(of_kind) and not (of_kind[0] & of_kind[1] or of_kind[1] & of_kind[2] or of_kind[0] & of_kind[2])


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog near the old river bank on a warm day in june"
    docs = spark.createDataFrame(
        [(1, f"{line}\nunlike"), (2, f"\n{line.upper()}!\nother\n"), (3, None), (None, f"{line}\n{line}"), (5, "")],
        "doc_id int, text string")
    found = {r.doc_id: (r.n_lines, r.removed) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {1: (2, []), 2: (4, [1]), 3: (1, []), None: (2, [0, 1]), 5: (1, [])}
    cut = docs.where("doc_id = 2").withColumn("removed", F.array(F.lit(1)))
    assert cut.select(line_dedup.without_lines("text", "removed")).first()[0] == "\nother\n"


@pytest.mark.parametrize("length", [10, 20, 30])
def test_lines_with_one_word_changed_are_found(spark, length):
    # lines of made-up words; each is repeated with one word replaced
    rng = random.Random(length)
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(3, 8)))
    vocabulary = [word() for _ in range(3000)]
    lines = [[rng.choice(vocabulary) for _ in range(length)] for _ in range(300)]
    changed = [line[:at] + [word()] + line[at + 1 :] for line in lines for at in [rng.randrange(length)]]
    lines, changed = ([" ".join(line) for line in x] for x in (lines, changed))
    near = {i for i, (a, b) in enumerate(zip(lines, changed))
            if 100 * line_dedup.edit_distance(a, b) <= 20 * max(len(a), len(b))}
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(changed))], "doc_id long, text string")
    found = {r.doc_id: set(r.removed) for r in line_dedup.repeated_lines(docs).collect()}
    assert not found[1] and found[2] <= near
    assert len(found[2]) >= 0.95 * len(near)


def test_lines_with_typos_in_most_words_link():
    lines = ["several people walked slowly towards another village", "severel people walkad slowly towerds anothar villege"]
    linked = line_dedup._edit_linker(80)([(x, line_dedup._run_counts(x)) for x in lines])
    assert linked(0, np.array([1])).all()


def test_linked_lines_do_not_depend_on_how_many_a_task_compares(spark, monkeypatch):
    # made-up words; two lines near each other that share no word, and one that holds both
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(9))
    lines = []
    for _ in range(30):
        words = [word() for _ in range(10)]
        a, b = ([x[:4] + "z" + x[5:] if i % 2 == odd else x for i, x in enumerate(words)] for odd in (0, 1))
        lines += [" ".join(a), " ".join(b), " ".join(a + b)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    found = []
    for work in (line_dedup.LINE_WORK, line_dedup.BLOCK):
        monkeypatch.setattr(line_dedup, "LINE_WORK", work)
        found.append(line_dedup.repeated_lines(docs).first().removed)
    assert found[0] == found[1]


def test_lines_that_share_many_keys_meet_once(spark, monkeypatch):
    # three lines are more than a task compares; two of them share eight keys, and two one key
    monkeypatch.setattr(line_dedup, "LINE_WORK", line_dedup.BLOCK * 2 // 5)
    keys = {1: range(16), 2: [*range(8), *range(20, 28)], 3: [*range(30, 45), 27]}
    rows = [(i, np.array(own, np.int64).tobytes()) for i, own in keys.items()]
    cells = {}
    for row in line_dedup._cells(spark.createDataFrame(rows, "id long, keys binary")).collect():
        cells.setdefault(row.cell, []).append(row.id)
    assert sorted(map(sorted, cells.values())) == [[1, 2], [2, 3]]


def test_distances_of_many_pairs_side_by_side():
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abé😀 ") for _ in range(n))
    pairs = []
    for n in [0, 1, 5, 30, 150] * 60:
        a = text(rng.randint(0, n))
        at = rng.randint(0, len(a))
        pairs += [(a, a[:at] + text(rng.randint(0, 9)) + a[at + rng.randint(0, 9) :]), (a, text(n))]
    most = np.array([rng.randint(0, 30) for _ in pairs])
    near = [line_dedup.edit_distance(a, b) <= k for (a, b), k in zip(pairs, most.tolist())]
    assert line_dedup.within(pairs, most).tolist() == near


def test_edit_distances_taken_together():
    rng = random.Random(4)
    texts = ["".join(rng.choice("abcé😀 ") for _ in range(n)) for n in (1, 7, 8, 9, 64, 70, 300)]
    for text in texts:
        assert line_dedup.edit_distances(text, texts).tolist() == [line_dedup.edit_distance(text, x) for x in texts]


def test_lines_with_few_words_changed_need_no_edit_distance(monkeypatch):
    rng = random.Random(8)
    for _ in range(2000):
        a, b = ([rng.choice(["a", "bc", "def", "dxf", ""]) for _ in range(rng.randint(1, 9))] for _ in range(2))
        distance = line_dedup.edit_distance(" ".join(a), " ".join(b))
        assert not line_dedup.few_edits(a, b, distance - 1)
    words = [f"word{i}" for i in range(30)]
    lines = [words, words[:9] + ["other"] + words[10:], words[:4] + words[5:], words[:20] + ["new"] + words[20:]]
    for one in lines:
        for other in lines:
            assert line_dedup.few_edits(one, other, 20)
    monkeypatch.setattr(line_dedup, "edit_distance", None)
    texts = [" ".join(line) for line in lines[:2]]
    linked = line_dedup._edit_linker(80)([(text, line_dedup._run_counts(text)) for text in texts])
    assert linked(0, np.array([1])).tolist() == [True]


def test_row_sums_with_empty_rows_anywhere():
    values, offsets = np.array([1, 2, 3, 4]), np.array([0, 0, 2, 2, 4, 4, 4])
    assert textscan.row_sums(values, offsets).tolist() == [0, 3, 0, 7, 0, 0]


@pytest.mark.parametrize("a, b", [("", "abc"), ("kitten", "sitting"), ("flaw", "lawn"), ("same", "same")])
def test_edit_distance(a, b):
    rows = [list(range(len(b) + 1))]
    for i, x in enumerate(a):
        rows.append([i + 1])
        for j, y in enumerate(b):
            rows[-1].append(min(rows[-2][j] + (x != y), rows[-2][j + 1] + 1, rows[-1][j] + 1))
    assert line_dedup.edit_distance(a, b) == rows[-1][-1]


def test_languages_and_quality_on_stored_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    evidence = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                           F.col("source").alias("host"))
    found = language.identify(evidence, ["doc_id"]).join(docs, "doc_id")
    right = found.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right[0] > 0.98 and right[1] > 0.999
    scored = quality.score_quality(docs, labels).where("held_out").join(labels, "doc_id")
    shares = {r.quality: r.share for r in scored.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert min(shares.values()) > 0.95


def test_rare_languages_are_told_apart(spark):
    # made-up languages, each with syllables of its own; two are declared by one row in 2,000
    rng = random.Random(3)
    syllables = {"en": ["the", "ing", "and", "ou", "st"], "de": ["sch", "ei", "und", "ver", "ich"],
                 "fi": ["kää", "yö", "lla", "ssa", "tuu"], "eu": ["tze", "ak", "xko", "rri", "zun"]}
    say = lambda tag: " ".join("".join(rng.choices(syllables[tag], k=3)) for _ in range(60))
    tags = ["en"] * 3000 + ["de"] * 1000 + ["fi"] * 2 + ["eu"] * 2
    rows = [(i, say(tag), tag, None, None) for i, tag in enumerate(tags)]
    rows += [(len(tags) + i, say(tag), None, None, None) for i, tag in enumerate(syllables)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, suffix string, host string")
    found = {r.doc_id: r.language for r in language.identify(docs, ["doc_id"]).collect()}
    assert [found[i] for i in range(len(rows))] == tags + list(syllables)


def test_every_suffix_counts(spark):
    # made-up texts; one suffix in 701 is rare and only German
    rows = [("the thing and the other thing", "en", f"s{i % 700}") for i in range(5600)]
    rows += [("ich verstehe und schreibe", "de", "zz" if i < 3 else "de") for i in range(5600)]
    rows += [("qqq", None, "zz"), ("qqq", None, "s7")]
    docs = spark.createDataFrame([(i, *r, None) for i, r in enumerate(rows)],
                                 "doc_id long, text string, declared string, suffix string, host string")
    found = {r.doc_id: r.language for r in language.identify(docs, ["doc_id"]).where("doc_id >= 11200").collect()}
    assert found == {11200: "de", 11201: "en"}


def test_empty_tables(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    evidence = docs.selectExpr("doc_id", "text", "text declared", "text suffix", "text host")
    for result in (
        exact_dedup.exact_groups(docs), near_dedup.near_duplicates(docs), substring_dedup.remove_repeats(docs),
        tokens.count_tokens(docs, tokenizer_path), packing.pack(packing.token_pieces(docs, tokenizer_path)),
        brown.score_texts(docs), line_dedup.repeated_lines(docs), quality.score_quality(docs, labels),
        language.identify(evidence, ["doc_id"]),
        decontaminate.contained_items(docs, docs.withColumnRenamed("doc_id", "item_id")),
    ):
        assert result.count() == 0


def test_rows_picked_before_a_shuffle(spark, monkeypatch):
    rows = spark.range(-3000, 3000).selectExpr("id", "cast(id as string) text")
    ids = spark.createDataFrame([(i,) for i in range(-500, 700, 7)] * 2, "id long")
    found = {r.id: r.text for r in linking.likely_among(rows, ids).collect()}
    assert set(range(-500, 700, 7)) <= set(found) and len(found) < 200
    assert all(text == str(i) for i, text in found.items())
    monkeypatch.setattr(linking, "FILTER_BITS", 64)  # too few bits: most rows pass, none that is wanted is lost
    assert set(range(-500, 700, 7)) <= {r.id for r in linking.likely_among(rows, ids).collect()}
