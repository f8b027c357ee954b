"""Which rows each stage of the corpus pipeline keeps. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river and then a house with some light under this stone for many people who were there".split()
GERMAN = "der fluss und dann ein haus mit etwas licht unter diesem stein für viele leute die dort waren".split()


def _say(words: list[str], number: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(number))


def _docs(spark, texts: dict[int | None, str | None], lang=lambda i: "en"):
    rows = [(i, t, lang(i), "a.example", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


def _kept(stage, spark, docs, folder="") -> set:
    found = stage(spark, docs, folder)
    assert found.schema == docs.schema
    ids = [r.doc_id for r in found.collect()]
    assert len(ids) == len(set(ids))
    return set(ids)


def test_language_stage_drops_only_texts_without_letters(spark):
    texts = {i: _say(GERMAN if i % 3 == 0 else ENGLISH, 40, i) for i in range(30)}
    texts |= {30: None, 31: "", 32: "12 345 --- 99"}
    declared = _docs(spark, texts, lambda i: None if i % 4 else ("de" if i % 3 == 0 else "en"))
    assert _kept(pipeline.in_known_language, spark, declared) == set(range(30))
    assert _kept(pipeline.in_known_language, spark, _docs(spark, texts, lambda i: None)) == set(range(30))
    assert _kept(pipeline.in_known_language, spark, declared.limit(0)) == set()


def test_one_of_each_group_of_copies_stays(spark):
    base = _say([f"w{i}" for i in range(500)], 300, 1)
    near = base.replace(base.split()[150], "changed", 1)
    texts = {1: base, 2: base.replace(" ", "\n", 5), 3: near, 4: _say([f"v{i}" for i in range(500)], 300, 2), 5: "", 6: None}
    docs = _docs(spark, texts)
    assert _kept(pipeline.without_copies, spark, docs.union(docs.where("doc_id = 4"))) == {1, 3, 4, 5}
    assert _kept(pipeline.without_near_copies, spark, docs) == {1, 4, 5, 6}


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = _say([f"w{i}" for i in range(500)], 40, 3)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    other = _say([f"v{i}" for i in range(500)], 400, 4)
    docs = _docs(spark, {1: f"{other} {item} {other}", 2: other, 3: None, 4: " ".join(item.split()[:10])})
    assert _kept(pipeline.without_benchmark, spark, docs, str(tmp_path)) == {2, 3, 4}


def test_packing_places_every_document(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = _docs(spark, {1: _say(ENGLISH, 5000, 5), 2: "one", 3: None, 4: ""})
    rows = pipeline.packed(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3, 4} and len(rows) == 5
    assert max(r.offset + r.length for r in rows) <= 4096
