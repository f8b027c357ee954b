"""Token files give back what the tokenizer says about each text. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rosterflow.llm import token_files
from rosterflow.llm.elias_fano import EliasFano
from rosterflow.llm.token_files import read_token_files, write_token_files

TEXTS = [
    None, "", " ", "one", "one", "two  words ", "line\n\n  indented\tby tab\r\n", "It's what they'll say, isn't it?",
    "<|endoftext|> inside <|endoftext|>  twice<|endof", "Straße, été. 東京 is  wide　 space  x", "a\x1f b\x85 c ​ d",
    "nul \0 byte", "x" * 5000, "é" * 300 + " " * 50, "word, " * 9000, "12 345,6 %&' ''s 're x'll",
]


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


@pytest.mark.parametrize("values", [
    [], [0], [7], [0, 0, 0], [0, 2**64 - 1], [2**63] * 3, list(range(20_000)), [0] * 5_000 + [10**9] * 3_000,
])
def test_codes_give_back_any_number(values):
    values = np.array(values, np.uint64)
    code = EliasFano.from_bytes(EliasFano.of(values).to_bytes())
    ranks = np.random.default_rng(1).permutation(len(values))
    assert (code.select(ranks) == values[ranks]).all()


def test_codes_are_small():
    ends = np.cumsum(np.random.default_rng(2).integers(1, 1000, 50_000))
    assert len(EliasFano.of(ends).to_bytes()) * 8 < 50_000 * (2.2 + np.log2(500))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("block", [40, 1 << 19])
def test_files_hold_the_ids_of_every_text(spark, folder, tmp_path, monkeypatch, name, block):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", block)
    # a null key, negative and far keys, a whole row repeated, and columns named like those of the files
    keys = [None, -(2**62), *range(-3, 9), 2**62, 2**62]
    rows = [(k, t, 1, "x") for k, t in zip(keys, TEXTS)] + [(4, TEXTS[9], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int, ids string").repartition(3)
    write_token_files(docs, os.path.join(folder, name), f"{tmp_path}/files", end_id=0)
    found = read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()

    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    want = [(k, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for k, t, *_ in rows]
    got = [(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert [r.doc_id for r in found] == sorted((k for k, *_ in rows), key=lambda k: (k is not None, k or 0))
    sizes = [r.n_tokens for r in found]
    assert sizes == [len(ids) for _, ids in got]
    assert [r.start for r in found] == [sum(sizes[:i]) for i in range(len(sizes))]


def test_files_of_no_documents(spark, folder, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(none, os.path.join(folder, "byte_bpe_50k.json"), f"{tmp_path}/files")
    assert read_token_files(spark, f"{tmp_path}/files").collect() == []
