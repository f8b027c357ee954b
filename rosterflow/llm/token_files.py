"""Token ids of a corpus as files: one run of ids in document order, with packed boundaries.

The files are a Parquet table, so they lie in any store that Spark writes to. Each row is a block: the ids
of consecutive whole documents end to end, and two Elias-Fano codes, one for where each document ends and
one for the documents' keys. A document's place is looked up in the code; no table of offsets is kept.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.elias_fano import EliasFano
from rosterflow.llm.textscan import row_slices
from rosterflow.llm.tokens import load_tokenizer, share_tokenizer

#: Ids and documents after which a block is full; a longer document fills a block of its own.
BLOCK_IDS, BLOCK_DOCS = 1 << 19, 1 << 16
#: New pieces of text after which a worker forgets those that it hasn't met since as many before.
REMEMBERED = 700_000

SCHEMA = ("shard int, block int, ids_before long, n_ids long, n_null_keys int, first_key long, last_key long, "
          "id_bytes int, ids binary, ends binary, keys binary")

#: Control characters but line feed, which may count as white space, and how wider white space begins.
_CONTROL = bytes([*range(10), *range(11, 32), 127])
_WIDE_SPACE = re.compile(rb"\xc2[\x80-\xa0]|\xe1\x9a|\xe2[\x80\x81]|\xe3\x80").search
#: Before a blank or line feed that follows a visible ASCII character.
_SURE_CUT = re.compile(rb"(?<=[!-~])(?=[ \n])").split
#: A line feed, a word of letters up to U+00FF with the blank before it, and ASCII punctuation but apostrophes.
_WORD = re.compile(rb"(\n)?( ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)?([!-&(-/:-@\[-`{-~]*)").fullmatch
#: Byte-level vocabularies write the bytes below that aren't visible characters as U+0100 and up, in order.
_UNSEEN = {byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


def _plain_spaces(text: bytes) -> bool:
    """Whether all white space is single blanks and line feeds."""
    return not (b"  " in text or b"\n\n" in text or b" \n" in text or b"\n " in text
                or len(text.translate(None, _CONTROL)) < len(text) or (not text.isascii() and _WIDE_SPACE(text)))


class TextEncoder(dict):
    """Texts to ids as the tokenizer gives them, as bytes of ``code`` numbers.

    Byte-level tokenizers never join what stands before white space with what follows, so texts are cut
    there and every piece is encoded once for each worker. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer, code: str):
        super().__init__()
        self.tokenizer, self.model, self.code = tokenizer, tokenizer.model, code
        self.older: dict[bytes, bytes] = {}
        added = tokenizer.get_added_tokens_decoder().values()
        stated = json.loads(tokenizer.to_str())
        before, model = stated["pre_tokenizer"] or {}, stated["model"]
        self.in_pieces = (
            before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
            and stated["normalizer"] is None and model["type"] == "BPE" and not model.get("dropout")
            and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
            and not any(t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content) for t in added)
            and not any(_WORD(t.content.encode()) for t in added)
        )

    def encode(self, text: bytes) -> bytes:
        if not self.in_pieces:
            return self._whole(text)
        if _plain_spaces(text):
            pieces = text.replace(b" ", b"\0 ").replace(b"\n", b"\0\n").split(b"\0")
        else:
            pieces = _SURE_CUT(text)
        return b"".join(map(self.__getitem__, pieces))

    def _whole(self, text: bytes) -> bytes:
        return array(self.code, self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            parts = [part for part in match.groups() if part] if (match := _WORD(piece)) else []
            if len(parts) > 1:
                ids = b"".join([self[part] for part in parts])
            elif parts:
                known = piece.decode("latin-1")
                if piece.isascii():  # of the characters to write otherwise, only these two can occur
                    known = known.replace(" ", chr(_UNSEEN[32])).replace("\n", chr(_UNSEEN[10]))
                else:
                    known = known.translate(_UNSEEN)
                found = self.model.tokenize(known)
                ids = array(self.code, [token.id for token in found]).tobytes()
            else:
                ids = self._whole(piece)
        if len(piece) < 200:
            self[piece] = ids
        return ids


_encoders: dict[str, TextEncoder] = {}


def _encoder(name: str, end_id: int) -> TextEncoder:
    """The worker's encoder for a shared tokenizer; what it remembers serves all tasks of the worker."""
    tokenizer = load_tokenizer(name)
    code = "H" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "I"
    if name not in _encoders or _encoders[name].code != code:
        _encoders[name] = TextEncoder(tokenizer, code)
    return _encoders[name]


def _block(shard: int, number: int, before: int, keys: list, ids: list[bytes], size: int) -> pa.RecordBatch:
    """One block of documents in ascending order of their keys, null keys first."""
    nulls = keys.count(None)
    known = np.array(keys[nulls:], np.int64)
    ends = np.cumsum([len(x) // size for x in ids], dtype=np.uint64)
    from_first = known.astype(np.uint64) - known[:1].astype(np.uint64)
    first, last = (int(known[0]), int(known[-1])) if len(known) else (None, None)
    row = [shard, number, before, int(ends[-1]), nulls, first, last, size, b"".join(ids),
           EliasFano.of(ends).to_bytes(), EliasFano.of(from_first).to_bytes()]
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(),
             pa.binary(), pa.binary(), pa.binary()]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.record_batch([pa.array([value], kind) for value, kind in zip(row, kinds)], names)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0, text: str = "text",
                      key: str = "doc_id") -> None:
    """Encode every whole text and write the ids to ``folder``, which must be new.

    Documents follow each other in ascending order of ``key`` (an integer; null first), and each is ended
    by ``end_id``, which is all that a null or empty text has. The tokenizer's special strings inside a
    text count as it treats them by default. Rows that share a key, whole repeats too, are documents of
    their own, ordered by a hash of their text. An empty table gives files without blocks.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    order = ["key", F.xxhash64("text")]
    name = share_tokenizer(docs, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, end_id)
        end = array(encoder.code, [end_id]).tobytes()
        shard = TaskContext.get().partitionId()
        keys, ids, held, number, before = [], [], 0, 0, 0
        for batch in row_slices(batches):
            texts = pc.cast(batch.column(1), pa.binary()).to_pylist()
            for one, content in zip(batch.column(0).to_pylist(), texts):
                new = encoder.encode(content or b"") + end
                if keys and (held + len(new) > BLOCK_IDS * len(end) or len(keys) >= BLOCK_DOCS):
                    yield _block(shard, number, before, keys, ids, len(end))
                    keys, ids, held, number, before = [], [], 0, number + 1, before + held // len(end)
                keys.append(one)
                ids.append(new)
                held += len(new)
        if keys:
            yield _block(shard, number, before, keys, ids, len(end))

    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt.mapInArrow(encode, SCHEMA).write.mode("errorifexists").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of files that ``write_token_files`` wrote, in no promised order.

    Each row has ``key``, ``start`` (ids of all documents before it), ``n_tokens`` (with the end id) and
    ``ids`` (little-endian unsigned 32-bit numbers). A filter on ``first_key`` and ``last_key`` of the
    files' own rows finds single documents without reading the rest.
    """
    blocks = spark.read.schema(SCHEMA).parquet(folder)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # one row for each task that wrote
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    placed = blocks.join(F.broadcast(offsets), "shard").select(
        (F.col("shard_start") + F.col("ids_before")).alias("start"), "n_null_keys", "first_key", "id_bytes", "ids",
        "ends", "keys")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                start, nulls, first, size, ids, ends, keys = (c[at] for c in batch.columns)
                code = EliasFano.from_bytes(ends.as_py())
                bounds = np.concatenate(([0], code.select(np.arange(code.count)).astype(np.int64)))
                code = EliasFano.from_bytes(keys.as_py())
                base = np.uint64((first.as_py() or 0) % (1 << 64))
                known = (code.select(np.arange(code.count)) + base).astype(np.int64)
                wide = np.frombuffer(ids.as_buffer(), f"<u{size.as_py()}").astype("<u4")
                lists = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1,
                                              [None, pa.py_buffer(4 * bounds), pa.py_buffer(wide)])
                yield pa.record_batch(
                    [pa.array([None] * nulls.as_py() + known.tolist(), pa.int64()),
                     pa.array(start.as_py() + bounds[:-1]), pa.array(np.diff(bounds)), lists.cast(pa.binary())],
                    ["key", "start", "n_tokens", "ids"],
                )

    found = placed.mapInArrow(documents, "key long, start long, n_tokens long, ids binary")
    return found.withColumnRenamed("key", key)
