"""Token ids and token counts of whole texts, word by word through two lookup tiers.

The tokenizers served here drop white space and never join across it, so a text's tokens are those
of its white-space separated pieces in order. Each piece is looked up first in a table of the
corpus' frequent pieces, then in a bounded cache of the worker, and only the rest is encoded.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.textscan import row_slices

#: Pieces in the broadcast table, whatever the corpus: a few MB to send, tens of MB to hold.
FREQUENT = 100_000
#: Pieces, and words within them, that a worker remembers beyond those; past that it starts afresh.
REMEMBERED = 800_000
#: Pieces counted at a time before a partition reports its most frequent ones.
COUNTED = 400_000

_loaded: dict[str, object] = {}


def share_tokenizer(df: DataFrame, path: str) -> str:
    """Send the tokenizer file to all workers; the name under which they find it."""
    df.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def load_tokenizer(name: str):
    """The shared tokenizer, loaded once for each worker process."""
    if name not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[name] = tokenizer
    return _loaded[name]


#: A piece that ends in ASCII punctuation after a digit or a letter up to U+00FF: always two pre-tokens.
_TAIL = re.compile(rb"(.*(?:[A-Za-z0-9]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]))([!-/:-@\[-`{-~]+)", re.S).fullmatch
#: A word of small letters up to U+00FF: one pre-token, which no normalisation changes.
_PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+").fullmatch
#: Byte-level vocabularies write bytes that aren't visible characters of Latin-1 as U+0100 and up.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class PieceTable(dict):
    """What each piece encodes to: the frequent tier, then the worker's own caches.

    ``ids``: keep the ids as little-endian unsigned 32-bit bytes rather than their number. A new
    piece is put together from its lower-cased word and the punctuation after it, which are
    remembered too, so words are encoded once whatever case and punctuation they come with. Pieces
    that may hold one of the tokenizer's special strings are encoded as they are.
    """

    def __init__(self, tokenizer, frequent: list[bytes], ids: bool):
        self.tokenizer, self.model, self.ids = tokenizer, tokenizer.model, ids
        special = {t.content[0] for t in tokenizer.get_added_tokens_decoder().values() if t.content}
        self.special = re.compile(b"|".join(re.escape(c.encode()) for c in special) or b"(?!)").search
        self.words: dict = {}
        parts = [(tokenizer.encode(text, add_special_tokens=False).ids) for text in ("Ab, c", "ab", ",", "c")]
        if parts[0] != parts[1] + parts[2] + parts[3]:
            raise ValueError("the tokenizer must drop white space and case and part words from punctuation")
        probes = ["river", "straße", "été", "niño", "ouverture"]
        self.direct = False
        expected = [self._encode(p.encode()) for p in probes]
        self.direct = True
        self.direct = expected == [self._encode(p.encode()) for p in probes]
        self.frequent = {piece: self._encode(piece) for piece in frequent}
        super().__init__(self.frequent)

    def _encode(self, word: bytes):
        if self.direct and _PLAIN(word):  # the vocabulary's merges alone, at half the time
            found = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(_BYTE_CHARACTERS))]
        else:
            found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return array("I", found).tobytes() if self.ids else len(found)

    def _word(self, word: bytes):
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            found = self.words[word] = self._encode(word)
        return found

    def __missing__(self, piece: bytes):
        if len(self) >= len(self.frequent) + REMEMBERED:
            self.clear()
            self.update(self.frequent)
        if self.special(piece):
            found = self._encode(piece)
        elif parts := _TAIL(piece.lower()):
            found = self._word(parts[1]) + self._word(parts[2])
        else:
            found = self._word(piece.lower())
        self[piece] = found
        return found


def frequent_pieces(docs: DataFrame, text: str = "text", most: int = FREQUENT) -> list[bytes]:
    """The corpus' most frequent pieces, at most ``most``, from counts over all texts.

    Pieces are counted within each task, which reports only those seen several times among
    ``COUNTED`` distinct ones, so no piece of every text is ever shuffled. The table only saves
    work: a piece that is missing from it is encoded where it occurs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def report() -> pa.RecordBatch:
            top = [x for x in seen.most_common(most // 4) if x[1] >= 8]
            seen.clear()
            return pa.record_batch(
                [pa.array([x[0] for x in top], pa.binary()), pa.array([x[1] for x in top], pa.int64())],
                ["piece", "n"],
            )

        for batch in row_slices(batches):
            for value in pc.cast(batch.column(0), pa.binary()).to_pylist():
                seen.update((value or b"").split())
            if len(seen) >= COUNTED:
                yield report()
        yield report()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "piece binary, n long")
    top = counts.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(most)
    return [bytes(r.piece) for r in top.select("piece").collect()]


def piece_table(df: DataFrame, tokenizer_path: str, frequent: list[bytes], ids: bool):
    """A function that gives each worker its ``PieceTable``, with the frequent tier broadcast."""
    name = share_tokenizer(df, tokenizer_path)
    sent = df.sparkSession.sparkContext.broadcast(frequent)

    def table() -> PieceTable:
        key = f"{name} {sent.id if hasattr(sent, 'id') else id(sent)} {ids}"
        if key not in _loaded:
            tokenizer = load_tokenizer(name)
            for old in [k for k, v in _loaded.items() if isinstance(v, PieceTable)]:
                del _loaded[old]
            _loaded[key] = PieceTable(tokenizer, sent.value, ids)
        return _loaded[key]

    return table


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
                 limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One row for each input row, repeats included, holding ``key``, ``n_bytes``, ``n_tokens`` and
    ``over_limit``. Null and empty texts have none of either. The tokenizer's special strings
    inside a text count as it treats them by default; no start or end tokens are added.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    table = piece_table(docs, tokenizer_path, frequent_pieces(rows), ids=False)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = table()
        for batch in row_slices(batches):
            texts = [(x or b"").split() for x in pc.cast(batch.column(1), pa.binary()).to_pylist()]
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            n = np.array([sum(map(lengths.__getitem__, x)) for x in texts], np.int64)
            yield pa.record_batch([batch.column(0), size, pa.array(n)], ["key", "n_bytes", "n_tokens"])

    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
