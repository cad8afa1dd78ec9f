"""Packing of tokenised documents into training sequences.

Each document becomes its token ids and an end token. Documents longer than a
sequence are first cut into full windows. Every piece then goes, longest first,
to the open sequence with the least room that still holds it (best-fit
decreasing). Pieces are dealt to partitions by a hash and sorted by Spark, so a
partition keeps only the room left in its open sequences in memory.

Rules for odd rows: a null text counts as empty and packs as the end token
alone; every row is packed, repeated or not, whatever its doc_id.
"""

from __future__ import annotations

import gc
import json
import os
from array import array
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelmill.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_LATIN = "\u0250"
CACHED_WORDS = 700_000
ROWS_AT_ONCE = 1000
# str.split() also cuts at these, the tokenizer does not.
_SEPARATORS = tuple("\x1c\x1d\x1e\x1f")


def _byte_letters() -> dict[int, str]:
    """Byte-level tokenizers write each byte as one letter: printable ones stand
    for themselves, the others follow from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class WordEncoder:
    """Token ids of words, packed as little-endian unsigned 32-bit numbers.

    For lower-casing byte-level tokenizers, Latin words are cut by the
    tokenizer's own pattern here and only new pieces go to its merge model, which
    takes a third of the time. All else goes through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        steps = json.loads(definition)
        kinds = [[step["type"] for step in (steps[part] or {}).get(group, ())] for part, group in (
            ("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
        self.cut = None
        if kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]]:
            split = steps["pre_tokenizer"]["pretokenizers"][0]
            if split["invert"] and split["behavior"] == "Removed":
                self.cut = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}

    def _latin(self, words: list[str]) -> dict[str, bytes]:
        cut = self.cut
        lower = map(str.lower, words)
        parts = {word: (low,) if low.isalpha() else cut(low) for word, low in zip(words, lower, strict=True)}
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        known, letters, tokenize = self.pieces, self.letters, self.tokenizer.model.tokenize
        for piece in set(chain.from_iterable(parts.values())).difference(known):
            written = piece if piece.isascii() else "".join([letters[b] for b in piece.encode()])
            known[piece] = array("I", [token.id for token in tokenize(written)]).tobytes()
        return {word: known[p[0]] if len(p) == 1 else b"".join([known[x] for x in p]) for word, p in parts.items()}

    def encode(self, words: list[str]) -> dict[str, bytes]:
        latin = [w for w in words if w.isprintable() and (w.isascii() or max(w) < END_OF_LATIN)] if self.cut else []
        out = self._latin(latin)
        others = [word for word in words if word not in out] if len(out) < len(words) else []
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        out.update((word, array("I", e.ids).tobytes()) for word, e in zip(others, encoded, strict=True))
        return out


def _cut_into_pieces(definition, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        end = array("I", [END_ID]).tobytes()
        cache: dict[str, bytes] = {}
        gc.disable()  # nothing here forms reference cycles, and collections would walk the whole cache
        try:
            for batch in batches:
                for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(lo, ROWS_AT_ONCE)
                    # The tokenizer never joins tokens over white space, so equal words have equal ids.
                    texts = [
                        [text] if text and any(c in text for c in _SEPARATORS) else text.split()
                        for text in (text or "" for text in part.column(1).to_pylist())
                    ]
                    if len(cache) > CACHED_WORDS:
                        cache.clear()
                    cache.update(encoder.encode(list(set(chain.from_iterable(texts)).difference(cache))))
                    rows = []
                    for doc_id, words in zip(part.column(0).to_pylist(), texts, strict=True):
                        ids = b"".join(map(cache.__getitem__, words)) + end
                        total = len(ids) // 4
                        rows += [
                            (doc_id, at, min(size, total - at), total, ids[4 * at : 4 * (at + size)]) for at in range(0, total, size)
                        ]
                    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["doc_id", "start", "length", "doc_tokens", "ids"],
                    )
        finally:
            gc.enable()

    return run


class OpenSequences:
    """Open sequences by remaining room, in a segment tree over the capacities."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.size = size
        self.used = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.opened = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.used[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        if self.used[node]:
            return length
        while node > 1:
            if not node & 1 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.used[2 * node])
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece."""
        room = self._tightest(length)
        if room is None:
            room, number = self.size, self.opened
            self.opened += 1
        else:
            number = self.by_room[room].pop()
            self._count(room, -1)
        if room > length:
            self.by_room[room - length].append(number)
            self._count(room - length, 1)
        return number, self.size - room


def _pack(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        open_ = OpenSequences(size)
        for batch in batches:
            places = [open_.place(length) for length in batch.column("length").to_pylist()]
            number, offset = zip(*places, strict=True) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + n for n in number], pa.int64()), pa.array(offset, pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, start (its document's ids before it), length,
    doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    pieces = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_cut_into_pieces(definition, size), pieces)
        .repartition("doc_id", "start")
        .sortWithinPartitions(F.desc("length"), "doc_id", "start")
        .mapInArrow(_pack(size), f"{pieces}, sequence_id long, offset long")
    )


def _report(packed: DataFrame) -> DataFrame:
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return _report(pack_documents(read_table(spark, data_dir, "documents"), _tokenizer_path(tokenizer_dir)))


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed token ids of the given documents."""
    return pack_documents(docs, _tokenizer_path(None))
