"""Byte-level BPE: texts to token ids and back.

All new words of a batch are encoded together. An inverted index leads from
each possible merge to the places in the word list where its two tokens stand
side by side. Merges are applied in rank order; each touches only the places
the index names and enters the new neighbours it creates. Words already seen
by a task come from a cache of bounded size.

Rules for odd rows: null texts count as empty and give no ids; every row gives
one row, repeated or not, whatever its doc_id.
"""

from __future__ import annotations

import base64
import gc
import heapq
import os
import re
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
_double_space = re.compile(r"\s\s").search
CACHED_CHUNKS = 400_000
ROWS_AT_ONCE = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes lists of distinct words by replaying the merges in rank order.

    A pair of tokens is keyed by both ids in one integer, so ids stay under 65,535.
    """

    gap = 0xFFFF

    def __init__(self, ranks: dict[bytes, int]):
        if max(ranks.values()) >= self.gap:
            raise ValueError("the vocabulary has too many tokens")
        self.ranks = ranks
        self.merged = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left << 16 | right] = rank
        single = [ranks[bytes([b])] for b in range(256)]
        self.single = np.array(single)
        self.byte_merges = np.array([[self.merged.get(left << 16 | right, -1) for right in single] for left in single])

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, packed as 32-bit integers."""
        found = [self.ranks.get(word) for word in words]
        cut = [word for word, whole in zip(words, found, strict=True) if whole is None]
        # All words stand in one list with a gap before, between and after them.
        size = np.fromiter(map(len, cut), np.int64, len(cut))
        first = 1 + np.cumsum(size + 1) - (size + 1)
        raw = np.frombuffer(b"".join(cut), np.uint8)
        at = np.arange(len(raw)) + np.repeat(np.arange(1, len(cut) + 1), size)
        start = np.full(len(raw) + len(cut) + 1, self.gap)
        start[at] = self.single[raw]
        ids = np.array(self._merge(start.tolist(), self._index(raw, at)))
        kept = (ids >= 0) & (ids != self.gap)
        packed, upto = ids[kept].astype(np.int32).tobytes(), 4 * np.concatenate([[0], np.cumsum(kept)])
        spans = zip(upto[first].tolist(), upto[first + size].tolist(), strict=True)
        return [packed[slice(*next(spans))] if whole is None else whole.to_bytes(4, sys.byteorder) for whole in found]

    def _index(self, raw: np.ndarray, at: np.ndarray) -> dict[int, list[int]]:
        """Where each possible merge of two bytes stands, by its rank."""
        rank = self.byte_merges[raw[:-1], raw[1:]]
        fits = (rank >= 0) & (np.diff(at) == 1)
        rank, at = rank[fits], at[:-1][fits]
        order = np.argsort(rank, kind="stable")
        ranks, bounds = np.unique(rank[order], return_index=True)
        at = at[order].tolist()
        return {r: at[lo:hi] for r, lo, hi in zip(ranks.tolist(), bounds.tolist(), [*bounds[1:].tolist(), len(at)], strict=True)}

    def _merge(self, token: list[int], places: dict[int, list[int]]) -> list[int]:
        """Apply all merges; a token that was merged into its left neighbour becomes -1."""
        merged = self.merged.get
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        queue = list(places)
        heapq.heapify(queue)
        push, pop = heapq.heappush, heapq.heappop
        while queue:
            rank = pop(queue)
            todo = places.pop(rank, None)
            if todo is None:
                continue
            todo.sort()
            done = 0
            for at in todo:
                done += 1
                left = token[at]
                if left < 0:
                    continue
                right = after[at]
                if merged(left << 16 | token[right]) != rank:
                    continue
                far, near = after[right], before[at]
                token[at], token[right], after[at], before[far] = rank, -1, far, at
                sooner = False
                for new, where in ((merged(token[near] << 16 | rank), near), (merged(rank << 16 | token[far]), at)):
                    if new is not None:
                        if new in places:
                            places[new].append(where)
                        else:
                            places[new] = [where]
                            push(queue, new)
                        sooner = sooner or new < rank
                if sooner and done < len(todo):
                    # A merge of lower rank has become possible; it comes first.
                    places[rank] = todo[done:] + places.get(rank, [])
                    push(queue, rank)
                    break
        return token


def _chunks(text: str) -> list[str]:
    """Cut a text before single spaces and around single line ends.

    The default pattern never matches over such a cut, so equal chunks have
    equal ids. A text with two white-space characters in a row stays whole.
    """
    if "\0" in text or _double_space(text):
        return [text]
    return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


def _encode(ranks, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, find = MergeReplay(ranks.value), regex.compile(pattern).findall
        cut = _chunks if pattern == SPLIT_PATTERN else lambda text: [text]
        cache: dict[str, bytes] = {}
        gc.disable()  # nothing here forms reference cycles, and collections would walk the whole cache
        try:
            for batch in batches:
                for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(lo, ROWS_AT_ONCE)
                    texts = [cut(text or "") for text in part.column(1).to_pylist()]
                    if len(cache) > CACHED_CHUNKS:
                        cache.clear()
                    new = {chunk: find(chunk) for chunk in set(chain.from_iterable(texts)).difference(cache)}
                    words = list(set(chain.from_iterable(new.values())))
                    known = dict(zip(words, replay.encode([word.encode() for word in words]), strict=True))
                    cache.update((chunk, b"".join(map(known.__getitem__, words))) for chunk, words in new.items())
                    ids = [b"".join(map(cache.__getitem__, chunks)) for chunks in texts]
                    bounds = np.cumsum([0, *map(len, ids)]) // 4
                    flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)], ["doc_id", "ids"]
                    )
        finally:
            gc.enable()

    return run


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: doc_id, ids."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _encode(ranks, pattern), "doc_id long, ids array<int>"
    )


def _decode(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(ranks.value.values()) + 1)
        for token, rank in ranks.value.items():
            tokens[rank] = token
        data = np.frombuffer(b"".join(tokens), np.uint8)
        size = np.array([len(token) for token in tokens])
        start = np.cumsum(size) - size
        for batch in batches:
            for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(lo, ROWS_AT_ONCE)
                column = part.column(1)
                ids = column.flatten().to_numpy()
                length = size[ids]
                upto = np.concatenate([[0], np.cumsum(length)])
                out = data[np.repeat(start[ids] - upto[:-1], length) + np.arange(upto[-1])]
                counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
                bounds = upto[np.concatenate([[0], np.cumsum(counts)])]
                texts = pa.Array.from_buffers(
                    pa.binary(), part.num_rows, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)]
                )
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "decoded"])

    return run


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes that token ids stand for: doc_id, ids, decoded."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), "doc_id long, ids array<int>, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Round trip of all documents: token counts and hashes of ids and decoded bytes."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    both = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks_path), ranks_path)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), " "), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
