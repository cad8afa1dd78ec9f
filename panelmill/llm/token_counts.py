"""Token counts under a unigram model of a subword vocabulary.

A word's count is the number of pieces in its most probable segmentation. A
piece's probability falls with its place in the vocabulary, which lists pieces
by how early they were merged: p is proportional to 1 / place. The vocabulary itself
holds no probabilities, so counts are close to those of its own merge rules, not equal.

White space counts. A text is cut before each run of spaces, which belongs to the
word after it, as in the vocabulary; line breaks and tabs are characters like others.

The distinct words of a batch form a trie. It is walked depth first, and the
best score of each prefix is computed once for all words below it; the counts
at word ends are kept. Sorted words are such a walk: a word starts from the
scores of the prefix it shares with the one before.

Rules for odd rows: null texts count as empty; empty texts have no tokens; every row
gives one row. Characters outside the vocabulary count one token per byte.
"""

from __future__ import annotations

import gc
import math
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
CACHED_WORDS = 300_000
ROWS_AT_ONCE = 1000
_SPACED = re.compile(" +[^ ]*")


def read_pieces(path: str) -> dict[str, float]:
    """Pieces of a vocabulary file with their log probabilities."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    # Longer pieces come first in merge order; single characters close the list.
    total = math.log(sum(1 / n for n in range(1, len(pieces) + 1)))
    return {piece: -math.log(place) - total for place, piece in enumerate(pieces, 1)}


class PrefixScores:
    """Best segmentation of words, sharing the work on common prefixes."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces))
        self.byte_score = min(pieces.values()) - 1

    def counts(self, words: list[str]) -> dict[str, int]:
        """Number of tokens of each word."""
        found, before = {}, ""
        score, tokens = [0.0], [0]
        get, longest = self.pieces.get, self.longest
        for word in sorted(words):
            shared = len(os.path.commonprefix((before, word)))
            del score[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                width = len(word[end - 1].encode())
                best, count = score[end - 1] + width * self.byte_score, tokens[end - 1] + width
                for begin in range(max(0, end - longest), end):
                    piece = get(word[begin:end])
                    if piece is not None:
                        total = score[begin] + piece
                        if total > best or (total == best and tokens[begin] + 1 < count):
                            best, count = total, tokens[begin] + 1
                score.append(best)
                tokens.append(count)
            found[word] = tokens[len(word)]
            before = word
        return found


def pre_tokens(text: str) -> list[str]:
    """Parts of a text, each without the space that leads it."""
    if not text:
        return []
    if text[0] != " " and "  " not in text:
        return text.split(" ")
    return [part[1:] for part in _SPACED.findall(" " + text)]


def _count(pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = PrefixScores(pieces.value)
        # Words and tokens of a part in one number, so that one sum adds up both.
        cache: dict[str, int] = {}
        gc.disable()  # nothing here forms reference cycles, and collections would walk the whole cache
        try:
            for batch in batches:
                for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(lo, ROWS_AT_ONCE)
                    texts = [pre_tokens(text or "") for text in part.column(1).to_pylist()]
                    if len(cache) > CACHED_WORDS:
                        cache.clear()
                    new = {WORD_START + word.replace(" ", WORD_START): word for words in texts for word in words if word not in cache}
                    for written, n in scores.counts(list(new)).items():
                        cache[new[written]] = len(new[written].split()) << 40 | n
                    sums = [sum(map(cache.__getitem__, words)) for words in texts]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array([n >> 40 for n in sums], pa.int64()), pa.array([n & (1 << 40) - 1 for n in sums], pa.int64())],
                        ["doc_id", "n_words", "n_tokens"],
                    )
        finally:
            gc.enable()

    return run


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Words and tokens of every text: doc_id, n_words, n_tokens."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary_path))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _count(pieces), "doc_id long, n_words long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), path)
