"""Token ids, packing and token counts against the tokenizer libraries."""

import os
import random
import zlib
from itertools import pairwise

import numpy as np
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelmill.llm import byte_pairs, packing, token_counts

PARTS = ["a", "B", " ", "  ", "\n", "\t", "é", "'s", "1", "!", "漢", "the", " of", "\x1c", "́", "\xa0", "😀", "İ", "\0", "aaaa", "<|endoftext|>"]


def odd_texts(n):
    rng = random.Random(1)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]
    return [None, "", " ", "ab" * 30_000, "word " * 9_000, *made, *made[:3]]


def test_byte_pairs_equal_the_library(text_table, tokenizer_dir):
    path = os.path.join(tokenizer_dir, byte_pairs.RANKS_FILE)
    library = tiktoken.Encoding(
        "test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={}
    )
    texts = odd_texts(2000)
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(text_table(enumerate(texts)), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_packing_keeps_every_id_once(text_table, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = odd_texts(500)
    rows = packing.pack_documents(text_table(enumerate(texts)), path, size=64).collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append((row.start, bytes(row.ids), row.doc_tokens))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID], np.uint32)
        assert b"".join(part for _, part, _ in sorted(pieces[doc_id])) == ids.tobytes()
        assert {total for *_, total in pieces[doc_id]} == {len(ids)}
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and sum(n for _, n in parts) <= 64
        assert all(a + n == b for (a, n), (b, _) in pairwise(parts))
    used = sum(row.length for row in rows)
    assert used > 0.95 * 64 * len(sequences)


def test_tightest_sequence_is_chosen():
    open_ = packing.OpenSequences(10)
    assert [open_.place(n) for n in (7, 6, 3, 4, 10, 1)] == [(0, 0), (1, 0), (0, 7), (1, 6), (2, 0), (3, 0)]


def test_report_hashes_ids(spark, small_dir, tokenizer_dir):
    row = packing.packed_documents(spark, small_dir).orderBy("doc_id", "start").first()
    text = spark.read.parquet(f"{small_dir}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    ids = Tokenizer.from_file(os.path.join(tokenizer_dir, packing.TOKENIZER_FILE)).encode(text, add_special_tokens=False).ids
    assert row.ids_crc32 == zlib.crc32(np.array([*ids, packing.END_ID], np.uint32)[: row.length].tobytes())


def test_token_counts_follow_the_best_segmentation(text_table, tokenizer_dir):
    pieces = {"▁": -3.0, "▁a": -2.0, "b": -2.5, "ab": -1.0, "▁ab": -2.2, "c": -4.0}
    scores = token_counts.PrefixScores(pieces)

    def brute(word):
        options = [(0.0, 0)] if not word else []
        for k in range(1, len(word) + 1):
            value = pieces.get(word[:k], scores.byte_score * len(word[:k].encode()) if k == 1 else None)
            if value is not None:
                total, n = brute(word[k:])
                options.append((total + value, n - (1 if word[:k] in pieces else len(word[0].encode()))))
        return max(options)

    words = ["▁" + w for w in ("a", "ab", "abab", "abc", "ba", "é", "cab", "abcabé")]
    assert scores.counts(words) == {word: -brute(word)[1] for word in words}
    path = os.path.join(tokenizer_dir, token_counts.VOCABULARY_FILE)
    rows = token_counts.count_tokens(text_table([(1, None), (2, ""), (3, "the the"), (3, "the the")]), path).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2)]


def test_white_space_counts_as_in_the_library(text_table, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.VOCABULARY_FILE)
    library = SentencePieceProcessor(model_file=path)
    texts = ["the  the", "the\nthe", " the", "the ", "\t\tthe", "", "   ", "the\n\nthe    ", "\n", "the\r\n the"]
    rows = token_counts.count_tokens(text_table(enumerate(texts)), path).collect()
    assert {row.doc_id: (row.n_words, row.n_tokens) for row in rows} == {
        k: (len(text.split()), len(library.encode(text))) for k, text in enumerate(texts)
    }


def test_counts_are_close_to_the_library(small_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_counts.VOCABULARY_FILE)
    counted = sum(row.n_tokens for row in token_counts.count_tokens(small_docs, path).collect())
    library = SentencePieceProcessor(model_file=path)
    expected = sum(len(library.encode(row.text or "")) for row in small_docs.select("text").collect())
    assert abs(counted - expected) < 0.02 * expected


def test_empty_tables(text_table, tokenizer_dir):
    empty = text_table([])
    at = lambda name: os.path.join(tokenizer_dir, name)
    assert byte_pairs.encode_texts(empty, at(byte_pairs.RANKS_FILE)).isEmpty()
    assert packing.pack_documents(empty, at(packing.TOKENIZER_FILE)).isEmpty()
    assert token_counts.count_tokens(empty, at(token_counts.VOCABULARY_FILE)).isEmpty()
