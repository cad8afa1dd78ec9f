"""Near-duplicate texts: a similarity join on word n-grams.

Two texts are linked if the Jaccard similarity of their sets of five-word
n-grams is at least 0.8. Candidates come from MinHash bands; every candidate
pair is then checked on the full n-gram sets, so no link is ever guessed.

Rules for odd rows: words are compared as they stand; a text of one to four
words has one n-gram, all of its words; a null text or one without words links
with nothing; rows without a doc_id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.components import connected_components, linked_classes
from panelmill.llm.copies import mark_copies
from panelmill.llm.wordstream import mix, window_names, word_blocks
from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999
MAX_HASHES = 72
# A group of candidates beyond this many texts or words is compared in parts.
PART_TEXTS = 256
PART_WORDS = 2_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the most rows (fewest false candidates) with
    which a pair of the given similarity shares a band with probability
    ``recall`` and that need at most ``max_hashes`` hashes."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("this recall needs more hashes than max_hashes")
    return best


def ngram_sets(block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a word block and the index of each one's text."""
    names, text, counts = block.names(), block.text_of_word(), np.diff(block.bounds)
    grams = window_names(names, width)
    inside = text[: len(grams)] == text[width - 1 :] if len(grams) else np.zeros(0, bool)
    grams, owner = grams[inside], text[: len(grams)][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.array(
            [int(window_names(names[block.bounds[i] : block.bounds[i + 1]], int(counts[i]))[0]) for i in short], np.uint64
        )
        grams, owner = np.concatenate([grams, whole ^ np.uint64(1)]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        grams, owner = grams[order], owner[order]
    return grams, owner


def _band_hashes(bands: int, rows: int, width: int):
    factors = np.random.default_rng(5).integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in word_blocks(batch.column(1)):
                grams, owner = ngram_sets(block, width)
                if not len(grams):
                    continue
                first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
                held = owner[first]
                out = np.zeros((bands, len(first)), np.uint64)
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat(grams * factor, first)
                    out[k // rows] = mix(out[k // rows] * np.uint64(31) + least + np.uint64(k + 1))
                flat = pa.array(out.T.reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(held + block.first_row)),
                        pa.array(np.diff(block.bounds)[held].astype(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * bands), flat),
                    ],
                    ["doc_id", "n_words", "bands"],
                )

    return run


def _compare(
    ids: np.ndarray, part: np.ndarray, across: bool, copies: np.ndarray, texts: pd.Series, width: int, similarity: float
):
    """Links among the texts of one group; ``across``: only those between two parts.

    Returns links counted per text (copies included) and each text's smallest
    linked text, directly or over others of this group.
    """
    grams, owner = [], []
    for block in word_blocks(pa.array(texts, pa.large_string())):
        g, o = ngram_sets(block, width)
        grams.append(g)
        owner.append(o + block.first_row)
    gram, owner, m = np.concatenate(grams), np.concatenate(owner), len(ids)
    order = np.lexsort((owner, gram))
    gram, owner = gram[order], owner[order]
    fresh = np.concatenate([[True], (gram[1:] != gram[:-1]) | (owner[1:] != owner[:-1])])
    gram, owner = gram[fresh], owner[fresh]
    size = np.bincount(owner, minlength=m).astype(np.float64)
    column = np.cumsum(np.concatenate([[0], gram[1:] != gram[:-1]]))
    held_by = np.bincount(column)
    shared = held_by[column] > 1
    owner, column = owner[shared], np.cumsum(np.concatenate([[0], np.diff(column[shared]) != 0]))[: shared.sum()]
    both = np.zeros((m, m))
    step = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 1 + step, step))
    for k in range(len(edges) - 1):
        has = np.zeros((m, step), np.float32)
        has[owner[edges[k] : edges[k + 1]], column[edges[k] : edges[k + 1]] - k * step] = 1
        both += has @ has.T
    union = size[:, None] + size[None, :] - both
    linked = both >= similarity * union - 1e-9
    np.fill_diagonal(linked, False)
    if across:
        linked &= part[:, None] != part[None, :]
    label = ids.copy()
    while True:
        low = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (low == label).all():
            return linked @ copies, label
        label = low


def _verify(width: int, similarity: float):
    """Read texts sorted by group and compare each group's texts."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def checked(group: pd.DataFrame) -> pd.DataFrame:
            ids = group["doc_id"].to_numpy(np.int64)
            # One of two parts can be without texts, so the texts at hand don't tell.
            across = bool(group["low_part"].iat[0] != group["high_part"].iat[0])
            links, label = _compare(
                ids, group["part"].to_numpy(), across, group["copies"].to_numpy(np.int64), group["text"], width, similarity
            )
            return pd.DataFrame({"doc_id": ids, "links": links.astype(np.int64), "linked_to": label})

        held: list[pd.DataFrame] = []
        key = None
        for frame in frames:
            keys = list(zip(frame["candidate_group"], frame["low_part"], frame["high_part"], strict=True))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            done = []
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                if hi == lo:
                    continue
                if held and keys[lo] != key:
                    done.append(checked(pd.concat(held, ignore_index=True)))
                    held = []
                key = keys[lo]
                held.append(frame.iloc[lo:hi])
            if done:
                yield pd.concat(done, ignore_index=True)
        if held:
            yield checked(pd.concat(held, ignore_index=True))

    return run


def near_duplicate_classes(
    docs: DataFrame,
    width: int = NGRAM,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """One row per doc_id: ``class_id``, the smallest doc_id reachable by
    links; ``n_links``, how many other documents it is linked with directly;
    ``kept``, true for one document of each class.

    Equal texts are joined first and stand as one text with a count. Bands then
    link each text with the smallest one of every bucket, never with all of
    it; texts connected that way form a candidate group. A group's full n-gram
    sets are compared in one task, or part by part if it is large.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null")
    has_word = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    keyed = texts.select("doc_id", F.when(has_word, F.unhex(F.md5("text"))).alias("key"))
    copies = materialize(mark_copies(keyed, "doc_id", "key"), f"{folder}/copies")
    first = copies.where("doc_id = first_id")

    bands, rows = choose_bands(similarity, recall, max_hashes)
    signed = texts.mapInArrow(_band_hashes(bands, rows, width), "doc_id long, n_words long, bands array<long>")
    signed = materialize(
        signed.join(first.select("doc_id", "copies"), "doc_id"), f"{folder}/signatures"
    )
    bucket = signed.select("doc_id", F.explode("bands").alias("bucket"))
    low = bucket.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    candidates = connected_components(
        bucket.join(low.select("bucket", "low"), "bucket").where("doc_id > low").select("doc_id", "low")
    ).withColumnRenamed("component", "candidate_group")

    members = candidates.join(
        signed.select(F.col("doc_id").alias("node"), "n_words", "copies"), "node"
    )
    sizes = members.groupBy("candidate_group").agg(F.count("*").alias("n"), F.sum("n_words").alias("w"))
    sizes = sizes.select(
        "candidate_group", F.ceil(F.greatest(F.col("n") / PART_TEXTS, F.col("w") / PART_WORDS)).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = materialize(
        members.join(sizes, "candidate_group")
        .select(F.col("node").alias("doc_id"), "candidate_group", "copies", part.alias("part"), "parts"),
        f"{folder}/members",
    )
    paired = (
        texts.join(members, "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low_part", F.least("part", "other"))
        .withColumn("high_part", F.greatest("part", "other"))
        .drop("other", "parts")
    )
    checked = materialize(
        paired.repartition("candidate_group", "low_part", "high_part")
        .sortWithinPartitions("candidate_group", "low_part", "high_part", "doc_id")
        .mapInPandas(_verify(width, similarity), "doc_id long, links long, linked_to long"),
        f"{folder}/links",
    )
    return linked_classes(copies, checked, "doc_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that repeat one with a smaller doc_id."""
    repeats = near_duplicate_classes(docs).where("not kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)
