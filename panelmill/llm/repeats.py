"""Removal of passages that an earlier document already holds.

A window is 20 consecutive words of one text. Every word covered by a window
that also starts earlier (in a smaller doc_id, or earlier in the same text) is
removed. Windows are judged on the texts as they came.

Finding repeats by recompression
--------------------------------
Words are 64-bit names. One round names runs of an equal word; further rounds
split the names into two halves by a hash bit and give each neighbouring pair
(first half, second half) a new name. A name depends on content alone, so equal
passages get equal names inside, in any document and any task. For each symbol
the rounds also track which words decided that it came about. A window is
represented by its highest symbol that was decided by words of the window, so
equal windows always have equal representatives.

1. The representatives' names are counted over the corpus. A window whose
   representative is unique is unique.
2. The shared names go to all tasks as a bit filter of at most 16 MB. If it
   fills up, more windows are checked; none is missed.
3. The windows left are verified by a hash of their 20 words. Each task keeps
   the first of equal windows in its batch and sends only that one on, so a
   passage found everywhere costs one row per batch.

Rules for odd rows: null texts count as empty; texts under 20 words are never
changed; rows with one and the same doc_id count as one document and do not
repeat each other; rows without a doc_id stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.wordstream import WordBlock, mix, window_names, word_blocks
from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

WINDOW = 20
ROUNDS = 7
FILTER_BITS = 1 << 27
BATCH_WINDOWS = 1_000_000
GROUP_WINDOWS = 2_000_000
_SPAN_COLUMNS = "doc_id long, start int, length int"


def _name_runs(name, low, high):
    """Merge runs of an equal symbol into one symbol per run."""
    head = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
    length = np.diff(np.concatenate([head, [len(name)]]))
    before, after = np.maximum(head - 1, 0), np.minimum(head + length, len(name) - 1)
    merged = np.where(length > 1, mix(name[head] + length.astype(np.uint64)), name[head])
    return merged, low[before], high[after]


def _name_pairs(name, low, high, step):
    """Merge neighbours of which the left is in one half of the alphabet and
    the right in the other."""
    left = (mix(name + np.uint64(step)) >> np.uint64(63)).astype(bool)
    joins = np.concatenate([left[:-1] & ~left[1:], [False]])
    joined = np.concatenate([[False], joins[:-1]])
    k = np.flatnonzero(~joined)
    after, before = np.minimum(k + 1, len(name) - 1), np.maximum(k - 1, 0)
    merged = np.where(joins[k], mix(name[k] * np.uint64(3) + name[after]), name[k])
    return merged, np.where(left[k], low[k], low[before]), np.where(left[k], high[after], high[k])


def represent_windows(block: WordBlock, names: np.ndarray, width: int = WINDOW, rounds: int = ROUNDS):
    """First word of every window of a block; its representative's name and place."""
    text = block.text_of_word()
    first = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :]) if len(text) >= width else np.zeros(0, int)
    if not len(first):
        return first, np.zeros(0, np.uint64), first
    place = np.arange(len(text)) + text + 1  # a separator stands before and after each text
    name = np.arange(len(text) + block.n_rows + 1, dtype=np.uint64)
    name[place] = names
    at = np.arange(len(name))
    levels = [(name, at, at + 1)]
    levels.append(_name_runs(*levels[0]))
    for step in range(1, rounds + 1):
        levels.append(_name_pairs(*levels[-1], step))
    key, where = np.zeros(len(first), np.uint64), np.zeros(len(first), np.int64)
    open_, start = np.arange(len(first)), place[first]
    for depth in range(len(levels) - 1, -1, -1):
        name, low, high = levels[depth]
        ahead = np.concatenate([[0], np.cumsum(np.bincount(low, minlength=len(at)))])
        j = ahead[start[open_]]
        found = high[np.minimum(j, len(high) - 1)] <= start[open_] + width
        found &= j < len(high)
        key[open_[found]] = name[j[found]] + np.uint64(depth)
        where[open_[found]] = j[found] * len(levels) + depth
        open_ = open_[~found]
        if not len(open_):
            break
    return first, key, where


def _count_names(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(0)):
                _, key, where = represent_windows(block, block.names(), width)
                if len(key):
                    # Neighbouring windows mostly share one representative.
                    names, times = np.unique(key[np.concatenate([[True], where[1:] != where[:-1]])], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(times)], ["name", "n"])

    return run


def _filter_places(names: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(bits - 1)
    return (names & mask).astype(np.int64), ((names >> np.uint64(32)) & mask).astype(np.int64)


def _shared_filter(shared: DataFrame, n_shared: int) -> np.ndarray:
    """A Bloom filter of the shared names with about 8 bits each, up to FILTER_BITS."""
    bits = min(FILTER_BITS, max(1 << 12, 1 << (8 * n_shared - 1).bit_length()))
    mask = F.lit(bits - 1)
    places = shared.select(
        F.explode(F.array(F.col("name").bitwiseAND(mask), F.shiftrightunsigned("name", 32).bitwiseAND(mask))).alias("bit")
    )
    bytes_ = places.groupBy(F.shiftright("bit", 3).cast("int").alias("at")).agg(
        F.expr("bit_or(shiftleft(1, cast(bit & 7 as int)))").cast("short").alias("value")
    )
    filled = np.zeros(bits // 8, np.uint8)
    table = bytes_.toArrow()
    filled[table.column("at").to_numpy()] = table.column("value").to_numpy().astype(np.uint8)
    return filled


def _spans(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive starts: document, first start, length; input sorted."""
    if not len(doc):
        return doc, start, start
    head = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]))
    return doc[head], start[head], np.diff(np.concatenate([head, [len(doc)]]))


def _later_equals(name: np.ndarray, doc: np.ndarray, start: np.ndarray):
    """True for each window that also starts earlier; and the windows' order."""
    order = np.lexsort((start, doc, name))
    name, doc, start = name[order], doc[order], start[order]
    head = np.concatenate([[True], name[1:] != name[:-1]])
    first = np.flatnonzero(head)[np.cumsum(head) - 1]
    later = np.empty(len(order), bool)
    later[order] = (doc != doc[first]) | (start != start[first])
    return later


_BUNDLE = "group_no int, doc binary, start binary, length binary, name binary"


def _bundle(group, name, doc, start):
    doc_, start_, length_ = _spans(doc, start)
    return (
        group, doc_.astype(np.int64).tobytes(), start_.astype(np.int32).tobytes(), length_.astype(np.int32).tobytes(),
        None if name is None else name.tobytes(),
    )


def _send_windows(width: int, filled, groups: int):
    """Emit the batch's candidate windows by group, and those already known to
    repeat an earlier one of the batch."""

    def flush(parts):
        key, name, doc, start = (np.concatenate(x) for x in zip(*parts, strict=True))
        later = _later_equals(name, doc, start)
        order = np.lexsort((start, doc))
        rows = []
        known = order[later[order]]
        if len(known):
            rows.append(_bundle(int(doc[known[0]] % groups), None, doc[known], start[known]))
        order = order[~later[order]]
        group = (mix(key[order]) % np.uint64(groups)).astype(np.int64)
        by_group = np.argsort(group, kind="stable")
        order, group = order[by_group], group[by_group]
        cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else []
        for lo, hi in zip(cuts, cuts[1:], strict=False):
            part = order[lo:hi]
            rows.append(_bundle(int(group[lo]), name[part], doc[part], start[part]))
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["group_no", "doc", "start", "length", "name"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = filled.value
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1)):
                names = block.names()
                first, key, _ = represent_windows(block, names, width)
                one, two = _filter_places(key, len(shared) * 8)
                hit = (shared[one >> 3] >> (one & 7)) & (shared[two >> 3] >> (two & 7)) & 1 == 1
                first, key = first[hit], key[hit]
                if not len(first):
                    continue
                text = np.searchsorted(block.bounds, first, side="right") - 1
                parts.append(
                    (key, window_names(names, width)[first], ids[text + block.first_row], (first - block.bounds[text]).astype(np.int64))
                )
                held += len(first)
                if held >= BATCH_WINDOWS:
                    yield flush(parts)
                    parts, held = [], 0
        if parts:
            yield flush(parts)

    return run


def _repeated_spans(group: pd.DataFrame) -> pd.DataFrame:
    """Windows of one group that start earlier elsewhere, as spans of starts."""

    def unpack(rows, kind, column):
        return np.frombuffer(b"".join(rows[column]), kind)

    def starts(rows):
        length = unpack(rows, np.int32, "length")
        inner = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        return np.repeat(unpack(rows, np.int64, "doc"), length), np.repeat(unpack(rows, np.int32, "start"), length) + inner

    known = group[group["name"].isna()]
    out = [tuple(unpack(known, k, c) for k, c in ((np.int64, "doc"), (np.int32, "start"), (np.int32, "length")))]
    sent = group[group["name"].notna()]
    if len(sent):
        doc, start = starts(sent)
        later = _later_equals(unpack(sent, np.uint64, "name"), doc, start)
        doc, start = doc[later], start[later]
        order = np.lexsort((start, doc))
        out.append(_spans(doc[order], start[order]))
    doc, start, length = (np.concatenate(x) for x in zip(*out, strict=True))
    return pd.DataFrame({"doc_id": doc, "start": start.astype(np.int32), "length": length.astype(np.int32)})


def repeated_windows(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Spans of repeated windows: doc_id, first start and number of starts."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.where("doc_id is not null and text is not null")
    names = texts.select("text").mapInArrow(_count_names(width), "name long, n long")
    shared = materialize(
        names.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1"), run_dir(docs.sparkSession, "repeats")
    )
    n_shared, places = shared.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    filled = docs.sparkSession.sparkContext.broadcast(_shared_filter(shared, max(1, n_shared)))
    groups = int(max(1, -(-places * width // 4 // GROUP_WINDOWS)))
    return (
        texts.mapInArrow(_send_windows(width, filled, groups), _BUNDLE)
        .groupBy("group_no")
        .applyInPandas(_repeated_spans, _SPAN_COLUMNS)
    )


def _cut(width: int, single_space: bool):
    """Drop the words covered by the spans and put the text together again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, text, spans = batch.columns
            for block in word_blocks(text):
                edge = np.zeros(len(block.start) + 1, np.int64)
                here = spans.slice(block.first_row, block.n_rows)
                flat = here.flatten()
                if len(flat):
                    count = np.diff(np.concatenate([[0], np.cumsum([len(x) if x is not None else 0 for x in here.to_pylist()])]))
                    begin = np.repeat(block.bounds[:-1], count) + flat.field("start").to_numpy()
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, begin + flat.field("length").to_numpy() + width - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                start, end = block.start[~gone], block.end[~gone]
                step = np.zeros(len(block.data) + 2, np.int8)
                np.add.at(step, start, 1)
                np.add.at(step, end + 1, -1)
                keep = np.cumsum(step[:-2], dtype=np.int8) > 0
                data = block.data
                if single_space:
                    data = data.copy()
                    data[end] = 32
                out, upto = data[keep].tobytes(), np.concatenate([[0], np.cumsum(keep)])[block.text_bounds]
                kept = [out[a : max(a, b - 1)] for a, b in zip(upto, upto[1:], strict=False)]
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.bounds])
                yield pa.RecordBatch.from_arrays(
                    [
                        row.slice(block.first_row, block.n_rows), pa.array(kept, pa.binary()).cast(pa.string()),
                        pa.array(np.diff(block.bounds).astype(np.int64)), pa.array(removed.astype(np.int64)),
                    ],
                    ["row", "kept_text", "words", "removed"],
                )

    return run


def cut_repeats(docs: DataFrame, width: int = WINDOW, single_space: bool = False) -> DataFrame:
    """Texts without repeated passages.

    Columns: ``row`` (a struct of all input columns but the text),
    ``kept_text``, ``words`` (before) and ``removed``. Between kept words stands
    one white-space character: the one that followed the left word, or always a
    space with ``single_space``.
    """
    spans = (
        repeated_windows(docs, width)
        .groupBy(F.col("doc_id").alias("spans_of"))
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    others = [docs[c] for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"))
    kinds = rows.schema["row"].dataType.simpleString()
    return (
        rows.join(spans, F.col("row.doc_id").cast("long") == F.col("spans_of"), "left")
        .select("row", "text", "spans")
        .mapInArrow(_cut(width, single_space), f"row {kinds}, kept_text string, words long, removed long")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed and a hash of the text that is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, single_space=True).select(
        F.col("row.doc_id").alias("doc_id"),
        F.col("words").alias("n_words"),
        F.col("removed").alias("n_removed"),
        F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"),
    )


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with repeated passages cut out; texts without any stay as they are."""
    whole = docs.withColumn("text", F.col("text")).select("*", F.col("text").alias("__whole"))
    cut = cut_repeats(whole)
    columns = [
        F.when(F.col("removed") > 0, F.col("kept_text")).otherwise(F.col("row.__whole")).alias("text")
        if c == "text" else F.col("row").getField(c).alias(c)
        for c in docs.columns
    ]
    return cut.select(*columns)
