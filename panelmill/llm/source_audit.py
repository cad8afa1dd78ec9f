"""How far each source's vocabulary departs from the other sources of its language.

One translate table lower-cases A to Z and blanks every other ASCII byte, so a
text becomes terms by ``bytes.translate`` and ``bytes.split``; letters outside
ASCII stay as they are. A Counter per document gives how often a term occurs and
in how many documents. Tasks add these up per language and source before
anything is shuffled, so a source with a third of all texts is as cheap as any.

A language keeps the terms found in at least ``min_docs`` of its documents. A
source gives each kept term a smoothed share in billionths, an absent term
included. Two sources are compared by the sum over all kept terms of
(p - q)^2 / q; a source is compared with its language term by term, which names
the terms it overuses. All of it is whole-number arithmetic.

Rules for odd rows: a null text, lang or source counts as empty text; an empty
text makes its source occur, but adds no terms; every row counts, repeated or not.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
# Distinct terms a task holds before it hands its counts on.
HELD_TERMS = 400_000
# Counts compared in one task, and cells of its source x term table at a time.
BLOCK_ROWS = 400_000
TABLE_CELLS = 2_000_000

_UPPER = bytes(range(0x41, 0x5B))
_OTHER = bytes(b for b in range(0x80) if not chr(b).isalpha())
_FOLD = bytes.maketrans(_UPPER + _OTHER, _UPPER.lower() + b" " * len(_OTHER))


def split_terms(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term counts per language and source. Each group also gets a row without a term."""

    def table(tallies):
        for (lang, source), (found, docs) in tallies.items():
            terms = [None, *found]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()),
                "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()),
                "n": pa.array([0, *found.values()], pa.int64()),
                "docs": pa.array([0, *(docs[t] for t in found)], pa.int64()),
            })

    tallies, held = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            found, docs = tallies[lang, source]
            held -= len(found)
            of_document = Counter(split_terms(text))
            found.update(of_document)
            docs.update(of_document.keys())
            held += len(found)
            if held > HELD_TERMS:
                yield from table(tallies)
                tallies.clear()
                held = 0
    yield from table(tallies)


def count_terms(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: occurrences ``n`` and documents ``docs``. One row
    with a null term stands for each group."""
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    rows = rows.withColumn("text", F.col("text").cast("binary"))
    parts = rows.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
    return parts.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: str, total: str) -> str:
    """Smoothed share in billionths; exact for any count, null without kept terms."""
    return f"if(n_terms = 0, null, 1 + (cast({count} + 1 as decimal(20, 0)) * {SCALE}) div ({total} + n_terms))"


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q})) div {q}"


def _compare_block(block: pa.Table) -> pa.Table:
    """Sum of squared differences over the block's terms for each ordered pair of
    sources. A row without a term holds the share of a term its source lacks."""
    names = block["source"].combine_chunks().dictionary_encode()
    terms = block["term"].combine_chunks().dictionary_encode()
    source, share = names.indices.to_numpy(), block["p"].to_numpy()
    term = terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    n_sources, n_terms = len(names.dictionary), len(terms.dictionary)
    absent = np.zeros(n_sources, np.int64)
    absent[source[term < 0]] = share[term < 0] if n_terms else 0
    total = np.zeros((n_sources, n_sources), np.int64)
    order = np.argsort(term, kind="stable")
    source, share, term = source[order], share[order], term[order]
    width = max(1, TABLE_CELLS // n_sources)
    for first in range(0, n_terms, width):
        low, high = np.searchsorted(term, [first, first + width])
        p = np.repeat(absent[:, None], min(width, n_terms - first), axis=1)
        p[source[low:high], term[low:high] - first] = share[low:high]
        for k in range(n_sources):
            total[k] += ((p[k] - p) ** 2 // p).sum(axis=1)
    one, other = np.nonzero(~np.eye(n_sources, dtype=bool))
    return pa.table({
        "lang": pa.repeat(block["lang"][0], len(one)),
        "source": names.dictionary.take(pa.array(one)),
        "item": names.dictionary.take(pa.array(other)),
        "value": total[one, other],
    })


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows of (lang, source, part, item, value, rank).

    Part ``pair`` holds every other source of the language and the distance to
    it; part ``term`` the ``top_terms`` terms that the source overuses most. Rank
    runs from 1 within a source and part, largest value first, ties by item.
    """
    folder = run_dir(docs.sparkSession, "source_audit")
    counts = materialize(count_terms(docs), f"{folder}/counts")
    of_term = Window.partitionBy("lang", "term")
    kept = materialize(
        counts.where("term is not null")
        .select(
            "lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs"),
            (F.min("source").over(of_term) == F.col("source")).cast("long").alias("is_first"),
        )
        .where(F.col("lang_docs") >= min_docs)
        .drop("lang_docs"),
        f"{folder}/kept",
    )
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("is_first").alias("firsts"), F.count("*").alias("rows"))
    of_lang = Window.partitionBy("lang")
    groups = counts.where("term is null").select("lang", "source").join(sums, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("n", F.lit(0)).alias("total"), F.coalesce(F.sum("n").over(of_lang), F.lit(0)).alias("lang_total"),
        F.coalesce(F.sum("firsts").over(of_lang), F.lit(0)).alias("n_terms"),
        F.expr(f"1 + coalesce(sum(rows) over (partition by lang), 0) div {BLOCK_ROWS}").alias("blocks"),
    )
    groups = materialize(groups, f"{folder}/groups")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "blocks", F.expr(_share("n", "total")).alias("p"), F.expr(_share("lang_n", "lang_total")).alias("q")
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    overused = (
        shares.where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .where(F.col("rank") <= top_terms)
    )
    # Every block of terms sees every source of the language.
    absent = groups.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.expr(_share("0", "total")).alias("p"),
        F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"),
    )
    pairs = (
        shares.select("lang", "source", "term", "p", F.expr("pmod(xxhash64(term), blocks)").alias("block"))
        .unionByName(absent)
        .groupBy("lang", "block")
        .applyInArrow(_compare_block, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
        .withColumn("rank", F.row_number().over(by_value))
    )
    return pairs.unionByName(overused)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return compare_sources(read_table(spark, data_dir, "documents"))
