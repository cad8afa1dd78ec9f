"""Quality rules for web text, in Spark SQL alone.

A text first has to pass simple rules on length and repetition. What passes is
judged by a log-likelihood ratio: are its hashed words and word pairs more
likely under trusted texts or under the raw corpus? The ratio is divided by the
number of n-grams, so long and short texts compare, and a fixed threshold
decides on every document alike.

Counts of the raw corpus cover all documents. Trusted texts and the threshold
come from labelled documents, at most ``label_limit`` of them, taken by a hash
of their ids. One half of them gives the trusted counts, the other half the
threshold, since texts score higher against counts they are part of. Without labelled texts of both kinds only the simple rules apply.

Rules for odd rows: a null text has no words and fails; each row is judged by
itself, repeated or not; rows without a doc_id are judged too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

SPACE = r"[\x20\x09-\x0D]+"
BUCKETS = 1 << 16
LABEL_LIMIT = 20_000
SMOOTHING = 1.0


def _with_words(docs: DataFrame) -> DataFrame:
    """Add ``words`` and their hashes ``names``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("words", F.array_remove(F.split(text, SPACE), "")).withColumn(
        "names", F.expr("transform(words, w -> xxhash64(w))")
    )


def _grams(buckets: int) -> str:
    """Buckets of a text's words and word pairs. ``names`` is read three times,
    which keeps Spark from computing it anew for every word."""
    return f"""concat(transform(names, x -> cast(x & {buckets - 1} as int)),
        transform(slice(names, 2, greatest(size(names) - 1, 0)),
                  (x, i) -> cast(xxhash64(names[i], x) & {buckets - 1} as int)))"""


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log of its share in trusted texts over its share in all texts.

    ``trusted`` has the doc_ids of the trusted texts and must be small.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("is_trusted")).distinct()), "doc_id", "left"
    )
    counts = (
        _with_words(marked)
        .select("is_trusted", F.explode(F.expr(_grams(buckets))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("is_trusted").alias("t"))
        .collect()
    )
    n_all, n_trusted = (sum(row[k] for row in counts) + SMOOTHING * buckets for k in ("n", "t"))
    ratio = [math.log(n_all / n_trusted)] * buckets
    for row in counts:
        ratio[row["bucket"]] = math.log((row["t"] + SMOOTHING) / n_trusted) - math.log((row["n"] + SMOOTHING) / n_all)
    return ratio


def measure_texts(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add counts for the simple rules and ``score``, the log-likelihood ratio
    per n-gram (null for a text without words)."""
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    lines = "filter(split(coalesce(text, ''), '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')"
    # Three-word windows as hash and position in one number, so that sorting
    # brings equal windows together; a window repeats if a neighbour has its hash.
    measured = (
        _with_words(docs)
        .withColumn("lines", F.expr(lines))
        .withColumn("shift", F.expr("length(bin(size(names)))"))
        .withColumn(
            "windows",
            F.expr("transform(slice(names, 3, greatest(size(names) - 2, 0)), (x, i) -> xxhash64(names[i], names[i + 1], x))"),
        )
        .withColumn(
            "placed",
            F.expr(
                "if(size(array_distinct(windows)) = size(windows), cast(array() as array<bigint>),"
                " sort_array(transform(windows, (x, i) -> shiftleft(x, shift) | i)))"
            ),
        )
        .withColumn(
            "repeated",
            F.expr(
                "sort_array(transform(filter(placed, (x, i) -> shiftright(x, shift) = shiftright(get(placed, i - 1), shift)"
                " or shiftright(x, shift) = shiftright(get(placed, i + 1), shift)), x -> x & (shiftleft(1L, shift) - 1)))"
            ),
        )
    )
    return measured.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.expr("cast(length(coalesce(text, '')) - length(regexp_replace(coalesce(text, ''), '[#*$%&|<>]', '')) as long)").alias(
            "n_symbols"
        ),
        F.expr("cast(size(lines) - size(array_distinct(lines)) as long)").alias("n_dup_lines"),
        F.expr(
            "aggregate(transform(repeated, (p, i) -> least(3L, p - coalesce(get(repeated, i - 1), -3L))), 0L, (a, x) -> a + x)"
        ).alias("n_repeat_words"),
        (F.aggregate(F.expr(_grams(len(ratios))), F.lit(0.0), lambda a, b: a + F.get(table, b)) / (2 * F.size("names") - 1)).alias(
            "score"
        ),
    )


def choose_threshold(scored: list[tuple[float, bool]]) -> float | None:
    """The cut that separates good from bad labelled texts with the fewest
    errors, where losing a good text counts ten times; the middle of the gap."""
    scored = sorted(scored)
    if len({good for _, good in scored}) < 2:
        return None
    cost = best = sum(not good for _, good in scored)
    cut = scored[0][0] - 1
    for (score, good), (after, _) in zip(scored, scored[1:], strict=False):
        cost += 10 if good else -1
        if cost < best and after > score:
            best, cut = cost, (score + after) / 2
    return cut


def judge_documents(
    docs: DataFrame, labels: DataFrame, label_limit: int = LABEL_LIMIT, carried: Sequence[str] = ()
) -> DataFrame:
    """One row per document: doc_id, the measures, ``score``, ``base_failed`` and ``kept``.

    ``labels`` has doc_id and quality (1 good, 0 bad). Columns named in
    ``carried`` are passed through in a struct ``row``.
    """
    sample = materialize(
        labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(label_limit)
        .withColumn("for_threshold", F.expr("xxhash64(doc_id, 'fold') & 1 = 1")),
        run_dir(docs.sparkSession, "quality"),
    )
    row = [F.struct(*carried).alias("row")] if carried else []
    texts = docs.select("doc_id", "text", *row)
    ratios = log_ratios(texts, sample.where("quality = 1 and not for_threshold"))
    measured = materialize(measure_texts(texts, ratios).drop("text"), run_dir(docs.sparkSession, "quality"))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    judged = measured.withColumn("base_failed", failed)
    labelled = judged.where("not base_failed").join(F.broadcast(sample.where("for_threshold")), "doc_id").select("score", "quality").collect()
    threshold = choose_threshold([(row["score"], row["quality"] == 1) for row in labelled])
    above = F.lit(True) if threshold is None else F.col("score") > threshold
    return judged.withColumn("kept", ~F.col("base_failed") & above)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on all documents."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return judge_documents(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    judged = judge_documents(docs, read_table(spark, data_dir, "labels"), carried=docs.columns)
    return judged.where("kept").select("row.*")
