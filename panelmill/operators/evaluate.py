"""Model evaluation: scores, likelihoods, histograms and ROC analysis.

Everything here works on row-level DataFrames with Spark expressions; the
only values brought to the driver are per-group statistics (a few per
class or per score bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmill.sources.workspace import materialize, run_dir

# Probability clipping of the Bernoulli log-likelihood.
EPS = 1e-15


def log_likelihood(scores: DataFrame, y: str = "policy_binary", prob: str = "probability") -> DataFrame:
    """n and the Bernoulli log-likelihood with probabilities clipped to [EPS, 1 - EPS]."""
    p = F.least(F.greatest(F.col(prob), F.lit(EPS)), F.lit(1.0 - EPS))
    term = F.col(y) * F.log(p) + (1 - F.col(y)) * F.log1p(-p)
    return scores.agg(F.count(F.lit(1)).cast("long").alias("n"), F.sum(term).alias("log_likelihood"))


def density_histogram(values: DataFrame, bins: int, group_cols=("variable", "class"), value: str = "value") -> DataFrame:
    """Equal-width density histogram per group over the group's own range.

    A constant group gets the range [v - 0.5, v + 0.5]; the last bin also
    holds the maximum; empty bins are emitted. Group statistics (one row per
    group) are joined back by broadcast: their size is the number of groups.
    """
    keys = list(group_cols)
    v = values.where(F.col(value).isNotNull())
    stats = v.groupBy(*keys).agg(F.min(value).alias("lo0"), F.max(value).alias("hi0"), F.count(F.lit(1)).alias("n"))
    stats = stats.select(
        *keys,
        "n",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = v.join(F.broadcast(stats), keys).select(
        *keys,
        F.least(
            F.greatest(F.floor((F.col(value) - F.col("lo")) / F.col("w")), F.lit(0)), F.lit(bins - 1)
        ).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*keys, "n", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    )


def counts_from_top(scores: DataFrame, y: str, prob: str, keys: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives at each distinct score, at or above it, and overall,
    within each combination of ``keys``.

    Scores are counted once and dealt over ranges, as many as their number needs.
    Sums run within a range, and the ranges' totals, one row each, add what lies
    above, so no key has to fit one task.
    """
    counts = scores.groupBy(*keys, F.col(prob).alias("t")).agg(
        F.count_if(F.col(y) == 1).alias("pos"), F.count_if(F.col(y) == 0).alias("neg")
    )
    return running_counts(counts, keys)


def running_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The running sums of ``counts_from_top`` over rows of distinct scores ``t``."""
    folder = run_dir(counts.sparkSession, "score_counts")
    counts = materialize(counts, f"{folder}/distinct")
    ranges = counts.repartitionByRange(*keys, F.desc("t")).withColumn("range", F.spark_partition_id())
    ranges = materialize(ranges, f"{folder}/ranges")
    of_key = Window.partitionBy(*keys)
    above = of_key.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range", *keys).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).select(
        "range", *keys, F.sum("p").over(of_key).alias("all_pos"), F.sum("n").over(of_key).alias("all_neg"),
        F.coalesce(F.sum("p").over(above), F.lit(0)).alias("pos_above"), F.coalesce(F.sum("n").over(above), F.lit(0)).alias("neg_above"),
    )
    within = Window.partitionBy("range", *keys).orderBy(F.desc("t"))
    return ranges.join(totals, ["range", *keys]).select(
        *keys, "t", "pos", "neg", "all_pos", "all_neg",
        (F.col("pos_above") + F.sum("pos").over(within)).alias("cum_pos"), (F.col("neg_above") + F.sum("neg").over(within)).alias("cum_neg"),
    )


def roc_curve(scores: DataFrame, y: str = "policy_binary", prob: str = "probability") -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score, plus the origin row.
    Empty when a class is absent."""
    running = counts_from_top(scores, y, prob).where("all_pos > 0 and all_neg > 0")
    points = running.select(F.col("t").alias("threshold"), F.expr("cum_neg / all_neg").alias("fpr"), F.expr("cum_pos / all_pos").alias("tpr"))
    origin = running.limit(1).select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(points)


def area_under_curve(running: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``auc`` per combination of ``keys``: the share of (positive, negative) pairs in
    which the positive has the higher score, ties counting half. Null when a class is absent."""
    # Negatives below t, and half of those at t.
    won = F.col("pos") * (F.col("all_neg") - F.col("cum_neg") + 0.5 * F.col("neg"))
    pairs = F.first("all_pos").cast("double") * F.first("all_neg")
    return running.groupBy(*keys).agg(F.try_divide(F.sum(won), pairs).alias("auc"))


def roc_auc(scores: DataFrame, y: str = "policy_binary", prob: str = "probability") -> DataFrame:
    """Exact area under the ROC curve."""
    return area_under_curve(counts_from_top(scores, y, prob))


def approx_roc_auc(scores: DataFrame, y: str = "policy_binary", prob: str = "probability", bins: int = 200) -> DataFrame:
    """Area under the ROC curve from a bounded number of score bins.

    Bin edges are quantiles of the positives' scores, and every edge is a bin of
    its own. A bin with more than one distinct score then holds at most 1% of
    the positives. Only pairs within such a bin are counted as ties, half right
    each, so the error is at most 0.005.
    """
    spark = scores.sparkSession
    positives = scores.where(F.col(y) == 1)
    edges = sorted(set(positives.approxQuantile(prob, [i / bins for i in range(bins + 1)], 0.002)))
    listed = F.array(*map(F.lit, edges)) if edges else F.array().cast("array<double>")
    bin_no = 2 * F.size(F.filter(listed, lambda e: e < F.col(prob))) + F.array_contains(listed, F.col(prob)).cast("int")
    rows = scores.groupBy(bin_no.alias("bin")).agg(
        F.count_if(F.col(y) == 1).alias("p"), F.count_if(F.col(y) == 0).alias("n")
    ).orderBy("bin").collect()
    n_pos, n_neg = sum(r["p"] for r in rows), sum(r["n"] for r in rows)
    if not n_pos or not n_neg:
        return spark.createDataFrame([(None,)], "auc double")
    right, below = 0.0, 0
    for r in rows:
        right += r["p"] * (below + r["n"] / 2)
        below += r["n"]
    return spark.createDataFrame([(right / n_pos / n_neg,)], "auc double")
