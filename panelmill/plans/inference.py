"""How far the tightening logit can be trusted: area effects, out-of-sample
forecasts, likelihood intervals and classification quality.

All jobs fit their logits on counted rows (see ``operators.grouped_logit``).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmill.operators import evaluate
from panelmill.operators.distributions import normal_two_sided
from panelmill.operators.features import standardize
from panelmill.operators.grouped_logit import LogitFit, Terms, count_rows, drop_one_class, fit_logits, number_levels, pack_levels, profile_intervals
from panelmill.plans.analysis import SPEC, complete_model_rows, prepare_modelling
from panelmill.plans.presets import AnalysisSpec

# Half the width of a 95% interval, in standard errors.
Z_95 = 1.959964
REPLICATES = 4000


def effects_logit(
    rows: DataFrame, indicators: list[str], target: str, effect: str, carried: tuple[str, ...] = ()
) -> tuple[LogitFit | None, Terms, DataFrame]:
    """Logit of ``target`` on indicators and one set of effects.

    Levels of one class are left out. Returns the fit (None if no rows remain), its
    terms, and the counted rows with numbered levels, apart by the columns ``carried``.
    """
    counted = drop_one_class(count_rows(rows, [effect, *carried, *indicators], target), [effect])
    counted, levels = number_levels(counted, effect)
    terms = Terms(tuple(indicators), ((effect, len(levels)),))
    if not levels:
        return None, terms, counted
    return fit_logits(counted, terms, np.ones((1, terms.size), bool))[0], terms, counted


def area_effects_table(rows: DataFrame, indicators: list[str], target: str, area: str, period: str) -> DataFrame:
    """Wald tests and intervals of the indicators, beside area and period effects.

    Levels of one class are left out until none remains. Areas can be very many, so
    their effects are absorbed; these make the first period's effect redundant.
    """
    counted = drop_one_class(count_rows(rows, [period, area, *indicators], target), [period, area])
    n_rows = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    counted, periods = number_levels(counted, period, -1)
    terms = Terms(tuple(indicators), ((period, max(len(periods) - 1, 0)),))
    by_area = pack_levels(counted, area, terms)
    n_periods, n_areas = len(periods), by_area.count()
    fit = fit_logits(by_area, terms, np.ones((1, terms.size), bool))[0] if n_areas else None
    found = [(None,) * 5] * len(indicators)
    if fit and fit.unique:
        errors = np.sqrt(np.diag(fit.covariance()))
        found = [
            (float(b), float(e), normal_two_sided(b / e), float(b - Z_95 * e), float(b + Z_95 * e))
            for b, e in zip(fit.theta[: len(indicators)], errors, strict=False)
        ]
    return rows.sparkSession.createDataFrame(
        [(name, *figures, n_rows, n_areas, n_periods) for name, figures in zip(indicators, found, strict=True)],
        "indicator string, estimate double, std_error double, p_value double, ci_low double, ci_high double, "
        "n_rows bigint, n_areas bigint, n_periods bigint",
    )


def area_effects_logit(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Tightening logit in which every area and every quarter has a level of its own."""
    m = prepare_modelling(spark, data_dir, spec, "area_effects_logit")
    return area_effects_table(m.standardized, m.screen.indicators, spec.binary_target, spec.area, spec.period)


def backtest(rows: DataFrame, indicators: list[str], target: str, period: str) -> DataFrame:
    """Score each year by a logit fitted on all earlier years.

    All years' models advance together: a pass over the rows gives the next step of
    each. Indicators are standardised first, which leaves every forecast as it is.
    """
    spark = rows.sparkSession
    by_year = standardize(rows, indicators).withColumn("year", F.substring(period, 1, 4).cast("int"))
    counted = count_rows(by_year, ["year", *indicators], target)
    years = counted.groupBy("year").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).orderBy("year").collect()
    schema = "year int, train_rows bigint, train_activations bigint, test_rows bigint, test_activations bigint"
    sizes, n, ones = [], 0, 0
    for row in years:
        sizes.append((row["year"], n, ones, row["n"], row["ones"]))
        n, ones = n + row["n"], ones + row["ones"]
    result = spark.createDataFrame(sizes[1:], schema)
    if len(sizes) < 2:
        return result.selectExpr("*", "cast(null as double) auc", "cast(null as double) brier")
    # Model k forecasts year k + 1, so rows of year k belong to the models from k on.
    numbers = spark.createDataFrame([(row["year"], k) for k, row in enumerate(years)], "year int, year_no int")
    numbered = counted.join(F.broadcast(numbers), "year").withColumn("constant", F.lit(0))
    terms = Terms(tuple(indicators), (("constant", 1),))
    fits = fit_logits(numbered, terms, np.ones((len(sizes) - 1, terms.size), bool), first_model="year_no")
    models = [(years[k + 1]["year"], *map(float, fit.theta)) for k, fit in enumerate(fits) if fit.unique]
    weights = spark.createDataFrame(models, "year int, " + ", ".join(f"b{j} double" for j in range(terms.size)))
    score = sum((F.col(f"b{j}") * F.col(c) for j, c in enumerate(indicators)), F.col(f"b{len(indicators)}"))
    scored = counted.join(F.broadcast(weights), "year").withColumn("t", 1.0 / (1.0 + F.exp(-score)))
    error = F.col("ones") * (1.0 - F.col("t")) ** 2 + (F.col("n") - F.col("ones")) * F.col("t") ** 2
    brier = scored.groupBy("year").agg((F.sum(error) / F.sum("n")).alias("brier"))
    counts = scored.groupBy("year", "t").agg(F.sum("ones").alias("pos"), F.sum(F.col("n") - F.col("ones")).alias("neg"))
    auc = evaluate.area_under_curve(evaluate.running_counts(counts, ["year"]), ["year"])
    return result.join(auc, "year", "left").join(brier, "year", "left")


def walk_forward_backtest(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """How well each year's tightening is predicted from the years before it."""
    return backtest(complete_model_rows(spark, data_dir, spec), list(spec.indicators), spec.binary_target, spec.period)


def likelihood_intervals(rows: DataFrame, indicators: list[str], target: str, period: str) -> DataFrame:
    """95% intervals and p-values of the indicators from the profile likelihood."""
    fit, terms, counted = effects_logit(rows, indicators, target, period)
    found = [(None,) * 4] * len(indicators)
    if fit and fit.unique:
        found = [
            (float(b), float(low), float(high), math.erfc(math.sqrt(fall / 2.0)))
            for b, (low, high, fall) in zip(fit.theta, profile_intervals(counted, terms, fit), strict=False)
        ]
    return rows.sparkSession.createDataFrame(
        [(name, *figures) for name, figures in zip(indicators, found, strict=True)],
        "indicator string, estimate double, ci_low double, ci_high double, p_value double",
    )


def profile_likelihood_intervals(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Intervals of the tightening logit's indicators that hold with few activations."""
    m = prepare_modelling(spark, data_dir, spec, "profile_likelihood_intervals")
    return likelihood_intervals(m.standardized, m.screen.indicators, spec.binary_target, spec.period)


def _class_metrics(prefix: str = "") -> list:
    """(class, metric, value) structs from counts of rows by class and prediction."""
    out = []
    for k in (0, 1):
        both, support, predicted = f"{prefix}c{k}{k}", f"({prefix}c{k}0 + {prefix}c{k}1)", f"({prefix}c0{k} + {prefix}c1{k})"
        for metric, value in (
            ("precision", f"try_divide({both}, {predicted})"), ("recall", f"try_divide({both}, {support})"),
            ("f1", f"try_divide(2 * {both}, {predicted} + {support})"),
        ):
            out.append(f"struct({k} as class, '{metric}' as metric, {support} as support, {value} as value)")
    return out


def resampled_quality(by_group: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """Precision, recall and F1 per class, with 95% intervals from redrawn groups.

    ``by_group`` has one row per group with its rows of class i predicted as j in
    ``cij``. A replicate draws as many groups as there are, with replacement; a hash
    of replicate and draw picks the group, so each run gives the same intervals.
    """
    counts = ["c00", "c01", "c10", "c11"]
    groups = by_group.select(F.row_number().over(Window.orderBy(*counts)).alias("pick"), *counts)
    groups = groups.withColumn("pick", F.col("pick").cast("long") - 1)
    n_groups = groups.count()
    metrics = F.explode(F.array(*map(F.expr, _class_metrics()))).alias("m")
    whole = groups.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts)).select(metrics).select("m.*")
    draws = by_group.sparkSession.range(replicates * n_groups).select(
        F.expr(f"id div {max(n_groups, 1)}").alias("replicate"), F.expr(f"pmod(xxhash64(id), {max(n_groups, 1)})").alias("pick")
    )
    redrawn = draws.join(groups, "pick").groupBy("replicate").agg(*(F.sum(c).alias(c) for c in counts)).select(metrics).select("m.*")
    # At most one value per replicate; both bounds are values that occur.
    values = redrawn.where("value is not null").groupBy("class", "metric").agg(F.sort_array(F.collect_list("value")).alias("values"))
    place = "cast(ceil(0.025 * size(values)) as int)"
    bounds = values.selectExpr("class", "metric", f"element_at(values, {place}) as ci_low", f"element_at(values, -{place}) as ci_high")
    return whole.join(bounds, ["class", "metric"], "left").select("class", "metric", "support", "value", "ci_low", "ci_high")


def classification_table(rows: DataFrame, indicators: list[str], target: str, area: str, period: str) -> DataFrame:
    """Quality of the logit's classification; a row is predicted 1 if its probability
    reaches the share of ones."""
    fit, _, counted = effects_logit(rows, indicators, target, period, (area,))
    n, ones = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("ones"), F.lit(0))).first()
    if not fit or not fit.unique:
        empty = [(k, metric, ones if k else n - ones, None, None, None) for k in (0, 1) for metric in ("precision", "recall", "f1")]
        return rows.sparkSession.createDataFrame(empty, "class int, metric string, support bigint, value double, ci_low double, ci_high double")
    levels = F.array(*map(F.lit, map(float, fit.theta[len(indicators) :])))
    score = sum((float(b) * F.col(c) for b, c in zip(fit.theta, indicators, strict=False)), F.get(levels, F.col(period)))
    predicted = 1.0 / (1.0 + F.exp(-score)) >= ones / n
    zeros = F.col("n") - F.col("ones")
    cells = {"c00": F.when(~predicted, zeros), "c01": F.when(predicted, zeros), "c10": F.when(~predicted, F.col("ones")), "c11": F.when(predicted, F.col("ones"))}
    return resampled_quality(counted.groupBy(area).agg(*(F.coalesce(F.sum(v), F.lit(0)).alias(c) for c, v in cells.items())))


def classification_quality(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """How well the fitted tightening logit tells the classes apart."""
    m = prepare_modelling(spark, data_dir, spec, "classification_quality")
    return classification_table(m.standardized, m.screen.indicators, spec.binary_target, spec.area, spec.period)
