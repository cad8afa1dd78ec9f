"""The reaction-function study: analysis table, features, fits and reports.

The analysis table renames and filters the scoped panel. Modelling then
drops incomplete rows, standardises the indicators, prunes collinear ones,
screens for class separation, and fits a logit of the tightening indicator
and count models of the number of tightening actions, all on the same
design (intercept, indicator z-scores and one dummy per quarter).

Tables that several later steps read (the joined panel, the counts of equal
rows) are written once under the job's workspace and read back, which bounds
lineage and lets retries restart from files.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.text import significance_stars
from panelmill.operators import aggregate, clean, evaluate, features, models, quality
from panelmill.plans.actions import DIRECTIONS
from panelmill.plans.panel import ACTION_KEYS, scoped_area_quarters
from panelmill.plans.presets import AnalysisSpec
from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

SPEC = AnalysisSpec()

_INT_COLUMNS = {"advanced_economy", "emerging_economy"}


def _renamed(scoped: DataFrame, spec: AnalysisSpec) -> DataFrame:
    renamed = clean.rename_if_present(scoped, spec.renames)
    selected, _ = clean.select_present(renamed, spec.columns)
    return selected.select(*[F.col(c).cast("int").alias(c) if c in _INT_COLUMNS else F.col(c) for c in selected.columns])


def analysis_table_from_quarters(by_quarter: DataFrame, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Filter the scoped panel by period range (as quarters), then by areas with enough
    rows; rename, keep the specification's columns and drop rows with many NULLs.

    ``by_quarter`` has one row per area and quarter. Tools get rows of their own after
    the first two filters, which do not depend on them.
    """
    panel_name = {v: k for k, v in spec.renames.items()}
    area, period = (panel_name.get(c, c) for c in (spec.area, spec.period))
    ranged = clean.filter_period_range(by_quarter, period, spec.start_period, spec.end_period)
    sized = clean.filter_min_group_size(ranged, area, spec.min_rows_per_area, F.size("tools.mapp_tool"))
    return clean.filter_row_missing_ratio(_renamed(aggregate.expand_tools(sized), spec), spec.max_missing_ratio)


def build_analysis_table(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """The analysis table over the landed inputs.

    The area-size filter reads its input twice (row counts per area, then
    the rows), so the joined panel is written once under the workspace, with
    one row per area and quarter. Indicators outside the specification are left out
    before the joins.
    """
    panel = scoped_area_quarters(spark, data_dir, spec.sheet)
    used = [c for c in panel.columns if c in (*ACTION_KEYS, "tools") or spec.renames.get(c, c) in spec.columns]
    by_quarter = materialize(aggregate.without_names(panel.select(*used)), run_dir(spark, "analysis_input"))
    names = aggregate.tool_names(read_table(spark, data_dir, spec.sheet), DIRECTIONS[spec.sheet][0])
    return analysis_table_from_quarters(aggregate.name_tools(by_quarter, names), spec)


def analysis_table(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """The validated 19-column analysis table."""
    ws = run_dir(spark, "analysis_table")
    table = materialize(build_analysis_table(spark, data_dir, spec), ws)
    quality.raise_on_errors(quality.validate_analysis_table(table, spec.dependent, spec.indicators), "analysis table")
    return table


def validate_analysis_table(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Usability checks of the analysis table."""
    return quality.validate_analysis_table(build_analysis_table(spark, data_dir, spec), spec.dependent, spec.indicators)


def dataset_summary(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """One-row overview of the analysis table."""
    return quality.dataset_summary(build_analysis_table(spark, data_dir, spec), spec.period, spec.area)


def activation_trend(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Per quarter: rows, activations, activation rate and mean intensity."""
    return evaluate_trend(build_analysis_table(spark, data_dir, spec), spec)


def evaluate_trend(table: DataFrame, spec: AnalysisSpec) -> DataFrame:
    from panelmill.operators.aggregate import activation_trend as trend

    return trend(table, spec.period, spec.binary_target, spec.count_target)


def _model_columns(spec: AnalysisSpec) -> list[str]:
    return [spec.area, spec.period, "policy_tool", spec.binary_target, spec.count_target, *spec.indicators]


def complete_rows(table: DataFrame, spec: AnalysisSpec = SPEC) -> DataFrame:
    cols = _model_columns(spec)
    present = [c for c in cols if c in table.columns]
    required = [spec.binary_target, spec.count_target, spec.area, spec.period, *[c for c in spec.indicators if c in table.columns]]
    return clean.drop_incomplete(table.select(*present), required)


def complete_model_rows(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Analysis rows with both targets, area, period and all indicators present.

    Written once and read back, so the emptiness check and later passes
    (standardisation needs two) do not rebuild the table.
    """
    rows = materialize(complete_rows(build_analysis_table(spark, data_dir, spec), spec), run_dir(spark, "complete_rows"))
    if rows.isEmpty():
        raise ValueError("no complete rows for modelling")
    return rows


def standardized_indicators(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Complete rows with each indicator replaced by its z-score."""
    return features.standardize(complete_model_rows(spark, data_dir, spec), list(spec.indicators))


def correlation_matrix(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Pairwise-complete correlations of the indicators over the analysis table."""
    return features.correlation_matrix(build_analysis_table(spark, data_dir, spec), list(spec.indicators))


@dataclass
class Modelling:
    """Shared state of one modelling run.

    ``design`` has one row per area, quarter and tool. ``counted`` has its distinct rows by
    period, indicators and both targets with their number, which is all that a fit needs.
    """

    spark: SparkSession
    spec: AnalysisSpec
    table: DataFrame
    standardized: DataFrame
    pruning: list
    screen: features.Screen
    design: DataFrame
    counted: DataFrame
    dspec: models.DesignSpec
    n: int
    positives: int

    def screen_table(self) -> DataFrame:
        rows = [(c, "indicator", bool(k)) for c, k in self.screen.indicator_rows]
        rows += [(f"year_{p}", "period", bool(k)) for p, k in self.screen.period_rows]
        return self.spark.createDataFrame(rows, "term string, kind string, kept boolean")

    @property
    def activation_rate(self) -> float:
        return self.positives / self.n if self.n else float("nan")


def prepare_modelling(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC, tag: str = "modelling") -> Modelling:
    """Build the analysis table and prepare it for modelling."""
    return prepare_table(build_analysis_table(spark, data_dir, spec), spec, run_dir(spark, tag))


def prepare_table(table: DataFrame, spec: AnalysisSpec, ws: str) -> Modelling:
    """Clean, standardise, prune and screen.

    Equal rows are counted and written once; statistics, screen and fits read these counts.
    The complete rows themselves are many times as many and are built only where a result lists them.
    """
    rows = complete_rows(table, spec)
    indicators = list(spec.indicators)
    keys = [spec.period, spec.binary_target, spec.count_target, *indicators]
    equal = materialize(rows.groupBy(*keys).agg(F.count("*").alias("equal_rows")), os.path.join(ws, "equal_rows"))
    summary = features.summarise(equal, indicators, spec.binary_target)
    if not summary.n:
        raise ValueError("no complete rows for modelling")
    standardized = features.standardize(rows, indicators, summary)
    # Correlations and overlaps are the same before and after standardising.
    pruning = features.prune_collinear(summary.correlations, indicators, spec.correlation_threshold)
    kept = [r[0] for r in pruning if r[2]]
    screen = features.screen_terms(equal, indicators, kept, spec.binary_target, spec.period, summary)
    targets, values = [spec.binary_target, spec.count_target], [*features.z_columns(len(screen.indicators)), "pidx"]
    design = features.design_columns(standardized, screen, spec.period).select(spec.area, spec.period, "policy_tool", *targets, *values)
    scores = features.standardize(equal, indicators, summary)
    counted = features.design_columns(scores, screen, spec.period).select(*targets, *values, "equal_rows")
    counted = materialize(counted, os.path.join(ws, "counted_design"))
    dspec = models.DesignSpec(screen.terms, len(screen.indicators), len(screen.periods))
    return Modelling(table.sparkSession, spec, table, standardized, pruning, screen, design, counted, dspec, summary.n, summary.ones)


def collinearity_pruning(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Which indicators survive the removal of highly correlated pairs."""
    rows = complete_model_rows(spark, data_dir, spec)
    correlations = features.summarise(rows, list(spec.indicators)).correlations
    pruning = features.prune_collinear(correlations, list(spec.indicators), spec.correlation_threshold)
    return spark.createDataFrame(pruning, features.PRUNING_SCHEMA)


def separation_screen(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Which indicators and period dummies enter the models."""
    return prepare_modelling(spark, data_dir, spec, "separation_screen").screen_table()


def design_matrix(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Model design per complete row: dense features [const, z..., dummies...]
    as an MLlib vector, with both targets and the row's keys."""
    return _design_matrix(prepare_modelling(spark, data_dir, spec, "design_matrix"))


def _design_matrix(m: Modelling) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    spec = m.spec
    return m.design.select(
        spec.area, spec.period, "policy_tool", spec.binary_target, spec.count_target,
        array_to_vector(features.dense_features(m.design, m.dspec.n_periods, m.dspec.n_indicators)).alias("features"),
    )


def _sample_statistics(m: Modelling) -> DataFrame:
    used = m.screen.indicators
    row = (m.n, m.positives, m.activation_rate, len(used), ",".join(used))
    return m.spark.createDataFrame(
        [row], "n_obs bigint, activations bigint, activation_rate double, indicators_used int, indicator_list string"
    )


def sample_statistics(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Size of the modelling sample, activations and indicators used."""
    return _sample_statistics(prepare_modelling(spark, data_dir, spec, "sample_statistics"))


def _logit(m: Modelling) -> models.Fit:
    return models.fit_logit(m.counted, m.dspec, m.spec.binary_target, m.n, separated=m.screen.separated)


def _nb2(m: Modelling) -> models.Fit:
    return models.fit_negative_binomial(m.counted, m.dspec, m.spec.count_target, m.n, separated=m.screen.zero_period)


def _ols(m: Modelling) -> models.Fit:
    return models.fit_ols(m.counted, m.dspec, m.spec.count_target)


def fit_logit(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Unpenalised logit of the tightening indicator, Wald tests."""
    return _logit(prepare_modelling(spark, data_dir, spec, "fit_logit")).table(spark)


def fit_logit_l1(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """L1-penalised logit (unit weight), the fallback binary fit."""
    m = prepare_modelling(spark, data_dir, spec, "fit_logit_l1")
    fit = models.fit_logit_l1(m.counted, m.dspec, spec.binary_target, m.n)
    rows = [(t, float(b), None) for t, b in zip(fit.terms, fit.estimate)]
    return spark.createDataFrame(rows, "term string, estimate double, p_value double")


def fit_negative_binomial(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """NB2 regression of tightening counts, dispersion estimated jointly."""
    return _nb2(prepare_modelling(spark, data_dir, spec, "fit_negative_binomial")).table(spark)


def fit_ols(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Least squares of tightening counts, t tests."""
    fit = _ols(prepare_modelling(spark, data_dir, spec, "fit_ols"))
    return fit.table(spark, stat_name="t_value", with_converged=False)


def _marginal_effects(m: Modelling, logit: models.Fit) -> DataFrame:
    ybar = m.activation_rate
    rows = []
    for t in m.screen.indicators:
        i = logit.terms.index(t)
        b, p = float(logit.estimate[i]), float(logit.p_value[i])
        rows.append((t, b, b * ybar * (1.0 - ybar), None if math.isnan(p) else p))
    return m.spark.createDataFrame(rows, "indicator string, coefficient double, marginal_effect double, p_value double")


def marginal_effects(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Logit coefficient per indicator scaled by ybar (1 - ybar)."""
    m = prepare_modelling(spark, data_dir, spec, "marginal_effects")
    return _marginal_effects(m, _logit(m))


def _coefficient_table(m: Modelling, logit: models.Fit, nb2: models.Fit, ols: models.Fit) -> DataFrame:
    count = nb2 if nb2.converged else ols
    rows = []
    for model, fit in (("logit", logit), ("count", count)):
        for t in m.screen.indicators:
            i = fit.terms.index(t)
            b, p = float(fit.estimate[i]), float(fit.p_value[i])
            rows.append((model, t, fit.method, None if math.isnan(b) else b, None if math.isnan(p) else p))
    df = m.spark.createDataFrame(rows, "model string, indicator string, method string, estimate double, p_value double")
    return df.withColumn("stars", significance_stars("p_value"))


def coefficient_table(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Indicator coefficients, p-values and stars of the binary and count models."""
    m = prepare_modelling(spark, data_dir, spec, "coefficient_table")
    return _coefficient_table(m, _logit(m), _nb2(m), _ols(m))


def _null_nb2(m: Modelling) -> models.Fit:
    const_only = models.DesignSpec(["const"], 0, 0)
    counts = m.counted.groupBy(m.spec.count_target).agg(F.sum("equal_rows").alias("equal_rows"))
    return models.fit_negative_binomial(materialize(counts, run_dir(m.spark, "equal_counts")), const_only, m.spec.count_target, m.n)


def _fit_statistics(m: Modelling, logit: models.Fit, nb2: models.Fit, ols: models.Fit) -> DataFrame:
    ll_null = models.null_logit_llf(m.n, m.positives)
    k = len(logit.terms)
    rows = [
        ("logit", "pseudo_r2", 1.0 - logit.llf / ll_null if ll_null else None),
        ("logit", "aic", 2.0 * k - 2.0 * logit.llf),
        ("logit", "log_likelihood", logit.llf),
        ("ols", "r2", ols.extra.get("r2")),
    ]
    null = _null_nb2(m) if nb2.converged else None
    rows.append(("count", "pseudo_r2", 1.0 - nb2.llf / null.llf if null and null.llf else None))
    clean_rows = [(a, b, None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)) for a, b, v in rows]
    return m.spark.createDataFrame(clean_rows, "model string, statistic string, value double")


def fit_statistics(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Pseudo R-squared, AIC and log-likelihood of the logit; pseudo R-squared
    of the NB2 fit; R-squared of least squares."""
    m = prepare_modelling(spark, data_dir, spec, "fit_statistics")
    return _fit_statistics(m, _logit(m), _nb2(m), _ols(m))


def _score_rows(m: Modelling, logit: models.Fit) -> DataFrame:
    eta = models.linear_predictor(logit.estimate, m.dspec)
    return m.design.select(
        m.spec.area, m.spec.period, "policy_tool", m.spec.binary_target,
        eta.alias("linear_predictor"),
        (1.0 / (1.0 + F.exp(-eta))).alias("probability"),
    )


def score_rows(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """In-sample logit score and probability of every modelling row."""
    m = prepare_modelling(spark, data_dir, spec, "score_rows")
    return _score_rows(m, _logit(m))


def log_likelihood(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Bernoulli log-likelihood of the in-sample logit probabilities."""
    return evaluate.log_likelihood(score_rows(spark, data_dir, spec), spec.binary_target)


def roc_curve(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """ROC points of the in-sample logit probabilities."""
    return evaluate.roc_curve(score_rows(spark, data_dir, spec), spec.binary_target)


def roc_auc(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Exact area under the ROC curve."""
    return evaluate.roc_auc(score_rows(spark, data_dir, spec), spec.binary_target)


def approx_roc_auc(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Binned area under the ROC curve, for very large samples."""
    return evaluate.approx_roc_auc(score_rows(spark, data_dir, spec), spec.binary_target)


def class_histogram(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC, bins: int = 30) -> DataFrame:
    """30-bin density of each raw indicator per tightening class."""
    table = build_analysis_table(spark, data_dir, spec)
    long = table.select(
        F.col(spec.binary_target).cast("long").alias("class"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in spec.indicators])).alias("v"),
    ).select("v.variable", "class", "v.value")
    return evaluate.density_histogram(long.where(F.col("class").isNotNull()), bins)


def score_histogram(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC, bins: int = 50) -> DataFrame:
    """50-bin density of fitted probabilities per observed class."""
    scores = score_rows(spark, data_dir, spec)
    long = scores.select(F.lit("probability").alias("variable"), F.col(spec.binary_target).cast("long").alias("class"), F.col("probability").alias("value"))
    return evaluate.density_histogram(long, bins)


def reaction_function(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Whole modelling run, as one long result table.

    Sections: every term of the logit, NB2 and least-squares fits (with
    method and convergence), the marginal effects, the fit statistics and
    the sample statistics, keyed by (section, model, term, statistic).
    """
    return _reaction_function(prepare_modelling(spark, data_dir, spec, "reaction_function"))


def _reaction_function(m: Modelling) -> DataFrame:
    logit, nb2, ols = _logit(m), _nb2(m), _ols(m)
    # Without a finite maximum the penalised fit stands in for effects and statistics.
    l1 = None if logit.converged else models.fit_logit_l1(m.counted, m.dspec, m.spec.binary_target, m.n)
    binary = l1 or logit
    rows = []

    def num(v):
        return None if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) else float(v)

    for fit in [f for f in (logit, l1, nb2, ols) if f is not None]:
        for i, t in enumerate(fit.terms):
            for stat, arr in (("estimate", fit.estimate), ("std_error", fit.std_error), ("p_value", fit.p_value)):
                rows.append(("coefficients", fit.method, t, stat, num(float(arr[i])), bool(fit.converged)))
    for r in _marginal_effects(m, binary).collect():
        rows.append(("marginal_effects", binary.method, r["indicator"], "marginal_effect", num(r["marginal_effect"]), bool(binary.converged)))
    for r in _fit_statistics(m, binary, nb2, ols).collect():
        rows.append(("fit_statistics", binary.method if r["model"] == "logit" else r["model"], None, r["statistic"], num(r["value"]), None))
    s = _sample_statistics(m).first()
    for stat in ("n_obs", "activations", "activation_rate", "indicators_used"):
        rows.append(("sample_statistics", None, None, stat, num(float(s[stat])), None))
    return m.spark.createDataFrame(
        rows, "section string, model string, term string, statistic string, value double, converged boolean"
    )


def loosening_reaction_function(spark: SparkSession, data_dir: str, output_dir: str | None = None, spec: AnalysisSpec = SPEC) -> DataFrame:
    """The modelling run on loosening actions: each model's terms.

    Where the logit or the NB2 fit has no optimum, the penalised logit or least
    squares takes its place; ``method`` names the fit used. The sample's size
    and each fit's statistics are written beside the result.
    """
    m = prepare_modelling(spark, data_dir, replace(spec, sheet="loosening_sheet"), "loosening_reaction_function")
    logit, nb2, ols = _logit(m), _nb2(m), _ols(m)
    binary = logit if logit.converged else models.fit_logit_l1(m.counted, m.dspec, spec.binary_target, m.n)
    used = {"logit": binary, "count": nb2 if nb2.converged else ols, "ols": ols}
    share = m.activation_rate

    def num(v):
        return None if v is None or not math.isfinite(v) else float(v)

    rows = [
        (model, term, fit.method, num(b), num(p), num(b * share * (1.0 - share)) if model == "logit" and term in m.screen.indicators else None)
        for model, fit in used.items()
        for term, b, p in zip(fit.terms, fit.estimate, fit.p_value, strict=True)
        if term != "alpha"
    ]
    out = output_dir or run_dir(spark, "loosening_reaction_function")
    _sample_statistics(m).write.mode("overwrite").parquet(os.path.join(out, "sample_statistics"))
    methods = spark.createDataFrame([(model, fit.method) for model, fit in used.items()], "model string, method string")
    _fit_statistics(m, binary, nb2, ols).join(methods, "model").write.mode("overwrite").parquet(os.path.join(out, "fit_statistics"))
    terms = spark.createDataFrame(rows, "model string, term string, method string, estimate double, p_value double, marginal_effect double")
    return materialize(terms, os.path.join(out, "terms"))


def clustered_logit_errors(spark: SparkSession, data_dir: str, spec: AnalysisSpec = SPEC) -> DataFrame:
    """Logit estimates per indicator with standard errors clustered by area.

    Quarters in which all rows or none were tightened fit perfectly in the
    limit; they are left out.
    """
    m = prepare_modelling(spark, data_dir, spec, "clustered_logit_errors")
    rows = materialize(m.standardized, run_dir(spark, "clustered_rows"))
    mixed = rows.groupBy(spec.period).agg(F.min(spec.binary_target).alias("lo"), F.max(spec.binary_target).alias("hi"), F.count("*").alias("n"))
    periods = {r[spec.period]: r["n"] for r in mixed.where("lo <> hi").collect()}
    kept = m.screen.indicators
    schema = "indicator string, estimate double, std_error double, clustered_error double, p_value double"
    if not periods:
        return spark.createDataFrame([(c, None, None, None, None) for c in kept], schema)
    screen = features.Screen(kept, sorted(periods)[1:], [], [])
    design = features.design_columns(rows.where(F.col(spec.period).isin(list(periods))), screen, spec.period)
    dspec = models.DesignSpec(screen.terms, len(kept), len(screen.periods))
    fit = models.fit_clustered_logit(design, dspec, spec.binary_target, spec.area, sum(periods.values()))
    figures = zip(kept, fit.estimate[1:], fit.extra["model_error"][1:], fit.std_error[1:], fit.p_value[1:], strict=False)
    return spark.createDataFrame([(c, *(None if math.isnan(v) else float(v) for v in values)) for c, *values in figures], schema)


def _analysis_sql():
    from panelmill.plans.panel import SCOPED_PANEL_SQL

    renames = dict(SPEC.renames)
    back = {v: k for k, v in renames.items()}

    def source(c):
        expr = back.get(c, c)
        return f"CAST({expr} AS INTEGER) AS {c}" if c in _INT_COLUMNS else f"{expr} AS {c}"

    select = ", ".join(source(c) for c in SPEC.columns)
    ordinal = "(TRY_CAST(substr(period, 1, 4) AS INTEGER) * 4 + TRY_CAST(substr(period, 7, 1) AS INTEGER) - 1)"
    nulls = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in SPEC.columns)
    table = f"""
WITH renamed AS (SELECT {select} FROM ({SCOPED_PANEL_SQL})),
ranged AS (SELECT * FROM renamed WHERE regexp_full_match(period, '[0-9]{{4}}-Q[1-4]') AND {ordinal} BETWEEN 7960 AND 8095),
sized AS (SELECT * FROM ranged WHERE country_code IN (SELECT country_code FROM ranged GROUP BY 1 HAVING COUNT(*) >= 8))
SELECT * FROM sized WHERE {nulls} <= 5
"""
    trend = f"""
SELECT period, COUNT(*) AS total_obs, CAST(SUM(policy_binary) AS BIGINT) AS activations,
       round_even(AVG(policy_binary), 4) AS activation_rate, round_even(AVG(policy_intensity), 4) AS avg_intensity
FROM ({table}) GROUP BY period
"""
    summary = f"""
SELECT COUNT(*) AS n_rows, 19 AS n_columns, MIN(period) AS first_period, MAX(period) AS last_period,
       COUNT(DISTINCT country_code) AS n_areas, CAST(COALESCE(SUM({nulls}), 0) AS BIGINT) AS null_cells
FROM ({table})
"""
    validate = f"""
SELECT 'not_empty' AS "check", 'error' AS severity, COUNT(*) > 0 AS passed, CAST(COUNT(*) AS VARCHAR) AS observed FROM ({table})
UNION ALL SELECT 'has_dependent', 'warning', TRUE, '2'
UNION ALL SELECT 'min_independent', 'warning', TRUE, '7'
"""
    cols = ["country_code", "period", "policy_tool", "policy_binary", "policy_intensity", *SPEC.indicators]
    complete = f"""
SELECT {", ".join(cols)} FROM ({table})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["policy_binary", "policy_intensity", "country_code", "period", *SPEC.indicators])}
"""
    z = ", ".join(
        f"CASE WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 ELSE ({c} - AVG({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
        for c in SPEC.indicators
    )
    standardized = f"SELECT country_code, period, policy_tool, policy_binary, policy_intensity, {z} FROM ({complete})"
    pairs = [(a, b) for i, a in enumerate(SPEC.indicators) for b in SPEC.indicators[i + 1:]]
    corr = f"WITH t AS ({table})\n" + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 "
        f"AND regr_syy({b}, {a}) > 0 THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r FROM t"
        for a, b in pairs
    )
    return table, trend, summary, validate, complete, standardized, corr


# DuckDB statements stating the analysis-table jobs' results.
(
    ANALYSIS_TABLE_SQL,
    ACTIVATION_TREND_SQL,
    DATASET_SUMMARY_SQL,
    VALIDATE_ANALYSIS_TABLE_SQL,
    COMPLETE_MODEL_ROWS_SQL,
    STANDARDIZED_INDICATORS_SQL,
    CORRELATION_MATRIX_SQL,
) = _analysis_sql()
