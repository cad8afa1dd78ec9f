"""Data-quality profiles and validators.

Profiles are single-pass aggregates reshaped to long tables. Validators
return a (check, severity, passed, observed) table; ``raise_on_errors``
turns failed error checks into an exception for pipelines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmill.functions.numeric import parse_decimal

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("observed", T.StringType()),
    ]
)


def _checks_from_counts(counts: DataFrame, checks: Sequence[tuple[str, str, object, object]]) -> DataFrame:
    """Build check rows from a one-row aggregate: (name, severity, passed, observed)."""
    structs = [
        F.struct(
            F.lit(name).alias("check"),
            F.lit(sev).alias("severity"),
            (passed if not isinstance(passed, bool) else F.lit(passed)).cast("boolean").alias("passed"),
            (observed if not isinstance(observed, str) else F.lit(observed)).cast("string").alias("observed"),
        )
        for name, sev, passed, observed in checks
    ]
    return counts.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


def raise_on_errors(checks: DataFrame, what: str) -> None:
    """Collect a (small) check table and raise on failed error checks."""
    failed = [r for r in checks.collect() if r["severity"] == "error" and not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['check']} (observed {r['observed']})" for r in failed)
        raise ValueError(f"{what} failed validation: {detail}")


def validate_actions(long_actions: DataFrame) -> DataFrame:
    """Checks on the long action table before aggregation."""
    required = ["country", "year", "month", "mapp_tool", "obs"]
    missing = [c for c in required if c not in long_actions.columns]
    types = {f.name: f.dataType for f in long_actions.schema.fields}
    counts = long_actions.agg(F.count(F.lit(1)).alias("n"))
    checks: list[tuple[str, str, object, object]] = [
        ("not_empty", "error", F.col("n") > 0, F.col("n")),
        ("required_columns", "error", not missing, ",".join(missing)),
    ]
    for c in ["year", "month", "obs"]:
        t = types.get(c)
        checks.append(
            (f"{c}_numeric", "warning", isinstance(t, T.NumericType), t.simpleString() if t is not None else "absent")
        )
    return _checks_from_counts(counts, checks)


def require_sheet(sheet: DataFrame, ids: Sequence[str] | None = None) -> None:
    """Pipeline gate on a wide action sheet: identifiers and at least one
    tool column present (the long table's columns follow from these), and
    at least one row, probed with a one-row scan."""
    from panelmill.sources.tables import SHEET_IDS

    ids = list(ids or SHEET_IDS)
    missing = [c for c in ids if c not in sheet.columns]
    if missing:
        raise ValueError(f"action sheet lacks required columns: {', '.join(missing)}")
    if not [c for c in sheet.columns if c not in ids]:
        raise ValueError("action sheet has no tool column")
    if sheet.isEmpty():
        raise ValueError("action table is empty")


def validate_analysis_table(table: DataFrame, dependent: Sequence[str], indicators: Sequence[str]) -> DataFrame:
    """Usability checks of the analysis table for modelling."""
    n_dep = sum(c in table.columns for c in dependent)
    n_ind = sum(c in table.columns for c in indicators)
    counts = table.agg(F.count(F.lit(1)).alias("n"))
    return _checks_from_counts(
        counts,
        [
            ("not_empty", "error", F.col("n") > 0, F.col("n")),
            ("has_dependent", "warning", n_dep > 0, str(n_dep)),
            ("min_independent", "warning", n_ind >= 2, str(n_ind)),
        ],
    )


def validate_feed(feed: DataFrame, name: str, value_col: str = "OBS_VALUE", period_col: str = "TIME_PERIOD") -> DataFrame:
    """Structural checks of one delivered feed; all are errors."""
    ncols = len(feed.columns)
    has_period = period_col in feed.columns
    has_value = value_col in feed.columns
    if has_value:
        v = parse_decimal(value_col)
        numeric = F.count_if(v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    else:
        numeric = F.lit(0).cast("long")
    counts = feed.agg(F.count(F.lit(1)).alias("n"), numeric.alias("numeric"))
    checks = _checks_from_counts(
        counts,
        [
            ("has_rows", "error", F.col("n") > 0, F.col("n")),
            ("min_columns", "error", ncols >= 3, str(ncols)),
            ("has_time_period", "error", has_period, "present" if has_period else "absent"),
            ("has_obs_value", "error", has_value, "present" if has_value else "absent"),
            ("has_numeric_value", "error", F.col("numeric") > 0, F.col("numeric")),
        ],
    )
    return checks.select(F.lit(name).alias("feed"), "*")


def coercion_failures(feed: DataFrame, name: str, value_col: str = "OBS_VALUE") -> DataFrame:
    """Rows whose value is missing after parsing, and those missing before."""
    return feed.agg(
        F.lit(name).alias("feed"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(parse_decimal(value_col).isNull()).alias("failures"),
        F.count_if(F.col(value_col).isNull()).alias("already_null"),
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Per column: NULL cells, total rows and percent missing, in one pass."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__total"), *[F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(cols)])
    long = agg.select(
        "__total",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing_count")) for i, c in enumerate(cols)])
        ).alias("m"),
    )
    return long.select(
        "m.column_name",
        F.col("m.missing_count").cast("long").alias("missing_count"),
        F.col("__total").cast("long").alias("total_rows"),
        F.when(F.col("__total") > 0, F.col("m.missing_count") * 100.0 / F.col("__total")).alias("missing_pct"),
    ).orderBy(F.col("missing_pct").desc_nulls_last(), "column_name")


def coverage_by(df: DataFrame, key: str, key_name: str | None = None) -> DataFrame:
    """Share of non-NULL cells of every other column, per value of ``key``."""
    cols = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(cols)])
    long = agg.select(
        F.col(key).alias(key_name or key),
        "__n",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__c{i}").alias("nn")) for i, c in enumerate(cols)])).alias("m"),
    )
    return long.select("m.column_name", key_name or key, (F.col("m.nn") / F.col("__n")).alias("coverage"))


def missingness_map(df: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """One row per NULL cell: the row's keys and the column's name."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns]))
    return df.select(*row_keys, F.explode(names).alias("column_name"))


def dataset_summary(table: DataFrame, period: str = "period", area: str = "country_code") -> DataFrame:
    """One-row overview: rows, columns, first/last period, areas, NULL cells."""
    from panelmill.functions.periods import quarter_ordinal

    ordinal = quarter_ordinal(period)
    nulls = sum((F.col(c).isNull().cast("long") for c in table.columns), F.lit(0).cast("long"))
    stats = table.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.col(period), ordinal).alias("first_period"),
        F.max_by(F.col(period), ordinal).alias("last_period"),
        F.count_distinct(F.col(area)).alias("n_areas"),
        F.sum(nulls).alias("null_cells"),
    )
    return stats.select(
        F.col("n_rows").cast("long"),
        F.lit(len(table.columns)).cast("int").alias("n_columns"),
        "first_period",
        "last_period",
        F.col("n_areas").cast("long"),
        F.coalesce(F.col("null_cells"), F.lit(0)).cast("long").alias("null_cells"),
    )
