"""Column selection, renaming and row filters of the analysis table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.periods import ordinal_of, quarter_ordinal


def rename_if_present(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply a rename map, ignoring sources the table lacks."""
    present = {a: b for a, b in renames.items() if a in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_present(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Keep the listed columns in order; return the absent ones too."""
    have = [c for c in columns if c in df.columns]
    return df.select(*have), [c for c in columns if c not in df.columns]


def filter_period_range(df: DataFrame, period: str, start: str | None, end: str | None) -> DataFrame:
    """Inclusive quarter bounds compared as quarters, not as text.

    Bounds may be spelled 'YYYY-Qn' or 'YYYYQn'. Skipped when the table has
    no period column.
    """
    if period not in df.columns:
        return df
    o = quarter_ordinal(period)
    if start is not None:
        df = df.where(o >= F.lit(ordinal_of(start)))
    if end is not None:
        df = df.where(o <= F.lit(ordinal_of(end)))
    return df


def filter_min_group_size(df: DataFrame, key: str, min_rows: int, stands_for: Column | None = None) -> DataFrame:
    """Keep groups with at least ``min_rows`` rows (not distinct periods); a row
    that ``stands_for`` several counts as that many.

    Row counts per key come from a partially aggregated group-by (so a hot
    key costs one small partial per task), and the qualifying keys, one row
    per area, filter the table through a semi-join that adaptive execution
    can broadcast.
    """
    if min_rows <= 0:
        return df
    size = F.count(F.lit(1)) if stands_for is None else F.sum(stands_for)
    counts = df.groupBy(key).agg(size.alias("__rows")).where(F.col("__rows") >= min_rows)
    return df.join(counts.select(key), key, "left_semi").select(*df.columns)


def filter_row_missing_ratio(df: DataFrame, max_ratio: float, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose share of NULL cells is at most ``max_ratio``."""
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        return df
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    return df.where(nulls <= F.lit(max_ratio * len(cols) + 1e-9))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Listwise deletion over the given columns; NaN counts as missing.

    Each column has a condition of its own, so that Spark can apply those that do not
    depend on a later step, such as tools getting rows, before that step.
    """
    types = dict(df.dtypes)
    for c in columns:
        df = df.where(F.col(c).isNotNull() & ~F.isnan(c) if types[c] in ("double", "float") else F.col(c).isNotNull())
    return df


def project_rename(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the listed columns, renamed and in order; fail if one is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    renames = renames or {}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def fill_missing(df: DataFrame, columns: Sequence[str], value: int = 0) -> DataFrame:
    """Set NULL cells of the given columns to ``value``; text columns get the
    value's text, so '0' stays parseable downstream."""
    types = dict(df.dtypes)
    return df.select(
        *[
            (F.coalesce(F.col(c), F.lit(str(value) if types[c] == "string" else value)).alias(c) if c in columns else F.col(c))
            for c in df.columns
        ]
    )


def filter_equals(df: DataFrame, equalities: Mapping[str, str]) -> DataFrame:
    """Rows where every listed column equals its value (NULL never matches)."""
    cond = None
    for c, v in equalities.items():
        e = F.col(c) == F.lit(v)
        cond = e if cond is None else cond & e
    return df.where(cond) if cond is not None else df


def filter_excluding(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose value is listed; a NULL value is kept."""
    return df.where(F.col(column).isNull() | ~F.col(column).isin(list(values)))
