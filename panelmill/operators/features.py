"""Feature preparation for the reaction-function models.

Statistics that decide the design (means, deviations, correlations, class
ranges, period levels) are single-pass aggregates whose results are a few
numbers per indicator; they are brought to the driver as literals, and the
row-level work stays in Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmill.sources.workspace import materialize, run_dir


@dataclass
class Summary:
    """What one pass over the rows tells about some columns: per column mean,
    population deviation and (min, max, count) within class 0 and 1; Pearson r per
    pair; the number of rows and of ones in the target."""

    mean: dict[str, float | None]
    deviation: dict[str, float | None]
    ranges: dict[str, dict]
    correlations: dict[tuple[str, str], float | None]
    n: int
    ones: int


def count_equal_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of the columns with their number of rows, ``equal_rows``; written once,
    as several passes read them. Counted rows are returned as they are."""
    if "equal_rows" in df.columns:
        return df
    counted = df.groupBy(*dict.fromkeys(columns)).agg(F.count("*").alias("equal_rows"))
    return materialize(counted, run_dir(df.sparkSession, "equal_rows"))


def summarise(df: DataFrame, columns: Sequence[str], target: str | None = None) -> Summary:
    """Means, deviations, pairwise-complete correlations and class ranges in one aggregate.

    Equal rows are counted first, if they are not yet (see ``count_equal_rows``): the tools of
    an area and quarter share all indicators, so the many sums run over far fewer rows. Sums are
    taken of distances from each column's first value, which keeps them exact for constant
    columns and precise for others.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    df = count_equal_rows(df, [*columns, *([target] if target else [])])
    first = df.agg(*[F.first(c, ignorenulls=True).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).first()
    x = {c: f"(`{c}` - {float(v or 0.0)!r}D)" for c, v in zip(columns, first, strict=True)}

    def count(condition: str) -> str:
        return f"coalesce(sum(if({condition}, equal_rows, 0)), 0)"

    sums = [count("true"), f"sum(equal_rows * `{target}`)" if target else "0"]
    for a, b in pairs:
        both = f"`{a}` is not null and `{b}` is not null"
        sums += [count(both), f"sum(equal_rows * {x[a]} * {x[b]})"]
        for c in {a: 0, b: 0} if a != b else ():
            sums += [f"sum(if({both}, equal_rows * {x[c]}, null))", f"sum(if({both}, equal_rows * {x[c]} * {x[c]}, null))"]
    sums += [f"sum(equal_rows * {x[c]})" for c in columns]
    classes = [(c, k) for c in columns for k in (0, 1)] if target else []
    for c, k in classes:
        sums += [f"{f}(if(`{target}` = {k}, `{c}`, null))" for f in ("min", "max")] + [count(f"`{target}` = {k} and `{c}` is not null")]
    found = iter(df.agg(*[F.expr(e).alias(f"s{i}") for i, e in enumerate(sums)]).first())
    out = Summary({}, {}, {}, {}, next(found), next(found) or 0)

    def spread(n: int, total: float, squares: float) -> float:
        """Sum of squares around the mean; 0 when only rounding is left."""
        rest = squares - total * total / n
        return rest if rest > 1e-12 * squares else 0.0

    squares = {}
    for a, b in pairs:
        n, product = next(found), next(found)
        if a == b:
            squares[a] = n, product
            continue
        (sa, saa), (sb, sbb) = [(next(found), next(found)) for _ in (a, b)]
        size = spread(n, sa, saa) * spread(n, sb, sbb) if n >= 2 else 0.0
        out.correlations[a, b] = max(-1.0, min(1.0, (product - sa * sb / n) / math.sqrt(size))) if size else None
    for c, shift in zip(columns, first, strict=True):
        (n, square), total = squares[c], next(found)
        out.mean[c] = shift + total / n if n else None
        out.deviation[c] = math.sqrt(spread(n, total, square) / n) if n else None
    for c, k in classes:
        out.ranges.setdefault(c, {})[k] = (next(found), next(found), next(found))
    return out


def standardize(df: DataFrame, columns: Sequence[str], summary: Summary | None = None) -> DataFrame:
    """Replace each column by its z-score over all rows (population deviation).
    A constant column becomes 0."""
    summary = summary or summarise(df, columns)
    scores = {
        c: (F.col(c) - F.lit(summary.mean[c])) / F.lit(summary.deviation[c]) if summary.deviation[c] else F.when(F.col(c).isNotNull(), F.lit(0.0))
        for c in columns
    }
    return df.select(*[scores[c].alias(c) if c in scores else F.col(c) for c in df.columns])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for every pair a before b (lower triangle); null
    when fewer than two rows have both or either is constant over them."""
    rows = [(a, b, r) for (a, b), r in summarise(df, columns).correlations.items()]
    return df.sparkSession.createDataFrame(rows, "var_a string, var_b string, r double")


def prune_collinear(correlations: dict[tuple[str, str], float | None], order: Sequence[str], threshold: float = 0.8):
    """For every pair i before j with |r| > threshold, drop j (even when i is
    itself dropped). Returns (indicator, position, kept, dropped_by) tuples."""
    dropped_by: dict[str, str] = {}
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            r = correlations.get((a, b))
            if r is not None and abs(r) > threshold and b not in dropped_by:
                dropped_by[b] = a
    return [(c, pos + 1, c not in dropped_by, dropped_by.get(c)) for pos, c in enumerate(order)]


PRUNING_SCHEMA = T.StructType(
    [
        T.StructField("indicator", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("dropped_by", T.StringType()),
    ]
)


def overlapping_classes(ranges: dict) -> bool:
    """Both classes occur and their ranges overlap (touching counts)."""
    (lo0, hi0, n0), (lo1, hi1, n1) = ranges[0], ranges[1]
    if not n0 or not n1:
        return False
    return hi0 >= lo1 and hi1 >= lo0


@dataclass
class Screen:
    """Terms that enter the models, in design order."""

    indicators: list[str]
    periods: list[str]
    indicator_rows: list[tuple[str, bool]]
    period_rows: list[tuple[str, bool]]
    separated: bool = False
    zero_period: bool = False

    @property
    def terms(self) -> list[str]:
        return ["const", *self.indicators, *[f"year_{p}" for p in self.periods]]


def screen_terms(
    df: DataFrame, indicators: Sequence[str], pruned_kept: Sequence[str], target: str, period: str, summary: Summary | None = None
) -> Screen:
    """Keep indicators whose classes overlap, and period dummies that vary.

    The first period in text order is the baseline and gets no dummy. The
    period list is the set of distinct quarters (bounded by the calendar,
    not by the row count). Rows may be counted (see ``count_equal_rows``).
    """
    ranges = (summary or summarise(df, indicators, target)).ranges
    ind_rows = [(c, c in pruned_kept and overlapping_classes(ranges[c])) for c in indicators]
    size = F.col("equal_rows") if "equal_rows" in df.columns else F.lit(1)
    per_period = df.groupBy(period).agg(F.sum(size).alias("n"), F.sum(size * F.col(target)).alias("pos")).collect()
    counts = {r[0]: r["n"] for r in per_period}
    positives = {r[0]: r["pos"] for r in per_period}
    total = sum(counts.values())
    levels = sorted(p for p in counts if p is not None)
    per_rows = [(p, 0 < counts[p] < total) for p in levels[1:]]
    kept = [c for c, k in ind_rows if k]
    if not kept:
        raise ValueError("no indicator survives the separation screen")
    # With one dummy per period, a period whose rows are all of one class
    # separates the data exactly: the logit maximum does not exist.
    separated = len(levels) > 1 and any(positives[p] in (0, counts[p]) for p in levels)
    # A period with no action at all has no finite count-model maximum either.
    zero_period = len(levels) > 1 and any(positives[p] == 0 for p in levels)
    return Screen(kept, [p for p, k in per_rows if k], ind_rows, per_rows, separated, zero_period)


def z_columns(n: int) -> list[str]:
    """Names of the design's indicator value columns."""
    return [f"z{i}" for i in range(n)]


def design_columns(df: DataFrame, screen: Screen, period: str) -> DataFrame:
    """Compact design: kept indicator values as plain double columns
    z0, z1, ... (cheap to hand to Arrow) and the period's dummy position
    (-1 for the baseline or a dropped level)."""
    levels = F.array(*[F.lit(p) for p in screen.periods]) if screen.periods else F.array().cast("array<string>")
    return df.select(
        "*",
        *[F.col(c).cast("double").alias(z) for c, z in zip(screen.indicators, z_columns(len(screen.indicators)))],
        (F.coalesce(F.array_position(levels, F.col(period)), F.lit(0)) - 1).cast("int").alias("pidx"),
    )


def dense_features(design: DataFrame, n_periods: int, n_indicators: int) -> F.Column:
    """The full dense row [1, z..., dummies...] as an array<double>."""
    dummies = F.transform(F.sequence(F.lit(0), F.lit(max(n_periods - 1, 0))), lambda k: F.when(k == F.col("pidx"), 1.0).otherwise(0.0))
    if n_periods == 0:
        dummies = F.array().cast("array<double>")
    values = F.array(F.lit(1.0), *[F.col(z) for z in z_columns(n_indicators)])
    return F.concat(values, dummies)
