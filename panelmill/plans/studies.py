"""Checks and descriptive studies around the panel.

Which sources cover the chosen areas, which indicator values are suspicious,
and how indicators move around policy actions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelmill.functions.numeric import parse_decimal
from panelmill.functions.periods import quarter_label, quarter_ordinal, year_month_to_quarter
from panelmill.plans.actions import DIRECTIONS, quarterly_from_sheet
from panelmill.plans.analysis import ANALYSIS_TABLE_SQL, SPEC, build_analysis_table
from panelmill.plans.panel import merged_indicators
from panelmill.plans.presets import ANALYSIS_RENAMES, INDICATORS
from panelmill.sources.tables import FEED_NAMES, read_table


def outliers(values: DataFrame, keys: list[str], indicators: list[str], limit: float) -> DataFrame:
    """Values more than ``limit`` population standard deviations from their indicator's mean."""
    long = values.unpivot(keys, indicators, "indicator", "value").where("value IS NOT NULL")
    # One row per indicator, so the broadcast is bounded.
    spread = long.groupBy("indicator").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")).where("sd > 0")
    scored = long.join(F.broadcast(spread), "indicator").withColumn("z_score", (F.col("value") - F.col("mean")) / F.col("sd"))
    # The margin keeps a value at exactly the limit in, whatever the rounding.
    return scored.where(F.abs("z_score") > limit + 1e-9).select(*keys, "indicator", "value", "z_score")


def outlier_screen(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Indicator values to check before modelling; each area-quarter counts once."""
    keys = [SPEC.area, SPEC.period]
    quarters = build_analysis_table(spark, data_dir).select(*keys, *INDICATORS).dropDuplicates(keys)
    return outliers(quarters, keys, INDICATORS, limit)


def _quarter_of(period: str) -> Column:
    """The quarter of a quarterly, monthly or daily period; null for others."""
    p = F.col(period)
    month = F.when(p.rlike(r"^[0-9]{4}-[0-9]{2}(-[0-9]{2})?$"), F.substring(p, 1, 7))
    return F.when(p.rlike(r"^[0-9]{4}-Q[1-4]$"), p).otherwise(year_month_to_quarter(month))


def scope_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows and first and last quarter per chosen area and source.

    Areas that no source covers keep their rows, with ``no_data`` true.
    """
    parts = []
    for name in [*DIRECTIONS, *FEED_NAMES]:
        rows = read_table(spark, data_dir, name)
        if name in DIRECTIONS:
            rows = rows.select("iso2", quarter_label("Year", "Month").alias("quarter"))
        else:
            area = "BORROWERS_CTY" if "BORROWERS_CTY" in rows.columns else "REF_AREA"
            rows = rows.where(F.abs(parse_decimal("OBS_VALUE")) < float("inf")).select(F.col(area).alias("iso2"), _quarter_of("TIME_PERIOD").alias("quarter"))
        found = rows.groupBy("iso2").agg(F.count("*").alias("observations"), F.min("quarter").alias("first_quarter"), F.max("quarter").alias("last_quarter"))
        parts.append(found.withColumn("source", F.lit(name)))
    sources = F.explode(F.array(*[F.lit(n) for n in [*DIRECTIONS, *FEED_NAMES]]))
    areas = read_table(spark, data_dir, "country_scope").select("iso2", "country_name", sources.alias("source"))
    table = areas.join(reduce(DataFrame.unionByName, parts), ["iso2", "source"], "left").fillna(0, ["observations"])
    total = F.sum("observations").over(Window.partitionBy("iso2"))
    return table.select("iso2", "country_name", "source", "observations", "first_quarter", "last_quarter", (total == 0).alias("no_data"))


def event_study(events: DataFrame, indicators: DataFrame, names: list[str], reach: int) -> DataFrame:
    """Mean indicator values around events, and their change from the event's quarter.

    ``events`` has (direction, country_code, quarter) and ``indicators`` one row
    per (country_code, quarter), quarters being consecutive numbers.
    """
    at_event = indicators.select("country_code", "quarter", *[F.col(c).alias(f"{c}_0") for c in names])
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach)))
    around = events.join(at_event, ["country_code", "quarter"], "left").withColumn("offset", offsets)
    around = around.withColumn("quarter", F.col("quarter") + F.col("offset")).join(indicators, ["country_code", "quarter"], "left")
    figures = [
        F.struct(F.count(c).alias("n_values"), F.avg(c).alias("mean_value"), F.avg(F.col(c) - F.col(f"{c}_0")).alias("mean_change")).alias(c)
        for c in names
    ]
    means = around.groupBy("direction", "offset").agg(*figures).unpivot(["direction", "offset"], names, "indicator", "found")
    # Every combination has a row, also when a direction has no event at all.
    grid = events.sparkSession.createDataFrame(
        [(d, c, k) for _, d in DIRECTIONS.values() for c in names for k in range(-reach, reach + 1)],
        "direction string, indicator string, offset int",
    )
    keys = ["direction", "indicator", "offset"]
    return grid.join(means, keys, "left").select(*keys, F.coalesce("found.n_values", F.lit(0)).alias("n_values"), "found.mean_value", "found.mean_change")


def policy_event_study(spark: SparkSession, data_dir: str, reach: int = 8) -> DataFrame:
    """How the indicators move in the quarters around tightening and loosening."""
    parts = []
    for name, (suffix, direction) in DIRECTIONS.items():
        actions = quarterly_from_sheet(read_table(spark, data_dir, name), suffix).where("obs_bin > 0")
        parts.append(actions.select(F.lit(direction).alias("direction"), "country_code", quarter_ordinal("year_quarter").alias("quarter")))
    scope = read_table(spark, data_dir, "country_scope").select(F.col("iso2").alias("country_code"))
    events = parts[0].unionByName(parts[1]).distinct().join(scope, "country_code", "left_semi")
    series = [F.col(old).alias(new) for old, new in ANALYSIS_RENAMES.items() if new in INDICATORS]
    indicators = merged_indicators(spark, data_dir).select("country_code", quarter_ordinal("year_quarter").alias("quarter"), *series)
    return event_study(events, indicators.where("quarter IS NOT NULL"), INDICATORS, reach)


# DuckDB statement of the outlier screen.
OUTLIER_SCREEN_SQL = f"""
WITH q AS (SELECT DISTINCT country_code, period, {", ".join(INDICATORS)} FROM ({ANALYSIS_TABLE_SQL})),
long AS (UNPIVOT q ON {", ".join(INDICATORS)} INTO NAME indicator VALUE value),
s AS (SELECT indicator, AVG(value) AS mean, stddev_pop(value) AS sd FROM long GROUP BY indicator)
SELECT country_code, period, indicator, value, (value - mean) / sd AS z_score
FROM long JOIN s USING (indicator) WHERE sd > 0 AND abs(value - mean) / sd > 3.000000001
"""
