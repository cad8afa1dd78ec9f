"""Jobs over the seven indicator feeds.

Feeds arrive long: one text row per series key and period. The normalisers
reshape each to one row per area and quarter with a column per series.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.numeric import parse_decimal
from panelmill.functions.periods import quarter_ordinal
from panelmill.operators import aggregate, feeds, quality, trend
from panelmill.sources.manifest import load_manifest
from panelmill.sources.sinks import scan_csv, write_csv
from panelmill.sources.tables import FEED_NAMES, read_table
from panelmill.sources.workspace import materialize, run_dir


log = logging.getLogger(__name__)


def ingest_csv_feeds(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """All observations of the feeds downloaded to ``csv_dir``, one table for all.

    Each feed is a headed file or folder ``<name>.csv`` of text. It is read once and
    written with its types; one that is missing, empty, broken or no feed at all is
    logged and adds no rows. The job fails if no feed loads.
    """
    out = output_dir or run_dir(spark, "csv_feeds")
    loaded = []
    for name in FEED_NAMES:
        try:
            table = materialize(feeds.observations(scan_csv(spark, os.path.join(csv_dir, f"{name}.csv")), name), os.path.join(out, name))
        except (ValueError, PySparkException, Py4JJavaError) as error:
            log.warning("feed %s is left out: %s", name, str(error).splitlines()[0])
            continue
        if table.isEmpty():
            log.warning("feed %s is left out: it has no rows", name)
        else:
            loaded.append(table)
    if not loaded:
        raise ValueError(f"no feed could be loaded from {csv_dir}")
    return reduce(DataFrame.unionByName, loaded)


def _normalised(feed: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return feeds.NORMALISERS[feed](read_table(spark, data_dir, feed))

    job.__name__ = f"{feed}_indicators"
    job.__doc__ = f"Area x quarter indicators of the {feed} feed."
    return job


credit_gap_indicators = _normalised("credit_gap")
total_credit_indicators = _normalised("total_credit")
debt_service_ratio_indicators = _normalised("debt_service_ratio")
residential_property_price_indicators = _normalised("residential_property_price")
commercial_property_price_indicators = _normalised("commercial_property_price")
effective_exchange_rate_indicators = _normalised("effective_exchange_rate")
policy_rate_indicators = _normalised("central_bank_policy_rate")


def computed_credit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-to-GDP trend and gap computed from total credit, for areas whose credit
    gap is not published. Later values never change an earlier row."""
    rows = read_table(spark, data_dir, "total_credit").where(
        "FREQ = 'Q' AND TC_BORROWERS = 'P' AND TC_LENDERS = 'A' AND UNIT_TYPE = '770' AND VALUATION = 'M' AND TC_ADJUST = 'A'"
    )
    values = rows.select(
        F.col("BORROWERS_CTY").alias("country"), F.col("TIME_PERIOD").alias("year_quarter"),
        quarter_ordinal("TIME_PERIOD").alias("quarter"), parse_decimal("OBS_VALUE").alias("actual"),
    ).where(F.abs("actual") < float("inf"))
    return trend.add_running_trend(values, "country", "quarter", "actual").select(
        "country", "year_quarter", "actual", F.col("trend").alias("trend_hp_filter"), (F.col("actual") - F.col("trend")).alias("trend_actual")
    )


def load_feeds_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of each manifest entry: skipped, loaded (with rows) or failed."""
    _, report = load_manifest(spark, read_table(spark, data_dir, "feed_manifest"), data_dir, landed=set(FEED_NAMES))
    return report


def manifest_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The named collection of loaded feeds from the manifest."""
    collection, _ = load_manifest(spark, read_table(spark, data_dir, "feed_manifest"), data_dir, landed=set(FEED_NAMES))
    return collection


def normalise_collection(collection: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply the normaliser of every known feed name; unknown names are skipped."""
    return {name: feeds.NORMALISERS[name](df) for name, df in collection.items() if name in feeds.NORMALISERS}


def normalize_feeds(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Normalise every manifest feed, save each as a headed table, and report
    rows and columns of each saved result."""
    normalised = normalise_collection(manifest_feeds(spark, data_dir))
    out = output_dir or run_dir(spark, "normalized_feeds")
    reports = []
    for name in [n for n in FEED_NAMES if n in normalised]:
        saved = materialize(normalised[name], os.path.join(out, name, "parquet"))
        write_csv(saved, os.path.join(out, name, "csv"))
        reports.append(saved.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("feed"), F.col("rows").cast("long"), F.lit(len(saved.columns)).cast("int").alias("columns")
        ))
    return reduce(lambda a, b: a.unionByName(b), reports)


def credit_gap_trend_slice(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw credit-to-GDP trend rows as delivered text; written as headed CSV."""
    rows = feeds.slice_series(read_table(spark, data_dir, "credit_gap"), {"CG_DTYPE": "B"})
    out = output_dir or run_dir(spark, "credit_gap_trend_slice")
    result = materialize(rows, os.path.join(out, "parquet"))
    write_csv(result, os.path.join(out, "csv"))
    return result


def private_credit_slice(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw total credit to the non-financial sector in percent of GDP; written as headed CSV."""
    rows = feeds.slice_series(read_table(spark, data_dir, "total_credit"), {"UNIT_TYPE": "770", "TC_BORROWERS": "C"})
    out = output_dir or run_dir(spark, "private_credit_slice")
    result = materialize(rows, os.path.join(out, "parquet"))
    write_csv(result, os.path.join(out, "csv"))
    return result


def union_feed_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit gap and total credit rows concatenated by column name."""
    frames = {n: read_table(spark, data_dir, n) for n in ["credit_gap", "total_credit"]}
    u = aggregate.union_by_name(frames)
    order = [
        "source", "FREQ", "BORROWERS_CTY", "TC_BORROWERS", "TC_LENDERS", "CG_DTYPE", "VALUATION",
        "UNIT_TYPE", "TC_ADJUST", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "TITLE_TS",
    ]
    return u.select(*[c for c in order if c in u.columns], *[c for c in u.columns if c not in order])


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, values missing after parsing, values missing before."""
    parts = [quality.coercion_failures(read_table(spark, data_dir, n), n) for n in FEED_NAMES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural checks of every delivered feed."""
    parts = [quality.validate_feed(read_table(spark, data_dir, n), n) for n in FEED_NAMES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five credit gap rows by area, series type and period."""
    return aggregate.preview_rows(read_table(spark, data_dir, "credit_gap"), ["BORROWERS_CTY", "CG_DTYPE", "TIME_PERIOD"], 5)


# DuckDB statements stating what the feed jobs return, over views named
# after the input tables. A value is the trimmed OBS_VALUE read as a decimal
# number, 0.0 when it is not one.
_VALUE_SQL = (
    "COALESCE(CASE WHEN regexp_full_match(trim(OBS_VALUE), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(OBS_VALUE) AS DOUBLE) END, 0.0)"
)
_PARSES_SQL = (
    "regexp_full_match(trim(OBS_VALUE), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
)
_MONTH_QUARTER_SQL = (
    "substr(TIME_PERIOD, 1, 4) || '-Q' || CAST((CAST(substr(TIME_PERIOD, 6, 2) AS INTEGER) - 1) // 3 + 1 AS VARCHAR)"
)

CREDIT_GAP_INDICATORS_SQL = f"""
SELECT BORROWERS_CTY AS country, TIME_PERIOD AS year_quarter,
       MAX(CASE WHEN CG_DTYPE = 'A' THEN v END) AS actual,
       MAX(CASE WHEN CG_DTYPE = 'B' THEN v END) AS trend_hp_filter,
       MAX(CASE WHEN CG_DTYPE = 'C' THEN v END) AS trend_actual
FROM (SELECT *, {_VALUE_SQL} AS v FROM credit_gap WHERE CG_DTYPE IN ('A', 'B', 'C'))
GROUP BY 1, 2
"""

DEBT_SERVICE_RATIO_INDICATORS_SQL = f"""
SELECT BORROWERS_CTY AS country, TIME_PERIOD AS year_quarter,
       MAX(CASE WHEN DSR_BORROWERS = 'H' THEN v END) AS households_and_npishs,
       MAX(CASE WHEN DSR_BORROWERS = 'N' THEN v END) AS non_financial_corporations,
       MAX(CASE WHEN DSR_BORROWERS = 'P' THEN v END) AS private_non_financial_sector
FROM (SELECT *, {_VALUE_SQL} AS v FROM debt_service_ratio WHERE DSR_BORROWERS IN ('H', 'N', 'P'))
GROUP BY 1, 2
"""

RESIDENTIAL_PROPERTY_PRICE_INDICATORS_SQL = f"""
SELECT REF_AREA AS country, TIME_PERIOD AS year_quarter,
       MAX(CASE WHEN UNIT_MEASURE = '628' THEN v END) AS index_vs_2010,
       MAX(CASE WHEN UNIT_MEASURE = '771' THEN v END) AS yoy_changes_pct
FROM (SELECT *, {_VALUE_SQL} AS v FROM residential_property_price
      WHERE VALUE = 'R' AND UNIT_MEASURE IN ('628', '771'))
GROUP BY 1, 2
"""

COMMERCIAL_PROPERTY_PRICE_INDICATORS_SQL = f"""
SELECT REF_AREA AS country, TIME_PERIOD AS year_quarter, AVG({_VALUE_SQL}) AS average_index
FROM commercial_property_price
WHERE FREQ = 'Q' AND (UNIT_MEASURE IS NULL OR UNIT_MEASURE NOT IN ('USD', 'AED', 'PHP'))
GROUP BY 1, 2
"""

EFFECTIVE_EXCHANGE_RATE_INDICATORS_SQL = f"""
WITH monthly AS (
  SELECT REF_AREA, TIME_PERIOD,
         MAX(CASE WHEN EER_TYPE = 'N' THEN v END) AS nominal,
         MAX(CASE WHEN EER_TYPE = 'R' THEN v END) AS real
  FROM (SELECT *, {_VALUE_SQL} AS v FROM effective_exchange_rate
        WHERE FREQ = 'M' AND EER_BASKET = 'B' AND EER_TYPE IN ('N', 'R'))
  GROUP BY 1, 2
)
SELECT REF_AREA AS country, {_MONTH_QUARTER_SQL} AS year_quarter, AVG(nominal) AS nominal, AVG(real) AS real
FROM monthly
GROUP BY 1, 2
"""

POLICY_RATE_INDICATORS_SQL = f"""
SELECT REF_AREA AS country, {_MONTH_QUARTER_SQL} AS year_quarter, MAX({_VALUE_SQL}) AS quarterly_max
FROM central_bank_policy_rate
WHERE FREQ = 'M' AND (OBS_STATUS IS NULL OR OBS_STATUS <> 'M')
GROUP BY 1, 2
"""

CREDIT_GAP_TREND_SLICE_SQL = """
SELECT BORROWERS_CTY, TIME_PERIOD, OBS_VALUE FROM credit_gap WHERE CG_DTYPE = 'B'
"""

PRIVATE_CREDIT_SLICE_SQL = """
SELECT BORROWERS_CTY, TIME_PERIOD, OBS_VALUE FROM total_credit WHERE UNIT_TYPE = '770' AND TC_BORROWERS = 'C'
"""

COERCION_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feed, COUNT(*) AS total_rows, "
    f"COUNT(*) FILTER (WHERE OBS_VALUE IS NULL OR NOT {_PARSES_SQL}) AS failures, "
    f"COUNT(*) FILTER (WHERE OBS_VALUE IS NULL) AS already_null FROM {name}"
    for name in FEED_NAMES
)

FEED_PREVIEW_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY BORROWERS_CTY, CG_DTYPE, TIME_PERIOD) AS INTEGER) AS position, *
FROM credit_gap
ORDER BY BORROWERS_CTY, CG_DTYPE, TIME_PERIOD
LIMIT 5
"""

_SECTORS_SQL = [
    ("G", "general_government"),
    ("H", "households_and_npishs"),
    ("C", "non_financial_sector"),
    ("N", "non_financial_corporations"),
    ("P", "private_non_financial_sector"),
]
_LENDERS_SQL = [("A", "all_sector"), ("B", "domestic_banks")]

TOTAL_CREDIT_INDICATORS_SQL = (
    "SELECT BORROWERS_CTY AS country, TIME_PERIOD AS year_quarter,\n       "
    + ",\n       ".join(
        f"MAX(CASE WHEN TC_BORROWERS = '{b}' AND TC_LENDERS = '{lc}' THEN v END) AS {s}_{l}"
        for lc, l in _LENDERS_SQL
        for b, s in _SECTORS_SQL
    )
    + f"""
FROM (SELECT *, {_VALUE_SQL} AS v FROM total_credit
      WHERE UNIT_TYPE = '770' AND VALUATION = 'M' AND TC_ADJUST = 'A' AND TC_LENDERS IN ('A', 'B')
        AND TC_BORROWERS IN ('G', 'H', 'C', 'N', 'P'))
GROUP BY 1, 2
"""
)

UNION_FEED_EXTRACTS_SQL = """
SELECT 'credit_gap' AS source, FREQ, BORROWERS_CTY, TC_BORROWERS, TC_LENDERS, CG_DTYPE,
       CAST(NULL AS VARCHAR) AS VALUATION, CAST(NULL AS VARCHAR) AS UNIT_TYPE, CAST(NULL AS VARCHAR) AS TC_ADJUST,
       TIME_PERIOD, OBS_VALUE, OBS_STATUS, TITLE_TS
FROM credit_gap
UNION ALL
SELECT 'total_credit', FREQ, BORROWERS_CTY, TC_BORROWERS, TC_LENDERS, CAST(NULL AS VARCHAR),
       VALUATION, UNIT_TYPE, TC_ADJUST, TIME_PERIOD, OBS_VALUE, OBS_STATUS, TITLE_TS
FROM total_credit
"""

VALIDATE_FEEDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feed, c.name AS "check", 'error' AS severity, c.passed, c.observed FROM (
  SELECT COUNT(*) AS n,
         COUNT(*) FILTER (WHERE {_PARSES_SQL} AND isfinite(TRY_CAST(trim(OBS_VALUE) AS DOUBLE))) AS numeric,
         (SELECT COUNT(*) FROM information_schema.columns WHERE table_name = '{name}') AS ncols
  FROM {name}
) s, LATERAL (VALUES
  ('has_rows', s.n > 0, CAST(s.n AS VARCHAR)),
  ('min_columns', s.ncols >= 3, CAST(s.ncols AS VARCHAR)),
  ('has_time_period', TRUE, 'present'),
  ('has_obs_value', TRUE, 'present'),
  ('has_numeric_value', s.numeric > 0, CAST(s.numeric AS VARCHAR))
) c(name, passed, observed)"""
    for name in FEED_NAMES
)

_LANDED_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}.parquet' AS filename, CAST(COUNT(*) AS BIGINT) AS n FROM {name}" for name in FEED_NAMES
)

LOAD_FEEDS_FROM_MANIFEST_SQL = f"""
WITH landed AS ({_LANDED_COUNTS_SQL})
SELECT m.name, m.url, m.filename,
       CASE WHEN m.name IS NULL OR trim(m.name) = '' OR m.url IS NULL OR trim(m.url) = ''
                 OR m.filename IS NULL OR trim(m.filename) = '' THEN 'skipped'
            WHEN l.n IS NOT NULL THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN m.name IS NULL OR trim(m.name) = '' OR m.url IS NULL OR trim(m.url) = ''
                 OR m.filename IS NULL OR trim(m.filename) = '' THEN NULL ELSE l.n END AS rows
FROM feed_manifest m LEFT JOIN landed l ON l.filename = m.filename
"""

_INDICATOR_SQL = {
    "credit_gap": (CREDIT_GAP_INDICATORS_SQL, 5),
    "total_credit": (TOTAL_CREDIT_INDICATORS_SQL, 12),
    "debt_service_ratio": (DEBT_SERVICE_RATIO_INDICATORS_SQL, 5),
    "residential_property_price": (RESIDENTIAL_PROPERTY_PRICE_INDICATORS_SQL, 4),
    "commercial_property_price": (COMMERCIAL_PROPERTY_PRICE_INDICATORS_SQL, 3),
    "effective_exchange_rate": (EFFECTIVE_EXCHANGE_RATE_INDICATORS_SQL, 4),
    "central_bank_policy_rate": (POLICY_RATE_INDICATORS_SQL, 3),
}

NORMALIZE_FEEDS_SQL = f"""
WITH report AS ({LOAD_FEEDS_FROM_MANIFEST_SQL}),
loaded AS (SELECT DISTINCT name FROM report WHERE status = 'loaded')
""" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feed, (SELECT CAST(COUNT(*) AS BIGINT) FROM ({sql})) AS rows, {ncols} AS columns "
    f"WHERE '{name}' IN (SELECT name FROM loaded)"
    for name, (sql, ncols) in _INDICATOR_SQL.items()
)
