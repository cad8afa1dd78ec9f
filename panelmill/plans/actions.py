"""Jobs over the policy-action sheets.

The tightening and loosening sheets are wide: one row per area and month,
one text column per tool. These jobs melt them to long tables, label
quarters, and aggregate to quarterly action counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.periods import compact_quarter_label, month_to_quarter, quarter_end, quarter_label
from panelmill.operators import aggregate, quality, reshape
from panelmill.sources.sinks import write_csv
from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

# Sheet name -> tool-column marker and direction label.
DIRECTIONS = {
    "tightening_sheet": ("_T", "tightening"),
    "loosening_sheet": ("_L", "loosening"),
}


def quarterly_from_sheet(sheet: DataFrame, suffix: str = "_T") -> DataFrame:
    """Validated quarterly action counts of one sheet (total column dropped).

    The column checks need only the schema, and emptiness is a one-row
    probe of the scan. Counts are aggregated on the wide rows and melted
    afterwards; the total column is never read.
    """
    quality.require_sheet(sheet)
    return aggregate.quarterly_actions_wide(sheet, suffix=suffix)


def unpivot_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tightening sheet as one row per area, month and tool."""
    return reshape.unpivot_actions(read_table(spark, data_dir, "tightening_sheet"), suffix="_T")


def validate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check table of the long tightening actions."""
    return quality.validate_actions(unpivot_actions(spark, data_dir))


def quarterly_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly tightening counts per area and tool: sum and largest month."""
    return quarterly_from_sheet(read_table(spark, data_dir, "tightening_sheet"), "_T")


def action_panels(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarterly counts of both directions in one table, written as CSV.

    Each sheet is aggregated on its own plan and the two are unioned with a
    direction label. The counts are written once, one row per area and quarter;
    the CSV and the result read them from there, so the aggregation runs once.
    """
    parts = []
    for name, (suffix, direction) in DIRECTIONS.items():
        sheet = read_table(spark, data_dir, name)
        quality.require_sheet(sheet)
        parts.append(aggregate.quarterly_counts(sheet, suffix).withColumn("direction", F.lit(direction)))
    out = output_dir or run_dir(spark, "action_panels")
    result = aggregate.expand_tools(materialize(parts[0].unionByName(parts[1]), os.path.join(out, "quarterly_counts")))
    write_csv(result, os.path.join(out, "quarterly_actions_csv"))
    return result


def unpivot_main_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main tightening tools only, in the exploration layout."""
    return reshape.unpivot_main_tools(read_table(spark, data_dir, "tightening_sheet"))


def unpivot_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subcategory tightening columns split into parent tool and subcategory."""
    return reshape.unpivot_subcategories(read_table(spark, data_dir, "tightening_sheet"))


def quarterly_actions_split(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarterly sum and maximum of main tools; written as two headed CSVs."""
    split = aggregate.quarterly_actions_split(unpivot_main_tools(spark, data_dir))
    out = output_dir or run_dir(spark, "quarterly_actions_split")
    result = materialize(split, os.path.join(out, "parquet"))
    keys = ["iso2", "MaPP_Tool", "YearQuarter"]
    write_csv(result.select(*keys, "OBS_Tightening_Aggregated"), os.path.join(out, "aggregated_csv"))
    write_csv(result.select(*keys, "OBS_Tightening_Binary"), os.path.join(out, "binary_csv"))
    return result


def sheet_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter labels and quarter end for every (Year, Month) in the sheet."""
    months = read_table(spark, data_dir, "tightening_sheet").select("Year", "Month").distinct()
    return months.select(
        F.col("Year").cast("long").alias("Year"),
        F.col("Month").cast("long").alias("Month"),
        month_to_quarter("Month").alias("quarter"),
        quarter_label("Year", "Month").alias("year_quarter"),
        compact_quarter_label("Year", "Month").alias("year_quarter_compact"),
        quarter_end("Year", "Month").alias("quarter_end"),
    )


# DuckDB statements stating what the sheet jobs return, over views named
# after the input tables. A tool cell counts its trimmed text read as a
# decimal number, truncated toward zero, and 0 when it is not one.
_CELL_COUNT_SQL = (
    "COALESCE(CAST(trunc(CASE WHEN regexp_full_match(trim(cell), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trim(cell) AS DOUBLE) END) AS BIGINT), 0)"
)

_SUBCATEGORY_RE = "_(HH|Corp|Gen|FX|FCD)_T"
_IDS_SQL = "Country, iso2, iso3, ifscode, AE, EMDE, Year, Month"


def _unpivot_sql(table: str, marker: str) -> str:
    """Long action rows of one sheet (every non-identifier column a tool)."""
    return f"""
WITH long AS (
  SELECT * FROM {table}
  UNPIVOT INCLUDE NULLS (cell FOR tool IN (COLUMNS(* EXCLUDE ({_IDS_SQL}))))
)
SELECT Country AS country, iso2 AS country_code, iso3 AS country_code_iso3,
       CAST(ifscode AS BIGINT) AS ifs_code,
       CAST(COALESCE(AE, 0) AS BIGINT) AS advanced, CAST(COALESCE(EMDE, 0) AS BIGINT) AS emerging,
       CAST(Year AS BIGINT) AS year, CAST(Month AS BIGINT) AS month,
       CAST(Year AS VARCHAR) || '-Q' || CAST((Month - 1) // 3 + 1 AS VARCHAR) AS year_quarter,
       regexp_replace(tool, '{marker}$', '') AS mapp_tool,
       {_CELL_COUNT_SQL} AS obs
FROM long
"""


def _quarterly_sql(table: str, marker: str) -> str:
    return f"""
WITH long AS ({_unpivot_sql(table, marker)})
SELECT country, country_code, mapp_tool, advanced, emerging, year, year_quarter,
       CAST(SUM(obs) AS BIGINT) AS obs_agg, CAST(MAX(obs) AS BIGINT) AS obs_bin
FROM long
WHERE mapp_tool <> 'SUM_17'
GROUP BY ALL
"""


UNPIVOT_ACTIONS_SQL = _unpivot_sql("tightening_sheet", "_T")

QUARTERLY_ACTIONS_SQL = _quarterly_sql("tightening_sheet", "_T")

ACTION_PANELS_SQL = f"""
SELECT *, 'tightening' AS direction FROM ({_quarterly_sql("tightening_sheet", "_T")})
UNION ALL
SELECT *, 'loosening' AS direction FROM ({_quarterly_sql("loosening_sheet", "_L")})
"""

UNPIVOT_MAIN_TOOLS_SQL = f"""
WITH long AS (
  SELECT iso2, Year, Month, tool, cell FROM tightening_sheet
  UNPIVOT INCLUDE NULLS (cell FOR tool IN (COLUMNS(lambda c: ends_with(c, '_T')
      AND NOT regexp_matches(c, '{_SUBCATEGORY_RE}') AND c <> 'SUM_17_T')))
)
SELECT iso2, CAST(Year AS BIGINT) AS Year, CAST(Month AS BIGINT) AS Month,
       regexp_replace(tool, '_T$', '') AS MaPP_Tool, CAST(NULL AS VARCHAR) AS Subcategory,
       {_CELL_COUNT_SQL} AS OBS_Tightening
FROM long
"""

UNPIVOT_SUBCATEGORIES_SQL = f"""
WITH long AS (
  SELECT iso2, Year, Month, tool, cell FROM tightening_sheet
  UNPIVOT INCLUDE NULLS (cell FOR tool IN (COLUMNS(lambda c: regexp_matches(c, '{_SUBCATEGORY_RE}'))))
)
SELECT iso2, CAST(Year AS BIGINT) AS Year, CAST(Month AS BIGINT) AS Month,
       regexp_extract(tool, '^(.*?){_SUBCATEGORY_RE}', 1) AS MaPP_Tool,
       regexp_extract(tool, '^(.*?){_SUBCATEGORY_RE}', 2) AS Subcategory,
       {_CELL_COUNT_SQL} AS OBS_Tightening
FROM long
"""

QUARTERLY_ACTIONS_SPLIT_SQL = f"""
SELECT iso2, MaPP_Tool, CAST(Year AS VARCHAR) || 'Q' || CAST((Month - 1) // 3 + 1 AS VARCHAR) AS YearQuarter,
       CAST(SUM(OBS_Tightening) AS BIGINT) AS OBS_Tightening_Aggregated,
       CAST(MAX(OBS_Tightening) AS BIGINT) AS OBS_Tightening_Binary
FROM ({UNPIVOT_MAIN_TOOLS_SQL})
WHERE iso2 IS NOT NULL
GROUP BY ALL
"""

VALIDATE_ACTIONS_SQL = f"""
SELECT 'not_empty' AS "check", 'error' AS severity, COUNT(*) > 0 AS passed, CAST(COUNT(*) AS VARCHAR) AS observed
FROM ({UNPIVOT_ACTIONS_SQL})
UNION ALL SELECT 'required_columns', 'error', TRUE, ''
UNION ALL SELECT 'year_numeric', 'warning', TRUE, 'bigint'
UNION ALL SELECT 'month_numeric', 'warning', TRUE, 'bigint'
UNION ALL SELECT 'obs_numeric', 'warning', TRUE, 'bigint'
"""

SHEET_PERIOD_LABELS_SQL = """
SELECT DISTINCT CAST(Year AS BIGINT) AS Year, CAST(Month AS BIGINT) AS Month,
       CASE WHEN Month BETWEEN 1 AND 12 THEN 'Q' || CAST((Month - 1) // 3 + 1 AS VARCHAR) ELSE 'Q?' END AS quarter,
       CAST(Year AS VARCHAR) || '-' || CASE WHEN Month BETWEEN 1 AND 12 THEN 'Q' || CAST((Month - 1) // 3 + 1 AS VARCHAR) ELSE 'Q?' END AS year_quarter,
       CAST(Year AS VARCHAR) || CASE WHEN Month BETWEEN 1 AND 12 THEN 'Q' || CAST((Month - 1) // 3 + 1 AS VARCHAR) ELSE 'Q?' END AS year_quarter_compact,
       CASE WHEN Month BETWEEN 1 AND 12
            THEN CAST(last_day(make_date(CAST(Year AS BIGINT), CAST(((Month - 1) // 3 + 1) * 3 AS BIGINT), 1)) AS DATE) END AS quarter_end
FROM tightening_sheet
"""


def net_policy_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and quarter: tightening and loosening actions summed over all
    tools (subcategory columns included, totals excluded), and their
    difference, the net tightening stance.

    Both sheets go through the same wide quarterly aggregation; the two
    results meet in one full outer join on (area code, quarter), so a
    quarter with actions in only one direction counts 0 for the other.
    """
    keys = ["country_code", "year_quarter"]
    sides = []
    for name, (suffix, direction) in DIRECTIONS.items():
        q = quarterly_from_sheet(read_table(spark, data_dir, name), suffix)
        sides.append(q.groupBy(*keys).agg(F.sum("obs_agg").cast("long").alias(f"{direction}_actions")))
    joined = sides[0].join(sides[1], keys, "full")
    return joined.select(
        *keys,
        F.coalesce("tightening_actions", F.lit(0)).alias("tightening_actions"),
        F.coalesce("loosening_actions", F.lit(0)).alias("loosening_actions"),
        (F.coalesce("tightening_actions", F.lit(0)) - F.coalesce("loosening_actions", F.lit(0))).alias("net_tightening"),
    )


NET_POLICY_STANCE_SQL = f"""
WITH t AS (SELECT country_code, year_quarter, CAST(SUM(obs_agg) AS BIGINT) AS n FROM ({_quarterly_sql("tightening_sheet", "_T")}) GROUP BY 1, 2),
     l AS (SELECT country_code, year_quarter, CAST(SUM(obs_agg) AS BIGINT) AS n FROM ({_quarterly_sql("loosening_sheet", "_L")}) GROUP BY 1, 2)
SELECT COALESCE(t.country_code, l.country_code) AS country_code, COALESCE(t.year_quarter, l.year_quarter) AS year_quarter,
       COALESCE(t.n, 0) AS tightening_actions, COALESCE(l.n, 0) AS loosening_actions,
       COALESCE(t.n, 0) - COALESCE(l.n, 0) AS net_tightening
FROM t FULL OUTER JOIN l ON t.country_code = l.country_code AND t.year_quarter = l.year_quarter
"""
