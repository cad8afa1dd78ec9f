"""Building the area x tool x quarter panel.

Quarterly tightening counts get the same-quarter indicators of all seven
feeds (left join, never changing the row count), then the panel is
restricted to the areas in scope and enriched with their attributes. All of
this depends on area and quarter alone, so it is joined to one row per area and
quarter, and only then does every tool get a row of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators import aggregate, feeds, joins, quality
from panelmill.plans.actions import DIRECTIONS
from panelmill.plans.feeds import manifest_feeds, normalise_collection
from panelmill.sources.sinks import write_csv
from panelmill.sources.tables import FEED_NAMES, read_table
from panelmill.sources.workspace import materialize, run_dir

ACTION_KEYS = ["country", "country_code", "mapp_tool", "advanced", "emerging", "year", "year_quarter"]


def merge_indicators(normalised: dict[str, DataFrame]) -> DataFrame:
    """All normalised series side by side, one row per area and quarter
    seen in any feed; columns are ``<feed>_<series>``."""
    keys = ["country", "year_quarter"]
    prefixed = [joins.prefix_columns(normalised[n], n, keys) for n in FEED_NAMES if n in normalised]
    merged = joins.merge_unique_keyed(prefixed, keys)
    return merged.withColumnRenamed("country", "country_code")


def feed_indicators(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {n: feeds.NORMALISERS[n](read_table(spark, data_dir, n)) for n in FEED_NAMES}


def with_indicators(counts: DataFrame, indicators: DataFrame) -> DataFrame:
    """Quarterly counts (see ``aggregate.quarterly_counts``) with same-quarter indicators."""
    return joins.attach_indicators(counts, indicators, ["country_code", "year_quarter"]).select(
        *counts.columns, *[c for c in indicators.columns if c not in ("country_code", "year_quarter")]
    )


def _checked_sheet(spark: SparkSession, data_dir: str, sheet: str) -> DataFrame:
    rows = read_table(spark, data_dir, sheet)
    quality.require_sheet(rows)
    return rows


def counts_from_sheet(spark: SparkSession, data_dir: str, sheet: str = "tightening_sheet") -> DataFrame:
    """Validated quarterly counts of one sheet, a row per area and quarter."""
    return aggregate.quarterly_counts(_checked_sheet(spark, data_dir, sheet), DIRECTIONS[sheet][0])


def merged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 indicator series of the seven feeds, merged by area and quarter."""
    return merge_indicators(feed_indicators(spark, data_dir))


def attach_indicators(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The unscoped panel: quarterly tightening rows with same-quarter
    indicators; written as Parquet, replacing earlier output."""
    out = output_dir or run_dir(spark, "unscoped_panel")
    return materialize(aggregate.expand_tools(area_quarters(spark, data_dir)), out)


def area_quarters(spark: SparkSession, data_dir: str, sheet: str = "tightening_sheet") -> DataFrame:
    """The unscoped panel before its tools get rows of their own.

    Tools are named after the join, which then moves and sorts their counts alone.
    """
    rows, suffix = _checked_sheet(spark, data_dir, sheet), DIRECTIONS[sheet][0]
    joined = with_indicators(aggregate.quarterly_lists(rows, suffix), merged_indicators(spark, data_dir))
    return aggregate.name_tools(joined, aggregate.tool_names(rows, suffix))


def scoped_area_quarters(spark: SparkSession, data_dir: str, sheet: str = "tightening_sheet") -> DataFrame:
    """The scoped panel before its tools get rows of their own."""
    return joins.scope_and_enrich(area_quarters(spark, data_dir, sheet), read_table(spark, data_dir, "country_scope"))


def _unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate.expand_tools(area_quarters(spark, data_dir))


def scoped_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel of the areas in scope, with name, income class, region and memberships."""
    return aggregate.expand_tools(scoped_area_quarters(spark, data_dir))


def distinct_scoped_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (code, name, class, region) of the areas left after scoping."""
    return scoped_panel(spark, data_dir).select("country_code", "country_name", "classification", "region").distinct()


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the unscoped panel."""
    return quality.missing_summary(_unscoped(spark, data_dir))


def coverage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-missing cells per panel column and quarter."""
    return quality.coverage_by(_unscoped(spark, data_dir), "year_quarter")


def coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-missing cells per panel column and area name."""
    return quality.coverage_by(_unscoped(spark, data_dir), "country")


def missingness_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every missing cell of the unscoped panel, by row keys and column.

    The tools of an area and quarter miss the same cells, as their own names and counts
    are never missing. So cells are looked up once per area and quarter.
    """
    by_quarter = area_quarters(spark, data_dir)
    keys = [c for c in ACTION_KEYS if c != "mapp_tool"]
    return aggregate.expand_tools(quality.missingness_map(by_quarter, [*keys, "tools"])).select(*ACTION_KEYS, "column_name")


def build_panel(spark: SparkSession, data_dir: str, output_dir: str | None = None, bom: bool = True) -> DataFrame:
    """Whole panel build with every intermediate output.

    Steps: validate and aggregate the tightening sheet; load the manifest's
    feeds and normalise them; merge; attach to the actions; profile the
    unscoped panel; scope and enrich; write the scoped panel as headed CSV, compressed with gzip.
    Every output is written with overwrite, so a rerun (also after a stop
    part-way) leaves the same files as a single run. Intermediate tables are
    materialised once and the later stages read them back, which also cuts
    lineage for recovery.
    """
    out = output_dir or run_dir(spark, "build_panel")
    counts = materialize(counts_from_sheet(spark, data_dir), os.path.join(out, "quarterly_counts"))
    aggregate.expand_tools(counts).write.mode("overwrite").parquet(os.path.join(out, "quarterly_actions"))
    loaded = normalise_collection(manifest_feeds(spark, data_dir))
    # A feed that did not load keeps its columns, empty.
    normalised = {n: loaded[n] if n in loaded else df.limit(0) for n, df in feed_indicators(spark, data_dir).items()}
    saved = {n: materialize(df, os.path.join(out, "feeds", n)) for n, df in normalised.items()}
    by_quarter = materialize(with_indicators(counts, merge_indicators(saved)), os.path.join(out, "area_quarters"))
    panel = materialize(aggregate.expand_tools(by_quarter), os.path.join(out, "unscoped_panel"))
    quality.missing_summary(panel).write.mode("overwrite").parquet(os.path.join(out, "profile", "missing_summary"))
    quality.coverage_by(panel, "year_quarter").write.mode("overwrite").parquet(os.path.join(out, "profile", "coverage_by_period"))
    quality.coverage_by(panel, "country").write.mode("overwrite").parquet(os.path.join(out, "profile", "coverage_by_area"))
    in_scope = joins.scope_and_enrich(by_quarter, read_table(spark, data_dir, "country_scope"))
    scoped = materialize(aggregate.expand_tools(in_scope), os.path.join(out, "scoped_panel"))
    write_csv(scoped, os.path.join(out, "scoped_panel_csv"), bom=bom, packed=True)
    return scoped


def _merged_indicators_sql() -> str:
    from panelmill.plans import feeds as feed_jobs

    parts = {
        "credit_gap": (feed_jobs.CREDIT_GAP_INDICATORS_SQL, ["actual", "trend_hp_filter", "trend_actual"]),
        "debt_service_ratio": (feed_jobs.DEBT_SERVICE_RATIO_INDICATORS_SQL,
                               ["households_and_npishs", "non_financial_corporations", "private_non_financial_sector"]),
        "residential_property_price": (feed_jobs.RESIDENTIAL_PROPERTY_PRICE_INDICATORS_SQL, ["index_vs_2010", "yoy_changes_pct"]),
        "commercial_property_price": (feed_jobs.COMMERCIAL_PROPERTY_PRICE_INDICATORS_SQL, ["average_index"]),
        "effective_exchange_rate": (feed_jobs.EFFECTIVE_EXCHANGE_RATE_INDICATORS_SQL, ["nominal", "real"]),
        "central_bank_policy_rate": (feed_jobs.POLICY_RATE_INDICATORS_SQL, ["quarterly_max"]),
    }
    tc_sql = feed_jobs.TOTAL_CREDIT_INDICATORS_SQL
    tc_cols = [f"{s}_{l}" for _, l in feed_jobs._LENDERS_SQL for _, s in feed_jobs._SECTORS_SQL]
    ordered = ["credit_gap", "total_credit", "debt_service_ratio", "residential_property_price",
               "commercial_property_price", "effective_exchange_rate", "central_bank_policy_rate"]
    ctes = []
    selects = []
    for name in ordered:
        sql, cols = (tc_sql, tc_cols) if name == "total_credit" else parts[name]
        ctes.append(f"{name} AS ({sql})")
        selects += [f"{name}.{c} AS {name}_{c}" for c in cols]
    keys = " UNION ".join(f"SELECT country, year_quarter FROM {n}" for n in ordered)
    joins_sql = "\n".join(
        f"LEFT JOIN {n} ON {n}.country = k.country AND {n}.year_quarter = k.year_quarter" for n in ordered
    )
    return (
        "WITH " + ",\n".join(ctes) + f",\nk AS ({keys})\n"
        + "SELECT k.country AS country_code, k.year_quarter, " + ", ".join(selects) + "\nFROM k\n" + joins_sql
    )


# DuckDB statement stating the merged indicator table: the union of all
# feeds' (area, quarter) keys with each feed's series left-joined.
MERGED_INDICATORS_SQL = _merged_indicators_sql()


def _panel_sql():
    from panelmill.plans import actions as action_jobs

    series = [
        "credit_gap_actual", "credit_gap_trend_hp_filter", "credit_gap_trend_actual",
        *[f"total_credit_{s}_{l}" for l in ["all_sector", "domestic_banks"] for s in [
            "general_government", "households_and_npishs", "non_financial_sector",
            "non_financial_corporations", "private_non_financial_sector"]],
        "debt_service_ratio_households_and_npishs", "debt_service_ratio_non_financial_corporations",
        "debt_service_ratio_private_non_financial_sector",
        "residential_property_price_index_vs_2010", "residential_property_price_yoy_changes_pct",
        "commercial_property_price_average_index",
        "effective_exchange_rate_nominal", "effective_exchange_rate_real",
        "central_bank_policy_rate_quarterly_max",
    ]
    action_cols = [*ACTION_KEYS, "obs_agg", "obs_bin"]
    attach = f"""
SELECT {", ".join(f"a.{c}" for c in action_cols)}, {", ".join(f"m.{c}" for c in series)}
FROM ({action_jobs.QUARTERLY_ACTIONS_SQL}) a
LEFT JOIN ({MERGED_INDICATORS_SQL}) m ON m.country_code = a.country_code AND m.year_quarter = a.year_quarter
"""
    scoped = f"""
SELECT p.*, s.iso2, s.country_name, s.classification, s.region, s.eu_member, s.g20_member
FROM ({attach}) p JOIN country_scope s ON p.country_code = s.iso2
"""
    columns = [*action_cols, *series]
    missing = f"""
WITH p AS ({attach}), n AS (SELECT COUNT(*) AS total FROM p)
""" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing_count, "
        f"CAST((SELECT total FROM n) AS BIGINT) AS total_rows, "
        f"CASE WHEN (SELECT total FROM n) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / (SELECT total FROM n) END AS missing_pct FROM p"
        for c in columns
    )

    def coverage(key: str) -> str:
        return f"WITH p AS ({attach})\n" + "\nUNION ALL\n".join(
            f"SELECT '{c}' AS column_name, {key}, COUNT({c}) / COUNT(*) AS coverage FROM p GROUP BY {key}"
            for c in columns if c != key
        )

    holes = f"WITH p AS ({attach})\n" + "\nUNION ALL\n".join(
        f"SELECT {', '.join(ACTION_KEYS)}, '{c}' AS column_name FROM p WHERE {c} IS NULL" for c in columns
    )
    areas = f"SELECT DISTINCT country_code, country_name, classification, region FROM ({scoped})"
    return attach, scoped, missing, coverage("year_quarter"), coverage("country"), holes, areas


# DuckDB statements stating the panel jobs' results (see MERGED_INDICATORS_SQL).
(
    ATTACH_INDICATORS_SQL,
    SCOPED_PANEL_SQL,
    MISSING_SUMMARY_SQL,
    COVERAGE_BY_PERIOD_SQL,
    COVERAGE_BY_AREA_SQL,
    MISSINGNESS_MAP_SQL,
    DISTINCT_SCOPED_AREAS_SQL,
) = _panel_sql()
