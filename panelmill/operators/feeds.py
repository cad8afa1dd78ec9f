"""Normalisers of the seven indicator feeds to area x quarter tables.

Each is: filter on raw codes (so predicates reach the Parquet scan), parse
the observation text (bad values count 0.0 by default), then one grouped
aggregate per area and quarter. Output: (country, year_quarter, series...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.functions.numeric import parse_decimal, parse_value
from panelmill.functions.periods import period_start, year_month_to_quarter
from panelmill.operators.reshape import pivot_cells, pivot_strict

# Credit-to-GDP series types: A actual, B trend (labelled as filter trend), C gap.
CREDIT_GAP_SERIES = {"A": "actual", "B": "trend_hp_filter", "C": "trend_actual"}

# Borrowing sectors of total credit.
BORROWER_SECTORS = {
    "G": "general_government",
    "H": "households_and_npishs",
    "C": "non_financial_sector",
    "N": "non_financial_corporations",
    "P": "private_non_financial_sector",
}
# Lending sectors of total credit.
LENDER_SECTORS = {"A": "all_sector", "B": "domestic_banks"}

# Debt service ratio borrowers.
DSR_BORROWERS = {
    "H": "households_and_npishs",
    "N": "non_financial_corporations",
    "P": "private_non_financial_sector",
}

# Residential property price units: 628 index (2010 = 100), 771 year-on-year change.
RPP_UNITS = {"628": "index_vs_2010", "771": "yoy_changes_pct"}

# Commercial property price units left out of the average (foreign currencies).
CPP_EXCLUDED_UNITS = ["USD", "AED", "PHP"]

# Effective exchange rate types.
EER_TYPES = {"N": "nominal", "R": "real"}

KEYS = ["country", "year_quarter"]

# Columns that name an observation's area, and those that are no part of a series key.
AREA_COLUMNS = ["BORROWERS_CTY", "REF_AREA"]
OBSERVATION_COLUMNS = ["TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "TITLE_TS"]


def observations(table: DataFrame, feed: str) -> DataFrame:
    """One typed row per observation of a feed delivered as text.

    The series key joins all other columns in their order. A value is NULL when it is
    missing or no finite decimal number. Empty text is NULL.
    """
    missing = [c for c in OBSERVATION_COLUMNS if c not in table.columns]
    area = next((c for c in AREA_COLUMNS if c in table.columns), None)
    if missing or area is None:
        raise ValueError(f"{feed} lacks the columns {missing or AREA_COLUMNS}")
    key = [F.coalesce(F.col(c), F.lit("")) for c in table.columns if c not in OBSERVATION_COLUMNS]
    value = parse_decimal("OBS_VALUE")
    return table.select(
        F.lit(feed).alias("feed"), F.nullif(F.col(area), F.lit("")).alias("area"), F.concat_ws(".", *key).alias("series_key"),
        F.nullif(F.col("TIME_PERIOD"), F.lit("")).alias("period"), period_start("TIME_PERIOD").alias("period_start"),
        F.when(F.abs(value) < float("inf"), value).alias("value"),
        F.nullif(F.col("OBS_STATUS"), F.lit("")).alias("status"), F.nullif(F.col("TITLE_TS"), F.lit("")).alias("title"),
    )


def _base(df: DataFrame, area: str, missing: str) -> DataFrame:
    return df.select(
        "*", F.col(area).alias("country"), F.col("TIME_PERIOD").alias("year_quarter"), parse_value("OBS_VALUE", missing).alias("v")
    )


def credit_gap(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Actual, trend and gap series per area and quarter."""
    return pivot_strict(_base(df, "BORROWERS_CTY", missing), KEYS, "CG_DTYPE", "v", CREDIT_GAP_SERIES, "credit_gap")


def total_credit(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Credit to each borrowing sector, from all lenders and from domestic
    banks, in percent of GDP at market value, adjusted for breaks."""
    rows = df.where(
        (F.col("UNIT_TYPE") == "770") & (F.col("VALUATION") == "M") & (F.col("TC_ADJUST") == "A")
        & F.col("TC_LENDERS").isin(list(LENDER_SECTORS))
    )
    cells = [
        (f"{sector}_{lender}", (F.col("TC_BORROWERS") == b) & (F.col("TC_LENDERS") == l))
        for l, lender in LENDER_SECTORS.items()
        for b, sector in BORROWER_SECTORS.items()
    ]
    return pivot_cells(_base(rows, "BORROWERS_CTY", missing), KEYS, cells, "v", "total_credit")


def debt_service_ratio(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Debt service ratios of households, corporations and the private sector."""
    return pivot_strict(_base(df, "BORROWERS_CTY", missing), KEYS, "DSR_BORROWERS", "v", DSR_BORROWERS, "debt_service_ratio")


def residential_property_price(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Real residential price index and its delivered year-on-year change."""
    rows = df.where(F.col("VALUE") == "R")
    return pivot_strict(_base(rows, "REF_AREA", missing), KEYS, "UNIT_MEASURE", "v", RPP_UNITS, "residential_property_price")


def commercial_property_price(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Unweighted mean of every quarterly series row per area and quarter."""
    rows = df.where(
        (F.col("FREQ") == "Q")
        & (F.col("UNIT_MEASURE").isNull() | ~F.col("UNIT_MEASURE").isin(CPP_EXCLUDED_UNITS))
    )
    return _base(rows, "REF_AREA", missing).groupBy(*KEYS).agg(F.avg("v").alias("average_index"))


def effective_exchange_rate(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Monthly broad nominal and real rates, then their quarterly means
    over the months where a value exists (partial quarters count)."""
    rows = df.where((F.col("FREQ") == "M") & (F.col("EER_BASKET") == "B"))
    base = rows.select(
        F.col("REF_AREA").alias("country"), F.col("TIME_PERIOD").alias("month"), "EER_TYPE",
        parse_value("OBS_VALUE", missing).alias("v"),
    )
    monthly = pivot_strict(base, ["country", "month"], "EER_TYPE", "v", EER_TYPES, "effective_exchange_rate")
    return monthly.groupBy(F.col("country"), year_month_to_quarter("month").alias("year_quarter")).agg(
        *[F.avg(c).alias(c) for c in EER_TYPES.values()]
    )


def central_bank_policy_rate(df: DataFrame, missing: str = "zero") -> DataFrame:
    """Highest monthly policy rate per area and quarter; status M rows out."""
    rows = df.where((F.col("FREQ") == "M") & (F.col("OBS_STATUS").isNull() | (F.col("OBS_STATUS") != "M")))
    return rows.groupBy(F.col("REF_AREA").alias("country"), year_month_to_quarter("TIME_PERIOD").alias("year_quarter")).agg(
        F.max(parse_value("OBS_VALUE", missing)).alias("quarterly_max")
    )


# Feed name -> normaliser, in the panel's merge order.
NORMALISERS = {
    "credit_gap": credit_gap,
    "total_credit": total_credit,
    "debt_service_ratio": debt_service_ratio,
    "residential_property_price": residential_property_price,
    "commercial_property_price": commercial_property_price,
    "effective_exchange_rate": effective_exchange_rate,
    "central_bank_policy_rate": central_bank_policy_rate,
}


def slice_series(df: DataFrame, equalities: dict[str, str], area: str = "BORROWERS_CTY") -> DataFrame:
    """Raw rows matching code equalities, as delivered text, no parsing."""
    cond = None
    for c, v in equalities.items():
        e = F.col(c) == F.lit(v)
        cond = e if cond is None else cond & e
    return df.where(cond).select(area, "TIME_PERIOD", "OBS_VALUE")
