"""Reshaping: wide sheets to long tables, long feeds to wide indicator tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelmill.functions.numeric import parse_count
from panelmill.functions.periods import quarter_label
from panelmill.functions.text import SUBCATEGORIES, split_tool_name
from panelmill.sources.tables import SHEET_IDS

# Renames of the sheet identifiers in the long action table.
ACTION_ID_RENAMES = {
    "Country": "country",
    "iso2": "country_code",
    "iso3": "country_code_iso3",
    "ifscode": "ifs_code",
    "AE": "advanced",
    "EMDE": "emerging",
    "Year": "year",
    "Month": "month",
}

TOTAL_TOOL = "SUM_17"


def tool_columns(sheet: DataFrame, ids: Sequence[str] = SHEET_IDS) -> list[str]:
    """Every sheet column that is not an identifier is a tool column."""
    return [c for c in sheet.columns if c not in ids]


def strip_marker(name: str, suffix: str) -> str:
    """Remove the direction marker only at the end of a column name."""
    return name[: -len(suffix)] if name.endswith(suffix) else name


def is_subcategory_column(name: str, suffix: str = "_T") -> bool:
    return any(f"_{s}{suffix}" in name for s in SUBCATEGORIES)


def require_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def unpivot_actions(
    sheet: DataFrame,
    suffix: str = "_T",
    include_total: bool = True,
    ids: Sequence[str] = SHEET_IDS,
) -> DataFrame:
    """Wide monthly action sheet -> one row per sheet row and tool.

    Tool cells are parsed to integer counts before the melt (dirty text
    counts 0), tool names lose their trailing direction marker, and the
    quarter label is added. Zero counts are kept; repeated sheet rows repeat.
    """
    require_columns(sheet, list(ids), "action sheet")
    tools = [c for c in tool_columns(sheet, ids) if include_total or strip_marker(c, suffix) != TOTAL_TOOL]
    if not tools:
        raise ValueError("action sheet has no tool column")
    renamed = [strip_marker(c, suffix) for c in tools]
    wide = sheet.select(
        *[F.col(i).alias(ACTION_ID_RENAMES.get(i, i)) for i in ids],
        *[parse_count(c).alias(n) for c, n in zip(tools, renamed)],
    )
    id_out = [ACTION_ID_RENAMES.get(i, i) for i in ids]
    long = wide.unpivot(id_out, renamed, "mapp_tool", "obs")
    return long.select(
        "country",
        "country_code",
        "country_code_iso3",
        F.col("ifs_code").cast("long").alias("ifs_code"),
        F.coalesce(F.col("advanced").cast("long"), F.lit(0)).alias("advanced"),
        F.coalesce(F.col("emerging").cast("long"), F.lit(0)).alias("emerging"),
        F.col("year").cast("long").alias("year"),
        F.col("month").cast("long").alias("month"),
        quarter_label("year", "month").alias("year_quarter"),
        "mapp_tool",
        F.col("obs").cast("long").alias("obs"),
    )


def unpivot_main_tools(sheet: DataFrame, suffix: str = "_T") -> DataFrame:
    """Main tools only (no subcategories, no total), in the exploration layout."""
    main = [
        c
        for c in sheet.columns
        if c.endswith(suffix) and not is_subcategory_column(c, suffix) and c != TOTAL_TOOL + suffix
    ]
    if not main:
        raise ValueError("action sheet has no main tool column")
    wide = sheet.select(
        "iso2", "Year", "Month", *[parse_count(c).alias(strip_marker(c, suffix)) for c in main]
    )
    long = wide.unpivot(["iso2", "Year", "Month"], [strip_marker(c, suffix) for c in main], "MaPP_Tool", "OBS_Tightening")
    return long.select(
        "iso2",
        F.col("Year").cast("long").alias("Year"),
        F.col("Month").cast("long").alias("Month"),
        "MaPP_Tool",
        F.lit(None).cast("string").alias("Subcategory"),
        F.col("OBS_Tightening").cast("long").alias("OBS_Tightening"),
    )


def unpivot_subcategories(sheet: DataFrame, suffix: str = "_T") -> DataFrame:
    """Subcategory columns, split into parent tool and subcategory."""
    subs = [c for c in sheet.columns if is_subcategory_column(c, suffix)]
    if not subs:
        raise ValueError("action sheet has no subcategory column")
    wide = sheet.select("iso2", "Year", "Month", *[parse_count(c).alias(c) for c in subs])
    long = wide.unpivot(["iso2", "Year", "Month"], subs, "column", "OBS_Tightening")
    tool, sub = split_tool_name("column", suffix)
    return long.select(
        "iso2",
        F.col("Year").cast("long").alias("Year"),
        F.col("Month").cast("long").alias("Month"),
        tool.alias("MaPP_Tool"),
        sub.alias("Subcategory"),
        F.col("OBS_Tightening").cast("long").alias("OBS_Tightening"),
    )


def pivot_cells(
    df: DataFrame,
    keys: Sequence[str],
    cells: Sequence[tuple[str, Column]],
    value: Column | str,
    what: str = "pivot",
) -> DataFrame:
    """Long -> wide without aggregation: one output column per cell.

    ``cells`` pairs an output name with the condition selecting its rows.
    Only rows matching some cell are kept, and a key gets a row only when
    at least one cell matches. A cell with no row is NULL; two rows for one
    cell make the job fail. Everything is one grouped aggregate (a single
    shuffle with map-side partial aggregation); the duplicate guard sits in
    a filter so it fires even when only a count is asked for.
    """
    v = F.col(value) if isinstance(value, str) else value
    any_cell = None
    for _, cond in cells:
        any_cell = cond if any_cell is None else (any_cell | cond)
    # Each cell has a bit. More matches than different bits mean two rows for one cell.
    bits = reduce(Column.__add__, [F.when(cond, F.lit(2**i)).otherwise(F.lit(0)).cast("long") for i, (_, cond) in enumerate(cells)])
    rows = df.where(any_cell).withColumn("__cells", bits)
    grouped = rows.groupBy(*keys).agg(
        *[F.max(F.when(cond, v)).alias(name) for name, cond in cells],
        F.sum(F.bit_count("__cells")).alias("__matches"), F.bit_or("__cells").alias("__filled"),
    )
    guarded = grouped.where(
        F.when(F.col("__matches") > F.bit_count("__filled"), F.raise_error(F.lit(f"{what}: two rows for one cell"))).otherwise(F.lit(True))
    )
    return guarded.select(*keys, *[name for name, _ in cells])


def pivot_strict(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value: Column | str,
    values: dict[str, str],
    what: str = "pivot",
) -> DataFrame:
    """Pivot ``pivot_col`` codes to named columns; see ``pivot_cells``."""
    cells = [(name, F.col(pivot_col) == F.lit(code)) for code, name in values.items()]
    return pivot_cells(df, keys, cells, value, what)
