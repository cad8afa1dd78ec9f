"""Grouped aggregates, previews and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.functions.numeric import parse_count
from panelmill.functions.periods import compact_quarter_label, quarter_label
from panelmill.operators.reshape import require_columns, strip_marker, tool_columns
from panelmill.sources.tables import SHEET_IDS

QUARTERLY_KEYS = ["country", "country_code", "mapp_tool", "advanced", "emerging", "year", "year_quarter"]


def quarterly_actions(long_actions: DataFrame, total_tool: str = "SUM_17") -> DataFrame:
    """Monthly long actions -> one row per area, tool and quarter.

    obs_agg is the sum of monthly counts (repeated sheet rows count each
    time), obs_bin the largest monthly count (not clamped). The total
    column is not a tool and is dropped. NULL keys are kept as groups.
    """
    rows = long_actions.where(F.col("mapp_tool").isNull() | (F.col("mapp_tool") != F.lit(total_tool)))
    return rows.groupBy(*QUARTERLY_KEYS).agg(
        F.sum("obs").cast("long").alias("obs_agg"),
        F.max("obs").cast("long").alias("obs_bin"),
    )


def quarterly_actions_split(main_tools: DataFrame) -> DataFrame:
    """Sum and maximum per (iso2, tool, 'YYYYQn') in one aggregate."""
    return (
        main_tools.where(F.col("iso2").isNotNull())
        .withColumn("YearQuarter", compact_quarter_label("Year", "Month"))
        .groupBy("iso2", "MaPP_Tool", "YearQuarter")
        .agg(
            F.sum("OBS_Tightening").cast("long").alias("OBS_Tightening_Aggregated"),
            F.max("OBS_Tightening").cast("long").alias("OBS_Tightening_Binary"),
        )
    )


def activation_trend(table: DataFrame, period: str = "period", binary: str = "policy_binary", intensity: str = "policy_intensity") -> DataFrame:
    """Per period: rows, activations, activation rate and mean intensity,
    the two means rounded half-to-even to 4 decimals."""
    return table.groupBy(period).agg(
        F.count(F.lit(1)).alias("total_obs"),
        F.sum(binary).cast("long").alias("activations"),
        F.bround(F.avg(binary), 4).alias("activation_rate"),
        F.bround(F.avg(intensity), 4).alias("avg_intensity"),
    )


def preview_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first n rows in the given order, numbered 1..n.

    A top-n: each task keeps its own n best rows and only those reach the
    final sort, so no full sort of the table is needed.
    """
    top = df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
    from pyspark.sql import Window

    w = Window.orderBy(*[F.col(c).asc() for c in order])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def union_by_name(frames: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Concatenate tables by column name, keeping duplicates; a column a
    table lacks is NULL in its rows; ``source_col`` names the table."""
    out = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias(source_col), *df.columns)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to union")
    return out


def quarterly_counts(sheet: DataFrame, suffix: str = "_T", total_tool: str = "SUM_17", ids: Sequence[str] | None = None) -> DataFrame:
    """Quarterly action counts, one row per area and quarter.

    ``tools`` holds three lists with an entry per tool: mapp_tool, obs_agg and obs_bin.
    """
    return name_tools(quarterly_lists(sheet, suffix, total_tool, ids), tool_names(sheet, suffix, total_tool, ids))


def tool_names(sheet: DataFrame, suffix: str = "_T", total_tool: str = "SUM_17", ids: Sequence[str] | None = None) -> list[str]:
    """The sheet's tools, without the total, in the order of its columns."""
    names = [strip_marker(c, suffix) for c in tool_columns(sheet, list(ids or SHEET_IDS))]
    return [n for n in names if n != total_tool]


def name_tools(by_quarter: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the tools' names to the lists of ``quarterly_lists``."""
    return by_quarter.withColumn("tools", F.struct(F.array(*map(F.lit, names)).alias("mapp_tool"), "tools.obs_agg", "tools.obs_bin"))


def without_names(by_quarter: DataFrame) -> DataFrame:
    """Undo ``name_tools``: the names are the same in every row, so large tables are kept without."""
    return by_quarter.withColumn("tools", F.struct("tools.obs_agg", "tools.obs_bin"))


def quarterly_lists(sheet: DataFrame, suffix: str = "_T", total_tool: str = "SUM_17", ids: Sequence[str] | None = None) -> DataFrame:
    """``quarterly_counts`` before the tools are named: ``tools`` holds obs_agg and obs_bin.

    The sheet is summed while its rows are wide, so the aggregate handles one row per
    sheet row instead of one per sheet row and tool. Whatever depends on area and quarter
    alone is best joined to this table before ``expand_tools`` makes a row of every tool.
    """
    ids = list(ids or SHEET_IDS)
    require_columns(sheet, ids, "action sheet")
    tools = [c for c in tool_columns(sheet, ids) if strip_marker(c, suffix) != total_tool]
    if not tools:
        raise ValueError("action sheet has no tool column")
    keyed = sheet.select(
        F.col("Country").alias("country"),
        F.col("iso2").alias("country_code"),
        F.coalesce(F.col("AE").cast("long"), F.lit(0)).alias("advanced"),
        F.coalesce(F.col("EMDE").cast("long"), F.lit(0)).alias("emerging"),
        F.col("Year").cast("long").alias("year"),
        quarter_label("Year", "Month").alias("year_quarter"),
        # Parsed as one list: the code for dozens of columns in a row is too long to be compiled.
        F.transform(F.array(*[F.col(f"`{c}`").cast("string") for c in tools]), lambda cell: parse_count(cell)).alias("counts"),
    )
    counts = [F.get("counts", F.lit(i)) for i in range(len(tools))]
    lists = F.struct(
        F.array(*map(F.sum, counts)).alias("obs_agg"),
        F.array(*map(F.max, counts)).alias("obs_bin"),
    )
    return keyed.groupBy(*[k for k in QUARTERLY_KEYS if k != "mapp_tool"]).agg(lists.alias("tools"))


def expand_tools(by_quarter: DataFrame) -> DataFrame:
    """One row per area, quarter and tool from a table with ``tools``; its columns
    beyond those of ``quarterly_counts`` follow the counts."""
    others = [c for c in by_quarter.columns if c not in (*QUARTERLY_KEYS, "tools")]
    tool = F.explode(F.arrays_zip("tools.mapp_tool", "tools.obs_agg", "tools.obs_bin"))
    return by_quarter.select("*", tool.alias("tool")).select(
        *[F.col("tool.mapp_tool") if k == "mapp_tool" else F.col(k) for k in QUARTERLY_KEYS], "tool.obs_agg", "tool.obs_bin", *others
    )


def quarterly_actions_wide(sheet: DataFrame, suffix: str = "_T", total_tool: str = "SUM_17", ids: Sequence[str] | None = None) -> DataFrame:
    """Same result as ``quarterly_actions(unpivot_actions(sheet))``, melted last."""
    return expand_tools(quarterly_counts(sheet, suffix, total_tool, ids))
