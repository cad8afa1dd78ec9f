"""Keeping the scoped panel current as new input files land.

Each input table lands as files ``<name>.parquet*`` in a landing folder. A
refresh compares the landed files (path, size, time of change) with those of
the last refresh and derives the (area, quarter) keys that new, rewritten and
removed files touch. It recomputes these keys from all landed rows and writes
the quarters they fall in as a new version; other quarters are not rewritten.
A change of the scope table rebuilds the whole panel.

The state folder holds four tables:

- ``panel``: the panel by version and quarter, one row per area that lists its tools;
- ``keys``: the keys each version recomputed. A quarter's current rows are those
  of the latest version that touched it;
- ``files``: the landed files as each version saw them;
- ``commits``: one row per finished refresh, written last.

A refresh that stops part-way leaves no commit, and the next one overwrites its
output, so no row is lost or counted twice. Versions are never changed after
their commit, so results read earlier stay valid. One refresh may run at a time
on a state folder.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.functions.periods import quarter_label, year_month_to_quarter
from panelmill.operators import aggregate, feeds, joins, quality
from panelmill.plans.panel import merge_indicators, with_indicators
from panelmill.sources.tables import FEED_NAMES
from panelmill.sources.workspace import input_key, workspace_dir

SHEET = "tightening_sheet"
SCOPE = "country_scope"
INPUTS = [SHEET, *FEED_NAMES, SCOPE]
KEYS = ["country_code", "quarter"]

_BY_BORROWER = {"credit_gap", "total_credit", "debt_service_ratio"}
_MONTHLY = {"effective_exchange_rate", "central_bank_policy_rate"}

# Every column that a feed's normaliser may read, for feeds without any file yet.
_FEED_COLUMNS = [
    "FREQ", "BORROWERS_CTY", "REF_AREA", "TIME_PERIOD", "OBS_VALUE", "OBS_STATUS", "CG_DTYPE", "TC_BORROWERS", "TC_LENDERS",
    "VALUATION", "UNIT_TYPE", "TC_ADJUST", "DSR_BORROWERS", "VALUE", "UNIT_MEASURE", "EER_TYPE", "EER_BASKET",
]


def landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed file as (input, path, changed, size); contents are not read."""
    names = "|".join(INPUTS)
    found = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True)
        .load(os.path.join(landing_dir, "{" + names.replace("|", ",") + "}.parquet*"))
    )
    return found.select(
        F.regexp_extract("path", rf".*/({names})\.parquet", 1).alias("input"),
        "path", F.col("modificationTime").alias("changed"), F.col("length").alias("size"),
    )


def _quarter_key(quarter: Column) -> Column:
    """A quarter as the panel's storage key; rows without one share a key."""
    return F.coalesce(quarter, F.lit("none"))


def _key_columns(name: str) -> dict[str, Column]:
    """How an input's rows map to the panel's keys."""
    if name == SHEET:
        area, quarter = "iso2", quarter_label("Year", "Month")
    else:
        area = "BORROWERS_CTY" if name in _BY_BORROWER else "REF_AREA"
        quarter = year_month_to_quarter("TIME_PERIOD") if name in _MONTHLY else F.col("TIME_PERIOD")
    return {"country_code": F.col(area), "quarter": _quarter_key(quarter)}


def _row_keys(name: str, rows: DataFrame) -> DataFrame:
    keys = rows.select(*[c.alias(k) for k, c in _key_columns(name).items()])
    return keys.where("country_code IS NOT NULL").select(F.lit(name).alias("input"), *KEYS).distinct()


def _restrict(name: str, rows: DataFrame, touched: DataFrame) -> DataFrame:
    return rows.withColumns(_key_columns(name)).join(touched, KEYS, "left_semi").select(*rows.columns)


def _build_scoped(inputs: dict[str, DataFrame]) -> DataFrame:
    normalised = {n: feeds.NORMALISERS[n](inputs[n]) for n in FEED_NAMES}
    by_quarter = with_indicators(aggregate.quarterly_counts(inputs[SHEET]), merge_indicators(normalised))
    return joins.scope_and_enrich(by_quarter, inputs[SCOPE])


class PanelState:
    """The stored panel as of its last finished refresh.

    ``version`` is the last finished refresh, ``base`` the last one that built
    the whole panel; both are None before the first.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.dir = spark, state_dir
        commits = os.path.join(state_dir, "commits")
        spark.createDataFrame([], "version int, base int").write.mode("ignore").parquet(commits)
        last = spark.read.schema("version int, base int").parquet(commits).agg(F.max(F.struct("version", "base")).alias("last")).first()["last"]
        self.version, self.base = last or (None, None)

    def read(self, table: str) -> DataFrame:
        """Rows of a state table that finished refreshes wrote since the base."""
        return self.spark.read.parquet(os.path.join(self.dir, table)).where(F.col("version").between(self.base, self.version))

    def write(self, table: str, version: int, rows: DataFrame, *partitions: str) -> None:
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(os.path.join(self.dir, table, f"version={version}"))

    def commit(self, version: int, base: int) -> None:
        row = self.spark.createDataFrame([(version, base)], "version int, base int")
        row.coalesce(1).write.mode("append").parquet(os.path.join(self.dir, "commits"))
        self.version, self.base = version, base

    def panel(self) -> DataFrame:
        """Each quarter's rows from the latest version that touched it."""
        latest = self.read("keys").groupBy("quarter").agg(F.max("version").alias("version"))
        rows = self.read("panel")
        return rows.join(latest, ["quarter", "version"], "left_semi").drop("quarter", "version")


def refresh_panel(spark: SparkSession, landing_dir: str, state_dir: str) -> DataFrame:
    """Bring the stored panel up to date with every file landed so far."""
    state = PanelState(spark, state_dir)
    first = state.version is None
    version = 1 if first else state.version + 1
    same = ["input", "path", "changed", "size"]
    files = landed_files(spark, landing_dir)
    if first:
        files = files.withColumn("since", F.lit(None).cast("int"))
        gone = []
    else:
        seen = state.read("files").where(F.col("version") == state.version).select(*same, "since")
        gone = seen.join(files, same, "left_anti").select("input", "since").distinct().collect()
        files = files.join(seen, same, "left")
    state.write("files", version, files.withColumn("since", F.coalesce("since", F.lit(version))))
    files = spark.read.parquet(os.path.join(state_dir, "files", f"version={version}"))

    landed = {r["input"] for r in files.select("input").distinct().collect()}
    missing = [n for n in (SHEET, SCOPE) if n not in landed]
    if missing:
        raise ValueError(f"nothing landed for: {', '.join(missing)}")
    new: dict[str, list[str]] = {}
    for r in files.where(F.col("since") == version).select("input", "path").collect():
        new.setdefault(r["input"], []).append(r["path"])
    if not new and not gone:
        return aggregate.expand_tools(state.panel())

    nothing = spark.createDataFrame([], ", ".join(f"{c} string" for c in _FEED_COLUMNS))
    inputs = {n: spark.read.parquet(os.path.join(landing_dir, f"{n}.parquet*")) if n in landed else nothing for n in INPUTS}
    quality.require_sheet(inputs[SHEET])
    whole = first or SCOPE in new or any(r["input"] == SCOPE for r in gone)
    if whole:
        touched = [_row_keys(n, inputs[n]) for n in INPUTS if n != SCOPE]
    else:
        touched = [_row_keys(n, spark.read.parquet(*paths)) for n, paths in new.items()]
        # Rows that a rewritten or removed file held may be gone: what its version touched is due again.
        # A whole build logs the keys of every file anew.
        stale = {(r["input"], max(r["since"], state.base)) for r in gone}
        touched += [state.read("keys").where((F.col("input") == n) & (F.col("version") == v)).select("input", *KEYS) for n, v in stale]
    state.write("keys", version, reduce(DataFrame.unionByName, touched).distinct())
    keys = spark.read.parquet(os.path.join(state_dir, "keys", f"version={version}")).select(*KEYS).distinct()

    if whole:
        result = _build_scoped(inputs)
    else:
        result = _build_scoped({n: rows if n == SCOPE else _restrict(n, rows, keys) for n, rows in inputs.items()})
        stored = state.panel().withColumn("quarter", _quarter_key(F.col("year_quarter")))
        untouched = stored.join(keys.select("quarter").distinct(), "quarter", "left_semi").join(keys, KEYS, "left_anti")
        result = result.unionByName(untouched.select(*result.columns))
    by_quarter = result.withColumn("quarter", _quarter_key(F.col("year_quarter"))).repartition("quarter")
    state.write("panel", version, by_quarter, "quarter")
    state.commit(version, version if whole else state.base)
    return aggregate.expand_tools(state.panel())


def panel_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incrementally maintained scoped panel over the landed tables."""
    state_dir = workspace_dir(spark, "panel_incremental_refresh", input_key(data_dir))
    return refresh_panel(spark, data_dir, state_dir)
