"""Streams and incremental refreshes must end equal to their batch jobs,
whatever the batching, with late rows, repeated rows and restarts."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmill.plans import actions, feeds, panel
from panelmill.streaming import action_stream, incremental, policy_rate_stream, result_table


@pytest.fixture(scope="module")
def full_panel(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("panel") / "scoped")
    panel.scoped_panel(spark, small_dir).write.parquet(path)
    return spark.read.parquet(path)


def _rounded(df):
    return df.select(*[F.round(c, 8).alias(c) if isinstance(df.schema[c].dataType, T.DoubleType) else F.col(c) for c in df.columns])


def _same(a, b):
    a, b = _rounded(a), _rounded(b.select(*a.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_in_parts(spark, src, dest, name, parts):
    """Write a table as several files; the last part holds the earliest
    years, so old periods arrive late."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    year = F.col("Year") if "Year" in df.columns else F.substring("TIME_PERIOD", 1, 4).cast("int")
    ranked = df.withColumn("__part", F.when(year < 2000, parts - 1).otherwise(F.abs(F.hash(*df.columns)) % (parts - 1)))
    paths = []
    for p in range(parts):
        path = os.path.join(dest, f"{name}.parquet.part{p}")
        ranked.where(F.col("__part") == p).drop("__part").write.parquet(path)
        paths.append(path)
    return paths


def test_action_stream_restart_and_late_rows(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    paths = _land_in_parts(spark, small_dir, os.path.join(scratch, "staged"), "tightening_sheet", 3)
    pattern = os.path.join(landing, "tightening_sheet.parquet*")
    ckpt, changes = os.path.join(scratch, "ckpt"), os.path.join(scratch, "changes")
    # First run sees two parts; the stopped query then resumes with the late part.
    for p in paths[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    action_stream.stream_quarterly_actions(spark, pattern, ckpt, changes, max_files_per_trigger=1)
    os.rename(paths[2], os.path.join(landing, os.path.basename(paths[2])))
    result = action_stream.stream_quarterly_actions(spark, pattern, ckpt, changes, max_files_per_trigger=1)
    expected = actions.quarterly_actions(spark, small_dir)
    assert _same(result, expected)
    # The stored table holds a row per area and quarter, not one per tool.
    stored = spark.read.parquet(os.path.join(changes, "rows"))
    assert stored.count() == expected.drop("mapp_tool", "obs_agg", "obs_bin").distinct().count()
    # A rerun with nothing new changes nothing.
    again = action_stream.stream_quarterly_actions(spark, pattern, ckpt, changes)
    assert _same(again, expected)


def test_policy_rate_stream_matches_batch(spark, odd_dir, scratch):
    staged = os.path.join(scratch, "staged")
    _land_in_parts(spark, odd_dir, staged, "central_bank_policy_rate", 3)
    pattern = os.path.join(staged, "central_bank_policy_rate.parquet*")
    result = policy_rate_stream.stream_policy_rates(
        spark, pattern, os.path.join(scratch, "ckpt"), os.path.join(scratch, "changes"), max_files_per_trigger=1
    )
    assert _same(result, feeds.policy_rate_indicators(spark, odd_dir))


def test_incremental_refresh_equals_full_build(spark, small_dir, full_panel, scratch):
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    state = os.path.join(scratch, "state")
    os.makedirs(landing)
    later = []
    for name in incremental.INPUTS:
        if name == "country_scope":
            spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(landing, f"{name}.parquet"))
            continue
        paths = _land_in_parts(spark, small_dir, staged, name, 2)
        os.rename(paths[0], os.path.join(landing, os.path.basename(paths[0])))
        later.append(paths[1])
    incremental.refresh_panel(spark, landing, state)
    for p in later:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    refreshed = incremental.refresh_panel(spark, landing, state)
    assert _same(refreshed, full_panel)
    assert refreshed.count() == refreshed.dropDuplicates(panel.ACTION_KEYS).count()
    again = incremental.refresh_panel(spark, landing, state)
    assert _same(again, refreshed)


def _land(spark, landing, name, rows):
    rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"{name}.parquet"))


def test_refresh_follows_late_feeds_and_rewritten_files(spark, small_dir, full_panel, scratch):
    tables = {n: spark.read.parquet(os.path.join(small_dir, f"{n}.parquet")) for n in incremental.INPUTS}
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    early = tables["tightening_sheet"].where("Year < 2000")
    for name, rows in tables.items():
        if name != "credit_gap":
            _land(spark, landing, name, early if name == "tightening_sheet" else rows)
    first = incremental.refresh_panel(spark, landing, state)
    rows_before = first.count()
    assert "credit_gap_actual" in first.columns and first.where("credit_gap_actual IS NOT NULL").isEmpty()

    # A feed's first file lands late, and the sheet is rewritten with more rows.
    _land(spark, landing, "credit_gap", tables["credit_gap"])
    _land(spark, landing, "tightening_sheet", tables["tightening_sheet"])
    assert _same(incremental.refresh_panel(spark, landing, state), full_panel)
    assert first.count() == rows_before

    # Rewritten with fewer rows, it leaves no stale ones.
    _land(spark, landing, "tightening_sheet", early)
    assert _same(incremental.refresh_panel(spark, landing, state), panel.scoped_panel(spark, landing))


def test_refresh_rewrites_only_touched_quarters(spark, small_dir, full_panel, scratch):
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for name in incremental.INPUTS:
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "central_bank_policy_rate":
            late = rows.where("TIME_PERIOD = '2005-02'")
            rows = rows.where("TIME_PERIOD <> '2005-02'")
        _land(spark, landing, name, rows)
    incremental.refresh_panel(spark, landing, state)
    late.write.parquet(os.path.join(landing, "central_bank_policy_rate.parquet.late"))
    assert _same(incremental.refresh_panel(spark, landing, state), full_panel)
    written = spark.read.parquet(os.path.join(state, "panel")).where("version = 2").select("quarter").distinct()
    assert [r[0] for r in written.collect()] == ["2005-Q1"]


def test_a_batch_rewrites_only_its_quarters_and_can_be_replayed(spark, scratch):
    schema = "area string, year_quarter string, v long"
    table, keys = os.path.join(scratch, "table"), ["area", "year_quarter"]

    def put(batch_id, rows):
        result_table.replace_changed(spark.createDataFrame(rows, schema), batch_id, table, keys)
        return sorted(map(tuple, result_table.current_table(spark, table, spark.createDataFrame([], schema).schema).collect()), key=str)

    put(0, [("A", "2000-Q1", 1), ("B", "2000-Q1", 2), (None, "2000-Q2", 3), ("A", None, 4)])
    untouched = glob.glob(f"{table}/rows/year_quarter=2000-Q1/*.parquet")
    expected = [("A", "2000-Q1", 1), ("A", None, 5), ("B", "2000-Q1", 2), (None, "2000-Q2", 6)]
    assert put(1, [(None, "2000-Q2", 6), ("A", None, 5)]) == expected
    assert glob.glob(f"{table}/rows/year_quarter=2000-Q1/*.parquet") == untouched
    # A stop while a quarter was being replaced can leave it without rows; the replay restores them.
    put(2, [("A", "2000-Q1", 7)])
    spark.createDataFrame([("A", "2000-Q1", 0)], schema).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "year_quarter"
    ).parquet(f"{table}/rows")
    assert put(2, [("A", "2000-Q1", 7)]) == [("A", "2000-Q1", 7), *expected[1:]]
    assert put(3, []) == [("A", "2000-Q1", 7), *expected[1:]]
