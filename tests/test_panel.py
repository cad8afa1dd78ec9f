import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from panelmill.operators import aggregate, clean
from panelmill.plans import actions, analysis, panel
from panelmill.sources.tables import read_table
from tests.helpers import duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merged_indicators_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = rows_of_spark(panel.merged_indicators(spark, data_dir))
    assert got == rows_of_sql(duck(data_dir), panel.MERGED_INDICATORS_SQL)


def test_attach_keeps_action_rows_and_totals(spark, small_dir, scratch):
    q = actions.quarterly_actions(spark, small_dir)
    attached = panel.attach_indicators(spark, small_dir, output_dir=scratch)
    assert attached.count() == q.count()
    total = q.agg(F.sum("obs_agg")).first()[0]
    long = actions.unpivot_actions(spark, small_dir)
    assert total == long.where(F.col("mapp_tool") != "SUM_17").agg(F.sum("obs")).first()[0]
    scope = read_table(spark, small_dir, "country_scope")
    scoped = panel.scoped_panel(spark, small_dir)
    assert scoped.count() == attached.join(scope, attached.country_code == scope.iso2, "left_semi").count()


def test_duplicate_pivot_cell_fails_even_for_count(spark):
    from panelmill.operators.reshape import pivot_strict

    df = spark.createDataFrame([("a", "q", "A", 1.0), ("a", "q", "A", 2.0)], "c string, p string, code string, v double")
    with pytest.raises(Exception, match="two rows"):
        pivot_strict(df, ["c", "p"], "code", "v", {"A": "x"}).count()


def test_duplicate_guard_keeps_two_sums_for_any_number_of_cells(spark):
    from panelmill.operators.reshape import pivot_strict

    df = spark.createDataFrame([("a", str(i), float(i)) for i in range(10)], "c string, code string, v double")
    wide = pivot_strict(df, ["c"], "code", "v", {str(i): f"x{i}" for i in range(10)}).select("c", "x3")
    assert len(re.findall(r"partial_\w+\(", _explained(wide))) == 3
    assert [tuple(r) for r in wide.collect()] == [("a", 3.0)]


def test_period_range_is_compared_as_quarters(spark):
    df = spark.createDataFrame([("1990-Q1",), ("2023-Q4",), ("2024-Q1",), ("1989-Q4",)], "period string")
    kept = clean.filter_period_range(df, "period", "1990Q1", "2023Q4")
    assert sorted(r[0] for r in kept.collect()) == ["1990-Q1", "2023-Q4"]


def test_row_missing_ratio(spark):
    cols = [f"c{i}" for i in range(19)]
    five = [None] * 5 + [1.0] * 14
    six = [None] * 6 + [1.0] * 13
    df = spark.createDataFrame([tuple(five), tuple(six)], ", ".join(f"{c} double" for c in cols))
    assert clean.filter_row_missing_ratio(df, 0.3).count() == 1


def test_analysis_table_shape(spark, data_root):
    table = analysis.analysis_table(spark, f"{data_root}/sf0.01")
    assert table.columns == analysis.SPEC.columns
    stats = table.agg(F.min("period"), F.max("period")).first()
    assert stats[0] >= "1990-Q1" and stats[1] <= "2023-Q4"
    small = table.groupBy("country_code").count().where("count < 8").count()
    assert small == 0


def test_build_panel_outputs_round_trip(spark, small_dir, scratch):
    from panelmill.sources.sinks import scan_csv

    scoped = panel.build_panel(spark, small_dir, output_dir=scratch, bom=True)
    for part in ["quarterly_actions", "unscoped_panel", "profile/missing_summary", "profile/coverage_by_period",
                 "profile/coverage_by_area", "scoped_panel"]:
        assert spark.read.parquet(f"{scratch}/{part}").count() > 0
    back = scan_csv(spark, f"{scratch}/scoped_panel_csv", scoped.schema)
    assert back.columns == scoped.columns
    keys = panel.ACTION_KEYS
    assert back.select(*keys, "obs_agg").exceptAll(scoped.select(*keys, "obs_agg")).count() == 0
    assert back.count() == scoped.count()
    # A rerun replaces every output instead of adding to it.
    n, schema = scoped.count(), scoped.schema
    again = panel.build_panel(spark, small_dir, output_dir=scratch, bom=True)
    assert again.count() == n
    assert scan_csv(spark, f"{scratch}/scoped_panel_csv", schema).count() == n


def test_indicators_are_joined_once_per_area_and_quarter(spark, small_dir):
    keys = [k for k in panel.ACTION_KEYS if k != "mapp_tool"]
    assert panel.scoped_area_quarters(spark, small_dir).count() == panel.scoped_panel(spark, small_dir).select(*keys).distinct().count()


def test_written_panel_is_compressed(spark, small_dir, scratch):
    panel.build_panel(spark, small_dir, output_dir=scratch)
    files = [name for name in os.listdir(f"{scratch}/scoped_panel_csv") if name.startswith("part-")]
    assert files and all(name.endswith(".csv.gz") for name in files)


def test_action_panels_store_a_row_per_area_and_quarter(spark, small_dir, scratch):
    found = actions.action_panels(spark, small_dir, output_dir=scratch)
    stored = spark.read.parquet(f"{scratch}/quarterly_counts")
    assert stored.count() == found.drop("mapp_tool", "obs_agg", "obs_bin").distinct().count() < found.count()


def _explained(df, mode=None):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode)
    return text.getvalue()


def test_counting_dozens_of_tools_runs_compiled(spark):
    ids = "'Aland' Country, 'AA' iso2, 'AAA' iso3, 1 ifscode, 1 AE, 0 EMDE, 2020 Year, id Month"
    sheet = spark.range(1, 4).selectExpr(*ids.split(", "), *(f"cast(id - 2 as string) t{i}_T" for i in range(30)))
    counts = aggregate.quarterly_counts(sheet)
    # Adaptive plans show no code before they run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = _explained(counts, "codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    # The JVM never compiles a method of more than 8,000 bytes.
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000
    rows = aggregate.expand_tools(counts).select("mapp_tool", "obs_agg", "obs_bin").collect()
    assert sorted(map(tuple, rows)) == sorted((f"t{i}", 0, 1) for i in range(30))


def test_analysis_joins_only_the_indicators_it_uses(spark, small_dir):
    table = analysis.build_analysis_table(spark, small_dir)
    stored = spark.read.parquet(os.path.dirname(table.inputFiles()[0])).columns
    found = {analysis.SPEC.renames[c] for c in stored if c in analysis.SPEC.renames}
    assert found >= set(analysis.SPEC.indicators)
    assert not {"credit_gap_actual", "effective_exchange_rate_nominal"} & set(stored)


def test_analysis_stores_counts_without_tool_names(spark, small_dir):
    table = analysis.build_analysis_table(spark, small_dir)
    stored = spark.read.parquet(os.path.dirname(table.inputFiles()[0])).schema["tools"].dataType
    assert stored.names == ["obs_agg", "obs_bin"]
    expected = actions.quarterly_actions(spark, small_dir).select("mapp_tool").distinct()
    assert table.select("policy_tool").distinct().exceptAll(expected).isEmpty()


def test_incomplete_rows_hold_null_or_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (float("nan"), "a"), (2.0, None)], "x double, y string")
    assert [tuple(r) for r in clean.drop_incomplete(df, ["x", "y"]).collect()] == [(1.0, "a")]


def test_missing_cells_are_looked_up_before_tools_get_rows(spark, small_dir):
    plan = _explained(panel.missingness_map(spark, small_dir))
    assert re.findall(r"Generate explode\((\w+)", plan)[0] == "arrays_zip"
