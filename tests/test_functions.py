import datetime

import pytest

from panelmill.functions import (
    compact_quarter_label,
    month_to_quarter,
    parse_count,
    parse_decimal,
    quarter_end,
    quarter_label,
    quarter_ordinal,
    significance_stars,
    split_tool_name,
    year_month_to_quarter,
)
from panelmill.operators import joins


def test_parse_decimal_rejects_dirty_and_java_forms(spark):
    values = [" 1.9 ", "1d", "NaN", "", " ", "-1.9", "1e3", None, "n/a", ".5", "1.", "1e", "--1", "+2", "Infinity", "1f"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert got == [1.9, None, None, None, None, -1.9, 1000.0, None, None, 0.5, 1.0, None, None, 2.0, None, None]


def test_parse_decimal_takes_common_text_without_trimming(spark):
    values = ["0x1p3", "-0X1P3", "12\x00", "\x0112", "1,5", "-0.25", "7 ", "\t8", "2D", "1 2", "/1", "1e400"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    parsed = df.select(parse_decimal("s").alias("v"))
    assert [r[0] for r in parsed.collect()] == [None, None, None, None, None, -0.25, 7.0, 8.0, None, None, None, float("inf")]
    # The first branch holds for most text and neither trims nor translates it.
    branch = parsed._jdf.queryExecution().optimizedPlan().toString().split(" THEN ")[0]
    assert "trim" not in branch and "translate" not in branch


def test_parse_count_truncates_toward_zero(spark):
    df = spark.createDataFrame([("1.9",), ("-1.9",), ("NaN",), ("",), ("1.0",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_count("s")).collect()] == [1, -1, 0, 0, 1, 0]


def test_month_and_quarter_labels(spark):
    df = spark.createDataFrame([(2020, 3), (2020, 4), (2020, 13), (2020, 5)], "y long, m long")
    rows = df.select(
        month_to_quarter("m"), quarter_label("y", "m"), compact_quarter_label("y", "m"), quarter_end("y", "m")
    ).collect()
    assert [r[0] for r in rows] == ["Q1", "Q2", "Q?", "Q2"]
    assert rows[0][1] == "2020-Q1" and rows[0][2] == "2020Q1"
    assert rows[3][3] == datetime.date(2020, 6, 30)
    assert rows[2][3] is None


def test_year_month_and_ordinals(spark):
    df = spark.createDataFrame([("2021-01",), ("2021-12",), ("2021-01-05",), ("2021",)], "p string")
    assert [r[0] for r in df.select(year_month_to_quarter("p")).collect()] == ["2021-Q1", "2021-Q4", None, None]
    months = spark.createDataFrame([(f"2021-{m:02}",) for m in range(14)], "p string")
    quarters = [None, *(f"2021-Q{q}" for q in (1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4)), None]
    assert [r[0] for r in months.select(year_month_to_quarter("p")).collect()] == quarters
    df = spark.createDataFrame([("1990-Q1",), ("1990Q1",), ("2023-Q4",), ("x",)], "p string")
    assert [r[0] for r in df.select(quarter_ordinal("p")).collect()] == [7960, 7960, 8095, None]


def test_split_tool_name_and_stars(spark):
    df = spark.createDataFrame([("Capital_HH_T",), ("LFC_FCD_T",), ("LTV_T",)], "c string")
    tool, sub = split_tool_name("c")
    assert [tuple(r) for r in df.select(tool, sub).collect()] == [("Capital", "HH"), ("LFC", "FCD"), (None, None)]
    df = spark.createDataFrame([(0.005,), (0.03,), (0.07,), (0.5,), (None,)], "p double")
    assert [r[0] for r in df.select(significance_stars("p")).collect()] == ["***", "**", "*", "", ""]


def test_decode_codes_passes_unknown_through(spark):
    from panelmill.functions import decode_codes

    df = spark.createDataFrame([("A",), ("Z",), (None,)], "c string")
    got = [r[0] for r in df.select(decode_codes("c", {"A": "actual", "B": "trend"})).collect()]
    assert got == ["actual", "Z", None]


def test_cleaning_helpers(spark):
    from panelmill.operators import clean

    df = spark.createDataFrame([("A", None, None), ("B", "M", 2), (None, "N", None)], "a string, s string, n long")
    assert clean.filter_excluding(df, "s", ["M"]).count() == 2
    assert clean.filter_equals(df, {"a": "B", "s": "M"}).count() == 1
    filled = clean.fill_missing(df, ["s", "n"]).collect()
    assert filled[0]["s"] == "0" and filled[0]["n"] == 0
    renamed = clean.project_rename(df, ["s", "a"], {"a": "area"})
    assert renamed.columns == ["s", "area"]


def test_named_tables_join_on_their_keys(spark):
    frames = {
        "a": spark.createDataFrame([("X", 1), ("Y", 2)], "area string, v long"), "b": spark.createDataFrame([("X", 3), ("Z", 4)], "area string, v long"),
        "keyless": spark.createDataFrame([(1,)], "v long"),
    }
    assert sorted(map(tuple, joins.merge_sources(frames, ["area"]).collect())) == [("X", 1, 3), ("Y", 2, None), ("Z", None, 4)]
    assert [tuple(r) for r in joins.merge_sources(frames, ["area"], "inner").collect()] == [("X", 1, 3)]
    with pytest.raises(ValueError, match="merge keys"):
        joins.merge_sources(frames, ["quarter"])
