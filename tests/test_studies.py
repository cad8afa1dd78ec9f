"""Outliers, source coverage and event studies on hand-worked rows and the given tables."""

import pytest

from panelmill.plans import analysis, studies
from tests.helpers import duck, rows_of_spark, rows_of_sql


def test_a_value_exactly_at_the_limit_is_no_outlier(spark):
    rows = [(str(i), "2000-Q1", 0.0 if i else 10.0, 0.0 if i else -11.0) for i in range(10)] + [("x", "2000-Q1", None, 0.0)]
    found = studies.outliers(spark.createDataFrame(rows, "area string, period string, a double, b double"), ["area", "period"], ["a", "b"], 3.0)
    assert [(r["area"], r["indicator"], round(r["z_score"], 6)) for r in found.collect()] == [("0", "b", -3.162278)]


def test_outlier_screen_matches_sql(spark, small_dir):
    assert rows_of_spark(studies.outlier_screen(spark, small_dir)) == rows_of_sql(duck(small_dir), studies.OUTLIER_SCREEN_SQL)


def test_event_study_never_uses_a_neighbouring_quarter(spark):
    events = spark.createDataFrame([("tightening", "A", 10), ("tightening", "B", 10)], "direction string, country_code string, quarter int")
    values = spark.createDataFrame([("A", 10, 1.0), ("A", 11, 4.0), ("B", 11, 8.0), ("B", 8, 5.0)], "country_code string, quarter int, v double")
    found = {(r["direction"], r["offset"]): tuple(r)[3:] for r in studies.event_study(events, values, ["v"], 1).collect()}
    assert len(found) == 6
    assert found["tightening", 1] == (2, 6.0, 3.0)
    assert found["tightening", 0] == (1, 1.0, 0.0)
    assert found["tightening", -1] == found["loosening", 0] == (0, None, None)


def test_source_coverage_flags_areas_without_data(spark, small_dir):
    found = studies.scope_source_coverage(spark, small_dir).collect()
    con = duck(small_dir)
    assert len(found) == 9 * con.execute("SELECT COUNT(*) FROM country_scope").fetchone()[0]
    sheet = dict(con.execute("SELECT iso2, COUNT(*) FROM tightening_sheet GROUP BY iso2").fetchall())
    assert all(r["observations"] == sheet.get(r["iso2"], 0) for r in found if r["source"] == "tightening_sheet")
    covered = {r["iso2"] for r in found if r["observations"]}
    assert all(r["no_data"] == (r["iso2"] not in covered) for r in found)
    assert any(r["no_data"] for r in found)


@pytest.mark.parametrize("job,columns", [(analysis.clustered_logit_errors, 5), (analysis.loosening_reaction_function, 6)])
def test_model_reports_run_on_the_given_tables(spark, small_dir, job, columns):
    found = job(spark, small_dir)
    assert len(found.columns) == columns and not found.isEmpty()
