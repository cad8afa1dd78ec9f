"""The running trend against a dense least-squares solution."""

import numpy as np
import pytest

from panelmill.operators import trend
from panelmill.plans import feeds


def dense_trend(series, smoothing):
    first, last = series[0][0], series[-1][0]
    n = last - first + 1
    a, b = np.zeros((n, n)), np.zeros(n)
    for quarter, value in series:
        a[quarter - first, quarter - first] += 1
        b[quarter - first] += value
    second = np.diff(np.eye(n), 2, axis=0)
    return np.linalg.solve(a + smoothing * second.T @ second, b)[-1]


def test_example():
    found = list(trend.running_trend(enumerate([100.0, 110.0, 130.0, 120.0]), 400_000.0))
    assert found[:2] == [None, None]
    assert found[2:] == pytest.approx([128.333334, 126.999993], abs=1e-6)


@pytest.mark.parametrize("smoothing", [1.0, 1600.0, 400_000.0])
def test_equals_a_dense_fit_with_missing_quarters(smoothing):
    rng = np.random.default_rng(2)
    quarters = np.sort(rng.choice(160, 110, replace=False))
    series = [(int(q), 80 + 0.5 * q + 5 * rng.normal()) for q in quarters]
    found = list(trend.running_trend(series, smoothing))
    for k in range(2, len(series)):
        assert found[k] == pytest.approx(dense_trend(series[: k + 1], smoothing), abs=1e-5)


def test_rows_that_enter_the_credit_gap(spark, tmp_path):
    values = [("2000-Q1", "100"), ("2000-Q2", " 110 "), ("2000-Q3", "130"), ("2000-Q4", "120"), ("2001-Q1", "n/a"), ("2001-Q2", None), ("2001-Q3", "NaN")]
    key = ("Q", "XA", "P", "A", "M", "770", "A")
    rows = [(*key, period, value) for period, value in values] + [("Q", "XA", "P", "B", "M", "770", "A", "2000-Q1", "5"), ("Q", "XB", *key[2:], "2000-Q1", "7")]
    names = "FREQ BORROWERS_CTY TC_BORROWERS TC_LENDERS VALUATION UNIT_TYPE TC_ADJUST TIME_PERIOD OBS_VALUE".split()
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names)).write.parquet(f"{tmp_path}/total_credit.parquet")
    found = feeds.computed_credit_gap(spark, str(tmp_path)).orderBy("country", "year_quarter").collect()
    assert [tuple(r)[:3] for r in found] == [("XA", f"2000-Q{q}", v) for q, v in zip((1, 2, 3, 4), (100.0, 110.0, 130.0, 120.0))] + [("XB", "2000-Q1", 7.0)]
    assert [r.trend_hp_filter for r in found] == [None, None, pytest.approx(128.333334, abs=1e-6), pytest.approx(126.999993, abs=1e-6), None]
    assert found[3].trend_actual == pytest.approx(120 - 126.999993, abs=1e-6) and found[0].trend_actual is None
