"""Fits on counted rows against dense numpy fits and closed forms."""

import math

import numpy as np
import pytest

from panelmill.operators import grouped_logit
from panelmill.plans import inference

SMALL = [(0.0, y) for y in (0, 0, 0, 1)] + [(1.0, y) for y in (0, 1, 1, 1)]


def dense_logit(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        h = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, x.T @ (y - p))
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    return beta, np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None])), np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))


def panel(n=600, areas=6, periods=5, seed=3):
    rng = np.random.default_rng(seed)
    area, period, x = rng.integers(0, areas, n), rng.integers(0, periods, n), np.round(rng.normal(size=(n, 2)), 1)
    y = (rng.random(n) < 1 / (1 + np.exp(-(x @ [0.8, -0.5] + 0.3 * area - 0.2 * period - 0.5)))).astype(int)
    return area, period, x, y


def rows_of(spark, area, period, x, y):
    rows = [(f"a{a}", f"{2000 + p}-Q1", float(u), float(v), int(t)) for a, p, (u, v), t in zip(area, period, x, y, strict=True)]
    return spark.createDataFrame(rows, "area string, period string, u double, v double, y long")


def one_hot(levels):
    return (levels[:, None] == np.unique(levels)).astype(float)


def test_area_and_period_effects_equal_a_dense_fit(spark):
    area, period, x, y = panel()
    # Made-up groups that must go: an area of ones, and a period that only mixes through it.
    extra = ([9] * 6 + [0] * 3, [7] * 3 + [0] * 3 + [7] * 3, np.ones((9, 2)), [1] * 6 + [0] * 3)
    rows = rows_of(spark, *(np.concatenate([a, b]) for a, b in zip((area, period, x, y), extra, strict=True)))
    found = inference.area_effects_table(rows, ["u", "v"], "y", "area", "period").collect()
    # Without the area of ones its period has zeros only, so just the plain panel remains.
    beta, covariance, _ = dense_logit(np.column_stack([x, one_hot(period), one_hot(area)[:, 1:]]), y)
    for row, b, e in zip(found, beta, np.sqrt(np.diag(covariance)), strict=False):
        assert (row.estimate, row.std_error) == pytest.approx((b, e), rel=1e-7)
        assert (row.ci_low, row.ci_high) == pytest.approx((b - 1.959964 * e, b + 1.959964 * e), rel=1e-7)
        assert row.p_value == pytest.approx(math.erfc(abs(b / e) / math.sqrt(2)), abs=1e-9)
        assert (row.n_rows, row.n_areas, row.n_periods) == (600, 6, 5)


def test_absorbed_effects_stay_out_of_the_terms(spark):
    area, period, x, y = panel(900, 60, 3)
    counted = grouped_logit.drop_one_class(grouped_logit.count_rows(rows_of(spark, area, period, x, y), ["area", "u", "v"], "y"), ["area"])
    mixed = np.array([0 < y[area == a].mean() < 1 for a in area])
    terms = grouped_logit.Terms(("u", "v"), ())
    fit = grouped_logit.fit_logits(grouped_logit.pack_levels(counted, "area", terms), terms, np.ones((1, 2), bool))[0]
    beta, covariance, best = dense_logit(np.column_stack([x, one_hot(area)])[mixed][:, [0, 1, *(2 + np.unique(np.searchsorted(np.unique(area), area[mixed])))]], y[mixed])
    assert fit.unique and fit.llf == pytest.approx(best) and fit.theta == pytest.approx(beta[:2], rel=1e-7)
    assert fit.covariance() == pytest.approx(covariance[:2, :2], rel=1e-7)


def test_area_effects_without_a_unique_maximum(spark):
    area, period, x, y = panel(60, 2, 2)
    x[:, 1] = 2 * x[:, 0]
    assert [row.estimate for row in inference.area_effects_table(rows_of(spark, area, period, x, y), ["u", "v"], "y", "area", "period").collect()] == [None] * 2
    # All ones: nothing remains.
    row = inference.area_effects_table(rows_of(spark, area, period, x, y * 0 + 1), ["u"], "y", "area", "period").first()
    assert (row.estimate, row.n_rows, row.n_areas, row.n_periods) == (None, 0, 0, 0)
    # Two areas that never share a period leave their levels open.
    area, period, x, y = panel(200, 2, 4)
    apart = rows_of(spark, area, period // 2 * 2 + area, x, y)
    assert inference.area_effects_table(apart, ["u"], "y", "area", "period").first().estimate is None
    with pytest.raises(ValueError, match="outside 0/1"):
        inference.area_effects_table(rows_of(spark, area, period, x, y * 2), ["u"], "y", "area", "period")


def test_each_year_equals_a_separate_fit(spark):
    area, period, x, y = panel(500, 6, 6)
    y[period == 0] = 0  # one class only: the next year has no fit
    y[period == 4] = 1  # a year without zeros has no area under the curve
    found = inference.backtest(rows_of(spark, area, period, x * [100, 0.01] + [7, 0], y), ["u", "v"], "y", "period").orderBy("year").collect()
    assert [row.year for row in found] == [2001, 2002, 2003, 2004, 2005]
    for k, row in enumerate(found, 1):
        past, own = period < k, period == k
        assert tuple(row)[1:5] == (past.sum(), y[past].sum(), own.sum(), y[own].sum())
        if k == 1:
            assert (row.auc, row.brier) == (None, None)
            continue
        design = np.column_stack([np.ones(len(x)), x])
        p = 1 / (1 + np.exp(-design[own] @ dense_logit(design[past], y[past])[0]))
        assert row.brier == pytest.approx(np.mean((p - y[own]) ** 2), rel=1e-7)
        ones, zeros = np.round(p[y[own] == 1], 9)[:, None], np.round(p[y[own] == 0], 9)
        assert row.auc == (pytest.approx(np.mean((ones > zeros) + (ones == zeros) / 2), abs=1e-9) if zeros.size else None)


def test_backtest_of_separated_or_single_years(spark):
    area, period, x, y = panel(80, 2, 3)
    separated = inference.backtest(rows_of(spark, area, period, x, (x[:, 0] > 0).astype(int)), ["u"], "y", "period").collect()
    assert [(row.auc, row.brier) for row in separated] == [(None, None)] * 2
    assert inference.backtest(rows_of(spark, area, period * 0, x, y), ["u"], "y", "period").isEmpty()


def test_likelihood_interval_closed_form(spark):
    rows = rows_of(spark, [0] * 8, [0] * 8, [(x, 0) for x, _ in SMALL], [y for _, y in SMALL])
    row = inference.likelihood_intervals(rows, ["u"], "y", "period").first()
    assert tuple(row)[1:] == pytest.approx((2.197225, -0.738614, 6.037823, 0.147976), abs=2e-6)
    separated = inference.likelihood_intervals(rows.where("u = y"), ["u"], "y", "period").first()
    assert tuple(separated) == ("u", None, None, None, None)


def test_likelihood_bounds_meet_the_definition(spark):
    area, period, x, y = panel(300, 3, 3)
    design = np.column_stack([x, one_hot(period)])
    beta, _, best = dense_logit(design, y)
    for j, row in enumerate(inference.likelihood_intervals(rows_of(spark, area, period, x, y), ["u", "v"], "y", "period").collect()):
        assert row.ci_low < row.estimate < row.ci_high and row.estimate == pytest.approx(beta[j], rel=1e-8)
        assert (row.p_value < 0.05) == (not row.ci_low <= 0 <= row.ci_high)
        for bound in (row.ci_low, row.ci_high):
            # The other terms fitted with this coefficient held: a grid of Newton steps on the offset.
            rest, offset, b = np.delete(design, j, axis=1), design[:, j] * bound, np.zeros(design.shape[1] - 1)
            for _ in range(30):
                p = 1 / (1 + np.exp(-rest @ b - offset))
                b = b + np.linalg.solve(rest.T @ (rest * (p * (1 - p))[:, None]), rest.T @ (y - p))
            p = 1 / (1 + np.exp(-rest @ b - offset))
            assert 2 * (best - np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))) == pytest.approx(3.841459, abs=1e-6)


def test_classification_equals_brute_force(spark):
    area, period, x, y = panel(400, 12, 3)
    found = {(r["class"], r.metric): r for r in inference.classification_table(rows_of(spark, area, period, x, y), ["u", "v"], "y", "area", "period").collect()}
    design = np.column_stack([x, one_hot(period)])
    called = (1 / (1 + np.exp(-design @ dense_logit(design, y)[0])) >= y.mean()).astype(int)
    rng, picks = np.random.default_rng(1), None
    draws = rng.integers(0, 12, (20_000, 12))
    picks = np.stack([(draws == a).sum(axis=1) for a in range(12)], axis=1)
    for k in (0, 1):
        parts = [(y == k) & (called == k), called == k, y == k]
        both, predicted, support = (np.array([(part & (area == a)).sum() for a in range(12)]) for part in parts)
        for metric, over, under in (("precision", both, predicted), ("recall", both, support), ("f1", 2 * both, predicted + support)):
            row = found[k, metric]
            assert row.support == support.sum() and row.value == pytest.approx(over.sum() / under.sum())
            values = (picks @ over) / (picks @ under)
            assert np.mean(values < row.ci_low - 1e-12) <= 0.04 and np.mean(values <= row.ci_low + 1e-12) >= 0.01
            assert np.mean(values > row.ci_high + 1e-12) <= 0.04 and np.mean(values >= row.ci_high - 1e-12) >= 0.01


def test_intervals_equal_a_resample_with_the_same_draws(spark):
    groups = spark.createDataFrame([(3, 1, 0, 2), (5, 0, 1, 1), (0, 0, 0, 4)], "c00 long, c01 long, c10 long, c11 long")
    row = inference.resampled_quality(groups, 200).where("class = 1 and metric = 'recall'").first()
    counts = np.array(sorted(map(tuple, groups.collect())))
    picks = np.array([r[0] for r in spark.range(600).selectExpr("pmod(xxhash64(id), 3)").collect()]).reshape(200, 3)
    total = counts[picks].sum(axis=1)
    values = np.sort(total[:, 3] / (total[:, 2] + total[:, 3]))
    assert (row.ci_low, row.ci_high) == pytest.approx((values[4], values[-5]))


def test_classification_without_a_fit(spark):
    rows = rows_of(spark, [0, 1, 2], [0, 0, 0], np.array([[0.0, 0], [0, 0], [1, 0]]), [0, 0, 1])
    found = inference.classification_table(rows, ["u"], "y", "area", "period").collect()
    assert {(r["class"], r.support, r.value, r.ci_low) for r in found} == {(0, 2, None, None), (1, 1, None, None)}


def test_terms_left_out_or_held(spark):
    area, period, x, y = panel(200, 3, 2)
    rows = grouped_logit.count_rows(rows_of(spark, area, period, x, y), ["u", "v"], "y").selectExpr("*", "0 as constant")
    terms = grouped_logit.Terms(("u", "v"), (("constant", 1),))
    start = np.array([[0, 0, 0], [0, 0.4, 0.0]])
    alone, held = grouped_logit.fit_logits(rows, terms, np.array([[True, False, True], [True, False, True]]), start)
    assert alone.theta[[0, 2]] == pytest.approx(dense_logit(np.column_stack([x[:, 0], np.ones(200)]), y)[0], abs=1e-8)
    assert held.theta[1] == 0.4 and abs(held.gradient[[0, 2]]).max() < 1e-7
