"""Fits on hand-worked designs with closed-form answers, and score
equations checked against a brute-force numpy evaluation."""

import math

import numpy as np
import pytest

from panelmill.operators import models


def _design(spark, groups):
    rows = [(int(y), float(x), -1) for x, ys in groups for y in ys]
    return spark.createDataFrame(rows, "y long, z0 double, pidx int")


SPEC = models.DesignSpec(["const", "x"], 1, 0)
BINARY = [(0, [0, 0, 0, 1]), (1, [0, 1, 1, 1])]
COUNTS = [(0, [0, 0, 1, 7]), (1, [0, 2, 4, 18])]


def test_logit_closed_form(spark):
    fit = models.fit_logit(_design(spark, BINARY), SPEC, "y", 8)
    assert fit.converged
    assert fit.estimate[0] == pytest.approx(-1.098612, abs=1e-6)
    assert fit.estimate[1] == pytest.approx(2.197225, abs=1e-6)
    assert fit.std_error[1] == pytest.approx(1.632993, abs=1e-6)
    assert fit.p_value[1] == pytest.approx(0.178457, abs=1e-6)
    null = models.null_logit_llf(8, 4)
    assert 1 - fit.llf / null == pytest.approx(0.188722, abs=1e-6)
    assert 2 * 2 - 2 * fit.llf == pytest.approx(12.997362, abs=1e-6)


def test_ols_closed_form(spark):
    fit = models.fit_ols(_design(spark, BINARY), SPEC, "y")
    assert fit.estimate == pytest.approx([0.25, 0.5], abs=1e-9)
    assert fit.std_error[1] == pytest.approx(0.353553, abs=1e-6)
    assert fit.p_value[1] == pytest.approx(0.207031, abs=1e-6)
    assert fit.extra["r2"] == pytest.approx(0.25, abs=1e-9)


def test_ols_rank_deficient_gives_minimum_norm(spark):
    # Two identical regressors: the minimum-norm solution splits the slope.
    rows = [(int(y), float(x), float(x), -1) for x, ys in BINARY for y in ys]
    df = spark.createDataFrame(rows, "y long, z0 double, z1 double, pidx int")
    fit = models.fit_ols(df, models.DesignSpec(["const", "a", "b"], 2, 0), "y")
    assert fit.extra["rank"] == 2
    assert fit.estimate == pytest.approx([0.25, 0.25, 0.25], abs=1e-9)


def test_negative_binomial_closed_form(spark):
    fit = models.fit_negative_binomial(_design(spark, COUNTS), SPEC, "y", 8)
    assert fit.converged
    assert fit.estimate[0] == pytest.approx(math.log(2), abs=1e-6)
    assert fit.estimate[1] == pytest.approx(math.log(3), abs=1e-6)
    assert fit.terms[-1] == "alpha" and fit.estimate[-1] > 0


def test_negative_binomial_underdispersed_is_poisson(spark):
    # Counts with variance below the mean put the optimum at alpha = 0.
    groups = [(0, [1, 1, 1, 2]), (1, [2, 2, 3, 3])]
    fit = models.fit_negative_binomial(_design(spark, groups), SPEC, "y", 8)
    pois = models.fit_poisson(_design(spark, groups), SPEC, "y", 8)
    assert fit.estimate[-1] == 0.0
    assert fit.estimate[:2] == pytest.approx(pois.estimate, abs=1e-8)


def test_l1_logit_shrinks_to_zero(spark):
    fit = models.fit_logit_l1(_design(spark, BINARY), SPEC, "y", 8)
    assert fit.estimate == pytest.approx([0.0, 0.0], abs=1e-6)


def test_logit_with_period_dummies_solves_score_equations(spark):
    rng = np.random.default_rng(7)
    n = 400
    z = rng.normal(size=(n, 2))
    pidx = rng.integers(-1, 3, size=n)
    eta = 0.3 + z @ np.array([0.8, -0.5]) + np.where(pidx >= 0, np.array([0.4, -0.3, 0.2])[np.maximum(pidx, 0)], 0)
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    rows = [(int(y[i]), float(z[i, 0]), float(z[i, 1]), int(pidx[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "y long, z0 double, z1 double, pidx int").repartition(3)
    spec = models.DesignSpec(["const", "a", "b", "p0", "p1", "p2"], 2, 3)
    fit = models.fit_logit(df, spec, "y", n)
    x = np.zeros((n, 6))
    x[:, 0] = 1
    x[:, 1:3] = z
    for i in range(n):
        if pidx[i] >= 0:
            x[i, 3 + pidx[i]] = 1
    mu = 1 / (1 + np.exp(-x @ fit.estimate))
    assert np.abs(x.T @ (y - mu)).max() < 1e-6
    w = mu * (1 - mu)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ (x * w[:, None]))))
    assert fit.std_error == pytest.approx(se, rel=1e-6)


def test_logit_converges_whatever_the_scale(spark):
    groups = [(x * 0.01, ys) for x, ys in BINARY]
    fit = models.fit_logit(_design(spark, groups), SPEC, "y", 8)
    assert fit.converged
    assert fit.estimate[1] == pytest.approx(219.7225, abs=1e-3)


def test_separated_logit_runs_until_the_likelihood_settles(spark):
    fit = models.fit_logit(_design(spark, [(0, [0, 0, 0]), (1, [1, 1]), (2, [1])]), SPEC, "y", 6)
    assert not fit.converged
    assert fit.llf == pytest.approx(0.0, abs=1e-6)


def test_logit_refuses_other_targets(spark):
    with pytest.raises(ValueError, match="outside 0/1"):
        models.fit_logit(_design(spark, COUNTS), SPEC, "y", 8)


def test_l1_logit_penalises_the_constant_and_keeps_it(spark):
    # 10 positives in 100 rows, unrelated to x: the slope is 0 and the constant
    # solves 100 (mean - 0.1) = 1.
    rows = [(int(i < 10), float(i % 2), -1) for i in range(100)]
    fit = models.fit_logit_l1(spark.createDataFrame(rows, "y long, z0 double, pidx int"), SPEC, "y", 100)
    assert fit.estimate == pytest.approx([math.log(0.11 / 0.89), 0.0], abs=1e-6)


def test_l1_logit_meets_its_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    n = 300
    z, pidx = rng.normal(size=n), rng.integers(-1, 3, size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(1 - z - (pidx == 1)))).astype(int)
    df = spark.createDataFrame([(int(a), float(b), int(c)) for a, b, c in zip(y, z, pidx)], "y long, z0 double, pidx int")
    fit = models.fit_logit_l1(df, models.DesignSpec(["const", "a", "p0", "p1", "p2"], 1, 3), "y", n)
    x = np.column_stack([np.ones(n), z, *(pidx == k for k in range(3))])
    slope = x.T @ (y - 1 / (1 + np.exp(-x @ fit.estimate)))
    for b, g in zip(fit.estimate, slope):
        assert abs(g - np.sign(b)) < 1e-5 if b else abs(g) <= 1 + 1e-6


def test_clustered_errors_closed_form(spark):
    rows = [(y, float(x), -1, area) for x, ys in BINARY for y, area in zip(ys, "ABCD")]
    design = spark.createDataFrame(rows, "y long, z0 double, pidx int, area string")
    fit = models.fit_clustered_logit(design, SPEC, "y", "area", 8)
    assert fit.estimate[1] == pytest.approx(2.197225, abs=1e-6)
    assert fit.extra["model_error"][1] == pytest.approx(1.632993, abs=1e-6)
    assert fit.std_error[1] == pytest.approx(1.662959, abs=1e-6)
    assert fit.p_value[1] == pytest.approx(0.186410, abs=1e-6)
    one = models.fit_clustered_logit(design.replace(["B", "C", "D"], "A", "area"), SPEC, "y", "area", 8)
    assert math.isnan(one.std_error[1]) and one.estimate[1] == pytest.approx(2.197225, abs=1e-6)


def test_fits_read_each_distinct_row_once(spark):
    rows = spark.createDataFrame([(0, 0.5, 1, tool) for tool in range(20)] + [(0, 0.5, 0, 20), (-1, 0.5, 1, 21)], "pidx int, z0 double, y long, tool int")
    counted = models.count_equal(rows, models.DesignSpec(["const", "x", "year_b"], 1, 1), "y")
    assert sorted(map(tuple, counted.select("pidx", "z0", "y", "equal_rows").collect())) == [(-1, 0.5, 1, 1), (0, 0.5, 0, 1), (0, 0.5, 1, 20)]
