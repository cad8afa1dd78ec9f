"""Model reports on a hand-worked sample: x = 0 has y = 0, 0, 0, 1 and x = 1 has y = 0, 1, 1, 1.

As a z-score x is -1 or 1, so the slope is half of ln 9 and the constant is 0.
"""

import math
from dataclasses import replace

import pytest

from panelmill.operators import evaluate
from panelmill.plans import analysis

SPEC = replace(analysis.SPEC, indicators=("CRG", "DSR"))
SLOPE = math.log(9) / 2
SCHEMA = "country_code string, period string, policy_tool string, policy_binary long, policy_intensity long, CRG double, DSR double"
SAMPLE = [(x, y) for x, ys in ((0.0, (0, 0, 0, 1)), (1.0, (0, 1, 1, 1))) for y in ys]


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    # DSR tells the classes apart, so the separation screen drops it. The last row is incomplete.
    rows = [("A", "2000-Q1", "LTV", y, y, x, 5.0 * y + (k % 3)) for k, (x, y) in enumerate(SAMPLE)]
    table = spark.createDataFrame([*rows, ("A", "2000-Q1", "LTV", 1, 1, None, 1.0)], SCHEMA)
    return analysis.prepare_table(table, SPEC, str(tmp_path_factory.mktemp("prepared")))


@pytest.fixture(scope="module")
def fits(prepared):
    return analysis._logit(prepared), analysis._nb2(prepared), analysis._ols(prepared)


def test_screen_and_sample(prepared):
    assert sorted(map(tuple, prepared.screen_table().collect())) == [("CRG", "indicator", True), ("DSR", "indicator", False)]
    assert tuple(analysis._sample_statistics(prepared).first()) == (8, 4, 0.5, 1, "CRG")


def test_marginal_effect(prepared, fits):
    rows = analysis._marginal_effects(prepared, fits[0]).collect()
    assert [row.indicator for row in rows] == ["CRG"]
    assert tuple(rows[0])[1:] == pytest.approx((SLOPE, SLOPE / 4, 0.178457), abs=1e-6)


def test_coefficient_table(prepared, fits):
    found = {row.model: row for row in analysis._coefficient_table(prepared, *fits).collect()}
    assert (found["logit"].method, found["logit"].stars) == ("logit", "")
    assert found["logit"].estimate == pytest.approx(SLOPE, abs=1e-6)
    # Counts of 0 and 1 are not over-dispersed: the Poisson limit, with means 1/4 and 3/4.
    assert found["count"].method == "negative_binomial"
    assert found["count"].estimate == pytest.approx(math.log(3) / 2, abs=1e-6)
    assert found["count"].p_value == pytest.approx(math.erfc(math.log(3) / math.sqrt(1 + 1 / 3) / math.sqrt(2)), abs=1e-6)


def test_fit_statistics(prepared, fits):
    found = {(row.model, row.statistic): row.value for row in analysis._fit_statistics(prepared, *fits).collect()}
    llf = 6 * math.log(0.75) + 2 * math.log(0.25)
    poisson, null = math.log(0.25) + 3 * math.log(0.75) - 4, 4 * math.log(0.5) - 4
    assert found == pytest.approx({
        ("logit", "pseudo_r2"): 0.188722, ("logit", "aic"): 12.997362, ("logit", "log_likelihood"): llf,
        ("ols", "r2"): 0.25, ("count", "pseudo_r2"): 1 - poisson / null,
    }, abs=1e-6)


def test_scores_and_log_likelihood(prepared, fits):
    scores = analysis._score_rows(prepared, fits[0])
    found = sorted((row.policy_binary, row.linear_predictor, row.probability) for row in scores.collect())
    expected = sorted((y, SLOPE * (2 * x - 1), 0.25 + x / 2) for x, y in SAMPLE)
    assert [v for row in found for v in row] == pytest.approx([v for row in expected for v in row], abs=1e-6)
    assert tuple(evaluate.log_likelihood(scores).first()) == pytest.approx((8, 6 * math.log(0.75) + 2 * math.log(0.25)), abs=1e-6)
    assert evaluate.roc_auc(scores).first()["auc"] == pytest.approx(0.75)


def test_design_has_a_dummy_per_later_period(spark, tmp_path):
    rows = [("A", f"200{k % 3}-Q1", "LTV", y, y, x, x * x - y + k % 2) for k, (x, y) in enumerate(SAMPLE)]
    m = analysis.prepare_table(spark.createDataFrame(rows, SCHEMA), replace(SPEC, indicators=("CRG",)), str(tmp_path))
    assert m.screen.terms == ["const", "CRG", "year_2001-Q1", "year_2002-Q1"]
    found = sorted((row.period, *row.features) for row in analysis._design_matrix(m).collect())
    assert found == sorted((f"200{k % 3}-Q1", 1.0, 2 * x - 1, float(k % 3 == 1), float(k % 3 == 2)) for k, (x, _) in enumerate(SAMPLE))


def test_reaction_function_holds_every_part(prepared):
    found = {(row.section, row.model, row.term, row.statistic): row.value for row in analysis._reaction_function(prepared).collect()}
    assert found["coefficients", "logit", "CRG", "estimate"] == pytest.approx(SLOPE, abs=1e-6)
    assert found["coefficients", "ols", "CRG", "estimate"] == pytest.approx(0.25)
    assert found["marginal_effects", "logit", "CRG", "marginal_effect"] == pytest.approx(SLOPE / 4, abs=1e-6)
    assert found["fit_statistics", "logit", None, "aic"] == pytest.approx(12.997362, abs=1e-6)
    assert found["sample_statistics", None, None, "activation_rate"] == 0.5


def test_fits_read_counts_of_equal_rows(spark, tmp_path):
    # Forty tools share the quarter's indicator, so their rows differ in the targets alone.
    rows = [("A", "2000-Q1", f"T{k}", y, y, x, x) for k in range(40) for x, y in SAMPLE]
    m = analysis.prepare_table(spark.createDataFrame(rows, SCHEMA), replace(SPEC, indicators=("CRG",)), str(tmp_path))
    counts = sorted((row.z0, row.policy_binary, row.policy_intensity, row.equal_rows) for row in m.counted.collect())
    assert counts == [(-1.0, 0, 0, 120), (-1.0, 1, 1, 40), (1.0, 0, 0, 40), (1.0, 1, 1, 120)]
    assert (m.n, m.positives, m.design.count()) == (320, 160, 320)
    fit = analysis._logit(m)
    assert fit.estimate == pytest.approx([0.0, SLOPE], abs=1e-6)
    assert fit.std_error[1] == pytest.approx(1 / math.sqrt(320 * 3 / 16), abs=1e-6)
