"""Property checks on generated inputs (small, made-up rows)."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelmill.operators import aggregate, evaluate, models, reshape

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

cells = st.one_of(st.none(), st.sampled_from(["0", "1", " 1 ", "1.0", "2", "n/a", "", "NaN", "-1.5"]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 12), cells, cells, cells), min_size=1, max_size=12))
def test_wide_aggregation_equals_melt_then_aggregate(spark, rows):
    data = [("Area", "AAAAA", "AAAAAX", 1, None, 0, 2020, m, a, b, c) for m, a, b, c in rows]
    schema = "Country string, iso2 string, iso3 string, ifscode long, AE long, EMDE long, Year long, Month long, LTV_T string, Capital_HH_T string, SUM_17_T string"
    sheet = spark.createDataFrame(data, schema)
    long = reshape.unpivot_actions(sheet)
    via_melt = aggregate.quarterly_actions(long)
    wide = aggregate.quarterly_actions_wide(sheet)
    assert sorted(map(tuple, via_melt.collect())) == sorted(map(tuple, wide.select(*via_melt.columns).collect()))
    total = long.where(F.col("mapp_tool") != "SUM_17").agg(F.sum("obs")).first()[0]
    assert wide.agg(F.sum("obs_agg")).first()[0] == total


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["2020-Q1", "2020-Q2"]), st.sampled_from(["A", "B"]), st.floats(-1e3, 1e3)), min_size=1, max_size=10, unique_by=lambda t: (t[0], t[1], t[2])))
def test_pivot_then_melt_round_trips(spark, rows):
    df = spark.createDataFrame(rows, "c string, p string, code string, v double")
    wide = reshape.pivot_strict(df, ["c", "p"], "code", "v", {"A": "a_val", "B": "b_val"})
    back = wide.unpivot(["c", "p"], ["a_val", "b_val"], "name", "v").where(F.col("v").isNotNull())
    back = back.select("c", "p", F.when(F.col("name") == "a_val", "A").otherwise("B").alias("code"), "v")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


@SETTINGS
@given(st.lists(st.floats(-50, 50), min_size=1, max_size=40), st.integers(1, 12))
def test_histogram_densities_integrate_to_one(spark, values, bins):
    df = spark.createDataFrame([("v", 0, float(x)) for x in values], "variable string, class long, value double")
    h = evaluate.density_histogram(df, bins).collect()
    assert len(h) == bins
    assert sum(r["count"] for r in h) == len(values)
    assert sum(r["density"] * (r["upper"] - r["lower"]) for r in h) == pytest.approx(1.0)


def test_fits_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(11)
    n = 300
    z = rng.normal(size=(n, 2))
    y = rng.poisson(np.exp(0.2 + z @ np.array([0.3, -0.2])) * rng.gamma(2.0, 0.5, size=n))
    rows = [(int(y[i]), int(y[i] > 1), float(z[i, 0]), float(z[i, 1]), -1) for i in range(n)]
    df = spark.createDataFrame(rows, "cnt long, bin long, z0 double, z1 double, pidx int")
    spec = models.DesignSpec(["const", "a", "b"], 2, 0)
    one, many = df.coalesce(1), df.repartition(7)
    for fit in (models.fit_logit, models.fit_negative_binomial):
        target = "bin" if fit is models.fit_logit else "cnt"
        a, b = fit(one, spec, target, n), fit(many, spec, target, n)
        assert a.estimate == pytest.approx(b.estimate, rel=1e-7, abs=1e-9)
    a, b = models.fit_ols(one, spec, "cnt"), models.fit_ols(many, spec, "cnt")
    assert a.estimate == pytest.approx(b.estimate, rel=1e-9)
