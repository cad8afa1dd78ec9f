import numpy as np
import pytest
from pyspark.sql import functions as F

from panelmill.operators import evaluate, features


def test_standardize_population_sd(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, c double")
    rows = features.standardize(df, ["a", "c"]).collect()
    assert [r["a"] for r in rows] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["c"] for r in rows] == [0.0, 0.0, 0.0]


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, None), (3.0, 2.0), (4.0, 7.0)], "a double, b double")
    r = features.correlation_matrix(df, ["a", "b"]).collect()
    assert r[0]["r"] == pytest.approx(0.848555, abs=1e-6)
    const = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0)], "a double, b double")
    assert features.correlation_matrix(const, ["a", "b"]).collect()[0]["r"] is None


def test_prune_keeps_first_of_chain():
    corr = {("A", "B"): 0.85, ("B", "C"): 0.85, ("A", "C"): 0.5}
    rows = features.prune_collinear(corr, ["A", "B", "C"], 0.8)
    assert [(r[0], r[2], r[3]) for r in rows] == [("A", True, None), ("B", False, "A"), ("C", False, "B")]


def test_class_overlap_rule():
    assert features.overlapping_classes({0: (1, 2, 3), 1: (2, 3, 3)})
    assert not features.overlapping_classes({0: (1, 2, 3), 1: (3, 4, 3)})
    assert not features.overlapping_classes({0: (1, 2, 3), 1: (None, None, 0)})


def test_histogram_example_and_law(spark):
    df = spark.createDataFrame([("v", 0, x) for x in [0.0, 1.0, 2.0, 4.0]], "variable string, class long, value double")
    rows = evaluate.density_histogram(df, 2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2]
    assert [r["density"] for r in rows] == pytest.approx([0.25, 0.25])
    const = spark.createDataFrame([("v", 1, 3.0)] * 3, "variable string, class long, value double")
    h = evaluate.density_histogram(const, 30).collect()
    assert len(h) == 30 and sum(r["count"] for r in h) == 3
    assert sum(r["density"] * (r["upper"] - r["lower"]) for r in h) == pytest.approx(1.0)


def test_roc_and_auc_against_brute_force(spark):
    rng = np.random.default_rng(3)
    p = np.round(rng.random(300), 2)  # rounding makes ties
    y = (rng.random(300) < p).astype(int)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, p)], "policy_binary long, probability double")
    pos, neg = p[y == 1], p[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    auc = evaluate.roc_auc(df).collect()[0]["auc"]
    assert auc == pytest.approx(brute, abs=1e-12)
    curve = evaluate.roc_curve(df).collect()
    assert curve[0]["threshold"] is None and curve[0]["fpr"] == 0.0
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in curve[1:]}
    assert len(pts) == len(np.unique(p))
    for t in list(pts)[:20]:
        assert pts[t] == pytest.approx(((neg >= t).mean(), (pos >= t).mean()))
    xs = sorted(pts.values())
    trap = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip([(0.0, 0.0)] + xs, xs))
    assert trap == pytest.approx(brute, abs=1e-12)
    approx = evaluate.approx_roc_auc(df).collect()[0]["auc"]
    assert abs(approx - brute) <= 0.01


def test_auc_hand_case(spark):
    p1, p0 = 1 / (1 + np.exp(-(-1.098612 + 2.197225))), 1 / (1 + np.exp(1.098612))
    rows = [(y, float(p0)) for y in [0, 0, 0, 1]] + [(y, float(p1)) for y in [0, 1, 1, 1]]
    df = spark.createDataFrame(rows, "policy_binary long, probability double")
    assert evaluate.roc_auc(df).collect()[0]["auc"] == pytest.approx(0.75)
    one_class = df.where(F.col("policy_binary") == 1)
    assert evaluate.roc_auc(one_class).collect()[0]["auc"] is None
    assert evaluate.roc_curve(one_class).count() == 0


def test_binned_auc_keeps_repeated_neighbouring_scores_apart(spark):
    rows = [(1, 0.5)] * 900 + [(0, 0.5000001)] * 900 + [(1, 0.6)] * 100 + [(0, 0.4)] * 30
    scores = spark.createDataFrame(rows, "policy_binary int, probability double")
    exact, binned = (f(scores).first()["auc"] for f in (evaluate.roc_auc, evaluate.approx_roc_auc))
    assert binned == pytest.approx(exact, abs=0.005)


def test_summary_equals_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal([1e6, -3, 0], [1, 0.1, 5], (500, 3))
    x[:, 2] += 20 * x[:, 1]
    y = rng.integers(0, 2, 500)
    rows = [(*map(float, r), 7.0, int(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y long").repartition(5)
    found = features.summarise(df, ["a", "b", "c", "d"], "y")
    assert (found.n, found.ones) == (500, y.sum())
    for k, c in enumerate("abc"):
        assert (found.mean[c], found.deviation[c]) == pytest.approx((x[:, k].mean(), x[:, k].std()), rel=1e-9)
        assert found.ranges[c] == {t: (x[y == t, k].min(), x[y == t, k].max(), (y == t).sum()) for t in (0, 1)}
    assert found.correlations["b", "c"] == pytest.approx(np.corrcoef(x.T)[1, 2], abs=1e-9)
    assert (found.mean["d"], found.deviation["d"], found.correlations["a", "d"]) == (7.0, 0.0, None)
    # Constant only where the other column has a value, and away from the first value.
    holes = spark.createDataFrame([(1.5, None), (0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "a double, b double")
    assert features.summarise(holes, ["a", "b"]).correlations["a", "b"] is None
    nothing = features.summarise(df.where("false"), ["a", "b"], "y")
    assert (nothing.n, nothing.ones, nothing.mean["a"], nothing.correlations["a", "b"]) == (0, 0, None, None)
