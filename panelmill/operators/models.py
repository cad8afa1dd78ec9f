"""Distributed maximum-likelihood and least-squares fits.

Rows stay on the executors. The design has a constant, a few indicator values
and one dummy per period, and a row has at most one period. Gradients and
Hessians therefore follow exactly from sums per period of each row's weight
times its values and their products. Rows that agree in period, indicators and
target are counted once, which shrinks a panel by most of its tools. Every Newton
step is one grouped aggregate of built-in sums over the counted rows; a few dozen numbers per period reach the driver, which solves
the small system.

Fits: unpenalised logit (Wald tests), Poisson, NB2 with the dispersion
estimated jointly, minimum-norm least squares (t tests), and the L1-penalised
logit.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmill.operators import linalg
from panelmill.operators.distributions import normal_two_sided, student_t_two_sided
from panelmill.operators.features import count_equal_rows

# Dispersion below which the NB2 optimum is taken to be the Poisson limit.
ALPHA_FLOOR = 1e-8
MAX_ITERATIONS = 1000


@dataclass
class DesignSpec:
    """Shape of the compact design: how many indicator values and dummies."""

    terms: list[str]
    n_indicators: int
    n_periods: int

    @property
    def p(self) -> int:
        return 1 + self.n_indicators + self.n_periods


@dataclass
class Fit:
    """Result of one fit, keyed by term name."""

    method: str
    terms: list[str]
    estimate: np.ndarray
    std_error: np.ndarray
    stat: np.ndarray
    p_value: np.ndarray
    converged: bool
    n: int
    llf: float | None = None
    iterations: int = 0
    extra: dict = field(default_factory=dict)

    def table(self, spark: SparkSession, stat_name: str = "z_value", with_converged: bool = True) -> DataFrame:
        def num(v):
            v = float(v)
            return None if math.isnan(v) or math.isinf(v) else v

        rows = []
        for i, t in enumerate(self.terms):
            r = [t, num(self.estimate[i]), num(self.std_error[i]), num(self.stat[i]), num(self.p_value[i])]
            if with_converged:
                r.append(bool(self.converged))
            rows.append(tuple(r))
        fields = [
            T.StructField("term", T.StringType()),
            T.StructField("estimate", T.DoubleType()),
            T.StructField("std_error", T.DoubleType()),
            T.StructField(stat_name, T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
        ]
        if with_converged:
            fields.append(T.StructField("converged", T.BooleanType()))
        return spark.createDataFrame(rows, T.StructType(fields))


def count_equal(design: DataFrame, spec: DesignSpec, target: str) -> DataFrame:
    """Distinct design rows with their number (see ``features.count_equal_rows``)."""
    return count_equal_rows(design, [*(["pidx"] if spec.n_periods else []), *(f"z{i}" for i in range(spec.n_indicators)), target])


class PeriodSums:
    """Sums over all rows, gathered per period in one pass over counted rows.

    ``scalars`` are summed; each of ``vectors`` gives X'v, ``weight`` gives
    X'diag(w)X, for the design X that the spec describes.
    """

    def __init__(self, design: DataFrame, spec: DesignSpec, scalars: dict[str, Column], vectors: dict[str, Column], weight: Column | None):
        k = spec.n_indicators
        z = [f"z{i}" for i in range(k)]
        weights = {**vectors, **({} if weight is None else {"_w": weight})}
        period = F.col("pidx") if spec.n_periods else F.lit(-1).alias("pidx")
        named = {**{f"s_{n}": c for n, c in scalars.items()}, **{f"v_{n}": c for n, c in weights.items()}}
        rows = design.select(period, *z, *((c * F.col("equal_rows")).alias(n) for n, c in named.items()))
        sums = [f"sum(s_{n})" for n in scalars]
        sums += [f"sum(v_{n}{f' * {c}' if c else ''})" for n in weights for c in ["", *z]]
        if weight is not None:
            sums += [f"sum(v__w * {z[i]} * {z[j]})" for i in range(k) for j in range(i + 1)]
        found = rows.groupBy("pidx").agg(*(F.expr(x).alias(f"c{n}") for n, x in enumerate(sums))).collect()
        # Sorted here: a few hundred rows at most, and a sort in Spark would take two more jobs per step.
        by_period = {row[0]: np.array([np.nan if x is None else float(x) for x in row[1:]]) for row in sorted(found, key=lambda row: row[0])}
        total = sum(by_period.values(), np.zeros(len(sums)))
        self.scalar = dict(zip(scalars, total, strict=False))
        at = len(scalars)
        self.vector = {}
        for name in weights:
            own = np.zeros(spec.p)
            own[: k + 1] = total[at : at + k + 1]
            for period, values in by_period.items():
                if period >= 0:
                    own[1 + k + period] = values[at]
            self.vector[name] = own
            last, at = at, at + k + 1
        if weight is not None:
            h = np.zeros((spec.p, spec.p))
            h[0] = h[:, 0] = self.vector.pop("_w")
            lower = iter(total[at:])
            for i in range(k):
                for j in range(i + 1):
                    h[1 + i, 1 + j] = h[1 + j, 1 + i] = next(lower)
            for period, values in by_period.items():
                if period >= 0:
                    q = 1 + k + period
                    h[q, q] = values[last]
                    h[q, 1 : 1 + k] = h[1 : 1 + k, q] = values[last + 1 : last + 1 + k]
            self.matrix = h


_solve = linalg.solve
_inverse_diag = linalg.inverse_diag
Evaluation = tuple[float, np.ndarray, np.ndarray]


def _log1p_exp(eta: Column) -> Column:
    """log(1 + e^eta) without overflow."""
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def _logit_sums(design: DataFrame, spec: DesignSpec, target: str) -> Callable[[np.ndarray], Evaluation]:
    def evaluate(beta: np.ndarray) -> Evaluation:
        eta, y = F.col("eta"), F.col(target)
        mu = 1.0 / (1.0 + F.exp(-eta))
        rows = design.withColumn("eta", _linear_predictor_expr(beta, spec))
        s = PeriodSums(rows, spec, {"ll": y * eta - _log1p_exp(eta)}, {"g": y - mu}, mu / (1.0 + F.exp(eta)))
        return s.scalar["ll"], s.vector["g"], s.matrix

    return evaluate


def _count_histogram(design: DataFrame, target: str) -> dict[int, int]:
    """How many rows have each count; one entry per distinct count."""
    return {int(row[0]): row[1] for row in design.groupBy(target).agg(F.sum("equal_rows")).collect()}


def _poisson_sums(design: DataFrame, spec: DesignSpec, target: str) -> Callable[[np.ndarray], Evaluation]:
    constant = sum(n * math.lgamma(y + 1.0) for y, n in _count_histogram(design, target).items())

    def evaluate(beta: np.ndarray) -> Evaluation:
        eta, y = F.col("eta"), F.col(target)
        rows = design.withColumn("eta", _linear_predictor_expr(beta, spec))
        s = PeriodSums(rows, spec, {"ll": y * eta - F.exp(eta)}, {"g": y - F.exp(eta)}, F.exp(eta))
        return s.scalar["ll"] - constant, s.vector["g"], s.matrix

    return evaluate


def _newton(evaluate: Callable[[np.ndarray], Evaluation], beta: np.ndarray, max_iter: int, tol: float):
    """Newton-Raphson with step halving.

    Ends when the log-likelihood has settled. It has a finite maximum if the
    steps have then vanished too, relative to the coefficients; with separated
    data the steps go on while the log-likelihood no longer moves.
    """
    ll, g, h = evaluate(beta)
    settled = it = 0
    for it in range(1, max_iter + 1):
        step = _solve(h, g)
        t = 1.0
        for _ in range(30):
            found = evaluate(beta + t * step)
            if np.isfinite(found[0]) and found[0] >= ll - 1e-10 * (abs(ll) + 1.0):
                break
            t /= 2.0
        else:
            return beta, ll, h, False, it
        beta = beta + t * step
        before, (ll, g, h) = ll, found
        settled = settled + 1 if abs(ll - before) < 1e-10 * (abs(ll) + 1.0) else 0
        if settled and np.max(np.abs(t * step)) < tol * (1.0 + np.max(np.abs(beta))):
            return beta, ll, h, True, it
        if settled >= 5:
            break
    return beta, ll, h, False, it


def _wald(method: str, spec: DesignSpec, beta, ll, h, converged, it, n) -> Fit:
    se = np.sqrt(_inverse_diag(h))
    z = beta / se
    return Fit(method, spec.terms, beta, se, z, np.array([normal_two_sided(v) for v in z]), converged, n, ll, it)


def fit_logit(
    design: DataFrame, spec: DesignSpec, target: str, n: int, max_iter: int = MAX_ITERATIONS, tol: float = 1e-8, separated: bool = False
) -> Fit:
    """Unpenalised logit by Newton's method, Wald z tests.

    Reports converged = False when the maximum does not exist (known or found
    separation) or the iteration cap is reached. A target outside 0/1 is an error.
    """
    design = count_equal(design, spec, target)
    if not design.where(~F.col(target).isin(0, 1)).isEmpty():
        raise ValueError(f"{target} has values outside 0/1")
    beta, ll, h, converged, it = _newton(_logit_sums(design, spec, target), np.zeros(spec.p), max_iter, tol)
    return _wald("logit", spec, beta, ll, h, converged and not separated, it, n)


@linalg.one_thread()
def fit_clustered_logit(design: DataFrame, spec: DesignSpec, target: str, cluster: str, n: int) -> Fit:
    """Logit whose Wald tests allow for dependence between rows of one cluster.

    The sandwich variance of term j is the sum over clusters of the squared
    product of row j of the inverse information with the cluster's score. That
    product is a sum over rows, so one grouped aggregate gives it and no
    cluster's score vector is ever formed. ``extra["model_error"]`` holds the
    plain standard errors. Without a unique maximum every figure is NaN.
    """
    nothing = np.full(spec.p, np.nan)
    counted = count_equal(design, spec, target)
    fit = fit_logit(counted, spec, target, n)
    _, _, h = _logit_sums(counted, spec, target)(fit.estimate)
    scale = np.sqrt(np.diag(h))
    if not fit.converged or not np.all(scale > 0) or np.linalg.matrix_rank(h / np.outer(scale, scale), hermitian=True) < spec.p:
        return Fit("logit", spec.terms, nothing, nothing, nothing, nothing, False, n, extra={"model_error": nothing})
    inverse = np.linalg.inv(h)
    terms = range(1 + spec.n_indicators)
    rest = F.col(target) - 1.0 / (1.0 + F.exp(-_linear_predictor_expr(fit.estimate, spec)))
    scores = design.groupBy(cluster).agg(*[F.sum(rest * _linear_predictor_expr(inverse[j], spec)).alias(f"u{j}") for j in terms])
    clusters, *squares = scores.agg(F.count("*"), *[F.sum(F.col(f"u{j}") ** 2) for j in terms]).first()
    error = nothing.copy()
    if clusters > 1 and n > spec.p:
        error[: len(squares)] = np.sqrt(np.array(squares) * clusters / (clusters - 1) * (n - 1) / (n - spec.p))
    z = fit.estimate / error
    return Fit("logit", spec.terms, fit.estimate, error, z, np.array([normal_two_sided(v) for v in z]), True, n, fit.llf, fit.iterations, {"model_error": fit.std_error})


def fit_poisson(
    design: DataFrame, spec: DesignSpec, target: str, n: int, max_iter: int = MAX_ITERATIONS, tol: float = 1e-8, separated: bool = False
) -> Fit:
    """Poisson regression by Newton's method; unconverged when a dummy's rows all count 0."""
    design = count_equal(design, spec, target)
    y_mean = design.agg(F.sum(F.col(target) * F.col("equal_rows")) / F.sum("equal_rows")).first()[0]
    start = np.zeros(spec.p)
    start[0] = math.log(max(y_mean or 0.0, 1e-8))
    beta, ll, h, converged, it = _newton(_poisson_sums(design, spec, target), start, max_iter, tol)
    return _wald("poisson", spec, beta, ll, h, converged and not separated, it, n)


def _nb2_sums(design: DataFrame, spec: DesignSpec, target: str) -> Callable[[np.ndarray], Evaluation]:
    """Log-likelihood, gradient and Hessian of NB2 in (b, alpha).

    For whole counts, lgamma(y + 1/alpha) - lgamma(1/alpha) is a sum of y
    logarithms. These terms depend on the counts alone, so they come from the
    table of counts, once per distinct count.
    """
    histogram = _count_histogram(design, target)

    def evaluate(theta: np.ndarray) -> Evaluation:
        beta, a = theta[:-1], float(theta[-1])
        constant = s1 = s2 = 0.0
        for count, n in histogram.items():
            j = np.arange(max(count, 0), dtype=float)
            constant += n * (np.log(j + 1.0 / a).sum() - math.lgamma(count + 1.0))
            s1 += n * (1.0 / (1.0 + a * j)).sum()
            s2 += n * ((1.0 + 2.0 * a * j) / (1.0 + a * j) ** 2).sum()
        y, eta, mu = F.col(target), F.col("eta"), F.exp("eta")
        am, rest = a * mu, y - mu
        lam = F.log1p(am)
        s = PeriodSums(
            design.withColumn("eta", _linear_predictor_expr(beta, spec)), spec,
            {
                "ll": y * (eta + math.log(a)) - (y + 1.0 / a) * lam,
                "ga": lam / a**2 + rest / (a * (1.0 + am)),
                "haa": mu / (a**2 * (1.0 + am)) - 2.0 * lam / a**3 - rest * (1.0 + 2.0 * am) / (a**2 * (1.0 + am) * (1.0 + am)),
            },
            {"g": rest / (1.0 + am), "hba": -rest * mu / ((1.0 + am) * (1.0 + am))},
            mu * (1.0 + a * y) / ((1.0 + am) * (1.0 + am)),
        )
        h = np.zeros((spec.p + 1, spec.p + 1))
        h[:-1, :-1] = -s.matrix
        h[-1, :-1] = h[:-1, -1] = s.vector["hba"]
        h[-1, -1] = s.scalar["haa"] + s2 / a**2
        return s.scalar["ll"] + constant, np.append(s.vector["g"], s.scalar["ga"] - s1 / a), h

    return evaluate


@linalg.one_thread()
def fit_negative_binomial(
    design: DataFrame, spec: DesignSpec, target: str, n: int, max_iter: int = MAX_ITERATIONS, tol: float = 1e-8, separated: bool = False
) -> Fit:
    """NB2 regression: mean exp(x'b), variance mu + alpha mu^2, alpha >= 0.

    Starts from the Poisson fit. When that shows no over-dispersion (the score
    for alpha at 0 is not positive) or alpha shrinks to the floor, the optimum
    is the Poisson limit and alpha is 0. Otherwise Newton steps run on
    (b, log alpha); standard errors come from the information over (b, alpha).
    """
    design = count_equal(design, spec, target)
    pois = fit_poisson(design, spec, target, n, max_iter, tol, separated=separated)
    p, nan = spec.p, float("nan")

    def result(estimate, std_error, converged, ll, it, **extra) -> Fit:
        z = estimate / std_error
        p_value = np.array([normal_two_sided(v) for v in z])
        return Fit("negative_binomial", [*spec.terms, "alpha"], estimate, std_error, z, p_value, converged, n, ll, it, extra)

    def poisson_limit() -> Fit:
        return result(np.append(pois.estimate, 0.0), np.append(pois.std_error, nan), True, pois.llf, pois.iterations, poisson_limit=True)

    if not pois.converged:
        return result(np.append(pois.estimate, nan), np.full(p + 1, nan), False, None, pois.iterations)
    mu = F.exp(_linear_predictor_expr(pois.estimate, spec))
    rows = F.col("equal_rows")
    excess, squares = design.agg(F.sum(rows * ((F.col(target) - mu) ** 2 - F.col(target))), F.sum(rows * mu**2)).first()
    if excess is None or excess <= 0:
        return poisson_limit()
    in_alpha = _nb2_sums(design, spec, target)

    def in_log_alpha(theta: np.ndarray) -> Evaluation:
        a = math.exp(min(theta[p], 50.0))
        ll, g, h = in_alpha(np.append(theta[:p], a))
        scale = np.append(np.ones(p), a)
        h = h * np.outer(scale, scale)
        h[p, p] += a * g[p]
        # Where the surface is not concave, Newton's step on |h| still climbs.
        values, axes = np.linalg.eigh(-h)
        return ll, g * scale, (axes * np.maximum(np.abs(values), 1e-12)) @ axes.T

    theta = np.append(pois.estimate, math.log(max(excess / squares, 1e-3)))
    theta, ll, _, converged, it = _newton(in_log_alpha, theta, max_iter, tol)
    alpha = math.exp(min(theta[p], 50.0))
    if alpha < ALPHA_FLOOR:
        return poisson_limit()
    estimate = np.append(theta[:p], alpha)
    return result(estimate, np.sqrt(_inverse_diag(-in_alpha(estimate)[2])), converged, ll, it)


def fit_ols(design: DataFrame, spec: DesignSpec, target: str) -> Fit:
    """Minimum-norm least squares with t tests on n - rank degrees of freedom.

    One pass gathers X'X and X'y; the pseudo-inverse gives the estimates; a
    second pass gathers the residual and total sums of squares exactly.
    """
    design = count_equal(design, spec, target)
    rows, y = F.col("equal_rows"), F.col(target).cast("double")
    s = PeriodSums(design, spec, {"n": F.lit(1.0), "y": y}, {"xy": y}, F.lit(1.0))
    n = round(s.scalar["n"])
    pinv, rank = linalg.pinv_rank(s.matrix)
    beta = pinv @ s.vector["xy"]
    ybar = s.scalar["y"] / n if n else float("nan")
    rss, tss = design.agg(F.sum(rows * (y - _linear_predictor_expr(beta, spec)) ** 2), F.sum(rows * (y - ybar) ** 2)).first()
    dof = n - rank
    s2 = rss / dof if dof > 0 else float("nan")
    d = np.diag(pinv)
    se = np.sqrt(np.where(d > 0, s2 * d, np.nan))
    t = beta / se
    pv = np.array([student_t_two_sided(v, dof) for v in t])
    r2 = 1.0 - rss / tss if tss else float("nan")
    return Fit("ols", spec.terms, beta, se, t, pv, True, n, None, 1, {"r2": r2, "rank": rank, "rss": rss, "tss": tss})


def _linear_predictor_expr(beta: np.ndarray, spec: DesignSpec):
    """x'b as a Spark expression over the compact design columns."""
    eta = F.lit(float(beta[0]))
    for k in range(spec.n_indicators):
        eta = eta + F.lit(float(beta[1 + k])) * F.col(f"z{k}")
    if spec.n_periods:
        coefs = F.array(*[F.lit(float(v)) for v in beta[1 + spec.n_indicators :]])
        eta = eta + F.when(F.col("pidx") >= 0, F.element_at(coefs, F.col("pidx") + 1)).otherwise(F.lit(0.0))
    return eta


linear_predictor = _linear_predictor_expr


def _penalised_step(beta: np.ndarray, g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Coefficients that minimise the quadratic model of the log loss around
    ``beta`` plus the sum of absolute values, by coordinate descent."""
    new = beta.copy()
    slope = -g
    for _ in range(1000):
        largest = 0.0
        for k in range(len(new)):
            if h[k, k] <= 0:
                continue
            pull = h[k, k] * new[k] - slope[k]
            value = math.copysign(max(abs(pull) - 1.0, 0.0), pull) / h[k, k]
            change = value - new[k]
            if change:
                slope = slope + h[:, k] * change
                new[k] = value
                largest = max(largest, abs(change))
        if largest < 1e-12:
            break
    return new


def fit_logit_l1(design: DataFrame, spec: DesignSpec, target: str, n: int, max_iter: int = 200) -> Fit:
    """Logit with the sum of absolute coefficients, the constant's included, as penalty.

    One pass over the rows per step; the penalised quadratic is solved on the driver.
    """
    evaluate = _logit_sums(count_equal(design, spec, target), spec, target)
    beta = np.zeros(spec.p)
    ll, g, h = evaluate(beta)
    converged, it = False, 0
    for it in range(1, max_iter + 1):
        step = _penalised_step(beta, g, h) - beta
        loss, t = np.abs(beta).sum() - ll, 1.0
        for _ in range(30):
            found = evaluate(beta + t * step)
            if np.abs(beta + t * step).sum() - found[0] <= loss + 1e-12 * (abs(loss) + 1.0):
                break
            t /= 2.0
        beta = beta + t * step
        ll, g, h = found
        if np.max(np.abs(t * step)) < 1e-9:
            converged = True
            break
    nan = np.full(spec.p, np.nan)
    return Fit("logit_l1", spec.terms, beta, nan, nan, nan, converged, n, ll, it)


def null_logit_llf(n: int, positives: int) -> float:
    """Log-likelihood of the intercept-only logit (closed form)."""
    if n == 0:
        return float("nan")
    ybar = positives / n
    out = 0.0
    if positives:
        out += positives * math.log(ybar)
    if n - positives:
        out += (n - positives) * math.log(1.0 - ybar)
    return out
