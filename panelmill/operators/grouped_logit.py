"""Many logits over the same rows, fitted together.

Rows that agree in every term are counted once, with their number and their ones;
an area-quarter's tools share all indicators, so this shrinks a panel by the number
of tools. Each Newton step of all models is then one pass over the counted rows:
tasks add up what every model needs, and only coefficient-sized sums reach the
driver. A model may leave terms out, hold some at given values, or leave out rows.

Terms are plain values and effects: an effect has one coefficient per level, such as
one per quarter. A constant is an effect with one level. An effect with very many
levels, such as one per area, can be absorbed: its rows are packed by level, tasks
solve for each level's coefficient, and only the other terms reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.operators.linalg import one_thread
from panelmill.sources.workspace import materialize, run_dir

# Smallest eigenvalue of a scaled information matrix with a unique maximum.
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Terms:
    """Value columns, and effects as (column of level numbers, number of levels).
    Level -1 has no coefficient."""

    values: tuple[str, ...]
    effects: tuple[tuple[str, int], ...]

    @property
    def size(self) -> int:
        return len(self.values) + sum(n for _, n in self.effects)

    def slices(self) -> list[slice]:
        """Where the values' and each effect's coefficients lie."""
        ends = np.cumsum([0, len(self.values), *(n for _, n in self.effects)])
        return [slice(int(a), int(b)) for a, b in zip(ends, ends[1:], strict=False)]


def count_rows(rows: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Distinct values of ``columns`` with their number of rows ``n`` and ``ones``."""
    counted = rows.groupBy(*columns).agg(
        F.count("*").alias("n"), F.sum(target).cast("long").alias("ones"), F.max(~F.col(target).isin(0, 1)).alias("bad")
    )
    counted = materialize(counted, run_dir(rows.sparkSession, "counted_rows"))
    if not counted.where("bad").isEmpty():
        raise ValueError(f"{target} has values outside 0/1")
    return counted.drop("bad")


def drop_one_class(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Leave out the groups whose rows are all zeros or all ones, whose effects have
    no finite estimate, and repeat until every group left has both."""
    folder = run_dir(rows.sparkSession, "mixed_groups")
    n_rows, round_no = rows.count(), 0
    while True:
        kept = rows
        for group in groups:
            mixed = rows.groupBy(group).agg(F.sum("n").alias("n"), F.sum("ones").alias("ones")).where("0 < ones and ones < n")
            kept = kept.join(mixed.select(group), group, "left_semi")
        rows = materialize(kept, f"{folder}/{round_no}")
        before, n_rows, round_no = n_rows, rows.count(), round_no + 1
        if n_rows == before:
            return rows


def number_levels(rows: DataFrame, column: str, first: int = 0) -> tuple[DataFrame, list[str]]:
    """Replace a column by the number of its level, in text order from ``first``.

    Levels are model terms, so there are few enough to list them.
    """
    levels = sorted(row[0] for row in rows.select(column).distinct().collect())
    table = rows.sparkSession.createDataFrame([(v, i) for i, v in enumerate(levels, first)], f"{column} string, number int")
    return rows.join(F.broadcast(table), column).drop(column).withColumnRenamed("number", column), levels


def pack_levels(rows: DataFrame, column: str, terms: Terms) -> DataFrame:
    """Counted rows with all rows of a level of ``column`` in one, for ``fit_logits`` to
    absorb its effect. A level has few distinct rows, such as one per quarter."""
    used = [*terms.values, *(c for c, _ in terms.effects), "n", "ones"]
    packed = rows.groupBy(column).agg(F.collect_list(F.struct(*used)).alias("packed"))
    return materialize(packed, run_dir(rows.sparkSession, "packed_levels"))


def _linear(terms: Terms, theta: np.ndarray, z: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    own = [theta[s] for s in terms.slices()]
    return z @ own[0] + sum(np.append(b, 0.0)[level] for b, level in zip(own[1:], levels, strict=True))


def _absorb(eta: np.ndarray, group: np.ndarray, n: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Each group's best constant beside ``eta``, by Newton steps kept within bounds.

    Every group has zeros and ones, so its constant is finite.
    """
    size = group[-1] + 1 if len(group) else 0
    total, hits = np.bincount(group, n, size), np.bincount(group, ones, size)
    share = np.log(hits / (total - hits))
    low, high = np.full(size, -np.inf), np.full(size, np.inf)
    np.maximum.at(low, group, eta)
    np.minimum.at(high, group, eta)
    low, high = share - low, share - high
    best = (low + high) / 2.0
    for _ in range(200):
        p = 1.0 / (1.0 + np.exp(-np.clip(eta + best[group], -700, 700)))
        slope = hits - np.bincount(group, n * p, size)
        low, high = np.where(slope >= 0, best, low), np.where(slope <= 0, best, high)
        with np.errstate(divide="ignore", invalid="ignore"):
            tried = best + slope / np.bincount(group, n * p * (1.0 - p), size)
        tried = np.where((tried >= low) & (tried <= high), tried, (low + high) / 2.0)
        moved, best = np.abs(tried - best), tried
        if np.all(moved <= 1e-13 * (1.0 + np.abs(best))):
            break
    return best


def _absorbed_sums(terms: Terms, theta: np.ndarray, packed: pa.ListArray) -> np.ndarray:
    """``_sums`` at the best coefficients of the absorbed effect, followed by what these
    take from the information matrix of the other terms."""
    group = np.repeat(np.arange(len(packed)), packed.value_lengths().to_numpy(zero_copy_only=False))
    z, levels, n, ones = _columns(terms, pa.RecordBatch.from_struct_array(packed.flatten()))
    eta = _linear(terms, theta, z, levels)
    shift = _absorb(eta, group, n, ones)[group]
    p = 1.0 / (1.0 + np.exp(-np.clip(eta + shift, -700, 700)))
    weight, size = n * p * (1.0 - p), len(packed)
    shared = [np.bincount(group, weight * column, size)[:, None] for column in z.T]
    for (_, width), level in zip(terms.effects, levels, strict=True):
        cells = np.bincount(group * (width + 1) + np.where(level < 0, width, level), weight, size * (width + 1))
        shared.append(cells.reshape(size, width + 1)[:, :width])
    shared, own = np.hstack(shared), np.bincount(group, weight, size)
    taken = shared.T @ (shared / np.where(own > 0, own, 1.0)[:, None])
    return np.concatenate([_sums(terms, theta, z, levels, n, ones, shift), taken.ravel()])


def _sums(
    terms: Terms, theta: np.ndarray, z: np.ndarray, levels: list[np.ndarray], n: np.ndarray, ones: np.ndarray, shift: np.ndarray | float = 0.0
) -> np.ndarray:
    """Log-likelihood, gradient and the blocks of the information matrix, in a row."""
    eta = _linear(terms, theta, z, levels) + shift
    mean = n / (1.0 + np.exp(-np.clip(eta, -700, 700)))
    rest, weight = ones - mean, mean * (1.0 - mean / n)
    weighted = z * weight[:, None]
    out = [[ones @ eta - n @ np.logaddexp(0.0, eta)], z.T @ rest, (weighted.T @ z).ravel()]
    for e, (_, size) in enumerate(terms.effects):
        level = np.where(levels[e] < 0, size, levels[e])
        out += [np.bincount(level, v, size + 1)[:size] for v in (rest, weight, *weighted.T)]
        for f in range(e):
            width = terms.effects[f][1] + 1
            cells = np.bincount(level * width + np.where(levels[f] < 0, width - 1, levels[f]), weight, (size + 1) * width)
            out.append(cells.reshape(size + 1, width)[:size, : width - 1].ravel())
    return np.concatenate(out)


def _assemble(terms: Terms, sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and information matrix from ``_sums``."""
    parts, k = terms.slices(), len(terms.values)
    at = 1 + k + k * k
    gradient, h = np.zeros(terms.size), np.zeros((terms.size, terms.size))
    gradient[parts[0]] = sums[1 : 1 + k]
    h[parts[0], parts[0]] = sums[1 + k : at].reshape(k, k)
    for e, (_, size) in enumerate(terms.effects):
        own = parts[1 + e]
        gradient[own] = sums[at : at + size]
        h[own, own] = np.diag(sums[at + size : at + 2 * size])
        at += 2 * size
        h[parts[0], own] = sums[at : at + k * size].reshape(k, size)
        h[own, parts[0]] = h[parts[0], own].T
        at += k * size
        for f in range(e):
            other = parts[1 + f]
            width = terms.effects[f][1]
            h[own, other] = sums[at : at + size * width].reshape(size, width)
            h[other, own] = h[own, other].T
            at += size * width
    return float(sums[0]), gradient, h


def _columns(terms: Terms, batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    z = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in terms.values] or [np.zeros((batch.num_rows, 0))])
    levels = [batch[c].to_numpy(zero_copy_only=False) for c, _ in terms.effects]
    return z, levels, *(batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("n", "ones"))


def evaluate(rows: DataFrame, terms: Terms, thetas: dict[int, np.ndarray], first_model: str | None = None) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Log-likelihood, gradient and information matrix of each model, in one pass.

    With ``first_model``, a row belongs to the models whose number is at least the
    value of that column. Over rows from ``pack_levels`` the figures are those of the
    likelihood with the absorbed effect at its best.
    """
    absorbed = "packed" in rows.columns

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            if absorbed:
                for model, theta in thetas.items():
                    total[model] = total.get(model, 0.0) + _absorbed_sums(terms, theta, batch["packed"])
                continue
            z, levels, n, ones = _columns(terms, batch)
            first = batch[first_model].to_numpy(zero_copy_only=False) if first_model else None
            for model, theta in thetas.items():
                own = slice(None) if first is None else first <= model
                found = _sums(terms, theta, z[own], [level[own] for level in levels], n[own], ones[own])
                total[model] = total.get(model, 0.0) + found
        for model, found in total.items():
            yield pa.RecordBatch.from_pydict({"model": np.full(len(found), model), "at": np.arange(len(found)), "value": found})

    used = [*terms.values, *(c for c, _ in terms.effects), "n", "ones", *([first_model] if first_model else [])]
    parts = rows.select(*(["packed"] if absorbed else dict.fromkeys(used))).mapInArrow(add_up, "model long, at long, value double")
    found = parts.groupBy("model", "at").agg(F.sum("value").alias("value")).toArrow()
    model, at, value = (found[c].to_numpy() for c in ("model", "at", "value"))
    out = {}
    for m, theta in thetas.items():
        own = model == m
        # A model without rows has empty sums.
        size = len(_sums(terms, theta, np.zeros((0, len(terms.values))), [np.zeros(0, int)] * len(terms.effects), np.zeros(0), np.zeros(0)))
        sums = np.zeros(size + terms.size**2 * absorbed)
        sums[at[own]] = value[own]
        ll, gradient, h = _assemble(terms, sums[:size])
        if absorbed:
            left = h - sums[size:].reshape(h.shape)
            # A term that the absorbed effect explains wholly has only rounding left.
            own = np.diag(left) > RANK_TOLERANCE * np.diag(h)
            h = np.where(np.outer(own, own), left, 0.0)
        out[m] = ll, gradient, h
    return out


@dataclass
class LogitFit:
    """A fitted model: coefficients of all terms, the log-likelihood there, its
    gradient and information matrix, and whether the maximum exists and is unique."""

    theta: np.ndarray
    free: np.ndarray
    llf: float
    gradient: np.ndarray
    information: np.ndarray
    unique: bool

    @one_thread()
    def covariance(self) -> np.ndarray:
        """Inverse information over the free terms, zero elsewhere."""
        out = np.zeros_like(self.information)
        own = np.ix_(self.free, self.free)
        scale = np.sqrt(np.diag(self.information)[self.free])
        out[own] = np.linalg.inv(self.information[own] / np.outer(scale, scale)) / np.outer(scale, scale)
        return out


@one_thread()
def _newton_step(gradient: np.ndarray, h: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, bool]:
    """Newton step over the free terms, and whether their information has full rank."""
    step, scale = np.zeros(len(gradient)), np.sqrt(np.diag(h)[free])
    if not np.all(scale > 0):
        scale = np.where(scale > 0, scale, 1.0)
        whole = False
    else:
        whole = True
    values, axes = np.linalg.eigh(h[np.ix_(free, free)] / np.outer(scale, scale))
    strong = values > RANK_TOLERANCE
    step[free] = axes[:, strong] @ (axes[:, strong].T @ (gradient[free] / scale) / values[strong]) / scale
    return step, whole and bool(strong.all())


def fit_logits(
    rows: DataFrame, terms: Terms, free: np.ndarray, start: np.ndarray | None = None, first_model: str | None = None, max_passes: int = 1000
) -> list[LogitFit]:
    """Maximum-likelihood logits by Newton's method with step halving.

    ``rows`` come from ``count_rows``. Row m of ``free`` marks the terms that model m
    fits; the others keep their value in ``start`` (0 if not given). With separated
    data the steps go on while the log-likelihood has settled: no maximum exists.
    """
    theta = np.zeros(free.shape) if start is None else start.copy()
    now = evaluate(rows, terms, dict(enumerate(theta)), first_model)
    fits: list[LogitFit | None] = [None] * len(theta)
    steps, shares, settled = {}, {}, dict.fromkeys(now, 0)

    def finish(m: int, found: bool) -> None:
        fits[m] = LogitFit(theta[m], free[m], *now[m], found)
        steps.pop(m, None)

    def aim(m: int) -> None:
        steps[m], whole = _newton_step(now[m][1], now[m][2], free[m])
        shares[m] = 1.0
        small = np.max(np.abs(steps[m]), initial=0.0) < 1e-9 * (1.0 + np.max(np.abs(theta[m]), initial=0.0))
        if small or settled[m] >= 5:
            finish(m, small and whole)

    for m in now:
        aim(m)
    for _ in range(max_passes):
        if not steps:
            break
        tried = evaluate(rows, terms, {m: theta[m] + shares[m] * steps[m] for m in steps}, first_model)
        for m, found in tried.items():
            before = now[m][0]
            if np.isfinite(found[0]) and found[0] >= before - 1e-10 * (abs(before) + 1.0):
                theta[m] = theta[m] + shares[m] * steps[m]
                settled[m] = settled[m] + 1 if abs(found[0] - before) < 1e-10 * (abs(before) + 1.0) else 0
                now[m] = found
                aim(m)
            elif shares[m] > 1e-9:
                shares[m] /= 2.0
            else:
                finish(m, False)
    for m in list(steps):
        finish(m, False)
    return fits


def profile_intervals(rows: DataFrame, terms: Terms, fit: LogitFit, drop: float = 3.841459) -> list[tuple[float, float, float]]:
    """Per value term the interval of coefficients at which twice the log-likelihood
    falls by at most ``drop`` when all other terms are fitted anew, and the fall at 0.

    The fall is convex in the coefficient, and its slope is the gradient that is left,
    so each bound is found by Newton's method. All bounds advance together.
    """
    k = len(terms.values)
    error = np.sqrt(np.diag(fit.covariance())[:k])
    reach = np.sqrt(drop) * error
    held = np.concatenate([fit.theta[:k] - reach, fit.theta[:k] + reach, np.zeros(k)])
    term = np.tile(np.arange(k), 3)
    free = np.repeat(fit.free[None], 3 * k, axis=0)
    free[np.arange(3 * k), term] = False
    theta, open_bounds, fall = np.repeat(fit.theta[None], 3 * k, axis=0), np.arange(3 * k), np.zeros(3 * k)
    for _ in range(100):
        theta[open_bounds, term[open_bounds]] = held[open_bounds]
        found = fit_logits(rows, terms, free[open_bounds], theta[open_bounds])
        still = []
        for m, one in zip(open_bounds, found, strict=True):
            theta[m], fall[m] = one.theta, 2.0 * (fit.llf - one.llf)
            if m < 2 * k and abs(fall[m] - drop) > 1e-10 * (1.0 + abs(fit.llf)):
                held[m] += (fall[m] - drop) / (2.0 * one.gradient[term[m]])
                still.append(m)
        open_bounds = np.array(still, int)
        if not still:
            break
    return [(held[j], held[k + j], max(fall[2 * k + j], 0.0)) for j in range(k)]
