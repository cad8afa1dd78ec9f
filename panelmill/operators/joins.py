"""Joins of indicator tables, actions and the area dimension."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def prefix_columns(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Rename every non-key column to ``{prefix}_{column}``."""
    return df.select(*keys, *[F.col(c).alias(f"{prefix}_{c}") for c in df.columns if c not in keys])


def merge_unique_keyed(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer merge of tables that each have unique keys, in one shuffle.

    A chain of full outer joins re-shuffles at every step because the
    coalesced keys lose their partitioning. With unique keys per input, the
    same result is a union of the (already small, aggregated) inputs padded
    to a common schema, then one group-by picking each column's only value.
    """
    cols: list[str] = []
    for df in frames:
        cols += [c for c in df.columns if c not in keys and c not in cols]
    padded = [
        df.selectExpr(*[f"`{k}`" for k in keys], *[(f"`{c}`" if c in df.columns else f"CAST(NULL AS DOUBLE) AS `{c}`") for c in cols])
        for df in frames
    ]
    union = reduce(lambda a, b: a.unionByName(b), padded)
    return union.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def merge_sources(frames: dict[str, DataFrame], on: Sequence[str], how: str = "outer") -> DataFrame:
    """General N-way left-to-right join of named tables after prefixing.

    Tables lacking a key are skipped. A name clash among value columns is
    an error rather than a silent drop. This is the general form; for full
    outer merges of unique-keyed tables prefer ``merge_unique_keyed``.
    """
    if not on:
        raise ValueError("merge needs key columns")
    usable = [(n, df) for n, df in frames.items() if all(k in df.columns for k in on)]
    if not usable:
        raise ValueError("no table has the merge keys")
    out = None
    seen: set[str] = set()
    for name, df in usable:
        pre = prefix_columns(df, name, on)
        clash = seen.intersection(c for c in pre.columns if c not in on)
        if clash:
            raise ValueError(f"column name clash: {sorted(clash)}")
        seen.update(c for c in pre.columns if c not in on)
        out = pre if out is None else out.join(pre, list(on), how)
    return out


def attach_indicators(actions: DataFrame, indicators: DataFrame, keys: Sequence[str] = ("country_code", "year_quarter")) -> DataFrame:
    """Left join: every action row kept once, same-quarter indicators added.

    Indicator keys are unique, so the row count never changes. The join
    strategy is left to adaptive execution, which broadcasts the indicator
    side at run time only when its measured size is under the threshold.
    """
    return actions.join(indicators, list(keys), "left")


def scope_and_enrich(panel: DataFrame, scope: DataFrame, panel_key: str = "country_code", scope_key: str = "iso2") -> DataFrame:
    """Keep rows of areas in scope and add the area attributes.

    One inner join does both the semi-join and the enrichment; the planner
    broadcasts the scope table if it is small. An empty scope is an error.
    """
    if scope.isEmpty():
        raise ValueError("country scope is empty")
    joined = panel.join(scope, panel[panel_key] == scope[scope_key], "inner")
    return joined.select(*[panel[c] for c in panel.columns], *[scope[c] for c in scope.columns])
