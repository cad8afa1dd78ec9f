"""Small text functions: tool-name splitting and significance stars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Subcategory markers of the action sheets, in the order the sheets use them.
SUBCATEGORIES = ["HH", "Corp", "Gen", "FX", "FCD"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tool_name(c, suffix: str = "_T") -> tuple[Column, Column]:
    """'Capital_HH_T' -> ('Capital', 'HH'): parent tool before the first
    subcategory marker, and the marker itself; NULLs when there is none."""
    alts = "|".join(SUBCATEGORIES)
    pattern = rf"^(.*?)_({alts}){suffix}"
    s = _col(c)
    tool = F.nullif(F.regexp_extract(s, pattern, 1), F.lit(""))
    sub = F.nullif(F.regexp_extract(s, pattern, 2), F.lit(""))
    return tool, sub


def significance_stars(p) -> Column:
    """'***' below 0.01, '**' below 0.05, '*' below 0.1, else '' (null too)."""
    p = _col(p)
    return (
        F.when(p < 0.01, "***")
        .when(p < 0.05, "**")
        .when(p < 0.1, "*")
        .otherwise("")
    )


def decode_codes(c, mapping: dict) -> Column:
    """Map codes to labels; a code missing from the mapping passes through."""
    if not mapping:
        return _col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(c)), _col(c))
