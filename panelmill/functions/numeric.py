"""Parsing of delivered text into numbers.

Feeds and sheets deliver numbers as text with dirty forms: null, '', ' ',
'NaN', 'n/a', '1.0'. Every parse goes through one rule: trim surrounding
white space, accept a plain decimal number (optional sign, digits with an
optional fraction, optional exponent), reject everything else. Spark's own
cast also accepts 'NaN', 'Infinity' and Java suffixes such as '1d'; the
pattern check keeps those out, so NaN never enters a table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a decimal number may contain.
_NUMBER_CHARS = "0123456789.+-eE"
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _sql_decimal(name: str) -> str:
    t = f"trim(BOTH '{_WHITE_SPACE}' FROM `{name}`)"
    # Most text starts with a sign, point or digit and ends with a digit. There the cast reads no
    # other spelling than a decimal number but hexadecimal ones, so comparisons are enough.
    usual = (
        f"`{name}` >= '+' AND `{name}` < ':' AND substr(`{name}`, -1) BETWEEN '0' AND '9' "
        f"AND NOT contains(`{name}`, 'x') AND NOT contains(`{name}`, 'X')"
    )
    return (
        f"CASE WHEN {usual} THEN try_cast(`{name}` AS DOUBLE) "
        f"WHEN length(translate({t}, '{_NUMBER_CHARS}', '')) = 0 AND length({t}) > 0 "
        f"THEN try_cast({t} AS DOUBLE) END"
    )


def parse_decimal(c) -> Column:
    """Text -> double; NULL when the trimmed text is not a decimal number.

    Text made only of number characters goes straight to the cast, which
    rejects malformed arrangements ('1e', '--1'); the cast's extra spellings
    ('NaN', 'Infinity', '1d', hex) all contain other letters and fall to
    NULL without a regular-expression match per value.
    """
    if isinstance(c, str):
        # One SQL expression is one call to the JVM instead of one per node,
        # which matters when a sheet has dozens of columns to parse.
        return F.expr(_sql_decimal(c))
    t = F.trim(_col(c), F.lit(_WHITE_SPACE))
    plain = F.length(F.translate(t, _NUMBER_CHARS, "")) == 0
    return F.when(plain & (F.length(t) > 0), t.try_cast("double"))


def is_unparsable(c) -> Column:
    """True when a value is missing after parsing (null before included)."""
    return parse_decimal(c).isNull()


def parse_value(c, missing: str = "zero") -> Column:
    """Observation value: the parsed double, or 0.0 for bad input.

    missing='zero' follows the panel's convention of counting bad or absent
    observations as 0.0 before means and maxima; missing='null' keeps them
    missing instead.
    """
    if missing not in ("zero", "null"):
        raise ValueError(f"missing must be 'zero' or 'null', not {missing!r}")
    if isinstance(c, str):
        return F.expr(f"coalesce({_sql_decimal(c)}, 0.0)" if missing == "zero" else _sql_decimal(c))
    v = parse_decimal(c)
    return F.coalesce(v, F.lit(0.0)) if missing == "zero" else v


def parse_count(c) -> Column:
    """Action count: parsed, truncated toward zero, 0 for bad input.

    Sheet cells are overwhelmingly missing, '0' or '1'; those are decided
    by plain comparisons before the general parse runs.
    """
    if isinstance(c, str):
        return F.expr(
            f"CAST(CASE WHEN `{c}` IS NULL THEN 0 WHEN `{c}` = '0' THEN 0 WHEN `{c}` = '1' THEN 1 "
            f"ELSE coalesce(try_cast({_sql_decimal(c)} AS BIGINT), 0) END AS BIGINT)"
        )
    v = _col(c)
    full = F.coalesce(parse_decimal(v).try_cast("long"), F.lit(0))
    return (
        F.when(v.isNull(), F.lit(0))
        .when(v == F.lit("0"), F.lit(0))
        .when(v == F.lit("1"), F.lit(1))
        .otherwise(full)
        .cast("long")
    )
