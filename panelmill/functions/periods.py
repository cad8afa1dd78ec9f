"""Calendar helpers for monthly and quarterly periods.

Quarters are labelled 'YYYY-Qn' (the panel key) or 'YYYYQn' (compact);
comparisons use the ordinal year * 4 + (n - 1), never the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_to_quarter(month) -> Column:
    """'Q1'..'Q4' for months 1-12, 'Q?' for anything else (null included)."""
    m = _col(month).cast("long")
    return F.when(
        m.between(1, 12), F.concat(F.lit("Q"), (F.floor((m - 1) / 3) + 1).cast("string"))
    ).otherwise(F.lit("Q?"))


def quarter_label(year, month, sep: str = "-") -> Column:
    """Year and month to 'YYYY-Qn' (or with another separator)."""
    return F.concat(_col(year).cast("string"), F.lit(sep), month_to_quarter(month))


def compact_quarter_label(year, month) -> Column:
    """Year and month to 'YYYYQn'."""
    return quarter_label(year, month, sep="")


def year_month_to_quarter(year_month) -> Column:
    """'YYYY-MM' text to 'YYYY-Qn'; NULL when the text is not a month."""
    ym = _col(year_month)
    month = F.substring(ym, 6, 2)
    quarter = F.when(month <= "03", "-Q1").when(month <= "06", "-Q2").when(month <= "09", "-Q3").otherwise("-Q4")
    return F.when(ym.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"), F.concat(F.substring(ym, 1, 4), quarter))


def quarter_end(year, month) -> Column:
    """Last calendar day of the quarter holding the month; NULL for a bad month."""
    y = _col(year).cast("int")
    m = _col(month).cast("int")
    last_month = (F.floor((m - 1) / 3) + 1) * 3
    return F.when(m.between(1, 12), F.last_day(F.make_date(y, last_month.cast("int"), F.lit(1))))


def period_start(period) -> Column:
    """First day of 'YYYY', 'YYYY-Qn', 'YYYY-MM' or 'YYYY-MM-DD'; NULL for other text."""
    p = _col(period)
    first_month = F.lpad((F.substring(p, 7, 1).try_cast("int") * 3 - 2).cast("string"), 2, "0")
    day = (
        F.when(p.rlike(r"\A[0-9]{4}\z"), F.concat(p, F.lit("-01-01")))
        .when(p.rlike(r"\A[0-9]{4}-Q[1-4]\z"), F.concat(F.substring(p, 1, 5), first_month, F.lit("-01")))
        .when(p.rlike(r"\A[0-9]{4}-[0-9]{2}\z"), F.concat(p, F.lit("-01")))
        .when(p.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), p)
    )
    return day.try_cast("date")


def quarter_ordinal(label) -> Column:
    """'YYYY-Qn' or 'YYYYQn' to year * 4 + n - 1; NULL for other text."""
    s = _col(label)
    year, quarter = F.substring(s, 1, 4), F.substring_index(s, "Q", -1)
    return F.when(s.rlike(r"^[0-9]{4}-?Q[1-4]$"), year.try_cast("int") * 4 + quarter.try_cast("int") - 1)


def ordinal_of(label: str) -> int:
    """Python form of quarter_ordinal, for bounds given as arguments."""
    import re

    hit = re.fullmatch(r"([0-9]{4})-?Q([1-4])", label.strip())
    if not hit:
        raise ValueError(f"not a quarter label: {label!r}")
    return int(hit.group(1)) * 4 + int(hit.group(2)) - 1
