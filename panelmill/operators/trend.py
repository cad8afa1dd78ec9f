"""One-sided smooth trends of quarterly series."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Penalty weight for credit-to-GDP trends, whose cycles last longer than business cycles.
CREDIT_SMOOTHING = 400_000.0


def running_trend(series: Iterable[tuple[int, float]], smoothing: float) -> Iterator[float | None]:
    """Hodrick-Prescott trend at each value, from the values up to it.

    The trend has a number for every quarter since the first value. It minimises the
    squared distances from the values plus ``smoothing`` times the squared second
    differences. All that later quarters need of the past is how the least cost
    depends on the trend's last two numbers, a quadratic form that one quarter
    updates in constant time. The first two values have no trend: any line fits them.
    """
    # Cost: q11 a^2 + 2 q12 a b + q22 b^2 - 2 (h1 a + h2 b), for the last two numbers a and b.
    q11 = q12 = q22 = h1 = h2 = 0.0
    last, n = None, 0
    for quarter, value in series:
        for _ in range(0 if last is None else quarter - last):
            # A new number a comes in before b, and the oldest, c, is set to its best value.
            pivot = smoothing + q22
            kept = smoothing * q22 / pivot
            cross = q12 - 2.0 * smoothing
            h1, h2 = -smoothing * h2 / pivot, h1 - cross * h2 / pivot
            q11, q12, q22 = kept, -smoothing * (2.0 * q22 + q12) / pivot, q11 + (4.0 * smoothing * (q22 + q12) - q12 * q12) / pivot
        q11, h1, last, n = q11 + 1.0, h1 + value, quarter, n + 1
        yield (h1 * q22 - h2 * q12) / (q11 * q22 - q12 * q12) if n > 2 else None


def add_running_trend(rows: DataFrame, area: str, quarter: str, value: str, smoothing: float = CREDIT_SMOOTHING) -> DataFrame:
    """Add ``trend`` to rows of one value per area and quarter (a consecutive number).

    An area's series is as long as the calendar, so it fits one task.
    """

    def of_area(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(quarter)
        table["trend"] = pd.Series(running_trend(zip(table[quarter], table[value], strict=True), smoothing), table.index, float)
        return table

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    trended = rows.groupBy(area).applyInPandas(of_area, f"{schema}, trend double")
    return trended.selectExpr(*rows.columns, "nanvl(trend, null) as trend")
