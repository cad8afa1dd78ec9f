"""Equal rows by a key, counted without gathering any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def mark_copies(rows: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """Per row: its id, ``first_id`` (the smallest id with an equal key) and
    ``copies`` (how many rows have that key, itself included).

    A row with a null key equals no other. Groups are counted in 64 slices by
    id, so a key that holds a third of all rows is spread over many tasks, and
    the slices' totals, at most 64 rows per key, are joined back slice by slice.
    """
    row_id, key = F.col(id_column), F.col(key_column)
    sliced = rows.where(key.isNotNull()).select(
        row_id.alias(id_column), key.alias("key"), F.pmod(row_id, F.lit(SALTS)).cast("int").alias("slice")
    )
    of_key = Window.partitionBy("key")
    firsts = (
        sliced.groupBy("key", "slice")
        .agg(F.min(id_column).alias("low"), F.count("*").alias("n"))
        .select("key", "slice", F.min("low").over(of_key).alias("first_id"), F.sum("n").over(of_key).alias("copies"))
    )
    alone = rows.where(key.isNull()).select(id_column, row_id.alias("first_id"), F.lit(1).cast("long").alias("copies"))
    return sliced.join(firsts, ["key", "slice"]).select(id_column, "first_id", "copies").unionAll(alone)
