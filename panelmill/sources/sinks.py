"""CSV sources and sinks.

Stage outputs are headed CSV folders, overwritten on every run so reruns
are idempotent. A byte-order mark can be written by prefixing the first
header; the CSV reader strips it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "\ufeff"


# Rows per file of a compressed table: one task reads one such file.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, bom: bool = False, packed: bool = False) -> str:
    """Write a headed, index-free CSV folder, replacing earlier output.

    Coded text repeats itself: ``packed`` files, compressed with gzip, take a small
    part of the disk that plain ones need. ``scan_csv`` reads both.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        # Without quotes, a lone carriage return would end the line.
        .option("quoteAll", True)
        # Spark trims text on write by default; delivered names can differ
        # only by white space, so it is kept as is.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**({"compression": "gzip", "maxRecordsPerFile": ROWS_PER_FILE} if packed else {}))
        .csv(path)
    )
    return path


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV folder or file; with no schema every column is text.

    Values keep commas, quotes, line breaks and outer white space. As a value may
    span lines, one task reads one file, so a very large table should come in
    several files. In a file whose lines end in CR LF, a CR LF within a value is
    read as LF.
    """
    reader = (
        spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    renamed = {c: c.lstrip(BOM) for c in df.columns if c.startswith(BOM)}
    return df.withColumnsRenamed(renamed) if renamed else df
