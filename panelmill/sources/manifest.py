"""Loading a list of feeds named by a manifest.

A manifest row is (name, url, filename). An entry is skipped when any of
the three is missing or blank; it loads when its file has landed in the
data folder, and fails otherwise. The report is a DataFrame and the
collection maps each loaded name to its (lazy) table; when a name loads
twice the later manifest row wins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelmill.sources.tables import read_table

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _blank(v) -> bool:
    return v is None or str(v).strip() == ""


def load_manifest(
    spark: SparkSession, manifest: DataFrame, data_dir: str, landed: set[str] | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Resolve manifest entries to landed tables.

    The manifest is a short list of feeds (one row per download), so it is
    read on the driver; the feeds themselves stay distributed. Row counts in
    the report come from Parquet metadata.
    """
    entries = manifest.select("name", "url", "filename").collect()
    if not entries:
        raise ValueError("feed manifest is empty")
    collection: dict[str, DataFrame] = {}
    report = []
    counted: dict[str, int] = {}
    for e in entries:
        name, url, filename = e["name"], e["url"], e["filename"]
        if _blank(name) or _blank(url) or _blank(filename):
            report.append((name, url, filename, "skipped", None))
            continue
        table = filename[: -len(".parquet")] if filename.endswith(".parquet") else None
        ok = table is not None and (table in landed if landed is not None else os.path.exists(os.path.join(data_dir, filename)))
        if not ok:
            report.append((name, url, filename, "failed", None))
            continue
        df = read_table(spark, data_dir, table)
        if filename not in counted:
            counted[filename] = spark.read.parquet(os.path.join(data_dir, filename)).count()
        collection[name] = df
        report.append((name, url, filename, "loaded", counted[filename]))
    if not collection:
        raise ValueError("no manifest entry loaded")
    return collection, spark.createDataFrame(report, REPORT_SCHEMA)
