"""Access to the delivered input tables.

Inputs are landed as Parquet, one table per name under a data folder. Feed
tables carry every column as text; the sheets carry typed identifiers and
text tool cells. Readers never infer a schema at scale: Parquet carries it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The seven indicator feeds, in the order the panel merges them.
FEED_NAMES = [
    "credit_gap",
    "total_credit",
    "debt_service_ratio",
    "residential_property_price",
    "commercial_property_price",
    "effective_exchange_rate",
    "central_bank_policy_rate",
]

# Identifier columns of the wide action sheets; every other column is a tool.
SHEET_IDS = ["Country", "iso2", "iso3", "ifscode", "AE", "EMDE", "Year", "Month"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name."""
    return spark.read.parquet(table_path(data_dir, name))
