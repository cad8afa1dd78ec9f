"""Quarterly maximum policy rates maintained over the rate feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators import feeds
from panelmill.streaming.result_table import current_table, landed_files, run_update_stream, stream_folders


def stream_policy_rates(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over every rate file landed at ``source`` and return
    the current (country, year_quarter, quarterly_max) table. A maximum is
    unchanged by repeated rows, and late months update their quarter."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rates = feeds.central_bank_policy_rate(reader.parquet(source))
    run_update_stream(rates, checkpoint, table, feeds.KEYS)
    return current_table(spark, table, rates.schema)


def policy_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed quarterly maximum policy rate over the landed feed."""
    source = landed_files(data_dir, "central_bank_policy_rate")
    checkpoint, table = stream_folders(spark, "policy_rate_stream", source)
    return stream_policy_rates(spark, source, checkpoint, table)
