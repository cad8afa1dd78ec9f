"""Quarterly tightening counts maintained over sheet rows arriving as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.operators import aggregate
from panelmill.streaming.result_table import current_table, landed_files, run_update_stream, stream_folders


def stream_quarterly_actions(
    spark: SparkSession, source: str, checkpoint: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the stream over every sheet file landed at ``source`` (a file,
    folder or glob) and return the current quarterly table.

    Sums and maxima are updated in state, so rows may arrive in any order
    and any number of batches; a row delivered twice counts twice, as in
    the batch job; a restart resumes from the checkpoint. State and result table
    hold one row per area and quarter, which lists the counts of all tools.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sheet = reader.parquet(source)
    counts = aggregate.quarterly_counts(sheet)
    run_update_stream(counts, checkpoint, table, [c for c in counts.columns if c != "tools"])
    return aggregate.expand_tools(current_table(spark, table, counts.schema))


def action_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed quarterly tightening counts over the landed sheet."""
    source = landed_files(data_dir, "tightening_sheet")
    checkpoint, table = stream_folders(spark, "action_stream_counts", source)
    return stream_quarterly_actions(spark, source, checkpoint, table)
