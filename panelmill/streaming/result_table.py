"""A keyed result table maintained by a streaming aggregation.

The stream runs in update mode: each micro-batch emits only the keys whose
aggregate changed, with their new values. The table is stored by quarter. A batch
rewrites the quarters it touches and leaves all others as they are, so reading the
table is a plain scan.

A batch first writes its changes, then the touched quarters as they will be, and
only then replaces them in the table. Each step that a stopped run had finished is
taken from its files when the batch is replayed, so no row is lost or counted twice.
The streaming checkpoint records which input files and batches are done. No
watermark is set: a late row for an old period updates its key instead of being
dropped, and state holds one entry per key (area x period x series), not per row.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.sources.workspace import input_key, workspace_dir

QUARTER = "year_quarter"


def landed_files(data_dir: str, name: str) -> str:
    """A file-source pattern for the landed files of one table.

    A table lands as ``<name>.parquet`` or as later batches beside it
    (``<name>.parquet.<suffix>`` or a folder of that name); the stream
    source watches the pattern and picks up each new file once.
    """
    return os.path.join(data_dir, f"{name}.parquet*")


def stream_folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    base = workspace_dir(spark, job, input_key(source))
    return os.path.join(base, "checkpoint"), os.path.join(base, "table")


def _written(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The rows at ``path``, written first unless an earlier run finished doing so."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        rows().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_table(spark: SparkSession, table: str, schema) -> DataFrame:
    """The result table as of the last finished batch."""
    path = os.path.join(table, "rows")
    rows = spark.createDataFrame([], schema)
    rows.write.mode("ignore").partitionBy(QUARTER).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*rows.columns)


def replace_changed(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str]) -> None:
    """Put a batch's changed keys into the table, quarter by quarter."""
    spark, schema = batch.sparkSession, batch.schema
    changes = _written(spark, os.path.join(table, "changes", str(batch_id)), lambda: batch)
    if changes.isEmpty():
        return

    def merged() -> DataFrame:
        stored = current_table(spark, table, schema)
        # Quarters are few; as values they let the scan skip all other folders.
        quarters = [row[0] for row in changes.select(QUARTER).distinct().collect()]
        touched = F.col(QUARTER).isin([q for q in quarters if q is not None])
        stored = stored.where(touched | F.col(QUARTER).isNull() if None in quarters else touched)
        same = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(changes[k]) for k in keys])
        return stored.join(changes, same, "left_anti").unionByName(changes)

    quarters = _written(spark, os.path.join(table, "merged", str(batch_id)), merged)
    (
        quarters.repartition(QUARTER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(QUARTER).parquet(os.path.join(table, "rows"))
    )


def run_update_stream(aggregated: DataFrame, checkpoint: str, table: str, keys: Sequence[str], available_now: bool = True):
    """Run an update-mode aggregation into the result table.

    With ``available_now`` the query processes everything that has landed
    (in as many batches as the source's limits make) and stops; otherwise
    it keeps running and the handle is returned.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_changed(batch, batch_id, table, keys)

    writer = aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
