"""Where jobs write their outputs and lineage cuts.

Jobs write under the shared folder the session names in
``spark.checkpoint.dir``, so every executor sees the same files. Only a
session that runs on one machine may lack such a folder; it then gets a fresh
private one. On a cluster a missing folder is an error.

Each call of a job leaves its intermediate tables in a run folder of its own,
which its lazy result may still read. ``discard_runs`` removes those folders once
their results are no longer needed.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if the session has none."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not _one_machine(context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="panelmill-"))
    return root or context.getCheckpointDir()


def input_key(path: str) -> str:
    """A short stable name for an input location, so that runs over
    different inputs never share progress or output."""
    where = path if "://" in path else os.path.abspath(path)
    return hashlib.sha1(where.encode()).hexdigest()[:16]


def workspace_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's outputs below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "panelmill", *parts)
    local = _strip_scheme(path)
    if "://" not in path:
        os.makedirs(local, exist_ok=True)
    return path


_run_folders: list[str] = []


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one call's intermediate tables, so that calls that
    run at the same time never overwrite each other's lineage cuts."""
    folder = workspace_dir(spark, "runs", *parts, uuid.uuid4().hex)
    _run_folders.append(folder)
    return folder


def discard_runs(spark: SparkSession) -> int:
    """Remove the run folders that this process has made so far; returns how many.

    Results that still read them fail afterwards, so write those first.
    """
    found = 0
    while _run_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(_run_folders.pop())
        found += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return found


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet (replacing earlier output) and read it back.

    This cuts lineage at a durable table, so later stages and retries after
    a lost executor restart from the files instead of the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
