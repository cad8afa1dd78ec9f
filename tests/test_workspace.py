"""Work folders of a session without a checkpoint folder, in a process of its own."""

import os
import subprocess
import sys

JOB = """
import os, sys
from pyspark.sql import SparkSession
from panelmill.plans import analysis
from panelmill.sources import workspace

spark = SparkSession.builder.master(sys.argv[2]).config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
rows = analysis.complete_model_rows(spark, sys.argv[1]).count()
assert rows > 0
roots = {workspace.checkpoint_root(spark) for _ in range(3)}
assert len(roots) == 1
kept = workspace.workspace_dir(spark, "kept").removeprefix("file:")
made = [f.removeprefix("file:") for f in workspace._run_folders]
assert made and all(map(os.path.isdir, made))
assert workspace.discard_runs(spark) == len(made) and workspace.discard_runs(spark) == 0
assert not any(map(os.path.isdir, made)) and os.path.isdir(kept)
"""


def test_writing_job_on_a_plain_session(small_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([root, *filter(None, [os.environ.get("PYTHONPATH")])])}
    done = subprocess.run([sys.executable, "-c", JOB, small_dir, "local[2]"], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
