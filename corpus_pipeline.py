"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir) and works on all that the
one before kept. Its result is written as Parquet and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.llm.near_duplicates import drop_near_duplicates
from panelmill.llm.packing import pack_corpus
from panelmill.llm.personal_data import mask_personal_data
from panelmill.llm.quality import drop_low_quality
from panelmill.llm.repeats import drop_repeated_passages
from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
