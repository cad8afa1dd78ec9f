"""Groups of linked rows: connected components as Spark rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmill.sources.workspace import materialize, run_dir


def _is_star_forest(edges: DataFrame) -> bool:
    """True if each node has one smaller neighbour at most and no node is both
    the larger end of one edge and the smaller end of another."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select("lo", F.lit(0), F.lit(1))
    )
    mixed = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return mixed.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` has two integer columns. The result has one row per node with its
    ``component``, the smallest node reachable from it. Edges to oneself and
    repeated edges change nothing; edges with a null end are ignored; an empty
    table gives an empty result.

    Each round hangs every node under the smallest neighbour it knows (first
    seen from the smaller end, then from the larger), which needs a number of
    rounds that grows with the logarithm of the longest chain. A round is
    written out before the next begins, so a lost executor costs one round.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    a, b = (F.col(c) for c in edges.columns[:2])
    now = edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    now = materialize(now, f"{folder}/0")
    step = 0
    while not _is_star_forest(now):
        step += 1
        least = (
            now.select(F.col("lo").alias("node"), F.col("lo").alias("m"))
            .unionAll(now.select("hi", "lo"))
            .groupBy("node").agg(F.min("m").alias("m"))
        )
        large = now.join(least, now["lo"] == least["node"]).select("hi", F.col("m").alias("lo")).distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (
            large.join(smallest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionAll(smallest.select("hi", "m"))
            .distinct()
        )
        now = materialize(small, f"{folder}/{step}")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        now.select("lo", "lo").distinct()
    )


def linked_classes(copies: DataFrame, links: DataFrame, id_column: str) -> DataFrame:
    """Classes of rows from links between rows that stand for their copies.

    ``copies`` has the id, ``first_id`` (the copy that stands for the row) and
    ``copies``; ``links`` has the id of such a row, ``links`` (rows linked with
    it, in one or more parts) and ``linked_to`` (a row of its class). The result
    has the id, ``class_id`` (smallest id of the class), ``n_links`` and ``kept``
    (true for the class's smallest id).
    """
    total = links.groupBy(F.col(id_column).alias("first_id")).agg(F.sum("links").alias("links"))
    classes = connected_components(links.select(id_column, "linked_to"))
    found = total.join(classes, total["first_id"] == classes["node"], "left").select("first_id", "links", "component")
    class_id = F.coalesce("component", "first_id")
    return copies.join(found, "first_id", "left").select(
        id_column,
        class_id.alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col(id_column) == class_id).alias("kept"),
    )
