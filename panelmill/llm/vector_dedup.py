"""Near-duplicate embeddings: all pairs with a cosine of at least 0.9.

Equal vectors are joined first. The others are turned onto their principal
axes, so the leading coordinates carry the most, and cut into tiles along the
first axis. Each pair of tiles is one piece of work. Within it, products are
summed over the leading coordinates only; what the rest can add is at most the
product of the rest's norms. Pairs that cannot reach the threshold any more are
dropped, and the few left are computed in full on the vectors as they came.
Tiles whose first coordinates are too far apart are never brought together.

Any rotation gives the right pairs. The axes are fitted on at most
``SAMPLE_ROWS`` vectors, taken by a hash of their ids.

Vectors of different lengths never link; each length is compared by itself.

Rules for odd rows: a vector that is null or zero or has null or non-finite
components links with nothing; rows without a vec_id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.components import linked_classes
from panelmill.llm.copies import mark_copies
from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

SIMILARITY = 0.9
SAMPLE_ROWS = 10_000
TILE_ROWS = 8192
LEADING = 16
STEP = 1024


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Columns of orthogonal axes, those with the largest spread first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy().astype(np.float64).reshape(len(column), -1)


def _first_coordinate(axis: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                place = x @ axis / np.linalg.norm(x, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    return run


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of rows of ``a`` and ``b`` (unit vectors) that reach the threshold."""
    turned = [x @ axes for x in (a, b)]
    lead = min(LEADING, a.shape[1])
    # The rest's norm as one more coordinate makes the product an upper bound.
    left, right = (
        np.hstack([x[:, :lead], np.linalg.norm(x[:, lead:], axis=1, keepdims=True)]).astype(np.float32) for x in turned
    )
    middle = min(2 * lead, a.shape[1])
    rest = [np.linalg.norm(x[:, middle:], axis=1) for x in turned]
    for i0 in range(0, len(a), STEP):
        for j0 in range(0, len(b), STEP):
            i, j = np.nonzero(left[i0 : i0 + STEP] @ right[j0 : j0 + STEP].T >= similarity - 1e-5)
            i, j = i + i0, j + j0
            if len(i):
                reach = np.einsum("ij,ij->i", turned[0][i, :middle], turned[1][j, :middle]) + rest[0][i] * rest[1][j]
                i, j = i[reach >= similarity - 1e-9], j[reach >= similarity - 1e-9]
            if len(i):
                full = np.einsum("ij,ij->i", a[i], b[j]) >= similarity
                yield i[full], j[full]


def _compare_tiles(axes: np.ndarray, similarity: float):
    def run(table: pa.Table) -> pa.Table:
        ids, tile, copies = (table.column(c).to_numpy() for c in ("vec_id", "tile", "copies"))
        x = _matrix(table.column("embedding"))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        low = np.flatnonzero(tile == table.column("low_tile")[0].as_py())
        high = np.flatnonzero(tile == table.column("high_tile")[0].as_py())
        same = table.column("low_tile")[0] == table.column("high_tile")[0]
        links, label, pairs = np.zeros(len(ids), np.int64), ids.copy(), []
        for i, j in linked_pairs(x[low], x[high], axes, similarity):
            if same:
                i, j = i[i < j], j[i < j]
            pairs.append((low[i], high[j]))
        if pairs:
            i, j = (np.concatenate(side) for side in zip(*pairs, strict=True))
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            while True:
                before = label.copy()
                np.minimum.at(label, i, label[j])
                np.minimum.at(label, j, label[i])
                if (before == label).all():
                    break
        held = links > 0
        return pa.table({"vec_id": ids[held], "links": links[held], "linked_to": label[held]})

    return run


def _links(single: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Links among distinct vectors of one length, of which there is at least one."""
    sample = single.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()
    axes = principal_axes(_matrix(sample.column("embedding")))
    placed = materialize(
        single.select("vec_id", "embedding", "copies").mapInArrow(
            _first_coordinate(axes[:, 0]), "vec_id long, embedding array<float>, copies long, place double"
        ),
        f"{folder}/placed",
    )
    n_bins = max(1, round(placed.count() / TILE_ROWS))
    cuts = placed.approxQuantile("place", [k / n_bins for k in range(1, n_bins)], 0.1 / n_bins) if n_bins > 1 else []
    binned = placed.withColumn("bin", F.expr(" + ".join(["0", *(f"int(place > {c!r}D)" for c in cuts)])))
    # Many vectors at one place share a bin; it is then cut by a hash.
    bins = binned.groupBy("bin").agg(
        F.ceil(F.count("*") / (1.5 * TILE_ROWS)).cast("int").alias("parts"), F.min("place").alias("low"), F.max("place").alias("high")
    ).orderBy("bin").collect()
    reach = math.sqrt(max(0.0, 2 - 2 * similarity)) + 1e-6
    first_tile, tiles = {}, []
    for b in bins:
        first_tile[b["bin"]] = len(tiles)
        tiles += [b] * b["parts"]
    near = {
        b["bin"]: [t for t, other in enumerate(tiles) if other["low"] <= b["high"] + reach and b["low"] <= other["high"] + reach]
        for b in bins
    }
    plan = single.sparkSession.createDataFrame(
        [(b["bin"], first_tile[b["bin"]], b["parts"], near[b["bin"]]) for b in bins],
        "bin int, first_tile int, parts int, near array<int>",
    )
    paired = (
        binned.join(F.broadcast(plan), "bin")
        .withColumn("tile", (F.col("first_tile") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int"))
        .withColumn("other", F.explode("near"))
        .select(
            "vec_id", "embedding", "copies", "tile",
            F.least("tile", "other").alias("low_tile"), F.greatest("tile", "other").alias("high_tile"),
        )
    )
    return materialize(
        paired.groupBy("low_tile", "high_tile").applyInArrow(
            _compare_tiles(axes, similarity), "vec_id long, links long, linked_to long"
        ),
        f"{folder}/links",
    )


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vec_id: class_id (smallest vec_id reachable by links),
    n_links (other vectors linked directly) and kept."""
    folder = run_dir(vectors.sparkSession, "vector_dedup")
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")
    )
    usable = F.expr(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))"
        " and exists(embedding, x -> x <> 0)"
    )
    usable = F.coalesce(usable, F.lit(False))
    key = F.when(usable, F.struct(F.size("embedding"), F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    copies = materialize(mark_copies(rows.select("vec_id", key.alias("key")), "vec_id", "key"), f"{folder}/copies")
    single = rows.where(usable).join(copies.where("vec_id = first_id").select("vec_id", "copies"), "vec_id")

    links = copies.selectExpr("vec_id", "0L as links", "vec_id as linked_to").limit(0)
    for row in rows.where(usable).select(F.size("embedding").alias("n")).distinct().orderBy("n").collect():
        links = links.union(_links(single.where(F.size("embedding") == row["n"]), similarity, f"{folder}/length_{row['n']}"))
    return linked_classes(copies, links, "vec_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", F.col("class_id").alias("component_id"), "kept"
    )
