"""A Merkle tree over all documents, with a proof for each.

A document's digest covers its doc_id, source, lang, n_chars and text. Each
source has a tree over its documents in order of doc_id, and one more tree joins
the sources. Whoever holds the root can then check any document alone, by its
proof: the digests that its path to the root lacks, from the bottom up.

Proofs are made for whole leaf partitions at once. A partition holds adjacent
leaves, cut where subtrees of ``LEVELS`` levels begin. It first lists the
coordinates of all nodes that its paths lack and that it can't derive itself,
each once, fetches them in one join, derives what its paths share, and writes out
every document's own proof without further exchange. No task holds more than
2 * 3**LEVELS leaves, however large a source is.

Rules for odd rows: a null value counts as '-' in the digest; documents without a
source have a tree of their own, before all others; rows with equal doc_ids, or
none, are ordered by their digests, and each is a leaf.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmill.sources.workspace import materialize, run_dir

FANOUT = 3
LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Name of the tree over all sources. Source trees are named '' or 's' and the source.
TOP = "top"
NODE = "tree string, level int, index long, size long, digest string"
# Rows of a partition are numbered in the low bits of Spark's increasing ids.
ROW_BITS = 33


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def document_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each led by its length in bytes. ``changed``
    gives other values for some of them."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def count_at(size: int, level: int) -> int:
    """Nodes on a level of a tree with ``size`` leaves."""
    return -(-size // FANOUT**level)


def height(size: int) -> int:
    level = 0
    while count_at(size, level) > 1:
        level += 1
    return level


def parents(nodes: dict[int, str]) -> dict[int, str]:
    """Nodes one level up, of whole runs of children."""
    runs = defaultdict(str)
    for index in sorted(nodes):
        runs[index // FANOUT] += nodes[index]
    return {index: _hash(children) for index, children in runs.items()}


def siblings(index: int, count: int) -> list[int]:
    """The others of a node's run, on a level with ``count`` nodes."""
    first = index - index % FANOUT
    return [k for k in range(first, min(first + FANOUT, count)) if k != index]


def missing_nodes(known: Iterable[int], level: int, size: int) -> list[tuple[int, int]]:
    """(level, index) of all nodes that the paths from ``known`` nodes to the root
    need and that can't be derived from these nodes."""
    missing, known = [], set(known)
    for at in range(level, height(size)):
        missing += [(at, k) for k in sorted({s for i in known for s in siblings(i, count_at(size, at))} - known)]
        known = {k // FANOUT for k in known}
    return missing


def fold(digest: str, proof: list[str], steps: list[tuple[int, int]]) -> str:
    """Root that follows from a leaf and its proof. A step is a node's place in its
    run and the number of its siblings."""
    at = 0
    for place, others in steps:
        run = proof[at : at + others]
        run.insert(place, digest)
        digest = _hash("".join(run))
        at += others
    return digest


def _steps(index: int, size: int) -> list[tuple[int, int]]:
    out = []
    for level in range(height(size)):
        out.append((index % FANOUT, len(siblings(index, count_at(size, level)))))
        index //= FANOUT
    return out


def number_rows(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add each row's ``index`` in its ``tree``, the tree's ``size`` and the leaf
    partition ``unit``, for rows ordered by ``order``.

    Rows are sorted over range partitions. Only the row counts per partition and
    tree are summed up across them, so no tree has to fit one task.
    """
    order = ["tree", *order]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = materialize(ordered, f"{folder}/ordered").withColumn("part", F.expr(f"shiftright(at, {ROW_BITS})"))
    runs = ordered.groupBy("part", "tree").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = runs.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    of_tree = Window.partitionBy("tree")
    start = F.expr(f"before + first - shiftleft(part, {ROW_BITS})")
    runs = runs.join(parts, "part").select(
        "part", "tree", "first", start.alias("start"), F.min(start).over(of_tree).alias("tree_start"), F.sum("n").over(of_tree).alias("size")
    )
    width = FANOUT**LEVELS
    return (
        ordered.join(runs, ["part", "tree"])
        .withColumn("index", F.expr("start - tree_start + at - first"))
        .withColumn("unit", F.expr(f"(tree_start + index - index % {width}) div {width}"))
        .drop("part", "at", "first", "start", "tree_start")
    )


def _grower(every_level: bool) -> Callable[[pa.Table], pa.Table]:
    """Builds the next ``LEVELS`` levels over adjacent nodes of one level, and
    returns all of them or the highest."""

    def grow(nodes: pa.Table) -> pa.Table:
        trees = defaultdict(dict)
        for tree, level, index, size, digest in zip(*(nodes[c].to_pylist() for c in ("tree", "level", "index", "size", "digest")), strict=True):
            trees[tree, level, size][index] = digest
        out = []
        for (tree, level, size), found in trees.items():
            top = min(level + LEVELS, height(size))
            for at in range(level, top + 1):
                if at > level:
                    found = parents(found)
                if at > level if every_level else at == top:
                    out += [(tree, at, index, size, digest) for index, digest in found.items()]
        columns = zip(*out, strict=True) if out else [[]] * 5
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["tree", "level", "index", "size", "digest"])

    return grow


def build_nodes(leaves: DataFrame, folder: str, every_level: bool = False) -> DataFrame:
    """Nodes of all trees from level ``LEVELS`` up, or the root of a lower tree;
    with ``every_level`` all nodes above the leaves, too."""
    width, level = FANOUT**LEVELS, 0
    tallest = leaves.agg(F.max("size")).first()[0] or 0
    rows = leaves.select("unit", "tree", F.lit(0).alias("level"), "index", "size", "digest")
    nodes = materialize(rows.groupBy("unit").applyInArrow(_grower(every_level), NODE), f"{folder}/nodes-0")
    last = nodes
    while tallest > FANOUT ** (level + LEVELS):
        level += LEVELS
        lower = last.where((F.col("level") == level) & (F.col("size") > FANOUT**level))
        last = materialize(lower.groupBy("tree", F.expr(f"index div {width}")).applyInArrow(_grower(True), NODE), f"{folder}/nodes-{level}")
        nodes = nodes.unionByName(last)
    return nodes


def _lister(n_sources: int) -> Callable[[pa.Table], pa.Table]:
    def list_missing(blocks: pa.Table) -> pa.Table:
        """Coordinates of the nodes that a leaf partition has to fetch."""
        trees, tops = defaultdict(set), set()
        for tree, block, size, top in zip(*(blocks[c].to_pylist() for c in ("tree", "block", "size", "top")), strict=True):
            trees[tree, size].add(block)
            tops.add(top)
        out = [(TOP, *node) for node in missing_nodes(tops, 0, n_sources)]
        for (tree, size), known in trees.items():
            out += [(tree, *node) for node in missing_nodes(known, LEVELS, size)]
        unit = blocks["unit"][0].as_py()
        return pa.table({
            "unit": pa.array([unit] * len(out), pa.int64()), "tree": pa.array([n[0] for n in out], pa.string()),
            "level": pa.array([n[1] for n in out], pa.int32()), "index": pa.array([n[2] for n in out], pa.int64()),
        })

    return list_missing


def _paths(levels: list[dict[int, str]], own: Iterable[int], size: int, above: list[str]) -> dict[int, list[str]]:
    """Per own leaf, its proof within the tree, followed by ``above``."""
    wanted = [set(own)]
    for _ in range(height(size)):
        wanted.append({k // FANOUT for k in wanted[-1]})
    rest = dict.fromkeys(wanted[-1], above)
    for level in reversed(range(height(size))):
        nodes, count = levels[level], count_at(size, level)
        rest = {k: [nodes[s] for s in siblings(k, count)] + rest[k // FANOUT] for k in wanted[level]}
    return rest


def _prover(n_sources: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        """Proofs of a leaf partition's documents, from its leaves and fetched nodes."""
        given, place = defaultdict(dict), {}
        for tree, level, index, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "index", "digest")), strict=True):
            if level < 0:
                place[tree] = index
            else:
                given[tree, level][index] = digest

        def climb(tree: str, nodes: dict[int, str], size: int) -> list[dict[int, str]]:
            levels = [nodes | given[tree, 0]]
            for level in range(1, height(size) + 1):
                levels.append(parents(levels[-1]) | given[tree, level])
            return levels

        names, index, sizes, digests, delivered = (leaves[c].to_pylist() for c in ("tree", "index", "size", "digest", "delivered"))
        own, size_of = defaultdict(dict), dict(zip(names, sizes, strict=True))
        for tree, k, digest in zip(names, index, digests, strict=True):
            own[tree][k] = digest
        trees = {tree: climb(tree, nodes, size_of[tree]) for tree, nodes in own.items()}
        top = climb(TOP, {place[tree]: levels[-1][0] for tree, levels in trees.items()}, n_sources)
        above = _paths(top, [place[tree] for tree in trees], n_sources, [])
        proofs = {tree: _paths(levels, own[tree], size_of[tree], above[place[tree]]) for tree, levels in trees.items()}
        upper = {tree: _steps(place[tree], n_sources) for tree in trees}
        proof = [proofs[tree][k] for tree, k in zip(names, index, strict=True)]
        folded = [fold(d, p, _steps(k, size_of[t]) + upper[t]) for t, k, d, p in zip(names, index, delivered, proof, strict=True)]
        return pa.table({
            "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": [trees[tree][-1][0] for tree in names],
            "root": pa.repeat(pa.scalar(top[-1][0]), len(names)), "proof": pa.array(proof, pa.list_(pa.string())), "folded_root": folded,
        })

    return prove


def verify_documents(docs: DataFrame) -> DataFrame:
    """Record all documents in a Merkle tree and check the texts as delivered.

    ``docs`` has the columns of documents as recorded, and ``delivered_text``,
    the text as it arrived. Returns per row doc_id, its digest ``leaf``, the roots
    of its source and of all, its ``proof``, the ``folded_root`` that follows from
    the delivered text and the proof, and ``verified``, whether that is the root.
    """
    folder = run_dir(docs.sparkSession, "merkle_manifest")
    tree = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    recorded = docs.select(
        "doc_id", tree.alias("tree"), document_digest().alias("digest"), document_digest(text=F.col("delivered_text")).alias("delivered"),
        F.monotonically_increasing_id().alias("tie"),
    )
    rows = materialize(recorded, f"{folder}/digests")
    leaves = materialize(number_rows(rows, ["doc_id", "digest", "tie"], f"{folder}/leaves"), f"{folder}/leaves/numbered")
    nodes = build_nodes(leaves, f"{folder}/sources")

    blocks = leaves.groupBy("unit", "tree", F.expr(f"index div {FANOUT**LEVELS}").alias("block")).agg(F.first("size").alias("size"))
    blocks = materialize(blocks, f"{folder}/blocks")
    roots = nodes.where(f"size <= power({FANOUT}, level)").select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest")
    sources = materialize(number_rows(roots, ["name"], f"{folder}/top"), f"{folder}/top/numbered")
    n_sources = sources.count()
    every_node = nodes.unionByName(build_nodes(sources, f"{folder}/top", every_level=True)).select("tree", "level", "index", "digest")
    every_node = every_node.unionByName(sources.select("tree", F.lit(0).alias("level"), "index", "digest"))

    placed = blocks.join(sources.select(F.col("name").alias("tree"), F.col("index").alias("top")), "tree")
    wanted = placed.groupBy("unit").applyInArrow(_lister(n_sources), "unit long, tree string, level int, index long")
    fetched = wanted.join(every_node, ["tree", "level", "index"]).select("unit", "tree", "level", "index", "digest")
    places = placed.select("unit", "tree", F.lit(-1).alias("level"), F.col("top").alias("index"), F.lit(None).cast("string").alias("digest"))

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, proof array<string>, folded_root string"
    proved = leaves.groupBy("unit").cogroup(fetched.unionByName(places).groupBy("unit")).applyInArrow(_prover(n_sources), schema)
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
