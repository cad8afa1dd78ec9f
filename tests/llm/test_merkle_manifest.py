"""Merkle manifest against a plain tree in Python, on made-up texts."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelmill.llm import merkle_manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, delivered_text string, tree string"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    values = (None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text))
    return h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves):
    """Root, and per leaf the runs on its path, each with the leaf's place."""
    paths, nodes = [[] for _ in leaves], [(digest, [k]) for k, digest in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for first in range(0, len(nodes), 3):
            run = nodes[first : first + 3]
            for place, (_, below) in enumerate(run):
                for k in below:
                    paths[k].append(([digest for digest, _ in run], place))
            above.append((h("".join(digest for digest, _ in run)), [k for _, below in run for k in below]))
        nodes = above
    return nodes[0][0], paths


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, lang, source, n_chars, delivered, _ in rows:
        groups[source].append(((doc_id is not None, doc_id), leaf(doc_id, text, lang, source, n_chars), leaf(doc_id, delivered, lang, source, n_chars)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {name: tree([digest for _, digest, _ in sorted(groups[name])]) for name in names}
    root, upper = tree([subtrees[name][0] for name in names])
    out = []
    for at, name in enumerate(names):
        for (key, digest, folded), path in zip(sorted(groups[name]), subtrees[name][1], strict=True):
            proof = []
            for run, place in [*path, *upper[at]]:
                proof += run[:place] + run[place + 1 :]
                folded = h("".join(run[:place] + [folded] + run[place + 1 :]))
            out.append((key[1], digest, subtrees[name][0], root, tuple(proof), folded, folded == root))
    return sorted(out, key=str)


def results(docs):
    return sorted(((*row[:4], tuple(row.proof), *row[5:]) for row in merkle_manifest.verify_documents(docs).collect()), key=str)


def made_up_rows(n, n_sources):
    rng = random.Random(n)
    rows = []
    for k in range(n):
        source = rng.choice([None, "", "hot", "hot", "hot", *(f"é{c}" for c in range(n_sources))])
        text = rng.choice([None, "", "é\n", f"line\n{k}", "a" * 5000])
        rows.append((k, text, rng.choice(["en", None]), source, rng.choice([None, k]), text and text.replace("\n", rng.choice(["", "\n"])), "x"))
    return rows


@pytest.mark.parametrize("rows", [
    made_up_rows(400, 11), made_up_rows(1, 1), made_up_rows(700, 0) + made_up_rows(3, 0), [(None, t, "en", "s", 1, t, "x") for t in "abcdabcd"],
])
@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_plain_tree(spark, monkeypatch, rows, levels):
    # Few levels per partition make small tables span many partitions.
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    assert results(spark.createDataFrame(rows, COLUMNS)) == brute_force(rows)


def test_no_documents(spark):
    assert merkle_manifest.verify_documents(spark.createDataFrame([], COLUMNS)).isEmpty()


def test_missing_nodes_are_the_least():
    # Nine leaves: from 0, 1 and 2 no sibling is needed below the second level.
    assert merkle_manifest.missing_nodes([0, 1, 2], 0, 9) == [(1, 1), (1, 2)]
    assert merkle_manifest.missing_nodes([0, 8], 0, 9) == [(0, 1), (0, 2), (0, 6), (0, 7), (1, 1)]
    assert merkle_manifest.missing_nodes(range(9), 0, 9) == []


def test_changed_text_is_found(small_docs):
    docs = small_docs.withColumn("delivered_text", F.when(F.col("doc_id") % 10 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text")))
    rows = merkle_manifest.verify_documents(docs).collect()
    assert len(rows) == small_docs.count()
    assert {row.doc_id for row in rows if not row.verified} == {row.doc_id for row in rows if row.doc_id % 10 == 0}
