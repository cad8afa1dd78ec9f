"""Toxicity network. All texts built here are made up for the test."""

import random

import numpy as np
import pytest

from panelmill.llm import toxicity


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeiou", k=5)) for _ in range(60)]
    rows = []
    for k in range(n):
        text = rng.choices(words, k=rng.randint(5, 80))
        if k % 4 == 0:
            text.insert(rng.randrange(len(text)), "zlurp" + rng.choice(["ed", "ing", "s", ""]))
        rows.append((" ".join(text), int(k % 4 == 0), "xx" if k % 3 else None))
    return rows


@pytest.fixture(scope="module")
def net():
    return toxicity.fit_network(*zip(*made_up_texts(300, 1), strict=True))


def test_finds_inflected_insults_in_new_texts(net):
    scorer = toxicity.Scorer(net)
    for text, toxic, _ in made_up_texts(200, 1)[:100]:
        assert (scorer.logit(text.upper() + ".") > net.cut) == toxic
    # One word counts wherever it stands in a very long text.
    clean = "aeiou bcdea " * 30_000
    assert scorer.logit(clean) < net.cut < scorer.logit(clean + "zlurper " + clean)


def test_blocks_do_not_change_a_score(net, monkeypatch):
    texts = [text for text, _, _ in made_up_texts(60, 3)] + ["", "one", "1 2 3", "é_ß zlurp"]

    def whole(text):
        numbers = toxicity.WordNumbers()
        words = numbers.of([w for block in toxicity.split_words(text) for w in block])
        parts = np.array(numbers.parts or [[toxicity.BUCKETS] * 4])
        return net.logit(net.respond(net.embeddings[parts[words]].sum(axis=1))[0])

    expected = [whole(text) for text in texts]
    monkeypatch.setattr(toxicity, "BLOCK_LETTERS", 11)
    monkeypatch.setattr(toxicity, "HELD_WORDS", 5)
    scorer = toxicity.Scorer(net)
    assert np.allclose([scorer.logit(text) for text in texts], expected, atol=1e-4)


def test_best_cut():
    cut = toxicity.best_cut(np.array([3.0, -1.0, 0.0, 2.0, 1.0]), np.array([1.0, 0.0, 0.0, 1.0, 0.0]))
    assert cut == 1.5
    assert toxicity.best_cut(np.array([1.0, 2.0]), np.array([0.0, 0.0])) == 3.0


def test_odd_rows(spark, net):
    rows = [(1, None, None, "a", "b"), (2, "", "xx", "a", "b"), (2, "", "xx", "a", "b"), (None, "zlurp zlurped", "new", "a", "b"), (3, "1 2 3", "xx", None, None)]
    schema = "doc_id long, text string, lang string, row string, score string"
    docs = spark.createDataFrame(rows, schema)
    scored = toxicity.score_toxicity(docs, net).collect()
    assert sorted((row.doc_id or 0, row.toxic) for row in scored) == [(0, True), (1, False), (2, False), (2, False), (3, False)]
    assert all(0 <= row.score <= 1 for row in scored)
    assert toxicity.score_toxicity(docs.where("false"), net).isEmpty()
    labels = spark.createDataFrame([(2, 1), (None, 0), (1, None)], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(docs, labels) is None
    assert {row.score for row in toxicity.score_toxicity(docs, None).collect()} == {0.0}


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "toxic as label")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([row.predicted for row in rows if row.label == kind] for kind in (1, 0))
    assert sum(toxic) >= 0.88 * len(toxic)
    assert sum(clean) <= 0.01 * len(clean)
