"""Near duplicates, repeated passages and embeddings against brute force."""

import random
import re

import numpy as np
import pytest

from panelmill.llm import near_duplicates, repeats, vector_dedup
from panelmill.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, pairs):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def made_texts():
    """Texts made for the test: copies, near copies, shared passages, runs, short and odd ones."""
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choices(words, k=rng.randint(30, 200)) for _ in range(40)]
    texts = [" ".join(b) for b in base] + [" ".join(b) for b in base[:5]]
    for b in base[:25]:
        for _ in range(3):
            near = list(b)
            for _ in range(rng.randint(1, 4)):
                near[rng.randrange(len(near))] = "changed"
            texts.append("  ".join(near))
    passage = " ".join(words[:25])
    texts += [f"{' '.join(rng.choices(words, k=9))}\n{passage} {' '.join(rng.choices(words, k=9))}" for _ in range(12)]
    texts += ["run " * 70, "run " * 45 + "end", "a b " * 40, "one two", "one two", "one", "", " \n", None, None]
    return list(enumerate(texts, 1))


def test_near_duplicates_equal_brute_force(text_table):
    rows = made_texts()
    sets = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = components(sets, pairs)
    found = {row.doc_id: row for row in near_duplicates.near_duplicate_classes(text_table(rows)).collect()}
    assert len(found) == len(rows)
    for i in sets:
        assert (found[i].class_id, found[i].n_links) == (label[i], sum(i in pair for pair in pairs))
        assert found[i].kept == (label[i] == i)


def test_large_groups_are_compared_in_parts(text_table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_TEXTS", 4)
    test_near_duplicates_equal_brute_force(text_table)


def test_links_count_once_if_a_part_has_no_text(text_table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_WORDS", 400)
    rows = []
    for k in range(0, 24, 2):
        words = [f"w{k}x{n}" for n in range(300)]
        rows += [(k, " ".join(words)), (k + 1, " ".join([*words, "end"]))]
    found = near_duplicates.near_duplicate_classes(text_table(rows)).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in found} == {k: (k - k % 2, 1) for k in range(24)}


def test_repeats_equal_brute_force(spark, text_table):
    rows = made_texts()
    seen, expected = set(), {}
    for i, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    docs = text_table(rows)
    found = {row.row.doc_id: (row.words, row.removed, row.kept_text) for row in repeats.cut_repeats(docs, single_space=True).collect()}
    assert found == expected
    kept = repeats.drop_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    whole = dict(rows)
    for row in kept.collect():
        assert row.n_words == "kept"
        if expected[row.doc_id][1] == 0:
            assert row.text == whole[row.doc_id]


@pytest.mark.parametrize("reach", [1, 40])
def test_components_of_chains(spark, reach):
    pairs = [(k, k + 1) for k in range(0, reach)] + [(100, 90), (90, 95), (7, 7)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    label = components({n for p in pairs[:-1] for n in p}, pairs[:-1])
    assert {row.node: row.component for row in found} == label


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "TILE_ROWS", 50)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 24))
    x[100:200] = x[:100] + rng.normal(size=(100, 24)) * rng.uniform(0, 0.6, (100, 1))
    x[200:230] = x[0]
    x[230:240] = 2 * x[1]
    x = x.astype(np.float32)
    odd = [(900, None), (901, [0.0] * 24), (902, [None] * 24), (903, [float("nan")] * 24), (904, [1.0, 2.0]), (905, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    pairs = [(a, b) for a, b in zip(*np.nonzero(linked), strict=True) if a < b]
    label = components(range(300), pairs)
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = (row.vec_id, 0) if row.vec_id >= 900 else (label[row.vec_id], linked[row.vec_id].sum() - 1)
        assert (row.class_id, row.n_links) == expected


def test_vectors_of_each_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.1]), (6, [1.0, 0.0])]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {row.vec_id: (row.class_id, row.n_links) for row in found} == {
        1: (1, 1), 2: (1, 1), 3: (3, 0), 4: (4, 2), 5: (4, 2), 6: (4, 2)
    }


def test_empty_tables(spark, text_table):
    empty = text_table([])
    assert near_duplicates.near_duplicate_classes(empty).isEmpty()
    assert repeats.cut_repeats(empty).isEmpty()
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()
