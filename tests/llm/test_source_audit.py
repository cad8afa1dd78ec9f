"""Comparison of sources by their vocabulary, against plain Python on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from panelmill.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
COLUMNS = "doc_id long, text string, lang string, source string, n string, term string"


def brute_force(rows, top=200):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        sources = {s: c for (own, s), c in groups.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != s}
            terms = {t: (p[s][t] - q[t]) ** 2 // q[t] for t in kept if sources[s][t] and p[s][t] > q[t]}
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(4)
    words = ["Apple", "apple", "ÄPFEL", "äpfel", "x1y", "don't", "a_b", "日本", "z\x7fz", "\x00", "😀", "É", "1", *(f"w{c}" for c in "abcdefgh")]
    rows = [
        (k, " ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), "n", "t")
        for k in range(120)
    ]
    return rows + rows[:5] + [
        (200, None, "en", "a", "n", "t"), (201, "", "en", "only empty", "n", "t"), (202, "rare words", "xx", "a", "n", "t"), (203, None, "xx", "b", "n", "t"),
        (None, "apple " * 50_000, "en", "b", "n", "t"),
    ]


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, COLUMNS)
    expected = brute_force(rows)
    assert sorted(map(tuple, source_audit.compare_sources(docs).collect())) == expected
    monkeypatch.setattr(source_audit, "BLOCK_ROWS", 7)
    assert sorted(map(tuple, source_audit.compare_sources(docs).collect())) == expected
    few = [row for row in map(tuple, source_audit.compare_sources(docs, top_terms=2).collect()) if row[2] == "term"]
    assert sorted(few) == [row for row in expected if row[2] == "term" and row[5] <= 2]


def test_counts_handed_on_early_add_up(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "source": ["a", "b", "a"], "text": [b"A b", b"c", b"a a"]})
    monkeypatch.setattr(source_audit, "HELD_TERMS", 1)
    found = Counter()
    for part in source_audit._counted(iter([batch])):
        for row in part.to_pylist():
            found[row["source"], row["term"]] += row["n"] * 10 + row["docs"]
    assert found == {("a", None): 0, ("b", None): 0, ("a", b"a"): 32, ("a", b"b"): 11, ("b", b"c"): 11}


def test_tables_without_kept_terms(spark):
    assert source_audit.compare_sources(spark.createDataFrame([], COLUMNS)).isEmpty()
    # Two languages without kept terms: their sources still compare, at distance 0.
    rows = [(1, "one", "en", "a", "", ""), (2, "two", "en", "b", "", "")]
    assert sorted(map(tuple, source_audit.compare_sources(spark.createDataFrame(rows, COLUMNS)).collect())) == brute_force(rows)


def test_given_documents(small_docs):
    rows = small_docs.select("doc_id", "text", "lang", "source").collect()
    assert sorted(map(tuple, source_audit.compare_sources(small_docs).collect())) == brute_force(rows)
