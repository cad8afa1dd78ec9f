"""Quality rules, personal data and licence notices.

All texts, numbers and credentials here are made up for the test.
"""

import random
import re
import time
from collections import Counter
from importlib import resources

from panelmill.llm import licences, personal_data, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
    )


def test_measures_equal_brute_force(text_table):
    rng = random.Random(2)
    texts = [None, "", "\n\n", "a", "a b", "a a a a", "x\ny\nx\n x", "é # <b>", *(
        "".join(rng.choices(["a ", "b ", "c\n", "é", "#", "\t", "$ "], k=rng.randint(1, 60))) for _ in range(200)
    ), "long text " * 30_000]
    rows = quality.measure_texts(text_table(enumerate(texts)).select("doc_id", "text"), [0.0] * 64).collect()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(texts[row.doc_id])


def test_verdict_holds_on_unseen_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    seen = labels.where("doc_id % 4 <> 0")
    rows = quality.judge_documents(docs, seen).join(labels.where("doc_id % 4 = 0"), "doc_id").where("not base_failed").collect()
    good, bad = ([row.kept for row in rows if row.quality == q] for q in (1, 0))
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.7 * len(bad)


def test_without_labels_only_simple_rules_apply(spark, text_table):
    docs = text_table([(1, " ".join(f"w{k}" for k in range(60))), (2, "too short"), (3, None), (None, "short")])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {(row.doc_id, row.kept) for row in quality.judge_documents(docs, labels).collect()} == {
        (1, True), (2, False), (3, False), (None, False)
    }
    assert quality.judge_documents(text_table([]), labels).isEmpty()


def test_each_row_is_kept_or_dropped_by_itself(spark, text_table, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good = " ".join(f"w{k}" for k in range(60))
    docs = text_table([(None, good), (None, "too short"), (7, good), (7, "too short"), (7, good)])
    kept = quality.drop_low_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(7, good, "kept"), (7, good, "kept"), (None, good, "kept")]


def base_spans(text):
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == "ip":
            return all(int(part) <= 255 for part in match.split("."))
        if kind == "card":
            doubled = (int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [
        (m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(KINDS.items())
        for m in re.finditer(pattern, text or "") if valid(kind, m.group())
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_base_spans_equal_brute_force(text_table):
    parts = ["a", "Z", "22", "555", "4111111111111111", "-", " ", ".", "@", "@x.com", "+", "(", ")", "_", "é", "😀", "1.2.3.4", "256", "%", "0"]
    rng = random.Random(3)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)), "1 " * 20_000]
    rows = personal_data.find_personal_data(text_table(enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        if row.doc_id < len(texts) - 1:
            assert [(s.start, s.end, s.kind) for s in row.base_spans] == base_spans(texts[row.doc_id])
        assert {tuple(s) for s in row.base_spans} <= {tuple(s) for s in row.spans}


def test_votes_find_credentials_and_masking_cuts_them(spark, text_table):
    secret = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"
    rows = [(k, f'set token = "{secret}" here') for k in range(20)]
    rows += [(100 + k, f"see some-long-page-name-{k}00 now") for k in range(20)] + [(200, "mail to ann@example.org now"), (201, "nothing")]
    docs = text_table(rows)
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(spark, docs, "").collect()}
    assert masked[0] == 'set token = "<secret>" here'
    assert masked[100] == dict(rows)[100] and masked[201] == "nothing"
    assert masked[200] == "mail to <email> now"


def test_plain_and_dotted_numbers_are_voted_on(spark, text_table):
    personal = {
        "Phone: 5551234567": "Phone: <number>", "call 555.123.4567 today": "call <number> today",
        "account number 12345678": "account number <number>", "SSN 123456789": "SSN <number>",
        "Phone: (555) 123-4567": "Phone: <number>",
    }
    other = ["in 2019 we sold 300 pieces", "see page 1234 of it", "about 123.45 metres", "all 123.456.789 of them", "on 2020.12.31 then"]
    texts = [*personal, *other] * 4
    rows = personal_data.mask_personal_data(spark, text_table(enumerate(texts)), "").collect()
    assert {texts[row.doc_id]: row.text for row in rows} == personal | {text: text for text in other}


def test_other_columns_keep_their_values(spark):
    names = ["doc_id", "text", "body", "base", "spans", "base_spans", "row", "candidates", "found_ip", "has_digit_or_at"]
    rows = [(1, "mail ann@example.org", *names[2:]), (2, None, *names[2:])]
    docs = spark.createDataFrame(rows, ", ".join(f"{c} string" if k else "doc_id long" for k, c in enumerate(names)))
    assert sorted(map(tuple, personal_data.mask_personal_data(spark, docs, "").collect())) == [(1, "mail <email>", *names[2:]), (2, None, *names[2:])]
    found = personal_data.find_personal_data(docs).where("doc_id = 1").first()
    assert (found["body"], found["row"], len(found["spans"])) == ("body", "row", 1)
    assert personal_data.mask_personal_data(spark, docs.where("false"), "").isEmpty()


def test_reliable_labelers_are_recognised():
    # Two labelers that agree and one that votes at random.
    patterns = {(1, 1, 1): 40, (1, 1, -1): 40, (-1, -1, 1): 50, (-1, -1, -1): 50}
    posterior, tables = personal_data.estimate_reliabilities(patterns)
    assert posterior[1, 1, -1] > 0.95 and posterior[-1, -1, 1] < 0.05
    assert tables[0][1][0] > 0.9 > 0.6 > tables[2][1][0]


def test_licence_notices(text_table):
    mit = licences.TEMPLATES["MIT"][2]
    broken = "\n".join(mit[k : k + 300] for k in range(0, len(mit), 300))
    texts = {
        1: "prose\nLicensed under the Apache License, Version 2.0.", 2: f"intro text\n{broken}\nmore prose follows here",
        3: "a license to use the version of the text", 4: None, 5: "", 6: "LICENSED under CC-BY-NC 4.0!",
    }
    rows = licences.find_licences(text_table([*texts.items(), (5, "")])).collect()
    found = {row.doc_id: [(n.licence, n.line) for n in row.notices] for row in rows}
    assert len(rows) == 7
    assert found == {1: [("Apache-2.0", 1)], 2: [("MIT", 1)], 3: [], 4: [], 5: [], 6: [("CC-BY-NC-4.0", 0)]}


def test_licence_notices_within_a_line():
    matcher = licences.LicenceMatcher(licences.TEMPLATES, licences.LIKENESS)
    apache = "Licensed under the Apache License, Version 2.0."
    prose = "This project is maintained by volunteers."
    assert matcher.find(f"{prose}\n{prose} {apache} See the contributing guide for details.") == [("Apache-2.0", 1.0, 1)]
    whole = f"MIT License Copyright (c) 2020 Ann Example {licences.TEMPLATES['MIT'][2]} THE SOFTWARE IS PROVIDED AS IS, " + (
        "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, "
        "FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."
    )
    assert matcher.find(whole) == [("MIT", 1.0, 0)]
    assert [n for n, *_ in matcher.find(f"{prose} {apache} Released under the MIT License. {prose}")] == ["Apache-2.0", "MIT"]


def test_each_licence_is_found_under_its_own_name():
    templates = licences.all_templates()
    matcher = licences.LicenceMatcher(templates, licences.LIKENESS)
    for name, texts in templates.items():
        for text in texts:
            assert [n for n, *_ in matcher.find(f"Some words before.\n{text}\nSome words after.")] == [name]
    for licence, version, name in [
        ("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"), ("Lesser General", "3", "LGPL-3.0"),
    ]:
        header = f"""This program is free software; you can redistribute it and/or modify
            it under the terms of the GNU {licence} Public License as published by
            the Free Software Foundation; either version {version} of the License, or
            (at your option) any later version."""
        assert [n for n, *_ in matcher.find(header)] == [name]
    bsd = (resources.files("panelmill.llm") / licences.TEXTS / "BSD-3-Clause.txt").read_text("utf-8")
    assert [n for n, *_ in matcher.find(bsd.replace("copyright holder nor", "Example Institute nor"))] == ["BSD-3-Clause"]
