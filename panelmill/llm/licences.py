"""Licence notices in texts.

Texts are compared with licence templates. Both are reduced to lower case
words; their likeness is the Dice coefficient of the sets of word pairs. What
is compared is every stretch of a text, wherever it starts and ends, so a notice
is found in the middle of a paragraph as well as broken into lines. Stretches
too long or with too few of a template's pairs to reach the threshold are left
out. Where stretches overlap, the closest one counts.

Rules for odd rows: a null text counts as empty and has no notice; every row
gives one row, repeated or not, whatever its doc_id.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from importlib import resources
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.sources.tables import read_table

LIKENESS = 0.8
# Usual notices and file headers, by SPDX identifier; whole licences lie in licence_texts.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The "
        "above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
    ],
    "LGPL-2.0": [
        "This work is licensed under the GNU Library General Public License, version 2.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
        "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
        "your option) any later version.",
    ],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Licensed under the BSD 2-Clause License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License, Version 2.0.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0.", "Licensed under CC0 1.0 Universal."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
TEXTS = "licence_texts"
_WORD = re.compile(r"\w+")


def all_templates() -> dict[str, list[str]]:
    """The notices and, where it is at hand, the whole text of each licence."""
    folder = resources.files("panelmill.llm") / TEXTS
    whole = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in folder.iterdir()}
    return {name: [*notices, *([whole[name]] if name in whole else [])] for name, notices in TEMPLATES.items()}


def word_pairs(text: str) -> list[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return list(zip(words, words[1:], strict=False))


class LicenceMatcher:
    """Finds the stretches of a text that are most like a template."""

    def __init__(self, templates: dict[str, list[str]], likeness: float):
        self.likeness = likeness
        # Name, set of pairs, how many of them a close stretch has at least, and how many pairs it spans at most.
        self.templates: list[tuple[str, set[tuple[str, str]], int, int]] = []
        for name, texts in templates.items():
            for pairs in map(word_pairs, texts):
                least = math.ceil(likeness / (2 - likeness) * len(set(pairs)) - 1e-9)
                self.templates.append((name, set(pairs), least, int((2 / likeness - 1) * len(pairs) + 1e-9)))
        self.known = set().union(*(pairs for _, pairs, _, _ in self.templates))

    def find(self, text: str) -> list[tuple[str, float, int]]:
        """Licences of a text with the likeness and first line of their closest notice."""
        pairs = word_pairs(text)
        shared = self.known.intersection(pairs)
        near = [t for t in self.templates if len(shared) >= t[2] and len(shared & t[1]) >= t[2] > 0]
        if not near:
            return []
        last: dict[tuple[str, str], int] = {}
        before = np.empty(len(pairs), np.int64)  # where the same pair stood last
        for k, pair in enumerate(pairs):
            before[k] = last.get(pair, -1)
            last[pair] = k
        stretches = [
            (-score, start - end, start, end, name)
            for name, own, least, reach in near
            for score, start, end in self._stretches(np.array([p in own for p in pairs]), before, len(own), least, reach)
        ]
        free = np.ones(len(pairs), bool)
        best: dict[str, tuple[float, int]] = {}
        for score, _, start, end, name in sorted(stretches):
            if free[start:end].all():
                free[start:end] = False
                best.setdefault(name, (-score, start))
        return sorted((name, score, _line_of_word(text.lower(), start)) for name, (score, start) in best.items())

    def _stretches(self, hit: np.ndarray, before: np.ndarray, size: int, least: int, reach: int) -> Iterator[tuple[float, int, int]]:
        """The closest stretch from each start, if it is close enough."""
        hits = np.flatnonzero(hit)
        starts = hits[: max(0, len(hits) - least + 1)]
        for start in starts[hits[least - 1 :] - starts < reach].tolist():
            fresh = before[start : start + reach] < start
            score = 2 * np.cumsum(fresh & hit[start : start + reach]) / (np.cumsum(fresh) + size)
            end = int(score.argmax())
            if score[end] >= self.likeness:
                yield float(score[end]), start, start + end + 1


def _line_of_word(text: str, number: int) -> int:
    return text.count("\n", 0, next(islice(_WORD.finditer(text), number, None)).start())


def _scan(templates: dict[str, list[str]], likeness: float):
    found = pa.list_(pa.struct([("licence", pa.string()), ("likeness", pa.float64()), ("line", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(templates, likeness)
        for batch in batches:
            rows = [
                [{"licence": n, "likeness": s, "line": k} for n, s, k in matcher.find(text.as_py() or "")] for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, found)], ["doc_id", "notices"])

    return run


def find_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None, likeness: float = LIKENESS) -> DataFrame:
    """Licence notices of every text: doc_id and ``notices`` (licence, likeness, line from 0).

    Without ``templates``, all that the library knows are used.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan(templates or all_templates(), likeness), "doc_id long, notices array<struct<licence:string,likeness:double,line:int>>"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names, with the likeness of the closest notice."""
    return find_licences(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("notices.licence", ",").alias("licences"),
        F.array_max("notices.likeness").alias("likeness"),
    )
