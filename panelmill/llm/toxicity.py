"""Toxicity scores from a small convolutional network over words.

A word's embedding is the sum of hashed parts, the word itself and its first
four, five and six letters, so inflected forms of one stem are close. Filters
over one, two and three adjacent words each keep their highest response in the
whole text, which is how one insult counts in a text of any length. The network
is trained in numpy on the driver, on at most ``label_limit`` labelled texts,
chosen by a hash of their ids. The first component of an embedding starts from
how strongly its part goes with toxic texts, the rest at random.

Three fits, each scored on the third of the texts it has not seen, calibrate the
cuts: one for all texts, which becomes score 0.7, and one per language that has
enough labelled texts of both kinds.

Rules for odd rows: a null text counts as empty; a text without words gets the
network's base score; without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.sources.tables import read_table
from panelmill.sources.workspace import materialize, run_dir

LABEL_LIMIT = 5_000
CUT_SCORE = 0.7
BUCKETS = 1 << 17
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
STEMS = (4, 5, 6)
# Parts found in fewer labelled texts say nothing.
MIN_TEXTS = 3
EPOCHS = 4
RATE = 0.05
# Labelled texts of each kind that a language needs for a cut of its own.
MIN_CUT_TEXTS = 20
# Distinct words a task remembers, and letters it reads at a time.
HELD_WORDS = 300_000
BLOCK_LETTERS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
_GAP = re.compile(r"[\W\d_]")


def split_words(text: str) -> Iterator[list[str]]:
    """Lower-case words of a text, in blocks of bounded size."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + BLOCK_LETTERS)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text[start:end].lower())
        start = end


def word_parts(word: str) -> list[int]:
    """Buckets of a word and its stems; the last bucket stands for none."""
    parts = {crc32(part.encode()) % BUCKETS for part in (word + "$", *(word[:n] for n in STEMS))}
    return [*parts, *[BUCKETS] * (1 + len(STEMS) - len(parts))]


class WordNumbers(dict):
    """Numbers words as they come and keeps the parts of each."""

    def __init__(self):
        super().__init__()
        self.parts = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.parts.append(word_parts(word))
        return number

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class Network:
    """Weights of a fitted network, and the cuts that calibration found."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    base: np.ndarray
    cut: float = 0.0
    language_cuts: dict[str, float] | None = None

    def respond(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response over the words, at least 0, and where it begins."""
        highest, place = np.zeros(len(self.bias)), np.full(len(self.bias), -1)
        for k, (width, weights) in enumerate(self.filters.items()):
            n = len(vectors) - width + 1
            if n > 0:
                response = sum(vectors[j : j + n] @ weights[j] for j in range(width))
                own, best = slice(k * FILTERS, (k + 1) * FILTERS), response.argmax(axis=0)
                value = response[best, np.arange(FILTERS)] + self.bias[own]
                highest[own], place[own] = np.maximum(value, 0), np.where(value > 0, best, -1)
        return highest, place

    def logit(self, highest: np.ndarray) -> float:
        return float(highest @ self.weights + self.base[0])


def _association(parts: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, the signed root of the likelihood ratio between its share of toxic
    texts and that of all texts, and the number of texts that have it."""
    found = np.zeros((2, BUCKETS + 1))
    for own, label in zip(parts, toxic, strict=True):
        found[int(label), np.unique(own)] += 1
    total = found.sum(axis=0)
    expected = np.outer([1 - toxic.mean(), toxic.mean()], total)
    ratio = np.where(found > 0, found * np.log(np.maximum(found, 1) / np.maximum(expected, 1e-9)), 0).sum(axis=0)
    return np.sign(found[1] - expected[1]) * np.sqrt(np.maximum(2 * ratio, 0)), total


def train(texts: Sequence[np.ndarray], parts: np.ndarray, toxic: np.ndarray, epochs: int = EPOCHS) -> Network:
    """Fit by steps of one text each, with rates that shrink per weight (AdaGrad).

    ``texts`` holds word numbers, ``parts`` the buckets of each word.
    """
    rng = np.random.default_rng(1)
    strength, n_texts = _association([parts[text] for text in texts], toxic)
    embeddings = rng.normal(0, 0.05, (BUCKETS + 1, SIZE))
    embeddings[:, 0] = np.clip(strength, -8, 8) / 8
    usable = n_texts >= MIN_TEXTS
    usable[BUCKETS] = False
    embeddings[~usable] = 0
    filters = {width: rng.normal(0, 0.3, (width, SIZE, FILTERS)) for width in WIDTHS}
    for weights in filters.values():
        weights[:, 0] = np.abs(weights[:, 0])
    n_filters = len(WIDTHS) * FILTERS
    net = Network(embeddings, filters, np.zeros(n_filters), np.full(n_filters, 0.5), np.array([-2.0]))
    squares = {id(w): np.full(w.shape, 1e-4 if w is embeddings else 1e-6) for w in (embeddings, *filters.values(), net.bias, net.weights, net.base)}

    def step(weights: np.ndarray, at, slope) -> None:
        seen = squares[id(weights)]
        seen[at] += slope * slope
        weights[at] -= RATE * slope / np.sqrt(seen[at])

    for _ in range(epochs):
        for k in rng.permutation(len(texts)):
            buckets = parts[texts[k]]
            vectors = embeddings[buckets].sum(axis=1)
            highest, place = net.respond(vectors)
            error = 1 / (1 + np.exp(-np.clip(net.logit(highest), -30, 30))) - toxic[k]
            if abs(error) < 1e-3:
                continue
            slopes = error * net.weights * (place >= 0)
            step(net.weights, slice(None), error * highest)
            step(net.base, slice(None), error)
            step(net.bias, slice(None), slopes)
            for f in np.flatnonzero(slopes):
                weights = filters[WIDTHS[f // FILTERS]]
                for j in range(len(weights)):
                    at, own = (j, slice(None), f % FILTERS), buckets[place[f] + j]
                    to_vector = slopes[f] * weights[at]
                    step(weights, at, slopes[f] * vectors[place[f] + j])
                    step(embeddings, own[usable[own]], to_vector)
    return net


def best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors; the middle of its gap, the one nearest to 0 among equals."""
    order = np.argsort(logits)
    logits, toxic = logits[order], toxic[order]
    # Errors when the first k texts are called clean.
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    cuts = np.concatenate([[logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]])
    return float(min(cuts[errors == errors.min()], key=abs))


def fit_network(texts: Sequence[str | None], toxic: Sequence[int], langs: Sequence[str | None]) -> Network | None:
    """Train on labelled texts and calibrate the cuts; None unless both kinds occur."""
    toxic, langs = np.array(toxic, float), np.array([lang or "" for lang in langs], object)
    if len(set(toxic)) < 2:
        return None
    numbers = WordNumbers()
    words = [np.concatenate([numbers.of(block) for block in split_words(text or "")] or [np.zeros(0, np.int64)]) for text in texts]
    parts = np.array(numbers.parts or [[BUCKETS] * (1 + len(STEMS))])
    net = train(words, parts, toxic)
    fold, logits = np.arange(len(words)) % 3, np.zeros(len(words))
    for k in range(3):
        rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if len(set(toxic[rest])) < 2:
            return net
        other = train([words[i] for i in rest], parts, toxic[rest])
        logits[own] = [other.logit(other.respond(other.embeddings[parts[words[i]]].sum(axis=1))[0]) for i in own]
    net.cut, net.language_cuts = best_cut(logits, toxic), {}
    for lang in set(langs):
        own = langs == lang
        if min(toxic[own].sum(), (1 - toxic[own]).sum()) >= MIN_CUT_TEXTS:
            net.language_cuts[lang] = best_cut(logits[own], toxic[own])
    return net


def learn_toxicity(docs: DataFrame, labels: DataFrame, label_limit: int = LABEL_LIMIT) -> Network | None:
    """Fit on at most ``label_limit`` rows of ``labels`` (doc_id, toxic 0/1)."""
    sample = (
        labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(label_limit)
    )
    sample = materialize(sample, run_dir(docs.sparkSession, "toxicity"))
    rows = docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "text", "toxic").limit(label_limit).toArrow()
    return fit_network(*(rows[name].to_pylist() for name in ("text", "toxic", "lang")))


class Scorer:
    """Applies a network; remembers every word's response to each filter position."""

    def __init__(self, net: Network):
        self.net = net
        self.by_position = np.concatenate([w[j] for w in net.filters.values() for j in range(len(w))], axis=1)
        self.clear()

    def clear(self) -> None:
        self.numbers, self.known = WordNumbers(), 0
        self.responses = np.empty((1024, self.by_position.shape[1]), np.float32)

    def respond(self, words: np.ndarray) -> np.ndarray:
        """Highest response of each filter over numbered words."""
        n = len(self.numbers)
        if n > self.known:
            while n > len(self.responses):
                self.responses = np.concatenate([self.responses, np.empty_like(self.responses)])
            new = np.array(self.numbers.parts[self.known :])
            self.responses[self.known : n] = self.net.embeddings[new].sum(axis=1) @ self.by_position
            self.known = n
        rows, highest, at = self.responses[words], np.full(len(self.net.bias), -np.inf), 0
        for k, width in enumerate(self.net.filters):
            n = len(rows) - width + 1
            if n > 0:
                response = rows[:n, at : at + FILTERS]
                for j in range(1, width):
                    response = response + rows[j : j + n, at + j * FILTERS : at + (j + 1) * FILTERS]
                highest[k * FILTERS : (k + 1) * FILTERS] = response.max(axis=0)
            at += width * FILTERS
        return highest

    def logit(self, text: str) -> float:
        highest, last = np.full(len(self.net.bias), -np.inf), []
        for block in split_words(text):
            if len(self.numbers) > HELD_WORDS:
                self.clear()
            # Windows may begin in the block before.
            block = last + block
            highest = np.maximum(highest, self.respond(self.numbers.of(block)))
            last = block[-(max(WIDTHS) - 1) :]
        return self.net.logit(np.maximum(highest + self.net.bias, 0))


def _scored(net: Network, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(net)
    cuts = defaultdict(lambda: net.cut, net.language_cuts or {})
    shift = np.log(CUT_SCORE / (1 - CUT_SCORE)) - net.cut
    for batch in batches:
        logits = np.array([scorer.logit(text or "") for text in batch["text"].to_pylist()])
        own_cuts = np.array([cuts[lang or ""] for lang in batch["lang"].to_pylist()])
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(1 / (1 + np.exp(-np.clip(logits + shift, -500, 500)))), pa.array(logits >= own_cuts)],
            names=["row", "score", "toxic"],
        )


def score_toxicity(docs: DataFrame, net: Network | None) -> DataFrame:
    """Per document its ``doc_id``, ``score`` from 0 to 1, and ``toxic``, the verdict by the cut of its language."""
    if net is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(False).alias("toxic"))
    rows = docs.select(F.col("doc_id").alias("row"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    scored = rows.mapInArrow(partial(_scored, net), f"row {rows.schema['row'].dataType.simpleString()}, score double, toxic boolean")
    return scored.withColumnRenamed("row", "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents. A third of the documents, by a checksum of the id, is
    never learned from, so their scores show how the network does on new texts."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"), "toxic"
    )
