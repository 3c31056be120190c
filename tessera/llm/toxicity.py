"""Toxic documents, learned from document labels by multiple-instance learning.

A document is a bag of sentences. Each sentence has a probability of being
toxic, and the document is toxic if at least one sentence is: the noisy-or of
the sentences. Only documents carry labels, yet training the noisy-or on them
gives sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.common import labelled_sample

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5, 6)     # lengths of the word beginnings used beside whole words
MAX_WORDS_KEPT = 200_000
THRESHOLD = 0.5


def word_features(word: str) -> list[str]:
    """The word and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


class SentenceModel:
    """Sentence weights; a sentence without any learned feature has probability 0."""

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights
        self._words: dict[str, float] = {}

    def __getstate__(self):
        return self.bias, self.weights

    def __setstate__(self, state):
        self.__init__(*state)

    def _weight(self, word: str) -> float:
        """The summed weights of a word's features, or 0 if it has none."""
        if len(self._words) >= MAX_WORDS_KEPT:
            self._words.clear()
        found = [self.weights[f] for f in word_features(word) if f in self.weights]
        self._words[word] = out = sum(found) or (1e-9 if found else 0.0)
        return out

    def sentences(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Start, end and probability of each sentence that has a learned feature."""
        known, weight = self._words, self._weight
        for match in SENTENCE.finditer(text):
            values = [known[w] if w in known else weight(w) for w in set(WORD.findall(match[0].lower()))]
            if any(values):
                z = max(-500.0, min(500.0, self.bias + sum(values)))
                yield match.start(), match.end(), 1 / (1 + float(np.exp(-z)))

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and the sentences that are toxic by themselves."""
        clean, offending = 1.0, []
        for start, end, p in self.sentences(text):
            clean *= 1 - p
            if p >= THRESHOLD:
                offending.append((start, end, p))
        return 1 - clean, offending


def fit_sentences(texts: list[str], labels: list[int], min_documents: int = 3, min_deviation: float = 5.0,
                  min_ratio: float = 4.0, rounds: int = 300, penalty: float = 1e-4) -> SentenceModel:
    """Trains the noisy-or by gradient descent on documents with labels 0 and 1.

    Features are those in at least ``min_documents`` toxic texts, which hold them
    ``min_ratio`` times as often as clean ones do, and more often by ``min_deviation``
    standard errors. Without documents of both classes every score is 0.
    """
    y = np.array(labels, bool)
    if y.all() or not y.any():
        return SentenceModel(0.0, {})
    held = lambda text: {f for w in set(WORD.findall(text.lower())) for f in word_features(w)}
    toxic, clean = int(y.sum()), int((~y).sum())
    in_toxic: Counter = Counter()
    for text in (t for t, label in zip(texts, y) if label):
        in_toxic.update(held(text))
    in_toxic = {f: n for f, n in in_toxic.items() if n >= min_documents}
    in_clean: Counter = Counter()
    for text in (t for t, label in zip(texts, y) if not label):
        in_clean.update(held(text) & in_toxic.keys())
    vocabulary: dict[str, int] = {}
    for feature, n in in_toxic.items():
        other = in_clean[feature]
        share = (n + other) / len(y)
        error = np.sqrt(max(share * (1 - share), 1e-9) * (1 / toxic + 1 / clean))
        if n / toxic >= max(min_ratio * other / clean, other / clean + min_deviation * error):
            vocabulary[feature] = len(vocabulary)
    bags, instances, features = [], [], []
    for bag, text in enumerate(texts):
        for match in SENTENCE.finditer(text):
            found = [vocabulary[f] for w in set(WORD.findall(match[0].lower()))
                     for f in word_features(w) if f in vocabulary]
            if found:
                instances += [len(bags)] * len(found)
                features += found
                bags.append(bag)
    if not bags:
        return SentenceModel(0.0, {})
    bags, instances, features = map(np.array, (bags, instances, features))
    w, bias = np.zeros(len(vocabulary)), -1.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        z = bias + np.bincount(instances, w[features], len(bags))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean_bag = np.exp(np.bincount(bags, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        toxic_bag = np.maximum(1 - clean_bag, 1e-9)
        slope = np.where(y[bags], -p * (clean_bag / toxic_bag)[bags], p)  # of the log loss, for each sentence
        gradient = np.append(np.bincount(features, slope[instances], len(w)) / len(y) + penalty * w,
                             slope.sum() / len(y))
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        change = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        w, bias = w - change[:-1], bias - change[-1]
    return SentenceModel(float(bias), {f: float(w[i]) for f, i in vocabulary.items()})


def train_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 4_000) -> SentenceModel:
    """Fits the model on at most ``max_documents`` of the documents that ``labels``
    (``doc_id``, ``toxic``) marks; rows without a label take no part."""
    rows = labelled_sample(docs, labels, "toxic", max_documents).toPandas()
    return fit_sentences(rows["text"].tolist(), rows["label"].tolist())


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``offending``, the start, end and probability
    of each toxic sentence, for every document.

    NULL and empty texts score 0. Repeated rows give repeated results; only
    ``doc_id`` and ``text`` are read.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def score(batches):
        for batch in batches:
            scores, offending = zip(*(model.score(t) for t in batch.column("text").to_pylist())) \
                if batch.num_rows else ((), ())
            rows = [[{"start": a, "end": b, "score": p} for a, b, p in found] for found in offending]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()),
                                              pa.array(rows, spans)], ["doc_id", "score", "offending"])

    return (docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
            .mapInArrow(score, "doc_id long, score double, "
                               "offending array<struct<start: int, end: int, score: double>>"))


def drop_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The documents that score under 0.5, with all their columns."""
    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([model.score(t or "")[0] < THRESHOLD for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
