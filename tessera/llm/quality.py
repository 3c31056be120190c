"""Document quality by Bradley-Terry ranking.

Of two labelled documents, the good one is preferred. The model learns a score
for which the chance of being preferred is the logistic function of the
difference in scores, that is, logistic loss on feature differences. The line
between good and bad is the quantile of the scores that matches the share of
bad documents among the labelled ones.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

FEATURES = ("log_bytes", "log_words", "capitals", "digits", "symbols", "exclamations", "bars", "stops",
            "word_length", "distinct_words", "repeated_neighbours", "distinct_lines",
            "line_length", "any_symbols", "any_bars", "any_exclamations", "any_repeats")
UNIT = 1 << 10           # parts of a standard deviation to which features are summed
WEIGHT_UNIT = 1 << 20    # parts of one to which weights count in the sums
STEPS = 32               # scores are told apart to this part of one while learning


def text_features(text: str) -> list[float]:
    """Measures of form, none of which depends on single words; 0s for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = np.bincount(np.frombuffer(data, "u1"), minlength=256)
    size, letters = len(data), n[65:91].sum() + n[97:123].sum() + n[128:].sum() / 2
    marks = n[33:48].sum() + n[58:65].sum() + n[91:97].sum() + n[123:127].sum()
    stops, bars, shouts = n[[44, 46]].sum(), n[124], n[33]
    lines = text.split("\n")
    repeats = sum(map(eq, words, words[1:]))
    symbols = marks - stops - bars - shouts
    return [np.log1p(size), np.log1p(len(words)), n[65:91].sum() / max(letters, 1), n[48:58].sum() / size,
            symbols / size, shouts / size, bars / len(words), stops / len(words),
            min(letters / len(words), 20.0), len(set(words)) / len(words), repeats / len(words),
            len(set(lines)) / len(lines), np.log1p(size / len(lines)), np.log1p(symbols), np.log1p(bars), np.log1p(shouts), np.log1p(repeats)]


class QualityModel:
    """A linear score; 0.5 marks the quantile that separates good from bad."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, line: float):
        self.mean, self.scale, self.weights, self.line = mean, scale, weights, line

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -6, 6)

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.line, -30, 30)))


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))


def _cells(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds up the rows of ``sums`` that share a key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(sums[order], starts)


def _sums_by_score(rows: DataFrame, model: QualityModel) -> list[tuple[np.ndarray, ...]]:
    """For the bad and for the good documents, by score in steps of 1 / STEPS: their
    number, mean score, summed features and summed products of two features.

    All sums are of whole numbers, so they don't depend on the order of the rows.
    """
    weights = np.rint(model.weights * WEIGHT_UNIT).astype("int64")
    left, right = np.triu_indices(len(weights) + 1)

    def add(batches):
        keys, sums = np.empty(0, "int64"), np.empty((0, len(left)), "int64")
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.rint(model.scaled(_matrix(batch.column("features"))) * UNIT).astype("int64")
            one = np.column_stack([np.ones(len(x), "int64"), x])
            cell = (x @ weights) // (UNIT * WEIGHT_UNIT // STEPS)
            keys, sums = _cells(np.append(keys, 2 * cell + batch.column("label").to_numpy()),
                                np.concatenate([sums, one[:, left] * one[:, right]]))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(sums), pa.list_(pa.int64()))], ["cell", "sums"])

    def total(part: pa.Table) -> pa.Table:
        sums = part["sums"].combine_chunks().flatten().to_numpy().reshape(-1, len(left))
        keys, sums = _cells(part["cell"].to_numpy(), sums)
        return pa.table({"cell": keys, "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    found = sorted(rows.mapInArrow(add, "cell long, sums array<long>").groupBy(F.pmod("cell", F.lit(16)))
                   .applyInArrow(total, "cell long, sums array<long>").collect())
    cells, packed = np.array([r["cell"] for r in found]), np.array([r["sums"] for r in found], float)
    sums = np.zeros((len(found), len(weights) + 1, len(weights) + 1))
    sums[:, left, right] = sums[:, right, left] = packed
    out = []
    for label in (0, 1):
        own = sums[cells % 2 == label]
        n, x = own[:, 0, 0], own[:, 0, 1:] / UNIT
        out.append((n, x @ (weights / WEIGHT_UNIT) / n, x, own[:, 1:, 1:] / UNIT ** 2))
    return out


def _compare(rows: DataFrame, model: QualityModel, penalty: float) -> tuple[float, np.ndarray, np.ndarray]:
    """The mean loss over all pairs of a good and a bad document, its gradient and its curvature."""
    (bad, bad_score, bad_x, bad_xx), (good, good_score, good_x, good_xx) = _sums_by_score(rows, model)
    lead = bad_score[None, :] - good_score[:, None]
    p = 1 / (1 + np.exp(-np.clip(lead, -500, 500)))  # chance that the bad one is preferred
    q, pairs, w = p * (1 - p), good.sum() * bad.sum(), model.weights
    loss = good @ np.logaddexp(0, lead) @ bad / pairs + penalty / 2 * w @ w
    gradient = ((good @ p) @ bad_x - (p @ bad) @ good_x) / pairs + penalty * w
    crossed = good_x.T @ q @ bad_x
    curvature = (np.tensordot(q @ bad, good_xx, 1) + np.tensordot(good @ q, bad_xx, 1) - crossed - crossed.T) / pairs
    return loss, gradient, curvature + penalty * np.eye(len(w))


def dividing_line(scores: DataFrame, below: int) -> float:
    """A value between the ``below`` smallest of all scores and the others, nearer
    to the larger side. Each pass narrows the range a thousandfold, down to one value."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    total, before = scores.count(), 0
    while low < high:
        cell = F.floor((F.col("score") - low) / (high - low) * 1000)
        for row in (scores.where(F.col("score").between(low, high)).groupBy(cell.alias("cell"))
                    .agg(F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high"))
                    .orderBy("cell").collect()):
            if before + row["n"] >= below:
                low, high = row["low"], row["high"]
                break
            before += row["n"]
    held, above = scores.agg(F.count_if(F.col("score") <= low), F.min(F.when(F.col("score") > low, F.col("score")))).first()
    return low if held > below or above is None else low + (above - low) * (1 - below / total)


def fit_preferences(rows: DataFrame, rounds: int = 40, penalty: float = 1e-4) -> QualityModel:
    """Learns from every pair of a good (``label`` 1) and a bad (0) document in
    ``rows`` (``features``, ``label``). Without documents of both classes every score is 0.5.

    What a document adds to the loss depends on its score and the other class's
    scores only. So each round reads the rows once and adds them up by score,
    and the pairs are those of the sums, however many documents there are.
    """
    width = len(FEATURES)
    value = [F.col("features")[i].cast("decimal(18,9)") for i in range(width)]  # exact sums in any order
    good, bad, sums, squares = rows.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0), F.array(*map(F.sum, value)),
        F.array(*(F.sum(v * v) for v in value))).first()
    if not good or not bad:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean = np.array(sums, float) / (good + bad)
    scale = np.sqrt(np.maximum(np.array(squares, float) / (good + bad) - mean ** 2, 0)) + 1e-6
    model, least, step = QualityModel(mean, scale, np.zeros(width), 0.0), np.inf, np.zeros(width)
    at = model.weights
    for _ in range(rounds):  # Newton's method; a step that leads uphill is halved
        loss, gradient, curvature = _compare(rows, model, penalty)
        if loss <= least:
            at, least, step = model.weights, loss, np.linalg.solve(curvature, gradient)
        else:
            step = step / 2
        if np.abs(step).max() < 1e-3:
            break
        model = QualityModel(mean, scale, at - step, 0.0)

    def score(batches, model=QualityModel(mean, scale, at, 0.0)):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(_matrix(batch.column("features"))))], ["score"])

    return QualityModel(mean, scale, at, dividing_line(stored(rows.mapInArrow(score, "score double"), "scores"), bad))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fits the model on all documents that ``labels`` (``doc_id``, ``quality``) marks.

    An id labelled twice takes its larger label, and texts that share an id count
    as one document; rows without id or label take no part. Texts stay where they
    are, only their features are exchanged and stored.
    """
    def measure(batches):
        for batch in batches:
            rows = [text_features(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "features"])

    measured = (docs.where(F.col("doc_id").isNotNull())
                .selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
                .mapInArrow(measure, "doc_id long, features array<double>")
                .groupBy("doc_id").agg(F.max("features").alias("features")))
    marks = (labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
             .agg(F.max(F.col("quality").cast("int")).alias("label")).where(F.col("label").isin(0, 1)))
    return fit_preferences(stored(measured.join(marks, "doc_id").select("features", "label"), "features"))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document. NULL texts count as empty,
    which have a score like any other. Only ``doc_id`` and ``text`` are read."""
    def score(batches):
        for batch in batches:
            features = np.array([text_features(t) for t in batch.column("text").to_pylist()], float)
            scores = model.score(features.reshape(batch.num_rows, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return (docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
            .mapInArrow(score, "doc_id long, score double"))
