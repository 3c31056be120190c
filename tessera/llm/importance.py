"""Importance resampling: draws the documents that look most like target texts.

Words and word pairs fall into hash buckets. A bucket's gain compares how often
the target texts and the documents use it, as a whole number on a log scale. A
document's weight is its mean gain, summed bit by bit: its bucket counts become
bit planes (plane i has a bit for each bucket whose count has bit i), and so do
the gains, apart for each sign. The set bits that two planes share count with
the product of the planes' powers of two, so the sum is exact.

Adding random noise of the right shape to the weights and taking the highest
is the same as drawing documents in proportion to their likeness.
"""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.operators.windows import prefix_sum

BATCH_DOCS = 64
# Words are runs of letters, digits and characters outside ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def feature_buckets(text: str | None, buckets: int) -> tuple[int, list[int]]:
    """The number of words of a text, and the bucket of each word and word pair."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = [crc32(b" " + word, before) for before, word in zip(single, words[1:])]  # goes on from the first word
    return len(words), [h % buckets for h in single + pairs]


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, "int64")
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(np.array(feature_buckets(text.as_py(), buckets)[1], "int64"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, "int64")
    for bucket, n in rows.collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """floor(1000 ln) of how much more frequent each bucket is in the targets, smoothed by one."""
    buckets, s_all, t_all = len(documents), float(documents.sum()), float(targets.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(documents.astype(float).tolist(), targets.astype(float).tolist())], "int64")


def bit_planes(numbers: np.ndarray) -> list[np.ndarray]:
    """For each bit of non-negative ``numbers``, which of them have it, as 64-bit words along the last axis."""
    padded = np.pad(numbers, [(0, 0)] * (numbers.ndim - 1) + [(0, -numbers.shape[-1] % 64)])
    return [np.packbits((padded >> bit) & 1, axis=-1).view("uint64")
            for bit in range(int(numbers.max(initial=0)).bit_length())]


def summed_gains(counts: np.ndarray, gain_planes: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """The sum of count times gain over the buckets of each row of ``counts``."""
    total = np.zeros(len(counts), "int64")
    for i, plane in enumerate(bit_planes(counts)):
        for sign, j, gains in gain_planes:
            total += sign * (np.bitwise_count(plane & gains).sum(axis=-1, dtype="int64") << (i + j))
    return total


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; see :func:`draw_like_targets`."""
    buckets = len(gains)
    gain_planes = [(sign, j, plane) for sign in (1, -1)
                   for j, plane in enumerate(bit_planes(np.maximum(sign * gains, 0)))]

    def weigh(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(start, BATCH_DOCS)
                found = [feature_buckets(text.as_py(), buckets) for text in part.column("text")]
                counts = np.stack([np.bincount(np.array(b, "int64"), minlength=buckets) for _, b in found])
                sizes = np.array([len(b) for _, b in found], "int64")
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([words for words, _ in found], pa.int64()), pa.array(sizes),
                     pa.array(summed_gains(counts, gain_planes) // np.maximum(sizes, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def draw_like_targets(docs: DataFrame, targets: DataFrame, percent: int = 25, min_words: int = 20,
                      buckets: int = 10_000, salt: str = "7") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document.

    Draws ``percent`` of the documents with at least ``min_words`` words, by
    highest ``score`` (weight plus noise from a hash of ``<salt>:<doc_id>``),
    ties to the smaller id; ``rank`` is NULL for the others. NULL and empty
    texts have no features and weight 0. Rows without an id are weighed but
    never drawn. Repeated rows count each. Without targets all gains come from
    the documents alone. Both tables are read in full, the documents twice.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(targets, buckets))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{salt}:"), F.col("doc_id").cast("string")), 256), 1, 8),
               16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    can_be_drawn = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    scored = stored(weigh_documents(docs, gains).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        can_be_drawn.alias("candidate"), F.lit(1).cast("long").alias("one")), "weights")
    drawn = scored.where("candidate").count() * percent // 100
    ranked = prefix_sum(scored, [F.col("score").desc(), F.col("doc_id")], "one", "place", keys=["candidate"])
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("candidate") & (F.col("place") <= drawn), F.col("place")).alias("rank"))
