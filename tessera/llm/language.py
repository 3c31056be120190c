"""Language identification by string kernels.

The kernel of two texts counts the character n-grams (one to three letters
long) that both hold, whatever their frequency, divided by the norms. A few
landmark texts stand for the kernel matrix (Nyström), and kernel ridge
regression against them learns one score for each language. As the kernel is
linear in the n-grams, landmarks and coefficients multiply out to one matrix,
so a batch of documents is scored by one matrix product.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_BITS = 14           # n-grams are hashed to this many bits
BLOCK = 1 << 20          # characters at a time
ROWS = 256               # documents in one matrix product
MAYBE_LETTER = re.compile(r"[^\W\d_]")  # also matches number signs such as a circled 2
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in MAYBE_LETTER.finditer(text))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code points up to 0xFFFF as their lower-case letter; anything else as a space."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(1 << 16))], "uint32")


def mark_grams(text: str, row: np.ndarray) -> None:
    """Sets the entries of ``row`` for the n-grams that the text holds."""
    for start in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[max(0, start - 2):start + BLOCK].encode("utf-32-le", "surrogatepass"), "<u4")
        c = np.where(codes < 1 << 16, _letters()[codes & 0xFFFF], codes) * np.uint32(2654435761)
        two = (c[1:] ^ (c[:-1] >> np.uint32(7))) * np.uint32(2246822519)
        three = (two[1:] ^ (c[:-2] >> np.uint32(13))) * np.uint32(3266489917)
        for grams in (c, two, three):
            row[grams >> np.uint32(32 - GRAM_BITS)] = 1


def gram_matrix(texts: list[str]) -> np.ndarray:
    """One unit-length row of n-gram presence per text."""
    out = np.zeros((len(texts), 1 << GRAM_BITS), "float32")
    for text, row in zip(texts, out):
        mark_grams(text, row)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without a letter."""
        out: list[tuple[str, float]] = []
        for start in range(0, len(texts), ROWS):
            part = texts[start:start + ROWS]
            if not self.languages:
                out += [(UNKNOWN, 0.0)] * len(part)
                continue
            scores = gram_matrix(part) @ self.weights
            best, ranked = scores.argmax(axis=1), np.sort(np.pad(scores, ((0, 0), (1, 0)), constant_values=-1), axis=1)
            sure = np.clip((ranked[:, -1] - ranked[:, -2]) / 2, 0, 1)  # lead over the next language
            out += [(self.languages[b], float(s)) if has_letter(t) else (UNKNOWN, 0.0)
                    for t, b, s in zip(part, best, sure)]
        return out


def fit_languages(texts: list[str], languages: list[str], landmarks: int = 240,
                  penalty: float = 1e-3, seed: int = 0) -> LanguageModel:
    """Kernel ridge regression of +1 (the language) and -1 (any other) on the
    kernels with ``landmarks`` of the texts."""
    known = sorted(set(languages))
    if not known:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), "float32"))
    grams = gram_matrix(texts)
    target = np.where(np.array(languages)[:, None] == np.array(known)[None, :], 1.0, -1.0)
    chosen = np.random.default_rng(seed).permutation(len(texts))[:landmarks]
    kernel = (grams @ grams[chosen].T).astype("float64")
    between = kernel[chosen]
    system = kernel.T @ kernel + penalty * len(texts) * (between + 1e-6 * np.eye(len(chosen)))
    coefficients = np.linalg.lstsq(system, kernel.T @ target, rcond=None)[0]
    return LanguageModel(known, grams[chosen].T @ coefficients.astype("float32"))


def train_languages(docs: DataFrame, usable: Column | None = None, per_language: int = 300,
                    languages: int = 200) -> LanguageModel:
    """Fits the model on at most ``per_language`` documents of each of the
    ``languages`` most frequent values of ``lang``, those with the smallest
    hashes of their id, among ``usable`` rows. Rows without text or language take
    no part, and of rows that share an id one does."""
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    rows = (rows if usable is None else rows.where(usable)).select("doc_id", "text", "lang")
    known = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    rows = rows.where(F.col("lang").isin([row["lang"] for row in known.collect()]))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.drop("text").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select(F.col("doc_id").alias("chosen_id")).distinct())
    sample = (rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))  # per_language ids a language
              .groupBy("chosen_id").agg(F.max(F.struct("text", "lang")).alias("one"))
              .select("chosen_id", "one.*").toPandas().sort_values("chosen_id"))
    return fit_languages(sample["text"].tolist(), sample["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A text that is NULL or has no letter is ``und`` with score 0. Only
    ``doc_id`` and ``text`` are read; repeated rows give repeated results.
    """
    def identify(batches):
        for batch in batches:
            found = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return (docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
            .mapInArrow(identify, "doc_id long, lang_pred string, score double"))


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with a letter, with all their columns; those that are ``und``
    go. Text in a language the model hasn't learned gets the nearest one and
    stays, and so does every text with a letter if the model knows no language."""
    def keep(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            known = ([lang != UNKNOWN for lang, _ in model.predict(texts)] if model.languages
                     else list(map(has_letter, texts)))
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
