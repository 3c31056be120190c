"""Byte-pair encoding that encodes repeated text once.

A rolling hash over the last few characters cuts each text into chunks, so
equal passages of different documents are cut alike. A worker encodes a chunk
the first time it meets it and reuses the ids afterwards. A cut can fall inside
a word; there the text around the join is encoded again by the tokenizer,
together with a whole word on either side, until the ids of those words agree
with the ones the chunks already have. The result equals the tokenizer's own
ids for the whole text.

This holds for tokenizers that never join text across white space; others are
refused with a ValueError.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WINDOW = 16              # characters the rolling hash sees
BLOCK = 1 << 20          # characters hashed at a time, which bounds memory on very long texts
BATCH_CHARS = 2_000_000  # text encoded at a time
MARKS = ",.;:!?|"        # marks that end words; tokenizers split them off letters
LATIN_END = "\u0250"     # first character after the Latin letters


def chunk_ends(text: str, bits: int) -> list[int]:
    """Positions where the hash of the preceding WINDOW characters has ``bits``
    leading zeros: a chunk of about 2**bits characters ends there."""
    ends: list[int] = []
    for start in range(0, len(text), BLOCK):
        seen = max(0, start - WINDOW + 1)
        codes = np.frombuffer(text[seen:start + BLOCK].encode("utf-32-le", "surrogatepass"), "<u4")
        h = (codes + np.uint32(1)) * np.uint32(2654435761)
        h ^= h >> np.uint32(15)
        h *= np.uint32(2246822519)
        span = 1
        while span < WINDOW:
            wider = h.copy()
            wider[span:] += h[:-span] << np.uint32(span)
            h, span = wider, 2 * span
        at = np.flatnonzero(h >> np.uint32(32 - bits) == 0) + seen + 1
        ends.extend(at[at > start].tolist())
    if not ends or ends[-1] != len(text):
        ends.append(len(text))
    return ends


class ChunkEncoder:
    """Encodes texts with a tokenizer file, reusing the ids of chunks and words.

    ``chunk_bits`` sets the mean chunk length (2**bits characters). Both caches
    are emptied when full, so memory stays bounded; that costs repeated work,
    never a different result.
    """

    def __init__(self, tokenizer_path: str, chunk_bits: int = 11,
                 max_words: int = 600_000, max_chunks: int = 4_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits, self.max_words, self.max_chunks = chunk_bits, max_words, max_chunks
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.chunks: dict[str, tuple] = {}
        one, other, both = self._library(["ab,", "cd", "ab,\n cd"])
        if one + other != both:
            raise ValueError("this tokenizer joins text across white space")
        self.splits_marks = all(a + b == c for m in MARKS for a, b, c in [self._library(["ab", m, "ab" + m])])
        self.ignores_case = "Lowercase" in repr(self.tokenizer.normalizer)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # whether a plain word reaches the merge table as it is
        self.plain = all(self._merged(w) == i for w, i in zip(("a", "tokens"), self._library(["a", "tokens"])))

    def _library(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids)
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merged(self, word: str) -> bytes:
        """The ids of a plain word, straight from the tokenizer's merge table."""
        ids = [t.id for t in self.tokenizer.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn_words(self, words: set[str]) -> None:
        """Encodes words; spellings that differ only in case or final marks, where
        the tokenizer treats those apart, are encoded once."""
        words, stems, marks = list(words), [], []
        for word in words:
            stem = word.rstrip(MARKS) if self.splits_marks else word
            lower = stem.lower() if self.ignores_case else stem
            if lower.isalpha() and (lower.isascii() or max(lower) < LATIN_END):
                stems.append(lower)
                marks.append(word[len(stem):])
            else:
                stems.append(word)
                marks.append("")
        wanted = {*stems, *marks}
        missing = wanted - self.stems.keys()
        if len(self.stems) + len(missing) > self.max_words // 2:
            self.stems.clear()
            missing = wanted
        plain = {w for w in missing if self.plain and w.isascii() and w.isalpha() and w.islower()}
        self.stems.update((w, self._merged(w)) for w in plain)
        other = list(missing - plain)
        self.stems.update(zip(other, self._library(other)))
        ids = self.stems.__getitem__
        self.words.update(zip(words, map(add, map(ids, stems), map(ids, marks))))

    def _learn(self, chunks: set[str]) -> None:
        """Keeps, for each chunk, the cut word at either end and the ids between:
        (head, first word, its ids, all ids, last word, its ids, tail)."""
        cut = {}
        for chunk in chunks:
            head, space, rest = chunk.partition(" ")
            body, _, tail = rest.rpartition(" ")
            cut[chunk] = (head, body.split(" "), tail) if space else None
        wanted = set().union(*(parts[1] for parts in cut.values() if parts))
        missing = wanted - self.words.keys()
        if len(self.words) + len(missing) > self.max_words:
            self.words.clear()
            missing = wanted
        self._learn_words(missing)
        ids = self.words.__getitem__
        for chunk, parts in cut.items():
            if parts is None:
                self.chunks[chunk] = None
            else:
                head, body, tail = parts
                self.chunks[chunk] = (head, body[0], ids(body[0]), b"".join(map(ids, body)),
                                      body[-1], ids(body[-1]), tail)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = []
        for text in texts:
            text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
            if self.ignores_case and text.isascii():
                lower = text.lower()  # fewer spellings to encode
                text = text if any(t in lower for t in self.special) else lower
            ends = chunk_ends(text, self.bits) if text else []
            cut.append([text[a:b] for a, b in zip([0, *ends], ends)])
        wanted = {c for chunks in cut for c in chunks}
        new = wanted - self.chunks.keys()
        if len(self.chunks) + len(new) > self.max_chunks:
            self.chunks.clear()
            new = wanted
        self._learn(new)

        joins: dict[str, list] = {}  # text around a join -> ids to agree with on the left and right
        plans = []
        for chunks in cut:
            plan, left, left_ids, broken = [], "", b"", ""
            for chunk in chunks:
                known = self.chunks[chunk]
                if known is None:  # no white space: the word goes on
                    broken += chunk
                    continue
                head, first, first_ids, ids, last, last_ids, tail = known
                window = f"{left} {broken}{head} {first}"
                joins[window] = [left_ids, first_ids]
                plan += [window, ids]
                left, left_ids, broken = last, last_ids, tail
            window = f"{left} {broken} "
            joins[window] = [left_ids, b""]
            plans.append([*plan, window])
        repaired: dict[str, bytes | None] = {}
        for (window, (left, right)), ids in zip(joins.items(), self._library(list(joins))):
            agrees = len(ids) >= len(left) + len(right) and ids.startswith(left) and ids.endswith(right)
            repaired[window] = ids[len(left):len(ids) - len(right)] if agrees else None
        out = []
        for text, plan in zip(texts, plans):
            parts = [repaired[p] if isinstance(p, str) else p for p in plan]
            # where the words beside a join disagree, the window grows to the whole text
            out.append(self._library([text])[0] if None in parts else b"".join(parts))
        return out

    def decode(self, ids: list[bytes]) -> list[str]:
        return self.tokenizer.decode_batch([np.frombuffer(i, "<u4").tolist() for i in ids],
                                           skip_special_tokens=False)


@lru_cache(maxsize=1)
def encoder_for(tokenizer_path: str) -> ChunkEncoder:
    """One encoder for each Python worker, so that tasks share its caches."""
    return ChunkEncoder(tokenizer_path)


def encoded_batches(batches: Iterable[pa.RecordBatch], tokenizer_path: str
                    ) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids of documents and of their tokens, a bounded amount of text at a time."""
    encoder = encoder_for(tokenizer_path)
    for batch in batches:
        texts = batch.column("text").to_pylist()
        start = size = 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= BATCH_CHARS or i == len(texts):
                yield batch.column("doc_id")[start:i], encoder.encode(texts[start:i])
                start, size = i, 0


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``token_ids`` (packed
    little-endian unsigned 32-bit integers) and ``decoded`` (the tokenizer's text
    for those ids).

    A NULL text counts as empty; an empty text has no tokens. Repeated rows give
    repeated results. Only ``doc_id`` and ``text`` are read, so other columns may
    have any name. No row leaves its partition.
    """
    def encode(batches):
        for doc_ids, ids in encoded_batches(batches, tokenizer_path):
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids, "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                "token_ids": pa.array(ids, pa.binary()),
                "decoded": pa.array(encoder_for(tokenizer_path).decode(ids), pa.string())})

    return (docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
            .mapInArrow(encode, "doc_id long, n_tokens long, token_ids binary, decoded string"))
