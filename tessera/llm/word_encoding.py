"""Byte-pair encoding of whole columns of text, one distinct word at a time.

Texts are cut at white space in Arrow, the tokenizer encodes each word the first
time a worker meets it, and the ids of all texts are then gathered from that
word table as one array. The result equals the tokenizer's own ids for the whole
text, for tokenizers that never join text across white space; others are refused
with a ValueError.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 8_000_000  # text encoded at a time
JOINED_WORDS = 100       # plain words given to the tokenizer as one text
LATIN_END = "\u0250"     # first character after the Latin letters
PLAIN = ["a", "tokens", "\u00fcber", "fa\u00e7ade"]


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def _spread(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` with these starts and lengths, one after the other."""
    before = lengths.cumsum() - lengths
    return ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class WordEncoder:
    """Encodes texts with a tokenizer file and keeps the ids of up to ``max_words``
    words. The table is emptied when full, so memory stays bounded; that costs
    repeated work, never a different result.

    Final marks that the tokenizer splits off letters are kept as words of their own. Words
    of small Latin letters, which normalizing and splitting leave as they are, go
    straight to the tokenizer's merges.
    """

    def __init__(self, tokenizer_path: str, max_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words = max_words
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        one, other, *both = self._library(["ab,", "cd", *(f"ab,{space}cd" for space in (*" \t\n\v\f\r", "\n "))])
        if any(ids != one + other for ids in both) or any(len(t.split()) != 1 for t in self.special):
            raise ValueError("this tokenizer joins text across white space")
        self.ignores_case = "Lowercase" in repr(self.tokenizer.normalizer)
        self.marks = "".join(m for m in ",.;:!?*$&#%" for a, b, c in [self._library(["ab", m, "ab" + m])] if a + b == c)
        # Plain words need neither normalizing nor a closer look at where words end.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.has_plain = bool(suffix) and self._library(PLAIN) == [
            e.ids for e in self.merges.encode_batch_fast(PLAIN, add_special_tokens=False)]
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}  # word -> its place in the next two arrays
        self.starts, self.lengths = np.zeros(0, "int64"), np.zeros(0, "int64")
        self.ids = np.zeros(0, "int32")

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.has_plain and w.isalpha() and w.islower() and max(w) < LATIN_END]
        joined = [" ".join(plain[i:i + JOINED_WORDS]) for i in range(0, len(plain), JOINED_WORDS)]
        ids = np.array([i for e in self.merges.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids], "int32")
        lengths = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)  # the last id of each word marks its end
        if len(lengths) != len(plain):
            raise ValueError("this tokenizer doesn't mark the ends of words")
        known = set(plain)
        other = [w for w in words if w not in known]
        encoded = self._library(other)
        lengths = np.concatenate([lengths, np.array([len(e) for e in encoded], "int64")])
        self.rows.update(zip(plain + other, range(len(self.rows), len(self.rows) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + lengths.cumsum() - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids, np.array([i for e in encoded for i in e], "int32")])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.ignores_case:  # fewer spellings to encode; texts that may hold special tokens keep theirs
            lower, same = pc.ascii_lower(texts), pc.string_is_ascii(texts)
            for token in self.special:
                same = pc.and_not(same, pc.match_substring(lower, token.lower()))
            texts = pc.if_else(same, lower, texts)
        cut = pc.ascii_split_whitespace(texts)
        spelled = cut.flatten().dictionary_encode()
        words = _strings(spelled.dictionary)
        stems = [stem if (end := stem[-1:]).isalpha() and end < LATIN_END else w  # other signs may join a mark
                 for w in words for stem in (w.rstrip(self.marks),)]
        parts = [p for w, stem in zip(words, stems) for p in (stem, w[len(stem):])]
        new = set(parts) - self.rows.keys()
        if len(self.rows) + len(new) > self.max_words:
            self._forget()
            new = set(parts)
        if new:
            self._learn(list(new))
        rows = np.fromiter(map(self.rows.__getitem__, parts), "int64", len(parts))
        ids = _spread(self.ids, self.starts[rows], self.lengths[rows])
        lengths = self.lengths[rows].reshape(-1, 2).sum(axis=1)  # of a word: its stem and its marks
        at = spelled.indices.to_numpy()
        ends = np.concatenate([[0], lengths[at].cumsum()])
        of_text = np.concatenate([[0], pc.list_value_length(cut).to_numpy().cumsum()])
        return _spread(ids, (lengths.cumsum() - lengths)[at], lengths[at]), np.diff(ends[of_text])


@lru_cache(maxsize=1)
def word_encoder_for(tokenizer_path: str) -> WordEncoder:
    """One encoder for each Python worker, so that tasks share its table."""
    return WordEncoder(tokenizer_path)


def encoded_columns(batches: Iterable[pa.RecordBatch], tokenizer_path: str
                    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """``doc_id``, the ids of all texts in a row and how many each has, a bounded amount of text at a time."""
    encoder = word_encoder_for(tokenizer_path)
    for batch in batches:
        texts = batch.column("text")
        part = pc.binary_length(texts).to_numpy().cumsum(dtype="int64") // BATCH_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            yield batch.column("doc_id")[start:end], *encoder.encode(texts[start:end])
