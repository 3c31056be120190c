"""Finds benchmark passages in documents by greedy string tiling.

A document that shares a run of five words with a test passage is compared
with it: the longest common run is marked in both, then the longest among the
unmarked words, and so on. The share of the passage's words that end up marked
is its coverage, which stays high when the parts of a passage are reordered,
separated or slightly edited. A passage of three or four words has to occur as
it is. In scripts written without spaces every character counts as a word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
UNSPACED = re.compile(f"[{_UNSPACED}]")
CHARACTER_OR_WORD = re.compile(f"[{_UNSPACED}]|[^\\W{_UNSPACED}]+")
LEAST_MATCH = 5              # words in the shortest run that counts
LEAST_PASSAGE = 3            # words in the shortest passage that is searched
COVERAGE = 0.5
TESTS_BYTES = 16 << 20       # test passages held by a task at a time
BASE = 0x9E3779B97F4A7C15    # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def words_of(text: str) -> list[str]:
    text = text.lower()
    spaced = text.isascii() or not UNSPACED.search(text)
    return (WORD if spaced else CHARACTER_OR_WORD).findall(text)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` words, modulo 2**64.

    A run's hash is the difference of two running sums, so it costs the same for
    every length.
    """
    if len(words) < length:
        return np.empty(0, "uint64")
    powers, inverses = (np.cumprod(np.full(len(words), b, "uint64")) for b in (BASE, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    return (sums[length:] - sums[:-length]) * inverses[:len(words) - length + 1]


def _open_runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the runs of ``length`` words none of which is marked."""
    held = np.append(0, np.cumsum(free))
    starts = np.flatnonzero(held[length:] - held[:-length] == length)
    return starts, run_hashes(words, length)[starts]


def tile(test: np.ndarray, document: np.ndarray, least: int = LEAST_MATCH) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in test, start in document, length) of common
    runs of at least ``least`` words that don't overlap, the longest first."""
    free_test, free_document = np.ones(len(test), bool), np.ones(len(document), bool)
    tiles, longest = [], min(len(test), len(document))

    def common(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        in_test, in_document = _open_runs(test, free_test, length), _open_runs(document, free_document, length)
        shared = np.isin(in_document[1], in_test[1])
        return *in_test, in_document[0][shared], in_document[1][shared]

    while longest >= least:
        # A common run holds shorter ones, so the longest length is found by halving.
        length, above = least - 1, longest + 1
        while above - length > 1:
            middle = (length + above) // 2
            length, above = (middle, above) if len(common(middle)[2]) else (length, middle)
        if length < least:
            break
        starts, hashes, places, wanted = common(length)
        by_hash = defaultdict(list)
        for start, value in zip(starts.tolist(), hashes.tolist()):
            by_hash[value].append(start)
        for at, value in zip(places.tolist(), wanted.tolist()):
            for start in by_hash[value] if free_document[at:at + length].all() else ():
                if free_test[start:start + length].all() \
                        and (test[start:start + length] == document[at:at + length]).all():
                    free_test[start:start + length] = free_document[at:at + length] = False
                    tiles.append((start, at, length))
                    break
        longest = length - 1
    return tiles


class TestPassages:
    """Test passages, indexed by their five-word runs."""

    __test__ = False

    def __init__(self, passages: list[tuple[int, str]]):
        numbers = np.random.default_rng(0)
        self.words: dict[str, int] = {}
        self.passages, self.seeds = [], defaultdict(set)
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in passages:
            words = words_of(text)
            if len(words) < LEAST_PASSAGE:
                continue
            for word in words:
                if word not in self.words:
                    self.words[word] = int(numbers.integers(1, 1 << 63))
            coded = np.array([self.words[w] for w in words], "uint64")
            if len(words) < LEAST_MATCH:
                self.short[len(words)][int(run_hashes(coded, len(words))[0])].append(item_id)
                continue
            for seed in run_hashes(coded, LEAST_MATCH).tolist():
                self.seeds[seed].add(len(self.passages))
            self.passages.append((item_id, coded))
        self.short = {length: dict(items) for length, items in self.short.items()}
        self.sorted_seeds = np.sort(np.fromiter(self.seeds, "uint64", len(self.seeds)))

    def found_in(self, text: str, coverage: float) -> list[tuple[int, float, list[tuple[int, int, int]]]]:
        """Item id, coverage and tiles of the passages that the text holds."""
        words = words_of(text)
        coded = np.fromiter(map(self.words.get, words, repeat(0)), "uint64", len(words))
        out = []
        for length, items in self.short.items():
            hashes = run_hashes(coded, length)
            found = np.flatnonzero(np.isin(hashes, np.fromiter(items, "uint64", len(items))))
            first = dict(zip(hashes[found][::-1].tolist(), found[::-1].tolist()))
            out += [(item_id, 1.0, [(0, at, length)]) for seed, at in sorted(first.items()) for item_id in items[seed]]
        if not self.passages or len(words) < LEAST_MATCH:
            return out
        known = np.flatnonzero(np.convolve(coded != 0, np.ones(LEAST_MATCH, int), "valid") == LEAST_MATCH)
        hashes = run_hashes(coded, LEAST_MATCH)[known]
        nearest = np.minimum(np.searchsorted(self.sorted_seeds, hashes), len(self.sorted_seeds) - 1)
        shared = self.sorted_seeds[nearest] == hashes
        regions = defaultdict(list)
        for at, seed in zip(known[shared].tolist(), hashes[shared].tolist()):
            for passage in self.seeds[seed]:
                regions[passage].append(at)
        for passage, starts in regions.items():
            item_id, test = self.passages[passage]
            # Only words in shared runs can be tiled; a 0, which no test holds, parts the stretches.
            inside = np.unique((np.array(starts)[:, None] + np.arange(LEAST_MATCH)).ravel())
            if len(inside) < coverage * len(test):
                continue  # too few words to cover that much
            gaps = np.flatnonzero(np.diff(inside) > 1) + 1
            places = np.insert(inside, gaps, -1)
            stretch = np.where(places < 0, np.uint64(0), coded[places])
            tiles = [(a, int(places[b]), n) for a, b, n in tile(test, stretch)]
            covered = sum(n for _, _, n in tiles) / len(test)
            if covered >= coverage:
                out.append((item_id, covered, tiles))
        return out


def _test_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The benchmark in blocks of about TESTS_BYTES each, one at a time, so a
    larger benchmark takes more passes over the documents, not more memory."""
    rows = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(size / TESTS_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        found = rows.where(part == block).orderBy("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(TestPassages([(r["item_id"], r["text"]) for r in found]))


def find_test_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for each document and each benchmark
    passage of which it holds at least ``coverage``.

    ``tiles`` lists the shared runs: first word in the passage, first word in the
    document, number of words. Case and punctuation don't count. Passages of
    one or two words are left out, since they occur by chance. NULL and
    empty texts hold nothing; repeated rows give repeated results.
    """
    tiles_type = pa.list_(pa.struct([(n, pa.int32()) for n in ("in_passage", "in_document", "words")]))
    out = None
    for tests in _test_blocks(benchmark):
        def search(batches, tests=tests):
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                                               batch.column("text").to_pylist())
                        for hit in tests.value.found_in(text, coverage)]
                ids, items, covered, tiles = zip(*rows) if rows else ((),) * 4
                named = [[{"in_passage": a, "in_document": b, "words": n} for a, b, n in t] for t in tiles]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(items, pa.int64()), pa.array(covered, pa.float64()),
                     pa.array(named, tiles_type)], ["doc_id", "item_id", "coverage", "tiles"])

        found = (docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
                 .mapInArrow(search, SCHEMA))
        out = found if out is None else out.unionAll(found)
    return out if out is not None else docs.sparkSession.createDataFrame([], SCHEMA)


SCHEMA = ("doc_id long, item_id long, coverage double, "
          "tiles array<struct<in_passage: int, in_document: int, words: int>>")


def drop_test_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for block, tests in enumerate(_test_blocks(benchmark)):
        if block:
            docs = stored(docs, "passes")  # else a task would hold all blocks at once

        def keep(batches, tests=tests):
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
                yield batch.filter(pa.array([not tests.value.found_in(t or "", coverage) for t in texts], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
