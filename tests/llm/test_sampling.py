"""Clusters, draws and mixes against plain Python, on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tessera.llm import clustering, importance, mixing

# Made-up rows; the last columns have the names that the library gives to its own.
DOCS = "doc_id bigint, text string, source string, size string, place int, expected int, one int"


def _docs(spark, texts, sources=None):
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", 0, 0, 0) for i, (t, s) in enumerate(zip(texts, sources))], DOCS).repartition(3)


@pytest.mark.parametrize(("count", "clusters"), [(300, 12), (5, 12), (40, 1)])
def test_clusters_equal_plain_k_means(spark, count, clusters):
    rng = np.random.default_rng(count)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 4]) for i in range(count)]  # many ties and repeats
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan] * 4), (904, [math.inf] * 4)]
    table = spark.createDataFrame([(*r, 1, 1) for r in rows + odd], "vec_id bigint, embedding array<double>, cluster int, ids int")
    found = clustering.cluster_vectors(table.repartition(3), clusters, 5, width=4).collect()

    whole = np.array([[math.floor(256 * x) for x in v] for _, v in rows])
    first = sorted(range(count), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = whole[first]
    for turn in range(6):
        squares = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        for c in range(len(centroids)) if turn < 5 else ():
            if (nearest == c).any():
                centroids[c] = whole[nearest == c].sum(axis=0) // (nearest == c).sum()
    inertia = np.bincount(nearest, squares.min(axis=1), len(centroids)).astype(int)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert sorted(map(tuple, found)) == [
        (i, c, squares[i, c], inertia[c], inertia.sum(), digests[c]) for i, c in enumerate(nearest.tolist())]


def test_no_vectors_give_no_clusters(spark):
    assert clustering.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>")).count() == 0


def test_draws_equal_plain_sums(spark):
    rng = random.Random(4)
    words = ["Alpha", "beta", "été", "漢字", "x-y", "7", "don't", "  ", "\n"]
    texts = [None, "", "!!", *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)),
             " ".join(rng.choices(words, k=20_000))]
    texts.append(texts[5])
    targets = [None, "beta beta été", "Alpha 漢字"]
    found = importance.draw_like_targets(_docs(spark, texts), _docs(spark, targets)).collect()

    def features(text):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return own, [crc32(f.encode()) % 10_000 for f in own + [" ".join(p) for p in zip(own, own[1:])]]

    have, wanted = (Counter(b for t in some for b in features(t)[1]) for some in (texts, targets))
    s_all, t_all = have.total(), wanted.total()
    rows, candidates = {}, []
    for i, text in enumerate(texts):
        own, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((have[b] + 1) * (t_all + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [i, len(buckets), weight, score, None]
        candidates += [(-score, i)] if len(own) >= 20 else []
    for rank, (_, i) in enumerate(sorted(candidates)[:25 * len(candidates) // 100], 1):
        rows[i][-1] = rank
    assert sorted(map(list, found)) == list(rows.values())


def test_draws_from_odd_tables(spark):
    none = _docs(spark, ["x"]).limit(0)
    assert importance.draw_like_targets(none, none).count() == 0
    rows = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30)], "doc_id bigint, text string")
    found = importance.draw_like_targets(rows, none, percent=50).collect()
    assert [r["rank"] for r in sorted(found, key=str) if r["rank"]] == [1]
    assert [r["score"] for r in found if r["doc_id"] is None] == [None]


@pytest.mark.parametrize("counts", [{"b": 400, "a": 300, None: 200, "c": 100, "d": 1, "e": 3}, {"only": 50}])
def test_sources_come_near_their_targets(spark, counts):
    rng = random.Random(2)
    sources = [s for s, n in counts.items() for _ in range(n)]
    texts = [" ".join(["w"] * int(rng.paretovariate(1.2) * 5)) for _ in sources]
    texts[0], texts[1] = None, ""
    found = [mixing.mix_sources(_docs(spark, texts, sources)).collect() for _ in range(2)]
    assert sorted(found[0]) == sorted(found[1])

    sizes = {s: sum(len((t or "").split()) for t, o in zip(texts, sources) if o == s) for s in counts}
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(counts, key=lambda s: (s is None, s or "")))}
    targets: dict = {}
    while len(targets) < len(sizes):  # those above their limit are held there, the others share the rest
        left = {s: w for s, w in weights.items() if s not in targets}
        share = (sum(sizes.values()) - sum(targets.values())) / sum(left.values())
        above = {s: 3 * sizes[s] for s, w in left.items() if share * w > 3 * sizes[s]}
        targets |= above or {s: share * w for s, w in left.items()}
    taken: Counter = Counter()
    for row in found[0]:
        source, size = sources[row["doc_id"]], len((texts[row["doc_id"]] or "").split())
        assert (row["size"], row["source_size"], row["taken"]) == (size, sizes[source], size * row["copies"])
        assert row["target"] == pytest.approx(targets[source]) and 0 <= row["copies"] <= 3
        taken[source] += row["taken"]
    for source in counts:  # no closer than its longest document allows
        longest = max(len((t or "").split()) for t, o in zip(texts, sources) if o == source)
        assert abs(taken[source] - targets[source]) <= 0.02 * targets[source] + longest / 2


def test_mixes_of_odd_tables(spark):
    assert mixing.mix_sources(_docs(spark, ["x"]).limit(0)).count() == 0
    assert [r["taken"] for r in mixing.mix_sources(_docs(spark, [None, ""])).collect()] == [0, 0]
