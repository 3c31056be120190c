"""Exact k-means over whole-number vectors by bounded search.

Every vector remembers its nearest and second-nearest centroid with an upper
and a lower bound on their distances. While the bounds prove that the nearest
one is still nearest, the vector is left alone. Otherwise the search starts
from the closer of the two remembered centroids and goes through the others by
their distance from it. It stops where no centroid can be closer than the
second-nearest found so far, so the searched ball shrinks with every find.
Distances that decide are compared as integers, so ties are exact.

Vectors are packed into blocks that stay where they are. A round writes the
blocks with their new bounds and passes on one row of sums per block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import new_folder, remove_folder

LIMIT = 1 << 27          # components are held within this, so that a distance fits 64 bits
SURE = 1 - 1e-9          # leaves room for rounding in bounds
RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
_PACKED = "ids array<long>, vectors binary, near binary, bounds binary"
_BLOCKS = f"{_PACKED}, sums array<long>"


def squared(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.square(vectors - others).sum(axis=-1)


def search(vectors: np.ndarray, centroids: np.ndarray, near: np.ndarray, bounds: np.ndarray) -> None:
    """Brings ``near`` (nearest and second-nearest centroid of each vector) and
    ``bounds`` (upper bound on the distance to the first, lower bound on that to
    all others) up to date with ``centroids``. Ties go to the smaller number."""
    if len(centroids) == 1:
        near[:], bounds[:] = 0, (0, np.inf)
        return
    gaps = np.sqrt(squared(centroids[:, None], centroids[None]))
    neighbours = [[j for j in np.argsort(row, kind="stable") if j != i] for i, row in enumerate(gaps)]
    half = np.array([gaps[i, row[0]] for i, row in enumerate(neighbours)]) / 2

    def unsure(rows: np.ndarray) -> np.ndarray:
        safe = np.maximum(bounds[rows, 1], half[near[rows, 0]]) * SURE
        return rows[bounds[rows, 0] >= safe]

    rows = unsure(np.arange(len(vectors)))
    bounds[rows, 0] = np.sqrt(squared(vectors[rows], centroids[near[rows, 0]]))
    rows = unsure(rows)
    first, second = near[rows].T.copy()
    d1, d2 = (squared(vectors[rows], centroids[c]) for c in (first, second))
    swap = (d2 < d1) | ((d2 == d1) & (second < first))
    first[swap], second[swap], d1[swap], d2[swap] = second[swap], first[swap], d2[swap], d1[swap]
    anchor = first.copy()
    for start in np.unique(anchor):
        left = np.flatnonzero(anchor == start)
        reach = np.sqrt(d1[left])
        for j in neighbours[start]:
            inside = gaps[start, j] * SURE <= reach + np.sqrt(d2[left])
            left, reach = left[inside], reach[inside]
            if not len(left):
                break
            d = squared(vectors[rows[left]], centroids[j])
            best = (d < d1[left]) | ((d == d1[left]) & (j < first[left]))
            next_best = ~best & ((d < d2[left]) | ((d == d2[left]) & (j < second[left]))) & (j != first[left])
            moved = left[best]
            second[moved], d2[moved], first[moved], d1[moved] = first[moved], d1[moved], j, d[best]
            second[left[next_best]], d2[left[next_best]] = j, d[next_best]
    near[rows] = np.column_stack([first, second])
    bounds[rows] = np.sqrt(np.column_stack([d1, d2]))


def _packed(batches):
    """Blocks of vectors that know no centroid yet."""
    for batch in batches:
        if n := batch.num_rows:
            yield pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column("vec_id")),
                "vectors": [batch.column("vector").flatten().to_numpy().astype("<i4").tobytes()],
                "near": [np.tile(np.array([0, 1], "<i4"), n).tobytes()],
                "bounds": [np.tile([np.inf, 0.0], n).tobytes()]})


def _one_by_one(batches, columns: list[str]):
    """The ids of each block, as they are stored, and its packed ``columns``."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("ids").slice(i, 1), *[batch.column(c)[i].as_buffer() for c in columns]


def _assigned(centroids: np.ndarray, moves: np.ndarray):
    """Brings blocks up to date with centroids that have moved by ``moves``."""
    clusters, width = centroids.shape

    def assign(batches):
        for ids, packed, near, bounds in _one_by_one(batches, ["vectors", "near", "bounds"]):
            vectors = np.frombuffer(packed, "<i4").reshape(-1, width).astype("int64")
            near = np.frombuffer(near, "<i4").reshape(-1, 2).copy()
            near[near >= clusters] = 0  # there is no second centroid
            bounds = np.frombuffer(bounds).reshape(-1, 2).copy()
            bounds[:, 0] += moves[near[:, 0]]
            bounds[:, 1] -= moves.max()
            search(vectors, centroids, near, bounds)
            sums = np.zeros((clusters, width + 2), "int64")  # components, vectors, squared distances
            distances = squared(vectors, centroids[near[:, 0]])
            for c in np.unique(near[:, 0]):
                own = near[:, 0] == c
                sums[c] = [*vectors[own].sum(axis=0), own.sum(), distances[own].sum()]
            yield pa.RecordBatch.from_pydict({
                "ids": ids, "vectors": [packed.to_pybytes()], "near": [near.tobytes()],
                "bounds": [bounds.tobytes()], "sums": [sums.ravel().tolist()]})
    return assign


def _rows(centroids: np.ndarray):
    """Each vector of the blocks with its centroid and squared distance."""
    def unpack(batches):
        for ids, packed, near in _one_by_one(batches, ["vectors", "near"]):
            cluster = np.frombuffer(near, "<i4").reshape(-1, 2)[:, 0]
            vectors = np.frombuffer(packed, "<i4").reshape(len(cluster), -1).astype("int64")
            yield pa.RecordBatch.from_arrays(
                [ids.flatten(), pa.array(cluster), pa.array(squared(vectors, centroids[cluster]))],
                ["vec_id", "cluster", "distance"])
    return unpack


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64,
                    scale: int = 256, salt: str = "2") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(scale x). Vectors that are NULL, have another number of components
    than ``width`` or hold a NULL or non-finite one take no part. The first
    centroids are the vectors with the smallest SHA-256 of ``<salt>:<vec_id>``,
    rows without an id last; fewer vectors than ``clusters`` give fewer
    centroids, none give an empty result. After each of ``rounds`` rounds a
    centroid becomes the floored mean of its vectors, an empty one stays.
    ``distance`` is squared; inertia is its sum over the cluster and over all.
    Repeated rows count each. Scaled components are held within 2**27.
    """
    spark = vectors.sparkSession
    number = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    held = lambda x: F.floor(F.greatest(F.lit(float(-LIMIT)), F.least(F.lit(float(LIMIT)), x * scale))).cast("int")
    whole = (vectors.where((F.size("embedding") == width) & F.forall(number, finite))
             .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(number, held).alias("vector")))
    key = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(key.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([row["vector"] for row in first], "int64")
    moves = np.zeros(len(centroids))
    blocks = whole.mapInArrow(_packed, _PACKED)
    path = None
    for turn in range(rounds + 1):
        earlier, path = path, new_folder(spark, "clusters")
        blocks.mapInArrow(_assigned(centroids, moves), _BLOCKS).write.parquet(path)
        blocks = spark.read.parquet(path)
        if earlier:
            remove_folder(spark, earlier)
        sums = (blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place")
                .agg(F.sum("value").alias("value")).collect())  # width + 2 numbers for each centroid
        totals = np.array([row["value"] for row in sorted(sums)], "int64").reshape(len(centroids), -1)
        if turn < rounds:
            blocks = blocks.drop("sums")
            means = totals[:, :width] // np.maximum(totals[:, [width]], 1)
            moved = np.where(totals[:, [width]] > 0, means, centroids)
            moves, centroids = np.sqrt(squared(moved, centroids)), moved
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = totals[:, -1].tolist()
    about = spark.createDataFrame([(i, inertia[i], sum(inertia), digests[i]) for i in range(len(centroids))],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    found = blocks.select("ids", "vectors", "near").mapInArrow(_rows(centroids), "vec_id long, cluster int, distance long")
    return (found.join(F.broadcast(about), "cluster")  # one row per centroid
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
