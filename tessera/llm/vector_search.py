"""Exact nearest vectors by inner product, in tiles.

Queries and candidates are packed into blocks of rows. Every query block meets
every candidate shard in one matrix product, which keeps only the best few of
each query. The short lists are then merged in a tree.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

QUERY_ROWS = 4_096
SHARD_ROWS = 32_768
PRODUCT_ROWS = 256       # queries multiplied at a time
FAN_IN = 16              # short lists merged at a time
EXACT = float(1 << 53)   # integers below are exact in double precision
LARGEST = (1 << 63) - 1


def _packed(vectors: DataFrame, parts: int, place: str) -> DataFrame:
    """One row per block: its number, the ids and the whole-number components.
    Vectors that hold a NULL or a non-finite component are left out."""
    def pack(batches):
        ids, rows = [], []
        for batch in batches:
            lists = batch.column("vector")
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            for vec_id, a, b in zip(batch.column("vec_id").to_pylist(), ends, ends[1:]):
                if np.isfinite(values[a:b]).all():
                    ids.append(vec_id)
                    rows.append(np.floor(1024.0 * values[a:b]))
        if ids:
            matrix = np.zeros((len(ids), max(1, *map(len, rows))))  # missing components count as 0
            for line, row in zip(matrix, rows):
                line[:len(row)] = row
            order = np.argsort(ids, kind="stable")
            yield pa.RecordBatch.from_pydict({
                place: pa.array([TaskContext.get().partitionId()], pa.int32()),
                "ids": [np.array(ids, "<i8")[order].tobytes()], "matrix": [matrix[order].tobytes()]})

    return (vectors.repartition(parts)
            .mapInArrow(pack, f"{place} int, ids binary, matrix binary"))


def best_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, shard: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Query id, vector id and score of each query's ``k`` best rows of a shard
    (ids ascending), ties to the smaller id, leaving out the query's own id.
    Scores beyond a 64-bit integer count as the largest or smallest one."""
    width = max(queries.shape[1], shard.shape[1])
    queries, shard = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, shard))
    exact = np.abs(queries).max(initial=0) * np.abs(shard).max(initial=0) * width < EXACT
    whole = np.frompyfunc(int, 1, 1)
    out_q, out_v, out_s = [], [], []
    for start in range(0, len(queries), PRODUCT_ROWS):
        own = query_ids[start:start + PRODUCT_ROWS]
        part = queries[start:start + PRODUCT_ROWS]
        scores = part @ shard.T if exact else np.clip(np.dot(whole(part), whole(shard).T), -LARGEST - 1, LARGEST)
        left, right = np.searchsorted(ids, own), np.searchsorted(ids, own, "right")
        for query, row, a, b in zip(own, scores, left, right):
            others = np.concatenate([np.arange(a), np.arange(b, len(ids))])
            values = row[others]
            if len(others) > k and exact:
                line = np.partition(values, len(values) - k)[len(values) - k]
                others = others[values >= line]
                values = row[others]
            order = np.argsort(-values, kind="stable")[:k]
            out_q += [query] * len(order)
            out_v.append(ids[others[order]])
            out_s += map(int, values[order])
    return np.array(out_q, "int64"), np.concatenate([np.empty(0, "int64"), *out_v]), out_s


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; each component x counts as
    floor(1024 x), so scores are whole numbers. Vectors that are NULL or hold
    NULL or non-finite components take no part, neither do rows without an id.
    Rows that share a query's id are not its neighbours; of several query rows
    with one id, the largest vector is the query. Shorter vectors count
    as filled up with 0. A query with fewer than ``k`` others gets all of them.
    """
    usable = vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
    all_rows, query_rows = usable.agg(F.count("*"), F.count_if(is_query)).first()
    shards = max(ceil(all_rows / SHARD_ROWS), vectors.sparkSession.sparkContext.defaultParallelism)
    blocks = max(1, ceil(query_rows / QUERY_ROWS))
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = usable.where(is_query).select(columns).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    queries = (_packed(asked, blocks, "block")
               .select("block", F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"),
                       every(shards).alias("to_shard")))
    candidates = _packed(usable.select(columns), shards, "shard").withColumn("to_block", every(blocks))

    def multiply(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[n], "<i8") for n in ("query_ids", "ids"))
                found = best_in_tile(query_ids, np.frombuffer(row["queries"]).reshape(len(query_ids), -1),
                                     ids, np.frombuffer(row["matrix"]).reshape(len(ids), -1), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(found[0]), pa.int32()), pa.array(found[0]), pa.array(found[1]),
                     pa.array(found[2], pa.int64())], ["list", "query_id", "vec_id", "score"])

    tiles = candidates.join(queries, (F.col("block") == F.col("to_block")) & (F.col("shard") == F.col("to_shard")))
    best = (tiles.select("shard", "query_ids", "queries", "ids", "matrix")
            .mapInArrow(multiply, "list int, query_id long, vec_id long, score long"))
    lists = shards
    while True:
        lists = ceil(lists / FAN_IN)
        best = best.withColumn("list", F.floor(F.col("list") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "list").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if lists == 1:
            return best.select("query_id", "rank", "vec_id", "score")
        best = best.drop("rank")
