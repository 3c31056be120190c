"""Token ids in ORC files that can be read by stripe and searched by document.

ORC stores the ids with integer run-length encoding, keeps row indexes
(smallest and largest ``doc_id`` of every 10,000 rows) and a Bloom filter on
``doc_id``. A read of a few documents therefore skips most stripes, and a read
of everything is split by stripe over the cluster.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.word_encoding import encoded_columns

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.stripe.size": str(64 << 20),
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every text and writes ``doc_id, n_tokens, tokens`` to a new folder.

    Files follow one another in ascending ``doc_id``, and so do the rows in each.
    ``end_id`` closes every document, also an empty one (NULL texts count as
    empty). Repeated rows are all written; other columns are not read.
    """
    def encode(batches):
        for doc_ids, ids, lengths in encoded_columns(batches, tokenizer_path):
            offsets = np.concatenate([[0], (lengths + 1).cumsum()]).astype("int32")
            tokens = np.insert(ids, lengths.cumsum(), end_id)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(lengths + 1, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens, pa.int32()))],
                ["doc_id", "n_tokens", "tokens"])

    (docs.selectExpr("cast(doc_id as bigint) as doc_id", "coalesce(text, '') as text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, n_tokens int, tokens array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str, first: int | None = None,
                     last: int | None = None, doc_ids: list[int] | None = None) -> DataFrame:
    """The written rows, of documents ``first`` to ``last`` and of those in
    ``doc_ids`` if given. Indexes skip stripes outside the range, and Bloom
    filters those that hold none of the listed documents."""
    rows = spark.read.schema("doc_id long, n_tokens int, tokens array<int>").orc(path)
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read from the files.

    ``start`` counts the ids of all documents before it. It is the sum over the
    files before, of which there are few, plus a running sum within the file.
    """
    def checksum(batches):
        for batch in batches:
            tokens = batch.column("tokens")
            offsets = tokens.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(offsets).astype("int64")),
                 pa.array(crc, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_token_files(spark, path).withColumn("file", F.input_file_name())
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(F.col("file").alias("of_file"),
                         F.coalesce(F.sum("file_tokens").over(before), F.lit(0)).alias("file_start"))
    within = Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    read = (rows.select("file", "doc_id", "tokens")
            .mapInArrow(checksum, "file string, doc_id long, n_tokens long, ids_crc32 long")
            .withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))))
    return (read.join(F.broadcast(files), F.col("file") == F.col("of_file"))  # one row per file
            .select("doc_id", (F.col("file_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
