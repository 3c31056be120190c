"""Shared helpers: table access, stored intermediates, label folds and samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import storage_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder name under the session's shared storage folder."""
    return f"{storage_root(spark)}/llm/{kind}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that :func:`new_folder` named in this run, once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and returns the written rows, so
    later uses neither recompute it nor depend on the machines that made it."""
    path = new_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents.

    The sample is the labelled ids with the smallest hashes, so it is the same
    on every run and independent of the order of the rows. An id labelled
    twice takes its larger label, and of texts that share an id the largest is
    taken; rows without id or label take no part.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col("doc_id").alias("chosen_id"))
              .agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(limit))
    texts = docs.select(F.col("doc_id").alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.join(F.broadcast(chosen), F.col("text_id") == F.col("chosen_id"))  # at most ``limit`` rows
            .groupBy("text_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))
            .select("text", "label"))
