"""The corpus operations applied to a folder of tables.

Each job reads ``<folder>/<table>.parquet`` and returns a narrow table with the
integer key of every row, ready to compare or join. Scores are made by models
that learn only from part of the labelled documents; ``held_out`` marks the
others, on which accuracy can be measured.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.chunk_encoding import encode_documents
from tessera.llm.clustering import cluster_vectors
from tessera.llm.common import id_fold, new_folder, read_table
from tessera.llm.decontamination import find_test_passages
from tessera.llm.importance import draw_like_targets
from tessera.llm.language import identify_languages, train_languages
from tessera.llm.mixing import mix_sources
from tessera.llm.near_duplicates import near_duplicate_groups
from tessera.llm.quality import score_quality, train_quality
from tessera.llm.sharding import shard_places, write_shards
from tessera.llm.token_files import token_checksums, write_token_files
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.llm.vector_search import nearest_vectors
from tessera.llm.web_archives import archive_pages

END_ID = 2


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents as token ids and returns where each starts, with checksums."""
    path = new_folder(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path or default_tokenizer(), END_ID)
    return token_checksums(spark, path)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def _predicted(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), id_fold(F.col("doc_id"), 5) == 0
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return _predicted(score_toxicity(docs, model), held_out)


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs, held_out = read_table(spark, folder, "documents"), id_fold(F.col("doc_id"), 3) == 1
    model = train_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return _predicted(score_quality(docs, model), held_out)


def archive_web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    return archive_pages(spark, read_table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs, held_out = read_table(spark, folder, "documents"), id_fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, train_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other vectors for every hundredth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def encode_texts(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer())
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def deal_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents in 16 shards of equal size in bytes, and lists them from there."""
    written = write_shards(read_table(spark, folder, "documents"), new_folder(spark, "shards"))
    return shard_places(written).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages, with the share of each passage found."""
    return find_test_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster, distance and centroid digest of every vector, after five rounds of k-means."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def draw_benchmark_like_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a quarter of the documents, in proportion to their likeness to the benchmark texts."""
    return draw_like_targets(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def balance_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources by weight."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")
