"""Prepares a corpus for training: filters, removes near-duplicates and encodes.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir), where
``docs`` is the table that the step before it kept and ``sf_dir`` the folder
with the other tables, and returns the documents it keeps; the last returns
their token ids and the text that those decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.chunk_encoding import encode_documents
from tessera.llm.common import read_table, stored
from tessera.llm.decontamination import drop_test_passages
from tessera.llm.jobs import default_tokenizer
from tessera.llm.language import keep_known_languages, train_languages
from tessera.llm.near_duplicates import keep_one_of_each_group
from tessera.llm.toxicity import drop_toxic, train_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold toxic sentences."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter; text in any language stays."""
    return keep_known_languages(docs, train_languages(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return drop_test_passages(docs, read_table(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes what is left and decodes it again: ``doc_id``, ``n_tokens``, packed ``token_ids`` and ``decoded``."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
