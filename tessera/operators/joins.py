"""Equi-joins: joins with very frequent keys, lookups and orphan handling.

No join here hints a broadcast of a side whose size grows with the data.
Spark's adaptive execution measures each shuffled side at run time and
broadcasts it only under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
otherwise it keeps a sort-merge join and splits skewed partitions (a listing
or seller holding a large share of rows). Only fixed small lookups, whose
row count is checked first, are broadcast explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is broadcast explicitly (rows).
MAX_BROADCAST_LOOKUP_ROWS = 100_000


def checked_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_LOOKUP_ROWS) -> DataFrame:
    """Broadcast hint for a lookup proven small by counting it; else the lookup as is."""
    n = lookup.count()
    return F.broadcast(lookup) if n <= max_rows else lookup


def frequent_keys(df: DataFrame, key: str, share: float = 0.005) -> list:
    """Values of ``key`` that more than ``share`` of all rows hold.

    One pass with a frequent-items sketch that tracks a fixed number of values,
    so at most 1 / ``share`` of them come back, whatever the table's size. Only
    the key column is read.
    """
    most = round(1 / share)
    found = df.select(F.col(key).alias("k")).agg(F.expr(f"approx_top_k(k, {most}, {50 * most})").alias("top"),
                                                 F.count("*").alias("rows")).first()
    return [item["item"] for item in found["top"] or [] if item["item"] is not None and item["count"] > share * found["rows"]]


def spread_join(rows: DataFrame, other: DataFrame, key: str, how: str = "left",
                frequent: Sequence | None = None, parts: int = 32) -> DataFrame:
    """Join in which a key that very many of ``rows`` hold is shared by ``parts`` tasks.

    Only ``frequent`` keys are split, by default those that
    :func:`frequent_keys` finds in ``rows``: their rows in ``other`` are repeated
    once for every part, and each of ``rows`` meets one of the repeats, chosen by
    a hash of its values. The result is that of a plain ``left`` or ``inner``
    join; where ``other`` turns out small, Spark broadcasts it instead. Rows of
    a stream come in bounded batches, so none of their keys is split.
    """
    if how not in ("left", "inner"):  # others would return the repeats themselves
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    if frequent is None:
        frequent = [] if rows.isStreaming else frequent_keys(rows, key)
    split = F.coalesce(F.col(key).isin(list(frequent)), F.lit(False))
    part = F.when(split, F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int")).otherwise(0)
    repeats = F.when(split, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return (rows.withColumn("_part", part)
            .join(other.withColumn("_part", F.explode(repeats)), on=[key, "_part"], how=how).drop("_part"))


def translate_values(df: DataFrame, lookup: DataFrame, column: str, lookup_key: str,
                     lookup_value: str, fallback: Column) -> DataFrame:
    """Replaces ``column`` by its translation, else by ``fallback``.

    The join compares the raw code exactly. The lookup has one row per code.
    """
    lk = lookup.select(F.col(lookup_key).alias("_code"), F.col(lookup_value).alias("_tr"))
    out = df.join(checked_broadcast(lk), F.col(column) == F.col("_code"), "left")
    return out.withColumn(column, F.coalesce(F.col("_tr"), fallback)).drop("_code", "_tr")


def parent_keys(parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL keys of a parent table, pre-aggregated before any join."""
    return (parent.select(F.col(parent_key).alias("_pk"))
            .filter(F.col("_pk").isNotNull()).distinct())


def count_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> int:
    """Child rows whose key equals no parent key; NULL keys count as orphans."""
    return orphans(child, parent, child_key, parent_key).count()


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Child rows whose key equals no parent key (NULL keys included)."""
    keys = parent_keys(parent, parent_key)
    return child.join(keys, F.col(child_key) == F.col("_pk"), "left_anti")


def remove_orphans(child: DataFrame, parent: DataFrame, child_key: str,
                   parent_key: str) -> DataFrame:
    """Deletes rows whose non-NULL key has no parent; NULL keys always survive.

    One left join against the distinct parent keys marks each row, so the
    child is scanned once and its row count cannot grow.
    """
    keys = parent_keys(parent, parent_key).withColumn("_hit", F.lit(True))
    marked = child.join(keys, F.col(child_key) == F.col("_pk"), "left")
    return (marked.filter(F.col(child_key).isNull() | F.col("_hit").isNotNull())
            .drop("_pk", "_hit"))
