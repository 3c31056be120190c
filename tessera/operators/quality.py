"""Data-quality audits: table profiles, primary and foreign key checks, star pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators.joins import orphans, remove_orphans

PROFILE_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
    StructField("row_count", LongType(), False),
    StructField("non_null", LongType(), False),
])


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: its type, the row count and the non-NULL count ('' counts).

    All counts come from one aggregate over the table, then are unpivoted.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                     F.col(f"_nn{i}").alias("non_null"))
            for i, c in enumerate(cols)])).alias("_c"))
    return stacked.select(F.lit(table_name).alias("table_name"), "_c.column_name",
                          "_c.data_type", F.col("_rows").alias("row_count"), "_c.non_null")


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with the number of rows whose key has a NULL part or repeats."""
    null_part = None
    for k in keys:
        c = F.col(k).isNull()
        null_part = c if null_part is None else null_part | c
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when((F.col("_n") > 1) | null_part, F.col("_n"))),
                                  F.lit(0)).cast("bigint").alias("violations"))


@dataclass(frozen=True)
class Relation:
    """A foreign key: ``child.child_column`` refers to ``parent.parent_column``."""
    child: str
    child_column: str
    parent: str
    parent_column: str


def check_primary_keys(spark: SparkSession, tables: dict[str, DataFrame],
                       keys: dict[str, Sequence[str]]) -> DataFrame:
    """Primary-key violations per table: check, table_name, key_columns, violations."""
    parts = [
        primary_key_violations(tables[t], k).select(
            F.lit("primary").alias("check"), F.lit(t).alias("table_name"),
            F.lit(",".join(k)).alias("key_columns"), "violations")
        for t, k in keys.items()
    ]
    return _union(parts)


def check_foreign_keys(tables: dict[str, DataFrame], relations: Sequence[Relation]) -> DataFrame:
    """Rows with a non-NULL key that has no parent, per relation."""
    parts = []
    for r in relations:
        child = tables[r.child].filter(F.col(r.child_column).isNotNull())
        bad = orphans(child, tables[r.parent], r.child_column, r.parent_column)
        parts.append(bad.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit("foreign").alias("check"), F.lit(r.child).alias("table_name"),
            F.lit(r.child_column).alias("key_columns"), "violations"))
    return _union(parts)


def count_relation_orphans(tables: dict[str, DataFrame], relations: Sequence[Relation]) -> DataFrame:
    """Child rows whose key matches no parent key, NULL keys included, per relation."""
    parts = []
    for r in relations:
        bad = orphans(tables[r.child], tables[r.parent], r.child_column, r.parent_column)
        parts.append(bad.agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")).select(
            F.lit(r.child).alias("child_table"), F.lit(r.child_column).alias("child_column"),
            F.lit(r.parent).alias("parent_table"), "orphan_rows"))
    return _union(parts)


def prune_star(tables: dict[str, DataFrame], relations: Sequence[Relation],
               order: Sequence[str]) -> dict[str, DataFrame]:
    """Removes child rows without a parent, tables in ``order`` (parents first).

    Each child is checked against its parent as already pruned, so a deleted
    order takes its items, payments and reviews with it. NULL keys stay.
    """
    out = dict(tables)
    for t in order:
        df = out[t]
        for r in relations:
            if r.child == t:
                df = remove_orphans(df, out[r.parent], r.child_column, r.parent_column)
        out[t] = df
    return out


def carry_filter(tables: dict[str, DataFrame], relations: Sequence[Relation], start: str, kept: DataFrame,
                 carry: Sequence[str] = ()) -> dict[str, DataFrame]:
    """The rows of every table that relations link to the ``kept`` rows of table ``start``.

    Relations are followed from child to parent and from parent to child, along
    the shortest chain. A row counts once however many kept rows it is linked
    to; NULL keys link nothing. Columns of ``kept`` named in ``carry`` are passed
    on: a row then counts once for each combination of their values, so many
    filters are answered together.
    """
    out, queue = {start: kept}, [start]
    for at in queue:
        for r in relations:
            near, far, far_column = ((r.parent_column, r.child, r.child_column) if r.parent == at else
                                     (r.child_column, r.parent, r.parent_column) if r.child == at else (None, at, None))
            if far not in out:
                keys = (out[at].select(*carry, F.col(near).alias("_key")).filter(F.col("_key").isNotNull()).distinct())
                out[far] = tables[far].join(keys, F.col(far_column) == F.col("_key"), "inner").drop("_key")
                queue.append(far)
    return out


def _union(parts: list[DataFrame]) -> DataFrame:
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df
