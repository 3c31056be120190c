"""Window operators: top rows per group, group means, running totals.

Top-n filters compare the rank to a literal, which lets Spark insert a
per-partition group limit before the shuffle, so each task forwards at most
``n`` rows per group. Group means that would put a hot group into one window
partition are computed as an aggregate and joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= n)


def top_ranks_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                        rank_name: str = "rank") -> DataFrame:
    """Rows whose dense rank within the group is at most ``n``; ties share a rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.dense_rank().over(w)).filter(F.col(rank_name) <= n)


def running_total(df: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """Cumulative sum in ``order``, rows of equal order value sharing one total.

    Use on already aggregated rows only: a window without a partition runs in
    a single task.
    """
    w = Window.orderBy(F.col(order).asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def prefix_sum(df: DataFrame, order: Sequence[Column | str], value: str, name: str,
               keys: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum of ``value`` within ``keys`` in ``order``, the row's own value included.

    Fit for tables and groups of any size: rows are divided into ranges of keys
    and order, each range sums its own rows, and it starts from the total of
    the group's earlier ranges. Rows equal in ``order`` follow one another in
    any order. ``df`` is computed twice (once to find the ranges), so pass
    stored rows where that is costly.
    """
    ranged = materialize(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*keys, "_part").agg(F.sum(value).alias("_total"))  # one row per range and group
              .select(*keys, "_part", F.sum("_total").over(earlier).alias(value), F.lit(True).alias("_start")))
    running = (Window.partitionBy(*keys, "_part").orderBy(F.col("_start").desc(), *order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn("_start", F.lit(False)).unionByName(starts, allowMissingColumns=True)
            .withColumn(name, F.sum(value).over(running))
            .where(~F.col("_start")).drop("_start", "_part"))


def running_total_by_value(df: DataFrame, order: Column, value: str, name: str) -> DataFrame:
    """As :func:`running_total`, for tables of any size.

    Rows of equal ``order`` value share one total, so values are summed first
    and only distinct ones are brought into order.
    """
    per_value = df.groupBy(order.alias("_order")).agg(F.sum(value).alias("_sum"))
    totals = prefix_sum(per_value, ["_order"], "_sum", name).select("_order", name)
    return df.join(totals, order.eqNullSafe(F.col("_order")), "left").drop("_order")
