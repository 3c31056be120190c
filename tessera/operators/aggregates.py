"""Grouping operators. Spark combines each aggregate map-side before the shuffle,
so a hot key is reduced to one partial row per task before it moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Identical rows (after projecting to ``cols``) collapse to one."""
    return (df.select(*cols) if cols else df).distinct()


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n") -> DataFrame:
    """Keys seen more than once, with their counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row that is largest by ``order``, then by its own values.

    A single grouped ``max`` over a struct, so it is combined map-side.
    """
    values = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c) for c in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in values])
