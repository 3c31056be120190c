"""Sorting and top-k. A sorted ``limit`` runs as a per-task top-k plus one merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows; pass an order for a repeatable answer."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; optionally numbered 1..k.

    The limit is applied before numbering, so the numbering window sees only
    ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    if rank_name is None:
        return top
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def competition_rank(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """1 + number of rows with a strictly higher ``value`` (ties share a rank).

    For small, already aggregated tables (one row per category or type).
    """
    return df.withColumn(rank_name, F.rank().over(Window.orderBy(F.col(value).desc_nulls_last())))
