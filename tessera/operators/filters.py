"""Row filters. Each is a single predicate, so Catalyst pushes it toward the scan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import col


def numeric_id(c: str | Column) -> Column:
    """True when the untrimmed value is only ASCII digits and fits a bigint."""
    c = col(c)
    return c.rlike(r"^[0-9]+\z") & c.try_cast("bigint").isNotNull()


def keep_numeric_ids(df: DataFrame, column: str) -> DataFrame:
    """Keeps rows whose untrimmed id is only digits and fits a bigint."""
    return df.filter(numeric_id(column))


def drop_blank_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drops rows where every one of ``columns`` (default: all) is NULL."""
    return df.dropna(how="all", subset=list(columns) if columns else None)


def drop_repeated_headers(df: DataFrame, column: str, header: str) -> DataFrame:
    """Drops rows whose ``column`` holds its header text; NULLs are kept."""
    return df.filter(~F.col(column).eqNullSafe(F.lit(header)))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """SQL wildcard match, e.g. ``'%@%'`` for "contains @"."""
    return df.filter(F.col(column).like(pattern))


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Keeps one calendar year as a half-open date range, which reaches the scan."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    return df.filter((F.col(column) >= F.lit(lo)) & (F.col(column) < F.lit(hi)))
