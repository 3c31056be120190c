"""Profiling of raw tables before they are cleaned.

Each table is read once: its row count and the non-NULL count of every
column come from a single aggregate (each task combines its rows before
anything moves), which is then turned into one row per column.
``value_frequencies`` counts the raw values of flag and status columns, so
their domains can be checked before the cleaning rules are fixed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.quality import profile_table
from tessera.sources.readers import raw_path

# The twelve raw tables of the three workloads.
RAW_TABLE_NAMES = [
    "listings", "listing_calendar", "guest_reviews",
    "buyers", "sellers", "products", "category_names", "market_orders", "order_lines",
    "order_payments", "order_reviews",
    "shop_lines",
]

# Flag and status columns whose raw domains are checked: (table, column).
FLAG_COLUMNS = [
    ("listing_calendar", "available"),
    ("listings", "host_is_superhost"),
    ("market_orders", "order_status"),
    ("order_payments", "payment_type"),
    ("order_reviews", "review_score"),
]

# DuckDB SQL over the raw tables stating the value frequencies; used to check the Spark job.
RAW_VALUE_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"COUNT(*) AS n FROM {t} GROUP BY {c}"
    for t, c in FLAG_COLUMNS)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row per (table, column)."""
    return reduce(DataFrame.unionByName, [profile_table(df, n) for n, df in tables.items()])


def value_frequencies(tables: dict[str, DataFrame],
                      columns: Sequence[tuple[str, str]] = FLAG_COLUMNS) -> DataFrame:
    """Rows per raw value of each (table, column); NULL is its own value."""
    parts = [tables[t].groupBy(F.col(c).cast("string").alias("value"))
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value",
                     F.col("n").cast("bigint").alias("n"))
             for t, c in columns]
    return reduce(DataFrame.unionByName, parts)


def _read_as_stored(spark: SparkSession, raw_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Raw tables with the types they are stored with (profiling reports those)."""
    return {n: spark.read.parquet(raw_path(raw_dir, n)) for n in names}


def run_profile_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Types, row counts and non-NULL counts of every column of the twelve raw tables."""
    return profile_tables(_read_as_stored(spark, raw_dir, RAW_TABLE_NAMES))


def run_raw_value_frequencies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw value counts of the calendar flag, superhost flag, order status,
    payment type and review score."""
    names = sorted({t for t, _ in FLAG_COLUMNS})
    return value_frequencies(_read_as_stored(spark, raw_dir, names))
