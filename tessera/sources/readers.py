"""Readers for raw exports: Parquet staging tables and delimited text files.

Every reader takes a declared schema, so a load never infers types and a
changed export fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators.joins import checked_broadcast
from tessera.sources.schemas import RAW_TABLES


def raw_path(raw_dir: str, table: str) -> str:
    """Location of a staged raw table inside a folder of Parquet tables."""
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str,
             schema: StructType | None = None) -> DataFrame:
    """Reads one staged raw table with its declared schema.

    Parquet applies column pruning and filter pushdown, so callers select only
    what they use and the scan reads only those columns.
    """
    schema = schema or RAW_TABLES[table]
    path = raw_path(raw_dir, table)
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:  # a renamed column would otherwise load as NULLs
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def _fill_null_text(df: DataFrame) -> DataFrame:
    """An empty text field loads as '' (as a SQL bulk load would), not NULL."""
    return df.select([
        F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def load_csv(spark: SparkSession, path: str, schema: StructType,
             multi_line: bool = False) -> DataFrame:
    """Loads comma-separated, double-quoted, backslash-escaped text by position.

    The header line is skipped, not matched. Empty text fields become ''.
    ``multi_line`` allows quoted fields with line breaks; it makes a file
    unsplittable, so keep it off for large line-per-row exports.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", True)
          .option("quote", '"').option("escape", "\\")
          .option("multiLine", multi_line).option("mode", "PERMISSIVE")
          .option("encoding", "UTF-8")
          .csv(path))
    return _fill_null_text(df)


def load_quoted_csv(spark: SparkSession, path: str, schema: StructType,
                    multi_line: bool = False) -> DataFrame:
    """As :func:`load_csv`, with a doubled quote ("") as the escaped quote."""
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", True)
          .option("quote", '"').option("escape", '"')
          .option("multiLine", multi_line).option("mode", "PERMISSIVE")
          .option("encoding", "UTF-8")
          .csv(path))
    return _fill_null_text(df)


def load_csv_folder(spark: SparkSession, folder: str, header_names: dict[str, str],
                    with_position: bool = True) -> DataFrame:
    """Reads every ``*.csv`` of a folder as one text table, matching columns by header.

    Files whose header does not hold exactly the given header names fail the
    read (``enforceSchema=False``) instead of silently swapping columns.
    Missing values stay NULL. With ``with_position``, each line gets its file
    name (``src_file``) and its line number within the file (``src_row``,
    from 1 for the first data line), which fix the line order.
    """
    schema = StructType([StructField(h, StringType(), True) for h in header_names])
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", False)
          .option("quote", '"').option("escape", '"')
          .option("pathGlobFilter", "*.csv")
          .csv(folder))
    columns = [F.col(f"`{h}`").alias(n) for h, n in header_names.items()]
    if not with_position:
        return df.select(columns)
    return numbered(df.withColumn("src_file", F.col("_metadata.file_name")), "src_row").select(
        *columns, "src_file", F.col("src_row").cast("bigint").alias("src_row"))


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """Adds to rows read from files the place of each row in its file, from 1.

    Large files are read in splits. The rows of each split are counted first;
    its own rows then follow on those of the earlier splits, so no file passes
    through one task. ``rows`` come straight from a reader.
    """
    placed = rows.withColumns({"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start"),
                               "_seq": F.monotonically_increasing_id()})
    splits = placed.groupBy("_file", "_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("_file", "_start", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1)
                           .alias("_shift"))
    return (placed.join(checked_broadcast(shifts), ["_file", "_start"])
            .withColumn(name, F.col("_seq") + F.col("_shift")).drop("_file", "_start", "_seq", "_shift"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` of the text files that
    :func:`tessera.sources.sinks.write_lines` wrote to ``folder``. Lines end with a
    line feed only, as carriage returns can be part of a value."""
    lines = spark.read.schema("value string, file_name string").option("lineSep", "\n").text(folder)
    return numbered(lines, "line_no").select("file_name", "line_no", F.col("value").alias("line"))
