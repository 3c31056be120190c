"""Loads raw CSV exports, held as lines of text, into raw tables.

A quoted field may hold line breaks, so a record can span lines. Whether a line
starts inside a quoted field follows from the number of quotes before it, which
is counted per block of lines first; no task needs a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.operators.joins import checked_broadcast
from tessera.session import prepare
from tessera.sources.readers import read_raw
from tessera.sources.schemas import RAW_TABLES, SHOP_EXPORT_HEADERS
from tessera.sources.sinks import TableStore, materialize, replace_table

EXPORT_LINES = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                           StructField("line", StringType())])
# How the names of export files start, and the raw table that each kind is loaded into.
EXPORT_TABLES = {
    "rentals/listings": "listings",
    "rentals/calendar": "listing_calendar",
    "rentals/reviews": "guest_reviews",
    "marketplace/customers": "buyers",
    "marketplace/sellers": "sellers",
    "marketplace/products": "products",
    "marketplace/category_names": "category_names",
    "marketplace/orders": "market_orders",
    "marketplace/order_items": "order_lines",
    "marketplace/order_payments": "order_payments",
    "marketplace/order_reviews": "order_reviews",
    "marketplace/geolocation": "geolocation",
    "retail/export": "shop_lines",
}
BACKSLASH_FILES = ("rentals/calendar", "rentals/reviews")  # write a quote as \" instead of ""
BLOCK_LINES = 10_000

# A comma and the field after it, for either way of writing quotes.
_DOUBLED = r'(?s),("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_BACKSLASH = r'(?s),("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,]*+)'


def _starts_with(prefixes) -> Column:
    found = F.lit(False)
    for prefix in prefixes:
        found = found | F.col("file_name").startswith(prefix)
    return found


def csv_records(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, fields``: each record with the line it starts on and its
    unquoted values. ``fields`` is NULL for an empty line outside quotes."""
    backslash = _starts_with(BACKSLASH_FILES)
    line = F.coalesce("line", F.lit(""))
    quotes = F.regexp_count(F.when(backslash, F.regexp_replace(line, r"(?s)\\.", "")).otherwise(line), F.lit('"'))
    block = Window.partitionBy("file_name", "block").orderBy("line_no")
    earlier_lines = block.rowsBetween(Window.unboundedPreceding, -1)
    rows = (lines.select("file_name", "line_no", line.alias("line"), quotes.alias("quotes"),
                         F.floor(F.col("line_no") / BLOCK_LINES).alias("block"))
            .withColumn("before", F.coalesce(F.sum("quotes").over(earlier_lines), F.lit(0)) % 2))
    # A record starts where the quotes before it are even in number. For each block, its
    # last such line is known for both cases: an even and an odd number before the block.
    blocks = rows.groupBy("file_name", "block").agg(
        F.sum("quotes").alias("quotes"),
        *[F.max(F.when(F.col("before") == odd, F.col("line_no"))).alias(f"last_{odd}") for odd in (0, 1)])
    earlier_blocks = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (blocks.withColumn("odd", F.coalesce(F.sum("quotes").over(earlier_blocks), F.lit(0)) % 2)
              .withColumn("last", F.when(F.col("odd") == 0, F.col("last_0")).otherwise(F.col("last_1")))
              .select("file_name", "block", "odd", F.max("last").over(earlier_blocks).alias("open_since")))
    start = F.max(F.when(F.col("before") == F.col("odd"), F.col("line_no"))).over(block)
    records = (rows.join(blocks, on=["file_name", "block"], how="inner")
               .select("file_name", F.coalesce(start, F.col("open_since")).alias("start"), "line_no", "line")
               .groupBy("file_name", F.col("start").alias("line_no"))
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
               .withColumn("record", F.array_join(F.col("parts.line"), "\n")))
    text = F.concat(F.lit(","), F.col("record"))

    def unquoted(value: Column) -> Column:
        inner = F.substring(value, F.lit(2), F.length(value) - 2)
        plain = F.when(backslash, F.regexp_replace(inner, r"(?s)\\(.)", "$1")).otherwise(
            F.replace(inner, F.lit('""'), F.lit('"')))
        return F.when(value.startswith('"'), plain).otherwise(value)

    fields = F.when(backslash, F.regexp_extract_all(text, F.lit(_BACKSLASH), F.lit(1))).otherwise(
        F.regexp_extract_all(text, F.lit(_DOUBLED), F.lit(1)))
    return records.select("file_name", "line_no",
                          F.when(F.col("record") != "", F.transform(fields, unquoted)).alias("fields"))


def with_headers(records: DataFrame) -> DataFrame:
    """Adds each file's ``header`` and the ``status`` of its records: 'loaded' if they have
    as many fields, else 'rejected'; NULL for the header itself and for empty lines."""
    first = F.min(F.when(F.col("fields").isNotNull(), F.struct("line_no", "fields")))
    headers = records.groupBy("file_name").agg(first.alias("first")).select(
        "file_name", F.col("first.line_no").alias("header_line"), F.col("first.fields").alias("header"))
    data = F.col("fields").isNotNull() & (F.col("line_no") > F.col("header_line"))
    fits = F.size("fields") == F.size("header")
    return records.join(checked_broadcast(headers), "file_name", "left").select(
        "file_name", "line_no", "fields", "header",
        F.when(data, F.when(fits, "loaded").otherwise("rejected")).alias("status"))


def export_table(records: DataFrame, prefix: str, *more: Column) -> DataFrame:
    """The loaded records of one kind of file as its raw table, all values as text, and any ``more`` columns.

    Shop exports are matched by header name, as some months order their columns
    differently; a ValueError names a file that lacks one. Their rows keep their
    file and line. Other files are read by position.
    """
    table = EXPORT_TABLES[prefix]
    rows = records.where(F.col("file_name").startswith(prefix))
    if table != "shop_lines":
        names = RAW_TABLES[table].names
        return rows.where(F.col("status") == "loaded").select(
            *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(names)], *more)
    wanted = F.array(*map(F.lit, SHOP_EXPORT_HEADERS))
    lacking = rows.where(F.size(F.array_except(wanted, "header")) > 0).select("file_name", "header").first()
    if lacking:
        raise ValueError(f"{lacking['file_name']} lacks the columns {sorted(set(SHOP_EXPORT_HEADERS) - set(lacking['header']))}")
    place = lambda heading: (F.array_position("header", heading) - 1).cast("int")
    return rows.where(F.col("status") == "loaded").select(
        *[F.get("fields", place(heading)).alias(name) for heading, name in SHOP_EXPORT_HEADERS.items()],
        F.col("file_name").alias("src_file"), F.col("line_no").alias("src_row"), *more)


def load_report(records: DataFrame) -> DataFrame:
    """Loaded and rejected records per file."""
    return records.groupBy("file_name").agg(F.count_if(F.col("status") == "loaded").alias("row_count"),
                                            F.count_if(F.col("status") == "rejected").alias("rejected"))


def run_load_raw_exports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads every export file into its raw table (stored as ``raw_<table>``) and
    reports loaded and rejected records per file."""
    prepare(spark)
    records = materialize(with_headers(csv_records(read_raw(spark, raw_dir, "raw_exports", EXPORT_LINES))))
    tables = {table: export_table(records, prefix) for prefix, table in EXPORT_TABLES.items()}
    for table, rows in tables.items():  # headers are checked before anything is stored
        replace_table(TableStore(spark), f"raw_{table}", rows)
    return load_report(records)
