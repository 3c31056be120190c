"""Loads export files from disk and builds every clean table and the star schema from them.

Each file is loaded once: its records become one part of the raw table that its
name stands for, and files whose part is there are skipped, also after a stop.
The clean tables are then built from all files loaded so far.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions.text import col
from tessera.operators.filters import keep_numeric_ids
from tessera.plans import marketplace, rentals, retail
from tessera.plans.exports import EXPORT_LINES, EXPORT_TABLES, csv_records, export_table, with_headers
from tessera.session import prepare
from tessera.sources.readers import read_lines, read_raw
from tessera.sources.schemas import RAW_TABLES
from tessera.sources.sinks import TableStore, insert_typed, materialize, replace_table, source_tag, write_lines

# Tables whose records are dropped if their listing id has anything but digits.
NUMBERED_BY_LISTING = ("listing_calendar", "guest_reviews")
REJECTED = "rejected_records"


def typed_export(rows: DataFrame, table: str) -> DataFrame:
    """Text records as the declared columns of ``table``. Text that is no number becomes
    NULL where a number is declared. An empty shop field is NULL, elsewhere ''."""
    if table in NUMBERED_BY_LISTING:
        rows = keep_numeric_ids(rows, "listing_id")
    columns = []
    for field in RAW_TABLES[table].fields:
        if not isinstance(field.dataType, StringType):
            columns.append(col(field.name).try_cast(field.dataType).alias(field.name))
        elif table == "shop_lines" and field.name != "src_file":
            columns.append(F.nullif(field.name, F.lit("")).alias(field.name))
        else:
            columns.append(F.col(field.name))
    return rows.select(*columns, "piece")


def not_loaded(store: TableStore, lines: DataFrame) -> list[str]:
    """Names of the files in ``lines`` whose records the raw tables don't hold yet."""
    loaded = set().union(*(store.pieces(table) for table in EXPORT_TABLES.values()))
    names = [row[0] for row in lines.select("file_name").distinct().collect()]  # one short text per file
    return [name for name in names if source_tag(name) not in loaded]


def load_new_files(store: TableStore, folder: str) -> None:
    """Adds the records of all export files in ``folder`` that aren't loaded yet to the
    raw tables, and those with too few or too many fields to ``rejected_records``."""
    lines = read_lines(store.spark, folder)
    if not (new := not_loaded(store, lines)):
        return
    piece = F.substring(F.sha1(F.col("file_name").cast("binary")), 1, 12)  # as source_tag names it
    records = materialize(with_headers(csv_records(lines.where(F.col("file_name").isin(new)))))
    rejected = records.where(F.col("status") == "rejected").select("file_name", "line_no", "fields", piece.alias("piece"))
    tables = {table: typed_export(export_table(records, prefix, piece.alias("piece")), table)
              for prefix, table in EXPORT_TABLES.items() if any(name.startswith(prefix) for name in new)}
    store.add_pieces(REJECTED, rejected, "piece")  # first, so a file that counts as loaded has its rejects
    for table, rows in tables.items():
        insert_typed(store, table, rows, RAW_TABLES[table], piece_column="piece")


def build_tables(store: TableStore) -> dict[str, DataFrame]:
    """Every clean table and star table, unpruned, from the raw tables of ``store``."""
    def raw(table: str) -> DataFrame:
        schema = RAW_TABLES[table]
        return store.read(table, schema) if store.exists(table) else store.spark.createDataFrame([], schema)

    listings = replace_table(store, "listings_clean", rentals.clean_listings(raw("listings")))
    return {"listings_clean": listings,
            "calendar_clean": rentals.clean_calendar(raw("listing_calendar"), listings),
            "reviews_clean": rentals.clean_guest_reviews(raw("guest_reviews")),
            "sales_clean": retail.clean_shop_lines(raw("shop_lines")),
            **marketplace.star_tables(raw), "dim_geolocation": marketplace.dim_geolocation(raw("geolocation"))}


def run_warehouse_from_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Puts the export files on disk, loads the new ones, and stores all clean tables, dimensions and facts.

    Returns per table the rows built, the rows stored (facts lose rows without
    a parent) and the NULLs in the built rows. A rerun after a stop goes on
    with the files that aren't loaded and replaces the tables built from them.
    """
    prepare(spark)
    store = TableStore(spark, namespace=f"warehouse/{source_tag(raw_dir)}")
    exports = read_raw(spark, raw_dir, "raw_exports", EXPORT_LINES)
    if new := not_loaded(store, exports):
        folder = store.new_path("files")
        write_lines(exports.where(F.col("file_name").isin(new)), folder)
        load_new_files(store, folder)
    built = {name: df if name == "listings_clean" else replace_table(store, f"built_{name}" if name in marketplace.FACTS else name, df)
             for name, df in build_tables(store).items()}
    pruned = marketplace.prune({name: df for name, df in built.items() if name[:4] in ("dim_", "fact")})
    rows = []
    for name, df in built.items():
        stored = replace_table(store, name, pruned[name]) if name in marketplace.FACTS else df
        missing = reduce(add, [F.count_if(F.col(c).isNull()) for c in df.columns])
        rows.append((name, *df.agg(F.count("*"), missing).first(), stored.count()))
    return (spark.createDataFrame(rows, "table_name string, built_rows bigint, missing_values bigint, stored_rows bigint")
            .select("table_name", "built_rows", "stored_rows", "missing_values"))
