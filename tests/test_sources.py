"""CSV loaders and the versioned table store, on files the tests write."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.sources.readers import load_csv, load_csv_folder, load_quoted_csv
from tessera.sources.schemas import SHOP_EXPORT_HEADERS, text_schema
from tessera.sources.sinks import TableStore, replace_table


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_quoted_csv_keeps_commas_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up export: a byte-order mark, a quoted field with a comma, a doubled quote
    # and a line break, and an empty field.
    path = _write(folder, "t.csv", '﻿a,b,c\n1,"x, ""y""\nz",\n')
    rows = load_quoted_csv(spark, path, text_schema(["a", "b", "c"]), multi_line=True).collect()
    assert [tuple(r) for r in rows] == [("1", 'x, "y"\nz', "")]


def test_csv_is_loaded_by_position_with_backslash_escapes(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = _write(folder, "t.csv", 'x,y,z\n1,"say \\"hi\\", twice",\n2,b,c\n')  # made-up rows
    rows = load_csv(spark, path, text_schema(["a", "b", "c"])).orderBy("a").collect()
    assert [tuple(r) for r in rows] == [("1", 'say "hi", twice', ""), ("2", "b", "c")]


def test_export_folder_matches_columns_by_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address\n"
    _write(folder, "a.csv", header + '1,"Cable, long",2,3.00,01/05/19 11:05,"1 A St, Dallas, TX 75001"\n'
                            + '1,Phone,1,9.00,01/05/19 11:05,"1 A St, Dallas, TX 75001"\n')
    _write(folder, "b.csv", header + '2,Phone,1,9.00,02/05/19 10:00,"2 B St, Austin, TX 73301"\n')
    df = load_csv_folder(spark, folder, SHOP_EXPORT_HEADERS)
    got = sorted((r["src_file"], r["src_row"], r["order_id"], r["product"]) for r in df.collect())
    assert got == [("a.csv", 1, "1", "Cable, long"), ("a.csv", 2, "1", "Phone"), ("b.csv", 1, "2", "Phone")]


@pytest.mark.parametrize("header", [
    "Order ID,Item,Quantity Ordered,Price Each,Order Date,Purchase Address",
    "Product,Order ID,Quantity Ordered,Price Each,Order Date,Purchase Address",
])
def test_export_folder_fails_on_a_header_mismatch(spark, header):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.csv", header + "\n1,x,1,1,,\n")
    with pytest.raises(Exception):
        load_csv_folder(spark, folder, SHOP_EXPORT_HEADERS).collect()


def test_table_versions_replace_without_doubling(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    replace_table(store, "t", spark.range(3))
    again = replace_table(store, "t", spark.range(3).withColumn("id", F.col("id") + 10))
    assert sorted(r[0] for r in again.collect()) == [10, 11, 12]
    assert sorted(r[0] for r in store.read("t").collect()) == [10, 11, 12]


def test_tsv_extracts_round_trip_exactly(spark, data_root):
    from tessera.plans import rentals
    from tessera.sources.readers import read_raw
    from tessera.sources.sinks import as_text_extract
    from tests.conftest import as_bag
    folder = os.path.join(data_root, "sf0.01")
    reviews = rentals.clean_guest_reviews(read_raw(spark, folder, "guest_reviews"))
    back = rentals.run_export_reviews_extract(spark, folder)
    assert back.columns == reviews.columns
    assert as_bag(back.collect()) == as_bag(as_text_extract(reviews).collect())
    # Every field is free of the separators, so each line splits into the column count.
    assert back.filter(F.col("comments").rlike("[\t\r\n\"]")).count() == 0
