"""Stored results belong to their source, and unreadable or renamed input is an error."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.functions.dates import parse_iso_date
from tessera.functions.numbers import parse_unsigned
from tessera.operators.filters import numeric_id
from tessera.operators.ordering import preview
from tessera.plans import marketplace, rentals, retail
from tessera.sources.readers import read_raw
from tessera.sources.sinks import TableStore, insert_typed, publish_view


def test_results_of_two_folders_in_one_session_stay_apart(spark, sf001, sf0001):
    for run in (rentals.run_reviewer_cohort, rentals.run_merge_listing_snapshots):
        sizes = [run(spark, folder).count() for folder in (sf001, sf0001, sf001)]
        assert sizes[0] == sizes[2] > sizes[1] > 0


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("12\n", "2024-01-02\n")], "n string, d string").select(
        numeric_id("n"), parse_unsigned("n"), parse_iso_date("d")).first()
    assert tuple(row) == (False, None, None)


def test_a_renamed_column_fails(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    (read_raw(spark, sf0001, "shop_lines").withColumnRenamed("product", "item")
     .write.parquet(f"{folder}/shop_lines.parquet"))
    with pytest.raises(ValueError, match="product"):
        read_raw(spark, folder, "shop_lines")


def test_a_damaged_commit_log_is_an_error_not_an_empty_table(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert store.latest_path("orders") is None
    log = f"{store.root}/orders/_commits"
    os.makedirs(log)
    with open(f"{log}/part-0.parquet", "w") as file:  # made up: not a Parquet file
        file.write("damaged")
    with pytest.raises(Exception, match="(?i)parquet"):
        store.latest_path("orders")


@pytest.mark.parametrize("block", [2, 3, 256])
def test_baskets_keep_empty_products_at_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(retail, "BLOCK_LINES", block)
    rows = [("1", p, "f.csv", i) for i, p in enumerate(["A", "", None, None, "", "B"], 1)]
    sales = spark.createDataFrame(rows, "order_id string, product string, src_file string, src_row bigint")
    assert retail.order_baskets(sales).first()["basket"] == "A,,,B"


def test_keywords_are_split_before_they_are_lower_cased(spark):
    rows = spark.createDataFrame([(1, "İstanbul ruim")], "review_score int, review_comment_message string")
    assert {r["word"] for r in marketplace.review_keywords(rows).collect()} == {"i̇stanbul", "ruim"}


def test_every_host_keeps_its_listings_without_nights(spark, sf0001):
    raw = read_raw(spark, sf0001, "listings")
    clean = rentals.clean_listings(raw)
    none = rentals.listing_performance(rentals.month_totals(rentals.type_calendar(
        read_raw(spark, sf0001, "listing_calendar").limit(0)), clean), clean)
    hosts = rentals.host_portfolio(none, clean).collect()
    assert sum(h["listings"] for h in hosts) == clean.select("listing_id").distinct().count()
    assert all(h["booked_revenue"] == 0 and h["occupancy"] is None for h in hosts)


def test_rows_are_added_to_a_declared_table(spark):
    store, name = TableStore(spark), f"contacts_{uuid.uuid4().hex}"
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    insert_typed(store, name, spark.createDataFrame([(1, "Ann")], "id int, name string"), schema)
    # columns are matched by name and cast to the declared types
    found = insert_typed(store, name, spark.createDataFrame([("Bob", 2)], "name string, id int"), schema)
    assert found.schema == schema == store.read(name).schema
    assert sorted(map(tuple, found.collect())) == [(1, "Ann"), (2, "Bob")]
    publish_view(found, name)
    assert [r["id"] for r in preview(spark.table(name), 1, [F.col("id").desc()]).collect()] == [2]


def test_adding_rows_leaves_earlier_files_alone(spark):
    store, name = TableStore(spark), f"added_{uuid.uuid4().hex}"
    for i in range(3):
        store.add(name, spark.range(i, i + 1), source="a", piece=str(i % 2))  # the third replaces the first
    first = store.record(name).parts
    store.add(name, spark.range(7, 8), source="b")
    assert store.record(name).parts[:2] == first
    assert sorted(r[0] for r in store.read(name).collect()) == [1, 2, 7]
    assert sorted(r[0] for r in store.read(name, source="a").collect()) == [1, 2]
    store.add(name, spark.range(9, 10), source="a", piece="0", fresh=True)
    assert sorted(r[0] for r in store.read(name).collect()) == [7, 9]
    with pytest.raises(ValueError, match="other columns"):
        store.add(name, spark.range(1).toDF("other"))


def test_a_table_changed_by_another_job_is_not_overwritten(spark):
    store, name = TableStore(spark), f"contested_{uuid.uuid4().hex}"
    store.write(name, spark.range(1))
    seen = store.record(name)
    store.write(name, spark.range(2))
    with pytest.raises(FileExistsError):
        store.commit(name, seen, seen.parts, spark.range(1).schema)
    assert store.read(name).count() == 2
    open(f"{store.root}/{name}/_commits/{3:012d}.json", "w").close()  # its writer stopped before it was complete
    assert store.read(name).count() == 2
    store.write(name, spark.range(5))
    assert store.read(name).count() == 5


def test_a_merge_rewrites_only_buckets_with_new_keys(spark):
    store, name = TableStore(spark), f"merged_{uuid.uuid4().hex}"
    rows = spark.range(200).select("id", F.lit(0).alias("version"), F.lit("old").alias("value"))
    store.merge(name, rows, ["id"], [F.col("version")], buckets=16)
    before = store.record(name).parts
    update = spark.createDataFrame([(5, 1, "new"), (5, 0, "older"), (300, 1, "new")], "id bigint, version int, value string")
    for _ in range(2):  # merging again changes nothing
        merged = {r["id"]: r["value"] for r in store.merge(name, update, ["id"], [F.col("version")]).collect()}
        assert merged == {**{i: "old" for i in range(200)}, 5: "new", 300: "new"}
    assert len(set(before) - set(store.record(name).parts)) <= 2 < len(before)
