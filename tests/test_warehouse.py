"""Export files on disk: numbered in parallel, loaded once, and built into all tables."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from tessera.plans import exports, warehouse
from tessera.sources.readers import load_csv_folder, read_lines, read_raw
from tessera.sources.schemas import SHOP_EXPORT_HEADERS
from tessera.sources.sinks import TableStore, source_tag, write_lines
from tests.conftest import as_bag

# Made-up lines: line breaks in quotes, a carriage return at the end, empty lines.
TEXT = ["a,b", '1,"x', "", 'y\r"', "2,z\r", ""] * 40


@pytest.fixture()
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    for name in names:
        spark.conf.set(name, "64")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_lines_of_a_file_read_by_several_tasks_keep_their_numbers(spark, small_splits):
    rows = [(f"retail/{f}.csv", i, line) for f in "ab" for i, line in enumerate(TEXT, 1)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    write_lines(spark.createDataFrame(rows, exports.EXPORT_LINES).repartition(5), folder)
    lines = read_lines(spark, folder)
    assert lines.rdd.getNumPartitions() > 10
    assert as_bag(lines.collect()) == as_bag(rows)


def test_shop_rows_read_by_several_tasks_keep_their_numbers(spark, small_splits):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/a.csv", "w") as file:
        file.write(",".join(SHOP_EXPORT_HEADERS) + "\n" + "".join(f"{i},Phone,1,9.00,01/05/19 11:05,x\n" for i in range(1, 60)))
    found = load_csv_folder(spark, folder, SHOP_EXPORT_HEADERS).select("order_id", "src_row").collect()
    assert sorted((r["src_row"], int(r["order_id"])) for r in found) == [(i, i) for i in range(1, 60)]


def test_every_file_is_loaded_once(spark, sf0001):
    copy = tempfile.mkdtemp(prefix="run-", dir="/tmp")  # a folder that no earlier run has loaded
    read_raw(spark, sf0001, "raw_exports", exports.EXPORT_LINES).write.parquet(f"{copy}/raw_exports.parquet")
    first = warehouse.run_warehouse_from_files(spark, copy).collect()
    store = TableStore(spark, namespace=f"warehouse/{source_tag(copy)}")
    parts = {table: store.record(table) for table in exports.EXPORT_TABLES.values() if store.exists(table)}
    assert warehouse.run_warehouse_from_files(spark, copy).collect() == first
    assert parts == {table: store.record(table) for table in parts}

    report = exports.run_load_raw_exports(spark, sf0001).collect()  # loads the same lines without files
    by_table: dict[str, int] = {}
    for row in report:
        table = next(t for p, t in exports.EXPORT_TABLES.items() if row["file_name"].startswith(p))
        by_table[table] = by_table.get(table, 0) + row["row_count"]
    built = {r["table_name"]: r["built_rows"] for r in first}
    for table, name in (("buyers", "dim_customers"), ("market_orders", "fact_orders"), ("order_lines", "fact_order_items"),
                        ("order_reviews", "fact_order_reviews"), ("products", "dim_products")):
        assert built[name] == by_table[table]
    assert store.read(warehouse.REJECTED).count() == sum(r["rejected"] for r in report)
    shop = exports.export_table(exports.with_headers(exports.csv_records(
        read_raw(spark, sf0001, "raw_exports", exports.EXPORT_LINES))), "retail/export")
    assert as_bag(store.read("shop_lines").select("src_file", "src_row").collect()) == as_bag(shop.select("src_file", "src_row").collect())


def test_a_later_file_leaves_the_parts_of_the_others_alone(spark):
    store = TableStore(spark, namespace=f"warehouse-{uuid.uuid4().hex}")
    header, parts = ",".join(SHOP_EXPORT_HEADERS), []
    for i in range(3):  # made-up files; the last turn finds nothing new
        lines = [(f"retail/export_{n}.csv", at, line) for n in range(min(i + 1, 2)) for at, line in enumerate([header, f"{n},Phone,,9.00,x,"], 1)]
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
        write_lines(spark.createDataFrame(lines, exports.EXPORT_LINES), folder)
        warehouse.load_new_files(store, folder)
        parts.append(store.record("shop_lines").parts)
    assert len(parts[0]) == 1 and set(parts[0]) < set(parts[1]) and parts[1] == parts[2]
    found = store.read("shop_lines").select("order_id", "quantity_ordered", "purchase_address", "src_file").collect()
    assert as_bag(found) == as_bag([(str(n), None, None, f"retail/export_{n}.csv") for n in range(2)])
