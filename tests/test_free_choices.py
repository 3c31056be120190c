"""Filters, drill paths, month ranges and late parents against plain Python."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.joins import frequent_keys
from tessera.operators.windows import prefix_sum, running_total_by_value
from tessera.plans import marketplace, marketplace_metrics, star_update
from tessera.sources.readers import read_raw
from tessera.sources.sinks import TableStore, source_tag
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def star(spark, sf0001):
    return {name: df.cache() for name, df in marketplace.pruned_star(spark, sf0001).items()}


@pytest.mark.parametrize(("table", "condition"), [
    ("dim_products", "product_id < '8'"), ("dim_customers", "customer_state = 'RJ'"),
    ("fact_order_reviews", "review_score = 1"), ("fact_order_payments", "payment_type = 'voucher'")])
def test_a_filter_on_any_table_reaches_all_others(star, table, condition):
    rows = {name: [r.asDict() for r in df.collect()] for name, df in star.items()}
    kept = {table: [r.asDict() for r in star[table].filter(condition).collect()]}
    assert kept[table]
    while len(kept) < len(rows):  # the relations form a tree, so each table is reached once
        for r in marketplace.RELATIONS:
            for near, near_key, far, far_key in ((r.parent, r.parent_column, r.child, r.child_column),
                                                 (r.child, r.child_column, r.parent, r.parent_column)):
                if near in kept and far not in kept:
                    keys = {row[near_key] for row in kept[near]} - {None}
                    kept[far] = [row for row in rows[far] if row[far_key] in keys]
    found = {r["table_name"]: r["rows"] for r in marketplace.cross_filter(star, table, F.expr(condition)).collect()}
    assert found == {name: len(left) for name, left in kept.items()}


def test_any_drill_path_ranks_the_next_level(star):
    metrics = marketplace_metrics.drilldown_metrics(star)
    items = [r.asDict() for r in marketplace._items_with_context(star).select(*marketplace_metrics.DIMENSIONS, "price").collect()]
    found = marketplace_metrics.rank_next_level(metrics, "total_sales", {"customer_state": "SP"}).collect()
    for dimension in marketplace_metrics.DIMENSIONS[1:]:
        sums = collections.Counter()
        for row in items:
            if row["customer_state"] == "SP":
                sums[row[dimension]] += row["price"]
        want = {v: (s, 1 + sum(o > s for o in sums.values())) for v, s in sums.items()}
        assert want == {r["value"]: (r["metric"], r["rank"]) for r in found if r["dimension"] == dimension}


def test_customers_of_any_range_of_months(spark, star):
    sketches = marketplace_metrics.monthly_customer_sketches(star["fact_orders"], star["dim_customers"])
    rows = (star["fact_orders"].join(star["dim_customers"], "customer_id").filter("order_purchase_timestamp IS NOT NULL")
            .select("customer_state", F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m"), "customer_unique_id").collect())
    groups = collections.defaultdict(lambda: collections.defaultdict(set))
    for state, month, person in rows:
        groups["all", None][month].add(person)
        groups["state", state][month].add(person)
    want = {(*group, a, b): len(set().union(*(s for m, s in months.items() if a <= m <= b)))
            for group, months in groups.items() for a in months for b in months if a <= b}
    found = {tuple(r)[:4]: r["customers"] for r in marketplace_metrics.active_customers(sketches).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_sums_over_large_tables_equal_windows(spark):
    rows = spark.range(500).select("id", (F.col("id") % 7).alias("tied"), F.when(F.col("id") % 3 > 0, "hot").alias("group"),
                                   (F.col("id") * 3 % 11).alias("value")).repartition(5)
    whole = Window.partitionBy("group").orderBy(F.col("tied").desc(), "id")
    want = rows.withColumn("total", F.sum("value").over(whole.rowsBetween(Window.unboundedPreceding, 0)))
    found = prefix_sum(rows, [F.col("tied").desc(), F.col("id")], "value", "total", ["group"])
    assert as_bag(found.select(want.columns).collect()) == as_bag(want.collect())
    want = rows.withColumn("total", F.sum("value").over(Window.orderBy("tied")))
    assert as_bag(running_total_by_value(rows, F.col("tied"), "value", "total").collect()) == as_bag(want.collect())
    assert prefix_sum(rows.limit(0), ["id"], "value", "total").count() == 0


def test_frequent_keys_are_found(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 50 == 1, "warm")
                                      .when(F.col("id") % 50 > 3, F.col("id").cast("string")).alias("k"))
    assert sorted(frequent_keys(rows, "k", share=0.01)) == ["hot", "warm"]
    assert frequent_keys(rows.limit(0), "k") == []


def test_facts_return_when_their_order_arrives(spark, sf0001):
    report = {r["table_name"]: r for r in star_update.run_marketplace_star_update(spark, sf0001).collect()}
    store = TableStore(spark, namespace=f"star/{source_tag(sf0001)}")
    built = marketplace.build_star(spark, sf0001)
    records = store.read("order_records").drop("record_version")
    anew = marketplace.prune({**built, "fact_orders": records})
    before = marketplace.prune(built)
    for fact in marketplace.FACTS:
        assert as_bag(store.read(fact).select(anew[fact].columns).collect()) == as_bag(anew[fact].collect())
        assert report[fact]["rows_before"] == before[fact].count()
        total = (records if fact == "fact_orders" else built[fact]).count()
        assert report[fact]["rows_after"] + report[fact]["set_aside"] == total
    updates = marketplace.fact_orders(read_raw(spark, sf0001, "order_updates"), F.col("record_version"))
    assert set(star_update.apply_order_records(store, updates).values()) == {0}  # again: nothing changes
    assert as_bag(store.read("fact_order_items").collect()) == as_bag(anew["fact_order_items"].collect())


def test_an_order_that_loses_its_customer_takes_its_payments_along(spark):
    # Made-up star: order 1 is moved to an unknown customer, order 2 appears.
    order = "order_id string, customer_id string"
    make = lambda rows, schema: spark.createDataFrame(rows, schema)
    child = lambda *more: make([("1", *["a"] * len(more)), ("2", *["a"] * len(more)), (None, *["a"] * len(more))],
                               ", ".join(f"{c} string" for c in ("order_id", *more)))
    star = {"dim_products": make([("a",)], "product_id string"), "dim_sellers": make([("a",)], "seller_id string"),
            "dim_customers": make([("c",)], "customer_id string"), "fact_orders": make([("1", "c")], order),
            "fact_order_items": child("product_id", "seller_id"), "fact_order_payments": child("kind"), "fact_order_reviews": child("kind")}
    store = TableStore(spark, namespace="made-up-star")
    assert star_update.load_star(store, star) == dict(zip(marketplace.FACTS, (1, 2, 2, 2)))
    later = make([("1", "unknown", 1), ("2", "c", 1)], f"{order}, record_version bigint")
    assert star_update.apply_order_records(store, later) == dict(zip(marketplace.FACTS, (0, 1, 1, 1)))
    assert {r["order_id"] for r in store.read("fact_order_payments").collect()} == {"2", None}
    assert [tuple(r["missing"]) for r in store.read("aside_fact_order_items").collect()] == [("order_id", "1")]
