"""Product pairs against brute force; star-schema orphans and pruning."""

from __future__ import annotations

import collections
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators.joins import count_orphans, remove_orphans
from tessera.plans import marketplace, marketplace_metrics, retail
from tessera.sources.readers import read_raw


def _lines(spark, baskets):
    rows = []
    for order, products in enumerate(baskets):
        for i, p in enumerate(products):
            rows.append((str(order), p, "f.csv", order * 100 + i + 1))
    return spark.createDataFrame(rows, "order_id string, product string, src_file string, src_row bigint")


def test_pairs_follow_line_order(spark):
    sales = _lines(spark, [["A", "B"], ["B", "A"], ["A", "A", "B"], ["C"]])
    ordered = {(r[0], r[1]): r[2] for r in retail.ordered_pair_counts(sales).collect()}
    assert ordered == {("A", "B"): 3, ("A", "A"): 1, ("B", "A"): 1}
    unordered = {(r[0], r[1]): r[2] for r in retail.pair_counts_unordered(sales).collect()}
    assert unordered == {("A", "B"): 4, ("A", "A"): 1}


def _brute_force(rows):
    by_order = collections.defaultdict(list)
    for order_id, product, src_file, src_row in rows:
        if order_id is not None:
            by_order[order_id].append((src_file, src_row, product))
    out = collections.Counter()
    for lines in by_order.values():
        seq = [p for _, _, p in sorted(lines)]
        for i, j in itertools.combinations(range(len(seq)), 2):
            out[(seq[i], seq[j])] += 1
    return out


@pytest.mark.parametrize("block", [2, 3, 256])
def test_block_wise_pairs_equal_brute_force(spark, data_root, monkeypatch, block):
    monkeypatch.setattr(retail, "BLOCK_LINES", block)
    sales = retail.clean_shop_lines(read_raw(spark, os.path.join(data_root, "sf0.001"), "shop_lines"))
    # A long order spread over many blocks, with repeats and a NULL product.
    long_order = [("big", p, "z.csv", i + 1) for i, p in enumerate(["A", "B", None, "A"] * 5 + ["C"])]
    extra = spark.createDataFrame(long_order, "order_id string, product string, src_file string, src_row bigint")
    lines = sales.select("order_id", "product", "src_file", "src_row").unionByName(extra)
    expected = _brute_force([tuple(r) for r in lines.collect()])
    got = {(r[0], r[1]): r[2] for r in retail.ordered_pair_counts(lines).collect()}
    assert got == dict(expected)


def test_orphan_count_includes_null_keys_and_pruning_keeps_them(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,)], "k int")
    assert count_orphans(child, parent, "k", "k") == 2
    kept = sorted((r[0] is None, r[0]) for r in remove_orphans(child, parent, "k", "k").collect())
    assert kept == [(False, 1), (True, None)]


def test_an_order_of_an_unknown_customer_takes_its_children(spark):
    def df(rows, cols):
        return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))

    star = {
        "dim_customers": df([("c1",)], ["customer_id"]),
        "dim_products": df([("p1",)], ["product_id"]),
        "dim_sellers": df([("s1",)], ["seller_id"]),
        "fact_orders": df([("o1", "c1"), ("o2", "cX")], ["order_id", "customer_id"]),
        "fact_order_items": df([("o1", "p1", "s1"), ("o2", "p1", "s1")], ["order_id", "product_id", "seller_id"]),
        "fact_order_payments": df([("o1",), ("o2",)], ["order_id"]),
        "fact_order_reviews": df([("o1",), ("o2",)], ["order_id"]),
    }
    pruned = marketplace.prune(star)
    for name in marketplace.FACTS:
        assert [r["order_id"] for r in pruned[name].collect()] == ["o1"], name
    orphans = {r["child_table"] + "." + r["child_column"]: r["orphan_rows"]
               for r in marketplace.count_star_orphans(star).collect()}
    assert orphans["fact_orders.customer_id"] == 1
    assert orphans["fact_order_items.order_id"] == 0


def test_star_audit_finds_no_violation_after_pruning(spark, sf0001):
    audit = marketplace.audit_star_keys(spark, marketplace.pruned_star(spark, sf0001))
    foreign = audit.filter(F.col("check") == "foreign").agg(F.sum("violations")).collect()[0][0]
    assert foreign == 0


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_a_plain_join(spark, how):
    from tessera.operators.joins import spread_join
    # One key holds most rows; a NULL key and a key without a lookup row are kept.
    rows = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (None, 0)],
                                 "k int, v int")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k int, name string")

    def bag(df):
        return collections.Counter(tuple(r) for r in df.select("k", "v", "name").collect())

    assert bag(spread_join(rows, lookup, "k", how)) == bag(rows.join(lookup, "k", how))


def _brute_force_decomposition(rows, dims, labels, levels=3):
    """Plain-Python decomposition: the best (dimension, value) by sales at each level."""
    def key(v):
        return (v is not None, v or "")

    out, current, used = [], rows, []
    prev = sum(r["price"] for r in rows)
    for level in range(1, levels + 1):
        best = None
        for order, d in enumerate(dims):
            if d in used:
                continue
            sums = collections.defaultdict(lambda: 0)
            for r in current:
                sums[r[d]] += r["price"]
            value = sorted(sums, key=lambda v: (-sums[v], key(v)))[0]
            cand = (sums[value], -order, d, value)
            if best is None or (cand[0], cand[1]) > (best[0], best[1]):
                best = cand
        metric, _, d, value = best
        out.append((level, labels[d], value, metric, float(metric) / float(prev)))
        current = [r for r in current if r[d] == value]
        used.append(d)
        prev = metric
    return out


def test_decomposition_tree_equals_brute_force(spark, sf001):
    star = marketplace.pruned_star(spark, sf001)
    dims = list(marketplace_metrics.DIMENSIONS)
    rows = [r.asDict() for r in marketplace._items_with_context(star).select(*dims, "price").collect()]
    expected = _brute_force_decomposition(rows, dims, marketplace_metrics.LABELS)
    got = [tuple(r) for r in marketplace_metrics.decompose_metric(marketplace_metrics.drilldown_metrics(star)).orderBy("level").collect()]
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    assert all(abs(g[4] - e[4]) < 1e-9 for g, e in zip(got, expected))
