"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import marketplace, rentals
from tessera.sources.readers import read_raw


def test_distinct_reviewers_per_year_within_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    reviews = rentals.clean_guest_reviews(read_raw(spark, folder, "guest_reviews"))
    approx = {r["year"]: r["approx_reviewers"]
              for r in rentals.approx_distinct_reviewers_by_year(reviews).collect()}
    exact = {r[0]: r[1] for r in reviews.filter(F.col("review_date").isNotNull())
             .groupBy(F.year("review_date")).agg(F.count_distinct("reviewer_id")).collect()}
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= max(2, 0.05 * n), (year, approx[year], n)


def test_area_price_quantiles_are_observed_prices_near_the_exact_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    listings = rentals.clean_listings(read_raw(spark, folder, "listings"))
    priced = listings.filter(F.col("price").isNotNull() & F.col("neighbourhood").isNotNull())
    by_area = {}
    for r in priced.select("neighbourhood", "price").collect():
        by_area.setdefault(r[0], []).append(r[1])
    for r in rentals.approx_area_price_quantiles(listings).collect():
        prices = sorted(by_area[r["neighbourhood"]])
        n = len(prices)
        assert r["priced_listings"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert got in prices
            rank = prices.index(got)
            assert abs(rank - q * (n - 1)) <= max(1, 0.01 * n) + prices.count(got), (q, rank, n)


def test_approximate_orders_per_state_within_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    star = marketplace.pruned_star(spark, folder)
    approx = {r["customer_state"]: (r["gmv"], r["approx_orders"])
              for r in marketplace.approx_sales_kpis_by_state(star).collect()}
    exact = {r["value"]: (r["gmv"], r["orders"])
             for r in marketplace.sales_kpis(star).filter(F.col("level") == "state").collect()}
    assert approx.keys() == exact.keys()
    for state, (gmv, orders) in exact.items():
        assert approx[state][0] == gmv
        assert abs(approx[state][1] - orders) <= max(2, 0.05 * orders)
