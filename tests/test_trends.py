"""Retention and growth against SQL; freight per route against plain Python."""

from __future__ import annotations

import math

import pytest

from tessera.plans import marketplace_trends as trends
from tests.conftest import assert_same_rows, duck_over, table_folders


@pytest.mark.parametrize("job,sql", [
    (trends.run_customer_retention, trends.CUSTOMER_RETENTION_SQL),
    (trends.run_seller_monthly_growth, trends.SELLER_MONTHLY_GROWTH_SQL)], ids=["retention", "growth"])
def test_trends_equal_sql(spark, data_root, job, sql):
    for folder in table_folders(data_root):
        assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_freight_per_route(spark):
    # Made-up orders: one degree along the equator, one zip prefix, and an unknown place.
    orders = spark.createDataFrame([(i, i) for i in range(4)], "order_id int, customer_id int")
    items = spark.createDataFrame([(0, 1, 10.0), (0, 1, None), (1, 1, 5.0), (2, 1, 9.0), (3, 1, 1.0)],
                                  "order_id int, seller_id int, freight_value double")
    sellers = spark.createDataFrame([(1, "A", "SP")], "seller_id int, seller_zip_code_prefix string, seller_state string")
    customers = spark.createDataFrame([(0, "B", "RJ"), (1, "A", "SP"), (2, "?", "RJ"), (3, None, None)],
                                      "customer_id int, customer_zip_code_prefix string, customer_state string")
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 1.0)], "geolocation_zip_code_prefix string, "
                                   "geolocation_lat double, geolocation_lng double")
    found = {r["route"]: tuple(r)[1:] for r in trends.route_freight_costs(orders, items, sellers, customers, places).collect()}
    km = math.pi * trends.EARTH_RADIUS_KM / 180
    assert found["SP -> RJ"] == pytest.approx((3, 9.5, km, 10 / km))
    assert found["SP -> SP"] == (1, 5.0, 0.0, None) and found[None] == (1, 1.0, None, None)
