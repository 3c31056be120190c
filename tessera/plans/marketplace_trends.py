"""Marketplace trends over the pruned star tables: how many customers return, how
sellers grow from month to month, and what freight costs per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import year_month
from tessera.functions.text import route
from tessera.plans.marketplace import DELIVERED, PRUNED_STAR_SQL, dim_geolocation, pruned_star
from tessera.session import prepare
from tessera.sources.readers import read_raw

EARTH_RADIUS_KM = 6371

# DuckDB SQL over the raw tables stating the results; used to check the Spark jobs.
CUSTOMER_RETENTION_SQL = f"""
WITH {PRUNED_STAR_SQL},
o AS (SELECT DISTINCT c.customer_unique_id AS person, date_trunc('month', o.order_purchase_timestamp) AS m
      FROM fact_orders o JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE lower(o.order_status) = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
        AND c.customer_unique_id IS NOT NULL),
f AS (SELECT person, MIN(m) AS first FROM o GROUP BY person),
n AS (SELECT first, COUNT(*) AS persons FROM f GROUP BY first)
SELECT strftime(f.first, '%Y-%m') AS cohort_month, CAST(datediff('month', f.first, o.m) AS INT) AS months_since,
       COUNT(*) AS customers, COUNT(*) / ANY_VALUE(n.persons) AS retention
FROM o JOIN f ON o.person = f.person JOIN n ON f.first = n.first GROUP BY ALL
"""

SELLER_MONTHLY_GROWTH_SQL = f"""
WITH {PRUNED_STAR_SQL},
r AS (SELECT i.seller_id, s.seller_state, date_trunc('month', o.order_purchase_timestamp) AS m,
             COALESCE(SUM(i.price), 0) AS revenue
      FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id JOIN dim_sellers s ON i.seller_id = s.seller_id
      WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY ALL)
SELECT r.seller_id, strftime(r.m, '%Y-%m') AS month, r.seller_state, CAST(r.revenue AS DECIMAL(20,2)) AS revenue,
       CASE WHEN r.m > (SELECT MIN(m) FROM r f WHERE f.seller_id = r.seller_id)
            THEN CAST(r.revenue - COALESCE(p.revenue, 0) AS DECIMAL(20,2)) END AS revenue_change,
       CAST(dense_rank() OVER (PARTITION BY r.seller_state, r.m ORDER BY r.revenue DESC) AS INT) AS rank_in_state
FROM r LEFT JOIN r p ON p.seller_id = r.seller_id AND p.m = r.m - INTERVAL 1 MONTH
"""


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each month's new customers with a delivered order in later months.

    A person may have several customer ids. Each person's distinct order months
    are few, so they are gathered per person and compared with the first.
    """
    months = (orders.filter((F.lower("order_status") == DELIVERED) & F.col("order_purchase_timestamp").isNotNull())
              .select("customer_id", F.to_date(F.trunc("order_purchase_timestamp", "month")).alias("month"))
              .join(customers.select("customer_id", "customer_unique_id"), on="customer_id", how="inner")
              .filter(F.col("customer_unique_id").isNotNull()))
    persons = months.groupBy("customer_unique_id").agg(F.min("month").alias("first"), F.collect_set("month").alias("months"))
    since = F.round(F.months_between("month", "first")).cast("int")
    counts = (persons.select("first", F.explode("months").alias("month"))
              .groupBy(year_month("first").alias("cohort_month"), since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # Everyone of a cohort ordered in its first month.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", (F.col("customers") / everyone).cast("double"))


def seller_monthly_growth(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item revenue per seller and month, its change on the calendar month before (a
    month without items counts as 0) and the seller's rank in its state."""
    revenue = (items.select("order_id", "seller_id", "price")
               .join(orders.filter(F.col("order_purchase_timestamp").isNotNull())
                     .select("order_id", F.trunc("order_purchase_timestamp", "month").alias("start")), "order_id", "inner")
               .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
               .groupBy("seller_id", "seller_state", "start")
               .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(20,2)").alias("revenue")))
    months = Window.partitionBy("seller_id").orderBy("start")
    last = F.when(F.lag("start").over(months) == F.add_months("start", -1), F.lag("revenue").over(months)).otherwise(0)
    state = Window.partitionBy("seller_state", "start").orderBy(F.desc("revenue"))
    return revenue.select(
        "seller_id", year_month("start").alias("month"), "seller_state", "revenue",
        F.when(F.lag("start").over(months).isNotNull(), F.col("revenue") - last).cast("decimal(20,2)").alias("revenue_change"),
        F.dense_rank().over(state).alias("rank_in_state"))


def route_freight_costs(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame,
                        places: DataFrame) -> DataFrame:
    """Items, mean freight, mean distance and freight per kilometre of each route
    between a seller's and a customer's state.

    Items are first summed per pair of zip prefixes, so distances are worked out
    once per pair. A pair without coordinates has no distance.
    """
    ends = ["seller_zip_code_prefix", "seller_state", "customer_zip_code_prefix", "customer_state"]
    pairs = (items.select("order_id", "seller_id", "freight_value")
             .join(orders.select("order_id", "customer_id"), "order_id", "inner")
             .join(sellers.select("seller_id", *ends[:2]), "seller_id", "inner")
             .join(customers.select("customer_id", *ends[2:]), "customer_id", "inner")
             .groupBy(*ends).agg(F.count(F.lit(1)).alias("items"), F.count("freight_value").alias("charged"),
                                 F.sum("freight_value").cast("double").alias("freight")))
    for end in ("seller", "customer"):
        place = places.select(F.col("geolocation_zip_code_prefix").alias(f"{end}_zip_code_prefix"),
                              F.radians("geolocation_lat").alias(f"{end}_lat"), F.radians("geolocation_lng").alias(f"{end}_lng"))
        pairs = pairs.join(place, on=f"{end}_zip_code_prefix", how="left")
    half_chord = (F.pow(F.sin((F.col("seller_lat") - F.col("customer_lat")) / 2), 2)
                  + F.cos("seller_lat") * F.cos("customer_lat")
                  * F.pow(F.sin((F.col("seller_lng") - F.col("customer_lng")) / 2), 2))
    km = F.when(half_chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0)))))
    located = F.col("km").isNotNull()
    return (pairs.withColumn("km", km).groupBy(route("seller_state", "customer_state").alias("route")).agg(
        F.sum("items").alias("item_rows"),
        F.try_divide(F.sum("freight"), F.sum("charged")).alias("avg_freight"),
        F.try_divide(F.sum(F.col("km") * F.col("items")), F.sum(F.when(located, F.col("items")))).alias("avg_distance_km"),
        F.try_divide(F.sum(F.when(located, F.col("freight"))), F.sum(F.col("km") * F.col("charged"))).alias("freight_per_km")))


def run_customer_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    star = pruned_star(spark, raw_dir)
    return customer_retention(star["fact_orders"], star["dim_customers"])


def run_seller_monthly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    star = pruned_star(spark, raw_dir)
    return seller_monthly_growth(star["fact_orders"], star["fact_order_items"], star["dim_sellers"])


def run_route_freight_costs(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    star = pruned_star(spark, raw_dir)
    return route_freight_costs(star["fact_orders"], star["fact_order_items"], star["dim_sellers"], star["dim_customers"],
                               dim_geolocation(read_raw(spark, raw_dir, "geolocation")))
