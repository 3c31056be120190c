"""Marketplace: raw exports -> star schema (four dimensions, four facts) with
key audits and orphan pruning -> sales, delivery, payment and review KPIs.

Ids keep their raw form cut to 32 characters, so a stray quote makes an id
miss its parent; the audits find such rows and pruning removes them,
parents first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import day_gap, parse_iso_timestamp, year_month
from tessera.functions.numbers import parse_decimal, parse_double, parse_unsigned
from tessera.functions.text import blank_to_null, fixed_width, route, strip_quotes
from tessera.operators.joins import translate_values
from tessera.operators.ordering import competition_rank, top_k
from tessera.operators.quality import (
    Relation,
    carry_filter,
    check_foreign_keys,
    check_primary_keys,
    count_relation_orphans,
    prune_star,
)
from tessera.operators.windows import running_total, top_ranks_per_group
from tessera.session import prepare
from tessera.sources.readers import read_raw
from tessera.sources.sinks import TableStore, materialize, replace_table

# Foreign keys of the star schema.
RELATIONS = [
    Relation("fact_orders", "customer_id", "dim_customers", "customer_id"),
    Relation("fact_order_items", "order_id", "fact_orders", "order_id"),
    Relation("fact_order_items", "product_id", "dim_products", "product_id"),
    Relation("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    Relation("fact_order_payments", "order_id", "fact_orders", "order_id"),
    Relation("fact_order_reviews", "order_id", "fact_orders", "order_id"),
]

# Primary keys of the stored star tables.
PRIMARY_KEYS = {
    "dim_products": ["product_id"],
    "dim_customers": ["customer_id"],
    "dim_sellers": ["seller_id"],
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_order_payments": ["order_id", "payment_sequential"],
    "fact_order_reviews": ["review_id", "order_id"],
}

# Facts in pruning order: parents before children.
PRUNE_ORDER = ["fact_orders", "fact_order_items", "fact_order_payments", "fact_order_reviews"]
DIMENSIONS = ["dim_products", "dim_customers", "dim_sellers"]
FACTS = PRUNE_ORDER

DELIVERED = "delivered"


# DuckDB SQL over the raw tables stating the star tables, the pruning and
# some results built on them; used to check the Spark jobs.
def _ts_sql(c: str) -> str:
    v = f"trim(replace({c}, '\"', ''))"
    return (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({v} AS TIMESTAMP) END AS {c}")


def _unsigned_sql(c: str, unquote: bool = True) -> str:
    v = f"trim(replace({c}, '\"', ''))" if unquote else f"trim({c})"
    return f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN TRY_CAST({v} AS BIGINT) END AS {c}"


def _money_sql(c: str) -> str:
    v = f"trim(replace({c}, '\"', ''))"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({v} AS DECIMAL(10,2)) END AS {c}")


def _zip_sql(c: str) -> str:
    return f"substring(NULLIF(trim(replace({c}, '\"', '')), ''), 1, 5) AS {c}"


DIM_PRODUCTS_SQL = f"""
SELECT substring(p.product_id, 1, 32) AS product_id,
  COALESCE(t.product_category_name_english, NULLIF(trim(p.product_category_name), '')) AS product_category_name,
  {_unsigned_sql('product_name_lenght')}, {_unsigned_sql('product_description_lenght')},
  {_unsigned_sql('product_photos_qty')}, {_unsigned_sql('product_weight_g')},
  {_unsigned_sql('product_length_cm')}, {_unsigned_sql('product_height_cm')},
  {_unsigned_sql('product_width_cm')}
FROM products p LEFT JOIN category_names t ON p.product_category_name = t.product_category_name
"""

DIM_CUSTOMERS_SQL = f"""
SELECT substring(customer_id, 1, 32) AS customer_id, substring(customer_unique_id, 1, 32) AS customer_unique_id,
  {_zip_sql('customer_zip_code_prefix')}, NULLIF(trim(customer_city), '') AS customer_city,
  substring(customer_state, 1, 2) AS customer_state
FROM buyers
"""

DIM_SELLERS_SQL = f"""
SELECT substring(seller_id, 1, 32) AS seller_id, {_zip_sql('seller_zip_code_prefix')},
  trim(seller_city) AS seller_city, substring(seller_state, 1, 2) AS seller_state
FROM sellers
"""

FACT_ORDERS_SQL = f"""
SELECT substring(order_id, 1, 32) AS order_id, substring(customer_id, 1, 32) AS customer_id,
  trim(order_status) AS order_status, {_ts_sql('order_purchase_timestamp')}, {_ts_sql('order_approved_at')},
  {_ts_sql('order_delivered_carrier_date')}, {_ts_sql('order_delivered_customer_date')},
  {_ts_sql('order_estimated_delivery_date')}
FROM market_orders
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT substring(order_id, 1, 32) AS order_id, {_unsigned_sql('order_item_id')},
  substring(product_id, 1, 32) AS product_id, substring(seller_id, 1, 32) AS seller_id,
  {_ts_sql('shipping_limit_date')}, {_money_sql('price')}, {_money_sql('freight_value')}
FROM order_lines
"""

FACT_ORDER_PAYMENTS_SQL = f"""
SELECT substring(order_id, 1, 32) AS order_id, {_unsigned_sql('payment_sequential')},
  trim(payment_type) AS payment_type, {_unsigned_sql('payment_installments')}, {_money_sql('payment_value')}
FROM order_payments
"""

FACT_ORDER_REVIEWS_SQL = f"""
SELECT substring(review_id, 1, 32) AS review_id, substring(order_id, 1, 32) AS order_id,
  {_unsigned_sql('review_score', unquote=False)},
  NULLIF(replace(trim(review_comment_title), '"', ''), '') AS review_comment_title,
  NULLIF(replace(trim(review_comment_message), '"', ''), '') AS review_comment_message,
  {_ts_sql('review_creation_date')}, {_ts_sql('review_answer_timestamp')}
FROM order_reviews
"""

PRUNED_STAR_SQL = f"""
dim_customers AS ({DIM_CUSTOMERS_SQL}), dim_sellers AS ({DIM_SELLERS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL}),
o_all AS ({FACT_ORDERS_SQL}), i_all AS ({FACT_ORDER_ITEMS_SQL}),
p_all AS ({FACT_ORDER_PAYMENTS_SQL}), r_all AS ({FACT_ORDER_REVIEWS_SQL}),
fact_orders AS (SELECT * FROM o_all WHERE customer_id IS NULL
                OR customer_id IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)),
fact_order_items AS (SELECT * FROM i_all
  WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL))
    AND (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM dim_sellers WHERE seller_id IS NOT NULL))),
fact_order_payments AS (SELECT * FROM p_all WHERE order_id IS NULL
                        OR order_id IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)),
fact_order_reviews AS (SELECT * FROM r_all WHERE order_id IS NULL
                       OR order_id IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL))
"""

PRUNE_STAR_ORPHANS_SQL = f"""
WITH {PRUNED_STAR_SQL}
SELECT 'fact_orders' AS table_name, (SELECT COUNT(*) FROM o_all) AS rows_before,
       (SELECT COUNT(*) FROM fact_orders) AS rows_after
UNION ALL SELECT 'fact_order_items', (SELECT COUNT(*) FROM i_all), (SELECT COUNT(*) FROM fact_order_items)
UNION ALL SELECT 'fact_order_payments', (SELECT COUNT(*) FROM p_all), (SELECT COUNT(*) FROM fact_order_payments)
UNION ALL SELECT 'fact_order_reviews', (SELECT COUNT(*) FROM r_all), (SELECT COUNT(*) FROM fact_order_reviews)
"""

PAYMENT_MIX_SQL = f"""
WITH {PRUNED_STAR_SQL},
per AS (SELECT payment_type, COUNT(*) AS payments, CAST(SUM(payment_value) AS DECIMAL(20,2)) AS value
        FROM fact_order_payments GROUP BY payment_type)
SELECT payment_type, payments, value,
       CAST(payments / SUM(payments) OVER () AS DOUBLE) AS count_share,
       CAST(value / SUM(value) OVER () AS DOUBLE) AS value_share
FROM per
"""

SATISFACTION_SQL = f"""
WITH {PRUNED_STAR_SQL}
SELECT COUNT(*) AS reviews, CAST(AVG(review_score) AS DOUBLE) AS avg_score,
       AVG(CASE WHEN review_score >= 4 THEN 1.0 ELSE 0.0 END) AS top_share
FROM fact_order_reviews WHERE review_score IS NOT NULL
"""

SALES_KPIS_SQL = f"""
WITH {PRUNED_STAR_SQL},
rows AS (
  SELECT i.order_id, i.price, c.customer_state, p.product_category_name
  FROM fact_order_items i LEFT JOIN fact_orders o ON i.order_id = o.order_id
  LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN dim_products p ON i.product_id = p.product_id
), per AS (
  SELECT 'all' AS level, 'all' AS value, CAST(SUM(price) AS DECIMAL(20,2)) AS gmv,
         COUNT(DISTINCT order_id) AS orders FROM rows
  UNION ALL
  SELECT 'state', customer_state, CAST(SUM(price) AS DECIMAL(20,2)), COUNT(DISTINCT order_id)
  FROM rows GROUP BY customer_state
  UNION ALL
  SELECT 'category', product_category_name, CAST(SUM(price) AS DECIMAL(20,2)), COUNT(DISTINCT order_id)
  FROM rows GROUP BY product_category_name
)
SELECT level, value, gmv, orders, CAST(gmv AS DOUBLE) / orders AS aov FROM per
"""

STAR_TABLES_SQL = f"""
dim_customers AS ({DIM_CUSTOMERS_SQL}), dim_sellers AS ({DIM_SELLERS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL}), fact_orders AS ({FACT_ORDERS_SQL}),
fact_order_items AS ({FACT_ORDER_ITEMS_SQL}), fact_order_payments AS ({FACT_ORDER_PAYMENTS_SQL}),
fact_order_reviews AS ({FACT_ORDER_REVIEWS_SQL})
"""


def _orphans_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return (f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
            f"COUNT(*) AS orphan_rows FROM {child} c WHERE c.{column} IS NULL OR NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})")


_STAR_RELATIONS_SQL = [("fact_orders", "customer_id", "dim_customers", "customer_id"),
                       ("fact_order_items", "order_id", "fact_orders", "order_id"),
                       ("fact_order_items", "product_id", "dim_products", "product_id"),
                       ("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
                       ("fact_order_payments", "order_id", "fact_orders", "order_id"),
                       ("fact_order_reviews", "order_id", "fact_orders", "order_id")]

COUNT_STAR_ORPHANS_SQL = f"""
WITH {STAR_TABLES_SQL}
""" + "\nUNION ALL\n".join(_orphans_sql(*r) for r in _STAR_RELATIONS_SQL)


def _pk_sql(table: str, keys: list[str]) -> str:
    cols = ", ".join(keys)
    null_part = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT 'primary' AS \"check\", '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
            f"CAST(COALESCE(SUM(n) FILTER (WHERE n > 1 OR {null_part}), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {cols}, COUNT(*) AS n FROM {table} GROUP BY {cols})")


def _fk_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return (f"SELECT 'foreign', '{child}', '{column}', COUNT(*) FROM {child} c WHERE c.{column} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})")


AUDIT_STAR_KEYS_SQL = f"""
WITH {PRUNED_STAR_SQL}
""" + "\nUNION ALL\n".join(
    [_pk_sql(t, k) for t, k in [("dim_products", ["product_id"]), ("dim_customers", ["customer_id"]),
                                ("dim_sellers", ["seller_id"]), ("fact_orders", ["order_id"]),
                                ("fact_order_items", ["order_id", "order_item_id"]),
                                ("fact_order_payments", ["order_id", "payment_sequential"]),
                                ("fact_order_reviews", ["review_id", "order_id"])]]
    + [_fk_sql(*r) for r in _STAR_RELATIONS_SQL])

SALES_OVER_TIME_SQL = f"""
WITH {PRUNED_STAR_SQL},
monthly AS (
  SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS m, SUM(i.price) AS gmv
  FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY m
), spine AS (
  SELECT unnest(generate_series((SELECT min(m) FROM monthly), (SELECT max(m) FROM monthly),
                                INTERVAL 1 MONTH))::DATE AS m
), full_months AS (
  SELECT s.m, CAST(COALESCE(g.gmv, 0) AS DECIMAL(20,2)) AS gmv FROM spine s LEFT JOIN monthly g ON s.m = g.m
)
SELECT strftime(m, '%Y-%m') AS month, gmv,
       CAST(gmv - lag(gmv) OVER (ORDER BY m) AS DECIMAL(20,2)) AS mom_change,
       CAST(SUM(gmv) OVER (PARTITION BY year(m) ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS ytd_gmv
FROM full_months
"""

CATEGORY_PIVOT_SQL = f"""
WITH {PRUNED_STAR_SQL},
rows AS (
  SELECT p.product_category_name, year(o.order_purchase_timestamp) AS y, i.price
  FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
  JOIN dim_products p ON i.product_id = p.product_id
), per AS (
  SELECT product_category_name,
         CAST(COALESCE(SUM(price) FILTER (WHERE y = 2016), 0) AS DECIMAL(20,2)) AS sales_2016,
         CAST(COALESCE(SUM(price) FILTER (WHERE y = 2017), 0) AS DECIMAL(20,2)) AS sales_2017,
         CAST(COALESCE(SUM(price) FILTER (WHERE y = 2018), 0) AS DECIMAL(20,2)) AS sales_2018,
         CAST(SUM(price) AS DECIMAL(20,2)) AS total_sales
  FROM rows GROUP BY product_category_name
)
SELECT *, CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INT) AS sales_rank FROM per
"""

CROSS_FILTER_SQL = f"""
WITH {PRUNED_STAR_SQL},
ks AS (SELECT * FROM dim_sellers WHERE seller_state = 'SP'),
ki AS (SELECT * FROM fact_order_items WHERE seller_id IN (SELECT seller_id FROM ks)),
ko AS (SELECT * FROM fact_orders WHERE order_id IN (SELECT order_id FROM ki))
SELECT 'dim_sellers' AS table_name, (SELECT COUNT(*) FROM ks) AS rows
UNION ALL SELECT 'fact_order_items', (SELECT COUNT(*) FROM ki)
UNION ALL SELECT 'fact_orders', (SELECT COUNT(*) FROM ko)
UNION ALL SELECT 'dim_customers',
  (SELECT COUNT(*) FROM dim_customers WHERE customer_id IN (SELECT customer_id FROM ko))
UNION ALL SELECT 'fact_order_payments',
  (SELECT COUNT(*) FROM fact_order_payments WHERE order_id IN (SELECT order_id FROM ko))
UNION ALL SELECT 'fact_order_reviews',
  (SELECT COUNT(*) FROM fact_order_reviews WHERE order_id IN (SELECT order_id FROM ko))
UNION ALL SELECT 'dim_products',
  (SELECT COUNT(*) FROM dim_products WHERE product_id IN (SELECT product_id FROM ki))
"""

MARKETPLACE_STAR_REFRESH_SQL = f"""
WITH {PRUNED_STAR_SQL}
""" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count"
    for t in ["dim_products", "dim_customers", "dim_sellers", "fact_orders", "fact_order_items",
              "fact_order_payments", "fact_order_reviews"]) + """
UNION ALL
SELECT 'dim_geolocation', COUNT(DISTINCT left(trim(geolocation_zip_code_prefix), 5)) FROM geolocation
"""

MONTHLY_RUNNING_REVENUE_SQL = f"""
WITH {PRUNED_STAR_SQL},
monthly AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS sale_month,
         CAST(SUM(p.payment_value) AS DECIMAL(20,2)) AS monthly_revenue
  FROM fact_order_payments p JOIN fact_orders o ON p.order_id = o.order_id
  WHERE lower(o.order_status) IS NOT NULL AND lower(o.order_status) NOT IN ('unavailable', 'canceled')
  GROUP BY sale_month
)
SELECT sale_month, monthly_revenue,
       CAST(SUM(monthly_revenue) OVER (ORDER BY sale_month NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,2)) AS running_total_revenue
FROM monthly
"""


def _id(c: str) -> Column:
    return fixed_width(c, 32).alias(c)


def _unquoted(c: str) -> Column:
    """Double quotes removed, trimmed, '' as NULL."""
    return blank_to_null(strip_quotes(c))


def _zip(c: str) -> Column:
    return fixed_width(_unquoted(c), 5).alias(c)


def _ts(c: str) -> Column:
    return parse_iso_timestamp(c).alias(c)


# --------------------------------------------------------------------------
# Dimensions and facts
# --------------------------------------------------------------------------

PRODUCT_NUMBERS = ["product_name_lenght", "product_description_lenght", "product_photos_qty",
                   "product_weight_g", "product_length_cm", "product_height_cm",
                   "product_width_cm"]


def dim_products(raw: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with English category names and seven integer attributes.

    The category translates on an exact code match; without one the trimmed
    code is kept ('' as NULL). The lookup is a fixed, checked-small table.
    """
    typed = raw.select(_id("product_id"), "product_category_name",
                       *[parse_unsigned(_unquoted(c)).alias(c) for c in PRODUCT_NUMBERS])
    return translate_values(typed, category_names, "product_category_name",
                            "product_category_name", "product_category_name_english",
                            blank_to_null("product_category_name")
                            ).select("product_id", "product_category_name", *PRODUCT_NUMBERS)


def dim_customers(raw: DataFrame) -> DataFrame:
    """Customers: 32-character ids, 5-character zip prefixes, trimmed cities, 2-character states."""
    return raw.select(_id("customer_id"), _id("customer_unique_id"), _zip("customer_zip_code_prefix"),
                      blank_to_null("customer_city").alias("customer_city"),
                      fixed_width("customer_state", 2).alias("customer_state"))


def dim_sellers(raw: DataFrame) -> DataFrame:
    """Sellers: 32-character ids, 5-character zip prefixes, trimmed cities ('' kept), 2-character states."""
    return raw.select(_id("seller_id"), _zip("seller_zip_code_prefix"),
                      F.trim("seller_city").alias("seller_city"),
                      fixed_width("seller_state", 2).alias("seller_state"))


def dim_geolocation(raw: DataFrame) -> DataFrame:
    """One row per zip prefix: mean coordinates, and the largest city and state.

    City and state are compared accent- and case-blind (so 'zona' beats
    'água'), with the binary value breaking ties; each is maximised on its
    own, as a separate aggregate, so they may come from different points.
    """
    pts = raw.select(_zip("geolocation_zip_code_prefix"),
                     parse_double("geolocation_lat").alias("lat"),
                     parse_double("geolocation_lng").alias("lng"),
                     blank_to_null("geolocation_city").alias("city"),
                     blank_to_null(fixed_width("geolocation_state", 2)).alias("state"))

    def collated_max(c: str) -> Column:
        return F.max(F.struct(F.collate(F.col(c), "UNICODE_CI_AI").alias("k"),
                              F.col(c).alias("v"))).getField("v")

    return pts.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("lat").alias("geolocation_lat"), F.avg("lng").alias("geolocation_lng"),
        collated_max("city").alias("geolocation_city"),
        collated_max("state").alias("geolocation_state"))


ORDER_TIMES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date"]


def fact_orders(raw: DataFrame, *more: Column) -> DataFrame:
    """Orders: 32-character ids, trimmed status ('' kept), five local date-times, and
    any ``more`` columns."""
    return raw.select(_id("order_id"), _id("customer_id"),
                      F.trim("order_status").alias("order_status"), *[_ts(c) for c in ORDER_TIMES], *more)


def fact_order_items(raw: DataFrame) -> DataFrame:
    """Order lines: ids, line number, ship-by time, price and freight."""
    return raw.select(_id("order_id"), parse_unsigned(_unquoted("order_item_id")).alias("order_item_id"),
                      _id("product_id"), _id("seller_id"), _ts("shipping_limit_date"),
                      parse_decimal(_unquoted("price"), 10, 2).alias("price"),
                      parse_decimal(_unquoted("freight_value"), 10, 2).alias("freight_value"))


def fact_order_payments(raw: DataFrame) -> DataFrame:
    """Payments: sequence, type (trimmed only), instalments, value."""
    return raw.select(_id("order_id"),
                      parse_unsigned(_unquoted("payment_sequential")).alias("payment_sequential"),
                      F.trim("payment_type").alias("payment_type"),
                      parse_unsigned(_unquoted("payment_installments")).alias("payment_installments"),
                      parse_decimal(_unquoted("payment_value"), 10, 2).alias("payment_value"))


def fact_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews: score, title and message (trimmed, then unquoted), two date-times.

    Repeated rows are kept.
    """
    def message(c: str) -> Column:
        return F.nullif(strip_quotes(F.trim(F.col(c))), F.lit("")).alias(c)

    return raw.select(_id("review_id"), _id("order_id"),
                      parse_unsigned("review_score").alias("review_score"),
                      message("review_comment_title"), message("review_comment_message"),
                      _ts("review_creation_date"), _ts("review_answer_timestamp"))


def build_star(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The seven star tables, built lazily from the raw exports."""
    return star_tables(lambda name: read_raw(spark, raw_dir, name))


def star_tables(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The seven star tables from the raw tables that ``raw`` returns by name."""
    return {
        "dim_products": dim_products(raw("products"), raw("category_names")),
        "dim_customers": dim_customers(raw("buyers")),
        "dim_sellers": dim_sellers(raw("sellers")),
        "fact_orders": fact_orders(raw("market_orders")),
        "fact_order_items": fact_order_items(raw("order_lines")),
        "fact_order_payments": fact_order_payments(raw("order_payments")),
        "fact_order_reviews": fact_order_reviews(raw("order_reviews")),
    }


def prune(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Facts without parents removed, parents first; NULL keys stay."""
    return prune_star(star, RELATIONS, PRUNE_ORDER)


def pruned_star(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return prune(build_star(spark, raw_dir))


def stored_star_keys(spark: SparkSession, raw_dir: str, **more: Sequence[str]) -> dict[str, DataFrame]:
    """The pruned star reduced to its key columns, seller states, and the columns that
    ``more`` names by table, with the facts computed once and kept: enough to follow or
    check relations without the other columns."""
    keys = {t: [*k, *(r.child_column for r in RELATIONS if r.child == t and r.child_column not in k), *more.get(t, ())]
            for t, k in PRIMARY_KEYS.items()}
    keys["dim_sellers"] = list(dict.fromkeys([*keys["dim_sellers"], "seller_state"]))
    star = {t: df.select(*keys[t]) for t, df in build_star(spark, raw_dir).items()}
    for fact in FACTS:  # each is pruned against the parents already kept
        star[fact] = materialize(prune_star(star, [r for r in RELATIONS if r.child == fact], [fact])[fact])
    return star


def count_star_orphans(star: dict[str, DataFrame]) -> DataFrame:
    """Per relation, child rows whose key equals no parent key (NULL keys count)."""
    return count_relation_orphans(star, RELATIONS)


def audit_star_keys(spark: SparkSession, star: dict[str, DataFrame]) -> DataFrame:
    """Primary-key violations of all seven tables, foreign-key violations of the six relations."""
    return check_primary_keys(spark, star, PRIMARY_KEYS).unionByName(
        check_foreign_keys(star, RELATIONS))


# --------------------------------------------------------------------------
# Analyses
# --------------------------------------------------------------------------

def _delivered(orders: DataFrame) -> DataFrame:
    return orders.filter(F.lower("order_status") == DELIVERED)


def top_sellers_by_state(items: DataFrame, sellers: DataFrame, n: int = 3) -> DataFrame:
    """Sellers whose item revenue is among the top ``n`` dense ranks of their state."""
    per_seller = (items.select("seller_id", "price")
                  .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
                  .groupBy("seller_state", "seller_id")
                  .agg(F.sum("price").cast("decimal(20,2)").alias("total_revenue")))
    ranked = top_ranks_per_group(per_seller, ["seller_state"], [F.col("total_revenue").desc_nulls_last()],
                                 n, rank_name="rank_in_state")
    return ranked.select("seller_state", "seller_id", "total_revenue",
                         F.col("rank_in_state").cast("int"))


def monthly_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments per purchase month; orders with an unavailable, canceled or NULL
    status are left out. Works on a stream of payments against static orders."""
    status = F.lower("order_status")
    kept = orders.filter(status.isNotNull() & ~status.isin("unavailable", "canceled"))
    return (payments.select("order_id", "payment_value")
            .join(kept.select("order_id", year_month("order_purchase_timestamp").alias("sale_month")),
                  "order_id", "inner")
            .groupBy("sale_month")
            .agg(F.sum("payment_value").cast("decimal(20,2)").alias("monthly_revenue")))


def with_running_revenue(monthly: DataFrame) -> DataFrame:
    """Adds the running total of monthly revenue in month order."""
    out = running_total(monthly, "sale_month", "monthly_revenue", "running_total_revenue")
    return out.withColumn("running_total_revenue", F.col("running_total_revenue").cast("decimal(30,2)"))


def monthly_running_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments per purchase month (unavailable, canceled and NULL statuses left out),
    with the running total in month order."""
    return with_running_revenue(monthly_payments(orders, payments))


def rfm_segments(orders: DataFrame, payments: DataFrame, customers: DataFrame,
                 as_of: str = "2018-09-01", vip_spend: float = 500, vip_orders: int = 3,
                 active_days: int = 90, at_risk_days: int = 270) -> DataFrame:
    """Recency, frequency and spend per person over delivered, paid orders, with a segment."""
    rows = (_delivered(orders).select("order_id", "customer_id", "order_purchase_timestamp")
            .join(payments.select("order_id", "payment_value"), "order_id", "inner")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"))
    per = rows.groupBy("customer_unique_id").agg(
        F.datediff(F.lit(dt.date.fromisoformat(as_of)),
                   F.max(F.to_date("order_purchase_timestamp"))).cast("int").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("payment_value").cast("decimal(20,2)").alias("monetary"))
    seg = (F.when((F.col("monetary") > F.lit(vip_spend)) | (F.col("frequency") >= vip_orders), "VIP")
           .when(F.col("recency_days") <= active_days, "Loyal/Active")
           .when(F.col("recency_days").between(active_days + 1, at_risk_days), "At Risk")
           .otherwise("Churned"))
    return per.withColumn("customer_segment", seg)


def rounded_ratio(num: str, den: str, scale: int, digits: int) -> Column:
    """round(scale * num / den, digits), half away from zero, for columns of counts >= 0.

    Integral division keeps it exact, with no intermediate decimal rounding:
    (2 * 10^digits * scale * num + den) div (2 * den) / 10^digits.
    """
    p = 10 ** digits
    n = f"CAST(`{num}` AS DECIMAL(38,0))"
    d = f"CAST(`{den}` AS DECIMAL(38,0))"
    q = F.expr(f"({n} * {2 * p * scale} + {d}) div ({d} * 2)")
    return F.when(F.col(den) != 0, q.cast("double") / F.lit(float(p)))


def late_routes(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame,
                min_rows: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` routes with the highest share of late delivered item rows,
    among routes with more than ``min_rows`` rows."""
    o = _delivered(orders).select("order_id", "customer_id", "order_delivered_customer_date",
                                  "order_estimated_delivery_date")
    rows = (o.join(items.select("order_id", "seller_id"), "order_id", "inner")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "inner"))
    gap = day_gap("order_delivered_customer_date", "order_estimated_delivery_date")
    late = F.coalesce(gap > 0, F.lit(False))
    per = (rows.groupBy(route("seller_state", "customer_state").alias("route")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(late).alias("_late"),
        F.sum(F.when(late, gap)).alias("_gap"))
        .filter(F.col("total_orders") > min_rows))
    scored = per.select(
        "route", "total_orders",
        rounded_ratio("_late", "total_orders", 100, 2).alias("delay_rate_pct"),
        F.when(F.col("_late") > 0, rounded_ratio("_gap", "_late", 1, 1))
        .alias("avg_delay_days"))
    return top_k(scored, [F.col("delay_rate_pct").desc(), F.col("route").asc()], k)


def _items_with_context(star: dict[str, DataFrame]) -> DataFrame:
    """Every item with its order's customer state and city and its product's category;
    attributes that are not found are NULL."""
    orders = star["fact_orders"].select("order_id", "customer_id")
    cust = star["dim_customers"].select("customer_id", "customer_state", "customer_city")
    prod = star["dim_products"].select("product_id", "product_category_name")
    return (star["fact_order_items"].select("order_id", "product_id", "price")
            .join(orders, "order_id", "left")
            .join(cust, "customer_id", "left")
            .join(prod, "product_id", "left"))


def sales_kpis(star: dict[str, DataFrame]) -> DataFrame:
    """GMV, distinct orders and AOV overall, per customer state and per category.

    One grouping-sets aggregate computes the three levels in a single pass.
    """
    rows = _items_with_context(star)
    agg = rows.groupingSets(
        [[], ["customer_state"], ["product_category_name"]],
        "customer_state", "product_category_name").agg(
        F.sum("price").cast("decimal(20,2)").alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 3, "all").when(F.col("_g") == 1, "state").otherwise("category"))
    value = (F.when(F.col("_g") == 3, F.lit("all")).when(F.col("_g") == 1, F.col("customer_state"))
             .otherwise(F.col("product_category_name")))
    return agg.select(level.alias("level"), value.alias("value"), "gmv", "orders",
                      (F.col("gmv") / F.col("orders")).cast("double").alias("aov"))


def approx_sales_kpis_by_state(star: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact GMV and a HyperLogLog++ estimate of distinct orders per customer state."""
    rows = _items_with_context(star)
    return (rows.groupBy("customer_state").agg(
        F.sum("price").cast("decimal(20,2)").alias("gmv"),
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders"))
        .withColumn("approx_aov", (F.col("gmv") / F.col("approx_orders")).cast("double")))


def sales_over_time(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly GMV over a gap-free month spine, change on the prior month, year to date."""
    monthly = (items.select("order_id", "price")
               .join(orders.select("order_id", "order_purchase_timestamp"), "order_id", "inner")
               .filter(F.col("order_purchase_timestamp").isNotNull())
               .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("_m"))
               .agg(F.sum("price").alias("gmv")))
    bounds = monthly.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    full = (spine.join(monthly, "_m", "left")
            .withColumn("gmv", F.coalesce(F.col("gmv"), F.lit(0)).cast("decimal(20,2)")))
    w = Window.orderBy("_m")
    ytd = Window.partitionBy(F.year("_m")).orderBy("_m").rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    return full.select(
        F.date_format("_m", "yyyy-MM").alias("month"), "gmv",
        (F.col("gmv") - F.lag("gmv").over(w)).cast("decimal(20,2)").alias("mom_change"),
        F.sum("gmv").over(ytd).cast("decimal(20,2)").alias("ytd_gmv"))


def payment_mix(payments: DataFrame) -> DataFrame:
    """Share of each payment type by count and by value (totals over the few type rows)."""
    per = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(20,2)").alias("value"))
    everything = Window.partitionBy()
    return per.select(
        "payment_type", "payments", "value",
        (F.col("payments") / F.sum("payments").over(everything)).cast("double").alias("count_share"),
        (F.col("value") / F.sum("value").over(everything)).cast("double").alias("value_share"))


def delivery_kpis(orders: DataFrame, items: DataFrame, sellers: DataFrame,
                  customers: DataFrame) -> DataFrame:
    """On-time share, late share and mean days to delivery per delivered order,
    overall and per route (an order counts once per route)."""
    o = (_delivered(orders).filter(F.col("order_delivered_customer_date").isNotNull())
         .select("order_id", "customer_id",
                 F.coalesce(day_gap("order_delivered_customer_date", "order_estimated_delivery_date") > 0,
                            F.lit(False)).alias("late"),
                 day_gap("order_delivered_customer_date", "order_purchase_timestamp")
                 .alias("delivery_days")))

    def kpis(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(F.when(~F.col("late"), 1.0).otherwise(0.0)).alias("on_time_share"),
            F.avg(F.when(F.col("late"), 1.0).otherwise(0.0)).alias("late_share"),
            F.avg("delivery_days").cast("double").alias("avg_delivery_days"))

    overall = kpis(o, []).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("route"),
                                 "orders", "on_time_share", "late_share", "avg_delivery_days")
    pairs = (o.join(customers.select("customer_id", "customer_state"), "customer_id", "inner")
             .join(items.select("order_id", "seller_id"), "order_id", "inner")
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
             .select("order_id", route("seller_state", "customer_state").alias("route"),
                     "late", "delivery_days")
             .dropDuplicates(["order_id", "route"]))
    by_route = kpis(pairs, [F.col("route")]).select(F.lit("route").alias("level"), "route", "orders",
                                                    "on_time_share", "late_share", "avg_delivery_days")
    return overall.unionByName(by_route)


def satisfaction(reviews: DataFrame) -> DataFrame:
    """Scored review rows: count, mean score, share of scores 4 or 5."""
    scored = reviews.filter(F.col("review_score").isNotNull())
    return scored.agg(F.count(F.lit(1)).alias("reviews"),
                      F.avg("review_score").cast("double").alias("avg_score"),
                      F.avg(F.when(F.col("review_score") >= 4, 1.0).otherwise(0.0)).alias("top_share"))


# Portuguese stop words removed before counting review words.
STOP_WORDS = ("a", "o", "e", "de", "da", "do", "que", "não", "nao", "para", "com", "um", "uma",
              "em", "no", "na", "os", "as", "por", "mais", "muito", "me", "se", "foi", "ainda")


def review_keywords(reviews: DataFrame, stop_words: Sequence[str] = STOP_WORDS,
                    max_score: int = 2) -> DataFrame:
    """Counts of lower-cased letter runs in low-score review messages, stop words removed."""
    words = (reviews.filter(F.col("review_score") <= max_score)
             .select(F.explode(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}+"), 0)).alias("run"))
             .select(F.lower("run").alias("word")))
    return (words.filter(~F.col("word").isin(list(stop_words)))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


REVIEW_KEYWORDS_SQL = f"""
WITH {PRUNED_STAR_SQL},
w AS (SELECT unnest(regexp_extract_all(lower(review_comment_message), '\\p{{L}}+')) AS word
      FROM fact_order_reviews WHERE review_score <= 2)
SELECT word, COUNT(*) AS n FROM w
WHERE word NOT IN ({", ".join("'" + w + "'" for w in STOP_WORDS)}) GROUP BY word
"""

DELIVERY_KPIS_SQL = f"""
WITH {PRUNED_STAR_SQL},
o AS (
  SELECT order_id, customer_id,
         CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) > 0 AS late,
         CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS delivery_days
  FROM fact_orders WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date IS NOT NULL
), pairs AS (
  SELECT DISTINCT o.order_id, s.seller_state || ' -> ' || c.customer_state AS route, o.late, o.delivery_days
  FROM o JOIN dim_customers c ON o.customer_id = c.customer_id
  JOIN fact_order_items i ON o.order_id = i.order_id JOIN dim_sellers s ON i.seller_id = s.seller_id
)
SELECT 'all' AS level, CAST(NULL AS VARCHAR) AS route, COUNT(*) AS orders,
       AVG(CASE WHEN NOT late THEN 1.0 ELSE 0.0 END) AS on_time_share,
       AVG(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share,
       CAST(AVG(delivery_days) AS DOUBLE) AS avg_delivery_days
FROM o
UNION ALL
SELECT 'route', route, COUNT(*), AVG(CASE WHEN NOT late THEN 1.0 ELSE 0.0 END),
       AVG(CASE WHEN late THEN 1.0 ELSE 0.0 END), CAST(AVG(delivery_days) AS DOUBLE)
FROM pairs GROUP BY route
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""
WITH {PRUNED_STAR_SQL},
it AS (
  SELECT i.seller_id, i.price, lower(o.order_status) AS st,
         CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE) AS gap
  FROM fact_order_items i LEFT JOIN fact_orders o ON i.order_id = o.order_id
), base AS (
  SELECT seller_id, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue,
         COUNT(*) FILTER (WHERE st = 'delivered') AS delivered_rows,
         COUNT(*) FILTER (WHERE st = 'delivered' AND gap > 0) AS late
  FROM it GROUP BY seller_id
), pairs AS (SELECT DISTINCT seller_id, order_id FROM fact_order_items),
scores AS (
  SELECT p.seller_id, AVG(r.review_score) AS avg_score
  FROM pairs p JOIN fact_order_reviews r ON p.order_id = r.order_id GROUP BY p.seller_id
)
SELECT b.seller_id, b.revenue, b.delivered_rows,
       CASE WHEN b.delivered_rows > 0 THEN CAST(b.late AS DOUBLE) / b.delivered_rows END AS late_share,
       CAST(s.avg_score AS DOUBLE) AS avg_score
FROM base b LEFT JOIN scores s ON b.seller_id IS NOT DISTINCT FROM s.seller_id
"""


def cross_filter(star: dict[str, DataFrame], table: str = "dim_sellers",
                 condition: Column | None = None) -> DataFrame:
    """Rows that each table keeps when a filter on any one table (by default sellers
    in SP) flows along the key relations in both directions."""
    kept = star[table].filter(F.col("seller_state") == "SP" if condition is None else condition)
    found = carry_filter(star, RELATIONS, table, kept)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in found.items()]
    return reduce(DataFrame.unionByName, parts)


def category_pivot(items: DataFrame, orders: DataFrame, products: DataFrame,
                   years: Sequence[int] = (2016, 2017, 2018)) -> DataFrame:
    """Item sales per category and purchase year (one column per year), total and rank.

    The pivot is a conditional aggregate over the given years, computed in
    the same pass as the all-years total.
    """
    rows = (items.select("order_id", "product_id", "price")
            .join(orders.select("order_id", F.year("order_purchase_timestamp").alias("_y")),
                  "order_id", "inner")
            .join(products.select("product_id", "product_category_name"), "product_id", "inner"))
    zero = F.lit(0).cast("decimal(20,2)")
    per = rows.groupBy("product_category_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("_y") == y, F.col("price"))), zero).cast("decimal(20,2)")
          .alias(f"sales_{y}") for y in years],
        F.coalesce(F.sum("price"), zero).cast("decimal(20,2)").alias("total_sales"))
    return competition_rank(per, "total_sales", "sales_rank").withColumn(
        "sales_rank", F.col("sales_rank").cast("int"))


def seller_delivery_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: item revenue, delivered item rows, late share and mean review score.

    Review rows reach a seller through distinct (seller, order) pairs, so a
    review counts once per seller however many of its items the order holds.
    """
    o = orders.select("order_id", F.lower("order_status").alias("_st"),
                      "order_delivered_customer_date", "order_estimated_delivery_date")
    it = items.select("order_id", "seller_id", "price").join(o, "order_id", "left")
    delivered = F.col("_st") == DELIVERED
    late = delivered & F.coalesce(
        day_gap("order_delivered_customer_date", "order_estimated_delivery_date") > 0, F.lit(False))
    base = it.groupBy("seller_id").agg(
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.count_if(delivered).alias("delivered_rows"),
        F.count_if(late).alias("_late"))
    pairs = items.select("seller_id", "order_id").distinct()
    scores = (pairs.join(reviews.select("order_id", "review_score"), "order_id", "inner")
              .groupBy("seller_id").agg(F.avg("review_score").cast("double").alias("avg_score")))
    sc = scores.withColumnRenamed("seller_id", "_sid")
    return (base.join(sc, F.col("seller_id").eqNullSafe(F.col("_sid")), "left")
            .select("seller_id", "revenue", "delivered_rows",
                    F.when(F.col("delivered_rows") > 0,
                           (F.col("_late") / F.col("delivered_rows")).cast("double")).alias("late_share"),
                    "avg_score"))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _build_one(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return replace_table(TableStore(spark), name, build_star(spark, raw_dir)[name])


def run_build_product_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_one(spark, raw_dir, "dim_products")


def run_build_customer_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_one(spark, raw_dir, "dim_customers")


def run_build_seller_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_one(spark, raw_dir, "dim_sellers")


def run_build_order_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_one(spark, raw_dir, "fact_orders")


def run_build_order_line_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_one(spark, raw_dir, "fact_order_items")


def run_build_payment_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_one(spark, raw_dir, "fact_order_payments")


def run_build_review_fact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _build_one(spark, raw_dir, "fact_order_reviews")


def run_build_geolocation_dimension(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return replace_table(TableStore(spark), "dim_geolocation", dim_geolocation(read_raw(spark, raw_dir, "geolocation")))


def run_count_star_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return count_star_orphans(build_star(spark, raw_dir))


def _store_star(spark: SparkSession, raw_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Writes the built tables, then the pruned facts read back from storage.

    Returns the stored unpruned tables, the stored pruned star (dimensions
    plus pruned facts) and the before/after row counts of the facts. Unpruned
    facts are stored as ``staged_<fact>``, so a run that stops in between never
    shows orphans under a fact's own name.
    """
    store = TableStore(spark)
    built = {n: replace_table(store, f"staged_{n}" if n in FACTS else n, df)
             for n, df in build_star(spark, raw_dir).items()}
    pruned = prune(built)
    stored = dict(built)
    for n in FACTS:
        stored[n] = replace_table(store, n, pruned[n])
    counts = [(n, built[n].count(), stored[n].count()) for n in FACTS]
    report = spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")
    return built, stored, report


def run_prune_star_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Builds and stores the star, prunes facts parent first, stores them; reports rows."""
    prepare(spark)
    return _store_star(spark, raw_dir)[2]


def run_audit_star_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Primary- and foreign-key violations of the pruned star."""
    prepare(spark)
    return audit_star_keys(spark, stored_star_keys(spark, raw_dir))


def run_marketplace_star_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stages, builds, audits and prunes the star; returns stored row counts per table."""
    prepare(spark)
    built, stored, _ = _store_star(spark, raw_dir)
    store = TableStore(spark)
    replace_table(store, "star_orphans", count_star_orphans(built))
    replace_table(store, "star_key_audit", audit_star_keys(spark, stored))
    stored["dim_geolocation"] = run_build_geolocation_dimension(spark, raw_dir)
    counts = [(n, stored[n].count()) for n in [*DIMENSIONS, "dim_geolocation", *FACTS]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_top_sellers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = pruned_star(spark, raw_dir)
    return top_sellers_by_state(s["fact_order_items"], s["dim_sellers"])


def run_monthly_running_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    s = pruned_star(spark, raw_dir)
    return monthly_running_revenue(s["fact_orders"], s["fact_order_payments"])


def run_rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    s = pruned_star(spark, raw_dir)
    return rfm_segments(s["fact_orders"], s["fact_order_payments"], s["dim_customers"])


def run_late_routes(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    s = pruned_star(spark, raw_dir)
    return late_routes(s["fact_orders"], s["fact_order_items"], s["dim_sellers"], s["dim_customers"])


def run_sales_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_kpis(pruned_star(spark, raw_dir))


def run_approx_sales_kpis_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_sales_kpis_by_state(pruned_star(spark, raw_dir))


def run_sales_over_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    s = pruned_star(spark, raw_dir)
    return sales_over_time(s["fact_order_items"], s["fact_orders"])


def run_payment_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return payment_mix(pruned_star(spark, raw_dir)["fact_order_payments"])


def run_delivery_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    s = pruned_star(spark, raw_dir)
    return delivery_kpis(s["fact_orders"], s["fact_order_items"], s["dim_sellers"], s["dim_customers"])


def run_satisfaction(spark: SparkSession, raw_dir: str) -> DataFrame:
    return satisfaction(pruned_star(spark, raw_dir)["fact_order_reviews"])


def run_review_keywords(spark: SparkSession, raw_dir: str) -> DataFrame:
    return review_keywords(pruned_star(spark, raw_dir)["fact_order_reviews"])


def run_cross_filter(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return cross_filter(stored_star_keys(spark, raw_dir))


def run_category_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    s = pruned_star(spark, raw_dir)
    return category_pivot(s["fact_order_items"], s["fact_orders"], s["dim_products"])


def run_seller_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    s = pruned_star(spark, raw_dir)
    return seller_delivery_scorecard(s["fact_orders"], s["fact_order_items"], s["fact_order_reviews"])


def marketplace_dashboards(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven marketplace dashboard tables over a pruned star."""
    return {
        "sales_kpis": sales_kpis(star),
        "sales_over_time": sales_over_time(star["fact_order_items"], star["fact_orders"]),
        "payment_mix": payment_mix(star["fact_order_payments"]),
        "delivery_kpis": delivery_kpis(star["fact_orders"], star["fact_order_items"],
                                       star["dim_sellers"], star["dim_customers"]),
        "satisfaction": satisfaction(star["fact_order_reviews"]),
        "review_keywords": review_keywords(star["fact_order_reviews"]),
        "category_pivot": category_pivot(star["fact_order_items"], star["fact_orders"],
                                         star["dim_products"]),
    }


def run_marketplace_dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the pruned star, then refreshes the seven dashboard tables from it."""
    prepare(spark)
    _, stored, _ = _store_star(spark, raw_dir)
    store = TableStore(spark)
    counts = [(n, replace_table(store, n, df).count())
              for n, df in marketplace_dashboards(stored).items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
