"""Marketplace figures for dashboards with free choices: any slicer, drill path or
range of months, and checks of products, payments and late deliveries."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import day_gap, year_month
from tessera.functions.text import route
from tessera.operators.joins import spread_join
from tessera.operators.quality import carry_filter
from tessera.operators.windows import prefix_sum
from tessera.plans.marketplace import DELIVERED, PRUNED_STAR_SQL, RELATIONS, pruned_star, stored_star_keys
from tessera.session import prepare
from tessera.sources.sinks import TableStore, publish_view, replace_table, source_tag

MONEY = "decimal(20,2)"

# DuckDB SQL over the raw tables stating the results; used to check the Spark jobs.
_ORDERS_BY_CHOICE_SQL = """
  SELECT DISTINCT 'seller_state' AS slicer, s.seller_state AS value, i.order_id FROM fact_order_items i JOIN dim_sellers s USING (seller_id)
  UNION SELECT 'product_category_name', p.product_category_name, i.order_id FROM fact_order_items i JOIN dim_products p USING (product_id)
  UNION SELECT 'customer_state', c.customer_state, o.order_id FROM fact_orders o JOIN dim_customers c USING (customer_id)
  UNION SELECT 'order_status', order_status, order_id FROM fact_orders
  UNION SELECT 'payment_type', payment_type, order_id FROM fact_order_payments
  UNION SELECT 'review_score', CAST(review_score AS VARCHAR), order_id FROM fact_order_reviews"""
SLICER_KPIS_SQL = f"""
WITH {PRUNED_STAR_SQL},
linked AS (SELECT l.* FROM ({_ORDERS_BY_CHOICE_SQL}) l WHERE order_id IN (SELECT order_id FROM fact_orders)),
facts AS (
  SELECT slicer, value, 1 AS o, 0 AS i, 0 AS sales, 0 AS paid, NULL AS score FROM linked JOIN fact_orders USING (order_id)
  UNION ALL SELECT slicer, value, 0, 1, price, 0, NULL FROM linked JOIN fact_order_items USING (order_id)
    WHERE slicer NOT IN ('seller_state', 'product_category_name')
  UNION ALL SELECT 'seller_state', seller_state, 0, 1, price, 0, NULL FROM fact_order_items JOIN dim_sellers USING (seller_id)
  UNION ALL SELECT 'product_category_name', product_category_name, 0, 1, price, 0, NULL FROM fact_order_items JOIN dim_products USING (product_id)
  UNION ALL SELECT slicer, value, 0, 0, 0, payment_value, NULL FROM linked JOIN fact_order_payments USING (order_id) WHERE slicer <> 'payment_type'
  UNION ALL SELECT 'payment_type', payment_type, 0, 0, 0, payment_value, NULL FROM fact_order_payments
  UNION ALL SELECT slicer, value, 0, 0, 0, 0, review_score FROM linked JOIN fact_order_reviews USING (order_id) WHERE slicer <> 'review_score'
  UNION ALL SELECT 'review_score', CAST(review_score AS VARCHAR), 0, 0, 0, 0, review_score FROM fact_order_reviews
  UNION ALL SELECT 'seller_state', seller_state, 0, 0, 0, 0, NULL FROM dim_sellers
  UNION ALL SELECT 'product_category_name', product_category_name, 0, 0, 0, 0, NULL FROM dim_products
  UNION ALL SELECT 'customer_state', customer_state, 0, 0, 0, 0, NULL FROM dim_customers)
SELECT slicer, value, CAST(SUM(i) AS BIGINT) AS items, CAST(SUM(o) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(sales), 0) AS DECIMAL(20,2)) AS sales, CAST(COALESCE(SUM(paid), 0) AS DECIMAL(20,2)) AS paid, AVG(score) AS avg_score
FROM facts GROUP BY ALL
"""

METRIC_DRILLDOWN_SQL = f"""
WITH {PRUNED_STAR_SQL},
x AS (SELECT c.customer_state, c.customer_city, p.product_category_name, i.price, i.order_id,
             o.order_delivered_customer_date IS NOT NULL AND lower(o.order_status) = 'delivered' AS done,
             CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS days,
             COALESCE(CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE), FALSE) AS late
      FROM fact_order_items i LEFT JOIN fact_orders o ON i.order_id = o.order_id
      LEFT JOIN dim_customers c ON o.customer_id = c.customer_id LEFT JOIN dim_products p ON i.product_id = p.product_id),
g AS (SELECT GROUPING(customer_state) AS s, GROUPING(customer_city) AS t, GROUPING(product_category_name) AS u,
             customer_state, customer_city, product_category_name, SUM(price) AS sales, COUNT(DISTINCT order_id) AS orders,
             list(DISTINCT CASE WHEN done THEN {{'id': order_id, 'days': days, 'late': late}} END) AS delivered
      FROM x GROUP BY CUBE (customer_state, customer_city, product_category_name))
SELECT concat_ws(',', CASE s WHEN 0 THEN 'customer_state' END, CASE t WHEN 0 THEN 'customer_city' END,
                 CASE u WHEN 0 THEN 'product_category_name' END) AS path, customer_state, customer_city, product_category_name,
       CAST(COALESCE(sales, 0) AS DECIMAL(20,2)) AS total_sales, orders, sales / NULLIF(orders, 0) AS aov,
       list_avg([d.days FOR d IN delivered IF d IS NOT NULL]) AS avg_delivery_days,
       list_avg([CAST(d.late AS INT) FOR d IN delivered IF d IS NOT NULL]) AS late_share
FROM g
"""

PRODUCT_PARETO_SQL = f"""
WITH {PRUNED_STAR_SQL},
s AS (SELECT p.product_id, p.product_category_name, COUNT(i.product_id) AS items, CAST(COALESCE(SUM(i.price), 0) AS DECIMAL(20,2)) AS sales
      FROM dim_products p LEFT JOIN fact_order_items i ON p.product_id = i.product_id GROUP BY ALL)
SELECT *, rank() OVER (ORDER BY sales DESC) AS sales_rank, CAST(SUM(sales) OVER (ORDER BY sales DESC) AS DECIMAL(20,2)) AS running_sales,
       SUM(sales) OVER (ORDER BY sales DESC) / NULLIF(SUM(sales) OVER (), 0) AS running_share
FROM s
"""

RECONCILE_PAYMENTS_SQL = f"""
WITH {PRUNED_STAR_SQL},
i AS (SELECT order_id, COUNT(*) AS n, SUM(COALESCE(price, 0) + COALESCE(freight_value, 0)) AS due
      FROM (SELECT DISTINCT * FROM fact_order_items) GROUP BY order_id),
p AS (SELECT order_id, COUNT(*) AS n, COALESCE(SUM(payment_value), 0) AS paid FROM fact_order_payments GROUP BY order_id)
SELECT o.order_id, o.order_status, COALESCE(i.n, 0) AS items, COALESCE(p.n, 0) AS payments,
       CAST(COALESCE(due, 0) AS DECIMAL(20,2)) AS due, CAST(COALESCE(paid, 0) AS DECIMAL(20,2)) AS paid,
       CAST(COALESCE(paid, 0) - COALESCE(due, 0) AS DECIMAL(20,2)) AS difference
FROM fact_orders o LEFT JOIN i ON o.order_id = i.order_id LEFT JOIN p ON o.order_id = p.order_id
"""

LATE_DELIVERY_CAUSES_SQL = f"""
WITH {PRUNED_STAR_SQL},
x AS (SELECT s.seller_state || ' -> ' || c.customer_state AS route, o.order_delivered_carrier_date AS handed, i.shipping_limit_date AS due,
             CAST(o.order_delivered_carrier_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS handling,
             CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_delivered_carrier_date AS DATE) AS transit
      FROM fact_order_items i JOIN fact_orders o ON i.order_id = o.order_id
      JOIN dim_sellers s ON i.seller_id = s.seller_id JOIN dim_customers c ON o.customer_id = c.customer_id
      WHERE lower(o.order_status) = 'delivered'
        AND CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE))
SELECT route, COUNT(*) AS late_rows, COUNT(*) FILTER (WHERE handed > due) AS seller_late,
       COUNT(*) FILTER (WHERE handed <= due) AS carrier_late, COUNT(*) FILTER (WHERE handed IS NULL OR due IS NULL) AS unknown,
       AVG(handling) AS avg_handling_days, AVG(transit) AS avg_transit_days
FROM x GROUP BY route
"""

# --------------------------------------------------------------------------
# Slicers
# --------------------------------------------------------------------------

SLICERS = {"seller_state": "dim_sellers", "product_category_name": "dim_products", "customer_state": "dim_customers",
           "order_status": "fact_orders", "payment_type": "fact_order_payments", "review_score": "fact_order_reviews"}
MEASURES = {"fact_order_items": ["price"], "fact_orders": ["order_status"], "dim_customers": ["customer_state"],
            "dim_products": ["product_category_name"], "fact_order_payments": ["payment_type", "payment_value"],
            "fact_order_reviews": ["review_score"]}


def choice_kpis(star: dict[str, DataFrame], table: str, choice: Column) -> DataFrame:
    """``value, items, orders, sales, paid, avg_score`` for every value of ``choice``, an
    expression over the columns of any ``table`` of the star.

    Each value is a filter carried through the whole star; all are answered together.
    """
    found = carry_filter(star, RELATIONS, table, star[table].withColumn("_value", choice.cast("string")), ["_value"])
    value, one = F.col("_value"), F.count(F.lit(1))
    measures = {
        "fact_order_items": {"items": one, "sales": F.sum("price")},
        "fact_orders": {"orders": one},
        "fact_order_payments": {"paid": F.sum("payment_value")},
        "fact_order_reviews": {"scores": F.sum("review_score"), "scored": F.count("review_score")},
    }
    parts = [found[table].select(value).distinct()]  # also values that are linked to no fact
    parts += [found[fact].groupBy(value).agg(*[m.alias(n) for n, m in named.items()]) for fact, named in measures.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return every.groupBy(value.alias("value")).agg(
        total("items", "bigint"), total("orders", "bigint"), total("sales", MONEY), total("paid", MONEY),
        F.try_divide(F.sum("scores"), F.sum("scored")).alias("avg_score"))


def slicer_kpis(star: dict[str, DataFrame]) -> DataFrame:
    """The figures for each single choice in each of the dashboard's slicers."""
    return reduce(DataFrame.unionByName, [
        choice_kpis(star, table, F.col(slicer)).select(F.lit(slicer).alias("slicer"), "*") for slicer, table in SLICERS.items()])


# --------------------------------------------------------------------------
# Drill paths
# --------------------------------------------------------------------------

LABELS = {"customer_state": "state", "customer_city": "city", "product_category_name": "category"}
DIMENSIONS = tuple(LABELS)


def drilldown_metrics(star: dict[str, DataFrame]) -> DataFrame:
    """Sales and delivery metrics for every subset of the dimensions and combination of their values.

    Items are summed per order and category first. Subsets without the category
    are summed from whole orders, so no distinct count runs over all items.
    """
    orders = star["fact_orders"]
    gap = lambda start: day_gap("order_delivered_customer_date", start)
    done = (F.lower("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()
    context = (orders.select("order_id", "customer_id", F.when(done, gap("order_purchase_timestamp")).alias("days"),
                             F.when(done, F.coalesce(gap("order_estimated_delivery_date") > 0, F.lit(False)).cast("double")).alias("late"))
               .join(star["dim_customers"].select("customer_id", "customer_state", "customer_city"), "customer_id", "left"))
    products = star["dim_products"].select("product_id", "product_category_name")
    items = star["fact_order_items"].select("order_id", "product_id", "price")
    sums = (spread_join(items, products, "product_id").groupBy("order_id", "product_category_name")
            .agg(F.sum("price").alias("sales")).join(context, "order_id", "left"))
    by_order = (sums.groupBy("order_id", "customer_state", "customer_city", "days", "late")
                .agg(F.sum("sales").alias("sales")).withColumn("product_category_name", F.lit(None).cast("string")))
    out = []
    for rows, with_category in ((sums, True), (by_order, False)):
        subsets = [[*places, *["product_category_name"] * with_category]
                   for n in range(3) for places in combinations(DIMENSIONS[:2], n)]
        groups = rows.groupingSets(subsets, *DIMENSIONS).agg(
            F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY).alias("total_sales"), F.count("order_id").alias("orders"),
            F.avg("days").alias("avg_delivery_days"), F.avg("late").alias("late_share"),
            *[F.grouping(d).alias(f"_{d}") for d in DIMENSIONS])
        path = F.concat_ws(",", *[F.when(F.col(f"_{d}") == 0, d) for d in DIMENSIONS])
        out.append(groups.select(path.alias("path"), *DIMENSIONS, "total_sales", "orders",
                                 F.try_divide(F.col("total_sales").cast("double"), F.col("orders")).alias("aov"),
                                 "avg_delivery_days", "late_share"))
    return out[0].unionByName(out[1])


def rank_next_level(metrics: DataFrame, metric: str, chosen: dict[str, str | None]) -> DataFrame:
    """``dimension, value, metric, rank``: the values of every dimension not yet chosen,
    within the ``chosen`` ones, highest ``metric`` first. Answered from stored metrics."""
    parts = []
    for dimension in [d for d in DIMENSIONS if d not in chosen]:
        path = ",".join(d for d in DIMENSIONS if d in chosen or d == dimension)
        rows = metrics.filter(F.col("path") == path)
        for name, value in chosen.items():
            rows = rows.filter(F.col(name).eqNullSafe(F.lit(value)))
        parts.append(rows.select(F.lit(dimension).alias("dimension"), F.col(dimension).alias("value"),
                                 F.col(metric).alias("metric")))
    rank = F.rank().over(Window.partitionBy("dimension").orderBy(F.col("metric").desc_nulls_last()))
    return reduce(DataFrame.unionByName, parts).withColumn("rank", rank)


def decompose_metric(metrics: DataFrame, metric: str = "total_sales", levels: int = 3,
                     chosen: dict[str, str | None] | None = None) -> DataFrame:
    """Decomposition tree of a ``metric``: at each level, the dimension whose top value
    has the most splits the current set, starting within the ``chosen`` values.

    Every level is a lookup in the stored ``metrics``; no item is read again.
    """
    chosen, out = dict(chosen or {}), []
    within = metrics.filter(F.col("path") == ",".join(d for d in DIMENSIONS if d in chosen))
    for name, value in chosen.items():
        within = within.filter(F.col(name).eqNullSafe(F.lit(value)))
    before = within.select(metric).first()
    before = before[0] if before else None
    place = F.array_position(F.array(*map(F.lit, DIMENSIONS)), F.col("dimension"))
    for level in range(1, min(levels, len(DIMENSIONS) - len(chosen)) + 1):
        best = rank_next_level(metrics, metric, chosen).orderBy(
            F.col("metric").desc_nulls_last(), place, F.col("value").asc_nulls_first()).first()
        if best is None:
            break
        share = float(best["metric"]) / float(before) if best["metric"] is not None and before else None
        out.append((level, LABELS[best["dimension"]], best["value"], best["metric"], share))
        chosen[best["dimension"]], before = best["value"], best["metric"]
    kind = metrics.schema[metric].dataType.simpleString()
    return metrics.sparkSession.createDataFrame(out, f"level int, dimension string, value string, metric {kind}, share double")


# --------------------------------------------------------------------------
# Customers, products, payments and deliveries
# --------------------------------------------------------------------------

def monthly_customer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """A mergeable sketch of who ordered, per month and customer state. Its error is about half a percent."""
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .select("customer_id", year_month("order_purchase_timestamp").alias("month"))
            .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "inner")
            .groupBy("customer_state", "month").agg(F.hll_sketch_agg("customer_unique_id", F.lit(15)).alias("sketch")))


def active_customers(sketches: DataFrame) -> DataFrame:
    """Different customers in every range of months, overall and per state, from the monthly sketches alone."""
    overall = sketches.groupBy("month").agg(F.hll_union_agg("sketch").alias("sketch"))
    groups = (sketches.select(F.lit("state").alias("level"), "customer_state", "month", "sketch").unionByName(
        overall.select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("customer_state"), "month", "sketch")))
    firsts = groups.select(F.col("level").alias("of"), F.col("customer_state").alias("state"), F.col("month").alias("first_month"))
    ranges = groups.join(firsts, (F.col("level") == F.col("of")) & F.col("customer_state").eqNullSafe(F.col("state"))
                         & (F.col("first_month") <= F.col("month")))  # a sketch for each earlier month of its group
    so_far = Window.partitionBy("level", "customer_state", "first_month").orderBy("month")
    return ranges.select("level", "customer_state", "first_month", F.col("month").alias("last_month"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("bigint").alias("customers"))


def product_pareto(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each product's items, sales, rank by sales, and the share of all sales that it
    and the products with the same or higher sales make up."""
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("sales"))
    per_product = products.select("product_id", "product_category_name").join(sold, "product_id", "left").select(
        "product_id", "product_category_name", F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("sales", F.lit(0)).cast(MONEY).alias("sales"))
    levels = per_product.groupBy("sales").agg(F.count(F.lit(1)).alias("products"), F.sum("sales").alias("together"))
    order = [F.col("sales").desc()]
    levels = prefix_sum(prefix_sum(levels, order, "products", "so_far"), order, "together", "running_sales")
    ranks = levels.select("sales", (F.col("so_far") - F.col("products") + 1).alias("sales_rank"),
                          F.col("running_sales").cast(MONEY).alias("running_sales"))
    total = per_product.agg(F.sum("sales").alias("total"))  # one row
    return (per_product.join(ranks, "sales").crossJoin(F.broadcast(total)).select(
        "product_id", "product_category_name", "items", "sales", "sales_rank", "running_sales",
        F.try_divide(F.col("running_sales").cast("double"), F.col("total").cast("double")).alias("running_share")))


def reconcile_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order's items and freight come to, what was paid, and the difference.
    Items that are equal in all columns are copies and count once; NULL amounts count as 0."""
    money = lambda c: F.coalesce(F.sum(F.coalesce(c, F.lit(0))), F.lit(0)).cast(MONEY)
    due = items.distinct().groupBy("order_id").agg(F.count(F.lit(1)).alias("items"),
                                                   (money("price") + money("freight_value")).alias("due"))
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"), money("payment_value").alias("paid"))
    zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return (orders.select("order_id", "order_status").join(due, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", "order_status", zero("items", "bigint"), zero("payments", "bigint"), zero("due", MONEY), zero("paid", MONEY))
            .withColumn("difference", (F.col("paid") - F.col("due")).cast(MONEY)))


def late_delivery_causes(orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Late item rows per route: how many the seller handed over late, how many the
    carrier made late, and the mean days that both took."""
    late = orders.filter((F.lower("order_status") == DELIVERED)
                         & (day_gap("order_delivered_customer_date", "order_estimated_delivery_date") > 0))
    handed = F.col("order_delivered_carrier_date")
    rows = (items.select("order_id", "seller_id", "shipping_limit_date").join(late, "order_id", "inner")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
            .join(customers.select("customer_id", "customer_state"), "customer_id", "inner"))
    return rows.groupBy(route("seller_state", "customer_state").alias("route")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_if(handed > F.col("shipping_limit_date")).alias("seller_late"),
        F.count_if(handed <= F.col("shipping_limit_date")).alias("carrier_late"),
        F.count_if(handed.isNull() | F.col("shipping_limit_date").isNull()).alias("unknown"),
        F.avg(day_gap("order_delivered_carrier_date", "order_purchase_timestamp")).alias("avg_handling_days"),
        F.avg(day_gap("order_delivered_customer_date", "order_delivered_carrier_date")).alias("avg_transit_days"))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def run_slicer_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return slicer_kpis(stored_star_keys(spark, raw_dir, **MEASURES))


def run_metric_drilldown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores the metrics of every drill path and names them ``sales_metrics_<source>`` for later SQL."""
    prepare(spark)
    name = f"sales_metrics_{source_tag(raw_dir)}"
    return publish_view(replace_table(TableStore(spark), name, drilldown_metrics(pruned_star(spark, raw_dir))), name)


def run_decompose_metric(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The tree of total sales, from the stored metrics of every drill path."""
    return decompose_metric(run_metric_drilldown(spark, raw_dir))


def run_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores one sketch per month and state, and answers every range of months from them."""
    prepare(spark)
    star = pruned_star(spark, raw_dir)
    sketches = monthly_customer_sketches(star["fact_orders"], star["dim_customers"])
    return active_customers(replace_table(TableStore(spark), f"customer_sketches_{source_tag(raw_dir)}", sketches))


def run_product_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    star = pruned_star(spark, raw_dir)
    return product_pareto(star["fact_order_items"], star["dim_products"])


def run_reconcile_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Also stores the orders that don't balance, and their number and total per order status."""
    prepare(spark)
    store, star = TableStore(spark), pruned_star(spark, raw_dir)
    checked = replace_table(store, "reconciled_orders", reconcile_payments(
        star["fact_orders"], star["fact_order_items"], star["fact_order_payments"]))
    open_orders = replace_table(store, "unbalanced_orders", checked.filter(F.col("difference") != 0))
    replace_table(store, "unbalanced_by_status", open_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("difference").cast(MONEY).alias("difference")))
    return checked


def run_late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    star = pruned_star(spark, raw_dir)
    return late_delivery_causes(star["fact_orders"], star["fact_order_items"], star["dim_sellers"], star["dim_customers"])
