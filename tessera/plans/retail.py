"""Retail: clean monthly shop export lines, then sales per month, city and hour,
order baskets and product pairs bought together.

Line order matters only for baskets and ordered pairs; it is given by each
line's export file and line number (``src_file``, ``src_row``). Work on one
order is split into blocks of at most ``BLOCK_LINES`` consecutive lines of a
file, so an order with a very large number of lines is spread over many
tasks and never expanded into all of its line pairs.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_us_short_timestamp
from tessera.functions.numbers import parse_decimal, parse_integer
from tessera.functions.text import city_label
from tessera.operators.filters import drop_blank_rows, drop_repeated_headers
from tessera.operators.ordering import top_k
from tessera.session import prepare
from tessera.sources.readers import read_raw
from tessera.sources.schemas import SHOP_CONTENT_COLUMNS
from tessera.sources.sinks import TableStore, materialize, replace_table, source_tag

# Consecutive lines of one export file handled together when pairing products.
BLOCK_LINES = 256

# DuckDB SQL over the raw ``shop_lines`` table stating the clean lines; the
# result queries below build on it. Used to check the Spark jobs.
CLEAN_SHOP_LINES_SQL = r"""
WITH kept AS (
  SELECT *, trim(order_date) AS d FROM shop_lines
  WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL
             AND price_each IS NULL AND order_date IS NULL AND purchase_address IS NULL)
    AND (order_date IS NULL OR order_date <> 'Order Date')
), typed AS (
  SELECT order_id, product,
    CASE WHEN regexp_full_match(trim(quantity_ordered), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(quantity_ordered) AS BIGINT) END AS quantity_ordered,
    CASE WHEN regexp_full_match(trim(price_each), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(price_each) AS DECIMAL(10,2)) END AS price_each,
    CASE WHEN regexp_full_match(d, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})')
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00',
              CASE WHEN CAST(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 3) AS INT) >= 69
                   THEN 1900 ELSE 2000 END
                + CAST(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 3) AS INT),
              CAST(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 1) AS INT),
              CAST(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 2) AS INT),
              CAST(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 4) AS INT),
              CAST(regexp_extract(d, '^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)$', 5) AS INT))
              AS TIMESTAMP) END AS order_date,
    purchase_address, string_split(purchase_address, ',') AS parts, src_file, src_row
  FROM kept
)
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address,
  CAST(quantity_ordered * price_each AS DECIMAL(20,2)) AS sales,
  CAST(month(order_date) AS INT) AS month, CAST(hour(order_date) AS INT) AS hour,
  CASE WHEN len(parts) >= 3
       THEN trim(parts[2]) || ' (' || string_split(trim(parts[3]), ' ')[1] || ')' END AS city,
  src_file, src_row
FROM typed
"""

SALES_BY_MONTH_SQL = f"""
WITH clean AS ({CLEAN_SHOP_LINES_SQL})
SELECT month, CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
       CAST(COALESCE(SUM(sales), 0) AS DECIMAL(30,2)) AS sales
FROM clean WHERE month IS NOT NULL GROUP BY month
"""

SALES_BY_CITY_SQL = f"""
WITH clean AS ({CLEAN_SHOP_LINES_SQL})
SELECT city, CAST(COALESCE(SUM(quantity_ordered), 0) AS BIGINT) AS quantity_ordered,
       CAST(COALESCE(SUM(sales), 0) AS DECIMAL(30,2)) AS sales
FROM clean WHERE city IS NOT NULL GROUP BY city
"""

ORDERS_BY_HOUR_SQL = f"""
WITH clean AS ({CLEAN_SHOP_LINES_SQL})
SELECT hour, COUNT(quantity_ordered) AS order_lines
FROM clean WHERE hour IS NOT NULL GROUP BY hour
"""

ORDER_BASKETS_SQL = f"""
WITH clean AS ({CLEAN_SHOP_LINES_SQL})
SELECT order_id, COUNT(*) AS lines, string_agg(product, ',' ORDER BY src_file, src_row) AS basket
FROM clean WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) >= 2
"""

PAIR_COUNTS_UNORDERED_SQL = f"""
WITH clean AS ({CLEAN_SHOP_LINES_SQL}),
lines AS (
  SELECT order_id, product,
         row_number() OVER (PARTITION BY order_id ORDER BY src_file, src_row) AS pos
  FROM clean WHERE order_id IS NOT NULL
)
SELECT CASE WHEN a.product IS NULL OR (b.product IS NOT NULL AND a.product <= b.product)
            THEN a.product ELSE b.product END AS product_a,
       CASE WHEN a.product IS NULL OR (b.product IS NOT NULL AND a.product <= b.product)
            THEN b.product ELSE a.product END AS product_b,
       COUNT(*) AS n
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.pos < b.pos
GROUP BY 1, 2
"""

ORDERED_PAIR_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_SHOP_LINES_SQL}),
lines AS (
  SELECT order_id, product,
         row_number() OVER (PARTITION BY order_id ORDER BY src_file, src_row) AS pos
  FROM clean WHERE order_id IS NOT NULL
)
SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS n
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.pos < b.pos
GROUP BY 1, 2
"""

PRODUCTS_SOLD_TOGETHER_SQL = f"""
SELECT * FROM ({ORDERED_PAIR_COUNTS_SQL})
ORDER BY n DESC, product_a ASC NULLS FIRST, product_b ASC NULLS FIRST LIMIT 10
"""

RETAIL_REFRESH_SQL = f"""
SELECT 'sales_clean' AS table_name, (SELECT COUNT(*) FROM ({CLEAN_SHOP_LINES_SQL})) AS row_count
UNION ALL SELECT 'sales_by_month', (SELECT COUNT(*) FROM ({SALES_BY_MONTH_SQL}))
UNION ALL SELECT 'sales_by_city', (SELECT COUNT(*) FROM ({SALES_BY_CITY_SQL}))
UNION ALL SELECT 'orders_by_hour', (SELECT COUNT(*) FROM ({ORDERS_BY_HOUR_SQL}))
UNION ALL SELECT 'products_sold_together', (SELECT COUNT(*) FROM ({PRODUCTS_SOLD_TOGETHER_SQL}))
"""

SHOP_DUPLICATE_LINES_SQL = """
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, COUNT(*) AS n
FROM shop_lines
WHERE NOT (order_id IS NULL AND product IS NULL AND quantity_ordered IS NULL
           AND price_each IS NULL AND order_date IS NULL AND purchase_address IS NULL)
  AND (order_date IS NULL OR order_date <> 'Order Date')
GROUP BY ALL HAVING COUNT(*) >= 2
"""


def drop_junk_lines(raw: DataFrame) -> DataFrame:
    """Drops all-NULL lines and repeated header lines (a NULL date is kept)."""
    return drop_repeated_headers(drop_blank_rows(raw, SHOP_CONTENT_COLUMNS), "order_date", "Order Date")


def clean_shop_lines(raw: DataFrame) -> DataFrame:
    """Types quantity, price and date, and adds sales, month, hour and city label.

    Repeated lines stay; values that do not parse become NULL.
    """
    lines = drop_junk_lines(raw)
    qty = parse_integer("quantity_ordered")
    price = parse_decimal("price_each", 10, 2)
    ts = parse_us_short_timestamp("order_date")
    typed = lines.select("order_id", "product", qty.alias("quantity_ordered"),
                         price.alias("price_each"), ts.alias("order_date"), "purchase_address",
                         "src_file", "src_row")
    return typed.select(
        "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address",
        (F.col("quantity_ordered") * F.col("price_each")).cast("decimal(20,2)").alias("sales"),
        F.month("order_date").alias("month"), F.hour("order_date").alias("hour"),
        city_label("purchase_address").alias("city"), "src_file", "src_row")


def _totals(sales: DataFrame, key: str) -> DataFrame:
    return (sales.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("bigint").alias("quantity_ordered"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(30,2)").alias("sales")))


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Quantity and revenue per month number; months of different years merge."""
    return _totals(sales, "month")


def sales_by_city(sales: DataFrame) -> DataFrame:
    """Quantity and revenue per 'City (ST)' label."""
    return _totals(sales, "city")


def orders_by_hour(sales: DataFrame) -> DataFrame:
    """Order lines with a quantity per hour of day."""
    return (sales.filter(F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.count("quantity_ordered").alias("order_lines")))


def _blocked(sales: DataFrame) -> DataFrame:
    """Lines of orders, each tagged with its block of consecutive file lines."""
    return (sales.filter(F.col("order_id").isNotNull())
            .select("order_id", "product", "src_file", "src_row",
                    F.floor(F.col("src_row") / BLOCK_LINES).alias("blk")))


def ordered_pair_counts(sales: DataFrame) -> DataFrame:
    """For every product pair (a, b): the number of line positions i < j within an
    order with product a at i and b at j, over all orders.

    Pairs inside one block are enumerated (at most BLOCK_LINES^2/2 per block).
    Pairs across blocks exist only in orders spanning several blocks; for
    those, a grid of (block, product of the order) carries the running count
    of each product a over the order's earlier blocks, and a later block's
    count of b times that running count gives its pairs. The grid grows with
    blocks times distinct products, never with lines squared. Exact.
    """
    lines = _blocked(sales)
    key = ["order_id", "src_file", "blk"]

    seq = F.array_sort(F.collect_list(F.struct("src_row", "product")))
    blocks = lines.groupBy(*key).agg(seq.alias("seq"))
    inner = blocks.select(F.explode(F.expr(
        "flatten(transform(seq, (x, i) -> transform(slice(seq, i + 2, size(seq)), "
        "y -> named_struct('product_a', x.product, 'product_b', y.product))))")).alias("p"))
    within = inner.groupBy(F.col("p.product_a").alias("product_a"),
                           F.col("p.product_b").alias("product_b")).agg(F.count(F.lit(1)).alias("n"))

    # Read several times below, so computed once.
    counts = materialize(lines.groupBy(*key, "product").agg(F.count(F.lit(1)).alias("cnt")))
    blocks = counts.select(*key).distinct()
    multi = (blocks.groupBy("order_id").agg(F.count(F.lit(1)).alias("_nb"))
             .filter(F.col("_nb") > 1).select("order_id"))
    counts_m = counts.join(multi, "order_id", "left_semi")
    grid = (blocks.join(multi, "order_id", "left_semi")
            .join(counts_m.select("order_id", F.col("product").alias("product_a")).distinct(),
                  "order_id", "inner"))
    own = counts_m.select(*[F.col(k).alias(f"_{k}") for k in key],
                          F.col("product").alias("_pa"), F.col("cnt").alias("cnt_a"))
    same = [F.col(k) == F.col(f"_{k}") for k in key] + [F.col("product_a").eqNullSafe(F.col("_pa"))]
    grid = grid.join(own, same, "left").drop(*[f"_{k}" for k in key], "_pa")
    earlier = (Window.partitionBy("order_id", "product_a").orderBy("src_file", "blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    prefix = (grid.withColumn("before", F.sum(F.coalesce("cnt_a", F.lit(0))).over(earlier))
              .filter(F.col("before") > 0).select(*key, "product_a", "before"))
    later = counts_m.select(*key, F.col("product").alias("product_b"), "cnt")
    across = (prefix.join(later, key, "inner")
              .groupBy("product_a", "product_b")
              .agg(F.sum(F.col("before") * F.col("cnt")).alias("n")))

    return (within.unionByName(across).groupBy("product_a", "product_b")
            .agg(F.sum("n").cast("bigint").alias("n")))


def products_sold_together(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common ordered product pairs within an order (ties by names)."""
    return top_k(ordered_pair_counts(sales),
                 [F.col("n").desc(), F.col("product_a").asc(), F.col("product_b").asc()], k)


def pair_counts_unordered(sales: DataFrame) -> DataFrame:
    """Every unordered product pair with its count, the smaller name first."""
    pairs = ordered_pair_counts(sales)
    a, b = F.col("product_a"), F.col("product_b")
    lo = F.when(a.isNull() | (b.isNotNull() & (a <= b)), a).otherwise(b)
    hi = F.when(a.isNull() | (b.isNotNull() & (a <= b)), b).otherwise(a)
    return (pairs.groupBy(lo.alias("product_a"), hi.alias("product_b"))
            .agg(F.sum("n").cast("bigint").alias("n")))


def bundle_rules(sales: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Which product goes with a set of others: ``bought, offer, baskets, confidence, lift``.

    A basket is an order's set of products. Every set that at least one in
    ``one_in`` baskets holds gives one rule for each of its products as the offer.
    """
    baskets = materialize(sales.filter(F.col("order_id").isNotNull() & F.col("product").isNotNull())
                          .groupBy("order_id").agg(F.collect_set("product").alias("items")))
    n = baskets.count()
    least = -(-n // one_in)  # in baskets, rounded up
    model = FPGrowth(minSupport=max(0.0, least - 0.5) / max(n, 1), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), " + ").alias("bought"), F.element_at("consequent", 1).alias("offer"),
        F.round(F.col("support") * n).cast("bigint").alias("baskets"), "confidence", "lift")


def order_baskets(sales: DataFrame) -> DataFrame:
    """One row per order with two or more lines: line count and products in line order.

    Each block of lines is joined into text first; the order's row then joins
    its blocks' texts in file order.
    """
    lines = _blocked(sales)
    key = ["order_id", "src_file", "blk"]
    blocks = lines.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.count("product").alias("named"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("src_row", "product"))),
                                 lambda x: x["product"]), ",").alias("txt"))
    per_order = blocks.groupBy("order_id").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.array_sort(F.collect_list(F.struct("src_file", "blk", "txt", "named"))).alias("parts"))
    return (per_order.filter(F.col("lines") >= 2)
            .select("order_id", "lines",
                    F.array_join(F.transform(F.filter("parts", lambda x: x["named"] > 0),
                                             lambda x: x["txt"]), ",").alias("basket")))


def shop_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Export lines whose six content fields repeat exactly, with their counts."""
    return (drop_junk_lines(raw).groupBy(*SHOP_CONTENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return clean_shop_lines(read_raw(spark, raw_dir, "shop_lines"))


def run_clean_shop_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleans the export lines and stores them as ``sales_clean``."""
    return replace_table(TableStore(spark), "sales_clean", _sales(spark, raw_dir), source=source_tag(raw_dir))


def run_sales_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_by_month(_sales(spark, raw_dir))


def run_sales_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales_by_city(_sales(spark, raw_dir))


def run_orders_by_hour(spark: SparkSession, raw_dir: str) -> DataFrame:
    return orders_by_hour(_sales(spark, raw_dir))


def run_products_sold_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    return products_sold_together(_sales(spark, raw_dir))


def run_pair_counts_unordered(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pair_counts_unordered(_sales(spark, raw_dir))


def run_bundle_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    return bundle_rules(_sales(spark, raw_dir))


def run_order_baskets(spark: SparkSession, raw_dir: str) -> DataFrame:
    return order_baskets(_sales(spark, raw_dir))


def run_shop_duplicate_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return shop_duplicate_lines(read_raw(spark, raw_dir, "shop_lines"))


def run_retail_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleans every export line once, stores it, then stores the four answers from it."""
    store = TableStore(spark)
    sales = replace_table(store, "sales_clean", _sales(spark, raw_dir), source=source_tag(raw_dir))
    outputs = {"sales_by_month": sales_by_month(sales), "sales_by_city": sales_by_city(sales),
               "orders_by_hour": orders_by_hour(sales),
               "products_sold_together": products_sold_together(sales)}
    counts = [("sales_clean", sales.count())]
    counts += [(n, replace_table(store, n, df).count()) for n, df in outputs.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")

