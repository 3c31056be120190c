"""Each job's result equals its SQL statement, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from tessera.plans import marketplace, marketplace_metrics, profiling, rentals, retail
from tests.conftest import assert_same_rows, duck_over, table_folders

CASES = [
    ("clean_shop_lines", lambda s, d: retail.clean_shop_lines(_raw(s, d, "shop_lines")),
     retail.CLEAN_SHOP_LINES_SQL),
    ("sales_by_month", retail.run_sales_by_month, retail.SALES_BY_MONTH_SQL),
    ("sales_by_city", retail.run_sales_by_city, retail.SALES_BY_CITY_SQL),
    ("orders_by_hour", retail.run_orders_by_hour, retail.ORDERS_BY_HOUR_SQL),
    ("order_baskets", retail.run_order_baskets, retail.ORDER_BASKETS_SQL),
    ("pair_counts_unordered", retail.run_pair_counts_unordered, retail.PAIR_COUNTS_UNORDERED_SQL),
    ("shop_duplicate_lines", retail.run_shop_duplicate_lines, retail.SHOP_DUPLICATE_LINES_SQL),
    ("clean_guest_reviews", rentals.run_clean_guest_reviews, rentals.CLEAN_GUEST_REVIEWS_SQL),
    ("reviewer_cohort", lambda s, d: rentals.reviewer_cohort(
        rentals.clean_guest_reviews(_raw(s, d, "guest_reviews"))), rentals.REVIEWER_COHORT_SQL),
    ("calendar_flag_price_combinations", rentals.run_calendar_flag_price_combinations,
     rentals.CALENDAR_FLAG_PRICE_COMBINATIONS_SQL),
    ("clean_calendar", rentals.run_clean_calendar, rentals.CLEAN_CALENDAR_SQL),
    ("backfill_available_nights", rentals.run_backfill_available_nights,
     rentals.BACKFILL_AVAILABLE_NIGHTS_SQL),
    ("booked_revenue_by_month", rentals.run_booked_revenue_by_month,
     rentals.BOOKED_REVENUE_BY_MONTH_SQL),
    ("raw_value_frequencies", profiling.run_raw_value_frequencies,
     profiling.RAW_VALUE_FREQUENCIES_SQL),
    ("build_product_dimension", lambda s, d: _star(s, d)["dim_products"], marketplace.DIM_PRODUCTS_SQL),
    ("build_customer_dimension", lambda s, d: _star(s, d)["dim_customers"], marketplace.DIM_CUSTOMERS_SQL),
    ("build_seller_dimension", lambda s, d: _star(s, d)["dim_sellers"], marketplace.DIM_SELLERS_SQL),
    ("build_order_fact", lambda s, d: _star(s, d)["fact_orders"], marketplace.FACT_ORDERS_SQL),
    ("build_order_line_fact", lambda s, d: _star(s, d)["fact_order_items"], marketplace.FACT_ORDER_ITEMS_SQL),
    ("build_payment_fact", lambda s, d: _star(s, d)["fact_order_payments"],
     marketplace.FACT_ORDER_PAYMENTS_SQL),
    ("build_review_fact", lambda s, d: _star(s, d)["fact_order_reviews"], marketplace.FACT_ORDER_REVIEWS_SQL),
    ("prune_star_orphans", marketplace.run_prune_star_orphans, marketplace.PRUNE_STAR_ORPHANS_SQL),
    ("payment_mix", marketplace.run_payment_mix, marketplace.PAYMENT_MIX_SQL),
    ("satisfaction", marketplace.run_satisfaction, marketplace.SATISFACTION_SQL),
    ("monthly_running_revenue", marketplace.run_monthly_running_revenue,
     marketplace.MONTHLY_RUNNING_REVENUE_SQL),
    ("clean_listings", lambda s, d: rentals.clean_listings(_raw(s, d, "listings")),
     rentals.CLEAN_LISTINGS_SQL),
    ("top_price_areas", rentals.run_top_price_areas, rentals.TOP_PRICE_AREAS_SQL),
    ("priciest_listings", rentals.run_priciest_listings, rentals.PRICIEST_LISTINGS_SQL),
    ("underperforming_superhosts", rentals.run_underperforming_superhosts,
     rentals.UNDERPERFORMING_SUPERHOSTS_SQL),
    ("listing_duplicate_ids", rentals.run_listing_duplicate_ids, rentals.LISTING_DUPLICATE_IDS_SQL),
    ("listing_performance", rentals.run_listing_performance, rentals.LISTING_PERFORMANCE_SQL),
    ("revenue_vs_unsold", rentals.run_revenue_vs_unsold, rentals.REVENUE_VS_UNSOLD_SQL),
    ("top_revenue_areas", rentals.run_top_revenue_areas, rentals.TOP_REVENUE_AREAS_SQL),
    ("revenue_by_property_type", rentals.run_revenue_by_property_type,
     rentals.REVENUE_BY_PROPERTY_TYPE_SQL),
    ("revenue_by_bedrooms", rentals.run_revenue_by_bedrooms, rentals.REVENUE_BY_BEDROOMS_SQL),
    ("rental_term_comparison", rentals.run_rental_term_comparison, rentals.RENTAL_TERM_COMPARISON_SQL),
    ("superhost_premium", rentals.run_superhost_premium, rentals.SUPERHOST_PREMIUM_SQL),
    ("complaint_reviews", rentals.run_complaint_reviews, rentals.COMPLAINT_REVIEWS_SQL),
    ("count_star_orphans", marketplace.run_count_star_orphans, marketplace.COUNT_STAR_ORPHANS_SQL),
    ("audit_star_keys", marketplace.run_audit_star_keys, marketplace.AUDIT_STAR_KEYS_SQL),
    ("sales_over_time", marketplace.run_sales_over_time, marketplace.SALES_OVER_TIME_SQL),
    ("category_pivot", marketplace.run_category_pivot, marketplace.CATEGORY_PIVOT_SQL),
    ("cross_filter", marketplace.run_cross_filter, marketplace.CROSS_FILTER_SQL),
    ("review_keywords", marketplace.run_review_keywords, marketplace.REVIEW_KEYWORDS_SQL),
    ("delivery_kpis", marketplace.run_delivery_kpis, marketplace.DELIVERY_KPIS_SQL),
    ("seller_delivery_scorecard", marketplace.run_seller_delivery_scorecard,
     marketplace.SELLER_DELIVERY_SCORECARD_SQL),
    ("merge_listing_snapshots", lambda s, d: rentals.merge_listing_snapshots(
        rentals.clean_listings(_raw(s, d, "listings"))), rentals.MERGE_LISTING_SNAPSHOTS_SQL),
    ("rental_reviews_by_area_month", rentals.run_rental_reviews_by_area_month,
     rentals.RENTAL_REVIEWS_BY_AREA_MONTH_SQL),
    ("products_sold_together", retail.run_products_sold_together, retail.PRODUCTS_SOLD_TOGETHER_SQL),
    ("retail_refresh", retail.run_retail_refresh, retail.RETAIL_REFRESH_SQL),
    ("rentals_refresh", rentals.run_rentals_refresh, rentals.RENTALS_REFRESH_SQL),
    ("rental_load_rejects", rentals.run_rental_load_rejects, rentals.RENTAL_LOAD_REJECTS_SQL),
    ("marketplace_star_refresh", marketplace.run_marketplace_star_refresh,
     marketplace.MARKETPLACE_STAR_REFRESH_SQL),
    ("sales_kpis", marketplace.run_sales_kpis, marketplace.SALES_KPIS_SQL),
    ("slicer_kpis", marketplace_metrics.run_slicer_kpis, marketplace_metrics.SLICER_KPIS_SQL),
    ("metric_drilldown", marketplace_metrics.run_metric_drilldown, marketplace_metrics.METRIC_DRILLDOWN_SQL),
    ("product_pareto", marketplace_metrics.run_product_pareto, marketplace_metrics.PRODUCT_PARETO_SQL),
    ("reconcile_payments", marketplace_metrics.run_reconcile_payments, marketplace_metrics.RECONCILE_PAYMENTS_SQL),
    ("late_delivery_causes", marketplace_metrics.run_late_delivery_causes, marketplace_metrics.LATE_DELIVERY_CAUSES_SQL),
]


def _star(spark, folder):
    return marketplace.build_star(spark, folder)


def _raw(spark, folder, table):
    from tessera.sources.readers import read_raw
    return read_raw(spark, folder, table)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_root, name, job, sql):
    for folder in table_folders(data_root):
        assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_area_prices_equal_sql_where_areas_pass_the_threshold(spark, data_root):
    # Areas exceed 50 listings only at the largest scale.
    import os
    folder = os.path.join(data_root, "sf0.1")
    df = rentals.run_neighbourhood_prices(spark, folder)
    assert df.count() > 0
    assert_same_rows(df, duck_over(folder), rentals.NEIGHBOURHOOD_PRICES_SQL)
