"""Declared schemas of the raw exports.

Raw tables are staged with declared schemas so a load never guesses a type.
Columns are text unless the export itself carries a number (ids and night
counts of the rental calendar and reviews, the line number of a shop export).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def text_schema(names: list[str]) -> StructType:
    """All-text schema over the given column names, in order."""
    return StructType([StructField(n, StringType(), True) for n in names])


# The 79 columns of a rental listings scrape, in scrape-file order.
LISTINGS_COLUMNS = [
    "id", "listing_url", "scrape_id", "last_scraped", "source", "name", "description",
    "neighborhood_overview", "picture_url", "host_id", "host_url", "host_name", "host_since",
    "host_location", "host_about", "host_response_time", "host_response_rate",
    "host_acceptance_rate", "host_is_superhost", "host_thumbnail_url", "host_picture_url",
    "host_neighbourhood", "host_listings_count", "host_total_listings_count",
    "host_verifications", "host_has_profile_pic", "host_identity_verified", "neighbourhood",
    "neighbourhood_cleansed", "neighbourhood_group_cleansed", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms", "bathrooms_text", "bedrooms",
    "beds", "amenities", "price", "minimum_nights", "maximum_nights", "minimum_minimum_nights",
    "maximum_minimum_nights", "minimum_maximum_nights", "maximum_maximum_nights",
    "minimum_nights_avg_ntm", "maximum_nights_avg_ntm", "calendar_updated", "has_availability",
    "availability_30", "availability_60", "availability_90", "availability_365",
    "calendar_last_scraped", "number_of_reviews", "number_of_reviews_ltm",
    "number_of_reviews_l30d", "availability_eoy", "number_of_reviews_ly",
    "estimated_occupancy_l365d", "estimated_revenue_l365d", "first_review", "last_review",
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value", "license", "instant_bookable", "calculated_host_listings_count",
    "calculated_host_listings_count_entire_homes",
    "calculated_host_listings_count_private_rooms",
    "calculated_host_listings_count_shared_rooms", "reviews_per_month",
]

LISTINGS = text_schema(LISTINGS_COLUMNS)

LISTING_CALENDAR = StructType([
    StructField("listing_id", LongType(), True),
    StructField("date", StringType(), True),
    StructField("available", StringType(), True),
    StructField("price", StringType(), True),
    StructField("adjusted_price", StringType(), True),
    StructField("minimum_nights", IntegerType(), True),
    StructField("maximum_nights", IntegerType(), True),
])

GUEST_REVIEWS = StructType([
    StructField("listing_id", LongType(), True),
    StructField("id", LongType(), True),
    StructField("date", StringType(), True),
    StructField("reviewer_id", LongType(), True),
    StructField("reviewer_name", StringType(), True),
    StructField("comments", StringType(), True),
])

BUYERS = text_schema([
    "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
    "customer_state",
])
SELLERS = text_schema(["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"])
PRODUCTS = text_schema([
    "product_id", "product_category_name", "product_name_lenght", "product_description_lenght",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm",
])
CATEGORY_NAMES = text_schema(["product_category_name", "product_category_name_english"])
MARKET_ORDERS = text_schema([
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date",
])
ORDER_UPDATES = StructType([*MARKET_ORDERS.fields, StructField("record_version", LongType(), True)])
ORDER_LINES = text_schema([
    "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
    "freight_value",
])
ORDER_PAYMENTS = text_schema([
    "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
])
ORDER_REVIEWS = text_schema([
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
])
GEOLOCATION = text_schema([
    "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
    "geolocation_state",
])

# The six content fields of a retail export line, then its place in the export.
SHOP_CONTENT_COLUMNS = [
    "order_id", "product", "quantity_ordered", "price_each", "order_date", "purchase_address",
]
SHOP_LINES = StructType(
    [StructField(n, StringType(), True) for n in SHOP_CONTENT_COLUMNS]
    + [StructField("src_file", StringType(), True), StructField("src_row", LongType(), True)]
)
# Header names of a retail export file, matched by name to the clean column names.
SHOP_EXPORT_HEADERS = {
    "Order ID": "order_id",
    "Product": "product",
    "Quantity Ordered": "quantity_ordered",
    "Price Each": "price_each",
    "Order Date": "order_date",
    "Purchase Address": "purchase_address",
}

# CRM contact export.
CLIENTS = text_schema([
    "id", "first_name", "last_name", "gender", "email", "salary", "full_address", "join_date",
])

# Clients under a unique id, as stored by the contact run.
CONTACTS = StructType([
    StructField("id", LongType(), True),
    *[StructField(n, StringType(), True) for n in ("first_name", "last_name", "gender", "email")],
    StructField("salary", DecimalType(10, 2), True),
    StructField("city", StringType(), True),
    StructField("state", StringType(), True),
    StructField("join_date", DateType(), True),
])

# Other tables of a raw folder: customers, nations, suppliers and events.
CUSTOMER = StructType([
    StructField("c_custkey", LongType(), True),
    StructField("c_name", StringType(), True),
    StructField("c_nationkey", IntegerType(), True),
    StructField("c_acctbal", DoubleType(), True),
    StructField("c_mktsegment", StringType(), True),
])
NATION = StructType([
    StructField("n_nationkey", IntegerType(), True),
    StructField("n_name", StringType(), True),
    StructField("n_regionkey", IntegerType(), True),
])
SUPPLIER = StructType([
    StructField("s_suppkey", LongType(), True),
    StructField("s_name", StringType(), True),
    StructField("s_nationkey", IntegerType(), True),
    StructField("s_acctbal", DoubleType(), True),
])
EVENTS = StructType([
    StructField("event_id", LongType(), True),
    StructField("ts", TimestampType(), True),
    StructField("user_id", LongType(), True),
    StructField("event_type", StringType(), True),
    StructField("value", DoubleType(), True),
    StructField("props", StringType(), True),
])

RAW_TABLES: dict[str, StructType] = {
    "listings": LISTINGS,
    "listing_calendar": LISTING_CALENDAR,
    "guest_reviews": GUEST_REVIEWS,
    "buyers": BUYERS,
    "sellers": SELLERS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "market_orders": MARKET_ORDERS,
    "order_updates": ORDER_UPDATES,
    "geolocation": GEOLOCATION,
    "order_lines": ORDER_LINES,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "shop_lines": SHOP_LINES,
    "customer": CUSTOMER,
    "nation": NATION,
    "supplier": SUPPLIER,
    "events": EVENTS,
    "crm_contacts": CLIENTS,
}
