"""Short-term rentals: clean the scrape, calendar and reviews; analyse prices,
bookings, hosts and reviews; write dashboard extracts.

Every function from DataFrame to DataFrame is lazy; the ``run_*`` jobs take a
folder of raw tables, read only the columns they need, and write through the
versioned table store where a stored table is part of the job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import month_name_label, parse_iso_date, year_month
from tessera.functions.numbers import (
    clean_money,
    clean_percent,
    parse_decimal,
    parse_double,
    parse_unsigned,
)
from tessera.functions.text import blank_to_null, contains_any, label_flag, null_if_blank_keep, truncate_text
from tessera.operators.aggregates import duplicate_keys
from tessera.operators.filters import filter_year, keep_numeric_ids, numeric_id
from tessera.operators.joins import frequent_keys, spread_join
from tessera.operators.ordering import competition_rank, top_k
from tessera.operators.windows import top_n_per_group
from tessera.session import prepare
from tessera.sources.readers import read_raw
from tessera.sources.sinks import (
    TableStore,
    replace_table,
    snapshot,
    source_tag,
    write_extract,
)

log = logging.getLogger(__name__)

# Words that mark a complaint review (matched as plain, case-blind substrings).
COMPLAINT_WORDS = ("dirty", "filthy", "noise", "loud")

# DuckDB SQL over the raw tables stating what the cleaning and calendar
# results are; used to check the Spark jobs.
CLEAN_GUEST_REVIEWS_SQL = r"""
SELECT listing_id, id AS review_id,
  CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(trim(date) AS DATE) END AS review_date,
  reviewer_id,
  NULLIF(trim(reviewer_name), '') AS reviewer_name,
  substring(NULLIF(trim(comments), ''), 1, 1000) AS comments
FROM guest_reviews
"""

REVIEWER_COHORT_SQL = f"""
WITH r AS ({CLEAN_GUEST_REVIEWS_SQL})
SELECT DISTINCT reviewer_id, reviewer_name FROM r
WHERE review_date >= DATE '2024-01-01' AND review_date < DATE '2025-01-01'
"""

CALENDAR_FLAG_PRICE_COMBINATIONS_SQL = """
SELECT available, price, adjusted_price, COUNT(*) AS n
FROM listing_calendar WHERE available = 't' GROUP BY ALL
"""

LISTING_FALLBACK_PRICE_SQL = r"""
WITH lst AS (
  SELECT TRY_CAST(id AS BIGINT) AS listing_id,
    CASE WHEN regexp_full_match(trim(last_scraped), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(trim(last_scraped) AS DATE) END AS scraped_date,
    CASE WHEN regexp_full_match(trim(replace(replace(price, '$', ''), ',', '')),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DECIMAL(10,2)) END AS price
  FROM listings WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
), latest AS (SELECT listing_id, max(scraped_date) AS d FROM lst GROUP BY listing_id)
SELECT l.listing_id, max(l.price) AS price
FROM lst l JOIN latest t ON l.listing_id = t.listing_id
 AND (l.scraped_date = t.d OR (t.d IS NULL AND l.scraped_date IS NULL))
GROUP BY l.listing_id
"""

def _calendar_sql(fallback: str) -> str:
    return f"""
WITH fb AS ({LISTING_FALLBACK_PRICE_SQL})
SELECT c.listing_id,
  CASE WHEN regexp_full_match(trim(c.date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(trim(c.date) AS DATE) END AS date,
  CASE WHEN c.available IN ('t', 'T') THEN 'Available' ELSE 'Booked' END AS available,
  COALESCE(CASE WHEN regexp_full_match(trim(replace(replace(c.price, '$', ''), ',', '')),
                                       '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN TRY_CAST(trim(replace(replace(c.price, '$', ''), ',', '')) AS DECIMAL(10,2)) END,
           {fallback}) AS price,
  CAST(c.minimum_nights AS BIGINT) AS minimum_nights,
  CAST(c.maximum_nights AS BIGINT) AS maximum_nights
FROM listing_calendar c LEFT JOIN fb ON c.listing_id = fb.listing_id
"""


CLEAN_CALENDAR_SQL = _calendar_sql("fb.price")
BACKFILL_AVAILABLE_NIGHTS_SQL = _calendar_sql("CASE WHEN c.available IN ('t', 'T') THEN fb.price END")

_SQL_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _sql_text(raw: str, name: str) -> str:
    return f"NULLIF(trim({raw}), '') AS {name}"


def _sql_flag(raw: str) -> str:
    return f"CASE lower({raw}) WHEN 't' THEN 'Yes' WHEN 'f' THEN 'No' END AS {raw}"


def _sql_rate(raw: str) -> str:
    v = f"trim(replace(trim({raw}), '%', ''))"
    return (f"CASE WHEN trim({raw}) <> 'N/A' AND regexp_full_match({v}, '{_SQL_DECIMAL}') "
            f"THEN CAST(TRY_CAST({v} AS DECIMAL(5,2)) / 100 AS DECIMAL(9,6)) END AS {raw}")


def _sql_unsigned(raw: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({raw}), '[0-9]+') THEN TRY_CAST(trim({raw}) AS BIGINT) END AS {raw}"


def _sql_date(raw: str, name: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({raw}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(trim({raw}) AS DATE) END AS {name}")


def _sql_decimal(raw: str, p: int, s: int, strip: str = "") -> str:
    v = f"trim({raw})"
    for ch in strip:
        v = f"trim(replace({v}, '{ch}', ''))"
    return (f"CASE WHEN regexp_full_match({v}, '{_SQL_DECIMAL}') "
            f"THEN TRY_CAST({v} AS DECIMAL({p},{s})) END AS {raw}")


def _sql_double(raw: str) -> str:
    v = f"trim({raw})"
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({v} AS DOUBLE) END AS {raw}")


CLEAN_LISTINGS_SQL = f"""
SELECT TRY_CAST(id AS BIGINT) AS listing_id, name AS listing_name, listing_url, source,
  {_sql_text('description', 'description')}, {_sql_date('last_scraped', 'scraped_date')},
  {_sql_date('host_since', 'host_since')}, {_sql_unsigned('host_id')},
  {_sql_text('host_name', 'host_name')}, {_sql_text('host_location', 'host_location')},
  {_sql_text('host_about', 'host_about')}, {_sql_flag('host_is_superhost')},
  {_sql_flag('host_has_profile_pic')}, {_sql_flag('host_identity_verified')},
  {_sql_rate('host_response_rate')}, {_sql_rate('host_acceptance_rate')},
  CASE WHEN trim(host_response_time) NOT IN ('', 'N/A') THEN host_response_time END AS host_response_time,
  {_sql_unsigned('host_listings_count')}, {_sql_unsigned('host_total_listings_count')},
  {_sql_text('neighbourhood_cleansed', 'neighbourhood')},
  {_sql_double('latitude')}, {_sql_double('longitude')}, property_type, room_type,
  {_sql_unsigned('accommodates')}, {_sql_text('bathrooms_text', 'bathrooms_text')},
  {_sql_unsigned('bedrooms')}, {_sql_unsigned('beds')}, {_sql_decimal('price', 10, 2, strip='$,')},
  {_sql_unsigned('minimum_nights')}, {_sql_unsigned('maximum_nights')}, {_sql_unsigned('number_of_reviews')},
  {_sql_decimal('review_scores_rating', 4, 2)}, {_sql_decimal('review_scores_accuracy', 4, 2)},
  {_sql_decimal('review_scores_cleanliness', 4, 2)}, {_sql_decimal('review_scores_checkin', 4, 2)},
  {_sql_decimal('review_scores_communication', 4, 2)}, {_sql_decimal('review_scores_location', 4, 2)},
  {_sql_decimal('review_scores_value', 4, 2)}, {_sql_decimal('reviews_per_month', 5, 2)}
FROM listings WHERE regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
"""


def _sql_exact_mean(value: str, scale: int, digits: int) -> str:
    """Mean of a non-negative decimal with ``scale`` places, rounded half up to ``digits``."""
    units = f"CAST(SUM(CAST({value} * {10 ** scale} AS HUGEINT)) AS HUGEINT)"
    n = f"COUNT({value})"
    scaled = f"(({units} * {10 ** (digits - scale)} * 2 + {n}) // (2 * {n}))"
    return (f"CASE WHEN {n} > 0 THEN printf('%d.%0{digits}d', {scaled} // {10 ** digits}, "
            f"{scaled} % {10 ** digits}) END")


NEIGHBOURHOOD_PRICES_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL})
SELECT neighbourhood, COUNT(*) AS listing_count,
       CAST({_sql_exact_mean('price', 2, 6)} AS DECIMAL(14,6)) AS avg_price,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM l GROUP BY neighbourhood HAVING COUNT(*) > 50
"""

TOP_PRICE_AREAS_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}),
a AS (SELECT neighbourhood, COUNT(*) AS priced_listings, AVG(price) AS avg_price
      FROM l WHERE price IS NOT NULL AND neighbourhood IS NOT NULL GROUP BY neighbourhood)
SELECT neighbourhood, priced_listings, CAST(avg_price AS DOUBLE) AS avg_price,
       CAST(row_number() OVER (ORDER BY avg_price DESC, neighbourhood ASC) AS INT) AS price_rank
FROM a ORDER BY avg_price DESC, neighbourhood ASC LIMIT 10
"""

PRICIEST_LISTINGS_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY property_type
                     ORDER BY price DESC NULLS LAST, listing_id ASC) AS INT) AS price_rank FROM l)
SELECT listing_name, neighbourhood, property_type, price, price_rank, listing_url FROM r WHERE price_rank <= 3
"""

UNDERPERFORMING_SUPERHOSTS_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}),
h AS (SELECT host_id, host_name, COUNT(*) AS num_of_listings,
             CAST({_sql_exact_mean('review_scores_rating', 2, 6)} AS DECIMAL(8,6)) AS avg_rating,
             CAST(SUM(number_of_reviews) AS BIGINT) AS sum_of_reviews
      FROM l WHERE host_is_superhost = 'Yes' GROUP BY host_id, host_name)
SELECT * FROM h WHERE avg_rating < 4.5
"""

LISTING_DUPLICATE_IDS_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}),
per_row AS (SELECT *, COUNT(*) AS k FROM l GROUP BY ALL)
SELECT listing_id, CAST(SUM(k) AS BIGINT) AS n, COUNT(*) AS distinct_rows
FROM per_row GROUP BY listing_id HAVING SUM(k) >= 2
"""

BOOKED_REVENUE_BY_MONTH_SQL = f"""
WITH cal AS ({CLEAN_CALENDAR_SQL})
SELECT 'Booked' AS available, CAST(SUM(price) AS DECIMAL(20,2)) AS revenue,
       strftime(date, '%B, %Y') AS month_of_year
FROM cal WHERE available = 'Booked' GROUP BY month_of_year
"""

LISTING_PERFORMANCE_SQL = f"""
WITH cal AS ({CLEAN_CALENDAR_SQL}), l AS ({CLEAN_LISTINGS_SQL}),
per AS (
  SELECT listing_id, COUNT(*) AS nights, COUNT(*) FILTER (WHERE available = 'Booked') AS booked_nights,
         CAST(COALESCE(SUM(price) FILTER (WHERE available = 'Booked'), 0) AS DECIMAL(20,2)) AS revenue
  FROM cal WHERE date IS NOT NULL GROUP BY listing_id
), best AS (
  SELECT * FROM (
    SELECT listing_id, neighbourhood, property_type, bedrooms, minimum_nights, host_is_superhost,
           price AS list_price,
           row_number() OVER (PARTITION BY listing_id ORDER BY scraped_date DESC NULLS LAST,
             price DESC NULLS LAST, neighbourhood DESC NULLS LAST, property_type DESC NULLS LAST,
             bedrooms DESC NULLS LAST, minimum_nights DESC NULLS LAST,
             host_is_superhost DESC NULLS LAST) AS rn
    FROM l) WHERE rn = 1
)
SELECT p.listing_id, p.nights, p.booked_nights, p.revenue,
       CAST(p.booked_nights AS DOUBLE) / p.nights AS occupancy,
       b.neighbourhood, b.property_type, b.bedrooms, b.minimum_nights, b.host_is_superhost, b.list_price
FROM per p LEFT JOIN best b ON p.listing_id = b.listing_id
"""

REVENUE_VS_UNSOLD_SQL = f"""
WITH cal AS ({CLEAN_CALENDAR_SQL})
SELECT strftime(date, '%Y-%m') AS month, COUNT(*) AS nights,
       COUNT(*) FILTER (WHERE available = 'Booked') AS booked_nights,
       CAST(COALESCE(SUM(price) FILTER (WHERE available = 'Booked'), 0) AS DECIMAL(20,2)) AS booked_value,
       CAST(COALESCE(SUM(price) FILTER (WHERE available = 'Available'), 0) AS DECIMAL(20,2)) AS unsold_value,
       CAST(COUNT(*) FILTER (WHERE available = 'Booked') AS DOUBLE) / COUNT(*) AS occupancy
FROM cal WHERE date IS NOT NULL GROUP BY month
"""

TOP_REVENUE_AREAS_SQL = f"""
WITH perf AS ({LISTING_PERFORMANCE_SQL}),
a AS (SELECT neighbourhood, COUNT(*) AS listing_count, AVG(revenue) AS avg_revenue
      FROM perf WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood)
SELECT neighbourhood, listing_count, CAST(avg_revenue AS DOUBLE) AS avg_revenue,
       CAST(row_number() OVER (ORDER BY avg_revenue DESC, neighbourhood ASC) AS INT) AS revenue_rank
FROM a ORDER BY avg_revenue DESC, neighbourhood ASC LIMIT 10
"""

REVENUE_BY_PROPERTY_TYPE_SQL = f"""
WITH perf AS ({LISTING_PERFORMANCE_SQL}),
t AS (SELECT property_type, COUNT(*) AS listing_count, CAST(AVG(revenue) AS DOUBLE) AS avg_revenue,
             AVG(occupancy) AS avg_occupancy
      FROM perf WHERE property_type IS NOT NULL GROUP BY property_type)
SELECT *, CAST(rank() OVER (ORDER BY avg_revenue DESC NULLS LAST) AS INT) AS revenue_rank FROM t
"""

REVENUE_BY_BEDROOMS_SQL = f"""
WITH perf AS ({LISTING_PERFORMANCE_SQL})
SELECT bedrooms, COUNT(*) AS listing_count, CAST(AVG(revenue) AS DOUBLE) AS avg_revenue,
       AVG(occupancy) AS avg_occupancy
FROM perf GROUP BY bedrooms
"""

RENTAL_TERM_COMPARISON_SQL = f"""
WITH perf AS ({LISTING_PERFORMANCE_SQL})
SELECT CASE WHEN minimum_nights > 30 THEN 'long' ELSE 'short' END AS term, COUNT(*) AS listing_count,
       CAST(AVG(revenue) AS DOUBLE) AS avg_revenue, CAST(AVG(list_price) AS DOUBLE) AS avg_list_price,
       AVG(occupancy) AS avg_occupancy
FROM perf WHERE minimum_nights IS NOT NULL GROUP BY term
"""

SUPERHOST_PREMIUM_SQL = f"""
WITH perf AS ({LISTING_PERFORMANCE_SQL}),
m AS (SELECT COUNT(*) FILTER (WHERE host_is_superhost = 'Yes') AS superhost_listings,
             COUNT(*) FILTER (WHERE host_is_superhost = 'No') AS other_listings,
             CAST(AVG(revenue) FILTER (WHERE host_is_superhost = 'Yes') AS DOUBLE) AS superhost_revenue,
             CAST(AVG(revenue) FILTER (WHERE host_is_superhost = 'No') AS DOUBLE) AS other_revenue
      FROM perf WHERE host_is_superhost IS NOT NULL)
SELECT *, CASE WHEN other_revenue <> 0 THEN superhost_revenue / other_revenue END AS premium FROM m
"""

COMPLAINT_REVIEWS_SQL = f"""
WITH r AS ({CLEAN_GUEST_REVIEWS_SQL}), l AS ({CLEAN_LISTINGS_SQL})
SELECT l.listing_id, l.host_id, l.host_name, l.listing_name, r.review_id, r.comments
FROM r JOIN l ON r.listing_id = l.listing_id
WHERE lower(r.comments) LIKE '%dirty%' OR lower(r.comments) LIKE '%filthy%'
   OR lower(r.comments) LIKE '%noise%' OR lower(r.comments) LIKE '%loud%'
"""

_CLEAN_LISTING_NAMES = [
    "listing_id", "listing_name", "listing_url", "source", "description", "scraped_date", "host_since",
    "host_id", "host_name", "host_location", "host_about", "host_is_superhost", "host_has_profile_pic",
    "host_identity_verified", "host_response_rate", "host_acceptance_rate", "host_response_time",
    "host_listings_count", "host_total_listings_count", "neighbourhood", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms_text", "bedrooms", "beds", "price",
    "minimum_nights", "maximum_nights", "number_of_reviews", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value", "reviews_per_month",
]

MERGE_LISTING_SNAPSHOTS_SQL = f"""
WITH l AS ({CLEAN_LISTINGS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_date DESC NULLS LAST,
        {", ".join(c + " DESC NULLS LAST" for c in _CLEAN_LISTING_NAMES if c not in ("listing_id", "scraped_date"))}
      ) AS rn FROM l)
SELECT {", ".join(_CLEAN_LISTING_NAMES)} FROM r WHERE rn = 1
"""

RENTAL_REVIEWS_BY_AREA_MONTH_SQL = f"""
WITH r AS ({CLEAN_GUEST_REVIEWS_SQL}), s AS ({MERGE_LISTING_SNAPSHOTS_SQL}),
j AS (SELECT s.neighbourhood, strftime(r.review_date, '%Y-%m') AS month,
             lower(r.comments) LIKE '%dirty%' OR lower(r.comments) LIKE '%filthy%'
             OR lower(r.comments) LIKE '%noise%' OR lower(r.comments) LIKE '%loud%' AS hit
      FROM r JOIN s ON r.listing_id = s.listing_id WHERE r.review_date IS NOT NULL)
SELECT neighbourhood, month, COUNT(*) AS reviews, COUNT(*) FILTER (WHERE hit) AS complaints,
       CAST(COUNT(*) FILTER (WHERE hit) AS DOUBLE) / COUNT(*) AS complaint_share
FROM j GROUP BY neighbourhood, month
"""

RENTALS_REFRESH_SQL = f"""
WITH l AS (SELECT COUNT(*) AS n FROM ({CLEAN_LISTINGS_SQL})),
c AS (SELECT COUNT(*) AS n FROM listing_calendar), r AS (SELECT COUNT(*) AS n FROM guest_reviews)
SELECT 'listings_clean' AS table_name, (SELECT n FROM l) AS row_count
UNION ALL SELECT 'calendar_clean', (SELECT n FROM c)
UNION ALL SELECT 'reviews_clean', (SELECT n FROM r)
UNION ALL SELECT 'listings_extract', (SELECT n FROM l)
UNION ALL SELECT 'calendar_extract', (SELECT n FROM c)
UNION ALL SELECT 'reviews_extract', (SELECT n FROM r)
"""

def _sql_expr(aliased: str) -> str:
    return aliased.rsplit(" AS ", 1)[0]


def _sql_rejects(table: str, raw: str, expr: str, kept: str = "TRUE", allow_na: bool = False) -> str:
    present = f"trim({raw}) <> ''" + (f" AND trim({raw}) <> 'N/A'" if allow_na else "")
    return (f"SELECT '{table}' AS table_name, '{raw}' AS column_name, COUNT(*) AS rejected "
            f"FROM {table} WHERE {kept} AND {present} AND ({expr}) IS NULL")


_KEPT_LISTING_SQL = "regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL"

RENTAL_LOAD_REJECTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    [f"SELECT 'listings' AS table_name, 'id' AS column_name, COUNT(*) AS rejected "
     f"FROM listings WHERE NOT ({_KEPT_LISTING_SQL})"]
    + [_sql_rejects("listings", c, _sql_expr(_sql_date(c, c)), _KEPT_LISTING_SQL)
       for c in ("last_scraped", "host_since")]
    + [_sql_rejects("listings", c, _sql_expr(_sql_unsigned(c)), _KEPT_LISTING_SQL)
       for c in ("host_id", "host_listings_count", "host_total_listings_count", "accommodates",
                 "bedrooms", "beds", "minimum_nights", "maximum_nights", "number_of_reviews")]
    + [_sql_rejects("listings", c, _sql_expr(_sql_rate(c)), _KEPT_LISTING_SQL, allow_na=True)
       for c in ("host_response_rate", "host_acceptance_rate")]
    + [_sql_rejects("listings", c, _sql_expr(_sql_double(c)), _KEPT_LISTING_SQL)
       for c in ("latitude", "longitude")]
    + [_sql_rejects("listings", "price", _sql_expr(_sql_decimal("price", 10, 2, strip="$,")),
                    _KEPT_LISTING_SQL)]
    + [_sql_rejects("listings", c, _sql_expr(_sql_decimal(c, 4, 2)), _KEPT_LISTING_SQL)
       for c in ("review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                 "review_scores_checkin", "review_scores_communication", "review_scores_location",
                 "review_scores_value")]
    + [_sql_rejects("listings", "reviews_per_month", _sql_expr(_sql_decimal("reviews_per_month", 5, 2)),
                    _KEPT_LISTING_SQL)]
    + [_sql_rejects("listing_calendar", "date", _sql_expr(_sql_date("date", "date"))),
       _sql_rejects("listing_calendar", "price", _sql_expr(_sql_decimal("price", 10, 2, strip="$,"))),
       _sql_rejects("guest_reviews", "date", _sql_expr(_sql_date("date", "date")))]
) + "\n) WHERE rejected > 0"

# --------------------------------------------------------------------------
# Column specs: one entry per clean column, in output order.
# kind: copy | text | flag | rate | response_time | date | unsigned | double | money | decimal(p,s)
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    raw: str
    kind: str

    @property
    def typed(self) -> bool:
        """Whether a non-blank raw value can be rejected by this column's parse."""
        return self.kind in ("rate", "date", "unsigned", "double", "money") or \
            self.kind.startswith("decimal")


LISTING_SPEC: list[ColumnSpec] = [
    ColumnSpec("listing_id", "id", "id"),
    ColumnSpec("listing_name", "name", "copy"),
    ColumnSpec("listing_url", "listing_url", "copy"),
    ColumnSpec("source", "source", "copy"),
    ColumnSpec("description", "description", "text"),
    ColumnSpec("scraped_date", "last_scraped", "date"),
    ColumnSpec("host_since", "host_since", "date"),
    ColumnSpec("host_id", "host_id", "unsigned"),
    ColumnSpec("host_name", "host_name", "text"),
    ColumnSpec("host_location", "host_location", "text"),
    ColumnSpec("host_about", "host_about", "text"),
    ColumnSpec("host_is_superhost", "host_is_superhost", "flag"),
    ColumnSpec("host_has_profile_pic", "host_has_profile_pic", "flag"),
    ColumnSpec("host_identity_verified", "host_identity_verified", "flag"),
    ColumnSpec("host_response_rate", "host_response_rate", "rate"),
    ColumnSpec("host_acceptance_rate", "host_acceptance_rate", "rate"),
    ColumnSpec("host_response_time", "host_response_time", "response_time"),
    ColumnSpec("host_listings_count", "host_listings_count", "unsigned"),
    ColumnSpec("host_total_listings_count", "host_total_listings_count", "unsigned"),
    ColumnSpec("neighbourhood", "neighbourhood_cleansed", "text"),
    ColumnSpec("latitude", "latitude", "double"),
    ColumnSpec("longitude", "longitude", "double"),
    ColumnSpec("property_type", "property_type", "copy"),
    ColumnSpec("room_type", "room_type", "copy"),
    ColumnSpec("accommodates", "accommodates", "unsigned"),
    ColumnSpec("bathrooms_text", "bathrooms_text", "text"),
    ColumnSpec("bedrooms", "bedrooms", "unsigned"),
    ColumnSpec("beds", "beds", "unsigned"),
    ColumnSpec("price", "price", "money"),
    ColumnSpec("minimum_nights", "minimum_nights", "unsigned"),
    ColumnSpec("maximum_nights", "maximum_nights", "unsigned"),
    ColumnSpec("number_of_reviews", "number_of_reviews", "unsigned"),
    ColumnSpec("review_scores_rating", "review_scores_rating", "decimal(4,2)"),
    ColumnSpec("review_scores_accuracy", "review_scores_accuracy", "decimal(4,2)"),
    ColumnSpec("review_scores_cleanliness", "review_scores_cleanliness", "decimal(4,2)"),
    ColumnSpec("review_scores_checkin", "review_scores_checkin", "decimal(4,2)"),
    ColumnSpec("review_scores_communication", "review_scores_communication", "decimal(4,2)"),
    ColumnSpec("review_scores_location", "review_scores_location", "decimal(4,2)"),
    ColumnSpec("review_scores_value", "review_scores_value", "decimal(4,2)"),
    ColumnSpec("reviews_per_month", "reviews_per_month", "decimal(5,2)"),
]

LISTING_COLUMNS = [s.name for s in LISTING_SPEC]


def _decimal_args(kind: str) -> tuple[int, int]:
    p, s = kind[len("decimal("):-1].split(",")
    return int(p), int(s)


def clean_value(spec: ColumnSpec) -> Column:
    """The clean expression of one listing column."""
    c = F.col(spec.raw)
    k = spec.kind
    if k == "id":
        return c.try_cast("bigint")
    if k == "copy":
        return c
    if k == "text":
        return blank_to_null(c)
    if k == "flag":
        return label_flag(c, "Yes", "No")
    if k == "rate":
        return clean_percent(c)
    if k == "response_time":
        return null_if_blank_keep(c, ("N/A",))
    if k == "date":
        return parse_iso_date(c)
    if k == "unsigned":
        return parse_unsigned(c)
    if k == "double":
        return parse_double(c)
    if k == "money":
        return clean_money(c)
    if k.startswith("decimal"):
        return parse_decimal(c, *_decimal_args(k))
    raise ValueError(f"unknown column kind {k!r}")


def reject_flag(spec: ColumnSpec) -> Column:
    """True when a kept row's raw value is non-blank (and not an allowed 'N/A')
    yet cleans to NULL."""
    raw = F.trim(F.col(spec.raw))
    present = raw != F.lit("")
    if spec.kind == "rate":
        present = present & (raw != F.lit("N/A"))
    return present & clean_value(spec).isNull()


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------

def clean_listings(raw: DataFrame) -> DataFrame:
    """79 raw text columns -> 40 typed columns; rows with a non-numeric id are dropped.

    Repeated rows stay. Text is trimmed with '' as NULL, flags become
    'Yes'/'No', rates fractions, money decimal(10,2), dates and counts typed;
    a value that does not parse becomes NULL.
    """
    return keep_numeric_ids(raw, "id").select(
        *[clean_value(s).alias(s.name) for s in LISTING_SPEC])


def latest_listing_rows(listings_clean: DataFrame, attrs: Sequence[str] = ()) -> DataFrame:
    """One row per listing_id from its latest scrape, then its largest price.

    ``max`` over a struct compares the scrape date first (NULL loses to any
    date) and the price next (the largest non-NULL price wins), so the
    result is one map-side combined aggregate; a listing with very many rows
    is reduced inside each task before the shuffle. ``price`` is the fallback
    night price of the calendar; ``attrs`` are carried from the same row.
    """
    best = F.max(F.struct("scraped_date", "price", *attrs)).alias("_best")
    return (listings_clean.groupBy("listing_id").agg(best)
            .select("listing_id", F.col("_best.price").alias("price"),
                    *[F.col(f"_best.{a}").alias(a) for a in attrs]))


def type_calendar(raw: DataFrame) -> DataFrame:
    """The calendar typed on its own: one row per raw row, own prices only, so
    missing prices stay visible before any listings are loaded."""
    return raw.select(
        "listing_id", parse_iso_date("date").alias("date"),
        F.when(F.col("available").isin("t", "T"), F.lit("Available")).otherwise(F.lit("Booked")).alias("available"),
        clean_money("price").alias("price"), clean_money("adjusted_price").alias("adjusted_price"),
        F.col("minimum_nights").cast("bigint").alias("minimum_nights"),
        F.col("maximum_nights").cast("bigint").alias("maximum_nights"))


def clean_calendar(raw: DataFrame, listings_clean: DataFrame,
                   fill_only_available: bool = False) -> DataFrame:
    """Types the calendar, labels nights, and fills a missing night price.

    One output row per raw row. ``available`` is 'Available' for a raw 't' or
    'T' and 'Booked' otherwise (NULL included). A blank or unparsable night
    price takes the listing's fallback price (see :func:`latest_listing_rows`);
    with ``fill_only_available`` only available nights are filled. The nights of
    a listing that holds a large share of them are joined in several tasks.
    """
    fallback = latest_listing_rows(listings_clean).withColumnRenamed("price", "_fallback")
    nights = type_calendar(raw).withColumnRenamed("price", "_own").drop("adjusted_price")
    joined = spread_join(nights, fallback, "listing_id")
    fill = F.col("_fallback")
    if fill_only_available:
        fill = F.when(F.col("available") == "Available", fill)
    return joined.select("listing_id", "date", "available",
                         F.coalesce(F.col("_own"), fill).alias("price"),
                         "minimum_nights", "maximum_nights")


def month_totals(calendar: DataFrame, listings_clean: DataFrame) -> DataFrame:
    """The calendar by listing, month and availability: ``nights`` and the sum of their prices.

    ``date`` is the first day of the month. Nights without a price count at the
    listing's fallback price, as in :func:`clean_calendar`, but are valued
    together after they are counted, so no single night takes part in a join.
    ``price`` is NULL if no night of the group has one.
    """
    groups = calendar.groupBy("listing_id", F.trunc("date", "month").alias("date"), "available").agg(
        F.count(F.lit(1)).alias("nights"), F.sum("price").alias("_own"),
        F.count_if(F.col("price").isNull()).alias("_unpriced"))
    fallback = latest_listing_rows(listings_clean).withColumnRenamed("price", "_fallback")
    filled = F.when(F.col("_unpriced") > 0, F.col("_unpriced").cast("decimal(18,0)") * F.col("_fallback"))
    return groups.join(fallback, on="listing_id", how="left").select(
        "listing_id", "date", "available", "nights",
        F.coalesce(F.col("_own") + filled, F.col("_own"), filled).cast("decimal(20,2)").alias("price"))


def clean_guest_reviews(raw: DataFrame) -> DataFrame:
    """Types review dates, trims names, trims comments and keeps their first 1,000 characters."""
    return raw.select(
        "listing_id",
        F.col("id").alias("review_id"),
        parse_iso_date("date").alias("review_date"),
        "reviewer_id",
        blank_to_null("reviewer_name").alias("reviewer_name"),
        truncate_text(blank_to_null("comments"), 1000).alias("comments"),
    )


# --------------------------------------------------------------------------
# Load validation
# --------------------------------------------------------------------------

def listing_rejects(raw: DataFrame) -> DataFrame:
    """Rejected raw listing values per column (rows long: column_name, rejected)."""
    kept = numeric_id("id")
    sums = [F.count_if(~kept).alias("id")]
    sums += [F.count_if(kept & reject_flag(s)).alias(s.raw) for s in LISTING_SPEC if s.typed]
    return _unpivot_counts(raw.agg(*sums), "listings")


def calendar_rejects(raw: DataFrame) -> DataFrame:
    """Rejected raw calendar values: unparsable dates and night prices."""
    date_bad = (F.trim(F.col("date")) != "") & parse_iso_date("date").isNull()
    price_bad = (F.trim(F.col("price")) != "") & clean_money("price").isNull()
    return _unpivot_counts(raw.agg(F.count_if(date_bad).alias("date"),
                                   F.count_if(price_bad).alias("price")), "listing_calendar")


def review_rejects(raw: DataFrame) -> DataFrame:
    """Rejected raw review dates."""
    bad = (F.trim(F.col("date")) != "") & parse_iso_date("date").isNull()
    return _unpivot_counts(raw.agg(F.count_if(bad).alias("date")), "guest_reviews")


def _unpivot_counts(wide: DataFrame, table: str) -> DataFrame:
    cols = wide.columns
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("rejected"))
        for c in cols])).alias("_r"))
    return long.select(F.lit(table).alias("table_name"), "_r.column_name", "_r.rejected")


def rental_load_rejects(listings_raw: DataFrame, calendar_raw: DataFrame,
                        reviews_raw: DataFrame) -> DataFrame:
    """Per raw table and column, the values the cleaning rejects (only columns with any)."""
    allr = (listing_rejects(listings_raw).unionByName(calendar_rejects(calendar_raw))
            .unionByName(review_rejects(reviews_raw)))
    return allr.filter(F.col("rejected") > 0)


def listing_duplicate_ids(listings_clean: DataFrame) -> DataFrame:
    """Listing ids with two or more clean rows: their row count and distinct rows.

    Repeated ids are found from the id column alone; only their rows are then
    compared in full (NULLs equal).
    """
    repeated = duplicate_keys(listings_clean, ["listing_id"]).select("listing_id")
    per_row = listings_clean.join(repeated, on="listing_id", how="left_semi").groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_k"))
    return per_row.groupBy("listing_id").agg(
        F.sum("_k").cast("bigint").alias("n"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))


def merge_listing_snapshots(listings_clean: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per listing_id: its newest scrape (a NULL date loses to any date).

    With ``current`` (the stored table), new and stored rows are merged, so
    re-applying a scrape or applying an older one changes nothing. Among
    different rows of the same newest date the largest row (in column order)
    is kept, so the choice is repeatable.
    """
    rows = listings_clean if current is None else current.unionByName(listings_clean)
    others = [c for c in LISTING_COLUMNS if c not in ("listing_id", "scraped_date")]
    best = F.max(F.struct("scraped_date", *others)).alias("_best")
    merged = rows.groupBy("listing_id").agg(best)
    return merged.select(*[F.col("listing_id") if c == "listing_id" else F.col(f"_best.{c}").alias(c)
                           for c in LISTING_COLUMNS])


# --------------------------------------------------------------------------
# Analyses over clean listings
# --------------------------------------------------------------------------

def neighbourhood_prices(listings_clean: DataFrame, min_listings: int = 50) -> DataFrame:
    """Areas with more than ``min_listings`` rows: count, mean, min and max price."""
    return (listings_clean.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("price").cast("decimal(14,6)").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
        .filter(F.col("listing_count") > min_listings))


def priciest_listings(listings_clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most expensive rows per property type (NULL prices last, ties by id)."""
    ranked = top_n_per_group(
        listings_clean.select("listing_name", "neighbourhood", "property_type", "price",
                              "listing_url", "listing_id"),
        ["property_type"], [F.col("price").desc_nulls_last(), F.col("listing_id").asc()], n,
        rank_name="price_rank")
    return ranked.select("listing_name", "neighbourhood", "property_type", "price",
                         F.col("price_rank").cast("int"), "listing_url")


def above_area_average(listings_clean: DataFrame) -> DataFrame:
    """Rows priced above their area's exact mean price, mean and gap cut to 2 decimals.

    The exact mean is sum / count over the area's priced rows, so the test
    ``price * count - sum > 0`` and both cuts are done in exact decimal and
    integer arithmetic. Area totals are an aggregate joined back on the
    NULL-safe area, not a window, so one huge area is not one task.
    """
    area = listings_clean.groupBy("neighbourhood").agg(
        F.count("price").alias("_n"), F.sum("price").alias("_s"))
    area = area.select(F.col("neighbourhood").alias("_area"), "_n", "_s")
    rows = listings_clean.select("listing_name", "price", "neighbourhood",
                                 "review_scores_rating", "listing_url")
    joined = rows.join(area, F.col("neighbourhood").eqNullSafe(F.col("_area")), "left")
    n = F.col("_n").cast("decimal(20,0)")
    gap_times_n = F.col("price") * n - F.col("_s")          # exact: price*n - sum
    cents_gap = F.expr("(price * CAST(_n AS DECIMAL(20,0)) - _s) * 100 div _n")
    cents_avg = F.expr("(_s * 100) div _n")
    return (joined.filter(gap_times_n > 0).select(
        "listing_name", "price",
        (cents_avg.cast("decimal(20,0)") / 100).cast("decimal(14,2)").alias("avg_price"),
        (cents_gap.cast("decimal(20,0)") / 100).cast("decimal(15,2)").alias("price_diff"),
        "neighbourhood", "review_scores_rating", "listing_url"))


def underperforming_superhosts(listings_clean: DataFrame, below: float = 4.5) -> DataFrame:
    """Superhosts whose plain mean rating is under ``below``, with listing and review totals."""
    hosts = (listings_clean.filter(F.col("host_is_superhost") == "Yes")
             .groupBy("host_id", "host_name").agg(
                 F.count(F.lit(1)).alias("num_of_listings"),
                 F.avg("review_scores_rating").cast("decimal(8,6)").alias("avg_rating"),
                 F.sum("number_of_reviews").cast("bigint").alias("sum_of_reviews")))
    return hosts.filter(F.col("avg_rating") < F.lit(below).cast("decimal(8,6)"))


def top_price_areas(listings_clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` areas with the highest mean list price (ties by name)."""
    areas = (listings_clean.filter(F.col("price").isNotNull() & F.col("neighbourhood").isNotNull())
             .groupBy("neighbourhood").agg(
                 F.count(F.lit(1)).alias("priced_listings"),
                 F.avg("price").cast("double").alias("avg_price")))
    top = top_k(areas, [F.col("avg_price").desc(), F.col("neighbourhood").asc()], k,
                rank_name="price_rank")
    return top.select("neighbourhood", "priced_listings", "avg_price",
                      F.col("price_rank").cast("int"))


def approx_area_price_quantiles(listings_clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per area (relative rank error 1/accuracy).

    ``percentile_approx`` keeps a bounded quantile summary per group and task,
    merged after the shuffle, so no area's prices are gathered in one place.
    """
    priced = listings_clean.filter(F.col("price").isNotNull() & F.col("neighbourhood").isNotNull())
    return priced.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("priced_listings"),
        F.percentile_approx("price", 0.5, accuracy).cast("decimal(10,2)").alias("p50"),
        F.percentile_approx("price", 0.9, accuracy).cast("decimal(10,2)").alias("p90"))


# --------------------------------------------------------------------------
# Analyses over the clean calendar
# --------------------------------------------------------------------------

def booked_revenue_by_month(nights: DataFrame) -> DataFrame:
    """Sum of night prices of booked nights per 'Month, yyyy', from the clean
    calendar or its :func:`month_totals`."""
    return (nights.filter(F.col("available") == "Booked")
            .groupBy(month_name_label("date").alias("month_of_year"))
            .agg(F.sum("price").cast("decimal(20,2)").alias("revenue"))
            .select(F.lit("Booked").alias("available"), "revenue", "month_of_year"))


PERFORMANCE_ATTRS = ("neighbourhood", "property_type", "bedrooms", "minimum_nights",
                     "host_is_superhost")


def host_portfolio(performance: DataFrame, listings_clean: DataFrame) -> DataFrame:
    """Per host: listings, areas, mean rating, booked revenue and occupancy. Each
    listing counts once, by its latest clean row, also without nights."""
    owned = latest_listing_rows(listings_clean, ["host_id", "neighbourhood", "review_scores_rating"])
    nights = performance.select("listing_id", "nights", "booked_nights", "revenue")
    return (owned.where(F.col("host_id").isNotNull()).join(nights, "listing_id", "left").groupBy("host_id").agg(
        F.count("*").alias("listings"), F.count_distinct("neighbourhood").alias("areas"),
        F.avg("review_scores_rating").cast("double").alias("avg_rating"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("booked_revenue"),
        F.try_divide(F.sum("booked_nights"), F.sum("nights")).cast("double").alias("occupancy")))


def listing_performance(months: DataFrame, listings_clean: DataFrame) -> DataFrame:
    """Per listing, from :func:`month_totals`: nights, booked nights, booked revenue,
    occupancy, and attributes of its latest clean row (NULL without one)."""
    booked = F.col("available") == "Booked"
    per_listing = (months.filter(F.col("date").isNotNull())
                   .groupBy("listing_id").agg(
                       F.sum("nights").alias("nights"),
                       F.sum(F.when(booked, F.col("nights")).otherwise(0)).alias("booked_nights"),
                       F.coalesce(F.sum(F.when(booked, F.col("price"))),
                                  F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue")))
    attrs = latest_listing_rows(listings_clean, PERFORMANCE_ATTRS).withColumnRenamed("price", "list_price")
    return (per_listing.join(attrs, on="listing_id", how="left").select(
        "listing_id", "nights", "booked_nights", "revenue",
        (F.col("booked_nights") / F.col("nights")).cast("double").alias("occupancy"),
        *PERFORMANCE_ATTRS, "list_price"))


def top_revenue_areas(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` areas with the highest mean booked revenue per listing (ties by name)."""
    areas = (performance.filter(F.col("neighbourhood").isNotNull())
             .groupBy("neighbourhood").agg(
                 F.count(F.lit(1)).alias("listing_count"),
                 F.avg("revenue").cast("double").alias("avg_revenue")))
    top = top_k(areas, [F.col("avg_revenue").desc(), F.col("neighbourhood").asc()], k,
                rank_name="revenue_rank")
    return top.select("neighbourhood", "listing_count", "avg_revenue",
                      F.col("revenue_rank").cast("int"))


def revenue_vs_unsold(months: DataFrame) -> DataFrame:
    """Per month, from :func:`month_totals`: nights, booked nights, value booked, value left available, occupancy."""
    booked = F.col("available") == "Booked"
    avail = F.col("available") == "Available"
    zero = F.lit(0).cast("decimal(20,2)")
    return (months.filter(F.col("date").isNotNull())
            .groupBy(year_month("date").alias("month")).agg(
                F.sum("nights").alias("nights"),
                F.sum(F.when(booked, F.col("nights")).otherwise(0)).alias("booked_nights"),
                F.coalesce(F.sum(F.when(booked, F.col("price"))), zero).cast("decimal(20,2)").alias("booked_value"),
                F.coalesce(F.sum(F.when(avail, F.col("price"))), zero).cast("decimal(20,2)").alias("unsold_value"))
            .withColumn("occupancy", (F.col("booked_nights") / F.col("nights")).cast("double")))


def revenue_by_property_type(performance: DataFrame) -> DataFrame:
    """Property types by mean booked revenue per listing, with a shared rank for ties."""
    types = (performance.filter(F.col("property_type").isNotNull())
             .groupBy("property_type").agg(
                 F.count(F.lit(1)).alias("listing_count"),
                 F.avg("revenue").cast("double").alias("avg_revenue"),
                 F.avg("occupancy").alias("avg_occupancy")))
    return competition_rank(types, "avg_revenue", "revenue_rank").withColumn(
        "revenue_rank", F.col("revenue_rank").cast("int"))


def revenue_by_bedrooms(performance: DataFrame) -> DataFrame:
    """Listings, mean revenue and mean occupancy per bedroom count (NULL a group)."""
    return performance.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.avg("revenue").cast("double").alias("avg_revenue"),
        F.avg("occupancy").alias("avg_occupancy"))


def rental_term_comparison(performance: DataFrame, days: int = 30) -> DataFrame:
    """Long stays (minimum nights over ``days``) against short ones."""
    term = F.when(F.col("minimum_nights") > days, F.lit("long")).otherwise(F.lit("short"))
    return (performance.filter(F.col("minimum_nights").isNotNull())
            .groupBy(term.alias("term")).agg(
                F.count(F.lit(1)).alias("listing_count"),
                F.avg("revenue").cast("double").alias("avg_revenue"),
                F.avg("list_price").cast("double").alias("avg_list_price"),
                F.avg("occupancy").alias("avg_occupancy")))


def superhost_premium(performance: DataFrame) -> DataFrame:
    """Mean revenue of superhost listings against others, and their ratio."""
    yes = F.col("host_is_superhost") == "Yes"
    no = F.col("host_is_superhost") == "No"
    out = performance.filter(F.col("host_is_superhost").isNotNull()).agg(
        F.count_if(yes).alias("superhost_listings"),
        F.count_if(no).alias("other_listings"),
        F.avg(F.when(yes, F.col("revenue"))).cast("double").alias("superhost_revenue"),
        F.avg(F.when(no, F.col("revenue"))).cast("double").alias("other_revenue"))
    return out.withColumn("premium", F.when(F.col("other_revenue") != 0,
                                            F.col("superhost_revenue") / F.col("other_revenue")))


def calendar_flag_price_combinations(calendar_raw: DataFrame) -> DataFrame:
    """Observed (available, price, adjusted_price) of raw available nights, with counts."""
    return (calendar_raw.filter(F.col("available") == "t")
            .groupBy("available", "price", "adjusted_price")
            .agg(F.count(F.lit(1)).alias("n")))


# --------------------------------------------------------------------------
# Analyses over clean reviews
# --------------------------------------------------------------------------

def complaint_reviews(reviews_clean: DataFrame, listings_clean: DataFrame,
                      words: Sequence[str] = COMPLAINT_WORDS) -> DataFrame:
    """Reviews whose comments contain a complaint word, with their listing and host.

    The keyword filter runs before the join, so only matching reviews move.
    """
    hits = reviews_clean.filter(contains_any("comments", words)).select(
        "listing_id", "review_id", "comments")
    lst = listings_clean.select("listing_id", "host_id", "host_name", "listing_name")
    frequent = [] if hits.isStreaming else frequent_keys(reviews_clean, "listing_id")  # without reading comments
    return spread_join(hits, lst, "listing_id", "inner", frequent).select(
        "listing_id", "host_id", "host_name", "listing_name", "review_id", "comments")


def reviewer_cohort(reviews_clean: DataFrame, year: int = 2024) -> DataFrame:
    """Distinct (reviewer_id, reviewer_name) of reviews dated in ``year``."""
    return filter_year(reviews_clean, "review_date", year).select(
        "reviewer_id", "reviewer_name").distinct()


def rental_reviews_by_area_month(reviews_clean: DataFrame, listings_clean: DataFrame,
                                 words: Sequence[str] = COMPLAINT_WORDS) -> DataFrame:
    """Reviews and complaint share per area and month, by each listing's newest scrape.

    Reviews are counted per listing and month before they meet their area.
    """
    hit = F.coalesce(contains_any("comments", words), F.lit(False))
    counts = (reviews_clean.filter(F.col("review_date").isNotNull())
              .groupBy("listing_id", year_month("review_date").alias("month")).agg(
                  F.count(F.lit(1)).alias("reviews"), F.count_if(hit).alias("complaints")))
    areas = latest_listing_rows(listings_clean, ["neighbourhood"]).drop("price")
    return (counts.join(areas, on="listing_id", how="inner").groupBy("neighbourhood", "month").agg(
        F.sum("reviews").alias("reviews"), F.sum("complaints").alias("complaints"))
        .withColumn("complaint_share", (F.col("complaints") / F.col("reviews")).cast("double")))


def approx_distinct_reviewers_by_year(reviews_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per review year: exact review count and a HyperLogLog++ distinct reviewer estimate."""
    return (reviews_clean.filter(F.col("review_date").isNotNull())
            .groupBy(F.year("review_date").alias("year")).agg(
                F.count(F.lit(1)).alias("reviews"),
                F.approx_count_distinct("reviewer_id", rsd).cast("bigint").alias("approx_reviewers")))


# --------------------------------------------------------------------------
# Jobs over a folder of raw tables
# --------------------------------------------------------------------------

def _listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_listings(read_raw(spark, raw_dir, "listings"))


def _calendar(spark: SparkSession, raw_dir: str, fill_only_available: bool = False) -> DataFrame:
    return clean_calendar(read_raw(spark, raw_dir, "listing_calendar"),
                          _listings(spark, raw_dir), fill_only_available)


def _months(spark: SparkSession, raw_dir: str) -> DataFrame:
    return month_totals(type_calendar(read_raw(spark, raw_dir, "listing_calendar")), _listings(spark, raw_dir))


def _reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_guest_reviews(read_raw(spark, raw_dir, "guest_reviews"))


def run_clean_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleans the raw scrape, stores it as ``listings_clean`` and returns the stored rows."""
    prepare(spark)
    raw = read_raw(spark, raw_dir, "listings")
    stored = replace_table(TableStore(spark), "listings_clean", clean_listings(raw))
    rejected = raw.count() - stored.count()
    log.info("listings: %d rows rejected for a non-numeric id", rejected)
    return stored


def run_clean_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleans and backfills the calendar and stores it as ``calendar_clean``."""
    prepare(spark)
    return replace_table(TableStore(spark), "calendar_clean", _calendar(spark, raw_dir), source=source_tag(raw_dir))


def run_backfill_available_nights(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar clean that fills night prices of available nights only."""
    prepare(spark)
    return replace_table(TableStore(spark), "calendar_clean", _calendar(spark, raw_dir, True),
                         source=source_tag(raw_dir))


def run_clean_guest_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleans the reviews and stores them as ``reviews_clean``."""
    prepare(spark)
    return replace_table(TableStore(spark), "reviews_clean", _reviews(spark, raw_dir))


def run_type_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The calendar typed without listings."""
    prepare(spark)
    return type_calendar(read_raw(spark, raw_dir, "listing_calendar"))


def run_host_portfolio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Listings, areas, rating, revenue and occupancy per host."""
    prepare(spark)
    return host_portfolio(run_listing_performance(spark, raw_dir), _listings(spark, raw_dir))


def run_merge_listing_snapshots(spark: SparkSession, raw_dir: str, source: str | None = None) -> DataFrame:
    """Upserts the scrape into its source's stored ``listing_snapshots`` table, newest
    scrape winning. ``source`` names the city or feed; scrapes of one source in
    different folders share it. By default each folder is a source of its own. Only
    the parts of the table that hold a scraped listing are written again."""
    prepare(spark)
    store, name = TableStore(spark), f"listing_snapshots-{source_tag(source or raw_dir)}"
    return store.merge(name, _listings(spark, raw_dir), ["listing_id"], [F.col("scraped_date")]).select(*LISTING_COLUMNS)


def run_rental_load_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return rental_load_rejects(read_raw(spark, raw_dir, "listings"),
                               read_raw(spark, raw_dir, "listing_calendar"),
                               read_raw(spark, raw_dir, "guest_reviews"))


def run_listing_duplicate_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return listing_duplicate_ids(_listings(spark, raw_dir))


def run_neighbourhood_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    return neighbourhood_prices(_listings(spark, raw_dir))


def run_priciest_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return priciest_listings(_listings(spark, raw_dir))


def run_above_area_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    return above_area_average(_listings(spark, raw_dir))


def run_underperforming_superhosts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return underperforming_superhosts(_listings(spark, raw_dir))


def run_top_price_areas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_price_areas(_listings(spark, raw_dir))


def run_approx_area_price_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_area_price_quantiles(_listings(spark, raw_dir))


def run_booked_revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return booked_revenue_by_month(_months(spark, raw_dir))


def run_calendar_flag_price_combinations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return calendar_flag_price_combinations(read_raw(spark, raw_dir, "listing_calendar"))


def run_listing_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return listing_performance(_months(spark, raw_dir), _listings(spark, raw_dir))


def run_top_revenue_areas(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_revenue_areas(run_listing_performance(spark, raw_dir))


def run_revenue_vs_unsold(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return revenue_vs_unsold(_months(spark, raw_dir))


def run_revenue_by_property_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue_by_property_type(run_listing_performance(spark, raw_dir))


def run_revenue_by_bedrooms(spark: SparkSession, raw_dir: str) -> DataFrame:
    return revenue_by_bedrooms(run_listing_performance(spark, raw_dir))


def run_rental_term_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rental_term_comparison(run_listing_performance(spark, raw_dir))


def run_superhost_premium(spark: SparkSession, raw_dir: str) -> DataFrame:
    return superhost_premium(run_listing_performance(spark, raw_dir))


def run_complaint_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return complaint_reviews(_reviews(spark, raw_dir), _listings(spark, raw_dir))


def run_reviewer_cohort(spark: SparkSession, raw_dir: str, year: int = 2024) -> DataFrame:
    """The year's reviewer cohort, kept in the session under a name made of the
    year and its source folder."""
    prepare(spark)
    return snapshot(reviewer_cohort(_reviews(spark, raw_dir), year),
                    f"reviewer_cohort_{year}_{source_tag(raw_dir)}")


def run_rental_reviews_by_area_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rental_reviews_by_area_month(_reviews(spark, raw_dir), _listings(spark, raw_dir))


def run_approx_distinct_reviewers_by_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx_distinct_reviewers_by_year(_reviews(spark, raw_dir))


def _export(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Writes ``df`` as a TSV extract and returns its rows as written, all text.

    The written lines are split on tabs as they are (an empty field stays
    ''), and each part file's header line is left out.
    """
    store = TableStore(spark)
    path, text = write_extract(store, name, df)
    header = "\t".join(text.columns)
    lines = spark.read.option("lineSep", "\r\n").text(path).filter(F.col("value") != header)
    fields = F.split(F.col("value"), "\t", -1)
    return lines.select(*[fields.getItem(i).alias(c) for i, c in enumerate(text.columns)])


def run_export_listings_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Writes the clean listings as a TSV extract and returns its rows as text."""
    prepare(spark)
    return _export(spark, "listings_extract", _listings(spark, raw_dir))


def run_export_calendar_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return _export(spark, "calendar_extract", _calendar(spark, raw_dir))


def run_export_reviews_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    prepare(spark)
    return _export(spark, "reviews_extract", _reviews(spark, raw_dir))


def run_rentals_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load, clean, store and export the three rental tables as one job.

    Clean listings are stored first and the calendar backfill reads the
    stored version, which cuts the lineage. Every output is a new committed
    version, so a rerun after a stop replaces, never doubles, an output.
    """
    prepare(spark)
    store = TableStore(spark)
    listings = replace_table(store, "listings_clean", _listings(spark, raw_dir))
    calendar = replace_table(store, "calendar_clean",
                             clean_calendar(read_raw(spark, raw_dir, "listing_calendar"), listings),
                             source=source_tag(raw_dir))
    reviews = replace_table(store, "reviews_clean", _reviews(spark, raw_dir))
    counts = {"listings_clean": listings.count(), "calendar_clean": calendar.count(),
              "reviews_clean": reviews.count()}
    for name, df in (("listings_extract", listings), ("calendar_extract", calendar),
                     ("reviews_extract", reviews)):
        counts[name] = _export(spark, name, df).count()
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def run_rental_dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refreshes the eight rental dashboard tables from one stored performance table."""
    prepare(spark)
    store = TableStore(spark)
    listings = replace_table(store, "listings_clean", _listings(spark, raw_dir))
    calendar = replace_table(store, "calendar_clean",
                             clean_calendar(read_raw(spark, raw_dir, "listing_calendar"), listings),
                             source=source_tag(raw_dir))
    months = replace_table(store, "calendar_months", month_totals(calendar, listings))
    perf = replace_table(store, "listing_performance", listing_performance(months, listings))
    outputs = {
        "listing_performance": perf,
        "top_revenue_areas": top_revenue_areas(perf),
        "top_price_areas": top_price_areas(listings),
        "revenue_vs_unsold": revenue_vs_unsold(months),
        "revenue_by_property_type": revenue_by_property_type(perf),
        "revenue_by_bedrooms": revenue_by_bedrooms(perf),
        "rental_term_comparison": rental_term_comparison(perf),
        "superhost_premium": superhost_premium(perf),
    }
    counts = []
    for name, df in outputs.items():
        stored = df if name == "listing_performance" else replace_table(store, name, df)
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
