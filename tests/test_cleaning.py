"""Cleaning rules on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.dates import parse_day_month_year, parse_us_short_timestamp
from tessera.functions.numbers import clean_money, clean_percent, parse_unsigned
from tessera.functions.text import city_label, fixed_width, recode, split_city_state, strip_quotes
from tessera.operators.filters import numeric_id
from tessera.plans import crm, marketplace, rentals, retail
from tessera.sources.schemas import CLIENTS, SHOP_LINES
from tessera.sources.sinks import as_text_extract


def _one_col(spark, values, expr, name="v"):
    df = spark.createDataFrame([(v,) for v in values], f"{name} string")
    return [r[0] for r in df.select(expr(F.col(name))).collect()]


def test_client_row_is_cleaned(spark):
    # A made-up CRM row with mixed-case name, blanks and a d.M.yyyy date.
    raw = spark.createDataFrame(
        [("7", "mARY ann", "", "F", "", "$1200.5", "Austin, TX", "5.3.2021")], CLIENTS)
    rows = crm.clean_clients(raw).collect()
    assert [tuple(r) for r in rows] == [(7, "Mary ann", "Unknown", "Female", "No Email",
                                         Decimal("1200.50"), "Austin", "TX", dt.date(2021, 3, 5))]
    assert crm.contactable_clients(crm.clean_clients(raw)).count() == 0


def test_client_repeats_merge_after_cleaning_and_conflicts_break_the_key(spark):
    base = ("7", "mary", "Lee", "F", "m@x.io", "$10", "Austin, TX", "2021-03-05")
    same = base[:3] + ("fem",) + base[4:]
    other = base[:5] + ("$11",) + base[6:]
    raw = spark.createDataFrame([base, same], CLIENTS)
    assert crm.clean_clients(raw).count() == 1
    raw2 = spark.createDataFrame([base, same, other], CLIENTS)
    clean = crm.clean_clients(raw2)
    assert clean.count() == 2
    assert crm.client_key_violations(clean).collect()[0]["violations"] == 2
    dup = {r["id"]: r["n"] for r in crm.client_duplicate_ids(raw2).collect()}
    assert dup == {"7": 3}


def test_gender_recode(spark):
    got = _one_col(spark, ["Male", "m", "FEM", "x", None],
                   lambda c: recode(c, crm.GENDER_CODES, "Unknown"))
    assert got == ["Male", "Male", "Female", "Unknown", "Unknown"]


def test_money_and_rates(spark):
    assert _one_col(spark, ["$1,250.00", "", "abc"], clean_money) == [Decimal("1250.00"), None, None]
    assert _one_col(spark, ["98%", "N/A"], clean_percent) == [Decimal("0.980000"), None]


def test_unsigned_integers_are_exact(spark):
    got = _one_col(spark, ["9007199254740993", "-1", "2.0"], parse_unsigned)
    assert got == [9007199254740993, None, None]


def test_zip_and_state_widths(spark):
    assert _one_col(spark, ['"01037"'], lambda c: fixed_width(strip_quotes(c), 5)) == ["01037"]
    assert _one_col(spark, ["SPX"], lambda c: fixed_width(c, 2)) == ["SP"]


def test_city_state_split_cuts_before_trimming(spark):
    df = spark.createDataFrame([("Austin, TX ",)], "a string")
    city, state = split_city_state("a")
    assert tuple(df.select(city, state).collect()[0]) == ("Austin", "X")


def test_city_label(spark):
    got = _one_col(spark, ["1 Elm St, Portland, OR 97035", "nowhere"], city_label)
    assert got == ["Portland (OR)", None]


def test_dates(spark):
    assert _one_col(spark, ["31.02.2021", "5.3.2021"], parse_day_month_year) == [None, dt.date(2021, 3, 5)]
    got = _one_col(spark, ["04/19/69 08:46", "01/01/20 00:00", "13/01/19 10:00"], parse_us_short_timestamp)
    assert got == [dt.datetime(1969, 4, 19, 8, 46), dt.datetime(2020, 1, 1, 0, 0), None]


def test_numeric_ids(spark):
    df = spark.createDataFrame([("12",), ("id",), (" 12",), ("12a",), (None,)], "id string")
    assert [r[0] for r in df.filter(numeric_id("id")).collect()] == ["12"]


def test_calendar_backfill(spark):
    listings = spark.createDataFrame(
        [(1, dt.date(2024, 9, 1), Decimal("80.00")), (1, dt.date(2024, 8, 1), Decimal("99.00"))],
        "listing_id bigint, scraped_date date, price decimal(10,2)")
    raw = spark.createDataFrame(
        [(1, "2024-09-20", "t", "$95.00", None, 1, 30), (1, "2024-09-21", "f", "", None, 1, 30),
         (1, "2024-09-22", None, "", None, 1, 30), (2, "2024-09-20", "", "", None, None, None)],
        "listing_id bigint, date string, available string, price string, adjusted_price string, "
        "minimum_nights int, maximum_nights int")
    got = {(r["listing_id"], r["date"].day): (r["available"], r["price"])
           for r in rentals.clean_calendar(raw, listings).collect()}
    assert got == {(1, 20): ("Available", Decimal("95.00")), (1, 21): ("Booked", Decimal("80.00")),
                   (1, 22): ("Booked", Decimal("80.00")), (2, 20): ("Booked", None)}
    only_available = {(r["listing_id"], r["date"].day): r["price"]
                      for r in rentals.clean_calendar(raw, listings, fill_only_available=True).collect()}
    assert only_available[(1, 21)] is None and only_available[(1, 20)] == Decimal("95.00")


def test_area_threshold_is_strict(spark):
    rows = [("a", Decimal("10.00"))] * 50 + [("b", None)] + [("b", Decimal("12.00"))] * 50
    df = spark.createDataFrame(rows, "neighbourhood string, price decimal(10,2)")
    got = [tuple(r) for r in rentals.neighbourhood_prices(df).collect()]
    assert got == [("b", 51, Decimal("12.000000"), Decimal("12.00"), Decimal("12.00"))]


def test_above_area_average_uses_the_exact_mean(spark):
    rows = [("x", Decimal(p), "area", None, "u") for p in ("1.00", "1.01", "1.01")]
    df = spark.createDataFrame(rows, "listing_name string, price decimal(10,2), neighbourhood string, "
                                     "review_scores_rating decimal(4,2), listing_url string")
    got = [(r["price"], r["avg_price"], r["price_diff"]) for r in rentals.above_area_average(df).collect()]
    assert got == [(Decimal("1.01"), Decimal("1.00"), Decimal("0.00"))] * 2


def test_superhost_rating_threshold(spark):
    rows = [(1, "a", "Yes", Decimal("4.49"), 3), (2, "b", "Yes", Decimal("4.50"), 3),
            (3, "c", "Yes", None, 3), (4, "d", "No", Decimal("1.00"), 3)]
    df = spark.createDataFrame(rows, "host_id bigint, host_name string, host_is_superhost string, "
                                     "review_scores_rating decimal(4,2), number_of_reviews bigint")
    assert [r["host_id"] for r in rentals.underperforming_superhosts(df).collect()] == [1]


def test_complaint_words_are_plain_substrings(spark):
    reviews = spark.createDataFrame(
        [(1, i, c) for i, c in enumerate(["LOUD", "cloudy", "no noise", "noisy", None])],
        "listing_id bigint, review_id int, comments string")
    listings = spark.createDataFrame([(1, 9, "h", "n")], "listing_id bigint, host_id bigint, "
                                                         "host_name string, listing_name string")
    got = sorted(r["review_id"] for r in rentals.complaint_reviews(reviews, listings).collect())
    assert got == [0, 1, 2]


def test_extract_text_is_safe_for_tab_separated_files(spark):
    df = spark.createDataFrame([('a\tb\r\n"c"', None), (None, dt.date(2024, 1, 1))],
                               "comments string, review_date date")
    got = [tuple(r) for r in as_text_extract(df).collect()]
    assert got == [("a b  'c'", "NULL"), ("", "2024-01-01")]


def test_geolocation_collapse(spark):
    raw = spark.createDataFrame([("1000", "1.0", "0", "água", "SP"), ("1000", "3.0", "0", "zona", "RJ")],
                                "geolocation_zip_code_prefix string, geolocation_lat string, "
                                "geolocation_lng string, geolocation_city string, geolocation_state string")
    got = [tuple(r) for r in marketplace.dim_geolocation(raw).collect()]
    assert got == [("1000", 2.0, 0.0, "zona", "SP")]


def _shop(spark, rows):
    return spark.createDataFrame(rows, SHOP_LINES)


def test_shop_junk_lines_are_dropped(spark):
    header = ("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address")
    raw = _shop(spark, [(None,) * 6 + ("f.csv", 1), header + ("f.csv", 2),
                        ("1", "Cable", "2", "3.00", None, "1 A St, Dallas, TX 75001", "f.csv", 3)])
    sales = retail.clean_shop_lines(raw)
    assert [r["src_row"] for r in sales.collect()] == [3]
    assert retail.sales_by_month(sales).count() == 0


def test_months_merge_across_years_and_hours_count_lines(spark):
    addr = "1 A St, Dallas, TX 75001"
    raw = _shop(spark, [("1", "A", "1", "1.00", "01/05/19 11:05", addr, "f.csv", 1),
                        ("1", "B", "1", "1.00", "01/05/19 11:05", addr, "f.csv", 2),
                        ("2", "A", "1", "1.00", "01/01/20 11:40", addr, "g.csv", 1)])
    sales = retail.clean_shop_lines(raw)
    assert [(r["month"], r["quantity_ordered"]) for r in retail.sales_by_month(sales).collect()] == [(1, 3)]
    assert [tuple(r) for r in retail.orders_by_hour(sales).collect()] == [(11, 3)]


def test_contacts_with_contradicting_or_invalid_ids_are_set_aside(spark):
    # Made-up contacts: 1 is repeated in another spelling, 2 has two salaries, "x" and "3\n" are no ids.
    rows = [("1", "aNN", "", "M", None, "$1,000.00", "Rye, NY", "1.2.2020"),
            ("01", "Ann", None, "male", "", "1000", "Rye, NY", "01.02.2020"),
            ("2", None, "B", None, "b@x", "$5", " Rye , NY ", "2020-02-01"),
            ("2", None, "B", None, "b@x", "$6", " Rye , NY ", "2020-02-01"),
            ("x", None, None, None, None, None, None, None), ("3\n", None, None, None, None, None, None, None)]
    unique, aside = crm.split_by_unique_id(crm.clean_contacts(spark.createDataFrame(rows, CLIENTS)))
    assert [tuple(r) for r in unique.collect()] == [
        (1, "Ann", "Unknown", "Male", "No Email", Decimal("1000.00"), "Rye", "NY", dt.date(2020, 2, 1))]
    assert sorted((r["id"] or 0, r["rejected_id"] or "") for r in aside.collect()) == [(0, "3\n"), (0, "x"), (2, ""), (2, "")]
