"""Jobs whose rules are easiest to state row by row, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tessera.plans import crm, marketplace
from tessera.sources.readers import read_raw
from tests.conftest import as_bag, table_folders


@pytest.fixture(scope="module", params=[0, 1])
def star(spark, data_root, request):
    folder = (table_folders(data_root) * 2)[request.param]
    return {name: [r.asDict() for r in df.collect()] for name, df in marketplace.pruned_star(spark, folder).items()}, folder


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_best_sellers_of_each_state(spark, star):
    rows, folder = star
    sellers, sold = _by(rows["dim_sellers"], "seller_id"), collections.defaultdict(list)
    for item in rows["fact_order_items"]:
        if item["seller_id"] in sellers:
            sold[item["seller_id"]].append(item["price"])
    sums = {s: sum(p for p in prices if p is not None) if any(p is not None for p in prices) else None for s, prices in sold.items()}
    want = []
    for state in {s["seller_state"] for s in sellers.values()}:
        own = {s: v for s, v in sums.items() if sellers[s]["seller_state"] == state}
        best = sorted({v for v in own.values() if v is not None}, reverse=True) + [None]
        want += [(state, s, v, best.index(v) + 1) for s, v in own.items() if best.index(v) < 3]
    assert as_bag(marketplace.run_top_sellers_by_state(spark, folder).collect()) == as_bag(want)


def test_segments_of_customers(spark, star):
    rows, folder = star
    customers, paid = _by(rows["dim_customers"], "customer_id"), collections.defaultdict(list)
    for payment in rows["fact_order_payments"]:
        paid[payment["order_id"]].append(payment["payment_value"])
    people = collections.defaultdict(list)
    for order in rows["fact_orders"]:
        if (order["order_status"] or "").lower() == "delivered" and order["order_id"] in paid and order["customer_id"] in customers:
            people[customers[order["customer_id"]]["customer_unique_id"]].append(order)
    want = []
    for person, orders in people.items():
        days = (dt.date(2018, 9, 1) - max(o["order_purchase_timestamp"] for o in orders).date()).days
        spent, times = sum(v for o in orders for v in paid[o["order_id"]] if v is not None), len({o["order_id"] for o in orders})
        active = "Loyal/Active" if days <= 90 else "At Risk" if days <= 270 else "Churned"
        want.append((person, days, times, spent, "VIP" if spent > 500 or times > 2 else active))
    assert as_bag(marketplace.run_rfm_segments(spark, folder).collect()) == as_bag(want)


def test_routes_with_most_late_items(spark, star):
    rows, folder = star
    orders, sellers, customers = (_by(rows[t], k) for t, k in (
        ("fact_orders", "order_id"), ("dim_sellers", "seller_id"), ("dim_customers", "customer_id")))
    gaps = collections.defaultdict(list)
    for item in rows["fact_order_items"]:
        order, seller = orders.get(item["order_id"]), sellers.get(item["seller_id"])
        customer = order and customers.get(order["customer_id"])
        if seller and customer and (order["order_status"] or "").lower() == "delivered":
            done, due = order["order_delivered_customer_date"], order["order_estimated_delivery_date"]
            ends = seller["seller_state"], customer["customer_state"]
            gaps[None if None in ends else " -> ".join(ends)].append((done.date() - due.date()).days if done and due else 0)

    def rounded(value, digits):
        return float(value.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))

    want = []
    for route, days in gaps.items():
        late = [d for d in days if d > 0]
        if len(days) > 10:
            want.append((route, len(days), rounded(Decimal(100 * len(late)) / len(days), 2),
                         rounded(Decimal(sum(late)) / len(late), 1) if late else None))
    want.sort(key=lambda r: (-r[2], r[0] is not None, r[0] or ""))
    assert as_bag(marketplace.run_late_routes(spark, folder).collect()) == as_bag(want[:10])


def _clean_contact(r):
    number = re.fullmatch(r"[0-9]+", r["id"] or "")
    gender = {"male": "Male", "m": "Male", "fem": "Female", "f": "Female", "female": "Female"}
    salary, day = (r["salary"] or "").translate({ord("$"): None, ord(","): None}), re.fullmatch(r"(\d\d?)\.(\d\d?)\.(\d{4})", r["join_date"] or "")
    try:
        joined = dt.date(*map(int, reversed(day.groups()))) if day else None
    except ValueError:
        joined = None
    place = r["full_address"]
    return (int(r["id"]) if number else None, None if r["first_name"] is None else r["first_name"].capitalize(), r["last_name"] or "Unknown",
            gender.get((r["gender"] or "").lower(), "Unknown"), r["email"] or "No Email",
            Decimal(salary).quantize(Decimal("0.01")) if re.fullmatch(r"\d+(\.\d+)?", salary) else None,
            None if place is None else place.split(",")[0].strip(" "), None if place is None else place[-2:].strip(" "), joined)


def test_clients_under_a_unique_id(spark, data_root):
    for folder in table_folders(data_root):
        cleaned = {_clean_contact(r.asDict()) for r in read_raw(spark, folder, "crm_contacts").collect()}
        held = collections.Counter(r[0] for r in cleaned)
        want = [r for r in cleaned if r[0] is not None and held[r[0]] == 1]
        assert as_bag(crm.run_crm_refresh(spark, folder).collect()) == as_bag(want)


def test_a_date_with_edge_spaces_is_no_date(spark):
    row = ("7", "Ann", "", "f", "a@x", "$1,250.00", "Rome, IT", " 1.2.2020 ")  # made up for the test
    raw = spark.createDataFrame([row], "id string, first_name string, last_name string, gender string, email string, "
                                       "salary string, full_address string, join_date string")
    assert crm.clean_contacts(raw).first()["join_date"] is None


def test_a_long_state_is_cut_to_two_characters(spark):
    points = [("01000", "1.0", "2.0", "a", "SPX"), ("01000", "3.0", "x", "b", "RJ")]  # made up for the test
    raw = spark.createDataFrame(points, "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, "
                                        "geolocation_city string, geolocation_state string")
    assert tuple(marketplace.dim_geolocation(raw).first()) == ("01000", 2.0, 2.0, "b", "SP")
