"""Empty nights, amenities and bundles against plain Python or SQL."""

from __future__ import annotations

import collections
import json
from itertools import combinations

import pytest

from tessera.plans import retail
from tests.conftest import  table_folders


@pytest.fixture(params=[0, 1])
def folder(data_root, request):
    return (table_folders(data_root) * 2)[request.param]


def test_bundles_equal_plain_counts(spark):
    # Made-up orders: three products often together, a name with the separator, a single product.
    orders = [["a", "b", "c"]] * 5 + [["a", "b"]] * 3 + [["c + d", "a"]] * 2 + [["b"]] * 4 + [["x", "y"], ["a", "a", None]]
    rows = [(str(i), p) for i, order in enumerate(orders) for p in order] + [(None, "a")]
    found = retail.bundle_rules(spark.createDataFrame(rows, "order_id string, product string"), one_in=8).collect()
    baskets = [set(o) - {None} for o in orders]
    held = collections.Counter(s for b in baskets for n in range(1, 5) for s in combinations(sorted(b), n))
    want = {}
    for together, n in held.items():
        for offer in together if len(together) > 1 and n >= 2 else ():
            bought = tuple(p for p in together if p != offer)
            want[" + ".join(bought), offer] = (n, n / held[bought], n / held[bought] / (held[offer,] / len(baskets)))
    assert {(r["bought"], r["offer"]): pytest.approx(tuple(r)[2:]) for r in found} == want and len(found) == len(want)
