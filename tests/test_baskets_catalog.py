"""Basket and catalog jobs against brute-force versions computed in plain Python."""

from __future__ import annotations

import itertools
import math

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.baskets import basket_codes, frequent_brand_sets
from receiptlens.plans.catalog import barcode_name_components, fuzzy_brand_name_pairs
from tests.compare import feed_dir


def _brute_frequent_sets(baskets: list[frozenset], min_support: float) -> dict[tuple, int]:
    need = max(1, math.ceil(min_support * len(baskets) - 1e-9))
    found: dict[tuple, int] = {}
    level = {frozenset([c]) for b in baskets for c in b}
    while level:
        counts = {s: sum(1 for b in baskets if s <= b) for s in level}
        kept = {s for s, n in counts.items() if n >= need}
        found.update({tuple(sorted(s, key=lambda x: x.encode())): counts[s] for s in kept})
        level = {a | b for a in kept for b in kept if len(a | b) == len(a) + 1}
    return found


def test_frequent_sets_match_brute_force(spark):
    items = ReceiptModel.from_dir(spark, feed_dir("sf0.001")).items
    rows = basket_codes(items).groupBy("receiptId").agg({"code": "collect_set"}).collect()
    baskets = [frozenset(r[1]) for r in rows]
    want = _brute_frequent_sets(baskets, 0.02)
    got = {tuple(r.codes): r.receipts for r in frequent_brand_sets(items, 0.02).collect()}
    assert got == want
    assert all(r.size == len(r.codes) for r in frequent_brand_sets(items, 0.02).collect())


def test_fuzzy_pairs_match_brute_force(spark):
    # made-up brand names for the test, with near duplicates, case and space variants
    names = ["Acme Foods", "ACME Foods ", "Acme Food", "Acme Goods", "Ab", "ab", "Zeta Kitchen",
             "Zeta Kitchens", "Totally Different", None, "  ", "Ümlaut Co", "ümlaut co"]
    brands = spark.createDataFrame([(n,) for n in names], "name string")

    def grams(s):
        s = s.strip().lower()
        return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}

    distinct = sorted({n for n in names if n is not None}, key=lambda x: x.encode())
    want = {}
    for a, b in itertools.combinations(distinct, 2):
        ga, gb = grams(a), grams(b)
        sim = len(ga & gb) / len(ga | gb)
        if sim >= 0.8 - 1e-12:
            want[(a, b)] = sim
    got = {(r.name_a, r.name_b): r.similarity for r in fuzzy_brand_name_pairs(brands).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_components_chain_through_shared_names(spark):
    # made-up catalog rows: b1-n1-b2-n2-b3 is one chain, b4 stands alone
    rows = [("b2", "n1"), ("b1", "n1"), ("b2", "n2"), ("b3", "n2"), ("b4", "n4"), ("b4", "n4"),
            (None, "n5"), ("b6", None)]
    brands = spark.createDataFrame(rows, "barcode string, name string")
    got = {r.barcode: (r.component, r.barcodes, r.names) for r in barcode_name_components(brands).collect()}
    assert got == {
        "b1": ("b1", 3, 2), "b2": ("b1", 3, 2), "b3": ("b1", 3, 2), "b4": ("b4", 1, 1),
    }
