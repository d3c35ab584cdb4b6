"""Barcodes one error away against brute force, and a price index worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from receiptlens.plans.barcodes import one_error_pairs, repair_item_barcodes
from receiptlens.plans.prices import price_index_monthly
from receiptlens.sources import sinks


def one_error(text: str, letters: str) -> set[str]:
    """Every text that one changed, added, missing or swapped character makes of this one."""
    cuts = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    found = {a + c + b for a, b in cuts for c in letters}
    found |= {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1:] for a, b in cuts if b}
    return (found | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {text}


def test_all_short_texts_find_exactly_their_neighbours(spark):
    texts = ["".join(t) for n in range(5) for t in itertools.product("01é", repeat=n)]
    read, catalog = texts[::2], texts[1::2]
    found = one_error_pairs(*(spark.createDataFrame([(t,) for t in part], "barcode string") for part in (read, catalog)))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == {(text, other) for text in read for other in one_error(text, "01é") & set(catalog)}


def test_only_a_single_reading_is_a_repair(spark, tmp_path):
    items = spark.createDataFrame([("a", "1234"), ("b", "1243"), ("c", "1243"), ("d", "9934"), ("e", "777"), ("f", None)], "receiptId string, barcode string")
    brands = spark.createDataFrame([("1234",), ("9933",), ("9935",), ("9935",), (None,)], "barcode string")
    found = repair_item_barcodes(items, brands, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("1243", 2, 1, "1234"), ("777", 1, 0, None), ("9934", 1, 2, None)]
    written = {row.receiptId: row[1:] for row in sinks.read_current(spark, f"{tmp_path}/receiptItems").collect()}
    assert written == {
        "a": ("1234", None), "b": ("1243", "1234"), "c": ("1243", "1234"), "d": ("9934", None), "e": ("777", None), "f": (None, None)
    }


def test_index_follows_products_bought_in_both_months(spark):
    """Milk doubles, then bread falls to a quarter; tea is new, and after a month without scans all starts again."""
    months = [dt.datetime(2020, 1, 5), dt.datetime(2020, 2, 5), dt.datetime(2020, 3, 5), dt.datetime(2020, 5, 5), None]
    receipts = spark.createDataFrame([(str(n), day) for n, day in enumerate(months)] * 2, "id string, dateScanned timestamp_ntz")
    lines = [
        ("0", "milk", "2.00", 2.0), ("0", "bread", " 4 ", 1.0), ("1", "milk", "2", 1.0), ("1", "bread", "4.00", 1.0), ("1", "tea", "9", 1.0),
        ("2", "bread", "1", 1.0), ("3", "bread", "5", 1.0), ("4", "bread", "5", 1.0),
        # None of these has a unit price.
        ("2", "milk", "x", 1.0), ("2", "milk", "-1", 1.0), ("2", "milk", "0", 1.0), ("2", "milk", "1", 0.0),
        ("2", "milk", "1", float("nan")), ("2", "milk", "1", float("inf")), ("2", "milk", None, 1.0), ("2", None, "1", 1.0),
    ]
    items = spark.createDataFrame(lines, "receiptId string, barcode string, finalPrice string, quantityPurchased double")
    rows = sorted(map(tuple, price_index_monthly(receipts, items).collect()))
    root = 2**0.5
    expected = [(1, 0, None, 100.0), (2, 2, root, 100 * root), (3, 1, 0.25, 25 * root), (5, 0, None, 100.0)]
    assert [(row[0].month, row[1]) for row in rows] == [row[:2] for row in expected]
    for row, (_, _, change, level) in zip(rows, expected):
        assert row[2] == (change and pytest.approx(change)) and row[3] == pytest.approx(level)
