"""Unit tests of the reusable operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from receiptlens.functions.columns import ean_check_digit_ok, is_branded, parse_decimal, strip_ws, unwrap_date
from receiptlens.operators.joins import anti_join, broadcast_if_bounded, broadcast_parts_if_bounded, fits_broadcast, semi_join
from receiptlens.operators.model import build_receipt_items, build_users
from receiptlens.operators.normalize import dedup_rows
from receiptlens.operators.versions import latest_receipt_versions, merge_versions
from receiptlens.plans.checks import dq_items_without_receipt
from receiptlens.sources.feeds import RECEIPT_DOC_SCHEMA, USER_DOC_SCHEMA


def test_strip_ws_removes_unicode_space_tabs_and_newlines(spark):
    rows = [(" 0123\t",), ("  45\n",), (None,), ("   ",), ("a b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip_ws("s")).collect()]
    assert got == ["0123", "45", None, "", "a b"]


def test_parse_decimal_rounds_half_away_and_rejects_text(spark):
    rows = [("1.005",), ("-2.345",), ("7",), ("N/A",), ("",), (None,), ("1e3",), (" 3.10 ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_decimal("s")).collect()]
    assert got == [Decimal("1.01"), Decimal("-2.35"), Decimal("7.00"), None, None, None, None, Decimal("3.10")]


def test_unwrap_date_is_utc_wall_clock(spark):
    df = spark.createDataFrame([({"$date": 0},), (None,), ({"$date": None},)], "d struct<`$date`: bigint>")
    got = [r[0] for r in df.select(unwrap_date("d")).collect()]
    assert got == [dt.datetime(1970, 1, 1), None, None]


def test_check_digit(spark):
    rows = [("036000291452",), ("036000291453",), ("4006381333931",), ("12",)]
    got = [r[0] for r in spark.createDataFrame(rows, "b string").select(ean_check_digit_ok("b")).collect()]
    assert got == [True, False, True, False]


def test_is_branded(spark):
    rows = [("ACME",), ("None",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(is_branded("c")).collect()]
    assert got == [True, False, False, True]


def test_dedup_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (None, None), (None, None)], "a int, b string")
    assert dedup_rows(df).count() == 3


def test_users_keep_versions_and_drop_redeliveries(spark):
    # made-up user documents for the test
    docs = [
        ({"$oid": "u1"}, True, {"$date": 1000}, {"$date": 2000}, "consumer", "Email", "WI"),
        ({"$oid": "u1"}, True, {"$date": 1000}, {"$date": 2000}, "consumer", "Email", "WI"),
        ({"$oid": "u1"}, True, {"$date": 1000}, {"$date": 9000}, "consumer", "Email", "WI"),
        ({"$oid": "u2"}, None, None, None, None, None, None),
    ]
    users = build_users(spark.createDataFrame(docs, USER_DOC_SCHEMA))
    assert sorted((r.id, r.lastLogin is None) for r in users.collect()) == [("u1", False), ("u1", False), ("u2", True)]


def test_items_placeholder_for_missing_and_empty_lists(spark):
    line = {"barcode": " 123 ", "brandCode": "B", "description": "d", "finalPrice": "1.00",
            "itemPrice": None, "quantityPurchased": 1.0, "partnerItemId": "1"}
    docs = [
        {"_id": {"$oid": "r1"}, "rewardsReceiptItemList": [line, line]},
        {"_id": {"$oid": "r2"}, "rewardsReceiptItemList": []},
        {"_id": {"$oid": "r3"}, "rewardsReceiptItemList": None},
    ]
    items = build_receipt_items(spark.createDataFrame(docs, RECEIPT_DOC_SCHEMA))
    got = sorted((r.receiptId, r.barcode) for r in items.collect())
    assert got == [("r1", "123"), ("r2", None), ("r3", None)]


def test_latest_versions_order_and_merge_in_any_order(spark):
    schema = "id string, rewardsReceiptStatus string, modifyDate timestamp_ntz, dateScanned timestamp_ntz, userId string"
    t = dt.datetime
    rows = [
        ("a", "SUBMITTED", t(2021, 1, 1), t(2021, 1, 1), "u"),
        ("a", "FINISHED", t(2021, 1, 5), t(2021, 1, 1), "u"),
        ("a", "REJECTED", None, t(2021, 1, 1), "u"),
        ("b", "FINISHED", t(2021, 1, 1), t(2021, 1, 1), "u"),
        ("b", "SUBMITTED", t(2021, 1, 1), t(2021, 1, 1), "u"),
        ("c", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.id: r.rewardsReceiptStatus for r in latest_receipt_versions(df).collect()}
    assert got == {"a": "FINISHED", "b": "SUBMITTED", "c": None}
    first, second = df.limit(3), df.subtract(df.limit(3))
    one = merge_versions(latest_receipt_versions(first), second, latest_receipt_versions)
    other = merge_versions(latest_receipt_versions(second), first, latest_receipt_versions)
    assert sorted(one.collect()) == sorted(other.collect())


def test_semi_and_anti_join_keep_null_keys_out_and_in(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("a",), ("a",)], "k2 string")
    assert [r.k for r in semi_join(left, right, "k", "k2").collect()] == ["a"]
    assert sorted(r.k or "" for r in anti_join(left, right, "k", "k2").collect()) == ["", "b"]


def test_broadcast_only_below_limit(spark):
    small = spark.range(10)
    assert "broadcast" in broadcast_if_bounded(small, 100)._jdf.queryExecution().analyzed().toString().lower()
    assert broadcast_if_bounded(small, 5) is small


def test_broadcast_parts_follow_one_count_of_the_source(spark):
    source = spark.range(10)
    evens = source.where("id % 2 = 0")
    ids = source.select("id").distinct()

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert all(hinted(p) for p in broadcast_parts_if_bounded(source, evens, ids, row_limit=10))
    kept = broadcast_parts_if_bounded(source, evens, ids, row_limit=9)
    assert kept[0] is evens and kept[1] is ids


def test_broadcast_size_counts_bytes_too(spark):
    rows = spark.createDataFrame([("é" * 500, 1.0, ["x" * 100]), (None, None, None)], "name string, price double, tags array<string>")
    assert fits_broadcast(rows, 2, 2000) and fits_broadcast(rows.limit(0), 0, 0)
    assert not fits_broadcast(rows, 1, 2000) and not fits_broadcast(rows, 2, 1000)


def test_equal_lines_without_receipt_count_once(spark):
    # made-up lines: two equal ones and a third of a missing receipt, one without an id, and one with its receipt
    lines = [("gone", "a"), ("gone", "a"), ("gone", "b"), (None, "a"), ("here", "a")]
    items = spark.createDataFrame(lines, "receiptId string, barcode string")
    receipts = spark.createDataFrame([("here",), ("other",), (None,)], "id string")
    found = [row.receiptId for row in dq_items_without_receipt(items, receipts).collect()]
    assert sorted(found, key=str) == [None, "gone", "gone"]
