"""A small delivery in JSON Lines whose answers were worked out by hand.

Its documents are made up for the test. They hold duplicates, conflicting versions,
numeric barcodes, a line field that no schema declares, missing and empty line lists.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans import business, checks, jobs
from receiptlens.sources.feeds import FeedPaths

FOLDER = Path(__file__).parent / "worked_example"
FEEDS = FeedPaths(*(str(FOLDER / f"{name}.json") for name in ("users", "brands", "receipts")))
AS_OF = "2021-02-28"

ANSWERS = {
    "top brands": (
        lambda m: business.top_brands_latest_month(m.receipts, m.items),
        [("ACME", 2, "2021-02-01"), ("BOLT", 1, "2021-02-01"), ("TEA", 1, "2021-02-01")],
    ),
    "ranks": (
        lambda m: business.brand_rank_vs_prior_month(m.receipts, m.items),
        [("ACME", 2, 1, 1, 1), ("BOLT", 1, 2, 1, 1), ("TEA", 1, 2, None, None)],
    ),
    "average spend": (lambda m: business.avg_spend_by_status(m.receipts), [("ACCEPTED", 26.0), ("REJECTED", 6.0)]),
    "items": (lambda m: business.items_by_status(m.receipts, m.items), [("ACCEPTED", 11.0), ("REJECTED", 3.0)]),
    "spend of new users": (
        lambda m: business.top_brand_spend_new_users(m.users, m.receipts, m.items, m.brands, AS_OF),
        [("Bolt", 10.0)],
    ),
    "transactions of new users": (
        lambda m: business.top_brand_transactions_new_users(m.users, m.receipts, m.items, m.brands, AS_OF),
        [("Acme", 3)],
    ),
    "test brands": (lambda m: checks.dq_test_brands(m.brands), [(2,)]),
    "missing values": (
        checks.dq_missing_values,
        [
            ("users", "id", 0),
            ("users", "createdDate", 1),
            ("brands", "id", 0),
            ("receipts", "id", 0),
            ("receiptItems", "barcode", 4),
        ],
    ),
    "duplicate keys": (
        checks.dq_duplicate_keys,
        [("users", "u3", 2), ("receiptItems", "r1", 2), ("receiptItems", "r2", 3), ("receiptItems", "r4", 3)],
    ),
    "receipts without user": (lambda m: checks.dq_receipts_without_user(m.receipts, m.users), [("r4", "u9")]),
    "items without receipt": (lambda m: checks.dq_items_without_receipt(m.items, m.receipts), []),
    "purchase after scan": (
        lambda m: checks.dq_purchase_after_scan(m.receipts),
        [("r2", "2021-02-16 00:00:00", "2021-02-15 00:00:00", "2021-02-15 00:00:00")],
    ),
    "future users": (
        lambda m: checks.dq_future_users(m.users, F.lit(AS_OF).cast("date")),
        [("u5", "2100-01-01 00:00:00")],
    ),
    "large receipts": (lambda m: checks.dq_large_receipts(m.items, 2), [("r2", 3), ("r4", 3)]),
    "heavy users": (lambda m: checks.dq_heavy_users(m.receipts, 2), [("u1", 3)]),
    "unmatched barcodes": (lambda m: checks.dq_unmatched_barcodes(m.items, m.brands), [("999",), (None,)]),
    "barcodes with many names": (lambda m: checks.dq_barcode_many_names(m.brands), [("222", 2)]),
    "names with many barcodes": (lambda m: checks.dq_name_many_barcodes(m.brands), [("Acme", 2)]),
    "barcodes with many descriptions": (
        lambda m: checks.dq_barcode_many_descriptions(m.items),
        [("111", 2), (None, 2)],
    ),
}


@pytest.fixture(scope="module")
def model(spark):
    return ReceiptModel.from_paths(spark, FEEDS)


def plain(value):
    return value if value is None or isinstance(value, (str, int)) else float(value) if hasattr(value, "real") else str(value)


@pytest.mark.parametrize("question", ANSWERS)
def test_answer(model, question):
    ask, expected = ANSWERS[question]
    found = [tuple(map(plain, row)) for row in ask(model).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_the_model_job_takes_json_lines(spark, tmp_path):
    rows = jobs.build_receipt_model(spark, FEEDS, str(tmp_path)).collect()
    assert {tuple(row) for row in rows} == {
        ("users", 7, 6),
        ("brands", 6, 6),
        ("receipts", 7, 6),
        ("receiptItems", 13, 11),
    }


def test_a_feed_that_fails_leaves_the_former_tables(spark, tmp_path):
    """The broken line is made up for the test."""
    root = str(tmp_path / "model")
    jobs.build_receipt_model(spark, FEEDS, root)
    good = ReceiptModel.from_paths(spark, FEEDS)
    fails = good.items.withColumn("barcode", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        jobs.publish_model(ReceiptModel(good.users.limit(1), good.brands, good.receipts, fails), root, "failed")
    assert jobs.read_published_model(spark, root).users.count() == 6


def test_a_hot_user_is_split(spark, model):
    """Half of the made-up receipts belong to one user."""
    receipts = spark.range(40_000).select(
        F.col("id").cast("string"),
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("userId"),
        F.lit("FINISHED").alias("rewardsReceiptStatus"),
        F.lit(1).cast("decimal(18,2)").alias("totalSpent"),
        *(F.lit(None).cast("timestamp_ntz").alias(name) for name in ("purchaseDate", "createdDate", "dateScanned")),
    )
    users = receipts.select(F.col("userId").alias("id"))
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        flagged = jobs.quarantine_reasons(receipts, users)
        assert len(flagged.collect()) == 40_000
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
