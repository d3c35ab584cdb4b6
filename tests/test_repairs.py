"""Late documents, undeclared line fields, receipts without a status, and reads limited to the used fields."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from receiptlens.operators.model import ReceiptModel, build_receipt_items, build_receipts
from receiptlens.operators.graph import connected_components
from receiptlens.operators.versions import latest_receipt_versions
from receiptlens.plans import analytics, business, checks, jobs
from receiptlens.sources.feeds import FeedPaths, read_receipts

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def receipt_docs(spark):
    return read_receipts(spark, FeedPaths.in_dir(SMALL).receipts)


def same_rows(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_load_adds_documents_that_arrive_in_a_committed_window(spark, receipt_docs):
    root = tempfile.mkdtemp(prefix="receiptlens-load-")
    early = receipt_docs.where(F.crc32(F.col("_id.$oid").cast("binary")) % 2 == 0)
    jobs.load_receipt_batches(spark, early, root, batch_days=90, max_batches=2)
    jobs.load_receipt_batches(spark, early, root, batch_days=90)
    jobs.load_receipt_batches(spark, receipt_docs, root, batch_days=90, max_batches=1)
    loaded = jobs.load_receipt_batches(spark, receipt_docs, root, batch_days=120)
    assert same_rows(loaded, build_receipts(receipt_docs))
    items = build_receipt_items(receipt_docs)
    assert same_rows(jobs.sinks.read_parts(spark, f"{root}/receiptItems", items.schema), items)


def test_a_batch_is_compared_only_with_receipts_that_came_before(spark, receipt_docs):
    """Of two made-up deliveries that share one receipt, only this one is looked up among the loaded lines."""
    ids = [row.id for row in receipt_docs.select("_id.$oid").toDF("id").distinct().orderBy("id").limit(3).collect()]
    first, second = (receipt_docs.where(F.col("_id.$oid").isin(part)) for part in (ids[:2], ids[1:]))
    again = jobs.receipts_loaded_before(second, build_receipts(first)).collect()
    assert again == spark.createDataFrame([(ids[1],)], "id string").select(F.xxhash64("id").alias("id_hash")).collect()


def test_lines_keep_fields_that_no_schema_declares(spark, tmp_path):
    """Two made-up lines that differ only in an undeclared field stay two lines."""
    path = tmp_path / "receipts.json"
    path.write_text(
        '{"_id": {"$oid": "a"}, "rewardsReceiptItemList": '
        '[{"barcode": "1", "colour": "red"}, {"barcode": "1", "colour": "blue"}]}\n'
    )
    items = build_receipt_items(read_receipts(spark, str(path)))
    assert sorted(row.colour for row in items.collect()) == ["blue", "red"]


def test_outliers_without_a_status_count_and_the_limit_itself_does_not(spark):
    """Made-up totals with median 10.00 and median deviation 0.10, so the limit is 10.50."""
    totals = ["9.90", "9.90", "10.00", "10.00", "10.10", "10.50", "10.51"]
    rows = [(f"{s}{i}", s, t) for s in (None, "FINISHED") for i, t in enumerate(totals)]
    receipts = spark.createDataFrame(rows, "id string, rewardsReceiptStatus string, t string").withColumn(
        "totalSpent", F.col("t").cast("decimal(18,2)")
    )
    found = checks.dq_spend_outliers(receipts).collect()
    assert {(row.rewards_receipt_status, str(row.total_spent)) for row in found} == {(None, "10.51"), ("FINISHED", "10.51")}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_brand_counts_read_one_line_field(spark):
    plan = plan_of(business.run_monthly_brand_receipt_counts(spark, SMALL))
    lines = [part for part in plan.split("ReadSchema") if "rewardsReceiptItemList" in part]
    assert "brandCode" in plan and not any("description" in part for part in lines)


def test_latest_month_reads_the_feed_twice(spark):
    model = ReceiptModel.from_dir(spark, SMALL)
    top = business.top_brands_latest_month(*model.rows_or_tables())
    top.collect()
    plan = plan_of(top)
    final = plan.split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 2


def test_components_of_a_long_chain(spark):
    """300 links need few rounds, and the smallest node names the chain."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "src long, dst long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_upserts_in_either_order_give_the_same_table(spark, receipt_docs):
    rows = build_receipts(receipt_docs)
    half = F.crc32(F.col("modifyDate").cast("string").cast("binary")) % 2 == 0
    parts = [rows.where(half), rows.where(~half | half.isNull())]
    tables = []
    for order in (parts, parts[::-1]):
        table = tempfile.mkdtemp(prefix="receiptlens-upsert-")
        for part in order:
            merged = analytics.upsert(part, table, latest_receipt_versions)
        tables.append(merged)
    assert same_rows(*tables) and same_rows(tables[0], latest_receipt_versions(rows))
