"""Stream jobs over a feed folder, as entry points of (spark, feed_dir).

Each job keeps its progress and output tables under the shared output root,
in a place named for the job and the feed folder, so running it again resumes
where it stopped (and, once the folder is fully read, only reads the tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.operators.model import RECEIPT_COLUMNS
from receiptlens.sources import sinks
from receiptlens.streaming.receipts import (
    STREAM_RECEIPT_COLUMNS,
    StreamPlace,
    alert_scan_bursts_stream,
    count_daily_status_stream,
    count_monthly_brand_stream,
    daily_status_counts,
    flag_heavy_users_stream,
    heavy_users,
    ingest_receipt_stream,
    monthly_brand_counts,
    receipt_stream,
    scan_burst_alerts,
    streamed_table,
)

RECEIPTS_DDL = (
    "id string, userId string, rewardsReceiptStatus string, totalSpent decimal(18,2), "
    "createdDate timestamp_ntz, dateScanned timestamp_ntz, finishedDate timestamp_ntz, "
    "modifyDate timestamp_ntz, pointsAwardedDate timestamp_ntz, purchaseDate timestamp_ntz, "
    "pointsEarned string, bonusPointsEarned bigint, purchasedItemCount bigint"
)
assert tuple(c.split()[0] for c in RECEIPTS_DDL.split(", ")) == RECEIPT_COLUMNS


def place_for(spark: SparkSession, job: str, feed_dir: str) -> StreamPlace:
    return StreamPlace.under(f"{sinks.output_root(spark, 'streams')}/{job}/{sinks.feed_scope(feed_dir)}")


def stream_receipt_ingest(spark: SparkSession, feed_dir: str, place: StreamPlace | None = None) -> DataFrame:
    """Stream the receipt deliveries into receipts and receipt items; return the receipts table."""
    place = place or place_for(spark, "receipt_ingest", feed_dir)
    ingest_receipt_stream(receipt_stream(spark, feed_dir), place)
    return streamed_table(spark, place, "receipts", RECEIPTS_DDL).select(*STREAM_RECEIPT_COLUMNS)


def stream_monthly_brand_counts(spark: SparkSession, feed_dir: str, place: StreamPlace | None = None) -> DataFrame:
    place = place or place_for(spark, "monthly_brand_counts", feed_dir)
    count_monthly_brand_stream(receipt_stream(spark, feed_dir), place)
    return monthly_brand_counts(spark, place)


def stream_daily_status_counts(spark: SparkSession, feed_dir: str, place: StreamPlace | None = None) -> DataFrame:
    place = place or place_for(spark, "daily_status_counts", feed_dir)
    count_daily_status_stream(receipt_stream(spark, feed_dir), place)
    return daily_status_counts(spark, place)


def stream_scan_bursts(
    spark: SparkSession,
    feed_dir: str,
    place: StreamPlace | None = None,
    threshold: int = 10,
    allowed_lateness: str | None = None,
) -> DataFrame:
    """Users with ``threshold`` or more receipts in one clock hour; see ``hourly_scan_counts`` for lateness."""
    place = place or place_for(spark, "hourly_scan_bursts", feed_dir)
    alert_scan_bursts_stream(receipt_stream(spark, feed_dir), place, threshold, allowed_lateness)
    return scan_burst_alerts(spark, place).where(F.col("receipts") >= threshold)


def stream_heavy_users(
    spark: SparkSession, feed_dir: str, place: StreamPlace | None = None, threshold: int = 500, idle_days: int = 30, late_days: int = 90
) -> DataFrame:
    """Users with more than ``threshold`` receipts in one spell of activity, as receipts stream in."""
    place = place or place_for(spark, "heavy_users", feed_dir)
    flag_heavy_users_stream(receipt_stream(spark, feed_dir), place, threshold, idle_days, late_days)
    return heavy_users(spark, place, threshold)


def run_stream_receipt_ingest(spark, feed_dir):
    return stream_receipt_ingest(spark, feed_dir)


def run_stream_monthly_brand_counts(spark, feed_dir):
    return stream_monthly_brand_counts(spark, feed_dir)


def run_stream_daily_status_counts(spark, feed_dir):
    return stream_daily_status_counts(spark, feed_dir)


def run_stream_scan_bursts(spark, feed_dir):
    return stream_scan_bursts(spark, feed_dir)


def run_stream_heavy_users(spark, feed_dir):
    return stream_heavy_users(spark, feed_dir)
