"""Per-table ingestion jobs and the raw-feed field profile.

Each ``ingest_*`` job reads one feed with its declared schema, builds one model
table and publishes it as a new committed version (see ``sources.sinks``); it
returns the published table as read back from storage, so what a caller sees
is exactly what was written.

``profile_feed_fields`` measures every leaf field of the raw feeds, nested
struct fields and receipt-line fields included.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.operators.model import (
    build_brands,
    build_receipt_items,
    build_receipts,
    build_users,
)
from receiptlens.sources import sinks
from receiptlens.sources.feeds import FeedPaths, read_brands, read_receipts, read_users

ITEM_LIST = "rewardsReceiptItemList"


def _publish_and_read(spark: SparkSession, df: DataFrame, job: str, feed_dir: str, root: str | None) -> DataFrame:
    table_dir = root or f"{sinks.output_root(spark, job)}/{sinks.feed_scope(feed_dir)}"
    sinks.publish(df, table_dir, sinks.new_run_id())
    return sinks.read_current(spark, table_dir)


def ingest_users(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """The de-duplicated users table, with fields the feed adds kept."""
    users = build_users(read_users(spark, FeedPaths.in_dir(feed_dir).users))
    return _publish_and_read(spark, users, "users", feed_dir, root)


def ingest_brands(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """The de-duplicated brands table with stripped barcodes and a flat company reference."""
    brands = build_brands(read_brands(spark, FeedPaths.in_dir(feed_dir).brands))
    return _publish_and_read(spark, brands, "brands", feed_dir, root)


def ingest_receipts(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """The de-duplicated receipt header table: timestamps, decimal totals, no lines."""
    receipts = build_receipts(read_receipts(spark, FeedPaths.in_dir(feed_dir).receipts))
    return _publish_and_read(spark, receipts, "receipts", feed_dir, root)


def ingest_receipt_items(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """The de-duplicated line table keyed by receiptId, one placeholder per empty receipt."""
    items = build_receipt_items(read_receipts(spark, FeedPaths.in_dir(feed_dir).receipts))
    return _publish_and_read(spark, items, "receiptItems", feed_dir, root)


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted paths of the leaf fields of a struct schema (arrays are not entered)."""
    out = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path + "."))
        else:
            out.append((path, f.dataType))
    return out


def _field(path: str) -> Column:
    head, *rest = path.split(".")
    c = F.col(f"`{head}`")
    for name in rest:
        c = c.getField(name)
    return c


def as_key(c: Column, dtype: T.DataType) -> Column:
    """A string that is equal exactly when the values are equal under SQL grouping.

    Floating zero is normalized first, because grouping treats -0.0 and 0.0 as one value.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def _profile_rows(df: DataFrame, feed: str, prefix: str) -> DataFrame:
    """(feed, field_path, total, non_null, distinct_values) for the leaf fields of ``df``.

    The fields are unpivoted into (path, value) pairs and counted per pair with
    map-side partial aggregation, so a hot value costs one row per task in the
    shuffle; distinct and non-null counts then come from the per-pair counts.
    """
    paths = [(p, t) for p, t in leaf_paths(df.schema) if not isinstance(t, (T.ArrayType, T.MapType))]
    pairs = F.explode(
        F.array(*[F.struct(F.lit(prefix + p).alias("p"), as_key(_field(p), t).alias("v")) for p, t in paths])
    )
    per_value = (
        df.select(pairs.alias("kv"))
        .select("kv.p", "kv.v")
        .groupBy("p", "v")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stats = per_value.groupBy("p").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("non_null"),
        F.count("v").alias("distinct_values"),
    )
    return stats.select(
        F.lit(feed).alias("feed"),
        F.col("p").alias("field_path"),
        F.col("total").cast("bigint").alias("total"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    )


def profile_feed_fields(user_docs: DataFrame, brand_docs: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """Fill rate and distinct count of every leaf field of the three raw feeds.

    Rows are raw documents, re-deliveries included; receipt-line paths count
    list elements over all documents. A null parent struct makes its leaves null.
    """
    lines = receipt_docs.select(F.explode(ITEM_LIST).alias("line")).select("line.*")
    parts = [
        _profile_rows(user_docs, "user_docs", ""),
        _profile_rows(brand_docs, "brand_docs", ""),
        _profile_rows(receipt_docs, "receipt_docs", ""),
        _profile_rows(lines, "receipt_docs", ITEM_LIST + "."),
    ]
    return reduce(DataFrame.unionByName, parts)


def run_ingest_users(spark, feed_dir):
    return ingest_users(spark, feed_dir)


def run_ingest_brands(spark, feed_dir):
    return ingest_brands(spark, feed_dir)


def run_ingest_receipts(spark, feed_dir):
    return ingest_receipts(spark, feed_dir)


def run_ingest_receipt_items(spark, feed_dir):
    return ingest_receipt_items(spark, feed_dir)


def run_profile_feed_fields(spark, feed_dir):
    p = FeedPaths.in_dir(feed_dir)
    return profile_feed_fields(
        read_users(spark, p.users), read_brands(spark, p.brands), read_receipts(spark, p.receipts)
    )
