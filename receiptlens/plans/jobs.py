"""Whole jobs: build the model, answer the questions, audit, export and load.

Each job publishes its outputs under ``output_root`` (a shared folder) as new
committed versions, so a rerun after a stop replaces earlier results instead of
appending to them, and returns a small summary DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import CANONICAL_STATUSES, epoch_millis_to_ntz, month_start, unwrap_oid
from receiptlens.operators.joins import broadcast_if_bounded, stored_lookup
from receiptlens.operators.model import (
    ReceiptModel,
    build_receipt_items,
    build_receipts,
    explode_receipt_items,
    normalize_brands,
    normalize_receipts,
    normalize_users,
)
from receiptlens.operators.normalize import dedup_rows, rows_not_in
from receiptlens.plans import business, checks
from receiptlens.plans.attribution import receipt_items_enriched
from receiptlens.sources import sinks
from receiptlens.sources.feeds import FeedPaths, read_brands, read_receipts, read_users

MODEL_TABLES = ("users", "brands", "receipts", "receiptItems")


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def publish_model(model: ReceiptModel, root: str, run_id: str) -> dict[str, int]:
    """Write the four model tables as new versions; returns rows written per table.

    None is committed before all are written, so a failed write leaves the former tables together.
    """
    tables = model.tables()
    rows = {name: sinks.write_version(df, f"{root}/{name}", run_id) for name, df in tables.items()}
    for name, df in tables.items():
        sinks.commit_version(df.sparkSession, f"{root}/{name}", run_id, rows[name])
    return rows


def read_published_model(spark: SparkSession, root: str) -> ReceiptModel:
    t = {name: sinks.read_current(spark, f"{root}/{name}") for name in MODEL_TABLES}
    return ReceiptModel(t["users"], t["brands"], t["receipts"], t["receiptItems"])


def build_receipt_model(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the three feeds, publish users, brands, receipts and receiptItems.

    Returns (table_name, raw_rows, model_rows): rows before whole-row
    de-duplication (for receiptItems, lines plus placeholders) and rows written.
    An unreadable input fails the job before anything is committed.
    """
    root = root or f"{sinks.output_root(spark, 'model')}/{sinks.feed_scope(feed_dir)}"
    p = FeedPaths.in_dir(feed_dir)
    user_docs, brand_docs = read_users(spark, p.users), read_brands(spark, p.brands)
    receipt_docs = read_receipts(spark, p.receipts)
    raw = {
        "users": normalize_users(user_docs).count(),
        "brands": normalize_brands(brand_docs).count(),
        "receipts": normalize_receipts(receipt_docs).count(),
        "receiptItems": explode_receipt_items(receipt_docs).count(),
    }
    written = publish_model(ReceiptModel.from_raw(user_docs, brand_docs, receipt_docs), root, sinks.new_run_id())
    return _summary(
        spark,
        [(name, raw[name], written[name]) for name in MODEL_TABLES],
        "table_name string, raw_rows bigint, model_rows bigint",
    )


def load_json_lines_feeds(spark: SparkSession, paths: FeedPaths, root: str) -> DataFrame:
    """Build and publish the model from feeds in JSON Lines; returns how far each column is filled.

    Fields that the declared schemas don't name are found in a first pass over all files, those within receipt
    lines too. They become columns and count when duplicates are dropped. A malformed line fails the job
    before anything is committed. The result has (table_name, column_name, model_rows, filled).
    """
    model = ReceiptModel.from_raw(
        read_users(spark, paths.users, "json"), read_brands(spark, paths.brands, "json"), read_receipts(spark, paths.receipts, "json")
    )
    publish_model(model, root, sinks.new_run_id())
    parts = []
    for name, table in read_published_model(spark, root).tables().items():
        counts = [F.count(f"`{column}`").alias(column) for column in table.columns]
        # One row per table, turned into one per column.
        row = table.agg(F.count(F.lit(1)).alias("model rows"), *counts)
        filled = row.unpivot(["model rows"], [f"`{column}`" for column in table.columns], "column_name", "filled")
        parts.append(filled.select(F.lit(name).alias("table_name"), "column_name", F.col("model rows").alias("model_rows"), "filled"))
    return reduce(DataFrame.unionByName, parts)


BUSINESS_QUESTIONS = {
    "top_brands_latest_month": lambda m: business.top_brands_latest_month(m.receipts, m.items),
    "brand_rank_vs_prior_month": lambda m: business.brand_rank_vs_prior_month(m.receipts, m.items),
    "avg_spend_by_status": lambda m: business.avg_spend_by_status(m.receipts),
    "items_by_status": lambda m: business.items_by_status(m.receipts, m.items),
    "top_brand_spend_new_users": lambda m: business.top_brand_spend_new_users(
        m.users, m.receipts, m.items, m.brands
    ),
    "top_brand_transactions_new_users": lambda m: business.top_brand_transactions_new_users(
        m.users, m.receipts, m.items, m.brands
    ),
}

QUALITY_CHECKS = {
    "dq_test_brands": lambda m: checks.dq_test_brands(m.brands),
    "dq_missing_values": checks.dq_missing_values,
    "dq_duplicate_keys": checks.dq_duplicate_keys,
    "dq_receipts_without_user": lambda m: checks.dq_receipts_without_user(m.receipts, m.users),
    "dq_items_without_receipt": lambda m: checks.dq_items_without_receipt(m.items, m.receipts),
    "dq_purchase_after_scan": lambda m: checks.dq_purchase_after_scan(m.receipts),
    "dq_future_users": lambda m: checks.dq_future_users(m.users),
    "dq_large_receipts": lambda m: checks.dq_large_receipts(m.items),
    "dq_heavy_users": lambda m: checks.dq_heavy_users(m.receipts),
    "dq_unmatched_barcodes": lambda m: checks.dq_unmatched_barcodes(m.items, m.brands),
    "dq_barcode_many_names": lambda m: checks.dq_barcode_many_names(m.brands),
    "dq_name_many_barcodes": lambda m: checks.dq_name_many_barcodes(m.brands),
    "dq_barcode_many_descriptions": lambda m: checks.dq_barcode_many_descriptions(m.items),
}


def _run_and_publish(spark, feed_dir, job, queries, name_col, count_col, root=None) -> DataFrame:
    """Build and publish the model once, run each query on the published tables,
    publish each answer, and report the rows written per query."""
    root = root or f"{sinks.output_root(spark, job)}/{sinks.feed_scope(feed_dir)}"
    run_id = sinks.new_run_id()
    publish_model(ReceiptModel.from_dir(spark, feed_dir), f"{root}/model", run_id)
    model = read_published_model(spark, f"{root}/model")
    rows = [
        (name, sinks.publish(make(model), f"{root}/{name}", run_id))
        for name, make in queries.items()
    ]
    return _summary(spark, rows, f"{name_col} string, {count_col} bigint")


def business_report(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Answer the six stakeholder questions on one build of the model and publish each."""
    return _run_and_publish(spark, feed_dir, "business_report", BUSINESS_QUESTIONS, "question", "row_count", root)


def quality_report(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Run the thirteen audit checks on one build of the model and publish each's findings."""
    return _run_and_publish(spark, feed_dir, "quality_report", QUALITY_CHECKS, "check_name", "finding_rows", root)


def export_partitioned_receipts(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Publish the receipts model partitioned by scan month; rows per partition.

    The rebalance hint lets adaptive execution split the busiest months over
    several writers instead of one task per month.
    """
    root = root or f"{sinks.output_root(spark, 'receipts_by_month')}/{sinks.feed_scope(feed_dir)}"
    receipts = ReceiptModel.from_dir(spark, feed_dir).receipts
    staged = receipts.withColumn("scan_month", month_start("dateScanned")).hint(
        "rebalance", "scan_month"
    )
    sinks.publish(staged, root, sinks.new_run_id(), partition_by=["scan_month"])
    written = sinks.read_current(spark, root)
    return written.groupBy(F.col("scan_month").cast("date").alias("scan_month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def quarantine_reasons(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Every receipts-model row with the array of rules it breaks (empty when none).

    The users lookup is stored as distinct ids first, so it joins one row
    per user and the hot user is split by adaptive skew handling.
    """
    known = stored_lookup(users.select(F.col("id").alias("__uid")).distinct()).withColumn("__known", F.lit(True))
    flagged = receipts.join(known, F.col("userId") == F.col("__uid"), "left")
    rules = [
        ("missing_purchase_date", F.col("purchaseDate").isNull()),
        (
            "purchase_after_scan",
            F.coalesce(F.col("purchaseDate") > F.col("createdDate"), F.lit(False))
            | F.coalesce(F.col("purchaseDate") > F.col("dateScanned"), F.lit(False)),
        ),
        ("unknown_user", F.col("__known").isNull()),
        ("bad_total", F.col("totalSpent").isNull()),
        (
            "unknown_status",
            ~F.coalesce(F.col("rewardsReceiptStatus").isin(list(CANONICAL_STATUSES)), F.lit(False)),
        ),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    return flagged.withColumn("reasons", reasons).drop("__uid", "__known")


def quarantine_bad_receipts(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Split receipts into an accepted table and a quarantine of (id, reason) rows."""
    root = root or f"{sinks.output_root(spark, 'quarantine')}/{sinks.feed_scope(feed_dir)}"
    m = ReceiptModel.from_dir(spark, feed_dir)
    checked = quarantine_reasons(m.receipts, m.users)
    run_id = sinks.new_run_id()
    sinks.publish(checked, f"{root}/checked", run_id)
    checked = sinks.read_current(spark, f"{root}/checked")
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantine = checked.select("id", F.explode("reasons").alias("reason"))
    sinks.publish(accepted, f"{root}/accepted", run_id)
    sinks.publish(quarantine, f"{root}/quarantine", run_id)
    return sinks.read_current(spark, f"{root}/quarantine")


def publish_receipt_items_enriched(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Publish the enriched line table partitioned by scan month and return it."""
    root = root or f"{sinks.output_root(spark, 'receipt_items_enriched')}/{sinks.feed_scope(feed_dir)}"
    m = ReceiptModel.from_dir(spark, feed_dir)
    # Equal lines share their receipt id, so spread by it they are compared and joined where they are.
    items = dedup_rows(m.line_rows.repartition("receiptId"))
    enriched = receipt_items_enriched(items, m.receipts, m.brands, m.users)
    staged = enriched.withColumn("scan_month", month_start("dateScanned")).hint("rebalance", "scan_month")
    sinks.publish(staged, root, sinks.new_run_id(), partition_by=["scan_month"])
    return sinks.read_current(spark, root).drop("scan_month")


# Batch-by-batch loading ------------------------------------------------------

DAY_MS = 86_400_000


def arrival_windows(receipt_docs: DataFrame, batch_days: int) -> list[tuple[int | None, int]]:
    """(first millisecond, documents) of every window of ``batch_days`` by modifyDate.

    Windows come in order; documents without modifyDate form the last one, with None.
    """
    ms = F.col("modifyDate").getField("$date")
    first = (F.floor(ms / F.lit(batch_days * DAY_MS)) * batch_days * DAY_MS).cast("bigint")
    windows = receipt_docs.groupBy(first.alias("first")).agg(F.count(F.lit(1)).alias("docs"))
    return [(row["first"], row["docs"]) for row in windows.orderBy(F.asc_nulls_last("first")).collect()]


def receipts_loaded_before(batch_docs: DataFrame, loaded: DataFrame) -> DataFrame:
    """Hashes of the batch's receipt ids that are among the loaded receipts, as ``id_hash``.

    Few receipts come again, so the loaded lines of these can be found without moving all others.
    """
    ids = batch_docs.select(F.xxhash64(unwrap_oid("_id")).alias("id_hash"))
    known = loaded.select(F.xxhash64("id").alias("id_hash"))
    return broadcast_if_bounded(stored_lookup(known.join(ids, "id_hash", "left_semi").distinct()))


def load_receipt_batches(
    spark: SparkSession,
    receipt_docs: DataFrame,
    root: str,
    batch_days: int = 30,
    max_batches: int | None = None,
) -> DataFrame:
    """Append receipt batches in arrival order to the receipts and receiptItems tables.

    Each batch is ingested, de-duplicated against everything committed before
    (comparing every column with nulls equal), written to
    a fresh folder and then committed under its date window and document
    count. A restart skips a window only if it still holds as many documents
    as when it was committed, so documents that arrive late, or another batch size, add
    exactly the missing rows. ``max_batches`` stops after that many new batches.
    Returns the receipts table as committed so far.
    """
    receipts_dir, items_dir = f"{root}/receipts", f"{root}/receiptItems"
    receipt_schema = build_receipts(receipt_docs).schema
    item_schema = build_receipt_items(receipt_docs).schema
    done_receipts = sinks.committed_parts(spark, receipts_dir)
    done_items = sinks.committed_parts(spark, items_dir)
    ms, applied = F.col("modifyDate").getField("$date"), 0
    for first, count in arrival_windows(receipt_docs, batch_days):
        part = f"{'undated' if first is None else first}-{batch_days}d-{count}"
        if part in done_receipts and part in done_items:
            continue
        if max_batches is not None and applied >= max_batches:
            break
        # A plain range on the date reaches the scan, so a batch reads little besides its own rows.
        in_window = ms.isNull() if first is None else (ms >= first) & (ms < first + batch_days * DAY_MS)
        batch_docs = receipt_docs.where(in_window)
        again = receipts_loaded_before(batch_docs, sinks.read_parts(spark, receipts_dir, receipt_schema))
        # Receipts are committed first, so that those of all loaded lines are known even after a stop.
        if part not in done_receipts:
            # Equal receipts share their modifyDate, so only rows of the same window can be repeats.
            seen = sinks.read_parts(spark, receipts_dir, receipt_schema)
            if first is None:
                seen = seen.where(F.col("modifyDate").isNull())
            else:
                start, end = (epoch_millis_to_ntz(F.lit(x)) for x in (first, first + batch_days * DAY_MS))
                seen = seen.where((F.col("modifyDate") >= start) & (F.col("modifyDate") < end))
            sinks.append_part(rows_not_in(normalize_receipts(batch_docs), seen), receipts_dir, part)
        if part not in done_items:
            # Equal lines share their receipt id, so only lines of receipts that came before can be repeats.
            seen = sinks.read_parts(spark, items_dir, item_schema)
            seen = seen.join(again, F.xxhash64("receiptId") == F.col("id_hash"), "left_semi")
            sinks.append_part(rows_not_in(explode_receipt_items(batch_docs), seen), items_dir, part)
        applied += 1
    return sinks.read_parts(spark, receipts_dir, receipt_schema)


def resume_receipt_load(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    root = root or f"{sinks.output_root(spark, 'receipt_load')}/{sinks.feed_scope(feed_dir)}"
    docs = read_receipts(spark, FeedPaths.in_dir(feed_dir).receipts)
    return load_receipt_batches(spark, docs, root)


# Entry points over a folder holding user_docs, brand_docs and receipt_docs.


def run_build_receipt_model(spark, feed_dir):
    return build_receipt_model(spark, feed_dir)


def run_business_report(spark, feed_dir):
    return business_report(spark, feed_dir)


def run_quality_report(spark, feed_dir):
    return quality_report(spark, feed_dir)


def run_export_partitioned_receipts(spark, feed_dir):
    return export_partitioned_receipts(spark, feed_dir)


def run_quarantine_bad_receipts(spark, feed_dir):
    return quarantine_bad_receipts(spark, feed_dir)


def run_receipt_items_enriched(spark, feed_dir):
    return publish_receipt_items_enriched(spark, feed_dir)


def run_resume_receipt_load(spark, feed_dir):
    return resume_receipt_load(spark, feed_dir)

