"""Data-quality audits of the receipts model and the raw feeds.

Every check only reports: it returns the violating rows (or counts) as a
DataFrame and leaves the tables untouched. Thresholds and patterns are
parameters with the defaults the audit uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import (
    CANONICAL_STATUSES,
    PLAIN_NUMBER_PATTERN,
    ean_check_digit_ok,
    parse_decimal,
    strip_ws,
    unwrap_oid,
)
from receiptlens.operators.joins import broadcast_if_bounded, null_safe_join
from receiptlens.operators import quality as Q
from receiptlens.operators.model import ReceiptModel
from receiptlens.operators.normalize import dedup_rows
from receiptlens.operators.ranking import cumulative_counts, quantile_position, value_at_position
from receiptlens.sources.feeds import FeedPaths, read_brands, read_receipts, read_users

# The thirteen audit checks -------------------------------------------------


def dq_test_brands(brands: DataFrame, pattern: str = "test") -> DataFrame:
    return Q.pattern_count(brands, "name", pattern, "test_record_count")


def dq_missing_values(m: ReceiptModel) -> DataFrame:
    return Q.null_counts(
        [
            ("users", m.users, ["id", "createdDate"]),
            ("brands", m.brands, ["id"]),
            ("receipts", m.receipts, ["id"]),
            ("receiptItems", m.items, ["barcode"]),
        ]
    )


def dq_duplicate_keys(m: ReceiptModel) -> DataFrame:
    return Q.duplicate_keys(
        [
            ("users", m.users, "id"),
            ("brands", m.brands, "id"),
            ("receipts", m.receipts, "id"),
            ("receiptItems", m.items, "receiptId"),
        ]
    )


def dq_receipts_without_user(receipts: DataFrame, users: DataFrame) -> DataFrame:
    return Q.orphans(receipts, "userId", users, "id", ["id", "userId"])


def dq_items_without_receipt(items: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines whose receiptId no receipt has; equal lines count once.

    The ids alone show which are missing, so whole lines are only compared where there is something to report.
    """
    ids = items.select("receiptId", F.lit(False).alias("known")).union(receipts.select("id", F.lit(True)))
    found = ids.groupBy("receiptId").agg(F.max("known").alias("known"))
    missing = found.where("receiptId is null or not known").select("receiptId").checkpoint()
    lines = null_safe_join(items, broadcast_if_bounded(missing), ["receiptId"], "left_semi")
    return dedup_rows(lines).select("receiptId")


def dq_purchase_after_scan(receipts: DataFrame) -> DataFrame:
    return Q.later_than_any(
        receipts,
        "purchaseDate",
        ["createdDate", "dateScanned"],
        ["id", "purchaseDate", "createdDate", "dateScanned"],
    )


def dq_future_users(users: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Users created after midnight of ``as_of`` (default: the run's current date)."""
    day = F.current_date() if as_of is None else as_of
    return Q.after_day(users, "createdDate", day, ["id", "createdDate"])


def dq_large_receipts(items: DataFrame, threshold: int = 100) -> DataFrame:
    return Q.large_groups(items, "receiptId", threshold, "item_count")


def dq_heavy_users(receipts: DataFrame, threshold: int = 500) -> DataFrame:
    return Q.large_groups(receipts, "userId", threshold, "transaction_count")


def dq_unmatched_barcodes(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Distinct line barcodes matching no brand barcode; lines before de-duplication give the same set."""
    return Q.unmatched_values(items, "barcode", brands, "barcode")


def dq_barcode_many_names(brands: DataFrame) -> DataFrame:
    return Q.one_to_many(brands, "barcode", "name", "brand_name_count")


def dq_name_many_barcodes(brands: DataFrame) -> DataFrame:
    return Q.one_to_many(brands, "name", "barcode", "barcode_count")


def dq_barcode_many_descriptions(items: DataFrame) -> DataFrame:
    """Line barcodes with several distinct descriptions; lines before de-duplication give the same counts."""
    return Q.one_to_many(items, "barcode", "description", "description_count")


# Further audits ------------------------------------------------------------


def dq_login_before_signup(users: DataFrame) -> DataFrame:
    return users.where(F.col("lastLogin") < F.col("createdDate")).select(
        "id", "createdDate", "lastLogin"
    )


def dq_missing_purchase_date(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(F.col("rewardsReceiptStatus").alias("rewards_receipt_status")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("purchaseDate").isNull()).alias("missing_purchase_date"),
    )


def dq_status_values(receipts: DataFrame) -> DataFrame:
    status = F.col("rewards_receipt_status")
    cleaned = F.upper(strip_ws(status))
    statuses = list(CANONICAL_STATUSES)
    counts = receipts.groupBy(F.col("rewardsReceiptStatus").alias("rewards_receipt_status")).agg(
        F.count(F.lit(1)).alias("receipts")
    )
    return counts.select(
        "rewards_receipt_status",
        "receipts",
        F.coalesce(status.isin(statuses), F.lit(False)).alias("canonical"),
        F.when(cleaned.isin(statuses), cleaned).alias("canonical_form"),
    )


def _folded(c: str) -> Column:
    return F.lower(strip_ws(c))


def dq_brand_code_mismatch(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Item lines whose brand code disagrees with the brand their barcode points to.

    Item rows are counted per (barcode, code) before the join, so the hot
    barcodes shrink map-side; brand codes are taken once per barcode.
    """
    code = F.col("brandCode")
    item_codes = (
        items.where(
            F.col("barcode").isNotNull() & code.isNotNull() & (code != "") & (code != "None")
        )
        .groupBy("barcode", code.alias("item_brand_code"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    brand_codes = (
        brands.where(F.col("barcode").isNotNull() & code.isNotNull())
        .select("barcode", code.alias("brand_brand_code"))
        .distinct()
    )
    return item_codes.join(brand_codes, "barcode").where(
        _folded("item_brand_code") != _folded("brand_brand_code")
    ).select("barcode", "item_brand_code", "brand_brand_code", "lines")


def dq_date_sequence(receipts: DataFrame) -> DataFrame:
    """(id, rule) for each receipt id breaking a timestamp-order rule in any row."""
    rules = [
        ("scan_before_create",
         F.col("dateScanned") < F.col("createdDate") - F.expr("INTERVAL 5 MINUTES")),
        ("finish_before_scan", F.col("finishedDate") < F.col("dateScanned")),
        ("award_before_finish", F.col("pointsAwardedDate") < F.col("finishedDate")),
        ("modify_before_scan", F.col("modifyDate") < F.col("dateScanned")),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return (
        receipts.select("id", F.explode(broken).alias("rule"))
        .distinct()
    )


def dq_invalid_barcodes(items: DataFrame, brands: DataFrame) -> DataFrame:
    """Barcodes that are not 12- or 13-digit codes with a correct GS1 check digit."""
    def classify(df: DataFrame, source: str) -> DataFrame:
        codes = df.where(F.col("barcode").isNotNull()).select("barcode").distinct()
        bc = F.col("barcode")
        problem = (
            F.when(~bc.rlike("^[0-9]+$"), F.lit("not_digits"))
            .when(~F.length(bc).isin(12, 13), F.lit("bad_length"))
            .when(~ean_check_digit_ok(bc), F.lit("bad_check_digit"))
        )
        return codes.select(F.lit(source).alias("source"), "barcode", problem.alias("problem"))

    both = classify(brands, "brands").unionByName(classify(items, "items"))
    return both.where(F.col("problem").isNotNull())


def _line_prices_total(lines: Column) -> Column:
    """Exact sum of the parseable finalPrice values of a line list; null if none."""
    prices = F.filter(
        F.transform(lines, lambda x: parse_decimal(x.getField("finalPrice"))),
        lambda p: p.isNotNull(),
    )
    total = F.aggregate(prices, F.lit(0).cast("decimal(38,2)"), lambda acc, p: acc + p)
    return F.when(F.size(prices) > 0, total.cast("decimal(18,2)"))


def dq_total_mismatch(receipt_docs: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Receipt documents whose stated total differs from the sum of their line prices."""
    docs = receipt_docs.select(
        unwrap_oid("_id").alias("id"), "totalSpent", "rewardsReceiptItemList"
    ).distinct()
    priced = docs.select(
        "id",
        parse_decimal("totalSpent").alias("total_spent"),
        _line_prices_total(F.col("rewardsReceiptItemList")).alias("line_total"),
    )
    return priced.where(
        F.col("total_spent").isNotNull()
        & F.col("line_total").isNotNull()
        & (F.abs(F.col("total_spent") - F.col("line_total")) > F.lit(tolerance))
    ).select(
        "id",
        "total_spent",
        "line_total",
        (F.col("total_spent") - F.col("line_total")).cast("decimal(18,2)").alias("difference"),
    )


def dq_item_count_mismatch(receipt_docs: DataFrame) -> DataFrame:
    """Receipt documents whose reported item count differs from their delivered lines."""
    lines = F.col("rewardsReceiptItemList")
    docs = receipt_docs.where(F.col("purchasedItemCount").isNotNull()).select(
        unwrap_oid("_id").alias("id"),
        F.col("purchasedItemCount").alias("purchased_item_count"),
        F.when(lines.isNull(), F.lit(0)).otherwise(F.size(lines)).cast("bigint").alias("line_count"),
    )
    return docs.where(F.col("purchased_item_count") != F.col("line_count")).distinct()


def dq_unparseable_amounts(receipt_docs: DataFrame) -> DataFrame:
    """(field, value, occurrences) of money text that is not a plain number.

    Counted over raw documents and lines, re-deliveries included; values are
    counted map-side before the shuffle.
    """
    lines = receipt_docs.select(F.explode("rewardsReceiptItemList").alias("line"))
    values = receipt_docs.select(F.lit("totalSpent").alias("field"), F.col("totalSpent").alias("value"))
    values = values.unionByName(
        lines.select(F.lit("finalPrice").alias("field"), F.col("line.finalPrice").alias("value"))
    ).unionByName(
        lines.select(F.lit("itemPrice").alias("field"), F.col("line.itemPrice").alias("value"))
    )
    bad = values.where(F.col("value").isNotNull() & ~strip_ws("value").rlike(PLAIN_NUMBER_PATTERN))
    return bad.groupBy("field", "value").agg(F.count(F.lit(1)).alias("occurrences"))


def dq_raw_duplicate_documents(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed: documents, distinct documents, repeats and conflicting ids.

    One scan per feed: documents are grouped on every field (nested lists
    included) with their multiplicity, then per id.
    """
    parts = []
    for feed, df in feeds.items():
        cols = [F.col(f"`{c}`") for c in df.columns]
        docs = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
        per_id = docs.groupBy(unwrap_oid("_id").alias("__id")).agg(
            F.sum("__copies").alias("__raw"), F.count(F.lit(1)).alias("__versions")
        )
        parts.append(
            per_id.agg(
                F.coalesce(F.sum("__raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
                F.coalesce(F.sum("__versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("__versions") > 1).alias("conflicting_ids"),
            ).select(
                F.lit(feed).alias("feed"),
                "raw_rows",
                "distinct_rows",
                (F.col("raw_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "conflicting_ids",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Entry points over a folder holding user_docs, brand_docs and receipt_docs.


def _model(spark: SparkSession, feed_dir: str) -> ReceiptModel:
    return ReceiptModel.from_dir(spark, feed_dir)


def run_dq_test_brands(spark, feed_dir):
    return dq_test_brands(_model(spark, feed_dir).brands)


def run_dq_missing_values(spark, feed_dir):
    return dq_missing_values(_model(spark, feed_dir))


def run_dq_duplicate_keys(spark, feed_dir):
    return dq_duplicate_keys(_model(spark, feed_dir))


def run_dq_receipts_without_user(spark, feed_dir):
    m = _model(spark, feed_dir)
    return dq_receipts_without_user(m.receipts, m.users)


def run_dq_items_without_receipt(spark, feed_dir):
    receipts, lines = _model(spark, feed_dir).rows_or_tables()
    return dq_items_without_receipt(lines, receipts)


def run_dq_purchase_after_scan(spark, feed_dir):
    return dq_purchase_after_scan(_model(spark, feed_dir).receipts)


def run_dq_future_users(spark, feed_dir):
    return dq_future_users(_model(spark, feed_dir).users)


def run_dq_large_receipts(spark, feed_dir):
    return dq_large_receipts(_model(spark, feed_dir).items)


def run_dq_heavy_users(spark, feed_dir):
    return dq_heavy_users(_model(spark, feed_dir).receipts)


def run_dq_unmatched_barcodes(spark, feed_dir):
    m = _model(spark, feed_dir)
    return dq_unmatched_barcodes(m.rows_or_tables()[1], m.brands)


def run_dq_barcode_many_names(spark, feed_dir):
    return dq_barcode_many_names(_model(spark, feed_dir).brands)


def run_dq_name_many_barcodes(spark, feed_dir):
    return dq_name_many_barcodes(_model(spark, feed_dir).brands)


def run_dq_barcode_many_descriptions(spark, feed_dir):
    return dq_barcode_many_descriptions(_model(spark, feed_dir).rows_or_tables()[1])


def run_dq_login_before_signup(spark, feed_dir):
    return dq_login_before_signup(_model(spark, feed_dir).users)


def run_dq_missing_purchase_date(spark, feed_dir):
    return dq_missing_purchase_date(_model(spark, feed_dir).receipts)


def run_dq_status_values(spark, feed_dir):
    return dq_status_values(_model(spark, feed_dir).receipts)


def run_dq_brand_code_mismatch(spark, feed_dir):
    m = _model(spark, feed_dir)
    return dq_brand_code_mismatch(m.items, m.brands)


def run_dq_date_sequence(spark, feed_dir):
    return dq_date_sequence(_model(spark, feed_dir).receipts)


def run_dq_invalid_barcodes(spark, feed_dir):
    m = _model(spark, feed_dir)
    return dq_invalid_barcodes(m.items, m.brands)


def run_dq_total_mismatch(spark, feed_dir):
    return dq_total_mismatch(read_receipts(spark, FeedPaths.in_dir(feed_dir).receipts))


def run_dq_item_count_mismatch(spark, feed_dir):
    return dq_item_count_mismatch(read_receipts(spark, FeedPaths.in_dir(feed_dir).receipts))


def run_dq_unparseable_amounts(spark, feed_dir):
    return dq_unparseable_amounts(read_receipts(spark, FeedPaths.in_dir(feed_dir).receipts))


def run_dq_raw_duplicate_documents(spark, feed_dir):
    p = FeedPaths.in_dir(feed_dir)
    return dq_raw_duplicate_documents(
        {
            "users": read_users(spark, p.users),
            "brands": read_brands(spark, p.brands),
            "receipts": read_receipts(spark, p.receipts),
        }
    )



def dq_spend_outliers(receipts: DataFrame, k: float = 5.0) -> DataFrame:
    """Receipts whose total deviates from their status's lower median by more than k MADs.

    Medians come from exact cumulative counts over distinct values, so a large
    status is never sorted or buffered in one task. Receipts without a status
    are judged among themselves, and a deviation of exactly k MADs is no outlier.
    """
    rows = receipts.where(F.col("totalSpent").isNotNull()).select(
        "id", F.col("rewardsReceiptStatus").alias("status"), F.col("totalSpent").alias("total_spent")
    ).distinct()
    half = quantile_position(0.5)
    ranked = cumulative_counts(rows, ["status"], "total_spent")
    median = value_at_position(ranked, ["status"], half, "median_spent").drop("group_n")
    dev = null_safe_join(rows, median, ["status"], "left").withColumn(
        "deviation", F.abs(F.col("total_spent") - F.col("median_spent"))
    )
    mad = value_at_position(
        cumulative_counts(dev.select("status", "deviation"), ["status"], "deviation"),
        ["status"], half, "mad",
    ).drop("group_n")
    scored = null_safe_join(dev, mad, ["status"], "left")
    return scored.where(
        (F.col("mad") > 0) & (F.col("deviation") > F.lit(str(k)).cast("decimal(9,3)") * F.col("mad"))
    ).select(
        "id",
        F.col("status").alias("rewards_receipt_status"),
        "total_spent",
        F.col("median_spent").cast("decimal(18,2)").alias("median_spent"),
        F.col("mad").cast("decimal(18,2)").alias("mad"),
    )


def run_dq_spend_outliers(spark, feed_dir):
    return dq_spend_outliers(_model(spark, feed_dir).receipts)
