"""The stakeholder questions about brands, spend and new users.

Each question is a function from model DataFrames to a result DataFrame, plus
a ``run_*`` entry point that builds the model from a feed folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions.columns import is_branded, month_start, parse_decimal, safe_ratio
from receiptlens.operators.joins import broadcast_if_bounded
from receiptlens.operators.model import ReceiptModel

ACCEPTED_REJECTED = {"FINISHED": "ACCEPTED", "REJECTED": "REJECTED"}
COHORT_AS_OF = "2021-02-28 00:00:00"
COHORT_MONTHS = 6


def branded_lines(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """(receiptId, brand_code, dateScanned) of every branded line joined to its receipt rows.

    A branded line has a brandCode that is not null and not the text ``None``.
    """
    lines = items.where(is_branded("brandCode")).select(
        "receiptId", F.col("brandCode").alias("brand_code")
    )
    heads = receipts.where(F.col("dateScanned").isNotNull()).select(
        F.col("id").alias("receiptId"), "dateScanned"
    )
    return lines.join(heads, "receiptId")


def monthly_brand_receipt_counts(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct receipts per brand code per scan month, over all months.

    Only distinct receipt ids are counted, so exact duplicate rows cannot
    change the answer: callers may pass receipts and lines before
    de-duplication (``ReceiptModel.rows_or_tables``).
    """
    return (
        branded_lines(receipts, items)
        .groupBy(month_start("dateScanned").alias("month"), "brand_code")
        .agg(F.count_distinct("receiptId").alias("receipt_count"))
    )


def in_latest_months(counts: DataFrame, back: int = 0) -> DataFrame:
    """Rows of ``counts`` in its latest month and the ``back`` calendar months before it.

    The latest month is a one-row aggregate of ``counts`` itself, exploded to
    the wanted months and broadcast (its size is fixed) into an equi-join on
    month. Because both sides read the same ``counts`` plan, Spark computes it
    once and reuses its shuffle output; a filter on a scalar subquery would
    instead be pushed into the scan and force a second full pass.
    Adds ``months_back`` (0 for the latest month).
    """
    counts = counts.where(F.col("month").isNotNull())
    # Taking the count along keeps both uses of ``counts`` equal plans, which Spark then runs once.
    latest = counts.agg(F.max(F.struct("month", "receipt_count"))["month"].alias("__latest"))
    wanted = latest.select(
        F.explode(
            F.array(*[F.struct(F.add_months("__latest", -i).alias("month"), F.lit(i).alias("months_back"))
                      for i in range(back + 1)])
        ).alias("w")
    ).select("w.month", "w.months_back")
    return counts.join(F.broadcast(wanted), "month")


def top_brands_latest_month(receipts: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The k brand codes on the most distinct receipts in the latest branded scan month.

    Ties are broken by brand code ascending, so the answer is deterministic.
    """
    latest = in_latest_months(monthly_brand_receipt_counts(receipts, items))
    return (
        latest.orderBy(F.desc("receipt_count"), F.asc_nulls_last("brand_code"))
        .limit(k)
        .select("brand_code", "receipt_count", "month")
    )


def rank_within(partition: str, measure: str) -> Column:
    """Competition rank (ties share, gaps follow) of ``measure`` descending."""
    w = Window.partitionBy(partition).orderBy(F.desc(measure))
    return F.rank().over(w).cast("bigint")


def brand_rank_vs_prior_month(receipts: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """Codes ranked k or better in the latest month, beside their rank a month earlier.

    The previous month is the calendar month before the latest, even if empty;
    ranks there are among all codes of that month.
    """
    two = in_latest_months(monthly_brand_receipt_counts(receipts, items), back=1)
    ranked = two.withColumn("rank", rank_within("month", "receipt_count"))
    recent = ranked.where((F.col("months_back") == 0) & (F.col("rank") <= k)).select(
        "brand_code",
        F.col("receipt_count").alias("recent_receipt_count"),
        F.col("rank").alias("recent_rank"),
    )
    prior = ranked.where(F.col("months_back") == 1).select(
        "brand_code",
        F.col("receipt_count").alias("previous_receipt_count"),
        F.col("rank").alias("previous_rank"),
    )
    return recent.join(prior, "brand_code", "left")


def status_label(labels: Mapping[str, str]) -> Column:
    status = F.col("rewardsReceiptStatus")
    expr = None
    for raw, label in labels.items():
        expr = (F.when(status == raw, F.lit(label)) if expr is None
                else expr.when(status == raw, F.lit(label)))
    return expr


def avg_spend_by_status(
    receipts: DataFrame, labels: Mapping[str, str] = ACCEPTED_REJECTED
) -> DataFrame:
    """Mean totalSpent per labelled status; the sum is exact decimal, the mean a double."""
    picked = receipts.where(F.col("rewardsReceiptStatus").isin(list(labels)))
    return picked.groupBy(status_label(labels).alias("rewards_receipt_status")).agg(
        safe_ratio(F.sum("totalSpent"), F.count("totalSpent")).alias("average_spend")
    )


def items_by_status(
    receipts: DataFrame, items: DataFrame, labels: Mapping[str, str] = ACCEPTED_REJECTED
) -> DataFrame:
    """Sum of line quantityPurchased per labelled status, over receipt-item row pairs.

    Lines are summed per receiptId before the join (same partitioning, so no
    extra shuffle); the join then carries one row per receipt instead of one
    per line.
    """
    per_receipt = items.groupBy("receiptId").agg(F.sum("quantityPurchased").alias("qty"))
    heads = receipts.where(F.col("rewardsReceiptStatus").isin(list(labels))).select(
        F.col("id").alias("receiptId"), status_label(labels).alias("rewards_receipt_status")
    )
    return (
        heads.join(per_receipt, "receiptId")
        .groupBy("rewards_receipt_status")
        .agg(F.sum("qty").alias("total_items_purchased"))
    )


def cohort_cutoff(as_of: str, months: int) -> Column:
    """``as_of`` minus whole calendar months, as timestamp_ntz."""
    return F.lit(as_of).cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.lit(months))


def cohort_brand_totals(
    users: DataFrame,
    receipts: DataFrame,
    items: DataFrame,
    brands: DataFrame,
    as_of: str = COHORT_AS_OF,
    months: int = COHORT_MONTHS,
) -> DataFrame:
    """Spend and line count per brand name on FINISHED receipts of recent users.

    Cohort users were created at or after ``as_of`` minus ``months``. Receipts
    enter through a semi join (each receipt row once), lines through an inner
    join, brands by equal barcode (each line once per matching brand row).
    Lines are summed per barcode first, so the hot barcodes collapse map-side
    and the brand join sees one row per barcode.
    """
    cohort = users.where(F.col("createdDate") >= cohort_cutoff(as_of, months)).select(
        F.col("id").alias("cohort_id")
    )
    finished = receipts.where(F.col("rewardsReceiptStatus") == "FINISHED").select(
        "id", "userId"
    )
    cohort_receipts = finished.join(
        cohort, F.col("userId") == F.col("cohort_id"), "left_semi"
    ).select(F.col("id").alias("receiptId"))
    lines = items.where(F.col("barcode").isNotNull()).select(
        "receiptId", "barcode", parse_decimal("finalPrice").alias("price")
    )
    per_barcode = (
        lines.join(cohort_receipts, "receiptId")
        .groupBy("barcode")
        .agg(F.sum("price").alias("spend"), F.count(F.lit(1)).alias("lines"))
    )
    catalog = broadcast_if_bounded(brands.select("barcode", F.col("name").alias("brand_name")))
    return (
        per_barcode.join(catalog, "barcode")
        .groupBy("brand_name")
        .agg(
            F.sum("spend").cast("double").alias("total_spend"),
            F.sum("lines").cast("bigint").alias("total_transactions"),
        )
    )


def top_brand_spend_new_users(
    users, receipts, items, brands, as_of: str = COHORT_AS_OF, months: int = COHORT_MONTHS, k: int = 1
) -> DataFrame:
    totals = cohort_brand_totals(users, receipts, items, brands, as_of, months)
    return (
        totals.orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("brand_name"))
        .limit(k)
        .select("brand_name", "total_spend")
    )


def top_brand_transactions_new_users(
    users, receipts, items, brands, as_of: str = COHORT_AS_OF, months: int = COHORT_MONTHS, k: int = 1
) -> DataFrame:
    totals = cohort_brand_totals(users, receipts, items, brands, as_of, months)
    return (
        totals.orderBy(F.desc_nulls_last("total_transactions"), F.asc_nulls_last("brand_name"))
        .limit(k)
        .select("brand_name", "total_transactions")
    )


def brand_spend_new_users_ranking(
    users, receipts, items, brands, as_of: str = COHORT_AS_OF, months: int = COHORT_MONTHS
) -> DataFrame:
    """Every brand name with its cohort spend and transactions and both ranks.

    The ranking window spans brand names only, a bounded catalog.
    """
    totals = cohort_brand_totals(users, receipts, items, brands, as_of, months)
    by_spend = Window.orderBy(F.desc_nulls_last("total_spend"))
    by_lines = Window.orderBy(F.desc_nulls_last("total_transactions"))
    return totals.select(
        "brand_name",
        "total_spend",
        "total_transactions",
        F.rank().over(by_spend).cast("bigint").alias("spend_rank"),
        F.rank().over(by_lines).cast("bigint").alias("transaction_rank"),
    )


# Entry points over a folder holding user_docs, brand_docs and receipt_docs.


def run_monthly_brand_receipt_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return monthly_brand_receipt_counts(*ReceiptModel.from_dir(spark, feed_dir).rows_or_tables())


def run_top_brands_latest_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return top_brands_latest_month(*ReceiptModel.from_dir(spark, feed_dir).rows_or_tables())


def run_brand_rank_vs_prior_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    return brand_rank_vs_prior_month(*ReceiptModel.from_dir(spark, feed_dir).rows_or_tables())


def run_avg_spend_by_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    return avg_spend_by_status(ReceiptModel.from_dir(spark, feed_dir).receipts)


def run_items_by_status(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    return items_by_status(m.receipts, m.items)


def run_top_brand_spend_new_users(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    return top_brand_spend_new_users(m.users, m.receipts, m.items, m.brands)


def run_top_brand_transactions_new_users(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    return top_brand_transactions_new_users(m.users, m.receipts, m.items, m.brands)


def run_brand_spend_new_users_ranking(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    return brand_spend_new_users_ranking(m.users, m.receipts, m.items, m.brands)
