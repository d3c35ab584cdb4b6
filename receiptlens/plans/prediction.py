"""Predicting receipt rejection from what is known when a receipt is scanned.

Examples are current receipt versions whose status is exactly FINISHED
(label 0) or REJECTED (label 1). Features use only scan-time facts: the
receipt header (amount, reported item count, purchase and scan times), its
lines (count, prices, brand matches), the user profile and the user's scan
activity around the scan. Nothing from processing (status, finish or award
times, points, modification time) enters a feature.

Training and scoring are Spark ML: a gradient-boosted tree pipeline fitted on
the training ids only, saved to the shared output folder, then applied to the
held-out ids. Every feature is a per-receipt column computed with joins and
aggregations keyed by receipt or (user, time slot), so the hot user is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import parse_decimal
from receiptlens.operators.joins import stored_lookup
from receiptlens.operators.model import ReceiptModel
from receiptlens.operators.sessions import sliding_window_peaks
from receiptlens.operators.versions import latest_receipt_versions
from receiptlens.plans.attribution import line_match_types
from receiptlens.sources import sinks

TEST_SUFFIXES = ("c", "d", "e", "f")

FEATURES = (
    "total_spent",
    "total_missing",
    "item_count",
    "item_count_missing",
    "lines",
    "lines_missing",
    "line_total",
    "total_minus_lines",
    "price_missing_share",
    "unmatched_share",
    "brand_code_share",
    "quantity_sum",
    "purchase_missing",
    "purchase_lag_hours",
    "purchase_after_scan",
    "scan_hour",
    "scan_dow",
    "create_scan_gap_s",
    "user_known",
    "user_age_days",
    "user_signup_code",
    "user_active",
    "scans_same_hour",
)


def is_test_id(id_col: str = "id") -> Column:
    """Held-out ids: those whose last hex character is c, d, e or f."""
    return F.lower(F.substring(F.col(id_col), -1, 1)).isin(*TEST_SUFFIXES)


def labelled_receipts(receipts: DataFrame) -> DataFrame:
    current = latest_receipt_versions(receipts)
    return current.where(F.col("rewardsReceiptStatus").isin("FINISHED", "REJECTED")).withColumn(
        "label", (F.col("rewardsReceiptStatus") == "REJECTED").cast("int")
    )


def scans_in_hour_before(receipts: DataFrame) -> DataFrame:
    """(id, scans_same_hour): the user's scans in the hour up to each scan, itself included.

    All receipts count whatever became of them, and none that was scanned later.
    """
    first = F.min(F.struct("dateScanned", "userId")).alias("scan")
    scans = receipts.where("userId is not null and dateScanned is not null").groupBy("id").agg(first)
    # The window helper looks ahead, so time runs backwards here.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    mirrored = (epoch - (F.col("scan.dateScanned") - epoch)).alias("mirrored")
    peaks = sliding_window_peaks(scans.select("id", "scan.userId", mirrored), "userId", "mirrored", 60)
    return peaks.select("id", F.col("in_window").alias("scans_same_hour"))


def scan_time_features(
    examples: DataFrame, receipts: DataFrame, items: DataFrame, brands: DataFrame, users: DataFrame
) -> DataFrame:
    """One row per example receipt: id, label and the scan-time feature columns."""
    typed = line_match_types(items, brands).withColumn("price", parse_decimal("finalPrice").cast("double"))
    per_receipt = typed.groupBy("receiptId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price").alias("line_total"),
        F.avg(F.col("price").isNull().cast("double")).alias("price_missing_share"),
        F.avg((F.col("match_type") == "none").cast("double")).alias("unmatched_share"),
        F.avg((F.col("match_type") == "brand_code").cast("double")).alias("brand_code_share"),
        F.sum("quantityPurchased").alias("quantity_sum"),
    )
    per_user = users.groupBy("id").agg(
        F.min("createdDate").alias("user_created"),
        F.max(F.col("active").cast("int")).alias("user_active"),
        F.max(
            F.when(F.col("signUpSource") == "Email", 1)
            .when(F.col("signUpSource") == "Google", 2)
            .when(F.col("signUpSource") == "Apple", 3)
            .otherwise(0)
        ).alias("user_signup_code"),
    ).withColumnRenamed("id", "userId")
    profile = stored_lookup(per_user)
    activity = scans_in_hour_before(receipts)
    base = (
        examples.join(per_receipt, examples["id"] == per_receipt["receiptId"], "left")
        .drop("receiptId")
        .join(profile, "userId", "left")
        .join(activity, "id", "left")
    )
    total = F.col("totalSpent").cast("double")
    return base.select(
        "id",
        "label",
        F.coalesce(total, F.lit(-1.0)).alias("total_spent"),
        total.isNull().cast("double").alias("total_missing"),
        F.coalesce(F.col("purchasedItemCount").cast("double"), F.lit(-1.0)).alias("item_count"),
        F.col("purchasedItemCount").isNull().cast("double").alias("item_count_missing"),
        F.coalesce(F.col("lines").cast("double"), F.lit(0.0)).alias("lines"),
        F.col("price_missing_share").isNull().cast("double").alias("lines_missing"),
        F.coalesce("line_total", F.lit(-1.0)).alias("line_total"),
        F.coalesce(total - F.col("line_total"), F.lit(0.0)).alias("total_minus_lines"),
        F.coalesce("price_missing_share", F.lit(-1.0)).alias("price_missing_share"),
        F.coalesce("unmatched_share", F.lit(-1.0)).alias("unmatched_share"),
        F.coalesce("brand_code_share", F.lit(-1.0)).alias("brand_code_share"),
        F.coalesce("quantity_sum", F.lit(-1.0)).alias("quantity_sum"),
        F.col("purchaseDate").isNull().cast("double").alias("purchase_missing"),
        F.coalesce(
            F.timestamp_diff("HOUR", F.col("purchaseDate"), F.col("dateScanned")).cast("double"), F.lit(0.0)
        ).alias("purchase_lag_hours"),
        F.coalesce((F.col("purchaseDate") > F.col("dateScanned")).cast("double"), F.lit(0.0)).alias(
            "purchase_after_scan"
        ),
        F.coalesce(F.hour("dateScanned").cast("double"), F.lit(-1.0)).alias("scan_hour"),
        F.coalesce(F.dayofweek("dateScanned").cast("double"), F.lit(-1.0)).alias("scan_dow"),
        F.coalesce(
            F.timestamp_diff("SECOND", F.col("createdDate"), F.col("dateScanned")).cast("double"), F.lit(0.0)
        ).alias("create_scan_gap_s"),
        F.col("user_created").isNotNull().cast("double").alias("user_known"),
        F.coalesce(
            F.timestamp_diff("DAY", F.col("user_created"), F.col("dateScanned")).cast("double"), F.lit(-1.0)
        ).alias("user_age_days"),
        F.coalesce(F.col("user_signup_code").cast("double"), F.lit(-1.0)).alias("user_signup_code"),
        F.coalesce(F.col("user_active").cast("double"), F.lit(-1.0)).alias("user_active"),
        F.coalesce(F.col("scans_same_hour").cast("double"), F.lit(0.0)).alias("scans_same_hour"),
    )


def rejection_pipeline(seed: int = 7) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def train_rejection_model(features: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """Fit on the training ids only; save the fitted pipeline when ``model_dir`` is given."""
    train = features.where(~is_test_id())
    model = rejection_pipeline().fit(train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return model


def score_receipts(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "id",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("p_rejected"),
    )


def receipt_rejection_model(
    m: ReceiptModel, model_dir: str | None = None
) -> DataFrame:
    """Held-out receipts with their label and predicted rejection probability."""
    # One version counts per id, so exact duplicates of receipts needn't be dropped first.
    receipts = m.rows_or_tables()[0]
    features = scan_time_features(labelled_receipts(receipts), receipts, m.items, m.brands, m.users).checkpoint()
    model = train_rejection_model(features, model_dir)
    return score_receipts(model, features.where(is_test_id()))


def run_receipt_rejection_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    model_dir = f"{sinks.output_root(spark, 'receipt_rejection_model')}/{sinks.feed_scope(feed_dir)}/{sinks.new_run_id()}"
    return receipt_rejection_model(ReceiptModel.from_dir(spark, feed_dir), model_dir)
