"""Market-basket questions over the brand codes on receipts.

A basket is the set of branded codes (brandCode not null and not the text
``None``, compared exactly) on one receipt id, across all of its versions.
Pairs are formed inside a basket, whose size is bounded by the lines one
receipt can carry, never inside a group that grows with the data; per-code
counts are map-side combined before they shuffle.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import is_branded
from receiptlens.operators.model import ReceiptModel

MIN_SUPPORT = 0.005


def basket_codes(items: DataFrame) -> DataFrame:
    """Distinct (receiptId, code) pairs of branded lines."""
    return (
        items.where(is_branded("brandCode") & F.col("receiptId").isNotNull())
        .select("receiptId", F.col("brandCode").alias("code"))
        .distinct()
    )


def brand_pair_cooccurrence(items: DataFrame) -> DataFrame:
    """Per unordered pair of codes sharing a receipt: joint and single receipt counts and lift.

    lift = receipts * R / (receipts_a * receipts_b), R the receipts with any branded line.
    """
    pairs_in = basket_codes(items).checkpoint()
    total = pairs_in.select(F.count_distinct("receiptId")).first()[0]
    per_code = pairs_in.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    a = pairs_in.select("receiptId", F.col("code").alias("code_a"))
    b = pairs_in.select("receiptId", F.col("code").alias("code_b"))
    joint = (
        a.join(b, "receiptId")
        .where(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    out = joint.join(
        per_code.select(F.col("code").alias("code_a"), F.col("n").alias("receipts_a")), "code_a"
    ).join(per_code.select(F.col("code").alias("code_b"), F.col("n").alias("receipts_b")), "code_b")
    return out.select(
        "code_a",
        "code_b",
        F.col("receipts").cast("bigint").alias("receipts"),
        F.col("receipts_a").cast("bigint").alias("receipts_a"),
        F.col("receipts_b").cast("bigint").alias("receipts_b"),
        (
            F.col("receipts").cast("double")
            * F.lit(float(total))
            / (F.col("receipts_a").cast("double") * F.col("receipts_b").cast("double"))
        ).alias("lift"),
    )


def frequent_brand_sets(items: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every code set contained in at least ``min_support`` of the non-empty baskets.

    Spark ML's FP-growth (parallel FP-growth: the item ranking is computed
    once, then conditional trees are grown per item group on the executors)
    finds all sets with at least ceil(min_support * baskets) baskets, which is
    "at least min_support * baskets" for whole counts.
    """
    baskets = basket_codes(items).groupBy("receiptId").agg(F.collect_set("code").alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("codes"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("receipts"),
    )


def _model(spark: SparkSession, feed_dir: str) -> ReceiptModel:
    return ReceiptModel.from_dir(spark, feed_dir)


def run_brand_pair_cooccurrence(spark, feed_dir):
    return brand_pair_cooccurrence(_model(spark, feed_dir).items)


def run_frequent_brand_sets(spark, feed_dir):
    return frequent_brand_sets(_model(spark, feed_dir).items)
