"""Catalog hygiene on the brand table: tangled barcode/name mappings and near-duplicate names.

The brand catalog is a bounded dimension (it stops growing once every product
is listed), so these jobs iterate over it freely; they still run as Spark
joins and aggregations, with no step gathering the catalog into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import strip_ws
from receiptlens.operators.graph import connected_components
from receiptlens.operators.model import ReceiptModel
from receiptlens.operators.similarity import char_trigrams, jaccard_self_join

NAME_SIMILARITY = 0.8


def barcode_name_components(brands: DataFrame) -> DataFrame:
    """Connected components of the barcode-name graph, one row per barcode.

    The component is named by its smallest barcode; barcodes and names count
    the distinct members of each kind.
    """
    links = (
        brands.where(F.col("barcode").isNotNull() & F.col("name").isNotNull())
        .select(F.col("barcode"), F.col("name"))
        .distinct()
    )
    edges = links.select(
        F.concat(F.lit("b:"), "barcode").alias("src"), F.concat(F.lit("n:"), "name").alias("dst")
    )
    # "b:" sorts before "n:", so the smallest node of a component is its smallest barcode.
    labels = connected_components(edges).withColumn("component", F.expr("substring(component, 3)"))
    members = labels.select(
        F.substring("node", 1, 1).alias("kind"), F.expr("substring(node, 3)").alias("value"), "component"
    )
    sizes = members.groupBy("component").agg(
        F.count_if(F.col("kind") == "b").cast("bigint").alias("barcodes"),
        F.count_if(F.col("kind") == "n").cast("bigint").alias("names"),
    )
    return (
        members.where(F.col("kind") == "b")
        .select(F.col("value").alias("barcode"), "component")
        .join(sizes, "component")
        .select("barcode", "component", "barcodes", "names")
    )


def fuzzy_brand_name_pairs(brands: DataFrame, threshold: float = NAME_SIMILARITY) -> DataFrame:
    """Pairs of distinct names whose lower-cased trigram sets have Jaccard index >= threshold.

    Exact: prefix filtering proves no qualifying pair is skipped, and every
    returned similarity is computed from the full trigram sets.
    """
    names = brands.where(F.col("name").isNotNull()).select("name").distinct()
    sets = names.select("name", char_trigrams(F.lower(strip_ws("name"))).alias("grams"))
    pairs = jaccard_self_join(sets, "name", "grams", threshold)
    return pairs.select(
        F.col("key_a").alias("name_a"), F.col("key_b").alias("name_b"), F.col("similarity").cast("double")
    )


def _model(spark: SparkSession, feed_dir: str) -> ReceiptModel:
    return ReceiptModel.from_dir(spark, feed_dir)


def run_barcode_name_components(spark, feed_dir):
    return barcode_name_components(_model(spark, feed_dir).brands)


def run_fuzzy_brand_name_pairs(spark, feed_dir):
    return fuzzy_brand_name_pairs(_model(spark, feed_dir).brands)
