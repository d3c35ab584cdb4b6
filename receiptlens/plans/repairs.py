"""Repairs of the model and findings that lead to them.

Stand-in parents make every reference of the model resolve, so that later joins lose no receipt or line.
Repeated paper receipts are submissions of the same receipt under several ids, which no comparison
of ids or whole rows can find. The quality trend tells whether deliveries get better or worse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions.columns import month_start, parse_decimal, strip_ws, unwrap_date, unwrap_oid
from receiptlens.operators.joins import stored_lookup
from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.jobs import quarantine_reasons
from receiptlens.sources import sinks
from receiptlens.sources.feeds import FeedPaths, read_receipts

RULES = ("missing_purchase_date", "purchase_after_scan", "unknown_user", "bad_total", "unknown_status")


# Stand-in parents -------------------------------------------------------------


def missing_parents(children: DataFrame, child_key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """(key_value, children) of every key that children refer to and no parent has.

    Children are counted per key first, so a key that many of them share costs the join one row.
    """
    keys = children.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("key_value"))
    known = parents.select(F.col(parent_key).alias("key_value"))
    return keys.agg(F.count(F.lit(1)).alias("children")).join(known, "key_value", "left_anti")


def with_stand_ins(parents: DataFrame, parent_key: str, missing: DataFrame) -> DataFrame:
    """The parents and a row for each missing one that holds only its key; ``inferred`` marks these.

    Rows that are marked already keep their mark, so completing a completed table changes nothing.
    """
    marked = parents if "inferred" in parents.columns else parents.withColumn("inferred", F.lit(False))
    stand_ins = missing.select(F.col("key_value").alias(parent_key), F.lit(True).alias("inferred"))
    return marked.unionByName(stand_ins, allowMissingColumns=True)


def stand_in_parents(m: ReceiptModel) -> DataFrame:
    """(table_name, key_value, children) of every user and brand the model refers to but lacks."""
    users = missing_parents(m.receipts, "userId", m.users, "id")
    brands = missing_parents(m.items, "barcode", m.brands, "barcode")
    return users.select(F.lit("users").alias("table_name"), "*").unionByName(
        brands.select(F.lit("brands").alias("table_name"), "*")
    )


def complete_missing_parents(m: ReceiptModel, root: str) -> DataFrame:
    """Publish users and brands completed with stand-ins under ``root``; returns the stand-ins."""
    spark, run_id = m.users.sparkSession, sinks.new_run_id()
    sinks.publish(stand_in_parents(m), f"{root}/stand_ins", run_id)
    found = sinks.read_current(spark, f"{root}/stand_ins")
    for name, parents, key in (("users", m.users, "id"), ("brands", m.brands, "barcode")):
        missing = found.where(F.col("table_name") == name)
        sinks.publish(with_stand_ins(parents, key, missing), f"{root}/{name}", run_id)
    return found


# Paper receipts submitted more than once ---------------------------------------


def line_content(lines: Column) -> Column:
    """The set of (barcode, price) pairs of a list of receipt lines in a fixed order, as text; null if it holds none.

    Prices compare as numbers, so 3.5 equals 3.50, and text that is no number counts as missing.
    """
    pairs = F.transform(
        lines,
        lambda line: F.struct(
            strip_ws(line.getField("barcode")).alias("barcode"),
            parse_decimal(line.getField("finalPrice"), 38, 18).alias("price"),
        ),
    )
    known = F.filter(pairs, lambda pair: pair.getField("barcode").isNotNull() | pair.getField("price").isNotNull())
    return F.nullif(F.to_json(F.sort_array(F.array_distinct(known))), F.lit("[]"))


def repeated_paper_receipts(receipt_docs: DataFrame) -> DataFrame:
    """Ids under which the same paper receipt was submitted, with the first of them.

    Documents show the same paper receipt if purchase time, total and the set of lines agree. Groups are
    told apart by a digest of these, so their lines aren't shuffled. The digests are stored, since taking them
    is most of the work and later steps would repeat it.
    """
    shown = (unwrap_date("purchaseDate").cast("string"), parse_decimal("totalSpent").cast("string"))
    # Null if any of the three is missing.
    paper = F.concat(shown[0], F.lit("|"), shown[1], F.lit("|"), line_content(F.col("rewardsReceiptItemList")))
    docs = receipt_docs.select(
        unwrap_oid("_id").alias("id"),
        "userId",
        unwrap_date("dateScanned").alias("scanned"),
        F.unhex(F.sha2(paper, 256)).alias("paper"),
    ).checkpoint()
    several = docs.where("paper is not null").groupBy("paper").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    docs = docs.join(stored_lookup(several.select("paper")), "paper", "left_semi")
    first = F.min(F.struct(F.col("scanned").isNull(), "scanned", "id")).getField("id")
    groups = docs.groupBy("paper").agg(
        first.alias("original_id"), F.count_distinct("id").alias("receipts"), F.count_distinct("userId").alias("users")
    )
    repeated = stored_lookup(groups.where("receipts > 1"))
    ids = docs.select("paper", "id").join(repeated, "paper").distinct()
    return ids.select("id", "original_id", "receipts", "users")


# Quality over time -------------------------------------------------------------


def quality_trend_monthly(receipts: DataFrame, users: DataFrame) -> DataFrame:
    """Share of the receipts arriving in each month that break each rule, beside the month before."""
    checked = quarantine_reasons(receipts, users).select(month_start("modifyDate").alias("month"), "reasons")
    broken = [F.count_if(F.array_contains("reasons", rule)).alias(rule) for rule in RULES]
    monthly = checked.groupBy("month").agg(F.count(F.lit(1)).alias("receipts"), *broken)
    rows = monthly.unpivot(["month", "receipts"], list(RULES), "reason", "failing")
    rows = rows.withColumn("failing_share", F.col("failing") / F.col("receipts"))
    # One row per month and rule is left, so the windows are small.
    by_month = Window.partitionBy("reason").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    previous = F.when(follows, F.lag("failing_share").over(by_month)).alias("previous_share")
    return rows.select("month", "reason", "receipts", "failing", "failing_share", previous)


# Entry points over a folder holding user_docs, brand_docs and receipt_docs.


def run_complete_missing_parents(spark: SparkSession, feed_dir: str) -> DataFrame:
    root = f"{sinks.output_root(spark, 'completed_parents')}/{sinks.feed_scope(feed_dir)}"
    return complete_missing_parents(ReceiptModel.from_dir(spark, feed_dir), root)


def run_repeated_paper_receipts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return repeated_paper_receipts(read_receipts(spark, FeedPaths.in_dir(feed_dir).receipts))


def run_quality_trend_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    return quality_trend_monthly(m.receipts, m.users)
