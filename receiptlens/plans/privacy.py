"""What leaves the program about its users, and what has to go: extracts under pseudonyms, and erasure."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import parse_decimal
from receiptlens.operators.joins import broadcast_if_bounded, stored_lookup
from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.jobs import publish_model
from receiptlens.sources import sinks

# Extracts for companies ----------------------------------------------------------


def pseudonym(secret: str, scope: str, value: str) -> Column:
    """HMAC-SHA256 of two text columns in hex; null if the value is.

    Equal values get equal pseudonyms within a scope and unrelated ones in another. The key becomes part of
    the query plan, so plans and event logs of the job need the same care as the secret.
    """
    # The length of the scope keeps two pairs of texts from running into one.
    message = F.concat(F.length(scope).cast("string"), F.lit(":"), F.col(scope), F.col(value)).cast("binary")
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may take at most 64 bytes")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def company_purchases(receipts: DataFrame, items: DataFrame, brands: DataFrame, secret: str) -> DataFrame:
    """One row per finished line and catalog brand of a known company, its buyer under a pseudonym."""
    heads = receipts.where("rewardsReceiptStatus = 'FINISHED'").select(F.col("id").alias("receiptId"), "userId", "dateScanned")
    catalog = brands.where("cpgId is not null and barcode is not null")
    catalog = catalog.select("barcode", F.col("cpgId").alias("cpg_id"), F.col("name").alias("brand_name"))
    lines = items.select("receiptId", "barcode", parse_decimal("finalPrice").alias("final_price"), "quantityPurchased")
    # Brands first: lines of unknown products are gone before the shuffle by receipt.
    sold = lines.join(broadcast_if_bounded(catalog), "barcode").join(heads, "receiptId")
    return sold.select(
        "cpg_id", pseudonym(secret, "cpg_id", "userId").alias("buyer"), F.col("dateScanned").cast("date").alias("scan_date"),
        "barcode", "brand_name", "final_price", "quantityPurchased",
    )


def company_purchase_extracts(m: ReceiptModel, secret: str, root: str) -> DataFrame:
    """Publish one dataset per company, each in a folder of its own, and return them all.

    Rows are spread by company before the write, a large company over several tasks, so that no folder
    fills up with small files.
    """
    rows = company_purchases(m.receipts, m.items, m.brands, secret).withColumn("company", F.col("cpg_id"))
    sinks.publish(rows.hint("rebalance", "company"), root, sinks.new_run_id(), partition_by=["company"])
    return sinks.read_current(m.receipts.sparkSession, root).drop("company")


# Erasure -------------------------------------------------------------------------


def erase_users(m: ReceiptModel, requests: DataFrame, root: str) -> DataFrame:
    """Publish the model without the users in ``requests`` (userId), their receipts and lines; returns what went.

    Lines go with the last receipt of their id: if another user has a receipt of the same id, they stay. The
    result has (userId, user_rows, receipt_rows, item_rows) for every request. Earlier versions of the model and
    the feeds themselves still hold these users; whoever keeps that storage must remove them there.
    """
    # Broadcast where they are few enough, since otherwise every join moves all receipts and lines.
    asked = broadcast_if_bounded(stored_lookup(requests.where("userId is not null").select("userId").distinct()))
    asked_ids = asked.select(F.col("userId").alias("id"))
    # Repeated headers don't matter here, so owners are read without the de-duplication of whole rows.
    owners = m.rows_or_tables()[0].select(F.col("id").alias("receiptId"), "userId").distinct()
    kept_ids = owners.join(asked, "userId", "left_anti").select("receiptId")
    gone = owners.join(asked, "userId", "left_semi").join(kept_ids, "receiptId", "left_anti").checkpoint()
    gone_ids = broadcast_if_bounded(stored_lookup(gone.select("receiptId").distinct()))
    cleaned = ReceiptModel(
        users=m.users.join(asked_ids, "id", "left_anti"),
        brands=m.brands,
        receipts=m.receipts.join(asked, "userId", "left_anti").select(*m.receipts.columns),
        items=m.items.join(gone_ids, "receiptId", "left_anti"),
    )
    publish_model(cleaned, root, sinks.new_run_id())

    one = F.count(F.lit(1))
    users = m.users.join(asked_ids, "id", "left_semi").groupBy(F.col("id").alias("userId")).agg(one.alias("user_rows"))
    receipts = m.receipts.join(asked, "userId", "left_semi").groupBy("userId").agg(one.alias("receipt_rows"))
    lines = m.items.join(gone_ids, "receiptId", "left_semi").groupBy("receiptId").agg(one.alias("lines"))
    items = gone.join(lines, "receiptId").groupBy("userId").agg(F.sum("lines").alias("item_rows"))
    counts = asked.join(users, "userId", "left").join(receipts, "userId", "left").join(items, "userId", "left")
    return counts.select("userId", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("user_rows", "receipt_rows", "item_rows")))


# Entry point over a folder holding user_docs, brand_docs and receipt_docs.


def run_company_purchase_extracts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Extracts under the secret in ``receiptlens.pseudonym.secret``; if unset, buyers can't be followed into the next run."""
    secret = spark.conf.get("receiptlens.pseudonym.secret", None) or secrets.token_hex(32)
    root = f"{sinks.output_root(spark, 'company_extracts')}/{sinks.feed_scope(feed_dir)}"
    return company_purchase_extracts(ReceiptModel.from_dir(spark, feed_dir), secret, root)
