"""How prices move from month to month, measured on the same products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from receiptlens.functions.columns import is_plain_number, month_start, strip_ws
from receiptlens.operators.joins import stored_lookup
from receiptlens.operators.model import ReceiptModel

#: The index of a month that has no product in common with the month before.
BASE = 100.0


def monthly_log_prices(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """(month, barcode, log_price): the mean logarithm of the unit prices paid for a product in a scan month.

    Lines without a barcode, a positive price or a finite positive quantity are left out.
    """
    months = receipts.where("dateScanned is not null").select(F.col("id").alias("receiptId"), month_start("dateScanned").alias("month"))
    price = F.when(is_plain_number("finalPrice"), strip_ws("finalPrice").cast("double"))
    quantity = F.col("quantityPurchased")
    lines = items.where(F.col("barcode").isNotNull() & (quantity > 0) & (quantity < float("inf")) & (price > 0))
    lines = lines.select("receiptId", "barcode", (F.log(price) - F.log(quantity)).alias("log_price"))
    lines = lines.join(stored_lookup(months.distinct()), "receiptId")
    return lines.groupBy("month", "barcode").agg(F.avg("log_price").alias("log_price"))


def price_index_monthly(receipts: DataFrame, items: DataFrame) -> DataFrame:
    """(month, products, price_change, price_index): a chained index of equally weighted price ratios.

    A product counts in a month if it was also bought in the month before, so new and vanished products
    move nothing. Where no product carries over, the index starts again at 100.
    """
    by_month = Window.partitionBy("barcode").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    ratio = F.when(follows, F.col("log_price") - F.lag("log_price").over(by_month))
    monthly = monthly_log_prices(receipts, items).withColumn("ratio", ratio).groupBy("month").agg(
        F.count("ratio").alias("products"), F.avg("ratio").alias("change")
    )
    # One row per month is left, so these windows are small.
    so_far = Window.orderBy("month")
    monthly = monthly.withColumn("chain", F.count_if(F.col("change").isNull()).over(so_far))
    level = F.sum(F.coalesce("change", F.lit(0.0))).over(Window.partitionBy("chain").orderBy("month"))
    return monthly.select(
        "month", "products", F.exp("change").alias("price_change"), (F.lit(BASE) * F.exp(level)).alias("price_index")
    )


# Entry point over a folder holding user_docs, brand_docs and receipt_docs.


def run_price_index_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    m = ReceiptModel.from_dir(spark, feed_dir)
    # Scan months are made distinct, so repeated headers don't matter; repeated lines do.
    return price_index_monthly(m.rows_or_tables()[0], m.items)
