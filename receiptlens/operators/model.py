"""The relational receipts model built from the three raw feeds.

users, brands, receipts and receiptItems are flat tables. They carry no
constraints: an id may be held by several differing versions, and parents may
be missing. De-duplication removes only rows equal in every column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.functions.columns import parse_decimal, strip_ws, unwrap_date, unwrap_oid
from receiptlens.operators.normalize import child_table, dedup_rows, replace_columns
from receiptlens.sources.feeds import FeedPaths, read_brands, read_receipts, read_users

RECEIPT_DATE_FIELDS = (
    "createDate",
    "dateScanned",
    "finishedDate",
    "modifyDate",
    "pointsAwardedDate",
    "purchaseDate",
)

# Column order of the receipts table; fields the feed adds follow these.
RECEIPT_COLUMNS = (
    "id",
    "userId",
    "rewardsReceiptStatus",
    "totalSpent",
    "createdDate",
    "dateScanned",
    "finishedDate",
    "modifyDate",
    "pointsAwardedDate",
    "purchaseDate",
    "pointsEarned",
    "bonusPointsEarned",
    "purchasedItemCount",
)


def normalize_users(raw: DataFrame) -> DataFrame:
    """User documents with the id and dates unwrapped, before de-duplication."""
    out = replace_columns(
        raw,
        {
            "_id": unwrap_oid("_id"),
            "createdDate": unwrap_date("createdDate"),
            "lastLogin": unwrap_date("lastLogin"),
        },
    )
    return out.withColumnRenamed("_id", "id")


def build_users(raw: DataFrame, dedup: bool = True) -> DataFrame:
    out = normalize_users(raw)
    return dedup_rows(out) if dedup else out


def normalize_brands(raw: DataFrame) -> DataFrame:
    """Brand documents with a stripped barcode and the company reference flattened."""
    out = replace_columns(raw, {"_id": unwrap_oid("_id"), "barcode": strip_ws("barcode")})
    out = out.withColumns(
        {
            "cpgId": F.col("cpg").getField("$id").getField("$oid"),
            "cpgRef": F.col("cpg").getField("$ref"),
        }
    )
    return out.drop("cpg").withColumnRenamed("_id", "id")


def build_brands(raw: DataFrame, dedup: bool = True) -> DataFrame:
    out = normalize_brands(raw)
    return dedup_rows(out) if dedup else out


def normalize_receipts(raw: DataFrame, scale: int = 2) -> DataFrame:
    """Receipt headers: unwrapped id and dates, decimal total, no item list."""
    exprs = {"_id": unwrap_oid("_id"), "totalSpent": parse_decimal("totalSpent", 18, scale)}
    exprs.update({c: unwrap_date(c) for c in RECEIPT_DATE_FIELDS})
    out = replace_columns(raw, exprs).drop("rewardsReceiptItemList")
    out = out.withColumnsRenamed({"_id": "id", "createDate": "createdDate"})
    extra = [c for c in out.columns if c not in RECEIPT_COLUMNS]
    return out.select(*RECEIPT_COLUMNS, *[f"`{c}`" for c in extra])


def build_receipts(raw: DataFrame, dedup: bool = True, scale: int = 2) -> DataFrame:
    out = normalize_receipts(raw, scale)
    return dedup_rows(out) if dedup else out


def explode_receipt_items(raw: DataFrame) -> DataFrame:
    """One row per receipt document and line, with a stripped barcode.

    A document without lines (list missing or empty) gives one placeholder row
    holding only its receiptId.
    """
    lines = child_table(raw, "rewardsReceiptItemList", unwrap_oid("_id"), "receiptId")
    return replace_columns(lines, {"barcode": strip_ws("barcode")})


def build_receipt_items(raw: DataFrame, dedup: bool = True) -> DataFrame:
    out = explode_receipt_items(raw)
    return dedup_rows(out) if dedup else out


@dataclass(frozen=True)
class ReceiptModel:
    """The four model tables as lazy DataFrames.

    ``receipt_rows`` and ``line_rows`` are the receipt headers and lines
    before whole-row de-duplication, when the model was built from raw feeds.
    A question whose answer cannot change with exact duplicates (distinct
    counts, existence, minimum or maximum, one pick per id) can read them instead: it skips the
    de-duplication shuffle of every column, and Spark prunes the scan to the
    columns the question uses. ``rows_or_tables`` falls back to the tables.
    """

    users: DataFrame
    brands: DataFrame
    receipts: DataFrame
    items: DataFrame
    receipt_rows: DataFrame | None = None
    line_rows: DataFrame | None = None

    @staticmethod
    def from_raw(
        user_docs: DataFrame, brand_docs: DataFrame, receipt_docs: DataFrame
    ) -> "ReceiptModel":
        return ReceiptModel(
            users=build_users(user_docs),
            brands=build_brands(brand_docs),
            receipts=build_receipts(receipt_docs),
            items=build_receipt_items(receipt_docs),
            receipt_rows=normalize_receipts(receipt_docs),
            line_rows=explode_receipt_items(receipt_docs),
        )

    def rows_or_tables(self) -> tuple[DataFrame, DataFrame]:
        """(receipts, lines) before de-duplication if known, else the de-duplicated tables."""
        if self.receipt_rows is not None and self.line_rows is not None:
            return self.receipt_rows, self.line_rows
        return self.receipts, self.items

    @staticmethod
    def from_paths(spark: SparkSession, paths: FeedPaths) -> "ReceiptModel":
        return ReceiptModel.from_raw(
            read_users(spark, paths.users),
            read_brands(spark, paths.brands),
            read_receipts(spark, paths.receipts),
        )

    @staticmethod
    def from_dir(spark: SparkSession, feed_dir: str) -> "ReceiptModel":
        """Model over the feeds user_docs, brand_docs and receipt_docs in a folder."""
        return ReceiptModel.from_paths(spark, FeedPaths.in_dir(feed_dir))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "users": self.users,
            "brands": self.brands,
            "receipts": self.receipts,
            "receiptItems": self.items,
        }
