"""Declared schemas of the three raw document feeds and their readers.

The feeds arrive as nested documents (Parquet or JSON Lines): ids wrapped as
``{"$oid": ...}``, dates wrapped as ``{"$date": epoch_ms}``, receipt lines as
an array of structs. Every field is nullable.

Readers apply the declared schema to the fields the jobs name and keep any
further field the files carry, because whole-row de-duplication compares every
field of a document.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OID = T.StructType([T.StructField("$oid", T.StringType())])
DATE = T.StructType([T.StructField("$date", T.LongType())])

USER_DOC_SCHEMA = T.StructType(
    [
        T.StructField("_id", OID),
        T.StructField("active", T.BooleanType()),
        T.StructField("createdDate", DATE),
        T.StructField("lastLogin", DATE),
        T.StructField("role", T.StringType()),
        T.StructField("signUpSource", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

CPG = T.StructType(
    [
        T.StructField("$id", OID),
        T.StructField("$ref", T.StringType()),
    ]
)

BRAND_DOC_SCHEMA = T.StructType(
    [
        T.StructField("_id", OID),
        T.StructField("barcode", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brandCode", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("categoryCode", T.StringType()),
        T.StructField("cpg", CPG),
        T.StructField("topBrand", T.BooleanType()),
    ]
)

RECEIPT_ITEM = T.StructType(
    [
        T.StructField("barcode", T.StringType()),
        T.StructField("brandCode", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("finalPrice", T.StringType()),
        T.StructField("itemPrice", T.StringType()),
        T.StructField("quantityPurchased", T.DoubleType()),
        T.StructField("partnerItemId", T.StringType()),
    ]
)

RECEIPT_DOC_SCHEMA = T.StructType(
    [
        T.StructField("_id", OID),
        T.StructField("bonusPointsEarned", T.LongType()),
        T.StructField("createDate", DATE),
        T.StructField("dateScanned", DATE),
        T.StructField("finishedDate", DATE),
        T.StructField("modifyDate", DATE),
        T.StructField("pointsAwardedDate", DATE),
        T.StructField("pointsEarned", T.StringType()),
        T.StructField("purchaseDate", DATE),
        T.StructField("purchasedItemCount", T.LongType()),
        T.StructField("rewardsReceiptItemList", T.ArrayType(RECEIPT_ITEM)),
        T.StructField("rewardsReceiptStatus", T.StringType()),
        T.StructField("totalSpent", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)

FEED_SCHEMAS = {
    "user_docs": USER_DOC_SCHEMA,
    "brand_docs": BRAND_DOC_SCHEMA,
    "receipt_docs": RECEIPT_DOC_SCHEMA,
}


def _format_of(path: str) -> str:
    lowered = path.rstrip("/").lower()
    if lowered.endswith((".json", ".jsonl", ".ndjson", ".json.gz", ".jsonl.gz")):
        return "json"
    return "parquet"


def merge_declared(declared: T.DataType, found: T.DataType) -> T.DataType:
    """The declared fields with their declared types, then the extra found ones, at every level."""
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(merge_declared(declared.elementType, found.elementType))
    if not (isinstance(declared, T.StructType) and isinstance(found, T.StructType)):
        return declared
    types = {field.name: field.dataType for field in found.fields}
    known = [
        T.StructField(field.name, merge_declared(field.dataType, types.get(field.name, field.dataType)))
        for field in declared.fields
    ]
    names = set(declared.fieldNames())
    return T.StructType(known + [field for field in found.fields if field.name not in names])


def read_feed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    keep_extra_fields: bool = True,
) -> DataFrame:
    """Read one raw feed with its declared schema.

    Parquet: the extra fields come from the file footers, which costs no data
    pass. JSON Lines: FAILFAST mode, so a malformed line fails the job rather
    than becoming a row of nulls; extra fields need an inference pass and are
    only kept when asked for.
    """
    fmt = fmt or _format_of(path)
    if fmt == "json":
        reader = spark.read.option("mode", "FAILFAST")
        if keep_extra_fields:
            found = reader.json(path).schema
            schema = merge_declared(schema, found)
        return reader.schema(schema).json(path)
    if keep_extra_fields:
        found = spark.read.parquet(path).schema
        schema = merge_declared(schema, found)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class FeedPaths:
    """Where the three raw feeds of one delivery live."""

    users: str
    brands: str
    receipts: str

    @staticmethod
    def in_dir(directory: "str | FeedPaths", suffix: str = ".parquet") -> "FeedPaths":
        """The feeds named user_docs, brand_docs and receipt_docs in one folder.

        Paths that are given already stay as they are, so jobs also take
        feeds with other names or in JSON Lines.
        """
        if isinstance(directory, FeedPaths):
            return directory
        return FeedPaths(
            users=os.path.join(directory, "user_docs" + suffix),
            brands=os.path.join(directory, "brand_docs" + suffix),
            receipts=os.path.join(directory, "receipt_docs" + suffix),
        )


def read_users(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_feed(spark, path, USER_DOC_SCHEMA, fmt)


def read_brands(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_feed(spark, path, BRAND_DOC_SCHEMA, fmt)


def read_receipts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_feed(spark, path, RECEIPT_DOC_SCHEMA, fmt)
