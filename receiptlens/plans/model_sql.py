"""The receipts model written as DuckDB SQL over the raw feed views.

The queries' reference SQL starts with these common table expressions, so a
check in DuckDB rebuilds the model from user_docs, brand_docs and receipt_docs
independently of the Spark code.
"""

from __future__ import annotations

from receiptlens.functions.columns import UNICODE_WHITESPACE

WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
NUMBER_RE = r"'-?[0-9]+(\.[0-9]+)?'"


def strip_sql(expr: str) -> str:
    return f"trim({expr}, {WS})"


def decimal_sql(expr: str, precision: int = 18, scale: int = 2) -> str:
    s = strip_sql(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, {NUMBER_RE}) "
        f"THEN TRY_CAST({s} AS DECIMAL({precision},{scale})) END"
    )


def ts_sql(expr: str) -> str:
    return f'epoch_ms({expr}."$date")'


MODEL_CTES = f"""
users AS (
  SELECT DISTINCT _id."$oid" AS id, active, {ts_sql('createdDate')} AS createdDate,
    {ts_sql('lastLogin')} AS lastLogin, role, signUpSource, state
  FROM user_docs
),
brands AS (
  SELECT DISTINCT _id."$oid" AS id, {strip_sql('barcode')} AS barcode, name, brandCode,
    category, categoryCode, topBrand, cpg."$id"."$oid" AS cpgId, cpg."$ref" AS cpgRef
  FROM brand_docs
),
receipts AS (
  SELECT DISTINCT _id."$oid" AS id, userId, rewardsReceiptStatus,
    {decimal_sql('totalSpent')} AS totalSpent,
    {ts_sql('createDate')} AS createdDate, {ts_sql('dateScanned')} AS dateScanned,
    {ts_sql('finishedDate')} AS finishedDate, {ts_sql('modifyDate')} AS modifyDate,
    {ts_sql('pointsAwardedDate')} AS pointsAwardedDate, {ts_sql('purchaseDate')} AS purchaseDate,
    pointsEarned, bonusPointsEarned, purchasedItemCount
  FROM receipt_docs
),
item_rows AS (
  SELECT _id."$oid" AS receiptId,
    unnest(CASE WHEN coalesce(len(rewardsReceiptItemList), 0) = 0 THEN [NULL]
                ELSE rewardsReceiptItemList END) AS item
  FROM receipt_docs
),
receiptItems AS (
  SELECT DISTINCT receiptId, {strip_sql('item.barcode')} AS barcode, item.brandCode AS brandCode,
    item.description AS description, item.finalPrice AS finalPrice, item.itemPrice AS itemPrice,
    item.quantityPurchased AS quantityPurchased, item.partnerItemId AS partnerItemId
  FROM item_rows
)"""


def with_model(body: str, extra_ctes: str = "") -> str:
    """A full query: the model CTEs, optional further CTEs, then the body."""
    ctes = MODEL_CTES + ("," + extra_ctes if extra_ctes else "")
    return f"WITH {ctes}\n{body}"


USERS_SQL = with_model("SELECT * FROM users")
BRANDS_SQL = with_model("SELECT * FROM brands")
RECEIPTS_SQL = with_model("SELECT * FROM receipts")
RECEIPT_ITEMS_SQL = with_model("SELECT * FROM receiptItems")
