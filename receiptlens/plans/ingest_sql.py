"""Reference SQL (DuckDB, over the raw feed views) for the ingestion jobs and the field profile."""

from __future__ import annotations

from receiptlens.plans.model_sql import BRANDS_SQL, RECEIPT_ITEMS_SQL, RECEIPTS_SQL, USERS_SQL

INGEST_USERS_SQL = USERS_SQL
INGEST_BRANDS_SQL = BRANDS_SQL
INGEST_RECEIPTS_SQL = RECEIPTS_SQL
INGEST_RECEIPT_ITEMS_SQL = RECEIPT_ITEMS_SQL

# Leaf fields of each raw feed as (feed, dotted path); receipt-line fields are
# measured over the elements of rewardsReceiptItemList.
FEED_LEAF_PATHS = {
    "user_docs": [
        "_id.$oid", "active", "createdDate.$date", "lastLogin.$date", "role", "signUpSource", "state",
    ],
    "brand_docs": [
        "_id.$oid", "barcode", "name", "brandCode", "category", "categoryCode",
        "cpg.$id.$oid", "cpg.$ref", "topBrand",
    ],
    "receipt_docs": [
        "_id.$oid", "bonusPointsEarned", "createDate.$date", "dateScanned.$date",
        "finishedDate.$date", "modifyDate.$date", "pointsAwardedDate.$date", "pointsEarned",
        "purchaseDate.$date", "purchasedItemCount", "rewardsReceiptStatus", "totalSpent", "userId",
    ],
}
ITEM_LEAF_PATHS = [
    "barcode", "brandCode", "description", "finalPrice", "itemPrice", "quantityPurchased", "partnerItemId",
]


def _quoted(path: str) -> str:
    return ".".join(f'"{part}"' for part in path.split("."))


def _stats(feed: str, label: str, expr: str, source: str) -> str:
    return (
        f"SELECT '{feed}' AS feed, '{label}' AS field_path, count(*) AS total, "
        f"count({expr}) AS non_null, count(DISTINCT {expr}) AS distinct_values FROM {source}"
    )


def _profile_sql() -> str:
    parts = [
        _stats(feed, path, _quoted(path), feed)
        for feed, paths in FEED_LEAF_PATHS.items()
        for path in paths
    ]
    lines = "(SELECT unnest(rewardsReceiptItemList) AS line FROM receipt_docs)"
    parts += [
        _stats("receipt_docs", f"rewardsReceiptItemList.{p}", f'line."{p}"', lines) for p in ITEM_LEAF_PATHS
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_FEED_FIELDS_SQL = _profile_sql()
