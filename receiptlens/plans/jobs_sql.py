"""Reference SQL (DuckDB, over the raw feed views) for the jobs' returned tables."""

from __future__ import annotations

from receiptlens.plans.attribution_sql import RECEIPT_ITEMS_ENRICHED_SQL
from receiptlens.plans.model_sql import RECEIPTS_SQL, with_model

BUILD_RECEIPT_MODEL_SQL = with_model(
    """
SELECT 'users' AS table_name, (SELECT count(*) FROM user_docs) AS raw_rows,
  (SELECT count(*) FROM users) AS model_rows
UNION ALL SELECT 'brands', (SELECT count(*) FROM brand_docs), (SELECT count(*) FROM brands)
UNION ALL SELECT 'receipts', (SELECT count(*) FROM receipt_docs), (SELECT count(*) FROM receipts)
UNION ALL SELECT 'receiptItems', (SELECT count(*) FROM item_rows), (SELECT count(*) FROM receiptItems)"""
)

EXPORT_PARTITIONED_RECEIPTS_SQL = with_model(
    "SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS scan_month, count(*) AS row_count "
    "FROM receipts GROUP BY 1"
)

QUARANTINE_BAD_RECEIPTS_SQL = with_model(
    """
SELECT id, 'missing_purchase_date' AS reason FROM receipts WHERE purchaseDate IS NULL
UNION ALL SELECT id, 'purchase_after_scan' FROM receipts
  WHERE coalesce(purchaseDate > createdDate, false) OR coalesce(purchaseDate > dateScanned, false)
UNION ALL SELECT id, 'unknown_user' FROM receipts r
  WHERE r.userId IS NULL OR NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.userId)
UNION ALL SELECT id, 'bad_total' FROM receipts WHERE totalSpent IS NULL
UNION ALL SELECT id, 'unknown_status' FROM receipts
  WHERE NOT coalesce(rewardsReceiptStatus IN ('FINISHED', 'REJECTED', 'SUBMITTED', 'PENDING', 'FLAGGED'), false)"""
)

RESUME_RECEIPT_LOAD_SQL = RECEIPTS_SQL

__all__ = [
    "BUILD_RECEIPT_MODEL_SQL",
    "EXPORT_PARTITIONED_RECEIPTS_SQL",
    "QUARANTINE_BAD_RECEIPTS_SQL",
    "RECEIPT_ITEMS_ENRICHED_SQL",
    "RESUME_RECEIPT_LOAD_SQL",
]
