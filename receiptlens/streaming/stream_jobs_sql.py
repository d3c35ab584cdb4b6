"""Reference SQL (DuckDB, over the raw feed views) for the final state of the stream jobs.

A stream that has read the whole feed must end where the batch question over
the whole feed ends.
"""

from __future__ import annotations

from receiptlens.plans.analytics_sql import _CURRENT
from receiptlens.plans.business_sql import MONTHLY_BRAND_RECEIPT_COUNTS_SQL
from receiptlens.plans.model_sql import with_model

STREAM_RECEIPT_INGEST_SQL = with_model(
    "SELECT id, userId, rewardsReceiptStatus, totalSpent, dateScanned, modifyDate, purchaseDate FROM receipts"
)

STREAM_MONTHLY_BRAND_COUNTS_SQL = MONTHLY_BRAND_RECEIPT_COUNTS_SQL

STREAM_DAILY_STATUS_COUNTS_SQL = with_model(
    """
SELECT CAST(dateScanned AS DATE) AS scan_date, rewardsReceiptStatus AS rewards_receipt_status,
  count(*) AS receipts
FROM cur GROUP BY ALL""",
    _CURRENT,
)

STREAM_SCAN_BURSTS_SQL = with_model(
    """
SELECT userId, date_trunc('hour', dateScanned) AS window_start,
  date_trunc('hour', dateScanned) + INTERVAL 1 HOUR AS window_end, count(DISTINCT id) AS receipts
FROM receipts WHERE userId IS NOT NULL AND dateScanned IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 10"""
)

STREAM_HEAVY_USERS_SQL = with_model(
    """
SELECT userId, min(dateScanned) AS spell_start, max(dateScanned) AS spell_end, count(*) AS transaction_count
FROM (SELECT *, sum(begins) OVER (PARTITION BY userId ORDER BY dateScanned) AS spell FROM scans)
GROUP BY userId, spell HAVING count(*) > 500""",
    """
scans AS (
  SELECT userId, dateScanned,
    CASE WHEN dateScanned <= lag(dateScanned) OVER (PARTITION BY userId ORDER BY dateScanned) + INTERVAL 30 DAY
      THEN 0 ELSE 1 END AS begins
  FROM receipts WHERE modifyDate <= dateScanned + INTERVAL 90 DAY
)""",
)
