"""Reference SQL (DuckDB, over the raw feed views) for the business questions.

Tests run these next to the Spark plans and compare rows.
"""

from __future__ import annotations

from receiptlens.plans.model_sql import decimal_sql, with_model

_BRANDED = """
branded AS (
  SELECT ri.receiptId, ri.brandCode AS brand_code, r.dateScanned
  FROM receiptItems ri JOIN receipts r ON r.id = ri.receiptId
  WHERE ri.brandCode IS NOT NULL AND ri.brandCode <> 'None' AND r.dateScanned IS NOT NULL
),
monthly AS (
  SELECT CAST(date_trunc('month', dateScanned) AS DATE) AS month, brand_code,
    COUNT(DISTINCT receiptId) AS receipt_count
  FROM branded GROUP BY ALL
)"""

MONTHLY_BRAND_RECEIPT_COUNTS_SQL = with_model(
    "SELECT month, brand_code, receipt_count FROM monthly", _BRANDED
)

TOP_BRANDS_LATEST_MONTH_SQL = with_model(
    """
SELECT brand_code, receipt_count, month FROM monthly
WHERE month = (SELECT max(month) FROM monthly)
ORDER BY receipt_count DESC, brand_code ASC NULLS LAST
LIMIT 5""",
    _BRANDED,
)

BRAND_RANK_VS_PRIOR_MONTH_SQL = with_model(
    """
SELECT r.brand_code, r.receipt_count AS recent_receipt_count, r.rnk AS recent_rank,
  p.receipt_count AS previous_receipt_count, p.rnk AS previous_rank
FROM (SELECT * FROM ranked WHERE month = (SELECT max(month) FROM monthly) AND rnk <= 5) r
LEFT JOIN (SELECT * FROM ranked
           WHERE month = CAST((SELECT max(month) FROM monthly) - INTERVAL 1 MONTH AS DATE)) p
  ON r.brand_code = p.brand_code""",
    _BRANDED
    + """,
ranked AS (
  SELECT month, brand_code, receipt_count,
    CAST(rank() OVER (PARTITION BY month ORDER BY receipt_count DESC) AS BIGINT) AS rnk
  FROM monthly
)""",
)

AVG_SPEND_BY_STATUS_SQL = with_model(
    """
SELECT CASE WHEN rewardsReceiptStatus = 'FINISHED' THEN 'ACCEPTED' ELSE rewardsReceiptStatus END
    AS rewards_receipt_status,
  CAST(sum(totalSpent) AS DOUBLE) / NULLIF(count(totalSpent), 0) AS average_spend
FROM receipts WHERE rewardsReceiptStatus IN ('FINISHED', 'REJECTED')
GROUP BY 1"""
)

ITEMS_BY_STATUS_SQL = with_model(
    """
SELECT CASE WHEN r.rewardsReceiptStatus = 'FINISHED' THEN 'ACCEPTED' ELSE r.rewardsReceiptStatus END
    AS rewards_receipt_status,
  sum(ri.quantityPurchased) AS total_items_purchased
FROM receipts r JOIN receiptItems ri ON r.id = ri.receiptId
WHERE r.rewardsReceiptStatus IN ('FINISHED', 'REJECTED')
GROUP BY 1"""
)

_COHORT = f"""
cohort_lines AS (
  SELECT b.name AS brand_name, {decimal_sql('ri.finalPrice')} AS price
  FROM (SELECT id FROM receipts WHERE rewardsReceiptStatus = 'FINISHED'
          AND userId IN (SELECT id FROM users
                         WHERE createdDate >= TIMESTAMP '2021-02-28 00:00:00' - INTERVAL 6 MONTH)) r
  JOIN receiptItems ri ON r.id = ri.receiptId
  JOIN brands b ON ri.barcode = b.barcode
),
totals AS (
  SELECT brand_name, CAST(sum(price) AS DOUBLE) AS total_spend, count(*) AS total_transactions
  FROM cohort_lines GROUP BY brand_name
)"""

TOP_BRAND_SPEND_NEW_USERS_SQL = with_model(
    """
SELECT brand_name, total_spend FROM totals
ORDER BY total_spend DESC NULLS LAST, brand_name ASC NULLS LAST LIMIT 1""",
    _COHORT,
)

TOP_BRAND_TRANSACTIONS_NEW_USERS_SQL = with_model(
    """
SELECT brand_name, total_transactions FROM totals
ORDER BY total_transactions DESC NULLS LAST, brand_name ASC NULLS LAST LIMIT 1""",
    _COHORT,
)

BRAND_SPEND_NEW_USERS_RANKING_SQL = with_model(
    """
SELECT brand_name, total_spend, total_transactions,
  CAST(rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS BIGINT) AS spend_rank,
  CAST(rank() OVER (ORDER BY total_transactions DESC NULLS LAST) AS BIGINT) AS transaction_rank
FROM totals""",
    _COHORT,
)
