"""DuckDB SQL of the repairs, over the raw feeds."""

from __future__ import annotations

from receiptlens.plans.model_sql import NUMBER_RE, decimal_sql, strip_sql, ts_sql, with_model

COMPLETE_MISSING_PARENTS_SQL = with_model(
    """
SELECT 'users' AS table_name, userId AS key_value, count(*) AS children FROM receipts
WHERE userId IS NOT NULL AND userId NOT IN (SELECT id FROM users WHERE id IS NOT NULL) GROUP BY userId
UNION ALL
SELECT 'brands', barcode, count(*) FROM receiptItems
WHERE barcode IS NOT NULL AND barcode NOT IN (SELECT barcode FROM brands WHERE barcode IS NOT NULL) GROUP BY barcode"""
)

REPEATED_PAPER_RECEIPTS_SQL = f"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, _id."$oid" AS id, userId, {ts_sql('dateScanned')} AS scanned,
    {ts_sql('purchaseDate')} AS purchased, {decimal_sql('totalSpent')} AS total, rewardsReceiptItemList AS lines
  FROM receipt_docs
),
pairs AS (
  SELECT DISTINCT doc, {strip_sql('line.barcode')} AS barcode,
    CASE WHEN regexp_full_match({strip_sql('line.finalPrice')}, {NUMBER_RE})
         THEN TRY_CAST({strip_sql('line.finalPrice')} AS DECIMAL(38,18)) END AS price
  FROM (SELECT doc, unnest(lines) AS line FROM docs)
),
contents AS (
  SELECT doc, string_agg(coalesce('b' || barcode, '-') || '/' || coalesce('p' || price, '-'), '|' ORDER BY barcode, price) AS content
  FROM pairs WHERE barcode IS NOT NULL OR price IS NOT NULL GROUP BY doc
),
papers AS (
  SELECT docs.*, content FROM docs JOIN contents USING (doc) WHERE purchased IS NOT NULL AND total IS NOT NULL
),
found AS (
  SELECT purchased, total, content, count(DISTINCT id) AS receipts, count(DISTINCT userId) AS users,
    first(id ORDER BY scanned NULLS LAST, id) AS original_id
  FROM papers GROUP BY ALL HAVING count(DISTINCT id) > 1
)
SELECT id, original_id, receipts, users
FROM (SELECT DISTINCT purchased, total, content, id FROM papers) JOIN found USING (purchased, total, content)"""

QUALITY_TREND_MONTHLY_SQL = with_model(
    """
SELECT month, reason, receipts, failing, failing / receipts AS failing_share, before.share AS previous_share
FROM shares LEFT JOIN (SELECT month + INTERVAL 1 MONTH AS month, reason, failing / receipts AS share FROM shares) before
  USING (month, reason)""",
    """
broken AS (
  SELECT CAST(date_trunc('month', modifyDate) AS DATE) AS month,
    purchaseDate IS NULL AS missing_purchase_date,
    coalesce(purchaseDate > createdDate, false) OR coalesce(purchaseDate > dateScanned, false) AS purchase_after_scan,
    userId IS NULL OR userId NOT IN (SELECT id FROM users WHERE id IS NOT NULL) AS unknown_user,
    totalSpent IS NULL AS bad_total,
    coalesce(rewardsReceiptStatus NOT IN ('FINISHED', 'REJECTED', 'SUBMITTED', 'PENDING', 'FLAGGED'), true) AS unknown_status
  FROM receipts
),
shares AS (
  SELECT month, reason, count(*) AS receipts, count(*) FILTER (failed) AS failing
  FROM (UNPIVOT broken ON COLUMNS(* EXCLUDE month) INTO NAME reason VALUE failed) GROUP BY ALL
)""",
)
