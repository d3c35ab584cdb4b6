"""Reference SQL (DuckDB, over the raw feed views) for brand attribution queries."""

from __future__ import annotations

from receiptlens.plans.attribution import TEST_WORD_PATTERN
from receiptlens.plans.model_sql import decimal_sql, strip_sql, with_model

FLAG_TEST_BRANDS_SQL = with_model(
    f"SELECT id, barcode, name, coalesce(regexp_matches(name, '{TEST_WORD_PATTERN}'), false) AS is_test "
    "FROM brands"
)

_LINES = f"""
lines AS (
  SELECT * FROM receiptItems
  WHERE NOT (barcode IS NULL AND brandCode IS NULL AND description IS NULL AND finalPrice IS NULL
             AND itemPrice IS NULL AND quantityPurchased IS NULL AND partnerItemId IS NULL)
),
code_brands AS (
  SELECT id, lower({strip_sql('brandCode')}) AS ck FROM brands WHERE brandCode IS NOT NULL
),
typed AS (
  SELECT l.*,
    CASE WHEN EXISTS (SELECT 1 FROM brands b WHERE b.barcode = l.barcode) THEN 'barcode'
         WHEN l.brandCode IS NOT NULL AND l.brandCode <> '' AND l.brandCode <> 'None'
              AND EXISTS (SELECT 1 FROM code_brands c WHERE c.ck = lower({strip_sql('l.brandCode')}))
         THEN 'brand_code' ELSE 'none' END AS match_type
  FROM lines l
)"""

BRAND_MATCH_WITH_FALLBACK_SQL = with_model(
    f"""
SELECT t.receiptId, t.barcode, t.brandCode AS item_brand_code, b.id AS brand_id, t.match_type
FROM typed t JOIN brands b ON b.barcode = t.barcode WHERE t.match_type = 'barcode'
UNION ALL
SELECT t.receiptId, t.barcode, t.brandCode, c.id, t.match_type
FROM typed t JOIN code_brands c ON c.ck = lower({strip_sql('t.brandCode')}) WHERE t.match_type = 'brand_code'
UNION ALL
SELECT t.receiptId, t.barcode, t.brandCode, NULL, t.match_type FROM typed t WHERE t.match_type = 'none'""",
    _LINES,
)

BRAND_ATTRIBUTION_COVERAGE_SQL = with_model(
    f"""
SELECT month, match_type, lines, spend,
  CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY month) AS line_share
FROM (
  SELECT m.month, t.match_type, count(*) AS lines,
    CAST(sum({decimal_sql('t.finalPrice')}) AS DOUBLE) AS spend
  FROM typed t
  JOIN (SELECT DISTINCT id, CAST(date_trunc('month', dateScanned) AS DATE) AS month
        FROM receipts WHERE dateScanned IS NOT NULL) m ON m.id = t.receiptId
  GROUP BY 1, 2)""",
    _LINES,
)

RECEIPT_ITEMS_ENRICHED_SQL = with_model(
    f"""
SELECT ri.receiptId, r.userId, r.rewardsReceiptStatus, r.dateScanned, ri.barcode, ri.description,
  {decimal_sql('ri.finalPrice')} AS final_price, ri.quantityPurchased,
  b.id AS brand_id, b.name AS brand_name,
  r.userId IS NOT NULL AND r.userId IN (SELECT id FROM users) AS user_known
FROM receiptItems ri JOIN receipts r ON r.id = ri.receiptId
LEFT JOIN brands b ON b.barcode = ri.barcode"""
)

DESCRIPTION_VARIANTS_SQL = with_model(
    f"""
SELECT barcode, norm AS normalized_description, count(DISTINCT description) AS variants,
  count(*) AS lines
FROM (
  SELECT barcode, description,
    lower(regexp_replace({strip_sql('nfc_normalize(description)')},
                         '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+', ' ', 'g')) AS norm
  FROM receiptItems WHERE barcode IS NOT NULL AND description IS NOT NULL)
GROUP BY barcode, norm HAVING count(DISTINCT description) > 1"""
)

PREVIEW_TABLES_SQL = with_model(
    """
(SELECT 'users' AS table_name,
   CAST(row_number() OVER (ORDER BY id NULLS LAST, createdDate NULLS LAST, lastLogin NULLS LAST) AS INT)
     AS position, id AS row_key
 FROM users ORDER BY position LIMIT 5)
UNION ALL
(SELECT 'brands', CAST(row_number() OVER (ORDER BY id NULLS LAST, barcode NULLS LAST, name NULLS LAST) AS INT),
   id FROM brands ORDER BY 2 LIMIT 5)
UNION ALL
(SELECT 'receipts',
   CAST(row_number() OVER (ORDER BY id NULLS LAST, modifyDate NULLS LAST, dateScanned NULLS LAST) AS INT),
   id FROM receipts ORDER BY 2 LIMIT 5)
UNION ALL
(SELECT 'receiptItems',
   CAST(row_number() OVER (ORDER BY receiptId NULLS LAST, barcode NULLS LAST, description NULLS LAST,
                           finalPrice NULLS LAST) AS INT),
   receiptId FROM receiptItems ORDER BY 2 LIMIT 5)"""
)
