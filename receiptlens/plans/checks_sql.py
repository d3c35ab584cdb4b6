"""Reference SQL (DuckDB, over the raw feed views) for the data-quality checks."""

from __future__ import annotations

from receiptlens.plans.model_sql import NUMBER_RE, decimal_sql, strip_sql, with_model

DQ_TEST_BRANDS_SQL = with_model(
    "SELECT count(*) FILTER (WHERE name ILIKE '%test%') AS test_record_count FROM brands"
)

DQ_MISSING_VALUES_SQL = with_model(
    """
SELECT 'users' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS missing_count FROM users
UNION ALL SELECT 'users', 'createdDate', count(*) FILTER (WHERE createdDate IS NULL) FROM users
UNION ALL SELECT 'brands', 'id', count(*) FILTER (WHERE id IS NULL) FROM brands
UNION ALL SELECT 'receipts', 'id', count(*) FILTER (WHERE id IS NULL) FROM receipts
UNION ALL SELECT 'receiptItems', 'barcode', count(*) FILTER (WHERE barcode IS NULL) FROM receiptItems"""
)

DQ_DUPLICATE_KEYS_SQL = with_model(
    """
SELECT 'users' AS src, id, count(*) AS cnt FROM users GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'brands', id, count(*) FROM brands GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'receipts', id, count(*) FROM receipts GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'receiptItems', receiptId, count(*) FROM receiptItems GROUP BY receiptId HAVING count(*) > 1"""
)

DQ_RECEIPTS_WITHOUT_USER_SQL = with_model(
    "SELECT r.id, r.userId FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.userId)"
)

DQ_ITEMS_WITHOUT_RECEIPT_SQL = with_model(
    "SELECT ri.receiptId FROM receiptItems ri "
    "WHERE NOT EXISTS (SELECT 1 FROM receipts r WHERE r.id = ri.receiptId)"
)

DQ_PURCHASE_AFTER_SCAN_SQL = with_model(
    """
SELECT id, purchaseDate, createdDate, dateScanned FROM receipts
WHERE coalesce(purchaseDate > createdDate, false) OR coalesce(purchaseDate > dateScanned, false)"""
)

DQ_FUTURE_USERS_SQL = with_model(
    "SELECT id, createdDate FROM users WHERE createdDate > CAST(current_date AS TIMESTAMP)"
)

DQ_LARGE_RECEIPTS_SQL = with_model(
    "SELECT receiptId, count(*) AS item_count FROM receiptItems GROUP BY receiptId HAVING count(*) > 100"
)

DQ_HEAVY_USERS_SQL = with_model(
    "SELECT userId, count(*) AS transaction_count FROM receipts GROUP BY userId HAVING count(*) > 500"
)

DQ_UNMATCHED_BARCODES_SQL = with_model(
    """
SELECT DISTINCT ri.barcode FROM receiptItems ri
WHERE NOT EXISTS (SELECT 1 FROM brands b WHERE b.barcode = ri.barcode)"""
)

DQ_BARCODE_MANY_NAMES_SQL = with_model(
    "SELECT barcode, count(DISTINCT name) AS brand_name_count FROM brands "
    "GROUP BY barcode HAVING count(DISTINCT name) > 1"
)

DQ_NAME_MANY_BARCODES_SQL = with_model(
    "SELECT name, count(DISTINCT barcode) AS barcode_count FROM brands "
    "GROUP BY name HAVING count(DISTINCT barcode) > 1"
)

DQ_BARCODE_MANY_DESCRIPTIONS_SQL = with_model(
    "SELECT barcode, count(DISTINCT description) AS description_count FROM receiptItems "
    "GROUP BY barcode HAVING count(DISTINCT description) > 1"
)

DQ_LOGIN_BEFORE_SIGNUP_SQL = with_model(
    "SELECT id, createdDate, lastLogin FROM users WHERE lastLogin < createdDate"
)

DQ_MISSING_PURCHASE_DATE_SQL = with_model(
    """
SELECT rewardsReceiptStatus AS rewards_receipt_status, count(*) AS receipts,
  count(*) FILTER (WHERE purchaseDate IS NULL) AS missing_purchase_date
FROM receipts GROUP BY rewardsReceiptStatus"""
)

_CANON = "('FINISHED', 'REJECTED', 'SUBMITTED', 'PENDING', 'FLAGGED')"

DQ_STATUS_VALUES_SQL = with_model(
    f"""
SELECT rewardsReceiptStatus AS rewards_receipt_status, count(*) AS receipts,
  coalesce(rewardsReceiptStatus IN {_CANON}, false) AS canonical,
  CASE WHEN upper({strip_sql('rewardsReceiptStatus')}) IN {_CANON}
       THEN upper({strip_sql('rewardsReceiptStatus')}) END AS canonical_form
FROM receipts GROUP BY rewardsReceiptStatus"""
)

DQ_BRAND_CODE_MISMATCH_SQL = with_model(
    f"""
SELECT ri.barcode, ri.brandCode AS item_brand_code, b.brand_brand_code, count(*) AS lines
FROM receiptItems ri
JOIN (SELECT DISTINCT barcode, brandCode AS brand_brand_code FROM brands
      WHERE barcode IS NOT NULL AND brandCode IS NOT NULL) b ON b.barcode = ri.barcode
WHERE ri.brandCode IS NOT NULL AND ri.brandCode <> '' AND ri.brandCode <> 'None'
  AND lower({strip_sql('ri.brandCode')}) <> lower({strip_sql('b.brand_brand_code')})
GROUP BY ALL"""
)

DQ_DATE_SEQUENCE_SQL = with_model(
    """
SELECT DISTINCT id, 'scan_before_create' AS rule FROM receipts
  WHERE dateScanned < createdDate - INTERVAL 5 MINUTE
UNION SELECT DISTINCT id, 'finish_before_scan' FROM receipts WHERE finishedDate < dateScanned
UNION SELECT DISTINCT id, 'award_before_finish' FROM receipts WHERE pointsAwardedDate < finishedDate
UNION SELECT DISTINCT id, 'modify_before_scan' FROM receipts WHERE modifyDate < dateScanned"""
)

_CHECK_DIGIT = """
  (SELECT (sum(CAST(substr(bc, i, 1) AS INT) * CASE WHEN (length(bc) - i) % 2 = 1 THEN 3 ELSE 1 END)
           + CAST(substr(bc, length(bc), 1) AS INT)) % 10 = 0
   FROM range(1, length(bc)) t(i))"""

DQ_INVALID_BARCODES_SQL = with_model(
    f"""
SELECT source, bc AS barcode,
  CASE WHEN NOT regexp_full_match(bc, '[0-9]+') THEN 'not_digits'
       WHEN length(bc) NOT IN (12, 13) THEN 'bad_length'
       ELSE 'bad_check_digit' END AS problem
FROM codes
WHERE NOT regexp_full_match(bc, '[0-9]+') OR length(bc) NOT IN (12, 13) OR NOT {_CHECK_DIGIT}""",
    """
codes AS (
  SELECT DISTINCT 'brands' AS source, barcode AS bc FROM brands WHERE barcode IS NOT NULL
  UNION SELECT DISTINCT 'items', barcode FROM receiptItems WHERE barcode IS NOT NULL
)""",
)

DQ_TOTAL_MISMATCH_SQL = with_model(
    f"""
SELECT id, total_spent, line_total, CAST(total_spent - line_total AS DECIMAL(18,2)) AS difference
FROM (
  SELECT id, {decimal_sql('totalSpent')} AS total_spent,
    CAST((SELECT sum({decimal_sql('x.finalPrice')}) FROM unnest(items) AS u(x)) AS DECIMAL(18,2)) AS line_total
  FROM (SELECT DISTINCT _id."$oid" AS id, totalSpent, rewardsReceiptItemList AS items FROM receipt_docs)
)
WHERE total_spent IS NOT NULL AND line_total IS NOT NULL AND abs(total_spent - line_total) > 0.01"""
)

DQ_ITEM_COUNT_MISMATCH_SQL = with_model(
    """
SELECT DISTINCT _id."$oid" AS id, purchasedItemCount AS purchased_item_count,
  CAST(coalesce(len(rewardsReceiptItemList), 0) AS BIGINT) AS line_count
FROM receipt_docs
WHERE purchasedItemCount IS NOT NULL
  AND purchasedItemCount <> coalesce(len(rewardsReceiptItemList), 0)"""
)

DQ_UNPARSEABLE_AMOUNTS_SQL = with_model(
    f"""
SELECT field, value, count(*) AS occurrences FROM (
  SELECT 'totalSpent' AS field, totalSpent AS value FROM receipt_docs
  UNION ALL SELECT 'finalPrice', x.finalPrice FROM (SELECT unnest(rewardsReceiptItemList) AS x FROM receipt_docs)
  UNION ALL SELECT 'itemPrice', x.itemPrice FROM (SELECT unnest(rewardsReceiptItemList) AS x FROM receipt_docs)
)
WHERE value IS NOT NULL AND NOT regexp_full_match({strip_sql('value')}, {NUMBER_RE})
GROUP BY field, value"""
)

DQ_RAW_DUPLICATE_DOCUMENTS_SQL = with_model(
    """
SELECT feed, raw_rows, distinct_rows, raw_rows - distinct_rows AS repeated_rows, conflicting_ids FROM (
  SELECT 'users' AS feed,
    (SELECT count(*) FROM user_docs) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM user_docs)) AS distinct_rows,
    (SELECT count(*) FROM (SELECT _id."$oid" FROM (SELECT DISTINCT * FROM user_docs)
                           GROUP BY 1 HAVING count(*) > 1)) AS conflicting_ids
  UNION ALL SELECT 'brands',
    (SELECT count(*) FROM brand_docs),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM brand_docs)),
    (SELECT count(*) FROM (SELECT _id."$oid" FROM (SELECT DISTINCT * FROM brand_docs)
                           GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'receipts',
    (SELECT count(*) FROM receipt_docs),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM receipt_docs)),
    (SELECT count(*) FROM (SELECT _id."$oid" FROM (SELECT DISTINCT * FROM receipt_docs)
                           GROUP BY 1 HAVING count(*) > 1))
)"""
)

DQ_SPEND_OUTLIERS_SQL = with_model(
    """
SELECT d.id, d.status AS rewards_receipt_status, d.total_spent,
  CAST(d.median_spent AS DECIMAL(18,2)) AS median_spent, CAST(m.mad AS DECIMAL(18,2)) AS mad
FROM dev d JOIN mads m ON d.status IS NOT DISTINCT FROM m.status
WHERE m.mad > 0 AND d.deviation > 5 * m.mad""",
    """
rows AS (
  SELECT DISTINCT id, rewardsReceiptStatus AS status, totalSpent AS total_spent
  FROM receipts WHERE totalSpent IS NOT NULL
),
ord AS (
  SELECT status, total_spent, row_number() OVER (PARTITION BY status ORDER BY total_spent) AS rn,
    count(*) OVER (PARTITION BY status) AS n FROM rows
),
medians AS (SELECT status, total_spent AS median_spent FROM ord WHERE rn = greatest(1, ceil(0.5 * n))),
dev AS (
  SELECT r.*, m.median_spent, abs(r.total_spent - m.median_spent) AS deviation
  FROM rows r JOIN medians m ON r.status IS NOT DISTINCT FROM m.status
),
dord AS (
  SELECT status, deviation, row_number() OVER (PARTITION BY status ORDER BY deviation) AS rn,
    count(*) OVER (PARTITION BY status) AS n FROM dev
),
mads AS (SELECT status, deviation AS mad FROM dord WHERE rn = greatest(1, ceil(0.5 * n)))""",
)
