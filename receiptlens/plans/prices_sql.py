"""DuckDB SQL of the price index, over the raw feeds."""

from __future__ import annotations

from receiptlens.plans.model_sql import NUMBER_RE, strip_sql, with_model

PRICE_INDEX_MONTHLY_SQL = with_model(
    """
SELECT month, products, price_change,
  100 * product(coalesce(price_change, 1)) OVER (PARTITION BY chain ORDER BY month) AS price_index
FROM (SELECT *, count(*) FILTER (price_change IS NULL) OVER (ORDER BY month) AS chain FROM changes)""",
    f"""
months AS (
  SELECT DISTINCT id AS receiptId, CAST(date_trunc('month', dateScanned) AS DATE) AS month FROM receipts WHERE dateScanned IS NOT NULL
),
prices AS (
  SELECT month, barcode, geomean(CAST({strip_sql('finalPrice')} AS DOUBLE) / quantityPurchased) AS price
  FROM (
    SELECT * FROM receiptItems WHERE barcode IS NOT NULL AND isfinite(quantityPurchased) AND quantityPurchased > 0
      AND CASE WHEN regexp_full_match({strip_sql('finalPrice')}, {NUMBER_RE}) THEN CAST({strip_sql('finalPrice')} AS DOUBLE) > 0 END
  ) JOIN months USING (receiptId)
  GROUP BY month, barcode
),
changes AS (
  SELECT now.month, count(before.price) AS products, geomean(now.price / before.price) AS price_change
  FROM prices now LEFT JOIN prices before ON before.barcode = now.barcode AND before.month = now.month - INTERVAL 1 MONTH
  GROUP BY now.month
)""",
)
