"""DuckDB SQL of the product table, over the raw feeds."""

from __future__ import annotations

from receiptlens.plans.model_sql import strip_sql, with_model

BUILD_PRODUCT_MASTER_SQL = with_model(
    """
SELECT barcode, lines, brand_code, brand_share, d.text AS description, coalesce(catalog_names, 0) AS catalog_names
FROM (SELECT barcode, count(*) AS lines FROM lines GROUP BY barcode)
LEFT JOIN (
  SELECT barcode, first(code ORDER BY n DESC, code) AS brand_code, max(n) / sum(n) AS brand_share
  FROM (SELECT barcode, code, count(*) AS n FROM lines WHERE code IS NOT NULL GROUP BY ALL) GROUP BY barcode) USING (barcode)
LEFT JOIN (
  SELECT barcode, first(text ORDER BY n DESC, text) AS text
  FROM (SELECT barcode, text, count(*) AS n FROM lines WHERE text IS NOT NULL GROUP BY ALL) GROUP BY barcode) d USING (barcode)
LEFT JOIN (SELECT barcode, count(DISTINCT name) AS catalog_names FROM brands GROUP BY barcode) USING (barcode)""",
    f"""
lines AS (
  SELECT barcode,
    CASE WHEN brandCode <> 'None' AND {strip_sql('brandCode')} <> '' THEN upper({strip_sql('brandCode')}) END AS code,
    lower(regexp_replace({strip_sql('nfc_normalize(description)')}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+', ' ', 'g')) AS text
  FROM receiptItems WHERE barcode IS NOT NULL
)""",
)
