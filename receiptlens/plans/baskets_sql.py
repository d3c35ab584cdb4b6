"""Reference SQL (DuckDB, over the raw feed views) for the market-basket questions.

Frequent code sets have no SQL form here; tests check them against a brute
force count instead.
"""

from __future__ import annotations

from receiptlens.plans.model_sql import with_model

_CODES = """
codes AS (
  SELECT DISTINCT receiptId, brandCode AS code FROM receiptItems
  WHERE brandCode IS NOT NULL AND brandCode <> 'None' AND receiptId IS NOT NULL
),
per_code AS (SELECT code, count(*) AS n FROM codes GROUP BY code),
joint AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS receipts
  FROM codes a JOIN codes b ON a.receiptId = b.receiptId AND a.code < b.code
  GROUP BY ALL
)"""

BRAND_PAIR_COOCCURRENCE_SQL = with_model(
    """
SELECT code_a, code_b, receipts, pa.n AS receipts_a, pb.n AS receipts_b,
  receipts * (SELECT count(DISTINCT receiptId) FROM codes)::DOUBLE / (pa.n * pb.n) AS lift
FROM joint JOIN per_code pa ON pa.code = code_a JOIN per_code pb ON pb.code = code_b""",
    _CODES,
)
