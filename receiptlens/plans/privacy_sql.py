"""DuckDB SQL of the company extracts, over the raw feeds, with users in place of their pseudonyms."""

from __future__ import annotations

from receiptlens.plans.model_sql import decimal_sql, with_model

COMPANY_PURCHASES_SQL = with_model(
    f"""
SELECT b.cpgId AS cpg_id, r.userId, CAST(r.dateScanned AS DATE) AS scan_date, i.barcode, b.name AS brand_name,
  {decimal_sql('i.finalPrice')} AS final_price, i.quantityPurchased
FROM receipts r JOIN receiptItems i ON i.receiptId = r.id JOIN brands b ON b.barcode = i.barcode
WHERE r.rewardsReceiptStatus = 'FINISHED' AND b.cpgId IS NOT NULL"""
)
