"""Reference SQL (DuckDB, over the raw feed views) for the catalog hygiene jobs.

Components come from a recursive transitive closure and name pairs from a
comparison of every pair of names: fine for test-sized catalogs, which is all
these statements are for.
"""

from __future__ import annotations

from receiptlens.plans.model_sql import WS, with_model

_COMPONENTS = """
links AS (SELECT DISTINCT barcode, name FROM brands WHERE barcode IS NOT NULL AND name IS NOT NULL),
adj AS (SELECT DISTINCT l1.barcode AS b1, l2.barcode AS b2 FROM links l1 JOIN links l2 ON l1.name = l2.name),
reach AS (
  SELECT b1 AS b, b1 AS c FROM adj
  UNION
  SELECT r.b, a.b2 FROM reach r JOIN adj a ON a.b1 = r.c
),
comp AS (SELECT b AS barcode, min(c) AS component FROM reach GROUP BY b),
sizes AS (
  SELECT c.component, count(DISTINCT l.barcode) AS barcodes, count(DISTINCT l.name) AS names
  FROM comp c JOIN links l ON l.barcode = c.barcode GROUP BY c.component
)"""

BARCODE_NAME_COMPONENTS_SQL = with_model(
    "SELECT c.barcode, c.component, s.barcodes, s.names FROM comp c JOIN sizes s USING (component)",
    _COMPONENTS,
).replace("WITH ", "WITH RECURSIVE ", 1)

_NAME_GRAMS = f"""
names AS (SELECT DISTINCT name, lower(trim(name, {WS})) AS s FROM brands WHERE name IS NOT NULL),
grams AS (
  SELECT name, list_distinct(CASE WHEN length(s) < 3 THEN [s]
    ELSE list_transform(range(1, length(s) - 1), lambda i: substring(s, i, 3)) END) AS g
  FROM names
),
scored AS (
  SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.g, b.g)) AS inter,
    len(a.g) + len(b.g) - len(list_intersect(a.g, b.g)) AS uni
  FROM grams a JOIN grams b ON a.name < b.name
)"""

FUZZY_BRAND_NAME_PAIRS_SQL = with_model(
    "SELECT name_a, name_b, inter::DOUBLE / uni AS similarity FROM scored WHERE inter >= 0.8 * uni - 1e-9",
    _NAME_GRAMS,
)
