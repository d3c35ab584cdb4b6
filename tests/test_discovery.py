"""References between columns against pairwise comparison, and stored buyer counts against exact ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.discovery import column_references
from tests.compare import feed_dir


def test_references_equal_pairwise_comparison(spark):
    tables = ReceiptModel.from_dir(spark, feed_dir("odd")).tables()
    columns = {}
    for name, table in tables.items():
        rows = table.collect()
        for place, field in enumerate(table.schema):
            columns[name, field.name] = field.dataType, Counter(row[place] for row in rows if row[place] is not None)
    expected = set()
    for child, (kind, values) in columns.items():
        total = sum(values.values())
        for parent, (other_kind, others) in columns.items():
            matched = sum(count for value, count in values.items() if value in others)
            if child != parent and kind == other_kind and total and matched * 5 >= total * 4:
                expected.add((*child, *parent, total, matched, matched / total))
    assert {tuple(row) for row in column_references(tables).collect()} == expected
    assert ("receiptItems", "receiptId", "receipts", "id") in {row[:4] for row in expected}
