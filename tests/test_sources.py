"""Feed readers: JSON Lines feeds give the same model as Parquet feeds, and bad lines fail."""

from __future__ import annotations

import os

import pytest

from receiptlens.operators.model import ReceiptModel
from receiptlens.sources.feeds import FeedPaths, read_receipts
from tests.compare import feed_dir

FEEDS = ("user_docs", "brand_docs", "receipt_docs")


def test_json_lines_round_trip(spark, tmp_path):
    source = feed_dir("sf0.001")
    for feed in FEEDS:
        spark.read.parquet(os.path.join(source, f"{feed}.parquet")).write.json(str(tmp_path / f"{feed}.json"))
    from_json = ReceiptModel.from_paths(spark, FeedPaths.in_dir(str(tmp_path), suffix=".json"))
    from_parquet = ReceiptModel.from_dir(spark, source)
    for name, table in from_parquet.tables().items():
        other = from_json.tables()[name].select(*table.columns)
        assert table.exceptAll(other).count() == 0, name
        assert other.exceptAll(table).count() == 0, name


def test_malformed_json_line_fails(spark, tmp_path):
    # made-up receipt documents for the test; the second line is cut off
    path = tmp_path / "receipt_docs.json"
    path.write_text('{"_id": {"$oid": "a1"}, "totalSpent": "1.00"}\n{"_id": {"$oid": "a2"}, "totalSp\n')
    with pytest.raises(Exception):
        read_receipts(spark, str(path)).collect()
