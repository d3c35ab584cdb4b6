"""Repairs, product facts and user predictions on the feeds and on small made-up documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.jobs import load_json_lines_feeds, read_published_model
from receiptlens.plans.products import fill_missing_brand_codes, learn_brand_terms, predict_brand_codes
from receiptlens.plans.repairs import complete_missing_parents, repeated_paper_receipts, stand_in_parents
from receiptlens.plans.retention import CUTOFF, at, user_return_model
from receiptlens.sources import sinks
from receiptlens.sources.feeds import RECEIPT_DOC_SCHEMA, FeedPaths
from tests.compare import feed_dir

DAY = 86_400_000


def receipt(spark, number, lines, user="u1", scanned=5, total="10.00", purchased=3):
    """A made-up receipt document; lines are (barcode, price)."""
    empty = dict.fromkeys(RECEIPT_DOC_SCHEMA.fieldNames())
    items = None if lines is None else [{"barcode": barcode, "finalPrice": price} for barcode, price in lines]
    dates = {"dateScanned": {"$date": scanned * DAY}, "purchaseDate": {"$date": purchased * DAY}}
    return empty | dates | {"_id": {"$oid": number}, "userId": user, "totalSpent": total, "rewardsReceiptItemList": items}


def test_repeated_papers_ignore_order_repetition_and_spelling_of_numbers(spark):
    rows = [
        receipt(spark, "a", [("1", "3.5"), ("2", None)], scanned=9),
        receipt(spark, "b", [("2", "n/a"), (" 1\t", "3.50"), ("1", "3.500")], "u2", total=" 10 "),
        receipt(spark, "b", [("1", "3.50"), ("2", None), (None, None)], None, scanned=7),
        receipt(spark, "c", [("1", "3.5"), ("2", None)], total="10.01"),
        receipt(spark, "d", [("1", "3.5")]),
        receipt(spark, "e", [(None, "x")]),
        receipt(spark, "f", [(None, None)]),
        receipt(spark, "g", None),
        receipt(spark, "h", []),
        receipt(spark, "i", [(None, "0.1")]),
        receipt(spark, "j", [("0.1", None)]),
        receipt(spark, "k", [("1", "3.5"), ("2", None)], purchased=4),
    ]
    found = repeated_paper_receipts(spark.createDataFrame(rows, RECEIPT_DOC_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 2, 2), ("b", "b", 2, 2)]


def test_completing_a_completed_model_adds_nothing(spark, tmp_path):
    m = ReceiptModel.from_dir(spark, feed_dir("odd"))
    added = complete_missing_parents(m, str(tmp_path))
    users, brands = (sinks.read_current(spark, f"{tmp_path}/{name}") for name in ("users", "brands"))
    assert added.count() == users.where("inferred").count() + brands.where("inferred").count() > 0
    completed = ReceiptModel(users, brands, m.receipts, m.items)
    assert stand_in_parents(completed).count() == 0
    again = complete_missing_parents(completed, str(tmp_path / "again"))
    assert again.count() == 0
    assert sinks.read_current(spark, f"{tmp_path}/again/users").exceptAll(users).count() == 0
    assert users.where("not inferred").drop("inferred").exceptAll(m.users).count() == 0


def test_brand_codes_are_learned_from_other_receipts(spark, tmp_path):
    items = ReceiptModel.from_dir(spark, feed_dir("sf0.01")).items
    rows = fill_missing_brand_codes(items, str(tmp_path))
    share, lines, texts, pairs = rows.agg(
        F.avg((F.col("brand_code") == F.col("predicted_code")).cast("double")),
        F.count("predicted_code"),
        F.count_distinct("description"),
        F.count_distinct("description", "predicted_code"),
    ).first()
    assert share >= 0.9 and lines == rows.count() and texts == pairs
    filled = sinks.read_current(spark, f"{tmp_path}/receiptItems")
    assert filled.drop("inferredBrandCode").exceptAll(items).count() == 0 and filled.count() == items.count()
    usable = "brandCode <> 'None' and trim(brandCode) <> ''"
    assert filled.where(f"inferredBrandCode is not null and {usable}").count() == 0
    assert filled.where(f"inferredBrandCode is null and description is not null and not coalesce({usable}, false)").count() == 0


def test_telling_words_outvote_common_ones(spark):
    """Made-up products of two brands; unknown words get the most common code."""
    examples = [("Acme whole milk", "ACME"), ("Acme oat milk", "ACME"), ("Zed whole oat milk", "ZED"), ("Zed oat milk", "ZED"), ("Zed tea", "ZED")]
    model = learn_brand_terms(spark.createDataFrame(examples, "description string, brand_code string"))
    texts = spark.createDataFrame([("ACME whole oat milk",), ("zed",), ("nothing known",), ("",)], "description string")
    assert dict(map(tuple, predict_brand_codes(texts, model).collect())) == {
        "ACME whole oat milk": "ACME", "zed": "ZED", "nothing known": "ZED", "": "ZED",
    }


def test_return_predictions_use_nothing_from_after_the_cutoff(spark):
    m = ReceiptModel.from_dir(spark, feed_dir("sf0.01"))
    scored = user_return_model(m.receipts, m.users).checkpoint()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", metricName="areaUnderROC").evaluate(scored)
    assert auc >= 0.7
    later = (F.col("dateScanned") >= at(CUTOFF)) | (F.col("modifyDate") >= at(CUTOFF))
    early_users = m.users.withColumn("lastLogin", F.lit(None)).withColumn("active", F.lit(None))
    before = dict(user_return_model(m.receipts.where(~later), early_users).select("userId", "p_return").collect())
    now = dict(scored.select("userId", "p_return").collect())
    assert all(abs(now[user] - p) < 1e-6 for user, p in before.items())


def test_return_model_without_two_outcomes(spark):
    m = ReceiptModel.from_dir(spark, feed_dir("sf0.001"))
    early = user_return_model(m.receipts, m.users, dt.datetime(2020, 2, 10)).collect()
    assert all(0 <= row.p_return <= 1 for row in early)
    assert user_return_model(m.receipts.limit(0), m.users).count() == 0


def write_lines(folder, name, documents):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.jsonl").write_text("\n".join(line if isinstance(line, str) else json.dumps(line) for line in documents))


def test_json_lines_keep_unknown_fields_and_fail_on_malformed_lines(spark, tmp_path):
    """Made-up documents: a field known to no schema appears in one line of one receipt only."""
    lines = [{"barcode": "007 "}, {"barcode": "007", "shelf": 1}, {"barcode": "007"}]
    write_lines(tmp_path, "user_docs", [{"_id": {"$oid": "u"}, "nick": "N"}, {"_id": {"$oid": "u"}}])
    write_lines(tmp_path, "brand_docs", [{"_id": {"$oid": "b"}, "barcode": "007"}])
    write_lines(tmp_path, "receipt_docs", [{"_id": {"$oid": "r"}, "rewardsReceiptItemList": lines}, {"_id": {"$oid": "s"}}])
    paths = FeedPaths.in_dir(str(tmp_path), ".jsonl")
    found = {tuple(row)[:2]: tuple(row)[2:] for row in load_json_lines_feeds(spark, paths, str(tmp_path / "model")).collect()}
    assert found["users", "nick"] == (2, 1) and found["receiptItems", "shelf"] == (3, 1)
    assert found["receiptItems", "barcode"] == (3, 2) and found["brands", "cpgId"] == (1, 0)
    barcodes = read_published_model(spark, str(tmp_path / "model")).items.select("barcode").distinct()
    assert {row.barcode for row in barcodes.collect()} == {"007", None}
    write_lines(tmp_path, "brand_docs", [{"_id": {"$oid": "b"}}, '{"_id": {"$oid": '])
    with pytest.raises(Exception, match="(?i)malformed"):
        load_json_lines_feeds(spark, paths, str(tmp_path / "other"))


def test_papers_are_digested_once(spark, capsys):
    """What follows reads the stored digests, not the lines again."""
    rows = [receipt(spark, number, [("1", "2.50")]) for number in ("a", "b")]
    repeated_paper_receipts(spark.createDataFrame(rows, RECEIPT_DOC_SCHEMA)).explain(True)
    assert "rewardsReceiptItemList" not in capsys.readouterr().out
