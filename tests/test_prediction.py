"""The rejection model by held-out accuracy, with leakage and save/load checks."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.prediction import (
    is_test_id,
    labelled_receipts,
    scan_time_features,
    scans_in_hour_before,
    score_receipts,
    train_rejection_model,
)
from tests.compare import feed_dir

PROCESSING_FIELDS = (
    "rewardsReceiptStatus", "finishedDate", "pointsAwardedDate", "pointsEarned", "bonusPointsEarned", "modifyDate",
)


def test_held_out_auc_and_saved_model(spark, tmp_path):
    m = ReceiptModel.from_dir(spark, feed_dir("sf0.01"))
    examples = labelled_receipts(m.receipts).drop(*PROCESSING_FIELDS)
    features = scan_time_features(examples, m.receipts, m.items, m.brands, m.users).persist()
    model_dir = str(tmp_path / "model")
    model = train_rejection_model(features, model_dir)
    scored = score_receipts(model, features.where(is_test_id()))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="p_rejected", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored)
    assert auc >= 0.65
    rows = scored.collect()
    assert all(0.0 <= r.p_rejected <= 1.0 for r in rows)
    assert all(r.id[-1] in "cdef" for r in rows)
    again = score_receipts(PipelineModel.load(model_dir), features.where(is_test_id())).collect()
    assert sorted((r.id, round(r.p_rejected, 9)) for r in again) == sorted((r.id, round(r.p_rejected, 9)) for r in rows)


def test_scan_counts_look_back_only_and_ignore_status(spark):
    """Made-up scans of one user at minutes 0, 30, 50 and 95."""
    rows = [(str(m), "u", f"2021-01-01 {10 + m // 60}:{m % 60:02d}:00") for m in (0, 30, 50, 95)]
    receipts = spark.createDataFrame(rows, "id string, userId string, t string").selectExpr(
        "id", "userId", "cast(t as timestamp_ntz) as dateScanned"
    )
    found = {row.id: row.scans_same_hour for row in scans_in_hour_before(receipts).collect()}
    assert found == {"0": 1, "30": 2, "50": 3, "95": 2}
