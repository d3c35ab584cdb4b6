"""The report jobs publish exactly what the questions and checks return."""

from __future__ import annotations

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans import jobs
from receiptlens.sources import sinks
from tests.compare import assert_same_rows, feed_dir


def _round_trip(spark, tmp_path, job, questions, name_col, count_col):
    directory = feed_dir("sf0.001")
    root = str(tmp_path / "out")
    summary = {r[name_col]: r[count_col] for r in job(spark, directory, root=root).collect()}
    assert set(summary) == set(questions)
    model = ReceiptModel.from_dir(spark, directory)
    for name, make in questions.items():
        published = sinks.read_current(spark, f"{root}/{name}").collect()
        assert len(published) == summary[name], name
        assert_same_rows(published, make(model).collect())


def test_business_report_round_trip(spark, tmp_path):
    _round_trip(spark, tmp_path, jobs.business_report, jobs.BUSINESS_QUESTIONS, "question", "row_count")


def test_quality_report_round_trip(spark, tmp_path):
    _round_trip(spark, tmp_path, jobs.quality_report, jobs.QUALITY_CHECKS, "check_name", "finding_rows")


def test_rerun_replaces_instead_of_appending(spark, tmp_path):
    directory = feed_dir("sf0.001")
    root = str(tmp_path / "out")
    first = {r.question: r.row_count for r in jobs.business_report(spark, directory, root=root).collect()}
    second = {r.question: r.row_count for r in jobs.business_report(spark, directory, root=root).collect()}
    assert first == second
    for name, n in second.items():
        assert sinks.read_current(spark, f"{root}/{name}").count() == n
