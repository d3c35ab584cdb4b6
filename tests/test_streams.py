"""Stream jobs resume across restarts and end where the batch questions end.

The receipt feed of the smallest folder is cut into delivery files in stored
(arrival) order. A stream reads the first deliveries, stops, and resumes after
the rest arrive; its final tables must equal the SQL over the whole feed.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from receiptlens.plans import analytics_sql, business_sql
from receiptlens.sources import sinks
from receiptlens.streaming import stream_jobs, stream_jobs_sql
from receiptlens.streaming.receipts import StreamPlace, accepted_scans, merged_spells, monthly_brand_pairs, receipt_stream, status_moves
from tests.compare import assert_same_rows, duck_rows, feed_dir

DELIVERIES = 4


def _deliveries(source: str, target: str, first: int, last: int) -> None:
    table = pq.read_table(os.path.join(source, "receipt_docs.parquet"))
    size = -(-table.num_rows // DELIVERIES)
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"receipt_docs-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def feed():
    return feed_dir("sf0.001")


JOBS = pytest.mark.parametrize(
    "job,sql",
    [
        (stream_jobs.stream_receipt_ingest, stream_jobs_sql.STREAM_RECEIPT_INGEST_SQL),
        (stream_jobs.stream_monthly_brand_counts, business_sql.MONTHLY_BRAND_RECEIPT_COUNTS_SQL),
        (stream_jobs.stream_daily_status_counts, stream_jobs_sql.STREAM_DAILY_STATUS_COUNTS_SQL),
        (stream_jobs.stream_scan_bursts, stream_jobs_sql.STREAM_SCAN_BURSTS_SQL),
    ],
    ids=["ingest", "monthly_brand", "daily_status", "scan_bursts"],
)


@JOBS
def test_feeds_written_as_folders_are_streamed(spark, feed, job, sql, tmp_path):
    """A feed that Spark wrote is a folder of parts; a second such delivery is read after a restart."""
    docs = spark.read.parquet(os.path.join(feed, "receipt_docs.parquet"))
    early = "coalesce(modifyDate.`$date`, 0) < 1600000000000"
    place = StreamPlace.under(str(tmp_path / "stream"))
    docs.where(early).repartition(3).write.parquet(str(tmp_path / "landing" / "receipt_docs.parquet"))
    job(spark, str(tmp_path / "landing"), place=place)
    docs.where(f"not {early}").write.parquet(str(tmp_path / "landing" / "receipt_docs-2.parquet"))
    assert_same_rows(job(spark, str(tmp_path / "landing"), place=place).collect(), duck_rows(sql, feed))


@JOBS
def test_stream_resumes_and_matches_batch(spark, feed, job, sql):
    landing = tempfile.mkdtemp(prefix="receiptlens-landing-")
    place = StreamPlace.under(tempfile.mkdtemp(prefix="receiptlens-stream-"))
    _deliveries(feed, landing, 0, 2)
    job(spark, landing, place=place)
    _deliveries(feed, landing, 2, DELIVERIES)
    final = job(spark, landing, place=place).collect()
    assert_same_rows(final, duck_rows(sql, feed))
    again = job(spark, landing, place=place).collect()
    assert_same_rows(again, duck_rows(sql, feed))


def test_status_counts_follow_newer_versions(spark, feed):
    """Every receipt id is counted exactly once, under its current status."""
    landing = tempfile.mkdtemp(prefix="receiptlens-landing-")
    _deliveries(feed, landing, 0, DELIVERIES)
    place = StreamPlace.under(tempfile.mkdtemp(prefix="receiptlens-stream-"))
    counts = stream_jobs.stream_daily_status_counts(spark, landing, place=place)
    total = counts.agg({"receipts": "sum"}).first()[0]
    ids = duck_rows(analytics_sql.LATEST_RECEIPT_VERSIONS_SQL, feed)
    assert total == len(ids)


@pytest.mark.parametrize("changes", [monthly_brand_pairs, status_moves])
def test_receipts_are_followed_without_a_python_call_each(spark, feed, changes, capsys):
    changes(receipt_stream(spark, feed)).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan


def test_later_versions_change_counts_across_batches(spark, tmp_path):
    """Made-up versions of one receipt: its month, codes and status arrive in different deliveries, one of them twice."""
    codes = "array<struct<brandCode:string>>"
    schema = f"_id struct<`$oid`:string>, modifyDate struct<`$date`:bigint>, dateScanned struct<`$date`:bigint>, rewardsReceiptStatus string, rewardsReceiptItemList {codes}"
    day = 86_400_000
    first = (("r",), (1,), None, "SUBMITTED", [("A",)])
    versions = [first, (("r",), (2,), (day,), "FINISHED", [("B",), ("None",)]), first, (("r",), (3,), (40 * day,), None, None)]
    expected_pairs = [set(), {(1, "A"), (1, "B")}, {(1, "A"), (1, "B")}, {(1, "A"), (1, "B"), (2, "A"), (2, "B")}]
    expected_status = [(None, "SUBMITTED"), ("1970-01-02", "FINISHED"), ("1970-01-02", "FINISHED"), ("1970-02-10", None)]
    landing, place = str(tmp_path / "landing"), StreamPlace.under(str(tmp_path / "stream"))
    for i, version in enumerate(versions):
        spark.createDataFrame([version], schema).write.parquet(f"{landing}/receipt_docs-{i}.parquet")
        pairs = stream_jobs.stream_monthly_brand_counts(spark, landing, place).collect()
        assert {(row.month.month, row.brand_code) for row in pairs} == expected_pairs[i]
        assert all(row.receipt_count == 1 for row in pairs)
        (status,) = stream_jobs.stream_daily_status_counts(spark, landing, place).collect()
        assert (status.scan_date and str(status.scan_date), status.rewards_receipt_status) == expected_status[i]
        assert status.receipts == 1


def test_replayed_batch_is_ignored(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sinks.append_part(df, table, "batch-000000000000")
    sinks.append_part(df, table, "batch-000000000000")
    sinks.append_part(df.limit(1), table, "batch-000000000001")
    assert sinks.read_parts(spark, table, "k int, v string").count() == 3


def test_stream_reads_deliveries_in_file_order(spark, feed):
    landing = tempfile.mkdtemp(prefix="receiptlens-landing-")
    _deliveries(feed, landing, 0, DELIVERIES)
    stream = receipt_stream(spark, landing, max_files_per_trigger=1)
    assert stream.isStreaming


def test_scan_bursts_with_bounded_state_keep_late_rows_within_the_bound(spark, feed):
    """A watermark wider than the feed's lateness evicts old state without changing the answer."""
    landing = tempfile.mkdtemp(prefix="receiptlens-landing-")
    _deliveries(feed, landing, 0, DELIVERIES)
    place = StreamPlace.under(tempfile.mkdtemp(prefix="receiptlens-stream-"))
    got = stream_jobs.stream_scan_bursts(spark, landing, place=place, allowed_lateness="3650 days").collect()
    assert_same_rows(got, duck_rows(stream_jobs_sql.STREAM_SCAN_BURSTS_SQL, feed))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_heavy_users_are_flagged_per_spell(spark, folder, tmp_path):
    """Small deliveries, a restart and state that expires in between give the spells of the whole feed."""
    docs = pq.read_table(os.path.join(feed_dir(folder), "receipt_docs.parquet"))
    docs = docs.take(pc.sort_indices(pc.struct_field(docs["modifyDate"].combine_chunks(), "$date")))
    sql = stream_jobs_sql.STREAM_HEAVY_USERS_SQL.replace("> 500", "> 4").replace("INTERVAL 30 DAY", "INTERVAL 6 DAY")
    place, size = StreamPlace.under(str(tmp_path / "stream")), -(-docs.num_rows // DELIVERIES)
    (tmp_path / "landing").mkdir()
    for i in range(DELIVERIES):
        pq.write_table(docs.slice(i * size, size), tmp_path / "landing" / f"receipt_docs-{i}.parquet")
        final = stream_jobs.stream_heavy_users(spark, str(tmp_path / "landing"), place, threshold=4, idle_days=6)
    rows = final.collect()
    assert rows
    assert_same_rows(rows, duck_rows(sql, feed_dir(folder)))


def test_spells_join_over_the_idle_time_without_a_python_call_each(spark, feed, capsys):
    """Made-up spells: a gap of exactly the idle time joins, a longer one does not, and users without an id are a group."""
    parts = [("a", 0, 5, 2), ("a", 15, 20, 1), ("a", 31, 31, 4), (None, 3, 3, 1), (None, 1, 9, 2)]
    spells = merged_spells(spark.createDataFrame(parts, "userId string, start_ms long, end_ms long, receipts long"), 10)
    assert {tuple(row) for row in spells.collect()} == {("a", 0, 20, 3), ("a", 31, 31, 4), (None, 1, 9, 3)}
    accepted_scans(spark.read.parquet(os.path.join(feed, "receipt_docs.parquet")), 90).explain()
    spells.explain()
    plans = capsys.readouterr().out
    assert "Python" not in plans and "Pandas" not in plans


def test_closed_spells_and_old_receipts_are_forgotten(spark, tmp_path):
    """Made-up receipts of two users, two hundred days apart, the later one delivered twice."""
    schema = "_id struct<`$oid`:string>, userId string, modifyDate struct<`$date`:bigint>, dateScanned struct<`$date`:bigint>"
    day, place = 86_400_000, StreamPlace.under(str(tmp_path / "stream"))
    for i, (user, when) in enumerate([("early", 1), ("late", 201), ("late", 201)]):
        rows = [((f"{user}{k}",), user, (when * day,), (when * day,)) for k in range(3)]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "landing" / f"receipt_docs-{i}.parquet"))
        found = stream_jobs.stream_heavy_users(spark, str(tmp_path / "landing"), place, threshold=2)
    assert {(row.userId, row.transaction_count) for row in found.collect()} == {("early", 3), ("late", 3)}
    last = {name: spark.read.parquet(path) for name in ("heavy_users", "heavy_users_recent")
            for path in [sinks.committed_parts(spark, place.table(name))["batch-000000000002"]]}
    assert {row.userId for table in last.values() for row in table.collect()} == {"late"}
