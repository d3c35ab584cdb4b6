"""Receipt-feed streams: exactly-once ingestion and continuously updated counts.

The receipt feed is read with Structured Streaming from a folder that receives
deliveries (``receipt_docs*.parquet`` by default); file order is arrival
order and the source's file log is the saved progress. Every stream writes
through ``foreachBatch`` into an append-only table whose parts are named by
micro-batch id (``sources.sinks.append_part``): a batch that runs again after a
stop writes a second attempt that readers ignore, so no row is lost or
repeated. Outputs are read back with ``read_parts``.

State lives in Spark's state store (that of heavy users in tables) and grows with the data (every distinct
receipt row, or the few fields a count needs of each version); on a cluster the RocksDB
state store provider keeps it off the JVM heap. Keys are receipt ids or
(user, clock hour) pairs, so the hot user never lands in one state partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.functions.columns import epoch_millis_to_ntz, is_branded, month_start, parse_decimal, unwrap_date, unwrap_oid
from receiptlens.operators.model import RECEIPT_DATE_FIELDS, explode_receipt_items, normalize_receipts
from receiptlens.operators.normalize import replace_columns, rows_not_in
from receiptlens.sources import sinks
from receiptlens.sources.feeds import RECEIPT_DOC_SCHEMA, merge_declared

DELIVERY_GLOB = "receipt_docs*.parquet"

STREAM_RECEIPT_COLUMNS = (
    "id", "userId", "rewardsReceiptStatus", "totalSpent", "dateScanned", "modifyDate", "purchaseDate",
)


@dataclass(frozen=True)
class StreamPlace:
    """Where one stream keeps its progress (checkpoint) and its output tables."""

    checkpoints: str
    tables: str

    @staticmethod
    def under(root: str) -> "StreamPlace":
        root = root.rstrip("/")
        return StreamPlace(checkpoints=f"{root}/_checkpoints", tables=f"{root}/tables")

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    def table(self, name: str) -> str:
        return f"{self.tables}/{name}"


def receipt_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str = DELIVERY_GLOB,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The raw receipt documents of a delivery folder as a stream, in file (arrival) order.

    A delivery is a file or, as Spark writes it, a folder of files. Fields that the
    files carry beyond the declared ones are kept, as in batch reads.
    """
    deliveries = f"{source_dir.rstrip('/')}/{glob}"
    found = spark.read.option("mergeSchema", "true").parquet(deliveries).schema
    reader = spark.readStream.schema(merge_declared(RECEIPT_DOC_SCHEMA, found)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(deliveries)


def _batch_writer(table_dir: str, finish=None):
    """A foreachBatch function appending each batch as one committed part named by its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        sinks.append_part(out, table_dir, f"batch-{batch_id:012d}")

    return write


def run_to_end(stream: DataFrame, checkpoint: str, write, output_mode: str = "append") -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- exactly-once ingestion -------------------------------------------------


def ingest_receipt_stream(raw: DataFrame, place: StreamPlace) -> None:
    """Stream raw documents into the receipts and receipt items tables.

    Each table drops whole-row duplicates however far apart they arrive
    (state keyed by the whole row); differing versions of one id all stay.
    """
    receipts = normalize_receipts(raw).dropDuplicates()
    run_to_end(receipts, place.checkpoint("receipts"), _batch_writer(place.table("receipts")))
    items = explode_receipt_items(raw).dropDuplicates()
    run_to_end(items, place.checkpoint("receiptItems"), _batch_writer(place.table("receiptItems")))


def streamed_table(spark: SparkSession, place: StreamPlace, name: str, schema: T.StructType | str) -> DataFrame:
    return sinks.read_parts(spark, place.table(name), schema)


# --- what is known of a receipt, before and after a micro-batch --------------


def receipt_versions_seen(docs: DataFrame, *fields: str) -> DataFrame:
    """Per receipt id in a micro-batch: all ``versions`` of the fields so far, and the ``earlier`` ones among them.

    The state holds each version with the time of the micro-batch that brought
    it. Spark keeps that time in the checkpoint, so a batch that runs again
    after a stop gives the same rows. To be written in update mode.
    """
    version = F.struct("arrived", *fields)
    seen = docs.withColumn("arrived", F.current_timestamp()).groupBy("receiptId").agg(F.collect_set(version).alias("seen"))

    def values(versions: Column) -> Column:
        return F.transform(versions, lambda v: F.struct(*[v.getField(name).alias(name) for name in fields]))

    earlier = F.filter("seen", lambda v: v.getField("arrived") != F.current_timestamp())
    return seen.select("receiptId", values(F.col("seen")).alias("versions"), values(earlier).alias("earlier"))


# --- distinct receipts per brand code and scan month ------------------------

def monthly_brand_pairs(raw: DataFrame) -> DataFrame:
    """New (month, brand_code) pairs per receipt as documents stream in.

    The batch question pairs every scan month of any version of a receipt with
    every branded code on any of its versions, so a pair is new unless both its
    month and its code arrived before.
    """
    lines = F.coalesce(F.col("rewardsReceiptItemList"), F.array())
    codes = F.array_distinct(
        F.filter(F.transform(lines, lambda l: l.getField("brandCode")), lambda c: is_branded(c))
    )
    docs = raw.select(
        unwrap_oid("_id").alias("receiptId"),
        month_start(unwrap_date("dateScanned")).alias("month"),
        codes.alias("codes"),
    )

    def months_of(versions: str) -> Column:
        return F.array_compact(F.array_distinct(F.col(versions).getField("month")))

    def codes_of(versions: str) -> Column:
        return F.array_distinct(F.flatten(F.col(versions).getField("codes")))

    known = [months_of("earlier").alias("months"), codes_of("earlier").alias("known_codes")]
    by_month = receipt_versions_seen(docs, "month", "codes").select(
        F.explode(months_of("versions")).alias("month"), codes_of("versions").alias("codes"), *known
    )
    pairs = by_month.select("month", F.explode("codes").alias("brand_code"), "months", "known_codes")
    return pairs.where("not (array_contains(months, month) and array_contains(known_codes, brand_code))").select(
        "month", "brand_code"
    )


def count_monthly_brand_stream(raw: DataFrame, place: StreamPlace) -> None:
    """Append per-batch increments of distinct receipts per (month, brand_code)."""

    def increments(batch: DataFrame) -> DataFrame:
        return batch.groupBy("month", "brand_code").agg(F.count(F.lit(1)).alias("receipt_count"))

    run_to_end(
        monthly_brand_pairs(raw),
        place.checkpoint("monthly_brand_counts"),
        _batch_writer(place.table("monthly_brand_counts"), increments),
        output_mode="update",
    )


MONTHLY_BRAND_SCHEMA = "month date, brand_code string, receipt_count bigint"


def monthly_brand_counts(spark: SparkSession, place: StreamPlace) -> DataFrame:
    parts = sinks.read_parts(spark, place.table("monthly_brand_counts"), MONTHLY_BRAND_SCHEMA)
    return parts.groupBy("month", "brand_code").agg(
        F.sum("receipt_count").cast("bigint").alias("receipt_count")
    )


# --- receipts by scan day and current status --------------------------------

def status_moves(raw: DataFrame) -> DataFrame:
    """Per receipt whose group changes: -1 on the group it leaves, if any, and +1 on the one it joins.

    The current version has the latest modifyDate, then the greatest status
    (byte order), then the greatest dateScanned, a null losing each time, which
    is how Spark orders structs. Versions still tied share scan day and status.
    """
    docs = raw.select(
        unwrap_oid("_id").alias("receiptId"),
        F.col("modifyDate").getField("$date").alias("modify_ms"),
        F.col("rewardsReceiptStatus").alias("status"),
        F.col("dateScanned").getField("$date").alias("scan_ms"),
    )
    current = receipt_versions_seen(docs, "modify_ms", "status", "scan_ms").select(
        F.array_max("earlier").alias("old"), F.array_max("versions").alias("new")
    )

    def move(version: str, delta: int) -> Column:
        fields = F.col(version)
        return F.struct(
            fields.getField("scan_ms").alias("scan_ms"),
            fields.getField("status").alias("rewards_receipt_status"),
            F.lit(delta).cast("long").alias("delta"),
        )

    joins = F.array(move("new", 1))
    moves = F.when(F.col("old").isNull(), joins).when(
        ~(F.struct("old.scan_ms", "old.status").eqNullSafe(F.struct("new.scan_ms", "new.status"))),
        F.array(move("old", -1), move("new", 1)),
    )
    return current.select(F.inline(moves))


def count_daily_status_stream(raw: DataFrame, place: StreamPlace) -> None:
    def increments(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy(epoch_millis_to_ntz("scan_ms").cast("date").alias("scan_date"), "rewards_receipt_status")
            .agg(F.sum("delta").cast("bigint").alias("receipts"))
        )

    run_to_end(
        status_moves(raw),
        place.checkpoint("daily_status_counts"),
        _batch_writer(place.table("daily_status_counts"), increments),
        output_mode="update",
    )


DAILY_STATUS_SCHEMA = "scan_date date, rewards_receipt_status string, receipts bigint"


def daily_status_counts(spark: SparkSession, place: StreamPlace) -> DataFrame:
    parts = sinks.read_parts(spark, place.table("daily_status_counts"), DAILY_STATUS_SCHEMA)
    summed = parts.groupBy("scan_date", "rewards_receipt_status").agg(
        F.sum("receipts").cast("bigint").alias("receipts")
    )
    return summed.where(F.col("receipts") > 0)


# --- scan bursts per clock hour ---------------------------------------------


def hourly_scan_counts(raw: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Running distinct receipts per (user, clock hour of dateScanned), updated per batch.

    The hour is cut on the epoch milliseconds (``hour_ms``), so it is the UTC
    clock hour whatever the session time zone. With ``allowed_lateness`` (for
    example ``"61 days"``) that hour is also an event-time watermark: state for
    hours older than the latest scan seen minus that delay is dropped, and
    receipts arriving later than that no longer count. Without it every late
    receipt counts and the state grows with the data.
    """
    hour = F.lit(3_600_000)
    scans = raw.select(
        F.col("userId"),
        (F.floor(F.col("dateScanned").getField("$date") / hour) * hour).alias("hour_ms"),
        unwrap_oid("_id").alias("receiptId"),
    ).where(F.col("userId").isNotNull() & F.col("hour_ms").isNotNull())
    scans = scans.withColumn("event_hour", F.timestamp_millis("hour_ms"))
    if allowed_lateness:
        scans = scans.withWatermark("event_hour", allowed_lateness)
    distinct = scans.dropDuplicates(["userId", "event_hour", "hour_ms", "receiptId"])
    return distinct.groupBy("userId", "event_hour", "hour_ms").agg(F.count(F.lit(1)).alias("receipts"))


def alert_scan_bursts_stream(
    raw: DataFrame, place: StreamPlace, threshold: int = 10, allowed_lateness: str | None = None
) -> None:
    """Append an alert row whenever a (user, hour) count is updated at or above ``threshold``."""

    def alerts(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("receipts") >= threshold).select(
            "userId",
            epoch_millis_to_ntz("hour_ms").alias("window_start"),
            F.col("receipts").cast("bigint").alias("receipts"),
        )

    run_to_end(
        hourly_scan_counts(raw, allowed_lateness),
        place.checkpoint("hourly_scan_counts"),
        _batch_writer(place.table("hourly_scan_alerts"), alerts),
        output_mode="update",
    )


SCAN_ALERT_SCHEMA = "userId string, window_start timestamp_ntz, receipts bigint"


def scan_burst_alerts(spark: SparkSession, place: StreamPlace) -> DataFrame:
    """The latest (largest) alert per (user, hour): counts only grow."""
    parts = sinks.read_parts(spark, place.table("hourly_scan_alerts"), SCAN_ALERT_SCHEMA)
    return parts.groupBy("userId", "window_start").agg(F.max("receipts").alias("receipts")).select(
        "userId",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "receipts",
    )


# --- users with very many receipts in one spell of activity -------------------

SPELL_SCHEMA = "userId string, start_ms bigint, end_ms bigint, receipts bigint, open boolean"
SCAN_SCHEMA = "userId string, scan_ms bigint, modify_ms bigint, content binary"
DAY_MS = 86_400_000


def accepted_scans(docs: DataFrame, late_days: int) -> DataFrame:
    """One row per document that came within ``late_days`` of its scan; ``content`` is a digest of its receipts row."""
    # Dates stay milliseconds, which are equal exactly if the dates are.
    fields = {date: F.col(date).getField("$date") for date in RECEIPT_DATE_FIELDS}
    rows = replace_columns(docs.drop("rewardsReceiptItemList"), {**fields, "_id": unwrap_oid("_id"), "totalSpent": parse_decimal("totalSpent")})
    rows = rows.where(F.col("modifyDate") - F.col("dateScanned") <= late_days * DAY_MS)
    content = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return rows.select("userId", F.col("dateScanned").alias("scan_ms"), F.col("modifyDate").alias("modify_ms"), content.alias("content"))


def merged_spells(parts: DataFrame, idle_ms: int) -> DataFrame:
    """Per user: (start_ms, end_ms, receipts) of parts of spells, joined where at most the idle time lies between them."""
    by_start = Window.partitionBy("userId").orderBy("start_ms")
    reached = F.max("end_ms").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start_ms") - F.col("reached") <= idle_ms, 0).otherwise(1)
    rows = parts.withColumn("reached", reached).withColumn("begins", begins)
    rows = rows.withColumn("spell", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("userId", "spell").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("receipts").alias("receipts")
    ).drop("spell")


def _state_before(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """What the micro-batch before ``part`` left in a table; empty if there was none."""
    earlier = {name: path for name, path in sinks.committed_parts(spark, table_dir).items() if name < part}
    return spark.read.schema(schema).parquet(earlier[max(earlier)]) if earlier else spark.createDataFrame([], schema)


def flag_heavy_users_stream(
    raw: DataFrame, place: StreamPlace, threshold: int = 500, idle_days: int = 30, late_days: int = 90
) -> None:
    """Follow every user's spells of activity as documents stream in by modifyDate.

    Each micro-batch writes the spells that are still open and, once, those above the threshold that closed. A spell
    is closed when the stream has passed its last scan by the idle time and the lateness, since no receipt that could
    extend it is accepted after that. Exact re-deliveries count once; receipts are remembered for a day of the
    stream, and older ones are not accepted. Both tables are Spark's own rows, so no state is held in memory.
    """
    idle_ms = idle_days * DAY_MS

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch-{batch_id:012d}"
        seen = _state_before(spark, place.table("heavy_users_recent"), part, SCAN_SCHEMA)
        spells = _state_before(spark, place.table("heavy_users"), part, SPELL_SCHEMA).where("open").drop("open")
        scans = accepted_scans(batch, late_days)
        passed = seen.agg(F.max("modify_ms")).first()[0]
        if passed is not None:
            scans = scans.where(F.col("modify_ms") > passed - DAY_MS)
        newest = max((ms for ms in (passed, scans.agg(F.max("modify_ms")).first()[0]) if ms is not None), default=0)
        recent = seen.unionByName(scans).where(F.col("modify_ms") > newest - DAY_MS)
        sinks.append_part(recent.distinct(), place.table("heavy_users_recent"), part)

        # Scans of one slot are never further apart than the idle time, so few rows per user are left to merge.
        slot = F.floor(F.col("scan_ms") / idle_ms)
        slots = rows_not_in(scans, seen).groupBy("userId", slot.alias("slot")).agg(
            F.min("scan_ms").alias("start_ms"), F.max("scan_ms").alias("end_ms"), F.count(F.lit(1)).alias("receipts")
        )
        is_open = F.col("end_ms") + idle_ms + late_days * DAY_MS >= newest - DAY_MS
        merged = merged_spells(slots.drop("slot").unionByName(spells), idle_ms).withColumn("open", is_open)
        sinks.append_part(merged.where(F.col("open") | (F.col("receipts") > threshold)), place.table("heavy_users"), part)

    run_to_end(raw, place.checkpoint("heavy_users"), write)


def heavy_users(spark: SparkSession, place: StreamPlace, threshold: int = 500) -> DataFrame:
    """Closed spells above the threshold, and those open after the last micro-batch."""
    closed = sinks.read_parts(spark, place.table("heavy_users"), SPELL_SCHEMA).where("not open")
    # No part has a name after this one.
    spells = closed.unionByName(_state_before(spark, place.table("heavy_users"), "batch-~", SPELL_SCHEMA).where("open"))
    return spells.where(F.col("receipts") > threshold).select(
        "userId",
        epoch_millis_to_ntz("start_ms").alias("spell_start"),
        epoch_millis_to_ntz("end_ms").alias("spell_end"),
        F.col("receipts").alias("transaction_count"),
    )
