"""Published tables: versioned Parquet folders with an append-only commit log.

A job writes each output into a fresh folder ``<table>/versions/<run_id>``
and, only after that write succeeds, appends one record to
``<table>/_commits``. Readers take the newest committed version, so a run that
stops half way leaves nothing visible and a rerun replaces the table without
deleting anything. Nothing here removes files: pruning old versions is left to
the operator of the storage.

Batch loads use the same log with one record per batch, so a restarted load
skips exactly the batches already committed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.session import checkpoint_dir
from receiptlens.sources.feeds import FeedPaths

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def output_root(spark: SparkSession, job: str) -> str:
    """Where a job publishes: ``receiptlens.output.dir`` if set, else the checkpoint folder."""
    root = spark.conf.get("receiptlens.output.dir", None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/receiptlens/{job}"


def feed_scope(feed: str | FeedPaths) -> str:
    """A short stable name for the feed folder or paths, so outputs of different feeds never mix."""
    return hashlib.sha1(str(feed).encode()).hexdigest()[:12]


def _commit(spark: SparkSession, table_dir: str, run_id: str, part: str, path: str, rows: int) -> None:
    record = spark.createDataFrame(
        [(run_id, part, path, int(rows), dt.datetime.now(dt.timezone.utc).isoformat())], COMMIT_SCHEMA
    )
    record.coalesce(1).write.mode("append").json(f"{table_dir}/_commits")


def commits(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The commit records of a table, or None if nothing was committed yet."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{table_dir}/_commits")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def write_version(df: DataFrame, table_dir: str, run_id: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a new version of ``table_dir`` that readers don't see yet; returns its rows."""
    path = f"{table_dir}/versions/{run_id}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


def commit_version(spark: SparkSession, table_dir: str, run_id: str, rows: int) -> None:
    """Make a written version the current one."""
    _commit(spark, table_dir, run_id, "full", f"{table_dir}/versions/{run_id}", rows)


def publish(df: DataFrame, table_dir: str, run_id: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a new version of ``table_dir`` and commit it; returns its rows."""
    rows = write_version(df, table_dir, run_id, partition_by)
    commit_version(df.sparkSession, table_dir, run_id, rows)
    return rows


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed version of a published table."""
    log = commits(spark, table_dir)
    if log is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    latest = log.where(F.col("part") == "full").orderBy(
        F.desc("committed_at"), F.desc("run_id")
    ).first()
    if latest is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return spark.read.option("basePath", latest["path"]).parquet(latest["path"])


def merge_into_current(
    incoming: DataFrame, table_dir: str, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Publish ``merge(current, incoming)`` as the table's new version and read it back.

    A table that was never published counts as empty.
    """
    spark = incoming.sparkSession
    known = commits(spark, table_dir) is not None
    current = read_current(spark, table_dir) if known else spark.createDataFrame([], incoming.schema)
    publish(merge(current, incoming), table_dir, new_run_id())
    return read_current(spark, table_dir)


def append_part(df: DataFrame, table_dir: str, part: str) -> int:
    """Write ``df`` as one more committed part of an append-only table."""
    spark = df.sparkSession
    attempt = new_run_id()
    path = f"{table_dir}/parts/{part}/{attempt}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path).count()
    _commit(spark, table_dir, attempt, part, path, rows)
    return rows


def committed_parts(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """part name -> path of its first committed attempt."""
    log = commits(spark, table_dir)
    if log is None:
        return {}
    firsts = log.where(F.col("part") != "full").groupBy("part").agg(
        F.min(F.struct("committed_at", "path")).alias("first")
    )
    return {r["part"]: r["first"]["path"] for r in firsts.collect()}


def read_parts(spark: SparkSession, table_dir: str, schema: T.StructType | str) -> DataFrame:
    """Union of all committed parts of an append-only table (empty if none).

    ``schema`` is a StructType or a DDL string such as ``"id string, n bigint"``.
    """
    paths = sorted(committed_parts(spark, table_dir).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
