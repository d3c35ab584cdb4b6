"""Current-version selection ("upsert") over tables that hold several versions per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order`` (most preferred first).

    Every column is appended to the ordering as a final tie-break, so the pick
    is deterministic and merging batches in any order gives the same table.
    The filter on ``row_number() == 1`` lets Spark limit each id to one row
    before the shuffle as well as after it.
    """
    tie_break = [F.asc_nulls_last(c) for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(*order, *tie_break)
    return (
        df.withColumn("__pick", F.row_number().over(w))
        .where(F.col("__pick") == 1)
        .drop("__pick")
    )


def latest_receipt_versions(receipts: DataFrame) -> DataFrame:
    """The receipt version with the latest modifyDate (null loses), then the
    greatest status in byte order, then the greatest dateScanned."""
    return latest_versions(
        receipts,
        "id",
        [
            F.desc_nulls_last("modifyDate"),
            F.desc_nulls_last("rewardsReceiptStatus"),
            F.desc_nulls_last("dateScanned"),
        ],
    )


def latest_user_versions(users: DataFrame) -> DataFrame:
    """The user version with the latest lastLogin (null loses), then the earliest
    createdDate, then state and signUpSource ascending; nulls last throughout."""
    return latest_versions(
        users,
        "id",
        [
            F.desc_nulls_last("lastLogin"),
            F.asc_nulls_last("createdDate"),
            F.asc_nulls_last("state"),
            F.asc_nulls_last("signUpSource"),
        ],
    )


def merge_versions(current: DataFrame, incoming: DataFrame, pick) -> DataFrame:
    """Upsert ``incoming`` into ``current``: union both, keep one version per id.

    ``pick`` is a version selector such as ``latest_receipt_versions``; since
    it is a deterministic total order, merge order does not matter.
    """
    return pick(current.unionByName(incoming, allowMissingColumns=True))
