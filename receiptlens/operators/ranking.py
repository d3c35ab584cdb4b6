"""Exact ranks and order statistics without sending a group to one task.

A plain window ``partitionBy(group).orderBy(value)`` sorts a whole group in one
task, and exact ``percentile`` buffers every value of a group in one
aggregation buffer. Both break when one group (a status, a month, all users)
holds a large share of the rows. ``cumulative_counts`` instead:

1. collapses equal values to (value, count), aggregating map-side;
2. cuts each group's distinct values into buckets at approximate quantiles
   (a small array per group);
3. sums counts per bucket and turns them into bucket offsets (a window over
   at most ``buckets`` rows per group);
4. runs the ordered running sum inside each (group, bucket) only.

The result is exact: approximation only decides where buckets split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlens.operators.joins import null_safe_join

DEFAULT_BUCKETS = 64


def cumulative_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Per group and distinct non-null value: how many rows sort before and through it.

    Rows whose group is null form a group of their own.
    Returns group columns, ``value_col``, ``cnt`` (rows with that value),
    ``below`` (rows with a strictly smaller value), ``through`` (rows with a
    value at most this one) and ``group_n`` (non-null rows in the group).
    """
    groups = list(group_cols)
    if not groups:
        df = df.withColumn("__all", F.lit(0))
        groups = ["__all"]
    value = F.col(value_col)
    hist = (
        df.where(value.isNotNull())
        .groupBy(*groups, value_col)
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*groups).agg(
        F.percentile_approx(value_col, fractions, 10_000).alias("__bounds")
    )
    placed = null_safe_join(hist, bounds, groups).select(
        *groups,
        value_col,
        "cnt",
        F.size(F.filter("__bounds", lambda b: b < value)).alias("__bucket"),
    )
    per_bucket = placed.groupBy(*groups, "__bucket").agg(F.sum("cnt").alias("__bucket_n"))
    by_bucket = Window.partitionBy(*groups).orderBy("__bucket")
    offsets = per_bucket.select(
        *groups,
        "__bucket",
        (F.sum("__bucket_n").over(by_bucket) - F.col("__bucket_n")).alias("__offset"),
        F.sum("__bucket_n").over(Window.partitionBy(*groups)).alias("group_n"),
    )
    in_bucket = Window.partitionBy(*groups, "__bucket").orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = null_safe_join(placed, offsets, [*groups, "__bucket"]).select(
        *groups,
        value_col,
        "cnt",
        (F.col("__offset") + F.sum("cnt").over(in_bucket)).alias("through"),
        "group_n",
    )
    ranked = ranked.withColumn("below", F.col("through") - F.col("cnt"))
    out = ranked.select(*groups, value_col, "cnt", "below", "through", "group_n")
    return out if list(group_cols) else out.drop("__all")


def value_at_position(ranked: DataFrame, group_cols: Sequence[str], position: Column, name: str) -> DataFrame:
    """The value at a 1-based ``position`` in ascending order, per group.

    ``position`` may use ``group_n``; e.g. the lower median is
    ``ceil(group_n / 2)``.
    """
    value_col = [
        c for c in ranked.columns if c not in (*group_cols, "cnt", "below", "through", "group_n")
    ][0]
    pos = position
    return ranked.where((F.col("below") < pos) & (pos <= F.col("through"))).select(
        *group_cols, F.col(value_col).alias(name), "group_n"
    )


def quantile_position(q: float) -> Column:
    """Position ceil(q * n) clamped to 1..n, for the exact q-quantile."""
    n = F.col("group_n")
    exact_q = F.lit(str(q)).cast("decimal(12,10)")
    return F.greatest(F.lit(1), F.least(n, F.ceil(exact_q * n))).cast("bigint")
