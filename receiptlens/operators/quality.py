"""Reusable data-quality operators.

Each takes any DataFrame and returns the violating rows or a count; none
changes its input. Group-and-count operators aggregate map-side first, so a
hot key (one user with a tenth of all receipts, the null key) costs one
partial row per partition instead of a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _escape_like(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def pattern_count(df: DataFrame, col: str, substring: str, out_name: str) -> DataFrame:
    """One row: the rows whose ``col`` contains ``substring`` in any letter case."""
    hit = F.col(col).ilike(f"%{_escape_like(substring)}%")
    return df.agg(F.count_if(F.coalesce(hit, F.lit(False))).alias(out_name))


def null_counts(specs: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, column_name, missing_count) for every listed column.

    One aggregation pass per table counts all of its columns at once; the
    counts are unpivoted and the tables unioned.
    """
    parts = []
    for table, df, cols in specs:
        counts = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)]
        )
        stacked = counts.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(table).alias("table_name"),
                            F.lit(c).alias("column_name"),
                            F.col(f"c{i}").cast("bigint").alias("missing_count"),
                        )
                        for i, c in enumerate(cols)
                    ]
                )
            )
        )
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(specs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(src, id, cnt) for each key held by more than one row; a null key is a group."""
    parts = [
        df.groupBy(F.col(key).cast("string").alias("id"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
        .select(F.lit(src).alias("src"), "id", "cnt")
        for src, df, key in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, cols: Sequence[str]
) -> DataFrame:
    """Child rows whose key equals no parent key; a null child key is an orphan.

    Written as a left anti join, which never multiplies child rows.
    """
    keys = parent.select(F.col(parent_key).alias("__parent_key"))
    joined = child.join(keys, F.col(child_key) == F.col("__parent_key"), "left_anti")
    return joined.select(*cols)


def later_than_any(df: DataFrame, col: str, others: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Rows where ``col`` is strictly later than any of ``others``; nulls never qualify."""
    cond = None
    for other in others:
        c = F.coalesce(F.col(col) > F.col(other), F.lit(False))
        cond = c if cond is None else (cond | c)
    return df.where(cond).select(*cols)


def after_day(df: DataFrame, col: str, as_of: Column, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` lies strictly after midnight of the ``as_of`` date."""
    midnight = as_of.cast("date").cast("timestamp_ntz")
    return df.where(F.col(col) > midnight).select(*cols)


def large_groups(df: DataFrame, key: str, threshold: int, count_name: str) -> DataFrame:
    """(key, count) of groups with strictly more than ``threshold`` rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > threshold)
    )


def unmatched_values(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct child values equal to no parent value; null appears once if present.

    Distinct first, so the null key and hot values shrink to one row each
    before the anti join.
    """
    values = child.select(child_col).distinct()
    keys = parent.select(F.col(parent_col).alias("__parent_value")).distinct()
    return values.join(keys, F.col(child_col) == F.col("__parent_value"), "left_anti")


def one_to_many(df: DataFrame, key: str, value: str, count_name: str) -> DataFrame:
    """(key, n) where a key carries more than one distinct non-null value."""
    return (
        df.groupBy(key)
        .agg(F.count_distinct(value).alias(count_name))
        .where(F.col(count_name) > 1)
    )
