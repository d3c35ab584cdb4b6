"""Generic normalizers for nested document feeds.

Each function maps a DataFrame to a DataFrame and keeps the column order of
its input, replacing columns in place, so unnamed fields ride along.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlens.functions.columns import strip_ws, unwrap_date, unwrap_oid


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Replace the named columns in place, keeping every other column."""
    return df.select(
        [exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns]
    )


def unwrap_ids(df: DataFrame, cols: Iterable[str] = ("_id",)) -> DataFrame:
    return replace_columns(df, {c: unwrap_oid(c) for c in cols if c in df.columns})


def unwrap_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return replace_columns(df, {c: unwrap_date(c) for c in cols if c in df.columns})


def strip_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return replace_columns(df, {c: strip_ws(c) for c in cols if c in df.columns})


def child_table(
    df: DataFrame, array_col: str, parent_key: Column, parent_key_name: str
) -> DataFrame:
    """One row per array element, next to the parent's key.

    A parent whose array is missing or empty stays as one placeholder row with
    every element column null. A query that uses a single element field reads
    only that field from the files.
    """
    element = "__element"
    lines = df.select(parent_key.alias(parent_key_name), F.explode_outer(array_col).alias(element))
    return lines.select(parent_key_name, f"{element}.*")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column; nulls compare equal."""
    return df.dropDuplicates()


def rows_not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The distinct ``rows`` that ``known`` lacks, nulls comparing equal; all of them move only once."""
    both = rows.withColumn("__known", F.lit(False)).unionByName(known.withColumn("__known", F.lit(True)))
    found = both.groupBy(*[f"`{c}`" for c in rows.columns]).agg(F.max("__known").alias("__known"))
    return found.where("not __known").drop("__known")
