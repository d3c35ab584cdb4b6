"""Finding out how the tables of a model refer to each other, from their values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.ingest import as_key

#: Least share of a column's rows, in percent, whose values the other column must hold.
LEAST_MATCHED = 80


def value_index(tables: dict[str, DataFrame]) -> DataFrame:
    """(kind, value, table_name, column_name, rows): every value with the columns that hold it.

    Rows are added up before they are sent, so a frequent value costs one row per task.
    """
    parts = []
    for name, table in tables.items():
        cells = [
            F.struct(
                F.lit(field.dataType.simpleString()).alias("kind"),
                F.lit(field.name).alias("column_name"),
                as_key(F.col(f"`{field.name}`"), field.dataType).alias("value"),
            )
            for field in table.schema.fields
            if isinstance(field.dataType, T.AtomicType)
        ]
        parts.append(table.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))).where("value is not null"))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("kind", "value", "table_name", "column_name").agg(F.count(F.lit(1)).alias("rows"))


def column_references(tables: dict[str, DataFrame], least_matched: int = LEAST_MATCHED) -> DataFrame:
    """Pairs of columns of one type where most rows of the first hold a value of the second.

    One inverted index from values to columns answers for all pairs at once: columns that
    share a value meet at it, at most once per value and pair, however many rows hold it.
    """
    holders = F.collect_list(F.struct("table_name", "column_name", "rows"))
    # A value's list is no longer than the model has columns.
    values = value_index(tables).groupBy("kind", "value").agg(holders.alias("holders"))
    child = values.select("holders", F.explode("holders").alias("child"))
    pairs = child.select("child", F.explode("holders").alias("parent")).groupBy(
        F.col("child.table_name").alias("child_table"),
        F.col("child.column_name").alias("child_column"),
        F.col("parent.table_name").alias("parent_table"),
        F.col("parent.column_name").alias("parent_column"),
    )
    matched = pairs.agg(F.sum("child.rows").alias("matched_rows")).checkpoint()
    # Every value of a column occurs in the column itself, which gives its number of rows.
    itself = (F.col("child_table") == F.col("parent_table")) & (F.col("child_column") == F.col("parent_column"))
    sizes = matched.where(itself).select("child_table", "child_column", F.col("matched_rows").alias("child_rows"))
    found = matched.where(~itself).join(sizes, ["child_table", "child_column"])
    found = found.where(F.col("matched_rows") * 100 >= F.col("child_rows") * least_matched)
    return found.select(
        "child_table", "child_column", "parent_table", "parent_column", "child_rows", "matched_rows",
        (F.col("matched_rows") / F.col("child_rows")).alias("share"),
    )


def run_find_column_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    return column_references(ReceiptModel.from_dir(spark, feed_dir).tables())
