"""Join helpers with an explicit, checked broadcast decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The brand catalog is a bounded dimension (thousands of rows at any scale);
# beyond this many rows or bytes the join falls back to a shuffle join with AQE skew handling.
DEFAULT_BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _bytes_of(field: T.StructField) -> Column:
    """About the bytes that a value takes in a row: eight, and the text of a value that has no fixed size."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        value = F.to_json(F.struct(value))
    elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.lit(8)
    return F.lit(8) + F.coalesce(F.octet_length(value), F.lit(0))


def fits_broadcast(df: DataFrame, row_limit: int, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` has at most so many rows and bytes, both measured in one pass."""
    size = sum(map(_bytes_of, df.schema.fields), F.lit(0).cast("long"))
    rows, total = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= row_limit and total <= byte_limit


def broadcast_if_bounded(df: DataFrame, row_limit: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring that it has at most ``row_limit`` rows and few enough bytes.

    The measurement runs over the (small) side itself. Beyond the limit the plan is
    left to the optimizer: a sort-merge join, split by AQE when a key is hot.
    """
    return F.broadcast(df) if fits_broadcast(df, row_limit) else df


def broadcast_parts_if_bounded(
    source: DataFrame, *parts: DataFrame, row_limit: int = DEFAULT_BROADCAST_ROW_LIMIT
) -> tuple[DataFrame, ...]:
    """Mark each of ``parts`` for broadcast after a single measurement of ``source``.

    Every part must be a filter, projection or distinct of ``source``, so none
    has more rows or bytes than ``source`` and one measurement bounds them all; this saves a
    job per part. Beyond the limit the parts are left to the optimizer.
    """
    fits = fits_broadcast(source, row_limit)
    return tuple(F.broadcast(p) if fits else p for p in parts)


def stored_lookup(lookup: DataFrame) -> DataFrame:
    """``lookup`` with one row per key, checkpointed so that a hot key of the other side can be split.

    Adaptive execution splits a join's hot key over several tasks only if no
    aggregate on that key runs in the stage of the join, as it
    would for a lookup that is grouped or made distinct right there.
    """
    return lookup.checkpoint()


def semi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key appears in ``right``; never multiplies rows."""
    keys = right.select(F.col(right_key).alias("__semi_key"))
    return left.join(keys, F.col(left_key) == F.col("__semi_key"), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key equals no ``right`` key; a null key is kept."""
    keys = right.select(F.col(right_key).alias("__anti_key"))
    return left.join(keys, F.col(left_key) == F.col("__anti_key"), "left_anti")


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` in which null equals null; the columns appear once."""
    names = {c: f"__right_{c}" for c in cols}
    other = right.withColumnsRenamed(names)
    same = F.lit(True)
    for c, name in names.items():
        same = same & left[c].eqNullSafe(other[name])
    return left.join(other, same, how).drop(*names.values())
