"""Row comparison between a Spark result and DuckDB SQL over the raw feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ("user_docs", "brand_docs", "receipt_docs")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def feed_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_rows(sql: str, directory: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        for feed in FEEDS:
            path = os.path.join(directory, f"{feed}.parquet")
            con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v, digits: int):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, digits))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), digits))
    if isinstance(v, bool):
        return (2, v)
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, digits) for x in v))
    return (5, str(v))


def normalized(rows, digits: int = 6) -> list[tuple]:
    return sorted(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, sql_rows, digits: int = 6) -> None:
    a = normalized([tuple(r) for r in spark_rows], digits)
    b = normalized(sql_rows, digits)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}; "
            f"only in spark {extra}; only in sql {missing}"
        )
