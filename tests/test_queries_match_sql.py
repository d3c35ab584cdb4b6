"""Every query that can be stated in SQL matches DuckDB over the same raw feeds.

The SQL builds the model tables from the nested feeds itself, so a mistake in
ingestion shows up here as well as a mistake in the question on top of it.
The feeds in ``odd`` carry nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same_rows, duck_rows, feed_dir

PLAN_MODULES = ("business", "checks", "analytics", "attribution", "jobs", "ingest", "baskets", "catalog", "prices", "products", "repairs")
FOLDERS = ("sf0.001", "odd")


def _pairs():
    found = []
    for name in PLAN_MODULES:
        plans = importlib.import_module(f"receiptlens.plans.{name}")
        sqls = importlib.import_module(f"receiptlens.plans.{name}_sql")
        for attr in sorted(dir(plans)):
            if not attr.startswith("run_"):
                continue
            query = attr[len("run_"):]
            sql = getattr(sqls, query.upper() + "_SQL", None)
            if sql is not None:
                found.append(pytest.param(getattr(plans, attr), sql, id=query))
    return found


PAIRS = _pairs()


def test_every_plan_module_has_sql_cases():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("run,sql", PAIRS)
def test_query_matches_sql(spark, run, sql, folder):
    directory = feed_dir(folder)
    if not os.path.exists(os.path.join(directory, "receipt_docs.parquet")):
        pytest.skip(f"no feeds in {directory}")
    got = run(spark, directory).collect()
    assert_same_rows(got, duck_rows(sql, directory))
