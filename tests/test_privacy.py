"""Extracts that hide buyers, and erasure that leaves nothing of a user."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import functions as F

from receiptlens.operators.model import ReceiptModel
from receiptlens.plans.jobs import read_published_model
from receiptlens.plans.privacy import company_purchase_extracts, erase_users, pseudonym
from receiptlens.plans.privacy_sql import COMPANY_PURCHASES_SQL
from tests.compare import assert_same_rows, duck_rows, feed_dir

SECRET = "made up for this test"


def keyed_hash(company: str, user: str | None) -> str | None:
    message = f"{len(company)}:{company}{user}"
    return user and hmac.new(SECRET.encode(), message.encode(), hashlib.sha256).hexdigest()


def test_extracts_hold_all_purchases_under_keyed_pseudonyms(spark, tmp_path):
    odd = feed_dir("odd")
    found = company_purchase_extracts(ReceiptModel.from_dir(spark, odd), SECRET, str(tmp_path))
    expected = [(company, keyed_hash(company, user), *rest) for company, user, *rest in duck_rows(COMPANY_PURCHASES_SQL, odd)]
    assert_same_rows(found.collect(), expected)
    folders = {path.parent.name for path in tmp_path.glob("versions/*/*/*.parquet")}
    assert folders == {f"company={row[0]}" for row in expected}


def test_pseudonyms_differ_between_scopes_and_secrets(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("a", "bc"), ("a", None), ("", "é")], "scope string, name string")
    one, other, again, missing, accent = (row[0] for row in rows.select(pseudonym("k", "scope", "name")).collect())
    assert one == again != other and missing is None and len(accent) == 64
    assert rows.select(pseudonym("l", "scope", "name")).first()[0] != one


def test_erasing_twice_removes_nothing_more(spark, tmp_path):
    m = ReceiptModel.from_dir(spark, feed_dir("odd"))
    requests = m.users.where("state = 'WI' and crc32(cast(id as binary)) % 3 = 0").select(F.col("id").alias("userId"))
    requests = requests.unionByName(spark.createDataFrame([("nobody",), (None,)], "userId string")).checkpoint()
    removed = {row.userId: row[1:] for row in erase_users(m, requests, str(tmp_path / "once")).collect()}
    assert len(removed) > 1 and removed["nobody"] == (0, 0, 0)
    cleaned = read_published_model(spark, str(tmp_path / "once"))
    assert cleaned.users.join(requests, F.col("id") == F.col("userId")).isEmpty()
    assert cleaned.receipts.join(requests, "userId").isEmpty()
    assert cleaned.items.join(cleaned.receipts, F.col("receiptId") == F.col("id"), "left_anti").isEmpty()
    assert cleaned.users.count() == m.users.count() - sum(users for users, _, _ in removed.values())
    assert cleaned.receipts.count() == m.receipts.count() - sum(receipts for _, receipts, _ in removed.values())
    again = erase_users(cleaned, requests, str(tmp_path / "twice"))
    assert again.where("user_rows + receipt_rows + item_rows > 0").isEmpty()


def test_lines_stay_while_another_user_has_a_receipt_of_their_id(spark, tmp_path):
    """Made-up receipts: r1 belongs to both users, r2 and r3 only to those who leave."""
    users = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "id string")
    receipts = spark.createDataFrame([("r1", "u1"), ("r1", "u2"), ("r2", "u1"), ("r3", "u1"), ("r3", "u3"), ("r4", None)], "id string, userId string")
    items = spark.createDataFrame([(name, str(n)) for name in ("r1", "r2", "r3", "r4") for n in range(2)], "receiptId string, barcode string")
    m = ReceiptModel(users, spark.createDataFrame([], "id string"), receipts, items)
    gone = erase_users(m, spark.createDataFrame([("u1",), ("u3",)], "userId string"), str(tmp_path)).collect()
    assert sorted(map(tuple, gone)) == [("u1", 1, 3, 4), ("u3", 1, 1, 2)]
    left = read_published_model(spark, str(tmp_path)).items.select("receiptId").distinct().collect()
    assert sorted(row.receiptId for row in left) == ["r1", "r4"]


def test_erasure_does_not_move_lines_to_find_those_that_stay(spark, tmp_path, capsys):
    """With few requests, counting what went needs no join that sorts all receipts and lines."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        m = ReceiptModel.from_dir(spark, feed_dir("odd"))
        erase_users(m, m.users.select(F.col("id").alias("userId")).limit(1), str(tmp_path)).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert capsys.readouterr().out.count("BroadcastHashJoin") >= 3
