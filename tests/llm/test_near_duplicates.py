"""Near-duplicate classes of made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from receiptlens.llm import near_duplicates


def words(name, count):
    return [f"{name}w{i}" for i in range(count)]


def classes_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(docs).collect()}


def test_near_copies_are_found_among_documents_of_one_template(spark, monkeypatch):
    sign = near_duplicates.sign_documents
    one_band = F.array(F.lit(1).cast("long"))
    monkeypatch.setattr(near_duplicates, "sign_documents", lambda docs: sign(docs).withColumn("bands", one_band))
    template = words("t", 300)
    # About 0.7 alike across pairs, 0.9 within a pair.
    texts = [" ".join(template + words(f"p{i // 2}", 50) + words(f"d{i}", 15)) for i in range(80)]
    assert classes_of(spark, texts) == {i: i - i % 2 for i in range(80)}


def test_repeats_count_in_close_calls_too(spark):
    text = words("a", 400)
    # The repeated passage adds 140 runs that the other text holds only once: 396 of 536 are common.
    assert classes_of(spark, [" ".join(text), " ".join(text + text[:140])]) == {0: 0, 1: 1}


def test_only_texts_of_open_bands_are_split_into_units(spark, monkeypatch):
    plans = []

    def stored(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows.localCheckpoint()

    monkeypatch.setattr(near_duplicates, "stored", stored)
    docs = spark.createDataFrame([(i, " ".join(words("a", 20 + i))) for i in range(4)], "doc_id long, text string")
    open_docs = spark.createDataFrame([(1, 1), (2, 2)], "doc_id long, class_id long")
    pairs = near_duplicates.across_classes(open_docs, docs, 0.8)
    assert {tuple(row) for row in pairs.distinct().collect()} == {(1, 2)}
    # Once, after the join: a second time would be before it, for every text of the corpus.
    assert sum(plan.count("ArrowEvalPython") for plan in plans) == 1
