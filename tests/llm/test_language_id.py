"""Language profiles of made-up documents."""

from __future__ import annotations

from receiptlens.llm import language_id


def test_a_rare_language_keeps_its_examples(spark):
    common = [(i, "the cat and the dog", "en") for i in range(3000)]
    rare = [(i, "kissa ja koira yöllä", "fi") for i in range(3000, 3008)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, most=20).where("doc_id >= 3000").collect()
    assert {row.lang_pred for row in found} == {"fi"}
