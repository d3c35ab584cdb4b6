"""How packing divides its work, on made-up documents."""

from __future__ import annotations

from receiptlens.llm import packing
from receiptlens.llm.text import tokenizer_file


def test_leftovers_without_an_id_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "REPACKED", 50)
    docs = spark.createDataFrame([(None, f"text {i}") for i in range(400)], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER)).collect()
    assert len(rows) == 400 and len({row.sequence_id >> 32 for row in rows}) > 4


def test_few_open_sequences_still_hold_every_piece(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 90)) for i in range(500)], "doc_id long, text string")
    rows = packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER), length=128, most_open=3).collect()
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert {row.doc_id for row in rows} == set(range(500)) and max(filled.values()) <= 128
