"""Removal of repeated passages from made-up documents."""

from __future__ import annotations

import numpy as np

from receiptlens.llm import repeated_passages


def test_windows_with_the_same_hash_are_not_taken_for_equal(spark, monkeypatch):
    """Even if every window had the same 64-bit hash, only real repeats would go."""
    rolling = repeated_passages.rolling_hashes
    monkeypatch.setattr(
        repeated_passages, "rolling_hashes", lambda hashes, size, seed=0: np.minimum(rolling(hashes, size, seed), 1 if seed == 1 else 2**64 - 1)
    )
    common, own = [f"c{i}" for i in range(60)], [[f"d{doc}w{i}" for i in range(200)] for doc in range(4)]
    texts = [" ".join(words[:100] + common + words[100:]) for words in own]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {row.doc_id: row.kept for row in repeated_passages.remove_repeats(docs).collect()}
    assert kept == {0: texts[0], **{doc: " ".join(own[doc]) for doc in (1, 2, 3)}}
