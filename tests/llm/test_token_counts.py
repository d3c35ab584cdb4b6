"""Token counts of texts without blanks, which must not fill the tables; the texts are made up."""

from __future__ import annotations

import sentencepiece

from receiptlens.llm import token_counts
from receiptlens.llm.text import tokenizer_file


def test_texts_without_blanks_stay_out_of_the_tables(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "TOGETHER", 500)
    texts = ["漢字仮名" * (i % 50) + f"第{i}章" + " once more" * (i % 3) for i in range(300)] * 2
    docs = spark.createDataFrame([(None if i % 7 == 0 else i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    file = tokenizer_file(token_counts.MODEL)
    frequent = token_counts.frequent_lengths(docs, file)
    assert {"once", "more"} <= set(frequent) and max(map(len, frequent)) <= token_counts.LONGEST
    library = sentencepiece.SentencePieceProcessor(model_proto=file)
    expected = sorted((len(text.encode()), len(library.encode(text))) for text in texts)
    assert sorted((row.n_bytes, row.n_tokens) for row in token_counts.count_tokens(docs, file).collect()) == expected
