"""Operators on documents against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from receiptlens.llm import (
    byte_pairs,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    token_counts,
)
from receiptlens.llm.quality_statistics import count_text, text_counts
from receiptlens.llm.text import tokenizer_file

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
LONG = " ".join(f"word{i % 977}x{i}" for i in range(3000))
ODD = [
    None, "", " ", "  a  b ", "a" * 9000, "ab " * 4000, "x\n\n\n y  \t z" * 700, "''s'll don't'S " * 900,
    "é" * 5000 + " ü ", "中文字符" * 2000, "1234567" * 1500 + "!!!???" * 900, " " * 6000 + "x" + " " * 3000,
    "<s>▁▁ a▁ b</s> c", "a   b\x1c c" * 900, "<|endoftext|> hi", LONG, LONG,
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, counts string, score double"


def frame(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, "s", 1, "clash", 0.5) for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(f"{SMALL}/labels.parquet")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{SMALL}/documents.parquet")


def test_counts_of_one_text():
    line = "one two three four five six"
    counts = text_counts(f"{line}\n{line}\n\n#é $5\n".encode())
    assert counts == (14, 2 * 22 + 4, 2, 1, 12, 8, 0, 1, 0, 3)


def test_byte_pairs_give_the_plain_encoders_ids(odd):
    ranks = tokenizer_file(byte_pairs.RANKS)
    plain = byte_pairs.make_encoding(ranks)
    for row in byte_pairs.encode_documents(odd, ranks).collect():
        text = ODD[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("leaf", [2, 3, 7, 50])
def test_byte_pair_trees_of_any_depth_agree(leaf):
    codec = byte_pairs.TreeCodec(tokenizer_file(byte_pairs.RANKS), leaf=leaf, window=1)
    for text in ODD[1:]:
        assert codec.encode(text[:2000]).tolist() == codec.encoding.encode_ordinary(text[:2000])


def test_token_counts_match_the_library(odd):
    model = tokenizer_file(token_counts.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in token_counts.count_tokens(odd, model).collect():
        text = ODD[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))


def test_packing_holds_every_token_once(odd):
    file = tokenizer_file(packing.TOKENIZER)
    library = tokenizers.Tokenizer.from_str(file.decode())
    rows = packing.pack_documents(odd, file).collect()
    ids = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids.get(row.doc_id, b"")) // 4 and row.length == len(row.ids) // 4
        assert row.piece == 0 or row.length == packing.LENGTH
        ids[row.doc_id] = ids.get(row.doc_id, b"") + bytes(row.ids)
    for doc_id, text in enumerate(ODD):
        expected = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert ids[doc_id] == b"".join(i.to_bytes(4, "little") for i in expected)
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= packing.LENGTH
    assert len(filled) <= sum(filled.values()) / packing.LENGTH + 2


def test_repeated_passages_match_brute_force(spark):
    word = [f"w{i}" for i in range(400)]
    texts = [
        " ".join(word[:200]), " ".join(["new", *word[20:90], "end"]), " ".join(word[100:149]), " ".join(word[100:150]),
        " ".join(word[150:260]), "a b " * 100, "a b " * 60, " ".join(word[:200]), None, "", " ".join(word[:200]),
    ]
    ids = [5, 9, 11, 12, 3, 20, 21, 22, 23, 24, None]
    split = {i: (t or "").split() for i, t in zip(ids, texts)}
    size = repeated_passages.WINDOW
    first = {}
    for i in sorted(i for i in ids if i is not None):
        for at in range(len(split[i]) - size + 1):
            first.setdefault(tuple(split[i][at : at + size]), i)
    for row in repeated_passages.remove_repeats(frame(spark, texts, ids)).collect():
        words, gone = split[row.doc_id], set()
        for at in range(len(words) - size + 1 if row.doc_id is not None else 0):
            if first[tuple(words[at : at + size])] < row.doc_id:
                gone.update(range(at, at + size))
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (row.n_words, row.n_removed, row.kept) == (len(words), len(gone), kept)


def test_cut_texts_keep_their_spacing_and_columns(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = frame(spark, [passage, f"Mine,\n\there  {passage}\n and more.\n", passage, None], [1, 2, 3, 4])
    kept = {row.doc_id: row for row in repeated_passages.keep_new_text(docs).collect()}
    assert sorted(kept) == [1, 2, 4] and kept[2].text == "Mine,\n\there\n and more.\n"
    assert kept[2].n_chars == len(kept[2].text) and kept[2].counts == "clash"


def test_near_duplicates_match_brute_force(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    runs = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    parent = {i: i for i in runs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for one in runs:
        for other in runs:
            common = len(runs[one] & runs[other]) if one < other else 0
            if common and common >= 0.8 * (len(runs[one]) + len(runs[other]) - common):
                low, high = sorted((root(one), root(other)))
                parent[high] = low
    found = near_duplicates.near_duplicate_classes(documents).collect()
    assert {row.doc_id: row.class_id for row in found} == {i: root(i) for i in runs}


def test_documents_close_to_one_member_of_a_large_class_join_it(spark):
    base = [f"b{i}" for i in range(1004)]

    def changed(places):
        return " ".join(f"new{i}" if i in places else word for i, word in enumerate(base))

    near = [changed({10 * i}) for i in range(100)]
    loners = [changed({40 * i + 10 * shift for i in range(1, 24)}) for shift in range(4)]
    members = [changed({40 + 10 * shift, 80 + 10 * shift}) for shift in range(4)]
    docs = frame(spark, [*near[:50], *loners, *near[50:], *members])
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(classes) == 108 and {row.class_id for row in classes} == {0}


def test_one_document_of_each_class_stays(spark):
    docs = frame(spark, [LONG, LONG + " end", LONG, "other text", None, "x"], [3, 1, 1, 7, 8, None])
    kept = near_duplicates.keep_first_of_class(docs).collect()
    assert sorted(row.doc_id or -1 for row in kept) == [-1, 1, 7, 8]


def test_languages_of_held_out_documents(documents):
    found = language_id.identify_languages(documents).where("held_out").join(documents, "doc_id")
    right = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.9


def test_languages_without_letters_or_examples(odd):
    rows = {row.doc_id: row for row in language_id.identify_languages(odd).collect()}
    assert len(rows) == len(ODD) and {row.lang_pred for row in rows.values()} == {"und"}


def test_classifier_separates_held_out_documents(documents, labels):
    scored = quality_classifier.score_documents(documents, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(row.predicted == row.quality for row in scored) >= 0.9 * len(scored)
    assert all(0 <= row.score <= 1 for row in scored)


def test_classifier_without_labels_scores_all_alike(odd, labels):
    rows = quality_classifier.score_documents(odd, labels.limit(0)).collect()
    assert len(rows) == len(ODD) and len({row.score for row in rows}) == 1


def test_rejection_bound_is_exact():
    assert quality_rules.false_rejection_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
    assert quality_rules.false_rejection_bound(5, 5, 0.05) == 1.0


def test_rules_certify_only_with_enough_labels(spark):
    good = [" ".join(f"v{i}x{j}" for j in range(40)) for i in range(4000)]
    docs = frame(spark, good + ["# $ % " + good[0] + " # $ %" * 30, "short", None])
    labels = docs.where("doc_id < 4000").selectExpr("doc_id", "1 as quality")
    judged = quality_rules.judge_documents(docs, labels)
    assert [row.doc_id for row in judged.where("not kept").orderBy("doc_id").collect()] == [4000, 4001, 4002]
    few = quality_rules.judge_documents(docs, labels.where("doc_id < 50"))
    assert few.where("not kept and not base_failed").count() == 0
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 4000


def test_notices_are_found_with_their_place(spark):
    text = "Some words.\nLicensed under the Apache License,\nVersion 2.0. A driving license is no notice."
    found = license_scan.find_notices(frame(spark, [text, "no permission", None, ""])).collect()
    assert [(row.doc_id, row.license, row.n_different) for row in found] == [(0, "Apache-2.0", 0)]
    assert text[found[0].start : found[0].end] == "Licensed under the Apache License,\nVersion 2.0."


def test_empty_tables_give_empty_results(spark, labels):
    none = spark.createDataFrame([], SCHEMA)
    ranks = tokenizer_file(byte_pairs.RANKS)
    results = [
        byte_pairs.encode_documents(none, ranks),
        token_counts.count_tokens(none, tokenizer_file(token_counts.MODEL)),
        packing.pack_documents(none, tokenizer_file(packing.TOKENIZER)),
        repeated_passages.remove_repeats(none),
        near_duplicates.near_duplicate_classes(none),
        language_id.identify_languages(none),
        quality_rules.judge_documents(none, labels),
        quality_classifier.score_documents(none, labels),
        license_scan.find_notices(none),
        none.select(count_text("text")),
    ]
    assert [result.count() for result in results] == [0] * len(results)
