"""A document corpus made ready for training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it
kept. ``run`` writes every stage's result as Parquet into the shared checkpoint
folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from receiptlens.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_passages
from receiptlens.llm.text import read_table, stored, tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no certified quality rule rejects."""
    return quality_rules.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier takes for good ones.

    It learns from the labelled documents of the whole corpus, since few bad ones are left here.
    """
    corpus, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality_classifier.keep_good_documents(docs, quality_classifier.fit_on_labels(corpus, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return near_duplicates.keep_first_of_class(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those left without words go."""
    return repeated_passages.keep_new_text(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, tokenizer_file(packing.TOKENIZER))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
