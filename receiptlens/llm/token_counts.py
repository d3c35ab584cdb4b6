"""Token counts of whole texts without encoding every word again.

A text falls into pre-tokens, each a run of blanks with the word after it. No
vocabulary piece holds a blank after another character (checked on loading), so
their lengths add up to the text's length. Lengths come from two tiers: a small table of the
corpus's frequent pre-tokens, sent to every task, and a cache in each task that
encodes what the table lacks. Pre-tokens are never shuffled; each task reports only
a fixed number of its most frequent ones. Pre-tokens of more than ``LONGEST`` characters,
such as whole texts in scripts without blanks, are encoded where they stand and enter
neither tier, so both are bounded in bytes as well as in entries.

Null texts count as empty: no bytes and no tokens. Every row is counted by itself, so
repeated rows and rows without an id give a row each.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from receiptlens.llm.text import read_table, tokenizer_file

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
#: Sizes of the frequent table, of each task's share in it, and of the caches, in pre-tokens.
FREQUENT, REPORTED, CACHED = 16_384, 4096, 400_000
#: Characters of the longest pre-token that is remembered.
LONGEST = 48
#: Characters of the texts that one call of the encoder serves, about.
TOGETHER = 1_000_000
BLANK = "▁"
#: A single blank at the very end stays with the word before it, as no text encodes to one blank.
UNITS = re.compile(rf"[ {BLANK}]+[^ {BLANK}]*(?:[ {BLANK}]\Z)?")


def pre_tokens(text: str) -> list[str]:
    """The text's parts, each without the one blank that the encoder puts before any text."""
    if "  " in text or BLANK in text or text[:1] == " " or text[-1:] == " ":
        return [part[1:] for part in UNITS.findall(" " + text)]
    return text.split(" ")


def grouped(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in groups of about ``TOGETHER`` characters, or one longer text; nulls are empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


def load_model(model: bytes) -> sentencepiece.SentencePieceProcessor:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(BLANK in piece.lstrip(BLANK) for piece in pieces):
        raise ValueError("this vocabulary joins words, so their token counts do not add up")
    return processor


def frequent_lengths(docs: DataFrame, model: bytes) -> dict[str, int]:
    """Token counts of the pre-tokens that are most frequent over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(word for word in pre_tokens(text.as_py()) if len(word) <= LONGEST)
                if len(seen) > CACHED:
                    seen = Counter(dict(seen.most_common(CACHED // 4)))
        words, counts = zip(*seen.most_common(REPORTED)) if seen else ((), ())
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(counts, pa.int64())})

    counted = docs.where("text is not null").select("text").mapInArrow(count, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    words = [row["word"] for row in top]
    return dict(zip(words, map(len, load_model(model).encode(words, num_threads=1))))


def token_count(text: Column, model: bytes, frequent: dict[str, int]) -> Column:
    state: dict = {}

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not state:
            state.update(model=load_model(model), lengths=dict(frequent))
        totals = []
        for group in grouped(texts):
            lengths, parts = state["lengths"], list(map(pre_tokens, group))
            missing = list({word for words in parts for word in words if word not in lengths})
            lengths.update(zip(missing, map(len, state["model"].encode(missing, num_threads=1))))
            totals.extend(sum(map(lengths.__getitem__, words)) for words in parts)
            for word in missing:
                if len(word) > LONGEST:
                    del lengths[word]
            if len(lengths) > CACHED:
                state["lengths"] = dict(frequent)
        return pa.array(totals, pa.int64())

    return count.asNondeterministic()(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens, and whether the document has more than ``limit`` tokens."""
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), model, frequent_lengths(docs, model)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(MODEL))
