"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters,
by rank. A document gets the language whose profile places the document's own
most frequent n-grams at the least total distance from their ranks in the
document; an n-gram that a profile lacks counts as a full profile length.

A null text, or one without letters, gets ``und`` and score 0. If there is
nothing to learn from, every document does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from receiptlens.llm.text import read_table, remainder_of_id

PROFILE = 400
#: Documents that each language's profile is learned from, about, if it has more.
MOST_EXAMPLES = 20_000
HOLD_OUT, HELD_OUT = 4, 2
UNKNOWN = "und"
#: Letters lie below this code point; each takes 18 bits of an n-gram's code.
LETTERS_END, BITS = 0x32400, 18


def letter_table() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.int64)
    table[:LETTERS_END] = [ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(LETTERS_END)]
    return table


def frequent_ngrams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all n-grams, in order of the codes; words are parted by one blank."""
    points = letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    points = np.concatenate([[0], points, [0]])
    points = points[1:][(points[1:] != 0) | (points[:-1] != 0)]
    if not len(points):
        return points, points
    points = np.concatenate([[0], points])
    pairs = (points[:-1] << BITS) | points[1:]
    triples = (pairs[:-1] << BITS) | points[2:]
    codes = np.sort(np.concatenate([points[points > 0], pairs | 1 << 54, triples | 1 << 55]))
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    return codes[starts], np.diff(np.append(starts, len(codes)))


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, by rank, from rows of text and lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found.setdefault(lang, []).append(frequent_ngrams(text, letters))
            for lang, rows in found.items():
                codes, places = np.unique(np.concatenate([row[0] for row in rows]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([row[1] for row in rows]), len(codes))
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(codes), pa.string()), "code": codes, "n": counts.astype(np.int64)}
                )

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counted = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    top = counted.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def predict_language(text: Column, profiles: dict[str, list[int]], size: int = PROFILE) -> Column:
    """struct<lang, score>: the nearest profile and its closeness, from 0 to 1."""
    names = list(profiles)
    known = np.unique(np.array([code for codes in profiles.values() for code in codes], np.int64))
    ranks = np.full((len(known) + 1, len(names)), -1, np.int32)
    for column, codes in enumerate(profiles.values()):
        ranks[np.searchsorted(known, codes), column] = np.arange(len(codes))
    made: list[np.ndarray] = []

    def nearest(value: str | None) -> tuple[str, float]:
        codes, counts = frequent_ngrams(value or "", made[0])
        if not len(codes) or not names:
            return UNKNOWN, 0.0
        codes = codes[np.argsort(-counts, kind="stable")[:size]]
        places = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        found = ranks[np.where(known[places] == codes, places, len(known))]
        apart = np.abs(found - np.arange(len(codes))[:, None])
        distances = np.where(found < 0, size, apart).sum(axis=0)
        best = int(distances.argmin())
        return names[best], float(1 - distances[best] / (size * len(codes)))

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(letter_table())
        rows = [nearest(value) for value in texts.to_pylist()]
        langs, scores = [row[0] for row in rows], [row[1] for row in rows]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(text)


def examples_of_each(docs: DataFrame, most: int) -> DataFrame:
    """All rows of a language, or about ``most`` of them picked by a hash of their id if there are more."""
    docs = docs.select("doc_id", "lang", "text")
    sizes = docs.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    return docs.join(F.broadcast(sizes), "lang").where(place * F.col("size") < 1_000_000 * most).drop("size")


def identify_languages(docs: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """doc_id, held_out, lang_pred and score; learns from rows with a language that are not held out."""
    held_out = remainder_of_id("doc_id", HOLD_OUT) == HELD_OUT
    examples = examples_of_each(docs.where(~held_out & F.col("lang").isNotNull()), most)
    found = docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(F.col("text"), learn_profiles(examples)).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return identify_languages(read_table(spark, data_dir, "documents"))
