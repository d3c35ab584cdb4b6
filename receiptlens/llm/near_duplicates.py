"""Near-duplicate classes of documents by DartMinHash signatures.

A document is a weighted set: its runs of five words, weighted by how often they
occur. Darts fall at random on every unit of weight, decided by hashes of the run alone, so equal
parts of two documents catch the same darts. A signature keeps the earliest
dart of each coordinate; two signatures agree in a share of coordinates that
estimates the weighted Jaccard similarity.

Documents with equal signatures are one class from the start. The others meet
in bands of coordinates. First every member of a band is compared with the band's
most central document, which joins most of a large group. Documents in bands that
still span several classes get a second look. Two of them can only be similar enough if they
have one of their rarest runs in common: with a similarity of 0.8, one among the rarest fifth
of each. Only such pairs are compared, which misses no link, and documents that merely share a template
don't meet. Close calls are settled by the exact similarity of the texts. Linked
documents and those linked through them share a class.

Fewer than five words count as one run. Texts without words, null ones too, are
copies of each other. Rows without an id get no class. Rows that repeat an id
count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from receiptlens.llm.text import MIX, raw_texts, read_table, rolling_hashes, scramble, stored, word_hashes
from receiptlens.operators.graph import connected_components

WORDS, SIMILARITY = 5, 0.8
COORDINATES, BAND = 256, 8
#: Four standard errors or more of an estimated similarity near the limit.
UNSURE = 0.11
#: Documents whose darts are thrown together.
TOGETHER = 128


def units_of_weight(raw: bytes) -> np.ndarray:
    """A hash for every occurrence of every run of words: the n-th occurrence is the n-th unit."""
    words = word_hashes(raw)
    runs = np.sort(rolling_hashes(words, min(WORDS, max(1, len(words)))))
    if not len(runs):
        return np.zeros(1, np.uint64)
    places = np.arange(len(runs))
    first = np.maximum.accumulate(np.where(np.append(True, runs[1:] != runs[:-1]), places, 0))
    return scramble(runs + (places - first).astype(np.uint64) * MIX)


def signatures(documents: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` numbers per document, from its units of weight.

    On every unit, darts arrive in the order of a Poisson process. A document
    takes darts up to a time at which it has caught enough to fill all
    coordinates, most likely; if some stay empty, it waits twice as long.
    """
    result = np.zeros((len(documents), size), np.uint16)
    waiting = np.arange(len(documents))
    darts = size * (math.log(size) + 3)
    while len(waiting):
        lengths = np.array([len(documents[i]) for i in waiting])
        units = np.concatenate([documents[i] for i in waiting])
        owner = np.repeat(np.arange(len(waiting)), lengths)
        until = (darts / lengths)[owner]
        time, step, caught = np.zeros(len(units)), 0, []
        while len(units):
            dart = scramble(units + np.uint64(step * int(MIX) % 2**64))
            time = time - np.log1p(-(dart >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            held = time <= until
            units, owner, until, time, dart = units[held], owner[held], until[held], time[held], dart[held]
            mark = scramble(dart)
            caught.append((owner * size + (mark % np.uint64(size)).astype(np.int64), time, mark >> np.uint64(48)))
            step += 1
        slots, times, marks = (np.concatenate(part) for part in zip(*caught))
        earliest = np.full(len(waiting) * size, np.inf)
        np.minimum.at(earliest, slots, times)
        won = times == earliest[slots]
        found = np.zeros(len(earliest), np.uint16)
        found[slots[won]] = marks[won]
        full = np.isfinite(earliest).reshape(-1, size).all(axis=1)
        result[waiting[full]] = found.reshape(-1, size)[full]
        waiting, darts = waiting[~full], darts * 2
    return result


def sign_documents(docs: DataFrame) -> DataFrame:
    """doc_id, signature and bands (a hash of each group of coordinates)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                signed = signatures([units_of_weight(raw) for raw in raw_texts(part["text"])])
                groups = signed.reshape(len(part), -1, BAND).astype(np.uint64)
                bands = np.broadcast_to(np.arange(groups.shape[1], dtype=np.uint64), groups.shape[:2])
                for place in range(BAND):
                    bands = scramble(bands * MIX + groups[:, :, place])
                offsets = np.arange(0, bands.size + 1, groups.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part["doc_id"],
                        "signature": pa.array([row.tobytes() for row in signed], pa.binary()),
                        "bands": pa.ListArray.from_arrays(offsets, bands.view(np.int64).ravel()),
                    }
                )

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(sign, "doc_id long, signature binary, bands array<long>")


@arrow_udf(DoubleType())
def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of coordinates in which two signatures agree."""
    pairs = [np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(-1, COORDINATES) for side in (left, right)]
    return pa.array((pairs[0] == pairs[1]).mean(axis=1))


@arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact weighted similarity of two documents, from their units of weight."""
    shares = []
    for one, other in zip(left.to_pylist(), right.to_pylist()):
        one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
        common = len(np.intersect1d(one, other, assume_unique=True))
        shares.append(common / (len(one) + len(other) - common))
    return pa.array(shares, pa.float64())


@arrow_udf(BinaryType())
def unit_set(texts: pa.Array) -> pa.Array:
    return pa.array([units_of_weight(raw).tobytes() for raw in raw_texts(texts)], pa.binary())


@arrow_udf(ArrayType(LongType()))
def unit_list(texts: pa.Array) -> pa.Array:
    units = [units_of_weight(raw) for raw in raw_texts(texts)]
    offsets = np.cumsum([0, *map(len, units)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.uint64), *units]).view(np.int64))


# Exploding the lists must not make Spark take the units of all texts first, to filter out empty lists before a join.
unit_list = unit_list.asNondeterministic()


def beside(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """The pairs with both documents' value, as ``one`` and ``other``."""
    left, right = values.toDF("src", "one"), values.toDF("dst", "other")
    return pairs.join(left, "src").join(right, "dst")


def similar_pairs(pairs: DataFrame, signed: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The (src, dst) pairs of at least that similarity.

    Signatures settle the clear cases; pairs within ``UNSURE`` of the limit are compared by their texts.
    """
    # Stored, so that Spark can split the join at a document that heads a large group.
    both = beside(stored(pairs.distinct()), signed.select("doc_id", "signature"))
    judged = stored(both.select("src", "dst", agreement("one", "other").alias("share")))
    unsure = judged.where(F.abs(F.col("share") - similarity) <= UNSURE).select("src", "dst")
    needed = unsure.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id", "left_semi")
    sets = stored(texts.select("doc_id", unit_set("text").alias("units")).dropDuplicates(["doc_id"]))
    exact = beside(unsure, sets).where(jaccard("one", "other") >= similarity)
    return judged.where(F.col("share") > similarity + UNSURE).select("src", "dst").unionByName(exact.select("src", "dst"))


def shared_bands(signed: DataFrame) -> DataFrame:
    """doc_id, band and weight for every band with several members.

    The weight is the number of members in all bands of the document. It is high
    for a document in the middle of a group, which is close to most of the others.
    """
    bands = signed.select("doc_id", F.explode("bands").alias("band"))
    sizes = stored(bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"))
    shared = stored(bands.join(sizes, "band"))
    weights = stored(shared.groupBy("doc_id").agg(F.sum("members").alias("weight")))
    return stored(shared.select("doc_id", "band").distinct().join(weights, "doc_id"))


def beside_central(bands: DataFrame) -> DataFrame:
    """(src, dst): the document of the highest weight in a band beside every other member."""
    heads = stored(bands.groupBy("band").agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("src")))
    return bands.join(heads, "band").where("doc_id <> src").select("src", F.col("doc_id").alias("dst"))


def in_open_bands(bands: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, class_id) of the documents in bands that span several classes."""
    known = bands.join(classes, "doc_id", "left")
    known = stored(known.select("band", "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    spans = known.groupBy("band").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    spans = stored(spans.where("least <> most").select("band"))
    return stored(known.join(spans, "band", "left_semi").select("doc_id", "class_id").distinct())


def rarest_shared_units(texts: DataFrame, similarity: float) -> DataFrame:
    """(unit, doc_id, class_id, size, place) for the rarest units of each text, as far as other texts hold them.

    ``place`` counts from 1 in order of rarity, where units that no other text holds come first. Two sets of that
    similarity must meet within their first n - similarity * n + 1 units, n being a set's size.
    """
    rows = texts.select("doc_id", "class_id", unit_list("text").alias("units"))
    rows = stored(rows.select("doc_id", "class_id", F.size("units").alias("size"), F.explode("units").alias("unit")))
    holders = stored(rows.groupBy("unit").agg(F.count("*").alias("holders")).where("holders > 1"))
    held = F.sort_array(F.collect_list(F.struct("holders", "unit")))
    shared = rows.join(holders, "unit").groupBy("doc_id", "class_id", "size").agg(held.alias("shared"))
    reach = F.col("size") - F.ceil(F.lit(similarity - 1e-9) * F.col("size")) + 1
    left = (reach - F.col("size") + F.size("shared")).cast("int")
    rare = F.slice("shared", F.lit(1), F.greatest(left, F.lit(0)))
    rows = shared.select("*", F.posexplode(rare).alias("after", "rare"))
    place = F.col("after") + 1 + F.col("size") - F.size("shared")
    return stored(rows.select("rare.unit", "doc_id", "class_id", "size", place.alias("place")))


def across_classes(open_docs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """(src, dst) of different classes that may be similar enough by their sizes and their rarest common unit."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropDuplicates(["doc_id"]).join(open_docs, "doc_id")
    rare = rarest_shared_units(texts, similarity)
    sizes = rare.groupBy("unit", "class_id").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("unit").agg(F.max_by("class_id", F.struct("members", "class_id")).alias("largest"), F.count("*").alias("classes"))
    largest = stored(largest.where("classes > 1").drop("classes"))
    rare = stored(rare.join(largest, "unit").select(*rare.columns, (F.col("class_id") == F.col("largest")).alias("in_largest")))

    # Two sets need at least this share of both sizes together in common.
    share = similarity / (1 + similarity) - 1e-9
    names = ("unit", "class_id", "doc_id", "size", "place")
    shorter = rare.where(F.col("place") <= F.col("size") - F.ceil(F.lit(2 * share) * F.col("size")) + 1)
    needed = F.ceil(F.lit(share) * (F.col("size") + F.col("other_size")))
    possible = (
        (F.col("class_id") != F.col("other_class_id"))
        & (F.col("size") <= F.col("other_size"))
        & (F.col("place") <= F.col("size") - needed + 1)
        & (F.col("other_place") <= F.col("other_size") - needed + 1)
    )

    def beside_longer(short: DataFrame, long: DataFrame) -> DataFrame:
        long = long.select("unit", *(F.col(name).alias(f"other_{name}") for name in names[1:]))
        pairs = short.select(*names).join(long, "unit").where(possible)
        return pairs.select(F.least("doc_id", "other_doc_id").alias("src"), F.greatest("doc_id", "other_doc_id").alias("dst"))

    # One of the two is outside the unit's largest class, so the members of that class don't meet each other.
    return beside_longer(shorter.where("not in_largest"), rare).unionByName(
        beside_longer(shorter.where("in_largest"), rare.where("not in_largest"))
    )


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the smallest doc_id among its near duplicates, for every id."""
    signed = stored(sign_documents(docs))
    content = signed.select("doc_id", F.sha2("signature", 256).alias("content"))
    copies = content.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("members"))
    # Stored first: Spark splits a large group of copies only if neither side of the join is an aggregate.
    copies = stored(copies.where("members > 1").drop("members"))
    members = content.join(copies, "content", "left")
    members = stored(members.select("doc_id", F.coalesce("first", "doc_id").alias("copy_of")))
    distinct = signed.join(members.select(F.col("copy_of").alias("doc_id")).distinct(), "doc_id", "left_semi")
    bands = shared_bands(distinct)
    links = similar_pairs(beside_central(bands), signed, docs, similarity)
    linked = members.where("doc_id <> copy_of").select(F.col("doc_id").alias("src"), F.col("copy_of").alias("dst"))
    classes = connected_components(links.unionByName(linked)).toDF("doc_id", "class_id")
    more = similar_pairs(across_classes(in_open_bands(bands, classes), docs, similarity), signed, docs, similarity)
    classes = connected_components(classes.toDF("src", "dst").unionByName(more)).toDF("doc_id", "class_id")
    ids = signed.select("doc_id").distinct()
    return ids.join(classes, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_first_of_class(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of every class, with all its columns; documents without an id all stay.

    Rows that repeat a kept id stay once.
    """
    classes = near_duplicate_classes(docs, similarity).where("doc_id = class_id").select(F.col("doc_id").alias("id"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("doc"))
    kept = rows.join(classes, "id", "left_semi").dropDuplicates(["id"])
    return kept.unionByName(rows.where("id is null")).select("doc.*")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
