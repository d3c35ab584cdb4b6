"""Removal of passages that an earlier document holds already, word for word.

A passage counts from 50 words on: each word is removed that lies in a window of
50 words which also starts in a document with a smaller id. Repeats are found
by fixed blocks. Every document's text is cut into blocks of five words that do
not overlap, and these are looked up among the runs of five words that start
anywhere in other documents. Of nine neighbouring blocks only the one with the
smallest hash takes part: a window holds nine in a row wherever it starts, so
equal windows always share one. Around blocks found elsewhere, repeats are
extended to their exact ends by comparing the windows themselves.

Words are what ASCII white space separates. Null and empty texts have none.
Rows without an id lose nothing and no other row loses anything to them; rows
that repeat an id don't count as earlier documents for each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from receiptlens.llm.text import DIFFERENCES, joined_batches, raw_texts, read_table, rolling_hashes, scramble, stored, word_hashes

WINDOW, BLOCK = 50, 5
#: Blocks that any window holds in a row, wherever it starts.
BLOCKS = (WINDOW - BLOCK + 1) // BLOCK
WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


def sliding(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``BLOCKS`` values that lie ``BLOCK`` places apart."""
    done = 1
    while done < BLOCKS:
        step = min(done, BLOCKS - done)
        values = pick(values[: -step * BLOCK], values[step * BLOCK :])
        done += step
    return values


def chosen_blocks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(runs, least, places): every run's hash, the least of the nine from each place on, and the places of those.

    Place p stands for the runs at p, p + 5, ..., so each place of a text has nine runs that do not overlap.
    """
    runs = rolling_hashes(hashes, BLOCK)
    if len(runs) <= BLOCK * (BLOCKS - 1):
        return runs, runs[:0], np.empty(0, np.int64)
    least = sliding(runs, np.minimum)
    edge = np.zeros(BLOCK * (BLOCKS - 1), np.uint64)
    places = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), np.maximum) == runs)
    return runs, least, places


def anchors(docs: DataFrame) -> DataFrame:
    """(anchor, doc_id, place, indexed) of every chosen run; ``indexed`` marks the document's own blocks."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"])):
                runs, _, places = chosen_blocks(word_hashes(raw))
                yield {
                    "anchor": runs[places].view(np.int64),
                    "doc_id": np.full(len(places), doc_id, np.int64),
                    "place": places.astype(np.int32),
                    "indexed": places % BLOCK == 0,
                }

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return joined_batches(chosen(batches))

    return docs.mapInArrow(find, "anchor long, doc_id long, place int, indexed boolean")


def windows_with(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which windows, by their start, have one of the places as their chosen run."""
    runs, least, _ = chosen_blocks(hashes)
    firsts = places[:, None] - BLOCK * np.arange(BLOCKS)
    inside = (firsts >= 0) & (firsts < len(least))
    chosen = inside & (least[np.where(inside, firsts, 0)] == runs[places][:, None])
    # A window starts up to four words before the first of its nine blocks.
    starts = firsts[chosen][:, None] - np.arange(BLOCK)
    wanted = np.zeros(len(hashes) - WINDOW + 1, bool)
    wanted[starts[(starts >= 0) & (starts < len(wanted))]] = True
    return wanted


def windows_around(texts: DataFrame) -> DataFrame:
    """Every window whose chosen run is in the row's ``sources`` or ``repeats``: (window, check, doc_id, start, source, repeat).

    ``window`` and ``check`` together are 96 bits of hash, so that no two different windows are taken for equal.
    """

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            columns = (batch["doc_id"].to_pylist(), raw_texts(batch["text"]), batch["sources"], batch["repeats"])
            for doc_id, raw, sources, repeats in zip(*columns):
                hashes = word_hashes(raw)
                if len(hashes) < WINDOW:
                    continue
                source, repeat = (windows_with(hashes, places.values.to_numpy()) for places in (sources, repeats))
                starts = np.flatnonzero(source | repeat)
                yield {
                    "window": rolling_hashes(hashes, WINDOW, seed=1)[starts].view(np.int64),
                    "check": (rolling_hashes(scramble(hashes), WINDOW, seed=2)[starts] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                    "doc_id": np.full(len(starts), doc_id, np.int64),
                    "start": starts.astype(np.int32),
                    "source": source[starts],
                    "repeat": repeat[starts],
                }

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return joined_batches(near(batches))

    return texts.mapInArrow(find, "window long, check int, doc_id long, start int, source boolean, repeat boolean")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id and the sorted starts of its windows that a document with a smaller id holds too."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    found = anchors(texts)
    groups = found.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.max("indexed").alias("indexed")
    )
    shared = stored(groups.where("indexed and first < last").select("anchor", "first", "last"))
    # Each window holds one of its own document's blocks that was chosen; if the window repeats, so does this block.
    hits = found.where("indexed").select("anchor", "doc_id", "place").join(shared, "anchor")
    # A window can be the source of a repeat only if a later document has its run, and a repeat only if an earlier one has.
    places = hits.groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("last") > F.col("doc_id"), F.col("place"))).alias("sources"),
        F.collect_set(F.when(F.col("first") < F.col("doc_id"), F.col("place"))).alias("repeats"),
    )
    windows = stored(windows_around(texts.join(places, "doc_id")), DIFFERENCES)
    first = stored(windows.where("source").groupBy("window", "check").agg(F.min("doc_id").alias("first")), DIFFERENCES)
    later = windows.where("repeat").join(first, ["window", "check"]).where("doc_id > first")
    return later.groupBy("doc_id").agg(F.array_sort(F.collect_set("start")).alias("starts"))


def covered(count: int, starts: np.ndarray | None) -> np.ndarray:
    """Which of ``count`` words lie in a window that begins at one of the starts."""
    steps = np.zeros(count + WINDOW + 1, np.int64)
    if starts is not None:
        steps[starts] += 1
        steps[starts + WINDOW] -= 1
    return np.cumsum(steps)[:count] > 0


def remove_words(text: Column, starts: Column) -> Column:
    """struct<n_words, n_removed, kept>: the words that stay, joined by one space each."""

    @arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def remove(texts: pa.Array, windows: pa.Array) -> pa.Array:
        sizes, removed, kept = [], [], []
        for raw, row in zip(raw_texts(texts), windows):
            words = raw.split()
            gone = covered(len(words), row.values.to_numpy() if row.is_valid else None)
            sizes.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join([word for word, out in zip(words, gone.tolist()) if not out] if gone.any() else words))
        columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])

    return remove.asNondeterministic()(text, starts)


def with_repeats(docs: DataFrame) -> DataFrame:
    """Struct ``doc`` of all columns beside ``starts``, the document's repeated windows or null."""
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.struct("*").alias("doc"))
    return rows.join(repeated_windows(docs).toDF("id", "starts"), "id", "left").drop("id")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words of every document."""
    rows = with_repeats(docs.select("doc_id", "text"))
    return rows.select("doc.doc_id", remove_words(F.col("doc.text"), F.col("starts")).alias("r")).select("doc_id", "r.*")


def cut_text(text: Column, starts: Column) -> Column:
    """The text without the words of repeated windows; all other characters stay as they are."""

    @arrow_udf("string")
    def remove(texts: pa.Array, windows: pa.Array) -> pa.Array:
        results = []
        for raw, row in zip(texts.cast(pa.binary()).to_pylist(), windows):
            if not row.is_valid:
                results.append(raw)
                continue
            gone = covered(len(raw.split()), row.values.to_numpy())
            # Each piece is a word with the white space before it; the last may be white space alone.
            pieces = [piece.group() for piece in WORD.finditer(raw)]
            rest = raw[sum(map(len, pieces)) :]
            results.append(b"".join([piece for piece, out in zip(pieces, gone.tolist()) if not out]) + rest)
        return pa.array(results, pa.binary()).cast(pa.string())

    return remove.asNondeterministic()(text, starts)


def keep_new_text(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text`` and all other columns as they were.

    ``n_chars``, if there is such a column, follows the new text. Documents of
    which no word is left are dropped, unless they had none before.
    """
    rows = with_repeats(docs).withColumn("new", cut_text(F.col("doc.text"), F.col("starts")))
    rows = rows.where(F.col("starts").isNull() | F.col("new").rlike(r"[^ \t-\r]"))
    shown = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return rows.select(*(shown.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    result = remove_repeats(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return result.select("doc_id", "n_words", "n_removed", digest)
