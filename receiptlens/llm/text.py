"""Helpers shared by the text operators: tables, words, hashes and held-out rows."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.session import checkpoint_dir

MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: For tables of hashes and places, which hardly repeat: differences between rows take less room than a dictionary.
DIFFERENCES = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def stored(rows: DataFrame, encoding: dict[str, str] | None = None) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/rows-{uuid.uuid4()}"
    rows.write.option("compression", "zstd").options(**(encoding or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, read once on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def raw_texts(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def word_hashes(raw: bytes) -> np.ndarray:
    """64-bit hash of every word; words are separated by ASCII white space only."""
    words = raw.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; none if there are fewer words.

    Runs of 1, 2, 4, ... words are joined, so the cost grows with the logarithm of the size.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, part, length = np.full(count, seed, np.uint64), 0, hashes, 1
    while True:
        shift = np.uint64(pow(int(MIX), length, 2**64))
        if size & length:
            total = total * shift + part[done : done + count]
            done += length
        if done == size:
            return scramble(total)
        part = part[:-length] * shift + part[length:]
        length *= 2


def joined_batches(rows: Iterable[dict[str, np.ndarray]], most: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Batches of about ``most`` rows from many small groups of columns."""
    waiting: list[dict[str, np.ndarray]] = []
    count = 0
    for columns in rows:
        waiting.append(columns)
        count += len(next(iter(columns.values())))
        if count >= most:
            yield join_columns(waiting)
            waiting, count = [], 0
    if waiting:
        yield join_columns(waiting)


def join_columns(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: np.concatenate([part[name] for part in parts]) for name in parts[0]})


def remainder_of_id(column: str, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo ``modulus``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows, or about ``most`` of them picked by a hash of their key if there are more."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * most / count))
