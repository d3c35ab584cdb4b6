"""Best-fit packing of tokenized documents into sequences of fixed length.

Each task tokenizes its documents and packs the pieces as they come: a piece
goes to the open sequence that it fills best, found in a bitset of free space,
and when too many sequences are open the fullest one is closed. Sequences still
open when a task ends are taken apart and packed again in the same way together with
those of other tasks, so that dividing the work costs next to no space. A closed sequence
leaves its task at once, so a task never holds more than its open ones.

A document is its token ids followed by one end id. Longer documents are cut so
that all pieces but the first are full. Null texts count as empty: one end id.
Rows are packed one by one, so repeated rows and rows without an id take space each.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.byte_pairs import PATTERN
from receiptlens.llm.text import read_table, stored, tokenizer_file

TOKENIZER = "byte_bpe_50k.json"
LENGTH, END_ID = 2048, 0
OPEN_SEQUENCES = 1024
#: Pieces that one task packs again, about.
REPACKED = 20_000

PIECE = "doc_id long, piece int, start long, length long, ids binary"
PLACED = f"{PIECE}, sequence_id long, offset long, closed boolean"


class OpenSequences:
    """A bounded number of open sequences, keyed by their free space in a bitset."""

    def __init__(self, length: int, most: int, first_id: int):
        self.length, self.most, self.next_id = length, most, first_id
        self.free_bits, self.count = 0, 0
        self.by_free: dict[int, list[tuple[int, list]]] = defaultdict(list)

    def take(self, free: int) -> tuple[int, list]:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_bits &= ~(1 << free)
        self.count -= 1
        return found

    def add(self, size: int, piece: tuple) -> Iterator[tuple[int, list]]:
        """Place a piece; yields the sequences that this closes."""
        fitting = self.free_bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.length, (self.next_id, [])
            self.next_id += 1
        sequence[1].append((piece, self.length - free))
        free -= size
        if not free:
            yield sequence
            return
        self.by_free[free].append(sequence)
        self.free_bits |= 1 << free
        self.count += 1
        if self.count > self.most:
            yield self.take((self.free_bits & -self.free_bits).bit_length() - 1)

    def rest(self) -> Iterator[tuple[int, list]]:
        while self.count:
            yield self.take((self.free_bits & -self.free_bits).bit_length() - 1)


def byte_of_sign() -> dict[str, int]:
    """The byte behind each printable sign that byte-level vocabularies are written in."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class DocumentEncoder:
    """Gives the ids of the tokenizers library, by way of the faster tiktoken.

    A text that holds one of the tokenizer's special strings goes to the library itself.
    """

    def __init__(self, file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        described, signs = json.loads(file), byte_of_sign()
        self.special = [token["content"] for token in described["added_tokens"]]
        vocabulary = {token: rank for token, rank in described["model"]["vocab"].items() if token not in self.special}
        ranks = {bytes(signs[sign] for sign in token): rank for token, rank in vocabulary.items()}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.exact = tokenizers.Tokenizer.from_str(file.decode())

    def encode(self, text: str) -> np.ndarray:
        if any(special in text for special in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


def cut(ids: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(piece, start, ids) of a document; only the first piece may be shorter than ``length``."""
    ends = range((len(ids) - 1) % length + 1, len(ids) + 1, length)
    for piece, end in enumerate(ends):
        start = max(0, end - length)
        start = 0 if piece == 0 else start
        yield piece, start, ids[start:end]


def to_batch(sequences: Iterable[tuple[int, list]], closed: bool) -> pa.RecordBatch:
    rows = [(*piece, number, offset, closed) for number, pieces in sequences for piece, offset in pieces]
    columns = list(zip(*rows)) or [()] * 8
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
    names = [part.split()[0] for part in PLACED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def pack_documents(
    docs: DataFrame, tokenizer: bytes, length: int = LENGTH, end_id: int = END_ID, most_open: int = OPEN_SEQUENCES
) -> DataFrame:
    """One row per piece: its place, and its token ids as little-endian unsigned 32-bit integers."""

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(tokenizer)
        bins = OpenSequences(length, most_open, TaskContext.get().partitionId() << 32)
        for batch in batches:
            closed = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encoder.encode(text or ""), np.array([end_id], "<u4"))
                for piece, start, part in cut(ids, length):
                    closed.extend(bins.add(len(part), (doc_id, piece, start, len(part), part.tobytes())))
            yield to_batch(closed, True)
        yield to_batch(bins.rest(), False)

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in PIECE.split(", ")]
        bins = OpenSequences(length, most_open, TaskContext.get().partitionId() << 32 | 1 << 62)
        for batch in batches:
            pieces = zip(*(batch[name].to_pylist() for name in names))
            yield to_batch((sequence for piece in pieces for sequence in bins.add(piece[3], piece)), True)
        yield to_batch(bins.rest(), True)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    placed = stored(rows.mapInArrow(first_pass, PLACED))
    left = placed.where("not closed")
    tasks = 1 + left.select("length").count() // REPACKED
    # No two pieces share their place, while ids may be missing or repeat.
    again = left.repartition(tasks, "sequence_id", "offset").mapInArrow(second_pass, PLACED)
    return placed.where("closed").unionByName(again).drop("closed")


def run_best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(TOKENIZER))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
