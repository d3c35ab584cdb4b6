"""Byte-level BPE encoding and decoding as a tree reduction over each text.

A text is encoded in halves, recursively. Two encoded neighbours are joined by
encoding a window around their seam again. The window grows on each side until
it ends where white space follows another character. No pre-token crosses such
a place and none before it looks beyond it, so all tokens outside the window
are final. Decoding joins the bytes of halves in the same way.

Null texts count as empty and have no tokens. Every row is coded by itself, so repeated
rows and rows without an id give a row each.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from receiptlens.llm.text import read_table, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Splits a text into pre-tokens: contractions, words, numbers, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place that separates pre-tokens whatever else the text holds.
SEAM = re.compile(r"(?<=\S)[ \n]")
#: Characters of a leaf; most documents are longer.
LEAF = 512
WINDOW = 32
#: Documents in a batch of results.
TOGETHER = 256


def parse_ranks(file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


def make_encoding(file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(file), special_tokens={})


class TreeCodec:
    """Encodes and decodes texts by joining halves; gives the ids of the plain encoder."""

    def __init__(self, file: bytes, leaf: int = LEAF, window: int = WINDOW):
        self.encoding = make_encoding(file)
        self.tokens = {rank: token for token, rank in parse_ranks(file).items()}
        self.leaf, self.window = max(2, leaf), window

    def encode_plain(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self.encode_plain(text)
        middle = len(text) // 2
        return self.join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, end = self.window_start(text, middle), self.window_end(text, middle)
        kept = self.within(left[::-1], len(text[start:middle].encode()))
        dropped = self.within(right, len(text[middle:end].encode()))
        window = self.encode_plain(text[start:end])
        return np.concatenate([left[: len(left) - kept], window, right[dropped:]])

    def window_start(self, text: str, middle: int) -> int:
        """The nearest seam found left of the middle, looking back twice as far each time."""
        width = self.window
        while width < middle:
            if found := SEAM.search(text, middle - width, middle):
                return found.start()
            width *= 2
        return 0

    def window_end(self, text: str, middle: int) -> int:
        """The first seam whose two characters both lie right of the middle."""
        found = SEAM.search(text, middle + 1)
        return found.start() if found else len(text)

    def within(self, ids: np.ndarray, size: int) -> int:
        """How many of the ids, from the first on, make up ``size`` bytes."""
        count = 0
        while size > 0:
            size -= len(self.tokens[int(ids[count])])
            count += 1
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, the ids of its text and the bytes decoded from them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks)
        for batch in batches:
            # A few documents at a time: the ids take more room than the texts.
            for start in range(0, len(batch), TOGETHER):
                part = batch.slice(start, TOGETHER)
                ids = [codec.encode(text.as_py() or "") for text in part["text"]]
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part["doc_id"],
                        "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32)),
                        "decoded": pa.array(map(codec.decode, ids), pa.binary()),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, decoded binary")


def run_byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file(RANKS))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
