"""Statistics of a text's words, lines and characters, for quality rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType, StructField, StructType

from receiptlens.llm.text import MIX, raw_texts

SPACE = b" \t\n\r\x0b\f"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
PUNCTUATION = b".,;:!?"
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_upper",
    "n_digits",
    "n_punctuation",
    "n_lines",
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that the text holds at least twice."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(count, np.uint64)
    for shift in range(window):
        runs = (runs ^ (runs >> np.uint64(29))) * MIX + hashes[shift : shift + count]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(runs, twice))
    steps[starts] += 1
    steps[starts + window] -= 1
    return int((np.cumsum(steps) > 0).sum())


def text_counts(raw: bytes) -> tuple[int, ...]:
    """The values named in ``COUNTS`` for one UTF-8 text."""
    words = raw.split()
    size = len(raw)
    lines = [line for line in raw.split(b"\n") if line.strip(SPACE)]

    def count(chars: bytes) -> int:
        return size - len(raw.translate(None, chars))

    return (
        len(words),
        size - count(SPACE + CONTINUATION),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        count(UPPER),
        count(DIGITS),
        count(PUNCTUATION),
        len(lines),
    )


@arrow_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def count_text(texts: pa.Array) -> pa.Array:
    rows = np.array([text_counts(raw) for raw in raw_texts(texts)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(COUNTS))


# A filter on the counts must not make Spark count every text a second time.
count_text = count_text.asNondeterministic()
