"""License notices in documents, found by how well a known notice helps to compress them.

A block of words around every cue, such as "license", is compressed with each known notice as a zstandard
raw dictionary. Notices are ranked by the bytes they save, and the first in that order whose wording
is confirmed wins. Names must stand in the block word by word, after words such as "licensed under". Of a
longer text up to a tenth of the words may differ, but never a version or a word that names the license.

Null and empty texts hold no notice. A text may hold several, each reported
once; repeated documents are reported each, and missing ids stay null. Time grows in proportion to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from receiptlens.llm.license_texts import NAMES, TEXTS
from receiptlens.llm.text import raw_texts, read_table

#: Every short notice holds one of these near its license's name, in lower case.
CUE = re.compile(
    rb"licen[sc]e|gpl|cc[ -]by|cc0|creative commons|under\s+(?:the\s+|an?\s+)?(?:apache|bsd|mpl|epl|boost|mozilla|eclipse|gnu)"
)
#: Every longer text starts with one of these.
OPENING = re.compile(
    rb"permission\s+(?:is|to)\s|redistribution\s+and\s+use|this\s+is\s+free\s+and|this\s+source\s+code\s+form|this\s+work\s+is\s+dedicated"
    rb"|under\s+the\s+terms\s+of\s+the\s+gnu"
)
#: What stands before the name of a license in a notice.
LEAD = re.compile(
    rb"(?:^| )((?:(?:this work is )?(?:licensed|released|distributed|available) )?under (?:the terms (?:and conditions )?of )?(?:(?:the|an?) )?)$"
)
#: Share of a longer text's words that may differ.
DIFFERENCE = 0.1
#: A word of these kinds makes another license of a GNU license, so it may not be added.
KINDS = frozenset((b"lesser", b"library", b"affero"))
#: Bytes on either side of a cue that hold the words before the name and the name.
REACH = 120
WORD, SPACE, DIGIT = re.compile(rb"(?<!\S)\S+"), re.compile(rb"\s"), re.compile(rb"\d")
NEVER = 1 << 20
FOUND = "doc_id long, license string, start long, end long, n_different int"


def plain_word(raw: bytes) -> bytes:
    return raw.lower().strip(b".,;:()\"'").replace(b"licence", b"license")


def plain_words(text: str) -> list[bytes]:
    return [plain_word(word) for word in text.encode().split()]


class Template:
    """A known notice, ready to serve as a dictionary."""

    def __init__(self, license: str, words: list[bytes]):
        self.license, self.words, self.text = license, words, b" ".join(words)
        known = zstandard.ZstdCompressionDict(self.text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        naming = {word for name in NAMES.get(license, ()) for word in plain_words(name)}
        self.fixed = [word in naming or DIGIT.search(word) is not None and len(word) > 1 for word in words]

    def differences(self, passage: list[bytes]) -> tuple[int, int]:
        """(words that differ, words taken) where the start of the passage comes closest to the template."""
        added = np.cumsum([0] + [NEVER if word in KINDS else 1 for word in passage])
        places: dict[bytes, np.ndarray] = {}
        costs = added.copy()
        for word, fixed in zip(self.words, self.fixed):
            if word not in places:
                places[word] = np.fromiter((other != word for other in passage), np.int64, len(passage))
            change = NEVER if fixed else 1
            after = costs + change
            np.minimum(after[1:], costs[:-1] + places[word] * change, out=after[1:])
            # Words that only the passage has: the best cost before them and one for each.
            costs = np.minimum.accumulate(after - added) + added
        end = int(np.argmin(costs))
        return int(costs[end]), end


def ranked(block: bytes, templates: list[Template]) -> list[tuple[int, Template]]:
    """(bytes the block takes with the template as a dictionary, template), the best first; ties go to the shorter text."""
    sizes = [(len(template.compressor.compress(block)), len(template.text), n) for n, template in enumerate(templates)]
    return [(size, templates[n]) for size, _, n in sorted(sizes)]


class NoticeFinder:
    def __init__(self, names: dict[str, tuple[str, ...]] = NAMES, texts: tuple[tuple[str, str], ...] = TEXTS):
        self.names = [Template(license, plain_words(name)) for license, known in names.items() for name in known]
        self.tags = [
            Template(license, plain_words(f"SPDX-License-Identifier: {license}{end}"))
            for license in names
            for end in (("", "-only", "-or-later", "+") if "GPL" in license else ("",))
        ]
        self.texts = [Template(license, plain_words(text)) for license, text in texts]
        self.plain = zstandard.ZstdCompressor(level=3)
        self.alone = {template.text: len(self.plain.compress(template.text)) for template in self.texts}
        self.longest = max(len(template.text) for template in self.texts)

    def find(self, raw: bytes) -> Iterator[tuple[str, int, int, int]]:
        """(license, start, end, differing words) of each notice; places are byte offsets."""
        lower = raw.lower()
        cues = sorted([(at.start(), False) for at in OPENING.finditer(lower)] + [(at.start(), True) for at in CUE.finditer(lower)])
        done = searched = 0
        for cue, short in cues:
            if cue < (max(done, searched) if short else done):
                continue
            # A block of short notices may reach back, but not into the notice before.
            start, reach = (max(done, cue - REACH), REACH * 2) if short else (cue, self.longest * 5 // 4)
            end = SPACE.search(raw, min(cue + reach, len(raw)), cue + reach + REACH)
            places = [word.span() for word in WORD.finditer(raw, start, end.start() if end else cue + reach + REACH)]
            words = [plain_word(raw[first:last]) for first, last in places]
            found = self.short_notice(words) if short else self.long_notice(words)
            if short:
                # Whatever has its cue this near lies in the block as a whole.
                searched = cue + REACH
                found = found if found and places[found[1]][0] < searched else None
            if found:
                license, first, last, different = found
                yield license, places[first][0], places[last - 1][1], different
                done = searched = places[last - 1][1]

    def long_notice(self, words: list[bytes]) -> tuple[str, int, int, int] | None:
        """The longer text that the words start with."""
        block = b" ".join(words)
        size = len(self.plain.compress(block))
        for with_template, template in ranked(block, self.texts):
            # A text that is there saves most of what it takes by itself.
            if 2 * (size - with_template) < self.alone[template.text]:
                continue
            different, end = template.differences(words)
            if different <= DIFFERENCE * len(template.words):
                return template.license, 0, end, different
        return None

    def short_notice(self, words: list[bytes]) -> tuple[str, int, int, int] | None:
        """The first notice among the words that names a license."""
        found = None
        while words and (b"under" in words or b"spdx-license-identifier" in words):
            block = b" ".join(words)
            winner = next(filter(None, (self.named(block, template) for _, template in ranked(block, self.names + self.tags))), None)
            if winner is None:
                break
            found, words = winner, words[: winner[1]]
        return found

    def named(self, block: bytes, template: Template) -> tuple[str, int, int, int] | None:
        """The place of the template's words in the block; a name counts only where a notice leads to it."""
        padded, at = b" " + block + b" ", -1
        while (at := padded.find(b" " + template.text + b" ", at + 1)) >= 0:
            start = at
            if template.words[0] != b"spdx-license-identifier":
                lead = LEAD.search(block[:at])
                if lead is None:
                    continue
                start = lead.start(1)
            first = block[:start].count(b" ")
            return template.license, first, block[:at].count(b" ") + len(template.words), 0
        return None


def find_notices(docs: DataFrame) -> DataFrame:
    """One row per notice found: doc_id, license, its byte range in the text and the differing words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder()
        for batch in batches:
            texts = zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"]))
            rows = [(doc_id, *found) for doc_id, raw in texts for found in finder.find(raw)]
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32())
            names = [part.split()[0] for part in FOUND.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(scan, FOUND)


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_notices(read_table(spark, data_dir, "documents"))
