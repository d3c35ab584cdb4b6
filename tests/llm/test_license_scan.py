"""License notices in made-up texts."""

from __future__ import annotations

import random
import time

import pytest

from receiptlens.llm import license_scan
from receiptlens.llm.license_scan import NoticeFinder, Template
from receiptlens.llm.license_texts import TEXTS

GNU = "as published by the Free Software Foundation, either version"


@pytest.fixture(scope="module")
def finder():
    return NoticeFinder()


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("Licensed under the MIT License", "MIT"),
        ("This project is distributed under the terms of the MIT license.", "MIT"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        (f"modify it under the terms of the GNU General Public License {GNU} 3 of the License, or", "GPL-3.0"),
        (f"modify it under the terms of the GNU General Public License {GNU} 2 of the License, or", "GPL-2.0"),
        (f"it under the terms of the GNU Lesser General Public License {GNU} 2.1 of the License", "LGPL-2.1"),
        ("Released under the GPLv3.", "GPL-3.0"),
        ("Licensed under the BSD 3-Clause License.", "BSD-3-Clause"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("available under Apache 2.0", "Apache-2.0"),
        ("licensed under the Eclipse Public License 2.0", "EPL-2.0"),
        ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
        ("Licensed under CC BY 3.0", "CC-BY-3.0"),
        ("Released under the MIT licence", "MIT"),
        ("Released under the ISC License", "ISC"),
    ],
)
def test_usual_wordings_are_known(finder, text, license):
    assert [found[0] for found in finder.find(f"Some words. {text} More words.".encode())] == [license]


def test_other_versions_and_plain_words_are_no_notice(finder):
    assert not list(finder.find(b"Licensed under the Apache License, Version 1.1. A driving license, under the sun."))


def test_notices_that_stand_close_together_are_all_found(finder):
    notices = [
        ("MIT", "Released under the MIT License."),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("GPL-3.0", f"Under the terms of the GNU General Public License {GNU} 3 of the License"),
        ("MIT", "Licensed under the MIT License."),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ]
    for order in (notices, notices[::-1], notices * 4):
        text = " ".join(notice for _, notice in order)
        found = list(finder.find(text.encode()))
        assert [name for name, *_ in found] == [name for name, _ in order]
        assert [text[start:end] for _, start, end, _ in found] == [notice for _, notice in order]


@pytest.mark.parametrize(("license", "notice"), TEXTS)
def test_long_texts_are_known_even_if_changed_a_little(finder, license, notice):
    """The second copy is wrapped, in other case, and lacks a word that names nothing."""
    loose = next((word for word, fixed in zip(notice.split(), Template(license, license_scan.plain_words(notice)).fixed) if not fixed), None)
    changed = "\n".join(notice.upper().replace(f" {loose.upper()} ", " ", 1).split())
    text = f"Copyright 2020, some people. {notice} And so on. {changed} The end."
    found = list(finder.find(text.encode()))
    assert [name for name, *_ in found] == [license, license]
    assert text[found[0][1] : found[0][2]] == notice and found[0][3] == 0


def test_words_that_name_a_license_never_differ(finder):
    header = f"under the terms of the GNU General Public License {GNU} 3 of the License"
    others = [header.replace("GNU", word) for word in ("Foo", "GNU Library")] + [header.replace("3", "4")]
    others += ["Licensed under the Foo Public License 2.0", "Licensed under CC BY 5.0", "We compare the MIT License with others."]
    assert [list(finder.find(text.encode())) for text in others] == [[]] * len(others)


def test_compression_picks_the_winner(finder, monkeypatch):
    """The opening of the BSD licenses fits the whole text too, but helps less to compress it."""
    text = next(notice for license, notice in TEXTS if license == "BSD-2-Clause").encode()
    assert [found[0] for found in finder.find(text)] == ["BSD-2-Clause"]
    ranked = license_scan.ranked
    monkeypatch.setattr(license_scan, "ranked", lambda block, templates: ranked(block, templates)[::-1])
    assert [found[0] for found in finder.find(text)] == ["BSD-2-Clause OR BSD-3-Clause"]


def word_differences(words, passage):
    """Edit distance by words between a notice and the nearest start of a passage, cell by cell."""
    row = list(range(len(passage) + 1))
    for count, word in enumerate(words, 1):
        before, row = row, [count]
        for place, other in enumerate(passage):
            row.append(min(before[place] + (word != other), before[place + 1] + 1, row[-1] + 1))
    return min(row)


def test_differences_equal_those_of_a_plain_table():
    draw = random.Random(5)
    for _ in range(300):
        words, passage = ([draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randrange(1, 9))] for _ in range(2))
        assert Template("none", words).differences(passage)[0] == word_differences(words, passage)


@pytest.mark.parametrize("unit", ["license ", "under the license ", "permission to use ", "under the terms of the gnu gpl ", "license"])
def test_time_grows_with_the_text_only(finder, unit):
    def seconds(size):
        text = (unit * (size // len(unit))).encode()
        start = time.process_time()
        assert not list(finder.find(text))
        return time.process_time() - start

    seconds(2_000)
    assert seconds(160_000) < 16 * max(seconds(20_000), 0.02)
