"""Collocations against plain counting of every phrase. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from receiptlens.llm import collocations as module
from receiptlens.llm.collocations import PhraseTrie, collocations


def expected(rows, least, best):
    counts, totals = {}, Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            known = counts.setdefault(lang or "und", Counter())
            totals[lang or "und"] += len(words)
            known.update(tuple(words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    result = []
    for lang, known in counts.items():
        candidates = {phrase: a for phrase, a in known.items() if len(phrase) > 1 and a >= least}
        absorbed = {
            other[start : start + size]
            for other, f in candidates.items()
            for size in range(2, len(other))
            for start in range(len(other) - size + 1)
            if 100 * f >= 80 * known[other[start : start + size]]
        }
        rows = []
        for phrase, a in candidates.items():
            if phrase not in absorbed:
                cuts = [(known[phrase[:k]], known[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    chance = random.Random(11)
    words = ["The", "the", "of", "cat", "élan", "ÉLAN", "new", "york", "city", "hall", "a b", "x", "\x1cy", "z"]
    marks = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "! ", "\x0b"]
    rows = [
        ("".join(chance.choice(words) + chance.choice(marks) for _ in range(chance.randint(0, 60))), chance.choice(["en", "de", None]))
        for _ in range(300)
    ]
    rows += [("New York City Hall", "en")] * 40 + [(None, "en"), ("", None), ("...", "fr"), (" ", "es")]
    return rows


@pytest.mark.parametrize("limits", [(20_000, 1_000_000, 1_500_000, 5_000), (5, 40, 10, 2)], ids=["roomy", "always bursting"])
def test_equals_plain_counting(spark, monkeypatch, limits):
    for name, value in zip(("BURST", "HELD", "KNOWN", "MANY"), limits):
        monkeypatch.setattr(module, name, value)
    monkeypatch.setattr(module, "TOGETHER", 2_000)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "p") for row in rows], "text string, lang string, phrase string").repartition(3)
    for least, best in ((30, 2_000), (3, 15)):
        assert sorted(map(tuple, collocations(docs, least, best).collect())) == expected(rows, least, best)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, l, r = 9 * 10**17, 2 * 10**18 + 1, 3 * 10**18
    counts = spark.createDataFrame([("en", "x", l), ("en", "y", r)], "lang string, phrase string, count long")
    row = module.cut_scores(spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, a long"), counts).first()
    assert row.score == 2_000_000 * a // (l + r)


def test_shedding_keeps_all_counts(monkeypatch):
    monkeypatch.setattr(module, "BURST", 3)
    chance, trie, gone = random.Random(1), PhraseTrie(2), Counter()
    phrases = [tuple(chance.randint(1, 4) for _ in range(chance.choice([3, 4]))) for _ in range(2_000)]
    for start in range(0, len(phrases), 100):
        for size in (3, 4):
            some = [phrase for phrase in phrases[start : start + 100] if len(phrase) == size]
            trie.add(np.array(some).T)
        for first, rests in trie.shed(40):
            for rest, count in rests:
                gone[(first, *rest)] += count
        assert len(trie) <= 40
    for phrase, count in trie.items():
        gone[phrase] += count
    assert gone == Counter(phrases)
