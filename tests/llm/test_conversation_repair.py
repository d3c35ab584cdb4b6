"""Repaired conversations. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from receiptlens.llm.conversation_repair import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, edits, repaired turns) by trying the cheapest edits first, from the rules alone."""
    waiting = [(0, "", 0, "", ())]
    while waiting:
        cost, edits, place, roles, turns = heapq.heappop(waiting)
        if place == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, turns
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 5, edits + "I", place, roles + role[0], turns + (f"{role}:",)))
        if place < len(rows):
            role, text, fault = rows[place]
            heapq.heappush(waiting, (cost + 2, edits + "D", place + 1, roles, turns))
            if fault not in ("blank", "duplicate"):
                more = cost + 5 * (fault == "truncated")
                heapq.heappush(waiting, (more, edits + "K", place + 1, roles + (role[:1] or "-"), turns + (f"{role}:{text}",)))
                for other in ("user", "assistant"):
                    heapq.heappush(waiting, (more + 1, edits + "R", place + 1, roles + other[0], turns + (f"{other}:{text}",)))


def expected(turns):
    rows, seen = [], set()
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, edits, repaired = cheapest(rows)
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(row[2] == fault for row in rows) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(one[0][:1] + other[0][:1] not in ("su", "ua", "au") for one, other in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    return (gaps, *faults, illegal, cost, edits, digest)


def test_repairs_are_the_cheapest_of_all(spark):
    chance = random.Random(3)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", "us"]
    texts = ["Hello.", "How are you?", "Fine", " \n", "", "Good! ", "No\x0b", "Oh...", "Yes!", "é?"]
    conversations = {
        number: [
            (chance.choice([None, *range(8)]), chance.choice(roles), chance.choice(texts)) for _ in range(chance.randint(1, 6))
        ]
        for number in range(150)
    }
    rows = [(number, *turn) for number, turns in conversations.items() for turn in turns]
    chance.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {row[0]: tuple(row)[1:] for row in audit_conversations(turns, turns).collect()}
    assert found == {number: expected(turns) for number, turns in conversations.items()}


def test_state_is_carried_across_batches(spark):
    """A conversation much longer than a batch gives the same edits as in one piece."""
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5_000) if i % 1_000 != 501]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        edits = repair_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    edits = sorted(edits, key=lambda row: row.place)
    assert [row.place for row in edits] == list(range(len(edits)))
    # Five answers are missing: deleting the question before each is cheapest.
    assert [row.edit for row in edits].count("D") == 5
    assert {row.edit for row in edits} == {"K", "D"}


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 2, "user", "Hi."), (2**60 + 1, 2**60, "user", "Hi."), (2**60 + 1, None, None, "x.")]
    turns = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA + ", fault int")
    ids = spark.createDataFrame([(None,), (2**60 + 1,), (5,), (5,)], "conv_id long")
    found = {row.conv_id: (row.gaps, row.blank, row.cost, row.audit) for row in audit_conversations(turns, ids).collect()}
    assert found == {None: (0, 1, 4, "DD"), 2**60 + 1: (0, 0, 2, "RR"), 5: (0, 0, 0, "")}
    assert audit_conversations(turns.limit(0), turns.limit(0)).count() == 0
