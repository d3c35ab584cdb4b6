"""Repair of conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation starts with at most one system turn, followed by user and
assistant turns in alternation, the assistant's last. Every turn is kept, given another role
or deleted, and empty turns are inserted where one is missing, so that the
sum of ``COSTS`` is least. Among equally cheap repairs the first in
alphabetical order of their edits' initials is taken.

Conversations are spread over tasks whole and their turns sorted. A first pass reads them
backwards and notes, for each turn and each state the repair may be in, the best edit: one
small number beside the turn. A second pass reads them forwards and follows
these notes. Both carry a few numbers from batch to batch, and Spark's sort spills what
lies between them, so a conversation of any length fits in memory.

Turns are ordered by ``turn``, nulls first, and equal ones by role and text. A null role is none, and a null text is
blank. Turns with the role and text of an earlier one count as duplicates. Rows without conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
#: Added for a turn that is cut off, unless it is deleted.
CUT_OFF = 5
ASCII_SPACE = " \t\n\x0b\x0c\r"

# What the repaired conversation ends with so far, and what may follow by another role or an inserted turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = ("", "system", "user", "assistant")
#: Least cost to complete a conversation after its last turn.
AT_END = (0, 2 * COSTS["I"], COSTS["I"], 0)
LETTERS = "DIKR"

EDITS = "conv_id string, place long, turn string, fault string, edit string, was_role string, role string, text string"
REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def kept_state(state: int, role: str) -> int | None:
    """The state after a turn is kept with its role, or None if it can't stand there."""
    if role[:1] == "s":
        return SYSTEM if state == EMPTY else None
    return FOLLOWING[state] if role[:1] == ROLES[FOLLOWING[state]][0] else None


def best_edits(after: tuple[int, ...], role: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """(least cost from each state on, best edits) before a turn, given the costs after it.

    The edits are the places in ``LETTERS``, two bits for each state.
    """
    extra = CUT_OFF if fault == "truncated" else 0
    choices = []
    for state in range(4):
        options = {"D": COSTS["D"] + after[state]}
        if fault not in ("blank", "duplicate"):
            kept = kept_state(state, role)
            if kept is not None:
                options["K"] = COSTS["K"] + extra + after[kept]
            options["R"] = COSTS["R"] + extra + after[FOLLOWING[state]]
        choices.append(options)
    costs = [min(options.values()) for options in choices]
    # Two inserted turns in a row lead back to the same state, so more never help.
    for _ in range(2):
        costs = [min(costs[state], COSTS["I"] + costs[FOLLOWING[state]]) for state in range(4)]
    notes = 0
    for state, options in enumerate(choices):
        options["I"] = COSTS["I"] + costs[FOLLOWING[state]]
        notes |= LETTERS.index(min(letter for letter, cost in options.items() if cost == costs[state])) << 2 * state
    return tuple(costs), notes


def note_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns in reverse order, each with the best edits from every state."""
    started, current, costs = False, None, AT_END
    for batch in batches:
        notes = []
        for conv_id, role, fault in zip(batch["conv_id"], batch["role"], batch["fault"]):
            if not started or conv_id != current:
                started, current, costs = True, conv_id, AT_END
            costs, note = best_edits(costs, role, fault)
            notes.append(note)
        yield batch.assign(notes=pd.Series(notes, batch.index, "int16"))


def follow_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for every edit, in order, from turns in order with their noted edits."""
    started, current, state, place = False, None, EMPTY, 0
    names = [column.split()[0] for column in EDITS.split(", ")]

    def insert() -> tuple:
        nonlocal state, place
        state, place = FOLLOWING[state], place + 1
        return current, place - 1, None, None, "I", None, ROLES[state], ""

    for batch in batches:
        rows = []
        for conv_id, turn, role, text, fault, notes in zip(
            *(batch[name] for name in ("conv_id", "turn", "role", "text", "fault", "notes"))
        ):
            if not started or conv_id != current:
                while started and state in (SYSTEM, USER):
                    rows.append(insert())
                started, current, state, place = True, conv_id, EMPTY, 0
            while (edit := LETTERS[notes >> 2 * state & 3]) == "I":
                rows.append(insert())
            repaired = None
            if edit == "K":
                state, repaired = kept_state(state, role), role
            elif edit == "R":
                state = FOLLOWING[state]
                repaired = ROLES[state]
            rows.append((conv_id, place, turn, fault, edit, role, repaired, text))
            place += 1
        yield pd.DataFrame(rows, columns=names)
    rows = []
    while started and state in (SYSTEM, USER):
        rows.append(insert())
    yield pd.DataFrame(rows, columns=names)


def as_text(rows: DataFrame) -> DataFrame:
    """Ids and turns as text: pandas would turn whole numbers beside nulls into floating ones."""
    return rows.withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit as a row: conv_id, place, turn, fault, edit, was_role, role and text.

    ``edit`` is K(eep), R(erole), D(elete) or I(nsert). The repaired conversation consists of the rows
    that are not deleted, by ``place``. Each conversation's rows lie together and in order in one partition.
    """
    kinds = {name: turns.schema[name].dataType for name in ("conv_id", "turn")}
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Spread by conversation once; the numbering of copies and both sorts stay within these partitions.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(same))
    bare = F.rtrim("text", F.lit(ASCII_SPACE))
    fault = (
        F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    order = ("conv_id", "turn", "role", "text", "copy")
    backwards = rows.withColumn("fault", fault).sortWithinPartitions(*(F.desc_nulls_last(name) for name in order))
    noted = as_text(backwards).mapInPandas(
        note_edits, "conv_id string, turn string, role string, text string, copy int, fault string, notes short"
    )
    noted = noted.withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})
    forwards = as_text(noted.sortWithinPartitions(*(F.asc_nulls_first(name) for name in order)))
    edits = forwards.mapInPandas(follow_edits, EDITS)
    return edits.withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})


def sum_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of figures for every conversation, from its edits in order."""
    names = [column.split()[0] for column in REPORT.split(", ")]
    current = None

    def finished() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        faults = [counts[name] for name in ("blank", "duplicate", "truncated")]
        return current[0], gaps, *faults, counts["illegal"], counts["cost"], "".join(audit), digest.hexdigest()

    for batch in batches:
        rows = []
        for conv_id, turn, fault, edit, was_role, role, text in zip(
            *(batch[name] for name in ("conv_id", "turn", "fault", "edit", "was_role", "role", "text"))
        ):
            if current is None or conv_id != current[0]:
                if current is not None:
                    rows.append(finished())
                current, turns, audit, digest, before, joint = (conv_id,), None, [], hashlib.sha256(), None, b""
                counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
            audit.append(edit)
            counts["cost"] += COSTS[edit]
            if edit != "I":
                counts["illegal"] += before is not None and before + was_role[:1] not in ("su", "ua", "au")
                before = was_role[:1]
                if fault is not None:
                    counts[fault] += 1
                    counts["cost"] += CUT_OFF * (fault == "truncated" and edit != "D")
                if turn is not None:
                    turn = int(turn)
                    # First, last and number of different turns so far.
                    turns = (turns[0], turn, turns[2] + (turn != turns[1])) if turns else (turn, turn, 1)
            if edit != "D":
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
        yield pd.DataFrame(rows, columns=names)
    yield pd.DataFrame([finished()] if current is not None else [], columns=names)


def audit_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with every conversation, what its repair costs and a digest of the result.

    ``conversations`` lists the ids to report on, so those of which no turn is left appear too, with zeros.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that can't follow each other.
    """
    found = as_text(repair_conversations(turns)).mapInPandas(sum_up, REPORT)
    found = found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    report = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("id", "conv_id")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    names = [column.split()[0] for column in REPORT.split(", ")]
    return report.select("conv_id", *(F.coalesce(name, F.lit(empty.get(name, 0))).alias(name) for name in names[1:]))
