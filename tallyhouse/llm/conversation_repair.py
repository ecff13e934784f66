"""Conversations with broken turns, repaired by the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns in
alternation, ending with an assistant. Its first fault marks a turn as *blank*, as a *duplicate*
(an earlier turn has the same role and text) or as *truncated* (no closing ``.``, ``!`` or ``?``).
The edits and their costs:

* ``D`` deletes a turn: 2. Blank turns and duplicates must go.
* ``I`` inserts an empty user or assistant turn: 5.
* ``K`` keeps a turn: 0, or 5 if it is truncated.
* ``R`` gives a turn the user's or the assistant's role: 1, or 6 if it is truncated.

Iterative deepening finds them: a depth-first search tries the edits in the order of their
letters under a cost bound that rises until a path is accepted. A table remembers the budget up
to which each state has failed, over all bounds. So the first path accepted is the cheapest, and of
equally cheap ones the first in the alphabet. Long conversations are searched ``BLOCK`` turns at a
time from the end; the table then tells at a block's edge what the rest costs, and time grows in
proportion to the turns.

Turns are taken by ``turn``, NULL first; turns with equal numbers follow in the order of role and
text. NULL roles and texts count as one space. A conversation is one training example and has to
fit into one row. An empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 64
BLANKS = " \t\n\v\f\r"

# States of a conversation: nothing yet, or the initial of its latest role.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}


def kept_state(state: int, initial: str) -> int | None:
    """The state after a turn whose role is kept, or None where that role can't stand."""
    if initial == "s":
        return SYSTEM if state == EMPTY else None
    return FOLLOWING[state] if initial and initial == ROLES[FOLLOWING[state]][0] else None


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text) turn: blank, duplicate, truncated or none ('')."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        found.append("blank" if not text else "duplicate" if turn in seen else
                     "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], marks: list[str]) -> tuple[str, int]:
    """The edits that repair turns with these role initials and faults, and their cost."""
    n = len(initials)
    # What the turns from each place on cost at least.
    rest = [0] * (n + 1)
    # The smallest budget with which each (turn, state) has not failed yet.
    untried: dict[tuple[int, int], int] = {}

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i < n:
            yield "D", 2, i + 1, state
        yield "I", 5, i, FOLLOWING[state]
        if i < n and marks[i] not in ("blank", "duplicate"):
            extra = 5 if marks[i] else 0
            kept = kept_state(state, initials[i])
            if kept is not None:
                yield "K", extra, i + 1, kept
            yield "R", 1 + extra, i + 1, FOLLOWING[state]

    def search(i: int, state: int, budget: int, stop: int) -> tuple[str, int, int] | None:
        """The first path to turn ``stop`` from which the budget suffices: its edits, the
        state it leads to and the budget left."""
        if budget < untried.get((i, state), rest[i]):
            return None
        if (i == stop < n) or (i == n and state in (EMPTY, ASSISTANT)):
            return "", state, budget
        for edit, cost, after, then in moves(i, state):
            found = search(after, then, budget - cost, stop) if cost <= budget else None
            if found:
                return edit + found[0], *found[1:]
        untried[i, state] = budget + 1
        return None

    def deepen(start: int, state: int) -> int:
        budget = rest[start]
        while not search(start, state, budget, min(start + BLOCK, n)):
            budget += 1
        untried[start, state] = budget
        return budget

    starts, total = range(0, n, BLOCK), 0
    for start in reversed(starts):
        for i in reversed(range(start, min(start + BLOCK, n))):
            rest[i] = rest[i + 1] + (2 if marks[i] else int(initials[i] not in ("s", "u", "a")))
        if start:
            rest[start] = min(deepen(start, state) for state in range(4))
        else:
            total = deepen(start, EMPTY)
    edits, state, left = [], EMPTY, total
    for start in starts:
        part, state, left = search(start, state, left, min(start + BLOCK, n))
        edits.append(part)
    return "".join(edits), total


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after the edits."""
    out, state, waiting = [], EMPTY, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(waiting)
        if edit == "D":
            continue
        state = kept_state(state, role[:1]) if edit == "K" else FOLLOWING[state]
        out.append((role if edit == "K" else ROLES[state], text))
    return out


REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired array<struct<role: string, text: string>>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its edits, and the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't follow each other.
    """
    whole = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(
        F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                pairs = [(t["role"], t["text"]) for t in row["turns"]]
                numbers = {t["turn"] for t in row["turns"]} - {None}
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                marks, initials = faults(pairs), [role[:1] for role, _ in pairs]
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                edits, cost = cheapest_edits(initials, marks)
                counts = {mark: marks.count(mark) for mark in ("blank", "duplicate", "truncated")}
                rows.append({"conv_id": row["conv_id"], "gaps": gaps, **counts, "illegal": illegal,
                             "cost": cost, "audit": edits,
                             "repaired": [{"role": r, "text": t} for r, t in edited(pairs, edits)]})
            yield pa.RecordBatch.from_pylist(rows, schema=result)

    counted = [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    result = pa.schema([*counted, ("audit", pa.string()), ("repaired", pa.list_(turn))])
    return whole.mapInArrow(repair, REPAIRED)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation listed in ``conversations``, also of those without turns,
    with a digest of the repaired turns in place of their texts."""
    found = repair_conversations(turns)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    digest = F.sha2(F.coalesce(F.array_join(lines, "\n"), F.lit("")), 256)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").distinct().join(found, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))
