"""Repair of chat transcripts whose turns were lost, doubled, cut off or given the wrong role.

A whole transcript opens with at most one system turn, after which user and
assistant take turns, the assistant last; an empty one is whole too. Rows that
are blank, repeated or cut off are faults. The cheapest edits that make a
transcript whole are found by iterative-deepening A*: a depth-first search under
a growing cost bound, which remembers what is needed where it failed. Edits are
tried in the order of their letters, so of equally cheap repairs the first by
letters is found.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrow import steps

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5  # for each cut-off row that stays
SOLID = re.compile(r"[^\x20\x09-\x0D]")
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# From each state, the role initials that may follow and the state they lead to.
START, OPENED, ASKED, ANSWERED = range(4)
NEXT = {START: {"s": OPENED, "u": ASKED}, OPENED: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
WHOLE = (START, ANSWERED)
SPEAKER = {START: "user", OPENED: "user", ASKED: "assistant", ANSWERED: "user"}  # whose turn it is
STRIDE = 64
LEGAL_PAIRS = ("su", "ua", "au")

RESULT = ("struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, "
          "edits: string, repaired: array<struct<role: string, text: string>>>")


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    """Each row's first fault, if it has one."""
    seen, found = set(), []
    for row in rows:
        solid = row[1].rstrip(" \t\n\v\f\r")
        if not solid:
            found.append(BLANK)
        elif row in seen:
            found.append(DUPLICATE)
        else:
            found.append(None if solid[-1] in ".!?" else TRUNCATED)
        seen.add(row)
    return found


def _moves(initial: str, fault: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """``(edit, cost, rows used, next state)`` by letter; ``initial`` is empty after the last row."""
    if initial:
        yield DELETE, COST[DELETE], 1, state
    follow = NEXT[state]
    turn = follow[SPEAKER[state][0]]
    yield INSERT, COST[INSERT], 0, turn
    if initial and fault not in (BLANK, DUPLICATE):
        stays = CUT_OFF_COST if fault == TRUNCATED else 0
        if initial in follow:
            yield KEEP, COST[KEEP] + stays, 1, follow[initial]
        yield REROLE, COST[REROLE] + stays, 1, turn


def least_costs(initials: list[str], found: list[str | None]) -> list[list[float]]:
    """By row and state, what the rest costs at least: as if every STRIDE rows anyone might speak next."""
    later = [0, 2 * COST[INSERT], COST[INSERT], 0]
    due = [later]
    for at in range(len(initials) - 1, -1, -1):
        if at % STRIDE == STRIDE - 1:
            later = [min(later)] * len(later)
        now = [math.inf] * len(later)
        for state in (ANSWERED, ASKED, ANSWERED, OPENED, START):
            now[state] = min(cost + (later if used else now)[follow]
                             for _, cost, used, follow in _moves(*_row(initials, found, at), state))
        due.append(now)
        later = now
    return due[::-1]


@dataclass(slots=True)
class Visit:
    """A step of the search: the next row, the state, what is left to spend, and the moves not yet tried."""

    at: int
    state: int
    left: int
    moves: Iterator[tuple[str, int, int, int]]
    least: float = math.inf  # what any of the moves tried needs


def cheapest_edits(initials: list[str], found: list[str | None]) -> tuple[int, str]:
    """The least cost and the edits, by letter, of the repair that comes first among the cheapest."""
    rows, due = len(initials), least_costs(initials, found)
    needed: dict[tuple[int, int], int] = {}  # what it costs at least to go on from where the search failed
    while True:
        bound = needed.get((0, START), due[0][START])
        path: list[str] = []
        visits = [Visit(0, START, bound, _moves(*_row(initials, found, 0), START))]
        while visits:
            now = visits[-1]
            if now.at == rows and now.state in WHOLE:
                return int(bound - now.left), "".join(path)
            for edit, cost, used, follow in now.moves:
                at = now.at + used
                least = cost + needed.get((at, follow), due[at][follow])
                if least <= now.left:
                    path.append(edit)
                    visits.append(Visit(at, follow, now.left - cost, _moves(*_row(initials, found, at), follow)))
                    break
                now.least = min(now.least, least)
            else:
                visits.pop()
                needed[now.at, now.state] = now.least
                if visits:
                    path.pop()
                    visits[-1].least = min(visits[-1].least, visits[-1].left - now.left + now.least)


def _row(initials: list[str], found: list[str | None], at: int) -> tuple[str, str | None]:
    return (initials[at] or "?", found[at]) if at < len(initials) else ("", None)


def apply_edits(rows: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The rows after the edits."""
    state, at, repaired = START, 0, []
    for edit in edits:
        if edit != DELETE:
            role = rows[at][0] if edit == KEEP else SPEAKER[state]
            repaired.append((role, "" if edit == INSERT else rows[at][1]))
            state = NEXT[state][role[0]]
        at += edit != INSERT
    return repaired


def _repair(turns: list[dict]) -> dict:
    rows = [(" " if turn["role"] is None else turn["role"], " " if turn["text"] is None else turn["text"]) for turn in turns]
    found = faults(rows)
    initials = [role[:1] for role, _ in rows]
    numbers = {turn["turn"] for turn in turns} - {None}
    cost, edits = cheapest_edits(initials, found)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: found.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:])),
            "cost": cost, "edits": edits, "repaired": [{"role": role, "text": text} for role, text in apply_edits(rows, edits)]}


def repair_conversations(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cheapest ``edits`` that make it whole, and the ``repaired`` turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` rows by their first fault, ``illegal`` neighbours whose roles may
    not follow each other. Edits are letters: K keeps a row, R gives it the role
    whose turn it is, D deletes it, I inserts an empty turn. Rows go by turn, NULL
    first, then by role and text; NULL roles and texts count as one blank. Rows
    with a NULL id are one conversation. Other columns are left out.
    """

    @F.arrow_udf(RESULT)
    def repair(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([*((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
                          ("edits", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
        for batch in batches:
            yield pa.chunked_array([pa.array(map(_repair, step), kind) for step in steps(batch)], kind).combine_chunks()

    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    gathered = df.groupBy(F.col(conv_id).alias("conversation")).agg(turns.alias("turns"))
    repaired = gathered.select("conversation", repair.asNondeterministic()("turns").alias("result"))
    return repaired.select(F.col("conversation").alias(conv_id), "result.*")
