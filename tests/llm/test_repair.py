"""Transcript repair against a plain cheapest-path search, and small conversations made up for the test."""

import heapq
import random

import pytest

from sluice.llm import repair

PAIRS = {"": "su", "s": "u", "u": "a", "a": "u"}


def slow_edits(initials, found):
    """Cheapest, then alphabetically first edits: whole strings in a queue, ordered by cost and letters."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(initials) and last in ("", "a"):
            return cost, edits
        if (at, last) in done:
            continue
        done.add((at, last))
        turn = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", at, turn))
        if at < len(initials):
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last))
            if found[at] in (None, "truncated"):
                stays = cost + (5 if found[at] else 0)
                heapq.heappush(queue, (stays + 1, edits + "R", at + 1, turn))
                if initials[at] and initials[at] in PAIRS[last]:
                    heapq.heappush(queue, (stays, edits + "K", at + 1, initials[at]))


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_edits(seed):
    rng = random.Random(seed)
    for _ in range(40):
        size = rng.randrange(14)
        initials = rng.choices(["s", "u", "a", "x", ""], [1, 4, 4, 0.3, 0.2], k=size)
        found = rng.choices([None, "blank", "duplicate", "truncated"], [6, 1, 1, 1], k=size)
        assert repair.cheapest_edits(initials, found) == slow_edits(initials, found)


def test_long_conversation():
    rng = random.Random(1)
    initials = [rng.choice("uuaas") for _ in range(3000)]
    found = rng.choices([None, "blank", "truncated"], [8, 1, 1], k=3000)
    assert repair.cheapest_edits(initials, found) == slow_edits(initials, found)


def test_odd_rows(spark):
    rows = [(1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "Bye"),
            (2, None, "system", "Be kind."), (2, 0, None, "What?"), (2, 1, "assistant", "So."),
            (3, None, None, None), (4, 7, "user", " \t\n"), (None, 1, "user", "A?"), (None, 2, "assistant", "B."),
            (5, 1, "user", "x. \v"), (5, 2, "assistant", "long " * 100_000 + ".")]
    df = spark.createDataFrame([(*row, "old") for row in rows], "conv_id long, turn int, role string, text string, cost string")
    found = {row.conv_id: row for row in repair.repair_conversations(df).collect()}
    assert {key: tuple(row)[1:8] for key, row in found.items()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 0, 0, 0, 2, 1, "KRK"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"), 5: (0, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(turn) for turn in found[2].repaired] == [("system", "Be kind."), ("user", "What?"), ("assistant", "So.")]
    assert found[3].repaired == []
    assert repair.repair_conversations(df.limit(0)).count() == 0
