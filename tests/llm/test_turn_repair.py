"""Conversation repair against every edit script of every sound conversation, on turns made up for these tests."""

import hashlib
import itertools
import random
from functools import lru_cache

import pytest

from metavault.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit int, report string"


def every_alignment(turns):
    """Cheapest edits and the first of them, from a full table for each sound conversation that could be as cheap."""
    best = None
    for length in [0, *range(2, 3 * len(turns) // 2 + 5)]:
        goal = ("s" if length % 2 else "") + "ua" * (length // 2)

        @lru_cache(None)
        def least(i, j):
            if i == len(turns) and j == length:
                return 0, ""
            ways = []
            if i < len(turns):
                cost, rest = least(i + 1, j)
                ways.append((cost + 3, "D" + rest))
            if j < length and goal[j] != "s":
                cost, rest = least(i, j + 1)
                ways.append((cost + 2, "I" + rest))
            if i < len(turns) and j < length and turns[i] != "x":
                cost, rest = least(i + 1, j + 1)
                cost += turns[i].isupper()
                if turns[i].lower() == goal[j]:
                    ways.append((cost, "K" + rest))
                if goal[j] != "s":
                    ways.append((cost + 2, "R" + rest))
            return min(ways, default=(1000, ""))

        best = min(best or (1000, ""), least(0, 0))
    return best


def test_cheapest_edits_match_full_tables():
    r = random.Random(1)
    cases = [p for n in range(5) for p in itertools.product("uasoxUS", repeat=n)]
    cases += [r.choices("uuuaaasoxUAS", k=r.randint(5, 14)) for _ in range(300)]
    for case in map("".join, cases):
        assert turn_repair.cheapest_edits(case) == every_alignment(case), case


@pytest.fixture(scope="module")
def turns(spark):
    said = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "assistant", "Hello."), (2, 0, "user", "Hi?"), (2, 2, "user", "Hi?"), (2, 3, "user", " \n"), (2, 4, "tool", "no end \t"),
        (3, None, "user", "First!"), (3, 7, None, "x."), (3, 7, "assistant", None),
        (None, 1, "user", "No number."), (5, 0, "", "?"),
    ]
    return spark.createDataFrame([(*t, 1, "own") for t in said], SCHEMA).repartition(4)


def test_reports_and_repaired_turns(spark, turns):
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(turns, ids).collect()}
    lines = {
        1: "system:Be kind.\nuser:Hi?\nassistant:Hello.", 2: "user:Hi?\nassistant:Hello.", 3: "user:First!\nassistant:x.",
        4: "", 5: "", None: "user:No number.\nassistant:",
    }
    report = {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 1, 4, 9, "KDDDK"), 3: (0, 1, 0, 0, 2, 5, "KRD"),
        4: (0, 0, 0, 0, 0, 0, ""), 5: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert got == {k: (*report[k], hashlib.sha256(lines[k].encode()).hexdigest()) for k in report}
    rows = turn_repair.repaired_turns(turns, turn_repair.audit_conversations(turns)).collect()
    for conv, want in lines.items():
        assert "\n".join(f"{r.role}:{r.text}" for r in sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.turn)) == want
    assert turn_repair.repair_report(turns.limit(0)).count() == 0
