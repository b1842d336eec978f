"""Cheapest repairs of conversations, held against trying everything. All turns are made up for the tests."""

from __future__ import annotations

import re
import time
from functools import cache
from itertools import product

from bazaar.llm.conversation_repair import cheapest_edits, repaired, reports

SOUND = re.compile(r"(s?(ua)+)?")
GAPS = {"": 0, "u": 5, "a": 5, "ua": 10, "au": 10}


@cache
def tried(turns: tuple) -> tuple[int, str]:
    """The cheapest way among all, with up to two turns inserted in each gap."""
    best = (10**9, "")
    for edits in product("DKRr", repeat=len(turns)):
        for gaps in product(GAPS, repeat=len(turns) + 1):
            roles, audit, cost = gaps[0], "I" * len(gaps[0]), GAPS[gaps[0]]
            for edit, (initial, fault), gap in zip(edits, turns, gaps[1:]):
                if edit == "D":
                    cost += 2
                elif fault == "delete":
                    break
                else:
                    roles += {"K": initial, "R": "u", "r": "a"}[edit]
                    cost += (edit != "K") + (5 if fault else 0)
                roles, audit, cost = roles + gap, audit + edit.upper() + "I" * len(gap), cost + GAPS[gap]
            else:
                if (cost, audit) < best and SOUND.fullmatch(roles):
                    best = (cost, audit)
    return best


def test_edits_are_the_cheapest_and_first_in_order():
    kinds = list(product("suat", ["", "truncated", "delete"]))
    for n in (0, 1, 2):
        for turns in product(kinds, repeat=n):
            assert cheapest_edits(list(turns)) == tried(turns), turns
    good = [(c, "") for c in "suat"]
    for turns in list(product(good, repeat=3))[::5]:
        assert cheapest_edits(list(turns)) == tried(turns), turns


def test_a_long_conversation_is_repaired_soon():
    began = time.time()
    cost, audit = cheapest_edits([("u", ""), ("a", "")] * 5000 + [("u", "")])
    assert (cost, audit) == (2, "KK" * 5000 + "D")
    assert time.time() - began < 20


TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Why?"),
    (1, 1, "user", "Why?"),
    (1, 4, "user", "So."),
    (1, 5, "assistant", " \t"),
    (2, None, "assistant", None),
    (3, None, None, "What now?"),
    (3, 7, "user", "This."),
    (None, 2, "user", "Hello there"),
    (None, 3, "assistant", "Yes." + " " * 100_000),
]


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = reports(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    # turns, gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1] == (5, 2, 1, 1, 0, 2, 5, "KKDRD")
    assert got[2] == (1, 0, 1, 0, 0, 0, 2, "D")
    assert got[3] == (2, 0, 0, 0, 0, 1, 2, "RR")
    assert got[None] == (2, 0, 0, 0, 1, 0, 4, "DD")
    rows = repaired(turns, found).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in rows] == [
        (1, 0, 0, "system", "Be kind.", "K"),
        (1, 1, 1, "user", "Why?", "K"),
        (1, 2, 4, "assistant", "So.", "R"),
        (3, 0, None, "user", "What now?", "R"),
        (3, 1, 7, "assistant", "This.", "R"),
    ]


def test_inserted_turns_are_empty(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"{i}.") for i in range(8) if i != 3]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = reports(frame)
    assert found.first()["audit"] == "KKDKKKK"
    edited = found.selectExpr("conv_id", "'KKKIKKKK' AS audit")
    assert [(r["role"], r["text"], r["edit"]) for r in repaired(frame, edited).orderBy("place").collect()][3] == ("assistant", "", "I")


def test_no_turns_give_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert reports(none).isEmpty() and repaired(none, reports(none)).isEmpty()
