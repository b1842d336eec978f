"""Repair the structure of conversations by the cheapest edits.

A sound conversation is empty, or has turns of user and assistant in pairs, perhaps after one of the
system. Turns are kept, given another role, deleted or inserted, each at a price. All ways to do that
form a graph: a node for each turn and role of the last turn kept so far. The value of a node is one
whole number. Its high digits are the cost from there to the end and its low digits, of fixed number,
the letters of the edits with zeros behind them. So the least number is the cheapest way and, among
equals, the first in alphabetical order.

Edits are found from a few bytes a turn. Texts stay where they are until the edits are applied, and then
stream past them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5
LETTERS = " DIKR"  # the digit of each edit's letter, in alphabetical order
DIGIT = 3  # bits
BLANKS = " \t\n\v\f\r"
NEVER = None

REPORT = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("turns", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [T.StructField("audit", T.StringType())]
)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters of the edits for turns given as (initial of the role, fault).

    The fault is ``delete`` for a turn that must go, ``truncated`` for one that is dearer to keep, or
    empty. The states are the initial of the last turn kept: none yet, s, u or a.
    """
    width = DIGIT * (len(turns) + (2 * len(turns) + DELETE) // INSERT + 3)  # deleting everything bounds the insertions
    letters = (1 << width) - 1
    first = {c: i << (width - DIGIT) for i, c in enumerate(LETTERS)}

    def edit(letter: str, cost: int, rest: int | None) -> list[int]:
        """The value of a way that begins with an edit, given that of its rest."""
        return [] if rest is NEVER else [(((rest >> width) + cost) << width) + first[letter] + ((rest & letters) >> DIGIT)]

    def inserted(none: int | None, s: int | None, u: int | None, a: int | None) -> tuple:
        """The values once turns may also be inserted here. A best way inserts two at most."""
        for _ in range(2):
            user, assistant = edit("I", INSERT, u), edit("I", INSERT, a)
            none, s, a = (min([*([] if x is NEVER else [x]), *user], default=NEVER) for x in (none, s, a))
            u = min([*([] if u is NEVER else [u]), *assistant], default=NEVER)
        return none, s, u, a

    none, s, u, a = inserted(0, NEVER, NEVER, 0)
    for initial, fault in reversed(turns):
        gone = [edit("D", DELETE, x) for x in (none, s, u, a)]
        if fault != "delete":
            more = TRUNCATED if fault == "truncated" else 0
            user = edit("K", KEEP + more, u) if initial == "u" else edit("R", REROLE + more, u)
            assistant = edit("K", KEEP + more, a) if initial == "a" else edit("R", REROLE + more, a)
            system = edit("K", KEEP + more, s) if initial == "s" else []
            gone = [gone[0] + user + system, gone[1] + user, gone[2] + assistant, gone[3] + user]
        none, s, u, a = inserted(*(min(x, default=NEVER) for x in gone))
    digits = f"{none & letters:0{width // DIGIT}o}".rstrip("0")
    return none >> width, "".join(LETTERS[int(d)] for d in digits)


def _report(turns: list[dict]) -> dict:
    """Faults and edits of one conversation. Each turn counts for its first fault only."""
    faults, seen = [], set()
    for t in turns:
        key = (t["role"], t["text"])
        duplicate = key in seen
        seen.add(key)
        faults.append("blank" if t["last"] is None else "duplicate" if duplicate else "" if t["last"] in ".!?" else "truncated")
    initials = [t["role"][:1] for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    cost, audit = cheapest_edits([(r, "delete" if f in ("blank", "duplicate") else f) for r, f in zip(initials, faults)])
    return {
        "turns": len(turns),
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
    }


@F.arrow_udf(REPORT)
def _reports(conversations: pa.Array) -> pa.Array:
    return pa.array((_report(turns.as_py()) for turns in conversations), pa.struct([(f.name, pa.string() if f.name == "audit" else pa.int64()) for f in REPORT]))


def _place() -> list[Column]:
    """The order of turns: by number, nulls first; equal numbers by role and then by a hash of the text."""
    return [F.col("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.xxhash64(F.coalesce("text", F.lit(" "))).alias("hash")]


def reports(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): its faults and its cheapest edits.

    ``turns``, ``gaps`` in the numbering, turns that are ``blank``, ``duplicate`` or ``truncated`` (without
    ``.``, ``!`` or ``?`` at the end), ``illegal`` neighbours by role, the ``cost`` of the edits and, as ``audit``,
    a letter for each: K keep, R other role, D delete, I insert. A null role or text counts as one
    space, and null ids as one conversation. Turns are told apart by a 64-bit hash of their text.
    """
    last = F.nullif(F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)), F.lit("")).alias("last")
    _, role, hash_ = _place()
    slim = turns.select("conv_id", F.struct("turn", role, hash_.alias("text"), last).alias("t"))
    gathered = slim.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return gathered.select("conv_id", _reports("t").alias("r")).select("conv_id", "r.*")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to sorted rows in which each conversation's audit comes before its turns."""
    names = ("conv_id", "place", "turn", "role", "text", "edit")
    audit, at, place, last, conv = "", 0, 0, "", None

    def insertions() -> Iterator[tuple]:
        nonlocal at, place, last
        while at < len(audit) and audit[at] == "I":
            role = "assistant" if last == "u" else "user"
            yield conv, place, None, role, "", "I"
            at, place, last = at + 1, place + 1, role[0]

    for batch in batches:
        out: list[tuple] = []
        for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "turn", "role", "text"))):
            if row[1] is not None:
                conv, audit, at, place, last = row[0], row[1], 0, 0, ""
                out += insertions()
                continue
            edit, role = audit[at], row[3]
            at += 1
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "u" else "user"
                out.append((conv, place, row[2], role, row[4], edit))
                place, last = place + 1, role[:1]
            out += insertions()
        columns = zip(*out) if out else [[]] * len(names)
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of sound conversations (conv_id, place, turn, role, text, edit), given ``reports(turns)``.

    ``place`` counts from 0, ``edit`` is K, R or I. Inserted turns have an empty text and no ``turn``.
    Conversations that lose every turn have no rows.
    """
    turn, role, hash_ = _place()
    text = F.coalesce("text", F.lit(" ")).alias("text")
    none = F.lit(None)
    own = turns.select("conv_id", none.cast("string").alias("audit"), turn.cast("long").alias("turn"), role, text, hash_)
    edits = found.select(
        "conv_id", "audit", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"), none.cast("long").alias("hash")
    )
    rows = own.unionByName(edits).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "hash")
    return ordered.drop("hash").mapInArrow(_apply, "conv_id long, place long, turn long, role string, text string, edit string")
