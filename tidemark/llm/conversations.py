"""Repairing the structure of conversations with the fewest, cheapest edits.

A sound conversation is empty, or a system turn or none, then user and assistant
turns in alternation, the assistant last.  Edits, written as one letter each:

    K keep a turn               0
    R give it the other role    2    (user or assistant)
    D delete it                 3    the only edit for blank and repeated turns
    I insert an empty turn      2    (user or assistant)

A turn that is cut off, its last character not one of `.!?`, costs 1 more unless
it is deleted.  The letters in order are the audit of a repair.  The search goes
turn by turn and keeps, for each role the repaired conversation may now end in,
the cheapest audit, the first in ASCII order among equals.  Audits share their
beginnings (`edit_paths`), so a long conversation needs no copies of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tidemark.llm.edit_paths import Paths

SPACE = " \t\n\x0b\x0c\r"
REPAIR = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")

#: Where the repaired conversation ends -> the role letter that may follow -> where it then ends.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}


def faults(turns: list[dict]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate (of any earlier turn), truncated, or None."""
    found, seen = [], set()
    for turn in turns:
        bare, said = turn["text"].strip(SPACE), (turn["role"], turn["text"])
        found.append("blank" if not bare else "duplicate" if said in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add(said)
    return found


def cheapest_audit(roles: list[str], found: list[str | None]) -> tuple[int, str]:
    """Cost and letters of the best repair, from each turn's role letter and fault."""
    paths = Paths()
    best: dict[str, tuple[int, int]] = {}

    def offer(ends: dict[str, tuple[int, int]], end: str, cost: int, node: int, letter: str) -> None:
        if end not in ends or cost <= ends[end][0]:
            new = paths.add(node, letter)
            if end not in ends or cost < ends[end][0] or paths.less(new, ends[end][1]):
                ends[end] = cost, new

    def inserted(ends: dict[str, tuple[int, int]]) -> dict[str, tuple[int, int]]:
        for _ in range(2):  # a third insertion in a row would only lead back
            for end, (cost, node) in list(ends.items()):
                for role, after in FOLLOWS[end].items():
                    if role in ROLES:
                        offer(ends, after, cost + 2, node, "I")
        return ends

    best = inserted({"": (0, 0)})
    for role, fault in zip(roles, found):
        after: dict[str, tuple[int, int]] = {}
        for end, (cost, node) in best.items():
            offer(after, end, cost + 3, node, "D")
            if fault not in ("blank", "duplicate"):
                for follower, new in FOLLOWS[end].items():
                    if follower == role:
                        offer(after, new, cost + (fault == "truncated"), node, "K")
                    elif follower in ROLES:
                        offer(after, new, cost + 2 + (fault == "truncated"), node, "R")
        best = inserted(after)
    cost, node = best[""]
    if "a" in best and (best["a"][0] < cost or best["a"][0] == cost and paths.less(best["a"][1], node)):
        cost, node = best["a"]
    return cost, paths.text(node)


def apply_audit(turns: list[dict], audit: str) -> list[dict]:
    """The repaired turns."""
    out, rest, end = [], iter(turns), ""
    for letter in audit:
        turn = {"role": None, "text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        role = turn["role"][:1] if letter == "K" else next(r for r in FOLLOWS[end] if r in ROLES)
        out.append(turn if letter == "K" else {"role": ROLES[role], "text": turn["text"]})
        end = FOLLOWS[end][role]
    return out


def repaired(turns: list[dict]) -> dict:
    """Faults and the best repair of one conversation's turns, in order."""
    found = faults(turns)
    letters = [t["role"][:1] for t in turns]
    cost, audit = cheapest_audit(letters, found)
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])),
        "cost": cost, "audit": audit, "repaired": apply_audit(turns, audit)}


def repair_conversations(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: `key`, its faults, and its cheapest repair.

    `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated`
    turns are counted by their first fault; `illegal` counts neighbours whose
    roles cannot follow each other.  Then the repair's `cost`, `audit` and
    `repaired` turns.  Turns go by number, null first, those of equal number by
    role and text.  A null role or text counts as one space; rows with a null
    key are one conversation.  Other columns are left out, and an empty table
    gives an empty result.

    A conversation is a row of the result, so one task holds its turns; a task
    holds only one conversation at a time.
    """
    rows = df.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                     F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    result = StructType([StructField("key", rows.schema["key"].dataType), *StructType.fromDDL(REPAIR)])
    schema = to_arrow_schema(result)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in batch.to_pylist())
        done = []
        for name, conversation in groupby(turns, lambda row: row["key"]):
            done.append({"key": name} | repaired(list(conversation)))
            if len(done) == 1_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)

    return (rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
            .mapInArrow(each, result).withColumnRenamed("key", key))
