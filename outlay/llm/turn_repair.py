"""Repairing conversations with the fewest changes.

A repaired conversation has one system turn or none, then user and assistant
in turns, beginning with the user and ending with the assistant. Turns can be
kept, given another role or deleted, and empty ones inserted, each at a cost.
The cheapest edits are found turn by turn: for each state that a conversation
can be in, only the best way to it survives.

The survivors are kept as a tree of edits in which each edit counts its uses.
As soon as all survivors go back to one edit, nothing before it can change,
so the edits up to there are emitted and forgotten. Memory thus depends on
the edits that are still open, not on the length of a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_BLANKS = " \t\n\v\f\r"

# What a conversation has so far: nothing, a system turn, an open user turn, a whole exchange.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
_NEXT = {
    (NOTHING, "s"): SYSTEM,
    (NOTHING, "u"): ASKED,
    (SYSTEM, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_WANTED = {NOTHING: "user", SYSTEM: "user", ASKED: "assistant", ANSWERED: "user"}
# What it can cost at most to go on from the first state as one could have from the second.
_DETOUR = {
    (ANSWERED, NOTHING): DELETE_COST,
    (ANSWERED, SYSTEM): 0,
    (ANSWERED, ASKED): INSERT_COST,
    (ASKED, NOTHING): INSERT_COST + DELETE_COST,
    (ASKED, SYSTEM): INSERT_COST,
    (ASKED, ANSWERED): INSERT_COST,
}
_OPEN_EDITS = 32


class Turn(NamedTuple):
    turn: int | None
    role: str | None
    text: str | None
    repeated: bool

    @property
    def initial(self) -> str:
        return (self.role or "")[:1]

    @property
    def fault(self) -> str | None:
        """The first of blank, duplicate and truncated that holds."""
        end = (self.text or "").rstrip(_BLANKS)[-1:]
        if not end:
            return "blank"
        if self.repeated:
            return "duplicate"
        return None if end in ".!?" else "truncated"


class Edit:
    """An edit after another one. ``uses`` counts the edits that follow it and the survivors that end with it."""

    __slots__ = ("before", "depth", "kind", "cost", "role", "text", "uses")

    def __init__(self, before: Edit | None, kind: str, cost: int, role: str | None = None, text: str | None = None) -> None:
        self.before, self.kind, self.cost, self.role, self.text = before, kind, cost, role, text
        self.depth = before.depth + 1 if before else 0
        self.uses = 0

    def hold(self) -> None:
        edit = self
        while edit:
            edit.uses += 1
            edit = edit.before if edit.uses == 1 else None

    def release(self) -> None:
        edit = self
        while edit:
            edit.uses -= 1
            edit = None if edit.uses else edit.before

    def sorts_before(self, other: Edit) -> bool:
        """Compares the kinds of all edits since the two ways parted."""
        own, others, a, b = [], [], self, other
        while a is not b:
            if a.depth >= b.depth:
                own.append(a.kind)
                a = a.before
            else:
                others.append(b.kind)
                b = b.before
        return own[::-1] < others[::-1]


Survivors = dict[int, tuple[int, Edit]]


def _offer(found: Survivors, state: int, total: int, edit: Edit) -> bool:
    """Let a way to a state survive if it is cheaper than the one known, or as cheap and first in order."""
    known = found.get(state)
    if known and (known[0] < total or known[0] == total and not edit.sorts_before(known[1])):
        return False
    found[state] = total, edit
    return True


def _with_inserts(found: Survivors) -> Survivors:
    waiting = list(found)
    while waiting:
        state = waiting.pop()
        total, edit = found[state]
        role = _WANTED[state]
        target = _NEXT[state, role[0]]
        if _offer(found, target, total + INSERT_COST, Edit(edit, INSERT, INSERT_COST, role, "")):
            waiting.append(target)
    return found


def _after(turn: Turn, survivors: Survivors) -> Survivors:
    """The best way to each state once a turn is dealt with."""
    fault, found = turn.fault, {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for state, (total, edit) in survivors.items():
        _offer(found, state, total + DELETE_COST, Edit(edit, DELETE, DELETE_COST))
        if fault in ("blank", "duplicate"):
            continue
        if (state, turn.initial) in _NEXT:
            _offer(found, _NEXT[state, turn.initial], total + extra, Edit(edit, KEEP, extra, turn.role, turn.text))
        role, cost = _WANTED[state], REROLE_COST + extra
        _offer(found, _NEXT[state, role[0]], total + cost, Edit(edit, REROLE, cost, role, turn.text))
    found = _with_inserts(found)
    # Ways that must end up dearer than another one would keep old edits open.
    beaten = {b for (a, b), detour in _DETOUR.items() if a in found and b in found and found[a][0] + detour < found[b][0]}
    return {state: way for state, way in found.items() if state not in beaten}


def cheapest_edits(turns: Iterator[Turn]) -> Iterator[Edit]:
    """The edits that repair a conversation at the least cost, in order.

    Of equally cheap ones, those whose kinds come first as a string.
    """
    root = Edit(None, "", 0)
    survivors = _with_inserts({NOTHING: (0, root)})
    for _, edit in survivors.values():
        edit.hold()
    limit = _OPEN_EDITS
    for turn in turns:
        following = _after(turn, survivors)
        for _, edit in following.values():
            edit.hold()
        for _, edit in survivors.values():
            edit.release()
        survivors = following
        deepest = max((edit for _, edit in survivors.values()), key=lambda edit: edit.depth)
        if deepest.depth - root.depth > limit:
            settled, root = _settled(root, deepest)
            yield from settled
            limit = 2 * (deepest.depth - root.depth) + _OPEN_EDITS
    last: Survivors = {}
    for state in (NOTHING, ANSWERED):
        if state in survivors:
            _offer(last, NOTHING, *survivors[state])
    yield from _way(root, last[NOTHING][1])


def _way(root: Edit, edit: Edit) -> list[Edit]:
    way = []
    while edit is not root:
        way.append(edit)
        edit = edit.before
    return way[::-1]


def _settled(root: Edit, survivor: Edit) -> tuple[list[Edit], Edit]:
    """The edits that all survivors have in common, and the last of them."""
    settled = []
    for edit in _way(root, survivor):
        if root.uses > 1:
            break
        settled.append(edit)
        root = edit
    root.before = None
    return settled, root


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conversation's turns, from batches in order; a conversation can go on in the next batch."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for conv_id, own in groupby(rows, itemgetter(0)):
        yield conv_id, (Turn(*row[1:]) for row in own)


def _in_order(turns: DataFrame) -> tuple[DataFrame, str]:
    """Whole conversations in one partition each and in order, with turns seen before marked; and the type of their ids."""
    turns = turns.select("conv_id", F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = turns.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    ordered = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered, turns.schema["conv_id"].dataType.simpleString()


def repaired_turns(turns: DataFrame, rows: int = 1000) -> DataFrame:
    """conv_id, place (from 0), role and text of the turns of all repaired conversations, with the edit that led to each.

    ``turns`` has conv_id, turn, role and text and is taken in the order of
    turn, nulls first, then role and text. Null texts are blank, null roles
    no role. Blank turns and copies of earlier turns are deleted. Null
    conv_ids count as one conversation.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conv_id, own in _conversations(batches):
            kept = (edit for edit in cheapest_edits(own) if edit.kind != DELETE)
            for place, edit in enumerate(kept):
                held.append((conv_id, place, edit.role, edit.text, edit.kind))
                if len(held) == rows:
                    yield batch_of(held)
                    held = []
        if held:
            yield batch_of(held)

    ordered, kind = _in_order(turns)
    schema = f"conv_id {kind}, place long, role string, text string, edit string"
    batch_of = _batches_of(ordered, schema)
    return ordered.mapInArrow(run, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, and the edits that repair it.

    gaps counts turn numbers missing between the first and the last one,
    illegal the neighbours that can't follow each other, and blank, duplicate
    and truncated the turns whose first fault it is. cost is that of all
    edits, audit their kinds in order (K keep, R other role, D delete, I
    insert), and repaired_sha256 the digest of the repaired turns as
    ``role:text`` lines. A conversation without turns has zeros and no edits.
    For the order of turns and for nulls see :func:`repaired_turns`.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, own in _conversations(batches):
            counts, audit, digest = dict.fromkeys(names, 0), [], hashlib.sha256()
            between = ""
            for edit in cheapest_edits(_counted(own, counts)):
                counts["cost"] += edit.cost
                audit.append(edit.kind)
                if edit.kind != DELETE:
                    digest.update(f"{between}{edit.role}:{edit.text}".encode())
                    between = "\n"
            yield batch_of([(conv_id, *counts.values(), "".join(audit), digest.hexdigest())])

    ordered, kind = _in_order(turns)
    schema = f"conv_id {kind}, {', '.join(f'{n} long' for n in names)}, audit string, repaired_sha256 string"
    batch_of = _batches_of(ordered, schema)
    found = ordered.mapInArrow(run, schema).withColumnRenamed("conv_id", "own_id")
    every = conversations.select("conv_id").distinct()
    return every.join(found, every["conv_id"].eqNullSafe(found["own_id"]), "left").select(
        "conv_id",
        *[F.coalesce(n, F.lit(0).cast("long")).alias(n) for n in names],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def _batches_of(frame: DataFrame, schema: str):
    """Makes an Arrow batch of rows with this schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    kinds = to_arrow_schema(StructType.fromDDL(schema))
    return lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)], schema=kinds)


def _counted(turns: Iterator[Turn], counts: dict[str, int]) -> Iterator[Turn]:
    """Passes turns on and counts their faults."""
    first = last = before = None
    distinct = 0
    for turn in turns:
        if turn.fault:
            counts[turn.fault] += 1
        if before is not None and before + turn.initial not in ("su", "ua", "au"):
            counts["illegal"] += 1
        before = turn.initial
        if turn.turn is not None:
            distinct += turn.turn != last
            first, last = turn.turn if first is None else first, turn.turn
        yield turn
    if first is not None:
        counts["gaps"] = last - first + 1 - distinct
