"""Repaired conversations, against trying all edits from the last turn back."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache
from itertools import groupby

from outlay.llm.turn_repair import Turn, cheapest_edits, repair_report, repaired_turns

TURNS = "conv_id long, turn int, role string, text string"


def faults(turns: list[tuple]) -> list[str]:
    found, seen = [], set()
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        found.append(fault)
        seen.add((role, text))
    return found


def plain_repair(turns: list[tuple]) -> tuple[int, str, str]:
    """Cost, kinds of edits and repaired text of turns in order; turns are (turn, role, text)."""
    bad = faults(turns)
    # Roles so far: "" at the beginning, else the last one.
    following = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserts: int) -> tuple:
        ways = []
        if i == len(turns):
            if last in ("", "a"):
                ways.append((0, "", ()))
        else:
            _, role, text = turns[i]
            cost, kinds, lines = best(i + 1, last, 0)
            ways.append((cost + 4, "D" + kinds, lines))
            if bad[i] not in ("blank", "duplicate"):
                extra = 3 if bad[i] else 0
                for r in following[last]:
                    cost, kinds, lines = best(i + 1, r, 0)
                    if role and role[0] == r:
                        ways.append((cost + extra, "K" + kinds, (f"{role}:{text}", *lines)))
                    if r in names:
                        ways.append((cost + extra + 3, "R" + kinds, (f"{names[r]}:{text}", *lines)))
        if inserts < 3:
            r = following[last][-1]
            cost, kinds, lines = best(i, r, inserts + 1)
            ways.append((cost + 3, "I" + kinds, (f"{names[r]}:", *lines)))
        return min(ways, default=(10**9, "", ()))

    cost, kinds, lines = best(0, "", 0)
    return cost, kinds, "\n".join(lines)


def made_up_turns(rng: random.Random, n: int) -> list[tuple]:
    """Invented chat turns with gaps, nulls, repeated turns and every fault."""
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool", ""]
    texts = ["Hello.", "Why?", "So be it!", "cut off", "", " \n", None, "Well. ", "more"]
    turn, found = 0, []
    for _ in range(n):
        turn += rng.choice([0, 1, 1, 1, 1, 3])
        found.append((None if rng.random() < 0.03 else turn, rng.choice(roles), f"{rng.choice(texts)}" if rng.random() < 0.5 else rng.choice(texts)))
    return sorted(found, key=lambda t: tuple((x is not None, x or type(x)()) for x in t))


def test_edits_equal_trying_all():
    rng = random.Random(4)
    for case in range(3000):
        turns = made_up_turns(rng, rng.randint(0, 9) if case else 200)
        seen: set = set()
        marked = [Turn(*t, t[1:] in seen or bool(seen.add(t[1:]))) for t in turns]
        edits = list(cheapest_edits(iter(marked)))
        kept = "\n".join(f"{e.role}:{e.text}" for e in edits if e.kind != "D")
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits), kept) == plain_repair(turns)


def test_long_conversations_keep_few_edits_open():
    made, given = 100_000, 0

    def turns():
        nonlocal given
        rng = random.Random(6)
        for given in range(made):
            yield Turn(given, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "no", ""]), False)

    behind = max(given - i for i, _ in enumerate(cheapest_edits(turns())))
    assert behind < 1000


def test_tables_of_conversations(spark):
    rng = random.Random(5)
    made = {i: made_up_turns(rng, rng.randint(1, 12)) for i in range(200)} | {None: made_up_turns(rng, 5), 777: made_up_turns(rng, 3000)}
    rows = [(k, *t) for k, turns in made.items() for t in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'x' as repeated", "1 as edit")
    without = spark.createDataFrame([(5000,)], "conv_id long")
    found = {r.conv_id: r for r in repair_report(turns, turns.select("conv_id").union(without)).collect()}
    assert set(found) == {*made, 5000}
    assert found[5000][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    texts = {}
    for k, own in made.items():
        bad, numbers = faults(own), [t[0] for t in own if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(own, own[1:])]
        cost, kinds, texts[k] = plain_repair(own) if k != 777 else (found[k].cost, found[k].audit, None)
        assert found[k][1:-1] == (
            gaps, bad.count("blank"), bad.count("duplicate"), bad.count("truncated"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, kinds,
        )
        assert k == 777 or found[k].repaired_sha256 == hashlib.sha256(texts[k].encode()).hexdigest()
    repaired = sorted(repaired_turns(turns, rows=7).collect(), key=lambda r: (r.conv_id is None, r.conv_id or 0, r.place))
    for k, own in groupby(repaired, key=lambda r: r.conv_id):
        own = list(own)
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in own)) and [r.place for r in own] == list(range(len(own)))
        assert k == 777 or "\n".join(f"{r.role}:{r.text}" for r in own) == texts[k]
    assert repair_report(turns.limit(0), turns.limit(0)).collect() == [] and repaired_turns(turns.limit(0)).collect() == []
