"""Conversation repair against a search through every edit.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from chainsift.llm import repair

SOUND = re.compile("(s?(ua)+)?")


def every_edit(turns, most, done="", roles="", at=0):
    """(cost, edits, roles) of all edits up to a cost that give a sound conversation."""
    if at == len(turns) and SOUND.fullmatch(roles):
        yield 0, done, roles
    steps = [("I", 3, r, 0) for r in "ua"]
    if at < len(turns):
        role, gone, cut = turns[at]
        steps.append(("D", 4, "", 1))
        if not gone:
            steps += [("K", 3 * cut, role, 1), *[("R", 3 + 3 * cut, r, 1) for r in "ua"]]
    for edit, cost, role, step in steps:
        if cost <= most and re.fullmatch("s?(ua)*u?", roles + role):
            for more, edits, result in every_edit(turns, most - cost, done + edit, roles + role, at + step):
                yield cost + more, edits, result


def test_cheapest_edits_match_a_full_search():
    rng = random.Random(5)
    for size in [0, 1, 2, 3, 4] * 30:
        turns = [rng.choice([("s", 0, 0), ("u", 0, 0), ("a", 0, 0), ("u", 0, 1), ("a", 0, 1), ("t", 0, 0), ("", 1, 0)])
                 for _ in range(size)]
        cost, edits, _ = min(every_edit(turns, 4 * size))
        assert repair.cheapest_edits(repair.Symbol(r, bool(g), bool(c)) for r, g, c in turns) == (cost, edits), turns


def plainly(symbols) -> tuple[int, str]:
    """The same, one turn at a time from the front: least (cost, edits) by state."""
    def insert(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                to = repair.FILLED[state]
                best[to] = min(best.get(to, (repair.NEVER, "")), (cost + 3, edits + "I"))
        return best

    best = insert({0: (0, "")})
    for s in symbols:
        after = defaultdict(list)
        for state, (cost, edits) in best.items():
            after[state].append((cost + 4, edits + "D"))
            if not s.gone:
                after[repair.FILLED[state]].append((cost + 3 + 3 * s.cut, edits + "R"))
                if s.role in repair.AFTER[state]:
                    after[repair.AFTER[state][s.role]].append((cost + 3 * s.cut, edits + "K"))
        best = insert({state: min(found) for state, found in after.items()})
    return min(v for state, v in best.items() if state in (0, 3))


def test_long_runs():
    rng = random.Random(6)
    kinds = [repair.Symbol("u", False, False), repair.Symbol("a", False, True), repair.Symbol("", True, False),
             repair.Symbol("s", False, False)]
    for _ in range(30):
        symbols = [s for _ in range(6) for s in [rng.choice(kinds)] * rng.randint(1, 40)]
        assert repair.cheapest_edits(symbols) == plainly(symbols)


def test_repaired_conversations(spark):
    long = [(9, i, "ua"[i % 2] + "x", f"line {i}.") for i in range(5000)]
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"),
            (2, 5, "assistant", "Cut off"), (2, None, "user", " \t"), (2, 9, "user", "Why?"),
            (3, 0, "system", "Be kind."), (None, 1, "user", "Who?"), (None, 4, None, None), *long]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    plans, repaired = repair.repair_conversations(frame)
    got = {r["conv"]: tuple(r)[1:] for r in plans.collect()}
    assert got[1] == (0, 0, 1, 0, 1, 4, "KKD")
    assert got[2] == (3, 1, 0, 1, 0, 11, "DDKI")
    assert got[3] == (0, 0, 0, 0, 0, 4, "D")
    assert got[None] == (2, 1, 0, 0, 1, 7, "KDI")
    assert got[9] == (0, 0, 0, 0, 0, 0, "K" * 5000)
    turns = defaultdict(list)
    for r in repaired.orderBy("conv", "position").collect():
        turns[r["conv"]].append(f"{r['role']}:{r['text']}")
    assert turns[1] == ["user:Hi.", "assistant:Hello!"]
    assert turns[9] == [f"{r}:{t}" for _, _, r, t in long]
    assert 3 not in turns
    digests = {r["conv"]: r["sha256"] for r in repair.transcript_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in turns.items()}


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans, repaired = repair.repair_conversations(empty)
    assert plans.count() == repaired.count() == 0
