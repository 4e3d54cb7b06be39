"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation has an optional system turn, then user and assistant in
turn, and ends with the assistant.  The cheapest edits that make one sound are
found turn by turn: keep it, give it another role, delete it, or insert an
empty turn.  Equal turns in a row (by role and fault) form runs.  A step over
one turn is a min-plus matrix between the four states of a conversation, so a
run of any length costs a few cached binary powers; the choices inside it are
then unrolled from both ends.

Only roles, hashes and faults are read to plan the edits; a second pass over
the turns in order carries them out.  A task holds one conversation's edits,
never its texts.

Edge cases: null roles and texts are empty; turns without a number come first;
rows that repeat a turn stay, ordered by role and hash; a null conversation id
is an id like any other; an empty table gives an empty result; only the four
named columns are read, so no other column can clash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.session import ensure_checkpoint_dir

# Cost of each edit; a cut-off turn that stays costs CUT more.
DELETE, INSERT, REROLE, CUT = 4, 3, 3, 3
BLANKS = r"\x20\x09-\x0D"
NEVER = 1 << 40

# States by the last turn so far: none, system, user, assistant.
STATES = range(4)
# The state after a turn whose role begins with a letter.
AFTER = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
# The state after an inserted turn or one with a new role, and that role.
FILLED = [2, 2, 3, 2]
ROLES = ["", "system", "user", "assistant"]
SOUND = (0, NEVER, NEVER, 0)

Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]


class Symbol(NamedTuple):
    """What matters of a turn: its role's first letter and its faults."""

    role: str
    gone: bool  # blank or repeated: must be deleted
    cut: bool


def product(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(row[k] + b[k][j] for k in STATES) for j in STATES) for row in a)


def before(step: Matrix, costs: Costs) -> Costs:
    """Least cost to the end from each state before a step, given it after."""
    return tuple(min(map(sum, zip(row, costs))) for row in step)


def insertions() -> Matrix:
    """Cost of changing state by inserted turns alone."""
    one = tuple(tuple(0 if a == b else INSERT if FILLED[a] == b else NEVER for b in STATES) for a in STATES)
    return product(product(one, one), one)


@lru_cache(4096)
def power(symbol: Symbol, exponent: int) -> Matrix:
    """The step over ``2 ** exponent`` turns like ``symbol``."""
    if exponent:
        half = power(symbol, exponent - 1)
        return product(half, half)
    turn = [[DELETE if a == b else NEVER for b in STATES] for a in STATES]
    if not symbol.gone:
        for state in STATES:
            turn[state][FILLED[state]] = min(turn[state][FILLED[state]], REROLE + CUT * symbol.cut)
            kept = AFTER[state].get(symbol.role)
            if kept is not None:
                turn[state][kept] = min(turn[state][kept], CUT * symbol.cut)
    return product(insertions(), turn)


def over_run(symbol: Symbol, length: int, costs: Costs) -> Costs:
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = before(power(symbol, exponent), costs)
    return costs


@lru_cache(1 << 16)
def edits_of_turn(symbol: Symbol, state: int, costs: Costs) -> tuple[str, int]:
    """The first of the cheapest edits in alphabetical order, and the state
    after them; ``costs`` are those after the turn, less the smallest."""
    edits = ""
    now = before(power(symbol, 0), costs)
    while True:
        if now[state] == DELETE + costs[state]:
            return edits + "D", state
        if now[state] != INSERT + now[FILLED[state]]:
            break
        edits, state = edits + "I", FILLED[state]
    kept = AFTER[state].get(symbol.role)
    if kept is not None and now[state] == CUT * symbol.cut + costs[kept]:
        return edits + "K", kept
    return edits + "R", FILLED[state]


def unroll(symbol: Symbol, length: int, state: int, costs: Costs) -> Iterator[str]:
    """Edits of a run that starts in ``state``; returns the state after it."""
    if length == 1:
        least = min(costs)
        edits, state = edits_of_turn(symbol, state, tuple(c - least for c in costs))
        yield edits
        return state
    half = (length - 1).bit_length() - 1
    state = yield from unroll(symbol, length - (1 << half), state, before(power(symbol, half), costs))
    return (yield from unroll(symbol, 1 << half, state, costs))


def cheapest_edits(symbols: Iterable[Symbol]) -> tuple[int, str]:
    """The least cost and its edits, one letter each: D, I, K or R."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    costs = [before(insertions(), SOUND)]
    for symbol, length in reversed(runs):
        costs.append(over_run(symbol, length, costs[-1]))
    cost = costs.pop()[0] if runs else 0
    state, edits = 0, []

    def walk(symbol: Symbol, length: int, after: Costs) -> Iterator[str]:
        nonlocal state
        state = yield from unroll(symbol, length, state, after)

    for symbol, length in runs:
        edits += walk(symbol, length, costs.pop())
    while SOUND[state]:
        edits.append("I")
        state = FILLED[state]
    return cost, "".join(edits)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``size`` characters of text."""
    some, held = [], 0
    for row in rows:
        some.append(row)
        held += 100 + sum(len(v) for v in row if isinstance(v, str))
        if held >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some, held = [], 0
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


PLAN = pa.schema([("conv", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()),
                  ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
                  ("cost", pa.int64()), ("audit", pa.string())])
PLAN_SQL = ("conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string")


def plan_of(conv: int | None, rows: Iterable[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation, its turns in order."""
    turns, seen, symbols = set(), set(), []
    blank = duplicate = truncated = illegal = 0
    last = None
    for _, turn, role, first, second, is_blank, is_cut in rows:
        turns.add(turn)
        repeated = (role, first, second) in seen
        seen.add((role, first, second))
        gone = is_blank or repeated
        blank += is_blank
        duplicate += repeated and not is_blank
        truncated += is_cut and not gone
        illegal += last is not None and last + role[:1] not in ("su", "ua", "au")
        last = role[:1]
        symbols.append(Symbol("" if gone else role[:1], gone, is_cut and not gone))
    turns.discard(None)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return conv, gaps, blank, duplicate, truncated, illegal, *cheapest_edits(symbols)


def in_order(df: DataFrame, *first: str) -> DataFrame:
    """Each conversation whole in one partition, its turns in order."""
    return df.repartition("conv").sortWithinPartitions("conv", *first, "turn", "role", "h0", "h1")


def numbered_turns(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    said = F.coalesce(F.col(text), F.lit(""))
    return turns.select(F.col(conv).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.xxhash64(said).alias("h0"),
                        F.xxhash64(F.lit(1), said).alias("h1"), said.alias("text"))


def repair_plans(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conv, gaps, blank, duplicate, truncated, illegal, cost, audit) for every
    conversation: its faults and, as letters, the cheapest edits that repair it."""
    end = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    marks = numbered_turns(turns, conv, turn, role, text).select(
        "conv", "turn", "role", "h0", "h1", (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("cut"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((plan_of(*one) for one in groupby(rows_of(batches), itemgetter(0))), PLAN)

    return in_order(marks).mapInArrow(plan, PLAN_SQL)


REPAIRED = pa.schema([("conv", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                      ("text", pa.string())])


def edited(conv: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired turns of one conversation; its edits come first."""
    state = position = 0
    for edit in next(rows)[-1]:
        role, text = (None, "") if edit == "I" else next(rows)[-2:]
        if edit == "D":
            continue
        state = AFTER[state][role[:1]] if edit == "K" else FILLED[state]
        yield conv, position, role if edit == "K" else ROLES[state], text
        position += 1


def repaired_turns(turns: DataFrame, plans: DataFrame, conv: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """(conv, position, role, text): the turns after the edits of ``plans``.
    They come out with each conversation whole and in order."""
    edits = plans.select("conv", F.lit(0).alias("kind"), F.col("audit").alias("text"))
    rows = (numbered_turns(turns, conv, turn, role, text).withColumn("kind", F.lit(1))
            .unionByName(edits, allowMissingColumns=True))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((row for one in groupby(rows_of(batches), itemgetter(0)) for row in edited(*one)),
                          REPAIRED)

    return (in_order(rows, "kind").select("conv", "role", "text")
            .mapInArrow(repair, "conv long, position long, role string, text string"))


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """(conv, sha256) of each conversation's ``role:text`` lines, read as
    :func:`repaired_turns` returns them, without holding a transcript."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv", pa.int64()), ("sha256", pa.string())])

        def digests() -> Iterator[tuple]:
            for conv, rows in groupby(rows_of(batches), itemgetter(0)):
                state = sha256()
                for _, position, role, text in rows:
                    state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
                yield conv, state.hexdigest()

        return batches_of(digests(), schema)

    return repaired.mapInArrow(digest, "conv long, sha256 string")


def repair_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The stored plan of every conversation and its repaired turns."""
    ensure_checkpoint_dir(turns.sparkSession)
    plans = repair_plans(turns, conv, turn, role, text).checkpoint()
    return plans, repaired_turns(turns, plans, conv, turn, role, text)
