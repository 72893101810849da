"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn and then user and assistant turns
in alternation. Every turn is kept, given another role, or deleted, and turns may be
inserted. Blank and repeated turns must be deleted; a truncated turn that stays costs extra.

Turns with equal role and fault act alike, so a conversation is a short list of runs. One
turn maps the costs of the grammar's states to new ones (a min-plus matrix), a run is a power
of that matrix, and powers of two are kept for all conversations. Going backward over the
runs gives the least cost from each state to the end; going forward, the choices are unrolled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
DROPPED = ("blank", "duplicate")

# States: nothing yet, after a system, user or assistant turn. A conversation may end in
# the first or the last.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
FOLLOWING = (USER, USER, ASSISTANT, USER)  # the state after an inserted turn or a new role
AT_END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60
ROLES = {USER: "user", ASSISTANT: "assistant"}

REMEMBERED = 100_000

Symbol = tuple[str, str]  # role initial and fault
Costs = tuple[int, ...]


def remembered(function: Callable) -> Callable:
    """``function`` with a table of its results, emptied when full.

    A plain dictionary, because this module travels to the executors by value.
    """
    known = {}

    def look_up(*key):
        if key not in known:
            if len(known) >= REMEMBERED:
                known.clear()
            known[key] = function(*key)
        return known[key]

    return look_up


def kept_state(state: int, initial: str) -> int | None:
    """The state after a kept turn, or None if its role can't stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    after = FOLLOWING[state]
    return after if initial == ("a" if after == ASSISTANT else "u") else None


def choices(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of every edit that uses up a turn."""
    initial, fault = symbol
    found = [("D", DELETE, state)]
    if fault not in DROPPED:
        extra = TRUNCATED if fault == "truncated" else 0
        if (after := kept_state(state, initial)) is not None:
            found.append(("K", KEEP + extra, after))
        found.append(("R", REROLE + extra, FOLLOWING[state]))
    return found


@remembered
def power(symbol: Symbol, exponent: int) -> tuple[Costs, ...]:
    """Least cost from state to state over ``2 ** exponent`` turns, insertions before them included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return tuple(tuple(min(row[k] + half[k][to] for k in STATES) for to in STATES) for row in half)
    rows = []
    for start in STATES:
        row, state, spent = [NEVER] * 4, start, 0
        for _ in STATES:
            for _, cost, after in choices(symbol, state):
                row[after] = min(row[after], spent + cost)
            state, spent = FOLLOWING[state], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def before_run(symbol: Symbol, turns: int, costs: Costs) -> Costs:
    """Costs to the end from before a run, given those from after it."""
    for exponent in range(turns.bit_length()):
        if turns >> exponent & 1:
            costs = tuple(min(a + b for a, b in zip(row, costs)) for row in power(symbol, exponent))
    return costs


def _unroll(symbol: Symbol, turns: int, costs: Costs, state: int) -> tuple[str, int]:
    """Edits of a run and the state after it; ``costs`` are those from after the run.

    A long run is halved, so that only a few cost vectors exist at a time. Of equally cheap
    edits the first in the alphabet is taken, which gives the least string.
    """
    if turns > 1:
        half = 1 << (turns - 1).bit_length() - 1
        first, state = unroll(symbol, turns - half, before_run(symbol, half, costs), state)
        second, state = unroll(symbol, half, costs, state)
        return first + second, state
    edits, left = "", before_run(symbol, 1, costs)
    while True:
        options = [(edit, after) for edit, cost, after in choices(symbol, state) if cost + costs[after] == left[state]]
        if INSERT + left[FOLLOWING[state]] == left[state]:
            options.append(("I", None))
        edit, after = min(options)
        edits += edit
        if after is not None:
            return edits, after
        state = FOLLOWING[state]


_short_run = remembered(_unroll)


def unroll(symbol: Symbol, turns: int, costs: Costs, state: int) -> tuple[str, int]:
    """As ``_unroll``, remembering short runs; only differences between the costs matter."""
    if turns > 64:
        return _unroll(symbol, turns, costs, state)
    least = min(costs)
    return _short_run(symbol, turns, tuple(c - least for c in costs), state)


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
    """Least total cost of a conversation and the edits that reach it, one letter each."""
    costs = [AT_END]
    for symbol, turns in reversed(runs):
        costs.append(before_run(symbol, turns, costs[-1]))
    edits, state = [], START
    for (symbol, turns), after in zip(runs, reversed(costs[:-1])):
        letters, state = unroll(symbol, turns, after, state)
        edits.append(letters)
    while AT_END[state]:
        edits.append("I")
        state = FOLLOWING[state]
    return costs[-1][START], "".join(edits)


def apply_edits(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) turns of a conversation."""
    state = START
    for edit in edits:
        if edit == "I":
            state = FOLLOWING[state]
            yield ROLES[state], ""
            continue
        role, text = next(turns)
        if edit == "K":
            state = kept_state(state, role[:1])
            yield role, text
        elif edit == "R":
            state = FOLLOWING[state]
            yield ROLES[state], text


def _prepared(turns: DataFrame) -> DataFrame:
    """Only the needed columns; a null role or text is empty."""
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def _digest(text: Column) -> Column:
    """Tells texts apart, and orders those of one turn nearly as the texts themselves."""
    return F.concat(F.substr(text, F.lit(1), F.lit(16)), F.lit("\0"), F.md5(text))


def _in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Conversations one after another in each partition, their rows in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*[c.to_pylist() for c in batch.slice(at, 1000).columns])


def _batched(rows: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    types = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    kinds = [types[f.dataType.simpleString()] for f in schema]
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= 5000 or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=schema.names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=schema.names)


def faults(text: Column) -> Column:
    """'blank', 'truncated' or 'none' for a text on its own."""
    return (F.when(~F.rlike(text, F.lit(r"[^\x20\x09-\x0D]")), "blank")
            .when(F.rlike(text, F.lit(r"[.!?][\x20\x09-\x0D]*\z")), "none").otherwise("truncated"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The turns of a
    conversation go by turn, nulls first, then by role and text. Columns: conv_id; gaps, the
    turn numbers missing between the first and the last; blank, duplicate and truncated, each
    turn counted under its first fault; illegal, neighbours whose roles can't follow one
    another; cost; audit, one letter per edit (Delete, Insert, Keep, Rerole), the first in the
    alphabet of equally cheap ones. A null conv_id is a conversation; no turns give no rows.

    Texts don't move: equal rows are counted before the shuffle, and a conversation reaches its
    task as short rows, of which only the runs are held.
    """
    rows = _prepared(turns)
    counted = (rows.select("conv_id", "turn", "role", _digest(F.col("text")).alias("digest"), faults(F.col("text")).alias("fault"))
               .groupBy("conv_id", "turn", "role", "digest", "fault").count())
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    marked = counted.repartition("conv_id").withColumn("first", F.row_number().over(seen) == 1)
    ordered = _in_order(marked, "turn", "role", "digest").select(
        "conv_id", "turn", F.substr("role", F.lit(1), F.lit(1)).alias("initial"), "fault", "first", "count")
    kind = turns.schema["conv_id"].dataType
    schema = StructType([StructField("conv_id", kind)] + [
        StructField(n, LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        + [StructField("audit", StringType())])

    def run(batches):
        def planned():
            for conv_id, group in groupby(_rows(batches), lambda r: r[0]):
                yield conv_id, *_plan(group)
        return _batched(planned(), schema)

    return ordered.mapInArrow(run, schema)


def _plan(group: Iterator[tuple]) -> tuple:
    """Counts, cost and edits of one conversation's (conv_id, turn, initial, fault, first, count) rows."""
    runs, tally = [], dict.fromkeys(("blank", "duplicate", "truncated", "none"), 0)
    lowest = last = before = None
    distinct = illegal = 0
    for _, turn, initial, fault, first, count in group:
        if turn is not None and turn != last:
            lowest = turn if lowest is None else lowest
            last, distinct = turn, distinct + 1
        parts = [(fault, count)] if fault == "blank" else [(fault, int(first)), ("duplicate", count - first)]
        for fault, number in parts:
            if not number:
                continue
            tally[fault] += number
            symbol = initial, fault
            if runs and runs[-1][0] == symbol:
                runs[-1] = symbol, runs[-1][1] + number
            else:
                runs.append((symbol, number))
        illegal += count - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
        before = initial
    gaps = 0 if last is None else last - lowest + 1 - distinct
    return gaps, tally["blank"], tally["duplicate"], tally["truncated"], illegal, *cheapest_edits(runs)


def _with_edits(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation in order, after a first row with its edits as text."""
    edits = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _prepared(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text")
    return (_in_order(edits.unionByName(rows).withColumn("digest", F.when(F.col("kind") == 1, _digest(F.col("text")))),
                      "kind", "turn", "role", "digest").select("conv_id", "role", "text"))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, group in groupby(_rows(batches), lambda r: r[0]):
        edits = next(group)[2]
        yield conv_id, apply_edits(edits, ((role, text) for _, role, text in group))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text.

    ``plans`` comes from ``plan_repairs`` of the same turns. Turns pass through one by one.
    """
    schema = StructType([turns.schema["conv_id"], StructField("position", LongType()),
                         StructField("role", StringType()), StructField("text", StringType())])

    def run(batches):
        return _batched(((conv_id, at, *turn) for conv_id, kept in _repaired(batches)
                         for at, turn in enumerate(kept)), schema)

    return _with_edits(turns, plans).mapInArrow(run, schema)


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256, the hash of each repaired conversation's ``role:text`` lines."""
    schema = StructType([turns.schema["conv_id"], StructField("repaired_sha256", StringType())])

    def run(batches):
        def hashed():
            for conv_id, kept in _repaired(batches):
                digest, joint = hashlib.sha256(), ""
                for role, text in kept:
                    digest.update(f"{joint}{role}:{text}".encode("utf-8", "replace"))
                    joint = "\n"
                yield conv_id, digest.hexdigest()
        return _batched(hashed(), schema)

    return _with_edits(turns, plans).mapInArrow(run, schema)
