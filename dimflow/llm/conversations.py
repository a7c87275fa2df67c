"""Repair of conversations whose turns are damaged, at the least cost.

A sound conversation is empty, or has an optional system turn and then pairs of user and assistant.
Turns are kept, given another role, deleted or inserted so that this holds.  The cheapest edits
come from a dynamic program over runs of turns with equal role and fault: the cost of going on
from each state of the pattern passes a whole run at once, by min-plus products with powers of
two of a turn's transition, and the edits are then read off from the start.

Turns are sorted over all machines and packed into pieces of bounded size, so a conversation may
be as long as the table.  Only its letters, one for each turn, meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.storage import written

#: What an edit costs; a turn that stays although it is cut short costs one more.
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1

#: States: at the start, after a system, a user and an assistant turn.  Each has the state after a
#: turn that is inserted or given its role there, and what ending the conversation costs.
_NEXT = (2, 2, 3, 2)
_END = (0, 2 * INSERT, INSERT, 0)
_KEEP = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_ROLE = {2: "user", 3: "assistant"}

_BLANK = r" \t\n\x0B\f\r"
_PLAN = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,"
    " cost bigint, audit string"
)


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state for a turn.  Its symbol is its role's initial, upper-case if it is
    cut short, or - if it has to go."""
    yield "D", DELETE, state
    if symbol != "-":
        short = CUT_SHORT * symbol.isupper()
        if (symbol.lower(), state) in _KEEP:
            yield "K", short, _KEEP[symbol.lower(), state]
        yield "R", REROLE + short, _NEXT[state]


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> tuple[tuple[float, ...], ...]:
    """The least cost from each state to each over 2**exponent turns, insertions before them
    included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + half[k][j] for k, a in enumerate(row)) for j in range(4)) for row in half)
    cost = np.full((4, 4), np.inf)
    for start in range(4):
        state = start
        for inserted in range(3):
            for _, paid, then in _choices(symbol, state):
                cost[start, then] = min(cost[start, then], paid + inserted * INSERT)
            state = _NEXT[state]
    return tuple(map(tuple, cost.tolist()))


@lru_cache(maxsize=100_000)
def _before(symbol: str, count: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """The costs from each state before a run, given those after it: above the least, and that."""
    exponent = 0
    while count >> exponent:
        if count >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, exponent))
        exponent += 1
    least = min(after)
    return tuple(int(a - least) for a in after), int(least)


@lru_cache(maxsize=100_000)
def _edits(symbol: str, count: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of a run from a state, the first in the alphabet, and the state then."""
    if count > 1:
        middle, _ = _before(symbol, count - count // 2, after)
        first, state = _edits(symbol, count // 2, state, middle)
        second, state = _edits(symbol, count - count // 2, state, after)
        return first + second, state
    letters = ""
    while True:
        here, least = _before(symbol, 1, after)
        left = here[state] + least
        options = [(edit, then) for edit, paid, then in _choices(symbol, state) if paid + after[then] == left]
        inserted = here[_NEXT[state]] + least + INSERT == left
        if not inserted or (options and min(options)[0] < "I"):
            return letters + min(options)[0], min(options)[1]
        letters, state = letters + "I", _NEXT[state]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits of a conversation (see _choices)."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    after, cost, passed = _END, 0, []
    for symbol, count in reversed(runs):
        passed.append(after)
        after, least = _before(symbol, count, after)
        cost += least
    cost += after[0]
    state, parts = 0, []
    for (symbol, count), then in zip(runs, reversed(passed)):
        letters, state = _edits(symbol, count, state, then)
        parts.append(letters)
    return cost, "".join(parts) + "I" * (_END[state] // INSERT)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the turns of a conversation that follow one another in a batch."""
    task = TaskContext.get().partitionId()
    for number, batch in enumerate(b for b in batches if b.num_rows):
        owners = batch["conv_id"].to_numpy()
        starts = np.concatenate(([0], np.flatnonzero(owners[1:] != owners[:-1]) + 1))
        offsets = pa.array(np.append(starts, len(owners)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, batch[name]) for name in batch.schema.names[1:]]
        piece = np.full(len(starts), (task << 32) + number)
        yield pa.record_batch([pa.array(owners[starts]), pa.array(piece), *lists], ["conv_id", "piece", *batch.schema.names[1:]])


def _pieces(turns: DataFrame) -> DataFrame:
    """The turns in order, in lists of bounded length, with each one's role, initial and fault."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).where("conv_id is not null")
    first = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(f"[^{_BLANK}]"), "blank")
        .when(~F.col("text").rlike(rf"[.!?][{_BLANK}]*\z"), "truncated")
        .otherwise("")
    )
    rows = rows.select(
        "*",
        F.unhex(F.md5("text")).alias("digest"),
        F.when(first.isin("s", "u", "a"), first).otherwise("x").alias("initial"),
        fault.alias("fault"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    schema = "conv_id bigint, piece bigint, " + ", ".join(f"{n} array<{t}>" for n, t in rows.dtypes[1:])
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pack, schema), "turns")


def _repeated(pieces: DataFrame) -> DataFrame:
    """For each piece, the places of turns whose role and text came earlier in the conversation."""
    turns = pieces.select("conv_id", "piece", F.posexplode(F.arrays_zip("role", "digest")).alias("place", "said"))
    turns = turns.select("conv_id", "said", F.struct("piece", "place").alias("at"))
    first = turns.groupBy("conv_id", "said").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    later = turns.join(first, ["conv_id", "said"]).where("at > first")
    return later.groupBy("conv_id", F.col("at.piece").alias("piece")).agg(F.collect_list("at.place").alias("later"))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The plan of each conversation, whose pieces follow one another."""
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    plans = (_plan(owner, own) for owner, own in groupby(pieces, lambda piece: piece["conv_id"]))
    while some := list(islice(plans, 1000)):
        yield pa.RecordBatch.from_pylist(some)


def _plan(owner: int, pieces: Iterator[dict]) -> dict:
    """Faults, cost and edits of one conversation."""
    symbols, initials, turns = [], [], []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    distinct = 0
    for piece in pieces:
        faults = piece["fault"]
        for place in piece["later"] or ():
            faults[place] = faults[place] if faults[place] == "blank" else "duplicate"
        for name in counts:
            counts[name] += faults.count(name)
        initials.append("".join(piece["initial"]))
        symbols += [
            "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
            for initial, fault in zip(piece["initial"], faults)
        ]
        if piece["distinct_turns"]:
            # A turn number may go on from the piece before.
            distinct += piece["distinct_turns"] - (turns[-1:] == [piece["least_turn"]])
            turns += [piece["least_turn"], piece["greatest_turn"]]
    roles = "".join(initials)
    cost, audit = cheapest_edits("".join(symbols))
    return {
        "conv_id": owner,
        "gaps": turns[-1] - turns[0] + 1 - distinct if turns else 0,
        **counts,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
    }


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carries out the edits: each conversation's come first, then its pieces in order."""
    state = at = place = 0
    audit = ""
    for batch in batches:
        out = []

        def say(role: str, text: str) -> None:
            nonlocal place
            out.append((owner, place, role, text))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at : at + 1] == "I":
                at, state = at + 1, _NEXT[state]
                say(_ROLE[state], "")

        for row in batch.to_pylist():
            if row["audit"] is not None:
                owner, audit, state, at, place = row["conv_id"], row["audit"], 0, 0, 0
                insert()
                continue
            for role, text in zip(row["role"], row["text"]):
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = _KEEP[role[0], state]
                    say(role, text)
                elif edit == "R":
                    state = _NEXT[state]
                    say(_ROLE[state], text)
                insert()
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "place", "role", "text"])


class Repair(NamedTuple):
    """plans has one row for each conversation; turns the repaired ones, by conversation and place."""

    plans: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repair:
    """Repairs conversations given as rows of conv_id, turn, role and text.

    Turns are taken by number, those without one first; equal numbers by role, copies side by side.
    A turn's first fault counts: blank, duplicate (role and text came earlier in the conversation)
    or truncated (it does not end in a full stop, question or exclamation mark).  Blank turns and
    duplicates are deleted.

    plans: conv_id, gaps (numbers missing between the first and the last turn), blank, duplicate,
    truncated, illegal (neighbours whose roles do not follow one another), cost, and audit, the
    initials of the edits in order: Keep, Rerole, Delete, Insert.  Of equally cheap edits, those
    first in the alphabet are taken.  turns: conv_id, place (from 0), role and text.

    Null roles and texts count as a blank.  Rows without conv_id are ignored, and so are other columns.
    """
    pieces = _pieces(turns)
    known = F.array_compact("turn")
    marks = pieces.select(
        "conv_id", "piece", "initial", "fault",
        F.size(F.array_distinct(known)).alias("distinct_turns"),
        F.array_min("turn").alias("least_turn"),
        F.array_max("turn").alias("greatest_turn"),
    )
    marks = marks.join(_repeated(pieces), ["conv_id", "piece"], "left")
    marks = marks.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    plans = written(marks.mapInArrow(_plans, _PLAN), "plans")
    first = plans.select("conv_id", F.lit(-1).cast("long").alias("piece"), "audit")
    edits = first.unionByName(pieces.select("conv_id", "piece", "role", "text"), allowMissingColumns=True)
    edits = edits.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return Repair(plans, edits.mapInArrow(_apply, "conv_id bigint, place bigint, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each conversation's lines, which follow one another."""
    owner, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                done.append((owner, digest.hexdigest()))
                owner, digest = conversation, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digest_rows(done)
    yield _digest_rows([(owner, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    rows = [row for row in rows if row[0] is not None]
    columns = list(zip(*rows)) or [(), ()]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plans of repair with repaired_sha256, a digest of each repaired conversation's
    role:text lines, for every conv_id of conversations; zeros for those without a turn."""
    found = repair(turns)
    digests = found.turns.mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    rows = every.join(found.plans, "conv_id", "left").join(digests, "conv_id", "left")
    return rows.fillna(0).fillna("", ["audit"]).fillna(hashlib.sha256().hexdigest(), ["repaired_sha256"])
