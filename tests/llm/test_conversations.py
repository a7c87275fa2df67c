"""Repaired conversations.  All turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from dimflow.llm import conversations
from dimflow.llm.conversations import cheapest_edits, repair, repair_report

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(symbols):
    """The cheapest edits by trying all, the cheapest and then the first in the alphabet ahead."""
    heap, known = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(symbols) and last in ("", "a"):
            return cost, edits
        if (i, last) in known:
            continue
        known.add((i, last))
        given = [r for r in "ua" if r in AFTER[last]]
        options = [(2, "I", i, r) for r in given]
        if i < len(symbols):
            role, short = symbols[i].lower(), int(symbols[i].isupper())
            options.append((3, "D", i + 1, last))
            if role != "-":
                options += [(2 + short, "R", i + 1, r) for r in given]
                options += [(short, "K", i + 1, role)] if role in AFTER[last] else []
        for paid, edit, then, role in options:
            heapq.heappush(heap, (cost + paid, edits + edit, then, role))


def test_edits_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(4000):
        symbols = "".join(rng.choice("suaxSUAX-") * rng.choice([1, 1, 1, 2, 7]) for _ in range(rng.randint(0, 6)))
        assert cheapest_edits(symbols) == search(symbols), symbols


def test_long_runs():
    cost, edits = cheapest_edits("u" * 100_001 + "-" * 70_000)
    assert cost == 100_001 - 1 + 2 + 210_000 and len(edits) >= 170_001


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "assistant", "Well"), (2, 4, "assistant", " \n"),
    (3, None, None, None), (4, None, "user", "And?"), (4, 7, "tool", "So."), (None, 1, "user", "Lost."),
]


def test_odd_rows(spark):
    df = turns(spark, ROWS)
    found = repair(df)
    assert sorted(tuple(r) for r in found.plans.collect()) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 1, 1, 1, 2, 7, "KDKD"), (3, 0, 1, 0, 0, 0, 3, "D"), (4, 0, 0, 0, 0, 1, 2, "KR"),
    ]
    assert sorted(tuple(r) for r in found.turns.collect()) == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Hi?"), (2, 1, "assistant", "Well"), (4, 0, "user", "And?"), (4, 1, "assistant", "So."),
    ]
    every = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 9, None)], "conv_id long")
    report = {r.conv_id: r for r in repair_report(df, every).collect()}
    assert sorted(report) == [1, 2, 3, 4, 9]
    assert report[4].repaired_sha256 == hashlib.sha256(b"user:And?\nassistant:So.").hexdigest()
    assert tuple(report[9]) == (9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert report[3].repaired_sha256 == hashlib.sha256().hexdigest()
    assert repair_report(df.limit(0), every.limit(0)).collect() == []


@pytest.mark.parametrize("batch", [3, 10_000])
def test_a_conversation_in_many_pieces(spark, batch):
    """One conversation holds most rows and is cut into pieces that end anywhere."""
    rng = random.Random(6)
    rows = [(1, i // 3, rng.choice(["user", "assistant"]), f"{rng.randint(0, 300)}{rng.choice('.x')}") for i in range(900)]
    rows += [(2, i, "user", "Same.") for i in range(200)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        found = repair(turns(spark, rows))
        plans, told = found.plans.collect(), found.turns.orderBy("conv_id", "place").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    one, two = sorted(plans)
    order = sorted(rows[:900], key=lambda r: (r[1], r[2], hashlib.md5(r[3].encode()).digest()))
    seen, symbols = set(), ""
    for _, _, role, text in order:
        fresh = role[0] if text[-1] == "." else role[0].upper()
        symbols += "-" if (role, text) in seen else fresh
        seen.add((role, text))
    assert (one.cost, one.audit) == cheapest_edits(symbols)
    assert (one.gaps, one.duplicate) == (0, symbols.count("-"))
    assert (two.duplicate, two.illegal) == (199, 199)
    roles = "".join(r.role[0] for r in told if r.conv_id == 1)
    assert roles == "ua" * (len(roles) // 2) and [r.place for r in told if r.conv_id == 1] == list(range(len(roles)))
    kept = [r.text for r in told if r.conv_id == 1 and r.text]
    stays = [text for edit, (_, _, _, text) in zip(one.audit.replace("I", ""), order) if edit != "D"]
    assert kept == stays
    assert conversations.cheapest_edits("u" + "-" * 199) == (two.cost, two.audit)
