"""Orders and customer changes as two streams, in any order of arrival (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from dimflow.session import new_work_dir
from dimflow.streaming import enrichment
from dimflow.streaming.enrichment import CHANGES, ORDERS, enrich_orders, enriched_orders

START = dt.datetime(2026, 1, 1)


def made_up(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def time():
        return None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randrange(300))

    orders = []
    for order in range(60):
        customer, placed = rng.choice([0, 0, 1, 2, 3, None]), time()
        for version in range(rng.choice([1, 1, 2])):
            orders.append((order, customer, placed, f"status {version}", None, START + dt.timedelta(days=version), START))
    changes = [
        (rng.choice([0, 0, 1, 2]), seq, rng.choice(["INSERT", "update", "UPDATE", " delete"]), time(), f"city {seq}", None, "c")
        for seq in range(80)
    ]
    return orders, changes


def expected(orders: list[tuple], changes: list[tuple]) -> list[tuple]:
    newest = {}
    for row in sorted(orders, key=lambda r: r[5]):
        newest[row[0]] = row
    out = []
    for order, customer, placed, status, total, *_ in newest.values():
        before = [c for c in changes if c[0] == customer and placed and c[3] and c[3] <= placed]
        last = max(before, key=lambda c: c[1], default=None)
        seen = (None,) * 4 if last is None or last[2].strip().upper() == "DELETE" else (last[1], *last[4:])
        out.append((order, customer, placed, status, total, *seen))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_late_arrivals_correct_earlier_results(spark, seed):
    rng = random.Random(seed)
    orders, changes = made_up(rng)
    work = new_work_dir(spark, "enrichment-test")
    places = [os.path.join(work, p) for p in ("orders", "changes", "state", "checkpoint")]
    parts = rng.sample(orders, len(orders)), rng.sample(changes, len(changes))
    arrived = [], []
    for run in range(3):
        for rows, got, schema, place in zip(parts, arrived, (ORDERS, CHANGES), places):
            # Each run also brings copies of rows that came before.
            new = rows[run::3]
            spark.createDataFrame(new + got[:5], schema).coalesce(2).write.mode("append").parquet(place)
            got += new
        enrich_orders(spark, *places, options={"maxFilesPerTrigger": "2"}, bucket_keys=20)
        found = [tuple(r) for r in enriched_orders(spark, places[2]).collect()]
        assert sorted(found, key=repr) == sorted(expected(*arrived), key=repr)


def test_a_batch_counts_once_and_may_be_empty(spark):
    root = os.path.join(new_work_dir(spark, "enrichment-again"), "state")
    with pytest.raises(ValueError, match="no orders"):
        enriched_orders(spark, root)
    schema = f"order struct<{ORDERS}>, change struct<{CHANGES}>"
    order = (1, 7, START, "new", None, START, START)
    batches = [[], [(order, None)], [(None, (7, 1, "INSERT", START, "Lima", None, "Peru"))], []]
    handle = enrichment._correct(root, 20)
    for number, rows in enumerate(batches):
        for _ in range(2):
            handle(spark.createDataFrame(rows, schema), number)
    assert [tuple(r) for r in enriched_orders(spark, root).collect()] == [
        (1, 7, START, "new", None, 1, "Lima", None, "Peru")
    ]
    assert len({row.name for row in enrichment._commits(spark, root)}) == len(batches)
