"""Jobs checked against plain-Python brute force on random made-up rows (with nulls,
duplicates and ties)."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from dimflow.plans.models import silver_run
from dimflow.plans.reports import basket_pair_counts, monthly_cohort_retention, order_status_transitions
from dimflow.plans.schema import ORDERS, source_ddl

ORDER_ROWS = source_ddl(ORDERS) + ", ingest_batch int, ingested_at timestamp_ntz"
RUNS = {1: "2026-01-05 00:00:00", 2: "2026-05-04 00:00:00", 3: "2026-09-07 00:00:00"}
FLOOR = dt.datetime(1900, 1, 1)


def _rand_ts(rng, year):
    return dt.datetime(year, rng.randint(1, 12), rng.randint(1, 28), rng.randint(0, 23))


def _random_deliveries(rng):
    rows = []
    for batch in (1, 2, 3):
        for _ in range(120):
            key = rng.randint(1, 40)
            updated = None if rng.random() < 0.1 else _rand_ts(rng, 2024 + batch)
            arrived = dt.datetime(2026, batch * 3, 1, rng.randint(0, 4))
            row = (key, rng.choice([None, 1, 2]), 1, _rand_ts(rng, 2025), "card", rng.choice(["new", "shipped"]),
                   Decimal("1.00"), _rand_ts(rng, 2023), updated, "Y", batch, arrived)
            rows.append(row)
            if rng.random() < 0.05:
                rows.append(row)
    return rows


def _brute_silver(rows):
    """Three runs: strict table-wide watermark, latest row per key, whole-row replace."""
    target = {}
    for batch in (1, 2, 3):
        delivered = [r for r in rows if r[10] == batch]
        if batch > 1:
            known = [r[8] for r in target.values() if r[8] is not None]
            mark = max(known) if known else FLOOR
            delivered = [r for r in delivered if r[8] is not None and r[8] > mark]
        best = {}
        for r in delivered:
            rank = (r[8] is not None, r[8] or FLOOR, r[11])
            if r[0] not in best or rank > best[r[0]][0]:
                best[r[0]] = (rank, r)
        for key, (_, r) in best.items():
            target[key] = r[:10] + (dt.datetime.fromisoformat(RUNS[batch]),)
    return target


def test_silver_runs_match_brute_force(spark):
    rng = random.Random(5)
    rows = _random_deliveries(rng)
    df = spark.createDataFrame(rows, ORDER_ROWS)
    state = None
    for batch in (1, 2, 3):
        state = silver_run(df.where(f"ingest_batch = {batch}"), state, ORDERS, RUNS[batch])
    got = {r.order_id: tuple(r) for r in state.collect()}
    want = _brute_silver(rows)
    assert set(got) == set(want)
    for key, row in want.items():
        # Rows that tie on change and arrival time may differ elsewhere; compare the
        # deciding columns and the run that wrote the row.
        assert (got[key][8], got[key][10]) == (row[8], row[10]), key


def test_basket_pairs_match_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for item in range(600):
        order = rng.randint(1, 80)
        product = rng.choice([None] + list(range(1, 12)) + [99] * 4)
        rows.append((item, None if rng.random() < 0.02 else order, product))
    df = spark.createDataFrame(rows, "order_item_id bigint, order_id bigint, product_id bigint")
    baskets = defaultdict(set)
    for _, o, p in rows:
        if o is not None and p is not None:
            baskets[o].add(p)
    want = Counter()
    for products in baskets.values():
        for a, b in combinations(sorted(products), 2):
            want[(a, b)] += 1
    want = {k: v for k, v in want.items() if v >= 3}
    got = {(r.product_a, r.product_b): r.orders for r in basket_pair_counts(df).collect()}
    assert got == want


def test_basket_pairs_split_a_hot_order(spark):
    rng = random.Random(11)
    rows = []
    # order 1 holds most lines, so it is salted into several sub-keys of two lines each
    for item in range(200):
        rows.append((item, 1, rng.randint(1, 40)))
    for item in range(200, 500):
        rows.append((item, rng.randint(2, 60), rng.choice([None] + list(range(1, 40)))))
    df = spark.createDataFrame(rows, "order_item_id bigint, order_id bigint, product_id bigint")
    baskets = defaultdict(set)
    for _, o, p in rows:
        if p is not None:
            baskets[o].add(p)
    want = Counter()
    for products in baskets.values():
        for a, b in combinations(sorted(products), 2):
            want[(a, b)] += 1
    want = {k: v for k, v in want.items() if v >= 3}
    result = basket_pair_counts(df, rows_per_bucket=2)
    got = {(r.product_a, r.product_b): r.orders for r in result.collect()}
    assert got == want
    assert "xxhash64" in result._jdf.queryExecution().executedPlan().toString()


def test_cohorts_match_brute_force(spark):
    rng = random.Random(9)
    rows = []
    for order in range(400):
        cust = None if rng.random() < 0.05 else rng.randint(1, 30)
        when = None if rng.random() < 0.05 else dt.datetime(2025, rng.randint(1, 12), rng.randint(1, 28))
        rows.append((order, cust, when))
    df = spark.createDataFrame(rows, "order_id bigint, customer_id bigint, order_timestamp timestamp_ntz")
    months = defaultdict(set)
    for _, c, t in rows:
        if c is not None and t is not None:
            months[c].add((t.year, t.month))
    active = Counter()
    size = Counter()
    for c, ms in months.items():
        first = min(ms)
        size[first] += 1
        for m in ms:
            active[(first, (m[0] - first[0]) * 12 + m[1] - first[1])] += 1
    got = {
        ((r.cohort_month.year, r.cohort_month.month), r.month_offset): (r.active_customers, r.cohort_size, r.retention)
        for r in monthly_cohort_retention(df).collect()
    }
    want = {k: (v, size[k[0]], v / size[k[0]]) for k, v in active.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and abs(got[k][2] - want[k][2]) < 1e-12


def test_status_transitions_match_brute_force(spark):
    rng = random.Random(10)
    rows = []
    for order in range(60):
        start = 1
        for _ in range(rng.randint(1, 4)):
            rows.append((order, rng.choice([None, "new", "shipped", "delivered"]), dt.datetime(2026, 1, start)))
            start += rng.randint(1, 5)
    df = spark.createDataFrame(
        [(o, s, f, dt.datetime(9999, 12, 31)) for o, s, f in rows],
        "order_id bigint, order_status string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    by_order = defaultdict(list)
    for o, s, f in rows:
        by_order[o].append((f, s))
    want = Counter()
    for versions in by_order.values():
        versions.sort()
        for (_, a), (_, b) in zip(versions, versions[1:]):
            want[(a, b)] += 1
    got = {(r.from_status, r.to_status): r.transitions for r in order_status_transitions(df).collect()}
    assert got == dict(want)
