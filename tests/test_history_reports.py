"""Store transfers and title changes from the employee history (made-up versions, and a
brute-force walk)."""

from __future__ import annotations

import datetime as dt
import random
from datetime import datetime, timedelta
from decimal import Decimal

from dimflow.plans.reports import hidden_title_changes, restated_sales, store_transfers
from rows import frame, ts

DIM = "employee_id bigint, employee_sk string, store_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
OPEN = ts("9999-12-31")


def order(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def moves(df):
    return order(
        (r.employee_id, r.from_store_id, r.to_store_id, r.transferred_at, r.from_employee_sk, r.to_employee_sk)
        for r in df.collect()
    )


def test_moves_between_consecutive_versions(spark):
    dim = frame(
        spark,
        DIM,
        [
            # 1: a title change at the same store, then a move, then a move back
            (1, "a1", 10, ts("2026-01-01"), ts("2026-02-01")),
            (1, "a2", 10, ts("2026-02-01"), ts("2026-03-01")),
            (1, "a3", 20, ts("2026-03-01"), ts("2026-04-01")),
            (1, "a4", 10, ts("2026-04-01"), OPEN),
            # 2: a single version never moves
            (2, "b1", 30, ts("2026-01-01"), OPEN),
            # 3: loses its store, then gets one; both count as changes
            (3, "c1", 40, ts("2026-01-01"), ts("2026-02-01")),
            (3, "c2", None, ts("2026-02-01"), ts("2026-03-01")),
            (3, "c3", 50, ts("2026-03-01"), OPEN),
            # 4: two versions without a store are no move
            (4, "d1", None, ts("2026-01-01"), ts("2026-02-01")),
            (4, "d2", None, ts("2026-02-01"), OPEN),
        ],
    )
    assert moves(store_transfers(dim)) == order(
        [
            (1, 10, 20, ts("2026-03-01"), "a2", "a3"),
            (1, 20, 10, ts("2026-04-01"), "a3", "a4"),
            (3, 40, None, ts("2026-02-01"), "c1", "c2"),
            (3, None, 50, ts("2026-03-01"), "c2", "c3"),
        ]
    )


def test_matches_brute_force_walk(spark):
    rng = random.Random(7)
    data = []
    for emp in range(60):
        start = datetime(2026, 1, 1)
        for v in range(rng.randint(1, 6)):
            end = start + timedelta(days=rng.randint(1, 40))
            store = rng.choice([1, 2, 3, None])
            data.append((emp, f"{emp}-{v}", store, start, end))
            start = end
    rng.shuffle(data)
    want = []
    by_emp = {}
    for row in data:
        by_emp.setdefault(row[0], []).append(row)
    for emp, versions in by_emp.items():
        versions.sort(key=lambda r: r[3])
        for prev, cur in zip(versions, versions[1:]):
            if prev[2] != cur[2]:
                want.append((emp, prev[2], cur[2], cur[3], prev[1], cur[1]))
    assert moves(store_transfers(frame(spark, DIM, data))) == order(want)


TITLED = "employee_id bigint, job_title string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def test_title_changes_a_rebuild_hides(spark):
    dim = frame(
        spark,
        TITLED,
        [
            # 1: clerk -> lead -> clerk: two changes, the rebuild shows only the last title
            (1, "clerk", ts("2026-01-01"), ts("2026-02-01")),
            (1, "lead", ts("2026-02-01"), ts("2026-03-01")),
            (1, "clerk", ts("2026-03-01"), OPEN),
            # 2: a new version with the same title is no change
            (2, "cook", ts("2026-01-01"), ts("2026-02-01")),
            (2, "cook", ts("2026-02-01"), OPEN),
            # 3: a missing title that gets filled counts as a change
            (3, None, ts("2026-01-01"), ts("2026-02-01")),
            (3, "cashier", ts("2026-02-01"), OPEN),
            # 4: changed, but absent from the rebuild
            (4, "a", ts("2026-01-01"), ts("2026-02-01")),
            (4, "b", ts("2026-02-01"), OPEN),
        ],
    )
    rebuilt = frame(spark, "employee_id bigint, job_title string", [(1, "clerk"), (2, "cook"), (3, "cashier")])
    got = order(
        (r.employee_id, r.history_versions, r.title_changes, r.rebuilt_job_title)
        for r in hidden_title_changes(dim, rebuilt).collect()
    )
    assert got == [(1, 3, 2, "clerk"), (3, 2, 1, "cashier"), (4, 2, 1, None)]


def test_restated_sales_counts_each_kind_of_difference(spark):
    schema = "order_item_id long, month date, line_amount decimal(12,2), customer_sk string, product_sk string, store_sk string"
    may, june = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    old = [(1, may, Decimal(5), "a", "p", "s"), (2, may, Decimal(7), "a", "p", "s"), (3, None, None, "a", "p", "s")]
    new = [(1, june, Decimal(6), "b", "p", "s"), (3, None, None, "a", "p", "s"), (4, june, Decimal(1), "a", "p", "s")]
    found = restated_sales(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).collect()
    assert {r.month: tuple(r)[1:] for r in found} == {
        may: (12, 0, 0, 1, 0, 0),
        june: (0, 7, 1, 0, 1, 1),
        None: (0, 0, 0, 0, 0, 0),
    }


def test_customers_by_quarter_match_the_log_replayed_for_each(spark, tiny):
    from dimflow.plans import jobs

    events = spark.read.parquet(f"{tiny}/customer_cdc.parquet").collect()
    found = {(r.quarter_end, r.country): (r.customers, r.gained) for r in jobs.customers_by_quarter(spark, tiny).collect()}
    before, expected = {}, {}
    for end in sorted({q for q, _ in found}):
        winners = {}
        for e in events:
            if e.commit_ts <= end and e.change_seq > winners.get(e.customer_id, (-1,))[0]:
                winners[e.customer_id] = (e.change_seq, e.op.upper(), e.country)
        counts = {}
        for _, op, country in winners.values():
            if op != "DELETE":
                counts[country] = counts.get(country, 0) + 1
        expected |= {(end, country): (n, n - before.get(country, 0)) for country, n in counts.items()}
        before |= counts
    assert len({q for q, _ in found}) == 7 and found == expected
