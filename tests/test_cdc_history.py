"""Change-log application, time travel, change feeds and schema merging (made-up rows)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dimflow.functions.time import ts_lit
from dimflow.operators.cdc import cdc_apply, change_history, table_as_of, table_from_snapshots, write_snapshots
from dimflow.operators.history import apply_change_feed, change_feed, union_by_name
from dimflow.session import new_work_dir
from rows import frame, ts

LOG = "seq bigint, id bigint, op string, at timestamp_ntz, name string"


def state(df):
    return sorted((r.id, r.name, r.last_change_seq) for r in df.collect())


def apply(log):
    return cdc_apply(log, "id", "seq", "op", ["name"], "at")


def test_highest_sequence_wins_and_deletes_drop(spark):
    log = frame(
        spark,
        LOG,
        [
            (1, 1, "INSERT", ts("2026-01-01"), "a"),
            (2, 1, "update", ts("2026-01-02"), "a2"),
            (3, 2, "UPDATE", ts("2026-01-02"), "b"),
            (4, 3, "INSERT", ts("2026-01-02"), "c"),
            (5, 3, "DELETE", ts("2026-01-01"), None),
            (6, 4, "INSERT", ts("2026-01-01"), "d"),
            (7, 4, "Delete", ts("2026-01-03"), None),
            (8, 4, "INSERT", ts("2026-01-04"), "d2"),
        ],
    )
    assert state(apply(log)) == [(1, "a2", 2), (2, "b", 3), (4, "d2", 8)]
    as_of = table_as_of(log, "id", "seq", "op", ["name"], "at", ts_lit("2026-01-02 00:00:00"), "at")
    assert state(as_of) == [(1, "a2", 2), (2, "b", 3), (4, "d", 6)]


def test_replay_order_and_duplicates_do_not_matter(spark):
    rng = random.Random(3)
    rows = []
    for seq in range(1, 300):
        op = rng.choice(["INSERT", "UPDATE", "DELETE", "insert"])
        rows.append((seq, rng.randint(1, 15), op, ts("2026-01-01"), None if op == "DELETE" else f"n{seq}"))
    shuffled = rows + rows[:50]
    rng.shuffle(shuffled)
    assert state(apply(frame(spark, LOG, shuffled))) == state(apply(frame(spark, LOG, rows)))


def test_snapshots_and_tail_equal_the_whole_log(spark):
    """Commit times run backwards against the sequence, and deletes outlive snapshots."""
    rng = random.Random(5)
    days = [f"2026-01-{d:02} 00:00:00" for d in range(1, 29)]
    rows = []
    for seq in range(1, 400):
        op = rng.choice(["INSERT", "UPDATE", "DELETE"])
        day = min(max(seq // 15 + rng.randint(-3, 3), 0), 27)
        rows.append((seq, rng.randint(1, 20), op, ts(days[day]), None if op == "DELETE" else f"n{seq}"))
    log = frame(spark, LOG, rows + rows[:40])
    how = ("id", "seq", "op", ["name"])
    snapshots = write_snapshots(log, *how, "at", [days[20], days[5], days[12]], new_work_dir(spark, "snapshots"))
    assert sorted(snapshots) == [days[5], days[12], days[20]]
    for at in (days[0], days[5], days[9], days[20], days[27]):
        assert state(table_from_snapshots(log, snapshots, *how, "at", at)) == state(table_as_of(log, *how, "at", ts_lit(at), "at"))


def test_change_history_counts_each_event_once(spark):
    log = frame(
        spark,
        LOG,
        [(1, 1, "INSERT", ts("2026-01-01"), "a"), (1, 1, "INSERT", ts("2026-01-01"), "a"), (2, 1, "delete", ts("2026-01-01"), None)],
    )
    r = change_history(log, "id", "seq", "op", F.to_date("at"), "day").first()
    assert (r.inserts, r.updates, r.deletes, r.events, r.keys) == (1, 0, 1, 2, 1)


ROWS = "id bigint, a string, b string"


def test_change_feed_round_trip(spark):
    before = frame(spark, ROWS, [(1, "x", None), (2, "y", "y"), (3, "z", "z"), (4, None, None)])
    after = frame(spark, ROWS, [(1, "x", None), (2, "y", "Y"), (4, None, None), (5, "n", "n")])
    feed = change_feed(before, after, "id", ["a", "b"])
    kinds = sorted((r.change_type, r.id) for r in feed.collect())
    assert kinds == [("delete", 3), ("insert", 5), ("update_postimage", 2), ("update_preimage", 2)]
    rebuilt = apply_change_feed(before, feed, "id", ["a", "b"])
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, after.collect()))


def test_union_by_name_fills_missing_columns(spark):
    old = frame(spark, "id bigint, a string", [(1, "x")])
    new = frame(spark, "id bigint, a string, phone string", [(2, "y", "555")])
    got = sorted(map(tuple, union_by_name([old, new]).select("id", "a", "phone").collect()))
    assert got == [(1, "x", None), (2, "y", "555")]


def test_incremental_application_keeps_tombstones(spark):
    from dimflow.operators.cdc import cdc_state

    first = frame(
        spark,
        LOG,
        [(1, 1, "INSERT", ts("2026-01-01"), "a"), (5, 1, "DELETE", ts("2026-01-05"), None), (2, 2, "INSERT", ts("2026-01-02"), "b")],
    )
    # A late copy of an event older than the delete arrives with the second delivery.
    second = frame(
        spark,
        LOG,
        [(3, 1, "UPDATE", ts("2026-01-03"), "a-late"), (6, 2, "UPDATE", ts("2026-01-06"), "b2")],
    )
    state = cdc_state(first, "id", "seq", "op", ["name"], "at")
    incremental = cdc_apply(second, "id", "seq", "op", ["name"], "at", target=state)
    assert state_rows(incremental) == state_rows(apply(first.unionByName(second)))
    assert state_rows(incremental) == [(2, "b2", 6)]


def state_rows(df):
    return sorted((r.id, r.name, r.last_change_seq) for r in df.collect())
