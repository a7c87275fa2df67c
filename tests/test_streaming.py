"""Streaming jobs on made-up deliveries: the streaming silver load equals the batch runs
across a restart, and the change-log ingest lands every event once."""

from __future__ import annotations

import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from dimflow.operators.cdc import cdc_apply
from dimflow.plans.models import silver_run
from dimflow.plans.schema import ORDERS, source_ddl
from dimflow.session import new_work_dir
from dimflow.streaming import cdc_ingest
from dimflow.streaming.cdc_ingest import cdc_ingest_stream, landed_log, landed_state, merge_ranges, not_in_ranges
from dimflow.streaming.silver_stream import current_state, stream_silver
from rows import ts

ORDER_ROWS = source_ddl(ORDERS) + ", ingest_batch int, ingested_at timestamp_ntz"
RUN_TIMES = {1: "2026-01-05 00:00:00", 2: "2026-05-04 00:00:00", 3: "2026-09-07 00:00:00"}


def delivery(spark, batch, rows):
    # Made-up orders of one delivery.
    out = []
    for order_id, updated in rows:
        out.append(
            (order_id, 7, 1, ts("2026-01-01"), "card", f"s{batch}", Decimal("1.00"), ts("2025-12-01"),
             updated, "Y", batch, ts(f"2026-0{batch}-01"))
        )
    return spark.createDataFrame(out, ORDER_ROWS)


def test_streaming_silver_equals_batch_runs(spark):
    work = new_work_dir(spark, "stream-test")
    source, states, checkpoint = (os.path.join(work, p) for p in ("in", "states", "cp"))
    d1 = delivery(spark, 1, [(1, ts("2026-01-01")), (2, None), (3, ts("2026-01-02"))])
    d2 = delivery(spark, 2, [(1, ts("2026-03-01")), (3, ts("2025-06-01")), (4, ts("2026-03-02")), (5, None)])
    d3 = delivery(spark, 3, [(4, ts("2026-03-02")), (4, ts("2026-08-01")), (6, ts("2026-08-02"))])
    for d in (d1, d2):
        d.coalesce(1).write.mode("append").parquet(source)
    stream_silver(spark, source, ORDER_ROWS, ORDERS, states, checkpoint, RUN_TIMES)
    d3.coalesce(1).write.mode("append").parquet(source)
    stream_silver(spark, source, ORDER_ROWS, ORDERS, states, checkpoint, RUN_TIMES)
    # A third start with nothing new changes nothing.
    stream_silver(spark, source, ORDER_ROWS, ORDERS, states, checkpoint, RUN_TIMES)
    streamed = current_state(spark, states)

    expected = None
    for number, d in ((1, d1), (2, d2), (3, d3)):
        expected = silver_run(d, expected, ORDERS, RUN_TIMES[number])
    got = sorted(map(tuple, streamed.collect()))
    assert got == sorted(map(tuple, expected.collect()))
    assert {r.order_id for r in streamed.collect()} == {1, 2, 3, 4, 6}


def test_delivery_in_several_files_and_batches(spark):
    work = new_work_dir(spark, "stream-files-test")
    source, states, checkpoint = (os.path.join(work, p) for p in ("in", "states", "cp"))
    rows = {
        1: [(1, ts("2026-01-01")), (2, None), (3, ts("2026-01-02")), (4, ts("2025-12-01"))],
        2: [(1, ts("2026-03-09")), (3, ts("2026-03-01")), (3, ts("2026-03-05")), (4, ts("2026-02-01"))],
        3: [(3, ts("2026-08-09")), (1, ts("2026-08-01")), (4, ts("2026-02-15")), (6, ts("2026-08-02"))],
    }
    # The newest row of each delivery comes first, and a late file of delivery 2 after delivery 3.
    files = [(n, row) for n in (1, 2, 3) for row in rows[n]]
    files.append(files.pop(7))
    for first in range(0, len(files), 3):
        for number, row in files[first : first + 3]:
            delivery(spark, number, [row]).coalesce(1).write.mode("append").parquet(source)
        stream_silver(spark, source, ORDER_ROWS, ORDERS, states, checkpoint, RUN_TIMES)
    expected = None
    for number in (1, 2, 3):
        expected = silver_run(delivery(spark, number, rows[number]), expected, ORDERS, RUN_TIMES[number])
    got = sorted(map(tuple, current_state(spark, states).collect()))
    assert got == sorted(map(tuple, expected.collect()))


LOG = (
    "change_seq bigint, customer_id bigint, op string, commit_ts timestamp_ntz, first_name string, "
    "last_name string, email string, phone string, city string, province string, country string, is_active string"
)
IMAGE = ["first_name", "last_name", "email", "phone", "city", "province", "country", "is_active"]


def test_change_log_stream_lands_each_event_once(spark):
    work = new_work_dir(spark, "cdc-stream-test")
    source, landed, checkpoint = (os.path.join(work, p) for p in ("in", "landed", "cp"))

    def events(rows):
        # Made-up change events.
        return spark.createDataFrame(
            [(s, k, op, ts("2026-01-01"), f"n{s}", "x", None, None, "c", None, None, "Y") for s, k, op in rows], LOG
        )

    first = events([(1, 1, "INSERT"), (2, 2, "INSERT"), (2, 2, "INSERT"), (3, 1, "UPDATE")])
    second = events([(3, 1, "UPDATE"), (4, 2, "delete"), (5, 3, "INSERT")])
    first.coalesce(1).write.mode("append").parquet(source)
    cdc_ingest_stream(spark, source, LOG, landed, checkpoint)
    second.coalesce(1).write.mode("append").parquet(source)
    cdc_ingest_stream(spark, source, LOG, landed, checkpoint)
    log = spark.read.parquet(landed)
    assert sorted(r[0] for r in log.select("change_seq").collect()) == [1, 2, 3, 4, 5]
    state = landed_state(spark, landed, "customer_id", "change_seq", "op", IMAGE, "commit_ts")
    batch = cdc_apply(first.unionByName(second), "customer_id", "change_seq", "op", IMAGE, "commit_ts")
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, batch.collect()))
    assert sorted(r.customer_id for r in state.collect()) == [1, 3]


def test_landed_numbers_stay_a_few_ranges(spark, monkeypatch):
    """Over many runs with copies and late events, what is remembered does not grow with the events."""
    monkeypatch.setattr(cdc_ingest, "PART", 100)
    work, rng = new_work_dir(spark, "cdc-ranges-test"), random.Random(3)
    source, landed, checkpoint = (os.path.join(work, p) for p in ("in", "landed", "cp"))
    sent, late = set(), set()
    for run in range(4):
        numbers = set(range(run * 250, run * 250 + 250))
        held = set(rng.sample(sorted(numbers), 5)) if run < 3 else set()
        arriving = (numbers - held) | late
        copies = rng.sample(sorted(sent), min(len(sent), 60))
        rows = [(n,) for n in [*arriving, *copies, *copies]]
        spark.createDataFrame(rows, "change_seq bigint").repartition(3).write.mode("append").parquet(source)
        cdc_ingest_stream(spark, source, "change_seq bigint", landed, checkpoint, max_files_per_trigger=2)
        sent, late = sent | arriving, held
        assert sorted(r[0] for r in landed_log(spark, landed).select("change_seq").collect()) == sorted(sent)
    last = cdc_ingest._commits(spark, landed)
    ranges = spark.read.parquet(f"{landed}/_ranges/{last[max(last)]}")
    assert sorted(map(tuple, ranges.collect())) == [(p, p * 100, p * 100 + 99) for p in range(10)]


def test_a_batch_that_broke_off_lands_again(spark):
    work = new_work_dir(spark, "cdc-broken-test")
    landed = os.path.join(work, "landed")
    events = spark.createDataFrame([(1,), (2,), (2,), (None,)], "change_seq bigint")
    # Stands for a process that ended before its commit.
    events.write.parquet(f"{landed}/batch=0-half")
    land = cdc_ingest._land(landed, "change_seq")
    land(events, 0)
    land(events, 0)
    assert sorted(landed_log(spark, landed).select("change_seq").collect(), key=str) == [(1,), (2,), (None,)]


def test_merged_ranges(spark):
    ranges = [(0, 5, 9), (0, 1, 3), (0, 4, 4), (0, 11, 20), (0, 12, 13), (0, 22, 22), (1, 100, 100), (-1, -7, -7)]
    merged = merge_ranges(spark.createDataFrame(ranges, "part bigint, first bigint, last bigint"))
    assert sorted(map(tuple, merged.collect())) == [(-1, -7, -7), (0, 1, 9), (0, 11, 20), (0, 22, 22), (1, 100, 100)]


def test_landed_numbers_with_many_gaps_are_found_in_one_pass(spark):
    events = spark.createDataFrame([(n, str(n)) for n in [*range(-3, 3000), None, None]], "seq bigint, note string")
    # Every third number has landed, and a few longer ranges that overlap.
    ranges = [(0, n, n) for n in range(0, 3000, 3)] + [(0, 10, 40), (0, 20, 30)]
    held = {n for _, first, last in ranges for n in range(first, last + 1)}
    new = not_in_ranges(events, spark.createDataFrame(ranges, "part bigint, first bigint, last bigint"), "seq")
    assert sorted(r.seq for r in new.where("seq is not null").collect()) == [n for n in range(-3, 3000) if n not in held]
    assert new.where("seq is null").count() == 2 and new.columns == events.columns
    assert "Join" not in new._jdf.queryExecution().executedPlan().toString()
