"""Tables in buckets: loads rewrite only what they change, and reports on a period open only the
files that cover it."""

from __future__ import annotations

import os
import random

import pytest

from dimflow.operators.incremental import upsert
from dimflow.plans import jobs, reports
from dimflow.plans.schema import ENTITIES
from dimflow.plans.warehouse import Warehouse, retail_warehouse
from dimflow.session import new_work_dir
from dimflow.sources.buckets import BUCKET, _upserted, bucket_scan, bucket_upsert, bucket_write

SCHEMA = "id bigint, note string"


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def files(folder):
    return {(at, os.path.getmtime(os.path.join(at, f))) for at, _, names in os.walk(folder) for f in names}


def test_an_upsert_writes_only_touched_buckets(spark):
    work = new_work_dir(spark, "buckets")
    first = spark.createDataFrame([(i, "old") for i in range(100)] + [(None, "no key")], SCHEMA)
    _, state = bucket_upsert(None, first, "id", f"{work}/a", f"{work}/a2", width=10)
    assert sorted(state) == list(range(-1, 10)) and not os.path.exists(f"{work}/a2")
    before = files(f"{work}/a")
    changes = spark.createDataFrame([(15, "new"), (17, "new"), (42, "new"), (230, "added"), (231, "added")], SCHEMA)
    delta, after = bucket_upsert(state, changes, "id", f"{work}/b", f"{work}/b2", width=10)
    assert {f for f in os.listdir(f"{work}/b2") if "=" in f} == {f"{BUCKET}=1", f"{BUCKET}=4"}
    assert files(f"{work}/a") == before
    assert {b: p for b, p in after.items() if state.get(b) != p} == {1: f"{work}/b2", 4: f"{work}/b2", 23: f"{work}/b"}
    assert same(bucket_scan(spark, after), upsert(first, changes, "id"))
    assert same(bucket_scan(spark, state), first) and same(bucket_scan(spark, delta), changes)


def test_rows_without_a_key_and_repeated_ones_are_upserted(spark):
    work = new_work_dir(spark, "buckets")
    first = spark.createDataFrame([(None, "a"), (None, "a"), (-1, "b"), (-1, "b"), (1, "c"), (1, "d"), (2, "e"), (2, "e")], SCHEMA)
    changes = spark.createDataFrame([(None, "new"), (-1, "new"), (1, "new"), (1, "new")], SCHEMA)
    _, state = bucket_upsert(None, first, "id", f"{work}/a", f"{work}/a2", width=10)
    _, state = bucket_upsert(state, changes, "id", f"{work}/b", f"{work}/b2", width=10)
    assert same(bucket_scan(spark, state), upsert(first, changes, "id"))


def test_an_upsert_moves_the_rows_once(spark):
    rows = spark.range(100).selectExpr("id", "'old' note")
    changes = spark.range(50, 150).selectExpr("id", "'new' note")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for changes that are too many to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _upserted(rows, changes, "id", 10)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert plan.count("Exchange") == 1


def test_an_upsert_sorts_the_rows_once(spark):
    """A second sort, for the write, would hold every row of a task in memory once more."""
    work = new_work_dir(spark, "buckets")
    spark.range(100).selectExpr("id", "'old' note").write.parquet(f"{work}/rows")
    spark.range(50, 150).selectExpr("id", "'new' note").write.parquet(f"{work}/changes")
    merged = _upserted(spark.read.parquet(f"{work}/rows"), spark.read.parquet(f"{work}/changes"), "id", 10)
    plan = merged.sortWithinPartitions(BUCKET)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_random_upserts(spark):
    work, rng = new_work_dir(spark, "buckets"), random.Random(2)
    state, rows = None, {}
    for run in range(4):
        changed = {rng.randint(-40, 200): f"{run}" for _ in range(rng.choice([0, 3, 60]) if run else 0)}
        rows |= changed
        df = spark.createDataFrame(list(changed.items()), SCHEMA)
        delta, state = bucket_upsert(state, df, "id", f"{work}/{run}", f"{work}/{run}m", width=7)
        assert dict(bucket_scan(spark, state).collect()) == rows
        assert dict(bucket_scan(spark, delta).collect()) == changed


def test_negative_and_missing_keys_stay(spark):
    at = f"{new_work_dir(spark, 'buckets')}/t"
    df = spark.createDataFrame([(-25, "a"), (-3, "b"), (None, "c"), (3, "d")], SCHEMA)
    written = bucket_write(df, "id", at, width=10)
    assert written == [-2, -1, 0] and same(bucket_scan(spark, dict.fromkeys(written, at)), df)


@pytest.fixture(scope="module")
def narrow(spark, tiny):
    """A warehouse with many small buckets, and with as many files as its shuffles have parts."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return Warehouse(spark, tiny, os.path.join(new_work_dir(spark, "narrow"), "wh"), bucket_keys=20).build()
    finally:
        spark.conf.set(setting, before)


def test_bucket_width_changes_no_table(spark, tiny, narrow):
    usual = retail_warehouse(spark, tiny)
    again = Warehouse(spark, tiny, narrow.root, bucket_keys=20)
    for entity in ENTITIES:
        for run in (1, 2, 3):
            want = usual.silver(entity.name, run)
            assert same(narrow.silver(entity.name, run), want) and same(again.silver(entity.name, run), want)
    assert same(narrow.fact(), usual.fact())


def test_loads_leave_untouched_buckets_alone(spark, narrow):
    for model, key in (("orders", "order_id"), ("order_items", "order_item_id")):
        changed = {r[0] // 20 for r in narrow.changes(model, 3).select(key).collect()}
        before, after = (narrow._buckets[narrow._path("silver", model, f"run-{n}")] for n in (2, 3))
        assert {b for b in after if after[b] != before.get(b)} == changed
        assert set(before) - changed
        for table, run in zip(narrow.silver_between(model, 2, 3), (2, 3)):
            assert len(table.inputFiles()) < len(narrow.silver(model, run).inputFiles())


def test_a_period_opens_few_files(spark, narrow):
    every = narrow.wide()
    june = narrow.wide_between(jobs.SALES_START, jobs.SALES_END)
    assert 0 < len(june.inputFiles()) < len(every.inputFiles()) / 2
    assert same(
        reports.sales_between(june, jobs.SALES_START, jobs.SALES_END),
        reports.sales_between(every, jobs.SALES_START, jobs.SALES_END),
    )
    since = narrow.wide_between(jobs.SALES_START)
    assert len(june.inputFiles()) <= len(since.inputFiles()) < len(every.inputFiles())
    assert same(reports.sales_since(since, jobs.SALES_START), reports.sales_since(every, jobs.SALES_START))
    assert narrow.wide_between("2031-01-01 00:00:00").count() == 0


def test_a_merge_leaves_closed_versions_alone(spark, narrow):
    for name, dim in narrow.dims(3).items():
        before, after = (narrow._buckets[narrow._path("dim", name, f"run-{n}")] for n in (2, 3))
        assert after[0] != before[0] and {part: after[part] for part in before if part} == {p: w for p, w in before.items() if p}
        assert bucket_scan(spark, {0: after[0]}).where("valid_to < timestamp_ntz'9999-12-31'").count() == 0
        assert dim.count() == sum(bucket_scan(spark, {part: where}).count() for part, where in after.items())
    assert 2 in after and 3 in after
