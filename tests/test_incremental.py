"""Watermark filter, latest row per key, upsert and the silver run (made-up rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimflow.operators.incremental import high_watermark, incremental_filter, latest_per_key, upsert
from dimflow.plans.models import silver_run
from dimflow.plans.schema import STORES
from rows import frame, ts

SRC = "id bigint, v string, updated_timestamp timestamp_ntz"


def test_watermark_is_strict_and_drops_nulls(spark):
    target = frame(spark, SRC, [(1, "a", ts("2026-03-01")), (2, "b", ts("2026-03-10"))])
    source = frame(
        spark,
        SRC,
        [(3, "c", ts("2026-03-09")), (4, "d", ts("2026-03-10")), (5, "e", ts("2026-03-11")), (6, "f", None)],
    )
    got = [r.id for r in incremental_filter(source, target).collect()]
    assert got == [5]


def test_first_load_keeps_everything(spark):
    source = frame(spark, SRC, [(1, "a", None), (2, "b", ts("2026-01-01"))])
    assert incremental_filter(source, None).count() == 2


def test_watermark_of_empty_target_is_floor(spark):
    empty = frame(spark, SRC, [(1, "a", None)]).where(F.lit(False))
    assert high_watermark(empty).first()[0] == ts("1900-01-01")
    nulls = frame(spark, SRC, [(1, "a", None)])
    assert high_watermark(nulls).first()[0] == ts("1900-01-01")


def test_latest_per_key_prefers_newest_then_arrival_and_is_deterministic(spark):
    rows = frame(
        spark,
        "id bigint, v string, updated_timestamp timestamp_ntz, ingested_at timestamp_ntz",
        [
            (1, "old", ts("2026-01-01"), ts("2026-01-02")),
            (1, "new", ts("2026-02-01"), ts("2026-02-02")),
            (1, "null", None, ts("2026-03-01")),
            (2, "early", ts("2026-01-01"), ts("2026-01-02")),
            (2, "late", ts("2026-01-01"), ts("2026-01-05")),
            (3, "x", ts("2026-01-01"), ts("2026-01-02")),
            (3, "x", ts("2026-01-01"), ts("2026-01-02")),
            (4, "only-null", None, None),
        ],
    )
    got = {r.id: r.v for r in latest_per_key(rows, "id", ["updated_timestamp", "ingested_at"]).collect()}
    assert got == {1: "new", 2: "late", 3: "x", 4: "only-null"}


def test_upsert_replaces_inserts_never_deletes(spark):
    target = frame(spark, SRC, [(1, "a", ts("2026-01-01")), (2, "b", ts("2026-01-01"))])
    changes = frame(spark, SRC, [(2, "B", ts("2026-02-01")), (3, "c", ts("2026-02-01"))])
    got = sorted((r.id, r.v) for r in upsert(target, changes, "id").collect())
    assert got == [(1, "a"), (2, "B"), (3, "c")]
    again = upsert(upsert(target, changes, "id"), changes, "id")
    assert sorted((r.id, r.v) for r in again.collect()) == got


STORE_ROWS = (
    "store_id bigint, store_name string, city string, province string, country string, "
    "created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz, is_active string, "
    "ingest_batch int, ingested_at timestamp_ntz"
)


def test_silver_run_effective_time_and_rerun(spark):
    # Made-up stores.
    b1 = frame(
        spark,
        STORE_ROWS,
        [(1, "S1", "c", "p", "k", ts("2026-01-01"), ts("2026-02-01"), "Y", 1, ts("2026-02-02"))],
    )
    first = silver_run(b1, None, STORES, "2026-02-03 00:00:00")
    row = first.first()
    assert row.snapshot_updated_at == ts("2026-01-01")
    assert row.processed_at == ts("2026-02-03")
    b2 = frame(
        spark,
        STORE_ROWS,
        [
            (1, "S1 renamed", "c", "p", "k", ts("2026-01-01"), ts("2026-03-01"), "Y", 2, ts("2026-03-02")),
            (2, "late", "c", "p", "k", ts("2025-01-01"), ts("2026-01-15"), "Y", 2, ts("2026-03-02")),
        ],
    )
    second = silver_run(b2, first, STORES, "2026-03-03 00:00:00")
    rows = {r.store_id: r for r in second.collect()}
    assert set(rows) == {1}
    assert rows[1].store_name == "S1 renamed"
    assert rows[1].snapshot_updated_at == ts("2026-03-01")
    assert rows[1].processed_at == ts("2026-03-03")
    rerun = silver_run(b2, second, STORES, "2026-03-04 00:00:00")
    assert sorted(map(tuple, rerun.collect())) == sorted(map(tuple, second.collect()))
