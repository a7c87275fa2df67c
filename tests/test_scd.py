"""Type 2 history: snapshot merge rules, reruns, and the one-pass backfill (made-up rows)."""

from __future__ import annotations

import random


from dimflow.functions.keys import surrogate_key
from dimflow.functions.time import ts_lit
from dimflow.operators.scd import current_versions, scd2_backfill, scd2_merge
from rows import frame, ts

STAGED = "id bigint, attr string, u timestamp_ntz"
OPEN = ts("9999-12-31")


def merge(dim, staged, run="2026-01-05 00:00:00"):
    return scd2_merge(dim, staged, "id", "u", stamp={"gold_at": ts_lit(run)})


def versions(df):
    return sorted((r.id, r.attr, r.valid_from, r.valid_to) for r in df.collect())


def test_surrogate_key_matches_known_value(spark):
    df = frame(spark, "id bigint, updated_timestamp timestamp_ntz", [(1, ts("2026-03-14 06:59:24"))])
    assert df.select(surrogate_key("id", "updated_timestamp")).first()[0] == "5adea07f91ab95582ffabb891e8cc45a"


def test_merge_transitions(spark):
    d1 = merge(None, frame(spark, STAGED, [(1, "a", ts("2026-01-01")), (2, "b", None)]))
    assert versions(d1) == [(1, "a", ts("2026-01-01"), OPEN), (2, "b", None, OPEN)]
    staged2 = frame(
        spark,
        STAGED,
        [(1, "a2", ts("2026-02-01")), (2, "b2", ts("2026-02-01")), (3, "c", ts("2026-02-01"))],
    )
    d2 = merge(d1, staged2, "2026-02-05 00:00:00")
    assert versions(d2) == [
        (1, "a", ts("2026-01-01"), ts("2026-02-01")),
        (1, "a2", ts("2026-02-01"), OPEN),
        (2, "b", None, OPEN),
        (3, "c", ts("2026-02-01"), OPEN),
    ]
    # Same staged rows again: nothing changes; an older or equal u changes nothing either.
    assert versions(merge(d2, staged2)) == versions(d2)
    older = frame(spark, STAGED, [(1, "stale", ts("2026-01-15"))])
    assert versions(merge(d2, older)) == versions(d2)
    # Unchanged attributes with a later u still open a version; absent keys stay open.
    later = frame(spark, STAGED, [(1, "a2", ts("2026-03-01"))])
    d3 = merge(d2, later)
    assert (1, "a2", ts("2026-03-01"), OPEN) in versions(d3)
    assert (3, "c", ts("2026-02-01"), OPEN) in versions(d3)
    assert current_versions(d3).count() == 3


def test_gold_stamp_only_on_new_versions(spark):
    d1 = merge(None, frame(spark, STAGED, [(1, "a", ts("2026-01-01"))]), "2026-01-05 00:00:00")
    d2 = merge(d1, frame(spark, STAGED, [(1, "b", ts("2026-02-01"))]), "2026-02-05 00:00:00")
    stamps = sorted((r.attr, r.gold_at) for r in d2.collect())
    assert stamps == [("a", ts("2026-01-05")), ("b", ts("2026-02-05"))]


def test_repeated_merges_equal_backfill(spark):
    rng = random.Random(7)
    runs = []
    for run in range(1, 5):
        rows = []
        for key in range(1, 40):
            if rng.random() < 0.6:
                day = rng.choice([None] + list(range(1, 28)))
                u = None if day is None else ts(f"2026-{run:02d}-{day:02d}")
                rows.append((key, f"k{key}r{run}", u))
        runs.append(rows)
    dim = None
    state: dict[int, tuple] = {}
    all_versions = []
    for run, rows in enumerate(runs, start=1):
        for r in rows:
            state[r[0]] = r
            all_versions.append((r[0], r[1], r[2], run))
        staged = frame(spark, STAGED, list(state.values()))
        dim = merge(dim, staged)
    # Staged rows that were carried over unchanged never open a version, so the accepted
    # versions are exactly the rows each run wrote.
    hist = scd2_backfill(
        frame(spark, "id bigint, attr string, u timestamp_ntz, run int", all_versions), "id", "u", "run"
    )
    assert versions(dim) == versions(hist)


def test_merge_plans_agree(spark):
    from dimflow.operators.scd import scd2_merge_by_window

    rng = random.Random(11)
    dim_rows = []
    for key in range(60):
        n = rng.choice([0, 1, 1, 2, 3])
        start = 1
        for v in range(n):
            end = start + rng.randint(1, 5)
            closed = v < n - 1 or rng.random() < 0.2
            frm = None if rng.random() < 0.05 else ts(f"2026-01-{start:02d}")
            dim_rows.append((key, f"k{key}v{v}", frm, ts(f"2026-01-{end:02d}") if closed else OPEN, None))
            start = end
        if rng.random() < 0.1:
            dim_rows.append((key, f"k{key}extra", ts("2026-01-20"), OPEN, None))
    dim = frame(spark, "id bigint, attr string, valid_from timestamp_ntz, valid_to timestamp_ntz, gold_at timestamp_ntz", dim_rows)
    staged_rows = []
    for key in range(0, 70, 2):
        day = rng.choice([None, 5, 10, 15, 25, 28])
        staged_rows.append((key, f"s{key}", None if day is None else ts(f"2026-01-{day:02d}")))
    staged = frame(spark, STAGED, staged_rows)
    stamp = {"gold_at": ts_lit("2026-02-01 00:00:00")}
    a = scd2_merge(dim, staged, "id", "u", stamp)
    b = scd2_merge_by_window(dim, staged, "id", "u", stamp)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
