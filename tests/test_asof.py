"""As-of joins in one sorted stream, against a look at every event (made-up rows)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from dimflow.operators.asof import last_event_join, last_version_join
from dimflow.operators.joins import point_in_time_join
from rows import frame, ts

ROWS = "line bigint, id bigint, at timestamp_ntz"
EVENTS = "id bigint, seq bigint, happened timestamp_ntz, city string"
START = dt.datetime(2026, 1, 1)


def made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Rows and events of a few keys; key 0 has most of both, some have no key or time."""
    rng = random.Random(seed)

    def key():
        return rng.choice([0, 0, 0, 0, 1, 2, 3, None])

    def time():
        return None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randrange(500))

    rows = [(line, key(), time()) for line in range(400)]
    # Sequence numbers do not follow the times.
    events = [(key(), seq, time(), rng.choice(["Lima", "Oslo", None])) for seq in rng.sample(range(1000), 300)]
    return rows + rows[:5], events


@pytest.mark.parametrize("slice_rows", [1_000_000, 20, 1])
@pytest.mark.parametrize("rank", ["seq", None])
def test_takes_the_event_that_a_look_at_all_of_them_finds(spark, slice_rows, rank):
    rows, events = made_up(slice_rows)
    joined = last_event_join(
        frame(spark, ROWS, rows), frame(spark, EVENTS, events), "id", "at", "happened",
        {"seq": "last_seq", "city": "city"}, rank, slice_rows,
    )
    expected = []
    for line, key, at in rows:
        before = [e for e in events if key is not None and e[0] == key and at and e[2] and e[2] <= at]
        best = max(before, key=lambda e: e[1] if rank else (e[2], e[1]), default=(None,) * 4)
        expected.append((line, key, at, best[1], best[3]))
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(expected, key=repr)


def test_empty_sides(spark):
    rows, events = made_up(1)
    no_rows, no_events = frame(spark, ROWS, []), frame(spark, EVENTS, [])
    assert last_event_join(no_rows, frame(spark, EVENTS, events), "id", "at", "happened", {"city": "city"}).count() == 0
    alone = last_event_join(frame(spark, ROWS, rows), no_events, "id", "at", "happened", {"city": "city"})
    assert (alone.count(), alone.where("city is not null").count()) == (len(rows), 0)


@pytest.mark.parametrize("slice_rows", [1_000_000, 50])
def test_versions_equal_the_join_on_ranges(spark, slice_rows):
    rows, _ = made_up(3)
    # A gap after each third version, and a last one that stays open.
    starts = [START + dt.timedelta(hours=h) for h in range(5, 480, 6)]
    versions = [
        (key, f"{key}-{i}", start, ts("9999-12-31") if i == len(starts) - 1 else start + dt.timedelta(hours=6 - (i % 3 == 2)))
        for key in range(3)
        for i, start in enumerate(starts)
    ]
    dim = frame(spark, "id bigint, sk string, valid_from timestamp_ntz, valid_to timestamp_ntz", versions)
    facts = frame(spark, ROWS, rows)
    merged = last_version_join(facts, dim, "id", "at", {"sk": "sk"}, slice_rows)
    ranges = point_in_time_join(facts, dim, "id", "id", "at", {"sk": "sk"})
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, ranges.collect()), key=repr)
