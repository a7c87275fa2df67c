"""Point-in-time lookups, unknown members, salting and the wide-table join (made-up rows)."""

from __future__ import annotations


from dimflow.operators.joins import hot_keys, point_in_time_join, unknown_member
from rows import frame, ts

DIM = "id bigint, sk string, valid_from timestamp_ntz, valid_to timestamp_ntz"
FACT = "line bigint, id bigint, at timestamp_ntz"
OPEN = ts("9999-12-31")


def lookup(facts, dim, hot=None, rows_per_bucket=1_000_000):
    out = point_in_time_join(
        facts, dim, "id", "id", "at", {"sk": "sk"}, salt_by=["line"], hot=hot, rows_per_bucket=rows_per_bucket
    )
    return sorted((r.line, r.sk) for r in unknown_member(out, ["sk"]).collect())


def test_boundaries_take_newer_version(spark):
    dim = frame(spark, DIM, [(1, "v1", ts("2026-01-01"), ts("2026-03-01")), (1, "v2", ts("2026-03-01"), OPEN)])
    facts = frame(
        spark,
        FACT,
        [(1, 1, ts("2025-12-31")), (2, 1, ts("2026-01-01")), (3, 1, ts("2026-03-01")), (4, 1, None), (5, None, ts("2026-02-01"))],
    )
    assert lookup(facts, dim) == [(1, "UNKNOWN"), (2, "v1"), (3, "v2"), (4, "UNKNOWN"), (5, "UNKNOWN")]


def test_overlapping_versions_duplicate_facts(spark):
    dim = frame(spark, DIM, [(1, "v1", ts("2026-01-01"), ts("2026-03-05")), (1, "v2", ts("2026-03-01"), OPEN)])
    facts = frame(spark, FACT, [(1, 1, ts("2026-03-02"))])
    assert lookup(facts, dim) == [(1, "v1"), (1, "v2")]


def test_salted_lookup_equals_plain_lookup(spark):
    dim_rows = [(k, f"{k}-a", ts("2026-01-01"), ts("2026-02-01")) for k in range(20)]
    dim_rows += [(k, f"{k}-b", ts("2026-02-01"), OPEN) for k in range(20)]
    dim = frame(spark, DIM, dim_rows)
    fact_rows = []
    for line in range(3000):
        key = 0 if line % 3 == 0 else line % 20
        fact_rows.append((line, key, ts(f"2026-0{1 + line % 2}-15")))
    fact_rows.append((9999, 0, None))
    facts = frame(spark, FACT, fact_rows)
    hot = hot_keys(facts, "id", 0.2)
    assert [(r.id, r.hot_rows) for r in hot.collect()] == [(0, 1101)]
    # About 100 rows per sub-key: the hot key's 1,101 lines spread over 12 sub-keys.
    assert lookup(facts, dim, hot, rows_per_bucket=100) == lookup(facts, dim)
    assert lookup(facts, dim, hot) == lookup(facts, dim)


def test_salted_join_chain_equals_plain_chain(spark):
    from dimflow.operators.joins import JoinStep, denormalize

    orders = frame(spark, "order_id bigint, customer_id bigint", [(o, None if o % 17 == 0 else (0 if o % 2 else o % 9)) for o in range(400)])
    customers = frame(spark, "customer_id bigint, city string", [(c, f"city{c}") for c in range(0, 9)] + [(0, "second row for 0")])
    hot = hot_keys(orders, "customer_id", 0.2)
    assert [r.customer_id for r in hot.collect()] == [0]

    def chain(h):
        step = JoinStep(customers, [("customer_id", "customer_id")], {"city": "city"}, hot=h, salt_by=("order_id",), rows_per_bucket=20)
        return sorted(map(tuple, denormalize(orders, [step]).collect()), key=repr)

    assert chain(hot) == chain(None)
    # Orders of customer 0 match both of its rows; every order appears at least once.
    zero_orders = sum(1 for o in range(400) if o % 17 != 0 and (0 if o % 2 else o % 9) == 0)
    assert len(chain(hot)) == 400 + zero_orders


def test_hot_null_keys_are_spread_and_still_unmatched(spark):
    dim = frame(spark, DIM, [(1, "v1", ts("2026-01-01"), OPEN)])
    fact_rows = [(line, None if line % 3 == 0 else 1, ts("2026-02-01")) for line in range(900)]
    facts = frame(spark, FACT, fact_rows)
    hot = hot_keys(facts, "id", 0.2)
    assert sorted((r.id is None, r.hot_rows) for r in hot.collect()) == [(False, 600), (True, 300)]
    assert lookup(facts, dim, hot, rows_per_bucket=50) == lookup(facts, dim)


def test_order_lines_equal_a_left_join(spark):
    from dimflow.plans.models import order_lines

    orders = frame(spark, "order_id bigint, store string", [(1, "a"), (2, "b"), (3, "c"), (None, "d"), (None, "e")])
    items = frame(spark, "order_item_id bigint, order_id bigint", [(10, 1), (11, 1), (12, 3), (13, None), (14, 9)])
    expected = [(1, "a", 10), (1, "a", 11), (2, "b", None), (3, "c", 12), (None, "d", None), (None, "e", None)]
    for ids in (None, orders):
        lines = order_lines(orders, items, {"order_item_id": "order_item_id"}, ids)
        assert sorted(map(tuple, lines.collect()), key=lambda row: (row[1], str(row))) == expected
