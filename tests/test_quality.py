"""Data tests on hand-sized tables, including the cases that make each one fire (made-up
rows)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from dimflow.operators.quality import (
    check_any_null,
    check_grain,
    check_no_overlap,
    check_one_current,
    check_relationships,
    check_totals,
    check_unique,
)
from dimflow.plans.reports import order_total_reconciliation
from rows import frame, ts

OPEN = ts("9999-12-31")
WIDE = "order_id bigint, order_item_id bigint, total_amount decimal(12,2), line_amount decimal(12,2)"


def test_itemless_orders(spark):
    wide = frame(spark, WIDE, [(1, None, Decimal("5.00"), None), (2, None, Decimal("6.00"), None)])
    assert check_any_null(wide, ["order_id", "order_item_id"]).count() == 2
    assert check_grain(wide, ["order_id", "order_item_id"]).count() == 0
    assert check_totals(wide, "order_id", "total_amount", "line_amount").count() == 0
    fact_grain = check_grain(wide.select("order_item_id"), ["order_item_id"]).collect()
    assert [(r.order_item_id, r.row_count) for r in fact_grain] == [(None, 2)]


def test_reconciliation_reports_both_sides(spark):
    wide = frame(spark, WIDE, [(1, 10, Decimal("10.00"), Decimal("4.00")), (1, 11, Decimal("10.00"), Decimal("5.99"))])
    got = order_total_reconciliation(wide).collect()
    assert [(r.order_id, r.total_amount, r.line_sum) for r in got] == [(1, Decimal("10.00"), Decimal("9.99"))]


def test_unique_and_relationships(spark):
    child = frame(spark, "id bigint, parent bigint", [(1, 10), (1, 11), (2, None), (3, 99)])
    parent = frame(spark, "pid bigint", [(10,), (11,)])
    assert [(r.id, r.row_count) for r in check_unique(child, "id").collect()] == [(1, 2)]
    assert [r.id for r in check_relationships(child, "parent", parent, "pid").collect()] == [3]


DIM = "id string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def test_one_current_default_and_strict(spark):
    dim = frame(
        spark,
        DIM,
        [("A", ts("2026-01-01"), OPEN), ("A", ts("2026-02-01"), OPEN), ("B", ts("2026-01-01"), ts("2026-02-01"))],
    )
    assert [r.id for r in check_one_current(dim, "id").collect()] == ["A"]
    assert sorted(r.id for r in check_one_current(dim, "id", strict=True).collect()) == ["A", "B"]


def test_overlap_touching_and_gaps(spark):
    dim = frame(
        spark,
        DIM,
        [
            ("A", ts("2026-01-01"), ts("2026-03-05")),
            ("A", ts("2026-03-01"), OPEN),
            ("B", ts("2026-01-01"), ts("2026-02-01")),
            ("B", ts("2026-02-01"), ts("2026-02-10")),
            ("B", ts("2026-03-01"), OPEN),
        ],
    )
    got = check_no_overlap(dim, "id").collect()
    assert [(r.id, r.valid_from) for r in got] == [("A", ts("2026-01-01"))]


def test_quality_report_verdicts(spark):
    from dimflow.operators.quality import Check, quality_report

    rows = frame(spark, "id bigint", [(1,), (1,), (None,)])
    report = quality_report(
        [
            Check("ids_not_null", check_any_null(rows, ["id"])),
            Check("ids_unique", check_unique(rows, "id"), severity="warn"),
            Check("grain_ok", check_grain(rows.where("id is null"), ["id"])),
        ]
    )
    got = sorted((r.test, r.violations, r.status) for r in report.collect())
    assert got == [("grain_ok", 0, "pass"), ("ids_not_null", 1, "fail"), ("ids_unique", 1, "warn")]


def test_wrong_surrogate_keys_are_one_violation_each(spark, tiny):
    from dimflow.plans.suites import gold_fact_suite
    from dimflow.plans.warehouse import retail_warehouse

    wh = retail_warehouse(spark, tiny)
    fact = wh.fact()
    once = fact.where("order_item_id is not null").groupBy("order_item_id").count().where("count = 1")
    wrong = [r[0] for r in once.orderBy("order_item_id").select("order_item_id").limit(3).collect()]
    for item, sk in zip(wrong, ("customer_sk", "product_sk", "store_sk")):
        fact = fact.withColumn(sk, F.when(F.col("order_item_id") == item, "of another row").otherwise(F.col(sk)))
    before = {r.test: r.violations for r in gold_fact_suite(wh.fact(), wh.wide(), wh.dims()).collect()}
    after = {r.test: r.violations for r in gold_fact_suite(fact, wh.wide(), wh.dims()).collect()}
    for test in ("customer_temporal", "product_temporal", "store_temporal"):
        assert (before[test], after[test]) == (0, 1)
