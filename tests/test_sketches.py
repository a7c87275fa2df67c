"""Estimates from merged sketches against exact counts."""

from __future__ import annotations

import pytest

from dimflow.operators.sketches import estimates, merge_sketches, sketch
from dimflow.plans import jobs
from dimflow.plans.schema import BY_TABLE
from dimflow.plans.warehouse import retail_warehouse
from rows import frame


def test_merged_sketches_count_a_shared_value_once(spark):
    rows = [(load, value, None) for load in range(4) for value in range(load * 5_000, load * 5_000 + 10_000)]
    stored = sketch(frame(spark, "load int, value bigint, nothing bigint", rows), ["value", "nothing"], ["load"])
    found = estimates(merge_sketches(stored, ["value", "nothing"]), ["value", "nothing"]).first()
    assert (found.rows, found.nothing) == (40_000, 0)
    assert abs(found.value - 25_000) <= 0.05 * 25_000


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spans_of_runs(spark, request, folder):
    bronze = request.getfixturevalue(folder)
    found = jobs.distinct_ids_by_span(spark, bronze).collect()
    wh = retail_warehouse(spark, bronze)
    assert len(found) == 6 * sum(len(e.ids) for e in BY_TABLE.values())
    for r in (r for r in found if r.table_name in ("shop_orders", "shop_customers")):
        model = BY_TABLE[r.table_name].name
        written = [row for run in range(r.first_run, r.last_run + 1) for row in wh.changes(model, run).select(r.id_column).collect()]
        exact = len({row[0] for row in written} - {None})
        assert r.rows_written == len(written)
        assert abs(r.approx_ids - exact) <= 0.05 * exact, r


def test_estimates_read_no_rows_of_the_tables(spark, sf001):
    wh = retail_warehouse(spark, sf001)
    files = jobs.distinct_ids_by_span(spark, sf001).inputFiles()
    assert files and all(f"{wh.root}/sketches/" in f for f in files)
