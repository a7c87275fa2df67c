"""Plan shape: projections and filters reach the Parquet scan, lookups never use nested
loops or cartesian products, latest-row-per-key is a combinable aggregate."""

from __future__ import annotations

import contextlib
import io

from dimflow.plans import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_sales_since_prunes_columns_and_pushes_the_date(spark, sf001):
    text = plan(jobs.sales_since(spark, sf001))
    assert "GreaterThanOrEqual(order_timestamp" in text
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "customer_first_name" not in scan and "order_timestamp" in scan


def test_sales_between_is_half_open_at_the_scan(spark, sf001):
    text = plan(jobs.sales_between(spark, sf001))
    assert "GreaterThanOrEqual(order_timestamp" in text and "LessThan(order_timestamp" in text


def test_lookups_never_use_nested_loops(spark, sf001):
    for job in (jobs.fact_orders, jobs.sales_by_city_as_of_order, jobs.gold_fact_tests, jobs.basket_pair_counts):
        wh_df = job(spark, sf001)
        text = plan(wh_df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text, job.__name__


def test_fact_build_salts_hot_keys(spark, sf001):
    from dimflow.plans.models import fact_orders
    from dimflow.plans.warehouse import retail_warehouse

    wh = retail_warehouse(spark, sf001)
    d = wh.dims()
    text = plan(fact_orders(wh.wide(), d["customers"], d["products"], d["stores"]))
    assert "xxhash64" in text and "Generate" in text


def test_change_log_winner_is_an_aggregate_not_a_window(spark, sf001):
    text = plan(jobs.cdc_apply(spark, sf001))
    assert "Window" not in text
    assert "partial_max" in text


def test_silver_watermark_reaches_the_scan(spark, sf001):
    from dimflow.plans.models import silver_run
    from dimflow.plans.schema import ORDERS
    from dimflow.plans.warehouse import retail_warehouse

    wh = retail_warehouse(spark, sf001)
    text = plan(silver_run(wh.delivery(ORDERS, wh.run(3)), wh.silver("orders", 2), ORDERS, "2026-09-07 00:00:00"))
    assert "GreaterThan(updated_timestamp,ScalarSubquery" in text


def test_join_strategies_pick_their_plans(spark, sf001):
    assert "BroadcastHashJoin" in plan(jobs.customer_join_broadcast(spark, sf001))
    assert "SortMergeJoin" in plan(jobs.customer_join_merge(spark, sf001))


def test_store_transfers_read_five_history_columns_and_shuffle_once(spark, sf001):
    text = plan(jobs.store_transfer_history(spark, sf001))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans == [
        "ReadSchema: struct<employee_id:bigint,employee_sk:string,store_id:bigint,"
        "valid_from:timestamp_ntz,valid_to:timestamp_ntz>"
    ]
    exchanges = [line for line in text.splitlines() if line.startswith("(") and ") Exchange" in line]
    assert len(exchanges) == 1 and "hashpartitioning(employee_id" in text


def test_fact_reads_the_wide_table_once(spark, sf001):
    from dimflow.plans.models import fact_orders
    from dimflow.plans.warehouse import retail_warehouse

    wh = retail_warehouse(spark, sf001)
    d = wh.dims()
    fact = fact_orders(wh.wide(), d["customers"], d["products"], d["stores"], wh.lookup_hot_keys())
    for df in (fact, jobs.sales_by_city_as_of_order(spark, sf001), jobs.category_sales_as_of_order(spark, sf001)):
        assert sum("Location" in line and "/wide/run-" in line for line in plan(df).splitlines()) == 1


def test_orders_take_their_attributes_before_they_meet_their_lines(spark, sf001):
    from dimflow.plans.models import WIDE_ENTITIES, order_wide_table
    from dimflow.plans.warehouse import retail_warehouse

    silvers = retail_warehouse(spark, sf001).silvers()
    text = plan(order_wide_table(*[silvers[e.name] for e in WIDE_ENTITIES], "2026-09-07 00:00:00"))
    # Nodes are listed from the scans up, so the last join is the one that runs last.
    keys = [line for line in text.splitlines() if line.startswith("Left keys")]
    assert "order_id#" in keys[-1] and "customer_id#" not in keys[-1]
