"""The gated daily refresh: a failed test stops the rest of that run, a warning does not,
and the next run starts again with the silver loads (made-up bronze tables)."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from dimflow.plans import jobs
from dimflow.plans.schema import ENTITIES, SCHEDULE, source_ddl
from dimflow.plans.warehouse import Warehouse, WarehouseOnDemand, delivery_schedule, retail_warehouse
from dimflow.session import new_work_dir
from rows import ts

LANDING = ", ingest_batch int, ingested_at timestamp_ntz"


def _write(spark, folder, name, rows):
    entity = next(e for e in ENTITIES if e.name == name)
    spark.createDataFrame(rows, source_ddl(entity) + LANDING).write.parquet(os.path.join(folder, f"{entity.table}.parquet"))


def make_bronze(spark, folder):
    # Made-up retail rows: one customer, store, product, employee and order per batch.
    c, u = ts("2025-01-01"), ts("2025-01-02")
    _write(spark, folder, "customers", [(1, "A", "B", "a@x", "1", "c", "p", "k", c, u, "Y", 1, ts("2026-01-04"))])
    _write(spark, folder, "stores", [(1, "S", "c", "p", "k", c, u, "Y", 1, ts("2026-01-04"))])
    _write(spark, folder, "products", [(1, "P", "cat", "b", Decimal("2.00"), c, u, "Y", 1, ts("2026-01-04"))])
    _write(spark, folder, "employees", [(1, 1, "E", "F", "e@x", "t", Decimal("9.00"), c, u, "Y", 1, ts("2026-01-04"))])
    _write(
        spark,
        folder,
        "orders",
        [
            (1, 1, 1, ts("2025-06-01"), "card", "new", Decimal("4.00"), c, u, "Y", 1, ts("2026-01-04")),
            # Batch 2 brings an order whose customer does not exist: a failed relationship test.
            (2, 99, 1, ts("2026-02-01"), "card", "new", Decimal("4.00"), c, ts("2026-02-01"), "Y", 2, ts("2026-05-03")),
        ],
    )
    _write(
        spark,
        folder,
        "order_items",
        [
            (1, 1, 1, 2, Decimal("2.00"), Decimal("4.00"), c, u, "Y", 1, ts("2026-01-04")),
            (2, 2, 1, 2, Decimal("2.00"), Decimal("4.00"), c, ts("2026-02-01"), "Y", 2, ts("2026-05-03")),
        ],
    )


def test_failed_test_stops_the_run(spark):
    work = new_work_dir(spark, "gated-test")
    bronze = os.path.join(work, "bronze")
    make_bronze(spark, bronze)
    wh = Warehouse(spark, bronze, os.path.join(work, "wh")).build(checks=True)
    log = wh.check_log()
    stages = {(r.run, r.stage) for r in log.select("run", "stage").distinct().collect()}
    assert stages == {
        (1, "silver_technical"),
        (1, "silver_business"),
        (1, "gold_dimension"),
        (1, "gold_fact"),
        (2, "silver_technical"),
        (3, "silver_technical"),
    }
    failed = log.where((F.col("run") == 2) & (F.col("status") == "fail")).collect()
    assert [r.test_name for r in failed] == ["orders.customer_id.relationships"]
    # Run 1 passed everything; its tables were written, run 2 and 3 still wrote silver.
    assert log.where(F.col("run") == 1).where(F.col("status") == "fail").count() == 0
    assert wh.silver("orders", 3).count() == 2
    assert wh.fact(1).count() == 1


def _tables(wh):
    found = {f"fact {n}": wh.fact(n) for n in (1, 2, 3)} | {f"dim {k}": d for k, d in wh.dims(3).items()}
    return {name: sorted(map(str, df.collect())) for name, df in found.items()}


def test_later_processes_continue_and_reruns_change_nothing(spark, tiny):
    work = new_work_dir(spark, "resume-test")
    together = Warehouse(spark, tiny, os.path.join(work, "together")).build()
    apart = os.path.join(work, "apart")
    for number in (1, 2, 3):
        wh = Warehouse(spark, tiny, apart)
        assert sorted(wh.done) == list(range(1, number))
        assert wh.refresh(number) and wh.refresh(number)
    expected = _tables(together)
    assert any("9999" not in row for row in expected["dim customers"])
    assert _tables(wh) == expected
    assert _tables(Warehouse(spark, tiny, apart).build()) == expected


def test_half_written_run_is_done_again(spark):
    work = new_work_dir(spark, "broken-test")
    bronze, root = os.path.join(work, "bronze"), os.path.join(work, "wh")
    make_bronze(spark, bronze)
    broken = Warehouse(spark, bronze, root)
    # Stands for a process that ends after its first stage.
    broken._write(broken.bronze("orders").limit(0), broken._path("silver", "orders", "run-1"))
    wh = Warehouse(spark, bronze, root)
    assert wh.refresh(1) and wh.silver("orders", 1).count() == 1


def test_replaced_bronze_files_are_noticed(spark):
    bronze = os.path.join(new_work_dir(spark, "replaced-test"), "bronze")
    make_bronze(spark, bronze)
    assert retail_warehouse(spark, bronze).silver("stores").count() == 1
    more = spark.read.parquet(os.path.join(bronze, "shop_stores.parquet")).withColumn("store_id", F.lit(2).cast("bigint"))
    more.write.mode("append").parquet(os.path.join(bronze, "shop_stores.parquet"))
    assert retail_warehouse(spark, bronze).silver("stores").count() == 2


def test_reports_write_only_the_states_they_need(spark, tiny):
    root = new_work_dir(spark, "on-demand-test")
    wh = WarehouseOnDemand(spark, tiny, root)
    assert wh.silver("customers").count() > 0
    assert sorted(os.listdir(root)) == ["changes", "silver"] and os.listdir(os.path.join(root, "silver")) == ["customers"]
    assert wh.wide().count() > 0
    assert [name[:6] for name in os.listdir(os.path.join(root, "wide"))] == ["run-3-"]
    assert not os.path.exists(os.path.join(root, "dim")) and not os.path.exists(os.path.join(root, "fact"))


def test_delivery_taken_out_leaves_no_trace(spark, tiny):
    work = new_work_dir(spark, "back-out-test")
    never = Warehouse(spark, tiny, os.path.join(work, "never"), (SCHEDULE[0], SCHEDULE[2])).build()
    root = os.path.join(work, "loaded")
    wh = Warehouse(spark, tiny, root).build()
    wide = sorted(map(str, never.wide().collect()))
    expected = sorted(map(str, never.fact().collect()))
    assert sorted(map(str, wh.fact().collect())) != expected
    for _ in range(2):
        assert sorted(map(str, wh.back_out(2).fact().collect())) == expected
    later = Warehouse(spark, tiny, root).build()
    assert sorted(later.done) == [1, 2, 3] and not later.refresh(2)
    assert sorted(map(str, later.wide().collect())) == wide
    for name, dim in never.dims().items():
        assert sorted(map(str, later.dim(name).collect())) == sorted(map(str, dim.collect()))


def test_deliveries_are_found_in_any_table(spark):
    bronze = os.path.join(new_work_dir(spark, "schedule-test"), "bronze")
    make_bronze(spark, bronze)
    runs = delivery_schedule(spark, bronze)
    assert [(r.number, r.batch, r.run_ts) for r in runs] == [(1, 1, "2026-01-05 00:00:00"), (2, 2, "2026-05-04 00:00:00")]
    log = {(r.run, r.table_name): (r.rows_written, r.rows_after) for r in jobs.warehouse_catch_up(spark, bronze).collect()}
    assert len(log) == 2 * 13
    assert log[1, "silver_orders"] == (1, 1) and log[2, "silver_orders"] == (1, 2)
    assert log[2, "dim_orders"] == (1, 2) and log[2, "dim_customers"] == (0, 1)
    assert log[2, "silver_stores"] == (0, 1) and log[2, "fact_orders"] == (2, 2)


def test_a_report_on_some_columns_needs_no_written_wide_table(spark, tiny):
    root = new_work_dir(spark, "on-demand-test")
    wh = WarehouseOnDemand(spark, tiny, root)
    joined = sorted(map(str, wh.wide_rows().collect()))
    wh.fact()
    assert not os.path.exists(os.path.join(root, "wide"))
    assert joined == sorted(map(str, wh.wide().collect())) == sorted(map(str, wh.wide_rows().collect()))


def test_only_reports_on_a_period_put_the_wide_table_in_order_of_time(spark, tiny):
    root = os.path.join(new_work_dir(spark, "in-time-test"), "wh")
    wh = Warehouse(spark, tiny, root).build()
    assert not [name for name in os.listdir(root) if name.startswith("wide-")]
    for _ in range(2):
        since = wh.wide_between(jobs.SALES_START).where(F.col("order_timestamp") >= jobs.SALES_START)
        assert since.count() == wh.wide().where(F.col("order_timestamp") >= jobs.SALES_START).count() > 0
        # The copy of a state that is given up goes with it.
        wh.back_out(2)
