"""Runnable jobs: each takes a session and the folder holding the bronze tables and returns
the job's result as a DataFrame.

Jobs on the warehouse share its written tables (see
:func:`dimflow.plans.warehouse.retail_warehouse`): the first job that needs a state has it written
under the session's checkpoint folder, with the states it comes from, and all later ones read it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.functions.keys import row_hash
from dimflow.functions.time import ts_lit
from dimflow.operators.cdc import cdc_apply as apply_log, change_history, table_as_of as log_as_of
from dimflow.operators.cdc import table_from_snapshots, write_snapshots
from dimflow.operators.history import compact as compact_table, file_layout as layout_of, schema_merge
from dimflow.plans import loads, repair, reports, upkeep
from dimflow.plans.models import LOOKED_UP, silver_full_refresh
from dimflow.plans.schema import CUSTOMERS, EMPLOYEES, ENTITIES, LANDING, SCHEDULE, TEXT_LIMITS, source_ddl
from dimflow.plans.suites import (
    gold_dimension_suite,
    gold_fact_suite,
    silver_business_suite,
    silver_technical_suite,
)
from dimflow.plans.warehouse import Warehouse, delivery_schedule, retail_warehouse
from dimflow.session import new_work_dir
from dimflow.sources.audit import constraint_violations, redelivered_rows as copies_of, source_freshness as freshness
from dimflow.sources.audit import union_all
from dimflow.sources.files import csv_load, load_row_counts, table_scan, table_write
from dimflow.sources.jdbc import jdbc_read, jdbc_write, key_bounds

#: Parameters of the standard reports.
SALES_START = "2026-06-01 00:00:00"
SALES_END = "2026-07-01 00:00:00"
HEADCOUNT_AT = "2026-06-30 00:00:00"
CUSTOMERS_AT = "2026-03-01 00:00:00"
CHANGE_LOG_AT = "2026-01-01 00:00:00"
FRESHNESS_NOW = "2026-09-07 00:00:00"
COMPACT_FILES = 8
WITHDRAWN_RUN = 2
LATE_CUSTOMERS = {"customers": "shop_customers_late"}

CDC_IMAGE = ("first_name", "last_name", "email", "phone", "city", "province", "country", "is_active")


def _wh(spark: SparkSession, bronze_dir: str):
    return retail_warehouse(spark, bronze_dir)


def _bronze(spark: SparkSession, bronze_dir: str, table: str) -> DataFrame:
    return table_scan(spark, os.path.join(bronze_dir, f"{table}.parquet"))


# ----------------------------------------------------------------------------- silver


def _silver(name: str):
    def job(spark: SparkSession, bronze_dir: str) -> DataFrame:
        return _wh(spark, bronze_dir).silver(name)

    job.__name__ = f"silver_{name}"
    job.__doc__ = f"Silver {name} after the last incremental run (watermark-filtered upsert)."
    return job


silver_customers = _silver("customers")
silver_employees = _silver("employees")
silver_products = _silver("products")
silver_stores = _silver("stores")
silver_orders = _silver("orders")
silver_order_items = _silver("order_items")


def silver_customers_full_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Silver customers rebuilt from every delivery at once with first-load rules; written
    over a fresh location and read back."""
    out = os.path.join(new_work_dir(spark, "full-refresh"), "customers")
    table_write(silver_full_refresh(_bronze(spark, bronze_dir, CUSTOMERS.table), CUSTOMERS, SCHEDULE[-1].run_ts), out)
    return table_scan(spark, out)


def silver_employees_full_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Silver employees rebuilt from every delivery at once with first-load rules; written
    over a fresh location and read back.  Compared with the incremental load, the rebuild
    keeps only each employee's latest row, so title changes between runs leave no trace."""
    out = os.path.join(new_work_dir(spark, "full-refresh"), "employees")
    table_write(silver_full_refresh(_bronze(spark, bronze_dir, EMPLOYEES.table), EMPLOYEES, SCHEDULE[-1].run_ts), out)
    return table_scan(spark, out)


def rebuild_hidden_title_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Employees with job-title changes in their history that the full rebuild collapses."""
    return reports.hidden_title_changes(
        _wh(spark, bronze_dir).dim("employees"), silver_employees_full_refresh(spark, bronze_dir)
    )


def high_watermark(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The watermark each incremental run compared against, per table and run."""
    return loads.high_watermarks(_wh(spark, bronze_dir))


def incremental_intake(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows read, admitted, late and null-timed per table and run, and keys written."""
    return loads.incremental_intake(_wh(spark, bronze_dir))


def silver_change_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows inserted, updated and deleted per silver table and run."""
    return loads.silver_change_history(_wh(spark, bronze_dir))


def silver_technical_tests(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The 25 column tests on the silver tables after the last run."""
    return silver_technical_suite(_wh(spark, bronze_dir).silvers())


def orphan_keys(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Foreign-key values without a parent row, per declared relationship."""
    return reports.orphan_keys(_wh(spark, bronze_dir).silvers())


def line_amount_mismatches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Order lines whose amount is not quantity times unit price."""
    return reports.line_amount_mismatches(_wh(spark, bronze_dir).silver("order_items"))


def basket_pair_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return reports.basket_pair_counts(_wh(spark, bronze_dir).silver("order_items"))


def payment_method_mix(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Share of orders per payment method within each store."""
    return reports.payment_method_mix(_wh(spark, bronze_dir).silver("orders"))


def monthly_cohort_retention(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Monthly customer cohorts and how many order again in each later month."""
    return reports.monthly_cohort_retention(_wh(spark, bronze_dir).silver("orders"))


def approx_order_value_quantiles(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order totals per store."""
    return reports.approx_order_value_quantiles(_wh(spark, bronze_dir).silver("orders"))


def heavy_hitter_products(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Products on at least 1% of order lines, with their line counts."""
    return reports.heavy_hitter_products(_wh(spark, bronze_dir).silver("order_items"))


def approx_distinct_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimated distinct customers per store and month."""
    return reports.approx_distinct_customers(_wh(spark, bronze_dir).silver("orders"))


def lost_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Keys whose newest delivered version is missing from silver."""
    return loads.lost_changes(_wh(spark, bronze_dir))


def distinct_ids_by_span(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Estimated different ids that any span of successive runs wrote, from the sketches of each run."""
    return loads.distinct_ids_by_span(_wh(spark, bronze_dir))


def change_feed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Row changes of silver customers between the second and third runs."""
    return loads.customers_change_feed(_wh(spark, bronze_dir), SCHEDULE[1].number, SCHEDULE[2].number)


# ------------------------------------------------------------------------- wide table


def order_wide_table(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The 48-column order-item wide table after the last run."""
    return _wh(spark, bronze_dir).wide()


def silver_business_tests(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Null ids (warn), repeated order / item pairs and unreconciled totals on the wide table."""
    return silver_business_suite(_wh(spark, bronze_dir).wide())


def wide_table_feed(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The inserts, updates and deletes by which each refresh run changed the wide table."""
    return upkeep.wide_table_feed(_wh(spark, bronze_dir), new_work_dir(spark, "wide-feed"))[0]


def _on_wide(fn, doc: str):
    def job(spark: SparkSession, bronze_dir: str) -> DataFrame:
        return fn(_wh(spark, bronze_dir).wide_rows())

    job.__name__ = fn.__name__
    job.__doc__ = doc
    return job


sales_projection = _on_wide(reports.sales_projection, "Seven-column sales projection of every wide row.")
customer_sales = _on_wide(reports.customer_sales, "Wide rows and total sales per customer.")
grain_profile = _on_wide(reports.grain_profile, "Rows, distinct items and distinct orders of the wide table.")
approx_grain_profile = _on_wide(reports.approx_grain_profile, "Row count and estimated distinct ids of the wide table.")
order_total_reconciliation = _on_wide(reports.order_total_reconciliation, "Orders whose total differs from the line sum.")
daily_revenue = _on_wide(reports.daily_revenue, "Orders, lines, units and revenue per order date.")
customer_lifetime_value = _on_wide(reports.customer_lifetime_value, "First / last order, orders, lines and revenue per customer.")
store_monthly_sales = _on_wide(reports.store_monthly_sales, "Orders, lines and revenue per store and month.")
top_products_per_category = _on_wide(reports.top_products_per_category, "Ten best-selling products per category.")


def sales_since(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales projection of rows ordered on or after 2026-06-01."""
    return reports.sales_since(_wh(spark, bronze_dir).wide_between(SALES_START), SALES_START)


def sales_between(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Six-column sales projection of rows ordered in June 2026."""
    return reports.sales_between(_wh(spark, bronze_dir).wide_between(SALES_START, SALES_END), SALES_START, SALES_END)


def sales_preview(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The first 1,000 rows of the sales projection, in no defined order."""
    return reports.sales_preview(_wh(spark, bronze_dir).wide(), 1000)


def wide_customer_join(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Wide rows joined to silver customers, with the customer's city."""
    wh = _wh(spark, bronze_dir)
    return reports.wide_customer_join(wh.wide(), wh.silver("customers"))


def customer_join_broadcast(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The wide-to-customer join with the customer side broadcast after a size check."""
    wh = _wh(spark, bronze_dir)
    return reports.wide_customer_join(wh.wide(), wh.silver("customers"), strategy="broadcast")


def customer_join_merge(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The wide-to-customer join forced to a sort-merge join."""
    wh = _wh(spark, bronze_dir)
    return reports.wide_customer_join(wh.wide(), wh.silver("customers"), strategy="merge")


def file_layout(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """File count, bytes, rows and small files of the written wide table."""
    wh = _wh(spark, bronze_dir)
    return layout_of(spark, wh.location("wide", f"run-{wh.last}"))


COMPACT_COLUMNS = (
    "order_timestamp", "order_id", "order_item_id", "customer_id", "product_id", "store_id", "quantity", "line_amount",
)


def compact(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The wide table rewritten as at most eight files sorted by order time, read back."""
    wh = _wh(spark, bronze_dir)
    out = os.path.join(new_work_dir(spark, "compact"), "wide")
    compact_table(wh.wide(), out, COMPACT_FILES, "order_timestamp")
    return table_scan(spark, out).select(*COMPACT_COLUMNS)


# ------------------------------------------------------------------------- dimensions


def _dim(name: str):
    def job(spark: SparkSession, bronze_dir: str) -> DataFrame:
        return _wh(spark, bronze_dir).dim(name)

    job.__name__ = f"dim_{name}"
    job.__doc__ = f"Type 2 history of {name} after the last snapshot merge."
    return job


dim_customers = _dim("customers")
dim_employees = _dim("employees")
dim_products = _dim("products")
dim_stores = _dim("stores")
dim_orders = _dim("orders")


def customer_history_backfill(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The customer history computed in one pass from every accepted silver version."""
    return loads.customer_history_backfill(_wh(spark, bronze_dir))


def order_item_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Type 2 history of order lines from the versions each silver run wrote."""
    return loads.order_item_history(_wh(spark, bronze_dir))


def current_customers(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current versions of the customer dimension."""
    return reports.current_customers(_wh(spark, bronze_dir).dim("customers"))


def dim_customers_as_of(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Customer versions valid at 2026-03-01."""
    return reports.dim_customers_as_of(_wh(spark, bronze_dir).dim("customers"), CUSTOMERS_AT)


def gold_dimension_tests(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One-current and no-overlap tests of the customer dimension."""
    return gold_dimension_suite(_wh(spark, bronze_dir).dim("customers"))


def dimension_overlaps(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Overlapping versions across the five history dimensions."""
    return reports.dimension_overlaps(_wh(spark, bronze_dir).dims())


def open_version_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Keys with zero or several open versions across the five history dimensions."""
    return reports.open_version_counts(_wh(spark, bronze_dir).dims())


def order_status_transitions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Status changes between consecutive order versions."""
    return reports.order_status_transitions(_wh(spark, bronze_dir).dim("orders"))


def customer_change_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Versions and city / last-name changes per customer."""
    return reports.customer_change_counts(_wh(spark, bronze_dir).dim("customers"))


def store_transfer_history(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Employee moves between stores, from consecutive versions of the employee history."""
    return reports.store_transfers(_wh(spark, bronze_dir).dim("employees"))


def store_headcount_as_of(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Active employees and payroll per store at 2026-06-30."""
    return reports.store_headcount_as_of(_wh(spark, bronze_dir).dim("employees"), HEADCOUNT_AT)


# ------------------------------------------------------------------------------- fact


def fact_orders(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The order-item fact with point-in-time surrogate keys, after the last run."""
    return _wh(spark, bronze_dir).fact()


def fact_orders_as_of_run(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The fact as each refresh run left it, with customer changes from the slower extract."""
    wh = retail_warehouse(spark, bronze_dir, tables=LATE_CUSTOMERS)
    return union_all([wh.fact(r.number).select(F.lit(r.number).alias("run"), "*") for r in wh.schedule])


def fact_upkeep(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The fact after the last run, with customer changes from the slower extract, kept current by
    looking up again only the orders that each run changed."""
    wh = retail_warehouse(spark, bronze_dir, tables=LATE_CUSTOMERS)
    return upkeep.kept_fact(wh, new_work_dir(spark, "fact-upkeep"))


def restated_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """What each later refresh run changed in past months' revenue, with customer changes from
    the slower extract."""
    wh = retail_warehouse(spark, bronze_dir, tables=LATE_CUSTOMERS)
    lines = {r.number: reports.dated_lines(wh.fact(r.number), wh.silver("orders", r.number)) for r in wh.schedule}
    runs = list(lines)
    return union_all(
        [
            reports.restated_sales(lines[before], lines[run]).select(F.lit(run).alias("run"), "*")
            for before, run in zip(runs, runs[1:])
        ]
    )


def history_repair(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Fact lines that point at another version once the changes that the loads lost are back in
    the histories.  The repaired dimensions and fact are written and read back."""
    wh, out = _wh(spark, bronze_dir), new_work_dir(spark, "history-repair")
    dims = {}
    for entity in repair.REPAIRED:
        place = os.path.join(out, "dim", entity.name)
        table_write(repair.repaired_dimension(wh.dim(entity.name), wh.bronze(entity), entity), place)
        dims[entity.name] = table_scan(spark, place)
    table_write(repair.repaired_fact(wh.wide_rows(), dims), os.path.join(out, "fact"))
    return repair.moved_lines(wh.fact(), table_scan(spark, os.path.join(out, "fact")))


def gold_fact_tests(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Fact grain and the three point-in-time consistency tests."""
    wh = _wh(spark, bronze_dir)
    # Written first, as the fact is then built from it and each test reads it again.
    wide = wh.wide()
    return gold_fact_suite(wh.fact(), wide, wh.dims(entities=LOOKED_UP), wh.lookup_hot_keys())


def unknown_member_rate(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Share of fact lines with an unknown customer, product or store per month."""
    wh = _wh(spark, bronze_dir)
    return reports.unknown_member_rate(wh.fact(), wh.wide_rows())


def sales_by_city_as_of_order(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Revenue by the customer's city at order time."""
    wh = _wh(spark, bronze_dir)
    return reports.sales_by_city_as_of_order(wh.wide(), wh.dim("customers"), wh.hot_keys("orders", "customer_id"))


def category_sales_as_of_order(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Revenue and units by the product's category at order time."""
    wh = _wh(spark, bronze_dir)
    return reports.category_sales_as_of_order(wh.wide(), wh.dim("products"), wh.hot_keys("order_items", "product_id"))


def price_at_order_mismatch(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Lines whose unit price differs from the list price at order time."""
    wh = _wh(spark, bronze_dir)
    return reports.price_at_order_mismatch(wh.wide(), wh.dim("products"), wh.hot_keys("order_items", "product_id"))


def price_change_effect(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Lines, units and revenue of a product in the four weeks before and after each price change."""
    wh = _wh(spark, bronze_dir)
    return reports.price_change_effect(wh.wide(), wh.dim("products"), wh.hot_keys("order_items", "product_id"))


def sales_cube(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Sales by customer country, product category and store province, with every subtotal."""
    wh = _wh(spark, bronze_dir)
    hot = {"customer_id": wh.hot_keys("orders", "customer_id"), "product_id": wh.hot_keys("order_items", "product_id")}
    return reports.sales_cube(wh.fact(), wh.dims(entities=LOOKED_UP), hot)


def warehouse_back_out(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The fact after the second delivery proved wrong and was taken out of a loaded warehouse."""
    return Warehouse(spark, bronze_dir, new_work_dir(spark, "back-out")).build().back_out(WITHDRAWN_RUN).fact()


def warehouse_catch_up(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows written and held per run and table when a standing warehouse, loaded with the first
    delivery, takes in every other delivery that the bronze tables hold."""
    root = new_work_dir(spark, "catch-up")
    schedule = delivery_schedule(spark, bronze_dir)
    Warehouse(spark, bronze_dir, root, schedule[:1]).build()
    # Knows the earlier run only by what it left under root.
    return loads.run_log(Warehouse(spark, bronze_dir, root, schedule).build())


def warehouse_refresh(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The gated daily refresh over the schedule: the verdict of every test it ran."""
    wh = retail_warehouse(spark, bronze_dir, checks=True)
    return wh.check_log().select("run", "stage", "test_name", "violations", "status")


# ------------------------------------------------------------------------- change log


def cdc_apply(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Current customer state from the change log."""
    log = _bronze(spark, bronze_dir, "customer_cdc")
    return apply_log(log, "customer_id", "change_seq", "op", CDC_IMAGE, "commit_ts")


def table_as_of(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The customer table as the change log describes it at 2026-01-01."""
    log = _bronze(spark, bronze_dir, "customer_cdc")
    return log_as_of(log, "customer_id", "change_seq", "op", CDC_IMAGE, "commit_ts", ts_lit(CHANGE_LOG_AT), "commit_ts")


def customers_by_quarter(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Customers per country at the end of each quarter of the change log, and how many were gained
    since the quarter before."""
    log = _bronze(spark, bronze_dir, "customer_cdc")
    first, last = log.agg(F.min("commit_ts"), F.max("commit_ts")).first()
    quarters = (first.year * 4 + (first.month - 1) // 3, last.year * 4 + (last.month - 1) // 3) if first else (0, -1)
    # The first moment after each quarter.
    ends = [f"{q // 4:04}-{q % 4 * 3 + 1:02}-01 00:00:00" for q in range(quarters[0] + 1, quarters[1] + 2)]
    image = ("country", "is_active")
    snapshots = write_snapshots(log, "customer_id", "change_seq", "op", image, "commit_ts", ends, new_work_dir(spark, "log-snapshots"))
    states = [
        table_from_snapshots(log, snapshots, "customer_id", "change_seq", "op", image, "commit_ts", end).select(
            ts_lit(end).alias("quarter_end"), "country"
        )
        for end in ends
    ]
    return reports.customers_by_moment(union_all(states) if states else log.select(F.col("commit_ts").alias("quarter_end"), "country"))


def cdc_daily_changes(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Inserts, updates and deletes per commit day from the change log."""
    log = _bronze(spark, bronze_dir, "customer_cdc")
    return change_history(log, "customer_id", "change_seq", "op", F.to_date("commit_ts"), "day")


# ----------------------------------------------------------------------- source audits


def source_constraint_violations(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Bronze rows that break the source DDL (repeated keys per batch, over-long text)."""
    return union_all(
        [
            constraint_violations(_bronze(spark, bronze_dir, e.table), e.table, e.key, TEXT_LIMITS[e.name])
            for e in ENTITIES
        ]
    )


def source_freshness(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Newest load time, age and pass / warn / error per bronze source."""
    tables = {e.table: (_bronze(spark, bronze_dir, e.table), "ingested_at") for e in ENTITIES}
    tables["customer_cdc"] = (_bronze(spark, bronze_dir, "customer_cdc"), "commit_ts")
    return freshness(tables, ts_lit(FRESHNESS_NOW), 12 * 3600, 24 * 3600)


def redelivered_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Exact duplicate deliveries per bronze table and batch, and in the change log."""
    parts = [copies_of(_bronze(spark, bronze_dir, e.table), e.table) for e in ENTITIES]
    parts.append(copies_of(_bronze(spark, bronze_dir, "customer_cdc"), "customer_cdc", batch=None))
    return union_all(parts)


def in_process_database_url() -> str:
    """URL of a fresh in-memory Derby database: it lives inside this JVM only, reachable by
    the job's own tasks (local mode) and by nothing else; no server or port is opened."""
    return f"jdbc:derby:memory:dimflow_{uuid.uuid4().hex[:12]};create=true"


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def relational_round_trip(
    spark: SparkSession, bronze_dir: str, url: str | None = None, driver: str | None = None, partitions: int = 8
) -> DataFrame:
    """Appends the six source tables to a relational database (one commit per table), reads
    each back in ``partitions`` key ranges, and returns one content hash per row read.

    Without ``url`` an in-memory database private to this process is used, which only works
    in local mode; on a cluster pass the URL of a real database."""
    if url is None:
        url, driver = in_process_database_url(), DERBY_DRIVER
    parts = []
    for e in ENTITIES:
        table = e.table.upper()
        jdbc_write(_bronze(spark, bronze_dir, e.table).select(*e.columns), url, table, driver)
        lo, hi = key_bounds(spark, url, table, e.key, driver)
        back = jdbc_read(spark, url, table, e.key, lo, hi + 1, max(partitions, 4), driver)
        typed = back.select(*[F.col(c) for c in e.columns])
        parts.append(
            typed.select(
                F.lit(e.table).alias("table_name"),
                F.col(e.key).cast("bigint").alias("key_value"),
                row_hash(*e.columns).alias("row_hash"),
            )
        )
    return union_all(parts)


# ------------------------------------------------------------------------ initial load


def initial_load_from_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """First full load: reads ``<csv_dir>/<model>.csv`` for the six source entities with
    their declared schemas (header skipped, columns by position), writes each as a typed
    Parquet table under ``out_dir`` and returns the row count per table.  A missing file or a
    value that does not parse fails the load before anything is reported."""
    tables = {}
    for e in ENTITIES:
        typed = csv_load(spark, os.path.join(csv_dir, f"{e.name}.csv"), source_ddl(e))
        location = os.path.join(out_dir, e.name)
        table_write(typed, location)
        tables[e.name] = table_scan(spark, location)
    return load_row_counts(tables)


def schema_merged_customers(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Customer batches stored in folders whose columns differ, read as one table in the
    bronze column order; a column a folder lacks reads as null."""
    return schema_merge(spark, folders, list(CUSTOMERS.columns) + list(LANDING))
