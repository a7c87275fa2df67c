"""Jobs without an exact SQL statement: approximate statistics within their bounds, the
unordered preview, compaction and file layout (checked against exact or brute-force
answers on the regular and the odd tables)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from dimflow.plans import jobs, reports

FOLDERS = ["sf001", "odd"]


@pytest.fixture(params=FOLDERS)
def bronze(request):
    return request.getfixturevalue(request.param)


def test_approx_grain_profile_within_five_percent(spark, bronze):
    wide = jobs.order_wide_table(spark, bronze)
    got = jobs.approx_grain_profile(spark, bronze).first()
    assert got.total_rows == wide.count()
    for col, est in (
        ("order_item_id", got.approx_items),
        ("order_id", got.approx_orders),
        ("customer_id", got.approx_customers),
        ("product_id", got.approx_products),
    ):
        exact = wide.select(col).where(F.col(col).isNotNull()).distinct().count()
        assert abs(est - exact) <= 0.05 * exact, col


def test_approx_distinct_customers_within_five_percent(spark, bronze):
    got = {(r.store_id, r.month): r for r in jobs.approx_distinct_customers(spark, bronze).collect()}
    orders = jobs.silver_orders(spark, bronze)
    exact = orders.groupBy("store_id", F.trunc(F.to_date("order_timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers")
    )
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g = got[(r.store_id, r.month)]
        assert g.orders == r.orders
        assert abs(g.approx_customers - r.customers) <= 0.05 * r.customers


def test_quantiles_are_values_near_the_exact_ranks(spark, bronze):
    got = {r.store_id: r for r in jobs.approx_order_value_quantiles(spark, bronze).collect()}
    orders = jobs.silver_orders(spark, bronze).where(F.col("total_amount").isNotNull())
    per_store = orders.groupBy("store_id").agg(F.sort_array(F.collect_list(F.col("total_amount").cast("double"))).alias("v"))
    for r in per_store.collect():
        values = r.v
        n = len(values)
        g = got[r.store_id]
        assert g.orders == n
        tol = max(1, math.floor(0.01 * n))
        for q, est in ((0.5, g.median), (0.9, g.p90)):
            assert est in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(abs(rank - target) <= tol for rank in ranks), (r.store_id, q)


def test_heavy_hitters_meet_the_bounds(spark, bronze):
    items = jobs.silver_order_items(spark, bronze).where(F.col("product_id").isNotNull())
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in jobs.heavy_hitter_products(spark, bronze).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_preview_is_a_sub_multiset_of_the_projection(spark, bronze):
    preview = jobs.sales_preview(spark, bronze)
    projection = jobs.sales_projection(spark, bronze)
    assert preview.count() == min(1000, projection.count())
    assert preview.exceptAll(projection).count() == 0


def test_compact_writes_sorted_non_overlapping_files(spark, sf001):
    df = jobs.compact(spark, sf001)
    files = (
        df.select(F.col("_metadata.file_path").alias("f"), "order_timestamp")
        .groupBy("f")
        .agg(F.min("order_timestamp").alias("lo"), F.max("order_timestamp").alias("hi"), F.count_if(F.col("order_timestamp").isNull()).alias("nulls"))
        .orderBy(F.col("lo").asc_nulls_first())
        .collect()
    )
    assert 1 <= len(files) <= 8
    for a, b in zip(files, files[1:]):
        assert a.hi is None or b.lo is None or a.hi <= b.lo
    wide = jobs.order_wide_table(spark, sf001).select(*df.columns)
    assert df.exceptAll(wide).count() == 0 and wide.exceptAll(df).count() == 0
    # Rows inside each file come back in order-time order.
    one = df.where(F.col("_metadata.file_path") == files[0].f).select("order_timestamp").collect()
    stamps = [r[0] for r in one]
    non_null = [s for s in stamps if s is not None]
    assert non_null == sorted(non_null)


def test_file_layout_counts_every_row(spark, sf001):
    layout = jobs.file_layout(spark, sf001).first()
    assert layout.total_rows == jobs.order_wide_table(spark, sf001).count()
    assert layout.files >= 1 and layout.total_bytes > 0
    assert layout.small_files <= layout.files


def test_sales_cube_spreads_the_lines_of_a_hot_product(spark):
    """Product 7 is on every line but one; the last line has no known version of anything."""
    lines = [(i, i, "c1", "p7", "s1", 7, 1, 1, 2, 10) for i in range(40)]
    lines += [(40, 40, "c2", "p8", "s1", 8, 2, 1, 1, 5), (41, 41, "UNKNOWN", "UNKNOWN", "UNKNOWN", 7, None, 1, 1, 3)]
    fact = spark.createDataFrame(
        lines,
        "order_item_id bigint, order_id bigint, customer_sk string, product_sk string, store_sk string, "
        "product_id bigint, customer_id bigint, store_id bigint, quantity int, line_amount int",
    )
    dims = {
        "customers": spark.createDataFrame([(1, "c1", " Italy"), (2, "c2", "ITALY")], "customer_id bigint, customer_sk string, customer_country string"),
        "products": spark.createDataFrame([(7, "p7", "bags"), (7, "p7old", "other"), (8, "p8", None)], "product_id bigint, product_sk string, category string"),
        "stores": spark.createDataFrame([(1, "s1", "Rome")], "store_id bigint, store_sk string, store_province string"),
    }
    hot = {"product_id": spark.createDataFrame([(7, 41)], "product_id bigint, hot_rows bigint")}
    cube = reports.sales_cube(fact, dims, hot, rows_per_bucket=10)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert got[("", None, None, None)] == (42, 2, 82, 408)
    assert {k[2]: v for k, v in got.items() if k[0] == "category"} == {"bags": (40, 1, 80, 400), None: (1, 1, 1, 5), "unknown": (1, 0, 1, 3)}
    assert {k[1]: v for k, v in got.items() if k[0] == "customer_country"} == {"italy": (41, 2, 81, 405), "unknown": (1, 0, 1, 3)}
    # The product's lines are joined in five parts.
    joins = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert any("_key" in line and "_salt" in line for line in joins)
