"""Reports on the written warehouse tables: sales projections, revenue roll-ups, customer and
product analytics, history questions, point-in-time attribution and approximate statistics.

Every report is a lazy DataFrame over the wide table, silver tables, dimensions or fact.
Aggregations are hash aggregations with map-side partial combine, so a hot key (the guest
account, the bag product, the busiest store) is collapsed per partition before any shuffle;
windows only run over already-aggregated rows or over a key's few history versions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.text import label
from dimflow.functions.time import month_start, ts_lit
from dimflow.operators.joins import hot_keys, salt_hot_keys
from dimflow.operators.quality import check_one_current, check_no_overlap, orphan_values
from dimflow.operators.scd import VALID_FROM, VALID_TO, as_of, current_versions
from dimflow.plans.models import HOT_KEY_FRACTION, lookup_at_order_time
from dimflow.plans.schema import BY_NAME, CUSTOMERS, PRODUCTS, RELATIONSHIPS

SALES_COLUMNS = ("order_item_id", "order_id", "customer_id", "product_id", "store_id", "quantity", "line_amount")

# ------------------------------------------------------------------- sales projections


def sales_projection(wide: DataFrame) -> DataFrame:
    """Five ids, quantity and line amount of every wide row (7 of 48 columns are read)."""
    return wide.select(*SALES_COLUMNS)


def sales_since(wide: DataFrame, start: str) -> DataFrame:
    """The sales projection of rows ordered at or after ``start``; the date filter reaches
    the Parquet scan."""
    return wide.where(F.col("order_timestamp") >= ts_lit(start)).select(*SALES_COLUMNS)


def sales_between(wide: DataFrame, start: str, end: str) -> DataFrame:
    """Six-column projection of rows ordered in ``[start, end)`` (half-open, unlike BETWEEN)."""
    ts = F.col("order_timestamp")
    return wide.where((ts >= ts_lit(start)) & (ts < ts_lit(end))).select(*SALES_COLUMNS[1:])


def sales_preview(wide: DataFrame, n: int = 1000, columns=SALES_COLUMNS) -> DataFrame:
    """The first ``n`` rows of a projection, in no defined order (the scan stops early)."""
    return wide.select(*columns).limit(n)


def wide_customer_join(
    wide: DataFrame, customers: DataFrame, strategy: str = "auto", broadcast_max_bytes: int = 256 * 1024 * 1024
) -> DataFrame:
    """Inner join of wide rows to silver customers on customer_id, with the customer's city.

    ``strategy`` picks the physical join, and the result never depends on it:

    * ``auto``: adaptive execution decides from runtime sizes;
    * ``broadcast``: the customer side is broadcast if its two columns take no more than
      ``broadcast_max_bytes`` by their measured lengths; above that the join falls back to a
      sort-merge join;
    * ``merge``: a sort-merge join (both sides shuffled on the key; a hot customer's rows
      are split by adaptive skew handling).
    """
    right = customers.select(F.col("customer_id").alias("_cid"), "city")
    if strategy == "broadcast":
        # A row takes eight bytes for each column and for its nulls, and its text.
        size = right.agg(F.sum(24 + F.coalesce(F.octet_length("city"), F.lit(0)))).first()[0] or 0
        right = F.broadcast(right) if size <= broadcast_max_bytes else right.hint("merge")
    elif strategy == "merge":
        right = right.hint("merge")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    left = wide.select("order_item_id", "order_id", "customer_id", "line_amount")
    out = left.join(right, left["customer_id"] == right["_cid"], "inner")
    return out.select("order_item_id", "order_id", "customer_id", "line_amount", "city")


# --------------------------------------------------------------------------- roll-ups


def customer_sales(wide: DataFrame) -> DataFrame:
    """Per customer (null a group): wide rows and total sales."""
    return wide.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_item_count"),
        F.sum("line_amount").cast("decimal(22,2)").alias("total_sales"),
    )


def grain_profile(wide: DataFrame) -> DataFrame:
    """Total rows, distinct non-null order items and distinct non-null orders."""
    return wide.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("order_item_id").alias("distinct_items"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def approx_distinct(col: str, lg_k: int = 16) -> Column:
    """Estimated number of distinct non-null values of ``col``: a mergeable HLL sketch per
    partition, merged per group.  Small sets are kept as exact coupon lists inside the sketch,
    so small groups are counted exactly; large ones have a relative error near
    ``1.04 / sqrt(2 ** lg_k)`` (0.4% at the default), in at most a few tens of KB per group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_grain_profile(wide: DataFrame) -> DataFrame:
    """Exact row count with sketch estimates of distinct items, orders, customers and
    products; one pass over four columns."""
    return wide.agg(
        F.count(F.lit(1)).alias("total_rows"),
        approx_distinct("order_item_id").alias("approx_items"),
        approx_distinct("order_id").alias("approx_orders"),
        approx_distinct("customer_id").alias("approx_customers"),
        approx_distinct("product_id").alias("approx_products"),
    )


def order_total_reconciliation(wide: DataFrame) -> DataFrame:
    """Orders whose stated total and line sum (each rounded half up to 2 places) differ."""
    sums = wide.groupBy("order_id").agg(
        F.round(F.max("total_amount"), 2).cast("decimal(12,2)").alias("total_amount"),
        F.round(F.sum("line_amount"), 2).cast("decimal(22,2)").alias("line_sum"),
    )
    return sums.where(F.col("total_amount") != F.col("line_sum"))


def _sales_measures() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("orders"),
        F.count("order_item_id").alias("lines"),
    ]


def daily_revenue(wide: DataFrame) -> DataFrame:
    """Per order date: distinct orders, lines, units and revenue (returns count as they are)."""
    return wide.groupBy(F.to_date("order_timestamp").alias("day")).agg(
        *_sales_measures(),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").cast("decimal(22,2)").alias("revenue"),
    )


def store_monthly_sales(wide: DataFrame) -> DataFrame:
    """Per store and calendar month: distinct orders, lines and revenue."""
    return wide.groupBy("store_id", month_start("order_timestamp").alias("month")).agg(
        *_sales_measures(),
        F.sum("line_amount").cast("decimal(22,2)").alias("revenue"),
    )


def customer_lifetime_value(wide: DataFrame) -> DataFrame:
    """Per known customer id: first and last order time, orders, lines and revenue."""
    return (
        wide.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
            *_sales_measures(),
            F.sum("line_amount").cast("decimal(22,2)").alias("revenue"),
        )
    )


def top_products_per_category(wide: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products by revenue in each (normalised) current category.

    Revenue is aggregated per (category, product) first; the ranking window then sees one row
    per product, and Spark applies the ``rank <= n`` limit per partition before the shuffle."""
    rows = wide.where(F.col("order_item_id").isNotNull() & F.col("product_id").isNotNull())
    per_product = rows.groupBy(label("category").alias("category"), "product_id").agg(
        F.coalesce(F.sum("line_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("category", "rank", "product_id", "revenue")


def monthly_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in each later month.

    Orders are first reduced to distinct (customer, month) pairs by a combinable aggregate, so
    a customer with a third of all orders contributes one row per active month."""
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .select("customer_id", month_start("order_timestamp").alias("month"))
        .distinct()
    )
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    offset = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = cohort.groupBy("cohort_month", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size).withColumn(
        "retention", (F.col("active_customers") / F.col("cohort_size")).cast("double")
    )


def basket_pair_counts(items: DataFrame, min_orders: int = 3, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Pairs of distinct products bought together in at least ``min_orders`` orders.

    Baskets are distinct (order, product) rows.  A pair can only reach ``min_orders`` if both
    of its products do, so products below that support are removed first (the Apriori
    property, exact).  The remaining lines are paired within their order (``a < b``), and the
    pair counts are combined map-side before the final shuffle.

    An order holding a large share of all lines would put its whole self-join into one task,
    so such orders are salted: the first product of a pair goes to one of several sub-keys
    (about ``rows_per_bucket`` lines each) by a hash of the product, and the order's lines
    are repeated once per sub-key on the other side.  Each pair still meets exactly once."""
    basket = (
        items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    frequent = (
        basket.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_orders)
        .select("product_id")
    )
    kept = basket.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select(F.col("order_id").alias("_oid"), F.col("product_id").alias("product_b"))
    hot = hot_keys(kept, "order_id", HOT_KEY_FRACTION)
    a, b, same_bucket = salt_hot_keys(a, b, "order_id", "_oid", hot, ["product_a"], rows_per_bucket)
    pairs = a.join(b, (a["order_id"] == b["_oid"]) & same_bucket & (a["product_a"] < b["product_b"]), "inner")
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def payment_method_mix(orders: DataFrame) -> DataFrame:
    """Share of orders per (normalised) payment method within each store."""
    counts = orders.groupBy("store_id", label("payment_method").alias("method")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    total = F.sum("orders").over(Window.partitionBy("store_id"))
    return counts.withColumn("share", (F.col("orders") / total).cast("double"))


def line_amount_mismatches(items: DataFrame) -> DataFrame:
    """Lines whose line amount differs from quantity times unit price (computed exactly)."""
    expected = (F.col("quantity") * F.col("unit_price")).cast("decimal(21,2)")
    return items.where(
        F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & F.col("line_amount").isNotNull()
        & (F.col("line_amount") != expected)
    ).select("order_item_id", "quantity", "unit_price", "line_amount", expected.alias("expected_amount"))


def orphan_keys(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Foreign-key values with no parent row, per declared relationship, with child rows."""
    out = None
    for child, column, parent in RELATIONSHIPS:
        name = f"{child}.{column} -> {parent}"
        part = orphan_values(silver[child], column, silver[parent], BY_NAME[parent].key).select(
            F.lit(name).alias("relationship"), "key_value", "child_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------- history


def _versions_window(key: str):
    return Window.partitionBy(key).orderBy(F.col(VALID_FROM).asc_nulls_first(), F.col(VALID_TO).asc_nulls_first())


def order_status_transitions(dim_orders: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) between consecutive versions of each order."""
    nxt = F.lead(F.struct(F.col("order_status").alias("s"))).over(_versions_window("order_id"))
    pairs = dim_orders.select(F.col("order_status").alias("from_status"), nxt.alias("_next"))
    return (
        pairs.where(F.col("_next").isNotNull())
        .groupBy("from_status", F.col("_next.s").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def customer_change_counts(dim_customers: DataFrame) -> DataFrame:
    """Per customer: versions, and city / last-name changes between consecutive versions."""
    w = _versions_window("customer_id")

    def changed(c: str) -> Column:
        prev = F.lag(F.struct(F.col(c).alias("v"))).over(w)
        return (prev.isNotNull() & ~prev["v"].eqNullSafe(F.col(c))).cast("int")

    marked = dim_customers.select(
        "customer_id",
        changed("customer_city").alias("_city"),
        changed("customer_last_name").alias("_name"),
    )
    return marked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_city").cast("bigint").alias("city_changes"),
        F.sum("_name").cast("bigint").alias("name_changes"),
    )


def store_transfers(dim_employees: DataFrame) -> DataFrame:
    """Employee moves between stores: consecutive versions whose store_id differs.

    A move to or from a missing store counts as a change.  ``transferred_at`` is the
    start of the version at the new store; both versions' surrogate keys are kept so a
    fact line can be traced to the store assignment it used.
    """
    prev = F.lag(F.struct(F.col("store_id").alias("store"), F.col("employee_sk").alias("sk"))).over(
        _versions_window("employee_id")
    )
    marked = dim_employees.select("employee_id", "employee_sk", "store_id", VALID_FROM, prev.alias("_prev"))
    return marked.where(F.col("_prev").isNotNull() & ~F.col("_prev.store").eqNullSafe(F.col("store_id"))).select(
        "employee_id",
        F.col("_prev.store").alias("from_store_id"),
        F.col("store_id").alias("to_store_id"),
        F.col(VALID_FROM).alias("transferred_at"),
        F.col("_prev.sk").alias("from_employee_sk"),
        F.col("employee_sk").alias("to_employee_sk"),
    )


def hidden_title_changes(dim_employees: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Employees whose history records job-title changes that a full rebuild cannot show.

    The rebuild keeps one row per employee, so every title change between runs collapses
    into the latest title.  Per employee: history versions, title changes between
    consecutive versions, and the title the rebuild keeps (null if the rebuild lacks the key).
    """
    prev = F.lag(F.struct(F.col("job_title").alias("t"))).over(_versions_window("employee_id"))
    marked = dim_employees.select(
        "employee_id", (prev.isNotNull() & ~prev["t"].eqNullSafe(F.col("job_title"))).cast("int").alias("_c")
    )
    per_key = (
        marked.groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("history_versions"), F.sum("_c").cast("bigint").alias("title_changes"))
        .where(F.col("title_changes") > 0)
    )
    return per_key.join(
        rebuilt.select("employee_id", F.col("job_title").alias("rebuilt_job_title")), "employee_id", "left"
    )


def store_headcount_as_of(dim_employees: DataFrame, at: str) -> DataFrame:
    """Active employees and payroll per store at ``at`` from the employee history."""
    valid = as_of(dim_employees, ts_lit(at)).where(F.upper(F.trim("employee_is_active")) == "Y")
    return valid.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum("salary").cast("decimal(20,2)").alias("payroll"),
    )


def current_customers(dim_customers: DataFrame) -> DataFrame:
    """The open versions of the customer dimension."""
    return current_versions(dim_customers).select(
        "customer_id", "customer_sk", "customer_city", "customer_province", "customer_country",
        "customer_is_active", VALID_FROM,
    )


def dim_customers_as_of(dim_customers: DataFrame, at: str) -> DataFrame:
    """Customer versions valid at ``at``."""
    return as_of(dim_customers, ts_lit(at)).select(
        "customer_id", "customer_sk", "customer_city", "customer_province", "customer_country", VALID_FROM, VALID_TO
    )


DIMENSION_KEYS = {
    "customers": "customer_id",
    "employees": "employee_id",
    "products": "product_id",
    "stores": "store_id",
    "orders": "order_id",
}


def dimension_overlaps(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Versions overlapping their successor, across all history dimensions."""
    out = None
    for name, key in DIMENSION_KEYS.items():
        part = check_no_overlap(dims[name].select(key, VALID_FROM, VALID_TO), key).select(
            F.lit(name).alias("dimension"),
            F.col(key).cast("bigint").alias("business_key"),
            VALID_FROM,
            VALID_TO,
            "next_valid_from",
        )
        out = part if out is None else out.unionByName(part)
    return out


def open_version_counts(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Keys with zero or several open versions, across all history dimensions."""
    out = None
    for name, key in DIMENSION_KEYS.items():
        part = check_one_current(dims[name].select(key, VALID_TO), key, strict=True).select(
            F.lit(name).alias("dimension"),
            F.col(key).cast("bigint").alias("business_key"),
            "open_versions",
            "total_versions",
        )
        out = part if out is None else out.unionByName(part)
    return out


# -------------------------------------------------------------- point-in-time attribution


def _item_rows(wide: DataFrame, *extra: str) -> DataFrame:
    return wide.where(F.col("order_item_id").isNotNull()).select(
        "order_item_id", "order_id", "order_timestamp", *extra
    )


def sales_by_city_as_of_order(wide: DataFrame, dim_customers: DataFrame, hot: DataFrame) -> DataFrame:
    """Revenue by the customer's city at order time (``UNKNOWN`` when no version matched).
    ``hot`` has the hot customer ids."""
    rows = _item_rows(wide, "customer_id", "line_amount")
    looked = lookup_at_order_time(
        rows, dim_customers, CUSTOMERS, {"customer_city": "_city", "customer_sk": "_matched"}, hot
    )
    city = F.when(F.col("_matched").isNotNull(), F.col("_city")).otherwise(F.lit("UNKNOWN"))
    return looked.groupBy(city.alias("city_at_order")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("line_amount").cast("decimal(22,2)").alias("revenue"),
    )


def _products_at_order(
    wide: DataFrame, dim_products: DataFrame, hot: DataFrame, columns: dict[str, str], *extra: str
) -> DataFrame:
    rows = _item_rows(wide, "product_id", *extra)
    return lookup_at_order_time(rows, dim_products, PRODUCTS, {**columns, "product_sk": "_matched"}, hot)


def category_sales_as_of_order(wide: DataFrame, dim_products: DataFrame, hot: DataFrame) -> DataFrame:
    """Lines, units and revenue by the product's (normalised) category at order time.  ``hot``
    has the hot product ids."""
    looked = _products_at_order(wide, dim_products, hot, {"category": "_category"}, "quantity", "line_amount")
    category = F.when(F.col("_matched").isNotNull(), F.lower(F.trim("_category"))).otherwise(F.lit("unknown"))
    return looked.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_amount").cast("decimal(22,2)").alias("revenue"),
    )


def price_at_order_mismatch(wide: DataFrame, dim_products: DataFrame, hot: DataFrame) -> DataFrame:
    """Lines whose unit price differs from the list price valid at order time.  ``hot`` has the
    hot product ids."""
    looked = _products_at_order(wide, dim_products, hot, {"price": "price_at_order"}, "unit_price")
    return looked.where(
        F.col("unit_price").isNotNull()
        & F.col("price_at_order").isNotNull()
        & (F.col("unit_price") != F.col("price_at_order"))
    ).select("order_item_id", "product_id", "order_timestamp", "unit_price", "price_at_order")


def unknown_member_rate(fact: DataFrame, wide: DataFrame) -> DataFrame:
    """Share of fact lines with an ``UNKNOWN`` customer, product or store key per order month.

    The month comes from the fact line's order; counts are aggregated per month first and
    only then unpivoted to one row per dimension."""
    order_month = wide.groupBy("order_id").agg(F.max(month_start("order_timestamp")).alias("month"))
    joined = fact.join(order_month, "order_id", "left")
    per_month = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("fact_lines"),
        F.count_if(F.col("customer_sk") == "UNKNOWN").alias("customer"),
        F.count_if(F.col("product_sk") == "UNKNOWN").alias("product"),
        F.count_if(F.col("store_sk") == "UNKNOWN").alias("store"),
    )
    long = per_month.unpivot(["month", "fact_lines"], ["customer", "product", "store"], "dimension", "unknown_lines")
    return long.select(
        "month",
        "dimension",
        F.col("fact_lines").cast("bigint"),
        F.col("unknown_lines").cast("bigint"),
        (F.col("unknown_lines") / F.col("fact_lines")).cast("double").alias("unknown_share"),
    )


def price_change_effect(wide: DataFrame, dim_products: DataFrame, hot: DataFrame, days: int = 28) -> DataFrame:
    """Per list-price change: the product's lines, units and revenue in the days before and after.

    Wide rows meet the few changes of their product; ``hot`` has the hot product ids, whose rows
    are spread over tasks.  A row counts for every change that it is near to."""
    before = F.lag("price").over(_versions_window("product_id"))
    changes = (
        dim_products.select("product_id", F.col(VALID_FROM).alias("changed_at"), before.alias("old_price"), F.col("price").alias("new_price"))
        .where(F.col("old_price") != F.col("new_price"))
    )
    rows = wide.select("order_id", "order_item_id", "product_id", "order_timestamp", "quantity", "line_amount")
    marks = changes.select(F.col("product_id").alias("_pid"), "changed_at")
    rows, marks, same_bucket = salt_hot_keys(rows, marks, "product_id", "_pid", hot, ["order_id", "order_item_id"])
    span = F.expr(f"INTERVAL {int(days) * 24} HOURS")
    at, changed = F.col("order_timestamp"), F.col("changed_at")
    near = rows.join(
        marks, (rows["product_id"] == marks["_pid"]) & same_bucket & (changed - span <= at) & (at < changed + span)
    )
    sides = {"before": at < changed, "after": at >= changed}
    totals = near.groupBy("product_id", "changed_at").agg(
        *[F.count_if(side).alias(f"lines_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("quantity"))).alias(f"units_{name}") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col("line_amount"))).alias(f"revenue_{name}") for name, side in sides.items()],
    )
    types = {"lines": "bigint", "units": "bigint", "revenue": "decimal(22,2)"}
    return changes.join(totals, ["product_id", "changed_at"], "left").select(
        "product_id", "changed_at", "old_price", "new_price",
        *[
            F.coalesce(F.col(f"{what}_{name}"), F.lit(0)).cast(kind).alias(f"{what}_{name}")
            for what, kind in types.items()
            for name in sides
        ],
    )


CUBE_COLUMNS = ("customer_country", "category", "store_province")


def sales_cube(
    fact: DataFrame, dims: Mapping[str, DataFrame], hot: Mapping[str, DataFrame], rows_per_bucket: int = 1_000_000
) -> DataFrame:
    """Lines, customers, units and revenue by customer country, product category and store
    province as of the order, for every combination of the three and every subtotal.

    Lines meet the version that they name by its id too: the lines of a hot id (``hot`` has those of
    some id columns) are spread over tasks, and so are the lines without a known version.  Lines are
    then summed per customer within the three attributes, so that the cube repeats those sums eight
    times and not the lines."""
    rows = fact.where(F.col("order_item_id").isNotNull())
    # Stores form a small fixed table.  They come first, as their keys need not be moved after that.
    for name, column in reversed(tuple(zip(("customers", "products", "stores"), CUBE_COLUMNS))):
        key, sk = BY_NAME[name].key, BY_NAME[name].prefix + "sk"
        versions = dims[name].select(F.col(sk).alias("_sk"), F.col(key).alias("_key"), F.lower(F.trim(column)).alias(column))
        same_bucket = F.lit(True)
        if key in hot:
            rows, versions, same_bucket = salt_hot_keys(rows, versions, key, "_key", hot[key], ["order_item_id"], rows_per_bucket)
        named = (rows[key] == versions["_key"]) & (rows[sk] == versions["_sk"]) & same_bucket
        rows = rows.join(versions, named, "left").drop("_key", "_sk", "_salt", "_dsalt").withColumn(
            column, F.when(F.col(sk) == "UNKNOWN", F.lit("unknown")).otherwise(F.col(column))
        )
    sums = rows.groupBy(*CUBE_COLUMNS, "customer_id").agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("quantity").alias("units"), F.sum("line_amount").alias("revenue")
    )
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS]
    return sums.cube(*CUBE_COLUMNS).agg(
        F.concat_ws(",", *names).alias("grouped_by"),
        F.sum("order_lines").alias("order_lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
    ).select("grouped_by", *CUBE_COLUMNS, "order_lines", "customers", "units", "revenue")


def dated_lines(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact lines with the month of their order."""
    months = orders.select("order_id", month_start("order_timestamp").alias("month"))
    return fact.where(F.col("order_item_id").isNotNull()).join(months, "order_id", "left")


def restated_sales(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per month: revenue in the old and the new fact, and the lines that were added, dropped,
    given another amount, or moved to other dimension versions.

    Both sides are :func:`dated_lines`.  A line counts in its month in the new fact; its old
    revenue, and a dropped line, in its month in the old one."""
    keys = ("customer_sk", "product_sk", "store_sk")

    def side(lines: DataFrame, name: str) -> DataFrame:
        return lines.select("order_item_id", F.struct("month", "line_amount", *keys).alias(name))

    pairs = side(old, "old").join(side(new, "new"), "order_item_id", "full")
    was, now = F.col("old").isNotNull(), F.col("new").isNotNull()
    moved = F.struct(*[F.col(f"old.{k}") for k in keys]) != F.struct(*[F.col(f"new.{k}") for k in keys])
    changed = ~F.col("old.line_amount").eqNullSafe(F.col("new.line_amount"))
    zero = F.lit(0).cast("decimal(12,2)")
    counts = {"added_lines": now & ~was, "dropped_lines": was & ~now, "changed_lines": was & now & changed,
              "moved_lines": was & now & moved}

    def entry(name: str, present: Column) -> Column:
        here = [c for c in counts if (c == "dropped_lines") == (name == "old")]
        return F.struct(
            present.alias("present"),
            F.col(f"{name}.month").alias("month"),
            *[(F.coalesce(f"{name}.line_amount", zero) if n == name else zero).alias(f"{n}_revenue") for n in ("old", "new")],
            *[(counts[c].cast("int") if c in here else F.lit(0)).alias(c) for c in counts],
        )

    entries = pairs.select(F.inline(F.array(entry("old", was), entry("new", now)))).where("present")
    return entries.groupBy("month").agg(
        *[F.sum(c).cast("decimal(22,2)").alias(c) for c in ("old_revenue", "new_revenue")],
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
    )


# ---------------------------------------------------------------- approximate statistics


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per store: exact order count and approximate median and 90th percentile of order
    totals (Greenwald-Khanna summaries merged across partitions; rank error 1/accuracy)."""
    rows = orders.where(F.col("total_amount").isNotNull())
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "store_id",
        "orders",
        F.col("_q")[0].cast("double").alias("median"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def heavy_hitter_products(items: DataFrame, support: float = 0.01) -> DataFrame:
    """Products on at least ``support`` of the lines with a product, with their line counts.

    Counting per product is a map-side combined aggregation whose shuffle carries one row per
    product and partition, as small as a sketch's, and it is exact, so every bound of an
    approximate heavy-hitter answer holds with zero error."""
    rows = items.where(F.col("product_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("est_lines"))
        .where(F.col("est_lines") >= total * F.lit(support))
    )


def customers_by_moment(states: DataFrame) -> DataFrame:
    """Per quarter_end and country: customers then, and how many more than at the moment before (all
    of them at a country's first)."""
    counts = states.groupBy("quarter_end", "country").agg(F.count(F.lit(1)).alias("customers"))
    earlier = F.lag("customers", 1, 0).over(Window.partitionBy("country").orderBy("quarter_end"))
    return counts.withColumn("gained", F.col("customers") - earlier)


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Per store and month: exact order count and a sketch estimate of distinct customers
    (0 when there are none)."""
    return orders.groupBy("store_id", month_start("order_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(approx_distinct("customer_id"), F.lit(0.0)).alias("approx_customers"),
    )
