"""The retail warehouse models, composed from the generic operators.

* silver: one incremental run per entity (watermark filter, latest row per key, upsert);
* wide table: orders left-joined to customers, items, products and stores (48 columns);
* staging: the dimension input of each entity (surrogate key, prefixed columns);
* dimensions: one snapshot merge per run;
* fact: order items with point-in-time surrogate keys.

Each function returns a lazy DataFrame; :mod:`dimflow.plans.warehouse` writes them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.keys import surrogate_key
from dimflow.functions.time import ts_lit
from dimflow.operators.incremental import (
    audit_stamp,
    effective_timestamp,
    incremental_filter,
    latest_per_key,
    newest_first,
    upsert,
)
from dimflow.operators.joins import (
    JoinStep,
    denormalize,
    hot_keys_by_column,
    point_in_time_join,
    unknown_member,
)
from dimflow.operators.scd import scd2_merge
from dimflow.plans.schema import CUSTOMERS, EMPLOYEES, ORDER_ITEMS, ORDERS, PRODUCTS, STORES, Entity

# ---------------------------------------------------------------------------------- silver


def silver_changes(batch: DataFrame, target: DataFrame | None, entity: Entity, run_ts: str) -> DataFrame:
    """The rows one run writes: watermark-admitted rows of the delivery, one per key (latest
    change time, then latest arrival), with the effective time and processing stamp."""
    admitted = incremental_filter(batch.select(*entity.columns, "ingested_at"), target)
    changes = latest_per_key(admitted, entity.key, newest_first()).drop("ingested_at")
    if entity.back_dated:
        changes = effective_timestamp(changes, first_load=target is None)
    changes = audit_stamp(changes, "processed_at", ts_lit(run_ts))
    return changes.select(*entity.silver_columns)


def silver_run(batch: DataFrame, target: DataFrame | None, entity: Entity, run_ts: str) -> DataFrame:
    """Next silver state after one incremental run (``target`` None on the first load)."""
    return upsert(target, silver_changes(batch, target, entity, run_ts), entity.key)


def silver_full_refresh(bronze: DataFrame, entity: Entity, run_ts: str) -> DataFrame:
    """Rebuild silver from every delivery at once with first-load rules: no watermark, the
    latest row per key wins, and the effective time is back-dated to the creation time."""
    return silver_changes(bronze, None, entity, run_ts)


# ------------------------------------------------------------------------------ wide table

WIDE_COLUMNS = (
    "order_id", "customer_id", "store_id", "order_timestamp", "payment_method", "order_status",
    "total_amount", "order_created_timestamp", "order_updated_timestamp", "order_is_active",
    "order_processed_at", "obt_b_processed_at",
    "customer_first_name", "customer_last_name", "customer_email", "customer_phone", "customer_city",
    "customer_province", "customer_country", "customer_created_timestamp", "customer_updated_timestamp",
    "customer_is_active", "customer_processed_at",
    "order_item_id", "product_id", "quantity", "unit_price", "line_amount", "order_item_created_timestamp",
    "order_item_updated_timestamp", "order_item_is_active", "order_item_processed_at",
    "product_name", "category", "brand", "price", "product_created_timestamp", "product_updated_timestamp",
    "product_is_active", "product_processed_at",
    "store_name", "store_city", "store_province", "store_country", "store_created_timestamp",
    "store_updated_timestamp", "store_is_active", "store_processed_at",
)

_AUDIT_AND_STAMP = ("created_timestamp", "updated_timestamp", "is_active", "processed_at")


def _prefixed(prefix: str, names) -> dict[str, str]:
    return {n: prefix + n for n in names}


def order_lines(orders: DataFrame, items: DataFrame, item_cols: dict[str, str], ids: DataFrame | None = None) -> DataFrame:
    """Orders left-joined to their items.  ``ids`` may give the order_id of every order, where
    ``orders`` takes joins to make.

    The orders without items get an empty line first, so that one inner join does.  Adaptive skew
    handling can split both its sides, so an order holding a third of all lines spreads over many
    tasks (each with a copy of the one order row), which a left join cannot do for its right side.
    The distinct order keys of the items are combined map-side."""
    lines = items.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("_line_order"), *[F.col(src).alias(dst) for src, dst in item_cols.items()]
    )
    ordered = items.select(F.col("order_id").alias("_line_order")).where(F.col("_line_order").isNotNull()).distinct()
    empty = (orders if ids is None else ids).select(F.col("order_id").alias("_order")).join(
        ordered, F.col("_order") == F.col("_line_order"), "left_anti"
    )
    # One empty line for each key does for all orders that share it, those without a key included.
    every = lines.unionByName(empty.distinct().withColumnRenamed("_order", "_line_order"), allowMissingColumns=True)
    return orders.join(every, F.col("order_id").eqNullSafe(F.col("_line_order")), "inner").drop("_line_order")


def order_wide_table(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    run_ts: str,
    hot_customers: DataFrame | None = None,
    hot_products: DataFrame | None = None,
) -> DataFrame:
    """One row per order item (an order without items gives one row with null item and
    product columns); items whose order is missing do not appear.  Attributes are current.

    Customers and stores are joined to the orders, and products to the items, before the two meet
    (see :func:`order_lines`, which lets a huge order spread over many tasks).  So an order's
    attributes are moved once for the order and not once for each line, and its lines end up next
    to one another, where what they share compresses well.  The customer and product joins salt
    the hot keys given (the guest account, the bag sold with a tenth of all lines; see
    :func:`dimflow.operators.joins.hot_keys`).  Stores form a small fixed table."""
    base = orders.select(
        *ORDERS.columns[:7],
        *[F.col(c).alias("order_" + c) for c in _AUDIT_AND_STAMP],
        ts_lit(run_ts).alias("obt_b_processed_at"),
    )
    customer_cols = ("first_name", "last_name", "email", "phone", "city", "province", "country") + _AUDIT_AND_STAMP
    item_cols = {c: c for c in ("order_item_id", "product_id", "quantity", "unit_price", "line_amount")}
    item_cols.update(_prefixed("order_item_", _AUDIT_AND_STAMP))
    product_cols = {c: c for c in ("product_name", "category", "brand", "price")}
    product_cols.update(_prefixed("product_", _AUDIT_AND_STAMP))
    store_cols = {"store_name": "store_name"}
    store_cols.update(_prefixed("store_", ("city", "province", "country") + _AUDIT_AND_STAMP))
    placed = denormalize(
        base,
        [
            JoinStep(
                customers,
                [("customer_id", "customer_id")],
                _prefixed("customer_", customer_cols),
                hot=hot_customers,
                salt_by=("order_id",),
            ),
            JoinStep(stores, [("store_id", "store_id")], store_cols),
        ],
    )
    sold = denormalize(
        items,
        [
            JoinStep(
                products,
                [("product_id", "product_id")],
                product_cols,
                hot=hot_products,
                salt_by=("order_id", "order_item_id"),
            )
        ],
    )
    wide = order_lines(placed, sold, item_cols | {c: c for c in product_cols.values()}, ids=orders)
    return wide.select(*WIDE_COLUMNS)


# ------------------------------------------------------------------------------- staging

#: Silver columns of each history dimension in output order, as (silver name, dimension name).
_STAGE_ATTRS = {
    "customers": [(c, "customer_" + c) for c in ("first_name", "last_name", "email", "phone", "city", "province", "country")],
    "employees": [("first_name", "employee_first_name"), ("last_name", "employee_last_name"),
                  ("email", "employee_email"), ("job_title", "job_title"), ("salary", "salary"),
                  ("store_id", "store_id")],
    "products": [(c, c) for c in ("product_name", "category", "brand", "price")],
    "stores": [("store_name", "store_name"), ("city", "store_city"), ("province", "store_province"),
               ("country", "store_country")],
}
_STAGE_AUDIT = ("created_timestamp", "updated_timestamp", "snapshot_updated_at", "is_active", "processed_at")


def sk_column(entity: Entity) -> str:
    return entity.prefix + "sk"


def stage_dimension(silver: DataFrame, entity: Entity, *others: str) -> DataFrame:
    """Dimension input of a back-dated entity: key, version surrogate key (MD5 of the key and
    ``updated_timestamp``), attributes, prefixed audit columns, and ``others`` as they are."""
    attrs = _STAGE_ATTRS[entity.name]
    return silver.select(
        F.col(entity.key),
        surrogate_key(entity.key, "updated_timestamp").alias(sk_column(entity)),
        *[F.col(src).alias(dst) for src, dst in attrs],
        *[F.col(c).alias(entity.prefix + c) for c in _STAGE_AUDIT],
        *others,
    )


ORDER_STAGE_COLUMNS = (
    "order_id", "customer_id", "store_id", "payment_method", "order_status", "order_timestamp",
    "total_amount", "order_created_timestamp", "order_updated_timestamp", "order_is_active",
    "order_processed_at", "obt_b_processed_at",
)


def stage_orders(wide: DataFrame) -> DataFrame:
    """One row per order from the wide table.  All of an order's rows carry the same order
    columns, so any of them will do; the pick is the latest ``order_updated_timestamp`` with
    the remaining columns as a deterministic tiebreak.  The reduction is a map-side combined
    aggregate, so a large order costs no large group."""
    reduced = wide.select(*ORDER_STAGE_COLUMNS)
    return latest_per_key(reduced, "order_id", ["order_updated_timestamp"])


def merge_dimension(dim: DataFrame | None, staged: DataFrame, entity: Entity, run_ts: str) -> DataFrame:
    """One snapshot merge of a history dimension at ``run_ts``."""
    updated_at = "order_updated_timestamp" if entity is ORDERS else entity.prefix + "snapshot_updated_at"
    return scd2_merge(
        dim,
        staged,
        entity.key,
        updated_at,
        stamp={entity.prefix + "gold_processed_at": ts_lit(run_ts)},
    )


# ---------------------------------------------------------------------------------- fact

FACT_COLUMNS = (
    "order_item_id", "order_id", "customer_sk", "product_sk", "store_sk", "product_id", "customer_id",
    "store_id", "quantity", "unit_price", "line_amount",
)

#: Share of fact rows above which a dimension key is treated as hot and salted.
HOT_KEY_FRACTION = 0.02


def lookup_at_order_time(
    wide: DataFrame,
    dim: DataFrame,
    entity: Entity,
    columns: dict[str, str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Point-in-time lookup of one dimension by the wide row's key at its order time; ``hot``
    lists keys to salt (see :func:`dimflow.operators.joins.hot_keys`)."""
    return point_in_time_join(
        wide,
        dim,
        fact_key=entity.key,
        dim_key=entity.key,
        at="order_timestamp",
        columns=columns,
        salt_by=("order_id", "order_item_id"),
        hot=hot,
    )


def fact_orders(
    wide: DataFrame,
    dim_customers: DataFrame,
    dim_products: DataFrame,
    dim_stores: DataFrame,
    hot: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Order-item fact: each wide row takes the customer, product and store versions valid at
    its order time (``UNKNOWN`` when none).  Only the surrogate keys are historical.  ``hot``
    has the hot values of each key column, where they are known; else the wide table is read
    once more to find them."""
    facts = wide.select(
        "order_item_id", "order_id", "product_id", "customer_id", "store_id", "order_timestamp",
        "quantity", "unit_price", "line_amount",
    )
    lookups = ((dim_customers, CUSTOMERS), (dim_products, PRODUCTS), (dim_stores, STORES))
    if hot is None:
        hot = hot_keys_by_column(wide, [e.key for _, e in lookups], HOT_KEY_FRACTION)
    for dim, entity in lookups:
        facts = lookup_at_order_time(facts, dim, entity, {sk_column(entity): sk_column(entity)}, hot.get(entity.key))
    facts = unknown_member(facts, ["customer_sk", "product_sk", "store_sk"])
    return facts.select(*FACT_COLUMNS)


DIMENSION_ENTITIES = (CUSTOMERS, EMPLOYEES, PRODUCTS, STORES, ORDERS)
SILVER_DIMENSIONS = (CUSTOMERS, EMPLOYEES, PRODUCTS, STORES)
#: Entities whose versions the fact looks up, and those that the wide table joins, in the order of its arguments.
LOOKED_UP = (CUSTOMERS, PRODUCTS, STORES)
WIDE_ENTITIES = (ORDERS, CUSTOMERS, ORDER_ITEMS, PRODUCTS, STORES)

