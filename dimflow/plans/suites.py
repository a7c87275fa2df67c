"""The warehouse's data tests, grouped by the stage they guard.

* silver_technical: 14 not-null, 6 unique and 5 relationship tests on the six silver tables;
* silver_business: null ids (warn only), repeated order / item pairs, order totals;
* gold_dimension: one open version per customer, no overlapping customer versions;
* gold_fact: repeated order items and three point-in-time consistency tests.

Each suite returns one DataFrame with a row per test; the counts are distributed
aggregations (not-null counts for a table share a single pass over it).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.joins import hot_keys_by_column
from dimflow.operators.quality import (
    check_any_null,
    check_grain,
    check_no_overlap,
    check_one_current,
    orphan_values,
    check_totals,
    status,
)
from dimflow.plans.models import HOT_KEY_FRACTION, lookup_at_order_time, sk_column
from dimflow.plans.schema import BY_NAME, CUSTOMERS, PRODUCTS, RELATIONSHIPS, STORES

#: Columns that must never be null in silver, per model (the declared not-null tests).
NOT_NULL = {
    "customers": ("customer_id", "snapshot_updated_at"),
    "employees": ("employee_id", "store_id"),
    "products": ("product_id", "snapshot_updated_at"),
    "stores": ("store_id", "snapshot_updated_at"),
    "orders": ("order_id", "customer_id", "store_id"),
    "order_items": ("order_item_id", "order_id", "product_id"),
}
MODEL_ORDER = ("customers", "employees", "products", "stores", "orders", "order_items")


def _row(model: str, column: str, test: str, violations) -> DataFrame:
    return violations.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit(test).alias("test"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def silver_technical_suite(silver: Mapping[str, DataFrame]) -> DataFrame:
    """The 25 column tests on the six silver tables: model, column_name, test, violations,
    status.

    Each table is read once for its not-null and unique tests: rows are grouped by the key
    (counting rows and nulls per key), and one more aggregate over those groups yields every
    count, unpivoted to one row per test.  Relationship tests are anti joins on keys."""
    parts = []
    for model in MODEL_ORDER:
        df = silver[model]
        key = BY_NAME[model].key
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in NOT_NULL[model]],
        )
        totals = per_key.agg(
            *[F.sum(f"_null_{c}").cast("bigint").alias(f"not_null|{c}") for c in NOT_NULL[model]],
            F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias(f"unique|{key}"),
        )
        long = totals.unpivot([], totals.columns, "_test", "violations")
        parts.append(
            long.select(
                F.lit(model).alias("model"),
                F.split("_test", r"\|")[1].alias("column_name"),
                F.split("_test", r"\|")[0].alias("test"),
                F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"),
            )
        )
    for child, column, parent in RELATIONSHIPS:
        # Child rows are counted per foreign-key value before the anti join, so a hot value
        # (the guest account, the bag product) crosses the shuffle as one row.
        orphans = orphan_values(silver[child], column, silver[parent], BY_NAME[parent].key)
        count = orphans.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("violations"))
        parts.append(_row(child, column, "relationships", count))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", status(F.col("violations")))


def _verdict(name: str, severity: str, violations: DataFrame) -> DataFrame:
    n = violations.agg(F.count(F.lit(1)).alias("violations"))
    return n.select(
        F.lit(name).alias("test"),
        F.lit(severity).alias("severity"),
        F.col("violations").cast("bigint").alias("violations"),
        status(F.col("violations"), severity).alias("status"),
    )


WIDE_IDS = ("order_id", "product_id", "store_id", "order_item_id", "customer_id")


def silver_business_suite(wide: DataFrame) -> DataFrame:
    """Null ids (warn), repeated (order_id, order_item_id) pairs, unreconciled order totals:
    test, severity, violations, status."""
    return (
        _verdict("wide_keys", "warn", check_any_null(wide, WIDE_IDS))
        .unionByName(_verdict("wide_grain", "error", check_grain(wide, ["order_id", "order_item_id"])))
        .unionByName(_verdict("order_totals", "error", check_totals(wide, "order_id", "total_amount", "line_amount")))
    )


def gold_dimension_suite(dim_customers: DataFrame) -> DataFrame:
    """Keys without exactly one open version, and versions overlapping their successor:
    test, violations, status."""
    return (
        _verdict("one_current", "error", check_one_current(dim_customers, "customer_id"))
        .unionByName(_verdict("no_overlap", "error", check_no_overlap(dim_customers, "customer_id")))
        .drop("severity")
    )


def _item_rows(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("order_item_id").isNotNull()).select(
        "order_item_id", "order_id", "customer_id", "product_id", "store_id", "order_timestamp"
    )


def gold_fact_suite(
    fact: DataFrame, wide: DataFrame, dims: Mapping[str, DataFrame], hot: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Repeated order items, and customer / product / store keys that disagree with a fresh
    lookup: test, violations, status.

    Fact rows meet their wide rows once (on non-null order_item_id); each consistency test
    then looks its dimension up on those pairs, so every pair counts once per matching
    version of that dimension alone.  ``hot`` has the hot values of each key column, where they
    are known."""
    out = _verdict("fact_grain", "error", check_grain(fact, ["order_item_id"]))
    lookups = (("customer_temporal", CUSTOMERS), ("product_temporal", PRODUCTS), ("store_temporal", STORES))
    rows = _item_rows(wide)
    if hot is None:
        hot = hot_keys_by_column(rows, [e.key for _, e in lookups], HOT_KEY_FRACTION)
    stated = fact.where(F.col("order_item_id").isNotNull()).select(
        F.col("order_item_id").alias("_fact_item"), *[F.col(sk_column(e)).alias("_fact_" + sk_column(e)) for _, e in lookups]
    )
    pairs = stated.join(rows, stated["_fact_item"] == rows["order_item_id"], "inner").drop("_fact_item")
    for name, entity in lookups:
        sk = sk_column(entity)
        looked = lookup_at_order_time(
            pairs.select("order_item_id", "order_id", entity.key, "order_timestamp", "_fact_" + sk),
            dims[entity.name],
            entity,
            {sk: "_expected"},
            hot[entity.key],
        )
        expected = F.coalesce(F.col("_expected"), F.lit("UNKNOWN"))
        out = out.unionByName(_verdict(name, "error", looked.where(~F.col("_fact_" + sk).eqNullSafe(expected))))
    return out.drop("severity")

