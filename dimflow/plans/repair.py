"""Histories and fact as they would be had no change been lost.

The loads judge a row by a watermark and keep one row per key and run, so late changes and those
between two runs never reach a dimension.  The deliveries still hold them.  Here every change that
was ever delivered becomes a version, and each fact line is pointed at the version that was really
valid when its order was placed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.time import open_end
from dimflow.operators.asof import last_version_join
from dimflow.operators.incremental import latest_per_key
from dimflow.operators.joins import unknown_member
from dimflow.operators.scd import VALID_FROM, VALID_TO
from dimflow.plans.models import FACT_COLUMNS, sk_column, stage_dimension
from dimflow.plans.schema import CUSTOMERS, PRODUCTS, STORES, Entity

REPAIRED = (CUSTOMERS, PRODUCTS, STORES)


def repaired_dimension(dim: DataFrame, deliveries: DataFrame, entity: Entity) -> DataFrame:
    """A dimension's history from all deliveries at once.

    Each change time of a key is a version, which lasts until the next one.  The earliest also
    covers the time since the key's creation.  Of rows with the same change time the last to arrive
    counts.  A key that never had a change time keeps the versions it has in ``dim``."""
    key, changed = entity.key, "updated_timestamp"
    rows = deliveries.select(*entity.columns, "ingested_at")
    created = rows.groupBy(key).agg(F.min("created_timestamp").alias("_created"))
    versions = latest_per_key(rows.where(F.col(changed).isNotNull()), [key, changed], ["ingested_at"])
    in_order = Window.partitionBy(key).orderBy(changed)
    first = F.lag(changed).over(in_order).isNull()
    dated = versions.join(created, key).select(
        *entity.columns,
        F.when(first, F.least(changed, "_created")).otherwise(F.col(changed)).alias("snapshot_updated_at"),
        F.col("ingested_at").alias("processed_at"),
        F.coalesce(F.lead(changed).over(in_order), open_end()).alias(VALID_TO),
    )
    staged = stage_dimension(dated, entity, VALID_TO).withColumn(VALID_FROM, F.col(f"{entity.prefix}snapshot_updated_at"))
    kept = dim.join(dated.select(key).distinct(), key, "left_anti")
    return staged.unionByName(kept.select(staged.columns))


def repaired_fact(wide: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """The order-item fact with its versions looked up in repaired histories.

    A key's versions can be many here, so lines and versions are gone through in order of time."""
    facts = wide.select(*[c for c in FACT_COLUMNS if not c.endswith("_sk")], "order_timestamp")
    for entity in REPAIRED:
        sk = sk_column(entity)
        facts = last_version_join(facts, dims[entity.name], entity.key, "order_timestamp", {sk: sk})
    return unknown_member(facts, map(sk_column, REPAIRED)).select(*FACT_COLUMNS)


def moved_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Order items whose customer, product or store key differs between two states of the fact."""
    keys = [sk_column(entity) for entity in REPAIRED]
    now = new.select("order_item_id", *[F.col(k).alias(f"new_{k}") for k in keys])
    was = old.select("order_item_id", "order_id", *[F.col(k).alias(f"old_{k}") for k in keys])
    pairs = was.join(now, "order_item_id").where(" or ".join(f"old_{k} <> new_{k}" for k in keys))
    return pairs.select("order_item_id", "order_id", *[f"{side}_{k}" for k in keys for side in ("old", "new")])
