"""Incremental loading: high watermark, strict watermark filter, latest row per key, upsert,
effective time and processing stamp.

A silver table holds one row per business key.  Each run reads one delivery of bronze rows,
keeps those strictly newer than the newest change time already in the target (a table-wide
watermark), keeps one row per key, and replaces whole target rows on a key match.  Nothing is
ever deleted.  Every function returns a lazy DataFrame or Column; the caller decides where
the new state is written (never over the folder it is read from).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.time import floor_ts


def high_watermark(target: DataFrame, ts: str = "updated_timestamp") -> DataFrame:
    """One-row DataFrame ``watermark``: the largest ``ts`` in the target, or 1900-01-01 when
    the target holds no non-null value.  A partial max per partition, then one tiny merge."""
    return target.agg(F.coalesce(F.max(ts), floor_ts()).alias("watermark"))


def watermark_value(target: DataFrame, ts: str = "updated_timestamp") -> Column:
    """The watermark as an uncorrelated scalar subquery; it stays lazy and is evaluated once
    per query, and the comparison against it reaches the Parquet scan as a pushed filter."""
    return high_watermark(target, ts).scalar()


def incremental_filter(source: DataFrame, target: DataFrame | None, ts: str = "updated_timestamp") -> DataFrame:
    """Rows strictly newer than the target's watermark.  A first load (no target) keeps every
    row, null change times included; afterwards a null change time never passes."""
    if target is None:
        return source
    return source.where(F.col(ts) > watermark_value(target, ts))


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Top row per key: the row with the greatest ``order`` columns, compared left to right
    with nulls lowest; rows that tie on ``order`` (for example exact redeliveries) are
    decided by the remaining columns, so the pick is deterministic.

    Written as ``max(struct(order..., rest...))`` per key rather than a window: the maximum is
    a map-side combinable aggregate, so each partition sends at most one row per key to the
    shuffle and a key holding a third of all rows never lands on one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_top")
    top = df.groupBy(*keys).agg(F.max(packed).alias("_top"))
    return top.select(*[F.col(c) if c in keys else F.col("_top." + c).alias(c) for c in df.columns])


def newest_first(ts: str = "updated_timestamp", arrival: str | None = "ingested_at") -> list[str]:
    """Ordering that prefers the latest change time (null lowest), then the latest arrival."""
    return [ts, arrival] if arrival else [ts]


def upsert(target: DataFrame | None, changes: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Next state of a keyed table: target rows whose key is not in ``changes``, plus every
    change row.  Replaces whole rows, inserts new keys, never deletes.  ``changes`` must hold
    one row per key (apply :func:`latest_per_key` first).  The anti join shuffles only key
    columns of the changes; adaptive execution broadcasts them when they are small."""
    keys = [key] if isinstance(key, str) else list(key)
    if target is None:
        return changes
    kept = target.join(changes.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(changes)


def effective_timestamp(
    df: DataFrame,
    first_load: bool,
    name: str = "snapshot_updated_at",
    created: str = "created_timestamp",
    updated: str = "updated_timestamp",
) -> DataFrame:
    """Validity start of a row for the history dimensions: the creation time on a first
    load (back-dating the first version), the change time on every later run."""
    return df.withColumn(name, F.col(created if first_load else updated))


def audit_stamp(df: DataFrame, name: str, run_ts: Column | None = None) -> DataFrame:
    """Adds a processing-time column; the run time is injected so reruns are reproducible."""
    return df.withColumn(name, run_ts if run_ts is not None else F.current_timestamp().cast("timestamp_ntz"))


def classify_intake(
    source: DataFrame,
    watermark: Column | None,
    ts: str = "updated_timestamp",
) -> Column:
    """Why each delivered row was or was not taken: ``admitted``, ``late`` (at or below the
    watermark) or ``null_ts``.  ``watermark`` None means a first load, which admits all."""
    if watermark is None:
        return F.lit("admitted")
    return (
        F.when(F.col(ts).isNull(), F.lit("null_ts"))
        .when(F.col(ts) > watermark, F.lit("admitted"))
        .otherwise(F.lit("late"))
    )
