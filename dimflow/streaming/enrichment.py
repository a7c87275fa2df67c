"""Orders joined with the customer as they were at order time, kept right while both arrive.

Orders and customer changes are two streams with one checkpoint.  A change may arrive long after
the orders that it concerns.  So each micro-batch looks up again, beside the orders it brought,
those that are on record for its customers from the time of their earliest new change on.  The
result is kept in buckets of the order key, and only buckets with such orders are written.

Changes are kept as they came.  A micro-batch reads those of the customers whose orders it looks
up.  It counts once its commit is written, so one that broke off leaves no trace and is done again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.asof import last_event_join
from dimflow.operators.cdc import normalized_op
from dimflow.operators.incremental import latest_per_key, newest_first
from dimflow.sources.buckets import BUCKET_KEYS, bucket_scan, bucket_upsert

ORDERS = (
    "order_id bigint, customer_id bigint, order_timestamp timestamp_ntz, order_status string, "
    "total_amount decimal(12,2), updated_timestamp timestamp_ntz, ingested_at timestamp_ntz"
)
CHANGES = (
    "customer_id bigint, change_seq bigint, op string, commit_ts timestamp_ntz, city string, province string, "
    "country string"
)
_SEEN = {"op": "_op", "change_seq": "customer_seq"} | {c: f"customer_{c}" for c in ("city", "province", "country")}
CUSTOMER = tuple(name for name in _SEEN.values() if name != "_op")
RESULT = ("order_id", "customer_id", "order_timestamp", "order_status", "total_amount", *CUSTOMER)
_COMMIT = "batch_id bigint, name string, bucket bigint, location string"


def with_customers(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the customer's latest change, by number, of those committed until the order.

    The customer's columns are null if there is none or if it deletes the customer."""
    joined = last_event_join(orders, changes, "customer_id", "order_timestamp", "commit_ts", _SEEN, rank="change_seq")
    present = normalized_op("_op") != "DELETE"
    return joined.select(*orders.columns, *[F.when(present, F.col(c)).alias(c) for c in CUSTOMER])


def _commits(spark: SparkSession, root: str) -> list[Row]:
    try:
        return spark.read.schema(_COMMIT).parquet(f"{root}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _state(commits: list[Row]) -> dict[int, str] | None:
    last = max((row.batch_id for row in commits), default=None)
    return {row.bucket: row.location for row in commits if row.batch_id == last} or None


def to_look_up(known: DataFrame, orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The orders that new rows and new changes concern, each as its newest row has it."""
    since = changes.groupBy(F.col("customer_id").alias("_customer")).agg(F.min("commit_ts").alias("_since"))
    concerned = (F.col("customer_id") == F.col("_customer")) & (F.col("order_timestamp") >= F.col("_since"))
    corrected = known.join(since, concerned, "left_semi")
    replaced = known.join(orders.select("order_id"), "order_id", "left_semi")
    return latest_per_key(orders.unionByName(replaced).unionByName(corrected), "order_id", newest_first())


def _correct(root: str, width: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, done = batch.sparkSession, _commits(batch.sparkSession, root)
        if any(row.batch_id == batch_id for row in done):
            return
        name, state = f"{batch_id}-{uuid.uuid4().hex[:8]}", _state(done)
        place = f"{root}/changes/{name}"
        batch.where("change is not null").select("change.*").write.parquet(place)
        orders = batch.where("order is not null").select("order.*")
        reader = spark.read.schema(CHANGES)
        known = bucket_scan(spark, state).select(orders.columns) if state else orders.limit(0)
        asked = to_look_up(known, orders, reader.parquet(place))
        log = reader.parquet(place, *{f"{root}/changes/{row.name}" for row in done})
        log = log.join(asked.select("customer_id"), "customer_id", "left_semi")
        new = with_customers(asked, log)
        _, state = bucket_upsert(state, new, "order_id", f"{root}/looked-up/{name}", f"{root}/merged/{name}", width)
        commit = spark.createDataFrame([(batch_id, name, bucket, at) for bucket, at in state.items()], _COMMIT)
        commit.coalesce(1).write.mode("append").parquet(f"{root}/commits")

    return handle


def enrich_orders(
    spark: SparkSession,
    orders_dir: str,
    changes_dir: str,
    root: str,
    checkpoint_dir: str,
    options: Mapping[str, str] | None = None,
    bucket_keys: int = BUCKET_KEYS,
) -> None:
    """One triggered run: take in every order and change file that arrived since the last one, bring
    the result under ``root`` up to date, and stop.  ``options`` are those of the file sources."""

    def stream(folder: str, schema: str, name: str) -> DataFrame:
        rows = spark.readStream.schema(schema).options(**(options or {})).parquet(folder)
        return rows.select(F.struct("*").alias(name))

    both = stream(orders_dir, ORDERS, "order").unionByName(stream(changes_dir, CHANGES, "change"), allowMissingColumns=True)
    query = (
        both.writeStream.foreachBatch(_correct(root, bucket_keys))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def enriched_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders so far, one row each, with the customer as they were at order time."""
    state = _state(_commits(spark, root))
    if state is None:
        raise ValueError(f"no orders have been taken in under {root}")
    return bucket_scan(spark, state).select(*RESULT)
