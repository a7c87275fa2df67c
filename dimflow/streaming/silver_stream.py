"""Streaming form of an incremental silver load.

Bronze deliveries arrive as files, and a delivery may be any number of files in any number of
micro-batches.  A run's watermark is that of the state before its delivery, so a later file of a
delivery must not be judged against its first.  Each micro-batch therefore keeps the rows it
received, and repeats the runs from its earliest delivery on, each over all rows of its delivery
so far.  Once all files are in, the state equals that of the batch runs, in whatever order they
came.

Every run writes the next state to its own folder, named by micro-batch and delivery, and a
micro-batch is committed after its last write.  A micro-batch replayed after a failure starts
from the same states and overwrites only its own folders, so a restart neither skips nor repeats
a delivery.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dimflow.plans.models import silver_run
from dimflow.plans.schema import Entity

ROWS = "rows"
STATES = "states"
COMMITS = "commits"


def _committed(spark: SparkSession, state_root: str, before: int | None = None) -> dict[int, int]:
    """For each delivery the last micro-batch (before the given one) that wrote its state."""
    try:
        commits = spark.read.parquet(os.path.join(state_root, COMMITS))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    return {r.delivery: r.batch_id for r in commits.groupBy("delivery").agg(F.max("batch_id").alias("batch_id")).collect()}


def _state_path(state_root: str, batch_id: int, delivery: int) -> str:
    return os.path.join(state_root, STATES, f"batch-{batch_id}", f"delivery-{delivery}")


def current_state(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The silver state after the newest delivery, or None before the first micro-batch."""
    done = _committed(spark, state_root)
    return spark.read.parquet(_state_path(state_root, done[max(done)], max(done))) if done else None


def _upsert_batch(entity: Entity, state_root: str, run_times: Mapping[int, str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows_root = os.path.join(state_root, ROWS)
        received = batch.where(F.col("ingest_batch").isNotNull())
        received.write.mode("overwrite").partitionBy("ingest_batch").parquet(os.path.join(rows_root, f"batch_id={batch_id}"))
        # In folders by delivery, so that a run reads the rows of its own only.
        rows = spark.read.schema(StructType([*batch.schema, StructField("batch_id", LongType())])).parquet(rows_root)
        rows = rows.where(F.col("batch_id") <= batch_id).drop("batch_id")
        arrived = {r[0] for r in received.select("ingest_batch").distinct().collect()}
        if not arrived:
            return
        done = _committed(spark, state_root, before=batch_id)
        earlier = [d for d in done if d < min(arrived)]
        state = spark.read.parquet(_state_path(state_root, done[max(earlier)], max(earlier))) if earlier else None
        runs = sorted(arrived | {d for d in done if d > min(arrived)})
        for number in runs:
            path = _state_path(state_root, batch_id, number)
            delivery = rows.where(F.col("ingest_batch") == number)
            silver_run(delivery, state, entity, run_times[number]).write.mode("overwrite").parquet(path)
            state = spark.read.parquet(path)
        commits = spark.createDataFrame([(batch_id, number) for number in runs], "batch_id bigint, delivery int")
        commits.coalesce(1).write.mode("append").parquet(os.path.join(state_root, COMMITS))

    return handle


def stream_silver(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    entity: Entity,
    state_root: str,
    checkpoint_dir: str,
    run_times: Mapping[int, str],
) -> dict:
    """One triggered run of the streaming silver load over every delivery file that arrived
    since the last run, then stop."""
    stream = spark.readStream.schema(schema).format("parquet").load(source_dir)
    query = (
        stream.writeStream.foreachBatch(_upsert_batch(entity, state_root, run_times))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return {"batches": [p["batchId"] for p in query.recentProgress]}
