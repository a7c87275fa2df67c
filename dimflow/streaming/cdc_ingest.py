"""Triggered streaming ingest of a change log.

Each run consumes every change file that arrived since the previous run and then stops
(``availableNow``), so the job can be scheduled like a batch job while Spark's checkpoint
keeps exact progress: a restart neither skips nor repeats a file.

Redelivered events (same sequence number) are landed once.  The ingest remembers which numbers it
has landed as ranges, cut at every :data:`PART` numbers.  A log that arrives without lasting gaps
takes one range a part, however many events it has; a gap costs one more until it is filled.

Each micro-batch lands its events in a folder of its own and counts once its commit is written, so
one that broke off leaves no trace in :func:`landed_log`.  Current state is derived from the landed
log with :func:`dimflow.operators.cdc.cdc_apply`.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.operators.cdc import cdc_apply

#: Sequence numbers in a part.  Ranges never cross parts, so each part is looked up and merged alone.
PART = 1_000_000
_RANGES = "part bigint, first bigint, last bigint"


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The fewest ranges (part, first, last) that hold the same numbers; they may overlap or touch."""
    before = Window.partitionBy("part").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    ordered = Window.partitionBy("part").orderBy("first", "last")
    apart = F.coalesce(F.col("first") > F.max("last").over(before) + 1, F.lit(True))
    islands = ranges.withColumn("_apart", apart).withColumn("_island", F.sum(F.col("_apart").cast("long")).over(ordered))
    merged = islands.groupBy("part", "_island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return merged.select("part", "first", "last")


def not_in_ranges(events: DataFrame, ranges: DataFrame, seq: str) -> DataFrame:
    """Events whose sequence number is in no range; those without a number are kept.

    Events and ranges are gone through once, in order of number, so a log with many gaps costs no more
    than its length."""
    # Events without a number are dealt out by their content; they come first, so no range holds them.
    part = F.coalesce(F.expr(f"`{seq}` div {PART}"), F.xxhash64(*events.columns))
    asked = events.select(part.alias("_part"), F.col(seq).alias("_at"), F.struct("*").alias("_row"))
    held = ranges.select(F.col("part").alias("_part"), F.col("first").alias("_at"), F.col("last").alias("_last"))
    so_far = (
        Window.partitionBy("_part").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reached = held.unionByName(asked, allowMissingColumns=True).withColumn("_reach", F.max("_last").over(so_far))
    new = F.col("_reach").isNull() | (F.col("_reach") < F.col("_at"))
    return reached.where(F.col("_row").isNotNull() & new).select("_row.*")


def _commits(spark: SparkSession, landed_dir: str) -> dict[int, str]:
    """The folder name of each micro-batch that has landed."""
    try:
        return dict(spark.read.parquet(f"{landed_dir}/_commits").select("batch_id", "name").collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def _land(landed_dir: str, seq: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, done = batch.sparkSession, _commits(batch.sparkSession, landed_dir)
        if batch_id in done:
            return
        ranges = spark.createDataFrame([], _RANGES)
        if done:
            ranges = spark.read.schema(_RANGES).parquet(f"{landed_dir}/_ranges/{done[max(done)]}")
        name = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        once = batch.where(F.col(seq).isNotNull()).dropDuplicates([seq]).unionByName(batch.where(F.col(seq).isNull()))
        not_in_ranges(once, ranges, seq).write.parquet(f"{landed_dir}/batch={name}")
        numbers = spark.read.schema(batch.schema).parquet(f"{landed_dir}/batch={name}").where(F.col(seq).isNotNull())
        new = numbers.select(F.expr(f"`{seq}` div {PART}").alias("part"), F.col(seq).alias("first"), F.col(seq).alias("last"))
        merge_ranges(ranges.unionByName(new)).write.parquet(f"{landed_dir}/_ranges/{name}")
        commit = spark.createDataFrame([(batch_id, name)], "batch_id bigint, name string")
        commit.coalesce(1).write.mode("append").parquet(f"{landed_dir}/_commits")

    return handle


def cdc_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType | str,
    landed_dir: str,
    checkpoint_dir: str,
    seq: str = "change_seq",
    max_files_per_trigger: int | None = None,
) -> dict:
    """One triggered run: land every newly arrived change file, each event once, then stop.
    Returns the run's progress summary (input rows per micro-batch)."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.load(source_dir)
        .writeStream.foreachBatch(_land(landed_dir, seq))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return {"batches": [p["numInputRows"] for p in query.recentProgress]}


def landed_log(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every event that has landed, once."""
    return spark.read.parquet(*[f"{landed_dir}/batch={name}" for name in _commits(spark, landed_dir).values()])


def landed_state(
    spark: SparkSession,
    landed_dir: str,
    key: str,
    seq: str,
    op: str,
    image: Sequence[str],
    commit_ts: str | None = None,
) -> DataFrame:
    """Current state from the landed log (highest sequence per key wins, deletes drop out)."""
    return cdc_apply(landed_log(spark, landed_dir), key, seq, op, image, commit_ts)
