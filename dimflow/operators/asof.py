"""As-of joins that go through rows and events once, in order of time.

:func:`dimflow.operators.joins.point_in_time_join` compares a row with every version of its key,
which suits keys with a handful of versions.  Here rows and events form one stream sorted by time,
and each row takes what the stream carries at that point, so a key may have any number of events.

A key with very many rows or events is cut into slices of time, which are gone through in parallel.
Each slice starts with what the ones before it leave behind.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.scd import VALID_FROM, VALID_TO

#: Rows and events of a key in a slice of time, if they are spread evenly.
SLICE_ROWS = 1_000_000


def _seconds(at: Column) -> Column:
    """Whole seconds since 1970 by the clock on the wall, which no time zone shifts."""
    days = F.datediff(at.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(at) * 3_600 + F.minute(at) * 60 + F.second(at)


def _sliced(stream: DataFrame, slice_rows: int) -> tuple[DataFrame, DataFrame]:
    """The stream with the slice of each row, and the number of slices of each key that has several.

    Such keys have over ``slice_rows`` rows each, so their table is that much shorter than the
    stream and may be broadcast."""
    spans = (
        stream.where(F.col("_key").isNotNull()).groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"), _seconds(F.min("_at")).alias("_first"), _seconds(F.max("_at")).alias("_last"))
        .where(F.col("_n") > slice_rows)
        .select(F.col("_key").alias("_long"), "_first", F.ceil(F.col("_n") / slice_rows).alias("_slices"), "_last")
    )
    part = F.floor((_seconds(F.col("_at")) - F.col("_first")) * F.col("_slices") / (F.col("_last") - F.col("_first") + 1))
    # Rows that match nothing are dealt out by their content.
    alone = F.when(F.col("_key").isNull(), F.xxhash64("_row"))
    sliced = stream.join(F.broadcast(spans), F.col("_key") == F.col("_long"), "left")
    return sliced.withColumn("_slice", F.coalesce(alone, part, F.lit(0))).drop("_first", "_last"), spans


def last_event_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    at: str,
    event_at: str,
    columns: Mapping[str, str],
    rank: str | None = None,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """``rows`` with ``columns`` ({source: output}) of the event that counts at their time ``at``.

    Of the events with an equal ``key`` and ``event_at <= at``, the one with the greatest ``rank``
    counts (by default the latest); if several share it, the one with the greatest columns, in the
    order given.  Rows stay as they are and none is repeated.  Without such an event, and for a row
    without key or time, the new columns are null.  Both times are ``timestamp_ntz``."""
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    image = F.struct(F.col(rank or event_at).alias("_rank"), *[F.col(c).alias(out) for c, out in columns.items()])
    seen = events.where(F.col(key).isNotNull() & F.col(event_at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_at).alias("_at"), image.alias("_event")
    )
    asked = rows.select(F.when(known, F.col(key)).alias("_key"), F.col(at).alias("_at"), F.struct("*").alias("_row"))
    stream, spans = _sliced(seen.unionByName(asked, allowMissingColumns=True), slice_rows)

    # What each slice leaves behind, one row for each; slices without events pass on what they got.
    left = (
        stream.where(F.col("_long").isNotNull() & F.col("_event").isNotNull())
        .groupBy("_key", "_slice").agg(F.max("_event").alias("_event"))
    )
    every = spans.select(F.col("_long").alias("_key"), F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = every.join(left, ["_key", "_slice"], "left").withColumn("_event", F.max("_event").over(earlier))

    whole = stream.select("_key", "_slice", "_at", "_event", "_row").unionByName(
        carried.where(F.col("_event").isNotNull()), allowMissingColumns=True
    )
    # At the same time events come before rows; what is carried into a slice has no time and comes first.
    so_far = (
        Window.partitionBy("_key", "_slice").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = whole.withColumn("_event", F.max("_event").over(so_far)).where(F.col("_row").isNotNull())
    return found.select("_row.*", *[F.col(f"_event.{out}").alias(out) for out in columns.values()])


def last_version_join(
    rows: DataFrame, dim: DataFrame, key: str, at: str, columns: Mapping[str, str], slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """:func:`~dimflow.operators.joins.point_in_time_join` for histories whose versions of a key do
    not overlap, however many there are."""
    joined = last_event_join(rows, dim, key, at, VALID_FROM, {VALID_TO: "_until", **columns}, slice_rows=slice_rows)
    valid = F.col(at) < F.col("_until")
    return joined.select(*rows.columns, *[F.when(valid, F.col(c)).alias(c) for c in columns.values()])
