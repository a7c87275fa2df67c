"""Change-data capture: apply a row-level change log to get current state, time travel on the
log, and per-day change counts.

A change log holds one row per event: a key, a sequence number that orders the events, an
operation (insert, update, delete; compared case-insensitively) and the full row image (a
delete carries only the key).  Redelivered events share a sequence number and are identical,
so they never change the outcome.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.time import ts_lit
from dimflow.operators.incremental import latest_per_key


def normalized_op(op: str = "op") -> Column:
    """The operation in upper case with surrounding spaces removed."""
    return F.upper(F.trim(F.col(op)))


def cdc_state(
    log: DataFrame,
    key: str,
    seq: str,
    op: str,
    image: Sequence[str],
    commit_ts: str | None = None,
    target: DataFrame | None = None,
) -> DataFrame:
    """The latest event per key, deletes kept as tombstones.

    This is the state to keep between incremental applications: ``target`` is the state of
    an earlier application and ``log`` the events since.  Because the tombstones and their
    sequence numbers are kept, an old event replayed later can never resurrect a deleted
    key.  The winner per key is a map-side combined ``max`` over (sequence, event), so a key
    with a third of all events sends at most one row per partition to the shuffle."""
    cols = [key, seq, op, *image] + ([commit_ts] if commit_ts else [])
    events = log.select(*cols)
    if target is not None:
        events = target.select(*cols).unionByName(events)
    return latest_per_key(events, key, [seq])


def cdc_apply(
    log: DataFrame,
    key: str,
    seq: str,
    op: str,
    image: Sequence[str],
    commit_ts: str | None = None,
    target: DataFrame | None = None,
) -> DataFrame:
    """Current state: per key the event with the highest sequence wins, whatever its commit
    time; keys whose winner is a delete disappear.  An update without an earlier insert still
    creates the key.  Replaying the log in any order, or twice, gives the same result.
    ``target`` continues from an earlier :func:`cdc_state`.

    Output: key, the image columns, ``last_change_seq`` and ``last_commit_ts``."""
    winners = cdc_state(log, key, seq, op, image, commit_ts, target)
    live = winners.where(normalized_op(op) != F.lit("DELETE"))
    extra = [F.col(commit_ts).alias("last_commit_ts")] if commit_ts else []
    return live.select(key, *image, F.col(seq).alias("last_change_seq"), *extra)


def table_as_of(
    log: DataFrame,
    key: str,
    seq: str,
    op: str,
    image: Sequence[str],
    version_col: str,
    at: Column,
    commit_ts: str | None = None,
) -> DataFrame:
    """Time travel: the state the log describes when only events with ``version_col <= at``
    have happened (a commit time or a batch number)."""
    return cdc_apply(log.where(F.col(version_col) <= at), key, seq, op, image, commit_ts)


def write_snapshots(
    log: DataFrame,
    key: str,
    seq: str,
    op: str,
    image: Sequence[str],
    commit_ts: str,
    moments: Sequence[str],
    location: str,
) -> dict[str, str]:
    """Writes the state at each moment (texts like 2026-01-01 00:00:00) under ``location`` and
    returns where each one is.

    A state keeps its deletes, and comes from the one before and the events committed in between,
    so the log is gone through once, however many moments there are."""
    snapshots: dict[str, str] = {}
    for number, moment in enumerate(sorted(moments)):
        state = _state_at(log, snapshots, key, seq, op, image, commit_ts, moment)
        snapshots[moment] = f"{location}/{number}"
        state.write.parquet(snapshots[moment])
    return snapshots


def _state_at(
    log: DataFrame, snapshots: Mapping[str, str], key: str, seq: str, op: str, image: Sequence[str], commit_ts: str, at: str
) -> DataFrame:
    earlier = max((moment for moment in snapshots if moment <= at), default=None)
    events, state = log.where(F.col(commit_ts) <= ts_lit(at)), None
    if earlier:
        events = events.where(F.col(commit_ts) > ts_lit(earlier))
        state = log.sparkSession.read.parquet(snapshots[earlier])
    return cdc_state(events, key, seq, op, image, commit_ts, state)


def table_from_snapshots(
    log: DataFrame, snapshots: Mapping[str, str], key: str, seq: str, op: str, image: Sequence[str], commit_ts: str, at: str
) -> DataFrame:
    """:func:`table_as_of` by commit time, from the last snapshot before ``at`` and the events since
    then.  The highest sequence wins over both, so events whose commit times run backwards against
    it are judged as in the whole log."""
    state = _state_at(log, snapshots, key, seq, op, image, commit_ts, at)
    return cdc_apply(state, key, seq, op, image, commit_ts)


def distinct_events(log: DataFrame, seq: str) -> DataFrame:
    """One row per sequence number (redeliveries are identical copies)."""
    return log.dropDuplicates([seq])


def change_history(log: DataFrame, key: str, seq: str, op: str, version: Column, name: str = "version") -> DataFrame:
    """Inserted, updated and deleted event counts per version (for example per commit day),
    with the total and the number of distinct keys changed."""
    events = distinct_events(log, seq)
    o = normalized_op(op)
    return events.groupBy(version.alias(name)).agg(
        F.count_if(o == "INSERT").alias("inserts"),
        F.count_if(o == "UPDATE").alias("updates"),
        F.count_if(o == "DELETE").alias("deletes"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(key).alias("keys"),
    )
