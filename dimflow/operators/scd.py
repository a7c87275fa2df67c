"""Type 2 (SCD2) history: one row per version of a key, valid over ``[valid_from, valid_to)``;
the open (current) version ends at 9999-12-31.

:func:`scd2_merge` is one snapshot run with the timestamp strategy; :func:`scd2_backfill`
computes what successive runs would produce in a single pass.  All are set-based; windows
partition by key, and a key has only a handful of versions, so a hot key does not make a hot
partition here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.functions.time import open_end

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def current_versions(dim: DataFrame) -> DataFrame:
    """Rows whose ``valid_to`` is the open end (current versions; several if a key is broken)."""
    return dim.where(F.col(VALID_TO) == open_end())


def next_version_start(dim: DataFrame, key: str) -> DataFrame:
    """Adds ``next_valid_from``: the start of the following version of the same key (versions
    ordered by ``valid_from``, nulls first), null for the last one."""
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM).asc_nulls_first())
    return dim.withColumn("next_valid_from", F.lead(VALID_FROM).over(w))


def _new_versions(staged: DataFrame, updated_at: str, stamp: dict[str, Column] | None) -> DataFrame:
    rows = staged
    for name, value in (stamp or {}).items():
        rows = rows.withColumn(name, value)
    return rows.withColumn(VALID_FROM, F.col(updated_at)).withColumn(VALID_TO, open_end())


def _opens_new(n_open: Column, n_dated: Column, last_from: Column, u: Column) -> Column:
    """Whether a staged row opens a new version: its key has no open version, or every open
    version has a known start earlier than ``u``."""
    later = (n_dated == n_open) & u.isNotNull() & (last_from < u)
    return F.coalesce(n_open.isNull() | (n_open == 0) | later, F.lit(False))


def scd2_merge(
    dim: DataFrame | None,
    staged: DataFrame,
    key: str,
    updated_at: str,
    stamp: dict[str, Column] | None = None,
) -> DataFrame:
    """One snapshot run of the timestamp strategy.

    ``staged`` holds one row per key (the current source state); ``u`` is its ``updated_at``.

    * a key with no open version gets a new version ``[u, open)`` (``valid_from`` null when
      ``u`` is null);
    * when ``u`` is later than every open version's start, those versions close at ``u`` and
      a new version ``[u, open)`` opens, even if no attribute changed;
    * otherwise (``u`` null, an open start null, or an open start at or after ``u``) nothing
      changes; keys missing from ``staged`` stay open; closed versions never change.

    A rerun with the same ``staged`` is a no-op.  ``stamp`` adds columns to new versions only
    (for example the gold processing time).

    The plan is built for the daily case, where ``staged`` holds only the rows that changed
    since the last merge and the dimension is large.  Open versions are split by a semi and
    an anti join on the staged keys: untouched ones pass through, and only the open versions
    of staged keys meet the staged rows in a window over the key.  When the staged rows are
    small, adaptive execution broadcasts their keys, so the dimension is scanned but never
    shuffled; closed versions always pass through untouched.
    :func:`scd2_merge_by_window` runs the window over every open version instead, one
    shuffle of everything, which suits merges where most keys change.
    """
    new_rows = _new_versions(staged, updated_at, stamp)
    if dim is None:
        return new_rows
    columns = dim.columns
    missing = [c for c in columns if c not in new_rows.columns]
    if missing:
        raise ValueError(f"staged rows lack dimension columns: {missing}")
    new_rows = new_rows.select(*columns)

    open_rows = current_versions(dim)
    closed_rows = dim.where(~(F.col(VALID_TO) == open_end()) | F.col(VALID_TO).isNull())
    staged_keys = new_rows.select(key)
    touched = open_rows.join(staged_keys, key, "left_semi")
    untouched = open_rows.join(staged_keys, key, "left_anti")
    decided = _decide_by_window(touched, new_rows, key)
    return closed_rows.unionByName(untouched).unionByName(decided.select(*columns))


def _decide_by_window(open_rows: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """Open versions and staged rows of the same keys, decided together in one window per
    key: open versions closed where a new version opens, and the new versions that open."""
    both = open_rows.withColumn("_src", F.lit(0)).unionByName(new_rows.withColumn("_src", F.lit(1)))
    w = Window.partitionBy(key)
    is_open = F.col("_src") == 0
    decided = both.select(
        "*",
        F.sum(is_open.cast("int")).over(w).alias("_n_open"),
        F.sum((is_open & F.col(VALID_FROM).isNotNull()).cast("int")).over(w).alias("_n_dated"),
        F.max(F.when(is_open, F.col(VALID_FROM))).over(w).alias("_last_from"),
        F.max(F.when(~is_open, F.col(VALID_FROM))).over(w).alias("_u"),
        (F.max(F.col("_src")).over(w) == 1).alias("_has_staged"),
    )
    opens = F.col("_has_staged") & _opens_new(F.col("_n_open"), F.col("_n_dated"), F.col("_last_from"), F.col("_u"))
    decided = decided.withColumn("_opens", F.coalesce(opens, F.lit(False)))
    return decided.where(is_open | F.col("_opens")).withColumn(
        VALID_TO,
        F.when(is_open & F.col("_opens"), F.col("_u")).otherwise(F.col(VALID_TO)),
    )


def scd2_merge_by_window(
    dim: DataFrame | None,
    staged: DataFrame,
    key: str,
    updated_at: str,
    stamp: dict[str, Column] | None = None,
) -> DataFrame:
    """:func:`scd2_merge` as one shuffle: every open version and every staged row meet in a
    single window over the key.  Preferable when most keys change (a full reload)."""
    new_rows = _new_versions(staged, updated_at, stamp)
    if dim is None:
        return new_rows
    columns = dim.columns
    open_rows = current_versions(dim)
    closed_rows = dim.where(~(F.col(VALID_TO) == open_end()) | F.col(VALID_TO).isNull())
    decided = _decide_by_window(open_rows, new_rows.select(*columns), key)
    return closed_rows.unionByName(decided.select(*columns))


def scd2_backfill(
    versions: DataFrame,
    key: str,
    updated_at: str,
    order: str,
) -> DataFrame:
    """The history successive :func:`scd2_merge` runs would build, in one pass.

    ``versions`` holds every accepted source version of each key, ``order`` gives their run
    order.  A version is kept if it is a key's first, or if its ``updated_at`` is non-null and
    later than every earlier one (and the first one's is non-null); each kept version is valid
    until the next kept one starts.  One shuffle by key, two windows over the same sort.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    marked = versions.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.max(F.col(updated_at)).over(before).alias("_prev_max"),
        F.first(F.col(updated_at), ignorenulls=False).over(w).alias("_first_u"),
    )
    kept = marked.where(
        (F.col("_pos") == 1)
        | (
            F.col("_first_u").isNotNull()
            & F.col(updated_at).isNotNull()
            & (F.col(updated_at) > F.col("_prev_max"))
        )
    )
    w2 = Window.partitionBy(key).orderBy(F.col(order).asc())
    out = kept.withColumn(VALID_FROM, F.col(updated_at)).withColumn(
        VALID_TO, F.coalesce(F.lead(F.col(updated_at)).over(w2), open_end())
    )
    return out.drop("_pos", "_prev_max", "_first_u")


def as_of(dim: DataFrame, at: Column) -> DataFrame:
    """Versions valid at ``at``: ``valid_from <= at < valid_to`` (a null start never matches)."""
    return dim.where((F.col(VALID_FROM) <= at) & (at < F.col(VALID_TO)))
