"""Joins: column projection with prefixes, left-join chains (denormalisation), point-in-time
(interval) lookups with hot-key salting, and the unknown member.

Join strategy is left to Catalyst and adaptive execution: a side is broadcast only when its
size, measured at run time, is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
otherwise both sides shuffle on the key.  Hot keys (one bag product on a tenth of all lines,
one guest account, one busy store) are split explicitly by :func:`point_in_time_join` so that
no single task receives a hot key's rows, and adaptive skew handling covers the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.scd import VALID_FROM, VALID_TO


def project_rename(df: DataFrame, columns: Sequence[str], prefix: str = "", keep: Iterable[str] = ()) -> DataFrame:
    """Selects ``columns``; every column not in ``keep`` is renamed ``prefix + name``."""
    keep = set(keep)
    return df.select(*[F.col(c).alias(c if c in keep else f"{prefix}{c}") for c in columns])


@dataclass
class JoinStep:
    """One left join of a chain: the right table, the equality keys ``(left, right)`` and the
    right-hand columns to bring along as ``{source: output}``.  ``hot`` optionally lists hot
    values of a single join key (see :func:`hot_keys`), whose left rows are then spread over
    sub-keys by a hash of ``salt_by``."""

    right: DataFrame
    on: Sequence[tuple[str, str]]
    columns: Mapping[str, str] = field(default_factory=dict)
    hot: DataFrame | None = None
    salt_by: Sequence[str] = ()
    rows_per_bucket: int = 1_000_000


def denormalize(base: DataFrame, steps: Sequence[JoinStep]) -> DataFrame:
    """Left equi-joins a list of tables in order onto ``base``.  A step's left keys may name
    columns brought in by an earlier step.  Unmatched sides give nulls; base rows are never
    dropped.  Only the listed columns of each right table are read (column pruning reaches
    the scan).  Steps with ``hot`` keys are salted as in :func:`salt_hot_keys`."""
    out = base
    for i, step in enumerate(steps):
        tag = f"_j{i}_"
        right_keys = [r for _, r in step.on]
        right = step.right.select(
            *[F.col(r).alias(tag + r) for r in right_keys],
            *[F.col(src).alias(dst) for src, dst in step.columns.items()],
        )
        left = out
        extra = None
        if step.hot is not None:
            if len(step.on) != 1:
                raise ValueError("hot keys need a single join key")
            left_col, right_col = step.on[0]
            left, right, extra = salt_hot_keys(
                out,
                right,
                left_col,
                tag + right_col,
                step.hot.withColumnRenamed(right_col, left_col),
                step.salt_by,
                step.rows_per_bucket,
            )
        cond = None
        for left_col, right_col in step.on:
            c = left[left_col] == right[tag + right_col]
            cond = c if cond is None else cond & c
        if extra is not None:
            cond = cond & extra
        out = left.join(right, cond, "left").drop(*[tag + r for r in right_keys], "_salt", "_dsalt")
    return out


#: Column of a hot-key table holding the key's row count.
HOT_ROWS = "hot_rows"


def hot_keys(df: DataFrame, key: str, fraction: float) -> DataFrame:
    """Key values carrying at least ``fraction`` of the rows of ``df``, with their row counts
    (``hot_rows``).  Null counts as a value: many rows without a key would otherwise all
    hash to one join partition, so a hot null is reported (and spread) too.

    At most ``1 / fraction`` values qualify, so the result has a proven size bound and may
    be broadcast.  The count per value is a partial (map-side) aggregation of one column."""
    return hot_keys_by_column(df, [key], fraction)[key]


def hot_keys_by_column(df: DataFrame, keys: Sequence[str], fraction: float) -> dict[str, DataFrame]:
    """:func:`hot_keys` for several key columns in one pass over ``df``.

    Each row contributes one (column, value) entry per key column; entries are counted with
    a combinable aggregation and compared with their column's row total.  The totals
    come from the same counts (one row per key column, so their broadcast is bounded), not
    from a window, which would put every distinct key of a column into one task.  Returns
    one small table per key column, each with at most ``1 / fraction`` rows."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    entries = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("column"), F.col(k).cast("string").alias("value")) for k in keys])
        ).alias("_e")
    )
    counts = entries.groupBy(F.col("_e.column").alias("column"), F.col("_e.value").alias("value")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    totals = counts.groupBy("column").agg(F.sum("_rows").alias("_total"))
    hot = (
        counts.join(F.broadcast(totals), "column")
        .where(F.col("_rows") >= F.col("_total") * F.lit(fraction))
        .select("column", "value", "_rows")
    )
    types = dict(df.dtypes)
    return {
        k: hot.where(F.col("column") == k).select(F.col("value").cast(types[k]).alias(k), F.col("_rows").alias(HOT_ROWS))
        for k in keys
    }


def point_in_time_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    at: str,
    columns: Mapping[str, str],
    salt_by: Sequence[str] = (),
    hot: DataFrame | None = None,
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 4096,
) -> DataFrame:
    """As-of (interval) left join: each fact row takes the dimension version with an equal key
    and ``valid_from <= at < valid_to``; a null key or time matches nothing, unmatched rows
    keep nulls, and overlapping versions repeat the fact row once per match.

    Spark plans this as an equi-join on the key with the range as a residual condition (hash
    or sort-merge, never a nested loop).  ``hot`` is a small table of hot key values in a
    column named like ``fact_key`` (see :func:`hot_keys`; compute it once from a base table,
    not from a chain of joins).  A hot key's fact rows spread over enough sub-keys that each
    holds about ``rows_per_bucket`` of them (from the key's ``hot_rows`` count, at most
    ``max_buckets``), chosen by a hash of ``salt_by`` (deterministic, so retried tasks agree);
    its few dimension versions are replicated to every sub-key.  The split therefore grows
    with the data: a key on a tenth of a hundred-terabyte table gets thousands of sub-keys,
    one on a tenth of a small table gets one.  Other keys join unchanged.
    """
    tag = "_d_"
    right = dim.select(
        F.col(dim_key).alias(tag + "key"),
        F.col(VALID_FROM).alias(tag + "from"),
        F.col(VALID_TO).alias(tag + "to"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    left = facts
    cond_extra = None
    if hot is not None:
        left, right, cond_extra = salt_hot_keys(
            facts, right, fact_key, tag + "key", hot, salt_by, rows_per_bucket, max_buckets
        )
    cond = (
        (left[fact_key] == right[tag + "key"])
        & (right[tag + "from"] <= left[at])
        & (left[at] < right[tag + "to"])
    )
    if cond_extra is not None:
        cond = cond & cond_extra
    out = left.join(right, cond, "left").drop(tag + "key", tag + "from", tag + "to")
    return out.drop("_salt", "_dsalt")


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: DataFrame,
    salt_by: Sequence[str] = (),
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 4096,
):
    """Prepares a hot-key-salted equi-join of ``left`` to ``right``.

    ``hot`` names hot values in a column called ``left_key`` (with their ``hot_rows``
    counts; a null value stands for the rows without a key).  Left rows of a hot key get a sub-key ``_salt`` in ``[0, buckets)`` from a hash
    of ``salt_by`` (all left columns when empty), with ``buckets`` sized to hold about
    ``rows_per_bucket`` rows each; right rows of a hot key are repeated once per sub-key as
    ``_dsalt``.  Other keys get sub-key 0 on both sides.  Returns the two sides and the extra
    join condition ``_salt = _dsalt``; the hot table is broadcast (its size is bounded by the
    hot-key fraction)."""
    if HOT_ROWS in hot.columns:
        buckets = F.least(F.lit(max_buckets), F.greatest(F.lit(1), F.ceil(F.col(HOT_ROWS) / F.lit(rows_per_bucket))))
    else:
        buckets = F.lit(16)
    marks = F.broadcast(hot.select(F.col(left_key).alias("_hot_key"), buckets.cast("long").alias("_buckets")))
    salt_src = [F.col(c) for c in salt_by] or [F.col(c) for c in left.columns]
    zero = F.lit(0).cast("long")
    # Null-safe on the left, so a hot null spreads its rows (they match nothing either way);
    # plain equality on the right, where a null key can never be matched.
    salted_left = (
        left.join(marks, left[left_key].eqNullSafe(marks["_hot_key"]), "left")
        .withColumn(
            "_salt",
            F.when(F.col("_buckets").isNotNull(), F.pmod(F.xxhash64(*salt_src), F.col("_buckets"))).otherwise(zero),
        )
        .drop("_hot_key", "_buckets")
    )
    salted_right = (
        right.join(marks, right[right_key] == marks["_hot_key"], "left")
        .withColumn(
            "_dsalt",
            F.explode(
                F.when(F.col("_buckets").isNotNull(), F.sequence(zero, F.col("_buckets") - 1)).otherwise(
                    F.array(zero)
                )
            ),
        )
        .drop("_hot_key", "_buckets")
    )
    return salted_left, salted_right, salted_left["_salt"] == salted_right["_dsalt"]


def unknown_member(df: DataFrame, sk_columns: Iterable[str], member: str = "UNKNOWN") -> DataFrame:
    """Replaces unmatched (null) surrogate keys with the unknown member's key."""
    for c in sk_columns:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(member)))
    return df
