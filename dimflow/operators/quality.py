"""Data-quality checks.  Each check returns its violating rows (or groups); no rows is a pass.

:func:`check_summary` turns a check into a one-row verdict (violations, severity, status)
with a distributed count, and :func:`quality_report` unions several verdicts; only those
one-row verdicts ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.operators.scd import VALID_TO, current_versions, next_version_start
from dimflow.functions.time import open_end


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their row counts.  The
    count is a map-side partial aggregation, so a hot value costs no hot task."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no parent row with ``field`` equal to it."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    rows = child.where(F.col(column).isNotNull())
    return rows.join(keys, rows[column] == keys["_parent_key"], "left_anti")


def orphan_values(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct orphan values with the number of child rows carrying each.  The child side is
    pre-aggregated per value before the anti join, so only one row per value shuffles."""
    per_value = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return per_value.join(keys, per_value["key_value"] == keys["_parent_key"], "left_anti")


def check_any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is null."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def check_grain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Groups of ``columns`` (a null is a value) with more than one row, with ``row_count``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def check_totals(df: DataFrame, key: str, total: str, parts: str) -> DataFrame:
    """Groups whose ``max(total)`` and ``sum(parts)`` differ after rounding half up to 2
    places; a group where either side is null is not reported."""
    sums = df.groupBy(key).agg(
        F.round(F.max(total), 2).alias(total),
        F.round(F.sum(parts), 2).alias("line_sum"),
    )
    return sums.where(F.col(total) != F.col("line_sum"))


def check_one_current(dim: DataFrame, key: str, strict: bool = False) -> DataFrame:
    """Keys whose number of open versions is not one, with ``open_versions``.

    By default only keys with at least one open version are seen (as a filter-then-group
    test does); ``strict`` also reports keys with none, counting over all of a key's rows."""
    if not strict:
        return (
            current_versions(dim)
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("open_versions"))
            .where(F.col("open_versions") != 1)
        )
    is_open = (F.col(VALID_TO) == open_end()).cast("int")
    return (
        dim.groupBy(key)
        .agg(F.coalesce(F.sum(is_open), F.lit(0)).cast("bigint").alias("open_versions"),
             F.count(F.lit(1)).alias("total_versions"))
        .where(F.col("open_versions") != 1)
    )


def check_no_overlap(dim: DataFrame, key: str) -> DataFrame:
    """Versions that end after the next version of the same key begins (touching ends and
    gaps pass; comparisons with null do not count)."""
    return next_version_start(dim, key).where(F.col(VALID_TO) > F.col("next_valid_from"))


def check_temporal(fact: DataFrame, expected: DataFrame, key: str, sk: str) -> DataFrame:
    """Fact rows whose surrogate key ``sk`` differs from a fresh lookup ``expected`` (rows of
    ``key`` and the expected ``sk``), joined on equal non-null ``key``."""
    exp = expected.select(F.col(key).alias("_k"), F.col(sk).alias("_expected"))
    rows = fact.where(F.col(key).isNotNull())
    joined = rows.join(exp, rows[key] == exp["_k"], "inner")
    return joined.where(~F.col(sk).eqNullSafe(F.col("_expected")))


@dataclass(frozen=True)
class Check:
    """A named check: its violations DataFrame and its severity (``error`` or ``warn``)."""

    name: str
    violations: DataFrame
    severity: str = "error"


def check_summary(check: Check) -> DataFrame:
    """One row: test name, severity, violation count and status (pass / warn / fail)."""
    n = check.violations.agg(F.count(F.lit(1)).alias("violations"))
    return n.select(
        F.lit(check.name).alias("test"),
        F.lit(check.severity).alias("severity"),
        F.col("violations").cast("bigint").alias("violations"),
        status(F.col("violations"), check.severity).alias("status"),
    )


def status(violations: Column, severity: str = "error") -> Column:
    """``pass`` without violations, else ``warn`` or ``fail`` by severity."""
    return F.when(violations == 0, F.lit("pass")).otherwise(F.lit("warn" if severity == "warn" else "fail"))


def quality_report(checks: Sequence[Check]) -> DataFrame:
    """One row per check (test, severity, violations, status), as one DataFrame."""
    out = None
    for c in checks:
        row = check_summary(c)
        out = row if out is None else out.unionByName(row)
    return out
