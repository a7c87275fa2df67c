"""Distinct counts over any set of loads from small summaries that each load leaves behind.

A sketch of a column takes a few tens of kilobytes, however many rows it has seen, and sketches of
several loads merge into that of all their rows.  So a question about many loads reads their sketches
and none of their rows, and a value that comes in several loads still counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size.  Estimates are off by about 1.04 / sqrt(2 ** LG_K), 0.4%.
LG_K = 16
ROWS = "rows"


def sketch(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: the number of rows, and a sketch of the values of each column.

    A null is no value.  A column without any gets an empty sketch."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(ROWS), *[F.hll_sketch_agg(c, LG_K).alias(c) for c in columns])


def merge_sketches(sketches: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The sketches of all rows of each group of ``by``, in the form that :func:`sketch` gives."""
    return sketches.groupBy(*by).agg(F.sum(ROWS).alias(ROWS), *[F.hll_union_agg(c).alias(c) for c in columns])


def estimates(sketches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``sketches`` with the estimated number of different values in place of each sketch."""
    return sketches.withColumns({c: F.hll_sketch_estimate(c) for c in columns})
