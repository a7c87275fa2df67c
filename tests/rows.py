"""Small made-up tables for operator tests (no real people or data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def ts(text: str | None) -> dt.datetime | None:
    """'2026-03-10' or '2026-03-10 06:59:24' as a naive datetime."""
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt)


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema)
