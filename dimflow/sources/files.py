"""File sources and sinks: Parquet tables, typed CSV loads and row-count audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_scan(spark: SparkSession, location: str) -> DataFrame:
    """Reads a written table (a Parquet file or folder).  Projections and filters applied to
    the result reach the scan as ``ReadSchema`` and ``PushedFilters``."""
    return spark.read.parquet(location)


def table_write(df: DataFrame, location: str, mode: str = "errorifexists", partition_by=None) -> None:
    """Stores a model by full rebuild at ``location``.  The default refuses to replace an
    existing folder: a new state always goes to a new location, because overwriting the
    folder a plan is reading from destroys the input."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def csv_load(
    spark: SparkSession,
    path: str,
    schema: str,
    multiline: bool = True,
) -> DataFrame:
    """Loads a UTF-8 CSV file with a header by column position under a declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty field is null.
    Any value that does not parse fails the load (``FAILFAST``), and a missing file fails
    at planning time.  ``multiline`` quoted fields make a file unsplittable, so switch it
    off for large files known to have none.  Spaces around values are kept as delivered."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_write(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Writes a table as CSV with a header, quoting fields with commas, quotes or line breaks
    by doubling quotes; nulls become empty fields.  No file gets more than ``rows_per_file`` rows,
    since one task reads a whole file where quoted fields may hold line breaks."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("maxRecordsPerFile", rows_per_file)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_row_counts(tables: Mapping[str, DataFrame], expected: Mapping[str, int] | None = None) -> DataFrame:
    """Row count per loaded table (``table_name``, ``row_count``), one distributed count per
    table unioned into one result; with ``expected`` adds ``expected`` and ``matches``."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        if expected is not None:
            want = expected.get(name)
            row = row.withColumn("expected", F.lit(want).cast("bigint")).withColumn(
                "matches", F.col("row_count") == F.col("expected")
            )
        out = row if out is None else out.unionByName(row)
    return out
