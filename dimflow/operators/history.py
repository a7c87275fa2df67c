"""Table history and layout on plain Parquet tables: row-level change feed between two
states, schema-merging reads, file layout statistics and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE_TYPES = ("insert", "delete", "update_preimage", "update_postimage")


def change_feed(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Row changes from ``before`` to ``after`` on ``columns`` (nulls equal, text exact):
    ``insert`` (after's values), ``delete`` (before's values), and for a changed key an
    ``update_preimage`` / ``update_postimage`` pair.  Unchanged keys give nothing.

    One full outer join on the key; each side is packed into a struct so the comparison is a
    single null-safe struct equality, and updates expand into their two images."""
    cols = list(columns)
    b = before.select(F.col(key).alias("_bk"), F.struct(*cols).alias("_b"))
    a = after.select(F.col(key).alias("_ak"), F.struct(*cols).alias("_a"))
    j = b.join(a, b["_bk"] == a["_ak"], "full_outer")
    k = F.coalesce(F.col("_ak"), F.col("_bk"))
    images = (
        F.when(F.col("_bk").isNull(), F.array(F.struct(F.lit("insert").alias("t"), F.col("_a").alias("v"))))
        .when(F.col("_ak").isNull(), F.array(F.struct(F.lit("delete").alias("t"), F.col("_b").alias("v"))))
        .when(
            ~F.col("_a").eqNullSafe(F.col("_b")),
            F.array(
                F.struct(F.lit("update_preimage").alias("t"), F.col("_b").alias("v")),
                F.struct(F.lit("update_postimage").alias("t"), F.col("_a").alias("v")),
            ),
        )
    )
    out = j.select(k.alias(key), F.explode(images).alias("_c"))
    return out.select(F.col("_c.t").alias("change_type"), key, *[F.col("_c.v." + c).alias(c) for c in cols])


def apply_change_feed(before: DataFrame, feed: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Replays a change feed onto ``before``: removes deleted and updated keys, adds inserts
    and post-images.  Applying :func:`change_feed` output reproduces the later state."""
    cols = list(columns)
    touched = feed.where(F.col("change_type").isin("delete", "update_preimage")).select(key)
    kept = before.select(key, *cols).join(touched, key, "left_anti")
    added = feed.where(F.col("change_type").isin("insert", "update_postimage")).select(key, *cols)
    return kept.unionByName(added)


def schema_merge(spark: SparkSession, paths: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Reads several Parquet folders whose columns differ as one table: columns are matched
    by name and a column missing from a folder reads as null.  ``columns`` fixes the output
    order.  The merged schema comes from the file footers (``mergeSchema``)."""
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    return df.select(*columns) if columns else df


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of DataFrames with different columns, matched by name, missing ones null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def file_layout(spark: SparkSession, path: str, small_file_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """File count, bytes, rows, small files and mean file size of a Parquet table, from the
    file metadata column (rows are counted per file, in parallel)."""
    df = spark.read.parquet(path)
    per_file = df.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").cast("bigint").alias("total_bytes"),
        F.sum("rows").cast("bigint").alias("total_rows"),
        F.count_if(F.col("file_size") < small_file_bytes).alias("small_files"),
        F.avg("file_size").alias("avg_file_bytes"),
    ).select(F.lit(path).alias("location"), "*")


def file_ranges(df: DataFrame, column: str) -> DataFrame:
    """file_path, and the least and greatest value of a column, for each file that a table is read
    from.  Both are null for a file without values.  Reads that column only."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.min(column).alias("least"), F.max(column).alias("greatest")
    )


def compact(df: DataFrame, path: str, files: int, sort_by: str) -> None:
    """Rewrites ``df`` at ``path`` as at most ``files`` files that cover non-overlapping,
    ascending ``sort_by`` ranges (nulls first), each sorted within, so range filters on
    ``sort_by`` can skip whole files by their min / max statistics."""
    order = F.col(sort_by).asc_nulls_first()
    (
        df.repartitionByRange(files, order)
        .sortWithinPartitions(order)
        .write.mode("errorifexists")
        .parquet(path)
    )
