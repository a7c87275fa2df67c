"""Exact search for the vectors with the greatest inner product, in whole numbers.

Vectors are dealt out into shards and queries into blocks, both of bounded size.  Each pair of a
shard and a block is a task of its own: a matrix product gives all its scores, and only the best
few of each query leave it.  These short lists are then merged in a tree, a few shards at a time,
so that nothing is compared twice and no task holds what all shards found for a query.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A component x counts as floor(LEVELS * x).
LEVELS = 256
#: Numbers in the vectors of a shard or of a block of queries.
TILE_NUMBERS = 1_000_000
#: Scores that a task holds at once.
PRODUCT_NUMBERS = 4_000_000
#: Lists merged into one at each level of the tree.
FAN_IN = 16
#: Whole numbers up to this are exact in double precision.
_EXACT = 2**53

_whole = np.frompyfunc(lambda x: math.floor(Fraction(x) * LEVELS), 1, 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, exactly: as doubles while these hold every partial sum, else as
    Python's numbers, kept within a long."""
    with np.errstate(over="ignore"):
        a, b = np.floor(queries * LEVELS), np.floor(vectors * LEVELS)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < _EXACT:
        return a @ b.T
    return np.clip(_whole(queries) @ _whole(vectors).T, -(2**63), 2**63 - 1)


def _select(count: int):
    """The count best vectors of one shard for each query of one block."""

    def select(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("vec_id")
        ids, asked = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        found = []
        if len(ids) and len(asked):
            shard, block = _matrix(vectors["vector"]), _matrix(queries["vector"])
            step = max(1, PRODUCT_NUMBERS // len(ids))
            for at in range(0, len(asked), step):
                scores = _products(block[at : at + step], shard)
                own = asked[at : at + step, None] == ids
                scores[own] = -np.inf
                wanted = min(count, len(ids))
                least = np.partition(scores, len(ids) - wanted, axis=1)[:, len(ids) - wanted, None]
                above, level = scores > least, scores == least
                # Of equal scores the first are taken: ids ascend.
                room = wanted - above.sum(axis=1, keepdims=True)
                taken = (above | (level & (np.cumsum(level, axis=1, dtype=np.int32) <= room))) & ~own
                row, place = np.nonzero(taken)
                found.append((asked[at + row], ids[place], scores[row, place].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        tile = (vectors if len(ids) else queries)["shard"][0].as_py()
        return pa.table([*columns, np.full(len(columns[0]), tile, np.int64)], ["query_id", "vec_id", "score", "shard"])

    return select


def _usable(df: DataFrame) -> DataFrame:
    """vec_id, vector and width; one row for each id, the greatest vector if they differ."""
    rows = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & finite)
    return rows.groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("width", F.size("vector"))


def _best(lists: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def greatest_inner_products(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the count best vectors for each query, or of
    all if there are fewer.

    Both tables have vec_id and embedding; other columns are ignored.  score is the inner product
    of the components' floor(256 * x), and ties go to the smaller vec_id.  A vector is no answer to
    a query with its own id, and vectors answer only queries of their own length.  Null ids,
    null vectors and those with null or non-finite components take no part.  An id that is repeated
    counts once.  A score beyond a long counts as the nearest long.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    rows, width = vectors.agg(F.count("*"), F.max("width")).first()
    tile_rows = max(1, TILE_NUMBERS // max(width or 1, 1))
    shards, blocks = (max(1, math.ceil(n / tile_rows)) for n in (rows, queries.count()))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own)
        return df.select("*", part, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    keys = ("width", "shard", "block")
    lists = (
        dealt(vectors, "shard", shards, "block", blocks)
        .groupBy(*keys)
        .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*keys))
        .applyInArrow(_select(count), "query_id long, vec_id long, score long, shard long")
    )
    while shards > FAN_IN:
        lists = _best(lists.withColumn("shard", F.expr(f"shard div {FAN_IN}")), ["query_id", "shard"], count)
        shards = math.ceil(shards / FAN_IN)
    return _best(lists, ["query_id"], count).select("query_id", "rank", "vec_id", "score")


def embedding_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth one by id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return greatest_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
