"""Approximate nearest neighbours by posting lists around centroids.

Centroids are fitted on a bounded sample and linked to a graph that fits in memory.  Every
vector is in the list of its nearest centroid, and in those of others that are nearly as near.
A query finds its nearest centroids by walking the graph, drops those that are much farther than
the first once the lists before them hold enough vectors, and is compared with all vectors in the
lists that are left.  Lists are balanced: a
long one is dealt out over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import written

#: Vectors that centroids are fitted on, and the most centroids.
SAMPLE_ROWS = 20_000
MOST_CENTROIDS = 2_048
#: Vectors for each centroid in a small table, and in one part of a list in any.
LIST_ROWS = 200
PART_ROWS = 20_000
#: Lists that hold a vector and that a query searches, and how many times farther than the
#: nearest centroid theirs may be.
COPIES, COPY_RATIO = 4, 1.15
PROBES, PROBE_RATIO = 48, 1.6
#: The share of all lists that a query searches if that is more than PROBES.  Where vectors lie
#: evenly in all directions, the lists with its neighbours grow in step with all lists.
PROBE_SHARE = 1 / 8
LINKS = 16


@dataclass
class CentroidGraph:
    """Centroids, and for each the numbers of those that it is linked to."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, rounds: int = 12) -> CentroidGraph:
        """Lloyd's iterations from evenly spaced rows; an empty centroid takes a far row."""
        rows = np.unique(sample, axis=0)
        centroids = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
        for _ in range(rounds):
            distance = _squares(rows, centroids)
            owner = distance.argmin(axis=1)
            size = np.bincount(owner, minlength=len(centroids))
            total = np.zeros_like(centroids)
            np.add.at(total, owner, rows)
            centroids[size > 0] = total[size > 0] / size[size > 0, None]
            far = np.argsort(-distance.min(axis=1), kind="stable")[: (size == 0).sum()]
            centroids[size == 0] = rows[far]
        near = np.argsort(_squares(centroids, centroids), axis=1, kind="stable")[:, 1 : LINKS + 1]
        # A ring and long jumps along it keep the graph in one piece.
        here = np.arange(len(centroids))
        jumps = [(here + len(here) // 2**k) % len(here) for k in range(1, 8)] + [(here + 1) % len(here)]
        return cls(centroids, np.concatenate((near, np.stack(jumps, axis=1)), axis=1))

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of about the count nearest centroids, for many vectors at once.

        Each step opens the nearest centroid not yet opened, until all in the beam are.
        """
        beam = min(len(self.centroids), max(count, 8) + 8)
        rows = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        starts = np.linspace(0, len(self.centroids) - 1, beam).astype(int)
        found = np.tile(starts, (len(vectors), 1))
        distance = np.sqrt(_squares(vectors, self.centroids[starts]))
        seen[:, starts] = True
        opened = np.zeros(found.shape, bool)
        while not opened.all():
            first = np.where(opened, np.inf, distance).argmin(axis=1)
            opened[rows[:, 0], first] = True
            new = self.links[found[rows[:, 0], first]]
            far = np.sqrt(((self.centroids[new] - vectors[:, None]) ** 2).sum(axis=2))
            far[seen[rows, new]] = np.inf
            seen[rows, new] = True
            # The same centroid may be linked twice from one place.
            order = np.argsort(new, axis=1, kind="stable")
            twice = np.take_along_axis(new, order, 1)
            again = np.zeros(new.shape, bool)
            np.put_along_axis(again, order[:, 1:], twice[:, 1:] == twice[:, :-1], 1)
            far[again] = np.inf
            distance = np.concatenate((distance, far), axis=1)
            found = np.concatenate((found, new), axis=1)
            opened = np.concatenate((opened, np.isinf(far)), axis=1)
            best = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            distance, found, opened = (np.take_along_axis(x, best, 1) for x in (distance, found, opened))
        return found[:, :count], distance[:, :count]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def usable(vector: str) -> Column:
    """Whether a vector has only finite components, and not only zeros; false for a null."""
    return F.coalesce(
        F.expr(
            f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
            f" and exists({vector}, x -> x != 0)"
        ),
        F.lit(False),
    )


def _lists(graph: CentroidGraph, count: int, ratio: float, sizes: np.ndarray | None = None, least: int = 0):
    """Adds the lists of each vector: of the nearest centroids within ratio of the first, and of
    farther ones until the lists hold least vectors by their sizes."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                vectors = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                found, distance = graph.nearest(vectors, count)
                near = distance <= ratio * distance[:, :1] + 1e-12
                if sizes is not None:
                    near |= np.cumsum(sizes[found], axis=1) - sizes[found] < least
                row, place = np.nonzero(near)
                taken = part.take(pa.array(row))
                yield pa.record_batch([*taken.columns, found[row, place].astype(np.int32)], ["vec_id", "vector", "list"])

    return assign


def _compare(count: int):
    """The count nearest vectors of a list's part for each query that searches it."""

    def compare(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids = vectors["vec_id"].to_numpy()
        matrix = vectors["vector"].combine_chunks().flatten().to_numpy()
        matrix = matrix.reshape(len(ids), -1) if len(ids) else matrix
        out = []
        for query, vector in zip(queries["vec_id"].to_pylist(), queries["vector"], strict=True):
            if len(ids):
                distance = np.sqrt(((matrix - vector.values.to_numpy()) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                best = np.lexsort((ids, distance))[:count]
                out += [(query, int(ids[i]), float(distance[i])) for i in best if np.isfinite(distance[i])]
        columns = list(zip(*out, strict=True)) or [()] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the nearest vectors found for each query.

    Both tables have vec_id and embedding.  score is the Euclidean distance in double precision;
    ties go to the smaller vec_id.  A vector is no neighbour of a query with its own id, and
    counts once if its id is repeated.  Vectors that are null, zero, or not finite throughout
    take no part, nor do those of another length than most of the sample.
    """
    def ready(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(
            F.col("vec_id").isNotNull() & usable("vector")
        )

    vectors, queries = ready(vectors), ready(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = np.array([len(v) for v in sample["vector"]])
    width = int(np.bincount(sizes).argmax())
    chosen = sample.filter(pa.array(sizes == width))["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    total = vectors.count()
    graph = CentroidGraph.fit(chosen, int(np.clip(total // LIST_ROWS, 1, min(MOST_CENTROIDS, len(chosen) // 8 + 1))))
    fitting = F.size("vector") == width
    schema = "vec_id long, vector array<double>, list int"
    lists = written(vectors.where(fitting).mapInArrow(_lists(graph, COPIES, COPY_RATIO), schema), "lists")
    # One row for each centroid, so at most MOST_CENTROIDS.
    rows = lists.groupBy("list").agg(F.count("*").alias("rows")).collect()
    sizes = np.zeros(len(graph.centroids), np.int64)
    sizes[[r.list for r in rows]] = [r.rows for r in rows]
    parts = [(number, math.ceil(size / PART_ROWS)) for number, size in enumerate(sizes.tolist())]
    parts = vectors.sparkSession.createDataFrame(parts, "list int, parts int")
    dealt = F.expr("cast(pmod(xxhash64(vec_id), parts) as int)")
    lists = lists.join(F.broadcast(parts), "list").select(*lists.columns, dealt.alias("part"))
    probes = max(PROBES, math.ceil(PROBE_SHARE * len(graph.centroids)))
    # A vector is in COPIES lists at most, so these hold count others than the query.
    least = COPIES * (count + 1)
    searches = queries.where(fitting).mapInArrow(_lists(graph, probes, PROBE_RATIO, sizes, least), schema)
    each = F.explode(F.expr("sequence(0, greatest(parts, 1) - 1)"))
    searches = searches.join(F.broadcast(parts), "list").select(*searches.columns, each.alias("part"))
    found = (
        lists.groupBy("list", "part")
        .cogroup(searches.groupBy("list", "part"))
        .applyInArrow(_compare(count), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one by id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
