"""Nearest neighbours against a comparison with every vector."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from dimflow.llm import neighbours


def exact(rows, count=10):
    good = {
        i: np.array(v, float) for i, v in rows
        if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)
    }
    ids = np.array(sorted(good))
    matrix = np.array([good[i] for i in ids])
    out = {}
    for q in ids[ids % 100 == 0]:
        distance = np.sqrt(((matrix - good[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:count]
        out[int(q)] = [(int(ids[i]), float(distance[i])) for i in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        assert r.rank == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_recall(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, have = exact(rows), found(neighbours.embedding_neighbours(spark, sf01))
    assert want.keys() == have.keys()
    hits = [len({i for i, _ in want[q]} & {i for i, _ in have[q]}) / 10 for q in want]
    assert np.mean(hits) >= 0.95


def test_recall_with_a_thousand_lists(spark, tmp_path):
    rows, width = 200_000, 64
    matrix = np.random.default_rng(2).normal(size=(rows, width))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    embedding = pa.FixedSizeListArray.from_arrays(pa.array(matrix.ravel()), width).cast(pa.list_(pa.float64()))
    pq.write_table(pa.table({"vec_id": np.arange(rows), "embedding": embedding}), tmp_path / "v.parquet", row_group_size=20_000)
    vectors = spark.read.parquet(str(tmp_path / "v.parquet"))
    have = found(neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 1000 = 0")))
    hits = []
    for query in range(0, rows, 1000):
        likeness = matrix @ matrix[query]
        likeness[query] = -np.inf
        hits.append(len(set(np.argsort(-likeness)[:10].tolist()) & {i for i, _ in have[query]}) / 10)
    assert np.mean(hits) >= 0.95, np.mean(hits)


def test_every_query_gets_its_neighbours(spark):
    """Outliers have centroids of their own, and copies of one vector share a centroid."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(3000)]
    rows[100] = (100, [90.0] * 8)
    rows[200] = (200, [-70.0, *[50.0] * 7])
    rows += [(3000 + i, [9.0, *[1.0] * 7]) for i in range(500)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want, have = exact(rows), found(neighbours.nearest_neighbours(df, df.where("vec_id % 100 = 0")))
    assert want.keys() == have.keys() and all(len(v) == 10 for v in have.values())
    hits = [len({i for i, _ in want[q]} & {i for i, _ in have[q]}) / 10 for q in want]
    assert np.mean(hits) >= 0.95


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 7)
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(40)]
    rows += [(100, [1.0, 1.0, 1.0]), *[(i, [1.0, 1.0, 1.0]) for i in range(101, 130)]]
    rows += [(200, None), (300, [0.0, 0.0, 0.0]), (400, [None, 1.0, 1.0]), (500, [float("nan"), 1.0, 1.0]), (600, [float("inf"), 0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    every = lambda d: neighbours.nearest_neighbours(d, d.where("vec_id % 100 = 0"))
    assert found(every(df)) == exact(rows)
    assert found(every(df.limit(0))) == {}
    assert found(every(df.unionByName(df))) == exact(rows)
