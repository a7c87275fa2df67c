"""The greatest inner products against a comparison with every vector."""

import math
from fractions import Fraction

import pytest

from dimflow.llm import inner_products


def exact(rows, count=5):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = max(whole.get(i, []), v)
    whole = {i: [math.floor(Fraction(x) * 256) for x in v] for i, v in whole.items()}
    out = []
    for q in sorted(i for i in whole if i % 50 == 0):
        scores = [
            (-min(max(sum(a * b for a, b in zip(v, whole[q])), -(2**63)), 2**63 - 1), i)
            for i, v in whole.items()
            if i != q and len(v) == len(whole[q])
        ]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return out


def found(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("tile", [1_000_000, 40])
def test_odd_rows(spark, monkeypatch, tile):
    monkeypatch.setattr(inner_products, "TILE_NUMBERS", tile)
    monkeypatch.setattr(inner_products, "FAN_IN", 2)
    rows = [(i, [math.sin(i * k) for k in (1, 2, 3)]) for i in range(120)]
    rows += [(i, [0.5, -0.25, 1 / 3]) for i in range(150, 181)]
    rows += [(200, None), (250, [0.0, 0.0, 0.0]), (300, [None, 1.0, 1.0]), (350, [float("nan"), 1.0, 1.0])]
    rows += [(400, [float("inf"), 0.0, 1.0]), (450, [1.0, 2.0]), (500, []), (None, [1.0, 1.0, 1.0]), (-50, [1.0, 1.0, 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")
    every = lambda d: inner_products.greatest_inner_products(d, d.where("vec_id % 50 = 0"))
    want = exact(rows)
    assert found(every(df)) == want
    assert found(every(df.unionByName(df))) == want
    assert found(every(df.limit(0))) == []
    assert [r[2] for r in want if r[0] == 450] == []


def test_numbers_beyond_double_precision(spark):
    rows = [(0, [2.0**40 + 1, 2.0**-8, 3.0]), (1, [2.0**41 + 3, 1.0, 0.5]), (2, [2.0**41 + 3, 1.0, 0.75]), (3, [-1e300, 0.0, 0.0]), (4, [1e307, 1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(inner_products.greatest_inner_products(df, df.where("vec_id = 0"))) == exact(rows)


def test_whole_table(spark, tiny):
    df = spark.read.parquet(f"{tiny}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    assert found(inner_products.embedding_inner_products(spark, tiny)) == exact(rows)
