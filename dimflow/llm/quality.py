"""Text quality by a generalised additive model with pairwise interactions.

Each text is described by a few shares and means.  Shallow trees are boosted on one feature
after the other, round and round, and add up to one lookup table for each feature; then the
pairs of features that explain most of what is left get tables of their own.  A score is the
sum of one table entry for each feature and pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.hashing import Words, chunks
from dimflow.llm.sampling import labelled_sample

#: Labelled documents that the model is fitted on.
SAMPLE_ROWS = 20_000
BINS = 24
ROUNDS = 150
PAIRS = 6
PAIR_BINS = 8
RATE = 0.15
GOOD_SCORE = 0.7

FEATURES = (
    "words", "mean word bytes", "distinct word share", "repeated word share",
    "upper-case share", "digit share", "symbol share", "punctuation share", "line break share",
    "share of words after the same two words",
)
_KINDS = [
    np.array([chr(b).isupper() and b < 128 for b in range(256)]),
    np.isin(np.arange(256), list(b"0123456789")),
    np.isin(np.arange(256), list(b"#$%&*|<>{}[]~^=+@\\/_")),
    np.isin(np.arange(256), list(b".,;:!?\"'()-")),
    np.arange(256) == 10,
]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; all zero for a null or empty text."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, data, offsets in chunks(texts):
        words = Words(data, offsets)
        count, size = np.diff(words.before), np.maximum(np.diff(offsets), 1)
        some = np.maximum(count, 1)
        own = out[row : row + len(count)]
        text = np.repeat(np.arange(len(count)), count)
        own[:, 0] = count
        own[:, 1] = np.bincount(text, words.end - words.start, len(count)) / some
        key = words.hashes + text.astype(np.uint64)
        order = np.argsort(key, kind="stable")
        new = np.ones(len(key), bool)
        new[order[1:]] = key[order[1:]] != key[order[:-1]]
        own[:, 2] = np.bincount(text, new, len(count)) / some
        same = np.zeros(len(key), bool)
        same[1:] = key[1:] == key[:-1]
        own[:, 3] = np.bincount(text, same, len(count)) / some
        for k, kind in enumerate(_KINDS, 4):
            total = np.concatenate(([0], np.cumsum(kind[data])))
            own[:, k] = np.diff(total[offsets]) / size
        run = key.copy()
        run[2:] += key[1:-1] * np.uint64(3) + key[:-2] * np.uint64(7)
        order = np.argsort(run, kind="stable")
        again = np.zeros(len(run), bool)
        again[order[1:]] = run[order[1:]] == run[order[:-1]]
        own[:, 9] = np.bincount(text, again, len(count)) / some
    return out


@dataclass
class QualityModel:
    """Bin edges and a table for each feature, and tables for pairs on coarser bins."""

    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)
    base: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for k, edges in enumerate(self.edges):
            total += self.tables[k][np.searchsorted(edges, features[:, k], side="right")]
        for i, j, table in self.pairs:
            a, b = (np.searchsorted(self.pair_edges[k], features[:, k], side="right") for k in (i, j))
            total += table[a, b]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton steps of the best tree of at most three leaves over ordered bins."""
    def leaf(a: int, b: int) -> float:
        return gradient[a:b].sum() / (weight[a:b].sum() + 1)

    def gain(a: int, b: int) -> tuple[float, int]:
        g, w = np.cumsum(gradient[a:b])[:-1], np.cumsum(weight[a:b])[:-1]
        all_g, all_w = gradient[a:b].sum(), weight[a:b].sum()
        if not len(g):
            return 0.0, a
        parts = g**2 / (w + 1) + (all_g - g) ** 2 / (all_w - w + 1) - all_g**2 / (all_w + 1)
        return float(parts.max()), a + int(parts.argmax()) + 1

    n = len(gradient)
    _, cut = gain(0, n)
    (left, left_cut), (right, right_cut) = gain(0, cut), gain(cut, n)
    cuts = sorted({0, cut, left_cut if left >= right else right_cut, n})
    step = np.zeros(n)
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        step[a:b] = leaf(a, b)
    return step


def fit_tables(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit the tables to labels of 0 and 1."""
    def cut(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]

    mean = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(cut(BINS), np.zeros((features.shape[1], BINS)), cut(PAIR_BINS), [], np.log(mean / (1 - mean)))
    if len(np.unique(labels)) < 2:
        return model
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, features.T, strict=True)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(model.pair_edges, features.T, strict=True)]
    total = np.full(len(labels), model.base)
    for _ in range(ROUNDS):
        for k, place in enumerate(bins):
            chance = 1 / (1 + np.exp(-total))
            step = RATE * _tree(
                np.bincount(place, labels - chance, BINS), np.bincount(place, chance * (1 - chance), BINS)
            )
            model.tables[k] += step
            total += step[place]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        place = coarse[i] * PAIR_BINS + coarse[j]
        size = PAIR_BINS**2
        return place, np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size)

    def gain(pair: tuple[int, int]) -> float:
        _, gradient, weight = cells(*pair)
        return -float((gradient**2 / (weight + 1)).sum())

    for i, j in sorted(combinations(range(len(bins)), 2), key=gain)[:PAIRS]:
        table = np.zeros(PAIR_BINS**2)
        for _ in range(10):
            place, gradient, weight = cells(i, j)
            step = RATE * gradient / (weight + 3)
            table += step
            total += step[place]
        model.pairs.append((i, j, table.reshape(PAIR_BINS, PAIR_BINS)))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most rows labelled documents; labels has doc_id and the label, 0 or 1."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.array(text_features(batch.column(0)).ravel())
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(FEATURES)
            yield pa.record_batch([pa.ListArray.from_arrays(offsets, flat), batch.column(1)], ["features", "label"])

    sample = labelled_sample(docs, labels, label, rows).mapInArrow(describe, "features array<double>, label int")
    table = sample.toArrow()
    features = np.array(table["features"].to_pylist()).reshape(-1, len(FEATURES))
    if not len(features):
        return QualityModel([np.zeros(0)] * len(FEATURES), np.zeros((len(FEATURES), 1)), [np.zeros(0)] * len(FEATURES))
    rows_in_order = np.lexsort(features.T)
    return fit_tables(features[rows_in_order], table["label"].to_numpy()[rows_in_order].clip(0, 1))


def quality(model: QualityModel, text: Column | str) -> Column:
    """The score of a text column, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_features(texts)))

    return score.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from 0.7 on) of every document.

    A quarter of the documents, by a checksum of their id, is held out of the fit.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        quality(model, F.col("text").cast("string")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
