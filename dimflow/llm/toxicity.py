"""Severity of toxic language by cumulative-link ordinal regression on words.

Grades are ordered: 0 is clean, higher is worse.  One weight for each word is shared by all
thresholds, P(grade > k) = sigmoid(weights . words - threshold_k), and the expected severity of
a text is the sum of these probabilities over k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.hashing import NOT_LETTER, Words, chunks, distinct
from dimflow.llm.sampling import labelled_sample

#: Labelled documents that the model is fitted on, and words that it may weigh.
SAMPLE_ROWS = 10_000
MOST_WORDS = 1024
#: Lengths of the word beginnings that count as terms beside whole words.
STEM_BYTES = (4, 6, 7)
#: A word is weighed when its link with the grade is this many standard errors from none.
LEAST_EVIDENCE = 5.0
TOXIC_SEVERITY = 0.5


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words and word stems, and the text that each is from."""
    words = Words(data, offsets, NOT_LETTER)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.before))
    found = [(words.hashes, np.arange(len(text))), *(words.stems(n) for n in STEM_BYTES)]
    return np.concatenate([h for h, _ in found]), text[np.concatenate([w for _, w in found])]


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and the thresholds between grades in order."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: pa.Array) -> np.ndarray:
        """The expected grade of each text; a null or empty text is scored by thresholds alone."""
        logits = np.zeros(len(texts))
        for row, data, offsets in chunks(texts):
            terms, text = text_terms(data, offsets)
            if len(self.words) and len(terms):
                place = np.minimum(np.searchsorted(self.words, terms), len(self.words) - 1)
                hit = self.words[place] == terms
                once = distinct(text[hit] * len(self.words) + place[hit])
                np.add.at(logits, row + once // len(self.words), self.weights[once % len(self.words)])
        return (1 / (1 + np.exp(self.thresholds - logits[:, None]))).sum(axis=1)


def _places(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where the words stand in the sorted vocabulary; those that it lacks are left out."""
    place = np.searchsorted(vocabulary, words)
    inside = place < len(vocabulary)
    place, words = place[inside], words[inside]
    return place[vocabulary[place] == words]


def _design(words: list[np.ndarray], grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that tell most about the grade, and a row of 0 and 1 for each text.

    words has each text's distinct words.  Texts are gone through one by one, to hold little.
    """
    everything = np.concatenate(words)
    everything.sort()
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(everything)), bool), everything[1:] != everything[:-1])))
    texts = np.diff(first, append=len(everything))
    vocabulary, texts = everything[first[texts >= 3]], texts[texts >= 3]
    del everything, first
    share, covariance = texts / len(words), np.zeros(len(vocabulary))
    for own, centred in zip(words, grades - grades.mean(), strict=True):
        covariance[_places(vocabulary, own)] += centred
    error = np.sqrt(np.maximum(len(words) * share * (1 - share), 1e-9)) * max(grades.std(), 1e-9)
    evidence = np.abs(covariance) / error
    chosen = np.sort(np.argsort(-evidence, kind="stable")[:MOST_WORDS])
    vocabulary = vocabulary[chosen[evidence[chosen] >= LEAST_EVIDENCE]]
    design = np.zeros((len(words), len(vocabulary)), np.float32)
    for row, own in zip(design, words, strict=True):
        row[_places(vocabulary, own)] = 1
    return vocabulary, design


def fit_ordinal(
    design: np.ndarray, grades: np.ndarray, penalty: float = 1e-4, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of least penalised log-loss, by Adam's gradient steps."""
    top = max(1, int(grades.max(initial=0)))
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    start = np.log((1 - above) / above)
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    state = np.concatenate((np.zeros(design.shape[1]), start[:1], gaps))
    n_words = design.shape[1]
    mean, square = np.zeros_like(state), np.zeros_like(state)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, first, gap = state[:n_words], state[n_words], np.exp(state[n_words + 1 :])
        thresholds = first + np.concatenate(([0], np.cumsum(gap)))
        over = 1 / (1 + np.exp(thresholds - (design @ weights.astype(np.float32))[:, None]))
        # P(grade = g) is the difference of two neighbouring columns.
        padded = np.pad(over, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = padded * (1 - padded)
        chance = np.maximum(padded[rows, grades] - padded[rows, grades + 1], 1e-9)
        upper, lower = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_threshold = np.zeros(top + 2)
        np.add.at(by_threshold, grades, upper / len(grades))
        np.add.at(by_threshold, grades + 1, -lower / len(grades))
        by_threshold = by_threshold[1:-1]
        gradient = np.concatenate(
            (
                design.T @ ((lower - upper) / len(grades)).astype(np.float32) + penalty * weights,
                [by_threshold.sum()],
                np.cumsum(by_threshold[::-1])[::-1][1:] * gap,
            )
        )
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        state -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    gap = np.exp(state[n_words + 1 :])
    return state[:n_words], state[n_words] + np.concatenate(([0], np.cumsum(gap)))


def fit_severity(
    docs: DataFrame, labels: DataFrame, grade: str = "toxic", rows: int = SAMPLE_ROWS
) -> SeverityModel:
    """Fit on at most rows labelled documents; labels has doc_id and the grade, 0 or more.

    Without any labelled text the model finds nothing toxic.  The sample meets in one task, and only
    the fitted model comes back.
    """

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, data, offsets in chunks(batch.column(0)):
                terms, text = text_terms(data, offsets)
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(1, len(offsets) - 1))
                found += [distinct(own).tobytes() for own in np.split(terms[order], cuts)]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1)], ["words", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(w.as_buffer(), np.uint64), max(g.as_py(), 0)) for b in batches for w, g in zip(*b.columns)]
        words, grades = [w for w, _ in held], np.array([g for _, g in held], np.int64)
        if grades.any():
            order = np.lexsort((grades, [len(w) for w in words]))
            vocabulary, design = _design([words[i] for i in order], grades[order])
            model = (vocabulary, *fit_ordinal(design, grades[order]))
            yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in model], ["words", "weights", "thresholds"])

    sample = labelled_sample(docs, labels, grade, rows).mapInArrow(distinct_words, "words binary, label int")
    model = sample.repartition(1).mapInArrow(fit, "words binary, weights binary, thresholds binary").first()
    if model is None:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 20.0))
    return SeverityModel(np.frombuffer(model.words, np.uint64), np.frombuffer(model.weights), np.frombuffer(model.thresholds))


def severity(model: SeverityModel, text: Column | str) -> Column:
    """The expected severity of a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.severity(texts))

    return score.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, expected severity, and toxic (severity of at least a half) of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select(F.col("doc_id").cast("long"), severity(model, F.col("text").cast("string")).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= TOXIC_SEVERITY)
