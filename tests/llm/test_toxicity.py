"""Toxicity on texts made up for the test, with harmless stand-ins for insults."""

import numpy as np
from pyspark.sql import functions as F

from dimflow.llm import toxicity

GRADES = {0: "", 1: " grumble", 2: " grumble snarl", 3: " grumble snarl roar"}


def corpus(n=400):
    rng = np.random.default_rng(2)
    filler = [f"w{''.join(rng.choice(list('abcdefgh'), 5))}" for _ in range(300)]
    rows = []
    for i in range(n):
        grade = i % 4
        rows.append((i, " ".join(rng.choice(filler, 30)) + GRADES[grade].upper(), grade))
    return rows


def test_severity_follows_the_grades(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string, grade int")
    model = toxicity.fit_severity(docs, docs.where("doc_id < 300"), "grade")
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    scored = docs.where("doc_id >= 300").select("grade", toxicity.severity(model, "text").alias("s"))
    means = [r[0] for r in scored.groupBy("grade").agg(F.avg("s").alias("m")).orderBy("grade").select("m").collect()]
    assert means == sorted(means) and all(abs(m - g) < 0.5 for g, m in enumerate(means))


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "a " * 50000), (None, "x")], "doc_id long, text string")
    none = spark.createDataFrame([(1, 1), (9, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit_severity(docs, none)
    found = docs.select(toxicity.severity(model, "text")).collect()
    assert len(found) == 4 and all(r[0] < 0.01 for r in found)


def test_gradient_finds_the_least_loss():
    rng = np.random.default_rng(0)
    design = rng.integers(0, 2, (500, 3)).astype(np.float32)
    grades = np.clip(design[:, 0] * 2 + rng.integers(0, 2, 500), 0, 3).astype(int)

    def loss(weights, thresholds):
        over = 1 / (1 + np.exp(thresholds - (design @ weights)[:, None]))
        padded = np.pad(over, ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        rows = np.arange(500)
        return -np.log(padded[rows, grades] - padded[rows, grades + 1]).mean() + 5e-3 * (weights**2).sum()

    weights, thresholds = toxicity.fit_ordinal(design, grades, penalty=1e-2)
    best = loss(weights, thresholds)
    for k in range(6):
        step = np.zeros(6)
        for step[k] in (-0.05, 0.05):
            assert loss(weights + step[:3], thresholds + step[3:]) > best - 1e-4
