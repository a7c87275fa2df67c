"""Quality scores: held-out accuracy, and odd rows made up for the test."""

import pyarrow as pa

from dimflow.llm import quality


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").where("quality is not null")
    scored = quality.document_quality(spark, sf01).where("held_out").join(labels, "doc_id")
    rows = scored.select("quality", "predicted").collect()
    assert len(rows) > 500
    assert sum(r.quality == r.predicted for r in rows) / len(rows) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "word " * 40000)], "doc_id long, text string")
    for labels in ([], [(1, 1)], [(2, 1), (2, 0), (7, 1), (2, None)]):
        model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        found = [r[0] for r in docs.select(quality.quality(model, "text")).collect()]
        assert len(found) == 3 and all(0 <= s <= 1 for s in found)


def test_features_by_hand():
    found = dict(zip(quality.FEATURES, quality.text_features(pa.array(["x", "Ab ab c1 !\n"]))[1], strict=True))
    assert found["words"] == 4 and found["mean word bytes"] == 7 / 4
    assert found["distinct word share"] == 3 / 4 and found["repeated word share"] == 1 / 4
    assert found["upper-case share"] == found["digit share"] == found["line break share"] == 1 / 11
