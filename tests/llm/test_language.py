"""Language models: held-out accuracy, counts against Python's, and odd rows made up for the test."""

from collections import Counter

import numpy as np

from dimflow.llm import language


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf01).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.99


def test_counts_cover_all_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "COUNT_CHARACTERS", 50)
    texts = ["Ab, ab!", "cab 12 ab", "x" * 300]
    df = spark.createDataFrame([("a", t) for t in texts] * 3, "lang string, text string")
    expected = Counter()
    for text in texts * 3:
        plain = "\0" + "\0".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + "\0"
        padded = "\0\0" + plain
        expected.update(padded[i : i + 4] for i in range(len(plain) - 1))
    found = {
        "".join(chr((r.sequence >> 16 * k) & 0xFFFF) for k in (3, 2, 1, 0)): r["count"]
        for r in language.sequence_counts(df).collect()
    }
    assert found == expected


def test_a_model_learns_from_a_bounded_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_TEXTS", 500)
    rows = [("big", f"text {i}") for i in range(4000)] + [("big", "copy")] * 300 + [("small", f"text {i}") for i in range(50)]
    found = language.shared_out(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert len(found) == len(rows)
    learned = {lang: {r.text for r in found if r.lang == lang and r.learned} for lang in ("big", "small")}
    assert 400 < len(learned["big"]) < 600 and len(learned["small"]) == 50
    assert len({r.learned for r in found if r.text == "copy"}) == 1


def test_probabilities_sum_to_one():
    text = language.sequences(language.characters("abracadabra abc bcd"))
    keys, counts = np.unique(text, return_counts=True)
    model = language.fit_models(["x"], keys, counts[:, None].astype(float))
    letters = np.array([0, *map(ord, "abcdr")], np.uint64)
    for context in (0, ord("a"), (ord("a") << 16) + ord("b"), (ord("z") << 16) + ord("b")):
        total = np.exp(model.log_probabilities((np.uint64(context) << np.uint64(16)) | letters)).sum()
        assert 0.8 < total < 1.001


def test_odd_rows(spark):
    rows = [("en", "the cat"), ("de", "der hund"), (None, "text"), ("fr", None), ("en", "\U00020000"), ("en", "12 ?")]
    df = spark.createDataFrame(rows, "lang string, text string")
    model = language.fit_languages(df)
    found = [r.l for r in df.select(language.language(model, "text").alias("l")).collect()]
    assert [f.lang_pred for f in found[:2]] == ["en", "de"] and found[3].lang_pred == found[5].lang_pred == "und"
    none = language.fit_languages(df.limit(0))
    assert none is None and df.select(language.language(none, "text").alias("l")).first().l.lang_pred == "und"
