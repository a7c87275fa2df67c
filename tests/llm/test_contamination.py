"""Benchmark items in documents against a search for their text, and edited copies made up for the test."""

import random

import pyarrow as pa

from dimflow.llm import contamination


def test_all_copies_are_found_and_nothing_else(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf01}/benchmark.parquet").collect()
    exact = {(d.doc_id, i.item_id) for i in items for d in docs if i.text in d.text}
    rows = contamination.contaminated_documents(spark, sf01).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert exact <= found and len(found - exact) <= 0.02 * len(exact)
    assert min(r.similarity for r in rows) >= 0.75


def test_edited_copies_and_odd_rows(spark, monkeypatch):
    rng = random.Random(1)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    item = words(40)
    one, many = list(item), list(item)
    one[20] = "other"
    for i in range(0, 40, 8):
        many[i] = "other"
    texts = [words(30) + item + words(30), words(3) + one + words(300), words(9) + many, item[:36], [], words(9), words(20000) + item]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    items = [(1, " ".join(item)), (2, None), (3, "too short"), (4, " ".join(words(25))), (1, " ".join(item))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        rows = docs.select("doc_id", contamination.benchmark_hits(benchmark, "text").alias("h")).collect()
        return {r.doc_id: {h.item_id for h in r.h} for r in rows}

    expected = {0: {1}, 1: {1}, 2: set(), 3: {1}, 4: set(), 5: set(), 6: {1}, 99: set()}
    assert found() == expected
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 2)
    assert found() == expected
    assert docs.select(contamination.benchmark_hits(benchmark.limit(0), "text").alias("h")).where("size(h) > 0").count() == 0


def test_no_edited_copy_over_the_threshold_is_missed():
    # Copies of items of all lengths, with words replaced at random places or at the end.
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    items = [words(n) for n in range(5, 125)]
    ready = contamination.Benchmark.of([(i, " ".join(item)) for i, item in enumerate(items)])
    texts, expected = [], []
    for i, item in enumerate(items):
        for edits in range(1 + len(item) // 6):
            for places in (range(len(item) - edits, len(item)), rng.sample(range(len(item)), edits)):
                copy = list(item)
                for place in places:
                    copy[place] = words(1)[0]
                hashes = contamination.Words(*next(contamination.chunks(pa.array([" ".join(copy)])))[1:]).hashes
                score = ready.similarity(contamination.shingle_hashes(hashes), i)
                texts.append(" ".join(words(20) + copy + words(20)))
                expected.append({i} if score >= contamination.THRESHOLD else set())
    found = [{hit["item_id"] for hit in hits} for hits in ready.hits(pa.array(texts))]
    missed = sum(not want <= have for want, have in zip(expected, found, strict=True))
    assert sum(map(len, expected)) > 500 and missed == 0, (missed, sum(map(len, expected)))


def test_similarity_is_the_same_in_several_passes(spark, monkeypatch):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    opening = words(12)
    items = [opening + words(20) for _ in range(12)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join([*t[:-2], "other", "end"])) for i, t in enumerate(items)], "doc_id long, text string")

    def found():
        rows = docs.select("doc_id", contamination.benchmark_hits(benchmark, "text").alias("h")).collect()
        return {(r.doc_id, h.item_id): round(h.similarity, 9) for r in rows for h in r.h}

    once = found()
    assert {(i, i) for i in range(12)} <= once.keys()
    monkeypatch.setattr(contamination, "ITEMS_PER_PASS", 3)
    assert found() == once
