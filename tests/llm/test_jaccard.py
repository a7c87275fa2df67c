"""The similarity join against a comparison of every pair, on texts made up for the test."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dimflow.llm import jaccard


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    return sorted((doc_id, len(s), least[x]) for (doc_id, _), s, x in zip(rows, sets, label))


def corpus(seed, bases=12, copies=25):
    """Base texts with copies in which a few words change, sharing some sentences."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(4))
    common = [" ".join(word() for _ in range(12)) for _ in range(3)]
    texts = [None, "", " \t\n", "One", "one", "one two three", "One two  three", " ", "word " * 3000]
    for _ in range(bases):
        base = [word() for _ in range(rng.choice((5, 9, 40, 120)))] + rng.choice(common).split()
        for _ in range(rng.randrange(1, copies)):
            own = list(base)
            for _ in range(rng.randrange(0, 4)):
                own[rng.randrange(len(own))] = word()
            texts.append(rng.choice((" ", "\n")).join(own))
    rng.shuffle(texts)
    return [(1000 - 3 * i, text) for i, text in enumerate(texts)]


def found(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    return sorted(map(tuple, jaccard.shingle_components(docs).collect()))


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    rows = corpus(1)
    expected = brute_force(rows)
    assert found(spark, rows) == expected
    # Small packs, buckets and tiles take the ways that a large corpus takes.
    monkeypatch.setattr(jaccard, "PACK_SHINGLES", 2000)
    monkeypatch.setattr(jaccard, "TILE_SHINGLES", 700)
    assert found(spark, rows) == expected


def test_repeated_ids_and_empty_table(spark):
    text = "a b c d e f g"
    assert found(spark, [(7, text), (7, text), (3, text.upper())]) == [(3, 3, 3), (7, 3, 3), (7, 3, 3)]
    assert found(spark, []) == []


def test_each_pair_of_tiles_is_dealt_out(spark, monkeypatch):
    """A cluster is more than one task's work, so its pairs of tiles must not stay together."""
    grouped = []
    monkeypatch.setattr(jaccard, "components", lambda edges: grouped.append(edges) or edges.toDF("node", "component"))
    candidates = spark.createDataFrame([(1, 2, [5, 6]), (2, 2, [5, 6])], "class_id long, n_shingles int, shared array<long>")
    jaccard.class_components(candidates)
    plan = grouped[-1]._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(cluster" in plan and "tile_a" in plan.split("hashpartitioning(cluster")[1].splitlines()[0]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=1, max_size=40), st.booleans())
def test_tree_finds_every_link(sets, two_sides):
    side = np.arange(len(sets)) % 2 if two_sides else np.zeros(len(sets), int)
    arrays = [np.array(sorted(s), np.int64) for s in sets]
    labels = jaccard.linked_labels(arrays, np.array([len(s) for s in sets]), side, 75)
    expected = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            if (not len(set(side)) > 1 or side[i] != side[j]) and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                expected[expected == expected[i]] = expected[j]
    pairs = lambda x: {(i, j) for i in range(len(x)) for j in range(i) if x[i] == x[j]}
    assert pairs(labels) == pairs(expected)
