"""Periodic runs against a comparison of all distances."""

import random

import numpy as np
import pyarrow as pa

from dimflow.llm import repeats


def every_run(words):
    """All runs by trying each period in turn; the smallest period of a stretch comes first."""
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(24, 3 * period):
                runs.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def made_up_text(rng):
    words = []
    for _ in range(rng.randint(0, 4)):
        unit = [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.randint(1, 40))]
        words += [unit[i % len(unit)] for i in range(rng.randint(1, 6) * len(unit) + rng.randint(0, 9))]
        words += [rng.choice("abcxyz") for _ in range(rng.randint(0, 10))]
    return rng.choice([" ", "\n", " \t "]).join(words)


def check(texts, found):
    for text, have in zip(texts, found, strict=True):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = every_run(words)
        assert [tuple(r.values()) for r in have["runs"]] == runs
        assert have["collapsed"] == without_repeats(words, runs)


def test_every_run_is_found():
    rng = random.Random(5)
    texts = [made_up_text(rng) for _ in range(2000)]
    check(texts, repeats._search(pa.array(texts)).to_pylist())


def test_overlapping_runs_of_a_fibonacci_word():
    a, b = "a", "ab"
    while len(b) < 600:
        a, b = b, b + a
    check([" ".join(b)], repeats._search(pa.array([" ".join(b)])).to_pylist())


def test_transforms_multiply():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, repeats.PRIME, (2, 16, 3), dtype=np.uint64)
    product = repeats._restore(repeats._transform(a) * repeats._transform(b) % repeats.PRIME)
    for k in range(16):
        want = [sum(int(a[i, c]) * int(b[(k - i) % 16, c]) for i in range(16)) % repeats.PRIME for c in range(3)]
        assert product[k].tolist() == want


def test_odd_rows(spark):
    once = "one two three "
    rows = [(1, None), (2, ""), (3, " \n"), (4, once * 7), (5, once * 8), (5, once * 8), (None, once * 9), (6, "a " * 100_000)]
    # No-break spaces belong to words.
    rows.append((7, "x y " * 24))
    docs = spark.createDataFrame([(*r, "?", 0) for r in rows], "doc_id long, text string, runs string, period int")
    found = docs.select("*", repeats.periodic_runs("text").alias("found")).collect()
    assert len(found) == len(rows)
    check([r.text for r in found if r.doc_id != 6], [r.found.asDict(recursive=True) for r in found if r.doc_id != 6])
    assert [tuple(r.found.runs[0]) for r in found if r.doc_id == 6] == [(0, 100_000, 1)]
    digest = sorted(repeats.run_digest(docs).collect(), key=lambda r: r.doc_id or 0)
    assert [tuple(r[1:6]) for r in digest] == [
        (1, 0, 27, 3, 9000), *[(0, None, None, None, None)] * 4, *[(1, 0, 24, 3, 8000)] * 2,
        (1, 0, 100_000, 1, 100_000_000), (1, 0, 24, 1, 24_000),
    ]
    assert repeats.run_digest(docs.limit(0)).collect() == []
