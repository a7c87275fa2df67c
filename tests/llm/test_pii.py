"""Personal data against Python's own regular expressions, on texts made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from dimflow.llm import pii

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits):
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def expected(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), rank, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


# Invented addresses and numbers.
PARTS = [
    "a.b@c.de", "x@y", "@", "ab@cd.ef_gh@ij.kl", "..", ".", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0255.1.1.01",
    "4111 1111 1111 1111", "4111-1111-1111-1111", "4111  1111 1111 1111", "378282246310005", "+1 (555) 010-0099", "+1",
    "+49 30 1234567", "+", "5", " ", "-", "é", "\U0001f600", "\x01", "\n", "word", "(", ")", "$1", "\\",
]


def test_patterns_equal_python(spark):
    rng = random.Random(5)
    texts = [None, "", "5" * 30000, "1 " * 20000, "a." * 20000 + "@b" + ".c" * 20000, "+" + "1" * 9000]
    texts += ["".join(rng.choices(PARTS, k=rng.randrange(1, 14))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", pii.pattern_spans(F.col("text")).alias("s")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.s] == expected(texts[row.doc_id]), texts[row.doc_id]


def test_revealing_words_are_removed(spark):
    # An invented person: the name stands beside one address in different contexts, other words don't.
    named = [f"{w} Zebulon writes from z@mail.example {w} again" for w in ("today", "monday", "later", "often")]
    others = [f"someone else writes from far away again number {i}" for i in range(200)]
    rows = [(i, t, "en") for i, t in enumerate([*named, *others, None, ""])] + [(0, named[0], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string").withColumnRenamed("base", "lang")
    clean = {(r.doc_id, r.text) for r in pii.sanitised(docs).collect()}
    assert (0, "today [TERM] writes from [EMAIL] today again") in clean
    assert {(i + 4, t) for i, t in enumerate(others)} <= clean
    assert pii.sanitised(docs).count() == len(rows)
    assert pii.sanitised(docs.limit(0)).count() == 0


def test_copies_repeated_passages_and_short_names(spark):
    # Invented people.  Kim's texts are mostly copies; Bo's signature is the same in every text.
    kim = [f"{w} we heard that Kim has k@mail.example and {w} more" for w in ("today", "monday", "later")]
    block = "we heard that all of this has come from far away and that there is more of it to come today " * 2
    bo = [f"note {i}: {block} Bo b@mail.example {block}" for i in range(5)]
    others = [f"{block} we heard of number {i} on monday and later" for i in range(300)]
    texts = [*kim, *kim[:1] * 60, *bo, *others]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in pii.sanitised(docs).collect()}
    hidden = lambda t: t.replace("Kim", "[TERM]").replace("k@mail.example", "[EMAIL]")
    hidden_bo = lambda t: t.replace("Bo b@mail.example", "[TERM] [EMAIL]")
    assert clean == {i: hidden_bo(hidden(t)) for i, t in enumerate(texts)}


def test_digest_of_no_spans(spark, tiny):
    rows = pii.document_personal_data(spark, tiny).where("spans = ''").select("base_sha256").distinct().collect()
    assert [r[0] for r in rows] == [hashlib.sha256(b"").hexdigest()]


def test_places_do_not_depend_on_the_blocks(spark, monkeypatch):
    """Texts with many matches, made up for the test, in blocks of two pieces and all in one."""
    texts = ["", "1", "a", "a1", "1a", *("é 12, 3" * n + "x" for n in (1, 2, 7)), "".join(f"{i}-" for i in range(200))]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = [[(m.start(), "n", m.end(), m.group()) for m in re.finditer("[0-9]+", t)] for t in texts]
    for block in (2, 6, 64, 10_000):
        monkeypatch.setattr(pii, "BLOCK", block)
        found = df.select("text", pii.matches(df.text, "n", "[0-9]++").alias("m")).collect()
        assert {r.text: [tuple(m) for m in r.m] for r in found} == dict(zip(texts, expected, strict=True))
