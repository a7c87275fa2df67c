"""Secrets in texts made up for the test; no credential here is real."""

import re
import time

from dimflow.llm import secrets

HEX = "0123456789abcdef" * 2


def base(text):
    found = []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII):
        if len(m[2]) >= 8:
            found.append((m.start(), 0, "assign", m.end()))
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_patterns_stay_as_they_are():
    texts = [
        f"token = {HEX}", "PassWord: 'short' secret='longer-than-8'", "AKIA" + "B7" * 8 + " AKIASHORT", HEX * 3,
        "password=token=abcdefgh1", "é\U0001f600 api_key:abcdefgh", "apikey = = x", "", "nothing here: at all",
    ]
    for text in texts:
        assert [s for s in secrets.secret_spans(text) if s[0] != "named"] == base(text), text


def test_literals_follow_names():
    literal = "q8Zr2LmX9vTb4"
    text = f'a = "{literal}"\nb = a\ndb_pwd_secret = b\ncolour = "{literal[::-1]}"'
    at = text.index(literal)
    assert secrets.secret_spans(text) == [("named", at, at + len(literal))]
    assert secrets.secret_spans(f'colour: "{literal}"') == []


def test_named_literals_keep_clear_of_patterns():
    literal = "q8Zr2LmX9vTb4"
    text = f'secret = "{HEX}"; private_auth_key = "{literal}"; access_auth_key = "{HEX}"'
    kinds = [(kind, text[a:b]) for kind, a, b in secrets.secret_spans(text)]
    assert [k for k, _ in kinds] == ["assign", "hex", "named", "hex"] and kinds[2][1] == literal


def test_a_long_text_takes_time_in_proportion():
    """Megabytes of chained assignments end soon; time in the square of the length would take hours."""
    started = time.process_time()
    assert secrets.secret_spans("a=" * 1_000_000) == []
    assert len(secrets.secret_spans(f"key=a; token={HEX}\n" * 30_000)) == 60_000
    assert time.process_time() - started < 60


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (2, "a=" * 20000), (None, f"x {HEX}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", secrets.secrets("text").alias("s")).collect()
    assert sorted(len(r.s) for r in found) == [0, 0, 0, 1]
