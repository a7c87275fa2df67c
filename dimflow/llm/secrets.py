"""Secrets in texts: credential patterns, and literals assigned to names that call for secrecy.

Beside three fixed patterns, a small lexer reads the assignments of source code and
configuration files as pairs of a name and a literal.  A name that is assigned another name
takes over its literal, so `key = "..."` followed by `password = key` marks the first literal.
A literal counts as secret when its target name is sensitive and it looks random enough.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "named")
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A text without any of these has no match of ASSIGN.
_KEYWORDS = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)

#: Parts of names that call for secrecy, with the weight that each adds.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.8, "secret": 1.0, "token": 0.8,
    "apikey": 1.0, "credential": 0.9, "private": 0.5, "auth": 0.5, "key": 0.4, "access": 0.3,
}
LEAST_SCORE = 1.0
_OPERATOR = re.compile(r":=|=>|[:=](?![=/])")
#: An unquoted value has equals signs at its end only, so that chained assignments are read once.
_VALUE = re.compile(r"""[ \t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([A-Za-z0-9_+/.$-]+=*))""")
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.]*")
_NAME_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-")


def assignments(text: str) -> list[tuple[str, int, int, bool]]:
    """name, start and end of the value, and whether it is quoted, for each assignment."""
    found, low = [], 0
    for operator in _OPERATOR.finditer(text):
        end = operator.start()
        while end > low and text[end - 1] in " \t\"']":
            end -= 1
        start = end
        while start > low and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        low = operator.end()
        value = _VALUE.match(text, operator.end())
        if start < end and value:
            group = value.lastindex
            found.append((text[start:end], value.start(group), value.end(group), group < 3))
    return found


def _name_weight(name: str) -> float:
    plain = re.sub(r"[^a-z]", "", name.lower())
    return sum(weight for part, weight in SENSITIVE.items() if part in plain)


def _randomness(literal: str) -> float:
    """Bits a character, as a share of the four that random hexadecimal text has; at most 1."""
    counts = Counter(literal).values()
    return min(1.0, -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts) / 4)


def named_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through other names."""
    holds: dict[str, tuple[int, int]] = {}
    found = set()
    for name, start, end, quoted in assignments(text):
        value = text[start:end]
        if not quoted and _NAME.fullmatch(value) and value in holds:
            start, end = holds[value]
        holds[name] = (start, end)
        literal = text[start:end]
        if len(literal) >= 8 and " " not in literal and any(c.isdigit() for c in literal):
            if _name_weight(name) * 0.5 + _randomness(literal) >= LEAST_SCORE + 0.2:
                found.add((start, end))
    return sorted(found)


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """kind, start and end of every secret, by start and then kind; none in a null text.

    A named secret is given only where no pattern's span overlaps it.
    """
    if not text:
        return []
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    if "=" in text or ":" in text:
        if _KEYWORDS.search(text):
            found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        base = sorted((start, end) for _, start, end in found)
        starts, reach = [start for start, _ in base], [0, *accumulate((end for _, end in base), max)]
        # Of the patterns' spans that start before b, none may end after a.
        found += [("named", a, b) for a, b in named_secrets(text) if reach[bisect_left(starts, b)] <= a]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets(text: Column | str) -> Column:
    """The spans of a text column, as an array of structs of kind, start and end (characters)."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t.as_py())] for t in texts]
        return pa.array(found, pa.list_(kinds))

    return scan.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, counts by pattern, a digest of the pattern spans, and all spans of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = docs.select(F.col("doc_id").cast("long"), secrets(F.col("text").cast("string")).alias("found"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(listed.format("filter(found, s -> s.kind != 'named')")), 256).alias("base_sha256"),
        F.expr(listed.format("found")).alias("spans"),
    )
