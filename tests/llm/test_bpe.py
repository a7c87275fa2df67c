"""Encoding and decoding against the tokenizers library, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dimflow.llm import bpe


@pytest.fixture(scope="module")
def coder():
    return bpe.encoder(bpe.vocabulary_path())


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def check(coder, library, text):
    (ids,) = coder.encode_all([text])
    expected = library.encode(text or "", add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected, text
    assert coder.decode(ids) == library.decode(expected, skip_special_tokens=False)


ODD = [
    None, "", " \n", "it's WE'LL don't 'S", "á á ẞ İ ΣΣ ΟΣ", "12 3½ ٤", "!!??... ###", "\x1c\x1d a\x1eb",
    "a\x85b\xa0c　d​e", "<|endoftext|> x<|startoftext|>y <|end", "\U0001f600\U0001f468‍\U0001f469 中文字", "aaaaaaaaaaaaaaaaaaaaa" * 40,
    "\0 � ퟿", "ffi ﬃ Ⅰ ²", "thethethe ththth ininin",
]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(coder, library, text):
    check(coder, library, text)


def test_made_up_words(coder, library):
    rng = random.Random(3)
    parts = ["th", "e", "in", "ing", "tion", "er", "an", "é", "über", "s", "a", "aa", "re", "ll", "ß", "!", "'", "o", "n"]
    for _ in range(300):
        check(coder, library, " ".join("".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(60)))


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x1FFFF, exclude_categories=["Cs", "Cn", "Co"]), max_size=60))
def test_any_text(coder, library, text):
    check(coder, library, text)


def test_long_words_merge_as_short_ones(coder, monkeypatch):
    rng = random.Random(4)
    words = ["".join(rng.choices("aeinrst", k=rng.randrange(1, 30))) + "</w>" for _ in range(300)]
    short = [coder.merged(coder._symbols(word)) for word in words]
    monkeypatch.setattr(bpe, "SHORT_WORD", 0)
    assert [coder.merged(coder._symbols(word)) for word in words] == short


def test_columns(spark, coder, library):
    docs = spark.createDataFrame([(1, "Hello, World"), (2, None), (3, "")], "doc_id long, text string")
    path = bpe.vocabulary_path()
    rows = docs.select("doc_id", bpe.encoded("text", path).alias("ids")).select("*", bpe.decoded("ids", path).alias("back"))
    expected = library.encode("Hello, World", add_special_tokens=False)
    assert sorted(map(tuple, rows.collect())) == [(1, expected.ids, library.decode(expected.ids)), (2, [], ""), (3, [], "")]
    both = docs.select(bpe.encode_and_decode("text", path).alias("c")).first().c
    assert hashlib.sha256(both.ids).digest() == hashlib.sha256(np.array(expected.ids, "<u4").tobytes()).digest()
