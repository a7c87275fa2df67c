"""Byte-pair encoding of whole texts with a public vocabulary file, and decoding.

Merging a word pair by pair is slow, so tokens are proposed first and verified after: each new
word is cut greedily into the longest tokens, and numpy tests all pairs of neighbouring tokens
at once for whether merging in the vocabulary's order would have joined across their border.  A
word whose pairs all hold is encoded; only the others are merged step by step.

Follows vocabulary files whose texts are brought into composed lower-case form and cut into
contractions, runs of letters, single digits and runs of other characters, with words' last
tokens marked.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
#: Pieces of text whose tokens a task remembers.
MOST_REMEMBERED = 250_000
#: Bytes of text encoded together, and symbols up to which a word is short.
PART_BYTES = 1 << 20
SHORT_WORD = 40
#: Unicode's white space; Python's own splitting adds four more characters.
_WHITE = "\t-\r \x85\xa0  -     　"
_PIECE = regex.compile(f"[^{_WHITE}]+")
_NOT_WHITE = regex.compile("[\x1c-\x1f]")
_WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_WHITE}\p{{L}}\p{{N}}]+")
_NEVER = 1 << 30
_TOKEN = (1 << 32) - 1
#: Starts the pieces that are special tokens; white space, so no other piece has it.
_MARK = " "


def byte_letters() -> list[str]:
    """A printable character for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in prints else next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: For each pair its place in the order of merges, and in the low 32 bits the merged token.
        self.ranks = {(self.ids[a], self.ids[b]): rank << 32 | self.ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        size = max(*self.ids.values(), *self.special.values(), 0) + 1
        self.tokens = [""] * size
        for token, i in [*self.ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self._letters = byte_letters()
        self._bytes = str.maketrans({chr(b): c for b, c in enumerate(self._letters)})
        self._derive(size)
        keys = np.array([a * size + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self._keys, self._key_ranks = keys[order], np.array([r >> 32 for r in self.ranks.values()])[order]
        self._size = size
        self._remembered: dict[str, bytes] = {}

    def _derive(self, size: int) -> None:
        """The last merge of every token that merging its own characters gives."""
        self._born = np.full(size, -1, np.int64)
        self._left, self._right = np.arange(size), np.arange(size)
        self._proposed: dict[str, int] = {}
        for token, i in self.ids.items():
            last: list[tuple[int, int, int]] = []
            if self.merged(self._symbols(token), last) == [i]:
                self._proposed[token] = i
                if last:
                    self._born[i], self._left[i], self._right[i] = last[-1]
        self._longest = max(map(len, self._proposed), default=1)
        #: Length of the longest token inside a word that starts with these three characters.
        self._reach: dict[str, int] = {}
        for token in self._proposed:
            if not token.endswith(self.suffix):
                self._reach[token[:3]] = max(self._reach.get(token[:3], 0), len(token))

    def _symbols(self, word: str) -> list[int]:
        marked = word.endswith(self.suffix) and len(word) > len(self.suffix)
        letters = list(word.removesuffix(self.suffix) if marked else word)
        if marked:
            letters[-1] += self.suffix
        return [self.ids[c] for c in letters if c in self.ids]

    def merged(self, symbols: list[int], trace: list | None = None) -> list[int]:
        """The symbols after all merges: always the first in the vocabulary's order, then leftmost."""
        if len(symbols) <= SHORT_WORD:
            return self._merged_short(list(symbols), trace)
        symbols = list(symbols)
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j >= 0 and (found := self.ranks.get((symbols[i], symbols[j]))) is not None:
                heapq.heappush(heap, (found, i, symbols[i], symbols[j]))

        for i in range(len(symbols)):
            offer(i)
        while heap:
            found, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            if trace is not None:
                trace.append((found >> 32, a, b))
            symbols[i], symbols[j] = found & _TOKEN, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def _merged_short(self, symbols: list[int], trace: list | None) -> list[int]:
        """The same by looking at all pairs before each merge, which is faster for few."""
        never, ranks = _NEVER << 32, self.ranks
        offers = [ranks.get(pair, never) for pair in zip(symbols, symbols[1:])]
        while offers and (best := min(offers)) < never:
            i = offers.index(best)
            if trace is not None:
                trace.append((best >> 32, symbols[i], symbols[i + 1]))
            symbols[i : i + 2] = [best & _TOKEN]
            del offers[i]
            if i:
                offers[i - 1] = ranks.get((symbols[i - 1], symbols[i]), never)
            if i < len(offers):
                offers[i] = ranks.get((symbols[i], symbols[i + 1]), never)
        return symbols

    def proposal(self, word: str) -> list[int]:
        """The longest tokens from the left; empty if they don't cover the word."""
        marked, found, at, end = word + self.suffix, [], 0, len(word)
        while at < end:
            token = self._proposed.get(marked[at:]) if end - at <= self._longest else None
            if token is not None:
                return [*found, token]
            for stop in range(min(end - 1, at + self._reach.get(word[at : at + 3], 2)), at, -1):
                if (token := self._proposed.get(word[at:stop])) is not None:
                    break
            else:
                return []
            found.append(token)
            at = stop
        return found

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between tokens a and b, for many pairs at once.

        Walks both tokens back in time, undoing the later merge first.  The parts at the border
        would have been joined if their own merge comes before the ones that used them up; of
        equal merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        a_used, b_used = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        good, active = np.ones(len(a), bool), np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            key = x * self._size + y
            place = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            rank = np.where(self._keys[place] == key, self._key_ranks[place], _NEVER)
            joined = (rank < a_used[active]) & (rank <= b_used[active]) & (rank < _NEVER)
            good[active[joined]] = False
            active, x, y = active[~joined], x[~joined], y[~joined]
            left = self._born[x] > self._born[y]
            going = left | (self._born[y] >= 0)
            undo_a, undo_b = active[left], active[~left & going]
            a_used[undo_a], a[undo_a] = self._born[a[undo_a]], self._right[a[undo_a]]
            b_used[undo_b], b[undo_b] = self._born[b[undo_b]], self._left[b[undo_b]]
            active = active[going]
        return good

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word, given in byte letters."""
        found = [self.proposal(word) for word in words]
        sizes = np.array([len(f) for f in found], np.int64)
        flat = np.array([t for f in found for t in f], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failing = sizes == 0
        failing[owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]] = True
        for i in np.flatnonzero(failing):
            found[i] = self.merged(self._symbols(words[i] + self.suffix))
        return found

    def _learn(self, pieces: set[str]) -> None:
        """Remember the tokens of pieces without white space."""
        for piece in [p for p in pieces if p[0] == _MARK]:
            self._remembered[piece] = np.array([self.special[piece[1:]]], "<u4").tobytes()
            pieces.remove(piece)
        cut = {
            piece: [w.encode("utf-8", "replace").decode("latin-1").translate(self._bytes) for w in _WORD.findall(piece)]
            for piece in pieces
        }
        words = list({word for own in cut.values() for word in own})
        tokens = dict(zip(words, (np.array(t, "<u4").tobytes() for t in self.encode_words(words)), strict=True))
        for piece, own in cut.items():
            self._remembered[piece] = b"".join([tokens[word] for word in own])

    def _pieces(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return _PIECE.findall(text) if _NOT_WHITE.search(text) else text.split()

    def _split(self, text: str) -> list[str]:
        """The text's pieces; a special token is a piece of its own, in its own letters."""
        if "<" not in text or not self._special.search(text):
            return self._pieces(text)
        out, at = [], 0
        for match in self._special.finditer(text):
            out += [*self._pieces(text[at : match.start()]), _MARK + match[0]]
            at = match.end()
        return out + self._pieces(text[at:])

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit numbers; nothing for a null text."""
        pieces = [self._split(text or "") for text in texts]
        kinds = set().union(*pieces)
        if len(self._remembered) + len(kinds) > MOST_REMEMBERED:
            self._remembered.clear()
        self._learn({piece for piece in kinds if piece not in self._remembered})
        return [b"".join(map(self._remembered.__getitem__, own)) for own in pieces]

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings with a blank between them, as the vocabulary names no decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each file and process."""
    return Encoder(path)


def _parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches' rows in parts of about PART_BYTES, so that a task holds few results at a time."""
    for rows in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(rows), 0).to_numpy(), dtype=np.int64) // PART_BYTES
        cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(rows)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            yield rows.slice(start, stop - start)


def encoded(text: Column | str, path: str) -> Column:
    """The token ids of a text column, as array<int>."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _parts(batches):
            found = encoder(path).encode_all(t.as_py() for t in texts)
            offsets = np.concatenate(([0], np.cumsum([len(f) // 4 for f in found], dtype=np.int64))).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), np.int32))

    return encode.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def decoded(ids: Column | str, path: str) -> Column:
    """The text of a column of token ids; empty for a null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([encoder(path).decode(np.array(r.as_py() or [], "<u4").tobytes()) for r in rows], pa.string())

    return decode.asNondeterministic()(F.col(ids) if isinstance(ids, str) else ids)


def encode_and_decode(text: Column | str, path: str) -> Column:
    """A struct of ids (little-endian 32-bit numbers) and the text decoded from them."""

    @F.arrow_udf("ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(path)
        for texts in _parts(batches):
            ids = coder.encode_all(t.as_py() for t in texts)
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.string())], ["ids", "decoded"]
            )

    return both.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in folder, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = docs.select(
        F.col("doc_id").cast("long"), encode_and_decode(F.col("text").cast("string"), vocabulary_path()).alias("c")
    )
    return coded.select(
        "doc_id",
        F.expr("cast(octet_length(c.ids) / 4 as long)").alias("n_tokens"),
        F.sha2("c.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("c.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
