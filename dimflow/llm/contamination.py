"""Benchmark items that documents contain, by the similarity of item-sized windows.

A window of as many words as an item has is a hit when its weighted five-word shingles have a
Jaccard similarity of at least the threshold with the item's.

1. Only items with enough of their weight somewhere in the text are looked at.
2. For each of these, running sums of the weights that a window shares with the item bound the
   similarity of all windows at once.  The bound is exact unless a shingle repeats.
3. The exact similarity decides, from the window with the highest bound on.

No window over the threshold is missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.hashing import SHINGLE_WORDS, Words, chunks, shingle_hashes

THRESHOLD = 0.75
#: Items searched at a time; a larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 10_000
#: Room for rounding where a bound is compared.
_ROUNDING = 1e-9
HITS = "array<struct<item_id:bigint,similarity:double,first_word:bigint,words:bigint>>"


def _run_sums(values: np.ndarray, size: int) -> np.ndarray:
    """The sum of each run of size values."""
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[size:] - total[:-size]


def _shingles(items: list[tuple[int, str]]) -> tuple[list[int], list[np.ndarray]]:
    """Ids and shingles of the items (id and text) of five words or more."""
    ids, shingles = [], []
    for row, data, offsets in chunks(pa.array([text for _, text in items], pa.string())):
        found = Words(data, offsets)
        for k, (a, b) in enumerate(zip(found.before[:-1], found.before[1:], strict=True)):
            if b - a >= SHINGLE_WORDS:
                ids.append(items[row + k][0])
                shingles.append(shingle_hashes(found.hashes[a:b]))
    return ids, shingles


@dataclass
class Weights:
    """The weight of each shingle of a whole benchmark, and that of all others."""

    known: np.ndarray
    weights: np.ndarray
    unknown: float

    @classmethod
    def of(cls, parts: Iterable[list[tuple[int, str]]]) -> Weights:
        """parts: the benchmark's items, in any division."""
        known, count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        met: set[bytes] = set()
        for items in parts:
            # A repeated item counts once, else its own shingles would weigh less than others.
            once = {hashlib.sha256(s.tobytes()).digest(): np.unique(s) for s in _shingles(items)[1]}
            new = [own for digest, own in once.items() if digest not in met]
            met.update(once)
            known, place = np.unique(np.concatenate([known, *new]), return_inverse=True)
            count = np.bincount(place, np.concatenate((count, np.ones(len(place) - len(count)))), len(known))
        return cls(known, np.log1p(len(met) / count), math.log1p(len(met)))

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.full(len(shingles), self.unknown)
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[place] == shingles, self.weights[place], self.unknown)


@dataclass
class Benchmark:
    """Items ready for the search: their shingles, and which items have each known shingle.

    Items with shingle known[i] are owner[first[i]:first[i + 1]]; share has its weight in each,
    as often as it is there, and total the weight of all shingles of each item.
    """

    item_ids: list[int]
    shingles: list[np.ndarray]
    weights: Weights
    known: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    share: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, str]], weights: Weights | None = None) -> Benchmark:
        """items: id and text.  Null texts and those under five words can't be found.

        weights are those of the whole benchmark if items are a part of it.
        """
        weights = weights or Weights.of([items])
        ids, shingles = _shingles(items)
        known, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingles]), return_inverse=True)
        item = np.repeat(np.arange(len(ids)), [len(own) for own in shingles])
        (place, owner), times = np.unique(np.stack((place, item)), axis=1, return_counts=True)
        share = weights(known)[place] * times
        first = np.searchsorted(place, np.arange(len(known) + 1))
        total = np.bincount(owner, share, len(ids))
        return cls(ids, shingles, weights, known, first, owner, share, total)

    def similarity(self, shingles: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity; a shingle that few items have weighs more."""
        both, place = np.unique(np.concatenate((shingles, self.shingles[item])), return_inverse=True)
        ours = np.bincount(place[: len(shingles)], minlength=len(both))
        theirs = np.bincount(place[len(shingles) :], minlength=len(both))
        weights = self.weights(both)
        return float((np.minimum(ours, theirs) * weights).sum() / (np.maximum(ours, theirs) * weights).sum())

    def _search(self, shingles: np.ndarray, seen: np.ndarray) -> list[dict]:
        """The hits in one text, one for each item; seen are the places of known shingles."""
        place = np.searchsorted(self.known, shingles[seen])
        present = np.unique(place)
        count = self.first[present + 1] - self.first[present]
        entry = np.repeat(self.first[present] - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(self.owner[entry], self.share[entry], len(self.total))
        likely = np.flatnonzero(shared >= THRESHOLD * self.total - _ROUNDING)
        if not len(likely):
            return []
        weights = self.weights(shingles)
        hits = []
        for item in likely.tolist():
            size = min(len(self.shingles[item]), len(shingles))
            own = np.zeros(len(shingles))
            mine = seen[np.isin(shingles[seen], self.shingles[item])]
            own[mine] = weights[mine]
            both = np.minimum(_run_sums(own, size), self.total[item])
            bound = both / np.maximum(_run_sums(weights, size) + self.total[item] - both, self.total[item])
            starts = np.flatnonzero(bound >= THRESHOLD - _ROUNDING)
            best, at = 0.0, 0
            for start in starts[np.argsort(-bound[starts], kind="stable")].tolist():
                if bound[start] <= best + _ROUNDING:
                    break
                score = self.similarity(shingles[start : start + size], item)
                if score > best:
                    best, at = score, start
            if best >= THRESHOLD:
                hits.append({
                    "item_id": self.item_ids[item], "similarity": best,
                    "first_word": at, "words": size + SHINGLE_WORDS - 1,
                })
        return hits

    def hits(self, texts: pa.Array) -> list[list[dict]]:
        """The items found in each text, each with the window that is most similar to it."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(self.known):
            return out
        present = np.zeros(1 << 20, bool)
        present[self.known >> np.uint64(44)] = True
        for row, data, offsets in chunks(texts):
            found = Words(data, offsets)
            shingles = shingle_hashes(found.hashes)
            seen = np.flatnonzero(present[shingles >> np.uint64(44)])
            seen = seen[np.isin(shingles[seen], self.known)]
            text = np.searchsorted(found.before, seen, side="right") - 1
            # A run of five words that goes on into the next text is no shingle.
            inside = seen + SHINGLE_WORDS <= found.before[text + 1]
            for k in np.unique(text[inside]):
                a, b = found.before[k], found.before[k + 1]
                own = seen[inside & (text == k)] - a
                out[row + k] = self._search(shingles[a : b - SHINGLE_WORDS + 1], own)
        return out


def _searcher(ready: Benchmark) -> Callable[[Column], Column]:
    kinds = [("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("words", pa.int64())]

    @F.arrow_udf(HITS)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(ready.hits(texts), pa.list_(pa.struct(kinds)))

    return search.asNondeterministic()


def benchmark_hits(benchmark: DataFrame, text: Column | str) -> Column:
    """The items (item_id, text) of benchmark that each text contains, as an array of structs.

    A null text, or one of fewer than five words, contains none.  A benchmark of any size is
    searched, in passes of ITEMS_PER_PASS items.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    text = F.col(text) if isinstance(text, str) else text

    def part(k: int) -> list[tuple[int, str]]:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        return sorted(map(tuple, own.collect()), key=str)

    # All passes weigh shingles alike, so a similarity doesn't depend on the division.
    weights = Weights.of(map(part, range(passes)))
    found = [_searcher(Benchmark.of(part(k), weights))(text) for k in range(passes)]
    return F.concat(*found) if passes > 1 else found[0]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, item_id, similarity, first_word and words for each benchmark item in a document."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/benchmark.parquet"), F.col("text").cast("string"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), hits.alias("hits"))
    return docs.select("doc_id", F.inline("hits"))
