"""Periodic runs: stretches of text where the same words come round again and again.

A run is found at the scale of its period.  For each power of two, the words are cut into blocks of
that length, and each block is sought at all distances from its own length to twice that.  The sum
of squared differences between a block and the words at each distance comes from one convolution,
by number-theoretic transforms in exact whole numbers; where it is zero, the block occurs again.
Each such distance is a seed that is extended word by word to the whole run.  Every run holds a
block together with its next occurrence, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and at least this many times its period.
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: The shortest blocks.  Every run of a period up to this holds one and its next occurrence.
SHORTEST = 8
#: A prime p with p - 1 divisible by 2**27, and a generator of the numbers modulo p.
PRIME, GENERATOR = 2_013_265_921, 31
#: Numbers transformed at a time, and bytes of text searched at a time.
TRANSFORMED = 1 << 17
PART_BYTES = 4_000_000

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order size, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate((powers, powers * pow(root, len(powers), PRIME) % PRIME))
    return powers[:, None]


def _transform(columns: np.ndarray) -> np.ndarray:
    """The transform of each column, its entries in an order that _restore undoes."""
    rows, size = columns.shape[0], columns.shape[0]
    while size > 1:
        halves = columns.reshape(rows // size, 2, size // 2, -1)
        first, second = halves[:, 0], halves[:, 1]
        columns = np.stack(((first + second) % PRIME, (first + PRIME - second) * _roots(size, False) % PRIME), axis=1)
        size //= 2
    return columns.reshape(rows, -1)


def _restore(columns: np.ndarray) -> np.ndarray:
    """The inverse of _transform."""
    rows, size = columns.shape[0], 2
    while size <= rows:
        halves = columns.reshape(rows // size, 2, size // 2, -1)
        first, second = halves[:, 0], halves[:, 1] * _roots(size, True) % PRIME
        columns = np.stack(((first + second) % PRIME, (first + PRIME - second) % PRIME), axis=1)
        size *= 2
    return columns.reshape(rows, -1) * pow(rows, PRIME - 2, PRIME) % PRIME


def _occurrences(values: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int, distances: range):
    """Starts and distances where the block at a start seems to occur again.

    values are numbers modulo PRIME, and squares the running sums of their squares.  No occurrence
    is missed; a sum that is a multiple of PRIME by chance is for the caller to find out.
    """
    width = 1 << (size + len(distances) - 2).bit_length()
    for at in range(0, len(starts), max(1, TRANSFORMED // width)):
        some = starts[at : at + max(1, TRANSFORMED // width)]
        blocks = np.zeros((width, len(some)), np.uint64)
        blocks[:size] = values[some + np.arange(size - 1, -1, -1)[:, None]]
        later = some + distances.start
        products = _restore(_transform(blocks) * _transform(values[later + np.arange(width)[:, None]]) % PRIME)
        products = products[size - 1 : size - 1 + len(distances)]
        later = later + np.arange(len(distances))[:, None]
        own = squares[some + size] - squares[some]
        total = (own + squares[later + size] - squares[later]) % PRIME
        distance, block = np.nonzero(total == 2 * products % PRIME)
        yield some[block], distance + distances.start


def _stretch(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around at in which words that far apart are equal: start and end."""
    def same(start: int, stop: int) -> np.ndarray:
        return words[start:stop] == words[start + distance : stop + distance]

    last = len(words) - distance
    start, stop, step = at, at, 64
    while stop < last:
        equal = same(stop, min(stop + step, last))
        stop += len(equal) if equal.all() else int(equal.argmin())
        if not equal.all():
            break
        step *= 2
    step = 64
    while start > 0:
        equal = same(max(start - step, 0), start)[::-1]
        start -= len(equal) if equal.all() else int(equal.argmin())
        if not equal.all():
            break
        step *= 2
    return start, stop + distance


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs in texts that follow one another: rows of start, length and period, in order.

    words are numbers from 0; ends has where each text ends, and each ends with a number that occurs
    nowhere else.
    """
    count = len(words)
    longest = int(np.diff(ends, prepend=0).max(initial=0))
    # How far on each word occurs next: a block occurs again only where all its words do.
    order = np.argsort(words, kind="stable")
    gap = np.full(-(-count // SHORTEST) * SHORTEST, count, np.int64)
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gap[order[again]] = order[again + 1] - order[again]
    gap = gap.reshape(-1, SHORTEST).max(axis=1)
    values = squares = None
    reach = np.zeros(count, np.int64)
    found: dict[tuple[int, int], int] = {}
    size, distances = SHORTEST, range(1, 2 * SHORTEST)
    while longest > max(LEAST_WORDS, LEAST_REPEATS * distances.start) - 1:
        starts = np.flatnonzero(gap < distances.stop) * size
        own_end = ends[np.searchsorted(ends, starts, side="right")] if len(starts) else starts
        # Blocks deep inside a run of a shorter period would only find its multiples.
        starts = starts[(own_end - starts >= size + distances.start) & (reach[starts] < starts + 3 * size)]
        if len(starts) and values is None:
            # Numbers far apart, so that different blocks hardly ever seem equal.
            padding = np.zeros(8 * longest + 8 * SHORTEST, np.uint64)
            values = np.concatenate((words.astype(np.uint64) * 0x9E3779B97F4A7C15 >> np.uint64(33), padding)) % PRIME
            squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * values % PRIME, dtype=np.uint64)))
        runs = []
        for at, distance in _occurrences(values, squares, starts, size, distances) if len(starts) else ():
            new = (at + distance + size > reach[at]) & (at + distance + size <= count)
            seen: dict[int, int] = {}
            for start, period in sorted(zip(at[new].tolist(), distance[new].tolist())):
                if start + size <= seen.get(period, 0) - period:
                    continue
                first, end = _stretch(words, start, period)
                seen[period] = end
                if end - first >= max(LEAST_WORDS, LEAST_REPEATS * period):
                    runs.append((first, end, period))
        for first, end, period in runs:
            found[first, end] = min(period, found.get((first, end), period))
            reach[first:end] = np.maximum(reach[first:end], end)
        size *= 2
        distances = range(size, 2 * size)
        gap = np.concatenate((gap, np.full(len(gap) % 2, count))).reshape(-1, 2).max(axis=1)
    rows = sorted((first, period, end - first) for (first, end), period in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, with a blank between them."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def _search(texts: pa.Array) -> pa.Array:
    """runs and collapsed for each text."""
    # Bytes are split at exactly the blanks that count: space, tab, line feed and the next three.
    split = [(t.as_py() or "").encode().split() for t in texts]
    ends = np.cumsum([len(words) + 1 for words in split])
    every = pa.array([word for words in split for word in (*words, None)], pa.binary())
    numbers = every.dictionary_encode().indices
    breaks = np.arange(len(split)) + len(numbers)
    words = pc.fill_null(numbers, 0).to_numpy(zero_copy_only=False).astype(np.int64)
    words[ends - 1] = breaks
    runs = find_runs(words, ends)
    text = np.searchsorted(ends, runs[:, 0], side="right")
    begins = np.concatenate(([0], ends[:-1]))
    runs[:, 0] -= begins[text]
    offsets = np.searchsorted(text, np.arange(len(split) + 1))
    collapsed = [
        _collapse(own, runs[a:b]) if a < b else b" ".join(own)
        for own, a, b in zip(split, offsets[:-1].tolist(), offsets[1:].tolist())
    ]
    lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), pa.StructArray.from_arrays(list(runs.T.copy()), ["start", "length", "period"])
    )
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column | str) -> Column:
    """A struct of a text's periodic runs and of the text without their repetitions.

    Words are what stands between blanks (space, tab, line feed, vertical tab, form feed, carriage
    return).  A run is a stretch of at least LEAST_WORDS words and LEAST_REPEATS times its smallest
    period that cannot be made longer.  runs has start (a word's number from 0), length and period,
    by start and period.  collapsed has the words that no run contains after its first period, with
    a blank between them.  A null text counts as empty; an empty one has no runs.
    """

    @F.arrow_udf(RUNS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            part = np.cumsum(pc.fill_null(pc.binary_length(rows), 0).to_numpy(), dtype=np.int64) // PART_BYTES
            cuts = [0, *np.flatnonzero(np.diff(part)) + 1, len(rows)]
            yield from (_search(rows.slice(a, b - a)) for a, b in zip(cuts[:-1], cuts[1:]))

    # Searched once, however many fields are read.
    return search.asNondeterministic()(F.col(text).cast("string") if isinstance(text, str) else text)


def run_digest(docs: DataFrame) -> DataFrame:
    """doc_id and a summary of each text's periodic runs: their number, the one with most
    repetitions (ties: the first, then of the smallest period) and digests of all runs and of the
    collapsed text.  Other columns than doc_id and text are ignored; a null doc_id is kept."""
    found = docs.select(F.col("doc_id").cast("long"), periodic_runs("text").alias("f"))
    most = F.reduce(
        "f.runs",
        F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("f.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("f.runs").cast("long").alias("n_runs"),
        most.alias("most"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("f.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        *[F.col(f"most.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
