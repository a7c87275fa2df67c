"""Word and shingle hashes of many texts at once, computed on UTF-8 bytes with numpy.

A word is a run of bytes other than space and the five ASCII controls tab to carriage return;
A-Z count as a-z.  Hashes are 64 bits wide, so two different words or shingles of a corpus of
a billion words share one with a chance of about 3%, and then touch one pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed in one go; a longer text is hashed alone.
CHUNK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes that part words: white space, or all but letters (bytes over 127 count as letters).
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
NOT_LETTER = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte, upper-case ASCII as lower-case.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]
_PLACE = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 64), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


class Words:
    """The words of the texts data[offsets[i]:offsets[i + 1]], parted by the bytes marked in parting.

    hashes has one value for each word, start the places of their first bytes, and before for
    each text the number of words ahead of it (with one more entry than there are texts).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, parting: np.ndarray = SPACE):
        n = len(data)
        inside = ~parting[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edge = offsets[(offsets > 0) & (offsets < n)]
        first[edge] = inside[edge]
        last[edge - 1] = inside[edge - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self._total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power(_BASE, n), out=self._total[1:])
        self._back = _power(_INVERSE, n + 1)
        self.hashes = self._between(self.start, self.end)
        self.before = np.searchsorted(self.start, offsets)

    def _between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._back[start])

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first length bytes of all longer words, and which words those are."""
        longer = np.flatnonzero(self.end - self.start > length)
        start = self.start[longer]
        return self._between(start, start + length) ^ np.uint64(length), longer


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for each run of width words, in order; none where fewer are left."""
    count = max(0, len(words) - width + 1)
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out += words[k : k + count] * _PLACE[k]
    return mix(out)


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts' bytes in pieces of about CHUNK_BYTES: first row, bytes, offsets in them.

    A null counts as an empty text.  No text is cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, where, data = texts.buffers()
    at = np.frombuffer(where, np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(at, at[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(row + 1, stop), n)
        yield row, data[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_sets(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The sorted distinct five-word shingle hashes of each text, in the order of the rows.

    A text of one to four words has one shingle, the whole of it; a text without words none.
    """
    for _, data, offsets in chunks(texts):
        found = Words(data, offsets)
        words, before = found.hashes, found.before
        shingles = shingle_hashes(words)
        for start, stop in zip(before[:-1], before[1:], strict=True):
            if stop - start >= SHINGLE_WORDS:
                yield distinct(shingles[start : stop - SHINGLE_WORDS + 1])
            else:
                yield shingle_hashes(words[start:stop], max(1, stop - start))
