"""Words of many texts at once, as arrays.

Works on the UTF-8 buffers of an Arrow string column: word borders and 64-bit word
fingerprints are found for all texts of a batch with array operations instead of a
loop over words. A word is a longest run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; arrays of eight bytes a text byte are made of it.
CHUNK_BYTES = 1 << 18
#: Bytes of text in one slice of a record batch; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C13
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, CHUNK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), CHUNK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalising step of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprint of an ordered pair of fingerprints."""
    return mix(left * np.uint64(0xD1342543DE82EF95) + right)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` reads the fingerprint of any span of a chunk."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _UP[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans ``[start, end)`` of the chunk that ``sums`` was made from."""
    return mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the border of each text in them; NULL is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def cuts(column: pa.Array, limit: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Row ranges of a string column that hold about ``limit`` bytes of text each, or one longer text."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // limit
    at = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
    return [(a, b) for a, b in zip(at, at[1:]) if b > a]


def spans_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of sorted, disjoint spans of ``data``, which may be longer than a chunk."""
    out = np.zeros(len(starts), dtype=np.uint64)
    long = np.flatnonzero(ends - starts > CHUNK_BYTES)
    for i in long:
        h = np.zeros(1, dtype=np.uint64)
        for at in range(int(starts[i]), int(ends[i]), CHUNK_BYTES):
            part = data[at : min(at + CHUNK_BYTES, int(ends[i]))]
            h = pair(h, span_hashes(prefix_sums(part), np.array([0]), np.array([len(part)])))
        out[i] = h[0]
    k = 0
    while k < len(starts):
        if ends[k] - starts[k] > CHUNK_BYTES:
            k += 1
            continue
        a = int(starts[k])
        last = int(np.searchsorted(ends, a + CHUNK_BYTES, side="right"))
        sums = prefix_sums(data[a : int(ends[last - 1])])
        out[k:last] = span_hashes(sums, starts[k:last] - a, ends[k:last] - a)
        k = last
    return out


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never cross the border of a text."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    word = ~SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[inner] = word[inner]
    last = word.copy()
    last[:-1] &= ~word[1:]
    last[inner - 1] = word[inner - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_text(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of the first of the sorted ``positions`` at or after each border, so text i has rows out[i]:out[i+1]."""
    return np.searchsorted(positions, bounds)
