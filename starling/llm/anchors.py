"""Anchors: positions at which equal passages of different texts can be compared.

Every window of ``length`` bytes points to the place inside it where a ``gram`` of bytes has
the smallest fingerprint. The choice depends on the window's bytes alone, so equal windows
point to the same place in them, and neighbouring windows mostly share one. Comparing what
lies around these few places therefore finds every repeated window.
"""

from __future__ import annotations

import numpy as np

from starling.llm.words import CHUNK_BYTES, mix, prefix_sums, span_hashes

#: Bits that hold a position; the fingerprint's upper bits decide first, then the leftmost place.
_PLACE = np.uint64(21)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, from running minima of blocks read in both directions."""
    n = len(x) - width + 1
    pad = -len(x) % width
    blocks = np.concatenate([x, np.full(pad, np.iinfo(np.uint64).max, dtype=np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring windows of one text that share an anchor.

    Returns for each group the first and last window's start, the fingerprint of the gram
    at the anchor, and that of all bytes from the first window's start to the last one's end.
    """
    parts = []
    step = CHUNK_BYTES - length + 1
    for at in range(0, max(len(data) - length + 1, 0), step):
        first, last, key, span = _anchors(data[at : at + CHUNK_BYTES], length, gram)
        parts.append((first + at, last + at, key, span))
    if not parts:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def _anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    sums = prefix_sums(data)
    at = np.arange(len(data) - gram + 1)
    h = span_hashes(sums, at, at + gram)
    ranked = (h >> _PLACE << _PLACE) | at.astype(np.uint64)
    place = (_sliding_min(ranked, length - gram + 1) & np.uint64((1 << 21) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    # The smallest of many fingerprints is always low; mixed again, keys fill all key ranges evenly.
    return first, last, mix(h[place[first]]), span_hashes(sums, first, last + length)


assert CHUNK_BYTES <= 1 << 21
