"""License notices in texts: winnowed fingerprints find candidates, alignment confirms them.

A template's three-word groups are fingerprinted and winnowed (of neighbouring fingerprints
only the smallest is kept), and listed with their places in an inverted index. Every group
of a text is looked up there; where both have a fingerprint, the template may start on that
diagonal. A banded alignment of the words around it then tells how much of the template is
there and which characters of the text it covers. Digits are all alike up to there; at last
the version that the text states has to be the template's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib import resources
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starling.llm import words
from starling.llm.staging import id_and_text

#: Short notices under which works are commonly published.
NOTICES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "bsd": "Released under the BSD License.",
    "mit": "Released under the MIT License.",
    "mpl-2.0": "Licensed under the Mozilla Public License, version 2.0.",
}
NOTICES |= {
    f"{name}-{version}": f"This work is licensed under the GNU {title}General Public License, version {version.removesuffix('.0')}."
    for name, title, versions in (
        ("gpl", "", ("1.0", "2.0", "3.0")),
        ("lgpl", "Lesser ", ("2.1", "3.0")),
        ("agpl", "Affero ", ("3.0",)),
    )
    for version in versions
}
NOTICES |= {
    f"cc-{terms}-{version}": f"Licensed under CC {terms.upper()} {version}."
    for terms in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}


def catalogue() -> dict[str, str]:
    """The short notices, and full texts (``-text``) and file headers (``-header``) of common licenses."""
    files = (f for f in resources.files("starling.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return NOTICES | {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files}


GROUP_WORDS = 3
#: Neighbouring fingerprints of a template of which one is kept.
WINNOW = 2
#: Most words of a short notice, in which the license's name has to be complete.
SHORT_WORDS = 20
#: Words by which a text may drift from a short template and back.
BAND = 8

_PLAIN = np.array([b if chr(b).isalnum() or b > 127 else 0x20 for b in range(256)], dtype=np.uint8)[words.LOWER]
_PLAIN[ord("0") : ord("9") + 1] = ord("0")


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Raw bytes, text borders, and fingerprint, start and end of every word; digits are all alike."""
    data, bounds = words.buffers(column)
    starts, ends = words.word_spans(_PLAIN[data], bounds)
    return data, bounds, words.spans_of(_PLAIN[data], starts, ends), starts, ends


def _groups(h: np.ndarray) -> np.ndarray:
    """Fingerprint of the word group that begins at each word but the last two."""
    return words.pair(words.pair(h[:-2], h[1:-1]), h[2:])


def _winnow(h: np.ndarray) -> np.ndarray:
    """The words at which a template's kept groups begin."""
    groups = _groups(h)
    if len(groups) < WINNOW:
        return np.arange(len(groups))
    return np.unique(np.arange(len(groups) - 1) + (groups[1:] < groups[:-1]))


def align(template: np.ndarray, text: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order within ``band`` of a diagonal, and the first and last place in the text."""
    # A state is one number: words found, then the first place (later is better), then the last one (earlier is better).
    low_bits = np.int64((1 << 21) - 1)
    state = np.zeros(len(text) + 1, dtype=np.int64)
    for i, word in enumerate(template):
        a, b = max(0, i + diagonal - band), min(len(text), i + diagonal + band + 1)
        if a >= b:
            continue
        at = a + np.flatnonzero(text[a:b] == word)
        before = state[at]
        first = np.where(before > 0, before >> 21 & low_bits, at)
        longer = ((before >> 42) + 1 << 42) | first << 21 | (low_bits - at)
        state[at + 1] = np.maximum(state[at + 1], longer)
        state[a : b + 1] = np.maximum.accumulate(state[a : b + 1])
    best = int(state.max())
    return (best >> 42, best >> 21 & int(low_bits), int(low_bits) - (best & int(low_bits))) if best else (0, -1, -1)


def _numbers(text: bytes) -> list[bytes]:
    """Numbers of a text, with points inside but without zeros at the end: 3.0 is 3."""
    return [re.sub(rb"(\.0+)+$", b"", x) for x in re.findall(rb"\d+(?:\.\d+)*", text)]


def _version(text: bytes) -> bytes | None:
    """The first version number that a notice states."""
    found = re.search(rb"(?i)\bv(?:ersion|\.)?\s*\d+(?:\.\d+)*|\d+(?:\.\d+)+", text)
    return _numbers(found[0])[0] if found else None


def _marks(text: bytes) -> set[bytes]:
    """Capitalised words within a sentence, which tell one license's short notice from another's."""
    return {w.lower() for w in re.findall(rb"(?<=[^.\s][ -])[A-Z][A-Za-z]+", text)} - {b"license", b"version"}


class _Template:
    """A notice's words, and how far and how often a copy has to follow them."""

    def __init__(self, name: str, text: str, min_coverage: float):
        self.name = name
        self.words = _read(pa.array([text]))[2]
        self.version = _version(text.encode())
        self.marks = _marks(text.encode()) if len(self.words) <= SHORT_WORDS else set()
        size = len(self.words)
        self.least = min_coverage * size
        #: Longer texts have room for more changes.
        self.band = max(BAND, size // 50)
        #: Diagonals so near belong to one copy, since two copies can't overlap that far.
        self.near = min(self.band, max(size - 1, 0) // 2)
        # Each missing word and each of ``band`` insertions spoils at most three groups, of which half are kept.
        self.hits = max(1, int((self.least - 3 * (size - self.least + 1 + self.band)) / 2))

    def names(self, copy: bytes) -> bool:
        """Whether a copy states this template's version, and a short one its names."""
        said = set(re.findall(rb"[a-z]+", copy.lower())) if self.marks else set()
        return self.marks <= said and (self.version is None or self.version in _numbers(copy))

    def find(self, h: np.ndarray, diagonal: int) -> tuple[int, int, int] | None:
        """Matching words, first and last place of the copy near a diagonal of a text's words."""
        reach = self.band + self.near
        base = max(0, diagonal - reach)
        part = h[base : max(0, diagonal + len(self.words) + reach)]
        if np.isin(self.words, part).sum() < self.least:
            return None
        # A narrow band keeps to this copy where the next one is close; a wide one bridges insertions.
        n, first, last = align(self.words, part, diagonal - base, 2 * self.near)
        wide = align(self.words, part, diagonal - base, reach)
        if n < self.least or (wide[0] > n and wide[1] <= last and wide[2] >= first):
            n, first, last = wide
        return (n, base + first, base + last) if n >= self.least else None

    def diagonals(self, hits: np.ndarray) -> list[int]:
        """One diagonal for every possible copy, given those of all groups found in a text."""
        hits = np.sort(hits)
        at, own = np.unique(hits, return_counts=True)
        around = np.searchsorted(hits, at + self.band, "right") - np.searchsorted(hits, at - self.band)
        at, own = at[around >= self.hits], own[around >= self.hits]
        chosen: list[int] = []
        covered: set[int] = set()
        for d in at[np.argsort(-own, kind="stable")].tolist():
            if d not in covered:
                chosen.append(d)
                covered.update(range(d - self.near, d + self.near + 1))
        return chosen


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str] | None = None, min_coverage: float = 0.8
) -> DataFrame:
    """Where texts hold license notices.

    One row per notice found: ``doc_id``, ``template`` (its name), ``coverage`` (share of the
    template's words present, at least ``min_coverage``), ``start`` and ``end`` (characters of
    the text). The template's version number has to be there, and in a short notice the names
    too. A notice that occurs again is another row; of overlapping finds the one with
    the most matching words stays. Texts without any, NULL and empty ones have no row.
    ``templates`` (by default :func:`catalogue`) go to every task, so they should be a catalogue
    of notices, not a corpus.
    """
    templates = catalogue() if templates is None else templates
    known = [_Template(n, templates[n], min_coverage) for n in sorted(templates)]
    kept = [_winnow(t.words) for t in known]
    group = np.concatenate([np.zeros(0, np.uint64), *(_groups(t.words)[at] for t, at in zip(known, kept))])
    order = np.argsort(group, kind="stable")
    #: The inverted index: sorted groups, and the template and place of each.
    group = group[order]
    owner = np.repeat(np.arange(len(known)), [len(at) for at in kept])[order]
    place = np.concatenate([np.zeros(0, np.int64), *kept])[order]
    size, least = np.array([len(t.words) for t in known]), np.array([t.least for t in known])
    reach = np.array([t.band + t.near for t in known])

    def candidates(h: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Text, template and diagonals of the groups that they share; text i has the words at[i]:at[i+1]."""
        found = _groups(h)
        low, high = np.searchsorted(group, found), np.searchsorted(group, found, "right")
        k = np.flatnonzero(high > low)
        text = np.searchsorted(at, k, "right") - 1
        inside = k + GROUP_WORDS <= at[text + 1]
        k, text = k[inside], text[inside]
        times = high[k] - low[k]
        listed = np.repeat(low[k] - np.cumsum(times) + times, times) + np.arange(times.sum())
        text, template = np.repeat(text, times), owner[listed]
        diagonal = np.repeat(k, times) - at[text] - place[listed]
        # A text that ends too early for a template holds no copy of it.
        ends = np.minimum(np.diff(at)[text], diagonal + size[template] + reach[template])
        room = ends - np.maximum(0, diagonal - reach[template]) >= least[template]
        text, template, diagonal = text[room], template[room], diagonal[room]
        order = np.lexsort((template, text))
        text, template, diagonal = text[order], template[order], diagonal[order]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(template, prepend=-1) != 0))
        for a, b in zip(new.tolist(), [*new[1:].tolist(), len(text)]):
            yield int(text[a]), int(template[a]), diagonal[a:b]

    def notices(
        data: np.ndarray, h: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, _Template]]:
        """Text, matching words, first and last place, and template of every notice."""

        def named(t: _Template, first: int, last: int, end: int) -> bool:
            # A number goes on behind a point: "version 2" isn't all of "version 2.1".
            while last + 1 < end and starts[last + 1] == ends[last] + 1 and data[ends[last]] == ord("."):
                last += 1
            return t.names(data[starts[first] : ends[last]].tobytes())

        for i, found in groupby(candidates(h, at), key=lambda c: c[0]):
            own = h[at[i] : at[i + 1]]
            copies = [(*c, known[t]) for _, t, hits in found for d in known[t].diagonals(hits) if (c := known[t].find(own, d))]
            taken = np.zeros(len(own), dtype=bool)
            stay = []
            for n, first, last, t in sorted(copies, key=lambda c: (-c[0], len(c[3].words), c[2] - c[1], c[1], c[3].name)):
                if not taken[first : last + 1].any() and named(t, at[i] + first, at[i] + last, at[i + 1]):
                    taken[first : last + 1] = True
                    stay.append((i, n, first, last, t))
            yield from sorted(stay, key=lambda c: c[2])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for a, b in words.cuts(batch["text"]):
                data, bounds, h, starts, ends = _read(batch["text"].slice(a, b - a))
                at = words.per_text(starts, bounds)
                for i, n, first, last, t in notices(data, h, starts, ends, at):
                    s, e = starts[at[i] + first], ends[at[i] + last]
                    before = int(((data[bounds[i] : s] & 0xC0) != 0x80).sum())
                    length = int(((data[s:e] & 0xC0) != 0x80).sum())
                    share = n / len(t.words)
                    rows.append((batch["doc_id"][a + i].as_py(), t.name, share, before, before + length))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "template", "coverage", "start", "end"])

    return id_and_text(docs).mapInArrow(scan, "doc_id long, template string, coverage double, start long, end long")
