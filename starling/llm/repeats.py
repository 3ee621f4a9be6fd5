"""Removing passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts somewhere else. All
suffixes that matter are represented by those at anchors (see :mod:`starling.llm.anchors`):
each block of documents contributes a suffix array of its anchors, ordered by fingerprint.
Every key range keeps a logarithmic family of such arrays: a new one is scanned against the
existing levels for long matches and becomes a level itself, and levels of equal rank merge.

Two anchors whose whole surroundings match settle all their windows at once. Where only the
anchors' own bytes match, a passage begins or ends nearby; there, and only there, the single
windows are compared in a second exchange, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm import blocks
from starling.llm.anchors import anchors
from starling.llm.staging import free_name
from starling.llm.words import CHUNK_BYTES, pair, prefix_sums, span_hashes

PASSAGE_BYTES = 200
#: An entry's whole surroundings occur elsewhere too.
WHOLE = np.uint8(1)
#: An entry's single windows have to be compared.
COMPARE = np.uint8(2)

_FACTS = np.dtype([("span", "u8"), ("times", "u1")])


_ENTRY = np.dtype([("entry", "u8"), ("key", "u8"), ("block", "i4"), ("times", "i4")])


def _sorted_entries(rows: np.ndarray) -> np.ndarray:
    """Equal entries united: ordered by entry, with the first block that has it and the sum of times."""
    rows = rows[np.lexsort((rows["block"], rows["entry"]))]
    first = np.flatnonzero(np.append(True, rows["entry"][1:] != rows["entry"][:-1]))
    times = np.add.reduceat(rows["times"], first)
    rows = rows[first]
    rows["times"] = np.minimum(times, 2)
    return rows


class SuffixLevels:
    """A logarithmic family of sorted suffix arrays: levels of equal rank have been merged.

    An entry is the fingerprint of an anchor and its surroundings, with the anchor's own
    (``key``), the first block that has it, and how often it occurs (two stands for more).
    """

    def __init__(self) -> None:
        self.levels: list[tuple[int, np.ndarray]] = []

    def add(self, batch: np.ndarray) -> None:
        """Scan a new array against every level: shared entries count there, the others become a level."""
        for _, level in self.levels:
            at = np.minimum(np.searchsorted(level["entry"], batch["entry"]), len(level) - 1)
            met = level["entry"][at] == batch["entry"]
            level["times"][at[met]] = 2
            batch = batch[~met]
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            batch = _sorted_entries(np.concatenate([self.levels.pop()[1], batch]))
            rank += 1
        if len(batch):
            self.levels.append((rank, batch))

    def merged(self) -> np.ndarray:
        return _sorted_entries(np.concatenate([level for _, level in self.levels]))


#: Blocks whose entries of one range make up a batch.
BATCH_BLOCKS = 16


def _match(keys: list[np.ndarray], facts: list[bytes]) -> list[np.ndarray]:
    """For every entry of every block: WHOLE, COMPARE, both or neither."""
    family, runs = SuffixLevels(), []
    for block, (k, f) in enumerate(zip(keys, facts)):
        run = np.zeros(len(k), dtype=_ENTRY)
        sent = np.frombuffer(f, dtype=_FACTS)
        run["key"], run["entry"] = k, pair(k, sent["span"])
        run["times"], run["block"] = sent["times"], block
        runs.append(run)
    for at in range(0, len(runs), BATCH_BLOCKS):
        family.add(_sorted_entries(np.concatenate(runs[at : at + BATCH_BLOCKS])))
    found = family.merged()
    _, group = np.unique(found["key"], return_inverse=True)
    border = (np.bincount(group) > 1) & (np.bincount(group, weights=found["times"] == 1) > 0)
    answer = np.where(found["times"] > 1, WHOLE, np.uint8(0)) | np.where(border[group], COMPARE, np.uint8(0))
    out = []
    for block, run in enumerate(runs):
        at = np.searchsorted(found["entry"], run["entry"])
        # Of equal entries only the first block's shows its windows.
        out.append(np.where(found["block"][at] == block, answer[at], answer[at] & WHOLE))
    return out


def _repeated(keys: list[np.ndarray], facts: list[bytes]) -> list[np.ndarray]:
    """For every window of every block: does it occur elsewhere?"""
    every, at, times = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    many = np.concatenate([np.frombuffer(f, dtype="u1") for f in facts])
    total = np.bincount(at, weights=many)
    return np.split((total[at] > 1).astype(np.uint8), np.cumsum([len(k) for k in keys])[:-1])


class _Block:
    """The anchors of a block's texts, and its distinct entries in the order in which they are sent."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = [np.frombuffer(t, dtype=np.uint8) for t in blocks.texts(self.table)]
        found = [anchors(t, length, length // 2) for t in self.texts]
        none = tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
        self.first, self.last, key, span = map(np.concatenate, zip(none, *found))
        #: First anchor of each text, and their number.
        self.border = np.cumsum([0, *(len(f[0]) for f in found)])
        order = np.lexsort((span, key))
        k, s = key[order], span[order]
        new = np.ones(len(k), dtype=bool)
        new[1:] = (k[1:] != k[:-1]) | (s[1:] != s[:-1])
        #: An anchor for each entry, and the entry of each anchor.
        self.anchor = order[new]
        self.entry = np.zeros(len(k), dtype=np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.key = k[new]
        self.facts = np.zeros(len(self.key), dtype=_FACTS)
        self.facts["span"] = s[new]
        self.facts["times"] = np.minimum(np.bincount(self.entry, minlength=len(self.key)), 2)

    def windows(self, answer: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Starts, text by text, and fingerprints of the windows that must be compared."""
        shown = np.zeros(len(self.entry), dtype=bool)
        shown[self.anchor[(answer & COMPARE) > 0]] = True
        starts, prints = [], [np.zeros(0, dtype=np.uint64)]
        for data, a, b in zip(self.texts, self.border, self.border[1:]):
            own = a + np.flatnonzero(shown[a:b])
            starts.append(_ranges(self.first[own], self.last[own] + 1))
            if len(own):
                prints.append(_window_prints(data, starts[-1], self.length))
        return starts, np.concatenate(prints)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of some ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _window_prints(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(starts), dtype=np.uint64)
    k = 0
    while k < len(starts):
        at = int(starts[k])
        stop = int(np.searchsorted(starts, at + CHUNK_BYTES - length, side="right"))
        sums = prefix_sums(data[at : at + CHUNK_BYTES])
        out[k:stop] = span_hashes(sums, starts[k:stop] - at, starts[k:stop] - at + length)
        k = stop
    return out


def _runs(size: int, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by the given stretches of a text of ``size`` bytes."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    edges = np.diff((np.cumsum(depth) > 0).astype(np.int8), prepend=0)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def remove_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` with ``kept``, ``removed_starts`` and ``removed_ends`` as three more columns.

    ``kept`` (binary) is what remains of the text's UTF-8 bytes without the removed runs,
    whose byte positions the other two list in order. All copies of a passage are removed,
    the first too. A NULL text is empty and keeps nothing. New columns take a free name where
    ``docs`` has one already; they are the last three. Ids may repeat or be missing.
    """
    total = blocks.text_bytes(docs)
    bits = blocks.range_bits(total)
    rows, block = blocks.with_block(docs, total)
    texts = rows.select("doc_id", "text", block)
    new = [free_name(docs, n) for n in ("kept", "removed_starts", "removed_ends")]

    def send_suffixes(key: tuple, table: pa.Table) -> pa.Table:
        b = _Block(table, length)
        return blocks.messages(key[0].as_py(), b.key, b.facts, bits)

    def send_windows(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        _, prints = _Block(table, length).windows(blocks.joined(answers, "u1"))
        keys, times = np.unique(prints, return_counts=True)
        return blocks.messages(key[0].as_py(), keys, np.minimum(times, 2).astype(np.uint8), bits)

    def cut(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        b = _Block(table, length)
        answer = np.frombuffer(answers["matches"][0].as_py() if len(answers) else b"", dtype="u1")
        again = np.frombuffer(answers["windows"][0].as_py() if len(answers) else b"", dtype="u1")
        starts, prints = b.windows(answer)
        _, at = np.unique(prints, return_inverse=True)
        found = np.split(again[at] > 0, np.cumsum([len(s) for s in starts])[:-1])
        whole = (answer[b.entry] & WHOLE) > 0
        kept, begin, end = [], [], []
        for i, data in enumerate(b.texts):
            own = b.border[i] + np.flatnonzero(whole[b.border[i] : b.border[i + 1]])
            single = starts[i][found[i]]
            s, e = _runs(
                len(data),
                np.concatenate([b.first[own], single]),
                np.concatenate([b.last[own] + length, single + length]),
            )
            stays = np.ones(len(data), dtype=bool)
            stays[_ranges(s, e)] = False
            kept.append(data[stays].tobytes())
            begin.append(s)
            end.append(e)
        out = b.table.drop_columns([block])
        spans = [pa.array(x, pa.list_(pa.int64())) for x in (begin, end)]
        for name, column in zip(new, [pa.array(kept, pa.binary()), *spans]):
            out = out.append_column(name, column)
        return out

    by_block = texts.groupBy(block)
    matches = blocks.ask(by_block.applyInArrow(send_suffixes, blocks.MESSAGE), _match)
    windows = blocks.ask(by_block.cogroup(matches.groupBy("block")).applyInArrow(send_windows, blocks.MESSAGE), _repeated)
    schema = T.StructType(
        [
            *docs.schema.fields,
            T.StructField(new[0], T.BinaryType()),
            *[T.StructField(n, T.ArrayType(T.LongType())) for n in new[1:]],
        ]
    )
    return rows.groupBy(block).cogroup(_both(matches, windows).groupBy("block")).applyInArrow(cut, schema)


def _both(matches: DataFrame, windows: DataFrame) -> DataFrame:
    """All answers to a block in one row."""

    def unite(key: tuple, first: pa.Table, second: pa.Table) -> pa.Table:
        found = [blocks.joined(t, "u1").tobytes() for t in (first, second)]
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "matches": [found[0]], "windows": [found[1]]})

    schema = "block int, matches binary, windows binary"
    return matches.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(unite, schema)


def remaining_text(text: Column, starts: Column, ends: Column) -> Column:
    """A text without its removed runs; a character stays whole if any of its bytes does."""

    def remain(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, begin, end in columns:
            made = []
            for t, b, e in zip(texts, begin, end):
                raw = (t.as_py() or "").encode()
                parts, at = [], 0
                for s, stop in zip(b.as_py() or (), e.as_py() or ()):
                    while s < stop and raw[s] & 0xC0 == 0x80:
                        s += 1
                    while s < stop < len(raw) and raw[stop] & 0xC0 == 0x80:
                        stop -= 1
                    parts.append(raw[at:s])
                    at = max(s, stop)
                made.append(b"".join([*parts, raw[at:]]).decode())
            yield pa.array(made, pa.string())

    remain.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(remain, T.StringType())(text, starts, ends)
