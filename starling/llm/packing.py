"""Packing documents into training sequences with few gaps.

Only the lengths of pieces matter for packing, and there are no more of those than tokens
in a sequence. Tasks encode the documents and count pieces by length; the packing of the
counts is planned once: first, sets of pieces that some best packing must be able to use
are fixed (the dominance criterion of Martello and Toth), which shrinks the problem, then
the rest is placed by best fit, longest first. The plan is a list of identical sequences
per step, so its size depends on the sequence length alone. Every piece then finds its
place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm import bpe
from starling.llm.staging import id_and_text, stage

SEQUENCE_TOKENS = 1024
END_ID = 2


@dataclass(frozen=True)
class Bins:
    """``count`` equal sequences, each holding pieces of the lengths ``sizes`` in this order."""

    count: int
    sizes: tuple[int, ...]


class _Lengths:
    """Numbers of pieces by length, with the lengths present in ascending order."""

    def __init__(self, counts: dict[int, int]):
        self.count = {s: c for s, c in counts.items() if c}

    def take(self, sizes: tuple[int, ...], times: int) -> None:
        for s in sizes:
            self.count[s] -= times
            if not self.count[s]:
                del self.count[s]

    def largest(self, room: int, without: tuple[int, ...] = ()) -> int:
        """The greatest length up to ``room`` left when ``without`` is taken away, or 0."""
        for s in range(room, 0, -1):
            if self.count.get(s, 0) > without.count(s):
                return s
        return 0

    def smallest(self, number: int, without: tuple[int, ...]) -> list[int]:
        out: list[int] = []
        for s in sorted(self.count):
            out += [s] * min(self.count[s] - without.count(s), number - len(out))
            if len(out) == number:
                break
        return out


def _dominating(left: _Lengths, size: int, capacity: int) -> tuple[int, ...] | None:
    """Pieces to put with one of length ``size`` that are at least as good as any others, if that can be shown."""
    room = capacity - size
    least = left.smallest(3, (size,))
    if not least or least[0] > room:
        return (size,)
    best = left.largest(room, (size,))
    if best == room or len(least) < 2 or least[0] + least[1] > room:
        return (size, best)
    if len(least) == 3 and sum(least) <= room:
        return None
    # At most two more fit: no other pair may have a part longer than what a pair or the best one offers.
    second = left.largest(room - best, (size, best))
    shorter = 0
    for s in range(room // 2, 0, -1):
        if left.count.get(s, 0) > (size,).count(s) and left.largest(room - s, (size, s)) >= s:
            shorter = s
            break
    if second and shorter <= second:
        return (size, best, second)
    pair = max((s + left.largest(room - s, (size, s)) for s in left.count if s <= room // 2 and left.count[s] > (size == s)), default=0)
    return (size, best) if best >= pair else None


def reduce_lengths(counts: dict[int, int], capacity: int) -> tuple[list[Bins], dict[int, int]]:
    """Sequences fixed by dominance, and the numbers of pieces that remain."""
    left, fixed = _Lengths(counts), []
    again = True
    while again:
        again = False
        for size in sorted(left.count, reverse=True):
            while size in left.count and (chosen := _dominating(left, size, capacity)):
                need = Counter(chosen)
                times = min(left.count[s] // n for s, n in need.items())
                fixed.append(Bins(times, chosen))
                left.take(chosen, times)
                again = True
    return fixed, left.count


def best_fit(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Place pieces longest first, each into the fullest sequence that still has room for it."""
    open_bins: dict[int, list[Bins]] = {}
    for size in sorted(counts, reverse=True):
        todo = counts[size]
        while todo:
            room = next((r for r in range(size, capacity) if open_bins.get(r)), capacity)
            bins = open_bins[room].pop() if room < capacity else Bins(-(-todo // (capacity // size)), ())
            each = room // size
            full, rest = min(bins.count, todo // each), 0
            if full < bins.count and todo > full * each:
                rest = todo - full * each
            last = int(rest > 0)
            for number, held in ((full, each), (last, rest), (bins.count - full - last, 0)):
                if number:
                    made = Bins(number, bins.sizes + (size,) * held)
                    open_bins.setdefault(room - held * size, []).append(made)
            todo -= full * each + rest
    return [b for group in open_bins.values() for b in group]


def plan_packing(counts: dict[int, int], capacity: int) -> list[Bins]:
    """Sequences that hold ``counts[length]`` pieces of every length."""
    fixed, rest = reduce_lengths(counts, capacity)
    return fixed + best_fit(rest, capacity)


def _places(plan: list[Bins]) -> np.ndarray:
    """Runs of places, sorted by length and number: length, first number, first sequence, pieces a sequence, offset."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for bins in plan:
        offset = 0
        for size, each in sorted(Counter(bins.sizes).items(), reverse=True):
            rows.append((size, used[size], sequence, each, offset))
            used[size] += each * bins.count
            offset += each * size
        sequence += bins.count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _pieces(docs: DataFrame, definition: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece, numbered within its length by the task that makes it."""
    spread = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, part = bpe.encoder(spread.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = use.encode(text.as_py()) + end
                total, start = len(ids) // 4, 0
                stop = total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), part, int(seen[length])))
                    seen[length] += 1
                    start, stop = stop, stop + capacity
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if i in (1, 5) else pa.int64()) for i, c in enumerate(zip(*rows))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "number"],
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"
    return id_and_text(docs).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Place of every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and ``end_id``; a NULL text is empty. Longer documents are
    cut into full pieces after a first one that may be shorter. One row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place there). Sequences
    are filled from 0 without gaps. Repeated and missing ids are packed like any others.
    """
    pieces = stage(_pieces(docs, bpe.read_definition(tokenizer_path), capacity, end_id), "pieces")
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stage(by_part.withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_packing(counts, capacity)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, start, sequence, each, offset = places.value.T
        # Length and number as one ascending key; a number is below 2**48.
        keys = (size << 48) + start
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            k = np.searchsorted(keys, (length << 48) + number, side="right") - 1
            at = number - start[k]
            found = [sequence[k] + at // each[k], offset[k] + at % each[k] * length]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *map(pa.array, found)], names=[*batch.schema.names[:5], "sequence_id", "offset"]
            )

    numbered = pieces.join(firsts.select("part", "length", "first"), ["part", "length"])
    return numbered.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("number")).alias("number")
    ).mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
