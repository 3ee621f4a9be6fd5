"""Packing by concatenation: all documents in one long row of tokens, cut at fixed distances.

The first pass encodes the documents and counts the tokens of every partition. The sums of
the counts before each partition give every document its place in the whole row, so a second
pass can cut all documents on their own, wherever a window begins.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.bpe import read_definition
from starling.llm.staging import id_and_text, stage
from starling.llm.word_pieces import word_encoder

WINDOW_TOKENS = 4096
END_ID = 2


@dataclass(frozen=True)
class Windows:
    """Where sequences begin in a row of ``total`` tokens.

    All windows are full but the last. What is left for that one is cut into sequences whose
    lengths are powers of two, which need no padding.
    """

    total: int
    size: int

    @cached_property
    def edges(self) -> list[int]:
        """First positions of the sequences after the full windows, and the end of the row."""
        rest = self.total % self.size
        parts = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
        return list(accumulate(parts, initial=self.total - rest))

    def pieces(self, start: int, stop: int) -> Iterator[tuple[int, int, int, int]]:
        """First position, length, sequence and offset of each piece of the tokens from ``start`` to ``stop``."""
        edges = self.edges
        while start < stop:
            if start < edges[0]:
                sequence, offset = divmod(start, self.size)
                end = start - offset + self.size
            else:
                k = bisect_right(edges, start) - 1
                sequence, offset, end = edges[0] // self.size + k, start - edges[k], edges[k + 1]
            end = min(end, stop)
            yield start, end - start, sequence, offset
            start = end


def _encoded(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Token ids of every document, with the tokens that its partition holds before it."""
    spread = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use, part, before = word_encoder(spread.value), TaskContext.get().partitionId(), 0
        end = np.array([end_id], use.dtype).tobytes()
        for batch in batches:
            ids = [use.encode(text.as_py()) + end for text in batch["text"]]
            sizes = np.array([len(x) // len(end) for x in ids], dtype=np.int64)
            places = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            parts = pa.array(np.full(len(ids), part, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], parts, pa.array(places), pa.array(sizes), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "before", "doc_tokens", "ids"],
            )

    return id_and_text(docs).mapInArrow(encode, "doc_id long, part int, before long, doc_tokens long, ids binary")


def concatenate_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Place of every document in sequences of ``window`` tokens cut from one row of all tokens.

    A document is its token ids and ``end_id``; a NULL text is empty. One row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place
    there). A document has several pieces where a sequence ends inside it. No sequence needs
    padding: see :class:`Windows`. Repeated and missing ids are packed like any others.
    """
    encoded = stage(_encoded(docs, read_definition(tokenizer_path), end_id), "encoded-documents")
    # One row per task of the first pass.
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("n")).orderBy("part").collect()
    sums = list(accumulate((r["n"] for r in totals), initial=0))
    first = dict(zip((r["part"] for r in totals), sums))
    windows = Windows(sums[-1], window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            columns = [batch[c].to_pylist() for c in ("doc_id", "part", "before", "doc_tokens")]
            for doc_id, part, before, tokens, ids in zip(*columns, batch["ids"]):
                start = first[part] + before
                values = np.frombuffer(ids.as_buffer(), dtype=f"<u{len(ids.as_buffer()) // tokens}").astype("<u4")
                for at, length, sequence, offset in windows.pieces(start, start + tokens):
                    crc = zlib.crc32(values[at - start : at - start + length])
                    rows.append((doc_id, at - start, length, crc, tokens, sequence, offset))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return encoded.mapInArrow(cut, ", ".join(f"{n} long" for n in names))
