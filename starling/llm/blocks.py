"""Facts about keys of the whole corpus, brought back to the texts they were read from.

Documents are dealt into blocks of some megabytes. A task that reads a block sends its
distinct 64-bit keys, sorted and packed into one binary value per key range; the task of a
range sees that range's keys of all blocks, and answers each block with one value per key
in the order in which they came. So a key costs a few bytes on the way there and less on
the way back, one that fills the corpus is sent once per block, and no task gathers more
than its range. Key ranges are cut so finely that each holds a bounded number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.staging import free_name

#: Bytes of text in a block, on average, and of text whose keys one range holds.
BLOCK_BYTES = 4 << 20
RANGE_BYTES = 12 << 20

MESSAGE = "block int, range int, keys binary, facts binary"
ANSWER = "block int, range int, answers binary"


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_block(docs: DataFrame, total_bytes: int) -> tuple[DataFrame, str]:
    """``docs`` with the number of each row's block, and the name of that column.

    The text counts too, so rows that share one id, or have none, fall into different blocks.
    """
    name = free_name(docs, "block")
    count = -(-total_bytes // BLOCK_BYTES) or 1
    return docs.withColumn(name, F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")), name


def range_bits(total_bytes: int) -> int:
    """Leading key bits that number the ranges."""
    return max(0, (-(-total_bytes // RANGE_BYTES) - 1).bit_length())


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the bytes of their differences, equal bytes of all keys together."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)


def bytes_of(numbers: np.ndarray) -> np.ndarray:
    """A row of bytes for each number. Sent column by column, the zeros of small numbers take next to no room."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize)


def from_columns(packed: bytes, dtype: str) -> np.ndarray:
    """Numbers whose :func:`bytes_of` were sent column by column."""
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(size, -1).T).view(dtype).ravel()


def range_cuts(keys: np.ndarray, bits: int, width: int = 64) -> list[int]:
    """Borders of the ranges in ascending keys of ``width`` bits."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(width - bits) if bits else np.zeros(0, np.uint64)
    return [0, *np.searchsorted(keys, edges).tolist(), len(keys)]


def messages(block: int, keys: np.ndarray, facts: np.ndarray, bits: int, width: int = 64) -> pa.Table:
    """One row per range for a block's ascending keys and the equally many ``facts``, single ones or :func:`bytes_of`."""
    cuts = range_cuts(keys, bits, width)
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.table(
        {
            "block": pa.array([block] * len(rows), pa.int32()),
            "range": pa.array([i for i, _, _ in rows], pa.int32()),
            "keys": pa.array([pack_keys(keys[a:b]) for _, a, b in rows], pa.binary()),
            "facts": pa.array([facts[a:b].T.tobytes() for _, a, b in rows], pa.binary()),
        }
    )


def ask(sent: DataFrame, answer: Callable[[list[np.ndarray], list[bytes]], list[np.ndarray]]) -> DataFrame:
    """Answer the messages of each range; ``answer`` gets the keys and facts of every block in block order."""

    def of_range(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        found = answer([unpack_keys(k.as_py()) for k in table["keys"]], [f.as_py() for f in table["facts"]])
        return pa.table(
            {"block": table["block"], "range": table["range"], "answers": pa.array([x.tobytes() for x in found], pa.binary())}
        )

    return sent.groupBy("range").applyInArrow(of_range, ANSWER)


def joined(answers: pa.Table, dtype: str) -> np.ndarray:
    """The answers to all keys of one block, in key order."""
    return np.frombuffer(b"".join(answers.sort_by("range")["answers"].to_pylist()), dtype=dtype)


def texts(table: pa.Table) -> Iterator[bytes]:
    """UTF-8 text of every row of a block; NULL is empty."""
    for text in table["text"]:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def distinct(values: np.ndarray) -> np.ndarray:
    """Different values in ascending order; sorting beats the hash table of ``np.unique`` where most differ."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def print_width(total_bytes: int) -> int:
    """Leading bits in which two of the keys that so many bytes of text have seldom agree by chance."""
    return min(64, total_bytes.bit_length() + 1)


def perhaps_shared(sent: DataFrame) -> DataFrame:
    """Which keys of each block another block may have too, judged by their leading bits: one bit for each.

    ``sent`` holds the messages of :func:`send_prints`. A key that is not marked is certain to
    occur in its own block alone, so the block knows all about it.
    """

    def compare(keys: list[np.ndarray], _: list[bytes]) -> list[np.ndarray]:
        prints, blocks_with = np.unique(np.concatenate([distinct(k) for k in keys]), return_counts=True)
        return [np.packbits(blocks_with[np.searchsorted(prints, k)] > 1) for k in keys]

    return ask(sent, compare)


def send_prints(block: int, keys: np.ndarray, bits: int, width: int) -> pa.Table:
    """Messages with nothing but the leading ``width`` bits of a block's ascending keys."""
    return messages(block, keys >> np.uint64(64 - width), np.zeros(len(keys), dtype=np.uint8), bits, width)


def read_marks(answers: pa.Table, keys: np.ndarray, bits: int) -> np.ndarray:
    """The answers of :func:`perhaps_shared` to a block's keys, as booleans."""
    sizes = [n for n in np.diff(range_cuts(keys, bits)).tolist() if n]
    packed = answers.sort_by("range")["answers"].to_pylist()
    marks = [np.unpackbits(np.frombuffer(m, dtype=np.uint8), count=n) for m, n in zip(packed, sizes)]
    return np.concatenate([np.zeros(0, np.uint8), *marks]).astype(bool)
