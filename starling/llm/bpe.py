"""Byte-level BPE: encoding texts to token ids and decoding ids to texts.

Texts are encoded by the ``tokenizers`` library inside Arrow batches. Byte-level
vocabularies write each of the 256 bytes as one printable character; the table between
the two gives the byte length of every token, and with it the characters that a token
covers, and is reversed for decoding. A byte-level tokenizer encodes each piece that its
split pattern finds on its own, so an encoder keeps the ids of pieces that it has seen.
"""

from __future__ import annotations

import base64
import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: How byte-level vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids one task keeps; when they are that many it starts anew.
KNOWN_PIECES = 300_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: The split pattern for texts made of the characters below only, where letters and digits are these ranges.
_PIECES = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+"
)
#: A character outside the ranges for which _PIECES is sure to split as SPLIT_PATTERN does.
_UNUSUAL = re.compile(rf"[^\t\n\r -~{_LETTERS}¡¿«»‘’“”–—…€£§°]")


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def tokenizer_from_ranks(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> str:
    """Definition of a byte-level tokenizer from token ranks.

    Merges are not listed in a rank file; the last merge of a token joins the two parts
    that remain when the merges of lower rank have been applied to its bytes.
    """
    letters = byte_characters()
    name = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            found = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            if min(found) >= rank:
                break
            k = found.index(min(found))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2:
            merges.append((name[parts[0]], name[parts[1]]))
    made = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return made.to_str()


def read_definition(path: str) -> str:
    """Definition of the tokenizer in a ``.json`` file, or in a ``.tiktoken`` file of token ranks."""
    with open(path, encoding="utf-8") as lines:
        if path.endswith(".json"):
            return lines.read()
        pairs = [line.split() for line in lines if line.strip()]
    return tokenizer_from_ranks({base64.b64decode(token): int(rank) for token, rank in pairs})


class _Pieces(dict[str, bytes]):
    """Ids of pieces; one that is not there yet is encoded when it is asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        self[piece] = found = self.encode(piece)
        return found


class Encoder:
    """Encodes and decodes with one tokenizer, remembering the ids of pieces."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec["added_tokens"]]
        steps = spec["pre_tokenizer"] or {}
        steps = steps.get("pretokenizers", [steps])
        split = [s["pattern"].get("Regex") for s in steps if s.get("type") == "Split"]
        byte_level = bool(steps) and steps[-1].get("type") == "ByteLevel" and not steps[-1]["add_prefix_space"]
        self.by_piece = (
            spec["normalizer"] is None
            and byte_level
            and (split == [SPLIT_PATTERN] and len(steps) == 2 or not split and len(steps) == 1 and steps[0]["use_regex"])
        )
        self.known = _Pieces(self._whole)

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit numbers; special tokens in the text count, none are added."""
        if not self.by_piece or _UNUSUAL.search(text) or any(s in text for s in self.special):
            return self._whole(text)
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, _PIECES.findall(text)))

    def token_bytes(self) -> list[bytes]:
        """The bytes of every token, by id; a special token has its own text's."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        out = [b""] * (1 + max(self.tokenizer.get_vocab().values(), default=-1))
        for token, i in self.tokenizer.get_vocab().items():
            out[i] = token.encode() if token in self.special else bytes(byte_of[c] for c in token)
        return out


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a definition, kept while a worker process lives."""
    return Encoder(definition)


def _id_array(encoded: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def encode_column(text: Column, definition: str) -> Column:
    """Token ids of a text; NULL is encoded as the empty text."""
    spread = _shared(definition)

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use = encoder(spread.value)
        for column in texts:
            yield _id_array([use.encode(x.as_py() or "") for x in column])

    encode.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, T.ArrayType(T.IntegerType()))(text)


def _shared(definition: str):
    """The definition as a broadcast value: its size is that of one vocabulary file."""
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(definition)


def token_offsets(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of what each token covers, given the tokens' byte lengths.

    Tokens that hold parts of one character all cover that whole character.
    """
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return character[ends - lengths], character[ends - 1] + 1


def offsets_column(text: Column, ids: Column, definition: str) -> Column:
    """``starts`` and ``ends``: the characters of ``text`` that each of its token ``ids`` covers."""
    spread = _shared(definition)
    kind = T.ArrayType(T.IntegerType())

    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lengths = np.array([len(b) for b in encoder(spread.value).token_bytes()])
        for texts, tokens in columns:
            both = [
                token_offsets(t.as_py() or "", lengths[np.asarray(i.values)]) if i.is_valid and len(i.values) else ((), ())
                for t, i in zip(texts, tokens)
            ]
            made = [pa.array([list(x[k]) for x in both], pa.list_(pa.int32())) for k in (0, 1)]
            yield pa.StructArray.from_arrays(made, names=["starts", "ends"])

    find.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, T.StructType([T.StructField("starts", kind), T.StructField("ends", kind)]))(text, ids)


def decode_column(ids: Column, definition: str) -> Column:
    """The bytes that token ids stand for; unknown ids and NULL stand for none.

    The result is binary since a run of tokens may begin or end inside a character. Casting
    it to text is safe when the ids are those of a whole text.
    """
    spread = _shared(definition)

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = dict(enumerate(encoder(spread.value).token_bytes()))
        for column in columns:
            rows = (np.asarray(x.values).tolist() if x.is_valid else [] for x in column)
            yield pa.array([b"".join([table.get(i, b"") for i in row]) for row in rows], pa.binary())

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, T.BinaryType())(ids)


def encode_documents(docs: DataFrame, tokenizer_path: str, offsets: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every document and, if asked for, the ``offsets`` of its tokens."""
    definition = read_definition(tokenizer_path)
    out = docs.select("doc_id", "text").withColumn("ids", encode_column(F.col("text"), definition))
    if offsets:
        out = out.withColumn("offsets", offsets_column(F.col("text"), F.col("ids"), definition))
    return out.drop("text")
