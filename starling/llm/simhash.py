"""SimHash near-duplicates, found by multi-index hashing.

Two fingerprints that differ in at most ``max_bits`` bits must be close in one of a few
segments: with radii whose sum, each plus one, exceeds ``max_bits``, some segment differs
in no more bits than its radius. Each fingerprint is stored under its value in every
segment and looked up under all values within the segment's radius; what is found is
verified on the complete fingerprint.

A dense group of fingerprints would meet in one segment value and make a link for every
pair. There the same links are found through midpoints instead: two fingerprints are
within four bits of each other exactly if some value is within two bits of both, so each
one is listed under its whole ball and only tied to the smallest one listed there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm import words
from starling.llm.components import connected_components
from starling.llm.staging import by_shuffle, id_and_text, stage

SEED = 42
#: Fingerprints that may share a segment value before their links are found through midpoints.
DENSE = 200


def fingerprint(text: str, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half the shingles' hashes."""
    found = text.encode().translate(words.LOWER.tobytes()).translate(_ONE_SPACE).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(found) - shingle_words + 1, 1)
    stops = ends[shingle_words - 1 :] if len(found) >= shingle_words else ends[-1:]
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[:last].tolist(), stops.tolist())]
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k : k + (1 << 16)], dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


#: bytes.split() also splits at no other byte below 128 than the six white-space bytes meant here.
_ONE_SPACE = np.where(words.SPACE, np.uint8(0x20), np.arange(256, dtype=np.uint8)).tobytes()


def text_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text as a signed 64-bit number; a text without words has fingerprint 0."""

    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            made = np.fromiter((fingerprint(x.as_py() or "", shingle_words) for x in column), "u8", len(column))
            yield pa.array(made.view(np.int64))

    prints.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(prints, T.LongType())(text)


def segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """First bit, width and radius of each segment: the radii, each plus one, sum to more than ``max_bits``."""
    borders = [round(64 * i / count) for i in range(count + 1)]
    radii = [(max_bits + 1) // count + (i < (max_bits + 1) % count) - 1 for i in range(count)]
    return [(a, b - a, r) for a, b, r in zip(borders, borders[1:], radii) if r >= 0]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with at most ``radius`` bits set."""
    return [sum(1 << i for i in at) for r in range(radius + 1) for at in combinations(range(width), r)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _keys(max_bits: int, count: int, whole_ball: bool) -> Column:
    """Array of (segment, value): those a fingerprint is looked up under (``whole_ball``) or stored under."""

    def of_segment(k: int, first: int, width: int, radius: int) -> Column:
        value = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1))
        masks = F.array(*[F.lit(m) for m in (_ball(width, radius) if whole_ball else [0])])
        return F.transform(masks, lambda m: F.struct(F.lit(k).alias("segment"), value.bitwiseXOR(m).alias("value")))

    return F.concat(*[of_segment(k, *s) for k, s in enumerate(segments(max_bits, count))])


def _midpoint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links that tie together all fingerprints within ``max_bits``, one per fingerprint and ball value."""
    near = max_bits // 2

    def listed(radius: int) -> DataFrame:
        ball = F.array(*[F.lit(_signed(m)) for m in _ball(64, radius)])
        return fps.select("fp", F.explode(ball).alias("m")).select("fp", F.col("fp").bitwiseXOR(F.col("m")).alias("mid"))

    # Whoever lies within ``near`` of a value is within max_bits of all that lie within the rest.
    smallest = listed(near).groupBy("mid").agg(F.min("fp").alias("other"))
    return listed(max_bits - near).join(by_shuffle(smallest), "mid").where("fp <> other").select("fp", "other").distinct()


def near_links(fps: DataFrame, max_bits: int = 4, segment_count: int = 3) -> DataFrame:
    """Links (``fp``, ``other``) between distinct fingerprints that join all within ``max_bits`` bits.

    Outside dense groups there is a link for every such pair; inside one there are enough
    to connect the same fingerprints.
    """
    stored = fps.select("fp", F.explode(_keys(max_bits, segment_count, False)).alias("e")).select("fp", "e.*")
    sizes = stored.groupBy("segment", "value").agg(F.count("*").alias("n"))
    dense = stage(sizes.where(F.col("n") > DENSE).select("segment", "value"), "dense-segments")
    probes = fps.select("fp", F.explode(_keys(max_bits, segment_count, True)).alias("e")).select("fp", "e.*")
    thin = stored.join(dense, ["segment", "value"], "left_anti").withColumnRenamed("fp", "other")
    # Spark takes exploded rows for no larger than their source and would broadcast them all.
    found = (
        probes.join(by_shuffle(thin), ["segment", "value"])
        .where((F.col("fp") != F.col("other")) & (F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits))
        .select("fp", "other")
    )
    crowded = probes.join(dense, ["segment", "value"], "left_semi").select("fp").distinct()
    return found.union(_midpoint_links(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segment_count: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits. Equal fingerprints are one node, however many documents share them.
    NULL and empty texts have fingerprint zero and link like any other; rows without an id
    keep their fingerprint's component.
    """
    prints = stage(id_and_text(docs).select("doc_id", text_fingerprint(F.col("text"), shingle_words).alias("fp")), "simhash")
    fps = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "simhash-values")
    groups = connected_components(near_links(fps.select("fp"), max_bits, segment_count))
    labelled = fps.join(by_shuffle(groups.withColumnRenamed("node", "fp")), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    lowest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    owner = labelled.join(by_shuffle(lowest), "component").select("fp", "component_id")
    return prints.join(by_shuffle(owner), "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
