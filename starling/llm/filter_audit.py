"""What each of several text filters removes, alone and after others, in every order.

A document's failed filters decide which sets of filters it survives. With five filters there
are 32 sets, so a document becomes one 32-bit word, with a bit for every set that keeps it.
Counting how often each bit is set gives the survivors of every set of filters, and from these
32 numbers follow the effects of every filter in every order. The words are added up in vertical
counters: full adders made of bitwise operations sum all 32 positions at once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.staging import stage

#: Filters by letter; each gives the condition under which a text fails.
TEXT_FILTERS = {
    "A": lambda t: t.n_words < 200,
    "B": lambda t: 100 * t.n_distinct_words < 50 * t.n_words,
    "C": lambda t: 100 * t.n_capitals > 3 * t.n_characters,
    "D": lambda t: t.has_symbols,
}
#: The filter of texts that an earlier document has too.
COPY_FILTER = "E"
FILTERS = "".join(TEXT_FILTERS) + COPY_FILTER
SETS = 1 << len(FILTERS)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Groups of documents that a task counts at the same time before it passes them on.
OPEN_GROUPS = 4096


class _Measures:
    """Native measures of a text column that the filters compare."""

    def __init__(self, text: Column):
        words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
        self.n_words = F.size(words)
        self.n_distinct_words = F.size(F.array_distinct(words))
        self.n_characters = F.length(text)
        self.n_capitals = self.n_characters - F.length(F.translate(text, _CAPITALS, ""))
        self.has_symbols = text.rlike("[#$%&*|]")


def survival_words() -> np.ndarray:
    """For each combination of failed filters (bit i: filter i), the sets of filters that keep the document."""
    sets = np.arange(SETS)
    kept = (sets[:, None] & sets) == 0
    return (kept.astype(np.uint64) << sets.astype(np.uint64)).sum(axis=1).astype(np.uint32)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first.

    Three words of one weight become their sum and, at twice the weight, their carry, until
    each weight has fewer than three words left.
    """
    counts, weight, level = np.zeros(32, dtype=np.int64), 1, words.astype(np.uint32)
    while len(level):
        carries = []
        while len(level) > 2:
            third = len(level) // 3
            a, b, c = level[:third], level[third : 2 * third], level[2 * third : 3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            level = np.concatenate([half ^ c, level[3 * third :]])
        for word in level:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        weight *= 2
        level = np.concatenate(carries) if carries else level[:0]
    return counts


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` of every document: a number with a bit for each filter that it fails.

    Equal texts are found by digest. The smallest id of a text passes the copy filter, so one
    row per text and task is all that a group of copies sends on.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = _Measures(text)
    failed = F.lit(0)
    for bit, fails in enumerate(TEXT_FILTERS.values()):
        failed = failed + F.when(fails(measures), 1 << bit).otherwise(0)
    judged = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    judged = stage(judged, "judged-documents")
    first = judged.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    first = first.withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(copy, 1 << len(TEXT_FILTERS)).otherwise(0)).alias("failed")
    )


def surviving_documents(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that each set of filters keeps, per part and label.

    One row per ``part``, ``label`` (``all``, ``good`` or ``toxic``) and ``filter_set`` (a bit for
    each filter in it), with the count ``kept``.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = judged.join(marks, "doc_id", "left").select(
        "part", "failed", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]
    )
    words = survival_words()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_groups: dict[tuple[str, str], np.ndarray] = {}

        def closed() -> pa.RecordBatch:
            keys, counts = zip(*open_groups.items()) if open_groups else ((), ())
            columns = [[k[0] for k in keys], [k[1] for k in keys]]
            arrays = [pa.array(c, pa.string()) for c in columns]
            arrays.append(pa.array([c.tolist() for c in counts], pa.list_(pa.int64())))
            open_groups.clear()
            return pa.RecordBatch.from_arrays(arrays, names=["part", "label", "counts"])

        for batch in batches:
            part = batch["part"].dictionary_encode()
            code = part.indices.to_numpy()
            word = words[batch["failed"].to_numpy()]
            chosen = {"all": np.ones(len(word), dtype=bool)}
            chosen |= {c: batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic")}
            for number, name in enumerate(part.dictionary.to_pylist()):
                inside = code == number
                for label, has in chosen.items():
                    counts = positional_counts(word[inside & has])
                    open_groups[name, label] = open_groups.get((name, label), 0) + counts
            if len(open_groups) > OPEN_GROUPS:
                yield closed()
        yield closed()

    counted = rows.mapInArrow(count, "part string, label string, counts array<long>")
    each = counted.select("part", "label", F.posexplode("counts").alias("filter_set", "n"))
    return each.groupBy("part", "label", "filter_set").agg(F.sum("n").alias("kept"))


def _steps() -> str:
    """Every step of every order as JSON: order, step from 1, the set of filters before it and its own set."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            name = "".join(FILTERS[i] for i in order)
            rows.append({"filter_order": name, "step": step, "before": before, "own": 1 << number})
            before |= 1 << number
    return json.dumps(rows)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of every filter at every step of every order in which the filters can be applied.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, which names the part; a NULL text or part is
    empty. ``labels`` has ``doc_id``, ``quality`` and ``toxic``. One row per part, ``filter_order``
    and ``step``: documents ``kept`` after the step and ``removed`` by it, ``redundant`` (failing
    its filter, removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed with these labels) and ``shapley``, the filter's removals summed over
    all orders. A document without an id is no copy of another, nor another of it. A document
    labelled more than once has every label that any of its rows gives. No documents, no rows.
    """
    survivors = surviving_documents(failed_filters(docs), labels)
    counts = survivors.groupBy("part").agg(
        *[
            F.map_from_entries(
                F.collect_list(F.when(F.col("label") == label, F.struct("filter_set", "kept")))
            ).alias(label)
            for label in ("all", "good", "toxic")
        ]
    )
    listed = F.from_json(F.lit(_steps()), "array<struct<filter_order: string, step: int, before: int, own: int>>")
    rows = counts.select("*", F.inline(listed))
    before, own = F.col("before"), F.col("own")

    def lost(label: str) -> Column:
        return F.element_at(label, before) - F.element_at(label, before + own)

    everything = F.lit(SETS - 1)
    removed, failing = lost("all"), F.element_at("all", F.lit(0)) - F.element_at("all", own)
    return rows.select(
        "part",
        "filter_order",
        "step",
        F.element_at("all", before + own).alias("kept"),
        removed.alias("removed"),
        (failing - removed).alias("redundant"),
        (F.element_at("all", everything - own) - F.element_at("all", everything)).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
    )
