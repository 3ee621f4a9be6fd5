"""Language-model scores of texts, from a backoff automaton over the corpus's own n-grams.

The model is a weighted automaton. A state stands for the words just read, as far as the
training texts have them; an arc reads a word that was seen there, and a failure arc drops
the oldest word when it was not. With ``k`` training occurrences of a state and ``c`` of them
followed by the word, a step costs ``(c + m * shorter) / (k + m)``, where ``shorter`` is the
probability after the failure arc and ``m`` the weight given to it; so every state's arcs sum
to one. Words that the training texts lack are one word, with the mass that discounting all
known words sets free.

The automaton grows with the corpus and is never held in one place: each block of texts asks
for the counts of just the arcs and states that its own words can reach, then walks through
its texts from left to right.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm import blocks, words
from starling.llm.staging import free_shuffle_files, stage

#: Most words that a state and the word after it hold together.
ORDER = 3
#: Weight of the shorter context, in training occurrences.
BACKOFF_WEIGHT = 300.0
#: What every known word gives up for unknown ones, in training occurrences.
DISCOUNT = 0.5

_START, _END = np.uint64(0x5BD1E995C2B2AE35), np.uint64(0xC2B2AE3D27D4EB4F)


def _tokens(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all tokens (each text's start, words and end), and each text's first position."""
    prints, sizes = [], [0]
    column = table["text"]
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for a, b in words.cuts(chunk):
            data, bounds = words.buffers(chunk.slice(a, b - a))
            data = words.LOWER[data]
            starts, ends = words.word_spans(data, bounds)
            at = words.per_text(starts, bounds)
            h = words.spans_of(data, starts, ends)
            n = np.diff(at)
            out = np.full(len(h) + 2 * len(n), _END)
            first = at[:-1] + 2 * np.arange(len(n))
            out[first] = _START
            out[np.arange(len(h)) + np.repeat(2 * np.arange(len(n)) + 1, n)] = h
            prints.append(out)
            sizes.extend((n + 2).tolist())
    return np.concatenate([np.zeros(0, np.uint64), *prints]), np.cumsum(sizes)


def _grams(tokens: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """Fingerprints of the n-grams ending at each token, by length; 0 where a text has too few tokens before."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    grams = [tokens]
    for n in range(1, order):
        longer = np.zeros(len(tokens), dtype=np.uint64)
        longer[1:] = words.pair(grams[-1][:-1], tokens[1:])
        longer[place < n] = 0
        grams.append(longer)
    return grams


def _total(keys: list[np.ndarray], facts: list[bytes]) -> list[np.ndarray]:
    """Occurrences in all blocks of every key of every block."""
    _, at = np.unique(np.concatenate(keys), return_inverse=True)
    sent = np.concatenate([blocks.from_columns(f, "u4") for f in facts])
    total = np.bincount(at, weights=sent).astype(np.int64)
    return [blocks.bytes_of(t).T for t in np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])]


def vocabulary_size(docs: DataFrame, total_bytes: int) -> tuple[int, int]:
    """Number of tokens of all texts (words and one end each), and of different ones."""
    bits = blocks.range_bits(total_bytes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, _ = _tokens(batch)
            keys, counts = np.unique(tokens[tokens != _START], return_counts=True)
            yield from blocks.messages(0, keys, counts.astype(np.uint32), bits).to_batches()

    def size(table: pa.Table) -> pa.Table:
        keys = np.concatenate([blocks.unpack_keys(k.as_py()) for k in table["keys"]])
        n = sum(int(np.frombuffer(f.as_py(), dtype="u4").sum(dtype=np.int64)) for f in table["facts"])
        return pa.table({"tokens": [n], "distinct": [len(np.unique(keys))]})

    ranges = docs.select("text").mapInArrow(send, blocks.MESSAGE).groupBy("range")
    row = ranges.applyInArrow(size, "tokens long, distinct long").agg(F.sum("tokens"), F.sum("distinct")).first()
    return row[0] or 0, row[1] or 0


def score_texts(
    docs: DataFrame, training: Column, order: int = ORDER, backoff_weight: float = BACKOFF_WEIGHT
) -> DataFrame:
    """Log10 probability of every text under a model of the rows for which ``training`` holds.

    Texts are lower-cased (A-Z) words and one end. Returns ``doc_id``, ``is_training``,
    ``n_tokens``, ``n_known`` (tokens found in training texts), ``train_tokens``, ``base_score``
    (a unigram model with half a count added) and ``score``. A NULL text is empty; a NULL
    ``training`` counts as false. Without training texts, every score is 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("is_training"),
    )
    total_bytes = blocks.text_bytes(texts)
    free_shuffle_files(docs.sparkSession)
    bits, width = blocks.range_bits(total_bytes * order), blocks.print_width(total_bytes * order)
    rows, block = blocks.with_block(texts, total_bytes)

    def read(table: pa.Table) -> tuple[pa.Table, np.ndarray, list[np.ndarray]]:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("is_training", "ascending")])
        tokens, first = _tokens(table)
        return table, first, _grams(tokens, first, order)

    def own_counts(table: pa.Table, first: np.ndarray, grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct n-grams of a block, the place of each occurrence among them, and their training occurrences here."""
        learn = np.repeat(table["is_training"].to_numpy(), np.diff(first))
        keys, at = np.unique(np.concatenate(grams), return_inverse=True)
        return keys, at, np.bincount(at, weights=np.tile(learn, order), minlength=len(keys)).astype(np.uint32)

    def send_prints(key: tuple, table: pa.Table) -> pa.Table:
        _, _, grams = read(table)
        return blocks.send_prints(key[0].as_py(), blocks.distinct(np.concatenate(grams)), bits, width)

    def send(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        keys, _, counts = own_counts(*read(table))
        shared = blocks.read_marks(marks, keys, bits)
        return blocks.messages(key[0].as_py(), keys[shared], blocks.bytes_of(counts[shared]), bits)

    def walk(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, first, grams = read(table)
        keys, at, known = own_counts(table, first, grams)
        known = known.astype(np.int64)
        shared = blocks.read_marks(answers.filter(pc.field("is_mark")), keys, bits)
        totals = answers.filter(~pc.field("is_mark")).sort_by("range")["answers"].to_pylist()
        known[shared] = np.concatenate([np.zeros(0, np.int64), *(blocks.from_columns(t, "i8") for t in totals)])
        counts = known[at].reshape(order, -1)
        c = counts[0]
        if n:
            p = np.where(c > 0, c - DISCOUNT, DISCOUNT * distinct) / n
        else:
            p = np.ones(len(c))
        for k in range(1, order):
            # A state that training texts lack, or that would begin before the text, is left by its failure arc.
            state = np.where(grams[k] != 0, np.append(0, counts[k - 1][:-1]), 0)
            p = (np.where(c > 0, counts[k], 0) * (state > 0) + backoff_weight * p) / (state + backoff_weight)
        base = np.log10((c + 0.5) / (n + 0.5 * (distinct + 1)))
        inside = np.ones(len(c), dtype=bool)
        inside[first[:-1]] = False

        def by_text(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(inside, x, 0), first[:-1])

        return pa.table(
            {
                "doc_id": table["doc_id"],
                "is_training": table["is_training"],
                "n_tokens": pa.array(np.diff(first) - 1, pa.int64()),
                "n_known": pa.array(by_text(c > 0), pa.int64()),
                "train_tokens": pa.array(np.full(len(table), n), pa.int64()),
                "base_score": by_text(base),
                "score": by_text(np.log10(p)),
            }
        )

    by_block = rows.groupBy(block)
    # Most n-grams occur in one block only. Their short prints show that, and only the others are counted in common.
    marks = stage(blocks.perhaps_shared(by_block.applyInArrow(send_prints, blocks.MESSAGE)), "shared-n-grams")
    n, distinct = vocabulary_size(texts.where("is_training"), total_bytes)
    free_shuffle_files(docs.sparkSession)
    counts = blocks.ask(by_block.cogroup(marks.groupBy("block")).applyInArrow(send, blocks.MESSAGE), _total)
    answers = [df.withColumn("is_mark", F.lit(mark)) for df, mark in ((counts, False), (marks, True))]
    counts = answers[0].unionByName(answers[1])
    return by_block.cogroup(counts.groupBy("block")).applyInArrow(
        walk,
        "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
