"""Parts of the corpus operators against plain versions. All texts, ids and labels are made up for the tests."""

from __future__ import annotations

import base64
import math
import os
from functools import cache

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starling.llm import blocks, bpe, counts, packing, quality, toxicity
from starling.sources.workspace import new_work_dir

TEXTS = ["", None, "don't  stop\n\n now", "ÉLAN  Zürich ½ 日本語", " leading", "x" * 300, "12345 a1b2\t\tend ", "é <|endoftext|> \U0001f600"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def fewest_sequences(sizes: tuple[int, ...], capacity: int) -> int:
    """Fewest sequences for some pieces, by trying every place for each."""

    @cache
    def place(left: tuple[int, ...], rooms: tuple[int, ...]) -> int:
        if not left:
            return len(rooms)
        size, rest = left[0], left[1:]
        options = [place(rest, tuple(sorted((*rooms, capacity - size))))]
        for i, room in enumerate(rooms):
            if room >= size and room not in rooms[:i]:
                options.append(place(rest, tuple(sorted((*rooms[:i], room - size, *rooms[i + 1 :])))))
        return min(options)

    return place(tuple(sorted(sizes, reverse=True)), ())


def test_pieces_fixed_by_dominance_belong_to_a_best_packing():
    rng = np.random.default_rng(4)
    for _ in range(150):
        capacity = int(rng.integers(5, 14))
        sizes = rng.integers(1, capacity + 1, int(rng.integers(1, 9))).tolist()
        fixed, left = packing.reduce_lengths({s: sizes.count(s) for s in sizes}, capacity)
        used = [s for b in fixed for s in b.sizes * b.count]
        rest = [s for s, n in left.items() for _ in range(n)]
        assert sorted(used + rest) == sorted(sizes) and all(sum(b.sizes) <= capacity for b in fixed)
        assert sum(b.count for b in fixed) + fewest_sequences(tuple(rest), capacity) == fewest_sequences(tuple(sizes), capacity)


def test_ftrl_equals_a_plain_version():
    rng = np.random.default_rng(8)
    rows = [np.unique(rng.integers(0, 12, 5)).astype(np.int32) for _ in range(80)]
    labels = np.array([float(3 in r) for r in rows])
    alpha, beta, l1, l2, passes = 0.7, 1.0, 0.5, 0.1, 3
    z, n, bias = {}, {}, toxicity.DIMENSIONS

    def weight(i):
        penalty = 0 if i == bias else l1
        if abs(z.get(i, 0)) <= penalty:
            return 0.0
        return -(z[i] - math.copysign(penalty, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(11)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            used = [*rows[k].tolist(), bias]
            w = {i: weight(i) for i in used}
            gradient = 1 / (1 + math.exp(-sum(w.values()))) - labels[k]
            for i in used:
                rate = (math.sqrt(n.get(i, 0) + gradient**2) - math.sqrt(n.get(i, 0))) / alpha
                z[i] = z.get(i, 0) + gradient - rate * w[i]
                n[i] = n.get(i, 0) + gradient**2
    weights, intercept = toxicity.train_ftrl(rows, labels, alpha, beta, l1, l2, passes)
    assert np.allclose(weights[:12], [weight(i) for i in range(12)]) and math.isclose(intercept, weight(bias))
    assert weights[3] > 0 and not weights[12:].any()


def test_base_limits_and_rules_decide_what_is_kept(spark):
    rows = ["few words", " ".join(f"w{i}" for i in range(10)), "a b c d e " * 4, " ".join(f"#{i}" for i in range(20)), None]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    symbols = next(name for name in quality.measures(F.col("stats")) if "symbol" in name)
    rules = [(quality.Test(symbols, True, 1e9),), (quality.Test(symbols, True, 0.1),)]
    judged = quality.judge(docs, rules).withColumn("failed", quality.base_failed(F.col("stats")))
    got = {r.doc_id: (r.failed, r.rule, r.kept) for r in judged.collect()}
    assert got == {0: (True, 0, False), 1: (False, 0, True), 2: (True, 0, False), 3: (False, 2, False), 4: (True, 0, False)}


def test_ranks_encode_as_their_own_library_does(docs):
    path = tokenizer("byte_bpe_50k.tiktoken")
    with open(path, encoding="ascii") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_documents(docs, path).withColumn("raw", bpe.decode_column(F.col("ids"), bpe.read_definition(path)))
    for row in encoded.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.raw) == text.encode()


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_counts_equal_those_of_the_library(spark, docs, name):
    path = tokenizer(name)
    if name.endswith(".model"):
        pieces = SentencePieceProcessor(model_file=path)
        want = [len(pieces.encode(t or "")) for t in TEXTS]
    else:
        library = Tokenizer.from_file(path)
        want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    rows = counts.count_tokens(docs, path, new_work_dir(spark, "test-counts")).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == want


def test_rows_without_an_id_fall_into_many_blocks(spark):
    docs = spark.range(200).selectExpr("cast(null as long) doc_id", "cast(id as string) text")
    dealt, block = blocks.with_block(docs, 10 * blocks.BLOCK_BYTES)
    assert dealt.select(block).distinct().count() == 10
