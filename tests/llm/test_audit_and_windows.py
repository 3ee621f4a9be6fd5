"""The filter audit and packing by concatenation against brute force. All texts and labels are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starling.llm import concatenation, filter_audit
from starling.llm.word_pieces import WordEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, part string, kept int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(400)] + ["It's", "ÉLAN", "x\x0by", "日本", "ABC", "10%", " ", "a|b"]
    texts: list[str | None] = [" ".join(rng.choice(words[: rng.integers(2, 408)], rng.integers(0, 420))) for _ in range(90)]
    texts += [None, "", None, " \t\n", "A" * 5000, texts[3], texts[3], texts[7], "UP " * 300]
    parts = ["en", "de", None, "", "en"]
    return [(1000 - 7 * i, t, parts[i % 5], "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4).cache()


def fails(rows: list[tuple]) -> dict[int, set[str]]:
    out = {}
    smallest: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": smallest[text] < doc_id,
        }
        out[doc_id] = {k for k, failed in tests.items() if failed}
    return out


def test_filter_audit_equals_one_pass_per_order(spark, docs, rows):
    labels = {r[0]: (i % 2, int(i % 3 == 0)) for i, r in enumerate(rows) if i % 4}
    table = [(k, *v) for k, v in labels.items()] + [(None, 1, 1), (5_000_000, 1, 1)]
    got = filter_audit.audit_filters(docs, spark.createDataFrame(table, "doc_id long, quality int, toxic int"))
    failed = fails(rows)
    want = {}
    for part in {r[2] or "" for r in rows}:
        inside = [r[0] for r in rows if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in failed[d]]
                left = [d for d in left if letter not in failed[d]]
                total[letter] += len(gone)
                want[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(letter in failed[d] for d in inside) - len(gone),
                    sum(failed[d] == {letter} for d in inside),
                    sum(labels.get(d, (0, 0))[0] for d in gone),
                    sum(labels.get(d, (0, 0))[1] for d in gone),
                ]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(total[order[step - 1]])
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in got.collect()}
    assert len(found) == got.count() == 600 * len({r[2] or "" for r in rows})
    assert found == want


def test_documents_without_an_id_are_no_copies(spark):
    rows = [(None, "same"), (None, "same"), (4, "same"), (9, "same"), (9, "same")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    judged = filter_audit.failed_filters(docs).withColumn("copy", F.col("failed").bitwiseAND(16) > 0)
    assert sorted((r[0] or 0, r[1]) for r in judged.select("doc_id", "copy").collect()) == [
        (0, False), (0, False), (4, False), (9, True), (9, True),
    ]


def test_positional_counts_equal_a_count_per_bit():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 5, 1000):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint64).astype(np.uint32)
        want = [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]
        assert filter_audit.positional_counts(words).tolist() == want


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_encoder_gives_the_ids_of_the_whole_tokenizer(rows):
    with open(word_tokenizer(), encoding="utf-8") as lines:
        definition = lines.read()
    use, whole = WordEncoder(definition), Tokenizer.from_str(definition)
    assert use.by_word
    odd = ["it's THE'RE \"'s 'start", "İstanbul ŸŸ ŉa ſs", "12a3 ½ x²", "a\x0bb\x85c\x1cd", "x<|endoftext|>ab", "éa Ǆ"]
    for text in [r[1] or "" for r in rows] + odd:
        assert np.frombuffer(use.encode(text), use.dtype).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_concatenated_pieces_are_whole_and_fill_their_sequences(docs, rows):
    whole = Tokenizer.from_file(word_tokenizer())
    ids = {r[0]: [*whole.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    window = 512
    got = concatenation.concatenate_documents(docs, word_tokenizer(), window).collect()
    by_document: dict[int, list] = {}
    by_sequence: dict[int, list] = {}
    for r in got:
        piece = np.array(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]], dtype="<u4")
        assert len(piece) == r["length"] and zlib.crc32(piece) == r["ids_crc32"]
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        by_document.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces, total in [(by_document[d], len(i)) for d, i in ids.items()]:
        ends = [s + n for s, n in sorted(pieces)]
        assert [s for s, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == total
    lengths = []
    for pieces in by_sequence.values():
        ends = [s + n for s, n in sorted(pieces)]
        assert [s for s, _ in sorted(pieces)] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    tokens = sum(map(len, ids.values()))
    assert lengths.count(window) == tokens // window
    assert all(n & (n - 1) == 0 for n in lengths) and sum(lengths) == tokens


def test_no_documents(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.where("false"), labels).count() == 0
    assert concatenation.concatenate_documents(docs.where("false"), word_tokenizer()).count() == 0
