"""Corpus operators against brute force on small texts. All texts, ids and labels are made up for the tests."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starling.llm import blocks, bpe, counts, language_model, licenses, packing, quality, repeats, simhash, toxicity
from starling.llm.anchors import anchors
from starling.sources.workspace import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    vocabulary = ["the", "of", "Élan", "zürich", "and,", "rain", "x1", "señor", "#tag", "don't", "日本", "a|b"]
    made = [" ".join(rng.choice(vocabulary, n)) for n in (0, 1, 2, 9, 40, 80, 80, 400)]
    passage = " ".join(rng.choice(vocabulary, 70))
    made += [f"{made[4]} {passage}\n{made[5]}", f"{passage} {made[6]}", made[7], made[7], made[7][:-1] + "!"]
    made += [None, "", " \n\t", "ab" * 700, "line one here\nline one here\n\nline one here", "<|endoftext|> then a  b \x1c ½ éa"]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "stats", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, block int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(blocks, "RANGE_BYTES", 3000)
    size = 200
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in raw for i in range(len(t) - size + 1))
    got = repeats.remove_repeats(docs, size)
    assert got.columns == [*docs.columns, "kept_", "removed_starts", "removed_ends"]
    assert got.count() == len(texts)
    for row in got.collect():
        t = raw[row["doc_id"]]
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        assert row["kept_"] == bytes(b for b, g in zip(t, gone) if not g)
        assert sum(e - s for s, e in zip(row["removed_starts"], row["removed_ends"])) == sum(gone)


def test_anchor_keys_fill_all_ranges_evenly():
    data = np.random.default_rng(6).integers(0, 256, 200_000).astype(np.uint8)
    key = anchors(data, 200, 100)[2]
    share = np.bincount((key >> np.uint64(61)).astype(int), minlength=8) / len(key)
    assert 0.09 < share.min() and share.max() < 0.16


def test_simhash_groups_equal_brute_force(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "DENSE", 2)
    prints = []
    for t in texts:
        w = WORD.findall(lower(t or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)))
    label = list(range(len(prints)))
    for _ in prints:
        label = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i]["fingerprint"] for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(prints))] == label


def test_one_row_of_each_near_duplicate_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcd")
    rows = [(1, a), (1, b), (0, a), (2, c), (2, c), (None, d), (None, d), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in got) == [(a, 0), (b, 1), (c, 2), (d, None)]


@pytest.mark.parametrize("max_bits", [3, 4])
def test_dense_and_thin_fingerprints_link_alike(spark, monkeypatch, max_bits):
    rng = np.random.default_rng(1)
    values = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in rng.integers(0, 2**62, 5) for a, b in rng.integers(0, 62, (12, 2))}
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    found = []
    for dense in (1, 10_000):
        monkeypatch.setattr(simhash, "DENSE", dense)
        groups = simhash.connected_components(simhash.near_links(fps, max_bits))
        found.append(sorted(map(tuple, groups.collect())))
    assert found[0] == found[1] and found[0]


def test_fingerprints_are_not_gathered_to_find_links(spark):
    fps = simhash.stage(spark.range(3000).select(F.xxhash64("id").alias("fp")), "fingerprints")
    plan = simhash.near_links(fps)._jdf.queryExecution().executedPlan().toString()
    # Only the list of dense segment values, which is far shorter than the table, may be broadcast.
    assert "SortMergeJoin" in plan and not re.search(r"BroadcastHashJoin [^\n]* Inner", plan)


def test_language_model_equals_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3000)
    tokens = [[*WORD.findall(lower(t or "")), None] for t in texts]
    learn = [i % 3 != 0 for i in range(len(texts))]
    c, pairs, triples, states = Counter(), Counter(), Counter(), Counter()
    for w, use in zip(tokens, learn):
        if use:
            c.update(w)
            pairs.update(zip(["^", *w], w))
            triples.update(zip(["^", *w], w, w[1:]))
            states.update(["^", *w[:-1]])
    n, v, m = sum(c.values()), len(c), 5.0
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0, backoff_weight=m).collect()}
    for i, w in enumerate(tokens):
        score = 0.0
        for two, before, x in zip([None, "^", *w], ["^", *w], w):
            single = (c[x] - 0.5 if c[x] else 0.5 * v) / n
            double = ((pairs[before, x] if c[x] else 0) + m * single) / (states[before] + m)
            score += math.log10(((triples[two, before, x] if c[x] else 0) + m * double) / (pairs[two, before] + m))
        base = sum(math.log10((c[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w)
        assert got[i]["score"] == pytest.approx(score) and got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(w), sum(c[x] > 0 for x in w), n)


def test_statistics_equal_brute_force(docs, texts):
    for row in quality.judge(docs, []).collect():
        t = texts[row["doc_id"]] or ""
        w = WORD.findall(t)
        windows = list(zip(*[w[i:] for i in range(5)]))
        many = Counter(windows)
        inside = {k for i, x in enumerate(windows) if many[x] > 1 for k in range(i, i + 5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(inside))
        assert tuple(row["stats"])[:5] == want


def test_rules_find_separable_rows_and_need_two_classes():
    rng = np.random.default_rng(2)
    table = {"share": rng.random(600), "noise": rng.random(600)}
    low = table["share"] > 0.7
    rules = quality.learn_rules(table, low)
    found = np.zeros(600, dtype=bool)
    for rule in rules:
        found |= quality._covers(rule, table, np.arange(600))
    assert (found == low).mean() > 0.95
    assert quality.learn_rules(table, np.zeros(600, dtype=bool)) == []


def test_toxicity_is_learnt_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        words = [f"w{k}" for k in rng.integers(0, 50, 40)]
        if i % 4 == 0:
            words[int(rng.integers(0, 40))] = "Blarg!"  # stands for an insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(600, None, 1), (601, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    weights = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 400 or doc_id > 599").select("doc_id", "toxic"))
    got = docs.withColumn("score", toxicity.toxicity_score(F.col("text"), weights)).where("doc_id >= 400").collect()
    assert all(0 <= r["score"] <= 1 for r in got)
    assert np.mean([(r["score"] >= 0.5) == bool(r["toxic"]) for r in got[:200]]) > 0.97


def test_encoding_round_trip_and_counts(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    path = tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode_documents(docs, path, offsets=True)
    for r in encoded.withColumn("raw", bpe.decode_column(F.col("ids"), bpe.read_definition(path))).collect():
        t = texts[r["doc_id"]] or ""
        whole = library.encode(t, add_special_tokens=False)
        assert r["ids"] == whole.ids and bytes(r["raw"]) == t.encode()
        assert list(zip(r["offsets"]["starts"], r["offsets"]["ends"])) == whole.offsets
    cache = new_work_dir(spark, "test-counts")
    for _ in range(2):
        got = {r["doc_id"]: r for r in counts.count_tokens(docs, path, cache).collect()}
        assert [got[i]["n_tokens"] for i in range(len(texts))] == [len(library.encode(t or "").ids) for t in texts]
    assert counts.read_cache(spark, cache).count() == len({t or "" for t in texts})


def test_packing_is_gapless_and_keeps_every_id(docs, texts):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=64).collect()
    place: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == place.get(r["sequence_id"], 0)
        place[r["sequence_id"]] = r["offset"] + r["length"]
        ids = [*library.encode(texts[r["doc_id"]] or "").ids, 2][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(ids, dtype="<u4").tobytes()) == r["ids_crc32"]
    total = sum(len(library.encode(t or "").ids) + 1 for t in texts)
    assert sum(place.values()) == total and max(place.values()) <= 64
    assert len(place) <= -(-total // 64) + 1


def test_license_notices_are_found_with_their_place(spark):
    notice = licenses.NOTICES["gpl-3.0"]
    rows = [(1, f"é text before. {notice} After"), (2, "All rights: none reserved here"), (3, notice.replace("This ", "") + notice), (4, None)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["template"]) for r in got] == [(1, "gpl-3.0"), (3, "gpl-3.0"), (3, "gpl-3.0")]
    assert rows[0][1][got[0]["start"] : got[0]["end"]] == notice.rstrip(".")


def test_license_notices_are_found_anywhere_in_a_text(spark):
    rng = np.random.default_rng(7)
    rows, want = [], []
    for name, notice in licenses.NOTICES.items():
        for k in range(12):
            before, after = (" ".join(f"w{x}" for x in rng.integers(100, 999, 6)) for _ in range(2))
            text = [f"{notice} {after}", f"{before} {notice} {after}", f"{before} {notice}", f"{notice} {notice}"][k % 4]
            want += [(len(rows), name, 1.0)] * text.count(notice)
            rows.append((len(rows), text))
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["template"], r["coverage"]) for r in got) == want


def test_license_notices_of_other_versions_are_told_apart(spark):
    known = {k: v for k, v in licenses.NOTICES.items() if k in ("gpl-3.0", "cc-by-nc-4.0", "mit", "apache-2.0")}
    gpl = "This work is licensed under the GNU General Public License, version"
    texts = [f"{gpl} 2.", f"{gpl} 3.1.", "Licensed under CC BY-NC 3.0.", "Released under the Blarg License."]
    right = [f"{gpl} 3.0.", f"{gpl} 3. 25 files", "Licensed under CC BY-NC 4.0", "Licensed under the Apache License 2.0"]
    docs = spark.createDataFrame(list(enumerate(texts + right)), "doc_id long, text string")
    got = sorted((r["doc_id"], r["template"]) for r in licenses.scan_licenses(docs, known).collect())
    assert got == [(4, "gpl-3.0"), (5, "gpl-3.0"), (6, "cc-by-nc-4.0"), (7, "apache-2.0")]


def test_license_texts_and_headers_are_found(spark):
    known = licenses.catalogue()
    names = sorted(n for n in known if n.endswith(("-text", "-header")))
    assert {"mit-text", "bsd-3-clause-text", "apache-2.0-header", "gpl-2.0-header", "lgpl-2.1-text", "mpl-2.0-header"} <= set(names)
    rows = [(i, "# some code\n" + known[n].replace("\n", "\n# ") + "\nimport os") for i, n in enumerate(names)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["template"], r["coverage"]) for r in got) == [(i, n, 1.0) for i, n in enumerate(names)]


def test_empty_tables_give_no_rows(spark, empty):
    path = tokenizer("byte_bpe_50k.json")
    assert repeats.remove_repeats(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    assert counts.count_tokens(empty, path, new_work_dir(spark, "test-empty")).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    labels = empty.selectExpr("doc_id", "1 quality", "1 toxic")
    assert quality.judge(empty, quality.fit_rules(empty, labels)).count() == 0
    assert not toxicity.fit_toxicity(empty, labels).any()
