"""Every stage of the corpus pipeline on odd documents. All texts, ids and labels are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from starling.sources.workspace import new_work_dir

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int, BLOCK int, stats string, is_training int"


def words(seed: int, n: int) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 10**6, n))


PASSAGE = words(90, 60)
LONG = words(1, 60_000)
CLEAN = [words(2, 100), words(3, 100), LONG]
TEXTS = [(0, CLEAN[0]), (1, CLEAN[1]), (2, LONG), (3, None), (4, ""), (5, CLEAN[0]), (5, CLEAN[0]), (None, words(4, 80)), (None, words(5, 80))]
TEXTS += [(6, f"{words(6, 90)} {PASSAGE}"), (7, f"{PASSAGE} {words(7, 90)}")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", 7, "k", 1, 2, "s", 3) for i, t in TEXTS]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def base_dir(spark, docs):
    """An input folder; its labels mark no text of the corpus but one, and hold nulls."""
    folder = new_work_dir(spark, "test-input")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(0, 1, 0), (None, 0, 1), (1, None, None), (99, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def kept(df) -> Counter:
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_rules_reject_only_texts_without_enough_words(spark, docs, base_dir):
    out = STAGES["quality rules"](spark, docs, base_dir)
    assert out.columns == docs.columns
    assert kept(out) == Counter(x for x in TEXTS if x[1])


def test_texts_stay_while_no_toxic_one_is_known(spark, docs, base_dir):
    out = STAGES["toxicity"](spark, docs, base_dir)
    assert out.columns == docs.columns and kept(out) == Counter(TEXTS)


def test_one_of_each_group_stays(spark, docs, base_dir):
    out = STAGES["SimHash near-duplicates"](spark, docs, base_dir)
    gone = Counter([(5, CLEAN[0]), (5, CLEAN[0]), (4, "")])
    assert out.columns == docs.columns and kept(out) == Counter(TEXTS) - gone


def test_rows_to_keep_are_matched_by_a_shuffle(spark, docs, base_dir):
    out = STAGES["SimHash near-duplicates"](spark, docs, base_dir)
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()


def test_repeated_passages_go_from_all_texts(spark, docs, base_dir):
    out = STAGES["repeated passages"](spark, docs, base_dir)
    assert out.columns == docs.columns and out.count() == len(TEXTS)
    texts = kept(out)
    assert texts[1, CLEAN[1]] == texts[2, LONG] == 1 and texts[5, ""] == 2
    assert not any(PASSAGE[50:150] in (text or "") for _, text in texts)
    assert all(r.n_chars == len(r.text) for r in out.collect() if r.text is not None)


def test_packing_places_every_row(spark, docs, base_dir):
    rows = STAGES["packing"](spark, docs, base_dir).collect()
    assert Counter(r.doc_id for r in rows if r.start == 0) == Counter(i for i, _ in TEXTS)


def test_the_whole_pipeline_runs_on_odd_and_on_no_documents(spark, docs, base_dir):
    packed = corpus_pipeline.run(spark, base_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {0, 1, 2, 6, 7, None}
    for name, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs.where("false"), base_dir).count() == 0, name
