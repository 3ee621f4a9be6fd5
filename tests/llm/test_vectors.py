"""Embedding links against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starling.llm import cover_tree


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(cover_tree, "PIVOTS", 3)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 8))
    v = np.concatenate([c + rng.normal(scale=s, size=(15, 8)) for c, s in zip(centers, np.linspace(0.02, 0.5, 12))])
    v[5] = v[4]
    v = v.astype(np.float32).astype(float)
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [1.0], []]
    rows = [(i, x) for i, x in enumerate([*v.tolist(), *odd])]
    norm = np.linalg.norm(v, axis=1)
    near = (v @ v.T) / np.outer(norm, norm) >= 0.95
    label = np.arange(len(v))
    for _ in range(len(v)):
        label = np.array([label[n].min() for n in near])
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in cover_tree.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows)
    assert [got[i]["n_links"] for i in range(len(v))] == (near.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(v))] == label.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(v), len(rows)))
    assert cover_tree.near_duplicate_vectors(table.where(F.lit(False))).count() == 0


def test_vectors_of_every_length_are_linked(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK_VECTORS", 4)
    vectors = [[1.0, k, k * k] for k in range(0, 60, 10)] + [[1.0, 2.0], [2.0, 4.0], [1.0, 2.0, 0.0, 0.0], [-3.0], [-1.0]]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cover_tree.near_duplicate_vectors(table).collect()}
    assert [got[i] for i in range(6, 11)] == [(1, 6), (1, 6), (0, 8), (1, 9), (1, 9)]


def test_blocks_of_unrelated_vectors_lose_no_link():
    rng = np.random.default_rng(9)
    for noise, copies in ((0.3, 1), (0.03, 4), (0.3, 40)):
        v = np.repeat(rng.normal(size=(1200 // copies, 64)), copies, axis=0)
        v += rng.normal(scale=noise, size=v.shape)
        v[700:720] = v[:20] * 3
        unit = v / np.linalg.norm(v, axis=1, keepdims=True)
        trees = [cover_tree._pack(np.arange(s.start, s.stop), v[s]) for s in (slice(0, 600), slice(600, 1200))]
        near = unit[:600] @ unit[600:].T >= 0.95
        ids, counts, _ = cover_tree.compare_blocks(*trees, False, 0.95)
        got = np.zeros(1200, dtype=np.int64)
        got[ids] = counts
        assert got.tolist() == [*near.sum(axis=1), *near.sum(axis=0)]
