"""Toxicity scores: sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal updates: every weight has its own learning rate
and an L1 penalty keeps all but the telling features at exactly zero. What remains is a
small list of weights that every task can hold, so scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm import words

#: Number of hashed features, and so the bound on the size of a model.
DIMENSIONS = 1 << 20
#: Most labelled texts that a model is trained on; one task reads them.
TRAINING_ROWS = 12_000

#: Letters and digits in lower case, everything else in ASCII as white space.
_PLAIN = np.array([b if chr(b).isalnum() or b > 127 else 0x20 for b in range(256)], dtype=np.uint8)[words.LOWER]


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all texts of a column, repeats included, and the text that each belongs to.

    A text has its words, pairs of neighbouring words, and pairs with one word between.
    """
    data, bounds = words.buffers(column)
    data = _PLAIN[data]
    starts, ends = words.word_spans(data, bounds)
    h = words.spans_of(data, starts, ends)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words.per_text(starts, bounds)))
    found, of = [h], [owner]
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        found.append(words.pair(h[:-gap] + np.uint64(gap), h[gap:])[same])
        of.append(owner[gap:][same])
    return (np.concatenate(found) % np.uint64(DIMENSIONS)).astype(np.int32), np.concatenate(of)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _distinct_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        made = [np.zeros(0, np.int32)]
        sizes = [np.zeros(1, np.int64)]
        for a, b in words.cuts(column):
            f, of = _features(column.slice(a, b - a))
            both = np.unique(of.astype(np.int64) * DIMENSIONS + f)
            made.append((both % DIMENSIONS).astype(np.int32))
            sizes.append(np.bincount(both // DIMENSIONS, minlength=b - a))
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(made)))


def train_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 10.0,
    l2: float = 0.0,
    passes: int = 6,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on sets of feature numbers."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)
    rng = np.random.default_rng(11)

    def weights(i: np.ndarray) -> np.ndarray:
        lasso = np.where(i == DIMENSIONS, 0.0, l1)
        w = -(z[i] - np.sign(z[i]) * lasso) / ((beta + np.sqrt(n[i])) / alpha + l2)
        return np.where(np.abs(z[i]) <= lasso, 0.0, w)

    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            i = np.append(rows[k], DIMENSIONS)
            w = weights(i)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    all_weights = weights(np.arange(DIMENSIONS + 1))
    return all_weights[:-1], float(all_weights[-1])


def _train(table: pa.Table) -> pa.Table:
    # Only the order is sorted: the features are most of the table and stay where they are.
    order = pc.sort_indices(table.select(["doc_id", "toxic"]), [("doc_id", "ascending"), ("toxic", "ascending")]).to_numpy()
    features = [np.asarray(x.values) for x in table["features"]]
    w, intercept = train_ftrl([features[i] for i in order], table["toxic"].to_numpy()[order].astype(float))
    kept = np.flatnonzero(w)
    return pa.table(
        {"feature": np.append(kept, -1).astype(np.int32), "weight": np.append(w[kept], intercept).astype(np.float64)}
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of all features, then the intercept, learnt from the texts that ``labels`` marks as ``toxic`` 0 or 1.

    At most ``training_rows`` labelled rows are used, those whose hashed ids are smallest;
    rows without a label or without a text are ignored. Without any, every weight is 0.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64(F.col("doc_id"), F.lit("toxicity")), "doc_id", "toxic")
        .limit(training_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.col("text").isNotNull())
    model = (
        rows.select("doc_id", "toxic", _distinct_features("text").alias("features"))
        .groupBy(F.lit(1).alias("model"))
        .applyInArrow(_train, "feature int, weight double")
        .toPandas()
    )
    weights = np.zeros(DIMENSIONS + 1)
    weights[model["feature"]] = model["weight"]
    return weights


def toxicity_score(text: Column, weights: np.ndarray) -> Column:
    """Probability from 0 to 1 that a text is toxic; a NULL or empty text gets the intercept's."""
    intercept, table = float(weights[-1]), weights[:-1]
    features = np.flatnonzero(table).astype(np.int32)
    values = table[features]

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = np.zeros(DIMENSIONS)
        dense[features] = values
        for column in texts:
            made = [np.zeros(0)]
            for a, b in words.cuts(column):
                f, of = _features(column.slice(a, b - a))
                telling = np.flatnonzero(dense[f])
                both = np.unique(of[telling].astype(np.int64) * DIMENSIONS + f[telling])
                total = np.bincount(both // DIMENSIONS, weights=dense[both % DIMENSIONS], minlength=b - a)
                made.append(1 / (1 + np.exp(-np.clip(total + intercept, -35, 35))))
            yield pa.array(np.concatenate(made))

    score.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, T.DoubleType())(text)
