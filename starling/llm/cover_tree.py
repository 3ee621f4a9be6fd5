"""All pairs of embeddings above a cosine, by dual traversal of cover trees.

On unit vectors a cosine is a distance, so the triangle inequality holds. Vectors are dealt
to the nearest of a few pivots and into blocks; each block gets a cover tree: nested levels
of nodes whose radii halve. Two blocks are compared from the top: a pair of nodes that lie
too far apart, given their covering radii, is dropped with all its vectors; one that lies
close enough as a whole is linked without looking further; any other pair is replaced by
pairs of children. What is left at the lowest level is compared vector by vector, so the
links are exact. A dense group is settled by few node pairs and never listed pair by pair.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.components import connected_components
from starling.llm.staging import stage

#: Vectors in a block, on average.
BLOCK_VECTORS = 4096
#: Pivots, and the most vectors that they are chosen from; every vector is indexed.
PIVOTS, PIVOT_SAMPLE = 16, 4096
#: Covering radii of the levels.
RADII = (1.0, 0.5, 0.25, 0.125, 0.0625)
#: Distances are not relied on to this precision; pairs so near the border are compared themselves.
SLACK = 1e-6
#: Centers are multiplied row by row once one in so many of all node pairs is wanted.
DENSE, ROWS_AT_ONCE = 64, 256


@dataclass
class Level:
    """Nodes of one radius. Node i holds the vectors first[i]:last[i]; the first of them is its center."""

    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    #: Nodes of the next level within node i: child[i]:child[i+1].
    child: np.ndarray


def build_tree(unit: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """An order of the vectors in which every node is a stretch, and the levels from the top."""
    order = np.arange(len(unit))
    borders, levels = [0, len(unit)], []
    for r in RADII:
        first, radius, counts = [], [], [0]
        for a, b in zip(borders, borders[1:]):
            rest, at = order[a:b].copy(), a
            while len(rest):
                d = np.sqrt(np.maximum(2 - 2 * (unit[rest] @ unit[rest[0]]), 0)) if len(rest) > 1 else np.zeros(1)
                near = d <= r
                near[0] = True
                first.append(at)
                radius.append(d[near].max())
                members = rest[near]
                order[at : at + len(members)] = members
                at += len(members)
                rest = rest[~near]
            counts.append(len(first))
        if levels:
            levels[-1].child = np.array(counts)
        borders = [*first, len(unit)]
        levels.append(Level(np.array(first), np.array(borders[1:]), np.array(radius), np.zeros(0, np.int64)))
    return order, levels


def _product(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (x, y) with x in a range of the first kind and y in the range of the second kind beside it."""
    m, n = ends_a - starts_a, ends_b - starts_b
    k = np.repeat(np.arange(len(m)), m * n)
    at = np.arange(len(k)) - np.repeat(np.cumsum(m * n) - m * n, m * n)
    return starts_a[k] + at // n[k], starts_b[k] + at % n[k]


def _split(sizes: np.ndarray, limit: int = 1 << 20) -> Iterator[slice]:
    """Stretches of the pairs that stand for about ``limit`` pairs of what is inside them."""
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def _center_products(p: np.ndarray, q: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Scalar products of the centers ``a[p]`` and ``b[q]`` of node pairs.

    Where the pairs are a good part of all there are, whole rows of centers are multiplied at
    once, which costs far less for each pair than to fetch both of its centers.
    """
    if len(p) * DENSE < len(a) * len(b):
        return np.concatenate([np.zeros(0), *(np.einsum("nd,nd->n", a[p[s]], b[q[s]]) for s in _split(np.ones(len(p), np.int64), 1 << 18))])
    found = np.empty(len(p))
    order = np.argsort(p, kind="stable")
    borders = np.searchsorted(p[order], np.arange(0, len(a) + ROWS_AT_ONCE, ROWS_AT_ONCE))
    for k, (start, end) in enumerate(zip(borders, borders[1:])):
        at = order[start:end]
        first = k * ROWS_AT_ONCE
        if len(at):
            found[at] = (a[first : first + ROWS_AT_ONCE] @ b.T)[p[at] - first, q[at]]
    return found


def _near_nodes(a: Level, unit_a: np.ndarray, b: Level, unit_b: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes of two levels that may hold vectors within ``reach`` of each other."""
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    centers, others = unit_a[a.first], unit_b[b.first]
    for k in range(0, len(centers), ROWS_AT_ONCE):
        farthest = a.radius[k : k + ROWS_AT_ONCE, None] + (b.radius + (reach + SLACK))
        # At distance d, unit vectors have the scalar product 1 - d * d / 2.
        p, q = np.nonzero(centers[k : k + ROWS_AT_ONCE] @ others.T >= 1 - SLACK - farthest * farthest / 2)
        rows.append(p + k)
        columns.append(q)
    return np.concatenate(rows), np.concatenate(columns)


def traverse(
    a: list[Level], unit_a: np.ndarray, b: list[Level], unit_b: np.ndarray, reach: float
) -> tuple[tuple[np.ndarray, ...], list[tuple[np.ndarray, np.ndarray]]]:
    """Compare two trees from the top.

    Returns node pairs that are linked as a whole (as first and last vectors of both), and
    pairs of vectors that have to be compared themselves, in portions.
    """
    whole: list[tuple[np.ndarray, ...]] = [tuple(np.zeros(0, np.int64) for _ in range(4))]
    i, j = _near_nodes(a[0], unit_a, b[0], unit_b, reach)
    for k, (x, y) in enumerate(zip(a, b)):
        products = _center_products(i, j, unit_a[x.first], unit_b[y.first])
        d = np.sqrt(np.maximum(2 - 2 * products, 0))
        spread = x.radius[i] + y.radius[j]
        inside = d + spread <= reach - SLACK
        p, q = i[inside], j[inside]
        whole.append((x.first[p], x.last[p], y.first[q], y.last[q]))
        open_ = ~inside & (d - spread <= reach + SLACK)
        i, j = i[open_], j[open_]
        if k + 1 < len(a):
            i, j = _product(x.child[i], x.child[i + 1], y.child[j], y.child[j + 1])
    x, y = a[-1], b[-1]
    sizes = (x.last[i] - x.first[i]) * (y.last[j] - y.first[j])
    pairs = [_product(x.first[i[s]], x.last[i[s]], y.first[j[s]], y.last[j[s]]) for s in _split(sizes)]
    return tuple(map(np.concatenate, zip(*whole))), pairs


def _pack(ids: np.ndarray, vectors: np.ndarray) -> bytes:
    order, levels = build_tree(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    short = vectors.astype(np.float32)
    out = io.BytesIO()
    np.savez(
        out,
        ids=ids[order],
        vectors=(short if (short == vectors).all() else vectors)[order],
        **{f"{n}{k}": getattr(x, n) for k, x in enumerate(levels) for n in ("first", "last", "radius", "child")},
    )
    return out.getvalue()


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, list[Level]]:
    z = np.load(io.BytesIO(packed))
    levels = [Level(*(z[f"{n}{k}"] for n in ("first", "last", "radius", "child"))) for k in range(len(RADII))]
    return z["ids"], z["vectors"].astype(np.float64), levels


def compare_blocks(packed_a: bytes, packed_b: bytes, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked ids of both blocks, each one's number of links here, and the smallest id it is tied to."""
    (ids_a, va, ta), (ids_b, vb, tb) = _unpack(packed_a), _unpack(packed_b)
    na, nb = np.linalg.norm(va, axis=1), np.linalg.norm(vb, axis=1)
    whole, pairs = traverse(ta, va / na[:, None], tb, vb / nb[:, None], float(np.sqrt(2 - 2 * min_cosine)))
    links = []
    for i, j in pairs:
        cosine = np.einsum("nd,nd->n", va[i], vb[j]) / (na[i] * nb[j])
        linked = cosine >= min_cosine
        links.append((i[linked], j[linked]))
    i, j = (np.concatenate([np.zeros(0, np.int64), *(t[s] for t in links)]) for s in (0, 1))
    fa, la, fb, lb = whole

    def counts(n: int, single: np.ndarray, first: np.ndarray, last: np.ndarray, others: np.ndarray) -> np.ndarray:
        steps = np.bincount(first, weights=others, minlength=n + 1) - np.bincount(last, weights=others, minlength=n + 1)
        return np.bincount(single, minlength=n) + np.cumsum(steps)[:n].round().astype(np.int64)

    count_a = counts(len(ids_a), i, fa, la, lb - fb)
    count_b = counts(len(ids_b), j, fb, lb, la - fa)
    if same:
        count_a = count_a - 1  # each vector's link with itself
        ids_b, count_b = ids_b[:0], count_b[:0]
    low_a = ids_a.copy()
    low_b = low_a if same else ids_b.copy()
    while True:
        before = low_a.copy(), low_b.copy()
        low = np.minimum(low_a[i], low_b[j])
        np.minimum.at(low_a, i, low)
        np.minimum.at(low_b, j, low)
        for p, q, r, s in zip(fa.tolist(), la.tolist(), fb.tolist(), lb.tolist()):
            m = min(low_a[p:q].min(), low_b[r:s].min())
            low_a[p:q] = np.minimum(low_a[p:q], m)
            low_b[r:s] = np.minimum(low_b[r:s], m)
        if (before[0] == low_a).all() and (before[1] == low_b).all():
            break
    ids = np.concatenate([ids_a, ids_b])
    count, low = np.concatenate([count_a, count_b]), np.concatenate([low_a, low_b[: len(ids_b)]])
    return ids[count > 0], count[count > 0], low[count > 0]


def _pivots(vectors: DataFrame) -> np.ndarray:
    """Unit vectors far from each other, from a bounded sample: each next one is the farthest from those chosen."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("v").toArrow()["v"].to_pylist()
    unit = np.array(rows, dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(PIVOTS, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _pivots_by_size(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Pivots for the vectors of every length; one is enough where all of them fit into a block."""
    size = F.size("v")
    first = F.min_by("v", F.struct(F.xxhash64("vec_id"), "vec_id")).alias("v")
    found = vectors.groupBy(size.alias("size")).agg(F.count("*").alias("n"), first).collect()
    alone = {r["size"]: np.array([r["v"]]) / np.linalg.norm(r["v"]) for r in found}
    return alone | {r["size"]: _pivots(vectors.where(size == r["size"])) for r in found if r["n"] > BLOCK_VECTORS}


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every embedding.

    ``n_links`` counts the other vectors with a cosine of ``min_cosine`` or more,
    ``component_id`` is the smallest id reachable over such links, and ``kept`` holds for
    that one alone. Vectors that are NULL, zero, or have NULL or non-finite components link
    with nothing, others only with vectors of their length. Rows with the same id give one
    row with all their links.
    """
    spark = embeddings.sparkSession
    v = F.col("embedding").cast("array<double>")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    ids = embeddings.select(F.col("vec_id").cast("long"))
    vectors = embeddings.select(F.col("vec_id").cast("long"), v.alias("v")).where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull())
    alone = ids.distinct().select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    pivots = _pivots_by_size(vectors)
    if not pivots:
        return alone
    #: Number of each length's first pivot; a pivot's vectors all have its length.
    number = dict(zip(pivots, np.cumsum([0, *(len(p) for p in pivots.values())]).tolist()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["v"])
            for size in sizes.unique().to_pylist():
                part = batch.filter(pc.equal(sizes, size))
                rows = np.asarray(part["v"].flatten()).reshape(part.num_rows, size)
                near = (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ pivots[size].T
                columns = [pa.array((near.argmax(axis=1) + number[size]).astype(np.int32)), pa.array(near.max(axis=1))]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=["vec_id", "v", "pivot", "near"])

    dealt = stage(vectors.mapInArrow(deal, "vec_id long, v array<double>, pivot int, near double"), "dealt-vectors")
    found = {r["pivot"]: r for r in dealt.groupBy("pivot").agg(F.count("*").alias("n"), F.min("near").alias("far")).collect()}
    parts = F.create_map(*[F.lit(x) for p, r in found.items() for x in (p, -(-r["n"] // BLOCK_VECTORS))])[F.col("pivot")]

    def tree(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        rows = np.asarray(table["v"].combine_chunks().flatten()).reshape(len(table), -1)
        packed = _pack(table["vec_id"].to_numpy(), rows)
        pivot, part = (k.as_py() for k in key)
        return pa.table({"pivot": pa.array([pivot], pa.int32()), "block": [f"{pivot}-{part}"], "tree": [packed]})

    trees = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(7)), parts)).groupBy("pivot", "part")
    trees = stage(trees.applyInArrow(tree, "pivot int, block string, tree binary"), "cover-trees")

    # Blocks of two pivots of one length meet unless the triangle inequality keeps all their vectors apart.
    spread = {p: np.arccos(np.clip(r["far"], -1, 1)) for p, r in found.items()}
    reach = np.arccos(min_cosine) + SLACK
    meet = []
    for size, unit in pivots.items():
        angle = np.arccos(np.clip(unit @ unit.T, -1, 1))
        own = [(i, i + number[size]) for i in range(len(unit)) if i + number[size] in found]
        meet += [(p, q) for i, p in own for j, q in own if angle[i, j] <= spread[p] + spread[q] + reach]
    names = trees.select("pivot", "block")
    pairs = (
        names.join(F.broadcast(spark.createDataFrame(meet, "pivot int, other int")), "pivot")
        .select(F.col("block").alias("a"), F.col("other").alias("pivot"))
        .join(names.withColumnRenamed("block", "b"), "pivot")
        .where("a <= b")
        .select(F.concat_ws("|", "a", "b").alias("pair"), F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    )

    def compare(table: pa.Table) -> pa.Table:
        packed = table["tree"].to_pylist()
        vec, count, low = compare_blocks(packed[0], packed[-1], len(packed) == 1, min_cosine)
        return pa.table({"vec_id": vec, "n_links": count, "low": low})

    links = pairs.join(trees.select("block", "tree"), "block").groupBy("pair")
    links = stage(links.applyInArrow(compare, "vec_id long, n_links long, low long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "low")).toDF("vec_id", "component_id")
    return (
        ids.distinct()
        .join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
