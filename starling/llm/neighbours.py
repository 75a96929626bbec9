"""Approximate nearest neighbours by robust-pruned directed graphs.

The vectors are dealt into shards by hash, and each shard becomes one graph:
every vector proposes the vectors that a greedy search for it visits as its
neighbours, and keeps a diverse few - a candidate is dropped when a kept
neighbour is clearly nearer to it than the vector itself is. A query walks
every shard's graph with a beam, and the nearest of all shards win.

Equal vectors are one node, so large groups of copies cannot cut a graph off;
the node carries their smallest ids, which are the only ones that can win.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.sources.tables import stored

STEP = 512


def _distances(vectors: np.ndarray, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each point (row) to its own list of nodes; infinite where a node is -1."""
    gap = vectors[nodes] - points[:, None, :]
    return np.where(nodes >= 0, np.einsum("ijk,ijk->ij", gap, gap), np.inf)


def _first_of_each(nodes: np.ndarray) -> np.ndarray:
    """``nodes`` with every repeat in a row replaced by -1."""
    order = np.argsort(nodes, axis=1, kind="stable")
    ordered = np.take_along_axis(nodes, order, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    out = np.empty_like(nodes)
    np.put_along_axis(out, order, ordered, axis=1)
    return out


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: np.ndarray, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walk the graph for all points at once, always from the nearest node not yet visited.

    Returns the ``beam`` nearest nodes found for each point (-1 where there
    are fewer), nearest first, and the nodes whose neighbours were visited.
    """
    nodes = np.full((len(points), beam), -1, np.int64)
    nodes[:, : len(entry)] = entry[:beam]
    far = _distances(vectors, nodes, points)
    seen = nodes < 0
    visited = []
    while True:
        nearest = np.where(seen, np.inf, far).argmin(axis=1)
        line = np.arange(len(points))
        live = ~seen[line, nearest]
        if not live.any():
            break
        at = np.where(live, nodes[line, nearest], -1)
        visited.append(at)
        seen[line, nearest] = True
        new = np.where(live[:, None], graph[at], -1)
        new[(new[:, :, None] == nodes[:, None, :]).any(axis=2)] = -1
        nodes, far = np.hstack([nodes, new]), np.hstack([far, _distances(vectors, new, points)])
        seen = np.hstack([seen, new < 0])
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        nodes, far, seen = (np.take_along_axis(x, best, axis=1) for x in (nodes, far, seen))
    return nodes, np.stack(visited, axis=1) if visited else nodes[:, :0]


def robust_prune(vectors: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node of ``own`` from its row of candidates.

    Takes the nearest candidate left, then drops those to which it is nearer
    than the node is by the factor ``slack``, and so on.
    """
    candidates = _first_of_each(np.where(candidates == own[:, None], -1, candidates))
    far = _distances(vectors, candidates, vectors[own])
    order = np.argsort(far, axis=1, kind="stable")[:, : 4 * degree]
    candidates, far = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(far, order, axis=1)
    left = far.copy()
    out = np.full((len(own), degree), -1, np.int64)
    line = np.arange(len(own))
    for k in range(degree):
        nearest = left.argmin(axis=1)
        live = np.isfinite(left[line, nearest])
        if not live.any():
            break
        out[live, k] = candidates[live, nearest[live]]
        between = _distances(vectors, candidates, vectors[out[:, k]])
        left[live[:, None] & (slack * slack * between <= far)] = np.inf
        left[line, nearest] = np.inf
    return out


def build_graph(vectors: np.ndarray, degree: int = 24, beam: int = 40, slack: float = 1.2, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """A navigable graph (row of neighbours per node, -1 for none) and the nodes where searches start."""
    n, rng = len(vectors), np.random.default_rng(seed)
    centre = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    entry = np.unique(np.append(rng.choice(n, min(n, 15), replace=False), centre))
    graph = rng.integers(0, n, (n, degree))
    graph[graph == np.arange(n)[:, None]] = -1
    order = rng.permutation(n)
    for at in range(0, n, STEP):
        own = order[at : at + STEP]
        nodes, visited = beam_search(vectors, graph, entry, vectors[own], beam)
        graph[own] = robust_prune(vectors, own, np.hstack([nodes, visited, graph[own]]), degree, slack)
        # The chosen neighbours link back; who gets too many links is pruned again.
        to, back = graph[own].ravel(), np.repeat(own, degree)
        to, back = to[to >= 0], back[to >= 0]
        ranked = np.argsort(to, kind="stable")
        to, back = to[ranked], back[ranked]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        links = np.full((len(targets), int(counts.max(initial=0))), -1, np.int64)
        links[np.repeat(np.arange(len(targets)), counts), np.arange(len(to)) - np.repeat(first, counts)] = back
        for part in range(0, len(targets), STEP):
            t = targets[part : part + STEP]
            graph[t] = robust_prune(vectors, t, np.hstack([graph[t], links[part : part + STEP]]), degree, slack)
    return graph, entry


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
    k: int = 10, shard_rows: int = 4096, beam: int = 96,
) -> DataFrame:
    """(query_id, rank, ``key``, score): each query's ``k`` nearest rows by Euclidean distance.

    Both tables have ``key`` and ``vector``. A row is never its own query's
    neighbour. Every row of ``vectors`` is indexed, the graphs choose the
    candidates, and ``score`` is their exact distance in double precision;
    ties go to the smaller key. Vectors that are NULL, zero or not finite take
    no part, vectors of different lengths never meet, and a row that occurs
    twice counts once. ``shard_rows`` bounds what one task holds.
    """
    clean = lambda df: df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))
    ranked = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    few = clean(vectors).distinct().withColumn("r", ranked).where(F.col("r") <= k + 1)
    nodes = stored(few.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vector_nodes")
    asked = clean(queries).distinct()
    shards = max(1, -(-nodes.count() // shard_rows))
    dealt = nodes.select(F.size("v").alias("d"), F.pmod(F.xxhash64("v"), F.lit(shards)).alias("shard"), "v", "ids")
    sent = asked.select(F.size("v").alias("d"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), "v", "id")

    def search(index: pa.Table, wanted: pa.Table) -> pa.Table:
        queries_, ranks = [], []
        if len(index) and len(wanted):
            matrix = lambda t: t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
            exact, points = matrix(index), matrix(wanted)
            near = exact.astype(np.float32)
            graph, entry = build_graph(near)
            ids, names = index["ids"].to_pylist(), wanted["id"].to_pylist()
            for at in range(0, len(points), STEP):
                some = points[at : at + STEP]
                found, _ = beam_search(near, graph, entry, some.astype(np.float32), beam)
                score = np.sqrt(_distances(exact, found, some))
                for q, row, far in zip(names[at : at + STEP], found.tolist(), score.tolist(), strict=True):
                    best = sorted((s, i) for n, s in zip(row, far, strict=True) if n >= 0 for i in ids[n] if i != q)[:k]
                    queries_ += [q] * len(best)
                    ranks += best
        score, ids = zip(*ranks, strict=True) if ranks else ((), ())
        return pa.table({"query_id": pa.array(queries_, pa.int64()), "id": pa.array(ids, pa.int64()), "score": pa.array(score, pa.float64())})

    found = dealt.groupBy("d", "shard").cogroup(sent.groupBy("d", "shard")).applyInArrow(search, "query_id long, id long, score double")
    best = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
