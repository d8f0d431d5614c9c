"""Nearest neighbours by inner product from navigable small-world graphs.

Vectors are dealt to shards of bounded size. Each shard is a hierarchical
navigable small-world graph, stored as flat neighbour arrays in one row. Blocks of
queries search every shard and the shards' results are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseg.llm.links import stored
from stationseg.llm.vector_dedup import usable

SHARD_ROWS = 8192
QUERY_ROWS = 512
LINKS = 12  # per node and layer; twice as many in the lowest
BUILD_WIDTH, SEARCH_WIDTH = 48, 256


class Graph:
    """A navigable small-world graph over rows of ``points``; nearer is a larger inner product.

    ``near[layer]`` holds each node's neighbours, filled up with -1.
    """

    def __init__(self, points: np.ndarray, near: list[np.ndarray] | None = None, entry: int = 0):
        self.points, self.near, self.entry = points, near or [], entry

    def search_layer(self, query: np.ndarray, starts: list[int], width: int, layer: int) -> list[tuple[float, int]]:
        """Up to ``width`` nearest nodes found from ``starts``, as (product, node), nearest first."""
        near, points = self.near[layer], self.points
        seen = set(starts)
        found = [(float(points[s] @ query), s) for s in starts]
        heapq.heapify(found)
        open_ = [(-d, s) for d, s in found]
        heapq.heapify(open_)
        while open_:
            product, node = heapq.heappop(open_)
            if len(found) >= width and -product < found[0][0]:
                break
            new = [n for n in near[node].tolist() if n >= 0 and n not in seen]
            if not new:
                continue
            seen.update(new)
            for d, n in zip((points[new] @ query).tolist(), new):
                if len(found) < width:
                    heapq.heappush(found, (d, n))
                elif d > found[0][0]:
                    heapq.heapreplace(found, (d, n))
                else:
                    continue
                heapq.heappush(open_, (-d, n))
        return sorted(found, reverse=True)

    def descend(self, query: np.ndarray, to_layer: int) -> list[int]:
        """The entry point for ``to_layer``, reached greedily from the top."""
        at = [self.entry]
        for layer in range(len(self.near) - 1, to_layer, -1):
            at = [self.search_layer(query, at, 1, layer)[0][1]]
        return at

    def choose(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Neighbours that are not nearer to a chosen one than to the node, then the nearest others.

        Half of the places go to such spread neighbours, so dense groups stay connected to the rest.
        """
        nodes = [n for _, n in found]
        products = self.points[nodes] @ self.points[nodes].T
        spread: list[int] = []
        for i, (d, _) in enumerate(found):
            if len(spread) < most and (not spread or d > products[i, spread].max()):
                spread.append(i)
        rest = [i for i in range(len(nodes)) if i not in set(spread)][:most - len(spread)]
        return [nodes[i] for i in spread + rest]


def build(points: np.ndarray, seed: int = 7) -> Graph:
    """Insert the points one after another, each linked to near ones on its layers."""
    layers = np.minimum(np.random.default_rng(seed).exponential(1 / np.log(LINKS), len(points)).astype(int), 8)
    graph = Graph(points)
    for node, top in enumerate(layers.tolist()):
        before = len(graph.near)
        while len(graph.near) <= top:
            graph.near.append(np.full((len(points), LINKS * (1 if graph.near else 2)), -1, np.int32))
        if node:
            at = graph.descend(points[node], min(top, before - 1)) if before else [graph.entry]
            for layer in range(min(top, before - 1), -1, -1):
                found = graph.search_layer(points[node], at, BUILD_WIDTH, layer)
                near = graph.near[layer]
                chosen = graph.choose(found, LINKS)
                near[node, :len(chosen)] = chosen
                for other in chosen:
                    free = np.flatnonzero(near[other] < 0)
                    if len(free):
                        near[other, free[0]] = node
                    else:
                        nodes = [*near[other].tolist(), node]
                        ranked = sorted(zip((points[nodes] @ points[other]).tolist(), nodes), reverse=True)
                        kept = graph.choose(ranked, near.shape[1])
                        near[other] = -1
                        near[other, :len(kept)] = kept
                at = [n for _, n in found]
        if top >= before:
            graph.entry = node
    return graph


def _lifted(vectors: np.ndarray) -> np.ndarray:
    """One more component makes all lengths equal, so the largest product is also the nearest point."""
    squares = (vectors ** 2).sum(axis=1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])


def _index(table: pa.Table) -> pa.Table:
    vectors = np.array(table["vector"].to_pylist(), np.float64)
    graph = build(_lifted(vectors))
    return pa.table({
        "shard": table["shard"][:1], "width": [vectors.shape[1]], "entry": [graph.entry], "vectors": [vectors.tobytes()],
        "near": [[layer.tobytes() for layer in graph.near]], "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
    })


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            vectors = np.frombuffer(r["vectors"]).reshape(-1, r["width"])
            near = [np.frombuffer(x, np.int32).reshape(len(vectors), -1) for x in r["near"]]
            graph = Graph(_lifted(vectors), near, r["entry"])
            out = []
            for own, query in zip(r["query_ids"], np.array(r["queries"], np.float64)):
                lifted = np.append(query, 0.0)
                found = graph.search_layer(lifted, graph.descend(lifted, 0), max(SEARCH_WIDTH, 2 * k), 0)
                exact = vectors[[n for _, n in found]] @ query
                hits = sorted((-s, i) for s, (_, n) in zip(exact.tolist(), found) for i in r["ids"][n] if i != own)
                out += [(own, i, -s) for s, i in hits[:k]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", "id", "score"])


def nearest(vectors: DataFrame, is_query: Column, id: str, vector: str, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score``: each query's ``k`` nearest other rows.

    Near means a large inner product, in double precision; ties go to the smaller id.
    ``is_query`` marks the rows that search. Unusable vectors and null ids take no part.
    """
    good = vectors.where(F.col(id).isNotNull() & usable(vector)).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    # Of equal vectors only the k + 1 smallest ids can be among k results; the graph holds the vector once.
    same = Window.partitionBy("vector").orderBy("id")
    points = stored(good.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = -(-points.count() // SHARD_ROWS)
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(max(1, shards))).cast("int"))
    index = stored(dealt.groupBy("shard").applyInArrow(_index, "shard int, width long, entry long, vectors binary, near array<binary>, ids array<array<long>>"))

    asked = good.where("asks").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, shards * SHARD_ROWS // (20 * QUERY_ROWS) + 1))))
    asked = asked.groupBy("block").agg(F.collect_list(F.struct("id", "vector")).alias("rows")).select(F.col("rows.id").alias("query_ids"), F.col("rows.vector").alias("queries"))
    everywhere = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max(0, shards - 1)))))
    found = index.join(everywhere, "shard").repartition("shard", F.xxhash64("query_ids")).mapInArrow(lambda it: _search(it, k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
