"""Near-duplicate vectors through iterative quantisation and multi-index Hamming tables.

Rotations learned on a bounded sample turn vectors into balanced binary codes. The
codes are cut into substrings, one table each; vectors that agree in a substring
meet and are compared by the cosine of the original vectors. The number of tables
follows from the chance that a pair at the threshold agrees in a substring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseg.llm.links import blocks, components, local_roots, per_block, stored

#: Vectors compared in one block, and vectors aimed at per entry of a table.
BLOCK_ROWS = 2048
ENTRY_ROWS = 200


def usable(vector: str):
    """Neither null, empty nor zero, with finite components only."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def learn_rotation(sample: np.ndarray, seed: int, passes: int = 50) -> np.ndarray:
    """Iterative quantisation: the rotation that brings unit vectors nearest to corners of the cube."""
    size = sample.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(passes if len(sample) else 0):
        corners = np.sign(sample @ rotation)
        left, _, right = np.linalg.svd(sample.T @ corners)
        rotation = left @ right
    return rotation


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codes(batches: Iterator[pa.RecordBatch], rotation: np.ndarray, tables: int, bits: int) -> Iterator[pa.RecordBatch]:
    weigh = 1 << np.arange(bits)
    for batch in batches:
        if batch.num_rows:
            signs = (_unit(batch.column("vector")) @ rotation)[:, :tables * bits] > 0
            codes = signs.reshape(len(signs), tables, bits) @ weigh
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(codes.astype(np.int32)), pa.list_(pa.int32()))], [*batch.schema.names, "codes"])


def _compare(block: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links of each vector in a block, and the smallest vector that they reach.

    A pair counts in the first table in which it meets, and in no other.
    """
    table = block["entry"][0].as_py()
    ids, times = block["id"].to_numpy(), block["times"].to_numpy()
    x, codes, part = _unit(block["vector"]), np.array(block["codes"].to_pylist(), np.int32), block["part"].to_numpy()
    across = block["part_a"][0].as_py() != block["part_b"][0].as_py()
    links = np.zeros(len(ids), np.int64)
    from_, to = [], []
    for start in range(0, len(ids), BLOCK_ROWS):
        a, b = np.nonzero(x[start:start + BLOCK_ROWS] @ x.T >= threshold)
        a += start
        # Of a block of two parts the pairs inside one part belong to its first part's next block.
        use = (a != b) & ~(codes[a, :table] == codes[b, :table]).any(axis=1)
        if across:
            use &= (part[a] != part[b]) | _owns(part[a], block)
        a, b = a[use], b[use]
        links += np.bincount(a, times[b], len(ids)).astype(np.int64)
        from_.append(a)
        to.append(b)
    order = np.argsort(ids)
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    root = ids[order][local_roots(len(ids), place[np.concatenate(from_)], place[np.concatenate(to)])][place]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(root)], ["id", "links", "root"])


def _owns(part: np.ndarray, block: pa.Table) -> np.ndarray:
    """Whether the block is the one, of all that hold this part, that counts pairs inside it."""
    a, b, parts = (block[c][0].as_py() for c in ("part_a", "part_b", "parts"))
    return np.where(part == a, b == (a + 1) % parts, a == (b + 1) % parts)


def near_duplicates(vectors: DataFrame, id: str, vector: str, threshold: float = 0.9, recall: float = 0.998, sample: int = 20_000) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two vectors link when their cosine is at least ``threshold``; pairs exactly at it are
    found with the chance ``recall``, nearer ones more surely. Rotations are learned on up
    to ``sample`` vectors; all are indexed. Unusable vectors link with nothing. Ids
    should be unique; rows with a null id are left out.
    """
    rows = vectors.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    good = rows.where(usable("vector"))
    # Equal vectors stand for each other, so that many copies meet as one row.
    copies = good.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("times"))
    distinct = stored(copies.select(F.col("first").alias("id"), "vector", "times"))
    drawn = distinct.orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()["vector"]
    count = distinct.count()
    bits = min(16, max(8, math.ceil(math.log2(max(count, 1) / ENTRY_ROWS + 1))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    tables = math.ceil(math.log(1 - recall) / math.log(1 - agree))
    known = _unit(drawn) if count else np.zeros((0, 1))
    turns = math.ceil(tables * bits / known.shape[1])
    rotation = np.concatenate([learn_rotation(known, seed) for seed in range(turns)], axis=1)

    kind = distinct.schema["vector"].dataType.simpleString()
    coded = distinct.mapInArrow(lambda it: _codes(it, rotation, tables, bits), f"id long, vector {kind}, times long, codes array<int>")
    entries = coded.select("*", F.posexplode("codes").alias("entry", "code"))
    key = ["entry", "code", "part_a", "part_b"]
    met = stored(blocks(entries, ["entry", "code"], BLOCK_ROWS).mapInArrow(lambda it: per_block(it, key, lambda t: _compare(t, threshold)), "id long, links long, root long"))
    links = met.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(met.select("id", "root"))
    found = distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", "id").alias("root"))
    joined = rows.join(found, F.when(usable("vector"), F.col("vector")) == F.col("same"), "left")
    return joined.select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "id").alias("component_id")).withColumn("kept", F.col(id) == F.col("component_id"))
