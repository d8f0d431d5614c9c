"""Similarity join of texts by the Jaccard similarity of their word n-grams.

The document by n-gram matrix is cut into column blocks. Two sets that are similar
enough differ in fewer n-grams than there are blocks, so they agree wholly in one:
documents with an equal column block meet. Unrelated texts with a common passage meet
too, more of them in larger tables, so short sketches of the sets first tell which of
them can be similar at all. Each family of these candidates is then a row block, whose
sparse product with itself accumulates overlap counts; pairs below the bound that their
sizes set are dropped. No step is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseg.llm.arrow import byte_blocks
from stationseg.llm.links import blocks, components, local_roots, per_block, stored, with_ids_of

#: Ratio of the largest to the smallest size in a size class. Over 1 / similarity, a set
#: appears in two classes at most.
CLASS_RATIO = 1.4
#: Documents in one part of a family; two parts are compared at a time.
BLOCK_ROWS = 2048
#: Words whose hashes a task keeps; a full cache starts anew.
CACHED_WORDS = 300_000
#: N-grams multiplied at a time.
BLOCK_COLUMNS = 2048
MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX_B
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Turns texts into sorted arrays of distinct 64-bit n-gram hashes."""

    def __init__(self, n: int):
        self.n, self.words = n, {}

    def __call__(self, text: bytes) -> np.ndarray:
        words = text.translate(_LOWER).split()  # at ASCII white space only
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for w in [w for w in set(words) if w not in self.words]:
            self.words[w] = xxhash.xxh3_64_intdigest(w)
        codes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        width = min(self.n, len(codes))
        count = len(codes) - width + 1
        grams = np.full(count, width, np.uint64)
        for i in range(width):
            grams = grams * MIX_A + codes[i:i + count]
        return np.unique(_mix(grams))


_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _size_classes(threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Largest size and number of column blocks of each size class."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * CLASS_RATIO)))
    differ = np.floor(2 * np.array(tops) * (1 - threshold) / (1 + threshold) + 1e-9).astype(np.int64)
    # Spare blocks make up for those that hold no n-gram of a document.
    return np.array(tops), differ + 5 + 3 * differ // 20


def _column_blocks(sets: list[np.ndarray], classes: np.ndarray, tables: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each set's part in each column block of its size class, and the set's index."""
    tops, counts = tables
    m = counts[classes]
    base = np.cumsum(m) - m
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    grams = np.concatenate(sets)
    at = np.repeat(base, sizes) + (grams % np.repeat(m, sizes).astype(np.uint64)).astype(np.int64)
    total = int(m.sum())
    # Sums of 32-bit halves are exact in doubles and do not depend on the order.
    mixed = _mix(grams * MIX_A)
    low = np.bincount(at, (mixed & np.uint64(0xFFFFFFFF)).astype(np.float64), total)
    high = np.bincount(at, (mixed >> np.uint64(32)).astype(np.float64), total)
    owner = np.repeat(np.arange(len(sets)), m)
    place = np.arange(total) - np.repeat(base, m)
    held = np.bincount(at, minlength=total)
    empty = held == 0
    # Empty blocks count only where so many are empty that no other may agree
    # with a linked set, which is at most 1 / threshold times as large.
    differ = np.floor((sizes + np.minimum(tops[classes], sizes / threshold)) * (1 - threshold) / (1 + threshold) + 1e-9)
    agree = m - differ - np.bincount(owner[empty], minlength=len(sets))
    many = agree <= 0
    use = ~empty | many[owner]
    seed = (classes[owner] * 1_000_003 + place).astype(np.uint64)
    code = _mix(_mix(_mix(seed * MIX_A) + low.astype(np.uint64)) * MIX_A + high.astype(np.uint64))
    code, owner, held = code[use], owner[use], held[use]
    # Linked sets agree in at least ``agree`` blocks that hold n-grams. One of them is
    # enough, so each set leaves out its poorest blocks, which unrelated texts share most.
    # Equal blocks rank alike by size and code, so both sets keep the same one.
    order = np.lexsort((code, held, owner))
    rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    kept = order[rank >= agree[owner[order]] - 1]
    return code[kept], owner[kept]


#: Least bits of a sketch.
SKETCH_BITS = 256


def _sketch(grams: np.ndarray) -> bytes:
    """One bit for each of two to four times as many buckets as n-grams: whether an odd number fell into it.

    An n-gram that only one of two sets has changes one bit, so the sketches differ in no
    more bits than the sets in n-grams.
    """
    bits = max(SKETCH_BITS, 1 << (2 * len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch that the same set has with ``size`` bytes, in 64-bit words."""
    bits = np.frombuffer(sketch, np.uint64)
    while len(bits) * 8 > size:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


FOUND = "kind string, id long, other long, sketch binary"
_DEALT = pa.schema([("bucket", pa.int32()), ("kind", pa.string()), ("codes", pa.binary()), ("ids", pa.binary()), ("sketches", pa.list_(pa.binary()))])


def _deal(batches: Iterator[pa.RecordBatch], n: int, threshold: float, buckets: int) -> Iterator[pa.RecordBatch]:
    """Sizes, sketches, equal texts and column-block codes of a task's documents, packed by bucket.

    Of equal sets in a task only the first sends its sketch and codes; the others link to it.
    """
    shingler, tables, first = Shingler(n), _size_classes(threshold), {}
    turn = 0
    for block, texts in byte_blocks(batches):
        sets = [shingler(t) for t in texts]
        ids = np.array(block.column(0).to_pylist(), object)
        same, fresh = [], []
        for k, s in enumerate(sets):
            if len(s) and ids[k] is not None:
                head = first.setdefault(xxhash.xxh3_128_digest(s.tobytes()), ids[k])
                (fresh.append(k) if head is ids[k] else same.append((ids[k], head)))
        named = [k for k, i in enumerate(ids) if i is not None]
        sketches = {k: _sketch(sets[k]) for k in fresh}
        rows = [("size", np.array([len(sets[k]) for k in named], np.int64), ids[named].astype(np.int64), [sketches.get(k) for k in named])]
        if same:
            pairs = np.array(same, np.int64)
            rows.append(("same", pairs[:, 1], pairs[:, 0], None))
        out = [(turn % buckets, kind, other.tobytes(), who.tobytes(), bits) for kind, other, who, bits in rows]
        turn += 1
        if fresh:
            own = [sets[k] for k in fresh]
            sizes = np.array([len(s) for s in own])
            low = np.searchsorted(tables[0], sizes)
            # The smaller of two similar sets also appears in the class of the larger, whichever that is.
            above = np.searchsorted(tables[0], np.floor(sizes / threshold + 1e-9)) - low
            over = np.repeat(np.arange(len(own)), above)
            higher = low[over] + 1 + np.arange(len(over)) - np.repeat(np.cumsum(above) - above, above)
            codes, owner = _column_blocks(own + [own[k] for k in over], np.concatenate([low, higher]), tables, threshold)
            who = np.array([ids[k] for k in fresh] + [ids[fresh[k]] for k in over], np.int64)[owner]
            bucket = (codes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            codes, who = codes[order], who[order]
            out += [(b, "code", codes[i:j].tobytes(), who[i:j].tobytes(), None) for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _DEALT.types)], schema=_DEALT)


def _meet(table: pa.Table) -> pa.Table:
    """Documents of one bucket with equal codes, each with a number for all that have the code.

    Codes of the same documents give the same number, so these are compared once.
    """
    parts: dict[str, list] = {"size": [], "same": [], "code": []}
    for kind, codes, ids, sketches in zip(*(table[c].to_pylist() for c in ("kind", "codes", "ids", "sketches"))):
        ids = np.frombuffer(ids, np.int64)
        parts[kind].append((np.frombuffer(codes, np.uint64 if kind == "code" else np.int64), ids, sketches or [None] * (0 if kind == "code" else len(ids))))
    out = []
    for kind, found in parts.items():
        if not found:
            continue
        other, ids = (np.concatenate(x) for x in list(zip(*found))[:2])
        sketches = [s for _, _, some in found for s in some]
        if kind == "code":
            order = np.lexsort((ids, other))
            codes, ids = other[order], ids[order]
            new = np.r_[True, (codes[1:] != codes[:-1]) | (ids[1:] != ids[:-1])][:len(ids)]
            codes, ids = codes[new], ids[new]
            start = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            times = np.diff(np.r_[start, len(codes)])
            ids, times = ids[np.repeat(times > 1, times)], times[times > 1]
            met = np.repeat(np.add.reduceat(_mix((ids.astype(np.uint64) + MIX_B) * MIX_A), np.cumsum(times) - times), times).view(np.int64)
            pairs = np.unique(np.stack([ids, met], axis=1), axis=0)
            ids, other, sketches = pairs[:, 0], pairs[:, 1], [None] * len(pairs)
        out.append(pa.table({"kind": pa.array([kind] * len(ids), pa.string()), "id": ids, "other": other, "sketch": pa.array(sketches, pa.binary())}))
    return pa.concat_tables(out)


def _alike(block: pa.Table, threshold: float) -> pa.RecordBatch | None:
    """Documents that met and whose sketches allow a link, each with the first one that they reach."""
    ids, sizes, sketches = block["id"].to_numpy(), block["size"].to_numpy(), block["sketch"].to_pylist()
    width = min(map(len, sketches))
    words = np.stack([_folded(s, width) for s in sketches], axis=1)
    percent = round(threshold * 100)

    def near(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        differ = np.zeros((len(rows), len(ids)), np.int64)
        for word in words:
            differ += np.bitwise_count(word[rows, None] ^ word)
        a, b = np.nonzero((100 + percent) * differ <= (100 - percent) * (sizes[rows, None] + sizes))
        return rows[a], b

    # Near copies of the first document need no comparison with each other.
    a, b = near(np.arange(1))
    c, d = near(np.setdiff1d(np.arange(len(ids)), b))
    root = ids[local_roots(len(ids), np.r_[a, c], np.r_[b, d])]
    linked = root != ids
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked])], ["id", "other"]) if linked.any() else None


def _with_sets(block: pa.Table, shingler: Shingler) -> pa.Table:
    """A row block with the n-grams of its texts, which take more room than the texts themselves."""
    return pa.table({"id": block["id"], "grams": pa.array([shingler(t or b"").tobytes() for t in block["text_bytes"].to_pylist()], pa.binary())})


def _linked_blocks(batches: Iterator[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(n)
    return per_block(batches, ["family", "part_a", "part_b"], lambda block: _linked(_with_sets(block, shingler), threshold))


def _linked(block: pa.Table, threshold: float) -> pa.RecordBatch:
    """Each document of a row block with the first one that its links reach.

    The product of the block's matrix with itself is accumulated over blocks of
    columns; n-grams of a single document add nothing to it and are left out.
    """
    ids = block["id"].to_numpy()
    sets = [np.frombuffer(g, np.uint64) for g in block["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    row, column = np.repeat(np.arange(len(ids)), sizes)[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(ids), len(ids)))  # doubles, which are exact for all counts
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        i, j = np.searchsorted(column, [start, start + BLOCK_COLUMNS])
        part = np.zeros((len(ids), int(column[j - 1]) - start + 1), np.float32)
        part[row[i:j], column[i:j] - start] = 1
        overlap += part @ part.T
    percent = round(threshold * 100)
    a, b = np.nonzero((100 + percent) * overlap >= percent * (sizes[:, None] + sizes))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[local_roots(len(ids), a, b)])], ["id", "other"])


def similar_groups(docs: DataFrame, n: int = 5, threshold: float = 0.8, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of
    fewer than ``n`` words is one shingle; one without words, or null, has none and links
    with nothing. ``threshold`` is a similarity in whole percents. Ids should be unique:
    rows that repeat one form one document with several texts; rows with a null id are left out.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text_bytes"))
    dealt = rows.mapInArrow(lambda it: _deal(it, n, threshold, buckets), "bucket int, kind string, codes binary, ids binary, sketches array<binary>")
    found = stored(dealt.groupBy("bucket").applyInArrow(_meet, FOUND))

    met = found.where("kind = 'code'").select("id", F.col("other").alias("met")).distinct()
    sketches = found.where("sketch IS NOT NULL").select("id", F.col("other").alias("size"), "sketch")
    compared = blocks(met.join(sketches, "id"), ["met"], BLOCK_ROWS, met)
    maybe = compared.mapInArrow(lambda it: per_block(it, ["met", "part_a", "part_b"], lambda block: _alike(block, threshold)), "id long, other long")
    families = components(maybe).withColumnRenamed("root", "family")
    # Most texts have no candidate, so they are left out before the texts are shuffled.
    candidates = with_ids_of(rows, families.select(F.col("node").alias("id")))
    members = candidates.join(families, candidates.id == families.node).select("id", "family", "text_bytes")
    near = blocks(members, ["family"], BLOCK_ROWS, families).mapInArrow(lambda it: _linked_blocks(it, n, threshold), "id long, other long")
    groups = components(near.unionAll(found.where("kind = 'same'").select("id", "other")))
    sizes = found.where("kind = 'size'").select("id", F.col("other").alias("n_shingles"))
    return sizes.join(groups, sizes.id == groups.node, "left").select(F.col("id").alias(id), "n_shingles", F.coalesce("root", "id").alias("component_id"))
