"""Groups of linked rows: components of a graph, and blocks of rows to be compared."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseg.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage as checkpoint() does, but compressed and read by column.
    """
    path = work_dir(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node of an edge.

    ``edges`` has two columns of node ids. Large-star and small-star steps alternate
    until every node hangs on its root; a node of many edges is never gathered.
    """
    first, second = edges.columns
    links = stored(edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v")).unionAll(low.select("u", F.col("low").alias("v")))
        links = stored(small.distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(roots)


#: Hash values of the id filter: one bit each, 8 MiB in all.
ID_BITS = 1 << 26


def with_ids_of(rows: DataFrame, ids: DataFrame, id: str = "id") -> DataFrame:
    """The rows whose id may be among ``ids``, found without a shuffle of the rows.

    The ids' hash values become bitmaps of a fixed total size, which are broadcast. All
    rows with one of the ids pass, and few others unless the ids are many more than bits.
    """
    value = F.pmod(F.xxhash64(id), F.lit(ID_BITS))
    bitmaps = ids.select(value.alias("v")).groupBy(F.bitmap_bucket_number("v").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("v")).alias("bits"))
    place = F.bitmap_bit_position("id_hash")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("id_hash", value).join(F.broadcast(bitmaps), F.bitmap_bucket_number("id_hash") == F.col("bucket"))
    return found.where(byte.bitwiseAND(F.expr("shiftleft(1, int(bitmap_bit_position(id_hash) % 8))")) != 0).select(rows.columns)


def blocks(rows: DataFrame, group: list[str], most: int, members: DataFrame | None = None) -> DataFrame:
    """Deal the rows of each group into blocks in which every pair of rows meets.

    A group of up to ``most`` rows is one block (``part_a`` = ``part_b`` = 0). A larger
    one is cut into parts and every two parts make a block, so no task holds a whole
    large group. ``part`` tells a row's own part; the rows of a block stand together.
    ``members`` may give the groups' rows from a smaller table, to be counted instead.
    """
    sizes = (rows if members is None else members).groupBy(*group).agg(F.ceil(F.count("*") / most).cast("int").alias("parts")).where("parts > 1")
    dealt = rows.join(sizes, group, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # The row's values, not its place, decide its part, so a lost task repeats the same split.
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = dealt.withColumn("other", other).where("parts = 1 OR part <> other")
    dealt = dealt.withColumn("part_a", F.least("part", "other")).withColumn("part_b", F.greatest("part", "other")).drop("other")
    key = [*group, "part_a", "part_b"]
    return dealt.repartition(*key).sortWithinPartitions(*key)


def per_block(batches: Iterator[pa.RecordBatch], key: list[str], work: Callable[[pa.Table], pa.RecordBatch | None]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each run of rows with equal ``key`` columns, across batches."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in key]
        new = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        bounds = [0, *new.tolist(), batch.num_rows]
        for start, stop in zip(bounds, bounds[1:]):
            this = tuple(v[start] for v in values)
            if kept and this != last:
                if (out := work(pa.Table.from_batches(kept))) is not None:
                    yield out
                kept = []
            last = this
            kept.append(batch.slice(start, stop - start))
    if kept and (out := work(pa.Table.from_batches(kept))) is not None:
        yield out


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n nodes and the edges a-b, the smallest node that each one reaches."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
