"""Mixing of sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis). A source's target is met by as many complete epochs as
fit, and then by the documents with the smallest keys whose sizes add up to the
rest. Prefix sums run within narrow key ranges, so a large source never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationseg.llm.links import stored

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Key ranges whose sizes are summed before documents are ranked inside one.
KEY_RANGES = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Per source, its ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``source_size``. The sources in code-point order,
    null last, weigh ``weights`` in turn and share ``share`` times all sizes. A
    target stops at ``most`` times its source's size and the excess is shared anew by
    weight: with a level L, every target is the smaller of weight * L and its limit.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weigh = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", weigh[((F.row_number().over(order) - 1) % len(weights)).cast("int")])
    rows = rows.withColumn("most", F.col("source_size") * float(most)).withColumn("full_at", F.col("most") / F.col("weight"))
    # Sources in the order in which a rising level reaches their limits.
    by_limit = Window.orderBy("full_at", F.col("source").cast("binary"))
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # The level that leaves the first source below its limit, and so all after it.
    rows = rows.withColumn("nth", F.row_number().over(by_limit))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("nth", "level"))).over(everything)["level"]
    target = F.when(level.isNull(), F.col("most")).otherwise(F.least(F.col("most"), F.col("weight") * level))
    return rows.select("source", "source_size", target.alias("target"))


def word_count(text: str) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, keep: list[str], weights: list[float], share: float = 1.5, most: float = 2.0, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """The ``keep`` columns of each row, with what the mix takes of it.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (see ``word_count``; null: 0).
    Adds ``size``, ``source_size``, ``target``, ``copies`` (how often the mix holds the
    document) and ``taken`` (``copies * size``). ``quality`` is a positive weight:
    twice the weight doubles the chance to come early; null or none weighs 1.
    Draws depend on ``doc_id`` and ``seed`` only, so reruns agree; repeated rows are
    drawn together, and may pass a target by their size. A first pass over ids and
    sizes finds each source's last key, a second applies it.
    """
    quality = F.lit(1.0) if quality is None else F.coalesce(quality.cast("double"), F.lit(1.0))
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    size = F.coalesce("size", F.lit(0)).cast("long")
    key = F.struct((-F.log(even) / quality).alias("draw"), F.col("doc_id").alias("id"))
    drawn = docs.select("source", size.alias("size"), key.alias("key")).withColumn("key_range", F.floor((1 - F.exp(-F.col("key.draw"))) * KEY_RANGES))

    by_range = stored(drawn.groupBy("source", "key_range").agg(F.sum("size").alias("range_size")))
    targets = source_targets(by_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    # Only the range in which a source's rest runs out is ranked by document.
    up_to = Window.partitionBy("source").orderBy("key_range")
    plan = targets.withColumnRenamed("source", "of")
    sums = by_range.withColumn("until", F.sum("range_size").over(up_to)).withColumnRenamed("key_range", "last_range")
    last = sums.join(plan, F.col("source").eqNullSafe(F.col("of"))).where("rest > 0 AND until - range_size < rest AND until >= rest")
    last = last.select("of", "last_range", (F.col("rest") - F.col("until") + F.col("range_size")).alias("room"))
    # Stored tables have known sizes: Spark broadcasts them if they are small, and splits hot sources if not.
    inside = drawn.join(stored(last), F.col("source").eqNullSafe(F.col("of")) & (F.col("key_range") == F.col("last_range"))).select("source", "size", "key", "room")
    ahead = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    # The first document that would leave the sum further from the target than before.
    over = F.coalesce(F.sum("size").over(ahead), F.lit(0)) + F.col("size") / 2 > F.col("room")
    ends = inside.withColumn("over", over).groupBy("source").agg(F.min(F.when(F.col("over"), F.col("key"))).alias("stop"), F.max("key").alias("final"))
    plan = stored(plan.join(ends, F.col("of").eqNullSafe(F.col("source")), "left").drop("source"))

    row = F.struct(*[F.col(c) for c in keep])
    rows = docs.select(row.alias("row"), "source", size.alias("size"), key.alias("key"))
    joined = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    chosen = F.when(F.col("stop").isNotNull(), F.col("key") < F.col("stop")).otherwise(F.col("key") <= F.col("final"))
    copies = F.when(F.col("size") > 0, F.col("epochs") + F.coalesce(chosen, F.lit(False)).cast("int")).otherwise(0)
    return joined.select("row.*", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).cast("long").alias("taken"))
