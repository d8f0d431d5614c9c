"""Approximate aggregates with stated error bounds, for very large inputs.

All use mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-
Khanna summaries for quantiles): each task keeps a bounded sketch per
group and sketches merge after the shuffle, so memory does not grow with
the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 2% keeps the
# 10% error bound more than four standard deviations away.
DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 10000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_members(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per station: exact row count and approximate distinct non-null members."""
    return facts.groupBy("reg_no").agg(
        F.count("*").alias("exact_rows"),
        F.approx_count_distinct("member_no", rsd).cast("bigint").alias("approx_members"),
    )


def approx_quantiles(
    long: DataFrame, keys: list[str], value: str = "value", qs: list[float] = DECILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group of ``keys``: one row per q with a data value near rank q x n."""
    g = long.groupBy(*keys).agg(F.percentile_approx(value, qs, accuracy).alias("vals"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("vals").alias("v"))
    return g.select(*keys, F.explode(pairs).alias("p")).select(*keys, F.col("p.q").alias("q"), F.col("p.v").alias(value))
