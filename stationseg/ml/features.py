"""Feature frames for the segment models: assembly, hold-out split and min-max scaling.

All axes are assembled in one pass over the eligible rows (one ``explode``
of four tagged feature arrays), so the fact table is scanned and joined to
the member totals once, not once per axis.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseg.operators import segments as seg
from stationseg.schemas import AXES, Axis

# Hold-out rule: md5 of "<seed>:<reg_no>:<member_no>"; a row is a test row
# when the first four hex digits sort below this bound (about 30% of rows).
TEST_BOUND = "4ccd"
SPLIT_SEED = 1


def is_test(seed: int = SPLIT_SEED, bound: str = TEST_BOUND) -> Column:
    """Seeded hold-out flag from the row keys; stable under any partitioning.

    A NULL member_no and its separator are left out of the hashed text.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.col("reg_no"), F.col("member_no"))
    return F.substring(F.md5(text), 1, 4) < F.lit(bound)


def train_test_split(facts: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Every eligible row's keys and hold-out flag."""
    return seg.filter_eligible(facts).select("reg_no", "member_no", is_test(seed).alias("is_test"))


def feature_array(axis: Axis) -> Column:
    """The axis's features as an array of doubles, in model order."""
    return F.array(*[F.col(f).cast("double") for f in axis.features])


def assemble_features(rows: DataFrame, axes: tuple[Axis, ...] = AXES) -> DataFrame:
    """(axis, reg_no, member_no, features) for each axis a row can be scored on.

    ``rows`` is ``segment_rows`` output. Feature order is the model order.
    """
    tagged = [
        F.struct(
            F.lit(a.name).alias("axis"),
            F.col(f"ok_{a.name}").alias("ok"),
            feature_array(a).alias("features"),
        )
        for a in axes
    ]
    return (
        rows.select("reg_no", "member_no", F.explode(F.array(*tagged)).alias("t"))
        .where(F.col("t.ok"))
        .select(F.col("t.axis").alias("axis"), "reg_no", "member_no", F.col("t.features").alias("features"))
    )


def feature_ranges(assembled: DataFrame, width: int = 4) -> DataFrame:
    """Per axis: arrays of the per-position minimum and maximum (one row per axis)."""
    return assembled.groupBy("axis").agg(
        F.array(*[F.min(F.get("features", i)) for i in range(width)]).alias("lo"),
        F.array(*[F.max(F.get("features", i)) for i in range(width)]).alias("hi"),
    )


def scale_expr(features: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min) per position, 0 where the position is constant."""
    return F.transform(
        features,
        lambda x, i: F.when(F.get(hi, i) == F.get(lo, i), F.lit(0.0)).otherwise(
            (x - F.get(lo, i)) / (F.get(hi, i) - F.get(lo, i))
        ),
    )


def minmax_scale(assembled: DataFrame) -> DataFrame:
    """Each axis's features scaled by that axis's own minimum and maximum.

    The ranges table has one row per axis (at most four), so joining it is
    a broadcast of a proven-small side.
    """
    ranges = feature_ranges(assembled)
    return assembled.join(F.broadcast(ranges), "axis").select(
        "axis", "reg_no", "member_no", "features", scale_expr(F.col("features"), F.col("lo"), F.col("hi")).alias("scaled")
    )
