"""Eligibility, member totals, axis features, class counts and station shares.

The four behaviour axes share one routine, driven by the ``Axis`` specs in ``stationseg.schemas``.

Data flow for the report:

1. ``member_visit_totals`` sums visits per member over **all** fact rows
   (partial aggregation before the shuffle on ``member_no``).
2. ``segment_rows`` keeps eligible rows, left-joins the totals and derives
   every axis feature plus a per-axis "scorable" test.
3. A scorer (rule flags here, model flags in ``stationseg.ml``) adds
   ``flag_<axis>`` columns, NULL where the row is not scorable.
4. ``station_class_counts`` counts class 0 and class 1 per station for all
   four axes in one two-level aggregation: first per (station, member),
   which spreads a hot station over many tasks and turns the regular axis's
   distinct-member count into a plain sum, then per station with map-side
   partial aggregation. No per-axis joins are needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseg import schemas
from stationseg.functions import finite, positive_share, safe_ratio
from stationseg.schemas import AXES, Axis

ROW_KEYS = ["reg_no", "member_no"]


def eligible_condition(
    min_visits: int = schemas.MIN_VISITS,
    min_litres: float = schemas.MIN_LITRES,
    max_litres: float = schemas.MAX_LITRES,
) -> Column:
    """Repeat visitor with a plausible volume; NULL (or NaN read as NULL) fails."""
    litres = F.col("avg_oil_amt")
    return (
        (F.col("app_cnt") >= F.lit(min_visits))
        & (litres >= F.lit(min_litres))
        & (litres <= F.lit(max_litres))
        & ~F.isnan(litres)
    )


def filter_eligible(facts: DataFrame, **bounds) -> DataFrame:
    """Fact rows of repeat visitors with 8-80 litres per visit, all columns kept."""
    return facts.where(eligible_condition(**bounds))


def member_visit_totals(facts: DataFrame) -> DataFrame:
    """Total visits per non-null member over all their rows, eligible or not."""
    return (
        facts.where(F.col("member_no").isNotNull())
        .groupBy("member_no")
        .agg(F.coalesce(F.sum("app_cnt"), F.lit(0)).cast("bigint").alias("total_app_cnt"))
    )


def join_member_totals(facts: DataFrame, eligible: DataFrame | None = None) -> DataFrame:
    """Eligible rows with their member's visit total (NULL when no member)."""
    rows = filter_eligible(facts) if eligible is None else eligible
    return rows.join(member_visit_totals(facts), "member_no", "left")


def axis_feature_columns(loyalty: str = "member") -> dict[str, Column]:
    """The derived features; ``loyalty`` picks the loyalty-ratio denominator.

    ``"member"`` divides the top-station visits by the member's total visits
    (the scoring form); ``"pair"`` divides by the row's own visits (an
    alternative training form, usually 1 or more).
    """
    if loyalty not in ("member", "pair"):
        raise ValueError("loyalty must be 'member' or 'pair'")
    den = "total_app_cnt" if loyalty == "member" else "app_cnt"
    return {
        "max_reg_use_rto": safe_ratio("max_reg_use_cnt", den),
        "commute_rto": safe_ratio("commute", "all_day"),
        "holy_rto": safe_ratio("weekend", F.col("weekend") + F.col("weekday")),
    }


def scorable(axis: Axis) -> Column:
    """True when every feature of ``axis`` is non-null and finite."""
    cond = F.lit(True)
    for f in axis.features:
        cond = cond & finite(f)
    return cond


FEATURE_INPUTS = [
    "reg_no",
    "member_no",
    "app_cnt",
    "use_reg_cnt",
    "max_reg_use_cnt",
    "commute",
    "all_day",
    "avg_app_amt",
    "avg_oil_amt",
    "oil_prc_diff",
    "avg_oil_prc",
    "weekday",
    "weekend",
]


def segment_rows(facts: DataFrame, loyalty: str = "member", **bounds) -> DataFrame:
    """Eligible rows with member totals, all axis features and ``ok_<axis>`` flags.

    One output row per eligible fact row, repeats kept, keys carried through.
    """
    eligible = filter_eligible(facts.select(*FEATURE_INPUTS), **bounds)
    rows = join_member_totals(facts.select("member_no", "app_cnt"), eligible)
    rows = rows.withColumns(axis_feature_columns(loyalty))
    return rows.withColumns({f"ok_{a.name}": scorable(a) for a in AXES})


def rule_class(axis: Axis) -> Column:
    """Stand-in scorer: class 1 when the axis's rule feature reaches its cut."""
    return (F.col(axis.rule_feature) >= F.lit(axis.rule_cut)).cast("int")


def rule_flags(rows: DataFrame) -> DataFrame:
    """Adds ``flag_<axis>``: the rule class on scorable rows, NULL elsewhere."""
    return rows.withColumns(
        {
            f"flag_{a.name}": F.when(F.col(f"ok_{a.name}"), rule_class(a)).otherwise(
                F.lit(None).cast("int")
            )
            for a in AXES
        }
    )


def station_class_counts(flagged: DataFrame, axes: Iterable[Axis] = AXES) -> DataFrame:
    """Per station: ``<axis>_n0`` and ``<axis>_n1`` for every axis.

    The regular axis counts distinct non-null members per class; the other
    axes count rows, repeats included. Stations with no scorable row on an
    axis get 0 and 0 there.
    """
    axes = list(axes)
    member = F.col("member_no").isNotNull()
    per_pair = []
    for a in axes:
        flag = F.col(f"flag_{a.name}")
        for k in (0, 1):
            if a.distinct_members:
                per_pair.append(F.max(F.when(member & (flag == k), F.lit(1))).alias(f"{a.name}{k}"))
            else:
                per_pair.append(F.count(F.when(flag == k, F.lit(1))).alias(f"{a.name}{k}"))
    pairs = flagged.groupBy("reg_no", "member_no").agg(*per_pair)
    return pairs.groupBy("reg_no").agg(
        *[
            F.coalesce(F.sum(f"{a.name}{k}"), F.lit(0)).cast("bigint").alias(f"{a.name}_n{k}")
            for a in axes
            for k in (0, 1)
        ]
    )


def class_count_rows(counts: DataFrame, axes: Iterable[Axis] = AXES) -> DataFrame:
    """Long form of the station counts: (axis, reg_no, result, n) for n > 0."""
    parts = [
        F.struct(F.lit(a.name).alias("axis"), F.lit(k).alias("result"), F.col(f"{a.name}_n{k}").alias("n"))
        for a in axes
        for k in (0, 1)
    ]
    return (
        counts.select("reg_no", F.explode(F.array(*parts)).alias("c"))
        .select("c.axis", "reg_no", "c.result", "c.n")
        .where(F.col("n") > 0)
    )


def pivot_rows(counts: DataFrame, axes: Iterable[Axis] = AXES) -> DataFrame:
    """(axis, reg_no, n0, n1) for every axis where the station has a counted row."""
    parts = [
        F.struct(
            F.lit(a.name).alias("axis"), F.col(f"{a.name}_n0").alias("n0"), F.col(f"{a.name}_n1").alias("n1")
        )
        for a in axes
    ]
    return (
        counts.select("reg_no", F.explode(F.array(*parts)).alias("c"))
        .select("c.axis", "reg_no", "c.n0", "c.n1")
        .where((F.col("n0") + F.col("n1")) > 0)
    )


def axis_share(counts: DataFrame, axis: Axis) -> DataFrame:
    """One axis's station table in report names, e.g. reg_no, regular_n, regular_y, regular_rto."""
    n0, n1 = F.col(f"{axis.name}_n0"), F.col(f"{axis.name}_n1")
    return counts.where((n0 + n1) > 0).select(
        "reg_no",
        n0.alias(axis.class_names[0]),
        n1.alias(axis.class_names[1]),
        positive_share(n0, n1).alias(axis.share),
    )


def segment_shares(counts: DataFrame, axes: Iterable[Axis] = AXES) -> DataFrame:
    """Stations scored on every axis, with each axis's share (the inner join of the four)."""
    axes = list(axes)
    cond = F.lit(True)
    for a in axes:
        cond = cond & ((F.col(f"{a.name}_n0") + F.col(f"{a.name}_n1")) > 0)
    return counts.where(cond).select(
        "reg_no",
        *[positive_share(f"{a.name}_n0", f"{a.name}_n1").alias(a.share) for a in axes],
    )
