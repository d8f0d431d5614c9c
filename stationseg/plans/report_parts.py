"""The report's intermediate tables, each a query of its own.

These expose the steps of ``station_profile`` one by one (ratios, flags,
class counts, shares, medians, joins), so each can be inspected, tested
and reused by later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseg.functions import district_code, raw_ratio, replace_infinite, threshold
from stationseg.operators import segments as seg
from stationseg.operators import stations as st
from stationseg.plans import profile
from stationseg.schemas import AXES, AXIS_BY_NAME, PROBABILITY_CUT


def eligible_with_totals(facts: DataFrame) -> DataFrame:
    """Eligible rows with the columns the loyalty ratio needs and the member total."""
    return seg.join_member_totals(facts).select(
        "reg_no", "member_no", "use_reg_cnt", "app_cnt", "max_reg_use_cnt", "total_app_cnt"
    )


def loyalty_ratio_member(facts: DataFrame) -> DataFrame:
    """Eligible rows with the loyalty ratio over the member's total visits."""
    rows = seg.segment_rows(facts)
    return rows.select("reg_no", "member_no", "max_reg_use_cnt", "total_app_cnt", "max_reg_use_rto")


def loyalty_ratio_pair(facts: DataFrame) -> DataFrame:
    """Eligible rows with the loyalty ratio over the pair's own visits."""
    rows = seg.segment_rows(facts, loyalty="pair")
    return rows.select("reg_no", "member_no", "max_reg_use_cnt", "app_cnt", "max_reg_use_rto")


def commute_ratio(facts: DataFrame) -> DataFrame:
    """Eligible rows with their commuting-hours share of visits."""
    rows = seg.filter_eligible(facts)
    return rows.select(
        "reg_no", "member_no", "commute", "all_day", seg.axis_feature_columns()["commute_rto"].alias("commute_rto")
    )


def weekend_ratio(facts: DataFrame) -> DataFrame:
    """Eligible rows with their weekend share of visits."""
    rows = seg.filter_eligible(facts)
    return rows.select(
        "reg_no", "member_no", "weekday", "weekend", seg.axis_feature_columns()["holy_rto"].alias("holy_rto")
    )


def threshold_probability(facts: DataFrame, cut: float = PROBABILITY_CUT) -> DataFrame:
    """Scoring (inclusive) and evaluation (strict) flags of the weekend ratio used as a probability."""
    rows = weekend_ratio(facts).where(F.col("holy_rto").isNotNull())
    return rows.select(
        "reg_no",
        "member_no",
        "holy_rto",
        threshold("holy_rto", cut, inclusive=True).alias("flag_score"),
        threshold("holy_rto", cut, inclusive=False).alias("flag_eval"),
    )


def district_codes(master: DataFrame) -> DataFrame:
    """Master rows with their five-character district code."""
    return master.select("dbr_reg_no", "h_code", district_code("h_code").alias("gungu_cd"))


def attach_predictions(flagged: DataFrame) -> DataFrame:
    """The keys and four segment flags of each flagged row."""
    return flagged.select("reg_no", "member_no", *[f"flag_{a.name}" for a in AXES])


def distinct_members_by_class(counts: DataFrame) -> DataFrame:
    """(reg_no, result, n) of the regular axis, from the station counts."""
    rows = seg.class_count_rows(counts, [AXIS_BY_NAME["regular"]])
    return rows.select("reg_no", "result", "n")


def count_by_class(counts: DataFrame) -> DataFrame:
    """(axis, reg_no, result, n) of the row-counted axes, from the station counts."""
    axes = [AXIS_BY_NAME[n] for n in ("commute", "full", "weekend")]
    return seg.class_count_rows(counts, axes)


def positive_share(counts: DataFrame) -> DataFrame:
    """(axis, reg_no, n0, n1, share) for every axis a station has counted rows on."""
    rows = seg.pivot_rows(counts)
    return rows.withColumn("share", F.col("n1").cast("double") / (F.col("n0") + F.col("n1")))


def replace_infinite_ratios(facts: DataFrame) -> DataFrame:
    """IEEE ratios of the commute and weekend features with infinities set to 0."""
    rows = seg.filter_eligible(facts)
    return rows.select(
        "reg_no",
        "member_no",
        replace_infinite(raw_ratio("commute", "all_day")).alias("commute_clean"),
        replace_infinite(raw_ratio("weekend", F.col("weekend") + F.col("weekday"))).alias("holy_clean"),
    )


def median_benchmarks(spark, counts: DataFrame) -> DataFrame:
    """The exact all-station medians of the four shares as a one-row frame."""
    return profile.benchmark_frame(spark, profile.benchmarks(seg.segment_shares(counts)))


def join_station_master(counts: DataFrame, stations: DataFrame) -> DataFrame:
    """Shares of stations scored on all axes, with each matching master row's district."""
    coded = st.join_station_master(seg.segment_shares(counts), stations)
    return coded.select("reg_no", "gungu_cd", "regular_rto", "commute_rto", "full_rto", "week_end_rto")


def join_station_sales(counts: DataFrame, stations: DataFrame, facts: DataFrame) -> DataFrame:
    """District-coded shares with the station sales figures."""
    coded = join_station_master(counts, stations)
    return st.join_station_sales(coded, st.station_sales(facts))


def rule_probabilities(rows: DataFrame) -> DataFrame:
    """Per axis and scorable row: the rule class as ``actual`` and a stand-in probability ``p``.

    The probability is the axis ratio (loyalty, commute or weekend share), or
    litres per visit over 80 on the full-tank axis.
    """
    prob = {
        "regular": F.col("max_reg_use_rto"),
        "commute": F.col("commute_rto"),
        "full": F.col("avg_oil_amt") / F.lit(80.0),
        "weekend": F.col("holy_rto"),
    }
    tagged = [
        F.struct(
            F.lit(a.name).alias("axis"),
            F.col(f"ok_{a.name}").alias("ok"),
            seg.rule_class(a).alias("actual"),
            prob[a.name].alias("p"),
        )
        for a in AXES
    ]
    return (
        rows.select("reg_no", "member_no", F.explode(F.array(*tagged)).alias("t"))
        .where(F.col("t.ok"))
        .select(F.col("t.axis").alias("axis"), "reg_no", "member_no", "t.actual", "t.p")
    )


def compare_scores(scored: DataFrame) -> DataFrame:
    """Per axis: rows scored, and rows whose ``ref_p_<axis>`` and ``p_<axis>`` differ."""
    parts = [
        F.struct(
            F.lit(a.name).alias("axis"),
            F.col(f"ok_{a.name}").alias("ok"),
            (~F.col(f"ref_p_{a.name}").eqNullSafe(F.col(f"p_{a.name}"))).alias("differ"),
        )
        for a in AXES
    ]
    long = scored.select(F.explode(F.array(*parts)).alias("t")).where(F.col("t.ok"))
    return long.groupBy(F.col("t.axis").alias("axis")).agg(
        F.count("*").alias("n_scored"), F.count(F.when(F.col("t.differ"), 1)).alias("n_differ")
    )
