"""Month-to-month changes on small hand-worked rows, and their laws on the tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from stationseg import catalog

FLAGS = "member_no string, is_regular int, is_commute int, is_full int, is_weekend int"


def test_trend_over_stored_history(spark, sf0001):
    trend = catalog.station_segment_trend(spark, sf0001)
    assert trend.count() == trend.select("reg_no", "md_yearmonth", "axis").distinct().count()
    latest = {r.reg_no: r.regular_rto for r in catalog.station_profile(spark, sf0001).collect()}
    assert {r.reg_no: r.share for r in trend.where((F.col("md_yearmonth") == "202612") & (F.col("axis") == "regular")).collect()} == latest


def test_transitions_swap_with_the_months(spark, sf0001):
    got = catalog.member_segment_transitions(spark, sf0001)
    assert got.where((F.coalesce("flag_before", F.lit(0)) + F.coalesce("flag_after", F.lit(0))) != 1).count() == 0 < got.count()
