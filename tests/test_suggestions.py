"""Suggested stations on hand-worked rows, and their worth on the tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationseg import catalog

FACTS = "member_no string, reg_no string"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_suggestions_are_new_and_complete(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = catalog.recommend_new_stations(spark, data).cache()
    for month, table in (("202611", "member_station_prev"), ("202612", "member_station")):
        facts = spark.read.parquet(f"{data}/{table}.parquet").select("member_no", "reg_no").distinct()
        rows = got.where(F.col("md_yearmonth") == month)
        assert rows.join(facts, ["member_no", "reg_no"]).count() == 0
        stations = facts.select("reg_no").distinct().count()
        want = facts.where("member_no IS NOT NULL").groupBy("member_no").agg(F.least(F.lit(5), stations - F.count("*")).alias("n")).where("n > 0")
        found = rows.groupBy("member_no").agg(F.count_distinct("reg_no").alias("n"), F.max("rank").alias("last"))
        assert want.exceptAll(found.where("n = last").select("member_no", "n")).count() == 0 and want.count() == found.count()


def test_suggestions_beat_the_most_used_stations(spark, sf001):
    before, after = (spark.read.parquet(f"{sf001}/{t}.parquet").where("member_no IS NOT NULL").select("member_no", "reg_no").distinct() for t in ("member_station_prev", "member_station"))
    started = catalog.recommend_new_stations(spark, sf001).where("started = 1").count()
    popular = before.groupBy("reg_no").count().orderBy(F.desc("count"), "reg_no").limit(40)
    offered = before.select("member_no").distinct().crossJoin(popular).join(before, ["member_no", "reg_no"], "anti")
    first = offered.withColumn("place", F.row_number().over(Window.partitionBy("member_no").orderBy(F.desc("count"), "reg_no"))).where("place <= 5")
    assert started >= 1.5 * first.join(after, ["member_no", "reg_no"]).count() > 0
