"""Edge cases of the report: repeats, zero denominators, one-class stations, empty input, plan shape.

All rows are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
import math

from builders import facts, from_lines, stations
from pyspark.sql import functions as F

from stationseg.functions import district_code, nan_to_null, raw_ratio, replace_infinite, safe_ratio, threshold
from stationseg.operators import segments as seg
from stationseg.plans import profile as pf
from stationseg.schemas import STATION_PROFILE_NAMES

BASE = """
001,A,10,40,1000,0,6,10,5,5,10,1
001,B,10,20,1000,0,1,10,9,1,10,1
002,C,10,40,1000,0,6,10,5,5,10,1
002,D,12,30,1000,0,1,12,11,1,12,1
"""


def _counts(spark, rows):
    return seg.station_class_counts(pf.rule_flagged(facts(spark, rows))).orderBy("reg_no").collect()


def test_repeated_row_counts_once_for_regular_twice_elsewhere(spark):
    rows = from_lines(BASE)
    rows.append(dict(rows[0]))
    c = {r["reg_no"]: r for r in _counts(spark, rows)}
    # Member A's total doubles (20 visits), so its loyalty is 10/20 = 0.5: class 0, counted once.
    assert (c["001"]["regular_n0"], c["001"]["regular_n1"]) == (1, 1)
    assert c["001"]["commute_n1"] + c["001"]["commute_n0"] == 3


def test_zero_denominator_skips_only_that_axis(spark):
    rows = from_lines(BASE)
    rows[1].update(commute=0, all_day=0, weekday=0, weekend=0)
    c = {r["reg_no"]: r for r in _counts(spark, rows)}
    assert c["001"]["commute_n0"] + c["001"]["commute_n1"] == 1
    assert c["001"]["weekend_n0"] + c["001"]["weekend_n1"] == 1
    assert c["001"]["full_n0"] + c["001"]["full_n1"] == 2


def test_station_without_a_scorable_axis_is_left_out_of_medians_and_report(spark):
    rows = from_lines(BASE)
    for r in rows:
        if r["reg_no"] == "002":
            r.update(weekday=0, weekend=0)
    master = stations(spark, [("001", "1111111111"), ("002", "2222222222")])
    out = pf.station_profile(facts(spark, rows), master, "202612").collect()
    assert [r["reg_no"] for r in out] == ["001"]
    assert out[0]["regular_std_rto"] == out[0]["regular_rto"]


def test_repeated_master_row_repeats_output_but_not_medians(spark):
    f = facts(spark, from_lines(BASE))
    one = pf.station_profile(f, stations(spark, [("001", "1111111111"), ("002", "2222222222")]), "202612")
    two = pf.station_profile(
        f, stations(spark, [("001", "1111111111"), ("001", "1111111111"), ("002", "2222222222")]), "202612"
    )
    a, b = one.collect(), two.collect()
    assert len(b) == len(a) + 1
    assert {r["commute_std_rto"] for r in a} == {r["commute_std_rto"] for r in b}


def test_one_class_everywhere_gives_shares_of_zero(spark):
    rows = from_lines(BASE)
    for r in rows:
        r.update(commute=0)
    c = _counts(spark, rows)
    assert all(r["commute_n1"] == 0 and r["commute_n0"] > 0 for r in c)


def test_no_eligible_rows_gives_empty_report_with_full_schema(spark):
    rows = from_lines(BASE)
    for r in rows:
        r.update(app_cnt=3)
    out = pf.station_profile(facts(spark, rows), stations(spark, [("001", "1")]), "202612")
    assert out.columns == STATION_PROFILE_NAMES
    assert out.count() == 0


def test_nan_litres_fail_eligibility_and_nan_measures_are_skipped(spark):
    rows = from_lines(BASE)
    df = facts(spark, rows).withColumn(
        "avg_oil_amt", F.when(F.col("member_no") == "B", F.lit(float("nan"))).otherwise(F.col("avg_oil_amt"))
    ).withColumn("avg_oil_amt", nan_to_null("avg_oil_amt"))
    assert seg.filter_eligible(df).where(F.col("member_no") == "B").count() == 0


def test_column_functions(spark):
    df = spark.createDataFrame(
        [(1, 0, 0.9, "1111012345"), (0, 0, 0.95, "411"), (None, 2, None, None), (-3, 0, 0.5, " 12345")],
        "n long, d long, p double, h string",
    )
    r = df.select(
        raw_ratio("n", "d").alias("raw"),
        replace_infinite(raw_ratio("n", "d")).alias("clean"),
        safe_ratio("n", "d").alias("safe"),
        threshold("p", 0.9, True).alias("score"),
        threshold("p", 0.9, False).alias("eval"),
        district_code("h").alias("g"),
    ).collect()
    assert r[0]["raw"] == math.inf and r[0]["clean"] == 0.0 and r[0]["safe"] is None
    assert math.isnan(r[1]["raw"]) and math.isnan(r[1]["clean"])
    assert r[2]["raw"] is None and r[2]["clean"] is None and r[2]["score"] is None
    assert r[3]["raw"] == -math.inf and r[3]["clean"] == 0.0
    assert (r[0]["score"], r[0]["eval"]) == (1, 0)
    assert (r[1]["score"], r[1]["eval"]) == (1, 1)
    assert [x["g"] for x in r] == ["11110", "411", None, " 1234"]


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_plan_has_no_python_and_prunes_the_scan(spark, sf0001):
    from stationseg.sources.tables import Tables

    t = Tables(spark, sf0001)
    counts = seg.station_class_counts(pf.rule_flagged(t.member_station()))
    plan = _plan(counts)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(app_cnt), GreaterThanOrEqual(app_cnt,6)]" in plan
    scans = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")]
    assert scans and all("gungu_avg_prc" not in ln and ",app_amt:" not in ln and "<app_amt:" not in ln for ln in scans)


def test_utc_calendar_parts_ignore_the_session_time_zone(spark):
    import datetime as dt

    from stationseg.streaming.feed import utc_date, utc_hour, utc_weekend

    # 2027-01-09 is a Saturday; 23:30 UTC is already Sunday in Seoul.
    df = spark.createDataFrame([(dt.datetime(2027, 1, 9, 23, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2027, 1, 11, 7, 5, tzinfo=dt.timezone.utc),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        rows = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h"), utc_weekend("ts").alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(str(r["d"]), r["h"], r["w"]) for r in rows] == [("2027-01-09", 23, True), ("2027-01-11", 7, False)]


def test_sales_rank_over_buckets_matches_a_plain_rank(spark):
    import pandas as pd

    from stationseg.plans.analytics import station_rank_in_district

    # Made-up report rows: one large district with many ties and two small ones.
    rows = [(f"{i:010d}", "11110", int((i * 7919) % 97) * 1000) for i in range(400)]
    rows += [("0000009001", "22220", 5), ("0000009002", "22220", 5), ("0000009003", "33330", 1)]
    prof = spark.createDataFrame(rows, "reg_no string, gungu_cd string, app_amt bigint")
    got = station_rank_in_district(prof, buckets=8).toPandas().sort_values("reg_no").reset_index(drop=True)
    want = pd.DataFrame(rows, columns=["reg_no", "gungu_cd", "app_amt"]).sort_values("reg_no").reset_index(drop=True)
    want["sales_rank"] = want.groupby("gungu_cd")["app_amt"].rank(method="min", ascending=False).astype(int)
    want["n_in_district"] = want.groupby("gungu_cd")["reg_no"].transform("count")
    assert got["sales_rank"].tolist() == want["sales_rank"].tolist()
    assert got["n_in_district"].tolist() == want["n_in_district"].tolist()


def test_no_query_with_expected_sql_runs_python_per_row(spark, sf0001):
    from stationseg import catalog
    from stationseg.sql import available

    for name in available():
        plan = _plan(getattr(catalog, name)(spark, sf0001))
        for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert op not in plan, (name, op)
