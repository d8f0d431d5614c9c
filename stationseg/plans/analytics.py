"""Analyses built on the station report and the fact table.

Member- and station-level questions are answered with aggregations that
combine map-side first (partial aggregation), so a hot station or member
is reduced inside each task before any shuffle. Joins run between
pre-aggregated tables, never between the raw fact table and another
large table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationseg.functions import district_code, safe_ratio
from stationseg.schemas import AXES


def member_segment_flags(flagged: DataFrame) -> DataFrame:
    """Per member: eligible rows, and whether any row is in each segment (NULL if never scored)."""
    return (
        flagged.where(F.col("member_no").isNotNull())
        .groupBy("member_no")
        .agg(
            F.count("*").alias("n_eligible"),
            *[F.max(f"flag_{a.name}").cast("int").alias(f"is_{a.name}") for a in AXES],
        )
    )


def segment_combinations(flagged: DataFrame) -> DataFrame:
    """Rows, distinct members and distinct stations per combination of the four classes."""
    cond = F.lit(True)
    for a in AXES:
        cond = cond & F.col(f"flag_{a.name}").isNotNull()
    return (
        flagged.where(cond)
        .groupBy(*[F.col(f"flag_{a.name}").alias(a.name) for a in AXES])
        .agg(
            F.count("*").alias("n_rows"),
            F.countDistinct("member_no").alias("n_members"),
            F.countDistinct("reg_no").alias("n_stations"),
        )
    )


def report_stations(profile: DataFrame) -> DataFrame:
    """One row per distinct (reg_no, gungu_cd) of the report."""
    return profile.dropDuplicates(["reg_no", "gungu_cd"])


def district_segment_profile(profile: DataFrame) -> DataFrame:
    """Per district: station count, mean shares and total sales."""
    return (
        report_stations(profile)
        .groupBy("gungu_cd")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("regular_rto").alias("mean_regular_rto"),
            F.avg("commute_rto").alias("mean_commute_rto"),
            F.avg("full_rto").alias("mean_full_rto"),
            F.avg("week_end_rto").alias("mean_week_end_rto"),
            F.sum("app_amt").cast("bigint").alias("app_amt"),
        )
    )


def area_rollup(profile: DataFrame, area_codes: DataFrame) -> DataFrame:
    """District, province and national totals with area names, in one ROLLUP."""
    districts = area_codes.select(
        F.col("h_code").alias("area_h_code"), "sido_nm", "gungu_nm"
    )
    rows = report_stations(profile).select("reg_no", "gungu_cd", "app_amt", "regular_rto")
    joined = rows.join(
        districts, F.concat(F.col("gungu_cd"), F.lit("00000")) == F.col("area_h_code"), "inner"
    ).withColumn("sido_cd", F.substring("gungu_cd", 1, 2))
    g = (
        joined.rollup("sido_cd", "gungu_cd")
        .agg(
            F.grouping_id().alias("gid"),
            F.max("sido_nm").alias("sido_nm"),
            F.max("gungu_nm").alias("gungu_nm"),
            F.count("*").alias("n_stations"),
            F.sum("app_amt").cast("bigint").alias("app_amt"),
            F.avg("regular_rto").alias("avg_regular_rto"),
        )
    )
    level = F.when(F.col("gid") == 0, "gungu").when(F.col("gid") == 1, "sido").otherwise("all")
    return g.select(
        level.alias("level"),
        "sido_cd",
        "gungu_cd",
        F.when(F.col("gid") <= 1, F.col("sido_nm")).alias("sido_nm"),
        F.when(F.col("gid") == 0, F.col("gungu_nm")).alias("gungu_nm"),
        "n_stations",
        "app_amt",
        "avg_regular_rto",
    )


def top_regular_stations_by_district(profile: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` stations with the highest regular share per district.

    ``row_number() <= k`` lets Spark limit each district inside every task
    before the shuffle, so no task sorts a whole large district.
    """
    rows = report_stations(profile).where(F.col("gungu_cd").isNotNull())
    w = Window.partitionBy("gungu_cd").orderBy(
        F.col("regular_rto").desc(), F.col("app_amt").desc(), F.col("reg_no").asc()
    )
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("gungu_cd", "rank", "reg_no", "regular_rto", "app_amt")
    )


def station_rank_in_district(profile: DataFrame, buckets: int = 16) -> DataFrame:
    """Sales rank (ties share a rank, gaps follow) and station count per district.

    A large district is not ranked in one task: its stations are cut into
    ``buckets`` ranges of ``app_amt`` by a per-district quantile sketch.
    The bucket of an amount is the number of boundaries below it, which
    never decreases as the amount grows, so every station in a higher
    bucket sells strictly more. A station's rank is therefore the number of
    stations in higher buckets plus its rank inside its own bucket, and each
    window only holds one bucket of one district.
    """
    rows = report_stations(profile).where(F.col("gungu_cd").isNotNull()).select("reg_no", "gungu_cd", "app_amt")
    qs = [i / buckets for i in range(1, buckets)]
    bounds = rows.groupBy("gungu_cd").agg(
        F.count("*").alias("n_in_district"),
        F.percentile_approx("app_amt", qs, 10000).alias("bounds"),
    )
    placed = rows.join(bounds, "gungu_cd").withColumn(
        "bucket", F.size(F.filter("bounds", lambda b: b < F.col("app_amt")))
    )
    per_bucket = placed.groupBy("gungu_cd", "bucket").agg(F.count("*").alias("in_bucket"))
    higher = Window.partitionBy("gungu_cd").orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.withColumn("above", F.coalesce(F.sum("in_bucket").over(higher), F.lit(0)))
    within = Window.partitionBy("gungu_cd", "bucket").orderBy(F.col("app_amt").desc())
    ranked = placed.join(offsets.select("gungu_cd", "bucket", "above"), ["gungu_cd", "bucket"]).withColumn(
        "sales_rank", (F.rank().over(within) + F.col("above")).cast("int")
    )
    return ranked.select("reg_no", "gungu_cd", "app_amt", "sales_rank", F.col("n_in_district").cast("bigint"))


def member_main_station(facts: DataFrame) -> DataFrame:
    """Each member's most-used station (ties: smallest reg_no) and its share of their visits."""
    best = F.min(F.struct((-F.col("app_cnt")).alias("neg"), F.col("reg_no").alias("reg")))
    g = (
        facts.where(F.col("member_no").isNotNull())
        .groupBy("member_no")
        .agg(best.alias("best"), F.coalesce(F.sum("app_cnt"), F.lit(0)).cast("bigint").alias("total_app_cnt"))
    )
    return g.select(
        "member_no",
        F.col("best.reg").alias("main_reg_no"),
        (-F.col("best.neg")).cast("bigint").alias("main_app_cnt"),
        "total_app_cnt",
        safe_ratio(-F.col("best.neg"), "total_app_cnt").alias("main_share"),
    )


def station_benchmark_gap(profile: DataFrame) -> DataFrame:
    """Each report row's share minus the all-station median, per axis, and how many are above."""
    pairs = [
        ("gap_regular", "regular_rto", "regular_std_rto"),
        ("gap_commute", "commute_rto", "commute_std_rto"),
        ("gap_full", "full_rto", "full_std_rto"),
        ("gap_weekend", "week_end_rto", "weekend_std_rto"),
    ]
    gaps = {name: F.col(v) - F.col(m) for name, v, m in pairs}
    above = sum((F.coalesce((F.col(n) > 0).cast("int"), F.lit(0)) for n, _, _ in pairs), F.lit(0))
    return profile.withColumns(gaps).select(
        "reg_no", "gungu_cd", *[n for n, _, _ in pairs], above.cast("int").alias("n_above")
    )


def district_price_recompute(facts: DataFrame, master: DataFrame) -> DataFrame:
    """Per district: fact rows, price per litre from the facts, and the mean stored district price.

    The facts are reduced per station first; only station-level rows meet
    the master's (station, district) pairs.
    """
    per_station = facts.groupBy("reg_no").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.when(F.col("oil_amt") > 0, F.col("app_amt"))).alias("amt"),
        F.sum(F.when(F.col("oil_amt") > 0, F.col("oil_amt"))).alias("litres"),
        F.sum("gungu_avg_prc").alias("prc_sum"),
        F.count("gungu_avg_prc").alias("prc_n"),
    )
    districts = (
        master.where(F.col("h_code").isNotNull())
        .select(F.col("dbr_reg_no").alias("reg_no"), district_code("h_code").alias("gungu_cd"))
        .distinct()
    )
    g = per_station.join(districts, "reg_no").groupBy("gungu_cd").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("amt").alias("amt"),
        F.sum("litres").alias("litres"),
        F.sum("prc_sum").alias("prc_sum"),
        F.sum("prc_n").alias("prc_n"),
    )
    return g.select(
        "gungu_cd",
        "n_rows",
        safe_ratio("amt", "litres").alias("calc_price"),
        safe_ratio("prc_sum", "prc_n").alias("stored_price"),
    )


def use_reg_cnt_histogram(facts: DataFrame) -> DataFrame:
    """Members by the number of distinct stations among their rows."""
    per_member = (
        facts.where(F.col("member_no").isNotNull())
        .select("member_no", "reg_no")
        .distinct()
        .groupBy("member_no")
        .agg(F.count("*").cast("bigint").alias("k"))
    )
    return per_member.groupBy("k").agg(F.count("*").alias("n_members"))


def eligibility_funnel(facts: DataFrame) -> DataFrame:
    """Per station: all rows, and the eligible rows and the three reasons for the others."""
    cnt, lit = F.col("app_cnt"), F.col("avg_oil_amt")
    known = cnt.isNotNull() & lit.isNotNull() & ~F.isnan(lit)
    return facts.groupBy("reg_no").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(known & (cnt < 6), 1)).alias("n_few_visits"),
        F.count(F.when(known & (cnt >= 6) & (lit < 8), 1)).alias("n_low_litres"),
        F.count(F.when(known & (cnt >= 6) & (lit > 80), 1)).alias("n_high_litres"),
        F.count(F.when(known & (cnt >= 6) & (lit >= 8) & (lit <= 80), 1)).alias("n_eligible"),
    )


def check_member_derived(facts: DataFrame) -> DataFrame:
    """Members whose stored station count or top-station visits disagree with their rows.

    Stored values are first counted per (member, stored values), which is
    one or two rows per member, so the join is between member-level tables.
    """
    members = facts.where(F.col("member_no").isNotNull())
    calc = members.groupBy("member_no").agg(
        F.countDistinct("reg_no").cast("bigint").alias("calc_use_reg_cnt"),
        F.max("app_cnt").cast("bigint").alias("calc_max_reg_use_cnt"),
    )
    stored = members.groupBy("member_no", "use_reg_cnt", "max_reg_use_cnt").agg(F.count("*").alias("c"))
    j = stored.join(calc, "member_no")
    bad = (
        F.col("use_reg_cnt").isNull()
        | F.col("max_reg_use_cnt").isNull()
        | (F.col("use_reg_cnt") != F.col("calc_use_reg_cnt"))
        | (F.col("max_reg_use_cnt") != F.col("calc_max_reg_use_cnt"))
    )
    return (
        j.groupBy("member_no", "calc_use_reg_cnt", "calc_max_reg_use_cnt")
        .agg(F.coalesce(F.sum(F.when(bad, F.col("c"))), F.lit(0)).cast("bigint").alias("n_mismatch"))
        .where(F.col("n_mismatch") > 0)
    )


def latest_brand(master: DataFrame) -> DataFrame:
    """Each station's brand from its latest master row (ties: the larger brand code)."""
    latest = F.max(F.struct(F.col("upd_dttm"), F.col("brand_cd")))
    return master.groupBy(F.col("dbr_reg_no").alias("reg_no")).agg(latest.alias("m")).select(
        "reg_no", F.col("m.brand_cd").alias("brand_cd")
    )


def brand_segment_profile(profile: DataFrame, master: DataFrame) -> DataFrame:
    """Per brand (NULL brands together): reported stations, mean segment shares, total sales.

    Each station counts once, under the brand of its latest master row,
    even when the report lists it under two districts.
    """
    stations = profile.select(
        "reg_no", "regular_rto", "commute_rto", "full_rto", "week_end_rto", "app_amt"
    ).dropDuplicates(["reg_no"])
    return (
        stations.join(latest_brand(master), "reg_no")
        .groupBy("brand_cd")
        .agg(
            F.count("*").alias("n_stations"),
            F.avg("regular_rto").alias("mean_regular_rto"),
            F.avg("commute_rto").alias("mean_commute_rto"),
            F.avg("full_rto").alias("mean_full_rto"),
            F.avg("week_end_rto").alias("mean_week_end_rto"),
            F.sum("app_amt").cast("bigint").alias("app_amt"),
        )
    )
