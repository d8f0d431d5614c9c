"""The (station, member) fact table, built from raw card approvals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseg.schemas import MEMBER_STATION_NAMES
from stationseg.session import cut_lineage
from stationseg.streaming.feed import approvals_with_status, utc_hour, utc_weekend

COMMUTING_HOURS = [7, 8, 18, 19]  # UTC


def unusable_approval():
    """An approval without an amount or without litres."""
    return F.col("amount").isNull() | ~F.coalesce(F.col("litres") > 0, F.lit(False))


def latest_districts(master: DataFrame) -> DataFrame:
    """Stations whose latest master row has an area code, with their district."""
    latest = master.groupBy(F.col("dbr_reg_no").alias("reg_no")).agg(F.max_by("h_code", "upd_dttm").alias("h_code"))
    return latest.where(F.col("h_code").isNotNull()).select("reg_no", F.substring("h_code", 1, 5).alias("gungu_cd"))


def district_prices(pairs: DataFrame, master: DataFrame) -> DataFrame:
    """Per station with a district, the district's price per litre over all of ``pairs``.

    The district comes from the station's latest master row.
    """
    districts = latest_districts(master)
    sales = pairs.groupBy("reg_no").agg(F.sum("app_amt").alias("amt"), F.sum("oil_amt").alias("litres")).join(districts, "reg_no")
    prices = sales.groupBy("gungu_cd").agg((F.sum("amt") / F.sum("litres")).alias("gungu_avg_prc"))
    return districts.join(prices, "gungu_cd").select("reg_no", "gungu_avg_prc")


def member_station_facts(txn: DataFrame, master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The 16-column fact table, and the approvals set aside as unusable.

    Each transaction counts once and cancelled approvals do not count. Visits are
    reduced per (station, member) before the shuffle, so a hot station stays spread.
    """
    needed = ["txn_id", "member_no", "reg_no", "txn_ts", "recv_ts", "apprv_cd", "orig_txn_id", "litres", "amount"]
    approvals = cut_lineage(approvals_with_status(txn.select(*needed)))
    kept = approvals.where(~F.col("cancelled") & F.col("member_no").isNotNull() & ~unusable_approval())
    weekend = utc_weekend("txn_ts")
    pairs = cut_lineage(kept.groupBy("reg_no", "member_no").agg(
        F.count("*").alias("app_cnt"), F.sum("amount").alias("app_amt"), F.sum("litres").alias("oil_amt"),
        F.count_if(utc_hour("txn_ts").isin(COMMUTING_HOURS)).alias("commute"),
        F.count_if(weekend).alias("weekend"), F.count_if(~weekend).alias("weekday")))
    members = pairs.groupBy("member_no").agg(F.count("*").alias("use_reg_cnt"), F.max("app_cnt").alias("max_reg_use_cnt"))
    price = F.col("app_amt") / F.col("oil_amt")
    facts = pairs.join(members, "member_no").join(district_prices(pairs, master), "reg_no", "left").withColumns({
        "all_day": F.col("app_cnt"),
        "avg_app_amt": F.col("app_amt") / F.col("app_cnt"),
        "avg_oil_amt": F.col("oil_amt") / F.col("app_cnt"),
        "avg_oil_prc": price,
        "oil_prc_diff": price - F.col("gungu_avg_prc"),
    })
    return facts.select(*MEMBER_STATION_NAMES), approvals.where(unusable_approval()).drop("cancelled")
