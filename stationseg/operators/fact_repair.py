"""Repair of the (station, member) fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseg.schemas import MEMBER_STATION_NAMES
from stationseg.session import cut_lineage


def full_reg_no(reg_no: str = "reg_no") -> Column:
    """A registration number of up to nine digits with its leading zeros back; others as they are."""
    return F.when(F.col(reg_no).rlike(r"^[0-9]{1,9}\z"), F.lpad(reg_no, 10, "0")).otherwise(F.col(reg_no))


def repair_member_station(facts: DataFrame) -> DataFrame:
    """One row for each station and known member, with up-to-date member columns.

    Of several rows of a pair, those with the most visits count, and each column takes its
    largest value among them. ``use_reg_cnt`` and ``max_reg_use_cnt`` are then counted anew.
    Rows without a member stay as they are but for their station number. Repeated rows are
    reduced before each shuffle, so a pair may have any number of them.
    """
    rows = facts.withColumn("reg_no", full_reg_no())
    key = ["reg_no", "member_no", "app_cnt"]
    others = [c for c in MEMBER_STATION_NAMES if c not in (*key, "use_reg_cnt", "max_reg_use_cnt")]
    merged = rows.where(F.col("member_no").isNotNull()).groupBy(*key).agg(*[F.max(c).alias(c) for c in others])
    latest = merged.groupBy("reg_no", "member_no").agg(F.max(F.struct("app_cnt", *others)).alias("r")).select("reg_no", "member_no", "r.*")
    pairs = cut_lineage(latest)
    members = pairs.groupBy("member_no").agg(F.count("*").alias("use_reg_cnt"), F.max("app_cnt").alias("max_reg_use_cnt"))
    unknown = rows.where(F.col("member_no").isNull())
    return pairs.join(members, "member_no").select(*MEMBER_STATION_NAMES).unionByName(unknown.select(*MEMBER_STATION_NAMES))
