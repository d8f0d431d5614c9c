"""Pump prices of stations beside those of their district."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationseg.operators.fact_build import latest_districts
from stationseg.session import cut_lineage
from stationseg.streaming.feed import PRODUCTS, approvals_with_status, product_code, utc_date


def daily_prices(txn: DataFrame) -> DataFrame:
    """Per station, product and UTC day with a payment, the price of the day's last one."""
    needed = ["txn_id", "reg_no", "txn_ts", "recv_ts", "apprv_cd", "orig_txn_id", "product_cd", "unit_price"]
    paid = approvals_with_status(txn.select(*needed)).where(~F.col("cancelled")).withColumn("product", product_code())
    last = F.max(F.struct("txn_ts", "txn_id", "unit_price"))["unit_price"].alias("price")
    return paid.where(F.col("product").isin(PRODUCTS)).groupBy("reg_no", "product", utc_date("txn_ts").alias("day")).agg(last)


def price_position(txn: DataFrame, master: DataFrame) -> DataFrame:
    """Per station, product and day, how its price compares with the other stations of its district.

    A station keeps its last price on days without a payment. The prices of a district,
    product and day stand in one window, of at most as many rows as the district has stations.
    """
    prices = cut_lineage(daily_prices(txn))
    end = prices.agg(F.max("day")).first()[0]
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("reg_no", "product").orderBy("day")), 1), F.lit(end).cast("date"))
    known = prices.withColumn("until", until).withColumn("on", F.explode(F.sequence("day", "until")))
    known = known.join(latest_districts(master), "reg_no", "left")
    # A station without a district stands alone.
    place = [F.coalesce("gungu_cd", F.concat(F.lit("station "), "reg_no")), F.col("product"), F.col("on")]
    all_prices = Window.partitionBy(*place)
    others = F.count("*").over(all_prices) - 1
    mean = (F.sum("price").over(all_prices) - F.col("price")) / F.when(others > 0, others)
    compared = known.select("reg_no", "product", "day", "on", "price", others.alias("n_rivals"),
                            (F.rank().over(all_prices.orderBy("price")) - 1).cast("bigint").alias("n_cheaper"), mean.alias("rival_price"))
    return compared.where("day = on").drop("on").withColumn("price_diff", F.col("price") - F.col("rival_price"))
