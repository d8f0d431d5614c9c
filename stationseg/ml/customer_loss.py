"""Which repeat customers a station is about to lose, learned from one month to the next."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseg.functions import commute_ratio, safe_ratio, weekend_ratio
from stationseg.ml.features import is_test
from stationseg.ml.training import probability_of_one
from stationseg.operators.segments import filter_eligible
from stationseg.session import cut_lineage


@dataclass(frozen=True)
class LossModel:
    """Name and features, in model order, under which the forest is saved."""

    name: str = "customer_loss"
    features: tuple[str, ...] = ("app_cnt", "avg_oil_amt", "use_reg_cnt", "max_reg_use_cnt", "top_rto", "commute_rto", "weekend_rto", "oil_prc_diff")


LOSS_MODEL = LossModel()


def customers(facts: DataFrame) -> DataFrame:
    """One row for each station and known member with an eligible row, with the model's features.

    Missing figures count as -1. Of repeated rows the largest values count.
    """
    plain = ["app_cnt", "avg_oil_amt", "use_reg_cnt", "max_reg_use_cnt", "commute", "all_day", "weekday", "weekend", "oil_prc_diff"]
    pairs = filter_eligible(facts).where(F.col("member_no").isNotNull()).groupBy("reg_no", "member_no").agg(*[F.max(c).alias(c) for c in plain])
    ratios = {"top_rto": safe_ratio("app_cnt", "max_reg_use_cnt"), "commute_rto": commute_ratio(), "weekend_rto": weekend_ratio()}
    features = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in LOSS_MODEL.features])
    return pairs.withColumns(ratios).select("reg_no", "member_no", array_to_vector(features).alias("vec"))


def with_loss(before: DataFrame, after: DataFrame) -> DataFrame:
    """The earlier month's ``customers`` with ``lost``: 1 where the later month lacks the pair."""
    still = after.select("reg_no", "member_no", F.lit(0).alias("kept"))
    return before.join(still, ["reg_no", "member_no"], "left").withColumn("lost", F.coalesce("kept", F.lit(1))).drop("kept")


def fit_loss(rows: DataFrame, trees: int = 60, depth: int = 7, seed: int = 1) -> RandomForestClassificationModel:
    """A forest for the probability of loss; refuses rows with one outcome only."""
    outcomes = {r[0] for r in rows.select("lost").distinct().collect()}
    if outcomes != {0, 1}:
        raise ValueError(f"customer loss: training rows hold the outcomes {sorted(outcomes)}; need both 0 and 1")
    forest = RandomForestClassifier(featuresCol="vec", labelCol="lost", numTrees=trees, maxDepth=depth, minInstancesPerNode=20, seed=seed)
    return forest.fit(rows)


def predict_loss(before: DataFrame, after: DataFrame, months: tuple[str, str]) -> tuple[DataFrame, RandomForestClassificationModel]:
    """``p_lost`` of held-out customers of the earlier month and of all of the later one, and the forest.

    The forest learns from the other customers of the earlier month and whether they stayed.
    """
    now = cut_lineage(customers(after))
    then = cut_lineage(with_loss(customers(before), now).withColumn("is_test", is_test()))
    forest = fit_loss(then.where("NOT is_test"))
    asked = then.where("is_test").select(F.lit(months[0]).alias("md_yearmonth"), "reg_no", "member_no", "vec", "lost").unionByName(
        now.select(F.lit(months[1]).alias("md_yearmonth"), "reg_no", "member_no", "vec", F.lit(None).cast("int").alias("lost")))
    return probability_of_one(forest, asked).select("md_yearmonth", "reg_no", "member_no", F.col("p").alias("p_lost"), "lost"), forest
