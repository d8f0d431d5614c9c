"""Repaired facts and the customer-loss model: their laws on the tables and on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from builders import facts
from framecheck import assert_same_rows
from pyspark.sql import functions as F

from stationseg import catalog
from stationseg.ml import customer_loss
from stationseg.operators.fact_repair import repair_member_station


def test_repair_merges_rows_of_a_pair(spark):
    rows = [{"reg_no": r, "member_no": m, "app_cnt": n, "commute": c, "use_reg_cnt": 9, "max_reg_use_cnt": 99}
            for r, m, n, c in [("12", "a", 7, 1), ("0000000012", "a", 8, None), ("12", "a", 8, 3), ("x12", "a", 2, 5), ("12", None, 1, 1), ("12", None, 1, 1)]]
    got = {(r.reg_no, r.member_no, r.app_cnt, r.commute, r.use_reg_cnt, r.max_reg_use_cnt) for r in repair_member_station(facts(spark, rows)).collect()}
    assert got == {("0000000012", "a", 8, 3, 2, 8), ("x12", "a", 2, 5, 2, 8), ("0000000012", None, 1, 1, 9, 99)}


def test_repairing_again_or_repeated_rows_changes_nothing(spark, odd_dir):
    once = catalog.repair_member_station(spark, odd_dir)
    assert_same_rows(repair_member_station(once).toPandas(), once.toPandas())
    known = once.where(F.col("member_no").isNotNull())
    assert_same_rows(repair_member_station(known.unionAll(known)).toPandas(), known.toPandas())


def test_lost_customers_rank_above_kept_ones(spark, sf001):
    rows = catalog.predict_customer_loss(spark, sf001).toPandas()
    assert not rows.duplicated(["md_yearmonth", "reg_no", "member_no"]).any() and rows.p_lost.between(0, 1).all()
    assert rows[rows.md_yearmonth == "202612"].lost.isna().all()
    test = rows[rows.md_yearmonth == "202611"]
    ranks = test.p_lost.rank().to_numpy()
    lost = test.lost.to_numpy() == 1
    above = (ranks[lost].sum() - lost.sum() * (lost.sum() + 1) / 2) / (lost.sum() * (~lost).sum())
    assert len(test) > 500 and above >= 0.65 and abs(np.mean(test.p_lost) - lost.mean()) <= 0.05


def test_loss_needs_both_outcomes(spark):
    same = facts(spark, [{"reg_no": "1", "member_no": m, "app_cnt": 9, "avg_oil_amt": 30} for m in "abcdef"])
    with pytest.raises(ValueError, match="need both"):
        customer_loss.predict_loss(same, same, ("202611", "202612"))
