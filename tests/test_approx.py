"""Approximate queries stay within their stated bounds of the exact (brute-force) answers."""

from __future__ import annotations

import numpy as np
import pytest

from stationseg import catalog


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_distinct_members_within_bound(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = catalog.approx_distinct_members(spark, d).toPandas().set_index("reg_no")
    facts = spark.read.parquet(f"{d}/member_station.parquet").toPandas()
    exact_members = facts.groupby("reg_no")["member_no"].nunique()
    exact_rows = facts.groupby("reg_no").size()
    assert set(got.index) == set(exact_rows.index)
    for reg, row in got.iterrows():
        assert row["exact_rows"] == exact_rows[reg]
        e = exact_members[reg]
        assert abs(row["approx_members"] - e) <= max(2, 0.1 * e)


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    values = np.sort(values)
    n = len(values)
    lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
    target = q * n
    return v in set(values.tolist()) and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_median_benchmarks_within_rank_bound(spark, sf001):
    shares = catalog.join_segment_shares(spark, sf001).toPandas()
    row = catalog.approx_median_benchmarks(spark, sf001).first()
    assert row["n_stations"] == len(shares)
    for share, med in [("regular_rto", "regular_std_rto"), ("commute_rto", "commute_std_rto"),
                       ("full_rto", "full_std_rto"), ("week_end_rto", "weekend_std_rto")]:
        assert _rank_ok(shares[share].to_numpy(), row[med], 0.5)


def test_feature_deciles_within_rank_bound(spark, sf001):
    feats = catalog.assemble_features(spark, sf001).toPandas()
    got = catalog.approx_feature_quantiles(spark, sf001).toPandas()
    assert len(got) == sum(len(f) for f in feats.groupby("axis")["features"].first()) * 9
    for _, r in got.iterrows():
        vals = np.array([f[r["position"]] for f in feats[feats["axis"] == r["axis"]]["features"]])
        assert _rank_ok(vals, r["value"], r["q"])
    names = dict(zip(zip(got["axis"], got["position"]), got["feature"]))
    assert names[("regular", 2)] == "max_reg_use_rto" and names[("weekend", 2)] == "holy_rto"


def test_segment_drift_compares_two_trainings(spark, sf0001):
    rows = catalog.segment_drift_between_model_months(spark, sf0001).toPandas()
    assert set(rows["axis"]) == {"regular", "commute", "full", "weekend"}
    both = rows.dropna(subset=["share_a", "share_b"])
    assert np.allclose(both["delta"], both["share_b"] - both["share_a"])
    assert ((rows["share_a"].dropna() >= 0) & (rows["share_a"].dropna() <= 1)).all()
