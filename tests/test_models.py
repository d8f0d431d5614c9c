"""Laws of the trained segment models, on the smallest data folder.

Model fits are seeded but their exact numbers belong to MLlib, so these
tests check invariants: nearest-centre labels, oriented clusters, sizes,
probabilities, hold-out counts, save/load round trips and refusals.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from stationseg import catalog
from stationseg.ml import registry
from stationseg.ml import training as tr
from stationseg.schemas import AXES, AXIS_BY_NAME


@pytest.fixture(scope="module")
def info(spark, sf0001):
    return catalog.trained(spark, sf0001)


def test_clusters_are_oriented_sized_and_centred(spark, sf0001, info):
    fit = {(r["axis"], r["cluster"]): r for r in catalog.kmeans_fit(spark, sf0001).collect()}
    scaled = catalog.minmax_scale(spark, sf0001).toPandas()
    labels = catalog.kmeans_label(spark, sf0001).toPandas()
    for a in AXES:
        c0, c1 = fit[(a.name, 0)], fit[(a.name, 1)]
        assert c1["centre"][a.anchor] > c0["centre"][a.anchor]
        n = int((scaled["axis"] == a.name).sum())
        assert c0["size"] + c1["size"] == n and c0["size"] > 0 and c1["size"] > 0
        lab = labels[labels["axis"] == a.name]["label"].value_counts().to_dict()
        assert lab.get(0, 0) == c0["size"] and lab.get(1, 0) == c1["size"]
        pts = np.array(scaled[scaled["axis"] == a.name]["scaled"].tolist())
        d0 = ((pts - np.array(c0["centre"])) ** 2).sum(axis=1)
        d1 = ((pts - np.array(c1["centre"])) ** 2).sum(axis=1)
        near = (d1 < d0).astype(int)
        for k, c in ((0, c0), (1, c1)):
            assert np.allclose(pts[near == k].mean(axis=0), np.array(c["centre"]), atol=1e-4)
        assert c0["cost"] == pytest.approx(float(np.minimum(d0, d1).sum()), rel=1e-6)


def test_scaled_values_lie_in_unit_interval(spark, sf0001):
    pts = catalog.minmax_scale(spark, sf0001).select(F.explode("scaled").alias("v"))
    lo, hi = pts.agg(F.min("v"), F.max("v")).first()
    assert lo == 0.0 and hi == 1.0


def test_forest_fit_and_probabilities(spark, sf0001, info):
    fits = {r["axis"]: r for r in catalog.forest_fit(spark, sf0001).collect()}
    split = catalog.assemble_features(spark, sf0001).withColumn(
        "is_test", F.substring(F.md5(F.concat_ws(":", F.lit("1"), "reg_no", "member_no")), 1, 4) < "4ccd"
    )
    for a in AXES:
        r = fits[a.name]
        assert r["n_trees"] == 100 and r["n_features"] == len(a.features)
        assert r["n_train"] == split.where((F.col("axis") == a.name) & ~F.col("is_test")).count()
    p = catalog.forest_probability(spark, sf0001)
    lo, hi = p.agg(F.min("p"), F.max("p")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_confusion_counts_cover_the_hold_out(spark, sf0001, info):
    cm = catalog.train_segment_models(spark, sf0001).toPandas()
    assert len(cm) == 16 and set(cm["axis"]) == {a.name for a in AXES}
    n_test = {r["axis"]: r["n_test"] for r in catalog.forest_holdout_agreement(spark, sf0001).collect()}
    for axis, g in cm.groupby("axis"):
        assert g["n"].sum() == n_test[axis]
        assert sorted(zip(g["actual"], g["predicted"])) == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_hold_out_agrees_with_clusters(spark, sf0001, info):
    for r in catalog.forest_holdout_agreement(spark, sf0001).collect():
        assert 0 <= r["n_agree"] <= r["n_test"]
        assert r["agreement"] >= 0.9


def test_save_and_load_round_trip(spark, sf0001, info):
    meta = {r["axis"]: r for r in catalog.model_save(spark, sf0001).collect()}
    assert meta["full"]["features"] == "avg_app_amt,avg_oil_amt,oil_prc_diff,avg_oil_prc"
    assert meta["regular"]["features"] == "use_reg_cnt,max_reg_use_cnt,max_reg_use_rto"
    rows = catalog.model_load(spark, sf0001).collect()
    assert len(rows) == 4 and all(r["n_differ"] == 0 and r["n_scored"] > 0 for r in rows)


def test_loading_another_axis_model_is_refused(spark, info):
    path = registry.model_dir(info["root"], "weekend", info["month"])
    with pytest.raises(registry.ModelMismatch):
        registry.load_model(spark, path, "commute")


def test_one_label_training_fails_clearly(spark, info):
    rows = info["models"]["weekend"].labelled.withColumn("label", F.lit(0))
    with pytest.raises(ValueError, match="need both 0 and 1"):
        tr.fit_forest(rows, AXIS_BY_NAME["weekend"], tr.TrainParams())


def test_member_scores_keep_keys_and_flags(spark, sf0001, info):
    s = catalog.score_member_segments(spark, sf0001)
    assert s.count() == catalog.filter_eligible(spark, sf0001).count()
    for a in AXES:
        p, f = F.col(f"p_{a.name}"), F.col(f"flag_{a.name}")
        bad = s.where((p.isNull() != f.isNull()) | (p.isNotNull() & (f != (p >= 0.9).cast("int"))))
        assert bad.count() == 0


def test_monthly_report_rows_match_the_rule_report(spark, sf0001, info):
    a = catalog.monthly_report(spark, sf0001)
    b = catalog.station_profile(spark, sf0001)
    keep = ["md_yearmonth", "reg_no", "gungu_cd", "app_amt", "app_cnt", "avg_app_amt", "avg_app_cnt",
            "avg_oil_amt", "avg_oil_prc", "oil_prc_diff"]
    assert sorted(a.select(*keep).collect()) == sorted(b.select(*keep).collect())
    for c in ["commute_rto", "full_rto", "week_end_rto", "regular_rto"]:
        lo, hi = a.agg(F.min(c), F.max(c)).first()
        assert 0.0 <= lo <= hi <= 1.0
    again = catalog.monthly_report(spark, sf0001)
    assert sorted(again.collect()) == sorted(a.collect())


def test_kmeans_best_of_n_chooses_the_lowest_cost(spark, sf0001):
    rows = catalog.kmeans_best_of_n(spark, sf0001, n_init=3).toPandas()
    for _, g in rows.groupby("axis"):
        assert g["chosen"].sum() == 1
        best = g.sort_values(["cost", "seed"]).iloc[0]
        assert bool(best["chosen"])


def test_loading_a_model_with_other_feature_names_is_refused(spark, info, scratch):
    from dataclasses import replace

    weekend = AXIS_BY_NAME["weekend"]
    other = replace(weekend, features=("weekday", "weekend", "weekend_share"))
    path = registry.save_model(spark, scratch, other, "202612", info["models"]["weekend"].forest)
    with pytest.raises(registry.ModelMismatch, match="expects features"):
        registry.load_model(spark, path, "weekend")


def test_new_data_in_the_same_folder_is_trained_anew(spark, sf0001, scratch):
    facts = spark.read.parquet(f"{sf0001}/member_station.parquet")
    params = tr.TrainParams(num_trees=2)
    facts.coalesce(1).write.parquet(f"{scratch}/member_station.parquet")
    first = catalog.trained(spark, scratch, params=params)
    assert catalog.trained(spark, scratch, params=params) is first
    facts.limit(900).coalesce(1).write.mode("append").parquet(f"{scratch}/member_station.parquet")
    second = catalog.trained(spark, scratch, params=params)
    assert second is not first and second["models"]["full"].n_train > first["models"]["full"].n_train


def test_training_partitions_follow_the_size():
    assert [tr.training_partitions(n) for n in (0, 1_340, 160_000, 10**8)] == [1, 1, 11, 68]
    assert 1_000 < tr.training_partitions(10**10) < 10_000


def alike_rows(spark, n):
    """Rows of the weekend axis: whole visits repeat often, and a share that hardly ever does decides the label."""
    share = F.pmod(F.col("id") * 7919, F.lit(n)) / n
    features = F.array((F.col("id") % 3).cast("double"), F.lit(5.0), share)
    return spark.range(n, numPartitions=4).select(
        F.lit("s").alias("reg_no"), F.col("id").cast("string").alias("member_no"), features.alias("features"),
        F.array(F.lit(0.0), F.lit(0.0), (share > 0.4).cast("double")).alias("scaled"), (share > 0.4).cast("int").alias("label"))


def test_clustering_a_large_table_takes_equal_points_once(spark):
    points = tr.weighted_points(alike_rows(spark, 2_000), tr.TrainParams(single_rows=500)).collect()
    assert sorted(p.weight for p in points) == [801.0, 1199.0]
    centres, cost = tr.fit_kmeans(spark.createDataFrame(points), AXIS_BY_NAME["weekend"], 1, tr.TrainParams())
    assert [c[2] for c in centres] == [0.0, 1.0] and cost == pytest.approx(0.0, abs=1e-9)


def test_forest_of_a_large_table_learns_from_all_rows_merged(spark):
    rows, weekend = alike_rows(spark, 20_000), AXIS_BY_NAME["weekend"]
    params = tr.TrainParams(single_rows=200, max_bins=16, num_trees=20)
    merged = tr.merge_alike(rows, weekend, 20_000, params).toPandas()
    assert merged.weight.sum() == pytest.approx(20_000) and merged.weight.max() <= 100
    assert len(merged) <= 200 + 2 * 3 * 16
    assert merged.weight[merged.label == 1].sum() == pytest.approx(rows.where("label = 1").count())
    forest = tr.fit_forest(rows, weekend, params)
    scored = tr.probability_of_one(forest, rows.withColumn("vec", array_to_vector("features")))
    assert scored.where((F.col("p") > 0.5).cast("int") == F.col("label")).count() > 0.95 * 20_000
