"""Training of the four segment models with Spark MLlib.

Per axis, on the eligible rows scorable on that axis:

1. scale each feature to [0, 1] by the axis's own range;
2. split the rows into two Euclidean k-means clusters and orient them so
   that cluster 1 has the higher centre on the axis anchor (the feature
   that defines the segment), which keeps a retrain from inverting a
   segment;
3. hold out about 30% of the rows by a seeded hash of their keys;
4. fit a 100-tree random forest on the **unscaled** features of the other
   rows to predict the cluster label;
5. count hold-out rows by actual label and thresholded prediction.

The assembled feature table is materialised once in the checkpoint folder
and cached, because k-means and the forest pass over it many times.

A forest keeps the bags and tree nodes of 100 trees beside every row it is
fitted to. In large tables, rows that a fit cannot tell apart therefore
become one row with their number as weight: all rows count, but the fits'
memory and passes no longer grow with every repeat.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationseg.functions import threshold
from stationseg.ml import features as feat
from stationseg.operators import segments as seg
from stationseg.schemas import AXES, PROBABILITY_CUT, Axis
from stationseg.session import cut_lineage, run_concurrently


@dataclass(frozen=True)
class TrainParams:
    """Model settings: two clusters, 100 trees, a seeded split and seeded fits."""

    k: int = 2
    kmeans_seed: int = 1
    kmeans_max_iter: int = 300
    kmeans_tol: float = 1e-9
    n_init: int = 1
    num_trees: int = 100
    max_depth: int = 30
    max_bins: int = 128
    forest_seed: int = 1
    split_seed: int = feat.SPLIT_SEED
    # Cache each row's tree node between levels instead of shipping the
    # trees to the executors at every level; faster for deep trees.
    cache_node_ids: bool = True
    # An axis with more rows than this is fitted on weighted rows.
    single_rows: int = 250_000


@dataclass
class AxisModel:
    """A trained axis: oriented centres, cost, forest and hold-out frame."""

    axis: Axis
    centres: list[list[float]]
    cost: float
    sizes: list[int]
    forest: RandomForestClassificationModel
    n_train: int
    labelled: DataFrame = field(repr=False)


#: Bytes that the training rows of one fact row take, on average over all facts.
FACT_BYTES = 180
#: Size of a training partition of a large table.
PARTITION_BYTES = 256 << 20


def training_partitions(n_facts: int) -> int:
    """Partitions of the training table: by its bytes, and up to 64 smaller ones so that small tables use all cores."""
    return max(n_facts * FACT_BYTES // PARTITION_BYTES, min(n_facts // 16_000, 63)) + 1


def prepare(facts: DataFrame, params: TrainParams = TrainParams()) -> DataFrame:
    """Scaled, assembled rows of all axes with the hold-out flag, materialised and cached.

    Whoever has read them often enough may unpersist them; they stay in the checkpoint folder.
    """
    rows = seg.segment_rows(facts)
    assembled = feat.assemble_features(rows)
    scaled = feat.minmax_scale(assembled).withColumn("is_test", feat.is_test(params.split_seed))
    # k-means|| samples rows in partition order. A layout set by the row keys and
    # the size of the input gives the same model on any number of cores.
    parts = training_partitions(facts.count())
    keys = ["axis", "reg_no", "member_no"]
    laid_out = scaled.repartition(parts, *keys).sortWithinPartitions(*keys, "features")
    return cut_lineage(laid_out).persist()


def axis_rows(prepared: DataFrame, axis: Axis) -> DataFrame:
    """One axis's prepared rows with unscaled and scaled feature vectors."""
    return prepared.where(F.col("axis") == axis.name).withColumns(
        {"vec": array_to_vector("features"), "svec": array_to_vector("scaled")}
    )


def squared_distance(x: Column, centre: list[float]) -> Column:
    """Squared Euclidean distance from an array column to a fixed point."""
    total = F.lit(0.0)
    for i, c in enumerate(centre):
        d = F.get(x, i) - F.lit(float(c))
        total = total + d * d
    return total


def nearest_label(x: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest of two centres; an exact tie goes to cluster 0."""
    return (squared_distance(x, centres[1]) < squared_distance(x, centres[0])).cast("int")


def orient(centres: list[list[float]], anchor: int) -> list[list[float]]:
    """Order two centres so that the second is higher on the anchor coordinate."""
    a, b = centres
    return [a, b] if b[anchor] > a[anchor] else [b, a]


def weighted_points(rows: DataFrame, params: TrainParams) -> DataFrame:
    """The scaled vectors ``svec`` with a ``weight``; in a large table, each distinct vector once."""
    n = rows.count()
    if n <= params.single_rows:
        return rows.withColumn("weight", F.lit(1.0))
    distinct = rows.groupBy("scaled").agg(F.count("*").cast("double").alias("weight"))
    # Stored in a fixed order, as the first centres depend on it.
    laid_out = cut_lineage(distinct.repartition(training_partitions(n), "scaled").sortWithinPartitions("scaled"))
    return laid_out.select(array_to_vector("scaled").alias("svec"), "weight")


def fit_kmeans(rows: DataFrame, axis: Axis, seed: int, params: TrainParams) -> tuple[list[list[float]], float]:
    """One seeded k-means fit; returns oriented centres and the training cost."""
    km = KMeans(
        k=params.k,
        seed=seed,
        maxIter=params.kmeans_max_iter,
        tol=params.kmeans_tol,
        featuresCol="svec",
        weightCol="weight",
        predictionCol="km_raw",
    )
    model = km.fit(rows)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centres) < 2:
        raise ValueError(f"axis {axis.name}: k-means found a single cluster; features do not vary")
    return orient(centres, axis.anchor), float(model.summary.trainingCost)


def kmeans_starts(rows: DataFrame, axis: Axis, params: TrainParams, seeds: list[int]) -> list[tuple[int, float, list]]:
    """(seed, cost, centres) per start."""
    points = weighted_points(rows, params)
    out = []
    for s in seeds:
        centres, cost = fit_kmeans(points, axis, s, params)
        out.append((s, cost, centres))
    return out


def best_start(starts: list[tuple[int, float, list]]) -> tuple[int, float, list]:
    """Lowest cost; ties go to the smallest seed."""
    return min(starts, key=lambda t: (t[1], t[0]))


def label_rows(rows: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Adds each row's nearest-centre ``label``."""
    return rows.withColumn("label", nearest_label(F.col("scaled"), centres))


def cluster_summary(labelled: DataFrame, centres: list[list[float]]) -> tuple[list[int], float]:
    """Rows nearest each centre and the total squared distance to the nearest centre."""
    d = F.least(squared_distance(F.col("scaled"), centres[0]), squared_distance(F.col("scaled"), centres[1]))
    r = labelled.agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n1"),
        F.sum(d).alias("cost"),
    ).first()
    return [int(r["n0"]), int(r["n1"])], float(r["cost"] or 0.0)


def bin_values(train: DataFrame, axis: Axis, n: int, bins: int) -> list[list[float]]:
    """Up to ``bins`` values of each feature, evenly spread over the rows.

    As in the forest's own choice of candidate splits, some ``bins`` squared rows decide.
    A hash of the row picks them, so a rerun finds the same values.
    """
    picked = F.pmod(F.xxhash64("reg_no", "member_no", "features"), F.lit(max(n // bins**2, 1))) == 0
    columns = np.array([r[0] for r in train.where(picked).select("features").collect()]).reshape(-1, len(axis.features)).T
    values = [np.unique(c) for c in columns]
    ranks = np.linspace(0, 1, bins)
    return [(v if len(v) <= bins else np.unique(np.quantile(c, ranks, method="nearest"))).tolist() for v, c in zip(values, columns)]


def merge_alike(train: DataFrame, axis: Axis, n: int, params: TrainParams) -> DataFrame:
    """The ``n`` training rows as weighted rows ``vec``, ``label`` and ``weight``, alike ones merged.

    Every value moves to the nearest bin value. Trees split halfway between two of these, so
    a row stays on its side of every split. No row stands for more than ``n / single_rows``
    others: the trees draw their bags from the merged rows, and still draw from many.
    """
    values = bin_values(train, axis, n, params.max_bins)
    raw, at = ([f"{kind}{i}" for i in range(len(values))] for kind in ("x", "bin"))
    # A value just on a split belongs to the left, as in a tree.
    halves = [[math.nextafter((a + b) / 2, math.inf) for a, b in zip(v, v[1:])] for v in values]
    wide = train.select("label", *[F.get("features", i).alias(c) for i, c in enumerate(raw)])
    spread = [i for i, h in enumerate(halves) if h]
    binned = Bucketizer(
        splitsArray=[[-math.inf, *halves[i], math.inf] for i in spread],
        inputCols=[raw[i] for i in spread], outputCols=[at[i] for i in spread],
    ).transform(wide)
    keys = ["label", *[at[i] for i in spread]]
    alike = binned.groupBy(*keys).agg(F.count("*").alias("n"))
    pieces = F.ceil(F.col("n") / F.lit(math.ceil(n / params.single_rows))).cast("int")
    weighted = alike.select(*keys, (F.col("n") / pieces).alias("weight"), F.explode(F.sequence(F.lit(1), pieces)).alias("piece"))
    nearest = [F.get(F.lit(v), F.col(at[i]).cast("int")) if i in spread else F.lit(v[0]) for i, v in enumerate(values)]
    # A fixed order, as the bags depend on it.
    laid_out = weighted.repartition(training_partitions(n), *keys, "piece").sortWithinPartitions(*keys, "piece")
    return laid_out.select(array_to_vector(F.array(*nearest)).alias("vec"), "label", "weight")


def fit_forest(train: DataFrame, axis: Axis, params: TrainParams) -> RandomForestClassificationModel:
    """Fits the axis forest on unscaled features; refuses training rows with one label."""
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if set(counts) != {0, 1}:
        raise ValueError(f"axis {axis.name}: training rows hold labels {sorted(counts)}; need both 0 and 1")
    n = sum(counts.values())
    merged = cut_lineage(merge_alike(train, axis, n, params)) if n > params.single_rows else train.withColumn("weight", F.lit(1.0))
    rf = RandomForestClassifier(
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        seed=params.forest_seed,
        cacheNodeIds=params.cache_node_ids,
        checkpointInterval=10,
        featuresCol="vec",
        labelCol="label",
        weightCol="weight",
        probabilityCol="prob",
        rawPredictionCol="raw",
        predictionCol="pred",
    )
    return rf.fit(merged.withColumn("label", F.col("label").cast("double")))


def probability_of_one(model: RandomForestClassificationModel, rows: DataFrame, features: str = "vec") -> DataFrame:
    """Adds ``p``, the model's class-1 probability, keeping every input column."""
    m = model.copy()
    m.setFeaturesCol(features).setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
    out = m.transform(rows)
    return out.withColumn("p", F.get(vector_to_array("_prob"), 1)).drop("_prob", "_raw", "_pred")


def cluster_axis(prepared: DataFrame, axis: Axis, params: TrainParams = TrainParams()) -> tuple[DataFrame, list[list[float]]]:
    """The axis's rows labelled by the best of ``n_init`` clusterings, and its two centres."""
    rows = axis_rows(prepared, axis)
    if rows.limit(1).count() == 0:
        raise ValueError(f"axis {axis.name}: no scorable eligible rows to cluster")
    seeds = [params.kmeans_seed + i for i in range(params.n_init)]
    _, _, centres = best_start(kmeans_starts(rows, axis, params, seeds))
    return label_rows(rows, centres), centres


def train_axis(prepared: DataFrame, axis: Axis, params: TrainParams = TrainParams()) -> AxisModel:
    """Clusters, labels and fits the forest of one axis."""
    labelled, centres = cluster_axis(prepared, axis, params)
    sizes, cost = cluster_summary(labelled, centres)
    train = labelled.where(~F.col("is_test"))
    n_train = train.count()
    forest = fit_forest(train, axis, params)
    return AxisModel(axis, centres, cost, sizes, forest, n_train, labelled)


def train_all(facts: DataFrame, params: TrainParams = TrainParams(), parallelism: int = 4) -> dict[str, AxisModel]:
    """Train every axis on one prepared table.

    The axes are independent, so up to ``parallelism`` of them are fitted
    at once from separate threads (as MLlib's cross-validation does); each
    fit runs many small jobs, and overlapping them keeps the executors busy.
    """
    prepared = prepare(facts, params)
    fitted = run_concurrently(lambda a: train_axis(prepared, a, params), list(AXES), parallelism)
    prepared.unpersist()
    return {a.name: m for a, m in zip(AXES, fitted)}


def holdout_scores(model: AxisModel) -> DataFrame:
    """Hold-out rows of the axis with their k-means label and forest probability."""
    test = model.labelled.where(F.col("is_test"))
    return probability_of_one(model.forest, test)


def confusion_counts(scored: DataFrame, axis_col: str = "axis", actual: str = "label", p: str = "p",
                     cut: float = PROBABILITY_CUT) -> DataFrame:
    """All four (actual, predicted) cells of every axis, 0 for empty ones; predicted is p > cut."""
    cells = F.array(*[
        F.struct(F.lit(a.name).alias("axis"), F.lit(label).alias("actual"), F.lit(flag).alias("predicted"))
        for a in AXES for label in (0, 1) for flag in (0, 1)
    ])
    grid = scored.sparkSession.range(1).select(F.inline(cells))
    counted = scored.select(
        F.col(axis_col).alias("axis"), F.col(actual).cast("int").alias("actual"),
        threshold(p, cut, inclusive=False).cast("int").alias("predicted"),
    ).groupBy("axis", "actual", "predicted").agg(F.count("*").alias("n"))
    return grid.join(counted, ["axis", "actual", "predicted"], "left").select(
        "axis", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
