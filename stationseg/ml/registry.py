"""Saved segment models: one folder per axis and model month.

Layout: ``<root>/<axis>/<model_month>/forest`` holds the MLlib forest and
``<root>/<axis>/<model_month>/meta`` a one-row JSON record with the axis,
month and feature names in model order. Loading checks both, so a model
saved for another axis, or expecting other features, is refused.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from stationseg.schemas import AXIS_BY_NAME, Axis
from stationseg.session import run_concurrently


class ModelMismatch(ValueError):
    """A saved model does not belong to the axis or features it is loaded for."""


def model_dir(root: str, axis: str, month: str) -> str:
    """Folder of one axis's model for one month: ``<root>/<axis>/<month>``."""
    return f"{root.rstrip('/')}/{axis}/{month}"


def save_model(spark: SparkSession, root: str, axis: Axis, month: str,
               forest: RandomForestClassificationModel) -> str:
    """Write (overwriting) the forest and its metadata; returns the model folder."""
    path = model_dir(root, axis.name, month)
    _LOADED.pop((id(spark.sparkContext), path), None)
    forest.write().overwrite().save(f"{path}/forest")
    meta = spark.createDataFrame(
        [(axis.name, month, ",".join(axis.features), int(forest.getNumTrees))],
        "axis string, model_month string, features string, n_trees int",
    )
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    return path


def read_meta(spark: SparkSession, path: str) -> dict:
    """The metadata record saved beside a model (axis, month, features, trees)."""
    rows = spark.read.schema(
        "axis string, model_month string, features string, n_trees int"
    ).json(f"{path}/meta").collect()
    if len(rows) != 1:
        raise ModelMismatch(f"{path}: expected one metadata record, found {len(rows)}")
    return rows[0].asDict()


def load_model(spark: SparkSession, path: str, axis: str | Axis) -> RandomForestClassificationModel:
    """Load the forest in ``path`` for ``axis``, refusing a model of another axis or features."""
    spec = AXIS_BY_NAME[axis] if isinstance(axis, str) else axis
    meta = read_meta(spark, path)
    if meta["axis"] != spec.name:
        raise ModelMismatch(f"{path} holds a model of axis {meta['axis']!r}, not {spec.name!r}")
    if meta["features"] != ",".join(spec.features):
        raise ModelMismatch(
            f"{path} expects features {meta['features']!r}; axis {spec.name} uses {','.join(spec.features)!r}"
        )
    forest = RandomForestClassificationModel.load(f"{path}/forest")
    if forest.numFeatures != len(spec.features):
        raise ModelMismatch(f"{path}: forest takes {forest.numFeatures} features, axis has {len(spec.features)}")
    return forest


_LOADED: dict[tuple, RandomForestClassificationModel] = {}


def load_axis_models(spark: SparkSession, root: str, month: str,
                     reuse: bool = True) -> dict[str, RandomForestClassificationModel]:
    """The four axis models saved for ``month`` under ``root``.

    With ``reuse``, a model already loaded (and checked) in this session is
    not read again; ``save_model`` forgets the folder it overwrites.
    """
    def one(name: str) -> RandomForestClassificationModel:
        path = model_dir(root, name, month)
        key = (id(spark.sparkContext), path)
        if not reuse or key not in _LOADED:
            _LOADED[key] = load_model(spark, path, name)
        return _LOADED[key]

    names = list(AXIS_BY_NAME)
    return dict(zip(names, run_concurrently(one, names)))


def save_axis_models(spark: SparkSession, root: str, month: str, forests: dict[str, RandomForestClassificationModel]) -> list[str]:
    """Save the axis forests (concurrently) under ``root`` for ``month``."""
    names = list(forests)
    return run_concurrently(lambda n: save_model(spark, root, AXIS_BY_NAME[n], month, forests[n]), names)
