"""Session helpers: the shared work folder and lineage cuts.

Jobs write intermediate tables, models and reports under the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared
storage on a cluster; only a local session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def builder(app_name: str = "stationseg", master: str | None = None) -> SparkSession.Builder:
    """Session builder with adaptive execution, UTC time and no web UI."""
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    return b.master(master) if master else b


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a temporary one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationseg-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared work root for one run's outputs."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "stationseg", *parts, uuid.uuid4().hex])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a frame reading it.

    Survives executor loss (the data is on shared storage) and keeps later
    stages from recomputing the upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(fn, items: list, max_workers: int = 4) -> list:
    """``[fn(x) for x in items]`` with the calls submitted from separate threads.

    Spark schedules jobs from different threads side by side, so several
    small independent jobs (one per segment axis, say) overlap instead of
    queueing behind each other's driver round trips.
    """
    if len(items) <= 1 or max_workers <= 1:
        return [fn(x) for x in items]
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))
