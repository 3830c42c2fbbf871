"""Session helpers: the shared working folder and a local session for tests."""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import uuid

import pandas as pd

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When that
    setting is absent and Spark runs on this machine (a laptop or a test), a
    fresh local folder is created and registered as the checkpoint folder so
    that later calls agree on it. On a cluster the setting is required, since
    executors cannot share a machine-local folder.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="urlscope-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "eda", "top_tlds")``."""
    return "/".join([shared_dir(spark), "urlscope", *parts])


def input_tag(base_dir: str) -> str:
    """A short stable name for an input folder, used to name its output tables."""
    name = base_dir.rstrip("/") if "://" in base_dir else os.path.abspath(base_dir)
    return hashlib.sha1(name.encode()).hexdigest()[:12]


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def local_session(app_name: str = "urlscope", cores: int | None = None) -> SparkSession:
    """A single-machine session with the settings the library is tuned for."""
    master = f"local[{cores}]" if cores else "local[*]"
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores or os.cpu_count() or 8))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few driver-side result rows (column statistics, settings).

    The rows travel to the JVM as one Arrow batch (with Arrow enabled, as in
    :func:`local_session`), so no Python worker is started for them.
    ``schema`` is a DDL string such as ``"name string, value double"``.
    """
    names = [f.strip().split(" ", 1)[0] for f in schema.split(",")]
    return spark.createDataFrame(pd.DataFrame(list(rows), columns=names), schema)
