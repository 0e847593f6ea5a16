"""Spark session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this library relies on: adaptive execution with
# skew-join splitting (one customer can own a large share of all orders),
# static partition overwrite (an empty batch must clear its run partition),
# and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sedimart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with this library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by the jobs and lineage cuts live below it, so that every
    executor and a restarted driver can see them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = found.get() if found.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def new_storage_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/sedimart-{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder on the storage that its path names, if it is missing."""
    files, path = _file_system(spark, folder)
    files.mkdirs(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder; callers name only folders that they made themselves."""
    files, path = _file_system(spark, folder)
    files.delete(path, True)
