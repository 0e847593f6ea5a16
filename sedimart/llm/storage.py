"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sedimart.session import new_storage_root


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not a
    recomputation, and so that several consumers share one evaluation.
    """
    path = new_storage_root(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
