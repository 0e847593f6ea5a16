"""Repeatable publishing: run-partition replacement and keyed upsert.

Parquet tables have no transaction log, so both writes are built to be safe
to repeat: a partition is overwritten under a static partition spec (an empty
batch empties it), and an upsert writes the merged table to a new folder and
only then points the catalog at it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


OPEN_FILES = 100


class AmbiguousMerge(ValueError):
    """Several source rows match one target row in an upsert."""


_RUN_ID_SAFE = re.compile(r"^[A-Za-z0-9_.:-]{1,64}$")


def checked_run_id(run_id: str) -> str:
    """Refuse run ids that could break out of a partition spec literal."""
    if not isinstance(run_id, str) or not _RUN_ID_SAFE.match(run_id):
        raise ValueError(f"run id {run_id!r} is not a plain token")
    return run_id


def audit_stamp(df: DataFrame, run_id: str, load_time) -> DataFrame:
    """Add ``etl_inserted`` (one load time for the whole write) and ``partition``."""
    return df.withColumns({
        "etl_inserted": F.lit(load_time).cast("timestamp"),
        "partition": F.lit(checked_run_id(run_id)),
    })


def _temp_view(df: DataFrame) -> str:
    name = f"sedimart_src_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(name)
    return name


def replace_partition(spark: SparkSession, table: str, batch: DataFrame, run_id: str) -> None:
    """Overwrite partition ``run_id`` of ``table`` with ``batch`` (data columns only).

    The partition spec is static, so only that run's folder is rewritten and
    an empty batch leaves it empty. Other runs are never touched.
    """
    run_id = checked_run_id(run_id)
    target_cols = [f.name for f in spark.table(table).schema.fields if f.name != "partition"]
    view = _temp_view(batch.select(target_cols))
    try:
        cols = ", ".join(f"`{c}`" for c in target_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`partition` = '{run_id}') "
                  f"SELECT {cols} FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)


def overwrite_present_partitions(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace exactly the partitions that ``rows`` hold (dynamic partition overwrite).

    ``insertInto`` takes the overwrite mode from the session, so it is
    switched to dynamic for this one write and restored afterwards. A task keeps
    the files of up to ``OPEN_FILES`` partitions open, instead of sorting all of
    its rows by partition in memory.
    """
    settings = {"spark.sql.sources.partitionOverwriteMode": "dynamic",
                "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        target_cols = [f.name for f in spark.table(table).schema.fields]
        rows.select(target_cols).write.insertInto(table, overwrite=True)
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to a catalog table, by column name."""
    target_cols = [f.name for f in spark.table(table).schema.fields]
    rows.select(target_cols).write.insertInto(table, overwrite=False)


def _all_not_null(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def ambiguous_matches(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source keys that occur more than once and match a target row."""
    repeated = (source.groupBy(*keys).count().where(F.col("count") > 1)
                .where(_all_not_null(keys))
                .drop("count"))
    return repeated.join(target.select(*keys), keys, "left_semi")


def _key_match(keys: list[str], left: str, right: str):
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}") == F.col(f"{right}.{k}")
        cond = c if cond is None else cond & c
    return cond


def upsert_rows(target: DataFrame, source: DataFrame, keys: list[str],
                broadcast_source: bool = False) -> DataFrame:
    """Merged rows: matched target rows take the source values, the rest are inserted.

    Keys compare with plain equality, so a null key never matches and its
    source row is always inserted. Nothing is deleted. Source columns are
    projected onto the target's. Callers reject ambiguous sources first
    (:func:`ambiguous_matches`).

    With ``broadcast_source`` (for a source of checked, bounded size) the
    target is scanned in place and never shuffled: matched rows are replaced
    through a broadcast hash join, and the few matched keys are collected into
    a second broadcast to find the source rows to insert. Otherwise one
    full outer join shuffles both sides on the keys.
    """
    cols = target.columns
    src = source.select(cols).withColumn("__src", F.lit(True))
    if broadcast_source:
        joined = target.alias("t").join(F.broadcast(src).alias("s"), _key_match(keys, "t", "s"), "left")
        hit = F.col("s.__src").isNotNull()
        updated = joined.select([F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                                 for c in cols])
        matched = (target.select(*keys)
                   .join(F.broadcast(src.select(*keys)), keys, "left_semi").distinct())
        inserts = src.drop("__src").join(F.broadcast(matched), keys, "left_anti")
        return updated.unionByName(inserts)
    joined = target.alias("t").join(src.alias("s"), _key_match(keys, "t", "s"), "full_outer")
    hit = F.col("s.__src").isNotNull()
    return joined.select([F.when(hit, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                          for c in cols])


def switch_table_location(spark: SparkSession, table: str, rows: DataFrame, root: str) -> str:
    """Write ``rows`` to a new folder below ``root``, then point ``table`` at it.

    The catalog switches only after the write committed, so a failed write
    leaves the table as it was, and a read after the switch sees the new rows.
    Returns the new location.
    """
    location = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:16]}"
    target_cols = [f.name for f in spark.table(table).schema.fields]
    rows.select(target_cols).write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")
    return location


def merge_into(spark: SparkSession, table: str, source: DataFrame, keys: list[str],
               root: str, broadcast_source: bool = False) -> int:
    """Upsert ``source`` into ``table`` on ``keys`` as one commit.

    Raises :class:`AmbiguousMerge` (table unchanged) when two source rows
    match one target row. The caller may ask for a broadcast of a source
    known to be small. Returns the number of source rows written.
    """
    target = spark.table(table)
    src = source.select(target.columns).persist()
    try:
        n = src.count()
        if ambiguous_matches(target, src, keys).limit(1).count():
            raise AmbiguousMerge(f"several source rows match one row of {table}")
        merged = upsert_rows(target, src, keys, broadcast_source)
        switch_table_location(spark, table, merged, root)
        return n
    finally:
        src.unpersist()
