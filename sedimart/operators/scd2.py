"""Type-2 slowly changing dimension over one customer batch.

A batch row *supersedes* a current dimension row when the ids are equal and
the current row's ``datetime_updated`` is strictly earlier. The component
operators (unmatched rows, new versions, expired rows and their bag union)
keep exactly that plain meaning, stale and repeated rows included. The
``dimension_changes`` / ``apply_batch`` pair is the production merge: it
rejects unusable batches, ignores stale rows, overwrites same-time rows in
place and upserts the result on ``customer_sur_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sedimart.functions.keys import far_future, surrogate_key
from sedimart.sources import schemas as S


class BatchRejected(ValueError):
    """A customer batch that cannot be merged: null ids, null times or repeated ids."""


def open_version(batch: DataFrame, *extra: Column) -> DataFrame:
    """Each batch row as an open version: current, valid from its update time on."""
    return batch.select(
        F.col("id"),
        surrogate_key("id", "datetime_updated").alias("customer_sur_id"),
        "first_name", "last_name", "state_id", "datetime_created", "datetime_updated",
        F.lit(True).alias("current"),
        F.col("datetime_updated").alias("valid_from"),
        far_future().alias("valid_to"),
        *extra,
    )


def current_rows(dim: DataFrame) -> DataFrame:
    """Rows of the dimension that are current versions (all columns kept)."""
    return dim.where(F.col("current"))


def _pairs(batch: DataFrame, dim: DataFrame, how: str) -> DataFrame:
    """Batch rows joined to the current rows they supersede (one pass, one join)."""
    s = batch.alias("s")
    c = current_rows(dim).alias("c")
    cond = (F.col("s.id") == F.col("c.id")) & (F.col("c.datetime_updated") < F.col("s.datetime_updated"))
    return s.join(c, cond, how)


def unmatched(batch: DataFrame, dim: DataFrame) -> DataFrame:
    """Batch rows that supersede no current row, as open versions.

    New ids, rows equal in time to the current version, older rows and rows
    with a null id or time all stay, once per occurrence.
    """
    kept = _pairs(batch, dim, "left_anti").select("s.*")
    return open_version(kept)


def new_versions(batch: DataFrame, dim: DataFrame) -> DataFrame:
    """Batch rows that supersede a current row, as open versions, once per superseded row."""
    return open_version(_pairs(batch, dim, "inner").select("s.*"))


def _closed(c: str, s: str) -> list[Column]:
    """Columns of current row ``c`` closed at the time of batch row ``s``."""
    return [
        F.col(f"{c}.id").alias("id"), F.col(f"{c}.customer_sur_id").alias("customer_sur_id"),
        F.col(f"{c}.first_name").alias("first_name"), F.col(f"{c}.last_name").alias("last_name"),
        F.col(f"{c}.state_id").alias("state_id"),
        F.col(f"{c}.datetime_created").alias("datetime_created"),
        F.col(f"{s}.datetime_updated").alias("datetime_updated"),
        F.lit(False).alias("current"),
        F.col(f"{c}.valid_from").alias("valid_from"),
        F.col(f"{s}.datetime_updated").alias("valid_to"),
    ]


def expired(dim: DataFrame, batch: DataFrame) -> DataFrame:
    """Current rows superseded by a newer batch row, closed at that row's time.

    The closed row keeps its key, so the key no longer matches its
    ``datetime_updated``. A row superseded by several batch rows is emitted
    once per such row.
    """
    return _pairs(batch, dim, "inner").select(_closed("c", "s"))


def change_set(batch: DataFrame, dim: DataFrame) -> DataFrame:
    """Bag union of unmatched rows, new versions and expired rows.

    Built from a single left join: a batch row with no superseded current row
    yields its open version; one with matches yields, per match, its new
    version and the closed current row.
    """
    j = _pairs(batch, dim, "left")
    open_cols = F.struct(
        F.col("s.id").alias("id"),
        surrogate_key(F.col("s.id"), F.col("s.datetime_updated")).alias("customer_sur_id"),
        F.col("s.first_name").alias("first_name"), F.col("s.last_name").alias("last_name"),
        F.col("s.state_id").alias("state_id"), F.col("s.datetime_created").alias("datetime_created"),
        F.col("s.datetime_updated").alias("datetime_updated"), F.lit(True).alias("current"),
        F.col("s.datetime_updated").alias("valid_from"), far_future().alias("valid_to"))
    closed_cols = F.struct(*_closed("c", "s"))
    matched = F.col("c.customer_sur_id").isNotNull()
    rows = F.when(matched, F.array(open_cols, closed_cols)).otherwise(F.array(open_cols))
    return j.select(F.explode(rows).alias("r")).select("r.*")


@dataclass(frozen=True)
class BatchCheck:
    """Outcome of checking a batch before a merge."""

    rows: int
    null_ids: int
    null_updated: int
    repeated_id_rows: int

    @property
    def fit(self) -> bool:
        return self.null_ids == 0 and self.null_updated == 0 and self.repeated_id_rows == 0

    def reasons(self) -> list[str]:
        out = []
        if self.null_ids:
            out.append("null_id")
        if self.null_updated:
            out.append("null_updated")
        if self.repeated_id_rows:
            out.append("repeated_id")
        return out


def batch_quality(batch: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per batch (``by`` columns): rows, null ids, null times, rows of repeated ids.

    One shuffle on (batch, id); the per-id partial counts are combined
    map-side, so a heavily repeated id costs no more than a rare one.
    """
    by = by or []
    per_id = batch.groupBy(*by, "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("datetime_updated").isNull()).alias("n_null_ts"))
    return per_id.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.coalesce(F.sum("n_null_ts"), F.lit(0)).cast("long").alias("null_updated"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).cast("long").alias("repeated_id_rows"))


def check_batch(batch: DataFrame) -> BatchCheck:
    """Check one batch; returns its counts (a single aggregated row)."""
    r = batch_quality(batch).collect()[0]
    return BatchCheck(r.rows, r.null_ids, r.null_updated, r.repeated_id_rows)


def batch_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows that make their run's batch unfit, one row per row and reason.

    Null ids need no grouping. Repeated ids come from a per-(run, id) count,
    combined map-side and joined back, so a hot id is never buffered whole in
    one task.
    """
    keyed = feed.where(F.col("id").isNotNull())
    repeated = (keyed.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).drop("n").withColumn("__repeated", F.lit(True)))
    keyed = keyed.join(repeated, ["run_id", "id"], "left")
    keyed_reasons = F.array_compact(F.array(
        F.when(F.col("datetime_updated").isNull(), F.lit("null_updated")),
        F.when(F.col("__repeated"), F.lit("repeated_id"))))
    unkeyed = feed.where(F.col("id").isNull())
    unkeyed_reasons = F.array_compact(F.array(
        F.lit("null_id"), F.when(F.col("datetime_updated").isNull(), F.lit("null_updated"))))
    return (keyed.select("run_id", "id", "datetime_updated", F.explode(keyed_reasons).alias("reason"))
            .unionByName(unkeyed.select("run_id", "id", "datetime_updated",
                                        F.explode(unkeyed_reasons).alias("reason"))))


def classify(batch: DataFrame, dim: DataFrame, broadcast: bool) -> DataFrame:
    """Stored rows of the batch's ids next to the batch rows, labelled per id.

    Only the dimension rows whose id is in the batch take part: a semi-join
    against the batch ids, map-side when those are broadcast, so the
    dimension itself is never shuffled. The union with the batch is shuffled
    once on ``id``, and one window over each id gives, on every row: ``s_ts``
    (the batch row's update time), ``t`` (the greatest update time among the
    id's current rows), ``key_exists`` (a stored row already has the batch
    row's version key) and ``kind``: no current row gives ``new_id``; a later
    time ``new_version``; an equal time ``overwrite``; an earlier time
    ``stale``.
    """
    ids = batch.select("id")
    if broadcast:
        ids = F.broadcast(ids)
    stored = dim.join(ids, "id", "left_semi").select(
        F.lit(False).alias("__batch"), *S.names(S.DIMENSION))
    incoming = batch.select(
        F.lit(True).alias("__batch"), "id", F.lit(None).cast("string").alias("customer_sur_id"),
        "first_name", "last_name", "state_id", "datetime_created", "datetime_updated",
        F.lit(None).cast("boolean").alias("current"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(None).cast("string").alias("partition"))
    by_id = Window.partitionBy("id")
    is_batch = F.col("__batch")
    rows = stored.unionByName(incoming).withColumn(
        "s_ts", F.max(F.when(is_batch, F.col("datetime_updated"))).over(by_id))
    ks = surrogate_key(F.col("id"), F.col("s_ts"))
    rows = rows.withColumns({
        "t": F.max(F.when(~is_batch & F.col("current"), F.col("datetime_updated"))).over(by_id),
        "key_exists": F.coalesce(F.bool_or(~is_batch & (F.col("customer_sur_id") == ks)).over(by_id),
                                 F.lit(False)),
    })
    s_ts = F.col("s_ts")
    kind = (F.when(F.col("t").isNull(), F.lit("new_id"))
            .when(s_ts > F.col("t"), F.lit("new_version"))
            .when(s_ts == F.col("t"), F.lit("overwrite"))
            .otherwise(F.lit("stale")))
    return rows.withColumn("kind", kind)


def dimension_changes(batch: DataFrame, dim: DataFrame, run_id: str,
                      broadcast: bool = False) -> DataFrame:
    """Rows to upsert on ``customer_sur_id`` for one checked batch.

    Open versions for new ids, newer rows and same-time corrections (the
    latter match the current row's key and overwrite it), plus every current
    row of an id that got a newer version, closed at the new time. Stale rows
    produce nothing. All rows carry ``partition = run_id``, and ``__insert``
    marks rows whose key is not stored yet. One shuffle of batch-sized data.
    """
    rows = classify(batch, dim, broadcast)
    opened = open_version(rows.where(F.col("__batch") & (F.col("kind") != "stale")),
                          (~F.col("key_exists")).alias("__insert"))
    closed = rows.where(~F.col("__batch") & F.col("current") & (F.col("kind") == "new_version")).select(
        "id", "customer_sur_id", "first_name", "last_name", "state_id", "datetime_created",
        F.col("s_ts").alias("datetime_updated"), F.lit(False).alias("current"), "valid_from",
        F.col("s_ts").alias("valid_to"), F.lit(False).alias("__insert"))
    return (opened.unionByName(closed)
            .withColumn("partition", F.lit(run_id))
            .select(*S.names(S.DIMENSION), "__insert"))


def checked(batch: DataFrame, run_id: str, check: BatchCheck | None = None) -> BatchCheck:
    """The batch's check; raises :class:`BatchRejected` for one that is unfit."""
    check = check or check_batch(batch)
    if not check.fit:
        raise BatchRejected(
            f"customer batch of run {run_id!r} rejected: {', '.join(check.reasons())}")
    return check


def merge_changes(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` (see :func:`dimension_changes`) on ``customer_sur_id``.

    Stored rows whose key has a change row take it (a join against the change
    rows, which Spark broadcasts when they are small); change rows marked
    ``__insert`` are appended. Nothing is deleted.
    """
    cols = S.names(S.DIMENSION)
    updates = changes.where(~F.col("__insert")).select(
        *[F.col(c).alias(f"__u_{c}") for c in cols])
    hit = F.col("__u_customer_sur_id").isNotNull()
    kept = (dim.select(cols).join(updates, F.col("customer_sur_id") == F.col("__u_customer_sur_id"), "left")
            .select([F.when(hit, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) for c in cols]))
    inserts = S.bind(changes.where(F.col("__insert")), S.DIMENSION)
    return S.bind(kept, S.DIMENSION).unionByName(inserts)


def replace_changed(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of :func:`merge_changes`, for ``changes`` that are stored.

    Stored rows whose key has a change row give way to it, and all change rows are
    appended. Only the changed keys meet the dimension: Spark broadcasts them
    when they are small, so that the dimension is not shuffled.
    """
    replaced = changes.where(~F.col("__insert")).select("customer_sur_id")
    kept = dim.select(S.names(S.DIMENSION)).join(replaced, "customer_sur_id", "left_anti")
    # A change to a row without a key finds nothing to replace.
    found = changes.where(F.col("__insert") | F.col("customer_sur_id").isNotNull())
    return S.bind(kept, S.DIMENSION).unionByName(S.bind(found, S.DIMENSION))


def apply_batch(dim: DataFrame, batch: DataFrame, run_id: str, check: BatchCheck | None = None) -> DataFrame:
    """The dimension after merging one batch, computed where it is used.

    Raises :class:`BatchRejected` for a batch with a null id, a null time or
    a repeated id, before anything is computed from the dimension.
    """
    checked(batch, run_id, check)
    return merge_changes(dim, dimension_changes(batch, dim, run_id))


# Expected-result SQL (DuckDB dialect) for one batch, the first run's, against the
# stored dimension. ``FIRST_RUN_BATCH`` is the batch; the merge assumes a fit
# batch (no null id or time, no repeated id).

FIRST_RUN = "2025-01-06-02-00"

FIRST_RUN_BATCH_SQL = f"""
SELECT id, first_name, last_name, state_id, datetime_created, datetime_updated
FROM customer_feed WHERE run_id = '{FIRST_RUN}'
"""

OPEN_VERSION_SQL = f"""
SELECT id, md5(CAST(id AS VARCHAR) || CAST(datetime_updated AS VARCHAR)) AS customer_sur_id,
       first_name, last_name, state_id, datetime_created, datetime_updated, true AS "current",
       datetime_updated AS valid_from, TIMESTAMP '2099-01-01 12:00:00' AS valid_to
FROM ({FIRST_RUN_BATCH_SQL}) s
"""

CURRENT_ROWS_SQL = """SELECT * FROM dim_customer_base WHERE "current" """

UNMATCHED_SQL = f"""
SELECT * FROM ({OPEN_VERSION_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM dim_customer_base c
                  WHERE c."current" AND c.id = s.id AND c.datetime_updated < s.datetime_updated)
"""

NEW_VERSIONS_SQL = f"""
SELECT s.* FROM ({OPEN_VERSION_SQL}) s
JOIN dim_customer_base c ON c."current" AND c.id = s.id AND c.datetime_updated < s.datetime_updated
"""

EXPIRED_SQL = f"""
SELECT c.id, c.customer_sur_id, c.first_name, c.last_name, c.state_id, c.datetime_created,
       s.datetime_updated, false AS "current", c.valid_from, s.datetime_updated AS valid_to
FROM dim_customer_base c
JOIN ({FIRST_RUN_BATCH_SQL}) s ON c."current" AND c.id = s.id AND c.datetime_updated < s.datetime_updated
"""

CHANGE_SET_SQL = f"""
{UNMATCHED_SQL} UNION ALL {NEW_VERSIONS_SQL} UNION ALL {EXPIRED_SQL}
"""

MERGED_DIMENSION_SQL = f"""
WITH b AS ({FIRST_RUN_BATCH_SQL}),
cur AS (SELECT id, max(datetime_updated) AS t FROM dim_customer_base WHERE "current" GROUP BY id),
lab AS (SELECT b.*, CASE WHEN cur.t IS NULL THEN 'new_id'
                         WHEN b.datetime_updated > cur.t THEN 'new_version'
                         WHEN b.datetime_updated = cur.t THEN 'overwrite' ELSE 'stale' END AS kind
        FROM b LEFT JOIN cur ON b.id = cur.id),
opened AS (SELECT id, md5(CAST(id AS VARCHAR) || CAST(datetime_updated AS VARCHAR)) AS customer_sur_id,
                  first_name, last_name, state_id, datetime_created, datetime_updated, true AS "current",
                  datetime_updated AS valid_from, TIMESTAMP '2099-01-01 12:00:00' AS valid_to,
                  '{FIRST_RUN}' AS "partition"
           FROM lab WHERE kind <> 'stale'),
closed AS (SELECT d.id, d.customer_sur_id, d.first_name, d.last_name, d.state_id, d.datetime_created,
                  l.datetime_updated, false, d.valid_from, l.datetime_updated, '{FIRST_RUN}'
           FROM dim_customer_base d JOIN lab l ON d.id = l.id AND l.kind = 'new_version'
           WHERE d."current"),
changes AS (SELECT * FROM opened UNION ALL SELECT * FROM closed)
SELECT * FROM dim_customer_base WHERE customer_sur_id NOT IN (SELECT customer_sur_id FROM changes)
UNION ALL SELECT * FROM changes
"""

BATCH_REJECTS_SQL = """
WITH r AS (SELECT run_id, id, datetime_updated,
                  count(*) OVER (PARTITION BY run_id, id) AS n FROM customer_feed)
SELECT run_id, id, datetime_updated, 'null_id' AS reason FROM r WHERE id IS NULL
UNION ALL SELECT run_id, id, datetime_updated, 'null_updated' FROM r WHERE datetime_updated IS NULL
UNION ALL SELECT run_id, id, datetime_updated, 'repeated_id' FROM r WHERE id IS NOT NULL AND n > 1
"""
