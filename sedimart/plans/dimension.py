"""The stored customer dimension: closed versions that only grow, and current ones.

Merging a batch must not rewrite the dimension's history, so the two kinds of
version are kept apart. One table holds them all, partitioned by the commit that
wrote them and by ``part``:

* ``closed``: versions that this commit closed; never written again.
* ``current``: every current version as of this commit; only the newest counts.
* ``reopened``: closed versions that a batch delivered anew. They are hidden from
  then on, without touching the files that hold them.

A second table has one row per finished commit. Appending that row is the one
step that makes a commit visible: readers take the greatest commit listed, so they
see the state before or after it, never a mix, and what a stopped commit left
behind is overwritten by the next. Both tables can be opened again from their
files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sedimart.operators import history as H
from sedimart.operators.scd2 import BatchCheck, checked, dimension_changes, replace_changed
from sedimart.plans.publish import checked_run_id
from sedimart.session import remove_folder
from sedimart.sources import schemas as S

CLOSED, CURRENT, REOPENED = "closed", "current", "reopened"
COMMIT = S.StructType([S.StructField("commit_id", S.LongType()), S.StructField("run_id", S.StringType()),
                       S.StructField("closed_added", S.LongType()), S.StructField("current_rows", S.LongType())])


class SplitDimension:
    """Closed and current versions under ``location``, readable as one view.

    ``name`` is the quoted name of the view; the tables beside it are called
    ``<view>_versions`` and ``<view>_commits``.
    """

    def __init__(self, spark: SparkSession, database: str, view: str, location: str):
        self.spark, self.location = spark, location
        self.view, self.versions, self.commits = (
            f"{database}.`{view}{suffix}`" for suffix in ("", "_versions", "_commits"))
        self._newest: int | None = None
        self._written: dict[int, dict[str, int]] = {}  # rows per part of the commits written by this object

    # definitions
    def create(self) -> None:
        """Define the tables over their files, found or not yet written, and the view."""
        spark = self.spark
        self.drop()
        spark.sql(f"CREATE TABLE {self.versions} ({S.ddl(S.DIMENSION)}, commit_id bigint, part string) "
                  f"USING parquet PARTITIONED BY (commit_id, part) LOCATION '{self.location}/versions'")
        spark.sql(f"CREATE TABLE {self.commits} ({S.ddl(COMMIT)}) USING parquet LOCATION '{self.location}/commits'")
        spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS "
                  + self._rows_sql(f"(SELECT max(commit_id) FROM {self.commits})"))

    def drop(self) -> None:
        """Drop the definitions; the files stay."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.view}")
        for table in (self.versions, self.commits):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    # reading
    def newest(self) -> int:
        """The greatest finished commit, 0 before the first."""
        if self._newest is None:
            self._newest = self.spark.table(self.commits).agg(F.max("commit_id")).first()[0] or 0
        return self._newest

    def _rows_sql(self, commit: int | str, parts: tuple[str, ...] = (CURRENT, CLOSED)) -> str:
        columns = ", ".join(f"v.`{c}`" for c in S.names(S.DIMENSION))
        chosen = {
            CURRENT: f"SELECT {columns} FROM {self.versions} v WHERE part = '{CURRENT}' AND commit_id = {commit}",
            CLOSED: f"SELECT {columns} FROM {self.versions} v WHERE part = '{CLOSED}' AND commit_id <= {commit} "
                    f"AND NOT EXISTS (SELECT 1 FROM {self.versions} r WHERE r.part = '{REOPENED}' "
                    f"AND r.commit_id <= {commit} AND r.commit_id > v.commit_id "
                    "AND r.customer_sur_id = v.customer_sur_id)",
        }
        return " UNION ALL ".join(chosen[part] for part in parts)

    def rows(self, commit: int | None = None, *parts: str) -> DataFrame:
        """The dimension as of a commit (the newest finished one by default).

        With ``parts``, only its closed or its current versions.
        """
        return self.spark.sql(self._rows_sql(self.newest() if commit is None else commit, parts or (CURRENT, CLOSED)))

    # writing
    def load(self, dim: DataFrame, run_id: str | None = None) -> None:
        """Make ``dim`` the stored dimension, split by its current flag.

        With ``run_id``, as the state that this run left.
        """
        past = self.rows(None, CLOSED).withColumn("part", F.lit(REOPENED)) if self.newest() else None
        self.commit(self._write(S.bind(dim, S.DIMENSION), past), run_id)

    def merge(self, batch: DataFrame, run_id: str, check: BatchCheck | None = None) -> int:
        """Write the state after merging one customer batch, by the rules of
        :func:`sedimart.operators.scd2.apply_batch`.

        Raises :class:`~sedimart.operators.scd2.BatchRejected` before anything is
        written. The new state stays invisible until :meth:`commit` is given the
        number returned.
        """
        checked(batch, run_id, check)
        return self.upsert(dimension_changes(batch, self.rows(None, CURRENT), run_id))

    def upsert(self, changes: DataFrame) -> int:
        """Write the state after upserting ``changes`` on ``customer_sur_id``.

        ``changes`` has the dimension's columns and ``__insert``, which marks rows
        whose key no current version has. Only current versions are read whole;
        of the closed ones, just those whose key is in ``changes`` are copied.
        """
        changes = changes.persist()
        try:
            changes.count()  # once stored, Spark knows their size when it plans the joins with the dimension
            return self._write(replace_changed(self.rows(None, CURRENT), changes),
                               self._delivered_anew(changes.where("__insert")))
        finally:
            changes.unpersist()

    def replay(self, tl: DataFrame) -> int:
        """Write the state after many runs, given their timeline over the current versions.

        See :func:`sedimart.operators.history.timeline`.
        """
        return self._write(H.versions(tl), self._delivered_anew(H.delivered_keys(tl)))

    def _delivered_anew(self, keys: DataFrame) -> DataFrame:
        return (self.rows(None, CLOSED).join(keys.select("customer_sur_id"), "customer_sur_id", "left_semi")
                .withColumn("part", F.lit(REOPENED)))

    def _write(self, rows: DataFrame, reopened: DataFrame | None = None) -> int:
        commit = self.newest() + 1
        parted = rows.withColumn("part", F.when(F.col("current"), F.lit(CURRENT)).otherwise(F.lit(CLOSED)))
        if reopened is not None:
            parted = parted.unionByName(reopened)
        counts = Observation()
        parted = parted.observe(counts, *(F.count_if(F.col("part") == part).alias(part) for part in (CLOSED, CURRENT)))
        # The commit has a folder of its own, so whatever a stopped attempt left there goes first.
        parted.write.mode("overwrite").partitionBy("part").parquet(f"{self.location}/versions/commit_id={commit}")
        parts = " ".join(f"PARTITION (commit_id = {commit}, part = '{part}')" for part in (CLOSED, CURRENT, REOPENED))
        self.spark.sql(f"ALTER TABLE {self.versions} ADD IF NOT EXISTS {parts}")
        self._written[commit] = counts.get
        return commit

    def commit(self, commit: int, run_id: str | None = None) -> None:
        """Make a written state the one that readers see, and remove the current versions it replaces."""
        run = "NULL" if run_id is None else f"'{checked_run_id(run_id)}'"
        # One row in one file, so that it appears whole or not at all.
        counts = self._written[commit]
        self.spark.sql(f"INSERT INTO {self.commits} VALUES ({commit}, {run}, {counts[CLOSED]}, {counts[CURRENT]})")
        before, self._newest = self.newest(), commit
        if before in self._written:
            self._remove(before)

    def _remove(self, commit: int) -> None:
        # Only folders that this object wrote itself.
        remove_folder(self.spark, f"{self.location}/versions/commit_id={commit}/part={CURRENT}")
        self.spark.sql(f"ALTER TABLE {self.versions} DROP IF EXISTS PARTITION (commit_id = {commit}, part = '{CURRENT}')")

    def newest_run(self) -> str:
        """The last run whose merge is finished, empty before the first."""
        return self.commit_log().agg(F.max("run_id")).first()[0] or ""

    def growth(self, runs: DataFrame) -> DataFrame:
        """Stored closed and current versions after each of ``runs`` (a ``run_id`` column).

        A run without a commit, such as a rejected one, changed neither.
        """
        log = self.commit_log()
        states = runs.join(log, "run_id", "left").unionByName(log.where(F.col("run_id").isNull()))
        so_far = Window.orderBy(F.asc_nulls_first("run_id"))  # one row per run
        return states.select(
            "run_id", F.coalesce("closed_added", F.lit(0)).cast("long").alias("closed_added"),
            F.sum("closed_added").over(so_far).alias("closed_rows"),
            F.last("current_rows", ignorenulls=True).over(so_far).alias("current_rows"),
        ).where(F.col("run_id").isNotNull())

    def commit_log(self) -> DataFrame:
        """One row per finished commit: its number and run, the closed versions it added, and the current ones."""
        return self.spark.table(self.commits)
