"""The warehouse: databases, the layer tables and the consumer view.

Tables are external Parquet tables under one storage root, written and read
through the catalog by name. The run-partitioned tables use a static
``partition`` string column holding the run id (never an event date); the
dimension keeps its closed and current versions apart (see
:mod:`sedimart.plans.dimension`). Definitions live in the catalog and rows in
files, so a warehouse whose catalog is lost can be opened again over its root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sedimart.plans.dimension import SplitDimension
from sedimart.session import make_folder
from sedimart.sources import schemas as S

CUSTOMER, ORDERS, DIM_CUSTOMER, FCT_ORDERS, SALES_MART = (
    "customer", "orders", "dim_customer", "fct_orders", "sales_mart")
VALIDATION_RESULTS = "validation_results"

# name -> (schema, partitioned by run id)
TABLES: dict[str, tuple[S.StructType, bool]] = {
    CUSTOMER: (S.BRONZE_CUSTOMER, True),
    ORDERS: (S.BRONZE_ORDERS, True),
    DIM_CUSTOMER: (S.DIMENSION, False),
    FCT_ORDERS: (S.FCT_ORDERS, True),
    SALES_MART: (S.SALES_MART, True),
    VALIDATION_RESULTS: (S.VALIDATION_RESULT, False),
}


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"identifier {name!r} is not plain")
    return f"`{name}`"


class Warehouse:
    """One storage root holding a database of layer tables and a consumer database.

    A table's files lie at ``<root>/<table>``, whatever the databases are called.
    The databases' own folders stay empty, so that dropping a database, which
    removes its folder, takes no rows with it.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 consumer_database: str | None = None):
        suffix = uuid.uuid4().hex[:8]
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"sales_{suffix}"
        self.consumer_database = consumer_database or f"sales_consumer_{suffix}"
        self.dimension = SplitDimension(spark, _ident(self.database), DIM_CUSTOMER, self.location(DIM_CUSTOMER))

    # names and locations
    def table(self, name: str) -> str:
        return f"{_ident(self.database)}.{_ident(name)}"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _create_database(self, name: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)} LOCATION '{self.root}/databases/{name}'")

    @property
    def view(self) -> str:
        return f"{_ident(self.consumer_database)}.{_ident(SALES_MART)}"

    def read(self, name: str) -> DataFrame:
        """Read a table by name through the catalog, under its declared schema."""
        schema = TABLES[name][0]
        return S.bind(self.spark.table(self.table(name)), schema)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    # DDL
    def create_tables(self, names: list[str] | None = None) -> DataFrame:
        """(Re)create the layer tables; returns (table, column, type) rows."""
        self._create_database(self.database)
        for name in names or list(TABLES):
            if name == DIM_CUSTOMER:
                self.dimension.create()
                continue
            self.create_table(name, *TABLES[name])
        return self.describe(names)

    def create_table(self, name: str, schema: S.StructType, partitioned: bool = True) -> None:
        """(Re)create one table, by default with a partition per run."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
        part = " PARTITIONED BY (`partition`)" if partitioned else ""
        self.spark.sql(f"CREATE TABLE {self.table(name)} ({S.ddl(schema)}) USING parquet"
                       f"{part} LOCATION '{self.location(name)}'")

    def recover(self) -> None:
        """Find the partitions of all tables again from the files under the root.

        Nothing is rewritten or loaded. A partition that no commit of the
        dimension lists stays invisible.
        """
        tables = {self.table(name): self.location(name) for name, (_, partitioned) in TABLES.items() if partitioned}
        for table, folder in {**tables, self.dimension.versions: f"{self.dimension.location}/versions"}.items():
            make_folder(self.spark, folder)  # a table never written to has none
            self.spark.sql(f"MSCK REPAIR TABLE {table}")

    def describe(self, names: list[str] | None = None) -> DataFrame:
        rows = []
        for name in names or list(TABLES):
            if self.exists(name):
                for f in self.spark.table(self.table(name)).schema.fields:
                    rows.append((name, f.name, f.dataType.simpleString()))
        return self.spark.createDataFrame(rows, "table_name string, column_name string, data_type string")

    def drop_tables(self, names: list[str] | None = None) -> list[str]:
        """Drop tables (files stay: they are external); drop the database only when empty.

        Returns the tables that remain.
        """
        for name in names or list(TABLES):
            if name == DIM_CUSTOMER:
                self.dimension.drop()
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.table(name)}")
        remaining = [t.name for t in self.spark.catalog.listTables(self.database)]
        if not remaining:
            self.spark.sql(f"DROP DATABASE IF EXISTS {_ident(self.database)}")
        return remaining

    def create_interface_view(self) -> str:
        """Consumer view of the newest gold partition, in its own database.

        Newest means the greatest run id in string order. The equality with a
        scalar subquery lets the scan prune to that one partition; the view is
        stored as SQL, so it follows later gold writes.
        """
        spark = self.spark
        self._create_database(self.consumer_database)
        gold = self.table(SALES_MART)
        spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS "
                  f"SELECT state_id, deliver_date AS delivery_date, num_orders FROM {gold} "
                  f"WHERE `partition` = (SELECT max(`partition`) FROM {gold})")
        return self.view

    def shown_run(self) -> DataFrame:
        """The consumer view's rows with the run id they come from, as ``partition``."""
        newest = self.read(SALES_MART).agg(F.max("partition").alias("partition"))
        return self.spark.table(self.view).join(F.broadcast(newest))

    def drop_interface_view(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.view}")
        if not self.spark.catalog.listTables(self.consumer_database):
            self.spark.sql(f"DROP DATABASE IF EXISTS {_ident(self.consumer_database)}")

    # initial contents
    def load_dimension(self, dim: DataFrame) -> None:
        """Make ``dim`` the stored dimension."""
        self.dimension.load(dim)

    def load_gold_history(self, mart: DataFrame) -> None:
        """Append stored gold partitions (run ids kept as text) to the gold table."""
        rows = mart.select(*S.names(S.MART), F.col("etl_inserted").cast("timestamp"),
                           F.col("partition").cast("string"))
        rows.write.insertInto(self.table(SALES_MART), overwrite=False)


def new_warehouse(spark: SparkSession, root: str, dim_base: DataFrame | None = None,
                  mart_history: DataFrame | None = None) -> Warehouse:
    """A warehouse with all tables created and optionally seeded."""
    wh = Warehouse(spark, root)
    wh.create_tables()
    if dim_base is not None:
        wh.load_dimension(dim_base)
    if mart_history is not None:
        wh.load_gold_history(mart_history)
    return wh


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Define the tables and the consumer view again over an existing storage root."""
    wh = Warehouse(spark, root)
    wh.create_tables()
    wh.recover()
    wh.create_interface_view()
    return wh
