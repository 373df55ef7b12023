"""The warehouse: a namespace in the Spark catalog holding Parquet tables.

``fact_transactions`` (one row per transaction, latest version), ``dim_time``
(one calendar row per distinct event time) and ``dim_users`` (declared, not
loaded). Tables are written through the catalog, so any metastore-backed
catalog can serve them. A rewrite goes to a new folder, and the table is
pointed at it once it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from walletflow.schemas import (
    DIM_TIME_COLUMNS,
    FACT_COLUMNS,
    WAREHOUSE_TABLES,
    ddl,
)

FACTS = "fact_transactions"
CALENDAR = "dim_time"
USERS = "dim_users"
FACTS_BY_DATE = "fact_transactions_by_date"
FACTS_BY_KEY = "fact_transactions_by_key"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir``; there is no machine-local fallback,
    because on a cluster every executor must see what another one wrote.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    if not sc.getCheckpointDir():
        # Reliable DataFrame checkpoints go to the same shared folder.
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_folder(spark)}/walletflow/{label}-{uuid.uuid4().hex[:12]}"


def conform(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` in declared order with declared types."""
    return df.select(*[F.col(c.name).cast(c.data_type).alias(c.name) for c in columns])


@dataclass
class Warehouse:
    """Handle on one warehouse namespace."""

    spark: SparkSession
    database: str
    location: str | None = None

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    # -- creation -----------------------------------------------------------
    def create_namespace(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def init(self) -> list[str]:
        """Create the namespace and the three tables when missing.

        Existing tables and their rows are left untouched, so running it
        twice is harmless. Returns the tables it created.
        """
        self.create_namespace()
        created = []
        for table, columns in WAREHOUSE_TABLES.items():
            if not self.exists(table):
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl(columns)}) USING parquet")
                created.append(table)
        return created

    def create_facts_by_date(self) -> None:
        """Fact table split into one folder per event date (``transaction_date``)."""
        self.create_namespace()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(FACTS_BY_DATE)} "
            f"({ddl(FACT_COLUMNS)}, transaction_date date) USING parquet PARTITIONED BY (transaction_date)")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # -- reading ------------------------------------------------------------
    def table(self, table: str) -> DataFrame:
        """The table as it is now; the cached file listing is refreshed first,
        since other jobs (or streaming micro-batches) may have written it."""
        name = f"{self.database}.{table}"
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def facts(self) -> DataFrame:
        return self.table(FACTS)

    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    # -- writing ------------------------------------------------------------
    def append(self, table: str, rows: DataFrame) -> None:
        columns = self.table(table).columns
        rows.select(*columns).write.insertInto(f"{self.database}.{table}")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace a table's rows with ``rows``, which may read the table itself.

        The new rows are written once, to a new folder, and the table is then
        pointed at it. A failure before that leaves the table as it was.
        """
        columns = self.table(table).columns
        folder = work_folder(self.spark, table)
        rows.select(*columns).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def replace_dates(self, table: str, rows: DataFrame, emptied: list, column: str = "transaction_date") -> None:
        """Rewrite only the partitions of the dates in ``rows`` and drop the
        ``emptied`` ones; files of other dates are not touched.

        ``rows`` may read the table: old files go once all new ones are written.
        """
        conf = rows.sparkSession.conf  # a micro-batch has a session of its own
        previous = conf.get("spark.sql.sources.partitionOverwriteMode")
        conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            rows.select(*self.table(table).columns).write.mode("overwrite").insertInto(f"{self.database}.{table}")
        finally:
            conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        for day in emptied:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({column} = DATE'{day.isoformat()}')")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    @contextmanager
    def staging(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """A function that writes rows to a new table and reads them back; these tables are dropped at the end.

        They are compressed, so they take far less disk than checkpoints of the same rows.
        """
        made = []

        def stage(rows: DataFrame) -> DataFrame:
            made.append(f"staged_{uuid.uuid4().hex}")
            rows.write.saveAsTable(f"{self.database}.{made[-1]}")
            return self.table(made[-1])

        try:
            yield stage
        finally:
            for table in made:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    # -- set-up from files -------------------------------------------------------
    @classmethod
    def working_copy(cls, spark: SparkSession, tables_dir: str, label: str,
                     tables=(FACTS, CALENDAR), state: str | None = None) -> "Warehouse":
        """A warehouse under the shared folder, loaded from the Parquet tables
        ``{tables_dir}/{name}.parquet``; the files are only read.

        It is a fresh one unless ``state`` names it: then the first call loads it
        and later calls find it as it was left.
        """
        wh = cls.named(spark, label, state)
        wh.init()
        for table in tables:
            if not wh.marked(table):
                columns = WAREHOUSE_TABLES[table]
                wh.replace(table, conform(spark.read.parquet(f"{tables_dir}/{table}.parquet"), columns))
                wh.mark(table)
        return wh

    @classmethod
    def named(cls, spark: SparkSession, label: str, state: str | None = None) -> "Warehouse":
        """The namespace that belongs to ``state``, or a fresh one."""
        if state is None:
            return cls(spark, f"wf_{label.replace('-', '_')}_{uuid.uuid4().hex[:10]}", work_folder(spark, label))
        return cls(spark, f"wf_{state}", f"{shared_folder(spark)}/walletflow/{state}")

    def mark(self, table: str) -> None:
        """Note on the table that its first load is complete."""
        kind = self.spark.catalog.getTable(f"{self.database}.{table}").tableType
        self.spark.sql(f"ALTER {'VIEW' if kind == 'VIEW' else 'TABLE'} {self.name(table)} SET TBLPROPERTIES ('walletflow.loaded' = 'true')")

    def marked(self, table: str) -> bool:
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").where("key = 'walletflow.loaded'").count() > 0


def describe_schema(wh: Warehouse) -> DataFrame:
    """One row per column of the warehouse tables: table, column, position, type, nullability, key.

    Names, order and types are those of the catalog. It keeps no keys and no
    nullability of Parquet columns, so these are as declared.
    """
    declared = {(table, c.name): c for table, columns in WAREHOUSE_TABLES.items() for c in columns}
    rows = []
    for table in WAREHOUSE_TABLES:
        for i, c in enumerate(wh.spark.catalog.listColumns(f"{wh.database}.{table}"), 1):
            known = declared[table, c.name]
            rows.append((table, c.name, i, c.dataType, known.nullable, known.is_key))
    return wh.spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean, is_key boolean")


__all__ = ["Warehouse", "shared_folder", "work_folder", "conform", "describe_schema",
           "FACTS", "CALENDAR", "USERS", "FACTS_BY_DATE", "FACTS_BY_KEY", "DIM_TIME_COLUMNS"]
