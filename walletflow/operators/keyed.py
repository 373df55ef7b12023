"""The fact table stored by transaction, ready for large batches.

Rows lie in buckets by a hash of ``transaction_id``. A batch is dealt the same way
and merged bucket by bucket, so however large it is, stored facts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from walletflow.operators.transform import latest_per_key
from walletflow.schemas import FACT_COLUMNS, FACT_NAMES, ddl
from walletflow.sources.warehouse import FACTS_BY_KEY, Warehouse, work_folder

KEY = "transaction_id"


def _put(wh: Warehouse, rows: DataFrame, buckets: int) -> None:
    """Write ``rows`` in buckets to a new folder, then point the table at it."""
    folder = work_folder(wh.spark, FACTS_BY_KEY)
    written = f"{wh.database}.{folder.rsplit('/', 1)[1].replace('-', '_')}"
    rows.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", folder).saveAsTable(written)
    wh.spark.sql(f"ALTER TABLE {wh.name(FACTS_BY_KEY)} SET LOCATION '{folder}'")
    wh.spark.sql(f"DROP TABLE {written}")  # only its name: the files belong to the folder
    wh.spark.catalog.refreshTable(f"{wh.database}.{FACTS_BY_KEY}")


def write_facts_by_key(wh: Warehouse, facts: DataFrame, buckets: int = 64) -> None:
    """Create the table and fill it with ``facts``. Choose ``buckets`` so that one fits a task."""
    wh.create_namespace()
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(FACTS_BY_KEY)} ({ddl(FACT_COLUMNS)}) USING parquet "
                 f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS")
    _put(wh, facts.select(*FACT_NAMES).repartition(buckets, KEY), buckets)


def bucket_count(wh: Warehouse) -> int:
    about = wh.spark.sql(f"DESCRIBE EXTENDED {wh.name(FACTS_BY_KEY)}").where("col_name = 'Num Buckets'")
    return int(about.first()["data_type"])


def merged_by_key(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """``stored`` with every row of ``latest`` put in or replaced whole."""
    new = latest.select(F.col(KEY).alias("__key"), F.struct(*FACT_NAMES).alias("__new"))
    old = stored.select(F.col(KEY), F.struct(*FACT_NAMES).alias("__old"))
    return old.join(new, old[KEY] == new["__key"], "full").select(F.coalesce("__new", "__old").alias("__row")).select("__row.*")


def upsert_by_key(wh: Warehouse, incoming: DataFrame) -> None:
    """Upsert fact rows (every version, with ``partition`` and ``offset``) into the table."""
    latest = latest_per_key(incoming, KEY, ["offset", "partition"], list(FACT_NAMES))
    _put(wh, merged_by_key(wh.table(FACTS_BY_KEY), latest), bucket_count(wh))
