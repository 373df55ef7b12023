"""A lasting archive of raw messages, so that loads can be repeated later."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from walletflow.sources.topics import MESSAGE_KEY, unique_messages
from walletflow.sources.warehouse import Warehouse
from walletflow.streaming.loads import days, run_stream

ARCHIVE = "topic_archive"
_COLUMNS = "partition int, `offset` bigint, timestamp timestamp_ntz, key binary, value binary, topic string, arrival_date date"


def create_archive(wh: Warehouse) -> None:
    """The archive table, split by topic and arrival date, when missing."""
    wh.create_namespace()
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(ARCHIVE)} ({_COLUMNS}) USING parquet "
                 "PARTITIONED BY (topic, arrival_date)")


def archive_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Add the messages of a micro-batch that the archive lacks, byte for byte.

    A repeated message has the arrival time of the first copy, so only the dates of
    the batch are searched and no state is kept between batches. A batch that is
    replayed after a stop adds what is still missing.
    """
    dated = batch.withColumn("arrival_date", F.to_date("timestamp"))
    known = wh.table(ARCHIVE).filter(F.col("arrival_date").isin(list(days(dated, "arrival_date")))).select(*MESSAGE_KEY)
    wh.append(ARCHIVE, unique_messages(dated).join(known, MESSAGE_KEY, "left_anti").hint("rebalance", "topic", "arrival_date"))


def archive_stream(wh: Warehouse, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Stream raw messages of any topics into the archive."""
    create_archive(wh)
    return run_stream(stream, lambda batch, _id: archive_batch(wh, batch), checkpoint, available_now)


def archived(wh: Warehouse) -> DataFrame:
    """All archived messages; its first six columns are those of a topic dump."""
    return wh.table(ARCHIVE).select("topic", "partition", "offset", "timestamp", "key", "value", "arrival_date")
