"""Topic dumps: files holding the columns of Spark's Kafka source.

A dump may repeat a message (same topic, partition and offset, same bytes);
:func:`unique_messages` keeps one copy. Deduplication is an aggregate, so
Spark collapses repeated copies map-side before the shuffle even when one
message is repeated very many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from walletflow.schemas import DEFAULT_BATCH_SIZE, MESSAGE_SCHEMA, TRANSACTION_TOPIC

MESSAGE_KEY = ["topic", "partition", "offset"]


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump written as Parquet, spread over the cluster's cores."""
    return spread(spark.read.parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has
    cores (a small dump is often a single row group, which Spark cannot
    split), so decoding runs on every core. Large dumps pass unchanged.

    Round-robin rather than hashing on the message key: a key repeated very
    many times must still be collapsed map-side by the deduplication.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting: str = "earliest", ending: str = "latest") -> DataFrame:
    """Read a live Kafka topic from ``starting`` to ``ending`` offsets.

    Needs the spark-sql-kafka package on the cluster; the columns match a
    dump, with ``timestamp`` taken as zone-less arrival time.
    """
    df = (spark.read.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic)
          .option("startingOffsets", starting)
          .option("endingOffsets", ending)
          .load())
    return df.select("topic", "partition", "offset",
                     F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "key", "value")


#: Session setting with the servers of a live broker, such as ``broker1:9092,broker2:9092``.
BROKERS = "spark.walletflow.kafka.servers"


def brokers(spark: SparkSession) -> str | None:
    """The live broker that the session names, if any."""
    return spark.conf.get(BROKERS, None)


def stream_kafka(spark: SparkSession, bootstrap_servers: str, *names: str) -> DataFrame:
    """Live topics as a stream from their earliest offset, with the columns of a dump."""
    df = (spark.readStream.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", ",".join(names))
          .option("startingOffsets", "earliest")
          .load())
    return df.select("topic", "partition", "offset",
                     F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "key", "value")


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated dump rows are copies."""
    return messages.dropDuplicates(MESSAGE_KEY)


def scan_topic(messages: DataFrame, topic: str = TRANSACTION_TOPIC) -> DataFrame:
    """Every message of ``topic`` once, raw: nothing is decoded or filtered."""
    return unique_messages(messages.filter(F.col("topic") == topic)).select(
        "topic", "partition", "offset", "timestamp", "value")


def first_messages(messages: DataFrame, n: int | None = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The first ``n`` messages by (offset, partition); ``None`` or 0 means all.

    Spark plans ``orderBy().limit(n)`` as a per-partition top-n plus a merge,
    so only ``n`` rows per task travel.
    """
    unique = unique_messages(messages)
    ordered = unique.orderBy("offset", "partition")
    return ordered.limit(n) if n else ordered


def message_schema():
    return MESSAGE_SCHEMA
