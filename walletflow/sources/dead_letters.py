"""Rejected messages on a topic of their own, for the team that has to correct them.

A dead letter has the rejected bytes as its value and says in its headers where
they came from, when they arrived and every rule they break. So the value can be
sent again as it is, and a null or unreadable one needs no wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

TOPIC = "wallet.transactions.dead-letter"

_HEADERS = "array<struct<key: string, value: binary>>"


def _header(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("key"), F.encode(value.cast("string"), "UTF-8").alias("value"))


def dead_letters(checked: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One unkeyed message (topic, key, value, headers) for each bad one of ``checked``."""
    reasons = F.transform(F.array_sort(F.array_distinct("reasons")), lambda reason: _header("reason", reason))
    place = F.array(_header("partition", F.col("partition")), _header("offset", F.col("offset")),
                    _header("arrival", F.col("timestamp")))
    return checked.filter("is_bad").select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value",
        F.concat(place, reasons).cast(_HEADERS).alias("headers"))


def publish(messages: DataFrame, folder: str, bootstrap_servers: str | None = None) -> None:
    """Send messages to a live broker where one is given, and else append them to a dump."""
    if bootstrap_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    else:
        messages.write.mode("append").parquet(folder)


def read_published(spark: SparkSession, folder: str, topic: str = TOPIC, bootstrap_servers: str | None = None) -> DataFrame:
    """The messages of the dead-letter topic with their headers."""
    if not bootstrap_servers:
        return spark.read.parquet(folder).filter(F.col("topic") == topic)
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("includeHeaders", "true").load()
            .select("topic", "key", "value", "headers"))


def decode(messages: DataFrame) -> DataFrame:
    """Where each dead letter came from, why it was rejected, and its bytes."""
    def values(name: str) -> Column:
        matching = F.filter("headers", lambda header: header["key"] == name)
        return F.transform(matching, lambda header: F.decode(header["value"], "UTF-8"))

    return messages.select(
        "topic", values("partition")[0].cast("int").alias("source_partition"),
        values("offset")[0].cast("bigint").alias("source_offset"),
        values("arrival")[0].cast("timestamp_ntz").alias("arrival"),
        values("reason").alias("reasons"), F.col("value").alias("payload"))
