"""Seeded synthetic transactions and user activity, at any size.

Rows come from ``spark.range(n)``; every draw is a hash of (seed, field,
row id), so the same parameters give the same rows on any cluster and any
number of partitions, and generation is one narrow stage with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from walletflow.functions.calendar import iso_text, ntz_literal
from walletflow.schemas import ACTIVITY_TOPIC, TRANSACTION_TOPIC

# Value lists the producer draws from.
TRANSACTION_TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT", "INTERNATIONAL"]
CURRENCIES = ["USD", "EUR", "GBP", "JPY", "CAD"]
STATUSES = ["COMPLETED", "PENDING", "FAILED", "REVERSED"]
CATEGORIES = ["FOOD", "SHOPPING", "ENTERTAINMENT", "TRAVEL", "UTILITIES", "OTHER"]
ACTIVITY_TYPES = ["LOGIN", "LOGOUT", "VIEW_TRANSACTION", "UPDATE_PROFILE", "CHANGE_PASSWORD", "ADD_CARD"]
PLATFORMS = ["WEB", "ANDROID", "IOS", "API"]


def uniform(seed: int, field: str) -> Column:
    """A uniform draw in [0, 1) from 53 bits of xxhash64(seed, field, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col("id"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def randint(seed: int, field: str, lo: int, hi: int) -> Column:
    """Integer in [lo, hi], both inclusive."""
    return (F.lit(lo) + F.floor(uniform(seed, field) * (hi - lo + 1))).cast("bigint")


def choice(seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (randint(seed, field, 1, len(values))).cast("int"))


def uuid4_text(seed: int, field: str) -> Column:
    """Version-4 UUID text from the MD5 of (seed, field, id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), F.col("id").cast("string")))
    variant = F.element_at(F.array(*[F.lit(c) for c in "89ab"]),
                           (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4 + 1))
    return F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
                    F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
                    F.substring(h, 21, 12))


def recent_time(seed: int, field: str, anchor: dt.datetime) -> Column:
    """``anchor`` minus 0-7 days, 0-23 hours, 0-59 minutes and 0-59 seconds."""
    back = F.make_dt_interval(randint(seed, field + ".days", 0, 7), randint(seed, field + ".hours", 0, 23),
                              randint(seed, field + ".minutes", 0, 59),
                              randint(seed, field + ".seconds", 0, 59).cast("decimal(18,6)"))
    return ntz_literal(anchor.isoformat(sep=" ")) - back


def ip_address(seed: int, field: str) -> Column:
    return F.concat_ws(".", *[randint(seed, f"{field}.{i}", 1, 255).cast("string") for i in range(4)])


def latest_arrival(messages: DataFrame) -> dt.datetime:
    """The newest arrival in a topic dump: the generators' stand-in for now."""
    return messages.agg(F.max("timestamp").alias("t")).first()["t"]


def generate_transactions(spark: SparkSession, n: int, seed: int, anchor: dt.datetime,
                          with_id: bool = False) -> DataFrame:
    """``n`` transactions with the producer's value distributions; ``with_id``
    keeps the row number ``id`` (0 to n-1) in front."""
    s = seed
    base = spark.range(n)
    cents = randint(s, "amount", 100, 2_000_000)
    return base.select(
        *([F.col("id")] if with_id else []),
        uuid4_text(s, "transaction_id").alias("transaction_id"),
        randint(s, "user_id", 1, 1000).alias("user_id"),
        choice(s, "transaction_type", TRANSACTION_TYPES).alias("transaction_type"),
        (cents.cast("double") / 100).alias("amount"),
        choice(s, "currency", CURRENCIES).alias("currency"),
        choice(s, "status", STATUSES).alias("status"),
        recent_time(s, "transaction_time", anchor).alias("transaction_time"),
        F.when(uniform(s, "merchant_id.null") > 0.3,
               F.concat(F.lit("MERCH-"), randint(s, "merchant_id", 1000, 9999).cast("string"))).alias("merchant_id"),
        F.when(uniform(s, "category.null") > 0.2, choice(s, "category", CATEGORIES)).alias("category"),
        (F.lit(24.0) + uniform(s, "latitude") * 25.0).alias("latitude"),
        (F.lit(-125.0) + uniform(s, "longitude") * 59.0).alias("longitude"),
        F.concat(F.lit("DEV-"), randint(s, "device_id", 10000, 99999).cast("string")).alias("device_id"),
        ip_address(s, "ip_address").alias("ip_address"),
    )


def generate_user_activity(spark: SparkSession, n: int, seed: int, anchor: dt.datetime,
                           with_id: bool = False) -> DataFrame:
    """``n`` user activities with the producer's value distributions."""
    s = seed
    return spark.range(n).select(
        *([F.col("id")] if with_id else []),
        uuid4_text(s, "activity_id").alias("activity_id"),
        randint(s, "user_id", 1, 1000).alias("user_id"),
        choice(s, "activity_type", ACTIVITY_TYPES).alias("activity_type"),
        choice(s, "platform", PLATFORMS).alias("platform"),
        recent_time(s, "activity_time", anchor).alias("activity_time"),
        F.concat(F.lit("DEV-"), randint(s, "device_id", 10000, 99999).cast("string")).alias("device_id"),
        ip_address(s, "ip_address").alias("ip_address"),
        uuid4_text(s, "session_id").alias("session_id"),
        (uniform(s, "success") > 0.1).alias("success"),
    )


def place_after(messages: DataFrame, existing: DataFrame, topic: str) -> DataFrame:
    """Give new messages (with a 0-based ``seq``) partitions and offsets that
    follow every existing offset of ``topic``'s partitions, round-robin.

    The per-partition high-water marks are one row per topic partition.
    """
    marks = (existing.filter(F.col("topic") == topic).groupBy("partition")
             .agg((F.max("offset") + 1).alias("next")))
    marks_rows = marks.orderBy("partition").collect()
    if not marks_rows:
        parts = [(0, 0)]
    else:
        parts = [(r["partition"], r["next"]) for r in marks_rows]
    p = len(parts)
    slot = (F.col("seq") % p).cast("int")
    part_of = F.element_at(F.array(*[F.lit(a) for a, _ in parts]), slot + 1)
    next_of = F.element_at(F.array(*[F.lit(b).cast("bigint") for _, b in parts]), slot + 1)
    return messages.select(
        F.lit(topic).alias("topic"), part_of.cast("int").alias("partition"),
        (next_of + F.floor(F.col("seq") / p)).cast("bigint").alias("offset"),
        F.current_timestamp().cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), "value")


def publish(spark: SparkSession, records: DataFrame, time_column: str, existing: DataFrame,
            topic: str, folder: str) -> DataFrame:
    """Append ``records`` as messages of ``topic`` to a dump folder."""
    with_seq = records.withColumn("seq", F.col("id")) if "id" in records.columns else records
    iso = iso_text(F.col(time_column))
    fields = [c for c in records.columns if c not in ("id", "seq")]
    record = F.struct(*[(iso if c == time_column else F.col(c)).alias(c) for c in fields])
    msgs = with_seq.select("seq", F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))
    out = place_after(msgs, existing, topic)
    out.write.mode("append").parquet(folder)
    return out


def publish_test_data(spark: SparkSession, transactions: DataFrame, activities: DataFrame,
                      txn_dump: DataFrame, activity_dump: DataFrame, folder: str) -> DataFrame:
    """Publish generated transactions and activities to their two topics
    under ``folder`` and return the published messages read back."""
    publish(spark, transactions, "transaction_time", txn_dump, TRANSACTION_TOPIC, f"{folder}/transactions")
    publish(spark, activities, "activity_time", activity_dump, ACTIVITY_TOPIC, f"{folder}/user-activity")
    back = spark.read.parquet(f"{folder}/transactions").unionByName(spark.read.parquet(f"{folder}/user-activity"))
    return back.select("topic", "partition", "offset", "value")
