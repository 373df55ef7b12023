"""User-activity messages into a typed activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from walletflow.functions.json_codec import decode
from walletflow.functions.validation import parse_local_time
from walletflow.operators.transform import latest_per_key
from walletflow.schemas import ACTIVITY_FIELDS, ACTIVITY_NAMES
from walletflow.sources.topics import MESSAGE_KEY


def decoded_activities(messages: DataFrame) -> DataFrame:
    """Activity messages, decoded, with ``reasons`` and ``is_bad``; copies stay.

    Bad: unreadable (as for transactions), a missing ``activity_id``,
    ``user_id`` or ``activity_time``, or a time that is not a local ISO
    date-time.
    """
    d = decode(messages, ACTIVITY_FIELDS)
    d = d.withColumn("__time", parse_local_time(F.col("activity_time")))
    checks = [F.when(F.col(f.name).isNull(), F.lit(f"missing:{f.name}")) for f in ACTIVITY_FIELDS if f.required]
    checks.append(F.when(F.col("activity_time").isNotNull() & F.col("__time").isNull(), F.lit("bad_time")))
    reasons = F.when(F.col("corrupt"), F.array(F.lit("unreadable"))).otherwise(F.array_compact(F.array(*checks)))
    d = d.withColumn("reasons", reasons).withColumn("is_bad", F.size("reasons") > 0)
    d = d.withColumn("activity_time", F.col("__time"))
    return d.select(*MESSAGE_KEY, "timestamp", "value", *ACTIVITY_NAMES, "reasons", "is_bad")


def checked_activities(messages: DataFrame) -> DataFrame:
    """Each message of :func:`decoded_activities` once."""
    return decoded_activities(messages).dropDuplicates(MESSAGE_KEY)


def latest_activities(checked: DataFrame) -> DataFrame:
    """One row per activity: the good message with the largest (offset, partition)."""
    good = checked.filter(~F.col("is_bad"))
    return latest_per_key(good, "activity_id", ["offset", "partition"], list(ACTIVITY_NAMES))


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("is_bad")).select("partition", "offset", "value", "reasons")


def daily_summary(activities: DataFrame) -> DataFrame:
    """Activities, logins, failures and distinct devices per account and event date."""
    return activities.groupBy("user_id", F.to_date("activity_time").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(F.col("activity_type") == "LOGIN").alias("logins"),
        F.count_if(~F.col("success")).alias("failures"),
        F.count_distinct("device_id").alias("distinct_devices"))
