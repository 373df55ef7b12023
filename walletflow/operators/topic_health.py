"""Checks and measures on a transaction topic before or after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from walletflow.sources.topics import MESSAGE_KEY

# Messages per (transaction, offset band) numbered by one window task; the
# band bounds the largest group any single task sorts, even for a hot key.
VERSION_BAND = 1 << 17


def load_counts(checked: DataFrame) -> DataFrame:
    """One row: messages read, bad, good rows submitted and distinct keys among good ones."""
    return checked.agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(F.col("is_bad")).alias("messages_bad"),
        F.count_if(~F.col("is_bad")).alias("rows_submitted"),
        F.count_distinct(F.when(~F.col("is_bad"), F.col("transaction_id"))).alias("keys_written"),
    )


def violations(checked: DataFrame) -> DataFrame:
    """One row per (message, reason) for bad messages."""
    return checked.filter(F.col("is_bad")).select(
        "partition", "offset", F.explode("reasons").alias("reason"))


def dead_letter_summary(checked: DataFrame) -> DataFrame:
    """Rejected messages per arrival date and reason."""
    return (checked.filter(F.col("is_bad"))
            .select(F.to_date("timestamp").alias("arrival_date"), F.explode("reasons").alias("reason"))
            .groupBy("arrival_date", "reason").agg(F.count(F.lit(1)).alias("messages")))


def message_lateness(checked: DataFrame) -> DataFrame:
    """Per arrival date: good messages, how many arrived over an hour or over
    eight days after their event time, how many ahead of it, and the worst."""
    late = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("timestamp")) / F.lit(1e6)
    good = checked.filter(~F.col("is_bad")).select(
        F.to_date("timestamp").alias("arrival_date"), late.alias("lateness"))
    return good.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness") > 3600).alias("late_over_hour"),
        F.count_if(F.col("lateness") > 691200).alias("late_over_8_days"),
        F.count_if(F.col("lateness") < 0).alias("ahead"),
        F.max("lateness").cast("double").alias("max_lateness_seconds"),
    )


def offset_gaps(*dumps: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, extremes, holes and repeated rows.

    The distinct count is planned as an aggregate on (topic, partition,
    offset) followed by one on (topic, partition), both with map-side
    partial steps, so a very busy partition is not handled by one task.
    """
    rows = None
    for dump in dumps:
        part = dump.select(*MESSAGE_KEY)
        rows = part if rows is None else rows.unionByName(part)
    per_offset = rows.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("copies").alias("__rows"),
    )
    return out.select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        (F.col("__rows") - F.col("messages")).alias("repeated_rows"),
    )


def duplicate_deliveries(checked: DataFrame) -> DataFrame:
    """Transactions carried by two or more readable messages.

    ``distinct_values`` counts distinct message bytes via their SHA-256
    digest, which keeps the shuffle small; ``identical_redeliveries`` is
    deliveries minus distinct values. ``checked`` needs a ``value`` column.
    """
    readable = checked.filter(~F.col("corrupt") & F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.unhex(F.sha2(F.col("value"), 256)).alias("digest"))
    per_value = readable.groupBy("transaction_id", "digest").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("transaction_id").agg(
        F.sum("n").alias("deliveries"), F.count(F.lit(1)).alias("distinct_values"))
    return out.filter(F.col("deliveries") >= 2).select(
        "transaction_id", "deliveries", "distinct_values",
        (F.col("deliveries") - F.col("distinct_values")).alias("identical_redeliveries"))


def transaction_versions(checked: DataFrame, band: int = VERSION_BAND) -> DataFrame:
    """Every good message numbered per transaction by (offset, partition).

    A window over the whole transaction would send a hot transaction to one
    task. Instead messages are numbered inside (transaction, offset band)
    groups and shifted by the counts of the earlier bands, which come from a
    small aggregate; the last version is the one a load keeps.
    """
    good = checked.filter(~F.col("is_bad")).select(
        "transaction_id", "partition", "offset", F.col("timestamp").alias("arrival"),
        "status", F.col("event_time").alias("transaction_time"),
        F.floor(F.col("offset") / F.lit(band)).alias("__band"))
    per_band = good.groupBy("transaction_id", "__band").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("transaction_id").orderBy("__band").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("transaction_id")
    bands = per_band.select(
        "transaction_id", "__band",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"),
        F.sum("__n").over(whole).alias("__total"))
    local = Window.partitionBy("transaction_id", "__band").orderBy("offset", "partition")
    numbered = good.withColumn("__local", F.row_number().over(local)).join(
        bands, ["transaction_id", "__band"])
    version = (F.col("__before") + F.col("__local")).cast("int")
    return numbered.select(
        "transaction_id", version.alias("version"), "partition", "offset", "arrival", "status",
        "transaction_time", (version == F.col("__total")).alias("is_latest"))
