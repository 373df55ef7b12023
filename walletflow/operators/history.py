"""Every state a transaction has had, and what was known at a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletflow.functions.validation import warehouse_row
from walletflow.schemas import FACT_NAMES

STATE_NAMES = [name for name in FACT_NAMES if name != "etl_updated_at"]
HISTORY_NAMES = [*STATE_NAMES, "valid_from", "valid_to"]


def fact_history(checked: DataFrame) -> DataFrame:
    """One row for each period in which a transaction's values stay the same.

    A message takes effect when it arrives, unless one with a larger (offset,
    partition) came before it or at the same time. ``valid_to`` is when the next
    period begins, null for the values that hold now.

    Messages are compared within one hour of arrival. What earlier hours leave
    behind, and when a later one brings a change, is worked out on one row per
    transaction and hour, so a transaction with very many messages is split.
    """
    good = warehouse_row(checked.where("NOT is_bad"), F.lit(None).cast("timestamp_ntz"))
    moments = (
        good.select("transaction_id", "timestamp", F.struct("offset", "partition").alias("place"), F.struct(*STATE_NAMES).alias("state"))
        .groupBy("transaction_id", F.date_trunc("hour", "timestamp").alias("hour"), "timestamp")
        .agg(F.max(F.struct("place", "state")).alias("latest"))
        .checkpoint()
    )
    hour = ["transaction_id", "hour"]
    by_hour = Window.partitionBy("transaction_id").orderBy("hour")
    in_hour = Window.partitionBy(*hour).orderBy("timestamp")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    later = by_hour.rowsBetween(1, Window.unboundedFollowing)

    left_behind = moments.groupBy(*hour).agg(F.max("latest").alias("latest")).select(*hour, F.max("latest").over(earlier).alias("before"))
    best_so_far = F.max("latest.place").over(in_hour.rowsBetween(Window.unboundedPreceding, 0))
    changes = (
        moments.join(left_behind, hour)
        .withColumn("best", best_so_far)
        .where("latest.place = best AND (before IS NULL OR latest.place > before.place)")
        .withColumn("previous", F.coalesce(F.lag("latest").over(in_hour), "before"))
        .where("previous IS NULL OR NOT latest.state <=> previous.state")
        .select(*hour, "timestamp", "latest.state")
        .checkpoint()
    )
    next_hours = changes.groupBy(*hour).agg(F.min("timestamp").alias("first")).select(*hour, F.min("first").over(later).alias("after"))
    return (
        changes.join(next_hours, hour)
        .withColumn("valid_to", F.coalesce(F.lead("timestamp").over(in_hour), "after"))
        .select("state.*", F.col("timestamp").alias("valid_from"), "valid_to")
    )


def day_close_restatement(history: DataFrame) -> DataFrame:
    """Completed volume of each day as known at its end, and as known now.

    A day ends at the next midnight; what arrives at that very moment still
    counts. Each state counts under its own date, currency and type.
    """
    close = F.date_add("event_date", 1).cast("timestamp_ntz")
    at_close = (F.col("valid_from") <= close) & (F.col("valid_to").isNull() | (F.col("valid_to") > close))
    now = F.col("valid_to").isNull()
    nothing = F.lit(0).cast("decimal(29,4)")
    return (
        history.where("status = 'COMPLETED'")
        .withColumn("event_date", F.to_date("transaction_time"))
        .where(at_close | now)
        .groupBy("event_date", "currency", "transaction_type")
        .agg(
            F.count_if(at_close).alias("closed_transactions"),
            F.coalesce(F.sum(F.when(at_close, F.col("amount"))), nothing).alias("closed_amount"),
            F.count_if(now).alias("final_transactions"),
            F.coalesce(F.sum(F.when(now, F.col("amount"))), nothing).alias("final_amount"),
        )
    )
