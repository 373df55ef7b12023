"""The last login before a transaction: an as-of join of facts and activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from walletflow.operators.users import successful_login

_LOGIN = "struct<activity_time: timestamp_ntz, activity_id: string, device_id: string>"


def with_last_login(facts: DataFrame, activities: DataFrame, band: str = "hour") -> DataFrame:
    """Each fact with the latest successful login of its account up to its time.

    Facts and logins of an account are put in order of time, and the largest login
    so far (by time, then id) is carried along. An account with very many events is
    cut into bands of time: a window works within a band, and the last login of all
    earlier bands comes from a second one over a single row for each band.

    Adds ``login_id``, ``login_time`` and ``same_device``, which is null where there
    is no login or either device is unknown.
    """
    login = F.struct("activity_time", "activity_id", "device_id")
    logins = activities.filter(successful_login()).select(
        F.col("user_id").cast("bigint").alias("__user"), F.col("activity_time").alias("__time"),
        login.cast(_LOGIN).alias("__login"), F.lit(None).cast(facts.schema).alias("__fact"))
    payments = facts.select(
        F.col("user_id").cast("bigint").alias("__user"), F.col("transaction_time").alias("__time"),
        F.lit(None).cast(_LOGIN).alias("__login"), F.struct(*facts.columns).alias("__fact"))
    events = payments.unionByName(logins).withColumn("__band", F.date_trunc(band, "__time"))

    before = Window.partitionBy("__user").orderBy("__band").rowsBetween(Window.unboundedPreceding, -1)
    bands = events.groupBy("__user", "__band").agg(F.max("__login").alias("__last")).select(
        "__user", "__band", F.max("__last").over(before).alias("__earlier"))
    # A range takes in all events of the same time, so a login at the very moment counts.
    so_far = Window.partitionBy("__user", "__band").orderBy("__time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (events.withColumn("__within", F.max("__login").over(so_far))
             .filter(F.col("__fact").isNotNull())
             .join(bands, ["__user", "__band"])
             .select("__fact.*", F.coalesce("__within", "__earlier").alias("__login")))
    return found.select(
        *facts.columns, F.col("__login.activity_id").alias("login_id"), F.col("__login.activity_time").alias("login_time"),
        (F.col("device_id") == F.col("__login.device_id")).alias("same_device"))
