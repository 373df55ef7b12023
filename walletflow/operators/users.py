"""The user dimension: every account seen, with its last login."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from walletflow.functions.validation import INT32_MAX, INT32_MIN
from walletflow.schemas import DIM_USERS_COLUMNS

#: Attributes that no transaction or activity carries.
ATTRIBUTES = ("username", "email", "country", "account_status", "registration_date", "user_type")


def successful_login() -> Column:
    return (F.col("activity_type") == "LOGIN") & F.col("success")


def accounts_seen(facts: DataFrame, activities: DataFrame) -> DataFrame:
    """(user_id, last_login) of every account in either table.

    One aggregate over both, so a very busy account is reduced before the shuffle.
    Activities with a ``user_id`` beyond 32 bits belong to no account.
    """
    logins = activities.filter(F.col("user_id").between(INT32_MIN, INT32_MAX)).select(
        F.col("user_id").cast("int").alias("user_id"), F.when(successful_login(), F.col("activity_time")).alias("login"))
    payers = facts.select("user_id", F.lit(None).cast("timestamp_ntz").alias("login"))
    return payers.unionByName(logins).groupBy("user_id").agg(F.max("login").alias("last_login"))


def merge_users(stored: DataFrame, seen: DataFrame, run_time: Column) -> DataFrame:
    """``dim_users`` after a load of the accounts ``seen``.

    Stored attributes stay, a stored login gives way only to a later one, and
    accounts that were not seen keep their row as it is.
    """
    new = seen.select("user_id", F.col("last_login").alias("__login"), F.lit(True).alias("__seen"))
    merged = stored.join(new, "user_id", "full").withColumns({
        "last_login": F.greatest("last_login", "__login"),
        "etl_updated_at": F.when(F.col("__seen"), run_time).otherwise(F.col("etl_updated_at"))})
    return merged.select(*[F.col(c.name).cast(c.data_type) for c in DIM_USERS_COLUMNS])
