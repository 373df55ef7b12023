"""Further analyses of the fact table: approximate measures, top merchants
and accounts linked through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from walletflow.operators.components import connected_components
from walletflow.schemas import COMPLETED, UNCATEGORIZED


def approx_daily_active_users(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Facts per event date and a HyperLogLog++ estimate of distinct accounts
    (relative standard deviation ``rsd``), never above the fact count."""
    day = F.to_date("transaction_time").alias("event_date")
    out = facts.groupBy(day).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("user_id", rsd).alias("active_users"))
    return out.select("event_date", "transactions",
                      F.least("active_users", "transactions").cast("bigint").alias("active_users"))


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of completed
    amounts per category; each percentile is an amount of that category with
    rank error at most ``1/accuracy`` of the count.

    The sketch holds floating-point numbers, so a second pass finds the stored
    amount next to each of its answers.
    """
    names = ("p50", "p90", "p99")
    completed = facts.filter(F.col("status") == COMPLETED).select(
        F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)).alias("category"), "amount")
    sketches = completed.groupBy("category").agg(
        F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("__q"))
    apart = [F.abs(F.col("amount").cast("double") - F.col("__q")[i]) for i in range(len(names))]
    return completed.join(sketches, "category").groupBy("category").agg(
        F.count(F.lit(1)).alias("transactions"),
        *[F.min_by("amount", gap).cast("decimal(19,4)").alias(name) for name, gap in zip(names, apart, strict=True)])


def top_merchants(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` merchants with most completed transactions (ties by id),
    with exact amount and distinct accounts, ranked 1..k."""
    completed = facts.filter((F.col("status") == COMPLETED) & F.col("merchant_id").isNotNull())
    per = completed.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum("amount").cast("decimal(29,4)").alias("total_amount"),
        F.count_distinct("user_id").alias("distinct_users"))
    top = per.orderBy(F.desc("num_transactions"), F.asc("merchant_id")).limit(k)
    # The window sees only the k rows left after the top-k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("num_transactions"), F.asc("merchant_id"))).cast("int"))
    return ranked.select("rank", "merchant_id", "num_transactions", "total_amount", "distinct_users")


def shared_device_components(facts: DataFrame) -> DataFrame:
    """Accounts linked through shared devices, directly or in chains.

    Each account of a device is linked with the device's smallest account, so
    a device that very many accounts share gives no account pairs. The links
    are then resolved by :func:`connected_components`, whatever the length of
    the chains. ``component_id`` is the smallest account of a component.
    """
    uses = facts.filter(F.col("device_id").isNotNull()).select("device_id", F.col("user_id").cast("int")).distinct()
    least = uses.groupBy("device_id").agg(F.min("user_id").alias("least"))
    groups = connected_components(uses.join(least, "device_id"), "user_id", "least")
    members = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "root").select(
        F.col("node").alias("user_id"), F.col("root").alias("component_id"), "component_size")


def device_sharing_summary(facts: DataFrame) -> DataFrame:
    """Distinct accounts and transactions per device, most shared devices first.

    Devices are ranked through the few distinct account counts, so the window
    never holds the devices themselves.
    """
    devices = facts.filter(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.count_distinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("transactions"))
    above = Window.orderBy(F.desc("accounts")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = devices.groupBy("accounts").agg(F.count(F.lit(1)).alias("devices")).select(
        "accounts", (F.coalesce(F.sum("devices").over(above), F.lit(0)) + 1).alias("rank"))
    return devices.join(ranks, "accounts").select("rank", "device_id", "accounts", "transactions").orderBy(
        "rank", F.desc("transactions"))
