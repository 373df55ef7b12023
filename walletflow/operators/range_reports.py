"""The six reports over a range of event dates, from one scan of those dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from walletflow.functions.calendar import calendar_columns
from walletflow.schemas import COMPLETED, FAILED, UNCATEGORIZED

#: What the reports group by; a report leaves the others null.
KEYS = {
    "year": "int", "month": "int", "day": "int", "hour": "int", "is_weekend": "boolean", "currency": "string",
    "transaction_type": "string", "category": "string", "user_id": "int",
    "lat_rounded": "decimal(5,1)", "lng_rounded": "decimal(5,1)",
}


def _memberships() -> dict[str, tuple[Column, dict[str, Column]]]:
    """For each report, which facts take part and the group that a fact belongs to."""
    parts = calendar_columns(F.col("transaction_time"))
    month = {name: parts[name] for name in ("year", "month")}
    date = {**month, "day": parts["day"]}
    kind = {"transaction_type": F.col("transaction_type")}
    completed = F.col("status") == COMPLETED
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return {
        "daily_transaction_volume": (completed, {**date, "currency": F.col("currency"), **kind}),
        "user_transaction_summary": (F.lit(True), {"user_id": F.col("user_id")}),
        "category_analysis": (completed, {**month, "category": F.coalesce("category", F.lit(UNCATEGORIZED))}),
        "hourly_patterns": (completed, {"hour": parts["hour"], "is_weekend": parts["is_weekend"]}),
        "geographic_distribution": (completed & located, {"lat_rounded": F.round("latitude", 1),
                                                          "lng_rounded": F.round("longitude", 1)}),
        "flagged_transactions": (F.col("is_flagged"), {**date, **kind}),
    }


#: Measures that only some reports have.
AVERAGED = ("category_analysis", "hourly_patterns", "geographic_distribution")
SPREAD = ("category_analysis",)
PER_ACCOUNT = ("user_transaction_summary",)


def reports_between(facts_by_date: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every row of the six reports over the facts of ``first`` to ``last``, both included.

    ``facts_by_date`` is split by ``transaction_date``, so only the folders of the
    range are read, and once: each fact is sent to all groups it belongs to, and one
    aggregate (partial before the shuffle) computes them all. ``report`` names the
    report; columns that it lacks are null. A range that ends before it begins is empty.
    """
    groups = [
        F.when(takes_part, F.struct(F.lit(report).alias("report"), *[
            keys.get(k, F.lit(None)).cast(t).alias(k) for k, t in KEYS.items()]))
        for report, (takes_part, keys) in _memberships().items()
    ]
    rows = facts_by_date.filter(F.col("transaction_date").between(F.lit(first), F.lit(last))).select(
        "amount", "status", "is_flagged", "transaction_time", F.inline(F.array_compact(F.array(*groups))))

    def only(reports: tuple[str, ...], measure: Column) -> Column:
        return F.when(F.col("report").isin(*reports), measure)

    return rows.groupBy("report", *KEYS).agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.sum("amount").cast("decimal(29,4)").alias("total_amount"),
        only(AVERAGED, F.avg("amount").cast("decimal(23,8)")).alias("avg_amount"),
        only(SPREAD, F.min("amount")).alias("min_amount"),
        only(SPREAD, F.max("amount")).alias("max_amount"),
        only(PER_ACCOUNT, F.count_if(F.col("status") == COMPLETED)).alias("successful_transactions"),
        only(PER_ACCOUNT, F.count_if(F.col("status") == FAILED)).alias("failed_transactions"),
        only(PER_ACCOUNT, F.count_if("is_flagged")).alias("flagged_transactions"),
        only(PER_ACCOUNT, F.max("transaction_time")).alias("latest_transaction"),
        only(PER_ACCOUNT, F.min("transaction_time")).alias("first_transaction"),
    )
