"""The six warehouse reports.

A report is a :class:`Report`: columns, keys, condition and order, from which its
SQL text is put together. The same text serves two ways: as a DataFrame
function over facts with calendar parts (:func:`timed_facts`), and as a named
SQL view over the warehouse tables (:func:`register_views`), which reads the
tables when queried.

Counting and summing are partial-then-final hash aggregates; sums of
``decimal(19,4)`` are exact ``decimal(29,4)`` and means ``decimal(23,8)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from walletflow.functions.calendar import calendar_columns

CALENDAR_PARTS = ("year", "month", "day", "hour", "is_weekend")


@dataclass(frozen=True)
class Report:
    """One grouped report: its columns in order, the ones it groups by, and its order."""

    columns: dict[str, str]
    keys: tuple[str, ...]
    condition: str = "true"
    order: str = ""
    needs_calendar: bool = True

    def sql(self, relation: str) -> str:
        shown = ", ".join(f"{expression} AS {name}" for name, expression in self.columns.items())
        groups = ", ".join(str(list(self.columns).index(key) + 1) for key in self.keys)
        text = f"SELECT {shown} FROM {relation} WHERE {self.condition} GROUP BY {groups}"
        return f"{text} ORDER BY {self.order}" if self.order else text


COMPLETED = "status = 'COMPLETED'"
_ROWS = "count(*)"
_TOTAL = "cast(sum(amount) AS decimal(29,4))"
_MEAN = "cast(avg(amount) AS decimal(23,8))"
_DATE = {part: f"cast({part} AS int)" for part in ("year", "month", "day")}

REPORTS = {
    "daily_transaction_volume": Report(
        {**_DATE, "num_transactions": _ROWS, "total_amount": _TOTAL, "currency": "currency",
         "transaction_type": "transaction_type"},
        keys=(*_DATE, "currency", "transaction_type"), condition=COMPLETED,
        order="year, month, day, currency, transaction_type"),
    "user_transaction_summary": Report(
        {"user_id": "cast(user_id AS int)", "total_transactions": _ROWS,
         "successful_transactions": f"count_if({COMPLETED})", "failed_transactions": "count_if(status = 'FAILED')",
         "flagged_transactions": "count_if(is_flagged)", "total_amount": _TOTAL,
         "latest_transaction": "max(transaction_time)", "first_transaction": "min(transaction_time)"},
        keys=("user_id",), needs_calendar=False),
    "category_analysis": Report(
        {"category": "ifnull(category, 'UNCATEGORIZED')", "num_transactions": _ROWS, "total_amount": _TOTAL,
         "avg_amount": _MEAN, "min_amount": "min(amount)", "max_amount": "max(amount)",
         "year": _DATE["year"], "month": _DATE["month"]},
        keys=("category", "year", "month"), condition=COMPLETED, order="year, month, total_amount DESC, category"),
    "hourly_patterns": Report(
        {"hour": "cast(hour AS int)", "num_transactions": _ROWS, "total_amount": _TOTAL,
         "avg_transaction_size": _MEAN, "is_weekend": "is_weekend"},
        keys=("hour", "is_weekend"), condition=COMPLETED, order="hour, is_weekend"),
    "geographic_distribution": Report(
        {"lat_rounded": "cast(round(latitude, 1) AS decimal(5,1))",
         "lng_rounded": "cast(round(longitude, 1) AS decimal(5,1))",
         "num_transactions": _ROWS, "total_amount": _TOTAL, "avg_amount": _MEAN},
        keys=("lat_rounded", "lng_rounded"), condition=f"{COMPLETED} AND latitude IS NOT NULL AND longitude IS NOT NULL",
        order="num_transactions DESC, lat_rounded, lng_rounded", needs_calendar=False),
    "flagged_transactions": Report(
        {**_DATE, "flagged_count": _ROWS, "flagged_amount": _TOTAL, "transaction_type": "transaction_type"},
        keys=(*_DATE, "transaction_type"), condition="is_flagged", order="year, month, day, transaction_type"),
}


def timed_facts(facts: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Facts with ``year, month, day, hour, is_weekend``.

    With a calendar: inner join on the exact time, parts taken from the
    calendar row, facts without a row dropped. Without: parts computed from
    ``transaction_time`` itself, no fact dropped and no shuffle.
    """
    if calendar is None:
        parts = calendar_columns(F.col("transaction_time"))
        return facts.withColumns({p: parts[p] for p in CALENDAR_PARTS})
    cal = calendar.select(F.col("timestamp").alias("__time"), *CALENDAR_PARTS)
    joined = facts.join(cal, facts["transaction_time"] == cal["__time"], "inner")
    return joined.drop("__time")


def _run(name: str, facts: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    report = REPORTS[name]
    return facts.sparkSession.sql(
        report.sql("{facts}"), facts=timed_facts(facts, calendar) if report.needs_calendar else facts)


def daily_transaction_volume(facts: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Completed count and exact amount per day, currency and type, by date."""
    return _run("daily_transaction_volume", facts, calendar)


def user_transaction_summary(facts: DataFrame) -> DataFrame:
    """Per account over all statuses: counts by outcome, flagged, amount, first and last time."""
    return _run("user_transaction_summary", facts)


def category_analysis(facts: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Completed amount statistics per category and month, largest total first in a month."""
    return _run("category_analysis", facts, calendar)


def hourly_patterns(facts: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Completed count, total and mean per hour of day and weekend flag."""
    return _run("hourly_patterns", facts, calendar)


def geographic_distribution(facts: DataFrame) -> DataFrame:
    """Completed count, total and mean per 0.1 degree cell, busiest first."""
    return _run("geographic_distribution", facts)


def flagged_transactions(facts: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Flagged count and amount per day and type, any status."""
    return _run("flagged_transactions", facts, calendar)


def view_sql(name: str, facts_table: str, calendar_table: str) -> str:
    """The report over catalog tables; calendar parts come from the row with the exact time."""
    report = REPORTS[name]
    if not report.needs_calendar:
        return report.sql(facts_table)
    parts = ", ".join(CALENDAR_PARTS)
    calendar = f"(SELECT timestamp AS transaction_time, {parts} FROM {calendar_table})"
    return report.sql(f"{facts_table} JOIN {calendar} USING (transaction_time)")


def register_views(spark: SparkSession, facts_table: str, calendar_table: str,
                   database: str | None = None) -> list[str]:
    """Publish the six reports as SQL views, replacing older definitions.

    Temporary views by default; with ``database`` they are permanent views
    in that namespace. Either way a view reads the tables when queried.
    """
    names = []
    for name in REPORTS:
        target = f"`{database}`.`vw_{name}`" if database else f"vw_{name}"
        kind = "VIEW" if database else "TEMPORARY VIEW"
        spark.sql(f"CREATE OR REPLACE {kind} {target} AS {view_sql(name, facts_table, calendar_table)}")
        names.append(target)
    return names
