"""Calendar parts of a zone-less timestamp, as stored in ``dim_time``."""

from __future__ import annotations

from pyspark.sql import Column, functions as F



def ntz_literal(text: str) -> Column:
    """A zone-less timestamp literal, e.g. ``ntz_literal("2026-12-01 00:00:00")``."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01T00:00:00, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", ntz_literal("1970-01-01 00:00:00"), ts)


def iso_text(ts: Column) -> Column:
    """``2024-03-10T02:30:00.000000``: six fraction digits, the same in every session time zone."""
    text = ts.cast("string")  # without trailing zeros
    fraction = F.rpad(F.coalesce(F.get(F.split(text, r"\."), F.lit(1)), F.lit("")), 6, "0")
    return F.concat_ws(".", F.replace(F.substring_index(text, ".", 1), F.lit(" "), F.lit("T")), fraction)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The nine calendar columns of ``dim_time`` for a timestamp.

    ``day_of_week`` runs Monday 0 to Sunday 6 and ``week_of_year`` is the
    ISO-8601 week kept beside the calendar year, so 2024-12-30 is year 2024,
    week 1.
    """
    weekday = F.weekday(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "day_of_week": weekday,
        "week_of_year": F.weekofyear(ts),
        "is_weekend": weekday >= 5,
        "quarter": F.quarter(ts),
    }


def calendar_rows(times, time_col: str = "transaction_time", id_col: Column | None = None):
    """One ``dim_time`` row per row of ``times``; ``time_id`` is epoch microseconds."""
    ts = F.col(time_col)
    cols = calendar_columns(ts)
    return times.select(
        (id_col if id_col is not None else epoch_micros(ts)).cast("bigint").alias("time_id"),
        ts.alias("timestamp"),
        *[c.cast("boolean" if n == "is_weekend" else "int").alias(n) for n, c in cols.items()],
    )
