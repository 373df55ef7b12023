"""Warehouse rules for transaction messages.

A message is *bad* when it is unreadable, lacks a required key, has a string
longer than its column, a number the column type cannot hold, or an event
time that is not a real local ISO date-time. ``reasons`` lists every rule a
message breaks, so a quarantine can say why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from walletflow.functions.flags import suspicious
from walletflow.functions.json_codec import decode
from walletflow.schemas import AMOUNT_TYPE, COORDINATE_TYPE, TRANSACTION_FIELDS, WireField

# YYYY-MM-DD, 'T' or space, HH:MM:SS, optional 1-6 fraction digits, nothing else.
LOCAL_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
AMOUNT_LIMIT = 10 ** 15      # decimal(19,4) holds |x| < 1e15
COORDINATE_LIMIT = 1000      # decimal(9,6) holds |x| < 1000

_BROKEN = "__broken_rules"

# Exact decimal reads of numeric keys, used for rounding and the flag.
EXACT = {
    "user_id_double": ("user_id", "double"),
    "user_id_exact": ("user_id", "decimal(38,0)"),
    "amount_exact": ("amount", "decimal(38,18)"),
    "latitude_exact": ("latitude", "decimal(38,18)"),
    "longitude_exact": ("longitude", "decimal(38,18)"),
}


def parse_local_time(text: Column) -> Column:
    """Parse ISO text without zone to ``timestamp_ntz``; null unless it matches
    :data:`LOCAL_TIME_PATTERN` and names a real calendar time."""
    parsed = F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    return F.when(text.rlike(LOCAL_TIME_PATTERN), parsed)


def _present(name: str) -> Column:
    # A user_id beyond 64 bits has no bigint, but is present.
    return F.col("user_id_double" if name == "user_id" else name).isNotNull()


def _rounded_overflow(exact: str, raw: str, scale: int, limit: int) -> Column:
    # A number too large for the exact read is still present as a double.
    too_big = F.col(exact).isNull() & _present(raw)
    return too_big | (F.abs(F.round(F.col(exact), scale)) >= F.lit(limit))


def decode_and_check(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode transaction messages and add ``reasons`` (array of rule names,
    empty for a good message), ``is_bad`` and ``event_time`` (parsed)."""
    d = decode(messages, TRANSACTION_FIELDS, value_col, extra=EXACT)
    d = d.withColumn("event_time", parse_local_time(F.col("transaction_time")))
    checks: list[Column] = []
    for f in TRANSACTION_FIELDS:
        if f.required:
            checks.append(F.when(~_present(f.name), F.lit(f"missing:{f.name}")))
    for f in TRANSACTION_FIELDS:
        if f.max_chars is not None:
            checks.append(F.when(F.char_length(f.name) > f.max_chars, F.lit(f"too_long:{f.name}")))
    checks.append(F.when((F.col("user_id_exact") < INT32_MIN) | (F.col("user_id_exact") > INT32_MAX)
                         | (F.col("user_id_exact").isNull() & _present("user_id")),
                         F.lit("overflow:user_id")))
    checks.append(F.when(_rounded_overflow("amount_exact", "amount", 4, AMOUNT_LIMIT),
                         F.lit("overflow:amount")))
    for c in ("latitude", "longitude"):
        checks.append(F.when(_rounded_overflow(f"{c}_exact", c, 6, COORDINATE_LIMIT),
                             F.lit(f"overflow:{c}")))
    checks.append(F.when(_present("transaction_time") & F.col("event_time").isNull(), F.lit("bad_time")))
    # Joined text rather than a filtered array: Spark compiles it, and skips rules that hold.
    d = d.withColumn(_BROKEN, F.when(F.col("corrupt"), "unreadable").otherwise(F.concat_ws(",", *checks)))
    return d.withColumn("reasons", F.array_remove(F.split(_BROKEN, ","), "")).withColumn("is_bad", F.col(_BROKEN) != "").drop(_BROKEN)


def warehouse_row(checked: DataFrame, run_time: Column) -> DataFrame:
    """Typed fact columns for good messages of :func:`decode_and_check`.

    Amounts round half away from zero to 4 places and coordinates to 6; the
    flag looks at the unrounded amount; ``etl_updated_at`` is ``run_time``.
    """
    return checked.withColumns({
        "user_id": F.col("user_id").cast("int"),
        "amount": F.round("amount_exact", 4).try_cast(AMOUNT_TYPE),
        "transaction_time": F.col("event_time"),
        "latitude": F.round("latitude_exact", 6).try_cast(COORDINATE_TYPE),
        "longitude": F.round("longitude_exact", 6).try_cast(COORDINATE_TYPE),
        "is_flagged": suspicious(F.col("amount_exact"), F.col("transaction_type")),
        "etl_updated_at": run_time,
    })


__all__ = ["decode_and_check", "warehouse_row", "parse_local_time", "LOCAL_TIME_PATTERN", "WireField"]
