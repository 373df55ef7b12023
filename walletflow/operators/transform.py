"""From raw transaction messages to warehouse-typed fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from walletflow.functions.calendar import ntz_literal
from walletflow.functions.validation import decode_and_check, warehouse_row
from walletflow.schemas import FACT_NAMES, TRANSACTION_FIELDS
from walletflow.sources.topics import MESSAGE_KEY

DECODED = ("corrupt", *[f.name for f in TRANSACTION_FIELDS])


def run_time_literal(run_time: dt.datetime | str) -> Column:
    """A load's fixed stamp as a ``timestamp_ntz`` literal."""
    text = run_time.isoformat(sep=" ") if isinstance(run_time, dt.datetime) else str(run_time).replace("T", " ")
    return ntz_literal(text)


def checked_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each message once, decoded, with ``reasons`` and ``is_bad``.

    Decoding and checking are narrow, so they run before the deduplication
    shuffle, which then carries only the decoded columns (plus ``keep``).
    Copies of one message hold the same bytes, so which copy survives does
    not matter.
    """
    checked = decode_and_check(messages)
    wanted = [*MESSAGE_KEY, "timestamp", *keep, *DECODED,
              "user_id_exact", "amount_exact", "latitude_exact", "longitude_exact",
              "event_time", "reasons", "is_bad"]
    return checked.select(*dict.fromkeys(wanted)).dropDuplicates(MESSAGE_KEY)


def fact_rows(checked: DataFrame, run_time: Column) -> DataFrame:
    """Good messages as fact rows, every version kept, with ``partition`` and
    ``offset`` in front; bad messages are left out."""
    good = checked.filter(~F.col("is_bad"))
    return warehouse_row(good, run_time).select("partition", "offset", *FACT_NAMES)


def transform_transactions(messages: DataFrame, run_time: dt.datetime | str) -> DataFrame:
    """Every good message as a typed, flagged and stamped row."""
    return fact_rows(checked_messages(messages), run_time_literal(run_time))


def latest_per_key(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Per ``key`` the whole row with the largest ``order`` tuple.

    ``max_by`` is a hash aggregate with a map-side partial step, so a key
    holding a large share of all rows is reduced before the shuffle.
    """
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*order)).alias("__row"))
    return picked.select(F.col("__row.*"))
