"""The fact table laid out by event date, and whole-table rewrites.

Stored by ``transaction_date`` (the date of ``transaction_time``), reports
that filter on dates read only those folders, and an upsert rewrites only
the dates its batch touches instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from walletflow.functions.flags import suspicious
from walletflow.operators.transform import latest_per_key
from walletflow.operators.upsert import merge_facts
from walletflow.schemas import FACT_NAMES, INTERNATIONAL_AMOUNT, LARGE_AMOUNT
from walletflow.sources.warehouse import FACTS_BY_DATE, Warehouse


def with_date(facts: DataFrame) -> DataFrame:
    return facts.select(*FACT_NAMES, F.to_date("transaction_time").alias("transaction_date"))


def write_facts_by_date(wh: Warehouse, facts: DataFrame) -> None:
    """(Re)write the whole fact table split by event date.

    Rows are grouped by date with Spark's ``rebalance`` hint, so each task
    writes few folders while adaptive execution splits a very busy date
    over several tasks. No row is added, lost or changed.
    """
    wh.create_facts_by_date()
    rows = with_date(facts).hint("rebalance", "transaction_date")
    wh.replace_dates(FACTS_BY_DATE, rows, emptied=[])


def upsert_by_date(wh: Warehouse, incoming: DataFrame) -> list:
    """Upsert fact rows (every version, with ``partition`` and ``offset``)
    into the date-split table, rewriting only touched dates.

    Touched dates are the new rows' dates and the stored dates of the keys
    they replace (an update may move a row to another date). Stored rows of
    those dates are merged with the batch; a touched date left without rows
    is dropped. Returns the dates rewritten.
    """
    table = wh.table(FACTS_BY_DATE)
    latest = latest_per_key(incoming, "transaction_id", ["offset", "partition"],
                            ["partition", "offset", *FACT_NAMES]).checkpoint()
    keys = latest.select("transaction_id")
    old_dates = table.join(keys, "transaction_id", "left_semi").select("transaction_date")
    new_dates = latest.select(F.to_date("transaction_time").alias("transaction_date"))
    touched = old_dates.unionByName(new_dates).distinct().checkpoint()
    # The date list is metadata (one row per calendar day), small enough to hold.
    touched_days = [r["transaction_date"] for r in touched.collect()]
    stored = table.filter(F.col("transaction_date").isin(touched_days))
    merged = with_date(merge_facts(stored.select(*FACT_NAMES), latest)).checkpoint()
    kept = {r["transaction_date"] for r in merged.select("transaction_date").distinct().collect()}
    emptied = [d for d in touched_days if d not in kept]
    wh.replace_dates(FACTS_BY_DATE, merged.hint("rebalance", "transaction_date"), emptied)
    return touched_days


def reflag(facts: DataFrame, large: float = LARGE_AMOUNT, international: float = INTERNATIONAL_AMOUNT) -> DataFrame:
    """Every fact with ``is_flagged`` recomputed from its stored amount and
    type; all other columns, ``etl_updated_at`` included, kept as stored."""
    return facts.withColumn("is_flagged", suspicious(F.col("amount"), F.col("transaction_type"), large, international))
