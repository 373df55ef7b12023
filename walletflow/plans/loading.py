"""Batch loads of the transaction topic into the warehouse.

Each load decodes and checks the messages once and checkpoints that batch
(reliably, in the shared folder), so the later steps -- quarantine, calendar
rows, fact upsert and counts -- reuse it instead of decoding again, and a
lost executor only recomputes from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window, functions as F

from walletflow.operators.time_dimension import new_calendar_rows
from walletflow.operators.transform import checked_messages, fact_rows, latest_per_key, run_time_literal
from walletflow.operators.upsert import merge_facts
from walletflow.schemas import FACT_NAMES
from walletflow.sources.warehouse import CALENDAR, FACTS, Warehouse

QUARANTINE = "quarantine"
QUARANTINE_DDL = "partition int, offset bigint, value binary, reasons array<string>, loaded_at timestamp_ntz"


OUTCOMES = "load_outcomes"
OUTCOMES_DDL = ("outcome string, messages_read bigint, messages_bad bigint, rows_loaded bigint, "
                "error_partition int, error_offset bigint, error_reasons array<string>")


@dataclass
class LoadReport:
    """What a load run read, rejected and submitted; ``written`` is false when
    an all-or-nothing load stopped on a bad message."""

    messages_read: int
    messages_bad: int
    rows_submitted: int
    keys_written: int
    written: bool


def _checked_and_counted(messages: DataFrame) -> tuple[DataFrame, dict]:
    """The checked messages, written once, and their counts, taken while they were written."""
    seen = Observation()
    checked = checked_messages(messages, keep=("value",)).observe(
        seen, F.count(F.lit(1)).alias("messages_read"), F.count_if("is_bad").alias("messages_bad")).checkpoint()
    counts = {"messages_read": 0, "messages_bad": 0} | seen.get
    return checked, counts | {"rows_submitted": counts["messages_read"] - counts["messages_bad"]}


def ensure_quarantine(wh: Warehouse) -> None:
    wh.create_namespace()
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(QUARANTINE)} ({QUARANTINE_DDL}) USING parquet")


def write_batch(wh: Warehouse, checked: DataFrame, run_time) -> int:
    """Quarantine bad messages, then add calendar rows, then upsert facts.

    Returns the number of transactions written, counted on the way.
    """
    ensure_quarantine(wh)
    stamp = run_time if isinstance(run_time, Column) else run_time_literal(run_time)
    bad = checked.filter(F.col("is_bad")).select("partition", "offset", "value", "reasons",
                                                 stamp.alias("loaded_at"))
    wh.append(QUARANTINE, bad)
    seen = Observation()
    latest = latest_per_key(fact_rows(checked, stamp), "transaction_id", ["offset", "partition"],
                            ["partition", "offset", *FACT_NAMES]).observe(seen, F.count(F.lit(1)).alias("keys")).checkpoint()
    wh.append(CALENDAR, new_calendar_rows(wh.calendar(), latest))
    wh.replace(FACTS, merge_facts(wh.facts(), latest))
    return seen.get.get("keys", 0)


class BadMessage(ValueError):
    """A message that breaks a warehouse rule stopped an all-or-nothing load."""


def _log_outcome(wh: Warehouse, outcome: str, counts: dict, bad=None) -> None:
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(OUTCOMES)} ({OUTCOMES_DDL}) USING parquet")
    row = (outcome, counts["messages_read"], counts["messages_bad"],
           counts["rows_submitted"] if outcome == "loaded" else 0,
           *((bad["partition"], bad["offset"], bad["reasons"]) if bad else (None, None, None)))
    wh.append(OUTCOMES, wh.spark.createDataFrame([row], OUTCOMES_DDL))


def etl_run(wh: Warehouse, messages: DataFrame, run_time: dt.datetime | str) -> LoadReport:
    """One all-or-nothing load of the whole topic.

    Creates missing tables, then checks every message; if any is bad, nothing
    is written and :class:`BadMessage` names the first one and its reasons.
    Otherwise calendar rows are appended before the facts are upserted. Every
    run adds a row to the table ``load_outcomes``.
    """
    wh.init()
    checked, counts = _checked_and_counted(messages)
    if counts["messages_bad"]:
        bad = checked.filter("is_bad").orderBy("offset", "partition").select(
            "partition", "offset", F.array_sort(F.array_distinct("reasons")).alias("reasons")).first()
        _log_outcome(wh, "failed", counts, bad)
        raise BadMessage(f"partition {bad['partition']}, offset {bad['offset']}: {', '.join(bad['reasons'])}")
    keys = write_batch(wh, checked, run_time) if counts["messages_read"] else 0
    _log_outcome(wh, "loaded" if counts["messages_read"] else "empty", counts)
    return LoadReport(**counts, keys_written=keys, written=counts["rows_submitted"] > 0)


def quarantine_load(wh: Warehouse, messages: DataFrame, run_time: dt.datetime | str) -> LoadReport:
    """Load every good message; bad ones go to the quarantine table with
    their raw value and reasons and never shadow a good version. What was read,
    loaded and quarantined goes to the table ``load_outcomes``."""
    wh.init()
    checked, counts = _checked_and_counted(messages)
    keys = write_batch(wh, checked, run_time)
    _log_outcome(wh, "loaded", counts)
    return LoadReport(**counts, keys_written=keys, written=True)


def acting_runs(runs: DataFrame) -> DataFrame:
    """Successful runs in start order with ``seq`` and the previous acting
    run's start. The schedule holds one row per run (hours, not data), so
    the single ordered window here stays small."""
    order = Window.orderBy("started_at", "run_id")
    return (runs.filter(F.col("state") == "success")
            .select("run_id", "started_at",
                    F.row_number().over(order).alias("seq"),
                    F.lag("started_at").over(order).alias("prev_start")))


def assign_runs(checked: DataFrame, runs: DataFrame) -> DataFrame:
    """Tag each message with the acting run that takes it: the first one
    whose start is at or after the arrival. Later arrivals are left out.

    A run's window (previous start, own start] is split into hour buckets and
    equi-joined to the message's arrival hour, so every message meets only
    the one or two runs active in its hour instead of the whole schedule.
    """
    acting = acting_runs(runs).cache()
    first = acting.filter(F.col("seq") == 1).select("run_id", "started_at", "seq").collect()
    if not first:
        acting.unpersist()
        return checked.limit(0).select("*", F.lit(None).cast("bigint").alias("run_id"),
                                       F.lit(None).cast("timestamp_ntz").alias("run_started_at"),
                                       F.lit(None).cast("int").alias("run_seq"))
    head = first[0]
    early = checked.filter(F.col("timestamp") <= F.lit(head["started_at"]).cast("timestamp_ntz")).select(
        "*", F.lit(head["run_id"]).cast("bigint").alias("run_id"),
        F.lit(head["started_at"]).cast("timestamp_ntz").alias("run_started_at"),
        F.lit(1).cast("int").alias("run_seq"))
    hours = acting.filter(F.col("seq") > 1).select(
        F.col("run_id").cast("bigint").alias("run_id"), F.col("started_at").alias("run_started_at"),
        F.col("seq").cast("int").alias("run_seq"), "prev_start",
        F.explode(F.sequence(F.date_trunc("hour", "prev_start"), F.date_trunc("hour", "started_at"),
                             F.expr("INTERVAL 1 HOUR"))).alias("__hour"))
    later = (checked.filter(F.col("timestamp") > F.lit(head["started_at"]).cast("timestamp_ntz"))
             .withColumn("__hour", F.date_trunc("hour", "timestamp"))
             .join(hours, "__hour")
             .filter((F.col("timestamp") > F.col("prev_start")) & (F.col("timestamp") <= F.col("run_started_at")))
             .drop("__hour", "prev_start"))
    acting.unpersist()
    return early.unionByName(later)


RUN_COUNTS = "etl_run_counts"


def run_counts(assigned: DataFrame, runs: DataFrame) -> DataFrame:
    """Per schedule row: messages taken, bad, good rows and distinct keys;
    runs that did not act show zeros."""
    per = assigned.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("messages_taken"),
        F.count_if(F.col("is_bad")).alias("messages_bad"),
        F.count_if(~F.col("is_bad")).alias("rows_submitted"),
        F.count_distinct(F.when(~F.col("is_bad"), F.col("transaction_id"))).alias("keys_written"))
    out = runs.select("run_id", "started_at", "state").join(per, "run_id", "left")
    return out.select("run_id", "started_at", "state",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("messages_taken", "messages_bad", "rows_submitted", "keys_written")])


def scheduled_runs(wh: Warehouse, messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay the load schedule in one set-based pass.

    Every successful run, in start order, takes the messages that arrived by
    its start and after the previous successful run's. Running them one by
    one would give the same tables as this single pass: per transaction the
    good message of the latest run wins, and within a run the largest
    (offset, partition); a written row carries its run's start as
    ``etl_updated_at``. Bad messages are quarantined with their run, and
    per-run counts are written to ``etl_run_counts``. Returns those counts.
    """
    wh.init()
    ensure_quarantine(wh)
    checked = checked_messages(messages, keep=("value",))
    assigned = assign_runs(checked, runs).checkpoint()
    bad = assigned.filter(F.col("is_bad")).select("partition", "offset", "value", "reasons",
                                                  F.col("run_started_at").alias("loaded_at"))
    wh.append(QUARANTINE, bad)
    rows = fact_rows(assigned.withColumn("__stamp", F.col("run_started_at")), F.col("__stamp"))
    rows = rows.select("partition", "offset", *FACT_NAMES,
                       F.col("etl_updated_at").alias("run_started_at"))
    # The winning run is the latest one; its start doubles as the rank.
    latest = latest_per_key(rows, "transaction_id", ["run_started_at", "offset", "partition"],
                            ["partition", "offset", *FACT_NAMES]).checkpoint()
    # Each run adds the times of the versions it writes, also of those a later run replaces.
    written = rows.groupBy("run_started_at", "transaction_id").agg(
        F.max_by("transaction_time", F.struct("offset", "partition")).alias("transaction_time"))
    wh.append(CALENDAR, new_calendar_rows(wh.calendar(), written))
    wh.replace(FACTS, merge_facts(wh.facts(), latest))
    counts = run_counts(assigned, runs)
    counts.write.mode("overwrite").saveAsTable(f"{wh.database}.{RUN_COUNTS}")
    return wh.table(RUN_COUNTS)
