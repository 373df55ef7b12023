"""Job entry points over a folder of Parquet tables.

Every job takes ``(spark, tables_dir)`` and reads ``{tables_dir}/{name}.parquet``
for the tables it needs: the topic dumps ``txn_messages`` and
``activity_messages``, the warehouse tables ``fact_transactions`` and
``dim_time``, and the load schedule ``etl_runs``. Jobs that write never
touch the input folder: they load a working copy of the warehouse in a fresh
namespace under the shared folder (``spark.checkpoint.dir``) and return what
they wrote, read back.

Loads stamp their rows with ``run_time``, so replaying the same dump gives the
same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from walletflow.functions.json_codec import encode_transactions
from walletflow.operators import history, insights, reports, risk, topic_health
from walletflow.operators.range_reports import reports_between
from walletflow.operators.reconciliation import reconcile
from walletflow.operators.time_dimension import calendar_integrity as _calendar_integrity
from walletflow.operators.time_dimension import new_calendar_rows, rebuild_calendar
from walletflow.operators.transform import DECODED, checked_messages, fact_rows, latest_per_key, run_time_literal
from walletflow.operators.upsert import merge_facts
from walletflow.plans import loading
from walletflow.schemas import ACTIVITY_TOPIC, TRANSACTION_TOPIC
from walletflow.sources import topics
from walletflow.operators.layout import reflag, upsert_by_date, write_facts_by_date
from walletflow.schemas import DIM_TIME_COLUMNS, FACT_COLUMNS, FACT_NAMES
from walletflow.sources.warehouse import (
    CALENDAR, FACTS, FACTS_BY_DATE, USERS, Warehouse, conform, describe_schema, shared_folder, work_folder,
)


LOG = logging.getLogger(__name__)


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty namespace of this run under the shared folder."""
    return Warehouse(spark, f"wf_{label.replace('-', '_')}_{uuid.uuid4().hex[:10]}", work_folder(spark, label))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_folder(spark)  # checkpoints and working tables need the shared folder
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_folder(spark)
    return topics.read_dump(spark, f"{tables_dir}/txn_messages.parquet")


def activity_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_folder(spark)
    return topics.read_dump(spark, f"{tables_dir}/activity_messages.parquet")


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(table(spark, tables_dir, "fact_transactions"), FACT_COLUMNS)


def calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform(table(spark, tables_dir, "dim_time"), DIM_TIME_COLUMNS)


#: The load time that replays stamp on the rows they write.
RUN_TIME = "2026-12-01 00:00:00"


# ---------------------------------------------------------------- reports
def daily_transaction_volume(spark, tables_dir):
    return reports.daily_transaction_volume(facts(spark, tables_dir), calendar(spark, tables_dir))


def user_transaction_summary(spark, tables_dir):
    return reports.user_transaction_summary(facts(spark, tables_dir))


def category_analysis(spark, tables_dir):
    return reports.category_analysis(facts(spark, tables_dir), calendar(spark, tables_dir))


def hourly_patterns(spark, tables_dir):
    return reports.hourly_patterns(facts(spark, tables_dir), calendar(spark, tables_dir))


def geographic_distribution(spark, tables_dir):
    return reports.geographic_distribution(facts(spark, tables_dir))


def flagged_transactions(spark, tables_dir):
    return reports.flagged_transactions(facts(spark, tables_dir), calendar(spark, tables_dir))


def daily_volume_derived_calendar(spark, tables_dir):
    return reports.daily_transaction_volume(facts(spark, tables_dir))


def category_derived_calendar(spark, tables_dir):
    return reports.category_analysis(facts(spark, tables_dir))


def hourly_derived_calendar(spark, tables_dir):
    return reports.hourly_patterns(facts(spark, tables_dir))


def flagged_derived_calendar(spark, tables_dir):
    return reports.flagged_transactions(facts(spark, tables_dir))


def refresh_report_views(spark, tables_dir):
    """Publish the six report views over the warehouse and list them with
    their column counts; the views read the tables when queried."""
    wh = Warehouse.working_copy(spark, tables_dir, "views")
    names = reports.register_views(spark, wh.name(FACTS), wh.name(CALENDAR))
    rows = [(n, len(spark.table(n).columns)) for n in names]
    return spark.createDataFrame(rows, "view_name string, num_columns int")


def reports_by_date(spark, tables_dir, first_date: str = "2026-11-24", last_date: str = "2026-11-30"):
    """The six reports over a range of event dates, from the fact table split by date."""
    wh = fresh_warehouse(spark, "range")
    write_facts_by_date(wh, facts(spark, tables_dir))
    first, last = (dt.date.fromisoformat(d) for d in (first_date, last_date))
    return reports_between(wh.table(FACTS_BY_DATE), first, last)


# ---------------------------------------------------------------- insights
def approx_daily_active_users(spark, tables_dir):
    return insights.approx_daily_active_users(facts(spark, tables_dir))


def approx_amount_quantiles(spark, tables_dir):
    return insights.approx_amount_quantiles(facts(spark, tables_dir))


def top_merchants(spark, tables_dir):
    return insights.top_merchants(facts(spark, tables_dir))


def transaction_risk_features(spark, tables_dir):
    """What the account and the device of every fact did before it."""
    return risk.transaction_risk_features(facts(spark, tables_dir))


def device_sharing_summary(spark, tables_dir):
    return insights.device_sharing_summary(facts(spark, tables_dir))


def shared_device_components(spark, tables_dir):
    return insights.shared_device_components(facts(spark, tables_dir))


def flagged_last_login(spark, tables_dir):
    """The last login of the account before each flagged transaction, and whether it used the same device."""
    from walletflow.operators.logins import with_last_login
    flagged = facts(spark, tables_dir).filter("is_flagged").select("transaction_id", "user_id", "transaction_time", "device_id")
    return with_last_login(flagged, activity_ingest(spark, tables_dir)).drop("device_id")


# ---------------------------------------------------------------- calendar
def calendar_integrity(spark, tables_dir):
    return _calendar_integrity(facts(spark, tables_dir), calendar(spark, tables_dir))


def time_dimension_load(spark, tables_dir):
    """Append calendar rows for unseen fact times to a working copy of the
    calendar and return it."""
    wh = Warehouse.working_copy(spark, tables_dir, "calendar")
    wh.append(CALENDAR, new_calendar_rows(wh.calendar(), wh.facts().select("transaction_time")))
    return wh.calendar()


def dim_time_rebuild(spark, tables_dir):
    """Replace a working copy of the calendar with one rebuilt from the facts."""
    wh = Warehouse.working_copy(spark, tables_dir, "calendar", tables=(FACTS,))
    wh.replace(CALENDAR, rebuild_calendar(wh.facts()))
    return wh.calendar()


# ---------------------------------------------------------------- warehouse
def warehouse_init(spark, tables_dir):
    """Create the namespace and missing tables next to the existing fact and
    calendar tables (registered from the folder, read-only) and describe the
    declared schema."""
    wh = fresh_warehouse(spark, "init")
    wh.create_namespace()
    for name in (FACTS, CALENDAR):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(name)} USING parquet "
                  f"LOCATION '{tables_dir}/{name}.parquet'")
    wh.init()
    wh.init()
    return describe_schema(wh)


def fact_table_by_date(spark, tables_dir):
    """Write the facts split by event date and read the table back."""
    wh = fresh_warehouse(spark, "by-date")
    write_facts_by_date(wh, facts(spark, tables_dir))
    return wh.table(FACTS_BY_DATE)


def reflag_warehouse(spark, tables_dir):
    """Recompute the flag over a working copy of the fact table, in place."""
    wh = Warehouse.working_copy(spark, tables_dir, "reflag", tables=(FACTS,))
    wh.replace(FACTS, reflag(wh.facts()))
    return wh.facts()


def json_encode(spark, tables_dir):
    return encode_transactions(facts(spark, tables_dir))


def jdbc_warehouse(spark, tables_dir):
    from walletflow.sources.jdbc import embedded_derby_url, round_trip
    url = embedded_derby_url(spark)
    return round_trip(facts(spark, tables_dir), url, "fact_transactions")


# ---------------------------------------------------------------- messages
def topic_scan(spark, tables_dir):
    return topics.scan_topic(transaction_messages(spark, tables_dir), TRANSACTION_TOPIC)


def batch_limit(spark, tables_dir):
    return topics.first_messages(transaction_messages(spark, tables_dir)).select("partition", "offset", "value")


def json_decode(spark, tables_dir):
    checked = checked_messages(transaction_messages(spark, tables_dir))
    return checked.select("partition", "offset", *DECODED)


def constraint_violations(spark, tables_dir):
    return topic_health.violations(checked_messages(transaction_messages(spark, tables_dir)))


def transform_transactions(spark, tables_dir, run_time: str = RUN_TIME):
    messages = transaction_messages(spark, tables_dir)
    return fact_rows(checked_messages(messages), run_time_literal(run_time))


def load_counts(spark, tables_dir):
    return topic_health.load_counts(checked_messages(transaction_messages(spark, tables_dir)))


def dead_letter_summary(spark, tables_dir):
    return topic_health.dead_letter_summary(checked_messages(transaction_messages(spark, tables_dir)))


def message_lateness(spark, tables_dir):
    return topic_health.message_lateness(checked_messages(transaction_messages(spark, tables_dir)))


def offset_gaps(spark, tables_dir):
    return topic_health.offset_gaps(transaction_messages(spark, tables_dir),
                                    activity_messages(spark, tables_dir))


def duplicate_deliveries(spark, tables_dir):
    checked = checked_messages(transaction_messages(spark, tables_dir), keep=("value",))
    return topic_health.duplicate_deliveries(checked)


def transaction_versions(spark, tables_dir):
    return topic_health.transaction_versions(checked_messages(transaction_messages(spark, tables_dir)))


def fact_history(spark, tables_dir):
    """Write the history table, every state of every transaction on the topic, and read it back."""
    periods = history.fact_history(checked_messages(transaction_messages(spark, tables_dir)))
    wh = fresh_warehouse(spark, "history")
    wh.create_namespace()
    periods.write.saveAsTable(f"{wh.database}.fact_history")
    return wh.table("fact_history")


def day_close_restatement(spark, tables_dir):
    """How late and changed transactions restated each day's completed volume."""
    return history.day_close_restatement(history.fact_history(checked_messages(transaction_messages(spark, tables_dir))))


def warehouse_reconciliation(spark, tables_dir):
    """Transactions whose latest good message is missing from the facts or stored differently."""
    rows = fact_rows(checked_messages(transaction_messages(spark, tables_dir)), run_time_literal(RUN_TIME))
    latest = latest_per_key(rows, "transaction_id", ["offset", "partition"], ["partition", "offset", *FACT_NAMES])
    return reconcile(latest, facts(spark, tables_dir))


def dead_letter_publish(spark, tables_dir):
    """Publish every rejected message with its reasons to the dead-letter topic and read it back."""
    from walletflow.sources import dead_letters
    folder, servers = work_folder(spark, "dead-letters"), topics.brokers(spark)
    checked = checked_messages(transaction_messages(spark, tables_dir), keep=("value",))
    dead_letters.publish(dead_letters.dead_letters(checked), folder, servers)
    return dead_letters.decode(dead_letters.read_published(spark, folder, bootstrap_servers=servers))


# ---------------------------------------------------------------- loads
def fact_upsert(spark, tables_dir, run_time: str = RUN_TIME):
    """Merge the newest good version of each transaction into the fact table
    and say what happened to each key."""
    messages = transaction_messages(spark, tables_dir)
    rows = fact_rows(checked_messages(messages), run_time_literal(run_time))
    merged = merge_facts(facts(spark, tables_dir), rows.checkpoint(), with_action=True).checkpoint()
    wh = fresh_warehouse(spark, "upsert")
    wh.init()
    wh.replace(FACTS, merged)
    return merged


def load_outcome(spark, tables_dir, run_time: str = RUN_TIME):
    """One all-or-nothing load, and what it did or which message stopped it."""
    wh = Warehouse.working_copy(spark, tables_dir, "outcome")
    try:
        loading.etl_run(wh, transaction_messages(spark, tables_dir), run_time)
    except loading.BadMessage:
        pass  # the outcome says so
    return wh.table(loading.OUTCOMES)


def etl_run(spark, tables_dir, run_time: str = RUN_TIME):
    wh = Warehouse.working_copy(spark, tables_dir, "etl")
    messages = transaction_messages(spark, tables_dir)
    try:
        loading.etl_run(wh, messages, run_time)
    except loading.BadMessage as stopped:
        LOG.error("nothing was loaded: %s", stopped)
    return wh.facts()


def etl_quarantine_load(spark, tables_dir, run_time: str = RUN_TIME):
    wh = Warehouse.working_copy(spark, tables_dir, "etlq")
    messages = transaction_messages(spark, tables_dir)
    loading.quarantine_load(wh, messages, run_time)
    return wh.facts()


def messages_to_daily_volume(spark, tables_dir, run_time: str = RUN_TIME):
    wh = Warehouse.working_copy(spark, tables_dir, "e2e")
    messages = transaction_messages(spark, tables_dir)
    loading.quarantine_load(wh, messages, run_time)
    return reports.daily_transaction_volume(wh.facts(), wh.calendar())


def scheduled_etl_runs(spark, tables_dir):
    wh = Warehouse.working_copy(spark, tables_dir, "sched")
    loading.scheduled_runs(wh, transaction_messages(spark, tables_dir), table(spark, tables_dir, "etl_runs"))
    return wh.facts()


def run_load_counts(spark, tables_dir):
    checked = checked_messages(transaction_messages(spark, tables_dir))
    runs = table(spark, tables_dir, "etl_runs")
    return loading.run_counts(loading.assign_runs(checked, runs), runs)


def fact_upsert_by_date(spark, tables_dir, run_time: str = RUN_TIME):
    wh = fresh_warehouse(spark, "upsert-by-date")
    write_facts_by_date(wh, facts(spark, tables_dir))
    messages = transaction_messages(spark, tables_dir)
    upsert_by_date(wh, fact_rows(checked_messages(messages), run_time_literal(run_time)))
    return wh.table(FACTS_BY_DATE)


def fact_upsert_by_key(spark, tables_dir, run_time: str = RUN_TIME):
    """Upsert the topic into facts stored in buckets by transaction, which are not shuffled for it."""
    from walletflow.operators.keyed import FACTS_BY_KEY, upsert_by_key, write_facts_by_key
    wh = fresh_warehouse(spark, "upsert-by-key")
    write_facts_by_key(wh, facts(spark, tables_dir))
    upsert_by_key(wh, fact_rows(checked_messages(transaction_messages(spark, tables_dir)), run_time_literal(run_time)))
    return wh.table(FACTS_BY_KEY)


# ---------------------------------------------------------------- test data
def generate_transactions(spark, tables_dir, n: int = 100_000, seed: int = 42):
    """Synthetic transactions, anchored at the newest arrival of the dump."""
    from walletflow.sources import generate
    anchor = generate.latest_arrival(transaction_messages(spark, tables_dir))
    return generate.generate_transactions(spark, n, seed, anchor)


def generate_user_activity(spark, tables_dir, n: int = 200_000, seed: int = 42):
    """Synthetic user activity, anchored at the newest arrival of the activity dump."""
    from walletflow.sources import generate
    anchor = generate.latest_arrival(activity_messages(spark, tables_dir))
    return generate.generate_user_activity(spark, n, seed, anchor)


def publish_test_data(spark, tables_dir, transactions: int = 500, activities: int = 1000, seed: int = 42):
    """Generate one scheduled run's worth of records and publish them after
    the existing offsets of both topics, into fresh dump folders."""
    from walletflow.sources import generate
    txn_dump = transaction_messages(spark, tables_dir)
    act_dump = activity_messages(spark, tables_dir)
    txns = generate.generate_transactions(spark, transactions, seed, generate.latest_arrival(txn_dump), with_id=True)
    acts = generate.generate_user_activity(spark, activities, seed, generate.latest_arrival(act_dump), with_id=True)
    return generate.publish_test_data(spark, txns, acts, txn_dump, act_dump, work_folder(spark, "published"))


# ---------------------------------------------------------------- activity
def activity_ingest(spark, tables_dir):
    """Land the activity topic: quarantine bad messages, keep the newest good
    message per activity."""
    from walletflow.operators.activity import checked_activities, latest_activities, quarantined
    wh = fresh_warehouse(spark, "activity")
    wh.create_namespace()
    checked = checked_activities(activity_messages(spark, tables_dir)).checkpoint()
    quarantined(checked).write.saveAsTable(f"{wh.database}.activity_quarantine")
    latest_activities(checked).write.saveAsTable(f"{wh.database}.user_activity")
    return wh.table("user_activity")


def user_dimension_load(spark, tables_dir, run_time: str = RUN_TIME):
    """Fill the user dimension with every account seen and its last login."""
    from walletflow.operators.users import accounts_seen, merge_users
    wh = fresh_warehouse(spark, "users")
    wh.init()
    seen = accounts_seen(facts(spark, tables_dir), activity_ingest(spark, tables_dir))
    wh.replace(USERS, merge_users(wh.table(USERS), seen, run_time_literal(run_time)))
    return wh.table(USERS)


def activity_daily_summary(spark, tables_dir):
    """Land the activity topic, then summarise it per account and day."""
    from walletflow.operators.activity import daily_summary
    return daily_summary(activity_ingest(spark, tables_dir))


# ---------------------------------------------------------------- streaming
# ``state`` names what a streaming job keeps: its tables and its checkpoint. Called
# again with the same name, the job resumes where it stopped; without one it starts afresh.
def _stream(spark, tables_dir, name):
    from walletflow.streaming.loads import message_stream
    return message_stream(spark, f"{tables_dir}/{name}.parquet")


def _progress(wh):
    """The folder with the checkpoint of the stream that writes to ``wh``."""
    return f"{wh.location}-progress"


def _stream_into_copy(spark, tables_dir, label, state, after=None, report=False):
    from walletflow.streaming import by_date
    wh = Warehouse.working_copy(spark, tables_dir, label, tables=(CALENDAR,), state=state)
    by_date.start_facts(wh, facts(spark, tables_dir))
    by_date.take_over(wh)
    if report:
        by_date.start_report(wh, wh.calendar())
    by_date.incremental_load(wh, _stream(spark, tables_dir, "txn_messages"), _progress(wh), after,
                             by_calendar=report).awaitTermination()
    return wh


def incremental_etl(spark, tables_dir, state: str | None = None):
    """Stream the transaction topic into a working copy of the warehouse,
    refreshing the report views after every micro-batch."""
    def refresh(wh):
        reports.register_views(spark, wh.name(FACTS), wh.name(CALENDAR))
    return _stream_into_copy(spark, tables_dir, "stream-etl", state, refresh).facts()


def streaming_daily_volume(spark, tables_dir, state: str | None = None):
    """Keep a daily completed-volume table current while messages stream in."""
    from walletflow.streaming.by_date import daily_volume
    return daily_volume(_stream_into_copy(spark, tables_dir, "stream-daily", state, report=True))


def streaming_daily_volume_by_date(spark, tables_dir, state: str | None = None):
    """Keep the daily completed volume current from the facts alone, without a calendar table."""
    from walletflow.streaming import by_date
    from walletflow.streaming.loads import run_stream
    wh = Warehouse.named(spark, "stream-by-date", state)
    by_date.start_facts(wh, facts(spark, tables_dir))
    by_date.start_report(wh)
    run_stream(_stream(spark, tables_dir, "txn_messages"), lambda batch, _id: by_date.load_dates(wh, batch),
               _progress(wh)).awaitTermination()
    return by_date.daily_volume(wh)


def streaming_user_summary(spark, tables_dir, state: str | None = None):
    """Keep the per-account summary table current while messages stream in."""
    def summarise(wh):
        reports.user_transaction_summary(wh.facts()).write.mode("overwrite").saveAsTable(f"{wh.database}.user_summary")
    return _stream_into_copy(spark, tables_dir, "stream-users", state, summarise).table("user_summary")


def streaming_flag_alerts(spark, tables_dir, state: str | None = None):
    """Alert once per good message that trips the suspicious-payment rule."""
    from walletflow.streaming.loads import alerts, flag_alerts
    wh = Warehouse.named(spark, "alerts", state)
    flag_alerts(_stream(spark, tables_dir, "txn_messages"), f"{wh.location}/alerts", _progress(wh)).awaitTermination()
    return alerts(spark, f"{wh.location}/alerts")


def activity_stream_ingest(spark, tables_dir, state: str | None = None):
    """Stream the activity topic into the activity table."""
    from walletflow.streaming.loads import activities, activity_load
    wh = Warehouse.named(spark, "stream-activity", state)
    activity_load(wh, _stream(spark, tables_dir, "activity_messages"), _progress(wh)).awaitTermination()
    return activities(wh)


def topic_archive(spark, tables_dir, state: str | None = None):
    """Stream both topics into a lasting raw archive: live ones where the session names a broker, else their dumps."""
    from walletflow.streaming.archive import archive_stream, archived
    wh = Warehouse.named(spark, "archive", state)
    servers = topics.brokers(spark)
    if servers:
        stream = topics.stream_kafka(spark, servers, TRANSACTION_TOPIC, ACTIVITY_TOPIC)
    else:
        stream = _stream(spark, tables_dir, "txn_messages").unionByName(_stream(spark, tables_dir, "activity_messages"))
    archive_stream(wh, stream, _progress(wh)).awaitTermination()
    return archived(wh)
