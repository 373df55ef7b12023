"""Reconciliation, users, date-range reports, dead letters, last logins and keyed facts,
each against a plain Python statement of its result."""

import collections
import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_rules
from tests.batches import HANDMADE, fresh_warehouse, message_frame, txn
from tests.helpers import bag, diff
from walletflow.functions.json_codec import encode_transactions
from walletflow.operators import reports
from walletflow.operators.insights import approx_amount_quantiles
from walletflow.operators.keyed import merged_by_key, write_facts_by_key
from walletflow.operators.logins import with_last_login
from walletflow.operators.range_reports import reports_between
from walletflow.operators.reconciliation import reconcile
from walletflow.operators.transform import checked_messages, fact_rows, latest_per_key, run_time_literal
from walletflow.operators.users import accounts_seen, merge_users
from walletflow.operators.layout import write_facts_by_date
from walletflow.plans import jobs, loading
from walletflow.schemas import DIM_USERS_COLUMNS, FACT_COLUMNS, FACT_NAMES, ddl
from walletflow.sources.warehouse import FACTS_BY_DATE, FACTS_BY_KEY

STAMP = dt.datetime(2026, 12, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)


def table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def latest_good(tables_dir):
    """The fact row and place of each transaction's latest good message."""
    found = {}
    for m in sorted(plain_rules.unique_messages(table(tables_dir, "txn_messages")), key=lambda m: (m["offset"], m["partition"])):
        if not plain_rules.reasons(m["value"]):
            row = plain_rules.fact_row(plain_rules.parse(m["value"]), STAMP)
            found[row["transaction_id"]] = row, m["partition"], m["offset"]
    return found


def plain_activities(tables_dir):
    """Good activity messages, the latest of each activity."""
    found = {}
    for m in sorted(table(tables_dir, "activity_messages"), key=lambda m: (m["offset"], m["partition"])):
        try:
            o = json.loads(bytes(m["value"] or b"").decode())
        except ValueError:
            continue
        texts = ("activity_id", "activity_type", "platform", "activity_time", "device_id", "ip_address", "session_id")
        if not isinstance(o, dict) or any(o.get(k) is not None and not isinstance(o[k], str) for k in texts):
            continue
        if not isinstance(o.get("user_id"), int) or isinstance(o["user_id"], bool) or o.get("activity_id") is None:
            continue
        if o.get("success") is not None and not isinstance(o["success"], bool):
            continue
        time = plain_rules.parse_time(o["activity_time"]) if o.get("activity_time") else None
        if time:
            found[o["activity_id"]] = o | {"activity_time": time}
    return list(found.values())


def is_login(activity):
    return activity.get("activity_type") == "LOGIN" and activity.get("success") is True


# ---------------------------------------------------------------- reconciliation
def test_reconciliation_names_missing_rows_and_changed_columns(spark, tables_dir):
    stored = {f["transaction_id"]: f for f in table(tables_dir, "fact_transactions")}
    expected = []
    for key, (row, partition, offset) in latest_good(tables_dir).items():
        held = stored.get(key)
        changed = sorted(c for c in FACT_NAMES if held and c != "etl_updated_at" and held[c] != row[c])
        if held is None or changed:
            expected.append((key, "differs" if held else "missing", partition, offset, str(changed) if held else "None"))
    got = [(*r[:4], str(r[4])) for r in jobs.warehouse_reconciliation(spark, tables_dir).collect()]
    assert bag(got) == bag(expected), diff(got, expected)


def test_nothing_to_reconcile_right_after_a_load(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    messages = message_frame(spark, [*HANDMADE, b"made up and broken"])
    loading.quarantine_load(wh, messages, STAMP)
    rows = fact_rows(checked_messages(messages), run_time_literal("2027-01-01 00:00:00"))
    latest = latest_per_key(rows, "transaction_id", ["offset", "partition"], ["partition", "offset", *FACT_NAMES])
    assert reconcile(latest, wh.facts()).count() == 0
    altered = wh.facts().withColumns({"category": F.lit(None).cast("string"), "amount": F.col("amount") + 1})
    found = {r["transaction_id"]: r["differing_columns"] for r in reconcile(latest, altered).collect()}
    assert found["t1"] == ["amount", "category"] and found["t3"] == ["amount"] and len(found) == 8


def test_a_load_counts_what_it_reads_loads_and_rejects(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    again = txn("t1", 1, "PAYMENT", 3.0, "USD", "FAILED", "2024-03-01T09:15:00")
    report = loading.quarantine_load(wh, message_frame(spark, [*HANDMADE, again, b""]), STAMP)
    assert (report.messages_read, report.messages_bad, report.rows_submitted, report.keys_written) == (10, 1, 9, 8)
    outcome = wh.table(loading.OUTCOMES).first()
    assert (outcome["outcome"], outcome["messages_read"], outcome["messages_bad"], outcome["rows_loaded"]) == ("loaded", 10, 1, 9)
    empty = loading.quarantine_load(wh, message_frame(spark, []), STAMP)
    assert (empty.messages_read, empty.keys_written) == (0, 0) and wh.facts().count() == 8


# ---------------------------------------------------------------- users
def test_user_dimension(spark, tables_dir):
    logins = collections.defaultdict(list)
    for a in plain_activities(tables_dir):
        if -(2**31) <= a["user_id"] < 2**31:
            logins[a["user_id"]] += [a["activity_time"]] if is_login(a) else []
    users = {f["user_id"] for f in table(tables_dir, "fact_transactions")} | set(logins)
    expected = [(u, None, None, None, None, None, max(logins[u], default=None), None, STAMP) for u in users]
    got = [tuple(r) for r in jobs.user_dimension_load(spark, tables_dir).collect()]
    assert bag(got) == bag(expected), diff(got, expected)


def test_user_dimension_keeps_what_it_holds(spark):
    day = dt.datetime
    stored = spark.createDataFrame([
        (1, "ann", None, "DE", None, None, day(2026, 5, 1), None, day(2026, 1, 1)),
        (2, None, "b@example.org", None, None, None, None, "vip", day(2026, 1, 1)),
        (3, "old", None, None, None, None, day(2026, 5, 1), None, None)], ", ".join(f"{c.name} {c.data_type}" for c in DIM_USERS_COLUMNS))
    facts = spark.createDataFrame([(1,), (4,)], "user_id int")
    activities = spark.createDataFrame(
        [(1, "LOGIN", True, day(2026, 4, 1)), (2, "LOGIN", True, day(2026, 6, 1)), (2, "LOGIN", False, day(2026, 7, 1)),
         (2, "LOGOUT", True, day(2026, 7, 1)), (2**40, "LOGIN", True, day(2026, 7, 1))],
        "user_id bigint, activity_type string, success boolean, activity_time timestamp_ntz")
    seen = accounts_seen(facts, activities)
    once = merge_users(stored, seen, run_time_literal(STAMP))
    assert sorted(map(tuple, once.collect())) == [
        (1, "ann", None, "DE", None, None, day(2026, 5, 1), None, STAMP),
        (2, None, "b@example.org", None, None, None, day(2026, 6, 1), "vip", STAMP),
        (3, "old", None, None, None, None, day(2026, 5, 1), None, None),
        (4, None, None, None, None, None, None, None, STAMP)]
    assert bag(merge_users(once, seen, run_time_literal(STAMP)).collect()) == bag(once.collect())


# ---------------------------------------------------------------- reports over dates
SOURCES = {
    "daily_transaction_volume": {}, "user_transaction_summary": {"total_transactions": "num_transactions"},
    "category_analysis": {}, "hourly_patterns": {"avg_transaction_size": "avg_amount"}, "geographic_distribution": {},
    "flagged_transactions": {"flagged_count": "num_transactions", "flagged_amount": "total_amount"}}


def test_range_reports_equal_the_six_reports_over_these_facts(spark, tables_dir):
    wh = jobs.fresh_warehouse(spark, "range-test")
    write_facts_by_date(wh, jobs.facts(spark, tables_dir))
    first, last = dt.date(2026, 11, 3), dt.date(2026, 11, 20)
    found = reports_between(wh.table(FACTS_BY_DATE), first, last)
    rows = found.collect()
    inside = jobs.facts(spark, tables_dir).filter(F.to_date("transaction_time").between(F.lit(first), F.lit(last)))
    expected = []
    for name, renamed in SOURCES.items():
        for r in getattr(reports, name)(inside).collect():
            row = {renamed.get(k, k): v for k, v in r.asDict().items()} | {"report": name}
            expected.append(tuple(row.get(c) for c in found.columns))
    assert bag(rows) == bag(expected), diff(rows, expected)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "transaction_date" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert reports_between(wh.table(FACTS_BY_DATE), last, first).count() == 0


# ---------------------------------------------------------------- dead letters
def test_dead_letters_carry_bytes_and_reasons(spark, tables_dir):
    expected = []
    for m in plain_rules.unique_messages(table(tables_dir, "txn_messages")):
        if why := plain_rules.reasons(m["value"]):
            expected.append(("wallet.transactions.dead-letter", m["partition"], m["offset"], m["timestamp"], str(sorted(set(why))), m["value"]))
    got = [(*r[:4], str(r[4]), r[5]) for r in jobs.dead_letter_publish(spark, tables_dir).collect()]
    assert bag(got) == bag(expected), diff(got, expected)


# ---------------------------------------------------------------- last logins
def last_logins(facts, activities):
    by_user = collections.defaultdict(list)
    for a in filter(is_login, activities):
        by_user[a["user_id"]].append((a["activity_time"], a["activity_id"], a.get("device_id")))
    for f in facts:
        time, name, device = max((a for a in by_user[f["user_id"]] if a[0] <= f["transaction_time"]),
                                 key=lambda a: a[:2], default=(None, None, None))
        same = None if device is None or f["device_id"] is None else device == f["device_id"]
        yield f["transaction_id"], f["user_id"], f["transaction_time"], name, time, same


def test_last_login_before_each_flagged_transaction(spark, tables_dir):
    flagged = [f for f in table(tables_dir, "fact_transactions") if f["is_flagged"]]
    expected = list(last_logins(flagged, plain_activities(tables_dir)))
    got = [tuple(r) for r in jobs.flagged_last_login(spark, tables_dir).collect()]
    assert bag(got) == bag(expected), diff(got, expected)


def test_last_login_with_ties_and_long_gaps(spark):
    """Made-up events of two accounts, many at the same moment, some weeks apart."""
    start = dt.datetime(2026, 1, 1)
    times = [start + dt.timedelta(minutes=20 * (i % 9), days=40 * (i % 3)) for i in range(60)]
    facts = [{"transaction_id": f"t{i}", "user_id": i % 2, "transaction_time": t, "device_id": f"d{i % 4}" if i % 5 else None}
             for i, t in enumerate(times)]
    activities = [{"activity_id": f"a{i * 7 % 50:02}", "user_id": i % 3 % 2, "activity_type": "LOGIN" if i % 4 else "LOGOUT",
                   "success": bool(i % 6), "activity_time": t, "device_id": f"d{i % 3}" if i % 7 else None}
                  for i, t in enumerate(times[10:50])]
    found = with_last_login(
        spark.createDataFrame([tuple(f.values()) for f in facts], "transaction_id string, user_id int, transaction_time timestamp_ntz, device_id string"),
        spark.createDataFrame([tuple(a.values()) for a in activities], "activity_id string, user_id bigint, activity_type string, "
                              "success boolean, activity_time timestamp_ntz, device_id string")).drop("device_id")
    assert bag(found.collect()) == bag(last_logins(facts, activities))


# ---------------------------------------------------------------- facts by key
def test_keyed_upsert_equals_the_plain_one_and_leaves_stored_facts_unshuffled(spark, tables_dir):
    got = jobs.fact_upsert_by_key(spark, tables_dir).collect()
    expected = jobs.fact_upsert(spark, tables_dir).drop("action").collect()
    assert bag(got) == bag(expected), diff(got, expected)

    wh = jobs.fresh_warehouse(spark, "keyed-test")
    write_facts_by_key(wh, jobs.facts(spark, tables_dir), 5)
    merged = merged_by_key(wh.table(FACTS_BY_KEY), jobs.facts(spark, tables_dir).limit(500))
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    stored_side = plan.split("SortMergeJoin")[1].split("Bucketed: true")[0]
    assert "Exchange" not in stored_side


# ---------------------------------------------------------------- encoding and quantiles
def test_times_are_encoded_alike_in_every_session_time_zone(spark):
    skipped = dt.datetime(2024, 3, 10, 2, 30)  # does not exist in New York
    times = [skipped, dt.datetime(1999, 12, 31, 23, 59, 59, 120000), dt.datetime(2024, 1, 1, 0, 0, 0, 7)]
    facts = spark.createDataFrame([(f"t{i}", 1, "P", Decimal("1.0000"), "USD", "S", t, *[None] * 8) for i, t in enumerate(times)],
                                  ddl(FACT_COLUMNS).replace(" NOT NULL", ""))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [json.loads(r["value"])["transaction_time"] for r in encode_transactions(facts).orderBy("transaction_id").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert found == [t.isoformat(timespec="microseconds") for t in times]


def test_quantiles_are_stored_amounts_to_the_last_digit(spark):
    amounts = [Decimal("123456789012345.6789"), Decimal("0.0001"), Decimal("-5.5000")]
    facts = spark.createDataFrame([("COMPLETED", None, a) for a in amounts[:1]] + [("COMPLETED", "x", a) for a in amounts] + [("FAILED", "x", amounts[1])],
                                  "status string, category string, amount decimal(19,4)")
    found = {r["category"]: tuple(r)[1:] for r in approx_amount_quantiles(facts).collect()}
    assert found == {"UNCATEGORIZED": (1, *amounts[:1] * 3), "x": (3, amounts[1], amounts[0], amounts[0])}
