"""Further jobs checked against brute-force versions on small tables."""

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_rules
from tests.batches import fresh_warehouse, message_frame, txn
from walletflow.operators.layout import upsert_by_date, write_facts_by_date
from walletflow.operators.topic_health import transaction_versions
from walletflow.operators.transform import fact_rows, checked_messages, run_time_literal
from walletflow.plans import jobs
from walletflow.sources import generate
from walletflow.sources.warehouse import FACTS_BY_DATE


def folder_of(data_root, name):
    path = os.path.join(data_root, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


def facts_list(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "fact_transactions.parquet")).to_pylist()


def test_upsert_by_date_moves_rows_and_drops_empty_dates(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    stored = [txn("a", 1, "PAYMENT", 1.0, "USD", "COMPLETED", "2024-01-01T10:00:00"),
              txn("b", 1, "PAYMENT", 2.0, "USD", "COMPLETED", "2024-01-02T10:00:00"),
              txn("c", 1, "PAYMENT", 3.0, "USD", "COMPLETED", "2024-01-03T10:00:00")]
    stamp = run_time_literal("2026-12-01 00:00:00")
    first = fact_rows(checked_messages(message_frame(spark, stored)), stamp)
    write_facts_by_date(wh, first.drop("partition", "offset"))
    untouched = sorted(p.name for p in (tmp_path / "wh" / FACTS_BY_DATE).iterdir()
                       if p.name.startswith("transaction_date=2024-01-03"))
    before = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "wh" / FACTS_BY_DATE / untouched[0]).iterdir()}
    moved = [txn("b", 1, "PAYMENT", 5.0, "USD", "FAILED", "2024-01-05T10:00:00"),
             txn("d", 2, "PAYMENT", 7.0, "USD", "COMPLETED", "2024-01-01T11:00:00")]
    touched = upsert_by_date(wh, fact_rows(checked_messages(message_frame(spark, moved, start_offset=10)), stamp))
    assert sorted(str(d) for d in touched) == ["2024-01-01", "2024-01-02", "2024-01-05"]
    rows = {r["transaction_id"]: r for r in wh.table(FACTS_BY_DATE).collect()}
    assert sorted(rows) == ["a", "b", "c", "d"]
    assert rows["b"]["transaction_date"] == dt.date(2024, 1, 5) and rows["b"]["status"] == "FAILED"
    dates = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.name(FACTS_BY_DATE)}").collect())
    assert dates == ["transaction_date=2024-01-01", "transaction_date=2024-01-03", "transaction_date=2024-01-05"]
    after = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "wh" / FACTS_BY_DATE / untouched[0]).iterdir()}
    assert before == after


def test_generators_are_seeded_and_distributed(spark):
    anchor = dt.datetime(2026, 11, 30, 23, 0, 0, 123456)
    a = generate.generate_transactions(spark, 20000, 42, anchor)
    b = generate.generate_transactions(spark.range(1).sparkSession, 20000, 42, anchor).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    n = len(rows)
    assert len({r["transaction_id"] for r in rows}) == n
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r["transaction_id"])
               for r in rows)

    def within(count, p):
        se = (p * (1 - p) / n) ** 0.5
        return abs(count / n - p) <= 4 * se

    assert within(sum(r["merchant_id"] is None for r in rows), 0.3)
    assert within(sum(r["category"] is None for r in rows), 0.2)
    for value, c in collections.Counter(r["currency"] for r in rows).items():
        assert within(c, 0.2), value
    mean = sum(r["amount"] for r in rows) / n
    assert abs(mean - 10000.5) <= 4 * (19999 / 12 ** 0.5) / n ** 0.5
    assert all(1 <= r["user_id"] <= 1000 and 24 <= r["latitude"] < 49 for r in rows)
    assert all(anchor - dt.timedelta(days=7, hours=23, minutes=59, seconds=59) <= r["transaction_time"] <= anchor
               for r in rows)
    acts = generate.generate_user_activity(spark, 20000, 42, anchor).collect()
    assert within(sum(r["success"] for r in acts), 0.9)
    assert len({r["session_id"] for r in acts}) == len(acts)


def union_find_components(facts):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for f in facts:
        if f["device_id"] is not None:
            first = by_device.setdefault(f["device_id"], f["user_id"])
            parent[find(f["user_id"])] = find(first)
    groups = collections.defaultdict(set)
    for u in list(parent):
        groups[find(u)].add(u)
    return {(u, min(g), len(g)) for g in groups.values() if len(g) >= 2 for u in g}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_shared_device_components(spark, data_root, name):
    d = folder_of(data_root, name)
    got = {tuple(r) for r in jobs.shared_device_components(spark, d).collect()}
    assert got == union_find_components(facts_list(d))


def test_transaction_versions(spark, data_root):
    d = folder_of(data_root, "odd")
    msgs = plain_rules.unique_messages(pq.read_table(os.path.join(d, "txn_messages.parquet")).to_pylist())
    per = collections.defaultdict(list)
    for m in msgs:
        if not plain_rules.reasons(m["value"]):
            per[plain_rules.parse(m["value"])["transaction_id"]].append((m["offset"], m["partition"]))
    expected = set()
    for tid, pos in per.items():
        pos.sort()
        for i, (o, p) in enumerate(pos, 1):
            expected.add((tid, i, p, o, i == len(pos)))
    got = {(r["transaction_id"], r["version"], r["partition"], r["offset"], r["is_latest"])
           for r in jobs.transaction_versions(spark, d).collect()}
    assert got == expected
    small_band = {(r["transaction_id"], r["version"], r["partition"], r["offset"], r["is_latest"])
                  for r in transaction_versions(checked_messages(jobs.transaction_messages(spark, d)), band=3).collect()}
    assert small_band == expected


def test_approximations_within_bounds(spark, data_root):
    d = folder_of(data_root, "sf0.01")
    facts = facts_list(d)
    users = collections.defaultdict(set)
    for f in facts:
        users[f["transaction_time"].date()].add(f["user_id"])
    for r in jobs.approx_daily_active_users(spark, d).collect():
        exact = len(users[r["event_date"]])
        assert abs(r["active_users"] - exact) <= 0.05 * exact and r["active_users"] <= r["transactions"]
    amounts = collections.defaultdict(list)
    for f in facts:
        if f["status"] == "COMPLETED":
            amounts[f["category"] or "UNCATEGORIZED"].append(f["amount"])
    for r in jobs.approx_amount_quantiles(spark, d).collect():
        xs = sorted(amounts[r["category"]])
        n = len(xs)
        assert r["transactions"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and any((q - 0.01) * n <= k <= (q + 0.01) * n + 1 for k in ranks)


def test_scheduled_runs_equal_running_them_one_by_one(spark, data_root):
    d = folder_of(data_root, "sf0.001")
    runs = sorted((r for r in pq.read_table(os.path.join(d, "etl_runs.parquet")).to_pylist()
                   if r["state"] == "success"), key=lambda r: (r["started_at"], r["run_id"]))
    msgs = plain_rules.unique_messages(pq.read_table(os.path.join(d, "txn_messages.parquet")).to_pylist())
    stored = {f["transaction_id"]: f for f in facts_list(d)}
    prev = None
    for run in runs:
        taken = sorted((m for m in msgs if m["timestamp"] <= run["started_at"]
                        and (prev is None or m["timestamp"] > prev)), key=lambda m: (m["offset"], m["partition"]))
        for m in taken:
            if not plain_rules.reasons(m["value"]):
                row = plain_rules.fact_row(plain_rules.parse(m["value"]), run["started_at"])
                stored[row["transaction_id"]] = row
        prev = run["started_at"]
    got = {r["transaction_id"]: r.asDict() for r in jobs.scheduled_etl_runs(spark, d).collect()}
    assert set(got) == set(stored)
    for k, row in stored.items():
        assert {n: row[n] for n in got[k]} == got[k], k


def test_json_encode_round_trips(spark, data_root):
    d = folder_of(data_root, "odd")
    encoded = jobs.json_encode(spark, d).collect()
    stored = {f["transaction_id"]: f for f in facts_list(d)}
    assert len(encoded) == len(stored)
    from decimal import Decimal
    import json
    for row in encoded:
        obj = json.loads(row["value"], parse_float=Decimal)
        assert len(obj) == 13
        f = stored[row["transaction_id"]]
        for k, v in obj.items():
            if k == "transaction_time":
                assert dt.datetime.fromisoformat(v) == f[k] and len(v) == 26
            elif k in ("amount", "latitude", "longitude") and v is not None:
                assert Decimal(v) == f[k]
            else:
                assert v == f[k], k


def test_published_messages_decode_and_pass(spark, data_root):
    d = folder_of(data_root, "sf0.001")
    out = jobs.publish_test_data(spark, d).collect()
    by_topic = collections.Counter(r["topic"] for r in out)
    assert by_topic == {"wallet.transactions": 500, "wallet.user-activity": 1000}
    assert all(not plain_rules.reasons(r["value"]) for r in out if r["topic"] == "wallet.transactions")
    existing = collections.defaultdict(int)
    for m in pq.read_table(os.path.join(d, "txn_messages.parquet")).to_pylist():
        existing[m["partition"]] = max(existing[m["partition"]], m["offset"])
    assert all(r["offset"] > existing[r["partition"]] for r in out if r["topic"] == "wallet.transactions")
    keys = [(r["topic"], r["partition"], r["offset"]) for r in out]
    assert len(set(keys)) == len(keys)
