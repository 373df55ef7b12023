"""Decoding, checking, rounding, flagging and merging agree with the plain
Python statement of the rules, on the sample tables and the odd ones."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests import plain_rules
from tests.helpers import bag, diff
from walletflow.functions.validation import decode_and_check
from walletflow.plans import jobs
from walletflow.schemas import FACT_NAMES

STAMP = dt.datetime(2026, 12, 1)


def folder_of(data_root, name):
    path = os.path.join(data_root, name)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


def messages(tables_dir):
    return plain_rules.unique_messages(pq.read_table(os.path.join(tables_dir, "txn_messages.parquet")).to_pylist())


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return folder_of(data_root, request.param)


def test_constraint_violations(spark, tables_dir):
    expected = [(m["partition"], m["offset"], r) for m in messages(tables_dir) for r in plain_rules.reasons(m["value"])]
    got = [tuple(r) for r in jobs.constraint_violations(spark, tables_dir).collect()]
    assert bag(got) == bag(expected), diff(got, expected)


def test_load_counts(spark, tables_dir):
    msgs = messages(tables_dir)
    good = [m for m in msgs if not plain_rules.reasons(m["value"])]
    ids = {plain_rules.parse(m["value"])["transaction_id"] for m in good}
    row = jobs.load_counts(spark, tables_dir).first()
    assert tuple(row) == (len(msgs), len(msgs) - len(good), len(good), len(ids))


def test_transform_transactions(spark, tables_dir):
    expected = []
    for m in messages(tables_dir):
        if not plain_rules.reasons(m["value"]):
            row = plain_rules.fact_row(plain_rules.parse(m["value"]), STAMP)
            expected.append((m["partition"], m["offset"], *[row[n] for n in FACT_NAMES]))
    got = [tuple(r) for r in jobs.transform_transactions(spark, tables_dir).collect()]
    assert bag(got) == bag(expected), diff(got, expected)


def test_quarantine_load_matches_replay(spark, tables_dir):
    """The loaded table equals applying good messages one by one in
    (offset, partition) order to the stored facts."""
    stored = {r["transaction_id"]: r for r in pq.read_table(
        os.path.join(tables_dir, "fact_transactions.parquet")).to_pylist()}
    good = sorted((m for m in messages(tables_dir) if not plain_rules.reasons(m["value"])),
                  key=lambda m: (m["offset"], m["partition"]))
    for m in good:
        row = plain_rules.fact_row(plain_rules.parse(m["value"]), STAMP)
        stored[row["transaction_id"]] = row
    expected = [tuple(r[n] for n in FACT_NAMES) for r in stored.values()]
    got = [tuple(r) for r in jobs.etl_quarantine_load(spark, tables_dir).collect()]
    assert bag(got) == bag(expected), diff(got, expected)


def test_json_decode_marks_exactly_unreadable(spark, tables_dir):
    corrupt = {(m["partition"], m["offset"]) for m in messages(tables_dir) if plain_rules.parse(m["value"]) is None}
    got = {(r["partition"], r["offset"]) for r in jobs.json_decode(spark, tables_dir).filter("corrupt").collect()}
    assert got == corrupt


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_parsed_once(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    assert plan_of(decode_and_check(messages)).count("parseJson(") == 1


def test_rules_are_checked_in_compiled_code(spark, sf001):
    """Spark does not compile functions that run for each item of an array."""
    messages = spark.read.parquet(f"{sf001}/txn_messages.parquet")
    assert "lambda" not in plan_of(decode_and_check(messages))
