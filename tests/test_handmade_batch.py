"""A hand-built batch through the all-or-nothing load and every report."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.batches import HANDMADE, fresh_warehouse, message_frame, txn
from walletflow.operators import reports
from walletflow.plans import loading

RUN = dt.datetime(2026, 12, 1)


@pytest.fixture()
def loaded(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    report = loading.etl_run(wh, message_frame(spark, HANDMADE), RUN)
    assert report.written and report.messages_bad == 0
    return wh


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_flags_and_calendar(loaded):
    flags = {r["transaction_id"]: r["is_flagged"] for r in loaded.facts().collect()}
    assert flags == {"t1": False, "t2": True, "t3": False, "t4": True, "t5": False, "t6": True,
                     "t7": False, "t8": False}
    cal = {r["timestamp"]: r for r in loaded.calendar().collect()}
    assert len(cal) == 7
    t5 = cal[dt.datetime(2024, 12, 30)]
    assert (t5["day_of_week"], t5["week_of_year"], t5["year"], t5["quarter"]) == (0, 1, 2024, 4)
    t6 = cal[dt.datetime(2021, 1, 3, 12)]
    assert (t6["day_of_week"], t6["week_of_year"], t6["year"], t6["is_weekend"]) == (6, 53, 2021, True)


def test_reports(loaded):
    f, c = loaded.facts(), loaded.calendar()
    assert rows(reports.daily_transaction_volume(f, c)) == [
        (2024, 2, 29, 1, D("2.5000"), "GBP", "PAYMENT"),
        (2024, 2, 29, 1, D("1.0000"), "GBP", "WITHDRAWAL"),
        (2024, 3, 1, 2, D("20000.0100"), "USD", "PAYMENT"),
        (2024, 3, 2, 1, D("5000.0100"), "EUR", "INTERNATIONAL")]
    summary = sorted(rows(reports.user_transaction_summary(f)))
    assert summary == [
        (1, 3, 2, 1, 1, D("25000.0100"), dt.datetime(2024, 3, 2, 23, 59, 59, 999999), dt.datetime(2024, 3, 1, 9, 15)),
        (2, 3, 1, 0, 2, D("32500.0100"), dt.datetime(2024, 12, 30), dt.datetime(2021, 1, 3, 12)),
        (3, 2, 2, 0, 0, D("3.5000"), dt.datetime(2024, 2, 29, 12, 0, 0, 1), dt.datetime(2024, 2, 29, 12))]
    assert rows(reports.category_analysis(f, c)) == [
        ("UNCATEGORIZED", 2, D("3.5000"), D("1.75000000"), D("1.0000"), D("2.5000"), 2024, 2),
        ("FOOD", 2, D("20000.0100"), D("10000.00500000"), D("10000.0000"), D("10000.0100"), 2024, 3),
        ("UNCATEGORIZED", 1, D("5000.0100"), D("5000.01000000"), D("5000.0100"), D("5000.0100"), 2024, 3)]
    assert rows(reports.hourly_patterns(f, c)) == [
        (9, 2, D("20000.0100"), D("10000.00500000"), False),
        (9, 1, D("5000.0100"), D("5000.01000000"), True),
        (12, 2, D("3.5000"), D("1.75000000"), False)]
    assert rows(reports.geographic_distribution(f)) == [
        (D("40.3"), D("-73.3"), 2, D("20000.0100"), D("10000.00500000")),
        (D("40.1"), D("-100.0"), 1, D("5000.0100"), D("5000.01000000"))]
    assert rows(reports.flagged_transactions(f, c)) == [
        (2021, 1, 3, 1, D("20000.0000"), "DEPOSIT"),
        (2024, 3, 1, 1, D("10000.0100"), "PAYMENT"),
        (2024, 3, 2, 1, D("5000.0100"), "INTERNATIONAL")]


def test_derived_calendar_equals_join_when_complete(loaded):
    f, c = loaded.facts(), loaded.calendar()
    for report in (reports.daily_transaction_volume, reports.category_analysis,
                   reports.hourly_patterns, reports.flagged_transactions):
        assert sorted(rows(report(f, c))) == sorted(rows(report(f)))


def test_missing_calendar_row_drops_fact_from_joined_reports(loaded):
    f = loaded.facts()
    c = loaded.calendar().filter("timestamp <> TIMESTAMP_NTZ'2024-03-02 09:00:00'")
    assert all(r[6] != "INTERNATIONAL" for r in rows(reports.daily_transaction_volume(f, c)))
    assert any(r[0] == D("40.1") for r in rows(reports.geographic_distribution(f)))


def test_replay_changes_only_the_stamp(spark, loaded):
    before = {r["transaction_id"]: r.asDict() for r in loaded.facts().collect()}
    loading.etl_run(loaded, message_frame(spark, HANDMADE), RUN + dt.timedelta(hours=1))
    after = {r["transaction_id"]: r.asDict() for r in loaded.facts().collect()}
    assert loaded.calendar().count() == 7
    for k, row in before.items():
        row.pop("etl_updated_at"), after[k].pop("etl_updated_at")
        assert row == after[k]


def test_later_offset_wins_and_updates_clear_absent_keys(spark, loaded):
    batch = [
        txn("t9", 4, "PAYMENT", 1.0, "USD", "PENDING", "2024-03-05T00:00:00"),
        txn("t9", 4, "PAYMENT", 1.0, "USD", "COMPLETED", "2024-03-05T00:00:00"),
        {k: v for k, v in txn("t2", 1, "PAYMENT", 5.00, "USD", "COMPLETED", "2024-03-01T09:15:00").items()
         if k != "category"},
        txn("t5", 2, "TRANSFER", 7500.00, "JPY", "PENDING", "2024-03-05T00:00:00", "TRAVEL", 30.0, -90.0),
        txn("t10", 5, "PAYMENT", 10000.00004, "USD", "COMPLETED", "2024-03-05T00:00:00", channel="web"),
    ]
    loading.etl_run(loaded, message_frame(spark, batch, start_offset=100), RUN)
    facts = {r["transaction_id"]: r for r in loaded.facts().collect()}
    assert facts["t9"]["status"] == "COMPLETED"
    assert facts["t2"]["is_flagged"] is False and facts["t2"]["category"] is None
    assert facts["t5"]["transaction_time"] == dt.datetime(2024, 3, 5)
    assert facts["t10"]["is_flagged"] is True and facts["t10"]["amount"] == D("10000.0000")
    assert len(facts) == 10 and loaded.calendar().count() == 8


@pytest.mark.parametrize("bad", [
    b'{"transaction_id": "x"',  # cut off
    b"",
    txn("b1", None, "PAYMENT", 1.0, "USD", "COMPLETED", "2024-01-01T00:00:00"),
    txn("b2", 1, "PAYMENT", 1.0, "USDX", "COMPLETED", "2024-01-01T00:00:00"),
    txn("b3", 1, "PAYMENT", 1e15, "USD", "COMPLETED", "2024-01-01T00:00:00"),
    txn("b4", 1, "PAYMENT", 1.0, "USD", "COMPLETED", "2024-01-01T00:00:00", None, 1000.0, 0.0),
    txn("b5", 1, "PAYMENT", 1.0, "USD", "COMPLETED", "not-a-time"),
    txn("b6", 1, "PAYMENT", 1.0, "USD", "COMPLETED", "2024-01-01T10:00:00+02:00"),
    txn("b7", "1", "PAYMENT", 1.0, "USD", "COMPLETED", "2024-01-01T10:00:00"),
])
def test_one_bad_message_stops_the_load(spark, tmp_path, bad):
    wh = fresh_warehouse(spark, tmp_path)
    with pytest.raises(loading.BadMessage, match="partition 0, offset 8: "):
        loading.etl_run(wh, message_frame(spark, HANDMADE + [bad]), RUN)
    outcome = wh.table("load_outcomes").first()
    assert (outcome["outcome"], outcome["messages_bad"], outcome["error_offset"]) == ("failed", 1, 8)
    assert wh.facts().count() == 0 and wh.calendar().count() == 0


def test_quarantine_load_keeps_good_rows(spark, tmp_path):
    wh = fresh_warehouse(spark, tmp_path)
    bad = txn("t1", 1, "PAYMENT", 99.0, "USDX", "COMPLETED", "2024-01-01T00:00:00")
    report = loading.quarantine_load(wh, message_frame(spark, HANDMADE + [bad]), RUN)
    assert (report.messages_read, report.messages_bad, report.rows_submitted) == (9, 1, 8)
    facts = {r["transaction_id"]: r for r in wh.facts().collect()}
    assert facts["t1"]["amount"] == D("10000.0000")  # the bad later version does not shadow it
    assert [r["reasons"] for r in wh.table("quarantine").collect()] == [["too_long:currency"]]


def test_batch_limit(spark):
    from walletflow.sources.topics import first_messages
    frame = message_frame(spark, HANDMADE)
    assert first_messages(frame, 3).count() == 3
    assert first_messages(frame, 0).count() == 8
    assert first_messages(frame, None).count() == 8
