"""Building small message batches for tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from walletflow.schemas import MESSAGE_SCHEMA
from walletflow.sources.warehouse import Warehouse

ARRIVAL = dt.datetime(2024, 12, 31, 12, 0)


def message_frame(spark, records, topic="wallet.transactions", start_offset=0):
    """One message per record; dicts are JSON-encoded, bytes/None kept as the raw value."""
    rows = []
    for i, rec in enumerate(records):
        value = rec if (rec is None or isinstance(rec, bytes)) else json.dumps(rec).encode("utf-8")
        rows.append((topic, 0, start_offset + i, ARRIVAL + dt.timedelta(seconds=i), None, value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def fresh_warehouse(spark, tmp_path) -> Warehouse:
    wh = Warehouse(spark, f"t_{uuid.uuid4().hex[:10]}", str(tmp_path / "wh"))
    wh.init()
    return wh


def txn(tid, user, ttype, amount, currency, status, time, category=None, lat=None, lon=None, **extra):
    rec = {"transaction_id": tid, "user_id": user, "transaction_type": ttype, "amount": amount,
           "currency": currency, "status": status, "transaction_time": time, "category": category,
           "latitude": lat, "longitude": lon}
    rec.update(extra)
    return rec


# Eight made-up transactions around the flag thresholds, week boundaries and rounding ties.
HANDMADE = [
    txn("t1", 1, "PAYMENT", 10000.00, "USD", "COMPLETED", "2024-03-01T09:15:00", "FOOD", 40.25, -73.25),
    txn("t2", 1, "PAYMENT", 10000.01, "USD", "COMPLETED", "2024-03-01T09:15:00", "FOOD", 40.34, -73.26),
    txn("t3", 1, "INTERNATIONAL", 5000.00, "EUR", "FAILED", "2024-03-02T23:59:59.999999"),
    txn("t4", 2, "INTERNATIONAL", 5000.01, "EUR", "COMPLETED", "2024-03-02T09:00:00", None, 40.0499996, -100.0),
    txn("t5", 2, "TRANSFER", 7500.00, "JPY", "PENDING", "2024-12-30T00:00:00", "TRAVEL", 30.0, -90.0),
    txn("t6", 2, "DEPOSIT", 20000.00, "JPY", "REVERSED", "2021-01-03T12:00:00", "OTHER", 30.0, -90.0),
    txn("t7", 3, "WITHDRAWAL", 1.00, "GBP", "COMPLETED", "2024-02-29T12:00:00", "UNCATEGORIZED", 25.0, None),
    txn("t8", 3, "PAYMENT", 2.50, "GBP", "COMPLETED", "2024-02-29T12:00:00.000001"),
]
