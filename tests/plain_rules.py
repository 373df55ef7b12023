"""The message rules written plainly in Python, one message at a time.

Used only by the tests, on small tables, as an independent statement of
what decoding, checking, rounding, flagging and merging must give.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

STRING = {"transaction_id": 255, "transaction_type": 50, "currency": 3, "status": 20,
          "transaction_time": None, "merchant_id": 255, "category": 100, "device_id": 255, "ip_address": 45}
NUMBER = ("amount", "latitude", "longitude")
REQUIRED = ("transaction_id", "user_id", "transaction_type", "amount", "currency", "status", "transaction_time")
TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def parse(value: bytes | None):
    """The decoded object, or None when the message is unreadable."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    for k in STRING:
        if obj.get(k) is not None and not isinstance(obj[k], str):
            return None
    uid = obj.get("user_id")
    if uid is not None and (isinstance(uid, bool) or not isinstance(uid, int)):
        return None
    for k in NUMBER:
        x = obj.get(k)
        if x is not None and (isinstance(x, bool) or not isinstance(x, (int, float))):
            return None
    return obj


def exact(x) -> Decimal:
    return Decimal(repr(x)) if isinstance(x, float) else Decimal(x)


def half_up(x: Decimal, places: int) -> Decimal:
    return x.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def parse_time(text: str):
    if not TIME.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace(" ", "T"))
    except ValueError:
        return None


def reasons(value) -> list[str]:
    obj = parse(value)
    if obj is None:
        return ["unreadable"]
    out = [f"missing:{k}" for k in REQUIRED if obj.get(k) is None]
    out += [f"too_long:{k}" for k, n in STRING.items() if n and obj.get(k) is not None and len(obj[k]) > n]
    uid = obj.get("user_id")
    if uid is not None and not (-2 ** 31 <= uid < 2 ** 31):
        out.append("overflow:user_id")
    if obj.get("amount") is not None and abs(half_up(exact(obj["amount"]), 4)) >= 10 ** 15:
        out.append("overflow:amount")
    for k in ("latitude", "longitude"):
        if obj.get(k) is not None and abs(half_up(exact(obj[k]), 6)) >= 1000:
            out.append(f"overflow:{k}")
    if obj.get("transaction_time") is not None and parse_time(obj["transaction_time"]) is None:
        out.append("bad_time")
    return out


def fact_row(obj: dict, stamp: dt.datetime) -> dict:
    amount = exact(obj["amount"])
    coord = {k: (half_up(exact(obj[k]), 6) if obj.get(k) is not None else None) for k in ("latitude", "longitude")}
    return {
        "transaction_id": obj["transaction_id"], "user_id": obj["user_id"],
        "transaction_type": obj["transaction_type"], "amount": half_up(amount, 4),
        "currency": obj["currency"], "status": obj["status"],
        "transaction_time": parse_time(obj["transaction_time"]),
        "merchant_id": obj.get("merchant_id"), "category": obj.get("category"), **coord,
        "device_id": obj.get("device_id"), "ip_address": obj.get("ip_address"),
        "is_flagged": bool(amount > 10000 or (obj["transaction_type"] == "INTERNATIONAL" and amount > 5000)),
        "etl_updated_at": stamp,
    }


def unique_messages(rows):
    """One row per (topic, partition, offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())
