"""Risk features against a search through all earlier facts."""

import datetime as dt
import math
import random
from decimal import Decimal

from walletflow.operators.risk import transaction_risk_features

COLUMNS = (
    "transaction_id string, user_id int, transaction_time timestamp_ntz, amount decimal(19,4), currency string,"
    " device_id string, latitude decimal(9,6), longitude decimal(9,6)"
)


def searched(fact, facts):
    key, user, time, _, currency, device, lat, lon = fact
    before = [f for f in facts if f[2] < time]
    own = [f for f in before if f[1] == user]
    day = [f for f in own if f[2] >= time - dt.timedelta(hours=24)]

    def located(f):
        return f[6] is not None and f[7] is not None and abs(f[6]) <= 90 and abs(f[7]) <= 180

    placed = [f for f in own if located(f)]
    km = None
    if located(fact) and placed:
        last = max(placed, key=lambda f: (f[2], f[0]))
        a, b, c, d = (math.radians(float(x)) for x in (lat, lon, last[6], last[7]))
        cosine = math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d)
        km = 6371 * math.acos(max(-1.0, min(1.0, cosine)))
    return (
        user, time, len(day), sum((f[3] for f in day if f[4] == currency), Decimal(0)), max((f[2] for f in own), default=None),
        None if device is None else not any(f[5] == device for f in own),
        None if device is None else len({f[1] for f in before if f[5] == device} - {user}),
    ), km


def test_features_equal_a_search(spark):
    """Made-up facts: one busy account, equal times, gaps of exactly a day, missing and impossible places."""
    rng = random.Random(8)
    start = dt.datetime(2026, 10, 24, 22)
    facts = []
    for i in range(600):
        time = start + dt.timedelta(hours=rng.randrange(120), microseconds=rng.choice([0, 0, 0, 1, 999999]))
        lat = rng.choice([None, Decimal(999), *(Decimal(rng.randrange(-90, 91)) for _ in range(4))])
        facts.append((
            f"t{i}", rng.choice([1, 1, 1, *range(2, 12)]), time, Decimal(rng.randrange(10**7)) / 10000, rng.choice(["EUR", "USD", "eur"]),
            rng.choice([None, *"abcdefgh"]), lat, None if rng.random() < 0.1 else Decimal(rng.randrange(-180, 181)),
        ))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = {r[0]: tuple(r)[1:] for r in transaction_risk_features(spark.createDataFrame(facts, COLUMNS)).collect()}
            assert len(found) == len(facts)
            for fact in facts:
                expected, km = searched(fact, facts)
                row = found[fact[0]]
                assert row[:-1] == expected, fact
                assert (row[-1] is None) == (km is None) and (km is None or abs(row[-1] - km) < 0.01), fact
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_no_facts(spark):
    assert transaction_risk_features(spark.createDataFrame([], COLUMNS)).count() == 0
