"""What a transaction's account and device did before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000
EARTH_RADIUS_KM = 6371.0


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's zone."""
    seconds = F.hour(time) * 3600 + F.minute(time) * 60
    return (
        F.unix_date(F.to_date(time)).cast("bigint") * DAY
        + seconds.cast("bigint") * 1_000_000
        + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")
    )


def _earlier(rows: DataFrame, keys: list[str], sums: tuple[str, ...], latest: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with each named column replaced by its sum, or its maximum, over rows of the same keys with a smaller ``at``.

    Rows are sorted within one day of a key. What earlier days add comes from one
    row per key and day, so a key with very many rows is split.
    """
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY))
    day = [*keys, "day"]
    same_day = Window.partitionBy(*day).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    steps = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(latest, F.max)}
    before = (
        rows.groupBy(*day)
        .agg(*(step(c).alias(c) for c, step in steps.items()))
        .select(*day, *(step(c).over(days_before).alias(f"{c}_before") for c, step in steps.items()))
    )
    found = rows.withColumns({c: step(c).over(same_day) for c, step in steps.items()}).join(before, day)
    both = {c: F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}_before", F.lit(0)) for c in sums}
    both |= {c: F.coalesce(c, f"{c}_before") for c in latest}  # the same day is later than any day before
    return found.withColumns(both).drop("day", *(f"{c}_before" for c in steps))


def _kilometres(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs of latitude and longitude."""
    lat_a, lat_b = F.radians(a["latitude"].cast("double")), F.radians(b["latitude"].cast("double"))
    turn = F.radians(b["longitude"].cast("double") - a["longitude"].cast("double"))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(turn / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def _last_day(facts: DataFrame, keys: list[str], sums: tuple[str, ...], latest: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`_earlier`, in two rows for each fact whose sums add up to those of its last 24 hours.

    One row holds the sums up to the fact; the other, with a ``sign`` of -1, those up to a day before.
    """
    start = facts.withColumns({"at": F.col("at") - DAY, "sign": F.lit(-1)})
    start = start.withColumns({c: F.lit(None).cast(facts.schema[c].dataType) for c in (*sums, *latest)})
    found = _earlier(facts.withColumn("sign", F.lit(1)).unionByName(start), keys, sums, latest)
    return found.withColumns({c: F.col(c) * F.col("sign") for c in sums})


def transaction_risk_features(facts: DataFrame) -> DataFrame:
    """One row per fact with what happened strictly before its time.

    transactions_24h and amount_24h cover the account's last 24 hours, the amount
    in the fact's own currency. new_device and device_accounts (other accounts
    seen on the device) are null without a device. km_from_previous leads from the
    account's last fact with valid coordinates, and is null if either has none.
    """
    located = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    facts = facts.withColumn("at", _micros(F.col("transaction_time")))
    place = F.when(located, F.struct("at", "transaction_id", "latitude", "longitude"))

    account = _last_day(
        facts.select(
            "transaction_id", "user_id", "at", F.lit(1).cast("bigint").alias("transactions"),
            F.col("transaction_time").alias("previous_time"), place.alias("here"), place.alias("last_place"),
        ),
        ["user_id"], ("transactions",), ("previous_time", "last_place"),
    )
    own = F.col("sign") == 1
    account = account.select(
        "transaction_id", "transactions",
        F.when(own, F.col("previous_time")).alias("previous_time"),
        F.when(own, _kilometres(F.col("last_place"), F.col("here"))).alias("km_from_previous"),
    )
    spent = _last_day(
        facts.select("transaction_id", "user_id", "currency", "at", "amount"), ["user_id", "currency"], ("amount",)
    ).select("transaction_id", "amount")

    on_device = facts.where("device_id IS NOT NULL").select("transaction_id", "device_id", "user_id", "at")
    first_use = on_device.groupBy("device_id", "user_id").agg(F.min("at").alias("first"))
    uses = on_device.join(first_use, ["device_id", "user_id"]).select(
        "transaction_id", "device_id", "at", (F.col("first") == F.col("at")).alias("new_device"), F.lit(0).cast("bigint").alias("accounts"))
    arrivals = first_use.select(
        F.lit(None).cast("string").alias("transaction_id"), "device_id", F.col("first").alias("at"),
        F.lit(None).cast("boolean").alias("new_device"), F.lit(1).cast("bigint").alias("accounts"))
    device = (
        _earlier(uses.unionByName(arrivals), ["device_id"], ("accounts",))
        .where("transaction_id IS NOT NULL")
        .select("transaction_id", "new_device", (F.col("accounts") - F.when(F.col("new_device"), 0).otherwise(1)).alias("device_accounts"))
    )
    return (
        facts.select("transaction_id", "user_id", "transaction_time")
        .unionByName(account, allowMissingColumns=True)
        .unionByName(spent, allowMissingColumns=True)
        .unionByName(device, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            F.max("user_id").alias("user_id"),
            F.max("transaction_time").alias("transaction_time"),
            F.sum("transactions").alias("transactions_24h"),
            F.sum("amount").cast("decimal(29,4)").alias("amount_24h"),
            F.max("previous_time").alias("previous_time"),
            F.max("new_device").alias("new_device"),
            F.max("device_accounts").alias("device_accounts"),
            F.max("km_from_previous").alias("km_from_previous"),
        )
    )
