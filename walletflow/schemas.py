"""Schemas, field rules and thresholds shared by every job.

All times are zone-less (``timestamp_ntz``); money is ``decimal(19,4)`` and
coordinates ``decimal(9,6)``, the warehouse's declared column types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TRANSACTION_TOPIC = "wallet.transactions"
ACTIVITY_TOPIC = "wallet.user-activity"

# Suspicious-payment rule: any amount above LARGE_AMOUNT, or an
# INTERNATIONAL transaction above INTERNATIONAL_AMOUNT.
LARGE_AMOUNT = 10000
INTERNATIONAL_AMOUNT = 5000
INTERNATIONAL_TYPE = "INTERNATIONAL"

# Records per capped load run.
DEFAULT_BATCH_SIZE = 1000

# Report status filter and the label for transactions without a category.
COMPLETED = "COMPLETED"
FAILED = "FAILED"
UNCATEGORIZED = "UNCATEGORIZED"

AMOUNT_TYPE = T.DecimalType(19, 4)
COORDINATE_TYPE = T.DecimalType(9, 6)


@dataclass(frozen=True)
class WireField:
    """One key of a JSON message.

    ``kind`` is the JSON type the key must carry: ``string``, ``integer``,
    ``number`` or ``boolean``. ``max_chars`` is the warehouse column length.
    """

    name: str
    kind: str
    required: bool
    max_chars: int | None = None


# Keys of a transaction message, in wire order, with the warehouse limits.
TRANSACTION_FIELDS = (
    WireField("transaction_id", "string", True, 255),
    WireField("user_id", "integer", True),
    WireField("transaction_type", "string", True, 50),
    WireField("amount", "number", True),
    WireField("currency", "string", True, 3),
    WireField("status", "string", True, 20),
    WireField("transaction_time", "string", True),
    WireField("merchant_id", "string", False, 255),
    WireField("category", "string", False, 100),
    WireField("latitude", "number", False),
    WireField("longitude", "number", False),
    WireField("device_id", "string", False, 255),
    WireField("ip_address", "string", False, 45),
)

# Keys of a user-activity message.
ACTIVITY_FIELDS = (
    WireField("activity_id", "string", True),
    WireField("user_id", "integer", True),
    WireField("activity_type", "string", False),
    WireField("platform", "string", False),
    WireField("activity_time", "string", True),
    WireField("device_id", "string", False),
    WireField("ip_address", "string", False),
    WireField("session_id", "string", False),
    WireField("success", "boolean", False),
)

WIRE_NAMES = tuple(f.name for f in TRANSACTION_FIELDS)

# Columns of a topic dump (a subset of Spark's Kafka source columns).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


@dataclass(frozen=True)
class Column:
    name: str
    data_type: str
    nullable: bool = True
    is_key: bool = False


FACT_COLUMNS = (
    Column("transaction_id", "string", False, True),
    Column("user_id", "int", False),
    Column("transaction_type", "string", False),
    Column("amount", "decimal(19,4)", False),
    Column("currency", "string", False),
    Column("status", "string", False),
    Column("transaction_time", "timestamp_ntz", False),
    Column("merchant_id", "string"),
    Column("category", "string"),
    Column("latitude", "decimal(9,6)"),
    Column("longitude", "decimal(9,6)"),
    Column("device_id", "string"),
    Column("ip_address", "string"),
    Column("is_flagged", "boolean"),
    Column("etl_updated_at", "timestamp_ntz"),
)

DIM_TIME_COLUMNS = (
    Column("time_id", "bigint", False, True),
    Column("timestamp", "timestamp_ntz"),
    Column("hour", "int"),
    Column("day", "int"),
    Column("month", "int"),
    Column("year", "int"),
    Column("day_of_week", "int"),
    Column("week_of_year", "int"),
    Column("is_weekend", "boolean"),
    Column("quarter", "int"),
)

DIM_USERS_COLUMNS = (
    Column("user_id", "int", False, True),
    Column("username", "string"),
    Column("email", "string"),
    Column("country", "string"),
    Column("account_status", "string"),
    Column("registration_date", "timestamp_ntz"),
    Column("last_login", "timestamp_ntz"),
    Column("user_type", "string"),
    Column("etl_updated_at", "timestamp_ntz"),
)

WAREHOUSE_TABLES = {
    "fact_transactions": FACT_COLUMNS,
    "dim_time": DIM_TIME_COLUMNS,
    "dim_users": DIM_USERS_COLUMNS,
}

FACT_NAMES = tuple(c.name for c in FACT_COLUMNS)
DIM_TIME_NAMES = tuple(c.name for c in DIM_TIME_COLUMNS)

ACTIVITY_COLUMNS = (
    Column("activity_id", "string", False, True),
    Column("user_id", "bigint"),
    Column("activity_type", "string"),
    Column("platform", "string"),
    Column("activity_time", "timestamp_ntz"),
    Column("device_id", "string"),
    Column("ip_address", "string"),
    Column("session_id", "string"),
    Column("success", "boolean"),
)
ACTIVITY_NAMES = tuple(c.name for c in ACTIVITY_COLUMNS)


def ddl(columns) -> str:
    """Column list for ``CREATE TABLE``; keys and required columns get NOT NULL."""
    return ", ".join(
        f"`{c.name}` {c.data_type}{'' if c.nullable else ' NOT NULL'}" for c in columns
    )


def struct_type(columns) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{c.name}` {c.data_type}" for c in columns))
