"""Decoding and encoding of JSON messages.

Decoding parses each value once into a Spark VARIANT, so every key's JSON
type can be checked exactly (text where a number belongs makes the message
unreadable) while the whole step stays a narrow, JVM-side projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from walletflow.functions.calendar import iso_text
from walletflow.schemas import TRANSACTION_FIELDS, WireField

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_JSON_TYPE = "__json_type_"
_VARIANT = "__variant"
_TEXT, _DIGEST, _PARSED = "__text", "__digest", "__parsed"


def _type_ok(field: WireField, t: Column) -> Column:
    kind, absent = field.kind, t.isNull() | (t == "VOID")
    if kind == "string":
        ok = t == "STRING"
    elif kind == "boolean":
        ok = t == "BOOLEAN"
    elif kind == "integer":
        # An integer of more than 38 digits is parsed as a double.
        huge = (t == "DOUBLE") & (F.abs(field_value(field, "double")) >= 1e38)
        ok = t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$") | huge
    else:  # number
        ok = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return absent | ok


def with_variant(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse ``value`` into a hidden VARIANT column; null unless it is valid
    UTF-8 holding exactly one JSON object."""
    text = F.col(value_col).cast("string")
    good_text = F.when(F.is_valid_utf8(text) & text.rlike(r"^[ \t\r\n]*\{"), text)
    # The parser stops after the first value, so a digest behind the text shows whether it was read to its end.
    # Text, digest and parsed value are columns, so that each is worked out once for a message.
    staged = df.withColumn(_TEXT, good_text).withColumn(_DIGEST, F.md5(_TEXT)).withColumn(
        _PARSED, F.try_parse_json(F.concat(F.lit("["), F.col(_TEXT), F.lit(',"'), F.col(_DIGEST), F.lit('"]'))))
    whole = F.try_variant_get(F.col(_PARSED), "$[1]", "string").eqNullSafe(F.col(_DIGEST))
    return staged.withColumn(_VARIANT, F.when(whole, F.try_variant_get(F.col(_PARSED), "$[0]", "variant"))).drop(
        _TEXT, _DIGEST, _PARSED)


def field_value(field: WireField, as_type: str | None = None) -> Column:
    path = f"$.{field.name}"
    target = as_type or {"string": "string", "integer": "bigint", "number": "double",
                         "boolean": "boolean"}[field.kind]
    return F.try_variant_get(F.col(_VARIANT), path, target)


def decode(df: DataFrame, fields: tuple[WireField, ...] = TRANSACTION_FIELDS,
           value_col: str = "value", extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add ``corrupt`` and one typed column per wire field to a message frame.

    Strings stay text (case and spaces kept), integers become ``bigint`` and
    numbers ``double``. An absent key and JSON null both give null. When the
    message is corrupt every field is null. ``extra`` adds more typed reads
    as ``{column: (field name, spark type)}``, e.g. exact decimals.
    """
    v = with_variant(df, value_col)
    types = {f.name: F.schema_of_variant(F.variant_get(F.col(_VARIANT), f"$.{f.name}", "variant"))
             for f in fields}
    v = v.withColumns({_JSON_TYPE + n: t for n, t in types.items()})
    readable = F.col(_VARIANT).isNotNull()
    for f in fields:
        readable = readable & _type_ok(f, F.col(_JSON_TYPE + f.name))
    v = v.withColumn("corrupt", ~F.coalesce(readable, F.lit(False)))
    by_name = {f.name: f for f in fields}
    out = {f.name: F.when(~F.col("corrupt"), field_value(f)) for f in fields}
    for col, (name, spark_type) in (extra or {}).items():
        out[col] = F.when(~F.col("corrupt"), field_value(by_name[name], spark_type))
    v = v.withColumns(out)
    return v.drop(_VARIANT, *[_JSON_TYPE + n for n in types])


def encode_transactions(facts: DataFrame) -> DataFrame:
    """``(transaction_id, value)``: each fact as one JSON message.

    All thirteen wire keys are written, nulls as JSON null; numbers are the
    stored decimals and times ISO text with six fraction digits.
    """
    time_text = F.when(F.col("transaction_time").isNotNull(), iso_text(F.col("transaction_time")))
    record = F.struct(*[
        (time_text if n == "transaction_time" else F.col(n)).alias(n)
        for n in (f.name for f in TRANSACTION_FIELDS)
    ])
    return facts.select("transaction_id",
                        F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))
