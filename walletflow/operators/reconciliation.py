"""Comparison of the warehouse with the topic it is loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from walletflow.schemas import FACT_NAMES

KEY = "transaction_id"


def differences(expected: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``expected`` that ``stored`` lacks or holds with other values.

    Both have one row per transaction. ``problem`` is ``missing`` or ``differs``,
    and ``differing_columns`` names the columns with another value, sorted; a null
    equals only a null. All other columns of ``expected`` are kept.
    """
    held = stored.select(F.col(KEY), F.struct(*columns).alias("__stored"))
    both = expected.join(held, KEY, "left")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__stored.{c}")), F.lit(c)) for c in sorted(columns)]))
    missing = F.col("__stored").isNull()
    return (both.withColumn("differing_columns", F.when(~missing, changed))
            .withColumn("problem", F.when(missing, "missing").otherwise("differs"))
            .filter(missing | (F.size("differing_columns") > 0))
            .drop("__stored"))


def reconcile(latest: DataFrame, facts: DataFrame) -> DataFrame:
    """Transactions whose latest good message is not what the warehouse holds.

    ``latest`` is that message of each transaction as a fact row, with its
    ``partition`` and ``offset``. The load time is not compared.
    """
    compared = [c for c in FACT_NAMES if c not in (KEY, "etl_updated_at")]
    return differences(latest, facts, compared).select(KEY, "problem", "partition", "offset", "differing_columns")
