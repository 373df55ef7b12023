"""Merge of new transaction versions into the fact table.

The batch is reduced to the newest version of each transaction. Stored rows
that it does not name pass through an anti-join, and the batch is added to
them; with a small batch, which Spark broadcasts, the stored table is neither
shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from walletflow.operators.transform import latest_per_key
from walletflow.schemas import FACT_NAMES

KEY = "transaction_id"


def merge_facts(stored: DataFrame, incoming: DataFrame, order: tuple[str, ...] = ("offset", "partition"),
                with_action: bool = False) -> DataFrame:
    """Facts after upserting ``incoming`` (every version, columns of
    ``FACT_NAMES`` plus ``order``) into ``stored``.

    With ``with_action`` an ``action`` column says ``inserted``, ``updated``
    or ``unchanged`` for each key. ``incoming`` is read more than once, so pass
    a checkpoint when it is costly.
    """
    latest = latest_per_key(incoming, KEY, list(order), list(FACT_NAMES))
    kept = stored.select(*FACT_NAMES).join(latest.select(KEY), KEY, "left_anti").select(*FACT_NAMES)
    if not with_action:
        return kept.unionByName(latest)
    known = stored.select(KEY).join(latest.select(KEY), KEY, "left_semi").withColumn("__known", F.lit(True))
    action = F.when(F.col("__known"), "updated").otherwise("inserted")
    written = latest.join(known, KEY, "left").select(*FACT_NAMES, action.alias("action"))
    return kept.withColumn("action", F.lit("unchanged")).unionByName(written)
