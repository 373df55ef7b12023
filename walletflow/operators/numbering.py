"""Gapless numbers without sorting a whole table, or a whole group, in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
    """``rows`` with a bigint column ``name``: 0, 1, 2, ... within each value of ``keys``.

    Rows are dealt into parts by a hash of ``order``, numbered there, and moved
    up by the size of the parts before; a hot key is thus spread over all parts.
    Pass rows that are cheap to read twice, such as a checkpoint.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts)))
    sizes = dealt.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        F.col("__part").alias("__part_of"),
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"),
    )
    within = Window.partitionBy(*keys, "__part").orderBy(order)
    same = F.col("__part") == F.col("__part_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__key_{k}"))
    return (
        dealt.withColumn("__row", F.row_number().over(within))
        .join(starts, same)
        .withColumn(name, (F.col("__start") + F.col("__row") - 1).cast("bigint"))
        .select(*rows.columns, name)
    )
