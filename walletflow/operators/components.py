"""Connected components of any size, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(
        F.count(F.lit(1)).alias("links"), F.bit_xor(F.xxhash64("node", "root")).alias("digest")
    ).first()
    return row["links"], row["digest"]


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        both.join(least, "node")
        .where("root > node AND root <> least")
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = (
        links.join(least, "node")
        .where("root <> least")
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
    )
    return moved.union(least).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root): every linked node and the smallest node it is reachable from.

    ``links`` holds undirected links; self links, repeated links and links with
    a null end are ignored, so nodes without a link to another node are absent.
    The number of steps grows with the logarithm of the longest chain. Each
    step is written to the session's checkpoint folder, so a lost executor
    costs at most one step.
    """
    current = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    return current
