"""Fixity audit of web-archive replicas: hash trees over ordered offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 1 << 16
FANOUT = 16


def record_digests(records: DataFrame) -> DataFrame:
    """(file, offset, range, digest) of each record; a null record has a digest of its own."""
    content = F.concat(
        F.when(F.col("record").isNull(), F.lit("null:")).otherwise(F.lit("data:")).cast("binary"),
        F.coalesce(F.col("record").cast("binary"), F.lit("").cast("binary")),
    )
    return records.where("file IS NOT NULL AND offset IS NOT NULL").select(
        "file",
        F.col("offset").cast("bigint").alias("offset"),
        F.floor(F.col("offset") / RANGE_BYTES).alias("range"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
    )


def _node(members: F.Column) -> F.Column:
    """Hash of child positions and hashes in order."""
    parts = F.transform(F.array_sort(F.collect_list(members)), lambda m: F.concat_ws(":", m["at"], F.hex(m["digest"])))
    return F.unhex(F.sha2(F.concat_ws(",", parts), 256))


def hash_tree(digests: DataFrame, levels: int) -> DataFrame:
    """(file, level, node, digest): leaves over offset ranges, and the levels above them."""
    level = digests.groupBy("file", F.col("range").alias("node")).agg(
        _node(F.struct(F.col("offset").alias("at"), "digest")).alias("digest")
    )
    tree = level.withColumn("level", F.lit(0))
    for depth in range(1, levels + 1):
        level = level.groupBy("file", F.floor(F.col("node") / FANOUT).alias("parent")).agg(
            _node(F.struct(F.col("node").alias("at"), "digest")).alias("digest")
        )
        level = level.withColumnRenamed("parent", "node")
        tree = tree.unionByName(level.withColumn("level", F.lit(depth)))
    return tree.checkpoint()


def _differences(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    both = left.withColumnRenamed("digest", "left_digest").join(
        right.withColumnRenamed("digest", "right_digest"), keys, "full"
    )
    return both.where(~F.col("left_digest").eqNullSafe(F.col("right_digest")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` differs from ``original``.

    Both hold (file, offset, record). Each side's records are hashed into one
    tree per file. The roots are compared first; below a pair of equal nodes
    nothing more is read, so only branches that lead to a difference are
    followed down to their records.

    Returns file, offset, fault (``missing``, ``extra`` or ``altered``) and
    both digests in hexadecimal. Rows without a file or offset belong to no
    tree and are ignored. Repeated rows at one offset are compared as a set. Other
    columns are not read. Equal or empty replicas give an empty result.
    """
    sides = [record_digests(side).distinct().checkpoint() for side in (original, replica)]
    last = max(side.agg(F.coalesce(F.max("range"), F.lit(0))).first()[0] for side in sides)
    levels = 0
    while FANOUT**levels <= last:
        levels += 1
    trees = [hash_tree(side, levels) for side in sides]
    suspects = None
    for level in range(levels, -1, -1):
        nodes = [t.where(F.col("level") == level).drop("level") for t in trees]
        if suspects is not None:
            parent = F.floor(F.col("node") / FANOUT)
            nodes = [
                n.withColumn("parent", parent).join(suspects, ["file", "parent"], "left_semi").drop("parent")
                for n in nodes
            ]
        bad = _differences(*nodes, ["file", "node"])
        suspects = bad.select("file", F.col("node").alias("parent")).checkpoint()
    ranges = suspects.withColumnRenamed("parent", "range")
    records = [
        side.join(ranges, ["file", "range"], "left_semi")
        .groupBy("file", "offset")
        .agg(F.concat_ws(",", F.array_sort(F.collect_list(F.lower(F.hex("digest"))))).alias("digest"))
        for side in sides
    ]
    fault = (
        F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "extra").otherwise("altered")
    )
    return _differences(*records, ["file", "offset"]).select(
        "file", "offset", fault.alias("fault"), "left_digest", "right_digest"
    )
