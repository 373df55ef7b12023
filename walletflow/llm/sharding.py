"""Equal shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletflow.operators.numbering import numbered


_STATE = ("doc_id", "size", "text_crc32", "link", "linked", "copies", "shard")
#: A group waits in one of so many turns on average.
WAITS = 4


def _at_home() -> Column:
    return F.coalesce(F.col("wish") == F.col("shard"), F.lit(False))


def _with_wishes(state: DataFrame) -> DataFrame:
    """``state`` with each linked document's ``wish``: the shard with most of its neighbours.

    Shards with room for the whole group go first; room is what documents hold
    that aren't where they wished to be. Neighbours are counted per group and
    shard, so no pairs of documents arise.
    """
    rooms = state.groupBy("shard").agg(F.count_if(~_at_home()).alias("room"))
    fits = F.col("copies") - F.col("held") <= F.col("room") - F.col("away")
    held = (
        state.where("linked")
        .groupBy("link", "shard")
        .agg(F.count(F.lit(1)).alias("held"), F.count_if(~_at_home()).alias("away"), F.max("copies").alias("copies"))
        .join(F.broadcast(rooms), "shard")
        .groupBy("link")
        .agg(F.max_by("shard", F.struct(fits.alias("fits"), "held", F.xxhash64("link", "shard"))).alias("wish"))
    )
    return state.select(*_STATE).join(held, "link", "left")


def _astray(state: DataFrame) -> int:
    """Documents that can still gain a place: for each shard as many as wish to go there and find room."""
    rooms = state.groupBy("shard").agg(F.count_if(~_at_home()).alias("room"))
    wanted = state.where("linked AND wish <> shard").groupBy(F.col("wish").alias("shard")).agg(F.count(F.lit(1)).alias("wanted"))
    return rooms.join(wanted, "shard").agg(F.sum(F.least("room", "wanted"))).first()[0] or 0


def _swap(state: DataFrame, turn: int) -> DataFrame:
    """One turn: documents that wish to move change places with others that lose nothing.

    A place is free when its holder is linked with nothing, or waits this turn
    and is away from its own neighbours. Small groups move first, so one that
    fills a shard leaves them their places. Every move is an exchange, so no
    shard's count ever changes.
    """
    parts = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    astray = F.col("linked") & (F.col("wish") != F.col("shard"))
    moves = astray & (F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(WAITS)) > 0)
    places = state.where(~F.col("linked") | astray).select(
        "doc_id",
        "shard",
        moves.alias("moves"),
        F.when(moves, F.col("copies")).alias("copies"),
        F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("at"),
        F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(parts)).alias("part"),
    )
    here = Window.partitionBy("at", "part")
    row = F.row_number().over(here.orderBy("moves", "copies", F.xxhash64("doc_id", F.lit(-turn)), "doc_id"))
    free = F.count_if(~F.col("moves")).over(here)
    one = F.struct("doc_id", "shard")
    pairs = (
        places.withColumn("rank", row - F.when(F.col("moves"), free).otherwise(0))
        .groupBy("at", "part", "rank")
        .agg(F.max(F.when(F.col("moves"), one)).alias("mover"), F.max(F.when(~F.col("moves"), one)).alias("free"))
    )
    moved = pairs.where("mover IS NOT NULL AND free IS NOT NULL").select(
        F.inline(
            F.array(
                F.struct(F.col("mover.doc_id").alias("doc_id"), F.col("free.shard").alias("now")),
                F.struct(F.col("free.doc_id").alias("doc_id"), F.col("mover.shard").alias("now")),
            )
        )
    )
    return state.join(moved, "doc_id", "left").withColumn("shard", F.coalesce("now", "shard")).drop("now")


def balanced_shards(docs: DataFrame, shards: int = 40, turns: int = 12) -> DataFrame:
    """Put every document into one of ``shards`` shards whose counts differ by at most one.

    Documents with equal texts are linked. They start dealt out evenly; in each
    turn they move towards the shard that holds most of their neighbours, by
    exchange with documents that lose nothing, until none can gain a place, as
    many turns in a row as a group waits for bring nothing, or after ``turns``.
    A group larger than a shard fills one and spreads.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``rows``: counts at most one apart), shard, slot (0, 1, 2, ... in each
    shard) and grown_shard (always null under this law). A null text counts as
    an empty one, and an empty table gives an empty result. Columns other than
    doc_id and text are not read. doc_id must be unique and not null.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    items = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("link"),
    ).checkpoint()
    linked = items.groupBy("link").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    state = (
        numbered(items, [], "doc_id", "number")
        .join(linked, "link", "left")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "link",
            F.col("copies").isNotNull().alias("linked"),
            "copies",
            F.pmod("number", F.lit(shards)).cast("int").alias("shard"),
            F.lit(None).cast("int").alias("wish"),
        )
    )
    state = _with_wishes(state.checkpoint()).checkpoint()
    least, idle = _astray(state), 0
    for turn in range(1, turns + 1):
        if not least or idle == WAITS:
            break
        state = _with_wishes(_swap(state, turn).checkpoint()).checkpoint()
        astray = _astray(state)
        least, idle = min(least, astray), 0 if astray < least else idle + 1
    return numbered(state, ["shard"], "doc_id", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
