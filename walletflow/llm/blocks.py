"""Blocks of documents, and the content keys that occur in more than one document.

Both passage operators first need to know where documents can agree at all.
Each picks keys from the text in a way that depends on the text alone, so equal
passages give equal keys. A block sends 32 bits of each of its keys to the
key's bucket and gets back those that another document has too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletflow.llm import text as tx

BLOCK_BYTES = 4 << 20

#: From texts to (key, row of the text) of all chosen places.
KeysOf = Callable[[tx.Texts], tuple[np.ndarray, np.ndarray]]
#: The same from the rows of a block.
KeysOfBlock = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def document_blocks(docs: DataFrame) -> tuple[DataFrame, int]:
    """(block, doc_id, text) in blocks of about :data:`BLOCK_BYTES`, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")
    return docs.select(block, "doc_id", F.coalesce("text", F.lit("")).alias("text")), blocks


def ordered(block: pa.Table) -> pa.Table:
    """The documents of a block by doc_id: the order in which every stage sees them."""
    return block.take(np.argsort(block.column("doc_id").to_numpy(), kind="stable")).combine_chunks()


def short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A key's bucket and its upper 32 bits, which tell keys of one bucket apart.

    Two keys can rarely agree in both. That only lets a place through to the exact comparison.
    """
    return keys % np.uint64(buckets) << np.uint64(32) | keys >> np.uint64(32)


def repeated_keys(blocks: DataFrame, count: int, keys_of: KeysOf) -> DataFrame:
    """(block, keys): the :func:`short` keys of each block found in two documents or more."""
    return shared_keys(blocks, count, lambda group: keys_of(tx.texts_of(ordered(group).column("text"))))


def shared_keys(blocks: DataFrame, count: int, keys_of: KeysOfBlock) -> DataFrame:
    """(block, keys): the :func:`short` keys of each block found in two items or more, whatever items a block has."""

    def send(group: pa.Table) -> pa.Table:
        keys, rows = keys_of(group)
        keys = short(keys, count)
        order = np.argsort(keys, kind="stable")
        keys, rows = keys[order], rows[order]
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        several = np.zeros(len(first), np.uint8)
        if len(first):
            several[:] = np.minimum.reduceat(rows, first) != np.maximum.reduceat(rows, first)
        keys = keys[first]
        buckets, edges = np.unique(keys >> np.uint64(32), return_index=True)
        edges = [*edges, len(keys)]
        spans = list(zip(edges[:-1], edges[1:], strict=True))
        return pa.table(
            {
                "bucket": pa.array(buckets.astype(np.int32)),
                "block": pa.array(np.full(len(buckets), group.column("block")[0].as_py(), np.int32)),
                "keys": tx.binary_column([keys[a:b].astype(np.uint32) for a, b in spans]),
                "several": tx.binary_column([np.packbits(several[a:b]) for a, b in spans]),
            }
        )

    def answer(group: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k.as_py(), np.uint32) for k in group.column("keys")]
        several = [
            np.unpackbits(np.frombuffer(s.as_py(), np.uint8), count=len(k)).astype(bool)
            for k, s in zip(keys, group.column("several"), strict=True)
        ]
        everything = np.sort(np.concatenate(keys))
        shared = np.unique(everything[1:][everything[1:] == everything[:-1]])
        bucket = np.uint64(group.column("bucket")[0].as_py()) << np.uint64(32)
        found = []
        for own, local in zip(keys, several, strict=True):
            at = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
            again = shared[at] == own if len(shared) else np.zeros(len(own), bool)
            found.append(own[again | local] | bucket)
        return pa.table({"block": group.column("block"), "keys": tx.binary_column(found)})

    sent = blocks.groupBy("block").applyInArrow(send, "bucket int, block int, keys binary, several binary")
    return sent.groupBy("bucket").applyInArrow(answer, "block int, keys binary")


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All values of a column of packed arrays."""
    return np.frombuffer(b"".join(v.as_py() for v in column if v.is_valid), kind)


def member(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values
