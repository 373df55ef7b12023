"""Near-duplicate documents: SuperMinHash signatures, banding, verification and grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletflow.llm import text as tx
from walletflow.operators.components import connected_components
from walletflow.operators.numbering import numbered

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 5
#: Documents of one candidate group that a task compares at once; a larger group is compared block by block.
BLOCK_DOCS = 1024


def shingle_sets(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, as (hashes, offsets).

    A text of one to four words has its whole word sequence as one shingle.
    """
    words = tx.words_of(texts, lower=True)
    hashes, first = tx.shingles(words, SHINGLE_WORDS)
    rows = tx.row_of(words.offsets)[first]
    sizes = np.diff(words.offsets)
    for width in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == width)
        whole = np.zeros(len(short), np.uint64)
        for i in range(width):
            whole = tx.mix(whole + words.hashes[words.offsets[short] + i], width)
        hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
    order = np.argsort(rows, kind="stable")
    hashes, rows = hashes[order], rows[order]
    edges = np.searchsorted(rows, np.arange(len(sizes) + 1))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(sizes) + 1))


def super_min_hash(hashes: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures (texts x slots) of many sets at once.

    Each element visits the slots in an order of its own, and its step number
    plus a random fraction is its rank there; a slot keeps the least rank. The
    ranks of an element are thus correlated, which lowers the variance. A set is
    done as soon as every slot holds a rank below the next step.
    """
    count = len(offsets) - 1
    least = np.full(count * slots, np.inf)
    rows = tx.row_of(offsets)
    order = None
    for step in range(slots):
        value = tx.mix(hashes, 2 * step + 1)
        other = step + (tx.mix(hashes, 2 * step + 2) % np.uint64(slots - step)).astype(np.int64)
        if order is None:
            slot = other
        else:
            each = np.arange(len(rows))
            slot = order[each, other].astype(np.int64)
            order[each, other] = order[:, step]
        np.minimum.at(least, rows * slots + slot, step + (value >> np.uint64(11)) * 2.0**-53)
        open_rows = least.reshape(count, slots).max(axis=1) >= step + 1
        keep = open_rows[rows]
        if not keep.any():
            break
        hashes, rows = hashes[keep], rows[keep]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int32), (len(rows), 1))
            order[np.arange(len(rows)), slot[keep]] = 0
        else:
            order = order[keep]
    return least.reshape(count, slots)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.slices(batches):
        hashes, offsets = shingle_sets(tx.texts_of(batch.column("text")))
        signature = super_min_hash(hashes, offsets, BANDS * BAND_ROWS).view(np.uint64)
        bands = np.zeros((len(offsets) - 1, BANDS), np.uint64)
        for i in range(BAND_ROWS):
            bands = tx.mix(bands + signature[:, i * BANDS : (i + 1) * BANDS], i)
        bands += np.arange(BANDS, dtype=np.uint64)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(tx.mix(hashes, seed))]) for seed in (1, 2)]
        keys = [(s[offsets[1:]] - s[offsets[:-1]]).view(np.int64) for s in sums]
        flat = bands.view(np.int64).ravel()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(offsets)),
                *map(pa.array, keys),
                tx.list_column(flat, np.arange(0, len(flat) + 1, BANDS)),
            ],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
        )


def linked_groups(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set it is linked with, directly or through others.

    Sets are linked when 100 * intersection >= percent * union. One set at a
    time is compared with all others. The smallest open group goes first, and a
    group that finds no link to the outside is closed; the last group needs no
    comparison, so a group of many near copies takes a few of them.
    """
    _, elements = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    group = np.arange(len(sizes))
    asked = np.zeros(len(sizes), bool)
    closed = sizes == 0
    marked = np.zeros(int(elements.max(initial=-1)) + 1, bool)
    while True:
        members = np.bincount(group, minlength=len(sizes))
        alive = np.flatnonzero(~closed)
        if not len(alive) or members[group[alive[0]]] == len(alive):
            return group
        smallest = group[alive[np.argmin(members[group[alive]])]]
        waiting = np.flatnonzero((group == smallest) & ~asked)
        if not len(waiting):
            closed |= group == smallest
            continue
        one = waiting[0]
        asked[one] = True
        own = elements[offsets[one] : offsets[one + 1]]
        marked[own] = True
        total = np.concatenate([[0], np.cumsum(marked[elements])])
        marked[own] = False
        common = total[offsets[1:]] - total[offsets[:-1]]
        linked = (100 * common >= percent * (sizes + len(own) - common)) & (common > 0)
        joined = np.isin(group, group[linked])
        group[joined] = group[joined].min()


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose word-shingle sets are alike, directly or through others.

    A document's set holds its distinct runs of five words, lower-cased (A-Z);
    two documents are linked when 100 * intersection >= ``percent`` * union.
    SuperMinHash bands propose candidates (a pair at 85 % is missed with a
    probability below one in a million), and every link is confirmed on the full
    sets. Equal sets are compared once.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable,
    itself included) and kept (whether it is that document). Null and empty
    texts have an empty set and are linked with nothing. Other columns are not
    read; an empty table gives an empty result. doc_id must be unique and not
    null.
    """
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = texts.mapInArrow(
        _signatures, f"doc_id {id_type}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"
    ).checkpoint()
    equal = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.where("n_shingles > 0")
        .groupBy(*equal)
        .agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("first"))
        .select(*equal, F.col("first.doc_id").alias("first_id"), F.col("first.bands").alias("bands"))
        .checkpoint()
    )
    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("least"), F.max("first_id").alias("most"))
    candidates = connected_components(
        banded.join(shared.where("least < most"), "band").where("first_id <> least"), "first_id", "least"
    )
    members = candidates.union(candidates.select("root", "root").distinct()).checkpoint()
    own, last = (F.floor(F.expr(e) / BLOCK_DOCS) for e in ("number", "size - 1"))
    blocks = (
        numbered(members, ["root"], "node", "number")
        .join(members.groupBy("root").agg(F.count(F.lit(1)).alias("size")), "root")
        .select("node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("other"))
        .select("node", "root", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    )

    def confirm(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        group = group.take(np.argsort(ids, kind="stable"))
        sets = shingle_sets(tx.texts_of(group.column("text")))
        return pa.table({"doc_id": group.column("doc_id"), "root": group.column("doc_id").take(linked_groups(*sets, percent))})

    confirmed = (
        texts.join(blocks, F.col("doc_id") == F.col("node"))
        .select("doc_id", "text", "root", "a", "b")
        .groupBy("root", "a", "b")
        .applyInArrow(confirm, f"doc_id {id_type}, root {id_type}")
    )
    components = connected_components(confirmed, "doc_id", "root")
    component = F.coalesce("root", "first_id", "doc_id")
    return (
        signed.drop("bands")
        .join(classes.drop("bands"), equal, "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
