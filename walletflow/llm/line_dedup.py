"""Fuzzy line deduplication: sampled word runs, SimHash, edit similarity and connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from walletflow.llm import text as tx
from walletflow.llm.blocks import joined, member, shared_keys, short
from walletflow.operators.components import connected_components

#: Lines of fewer words are left alone.
LEAST_WORDS = 3
#: A line is looked up by so many of its runs of two and of three words.
SAMPLES = {2: 6, 3: 3}
#: Candidates that differ in more of 126 SimHash bits are not compared word by word; 99 % of pairs at 80 % differ in fewer.
MOST_BITS = 36
#: Groups are worked on in so many buckets for each shuffle partition, which bounds what a task holds.
BUCKETS = 8
#: Least and most bits of a slot number in the filter of needed lines; it takes 32 MB at most.
_SLOT_BITS = 20, 28
#: Pairs whose word counts are held at once.
_PAIRS = 4096
_ODD = [int(x) | 1 for x in tx.mix(np.arange(max(SAMPLES.values()), dtype=np.uint64), 9)]
#: What a line is looked up and compared by.
_LINE = np.dtype([("key", "i8"), ("sim_a", "i8"), ("sim_b", "i8"), ("runs", "u4", sum(SAMPLES.values()))])
#: Where a line stands in its text.
_OCCURRENCE = np.dtype([("line", "i4"), ("key", "i8")])
#: For each byte, its bits in eight bytes of their own.
_BIT_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def _lines(batch: pa.RecordBatch) -> tuple[tx.Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, and for each line of enough words: row, number in its text, first and last word."""
    texts = tx.texts_of(batch.column("text"))
    words = tx.words_of(texts, lower=True, plain=True)
    starts, ends, rows = tx.lines_of(texts)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    number = np.arange(len(rows)) - np.searchsorted(rows, rows)
    long = last - first >= LEAST_WORDS
    return words, rows[long], number[long], first[long], last[long]


def _keys(words: tx.Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return tx.span_hashes(tx.prefix_hashes(words.hashes), first, last).view(np.int64)


def sim_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """SimHashes (lines x 2, 63 bits each) of the words first to last of each line.

    Each of the eight bits of a byte is counted in a byte of its own, so one
    64-bit sum counts eight bits; such a sum takes at most 255 words.
    """
    result = np.zeros((len(first), 2), np.int64)
    if len(first):
        sizes = last - first
        begins = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) + np.repeat(first - begins, sizes)
        pieces = -(-sizes // 255)
        piece = np.cumsum(pieces) - pieces
        cuts = (np.arange(pieces.sum()) - np.repeat(piece, pieces)) * 255 + np.repeat(begins, pieces)
        for half in range(2):
            octets = tx.mix(hashes[inside], half + 1).view(np.uint8).reshape(-1, 8)
            sums = np.stack([np.add.reduceat(_BIT_LANES[octets[:, i]], cuts) for i in range(8)], axis=1)
            ones = np.add.reduceat(sums.view(np.uint8), piece, axis=0, dtype=np.int32)
            most = (2 * ones > sizes[:, None]).astype(np.uint8)
            most[:, 0] = 0
            result[:, half] = np.packbits(most, axis=1).view(">i8").ravel()
    return result


def sampled_runs(words: tx.Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One row for each line with the runs of words it is looked up by, as :data:`SAMPLES` says.

    Each function draws the run with the least random value of all runs in the
    line, so lines with many common runs mostly draw a common one. Runs of under
    12 letters are less likely to be drawn: many unlike lines share them.
    """
    columns = []
    letters = np.concatenate([[0], np.cumsum(np.minimum(words.ends - words.starts, 12))])
    for width, draws in SAMPLES.items():
        sizes = last - first - width + 1
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(first - begins, sizes)
        runs = words.hashes[at]
        for i in range(1, width):
            runs = tx.mix(runs) + words.hashes[at + i]
        runs = tx.mix(runs)
        weight = -np.exp2(-0.7 * np.minimum(letters[at + width] - letters[at], 12)).astype(np.float32)
        drawn = np.empty((len(runs), 2), "<u4")  # the run's name below its random value, compared as one number
        drawn[:, 0] = runs.view("<u4")[::2]
        for draw in range(draws):
            uniform = ((runs * np.uint64(_ODD[draw])).view("<u4")[1::2] >> 8).view(np.int32).astype(np.float32)
            uniform += np.float32(0.5)
            uniform *= np.float32(2**-24)
            np.multiply(np.log(uniform, out=uniform), weight, out=drawn.view("<f4")[:, 1])
            least = np.minimum.reduceat(drawn.view("<u8")[:, 0], begins) if len(begins) else runs
            columns.append((least & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
    return np.stack(columns, axis=1)


def _packed_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each text in one value, which takes far less room than a row for each."""
    for batch in tx.slices(batches):
        words, rows, number, first, last = _lines(batch)
        lines = np.zeros(len(rows), _OCCURRENCE)
        lines["line"], lines["key"] = number, _keys(words, first, last)
        texts, edges = np.unique(rows, return_index=True)
        parts = np.split(lines, edges[1:]) if len(texts) else []
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(texts)), tx.binary_column(parts)], names=["doc_id", "lines"]
        )


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tx.texts_of(batch.column("lines"))
        lines = data.view(_OCCURRENCE)
        ids = batch.column("doc_id").take(pa.array(tx.row_of(offsets // _OCCURRENCE.itemsize)))
        columns = [pa.array(np.ascontiguousarray(lines[c])) for c in ("line", "key")]
        yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "line", "key"])


def signed_lines(docs: DataFrame) -> tuple[DataFrame, int]:
    """(block, lines) with all different lines, dealt into blocks by their key, and the number of blocks.

    A line that several slices of the input have comes once from each of them.
    """
    count = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            words, _, _, first, last = _lines(batch)
            keys, once = np.unique(_keys(words, first, last), return_index=True)
            lines = np.zeros(len(keys), _LINE)
            lines["key"], lines["runs"] = keys, sampled_runs(words, first[once], last[once]).view(np.uint32)
            lines["sim_a"], lines["sim_b"] = sim_hashes(words.hashes, first[once], last[once]).T
            block = keys.view(np.uint64) % np.uint64(count)
            order = np.argsort(block, kind="stable")
            blocks, edges = np.unique(block[order], return_index=True)
            parts = np.split(lines[order], edges[1:]) if len(blocks) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks.astype(np.int32)), tx.binary_column(parts)], names=["block", "lines"]
            )

    return docs.select("text").mapInArrow(sign, "block int, lines binary"), count


def _different(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The different lines of a block, and the runs each was drawn: which draw, and the run's name."""
    lines = joined(block.column("lines"), _LINE)
    lines = lines[np.unique(lines["key"], return_index=True)[1]]
    draw = np.arange(lines["runs"].shape[1], dtype=np.uint64) << np.uint64(32)
    return lines, lines["runs"] | draw


def _close(sim_a: np.ndarray, sim_b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether the SimHashes of each pair of rows differ in at most :data:`MOST_BITS` bits."""
    return np.bitwise_count(sim_a[rows] ^ sim_a[others]) + np.bitwise_count(sim_b[rows] ^ sim_b[others]) <= MOST_BITS


def _leaders(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Among rows of each run: (leader?, follower rows, their leaders).

    In each turn the first open line of every run leads; the lines close to
    it follow it and are done. Many near copies take one turn.
    """
    value, key, a, b = (table.column(c).to_numpy() for c in ("run", "key", "sim_a", "sim_b"))
    leads = np.zeros(len(value), bool)
    followers, leaders = [], []
    open_rows = np.lexsort((key, value))
    while len(open_rows):
        new = np.ones(len(open_rows), bool)
        new[1:] = value[open_rows[1:]] != value[open_rows[:-1]]
        leader = open_rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        leads[leader] = True
        near = _close(a, b, open_rows, leader)
        link = near & (key[open_rows] != key[leader])
        followers.append(open_rows[link])
        leaders.append(leader[link])
        open_rows = open_rows[~near]
    return leads, np.concatenate([*followers, open_rows]), np.concatenate([*leaders, open_rows])


_CANDIDATES = "bucket int, run bigint, key bigint, sim_a bigint, sim_b bigint, leader bigint"


def _reduce(table: pa.Table) -> pa.Table:
    """Leaders stay as rows without a leader; followers become links."""
    open_rows = table.filter(table.column("leader").is_null()).combine_chunks()
    leads, follower, leader = _leaders(open_rows)
    links = open_rows.take(pa.array(follower)).drop_columns("leader")
    links = links.append_column("leader", open_rows.column("key").take(pa.array(leader)))
    return pa.concat_tables([table.filter(table.column("leader").is_valid()), links, open_rows.filter(pa.array(leads))])


def lines_that_meet(lines: DataFrame, count: int) -> DataFrame:
    """A row for each line and each run it was drawn that another line was drawn too.

    Most runs are drawn by one line only. To find the others, 32 bits of each run
    are sent; the lines' SimHashes follow for those alone. Near copies are reduced to one
    leader within each block, so a run that very many near copies share brings few rows.
    """
    buckets = np.uint64(count // 2 * BUCKETS)

    def keys_of(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found, runs = _different(block)
        return tx.mix(runs.ravel()), np.repeat(np.arange(len(found)), runs.shape[1])

    def meet(block: pa.Table, keys: pa.Table) -> pa.Table:
        found, runs = _different(block)
        mixed = tx.mix(runs.ravel())
        at = np.flatnonzero(member(short(mixed, count), np.sort(joined(keys.column("keys"), np.uint64))))
        line = found[at // runs.shape[1]]
        columns = [(mixed[at] % buckets).astype(np.int32), runs.ravel()[at].view(np.int64)]
        columns += [np.ascontiguousarray(line[c]) for c in ("key", "sim_a", "sim_b")]
        names = ["bucket", "run", "key", "sim_a", "sim_b", "leader"]
        return _reduce(pa.table([*map(pa.array, columns), pa.nulls(len(at), pa.int64())], names=names))

    repeated = shared_keys(lines, count, keys_of)
    return lines.groupBy("block").cogroup(repeated.groupBy("block")).applyInArrow(meet, _CANDIDATES)


def candidate_links(docs: DataFrame) -> DataFrame:
    """(key, leader, sim_a, sim_b) of lines that were drawn the same run of words and differ in few SimHash bits."""
    return (
        lines_that_meet(*signed_lines(docs))
        .groupBy("bucket")
        .applyInArrow(_reduce, _CANDIDATES)
        .where("leader IS NOT NULL")
        .select("key", "leader", "sim_a", "sim_b")
        .distinct()
    )


def edit_distance(a: list, b: list) -> int:
    """Least number of insertions, deletions and replacements between two lists.

    Myers' bit vectors: bit i of ``up`` and ``down`` says whether the distance
    grows or shrinks from the first i to the first i + 1 items of ``a``.
    """
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for i, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << i
    every, last = (1 << len(a)) - 1, len(a) - 1
    up, down, distance = every, 0, len(a)
    for item in b:
        equal = places.get(item, 0)
        level = ((equal & up) + up ^ up) | equal | down
        right_up, right_down = down | every & ~(level | up), level & up
        distance += (right_up >> last & 1) - (right_down >> last & 1)
        right_up, right_down = right_up << 1 | 1, right_down << 1
        up, down = (right_down | ~(level | right_up)) & every, right_up & level & every
    return distance


def edit_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """1 - (least number of word insertions, deletions and replacements) / (words of the longer line)."""
    longer = max(len(a), len(b), 1)
    for turn in (1, -1):  # what both begin or end with costs nothing
        size = min(len(a), len(b))
        same = a[::turn][:size] == b[::turn][:size]
        skip = size if same.all() else int(same.argmin())
        a, b = (x[skip:] if turn == 1 else x[: len(x) - skip] for x in (a, b))
    return 1 - edit_distance(a.tolist(), b.tolist()) / longer


def alike(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether :func:`edit_similarity` reaches ``similarity``; the lengths alone settle some pairs."""
    return min(len(a), len(b)) >= similarity * max(len(a), len(b)) - 1e-9 and edit_similarity(a, b) >= similarity


class _WordLists(NamedTuple):
    """32-bit words of many lines; those of line i are ``words[offsets[i]:offsets[i + 1]]``."""

    words: np.ndarray
    offsets: np.ndarray

    def of(self, line: int) -> np.ndarray:
        return self.words[self.offsets[line] : self.offsets[line + 1]]

    def joined(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words of the given lines in a row, and where each line begins in it."""
        sizes = self.offsets[lines + 1] - self.offsets[lines]
        begins = np.cumsum(sizes) - sizes
        return self.words[np.repeat(self.offsets[lines] - begins, sizes) + np.arange(sizes.sum())], begins

    def counts(self, lines: np.ndarray) -> np.ndarray:
        """How many words of each line fall into each of 256 classes."""
        words, begins = self.joined(lines)
        row = np.repeat(np.arange(len(lines)), np.diff(begins, append=len(words)))
        return np.bincount(row << 8 | words & 255, minlength=len(lines) << 8).reshape(-1, 256)


def _alike_pairs(lists: _WordLists, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """:func:`alike` for many pairs of lines, given by their numbers.

    An edit changes the counts of at most two classes of words by one, which rules
    out most unlike pairs.
    """
    sizes, others = (lists.offsets[lines + 1] - lists.offsets[lines] for lines in (a, b))
    longer = np.maximum(sizes, others)
    result = np.zeros(len(a), bool)
    even = np.flatnonzero(sizes == others)
    if len(even):
        words, begins = lists.joined(a[even])
        same = words == lists.joined(b[even])[0]
        result[even] = np.add.reduceat(same, begins, dtype=np.int64) / sizes[even] >= similarity
    rest = np.flatnonzero(~result & (np.minimum(sizes, others) >= similarity * longer - 1e-9))
    for part in np.split(rest, range(_PAIRS, len(rest), _PAIRS)) if len(rest) else []:
        apart = np.abs(lists.counts(a[part]) - lists.counts(b[part])).sum(axis=1)
        for i in part[apart <= 2 * (1 - similarity) * longer[part] + 1e-9]:
            result[i] = alike(lists.of(a[i]), lists.of(b[i]), similarity)
    return result


def all_alike(a: pd.Series, b: pd.Series, similarity: float) -> np.ndarray:
    """:func:`alike` for many pairs of lines, given as the bytes of their 32-bit words."""
    lines = [*a, *b]
    offsets = np.cumsum([0, *map(len, lines)]) // 4
    number = np.arange(len(a))
    return _alike_pairs(_WordLists(np.frombuffer(b"".join(lines), np.uint32), offsets), number, len(a) + number, similarity)


def _key_filter(keys: DataFrame) -> tuple[np.ndarray, np.uint64]:
    """A bit for each range of keys that holds one of ``keys``, and by how many bits a key is shifted to find its range.

    There are 16 ranges or more for each key, up to the size that :data:`_SLOT_BITS` allows.
    """
    bits = min(max((16 * keys.count()).bit_length(), _SLOT_BITS[0]), _SLOT_BITS[1])
    slot = F.shiftrightunsigned("key", 64 - bits) + 1
    parts = (
        keys.select(slot.alias("slot"))
        .groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    found = np.zeros((1 << bits - 15, 4096), np.uint8)
    for row in parts.collect():
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel(), np.uint64(64 - bits)


def _confirmed(docs: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """Links between lines that are alike word by word.

    Lines that turn out unlike their leader are compared again with each
    other, until each has followed or led. Only the words of lines that may be needed are
    read again and joined, as 32 bits of each word's hash.
    """
    needed, shift = _key_filter(links.select("key").union(links.select("leader")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            words, _, _, first, last = _lines(batch)
            keys = _keys(words, first, last)
            _, once = np.unique(keys, return_index=True)
            slot = keys[once].view(np.uint64) >> shift
            once = once[needed[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1]
            brief = (words.hashes >> np.uint64(32)).astype(np.uint32)
            found = [brief[a:b] for a, b in zip(first[once], last[once], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[once]), tx.binary_column(found)], names=["key", "words"])

    lines = docs.select("text").mapInArrow(read, "key bigint, words binary").groupBy("key").agg(F.min("words").alias("words"))

    def confirm(table: pa.Table) -> pa.Table:
        return _alike_among(table, similarity)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nothing = F.lit(0).cast("bigint")
    leaders = links.select("leader").distinct().select(F.col("leader").alias("key"), "leader", nothing, nothing)
    return (
        links.select("key", "leader", "sim_a", "sim_b")
        .union(leaders)
        .join(lines, "key")
        .groupBy(F.pmod(F.hash("leader"), F.lit(parts * BUCKETS)))
        .applyInArrow(confirm, "key bigint, leader bigint")
    )


def _alike_among(table: pa.Table, similarity: float) -> pa.Table:
    """(key, leader) among lines given with their words and a common leader, which is a row of its own.

    First each line is compared with its leader. In each later turn the first open line of
    every group leads, and the lines alike follow it; those with unlike SimHashes are not compared word by word.
    """
    group, keys, a, b = (table.column(c).to_numpy() for c in ("leader", "key", "sim_a", "sim_b"))
    words = table.column("words").to_pylist()
    lists = _WordLists(np.frombuffer(b"".join(words), np.uint32), np.cumsum([0, *map(len, words)]) // 4)
    followers, leaders = [keys[:0]], [keys[:0]]
    open_rows = np.lexsort((keys, keys != group, group))
    while len(open_rows):
        new = np.ones(len(open_rows), bool)
        new[1:] = group[open_rows[1:]] != group[open_rows[:-1]]
        leader = open_rows[np.flatnonzero(new)[np.cumsum(new) - 1]][~new]
        open_rows = open_rows[~new]
        same = _close(a, b, open_rows, leader) | (keys[leader] == group[leader])  # links to it are close already
        same[same] = _alike_pairs(lists, open_rows[same], leader[same], similarity)
        followers.append(keys[open_rows[same]])
        leaders.append(keys[leader[same]])
        open_rows = open_rows[~same]
    return pa.table({"key": np.concatenate(followers), "leader": np.concatenate(leaders)})


@F.pandas_udf(StringType())
def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    def strip(value: str, removed: np.ndarray) -> str:
        gone = set(removed)
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return pd.Series([v if r is None else strip(v, r) for v, r in zip(text, lines, strict=True)], dtype=object)


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one occurrence of every line, and of every group of lines that are nearly alike.

    Lines are compared as lower-case words without punctuation; those of fewer
    than :data:`LEAST_WORDS` words stay. Lines that were drawn a common run of
    words and have close SimHashes are candidates, linked when the edit
    similarity of their words is at least ``similarity``; linked lines form groups, directly or through others. The
    occurrence with the smallest doc_id, then line number, stays.

    Returns the columns of ``docs`` with the remaining text, and removed_lines,
    the number of lines taken out. A text that loses nothing is unchanged; null
    and empty texts are too. An empty table gives an empty result. doc_id must
    be unique and not null.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    links = _confirmed(docs, candidate_links(docs).checkpoint(), similarity)
    groups = connected_components(links, "key", "leader")
    packed = texts.mapInArrow(_packed_occurrences, f"doc_id {id_type}, lines binary").checkpoint()
    occurrences = packed.mapInArrow(_occurrences, f"doc_id {id_type}, line int, key bigint")
    grouped = (
        occurrences.groupBy("key")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .join(groups.union(groups.select("root", "root").distinct()), F.col("key") == F.col("node"), "left")
        .where("copies > 1 OR root IS NOT NULL")
        .select("key", "first", F.coalesce("root", "key").alias("group"))
        .checkpoint()
    )
    keepers = grouped.groupBy("group").agg(F.min("first").alias("keeper"))
    removed = (
        occurrences.join(grouped.join(keepers, "group").select("key", "keeper"), "key")
        .where(F.struct("doc_id", "line") != F.col("keeper"))
        .groupBy(F.col("doc_id").alias("__doc"))
        .agg(F.collect_list("line").alias("__lines"))
    )
    return (
        docs.join(removed, F.col("doc_id") == F.col("__doc"), "left")
        .withColumn("text", _without("text", "__lines"))
        .withColumn("removed_lines", F.coalesce(F.array_size("__lines"), F.lit(0)))
        .drop("__doc", "__lines")
    )
