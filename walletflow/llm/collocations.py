"""Collocations from a weighted graph of word runs.

Nodes are runs of one to three words. An edge leads from a run to the one that
overlaps it and is one word longer, so every path spells a phrase of up to four
words. The text gives only the longest run at each place: four words, or fewer
where a piece of text ends. The flow through a node, that is all edges that leave
it plus the pieces that end in it, is the count of its phrase, so shorter phrases
need no counting of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletflow.llm import text as tx

LONGEST = 4
#: Bits of the filter that tells surely rare words. A fuller filter lets more words through and changes no count.
FILTER_BITS = 1 << 26
#: Words with more than this share of all words are hot: what follows them is spread over many tasks.
HOT_SHARE = 1 / 256

_BITMAP = 32768  # bits in one row of Spark's bitmap functions
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[[ord(" "), ord("\t")]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_RUN = [f"w{i}" for i in range(1, LONGEST + 1)]
_RUNS = ", ".join(f"{name} bigint" for name in [*_RUN, "n"])


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-cased bytes, start, end, key, piece) of all words; a key stands for a language and a word."""
    texts = tx.texts_of(batch.column("text"))
    data = _LOWER[texts.data]
    inside = np.concatenate([[False], ~_ENDS_WORD[data], [False]])
    edge = inside[1:] != inside[:-1]
    edge[texts.offsets] = True
    cuts = np.flatnonzero(edge)
    word = inside[1:][cuts]
    starts, ends = cuts[word], cuts[1:][word[:-1]]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    pieces = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])[starts] + rows
    names = batch.column("lang").dictionary_encode()
    salt = np.array([_salt(n.as_py()) for n in names.dictionary], np.uint64)
    keys = tx.span_hashes(tx.prefix_hashes(data), starts, ends)
    keys = tx.mix(keys ^ salt[names.indices.to_numpy()[rows]], 3)
    keys[keys == 0] = 1  # 0 marks the end of a piece
    return data, starts, ends, keys, pieces


def _salt(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


def _sums(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and count of each distinct value."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts


def word_counts(docs: DataFrame) -> DataFrame:
    """(key, lang, word, n) of all words of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            data, starts, ends, keys, _ = _words(batch)
            first, counts = _sums(keys)
            rows = np.searchsorted(tx.texts_of(batch.column("text")).offsets, starts[first], "right") - 1
            words = [data[a:b].tobytes() for a, b in zip(starts[first], ends[first], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys[first].view(np.int64)),
                    batch.column("lang").take(pa.array(rows)),
                    pa.array(words, pa.binary()).cast(pa.string()),
                    pa.array(counts),
                ],
                names=["key", "lang", "word", "n"],
            )

    found = docs.mapInArrow(count, "key bigint, lang string, word string, n bigint")
    return found.groupBy("key").agg(F.any_value("lang").alias("lang"), F.any_value("word").alias("word"), F.sum("n").alias("n"))


def frequent_filter(words: DataFrame, least: int) -> np.ndarray:
    """Bits at the places of all words that occur ``least`` times; :data:`FILTER_BITS` whatever the corpus."""
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    rows = (
        words.where(F.col("n") >= least)
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        .collect()
    )
    bits = np.zeros((FILTER_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for row in rows:
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def longest_runs(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(w1, ..., w4, n): the longest run at every place, with 0 behind its end.

    A run also ends before a word that is surely rare, since no phrase with that
    word can be frequent. Runs from one word stand together, so that they take
    less room in a shuffle.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            *_, keys, pieces = _words(batch)
            place = (keys.view(np.int64) % FILTER_BITS).astype(np.int64)
            keys[(frequent[place >> 3] >> (place & 7) & 1) == 0] = 0
            run = np.zeros((LONGEST, len(keys)), np.uint64)
            run[0] = keys
            for i in range(1, LONGEST):
                going = (run[i - 1, : len(keys) - i] != 0) & (pieces[: len(keys) - i] == pieces[i:])
                run[i, : len(keys) - i] = np.where(going, keys[i:], 0)
            run = run[:, run[1] != 0]
            whole = tx.mix(tx.mix(tx.mix(run[0]) + run[1]) + tx.mix(run[2], 1))
            first, counts = _sums(tx.mix(whole + run[3]))
            upper = np.uint64(32)
            order = np.argsort(run[0, first] >> upper << upper | run[1, first] >> upper)
            columns = np.ascontiguousarray(run[:, first[order]]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(counts[order])], names=[*_RUN, "n"])

    return docs.mapInArrow(runs, _RUNS)


def node_flows(runs: DataFrame, hot: np.ndarray, least: int) -> DataFrame:
    """(w1, ..., w4, n) of every phrase of two to four words that occurs ``least`` times.

    Runs are dealt by their first word, after a hot one by the second too, after two
    hot ones by the third too, and so on. Each task has its runs in order, so a
    node's edges stand together and their sum is its flow. Sums that other tasks or
    the next rows may add to are passed on whatever their size and added up at the end.
    """
    all_hot, dealt = F.lit(True), [F.col("w1")]
    for before, word in zip(_RUN, _RUN[1:], strict=False):
        all_hot &= F.col(before).isin(hot.tolist())
        dealt.append(F.when(all_hot, F.col(word)))

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            run = np.stack([batch.column(w).to_numpy() for w in _RUN])
            total = np.concatenate([[0], np.cumsum(batch.column("n").to_numpy())])
            new = np.ones(batch.num_rows, bool)
            new[1:] = run[0, 1:] != run[0, :-1]
            shared = np.isin(run[0], hot)
            for length in range(2, LONGEST + 1):
                new[1:] |= run[length - 1, 1:] != run[length - 1, :-1]
                shared &= np.isin(run[length - 1], hot)
                first = np.flatnonzero(new)
                n = total[np.append(first[1:], batch.num_rows)] - total[first]
                passed = (n >= least) | shared[first]
                passed[[0, -1]] = True
                passed &= run[length - 1, first] != 0
                phrases = run[:, first[passed]].copy()
                phrases[length:] = 0
                yield pa.RecordBatch.from_arrays([*map(pa.array, phrases), pa.array(n[passed])], names=[*_RUN, "n"])

    sums = runs.repartition(*dealt).sortWithinPartitions(*_RUN).mapInArrow(flows, _RUNS)
    return sums.groupBy(*_RUN).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _part(first: int, length: int) -> Column:
    """The words ``first`` to ``first + length - 1`` of a phrase as one of their own."""
    words = [F.col(f"w{i}") for i in range(first, first + length)]
    return F.struct(*[w.alias(n) for n, w in zip(_RUN, words + [F.lit(0).cast("bigint")] * LONGEST, strict=False)])


def _length() -> Column:
    return sum((F.col(w) != 0).cast("int") for w in _RUN)


def without_contained(phrases: DataFrame, percent: int) -> DataFrame:
    """Merge every phrase into a longer one that has nearly all of its flow.

    This compacts the paths without a branch: their inner nodes occur (nearly)
    nowhere else, so only the longest phrase stays.
    """
    inner = [
        F.when(F.col("length") == longer, _part(first, length))
        for longer in range(3, LONGEST + 1)
        for length in range(2, longer)
        for first in range(1, longer - length + 2)
    ]
    most = (
        phrases.where("length > 2")
        .select(F.explode(F.array_compact(F.array(*inner))).alias("inner"), F.col("a").alias("longer"))
        .groupBy("inner")
        .agg(F.max("longer").alias("longer"))
        .select("inner.*", "longer")
    )
    kept = F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))
    return phrases.join(most, _RUN, "left").where(kept).drop("longer")


def weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of the cut with the lowest score; ties go to the earliest cut."""
    cuts = [
        F.when(F.col("length") == length, F.struct(F.lit(k).alias("k"), _part(1, k).alias("left"), _part(k + 1, length - k).alias("right")))
        for length in range(2, LONGEST + 1)
        for k in range(1, length)
    ]
    cut = phrases.select(*_RUN, "a", F.inline(F.array_compact(F.array(*cuts))))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.select(F.struct(*_RUN).alias(side), F.col("n").alias(name))
        cut = cut.join(part, side).drop(side)
    # Two million times a count may pass 64 bits.
    score = F.expr("(CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0))) DIV CAST(l + r AS DECIMAL(20,0))")
    least = cut.withColumn("score", score).groupBy(*_RUN).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return phrases.join(least, _RUN).select(*phrases.columns, "cut.l", "cut.r", "cut.score")


def _best(phrases: DataFrame, keys: list[str], top: int) -> DataFrame:
    """The first ``top`` phrases of each value of ``keys``, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to four words of every language.

    Texts are lower-cased (A to Z) and cut into pieces at ``.,;:!?`` and line ends;
    phrases stay within a piece. A phrase with count a >= ``least`` is cut in two
    where 2,000,000 * a / (l + r) is lowest, l and r being the counts of its parts;
    the floor of that is its score. Phrases of which a longer one has ``percent`` of
    the count are left out.

    Returns lang, rank (from 1, at most ``top``), phrase, a, l, r, n (all words of
    the language) and score; equal scores are ordered by a, largest first, then by
    phrase. A null language counts as ``und``, a null text as empty, repeated rows
    count each, and an empty table gives an empty result. Other columns are not read.
    Words go by 64-bit hashes until the end. ``docs`` is read twice.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = word_counts(texts).checkpoint()
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    everything = words.agg(F.sum("n")).first()[0] or 0
    hot = np.array([r["key"] for r in words.where(F.col("n") > HOT_SHARE * everything).collect()], np.int64)
    runs = longest_runs(texts, frequent_filter(words, least))
    phrases = node_flows(runs, hot, least).checkpoint()

    frequent = words.where(F.col("n") >= least)
    none = F.lit(0).cast("bigint")
    singles = frequent.select(F.col("key").alias("w1"), none.alias("w2"), none.alias("w3"), none.alias("w4"), "n")
    found = phrases.withColumnRenamed("n", "a").withColumn("length", _length())
    found = weakest_cuts(without_contained(found, percent), phrases.unionByName(singles))
    for w in _RUN:
        word = frequent.select(F.col("key").alias(w), F.col("word").alias(f"{w}_word"), *(["lang"] if w == "w1" else []))
        found = found.join(word, w, "left")
    found = found.select("lang", F.concat_ws(" ", *[f"{w}_word" for w in _RUN]).alias("phrase"), "a", "l", "r", "score")
    # Ranked in many parts first, then in fewer, so that no task sorts a whole language.
    many = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for parts in (64 * many, 64, 1):
        part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
        found = _best(found.withColumn("part", part), ["lang", "part"], top).drop("part")
    return found.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
