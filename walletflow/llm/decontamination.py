"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletflow.llm import text as tx

SEED_WORDS = 5
#: Items of fewer words are common phrases, which prove nothing; those below :data:`SEED_WORDS` are matched whole.
LEAST_WORDS = 3
#: Benchmark text compared in one pass over the documents.
BLOCK_BYTES = 4 << 20
#: Least alignment score for each word of the item: 1 for a copy, and 0.6 when one word in five is replaced.
LEAST_SCORE = 0.6
_FILTER_BITS = 22


class Items(NamedTuple):
    """A bounded block of benchmark items, with their seeds sorted by hash.

    ``short`` has the sorted hashes and the items for each number of words too small for a seed.
    """

    ids: pa.Array
    words: tx.Words
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]


def _short(words: tx.Words) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    found = {}
    for size in range(LEAST_WORDS, SEED_WORDS):
        runs, first = tx.shingles(words, size)
        row = tx.row_of(words.offsets)[first]
        whole = np.flatnonzero(np.diff(words.offsets)[row] == size)
        whole = whole[np.argsort(runs[whole], kind="stable")]
        if len(whole):
            found[size] = runs[whole], row[whole]
    return found


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    id_type = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type

    def build(ids: list, texts: list[str]) -> Items:
        words = tx.words_of(tx.texts_of(pa.array(texts, pa.string())), lower=True, plain=True)
        seeds, first = tx.shingles(words, SEED_WORDS)
        order = np.argsort(seeds, kind="stable")
        row = tx.row_of(words.offsets)[first]
        places = (first - words.offsets[row])[order]
        return Items(pa.array(ids, id_type), words, seeds[order], row[order], places, _short(words))

    ids, texts, size = [], [], 0
    for item in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(item["item_id"])
        texts.append(item["text"])
        size += len(item["text"])
        if size >= BLOCK_BYTES:
            yield build(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield build(ids, texts)


def _hits(words: tx.Words, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, index in the distinct ``seeds``) of every seed found."""
    grams, first = tx.shingles(words, SEED_WORDS)
    present = np.zeros(1 << _FILTER_BITS, bool)
    shift = np.uint64(64 - _FILTER_BITS)
    present[seeds >> shift] = True
    maybe = np.flatnonzero(present[grams >> shift])
    index = np.searchsorted(seeds, grams[maybe])
    found = seeds[np.minimum(index, len(seeds) - 1)] == grams[maybe]
    return first[maybe[found]], index[found]


def alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score (match 1, mismatch and gap -1) and where it ends in ``passage``."""
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _places(words: tx.Words, items: Items, distinct: np.ndarray) -> np.ndarray:
    """Sorted rows (text, item, place, seeds): where an item would begin by so many of its seeds."""
    first, seed = _hits(words, distinct)
    low, high = (np.searchsorted(items.seeds, distinct[seed], side) for side in ("left", "right"))
    hit = np.repeat(np.arange(len(first)), high - low)
    each = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - high, high - low)
    text = np.searchsorted(words.offsets, first, "right") - 1
    places = np.stack([text[hit], items.seed_item[each], first[hit] - items.seed_at[each]], axis=1)
    places = places[np.lexsort(places.T[::-1])]
    new = np.flatnonzero(np.concatenate([[True], (places[1:] != places[:-1]).any(axis=1)])[: len(places)])
    return np.column_stack([places[new], np.diff(np.append(new, len(places)))])


def _matches(words: tx.Words, items: Items, distinct: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, last word) of each item's best passage in each text."""
    places = _places(words, items, distinct)
    sizes = np.diff(items.words.offsets)[places[:, 1]]
    apart = (places[1:, :2] != places[:-1, :2]).any(axis=1) | (np.diff(places[:, 2]) > sizes[1:])
    cuts = [0, *(np.flatnonzero(apart) + 1).tolist(), len(places)] if len(places) else [0]
    whole = places[:, 3] == sizes - SEED_WORDS + 1
    found: dict[tuple[int, int], tuple[float, int, int]] = {}
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        row, number, low, _ = places[a].tolist()
        size, high = int(sizes[a]), int(places[b - 1, 2])
        if whole[a:b].any():
            score, end = size, int(places[a + whole[a:b].argmax(), 2]) + size
        else:
            item = items.words.hashes[items.words.offsets[number] : items.words.offsets[number + 1]]
            reach = int((1 - LEAST_SCORE) * size) + 1  # more words in between would cost too much
            start = max(low - reach, int(words.offsets[row]))
            passage = words.hashes[start : min(high + size + reach, int(words.offsets[row + 1]))]
            if np.isin(item, passage).sum() < LEAST_SCORE * size:  # no alignment scores more than the common words
                continue
            score, end = alignment(item, passage)
            end += start
        if score / size >= LEAST_SCORE:
            found[row, number] = max(found.get((row, number), (0.0, 0, 0)), (score / size, end - size, end - 1))
    for (row, number), (score, first, last) in found.items():
        begin = int(words.offsets[row])
        yield row, number, score, max(first - begin, 0), last - begin


def _short_matches(words: tx.Words, items: Items) -> Iterator[tuple[int, int, float, int, int]]:
    """Like :func:`_matches`, for items too short for a seed: where each first stands in a text."""
    for size, (hashes, numbers) in items.short.items():
        runs, first = tx.shingles(words, size)
        low, high = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
        seen = set()
        for at in np.flatnonzero(high > low):
            text = int(np.searchsorted(words.offsets, first[at], "right")) - 1
            place = int(first[at] - words.offsets[text])
            for number in numbers[low[at] : high[at]].tolist():
                if (text, number) not in seen:
                    seen.add((text, number))
                    yield text, number, 1.0, place, place + size - 1


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold copies of benchmark items, also edited or paraphrased ones.

    Both texts are read as lower-case words without punctuation. Runs of
    :data:`SEED_WORDS` words that an item shares with a document are its seeds.
    Every seed marks a passage, which is then aligned with the item word by
    word: in an edited copy, a common phrase may be the only seed left. The
    benchmark is the query set: it is taken in blocks of bounded size, each in
    one pass over all documents, in which no row is shuffled.

    Returns doc_id, item_id, score (alignment score for each word of the item,
    1 for a copy), first_word and last_word of the best passage, counted from 0
    in the document. Null and empty texts match nothing. Items of under
    :data:`SEED_WORDS` words have no seed and are found as whole copies only;
    those of under :data:`LEAST_WORDS` words are not searched. Repeated
    documents and items each give their rows. Other columns are not read.
    """
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, item_id {types[1]}, score double, first_word bigint, last_word bigint"

    def search(block: Items) -> DataFrame:
        distinct = np.unique(block.seeds)

        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in tx.slices(batches):
                words = tx.words_of(tx.texts_of(batch.column("text")), lower=True, plain=True)
                found = [*_short_matches(words, block)]
                if len(distinct):
                    found += _matches(words, block, distinct)
                if found:
                    rows, numbers, scores, first, last = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), block.ids.take(pa.array(numbers))]
                        + [pa.array(scores, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                        names=["doc_id", "item_id", "score", "first_word", "last_word"],
                    )

        return docs.select("doc_id", "text").mapInArrow(match, schema)

    found = []
    for items in _blocks(benchmark):
        if len(items.seeds) or items.short:
            found.append(search(items))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
