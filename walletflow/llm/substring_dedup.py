"""Exact substring deduplication by blockwise suffix sorting with a difference cover.

Equal 50-byte strings contain the same k-gram of least hash (their anchor), so
all suffixes that start such a string meet in the bucket of that anchor. Each
bucket holds only the text its suffixes need. There, the ranks of a difference
cover sample are computed once; the suffixes are then sorted one range at a
time, by their first bytes and, where these tie, by the sample ranks.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletflow.llm import text as tx
from walletflow.llm.blocks import document_blocks, joined, member, ordered, repeated_keys, short

WINDOW = 50
_ANCHOR = 24
#: Any two positions reach the cover {0, 1, 3} modulo 7 together within 7 steps.
_PERIOD, _COVER = 7, (0, 1, 3)
_SHIFT = np.array(
    [[next(d for d in range(7) if (a + d) % 7 in _COVER and (b + d) % 7 in _COVER) for b in range(7)] for a in range(7)]
)
#: Suffixes sorted at a time.
RANGE_SUFFIXES = 1 << 18
#: Texts are searched for anchors in parts of about this size.
SEARCHED_BYTES = 1 << 16


def _cover_ranks(padded: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Rank of each cover position by its next 56 bytes, by doubling from 7."""
    places = np.flatnonzero(np.isin(np.arange(len(heads)) % _PERIOD, _COVER))
    ranks = np.zeros(len(padded) + 8 * _PERIOD, np.uint64)
    ranks[places] = np.unique(heads[places], return_inverse=True)[1] + 1
    for reach in (_PERIOD, 2 * _PERIOD, 4 * _PERIOD):
        pairs = ranks[places] << np.uint64(32) | ranks[places + reach]
        ranks[places] = np.unique(pairs, return_inverse=True)[1] + 1
    return ranks


def _sort_range(suffixes: np.ndarray, heads: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Suffixes in order of their first 50 bytes or more.

    Suffixes at one residue modulo 7 are ordered by a single sample rank. Two
    residues are merged by the ranks at the step where both meet the cover.
    """
    _, ties = np.unique(heads[suffixes], return_inverse=True)
    ties = ties.astype(np.uint64) << np.uint64(32)
    classes, keys = [], []
    for residue in range(_PERIOD):
        own = np.flatnonzero(suffixes % _PERIOD == residue)
        own = own[np.argsort(ties[own] | ranks[suffixes[own] + _SHIFT[residue, residue]])]
        classes.append(own)
        keys.append({step: ties[own] | ranks[suffixes[own] + step] for step in set(_SHIFT[residue].tolist())})
    place = np.zeros(len(suffixes), np.int64)
    for a, own in enumerate(classes):
        place[own] += np.arange(len(own))
        for b in range(_PERIOD):
            if a != b:
                step = int(_SHIFT[a, b])
                place[own] += np.searchsorted(keys[b][step], keys[a][step], "right" if b < a else "left")
    return suffixes[np.argsort(place)]


def first_owners(data: np.ndarray, suffixes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each suffix, the smallest owner of a suffix with the same first 50 bytes."""
    padded = np.concatenate([data, np.zeros(9 * _PERIOD, np.uint8)])
    plain, ordered_words = (np.ndarray(len(padded) - 7, kind, padded, strides=(1,)) for kind in ("<u8", ">u8"))
    heads = ordered_words[: len(data) + 1].astype(np.uint64) >> np.uint64(8)
    ranks = _cover_ranks(padded, heads)
    result = np.empty(len(suffixes), owners.dtype)
    keys = heads[suffixes]
    parts = 1 + len(suffixes) // RANGE_SUFFIXES
    limits = np.unique(np.sort(keys[:: max(1, len(keys) // (64 * parts))])[:: 64])
    ranges = np.searchsorted(limits, keys, "right")
    by_range = np.argsort(ranges, kind="stable")
    for part in np.split(by_range, np.flatnonzero(np.diff(ranges[by_range])) + 1):
        if not len(part):
            continue
        part = part[np.argsort(suffixes[part], kind="stable")]
        at = suffixes[part]
        sorted_at = _sort_range(at, heads, ranks)
        item = part[np.searchsorted(at, sorted_at)]
        new = np.zeros(len(item), bool)
        new[0] = True
        for step in (42, 34, 26, 18, 10, 2, 0):
            word = plain[sorted_at + step]
            new[1:] |= word[1:] != word[:-1]
        begins = np.flatnonzero(new)
        least = np.minimum.reduceat(owners[item], begins)
        result[item] = np.repeat(least, np.diff([*begins, len(item)]))
    return result


class _Runs(NamedTuple):
    """Runs of neighbouring 50-byte windows of a text that have one anchor."""

    #: First window of each run, and the one after its last.
    starts: np.ndarray
    stops: np.ndarray
    #: Hash of the anchor.
    keys: np.ndarray
    rows: np.ndarray


def _anchored_runs(texts: tx.Texts) -> _Runs:
    """The runs of all texts, which are searched a few at a time, so that little memory is in use at once."""
    data, offsets = texts
    part = offsets[:-1] // SEARCHED_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
    found = [_Runs(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64)))]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        begin, end = offsets[a], offsets[b]
        if end - begin >= WINDOW:
            starts, stops, keys, rows = _runs_of(tx.Texts(data[begin:end], offsets[a : b + 1] - begin))
            found.append(_Runs(starts + begin, stops + begin, keys, rows + a))
    return _Runs(*map(np.concatenate, zip(*found, strict=True)))


def _runs_of(texts: tx.Texts) -> _Runs:
    data, offsets = texts
    grams = tx.rolling_hashes(data, _ANCHOR)
    anchor = tx.window_minima(grams, WINDOW - _ANCHOR + 1)
    begins = np.zeros(len(anchor) + 1, bool)
    begins[0] = begins[-1] = True
    begins[1:-1] = anchor[1:] != anchor[:-1]
    begins[np.minimum(offsets, len(anchor))] = True
    begins[np.clip(offsets[1:] - WINDOW + 1, 0, len(anchor))] = True  # later windows reach into the next text
    cuts = np.flatnonzero(begins)
    starts, stops = cuts[:-1], cuts[1:]
    rows = np.searchsorted(offsets, starts, "right") - 1
    inside = starts + WINDOW <= offsets[rows + 1]
    return _Runs(starts[inside], stops[inside], grams[anchor[starts[inside]]], rows[inside])


def _anchor_keys(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    runs = _anchored_runs(texts)
    return runs.keys, runs.rows


class Pieces(NamedTuple):
    """Runs of windows with one anchor that other documents have too."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    rows: np.ndarray
    #: The first piece of the block with the same bytes.
    same: np.ndarray


def _pieces(texts: tx.Texts, repeated: np.ndarray, buckets: int) -> Pieces:
    runs = _anchored_runs(texts)
    kept = member(short(runs.keys, buckets), np.sort(repeated))
    first, stops, keys, rows = (column[kept] for column in runs)
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]) | (first[1:] != stops[:-1])
    begins = np.flatnonzero(new)
    starts, ends = first[begins], stops[np.append(begins[1:], len(keys)) - 1] + WINDOW - 1 if len(begins) else begins
    content = tx.mix(tx.span_hashes(tx.prefix_hashes(texts.data), starts, ends) + (ends - starts).astype(np.uint64))
    _, first, group = np.unique(content, return_index=True, return_inverse=True)
    return Pieces(starts, ends, keys[begins], rows[begins], first[group])


def _covered(pieces: Pieces, found: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Marks of all bytes to remove: in the runs of windows ``found``, and in pieces seen earlier in the block."""
    change = np.zeros(size + 1, np.int64)
    first, last = found.reshape(-1, 2).T
    np.add.at(change, first, 1)
    np.add.at(change, last + WINDOW, -1)
    later = rows[pieces.same] < rows
    np.add.at(change, pieces.starts[later], 1)
    np.add.at(change, pieces.ends[later], -1)
    return np.cumsum(change[:-1]) > 0


def repeated_windows(
    data: np.ndarray, sizes: np.ndarray, owners: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(piece, number in the piece) of all windows that a piece of a smaller owner has too.

    ``data`` holds the pieces in a row. Only those whose anchor also stands in other
    text are sorted, one copy of each.
    """
    begins = np.cumsum(sizes) - sizes
    content = tx.span_hashes(tx.prefix_hashes(data), begins, begins + sizes) + sizes.astype(np.uint64)
    order = np.lexsort((owners, content))
    new = np.ones(len(order), bool)
    new[1:] = content[order[1:]] != content[order[:-1]]
    first = owners[order[new]][np.cumsum(new) - 1] == owners[order]
    _, anchor, contents = np.unique(anchors[order[new]], return_inverse=True, return_counts=True)
    differ = (contents > 1)[anchor][np.cumsum(new) - 1]  # else all text at the anchor is the same
    chosen = order[first & differ]
    moved = np.zeros(len(sizes), np.int64)
    moved[chosen] = np.cumsum(sizes[chosen]) - sizes[chosen]
    piece, nth = _windows(sizes, chosen)
    text = _gather(data, begins[chosen], begins[chosen] + sizes[chosen])
    again = first_owners(text, moved[piece] + nth, owners[piece]) < owners[piece]
    rest, rest_nth = _windows(sizes, order[~first])  # equal to a piece of an earlier document
    return np.concatenate([piece[again], rest]), np.concatenate([nth[again], rest_nth])


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """Remove every byte inside a 50-byte string that also starts in a document with a smaller doc_id.

    Whole texts are compared as UTF-8 bytes; matches stay inside a document and
    are judged on the input, not on what is left of it. Within a block of
    documents a repeated piece of text is compared once, so a passage with very
    many copies brings one copy from each block to its bucket.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256
    (lowercase hexadecimal, of the remaining bytes in a row) and kept, those
    bytes: they need not be valid UTF-8, as a cut can fall inside a character.
    A null text counts as empty. Other columns are not read; an empty table
    gives an empty result. doc_id must be a unique whole number.
    """
    blocks, count = document_blocks(docs)
    repeated = repeated_keys(blocks, count, _anchor_keys)

    def send(documents: pa.Table, keys: pa.Table) -> pa.Table:
        documents = ordered(documents)
        texts = tx.texts_of(documents.column("text"))
        pieces = _pieces(texts, joined(keys.column("keys"), np.uint64), count)
        ids = documents.column("doc_id").to_numpy().astype(np.int64)
        chosen = np.flatnonzero(pieces.rows[pieces.same] == pieces.rows)
        bucket = (pieces.keys[chosen] >> np.uint64(20)) % np.uint64(count)
        order = np.argsort(bucket, kind="stable")
        chosen, bucket = chosen[order], bucket[order]
        found, edges = np.unique(bucket, return_index=True)
        parts = np.split(chosen, edges[1:]) if len(found) else []
        block = documents.column("block")[0].as_py() if len(documents) else 0
        return pa.table(
            {
                "bucket": pa.array(found.astype(np.int32)),
                "block": pa.array(np.full(len(found), block, np.int32)),
                "places": tx.binary_column([pieces.starts[p].astype(np.int32) for p in parts]),
                "sizes": tx.binary_column([(pieces.ends - pieces.starts)[p].astype(np.int32) for p in parts]),
                "anchors": tx.binary_column([(pieces.keys[p] >> np.uint64(32)).astype(np.uint32) for p in parts]),
                "owners": tx.binary_column([ids[pieces.rows[p]] for p in parts]),
                "bytes": tx.binary_column([_gather(texts.data, pieces.starts[p], pieces.ends[p]) for p in parts]),
            }
        )

    def compare(group: pa.Table) -> pa.Table:
        places, sizes = (joined(group.column(c), np.int32).astype(np.int64) for c in ("places", "sizes"))
        owners, anchors = joined(group.column("owners"), np.int64), joined(group.column("anchors"), np.uint32)
        data = joined(group.column("bytes"), np.uint8)
        piece, nth = repeated_windows(data, sizes, owners, anchors)
        row = np.repeat(np.arange(len(group)), [len(p.as_py()) // 4 for p in group.column("places")])[piece]
        by_row = np.argsort(row, kind="stable")
        edges = np.searchsorted(row[by_row], np.arange(1, len(group)))
        found = map(_runs, np.split((places[piece] + nth)[by_row], edges))
        return pa.table({"block": group.column("block"), "found": tx.binary_column(list(found))})

    def finish(documents: pa.Table, answers: pa.Table) -> pa.Table:
        documents = ordered(documents)
        data, offsets = texts = tx.texts_of(documents.column("text"))
        pieces = _pieces(texts, joined(answers.column("keys"), np.uint64), count)
        gone = _covered(pieces, joined(answers.column("found"), np.int32), pieces.rows, len(data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        first = offsets[:-1][offsets[:-1] < len(data)]
        begins[first] = gone[first]
        removed, spans = (np.concatenate([[0], np.cumsum(m)]) for m in (gone, begins))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.table(
            {
                "doc_id": documents.column("doc_id"),
                "n_bytes": pa.array(np.diff(offsets)),
                "n_removed": pa.array(removed[offsets[1:]] - removed[offsets[:-1]]),
                "n_spans": pa.array(spans[offsets[1:]] - spans[offsets[:-1]]),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    found = (
        blocks.groupBy("block")
        .cogroup(repeated.groupBy("block"))
        .applyInArrow(send, "bucket int, block int, places binary, sizes binary, anchors binary, owners binary, bytes binary")
        .groupBy("bucket")
        .applyInArrow(compare, "block int, found binary")
    )
    answers = repeated.unionByName(found, allowMissingColumns=True)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            finish,
            f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
        )
    )


def _runs(places: np.ndarray) -> np.ndarray:
    """First and last place of each run of neighbouring places."""
    places = np.sort(places)
    new = np.ones(len(places) + 1, bool)
    new[1:-1] = places[1:] != places[:-1] + 1
    return np.stack([places[new[:-1]], places[new[1:]]], axis=1).astype(np.int32)


def _windows(sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, number in the piece) of all windows of the chosen pieces."""
    windows = (sizes - WINDOW + 1)[chosen]
    return np.repeat(chosen, windows), np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of all spans in a row."""
    sizes = ends - starts
    return data[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
