"""Best-fit packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletflow.llm import tokens
from walletflow.operators.numbering import numbered


def tokenised_pieces(docs: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                ids = tokens.document_ids(text.as_py(), vocabulary)
                for number, (start, part) in enumerate(tokens.pieces(ids, capacity)):
                    rows.append(row)
                    found.append((number, start, len(part), zlib.crc32(part)))
            piece, start, length, crc = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
                + [pa.array(piece, pa.int64()).cast(pa.int32())]
                + [pa.array(np.ascontiguousarray(c)) for c in (start, length, crc)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def match_lengths(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match all documents of one length at a time with the gaps that fit them best.

    ``counts`` has the number of documents of each length. Lengths are swept
    from long to short. In each sweep the smallest gaps that still hold the
    length are served first, documents meet gaps in order of their rank, the
    gaps shrink, and what found no gap opens new sequences. Documents of one
    length, and sequences with one history, are alike and stay one row, so the
    work is bounded by the capacity and not by the number of documents.

    Returns rows (length, first rank, documents, first sequence, documents in
    each sequence, offset of the first), sorted by length and rank.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by gap: (first sequence, sequences)
    matches, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]

        def serve(first: int, sequences: int, gap: int, length: int = length) -> list[tuple[int, int, int]]:
            """Fill alike sequences; what they are afterwards, as (gap, first, sequences)."""
            nonlocal rank, left
            each = gap // length
            full, rest = divmod(min(left, each * sequences), each)
            after = []
            for start, number, held in ((first, full, each), (first + full, int(rest > 0), rest)):
                if number:
                    matches.append((length, rank, number * held, start, held, capacity - gap))
                    after.append((gap - held * length, start, number))
                    rank, left = rank + number * held, left - number * held
            used = full + (rest > 0)
            if used < sequences:
                after.append((gap, first + used, sequences - used))
            return after

        for gap in range(length, capacity + 1):
            if not left:
                break
            waiting, gaps[gap] = gaps[gap], []
            for first, sequences in waiting:
                changed = serve(first, sequences, gap) if left else [(gap, first, sequences)]
                for now, start, number in changed:
                    gaps[now].append((start, number))
        if left:
            needed = -(-left // (capacity // length))
            for now, start, number in serve(opened, needed, capacity):
                gaps[now].append((start, number))
            opened += needed
    return np.array(sorted(matches), np.int64).reshape(-1, 6)


def best_fit_packing(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Bulk-synchronous best-fit decreasing: Spark counts the pieces of each
    length, :func:`match_lengths` sweeps lengths against gaps, and every piece
    then takes its place by its rank among the pieces of its length, numbered
    in parallel. Only documents longer than a sequence are cut.

    Returns, for each piece, doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 (of little-endian unsigned 32-bit ids),
    sequence_id and offset (gapless from 0). A null or empty text is one piece
    that holds the end mark alone. Other columns are not read, repeated rows
    are packed each, and an empty table gives an empty result.
    """
    cut = tokenised_pieces(docs, capacity, vocabulary or tokens.vocabulary_path()).checkpoint()
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most one row per length
    matches = match_lengths(counts, capacity)
    starts = matches[:, 0] << 44 | matches[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, _, sequence, each, offset = matches[np.searchsorted(starts, length << 44 | rank, "right") - 1].T
            nth, within = np.divmod(rank - first, each)
            kept = [batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence + nth), pa.array(offset + within * length)],
                names=[*names, "sequence_id", "offset"],
            )

    names = cut.columns
    schema = ", ".join(f"`{n}` {t}" for n, t in cut.dtypes) + ", sequence_id bigint, offset bigint"
    return numbered(cut, ["length"], "doc_id", "rank").mapInArrow(place, schema)
