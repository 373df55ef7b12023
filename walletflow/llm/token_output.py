"""Packed token-id matrices with segment lengths and position resets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walletflow.llm import tokens

#: Tokens packed together; a task holds one such block in memory.
BLOCK_TOKENS = 2 << 20

SCHEMA = (
    "sequence_id string, n_tokens int, ids binary, cumulative_lengths array<int>, position_resets array<int>, "
    "doc_ids array<{id_type}>, pieces array<int>, starts array<bigint>"
)


class CapacityTree:
    """A segment tree over gaps that finds the sequence with the smallest sufficient gap.

    The leaves are gap sizes, each with the sequences that have that gap; a
    node counts the sequences below it.
    """

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, gap: int, by: int) -> None:
        node = gap + self.size
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, gap: int, sequence: int) -> None:
        self.open[gap].append(sequence)
        self._change(gap, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (gap, sequence) of the tightest fit, if there is one."""
        node = length + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.count[2 * node])
        gap = node - self.size
        self._change(gap, -1)
        return gap, self.open[gap].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items of each sequence, longest items placed first and each into the tightest gap."""
    tree, sequences = CapacityTree(capacity), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = tree.take(length)
        if found is None:
            found = (capacity, len(sequences))
            sequences.append([])
        gap, sequence = found
        sequences[sequence].append(item)
        if gap > length:
            tree.put(gap - length, sequence)
    return sequences


def packed_sequences(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """Tokenise all documents and pack them into rows of ``capacity`` ids.

    Each task packs blocks of :data:`BLOCK_TOKENS` tokens on its own, so nothing
    is shuffled. Longer documents are cut without loss: a document's pieces, in
    order, give back all its ids. A row holds one sequence: ``ids`` are
    ``capacity`` little-endian unsigned 16-bit ids (0 after ``n_tokens``),
    ``cumulative_lengths`` runs from 0 to ``n_tokens`` over its segments, and
    positions start again from 0 at each of ``position_resets``. doc_ids,
    pieces and starts say what each segment is. Written as Parquet or read back
    row by row, the ids of many rows form one matrix.

    A null or empty text gives a segment with the end mark alone. Other columns
    are not read, repeated rows are each packed, and an empty table gives an
    empty result.
    """
    path = vocabulary or tokens.vocabulary_path()
    schema = SCHEMA.format(id_type=docs.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, block, id_type = TaskContext.get().partitionId(), 0, None

        def flush(held: list[tuple]) -> pa.RecordBatch:
            packed = best_fit_decreasing(np.array([len(h[3]) for h in held]), capacity)
            rows: list[tuple] = []
            for number, items in enumerate(packed):
                segments = [held[i] for i in items]
                ids = np.zeros(capacity, "<u2")
                ends = np.cumsum([0, *(len(s[3]) for s in segments)])
                ids[: ends[-1]] = np.concatenate([s[3] for s in segments])
                doc_ids, pieces, starts = zip(*(s[:3] for s in segments), strict=True)
                rows.append(
                    (f"{task}-{block}-{number}", ends[-1], ids.tobytes(), ends, ends[:-1], doc_ids, pieces, starts)
                )
            types = [pa.string(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            types += [pa.list_(id_type), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in schema.split(", ")])

        held, size = [], 0
        for batch in batches:
            id_type = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = tokens.document_ids(text.as_py(), path)
                for number, (start, part) in enumerate(tokens.pieces(ids, capacity)):
                    held.append((doc_id, number, start, part.astype("<u2")))
                    size += len(part)
                    if size >= BLOCK_TOKENS:
                        yield flush(held)
                        held, size, block = [], 0, block + 1
        if held:
            yield flush(held)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
