"""Token counts of whole documents from the piece counts of distinct pre-tokens."""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: So many frequent pre-tokens at most are counted by lookup where a document is read; the others are joined.
FREQUENT = 200_000
#: Longer pre-tokens go by their digest.
LONGEST_KEY = 32

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"  # how the vocabulary writes a space
_LETTER = "[A-Za-z\u00c0-\u024f]"
_PRE_TOKEN = re.compile(rf"[ {_SPACE}]*+(?:{_LETTER}++(?=\W)|[^ {_SPACE}\n]++)|[ {_SPACE}]++|\n")
_ACROSS = re.compile(rf"\n|[^{_SPACE}]{_SPACE}|{_LETTER}\W")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary of 32,000 pieces in ``folder`` or $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@functools.cache
def vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    """The vocabulary, checked to have no piece that reaches across two pre-tokens."""
    found = sentencepiece.SentencePieceProcessor(model_file=path)
    for i in range(found.get_piece_size()):
        special = found.is_control(i) or found.is_unknown(i) or found.is_byte(i)
        if not special and _ACROSS.search(found.id_to_piece(i)):
            raise ValueError(f"piece {found.id_to_piece(i)!r} of {path} reaches across pre-tokens")
    return found


def pre_tokens(text: str | None) -> list[str]:
    """The parts of a text that are encoded independently of each other.

    A part starts before spaces, after a plain word before punctuation, and on both
    sides of a line feed. The vocabulary puts a space before every text.
    """
    return _PRE_TOKEN.findall(f" {text}") if text else []


def piece_count(pre_token: str, path: str) -> int:
    """The number of pieces of one pre-token.

    A line feed before it, which joins with nothing, keeps it apart from the space
    that the vocabulary puts first; both are one piece.
    """
    return len(vocabulary(path).encode(f"\n{pre_token}")) - 2


def _key(pre_token: str) -> str:
    """The pre-token itself, or for a long one a digest, which is longer than any short one."""
    if len(pre_token) <= LONGEST_KEY:
        return pre_token
    return "#" + hashlib.blake2b(pre_token.encode(), digest_size=16).hexdigest()


def distinct_pre_tokens(docs: DataFrame, path: str) -> DataFrame:
    """(key, uses, pieces) of every distinct pre-token of all documents, encoded once each."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses: Counter[str] = Counter()
            for text in batch.column("text"):
                uses.update(pre_tokens(text.as_py()))
            long = [t if len(t) > LONGEST_KEY else None for t in uses]  # others are their own key
            yield pa.RecordBatch.from_arrays(
                [pa.array([_key(t) for t in uses], pa.string()), pa.array(long, pa.string()), pa.array(uses.values(), pa.int64())],
                names=["key", "long", "uses"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [piece_count(t.as_py(), path) for t in pc.coalesce(batch.column("long"), batch.column("key"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("uses"), pa.array(pieces, pa.int64())], names=["key", "uses", "pieces"]
            )

    found = docs.select("text").mapInArrow(collect, "key string, long string, uses bigint")
    distinct = found.groupBy("key", "long").agg(F.sum("uses").alias("uses"))
    return distinct.mapInArrow(count, "key string, uses bigint, pieces bigint")


def frequent_pieces(distinct: DataFrame, most: int = FREQUENT) -> dict[str, int]:
    """Piece counts of the most used pre-tokens: as many powers of two of uses as ``most`` entries hold."""
    level = F.floor(F.log2("uses")).cast("int")
    sizes = distinct.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # 64 rows at most
    least, held = 64, 0
    for row in sizes:
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    return {r["key"]: r["pieces"] for r in distinct.where(level >= least).select("key", "pieces").collect()}


def token_counts(
    docs: DataFrame, limit: int = 4096, vocabulary_file: str | None = None, most_frequent: int = FREQUENT
) -> DataFrame:
    """Count the tokens of every whole document without encoding it.

    No piece of the vocabulary reaches across two pre-tokens, so the tokens of a
    text are those of its pre-tokens. Spark collects the distinct pre-tokens of all
    documents and encodes each once. A document's pre-token frequencies then meet
    those counts: the most used ones, whose number is bounded, by lookup in the
    task that reads the document, and all others in a join.

    Returns doc_id, n_bytes (UTF-8), n_tokens (no begin or end mark) and over_limit
    (more than ``limit`` tokens), one row for each row of ``docs``, repeated ones
    included. A null or empty text has 0 of both. Other columns are not read; an
    empty table gives an empty result.
    """
    path = vocabulary_file or vocabulary_path()
    distinct = distinct_pre_tokens(docs, path).checkpoint()
    frequent = frequent_pieces(distinct, most_frequent)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, ends, keys, times = [], [0], [], []
            for text in batch.column("text"):
                total = 0
                for pre_token, uses in Counter(pre_tokens(text.as_py())).items():
                    key = _key(pre_token)
                    pieces = frequent.get(key)
                    if pieces is None:
                        keys.append(key)
                        times.append(uses)
                    else:
                        total += pieces * uses
                known.append(total)
                ends.append(len(keys))
            rest = pa.StructArray.from_arrays([pa.array(keys, pa.string()), pa.array(times, pa.int64())], ["key", "uses"])
            kept = [batch.column(c) for c in ("row", "doc_id", "n_bytes")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(known, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)],
                names=["row", "doc_id", "n_bytes", "known", "others"],
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    # The checkpoint fixes the row numbers, which tell repeated rows apart.
    found = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", size, "text")
        .mapInArrow(look_up, f"row bigint, doc_id {id_type}, n_bytes bigint, known bigint, others array<struct<key string, uses bigint>>")
        .checkpoint()
    )
    joined = (
        found.select("row", F.inline("others"))
        .join(distinct.select("key", "pieces"), "key")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.col("pieces")).alias("joined"))
    )
    tokens = F.col("known") + F.coalesce("joined", F.lit(0))
    return found.join(joined, "row", "left").select(
        "doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit")
    )
