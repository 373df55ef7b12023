"""Quality rules: basic text checks and a language-model ratio of trusted to raw text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletflow.llm import text as tx

BUCKETS = 1 << 18
SEGMENTS = 16
#: Share of trusted documents that each of the two limits may cost.
TRUSTED_LOSS = 0.002
#: Weight of the raw corpus in the target model, in n-grams of each bucket.
PRIOR = 2.0
#: A word counts as foreign when the trusted text has it this much less often (natural log).
FOREIGN = -1.5
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "log_ratio double, foreign_share double, unseen_log_ratio double, unseen_foreign_share double"
)


def _ngrams(words: tx.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, then of all word pairs, and each pair's first word."""
    pairs, first = tx.shingles(words, 2)
    shift = np.uint64(64 - (BUCKETS // 2).bit_length() + 1)
    half = BUCKETS // 2
    return (words.hashes >> shift).astype(np.int64), (pairs >> shift).astype(np.int64) + half, first


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all n-grams of one partition, and of its trusted documents."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in tx.slices(batches):
        words = tx.words_of(tx.texts_of(batch.column("text")))
        single, pairs, first = _ngrams(words)
        trusted = np.repeat(np.asarray(batch.column("trusted").to_numpy(zero_copy_only=False), bool), np.diff(words.offsets))
        counts[0] += np.bincount(single, minlength=BUCKETS) + np.bincount(pairs, minlength=BUCKETS)
        counts[1] += np.bincount(single[trusted], minlength=BUCKETS)
        counts[1] += np.bincount(pairs[trusted[first]], minlength=BUCKETS)
    parts = np.split(counts, SEGMENTS, axis=1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(SEGMENTS), pa.int32()), tx.binary_column(parts)], names=["segment", "counts"]
    )


def _add_counts(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
    return pa.table({"segment": table.column("segment")[:1], "counts": tx.binary_column([total])})


def log_ratios(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """log(target / raw) of every n-gram bucket and its trusted count, from (text, trusted) over all documents.

    The two multinomials have :data:`BUCKETS` entries whatever the corpus size.
    """
    schema = "segment int, counts binary"
    sums = docs.select("text", "trusted").mapInArrow(_count_ngrams, schema).groupBy("segment").applyInArrow(_add_counts, schema)
    parts = [np.frombuffer(r["counts"], np.int64).reshape(2, -1) for r in sums.orderBy("segment").collect()]
    if not parts:
        return np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS)
    raw, target = np.concatenate(parts, axis=1).astype(float)
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32), target


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of items whose key occurs again in the same row, and of all but its first."""
    mixed = tx.mix(keys ^ tx.mix(rows.astype(np.uint64), 1), 2)
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    again = later.copy()
    again[order[:-1][same]] = True
    return again, later


def _unseen(ratios: np.ndarray, target: np.ndarray, grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ratio of each n-gram if its own text had not taught the model."""
    _, same, counts = np.unique(rows * BUCKETS + grams, return_inverse=True, return_counts=True)
    # A text that taught nothing may have more of an n-gram than all trusted ones.
    others = np.maximum(target[grams] - counts[same], 0)
    return ratios[grams] + np.log((others + PRIOR) / (target[grams] + PRIOR))


def measure(texts: tx.Texts, ratios: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """All measures of :data:`MEASURES` for each text."""
    data, offsets = texts
    words = tx.words_of(texts)
    n_words = np.diff(words.offsets)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    letters = points[words.ends] - points[words.starts]
    third, first = tx.shingles(words, 3)
    again, _ = _repeats(third, tx.row_of(words.offsets)[first])
    covered = np.zeros(len(words.hashes), bool)
    for i in range(3):
        covered[first[again] + i] = True

    starts, ends, line_row = tx.lines_of(texts)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, line_row = starts[filled], ends[filled], line_row[filled]
    _, later = _repeats(tx.span_hashes(tx.prefix_hashes(data), starts, ends), line_row)

    single, pairs, first_of_pair = _ngrams(words)
    pair_row = np.searchsorted(first_of_pair, words.offsets)
    word_row = tx.row_of(words.offsets)
    unseen, unseen_pairs = _unseen(ratios, target, single, word_row), _unseen(ratios, target, pairs, word_row[first_of_pair])
    grams = np.maximum(n_words + np.diff(pair_row), 1)
    return {
        "n_words": n_words,
        "word_chars": _sums(letters, words.offsets).astype(np.int64),
        "n_symbols": _sums(_IS_SYMBOL[data], offsets).astype(np.int64),
        "n_dup_lines": np.bincount(line_row[later], minlength=len(n_words)),
        "n_repeat_words": _sums(covered, words.offsets).astype(np.int64),
        "log_ratio": (_sums(ratios[single], words.offsets) + _sums(ratios[pairs], pair_row)) / grams,
        "foreign_share": _sums(ratios[single] < FOREIGN, words.offsets) / np.maximum(n_words, 1),
        "unseen_log_ratio": (_sums(unseen, words.offsets) + _sums(unseen_pairs, pair_row)) / grams,
        "unseen_foreign_share": _sums(unseen < FOREIGN, words.offsets) / np.maximum(n_words, 1),
    }


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document by basic checks and by its likeness to trusted text.

    ``labels`` (doc_id, quality, toxic) names trusted documents: quality 1 and
    toxic 0. Two multinomials over hashed words and word pairs are counted, one
    over all documents and one over all trusted ones. A
    document's ``log_ratio`` is the mean of log(trusted / raw) over its n-grams,
    and ``foreign_share`` the share of its words that trusted text hardly has.
    The limits are exact quantiles over all trusted documents, each measured as
    if it had not taught the model itself.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 50 words, or more than half of them in
    repeated three-word runs), kept, log_ratio and foreign_share. A null text
    counts as empty and fails. Without trusted documents only the basic checks
    decide. Other columns are not read; an empty table gives an empty result.
    """
    trusted = labels.where("quality = 1 AND toxic = 0").select(F.col("doc_id").alias("__trusted_id")).distinct()
    texts = docs.select("doc_id", "text")
    # Trusted ids grow with the corpus, so each task gets only those of its own documents.
    marked = texts.join(trusted.hint("shuffle_hash"), F.col("doc_id") == F.col("__trusted_id"), "left")
    ratios, target = log_ratios(marked.select("text", F.col("__trusted_id").isNotNull().alias("trusted")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.slices(batches):
            found = measure(tx.texts_of(batch.column("text")), ratios, target)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"doc_id {id_type}, {MEASURES}").checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    limits = (
        scored.where(~failed)
        .join(trusted, F.col("doc_id") == F.col("__trusted_id"), "left_semi")
        .agg(
            F.percentile("unseen_log_ratio", F.lit(TRUSTED_LOSS)).alias("least"),
            F.percentile("unseen_foreign_share", F.lit(1 - TRUSTED_LOSS)).alias("most"),
        )
        .first()
    )
    alike = F.lit(True)
    if limits["least"] is not None:
        # One foreign word more than trusted texts have is no evidence.
        alike = (F.col("log_ratio") >= limits["least"]) & (F.col("foreign_share") < limits["most"] + 1.5 / F.col("n_words"))
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & alike).alias("kept"),
        "log_ratio",
        "foreign_share",
    )
