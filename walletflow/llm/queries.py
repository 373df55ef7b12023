"""The operators over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.llm.clustering import centroid_clusters
from walletflow.llm.collocations import collocations
from walletflow.llm.decontamination import contaminated_passages
from walletflow.llm.line_dedup import dedup_lines
from walletflow.llm.near_dedup import near_duplicates
from walletflow.llm.packing import best_fit_packing
from walletflow.llm.quality import quality_verdicts
from walletflow.llm.sharding import balanced_shards
from walletflow.llm.substring_dedup import remove_repeated_substrings
from walletflow.llm.token_counts import token_counts
from walletflow.llm.token_output import packed_sequences


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when repeated 50-byte strings are removed."""
    return remove_repeated_substrings(_table(spark, folder, "documents")).drop("kept")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that nearly repeat an earlier one."""
    return dedup_lines(_table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def packed_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return packed_sequences(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 equal shards that keep equal texts together."""
    return balanced_shards(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1,024 tokens."""
    return best_fit_packing(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with copies of benchmark items, and where they stand."""
    return contaminated_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, out of 16."""
    return centroid_clusters(_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts(_table(spark, folder, "documents"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(_table(spark, folder, "documents"))


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))
