"""From raw documents to packed training sequences, in five stages.

``run(spark, folder)`` applies :data:`STAGES` to the documents of a folder. A
stage takes (spark, docs, folder) and returns the documents it keeps; the last
returns the packed pieces. Each result is written as Parquet and read again, so
a lost executor repeats no earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from walletflow.llm.decontamination import contaminated_passages
from walletflow.llm.line_dedup import dedup_lines
from walletflow.llm.near_dedup import near_duplicates
from walletflow.llm.packing import best_fit_packing
from walletflow.llm.quality import quality_verdicts
from walletflow.llm.queries import with_length


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the basic checks or are unlike trusted text."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return docs.join(quality_verdicts(docs, labels).where("kept").select("doc_id"), "doc_id", "left_semi")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which no text is left."""
    kept = dedup_lines(docs).where("removed_lines = 0 OR text RLIKE '[^\\\\s]'")
    return with_length(kept).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs or more."""
    return docs.join(near_duplicates(docs, percent=80).where("kept").select("doc_id"), "doc_id", "left_semi")


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.join(contaminated_passages(docs, benchmark).select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all tokens in sequences of 1,024."""
    return best_fit_packing(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage.

    Results of the stages stay in a new folder under the session's checkpoint folder.
    """
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir")
    results = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
