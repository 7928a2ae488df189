"""Cleans a document corpus and encodes it for training.

Each stage takes what the one before it kept.  Stages read their labels and benchmark from
the folder of the documents, and write their result as Parquet before the next one starts,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duesbook.llm import decontamination, personal_data, piece_tokenizer, quality, simhash_dedup
from duesbook.llm.common import read
from duesbook.workspace import new_output_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop documents of low quality."""
    return quality.keep_good(docs, read(spark, data_root, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash_dedup.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, data_root, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return personal_data.redact(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Turn texts into piece ids."""
    return piece_tokenizer.piece_ids(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the encoded corpus."""
    docs = read(spark, data_root, "documents")
    folder = new_output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
