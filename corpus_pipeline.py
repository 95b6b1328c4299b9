"""From raw documents to packed training sequences.

Quality rules drop poor documents, one document of each near-duplicate group stays, documents with benchmark
passages go, personal data is masked, and what is left is packed into sequences of 1024 tokens. Each stage
takes the session, its documents and the folder of the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmerge.llm.decontamination import drop_contaminated
from snapmerge.llm.line_rules import keep_good_documents
from snapmerge.llm.packing import pack_documents
from snapmerge.llm.queries import SEQUENCE_TOKENS, byte_bpe_path
from snapmerge.llm.sanitising import mask_personal_data
from snapmerge.llm.simhash import drop_near_duplicates
from snapmerge.workspace import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=4, distance=4)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, byte_bpe_path(), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        folder = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
