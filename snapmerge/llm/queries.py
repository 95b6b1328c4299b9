"""The operators applied to the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.llm.centroids import cluster_vectors
from snapmerge.llm.decontamination import benchmark_overlaps
from snapmerge.llm.line_rules import with_quality_rules
from snapmerge.llm.packing import pack_documents
from snapmerge.llm.page_text import with_main_text
from snapmerge.llm.quality_model import with_quality
from snapmerge.llm.sanitising import KINDS, personal_data, span_list
from snapmerge.llm.sharding import assign_shards
from snapmerge.llm.simhash import simhash_groups
from snapmerge.llm.token_counts import with_token_counts
from snapmerge.llm.token_files import read_token_files, write_token_files
from snapmerge.llm.toxicity import with_toxicity
from snapmerge.workspace import scratch_folder

SEQUENCE_TOKENS = 1024


def byte_bpe_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_bpe_path() -> str:
    """The vocabulary of lower-case words in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, which no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), byte_bpe_path(), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash_groups(_table(spark, sf_dir, "documents"), shingle=4, distance=4)


def documents_with_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the overlap."""
    return benchmark_overlaps(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")).drop("text_hash")


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and line counts of each document, and whether the quality rules keep it."""
    return with_quality_rules(_table(spark, sf_dir, "documents")).select("doc_id", "rules.*")


def size_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents spread over 40 shards of nearly equal bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    text = F.coalesce("text", F.lit(""))
    records = _table(spark, sf_dir, "documents").select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("copies"))
    placed = assign_shards(records, 40, "size", "copies")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training sequence."""
    docs = with_token_counts(_table(spark, sf_dir, "documents"), byte_bpe_path())
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document, and terms that would reveal it."""
    found = personal_data(_table(spark, sf_dir, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.concat("base", "added")).alias("spans"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of each web page."""
    return with_main_text(_table(spark, sf_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is a good one, learnt from the labelled ones that are not held out."""
    labels = _table(spark, sf_dir, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = with_quality(_table(spark, sf_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones that are not held out."""
    labels = _table(spark, sf_dir, "labels").where(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    scored = with_toxicity(_table(spark, sf_dir, "documents").select("doc_id", "text"), labels).select("doc_id", "toxicity.*")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.col("sentences").alias("toxic_sentences"))


def documents_in_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the training files, read back from them."""
    folder = scratch_folder(spark, "token files")
    write_token_files(_table(spark, sf_dir, "documents"), folder, word_bpe_path(), end_id=2, length=SEQUENCE_TOKENS)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding, and how close the clusters are."""
    found = cluster_vectors(_table(spark, sf_dir, "embeddings"), clusters=8, rounds=10, dimensions=64, scale=1024, seed=3)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
