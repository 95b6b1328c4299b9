"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.workspace import scratch_folder


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of the documents with a label, for at most ``rows`` ids.

    ``labels`` has ``doc_id`` and ``label``. Ids are taken in the order of a hash, so the sample is the same
    each time. Null labels and ids are left out; of an id's different labels the higher one holds, and of its
    texts one is taken.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    taken = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    folder = scratch_folder(docs.sparkSession, "labelled")
    found = texts.join(F.broadcast(taken), "doc_id")  # the limit bounds what is broadcast
    found = found.groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text"), F.first("label").alias("label"))
    found.select("text", "label").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
