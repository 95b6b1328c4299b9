"""Small append-only logs that make ``foreachBatch`` work safe to replay.

Structured Streaming re-runs a micro-batch whose completion it did not record. Work that is not
idempotent by itself (appending rows, applying a load date) is recorded in a log after it
succeeds and skipped when the same batch or date comes again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "scope string, item string, done_at timestamp"


def done_items(spark: SparkSession, log_path: str, scope: str, prefix: str = "") -> set[str]:
    """Items recorded for ``scope`` that start with ``prefix`` (an empty set when the log does not exist yet)."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).json(log_path).where((F.col("scope") == scope) & F.col("item").startswith(prefix)).select("item").distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise  # an unreadable log is not an empty one
        return set()
    return {r.item for r in rows}


def record_done(spark: SparkSession, log_path: str, scope: str, items: list[str]) -> None:
    """Append items to the log in one small file."""
    if not items:
        return
    rows = spark.createDataFrame([(i,) for i in items], "item string") if len(items) > 1 else spark.sql("SELECT :i AS item", args={"i": items[0]})
    rows.select(F.lit(scope).alias("scope"), "item", F.current_timestamp().alias("done_at")).write.mode("append").json(log_path)
