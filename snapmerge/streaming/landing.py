"""Streaming upserts: apply landing rows to a published snapshot as load dates arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapmerge.functions.dates import is_iso_date
from snapmerge.operators.merge import DEFAULT_DATE_COL, DEFAULT_KEYS
from snapmerge.plans.bucketed import DEFAULT_BUCKETS, BucketedSnapshot
from snapmerge.plans.catalog import Resource
from snapmerge.plans.jobs import PUBLISHED, STAGED, ProgressLog, publish_outstanding, stage_and_publish, stage_together
from snapmerge.streaming.files import start_query


# Rows that each task sorts, on average, when it stages several load dates in one pass; the sort stays as small for larger batches.
STAGED_ROWS_PER_TASK = 100_000


def _lots(row_counts: Mapping[str, int], most: int) -> list[list[str]]:
    """The dates in ascending order, in lots of one date or of at most ``most`` rows."""
    lots: list[list[str]] = []
    size = 0
    for date in sorted(row_counts):
        size += row_counts[date]
        if not lots or size > most:
            lots.append([])
            size = row_counts[date]
        lots[-1].append(date)
    return lots


def apply_dates(
    spark: SparkSession,
    batch: DataFrame,
    resource: Resource,
    keys: Sequence[str],
    date_col: str,
    log_path: str,
    rejected_path: str,
    batch_id: int | None = None,
) -> list[str]:
    """Upsert each load date of ``batch`` into the snapshot, in ascending date order, publishing
    after every date. Rows whose date is not an ISO calendar date go to ``rejected_path``
    instead, in a folder for each batch. Where the snapshot has layers, one pass over the batch stages
    several dates. Each date goes through ``stage_and_publish`` with a progress log, so
    a date already applied is skipped and a date stopped between staging and publishing is only
    published. A date that an earlier, different micro-batch already applied means the source
    split that date over batches; its new rows cannot be applied without repeating the date, so
    the batch fails instead of dropping them."""
    iso = is_iso_date(F.col(date_col))
    rejected = batch.where(~iso)
    if batch_id is None:
        rejected.write.mode("append").parquet(rejected_path)
    else:
        rejected.write.mode("overwrite").parquet(f"{rejected_path}/batch-{batch_id}")  # a replayed batch writes the same folder
    dated = batch.where(iso).select(date_col, F.spark_partition_id().alias("__task"))
    found = dated.groupBy(date_col).agg(F.count(F.lit(1)), F.max("__task")).collect()  # one row per date
    lots = _lots({date: n for date, n, _ in found}, STAGED_ROWS_PER_TASK * (1 + max((task for _, _, task in found), default=0)))
    log = ProgressLog(spark, log_path, resource.db.landing, resource.table)
    source = None if batch_id is None else str(batch_id)
    for d in sorted(date for date, _, _ in found):
        for step in (STAGED, PUBLISHED):
            earlier = log.source_of(d, step)
            if log.has(d, step) and source is not None and earlier is not None and earlier != source:
                raise ValueError(f"load date {d} arrived in micro-batch {source} after batch {earlier} applied it")

    def changes_of(d: str):
        return lambda: batch.where(F.col(date_col) == d).drop(date_col)

    finished = publish_outstanding(spark, resource, log)
    for lot in lots:
        stage_together(spark, resource, batch, date_col, lot, keys, log, source)
        finished += [d for d in lot if stage_and_publish(spark, resource, d, changes_of(d), keys, log, source)]
    return finished


def start_landing_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    resource: Resource,
    checkpoint: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    date_col: str = DEFAULT_DATE_COL,
    source_format: str = "parquet",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Merge landing rows arriving in ``source_dir`` into ``resource``'s snapshot, date by date.

    The source must deliver each load date complete within one micro-batch (for example one file
    per date) and in ascending date order. The batch is cached while its dates are applied, so its
    files are read once. Applied dates are logged under the checkpoint, so a restart never applies
    a date twice (which would repeat its NULL-key rows).
    """
    root = checkpoint.rstrip("/")
    log = f"{root}/applied_dates"
    rejected = f"{root}/rejected_rows"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            apply_dates(batch.sparkSession, cached, resource, keys, date_col, log, rejected, batch_id)
        finally:
            cached.unpersist()

    stream = spark.readStream.format(source_format).schema(schema).load(source_dir)
    writer = stream.writeStream.option("checkpointLocation", f"{root}/stream").foreachBatch(merge_batch)
    return start_query(writer, available_now, processing_time)


LOAD_DATE_COL = "LOAD_DATE"


def start_unordered_upsert(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    resource: Resource,
    checkpoint: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    date_col: str = DEFAULT_DATE_COL,
    buckets: int = DEFAULT_BUCKETS,
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep a snapshot right while landing rows arrive in any order, with a load date's rows in several batches.

    The snapshot is a ``BucketedSnapshot`` with ``latest_by="LOAD_DATE"``, the column that says which date brought
    a row; rows from before all dates have NULL. A batch's rows replace those of older dates with the same key,
    join those of the same date, and are left out where the snapshot has a newer one, so neither the order of
    arrival nor the division into batches changes the result. Rows with a NULL in their key always stay. Rows whose
    date is not an ISO date go to ``<checkpoint>/rejected_rows``. A batch writes only to the buckets that it has rows in,
    and is published once, also if the job stops in the middle of it.
    """
    root = checkpoint.rstrip("/")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            iso = is_iso_date(F.col(date_col))
            cached.where(~iso).write.mode("overwrite").parquet(f"{root}/rejected_rows/batch-{batch_id}")
            changes = cached.where(iso).withColumnRenamed(date_col, LOAD_DATE_COL)
            snapshot = BucketedSnapshot(batch.sparkSession, resource, f"{root}/published", keys, buckets, LOAD_DATE_COL)
            snapshot.apply(f"batch-{batch_id}", changes)
        finally:
            cached.unpersist()

    reader = spark.readStream.format(source_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.load(source_dir).writeStream.option("checkpointLocation", f"{root}/stream").foreachBatch(merge_batch)
    return start_query(writer, available_now, processing_time)
