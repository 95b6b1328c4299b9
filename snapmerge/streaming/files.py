"""Streaming ingestion of files arriving in a folder.

Both jobs read with a declared schema (a streaming file source infers nothing) and keep their
progress in a checkpoint folder, so a stopped job restarts with the files it has not committed yet.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from snapmerge.functions.derive import derive_columns
from snapmerge.sources.readers import EXTRACT_DATE_PATTERN, REGISTER_COLUMNS, csv_options, extract_columns, load_spec
from snapmerge.sources.specs import check_source_spec
from snapmerge.streaming.progress import done_items, record_done
from snapmerge.workspace import scratch_folder


def extract_file_stream(
    spark: SparkSession,
    source_dir: str,
    columns: Sequence[str] = REGISTER_COLUMNS,
    sep: str = "|",
    date_col: str = "TECHNICAL_DATE",
    date_pattern: str = EXTRACT_DATE_PATTERN,
    max_files_per_trigger: int | None = None,
    file_col: str | None = None,
) -> DataFrame:
    """Register extract files arriving in ``source_dir`` as a stream of string columns plus the
    load date taken from each file name (same parsing as the batch reader)."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    reader = spark.readStream.options(**csv_options(sep, True)).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return extract_columns(reader.csv(source_dir), columns, date_col, date_pattern, file_col)


def start_query(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    """Start a configured stream writer: process what is available and stop, run on a fixed
    processing-time trigger, or run continuously with Spark's default trigger."""
    if available_now:
        return writer.trigger(availableNow=True).start()
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.start()


FILE_COL = "__source_file"


def load_extract_batch(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    log_path: str,
    batch_id: int,
    date_col: str = "TECHNICAL_DATE",
    columns: Sequence[str] = REGISTER_COLUMNS,
) -> list[str]:
    """Append one batch of extract rows (with their file paths in ``__source_file``) to ``table``.

    Rows that the table already has stay. Before the append, the data files of the partitions it touches
    are logged under the batch's number; afterwards the batch is logged as done. A batch that comes back
    after that is skipped. One that comes back without it was interrupted: its partitions are put back to
    the logged files plus the batch's rows, so nothing is lost or repeated. Other jobs may add rows between
    batches, but not to the same partitions while a batch is being loaded. Returns the dates loaded.
    """
    unnamed = batch.where(F.col(date_col).isNull()).select(FILE_COL).distinct().limit(5).collect()
    if unnamed:
        raise ValueError(f"extract files without a yyyyMMdd load date in their name: {[r[0] for r in unnamed]}")
    touched = sorted(r[0] for r in batch.select(date_col).distinct().collect())
    log = {item.split("\t", 1)[1] for item in done_items(spark, log_path, table, f"{batch_id}\t")}
    if "done" in log or not touched:
        return touched
    if not spark.catalog.tableExists(table):
        fields = ", ".join(f"`{c}` STRING" for c in [*columns, date_col])
        spark.sql(f"CREATE TABLE {table} ({fields}) USING parquet PARTITIONED BY (`{date_col}`)")
    rows = batch.select(*[F.col(f"`{c}`") for c in columns], date_col)
    there = spark.table(table).where(F.col(date_col).isin(touched))
    files = {unquote(path.rsplit("/", 1)[1]) for path in there.inputFiles()}
    if "begun" not in log:
        record_done(spark, log_path, table, [f"{batch_id}\t{x}" for x in ["begun", *sorted(files)]])
    elif files - log:
        folder = scratch_folder(spark, "extract-restore")  # a table cannot be replaced by what is read from it
        kept = there.where(F.col("_metadata.file_name").isin(sorted(files & log)))
        kept.select(*rows.columns).unionByName(rows).write.parquet(folder)
        restored = spark.read.schema(rows.schema).parquet(folder)
        for d in touched:
            view = f"extract_restore_{uuid.uuid4().hex[:12]}"
            restored.where(F.col(date_col) == d).drop(date_col).createOrReplaceTempView(view)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{date_col}` = :d) SELECT * FROM {view}", args={"d": d})
            spark.catalog.dropTempView(view)
        record_done(spark, log_path, table, [f"{batch_id}\tdone"])
        return touched
    rows.hint("rebalance", date_col).write.insertInto(table)
    record_done(spark, log_path, table, [f"{batch_id}\tdone"])
    return touched


def start_extract_ingest(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    date_col: str = "TECHNICAL_DATE",
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load extract files as they arrive into ``table``, partitioned by the load date.

    Progress is kept in the checkpoint: the stream's own offsets plus the log of loaded batches, so a
    restart resumes with the files not yet committed and a replayed batch repeats nothing (see
    ``load_extract_batch``).
    """
    root = checkpoint.rstrip("/")
    stream = extract_file_stream(
        spark, source_dir, date_col=date_col, max_files_per_trigger=max_files_per_trigger, file_col=FILE_COL
    )
    log = f"{root}/loaded_batches"

    def load(batch: DataFrame, batch_id: int) -> None:
        load_extract_batch(batch.sparkSession, batch, table, log, batch_id, date_col)

    writer = stream.writeStream.option("checkpointLocation", f"{root}/stream").foreachBatch(load)
    return start_query(writer, available_now, processing_time)


def start_pipeline_stream(
    spark: SparkSession,
    input_spec: Mapping[str, Any],
    fields: Sequence[tuple[str, str]],
    output_path: str,
    checkpoint: str,
    output_format: str = "json",
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """The configured pipeline over files arriving in a folder, appending to an output folder.

    Derived fields are applied per micro-batch; ``current_timestamp()`` there is the batch's start
    time. The file sink commits each batch's files in its own log together with the checkpoint, so
    after a restart nothing is lost or written twice, and readers of the folder see committed files
    only.
    """
    spec = check_source_spec(input_spec)
    if spec["schema"] is None:
        raise ValueError("a streaming source needs a declared schema")
    df = derive_columns(load_spec(spark.readStream, spec), fields)
    if transform is not None:
        df = df.transform(transform)
    writer = (
        df.writeStream.format(output_format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output_path)
    )
    return start_query(writer, available_now, processing_time)
