"""Merge the small files of a partitioned table into fewer ones that lookups can skip."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmerge.operators.merge import DEFAULT_DATE_COL
from snapmerge.plans.jobs import PUBLISHED, STAGED, ProgressLog
from snapmerge.workspace import unique_tag

DEFAULT_FILE_BYTES = 256 << 20
_BITS = 6
_SPREAD = 256


def small_file_partitions(spark: SparkSession, table: str, date_col: str, file_bytes: int) -> dict[str | None, int]:
    """Partitions with more files than their bytes need, and how many files they need."""
    files = spark.table(table).select(date_col, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()
    need = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / file_bytes)).cast("int")
    sizes = files.groupBy(date_col).agg(F.count(F.lit(1)).alias("files"), need.alias("need")).where("files > need")
    return {r[0]: r["need"] for r in sizes.collect()}  # one row per partition


def compact_partitions(
    spark: SparkSession,
    table: str,
    lookup_columns: Sequence[str],
    work_path: str,
    date_col: str = DEFAULT_DATE_COL,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> int:
    """Rewrite the partitions of ``table`` that have more files than they need; returns how many were rewritten.

    Within a partition, rows are laid along a curve through all ``lookup_columns`` (numbers, text, dates or times), so
    that each file covers a small range of every one of them and a lookup by any of them can skip most files. No
    row changes and no partition gets more files.

    The rows are first copied to a new folder under ``work_path``, and the partitions are rewritten from there, so a
    job that was stopped loses nothing: run again, it finishes from the copy. Copies can be deleted afterwards.
    Nothing else may write to the partitions meanwhile.
    """
    log = ProgressLog(spark, f"{work_path.rstrip('/')}/log", table, "compaction")
    rewritten = 0
    for run in [r for r in log.status if log.has(r, STAGED) and not log.has(r, PUBLISHED)]:
        rewritten += _rewrite(spark, table, f"{work_path.rstrip('/')}/{run}", lookup_columns, date_col)
        log.record(run, PUBLISHED)
    need = small_file_partitions(spark, table, date_col, file_bytes)
    if not need:
        return rewritten
    run = f"copy-{unique_tag()}"
    rows = spark.table(table)
    named = F.col(date_col).isin([d for d in need if d is not None]) | (F.col(date_col).isNull() if None in need else F.lit(False))
    counts = F.create_map(*(F.lit(x) for d, n in need.items() for x in (d or "", n)))
    copied = rows.where(named).withColumn("__files", counts[F.coalesce(date_col, F.lit(""))])
    ends = Observation()  # taken while the rows are copied, so that they need not be read again for it
    copied.observe(ends, *_ends(lookup_columns)).write.parquet(f"{work_path.rstrip('/')}/{run}")
    log.record(run, STAGED)
    rewritten += _rewrite(spark, table, f"{work_path.rstrip('/')}/{run}", lookup_columns, date_col, ends.get)
    log.record(run, PUBLISHED)
    return rewritten


def _ends(lookup_columns: Sequence[str]) -> list[Column]:
    """The lowest and the highest value of every lookup column."""
    return [end(c).alias(f"{name}{i}") for i, c in enumerate(lookup_columns) for name, end in (("low", F.min), ("high", F.max))]


def _rewrite(spark: SparkSession, table: str, copy: str, lookup_columns: Sequence[str], date_col: str, ends: Mapping[str, Any] | None = None) -> int:
    """Write the copied partitions back in one job, each file by a task of its own. ``ends`` has the copy's ``_ends``, where they are known."""
    rows = spark.read.parquet(copy)
    ends = ends or rows.agg(*_ends(lookup_columns)).first().asDict()
    numbers = {f"__value{i}": _as_number(rows, c, ends[f"low{i}"], ends[f"high{i}"]) for i, c in enumerate(lookup_columns)}
    cuts = [k / (1 << _BITS) for k in range(1, 1 << _BITS)]
    parts = rows.groupBy(date_col, "__files").agg(*(F.percentile_approx(v, cuts).alias(f"__cuts{i}") for i, v in enumerate(numbers.values())))
    parts = parts.withColumn("__first", F.sum("__files").over(Window.orderBy(date_col)) - F.col("__files")).collect()  # one row per partition
    kinds = ", ".join(f"__cuts{i} array<double>" for i in range(len(numbers)))
    known = spark.createDataFrame([tuple(p) for p in parts], f"__date string, __all int, {kinds}, __first bigint").drop("__all")
    spread = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)), F.lit(_SPREAD))  # splits places with very many rows
    # Columns of their own for the numbers and their cells: written into the place's formula, they would be worked out for every bit and cut.
    cells = {f"__cell{i}": _cuts_below(F.coalesce(f"__cuts{i}", F.array().cast("array<double>")), F.col(v)) for i, v in enumerate(numbers)}
    placed = rows.withColumns(numbers).join(F.broadcast(known), F.col(date_col).cast("string").eqNullSafe(F.col("__date")))
    placed = placed.withColumns(cells).withColumn("__place", _interleaved([F.col(c) for c in cells]) * _SPREAD + spread)
    laid = _in_files(placed) if any(p["__files"] > 1 for p in parts) else placed.withColumn("__file", F.col("__first").cast("int"))
    laid = laid.repartitionById(sum(p["__files"] for p in parts), F.col("__file")).sortWithinPartitions(date_col, "__place", *lookup_columns)
    view = f"compacted_{unique_tag()}"
    laid.select(*(F.col(f"`{c}`") for c in spark.table(table).columns)).createOrReplaceTempView(view)
    # Dynamic: the partitions without copied rows stay.
    spark.sql(f"INSERT OVERWRITE TABLE {table} WITH ('partitionOverwriteMode' = 'dynamic') SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return len(parts)


def _in_files(placed: DataFrame) -> DataFrame:
    """Give each row the number of its file, where partitions have several.

    This counts the rows at each place first, to find where each further file of a partition starts, so that
    its files get about equal numbers of rows.
    """
    counts = placed.where("__files > 1").groupBy("__date", "__files", "__place").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("__date").orderBy("__place")) - F.col("n")
    file = F.floor(before * F.col("__files") / F.sum("n").over(Window.partitionBy("__date")))
    starts = counts.select("__date", "__place", file.alias("file")).groupBy("__date", "file").agg(F.min("__place").alias("start")).where("file > 0")
    starts = starts.groupBy("__date").agg(F.collect_list("start").alias("__starts")).withColumnRenamed("__date", "__started")
    laid = placed.join(F.broadcast(starts), F.col("__date").eqNullSafe(F.col("__started")), "left")
    further = F.when(F.col("__starts").isNull(), 0).otherwise(F.size(F.filter("__starts", lambda start: start <= F.col("__place"))))
    return laid.withColumn("__file", (F.col("__first") + further).cast("int"))


def _as_number(rows: DataFrame, column: str, low: Any, high: Any) -> Column:
    """A number that rises with the column's values, from ``low`` to ``high``; of a text, the characters after the start that all values share."""
    kind = rows.schema[column].dataType
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp")).cast("double")
    if not isinstance(kind, T.StringType):
        return F.col(column).cast("double")
    shared = len(os.path.commonprefix([low or "", high or ""]))
    return F.conv(F.hex(F.rpad(F.substring(column, shared + 1, 7), 7, "\0").cast("binary")).substr(1, 14), 16, 10).cast("double")


def _cuts_below(cuts: Column, value: Column) -> Column:
    return F.size(F.filter(cuts, lambda cut: cut < value))


def _interleaved(numbers: list[Column]) -> Column:
    """The numbers' bits taken in turn, highest first: near places have near values of every number."""
    bits = [(F.shiftright(n.cast("bigint"), bit).bitwiseAND(F.lit(1)), bit * len(numbers) + i) for i, n in enumerate(numbers) for bit in range(_BITS)]
    total = F.lit(0).cast("bigint")
    for value, at in bits:
        total = total + F.shiftleft(value, at)
    return total
