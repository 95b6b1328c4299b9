"""From raw register extract files to the published snapshot in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapmerge.functions.dates import is_iso_date
from snapmerge.operators.merge import DEFAULT_DATE_COL, DEFAULT_KEYS
from snapmerge.plans.catalog import Resource, landed_dates, quote
from snapmerge.plans.jobs import replay_dates
from snapmerge.sources.readers import read_extract_files
from snapmerge.sources.writers import ingest_table, overwrite_table

FILE_COL = "FILE_NAME"
SIGNED_DIGITS = r"^-?[0-9]+\z"


def split_usable(lines: DataFrame, schema: T.StructType, date_col: str = DEFAULT_DATE_COL) -> tuple[DataFrame, DataFrame]:
    """Extract lines that fit a snapshot's ``schema``, in its types, and the others as text.

    A line is unusable if a whole-number column holds other text or a number out of range, or if its file's
    name has no load date. Empty fields are NULL and fit.
    """
    usable, columns = is_iso_date(date_col), []
    for field in schema:
        text = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.IntegralType):
            number = F.when(text.rlike(SIGNED_DIGITS), text.try_cast(field.dataType))
            usable &= text.isNull() | number.isNotNull()
            columns.append(number.alias(field.name))
        else:
            columns.append(text.cast(field.dataType).alias(field.name))
    return lines.where(usable).select(*columns, date_col), lines.where(~usable)


def load_extract_files(
    spark: SparkSession,
    path: str,
    resource: Resource,
    keys: Sequence[str] = DEFAULT_KEYS,
    progress_path: str | None = None,
    date_col: str = DEFAULT_DATE_COL,
) -> list[str]:
    """Load the extract files under ``path`` and publish the snapshot after each of their dates.

    The usable lines replace the landing table, partitioned by load date; the others are kept, with their
    file's name, in the table ``<table>_set_aside`` beside it. Dates are then merged and published in ascending
    order, as ``replay_dates`` does, also after a stop if ``progress_path`` is given. Returns the dates published.
    """
    schema = spark.table(resource.current).schema
    lines = read_extract_files(spark, path, schema.names, date_col=date_col, file_col=FILE_COL)
    lines = lines.withColumn(FILE_COL, F.element_at(F.split(FILE_COL, "/"), -1))
    usable, others = split_usable(lines, schema, date_col)
    ingest_table(spark, usable, resource.landing, date_col)
    overwrite_table(others, f"{quote(resource.db.landing)}.{quote(resource.table + '_set_aside')}")
    dates = landed_dates(spark, resource, date_col)
    return replay_dates(spark, resource.db.name, resource.table, dates, keys, progress_path, date_col, resource.db.prefix)
