"""Batch loading of register extract files into a partitioned landing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.functions.text import field_count, strip_carriage_return
from snapmerge.sources.readers import REGISTER_COLUMNS, read_extract_files
from snapmerge.sources.writers import ingest_table


def malformed_file_lines(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = REGISTER_COLUMNS,
    sep: str = "|",
) -> DataFrame:
    """Lines of the files under ``path`` whose field count differs from the header's.

    Header lines and empty lines are skipped; a trailing carriage return is dropped first. Output:
    FILE_NAME, field_count and LINE, computed by one scan of the raw text.
    """
    header = sep.join(columns)
    text = strip_carriage_return(F.col("value"))
    return (
        spark.read.text(path)
        .select(F.col("_metadata.file_name").alias("FILE_NAME"), text.alias("LINE"))
        .where((F.col("LINE") != "") & (F.col("LINE") != header))
        .select("FILE_NAME", field_count(F.col("LINE"), sep).alias("field_count"), "LINE")
        .where(F.col("field_count") != len(columns))
    )


def ingest_extract_files(
    spark: SparkSession,
    path: str,
    table: str,
    date_col: str = "TECHNICAL_DATE",
) -> DataFrame:
    """Load the extract files under ``path`` into ``table`` partitioned by the load date of each
    file name, replacing the table. Returns the (lazy) report of lines without the header's
    number of fields, to review next to the load."""
    ingest_table(spark, read_extract_files(spark, path, date_col=date_col), table, date_col)
    return malformed_file_lines(spark, path)
