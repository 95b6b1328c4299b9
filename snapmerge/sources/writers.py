"""Writers: configured sinks and catalog tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.functions.schema import align
from snapmerge.sources.readers import read_source
from snapmerge.sources.specs import check_sink_spec
from snapmerge.workspace import unique_tag


def write_sink(df: DataFrame, spec: Mapping[str, Any]) -> None:
    """Write files described by ``{format, path, mode, options, partition_by}``.

    ``overwrite`` replaces what the folder held; ``append`` adds files next to it.
    """
    s = check_sink_spec(spec)
    writer = df.write.format(s["format"]).mode(s["mode"]).options(**s["options"])
    if s["partition_by"]:
        writer = writer.partitionBy(*s["partition_by"])
    writer.save(s["path"])


def save_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    partition_by: str | Sequence[str] | None = None,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Save ``df`` as a catalog table; ``overwrite`` replaces data and schema in one write.

    A table cannot be overwritten from a plan that reads it; Spark refuses, so staging and current
    live in separate tables. ``options`` are kept with the table and apply to its later writes.

    Spark registers a new table only after writing its files, so a write whose driver was killed leaves
    a folder that no table owns, and Spark refuses to put a table there. Such a folder may hold anything,
    so it is left alone: the table goes to a new folder beside it, and stays there when it is replaced.
    """
    writer = df.write.mode(mode).format(format).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    folder = _folder_of_its_own(df.sparkSession, name) if mode == "overwrite" else None
    if folder:
        writer = writer.option("path", folder)
    try:
        writer.saveAsTable(name)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        taken = error.getMessageParameters()["location"].strip("'")
        writer.option("path", f"{taken}-{unique_tag()}").saveAsTable(name)


def _folder_of_its_own(spark: SparkSession, name: str) -> str | None:
    """Where a table lies that is not in its database's usual place for it."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "EXTERNAL":
        return None
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return about.where(F.col("col_name") == "Location").first()["data_type"]


def overwrite_table(df: DataFrame, name: str, partition_by: str | Sequence[str] | None = None) -> None:
    """Create or replace a Parquet table, schema included."""
    save_table(df, name, "overwrite", partition_by)


def append_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name (not position).

    The rows are first projected onto the table's columns, in its order and types; a column the
    rows lack is NULL, and a column the table lacks is an error, since an append keeps the schema.
    """
    target = spark.table(name)
    _, aligned = align(target, df)
    if len(aligned.columns) != len(target.columns):
        extra = aligned.columns[len(target.columns):]
        raise ValueError(f"cannot append columns {extra} that table {name} does not have")
    aligned.write.mode("append").format("parquet").saveAsTable(name)


def ingest_table(
    spark: SparkSession,
    source: Mapping[str, Any] | DataFrame,
    name: str,
    partition_by: str | Sequence[str] | None = None,
) -> None:
    """Load a source (a spec or a DataFrame) into a table, optionally partitioned, replacing it.

    Partitioned writes are rebalanced by the partition columns first, so a task writes few partition
    values instead of one file per value and input split. A rebalance (unlike ``repartition``) lets
    adaptive execution split a partition value that holds a large share of the rows over several
    tasks and merge small ones.
    """
    df = source if isinstance(source, DataFrame) else read_source(spark, source)
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        df = df.hint("rebalance", *cols)
    save_table(df, name, "overwrite", partition_by)
