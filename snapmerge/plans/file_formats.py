"""Round trips through configured sources, sinks and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.operators.merge import delta_for
from snapmerge.plans.tables import read_table
from snapmerge.sources.readers import csv_options, read_csv_raw, read_source
from snapmerge.sources.writers import ingest_table, overwrite_table, save_table, write_sink
from snapmerge.workspace import scratch_folder, unique_tag

ROUND_TRIP_FORMATS = ("json", "orc", "parquet")


def read_source_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the firm snapshot as JSON, ORC and Parquet, read each back through a configured
    source declaring the snapshot's schema, and tag every row with its format."""
    firms = read_table(spark, folder, "firm_current")
    root = scratch_folder(spark, "formats")
    frames = []
    for fmt in ROUND_TRIP_FORMATS:
        path = f"{root}/{fmt}"
        write_sink(firms, {"format": fmt, "path": path, "mode": "overwrite"})
        back = read_source(spark, {"format": fmt, "path": path, "schema": firms.schema.json()})
        frames.append(back.withColumn("source_format", F.lit(fmt)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_csv_raw_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the firm snapshot as pipe-delimited text with a header and read it back as strings.

    Every task writes its own file with its own header line, so the write stays parallel.
    """
    path = scratch_folder(spark, "pipe-csv")
    write_sink(
        read_table(spark, folder, "firm_current"),
        {"format": "csv", "path": path, "mode": "overwrite", "options": csv_options("|", True, nullValue="")},
    )
    return read_csv_raw(spark, path, "|")


def _table_name(spark: SparkSession, label: str) -> str:
    db = f"t{unique_tag()}_{label}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{scratch_folder(spark, label)}'")
    return f"`{db}`.`{label}`"


def overwrite_table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the firm snapshot as a table, then replace it, schema included, with a newer-format delta."""
    name = _table_name(spark, "overwrite")
    save_table(read_table(spark, folder, "firm_current"), name)
    overwrite_table(delta_for(read_table(spark, folder, "firm_landing_v2"), "2024-03-18"), name)
    return spark.table(name)


def ingest_landing_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Load the firm feed into a table partitioned by its load-date text, replacing it."""
    name = _table_name(spark, "landing")
    ingest_table(spark, read_table(spark, folder, "firm_landing"), name, "TECHNICAL_DATE")
    return spark.table(name)


def write_sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write one date of the newer feed as JSON, then another date over it with mode overwrite;
    the folder holds only the second date's rows."""
    feed = read_table(spark, folder, "firm_landing_v2")
    path = scratch_folder(spark, "sink")
    for date in ("2024-03-15", "2024-03-16"):
        write_sink(feed.where(F.col("TECHNICAL_DATE") == date), {"format": "json", "path": path, "mode": "overwrite"})
    return read_source(spark, {"format": "json", "path": path, "schema": feed.schema})


# ---- SQL stating each expected result (DuckDB, tables as views under their names) ---------

FORMAT_ROUND_TRIP_SQL = """
SELECT f.*, t.source_format FROM firm_current f CROSS JOIN (VALUES ('json'), ('orc'), ('parquet')) t(source_format)
"""

PIPE_TEXT_ROUND_TRIP_SQL = """
SELECT CAST(ID AS VARCHAR) AS ID, COD_INMATRICULARE, DENUMIRE, DATA_INMATRICULARE, EUID, CUI,
       CAST(ID_FORMA_JURIDICA AS VARCHAR) AS ID_FORMA_JURIDICA, CAST(ID_TIP_SOCIETATE AS VARCHAR) AS ID_TIP_SOCIETATE,
       CAST(ID_MOD_ADMIN AS VARCHAR) AS ID_MOD_ADMIN
FROM firm_current
"""

REPLACED_TABLE_SQL = "SELECT * EXCLUDE (TECHNICAL_DATE) FROM firm_landing_v2 WHERE TECHNICAL_DATE = '2024-03-18'"

PARTITIONED_LANDING_SQL = "SELECT * FROM firm_landing"

OVERWRITTEN_SINK_SQL = "SELECT * FROM firm_landing_v2 WHERE TECHNICAL_DATE = '2024-03-16'"

EXPECTED_SQL = {
    "read_source_formats": FORMAT_ROUND_TRIP_SQL,
    "read_csv_raw": PIPE_TEXT_ROUND_TRIP_SQL,
    "overwrite_table": REPLACED_TABLE_SQL,
    "ingest_landing_partitioned": PARTITIONED_LANDING_SQL,
    "write_sink_overwrite": OVERWRITTEN_SINK_SQL,
}
