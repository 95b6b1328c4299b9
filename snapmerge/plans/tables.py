"""Reading the register's Parquet extracts from a folder and loading them into catalog zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapmerge.plans.catalog import LogicalDatabase, Resource, create_zones
from snapmerge.plans.jobs import write_all
from snapmerge.plans.layers import create_layered
from snapmerge.sources.writers import ingest_table, overwrite_table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Which extract feeds which register table: (logical database, table, landing extract, current extract).
REGISTER_LAYOUT = (
    ("rc", "firma", "firm_landing", "firm_current"),
    ("rc", "administratori", "admin_landing", "admin_current"),
    ("common", "firma", "firm_landing_v2", "firm_current"),
)


def load_register(
    spark: SparkSession,
    folder: str,
    location: str,
    prefix: str = "",
    layout: tuple[tuple[str, str, str, str], ...] = REGISTER_LAYOUT,
    date_col: str = "TECHNICAL_DATE",
    layered: bool = False,
) -> list[Resource]:
    """Create the zones of each logical database under ``location`` and load the extracts.

    Landing tables are written partitioned by ``date_col``, which registers one catalog partition
    per load-date value; current tables are plain Parquet tables or, if ``layered``, kept in layers by ID. Returns the loaded resources.
    """
    out, writes = [], []
    created = set()
    for db_name, table, landing, current in layout:
        db = LogicalDatabase(db_name, prefix)
        if db_name not in created:
            create_zones(spark, db, location)
            created.add(db_name)
        res = Resource(db, table)
        writes.append(lambda res=res, landing=landing: ingest_table(spark, read_table(spark, folder, landing), res.landing, date_col))
        if layered:
            writes.append(lambda res=res, current=current: create_layered(spark, res, read_table(spark, folder, current)))
        else:
            writes.append(lambda res=res, current=current: overwrite_table(read_table(spark, folder, current), res.current))
        out.append(res)
    write_all(writes)
    return out
