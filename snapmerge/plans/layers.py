"""Snapshots kept as layers: their first rows, and the rows of each change set merged since.

Publishing a change set adds its rows as one more layer and rewrites nothing, so many load dates cost no more than
the rows that they bring. The current table is then a view that gives, for each key, the rows of its latest layer.
``run_cycle``, ``replay_dates`` and the streaming upsert merge into such a table as into a plain one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.functions.schema import align, resolve_column
from snapmerge.operators.merge import DEFAULT_KEYS
from snapmerge.plans.catalog import Resource, quote
from snapmerge.sources.writers import save_table

LAYER_COL = "snapshot_layer"
FIRST_LAYER = "000000"
KEYS_PROPERTY = "snapmerge.layer_keys"


def layer_name(number: int, label: str) -> str:
    """Layers sort by their number; ``label`` says what brought the rows, such as a load date."""
    return f"{number:06d}-{label}"


def layer_label(layer: str = LAYER_COL) -> Column:
    """What brought a layer's rows; an empty text for the first rows."""
    return F.substring(F.col(layer), len(FIRST_LAYER) + 2, 1000)


def layers_table(resource: Resource) -> str:
    return f"{quote(resource.db.current)}.{quote(resource.table + '_layers')}"


def is_layered(spark: SparkSession, resource: Resource) -> bool:
    return spark.catalog.tableExists(layers_table(resource))


def create_layered(spark: SparkSession, resource: Resource, rows: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> None:
    """Publish ``rows`` as the first layer, in place of all layers so far. The current table must be absent or layered."""
    first = rows.withColumn(LAYER_COL, F.lit(FIRST_LAYER))
    save_table(first, layers_table(resource), "overwrite", LAYER_COL, options={"partitionOverwriteMode": "dynamic"})
    _define_view(spark, resource, [resolve_column(rows, k) for k in keys])


def stage_layer(
    spark: SparkSession, resource: Resource, label: str, delta: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, new_columns_as_string: bool = False
) -> None:
    """Write a change set to the staging table, as the layer that it will be."""
    number = _next_number(spark, resource, keys)
    rows = align(spark.table(resource.current), delta, new_columns_as_string)[1]
    save_table(rows.withColumn(LAYER_COL, F.lit(layer_name(number, label))), resource.staging, "overwrite")


def stage_layers(spark: SparkSession, resource: Resource, label_col: str, deltas: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> None:
    """Write several change sets to the staging table in one pass, each as the layer that it will be, in a partition of its own.

    ``label_col`` says which change set brought a row. The layers share a number and sort by their labels.
    """
    layer = F.concat(F.lit(layer_name(_next_number(spark, resource, keys), "")), F.col(f"`{label_col}`"))
    rows = align(spark.table(resource.current), deltas.withColumn(LAYER_COL, layer).drop(label_col))[1]
    save_table(rows, resource.staging, "overwrite", LAYER_COL)


def publish_staged(spark: SparkSession, resource: Resource, label: str | None = None) -> None:
    """Add the staged layers to the snapshot, or only the one of ``label``; a layer added before is replaced.
    A staged whole snapshot replaces all layers."""
    staged = spark.table(resource.staging)
    if LAYER_COL not in staged.columns:
        create_layered(spark, resource, staged, _keys(spark, resource))
        return
    if label is not None:
        staged = staged.where(layer_label() == label)
    add_columns(spark, layers_table(resource), staged)
    layers = spark.table(layers_table(resource))
    staged.select(*(F.col(f"`{c}`") for c in layers.columns)).write.mode("overwrite").insertInto(layers_table(resource))
    if spark.table(resource.current).columns != layers.drop(LAYER_COL).columns:
        _define_view(spark, resource, _keys(spark, resource))


def published_rows(spark: SparkSession, resource: Resource, since: str) -> DataFrame:
    """All rows that a snapshot ever held, with the load date that brought them in ``since``, empty for the first rows."""
    return spark.table(layers_table(resource)).withColumn(since, layer_label()).drop(LAYER_COL)


def add_columns(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Add to a table the columns that only ``rows`` has."""
    known = {c.lower() for c in spark.table(table).columns}
    added = [f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema if f.name.lower() not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")


def _next_number(spark: SparkSession, resource: Resource, keys: Sequence[str]) -> int:
    """The number of the next layer; an error if the snapshot is not layered by ``keys``."""
    held = spark.table(resource.current)
    if [resolve_column(held, k) for k in keys] != _keys(spark, resource):
        raise ValueError(f"{resource.current} is layered by {_keys(spark, resource)}, not by {list(keys)}")
    names = [r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {layers_table(resource)}").collect()]
    return 1 + max((int(n[: len(FIRST_LAYER)]) for n in names), default=0)


def _keys(spark: SparkSession, resource: Resource) -> list[str]:
    about = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {resource.current}").collect()}
    return about[KEYS_PROPERTY].split(",")


def _define_view(spark: SparkSession, resource: Resource, keys: Sequence[str]) -> None:
    """As in ``keep_latest``, a key's latest layer is found per task, so that a key with very many rows can be split."""
    table = layers_table(resource)
    columns = ", ".join(f"r.{quote(c)}" for c in spark.table(table).columns if c != LAYER_COL)
    names = ", ".join(f"{quote(k)} AS key_{i}" for i, k in enumerate(keys))
    groups = ", ".join(f"key_{i}" for i in range(len(keys)))
    same = " AND ".join(f"r.{quote(k)} = l.key_{i}" for i, k in enumerate(keys))
    spark.sql(f"""
        CREATE OR REPLACE VIEW {resource.current} TBLPROPERTIES ('{KEYS_PROPERTY}' = '{",".join(keys)}') AS
        SELECT {columns} FROM {table} r LEFT ANTI JOIN (
            SELECT {groups}, max({LAYER_COL}) AS latest
            FROM (SELECT {names}, {LAYER_COL}, spark_partition_id() AS task FROM {table} WHERE {LAYER_COL} > '{FIRST_LAYER}')
            GROUP BY {groups}, task
        ) l ON {same} AND r.{LAYER_COL} < l.latest""")
