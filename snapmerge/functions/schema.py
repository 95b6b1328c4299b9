"""Schema evolution for upserts: line a snapshot and a delta up on one merged schema.

The merged schema is the snapshot's columns in the snapshot's order and spelling, followed by the
columns only the delta carries, in the delta's order. Each side gets the columns it lacks as typed
NULLs, and shared columns take the snapshot's type. Everything is expressed as one ``select`` per
side, so Catalyst folds the padding into the scan's projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def case_sensitive(spark: SparkSession) -> bool:
    """Whether column names are compared case-sensitively in this session."""
    return str(spark.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"


def name_key(name: str, sensitive: bool) -> str:
    """The form of a column name used for matching: as is, or lower-cased when matching ignores case."""
    return name if sensitive else name.lower()


def null_padding(dtype: T.DataType) -> Column:
    """A NULL of the given type, the filler for a column one side lacks."""
    return F.lit(None).cast(dtype)


def resolve_column(df: DataFrame, name: str, sensitive: bool | None = None) -> str:
    """The spelling ``df`` uses for column ``name``; raises if absent or ambiguous."""
    if sensitive is None:
        sensitive = case_sensitive(df.sparkSession)
    hits = [c for c in df.columns if name_key(c, sensitive) == name_key(name, sensitive)]
    if not hits:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    if len(hits) > 1:
        raise ValueError(f"column {name!r} is ambiguous among {hits}")
    return hits[0]


def _is_nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))


@dataclass(frozen=True)
class MergedColumn:
    """One column of the merged schema and where each side's value comes from."""

    name: str
    dtype: T.DataType
    current_name: str | None
    delta_name: str | None
    delta_dtype: T.DataType | None


def merged_columns(
    current: DataFrame,
    delta: DataFrame,
    new_columns_as_string: bool = False,
    sensitive: bool | None = None,
) -> list[MergedColumn]:
    """Plan the merged schema of ``current`` and ``delta``.

    Shared columns keep the snapshot's name and type. Delta-only columns keep their own type, or
    become strings when ``new_columns_as_string`` is set (for tables whose added columns have
    always been stored as text). Nested columns whose types differ are rejected:
    Spark casts structs by position, which would silently mix up renamed fields.
    """
    if sensitive is None:
        sensitive = case_sensitive(current.sparkSession)
    delta_fields: dict[str, T.StructField] = {}
    for f in delta.schema.fields:
        k = name_key(f.name, sensitive)
        if k in delta_fields:
            raise ValueError(f"delta has two columns named {f.name!r}")
        delta_fields[k] = f
    planned: list[MergedColumn] = []
    seen: set[str] = set()
    for f in current.schema.fields:
        k = name_key(f.name, sensitive)
        seen.add(k)
        d = delta_fields.get(k)
        if d is not None and d.dataType != f.dataType and (_is_nested(d.dataType) or _is_nested(f.dataType)):
            raise ValueError(
                f"column {f.name!r} changes nested type from {f.dataType.simpleString()} "
                f"to {d.dataType.simpleString()}; nested schema drift is not supported"
            )
        planned.append(MergedColumn(f.name, f.dataType, f.name, d.name if d else None, d.dataType if d else None))
    for f in delta.schema.fields:
        if name_key(f.name, sensitive) in seen:
            continue
        dtype = T.StringType() if new_columns_as_string else f.dataType
        planned.append(MergedColumn(f.name, dtype, None, f.name, f.dataType))
    return planned


def exact_cast(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """``col`` as ``target``, or an error for a value that ``target`` cannot hold exactly.

    Text must parse as the target type; any other value must convert back to itself. The session's
    ANSI setting makes no difference.
    """
    if isinstance(target, T.StringType):
        return col.cast(target)
    converted = col.try_cast(target)
    kept = converted.isNotNull() if isinstance(source, T.StringType) else converted.try_cast(source).eqNullSafe(col)
    problem = F.concat(F.lit("cannot convert exactly to " + target.simpleString() + ": "), col.cast("string"))
    return F.when(col.isNull() | kept, converted).otherwise(F.raise_error(problem).cast(target))


def _side(plan: Sequence[MergedColumn], from_current: bool) -> list[Column]:
    cols = []
    for m in plan:
        src = m.current_name if from_current else m.delta_name
        src_type = m.dtype if from_current else m.delta_dtype
        if src is None:
            cols.append(null_padding(m.dtype).alias(m.name))
        elif src_type == m.dtype:
            cols.append(F.col(f"`{src}`").alias(m.name))
        else:
            cols.append(exact_cast(F.col(f"`{src}`"), src_type, m.dtype).alias(m.name))
    return cols


def align(
    current: DataFrame,
    delta: DataFrame,
    new_columns_as_string: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return ``(current, delta)`` projected onto their merged schema.

    Both results have identical column names, order and types, so they can be united by
    position or by name. Shared columns of another type are converted by ``exact_cast``, which fails
    on a value that does not convert exactly instead of changing it.
    """
    plan = merged_columns(current, delta, new_columns_as_string)
    return current.select(*_side(plan, True)), delta.select(*_side(plan, False))


def same_types(current: DataFrame, delta: DataFrame) -> bool:
    """Whether ``align`` converts no column of the delta, so that no value can fail to convert."""
    return all(m.delta_dtype in (None, m.dtype) for m in merged_columns(current, delta))


def evolve_added_columns(current: DataFrame, delta: DataFrame, new_columns_as_string: bool = False) -> DataFrame:
    """The snapshot widened to the merged schema: delta-only columns appended as NULL."""
    return align(current, delta, new_columns_as_string)[0]


def evolve_missing_columns(current: DataFrame, delta: DataFrame, new_columns_as_string: bool = False) -> DataFrame:
    """The delta on the merged schema: snapshot-only columns as NULL, shared ones in the snapshot's type."""
    return align(current, delta, new_columns_as_string)[1]
