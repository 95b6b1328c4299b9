"""Key-based upsert of a delta into a snapshot, with bag semantics.

``upsert`` keeps every snapshot row whose key equals no delta key (a left anti join) and adds every
delta row. Rows are replaced whole, nothing is deduplicated, and NULL keys never match, so NULL-key
rows of both sides survive. The result is one lazy plan: a scan of the snapshot, a key-only scan of
the delta for the anti join, and a scan of the delta rows, united by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmerge.functions.schema import align, resolve_column

DEFAULT_KEYS: tuple[str, ...] = ("ID",)
DEFAULT_DATE_COL = "TECHNICAL_DATE"


def _keys(keys: str | Sequence[str]) -> list[str]:
    out = [keys] if isinstance(keys, str) else list(keys)
    if not out or any(not k for k in out):
        raise ValueError("at least one non-empty key column is required")
    return out


def load_date_rows(landing: DataFrame, date: str, date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """Landing rows of exactly one load date.

    The bare partition column is compared with a string literal, so the filter prunes partitions of
    a partitioned table and is pushed into the scan otherwise. The comparison is on text: a value
    written another way (``2024.03.12``) is a different date.
    """
    name = resolve_column(landing, date_col)
    return landing.where(F.col(f"`{name}`") == F.lit(date))


def delta_for(landing: DataFrame, date: str, date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """The delta of a merge: one load date of the landing rows, without the load-date column."""
    name = resolve_column(landing, date_col)
    return load_date_rows(landing, date, name).drop(name)


def _key_condition(current: DataFrame, key_side: DataFrame, cur_keys: list[str], side_keys: list[str]) -> Column:
    return reduce(
        lambda a, b: a & b,
        [current[f"`{c}`"] == key_side[f"`{k}`"] for c, k in zip(cur_keys, side_keys)],
    )


def retain_unmatched(current: DataFrame, delta: DataFrame, keys: str | Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Snapshot rows whose key equals no delta key: the rows an upsert keeps.

    Equality is plain (not null-safe), so a NULL key never matches. The delta contributes only its
    non-NULL keys, each once per task, which collapses a key that fills a large share of the delta.
    Duplicates are removed per task rather than overall because an aggregation by the join key right
    below the join would keep adaptive execution from splitting a hot key on the snapshot side. The
    join strategy (broadcast or sort-merge) is left to adaptive execution, which measures the key set
    at run time. The snapshot's column order is kept, key included.
    """
    key_list = _keys(keys)
    cur_keys = [resolve_column(current, k) for k in key_list]
    delta_keys = [resolve_column(delta, k) for k in key_list]
    aliases = [f"__delta_key_{i}" for i in range(len(key_list))]
    key_side = (
        delta.select(*[F.col(f"`{k}`").alias(a) for k, a in zip(delta_keys, aliases)], F.spark_partition_id().alias("__task"))
        .where(reduce(lambda a, b: a & b, [F.col(a).isNotNull() for a in aliases]))
        .distinct()
        .drop("__task")
    )
    return current.join(key_side, _key_condition(current, key_side, cur_keys, aliases), "left_anti")


def upsert(
    current: DataFrame,
    delta: DataFrame,
    keys: str | Sequence[str] = DEFAULT_KEYS,
    new_columns_as_string: bool = False,
) -> DataFrame:
    """Upsert ``delta`` into ``current`` by ``keys``.

    The result has the snapshot's columns, then the delta-only columns; missing values are NULL and
    shared columns take the snapshot's type. A key with m snapshot rows and n > 0 delta rows ends with
    exactly its n delta rows; keys absent from the delta keep their rows; an empty delta returns the
    snapshot and an empty snapshot returns the delta.
    """
    cur, d = align(current, delta, new_columns_as_string)
    return retain_unmatched(cur, d, keys).unionByName(d)


def keep_latest(rows: DataFrame, keys: str | Sequence[str] = DEFAULT_KEYS, date_col: str = DEFAULT_DATE_COL) -> DataFrame:
    """Each key's rows of its latest ``date_col`` value, as often as they occur, and all rows with a NULL in their key.

    Rows without a date are the oldest. Applying this to the rows so far and each new lot gives the same result
    for any order and division of the lots. A key with very many rows is reduced to its latest date per task
    before the join, which adaptive execution can then split.
    """
    names = [resolve_column(rows, k) for k in _keys(keys)]
    aliases = [f"__latest_key_{i}" for i in range(len(names))]
    date = F.coalesce(F.col(f"`{resolve_column(rows, date_col)}`"), F.lit(""))
    latest = rows.select(*(F.col(f"`{n}`").alias(a) for n, a in zip(names, aliases)), date.alias("__latest"), F.spark_partition_id().alias("__task"))
    latest = latest.groupBy(*aliases, "__task").agg(F.max("__latest").alias("__latest")).drop("__task").where("__latest > ''")
    newer = reduce(lambda a, b: a & b, [F.col(f"`{n}`") == F.col(a) for n, a in zip(names, aliases)]) & (date < F.col("__latest"))
    return rows.join(latest, newer, "left_anti")


def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    """UNION ALL matching columns by name, in ``left``'s column order and types.

    ``right`` is first cast to ``left``'s types, so that Spark's type widening cannot turn text such
    as ``'007'`` into a number. Columns only one side has are padded with NULL.
    """
    cur, other = align(left, right)
    return cur.unionByName(other)
