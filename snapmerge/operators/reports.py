"""Aggregate reports over landing feeds and planned merges.

All reports are single distributed plans: group-bys with map-side partial aggregation, so a key or
load date that holds a large share of the rows is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmerge.functions.dates import is_iso_date
from snapmerge.functions.schema import resolve_column
from snapmerge.operators.merge import DEFAULT_DATE_COL, DEFAULT_KEYS, _keys


def _any_null(cols: Sequence[str]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(f"`{c}`").isNull()
    return out


def merge_outcome_counts(
    current: DataFrame,
    landing: DataFrame,
    keys: str | Sequence[str] = DEFAULT_KEYS,
    date_col: str = DEFAULT_DATE_COL,
    date_filter: Column | None = None,
) -> DataFrame:
    """Per load date, what an upsert of that date's rows into ``current`` would do.

    Each date is taken on its own against the same snapshot. Output columns: the date, delta_rows,
    current_rows, retained_rows, replaced_rows, updated_keys (distinct non-NULL delta keys present in
    the snapshot), inserted_keys (distinct non-NULL delta keys absent from it), null_key_delta_rows
    and result_rows = retained_rows + delta_rows.

    Plan: the landing rows are counted per (date, key) and the snapshot per key, both with partial
    aggregation; the two small results are joined on the key and summed per date. No date is merged
    for real and no per-date loop runs on the driver, so the cost is one pass over each input.
    """
    key_list = _keys(keys)
    lk = [resolve_column(landing, k) for k in key_list]
    ck = [resolve_column(current, k) for k in key_list]
    dcol = resolve_column(landing, date_col)
    rows = landing if date_filter is None else landing.where(date_filter)
    per_key = rows.groupBy(F.col(f"`{dcol}`").alias("__date"), *[F.col(f"`{a}`").alias(f"__k{i}") for i, a in enumerate(lk)]).agg(
        F.count(F.lit(1)).alias("__n")
    )
    kcols = [f"__k{i}" for i in range(len(lk))]
    cur_counts = (
        current.where(~_any_null(ck))
        .groupBy(*[F.col(f"`{a}`").alias(f"__k{i}") for i, a in enumerate(ck)])
        .agg(F.count(F.lit(1)).alias("__m"))
    )
    current_rows = current.count()
    joined = per_key.join(cur_counts, kcols, "left")
    null_key = _any_null(kcols)
    agg = joined.groupBy("__date").agg(
        F.sum("__n").alias("delta_rows"),
        F.sum(F.coalesce(F.col("__m"), F.lit(0))).alias("replaced_rows"),
        F.count(F.when(F.col("__m").isNotNull(), 1)).alias("updated_keys"),
        F.count(F.when(F.col("__m").isNull() & ~null_key, 1)).alias("inserted_keys"),
        F.sum(F.when(null_key, F.col("__n")).otherwise(0)).alias("null_key_delta_rows"),
    )
    return agg.select(
        F.col("__date").alias(dcol),
        F.col("delta_rows").cast("bigint"),
        F.lit(current_rows).cast("bigint").alias("current_rows"),
        (F.lit(current_rows) - F.col("replaced_rows")).cast("bigint").alias("retained_rows"),
        F.col("replaced_rows").cast("bigint"),
        F.col("updated_keys").cast("bigint"),
        F.col("inserted_keys").cast("bigint"),
        F.col("null_key_delta_rows").cast("bigint"),
        (F.lit(current_rows) - F.col("replaced_rows") + F.col("delta_rows")).cast("bigint").alias("result_rows"),
    )


def landing_partition_inventory(
    landings: dict[str, DataFrame],
    key: str = "ID",
    date_col: str = DEFAULT_DATE_COL,
) -> DataFrame:
    """Rows per load-date value of each landing feed, with key counts and an ISO-date check.

    ``landings`` maps a table name to its rows. One output row per (table_name, date text):
    row_count, null_key_rows, distinct_keys (distinct non-NULL keys) and is_iso_date.
    """
    parts = []
    for name, df in landings.items():
        k, d = resolve_column(df, key), resolve_column(df, date_col)
        parts.append(df.select(F.lit(name).alias("table_name"), F.col(f"`{d}`").alias("TECHNICAL_DATE"), F.col(f"`{k}`").alias("__key")))
    if not parts:
        raise ValueError("no landing tables given")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy("table_name", "TECHNICAL_DATE")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("__key").isNull(), 1)).alias("null_key_rows"),
            F.countDistinct("__key").alias("distinct_keys"),
        )
        .withColumn("is_iso_date", is_iso_date("TECHNICAL_DATE"))
        .select(
            "table_name",
            F.col("TECHNICAL_DATE").alias(date_col),
            F.col("row_count").cast("bigint"),
            F.col("null_key_rows").cast("bigint"),
            F.col("distinct_keys").cast("bigint"),
            "is_iso_date",
        )
    )


def approx_changed_keys(
    landing: DataFrame,
    key: str = "ID",
    date_col: str = DEFAULT_DATE_COL,
    relative_sd: float = 0.01,
) -> DataFrame:
    """Per load-date value: exact row count and a HyperLogLog++ estimate of distinct non-NULL keys.

    The estimate needs a fixed-size sketch per date instead of a shuffle of every key, which makes it
    a cheap way to size merges. At the default relative standard deviation of 1% each sketch holds
    2^14 registers; small counts are answered by linear counting and are close to exact.
    """
    k, d = resolve_column(landing, key), resolve_column(landing, date_col)
    return landing.groupBy(F.col(f"`{d}`").alias(d)).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.approx_count_distinct(F.col(f"`{k}`"), relative_sd).cast("bigint").alias("approx_keys"),
    )


def key_profile(df: DataFrame, key: str = "ID") -> DataFrame:
    """One row: row_count, key_count (distinct non-NULL keys) and null_key_rows of a table."""
    k = resolve_column(df, key)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.countDistinct(F.col(f"`{k}`")).cast("bigint").alias("key_count"),
        F.count(F.when(F.col(f"`{k}`").isNull(), 1)).cast("bigint").alias("null_key_rows"),
    )


def key_collisions(
    landing: DataFrame,
    keys: str | Sequence[str] = DEFAULT_KEYS,
    date_col: str = DEFAULT_DATE_COL,
) -> DataFrame:
    """Per load date, non-NULL keys that occur in more than one landing row.

    Output: the date, the key columns, ``copies`` (rows with that key on that date) and
    ``distinct_images`` (different row images among them). Such a key replaces its snapshot rows
    with all of its copies, so several distinct images usually point at a feed problem.

    The distinct images are counted in two aggregations: rows are first reduced to one per
    (date, key, image), spread over all tasks by the image, then counted per (date, key) with
    partial aggregation, so a key that fills a large share of a date never lands whole in one task.
    """
    key_list = _keys(keys)
    lk = [resolve_column(landing, k) for k in key_list]
    dcol = resolve_column(landing, date_col)
    others = [c for c in landing.columns if c not in lk and c != dcol]
    image = F.struct(*[F.col(f"`{c}`") for c in others]).alias("__image")
    group = [F.col(f"`{dcol}`")] + [F.col(f"`{k}`") for k in lk]
    per_image = (
        landing.where(~_any_null(lk))
        .groupBy(*group, image)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return (
        per_image.groupBy(*group)
        .agg(F.sum("__n").cast("bigint").alias("copies"), F.count(F.lit(1)).cast("bigint").alias("distinct_images"))
        .where(F.col("copies") > 1)
    )
