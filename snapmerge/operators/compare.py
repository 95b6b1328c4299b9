"""Multiset comparison of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def same_columns(a: DataFrame, b: DataFrame) -> bool:
    """Same column names, order and types (nullability ignored)."""
    return [(f.name, f.dataType.simpleString()) for f in a.schema] == [(f.name, f.dataType.simpleString()) for f in b.schema]


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows whose number of copies differs between ``a`` and ``b``, with the difference.

    Both sides are tagged +1 and -1, united and grouped by every column (NULLs group together).
    The aggregation is partial on the map side, so repeated rows are counted before the shuffle and
    one pass over both inputs decides equality, however skewed the rows are.
    """
    if not same_columns(a, b):
        raise ValueError("tables to compare must have the same columns")
    cols = [F.col(f"`{c}`") for c in a.columns]
    tagged = a.select(*cols, F.lit(1).alias("__w")).unionAll(b.select(*cols, F.lit(-1).alias("__w")))
    return tagged.groupBy(*cols).agg(F.sum("__w").alias("copies_diff")).where(F.col("copies_diff") != 0)


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two tables with the same columns hold in different numbers, with ``rows_before`` and ``rows_after``."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = before.select("*", one.alias("rows_before"), none.alias("rows_after")).union(after.select("*", none, one))
    columns = [F.col(f"`{c}`") for c in before.columns]
    counts = sides.groupBy(*columns).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
    return counts.where("rows_before <> rows_after")


def table_differences(before: DataFrame, after: DataFrame, key: str = "ID", buckets: int = 10_000) -> DataFrame:
    """``row_differences`` of two large tables that are mostly equal.

    Both are first reduced to one checksum per bucket of keys, which does not depend on the order of rows and counts
    repeated ones. Only rows of buckets whose checksums differ are then shuffled and compared. A difference is
    missed only if two independent 64-bit hash sums and the row count agree by chance.
    """
    if not same_columns(before, after):
        raise ValueError("tables to compare must have the same columns")
    bucket = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(buckets))
    columns = [F.col(f"`{c}`") for c in before.columns]
    parts = []
    for df, sign in ((before, 1), (after, -1)):
        hashes = [F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)]
        parts.append(df.select(bucket.alias("__bucket"), F.lit(sign).alias("n"), *(h.cast("decimal(20,0)") * sign for h in hashes)).toDF("__bucket", "n", "a", "b"))
    sums = parts[0].union(parts[1]).groupBy("__bucket").agg(*(F.sum(c).alias(c) for c in ("n", "a", "b")))
    differing = F.broadcast(sums.where("n <> 0 or a <> 0 or b <> 0").select("__bucket"))  # at most ``buckets`` rows
    kept = [df.withColumn("__bucket", bucket).join(differing, "__bucket", "left_semi").drop("__bucket") for df in (before, after)]
    return row_differences(*kept)


def equals_as_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame: ``rows_a`` (row count of ``a``) and ``equal`` (same columns and the same
    rows as a multiset), computed together in one aggregation job."""
    if not same_columns(a, b):
        return a.select(F.count(F.lit(1)).alias("rows_a"), F.lit(False).alias("equal")).groupBy().agg(
            F.sum("rows_a").cast("bigint").alias("rows_a"), F.first("equal").alias("equal")
        )
    cols = [F.col(f"`{c}`") for c in a.columns]
    tagged = a.select(*cols, F.lit(1).alias("__w")).unionAll(b.select(*cols, F.lit(-1).alias("__w")))
    per_row = tagged.groupBy(*cols).agg(
        F.sum("__w").alias("__diff"), F.sum(F.when(F.col("__w") == 1, 1).otherwise(0)).alias("__copies_a")
    )
    return per_row.agg(
        F.coalesce(F.sum("__copies_a"), F.lit(0)).cast("bigint").alias("rows_a"),
        (F.count(F.when(F.col("__diff") != 0, 1)) == 0).alias("equal"),
    )
