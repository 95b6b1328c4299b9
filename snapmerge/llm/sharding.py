"""Spread records over shards of nearly equal size by sampled splitters.

Records are ordered by a key. A sample that favours large records gives the quantiles of size along that
order, which cut it into ranges; ranges that turn out overfull are cut again. Within the ranges, running
sums place every record exactly, so shard sizes differ by about one record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmerge.workspace import scratch_folder

SAMPLES_PER_RANGE = 60
ROWS_PER_RANGE = 2_000_000
LOW_BITS = (1 << 24) - 1


def _splitters(rows: DataFrame, total: int, ranges: int, salt: int) -> np.ndarray:
    """Keys that cut ``rows`` into ``ranges`` of nearly equal size, from a sample weighted by size.

    The sample has about ``SAMPLES_PER_RANGE`` keys for each range, whatever the input's size.
    """
    expected = F.col("_size") * (SAMPLES_PER_RANGE * ranges / total)
    chance = F.pmod(F.xxhash64("_row", F.lit(salt)), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance < expected).select("_key", F.greatest(expected, F.lit(1.0)).alias("weight")).orderBy("_key").toPandas()
    if sample.empty:
        return np.zeros(0, np.int64)
    reached = sample["weight"].cumsum().to_numpy()
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    return sample["_key"].to_numpy(np.int64)[cuts]


def assign_shards(records: DataFrame, shards: int, size_column: str, group_column: str) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, without gaps from 0).

    Sizes of shards are nearly equal. Records with equal ``group_column`` values are neighbours, and share a
    shard unless they meet its end, so one group may fill many shards. Null sizes count as 0. Repeated rows
    are placed one by one; columns named ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    spark, folder = records.sparkSession, scratch_folder(records.sparkSession, "shards")
    kept = records.drop("shard", "slot")
    group = F.xxhash64(group_column).bitwiseAND(F.lit(~LOW_BITS))
    keyed = kept.withColumns({"_row": F.monotonically_increasing_id(), "_size": F.coalesce(F.col(size_column).cast("bigint"), F.lit(0))})
    keyed.withColumn("_key", group.bitwiseOR(F.xxhash64("_row").bitwiseAND(F.lit(LOW_BITS)))).write.parquet(f"{folder}/keyed")
    rows = spark.read.parquet(f"{folder}/keyed")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("_size"), F.lit(0))).first()
    total = max(total, 1)
    ranges = max(4 * shards, count // ROWS_PER_RANGE)
    cuts = np.unique(_splitters(rows, total, ranges, 0))

    def in_range(cuts: np.ndarray) -> DataFrame:
        @F.pandas_udf("int")
        def found(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(cuts, keys.to_numpy(np.int64), side="right").astype("int32"))

        return rows.withColumn("_range", found("_key"))

    def measured(cuts: np.ndarray) -> pd.DataFrame:
        return in_range(cuts).groupBy("_range").agg(F.sum("_size").alias("size"), F.max("_size").alias("largest"), F.count("*").alias("n")).toPandas()

    sizes = measured(cuts)
    for salt in range(1, 9):
        # No cut divides a record, so the largest one does not count.
        full = sizes[(sizes["size"] - sizes["largest"] > 3 * total / ranges) & (sizes["n"] > 1000)]
        if full.empty:
            break
        inside = in_range(cuts).where(F.col("_range").isin([int(x) for x in full["_range"]]))
        finer = _splitters(inside, int(full["size"].sum()), 3 * int(np.ceil(full["size"].sum() * ranges / total)), salt)
        cuts = np.unique(np.concatenate([cuts, finer]))
        sizes = measured(cuts)

    sizes = sizes.sort_values("_range")
    offsets = pd.DataFrame({"_range": sizes["_range"], "_bytes": sizes["size"].cumsum() - sizes["size"], "_rows": sizes["n"].cumsum() - sizes["n"]})
    offsets = spark.createDataFrame(offsets, "_range int, _bytes bigint, _rows bigint")
    order = Window.partitionBy("_range").orderBy("_key", "_row")
    placed = in_range(cuts).withColumns({"_until": F.sum("_size").over(order), "_rank": F.row_number().over(order)}).join(F.broadcast(offsets), "_range")
    middle = F.col("_bytes") + F.col("_until") - F.col("_size") / 2
    shard = F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")
    placed.select(*(F.col(c) for c in kept.columns), shard.alias("shard"), (F.col("_rows") + F.col("_rank") - 1).alias("_rank")).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    counts = dict(placed.groupBy("shard").count().collect())
    firsts = np.cumsum([0, *(counts.get(s, 0) for s in range(shards - 1))]).tolist()
    slot = F.col("_rank") - F.element_at(F.array(*(F.lit(x).cast("bigint") for x in firsts)), F.col("shard") + 1)
    return placed.withColumn("slot", slot).drop("_rank")
