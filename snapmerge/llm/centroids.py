"""Cluster vectors around centroids with a vector approximation (VA) file.

Beside each vector the file keeps its cells: four bits a dimension that say between which two bounds the
component lies. Per centroid and pair of dimensions, a table gives the least and the greatest squared distance
for each of the 256 cell pairs; summed over a vector's cells they enclose its distance to that centroid. Where
one centroid's interval lies below all others, the vector belongs to it. Exact distances are computed from the
full vector only where intervals overlap.

All arithmetic is on integers, so results do not depend on how the rows are spread. Only sums per cluster are
shuffled, and only the centroids pass the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmerge.workspace import scratch_folder

#: Components, once scaled, whose squared distances surely fit 64 bits.
LARGEST = 1 << 26
CELLS = 16


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` (``floor(scale * x)`` of each component) of the usable rows.

    A vector is usable with exactly ``dimensions`` components, none null, NaN or infinite, and none beyond
    2^26 once scaled.
    """
    scaled = F.transform(F.col(vector_column), lambda x: x.cast("double") * scale)
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # NaN is greater than any number
    rows = vectors.select(F.col(id_column).alias("vec_id"), scaled.alias("vector")).where(F.size("vector") == dimensions).where(usable)
    return rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x).cast("int")))


def cell_bounds(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Per dimension the 17 bounds of its cells: the extremes of all rows, and quantiles of a normal curve between."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0), dimensions)
                parts = [x.min(0), x.max(0), x.sum(0), (x.astype(float) ** 2).sum(0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(dimensions)), *(pa.array(p) for p in parts), pa.array(np.full(dimensions, len(x)))], names=["d", "low", "high", "total", "squares", "n"]
                )

    parts = vectors.select("vector").mapInArrow(measured, "d bigint, low bigint, high bigint, total bigint, squares double, n bigint")
    of = parts.groupBy("d").agg(F.min("low"), F.max("high"), F.sum("total") / F.sum("n"), F.sum("squares") / F.sum("n")).orderBy("d").collect()
    low, high, mean, square = np.array([r[1:] for r in of], float).reshape(-1, 4).T
    spread = np.sqrt(np.maximum(square - mean**2, 0))
    inner = [mean + spread * NormalDist().inv_cdf(k / CELLS) for k in range(1, CELLS)]
    return np.column_stack([low, *(np.clip(np.floor(i), low, high) for i in inner), high]).astype(np.int64)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.int64)


def cells_of(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two cells a byte for each row of ``x``; an odd last dimension has a byte of its own."""
    cells = np.zeros((len(x), len(bounds) + len(bounds) % 2), np.uint8)
    for d, edges in enumerate(bounds):
        cells[:, d] = np.searchsorted(edges[1:-1], x[:, d], side="right")
    return cells[:, ::2] | cells[:, 1::2] << 4


class DistanceTables:
    """Nearest centroids from cells, with the full vectors at hand for what the cells leave open."""

    def __init__(self, centroids: np.ndarray, bounds: np.ndarray):
        self.centroids = centroids
        low, high = bounds[:, :-1], bounds[:, 1:]  # cells of all dimensions
        c = centroids[:, :, None]
        near = np.maximum(np.maximum(low - c, c - high), 0) ** 2
        far = np.maximum(abs(low - c), abs(high - c)) ** 2
        if len(bounds) % 2:
            near, far = (np.concatenate([t, np.zeros_like(t[:, :1])], 1) for t in (near, far))
        # [byte's place, byte, centroid]: the low half of a byte is the pair's first dimension
        self.near, self.far = ((t[:, 1::2, :, None] + t[:, ::2, None, :]).reshape(len(c), -1, CELLS**2).transpose(1, 2, 0).copy() for t in (near, far))

    def intervals(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance of each row to each centroid."""
        least, most = (np.zeros((len(cells), len(self.centroids)), np.int64) for _ in range(2))
        for place in range(cells.shape[1]):
            least += self.near[place][cells[:, place]]
            most += self.far[place][cells[:, place]]
        return least, most

    def nearest(self, cells: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, int]:
        """Each row's nearest centroid, the smaller number on ties, and how many rows needed their full vector."""
        least, most = self.intervals(cells)
        possible = least <= most.min(1, keepdims=True)
        cluster = possible.argmax(1)
        open_rows = np.flatnonzero(possible.sum(1) > 1)
        if len(open_rows):
            full = x[open_rows]
            exact = np.column_stack([((full - c) ** 2).sum(1) for c in self.centroids])
            cluster[open_rows] = exact.argmin(1)
        return cluster, len(open_rows)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each usable vector's cluster after ``rounds`` rounds of assigning vectors and moving centroids.

    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256; of repeated ids, the smaller
    vector comes first. A centroid moves to its vectors' mean, rounded down; one without vectors stays. Returns
    ``vec_id`` (as given, also if null or repeated), ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid``. Fewer vectors than ``clusters`` give fewer clusters, and none give no rows.
    See ``whole_vectors`` for the rows that are left out; other columns are not read.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale, id_column, vector_column)
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["vector"] for r in whole.orderBy(order, "vector").limit(clusters).collect()], np.int64)
    id_type = whole.schema["vec_id"].dataType.simpleString()
    fields = f"vec_id {id_type}, cluster int, distance bigint"
    if not len(centroids):
        return spark.createDataFrame([], f"{fields}, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    bounds = cell_bounds(whole, dimensions)

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = cells_of(_matrix(batch.column(1), dimensions), bounds)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in cells], pa.binary())], names=["vec_id", "vector", "cells"])

    folder = scratch_folder(spark, "vector cells")
    whole.mapInArrow(with_cells, f"vec_id {id_type}, vector array<int>, cells binary").write.parquet(folder)
    filed = spark.read.parquet(folder)
    for _ in range(rounds):
        centroids = _moved(filed, centroids, bounds)

    tables = DistanceTables(centroids, bounds)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, x = _assign(batch, tables)
            distance = ((x - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    placed = filed.select("cells", "vector", "vec_id").mapInArrow(assigned, fields)
    inertia = {r["cluster"]: r["total"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = F.array(*(F.lit(inertia.get(k, 0)).cast("bigint") for k in range(len(centroids))))
    centres = F.array(*(_bigints(c) for c in centroids))
    return placed.select("*", per_cluster[F.col("cluster")].alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), centres[F.col("cluster")].alias("centroid"))


def _bigints(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<bigint>")


def _assign(batch: pa.RecordBatch, tables: DistanceTables) -> tuple[np.ndarray, np.ndarray]:
    """Clusters and full vectors of a batch whose first columns are ``cells`` and ``vector``."""
    x = _matrix(batch.column(1), tables.centroids.shape[1])
    cells = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(len(x), -1)
    return tables.nearest(cells, x)[0], x


def _moved(filed: DataFrame, centroids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The centroids after one round over all vectors."""
    tables, dimensions = DistanceTables(centroids, bounds), centroids.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            if batch.num_rows:
                cluster, x = _assign(batch, tables)
                count += np.bincount(cluster, minlength=len(count))
                for k in np.unique(cluster):
                    total[k] += x[cluster == k].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count), pa.array(total.tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

    parts = filed.select("cells", "vector").mapInArrow(summed, "cluster bigint, n bigint, total array<bigint>")
    sums = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[d]) for d in range(dimensions))).alias("total"))
    moved = centroids.copy()
    for r in sums.where("n > 0").collect():
        moved[r["cluster"]] = np.array(r["total"], np.int64) // r["n"]
    return moved
