"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

The 64 bits are grouped into partitions of correlated bits, and each partition gets its own threshold, so
that two fingerprints within the distance must agree up to the threshold in at least one partition (the
generalised pigeonhole principle). Dynamic programming picks the thresholds with the least estimated work.
Each fingerprint is then sent to the buckets it can share with a neighbour, and every bucket is verified on
all 64 bits. Buckets yield one link per member, not all pairs, and large ones are split over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.llm.components import connected_components
from snapmerge.workspace import scratch_folder

BITS = 64
BUCKET_ROWS = 20_000
ROW_COST, PAIR_COST = 1.0, 0.005  # of sending a row to a bucket, and of comparing two there


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash over shingles of words (runs without ASCII white space, A-Z lowered); 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 50_000):
        part = slice(at, at + 50_000)
        hashes = [xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts[part].tolist(), ends[part].tolist())]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of two bits set, for each pair of bits."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            octets = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False), "<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_pydict({"bit": list(range(BITS)), "n": [n] * BITS, "both": together.tolist()})

    sums = prints.select("print").mapInArrow(summed, "bit bigint, n bigint, both array<double>")
    rows = sums.groupBy("bit").agg(F.sum("n"), *(F.sum(F.col("both")[j]) for j in range(BITS))).orderBy("bit").collect()
    return (int(rows[0][1]), np.array([r[2:] for r in rows], float)) if rows else (0, np.zeros((BITS, BITS)))


def _correlated_groups(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    share = both.diagonal() / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(both / n - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [left.pop(int(np.argmax([alike[b, left].sum() for b in left])))]
        while len(group) < (BITS + k) // parts:
            group.append(left.pop(int(np.argmax(alike[np.ix_(left, group)].sum(axis=1)))))
        groups.append(group)
    return groups


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[int]:
    """Bit masks; any two fingerprints within ``distance`` agree on at least one of them.

    A partition with threshold t has one mask for every way to leave out t of its bits. Thresholds sum to
    ``distance`` - partitions + 1, where -1 leaves a partition out.
    """
    n = max(n, 1)
    share = both.diagonal() / n
    best: tuple = (np.inf, [], [])
    for parts in range(1, distance + 2):
        groups = _correlated_groups(both, n, parts)
        costs = []
        for group in groups:
            near = np.array([1.0])  # chance that two fingerprints differ in 0, 1, 2, ... bits of the group
            for b in group:
                differ = 2 * share[b] * (1 - share[b])
                near = np.append(near * (1 - differ), 0) + np.append(0, near * differ)
            costs.append([0.0] + [ROW_COST * n * comb(len(group), t) + PAIR_COST * n * n / 2 * near[: t + 1].sum() for t in range(min(distance, len(group)) + 1)])
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of (threshold + 1)
        for cost in costs:
            plans = {
                total: min((plans[total - t][0] + cost[t], [*plans[total - t][1], t - 1]) for t in range(len(cost)) if total - t in plans)
                for total in range(distance + 2)
                if any(total - t in plans for t in range(len(cost)))
            }
        if distance + 1 in plans and plans[distance + 1][0] < best[0]:
            best = (*plans[distance + 1], groups)
    return [sum(1 << b for b in group) - sum(1 << b for b in out) for t, group in zip(*best[1:]) if t >= 0 for out in combinations(group, t)]


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers it would count the bits of the magnitude


def _linked(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Each value with the first one of its component; every value leaves the search once it is reached."""
    rest = values
    while len(rest):
        root, rest, reached = int(rest[0]), rest[1:], [rest[0]]
        while reached and len(rest):
            near = _distance(rest, reached.pop()) <= distance
            if near.any():
                found = rest[near]
                reached.extend(found)
                rest = rest[~near]
                yield from ((int(x), root) for x in found)


def _links(prints: DataFrame, masks: list[int], distance: int, bucket_rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``distance``."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    probes = prints.select("print", F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m).cast("bigint")) for m in signed))).alias("probe", "key"))
    large = probes.groupBy("probe", "key").count().where(F.col("count") > bucket_rows)
    large = large.select("probe", "key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("slices"))
    # A large bucket is cut into slices, and each pair of slices is compared in its own task.
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("print"), slices)
    dealt = probes.join(large, ["probe", "key"], "left").select(
        "print", "probe", "key", F.explode(F.transform(F.sequence(F.lit(0), slices - 1), lambda x: F.least(x, own) * slices + F.greatest(x, own))).alias("pair")
    )

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)

        def compare(rows: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(axis=1)) + 1
            starts, ends = np.append(0, edges), np.append(edges, len(rows))
            bucket = np.repeat(np.arange(len(starts)), ends - starts)
            size = (ends - starts)[bucket]
            found: list[tuple[int, int]] = []
            small = np.flatnonzero((size > 1) & (size <= 32))
            values, bucket = rows[small, 0], bucket[small]
            for shift in range(1, 32):
                near = (bucket[shift:] == bucket[:-shift]) & (_distance(values[shift:], values[:-shift]) <= distance)
                found.extend(zip(values[shift:][near].tolist(), values[:-shift][near].tolist()))
            for s, e in zip(starts, ends):
                if e - s > 32:
                    found.extend(_linked(rows[s:e, 0], distance))
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])])
            last = np.flatnonzero((held[:, 1:] != held[-1, 1:]).any(axis=1))
            if len(last):
                yield compare(held[: last[-1] + 1])
                held = held[last[-1] + 1 :]
        if len(held):
            yield compare(held)

    together = dealt.repartition("probe", "key", "pair").sortWithinPartitions("probe", "key", "pair")
    return together.select("print", "probe", "key", "pair").mapInArrow(verified, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle: int, distance: int, id_column: str, text_column: str, bucket_rows: int) -> DataFrame:
    """``id``, ``text_hash``, ``print``, ``component`` (a fingerprint) and ``component_id`` of each row."""

    @F.pandas_udf("bigint")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8"))

    spark = docs.sparkSession
    folder = scratch_folder(spark, "fingerprints")
    text = F.col(text_column)
    docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), printed(text).alias("print")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    prints = rows.groupBy("print").agg(F.min("id").alias("first"))
    n, both = _bit_statistics(prints)
    links = _links(prints, plan_probes(n, both, distance), distance, bucket_rows)
    roots = connected_components(links).select(F.col("node").alias("print"), "root")
    classes = prints.join(roots, "print", "left").select("print", "first", F.coalesce("root", "print").alias("component"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(classes.drop("first").join(least, "component"), "print")


def simhash_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text", bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs``.

    Fingerprints are linked at ``distance`` or fewer differing bits; ``component_id`` is the smallest id
    that links lead to. Null and empty texts have fingerprint zero, which links like any other. Repeated
    rows each get their result; null ids are never a ``component_id`` unless a group has no other.
    """
    rows = _grouped(docs, shingle, distance, id_column, text_column, bucket_rows)
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest id.

    Columns stay as they are. Of rows that share that id, the one with the smaller text hash stays, and of
    fully repeated ones a single copy.
    """
    rows = _grouped(docs, shingle, distance, id_column, text_column, BUCKET_ROWS)
    copies = rows.groupBy("component", "id", "text_hash").count()
    kept = copies.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "count")).alias("kept")).select("kept.*")
    match = F.col(f"docs.{id_column}").eqNullSafe(F.col("kept.id")) & (F.xxhash64(f"docs.{text_column}") == F.col("kept.text_hash"))
    single = docs.alias("docs").join(kept.where("count = 1").alias("kept"), match, "left_semi")
    repeated = docs.alias("docs").join(kept.where("count > 1").alias("kept"), match, "left_semi")
    return single.unionByName(repeated.dropDuplicates([id_column, text_column]))
