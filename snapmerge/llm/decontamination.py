"""Find documents that hold passages of a benchmark, also with some words replaced.

Every run of ten words is hashed under fixed masks that ignore some of its positions (spaced seeds), so a
replaced word spoils only the hashes that look at it. Documents keep the runs that a bitmap of the
benchmark's hashes lets through; these are joined with the benchmark's own, and each hit is verified by
comparing the words around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.workspace import scratch_folder

#: 1: the word counts; 0: any word may stand there. For any two places, one of the masks ignores both, so that a
#: run of ten words with up to two replaced is always hit.
MASKS = ["0011101100", "0100110101", "0111011000", "1001000111", "1010001011", "1100110010"]
SPAN = len(MASKS[0])
MARGIN = 60
MIN_WORDS = 12
MIN_SHARE = 0.8
MAX_FILTER_BITS = 1 << 27
_WORD = re.compile(r"\w+")
_FACTORS = np.random.default_rng(7).integers(1 << 62, 1 << 63, SPAN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _hashed_words(text: str | None, known: _WordHashes) -> np.ndarray:
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _window_hashes(words: np.ndarray) -> np.ndarray:
    """One row for each mask, one column for each run of ``SPAN`` words."""
    n = max(0, len(words) - SPAN + 1)
    scaled = [words[j : j + n] * _FACTORS[j] for j in range(SPAN)]
    out = np.zeros((len(MASKS), n), np.uint64)
    for row, (k, mask) in zip(out, enumerate(MASKS)):
        row += np.uint64(k)
        for j in range(SPAN):
            if mask[j] == "1":
                row += scaled[j]
        row ^= row >> np.uint64(32)
        row *= np.uint64(0x9E3779B97F4A7C15)
        row ^= row >> np.uint64(29)
    return out


def _benchmark_windows(items: DataFrame) -> DataFrame:
    """``item``, ``words`` (hashes) and ``windows`` (hash and place) of each benchmark item."""

    @F.pandas_udf("words array<bigint>, windows array<struct<hash:bigint,at:int>>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        known, rows = _WordHashes(), []
        for text in texts:
            words = _hashed_words(text, known)
            rows.append((words.view("i8"), [{"hash": int(h), "at": i} for row in _window_hashes(words).view("i8") for i, h in enumerate(row)]))
        return pd.DataFrame(rows, columns=["words", "windows"])

    return items.select("item_id", hashed("text").alias("h")).select("item_id", "h.words", "h.windows")


def _filter_bitmap(hashes: DataFrame) -> np.ndarray:
    """Two bits for each hash, in a bitmap of at most ``MAX_FILTER_BITS``; when full, it only lets more through."""
    bits = min(MAX_FILTER_BITS, 1 << max(16, (512 * hashes.count()).bit_length()))
    spots = hashes.select(F.explode(F.array(F.col("hash").bitwiseAND(bits - 1), F.shiftrightunsigned("hash", 32).bitwiseAND(bits - 1))).alias("spot"))
    cells = spots.groupBy(F.shiftright("spot", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(spot & 63 as int)))").alias("bits"))
    found = cells.toPandas()
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[found["cell"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def _passes(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    last = np.uint64(64 * len(bitmap) - 1)

    def is_set(spot: np.ndarray) -> np.ndarray:
        return (bitmap[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) == 1

    found = is_set(hashes & last)
    found[found] = is_set((hashes[found] >> np.uint64(32)) & last)
    return found


def _overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Start, length and equal words of the longest run with enough equal words when ``item`` lies ``shift`` words into ``words``.

    At least ``MIN_SHARE`` of its words are equal, its first and last among them.
    """
    first, last = max(0, shift), min(len(words), shift + len(item))
    same = words[first:last] == item[first - shift : last - shift]
    gain = np.append(0.0, np.cumsum(np.where(same, 1 - MIN_SHARE, -MIN_SHARE))).round(6)
    # A run is good if the gain at its end is no lower than at its start; ``ahead`` is the highest from each place on.
    ahead = np.maximum.accumulate(gain[::-1])[::-1]
    ends = np.searchsorted(-ahead, -gain, side="right") - 1
    start = int(np.argmax(ends - np.arange(len(ends))))
    equal = start + np.flatnonzero(same[start : ends[start]])
    if not len(equal):
        return first, 0, 0
    return first + int(equal[0]), int(equal[-1] - equal[0]) + 1, len(equal)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents that hold a passage of ``benchmark`` (``item_id``, ``text``).

    One row for each document row and item: ``doc_id``, ``item_id``, ``text_hash`` (xxhash64 of the text),
    ``first_word`` and ``n_words`` of the longest overlap, and ``n_equal`` words in it. Words are compared
    without case and punctuation. An overlap has at least 12 equal words, or four fifths of a shorter item's,
    and at least four fifths of its words are equal. Items of under ten words are too short to tell and are
    passed over, as are null and empty texts on either side. Repeated rows each count.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "benchmark-hits")
    _benchmark_windows(benchmark).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    windows = items.select("item_id", F.explode("windows").alias("w")).select("item_id", "w.hash", F.col("w.at").alias("item_at"))
    bitmap = spark.sparkContext.broadcast(_filter_bitmap(windows.select("hash").distinct()))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, number = _WordHashes(), TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column(2)):
                row = number
                words = _hashed_words(text.as_py(), known)
                hashes = _window_hashes(words)
                found = _passes(hashes, bitmap.value)
                places = np.flatnonzero(found.any(axis=0))
                for group in np.split(places, np.flatnonzero(np.diff(places) > 2 * MARGIN) + 1) if len(places) else []:
                    start = max(0, int(group[0]) - MARGIN)
                    near = [{"hash": int(h), "at": int(p) - start} for p in group for h in hashes[found[:, p], p].view("i8")]
                    rows.append((i, row, number, start, words[start : group[-1] + SPAN + MARGIN].view("i8"), near))
                    number += 1
            if rows:
                of, row, region, start, words, near = zip(*rows)
                near_type = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())]))
                kept = batch.take(pa.array(of, pa.int64()))
                columns = [kept.column(0), kept.column(1), pa.array(row), pa.array(region), pa.array(start, pa.int64()), pa.array(words, pa.list_(pa.int64())), pa.array(near, near_type)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "row", "region", "start", "words", "near"])

    key = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(hits, f"doc_id {key}, text_hash bigint, row bigint, region bigint, start bigint, words array<bigint>, near array<struct<hash:bigint,at:int>>")
    found.write.parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")

    @F.pandas_udf("start bigint, n bigint, n_equal bigint, found boolean")
    def verified(words: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        rows = []
        for w, i, s in zip(words, item, shift):
            start, n, equal = _overlap(w, i, int(s))
            rows.append((start, n, equal, equal >= min(MIN_WORDS, MIN_SHARE * len(i))))
        return pd.DataFrame(rows, columns=["start", "n", "n_equal", "found"])

    near = regions.select("region", F.explode("near").alias("w")).select("region", "w.hash", "w.at").join(windows, "hash")
    pairs = near.select("region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    checked = pairs.join(regions.drop("near"), "region").join(items.select("item_id", F.col("words").alias("item")), "item_id")
    checked = checked.withColumn("v", verified("words", "item", "shift")).where("v.found")
    best = F.max(F.struct("v.n_equal", "v.n", (F.col("start") + F.col("v.start")).alias("first_word"))).alias("best")
    # ``row`` is the first region of a document row, whose other regions may hold the same item again.
    longest = checked.groupBy("row", "doc_id", "text_hash", "item_id").agg(best)
    return longest.select("doc_id", "item_id", "text_hash", "best.first_word", F.col("best.n").alias("n_words"), "best.n_equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of ``benchmark``, with their columns unchanged."""
    spark = docs.sparkSession
    folder = scratch_folder(spark, "contaminated-texts")
    benchmark_overlaps(docs, benchmark, id_column, text_column).select("text_hash").distinct().write.parquet(folder)
    found = spark.read.parquet(folder)  # as a file its size is known, so that Spark can choose the join
    return docs.alias("docs").join(found.alias("found"), F.xxhash64(f"docs.{text_column}") == F.col("found.text_hash"), "left_anti")
