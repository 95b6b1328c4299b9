"""Score documents for quality with word vectors from the corpus and a small neural network.

Random indexing gives each word a fixed sparse random vector; a word's own vector is the sum of its
neighbours' over all documents. A document is the mean and spread of its words' vectors. A two-layer network
learns from labelled documents, and a temperature fitted on held-back ones calibrates its probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.llm.labelled import labelled_sample

WORD_ROWS, SIZE = 8192, 32
REPEATED, CAPITALS, FIRST_WORD = 0, 1, 2  # rows for a word that follows itself, and for words in capitals
LABELLED_ROWS = 20_000
TOKENS_AT_ONCE = 500_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")


class _WordRows(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        shouted = len(word) > 1 and word.isupper()
        self[word] = row = CAPITALS if shouted else FIRST_WORD + xxhash.xxh32_intdigest(word.lower()) % (WORD_ROWS - FIRST_WORD)
        return row


def _word_rows(text: str | None, known: _WordRows) -> np.ndarray:
    tokens = _TOKEN.findall(text or "")
    rows = np.fromiter(map(known.__getitem__, tokens), np.uint16, len(tokens))
    again = rows[1:] == rows[:-1]
    rows[1:][again & (rows[1:] != CAPITALS)] = REPEATED
    return rows


def word_vectors(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Unit vectors of all words, hashed to ``WORD_ROWS`` rows, from the neighbours of every word in ``docs``."""
    rng = np.random.default_rng(11)
    signs = rng.choice(np.array([-1, 0, 0, 0, 0, 0, 0, 1], np.int8), (WORD_ROWS, SIZE))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums, held, n = _WordRows(), np.zeros((WORD_ROWS, SIZE), np.int64), [], 0

        def add() -> None:
            rows = np.concatenate(held)
            near = np.zeros((len(rows), SIZE), np.int8)
            for gap in (1, 2):
                near[gap:] += signs[rows[:-gap]]
                near[:-gap] += signs[rows[gap:]]
            order = np.argsort(rows, kind="stable")
            found, starts = np.unique(rows[order], return_index=True)
            sums[found] += np.add.reduceat(near[order], starts, axis=0, dtype=np.int64)

        for batch in batches:
            for text in batch.column(0):
                rows = _word_rows(text.as_py(), known)
                for at in range(0, len(rows), TOKENS_AT_ONCE):
                    held.append(rows[at : at + TOKENS_AT_ONCE])
                    n += len(held[-1])
                    if n >= TOKENS_AT_ONCE:
                        add()
                        held, n = [], 0
        if n > 2:
            add()
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["word", "near"])

    sums = docs.select(text_column).mapInArrow(neighbours, "word bigint, near array<bigint>")
    found = sums.groupBy("word").agg(*(F.sum(F.col("near")[j]).alias(f"v{j}") for j in range(SIZE))).toPandas().to_numpy(np.float64)
    vectors = np.zeros((WORD_ROWS, SIZE), np.float32)
    if len(found):
        vectors[found[:, 0].astype(int)] = found[:, 1:] / np.maximum(np.linalg.norm(found[:, 1:], axis=1, keepdims=True), 1e-9)
    return vectors


def pooled(text: str | None, vectors: np.ndarray, known: _WordRows) -> np.ndarray:
    """Mean and standard deviation of a text's word vectors; zeros without words."""
    rows, total, squares = _word_rows(text, known), np.zeros(SIZE), np.zeros(SIZE)
    for at in range(0, len(rows), TOKENS_AT_ONCE):
        part = vectors[rows[at : at + TOKENS_AT_ONCE]]
        total += part.sum(axis=0)
        squares += np.einsum("ij,ij->j", part, part)
    mean = total / max(len(rows), 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(len(rows), 1) - mean**2, 0))])


class Network:
    """Two-layer network with one output, and a temperature for its log odds."""

    def __init__(self, hidden: int = 32, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.layers = [rng.normal(0, 0.2, (2 * SIZE, hidden)), np.zeros(hidden), rng.normal(0, 0.2, hidden), np.zeros(1)]
        self.center, self.scale, self.temperature = np.zeros(2 * SIZE), np.ones(2 * SIZE), 1.0

    def _odds(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(x @ self.layers[0] + self.layers[1])
        return inner, inner @ self.layers[2] + self.layers[3]

    def score(self, x: np.ndarray) -> np.ndarray:
        odds = self._odds((x - self.center) / self.scale)[1] / self.temperature
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 40, rate: float = 0.003) -> Network:
        """Adam on nine tenths of the rows; the temperature is the one that suits the last tenth best."""
        if not len(y):
            return self
        rng = np.random.default_rng(5)
        order = rng.permutation(len(y))
        x, y = x[order], y[order].astype(float)
        self.center, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x = (x - self.center) / self.scale
        held = len(y) // 10
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.layers]
        step = 0
        for _ in range(epochs):
            for batch in np.array_split(held + rng.permutation(len(y) - held), max(1, (len(y) - held) // 128)):
                inner, odds = self._odds(x[batch])
                off = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y[batch]) / len(batch)
                back = np.outer(off, self.layers[2]) * (1 - inner**2)
                step += 1
                for w, (m, v), g in zip(self.layers, moments, (x[batch].T @ back, back.sum(axis=0), inner.T @ off, off.sum(keepdims=True))):
                    g = g + 1e-4 * w
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        if held:
            odds = self._odds(x[:held])[1]
            losses = {t: np.logaddexp(0, np.where(y[:held] > 0, -odds, odds) / t).mean() for t in np.geomspace(0.5, 8, 40)}
            self.temperature = float(min(losses, key=losses.get))
        return self


def with_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", score_column: str = "score", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with the chance (0 to 1) that a text is a good one, as ``labels`` (``doc_id``, ``label``) has it.

    The network learns from at most ``labelled_rows`` labelled documents; the word vectors come from all
    texts. Null and empty texts get the score of a text without words. A column named ``score_column`` is
    replaced; all others, and repeated rows, stay. Without any label every score is near one half.
    """
    vectors = word_vectors(docs, text_column)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        known = _WordRows()
        return pd.Series([pooled(t, vectors, known) for t in texts])

    sample = labelled_sample(docs, labels, labelled_rows, id_column, text_column).select(features("text").alias("x"), "label").toPandas()
    network = Network().fit(np.array(sample["x"].tolist()).reshape(-1, 2 * SIZE), sample["label"].to_numpy())

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _WordRows()
        for texts in batches:
            x = np.array([pooled(t, vectors, known) for t in texts]).reshape(-1, 2 * SIZE)
            yield pd.Series(network.score(x))

    return docs.withColumn(score_column, scored(F.col(text_column)))
