"""Score documents for toxicity and point to the sentences that cause it.

Only whole documents have labels, so sentences are learnt as instances in bags: a document is toxic if at
least one of its sentences is. A logistic model scores each sentence from the words and word beginnings in it
that set toxic documents apart, and a noisy-or joins the sentences' chances to the document's. Beginnings
stand for a word's inflected forms, many of which no labelled text may hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.llm.labelled import labelled_sample

LABELLED_ROWS = 20_000
WORDS = 400
MIN_DOCUMENTS, MIN_EVIDENCE = 5, 5.0
STEMS = (4, 5, 6, 7, 8)  # lengths of word beginnings; a whole word ends in a space
_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


def stems(words: set[str]) -> set[str]:
    """Whole words and their beginnings."""
    return {w + " " for w in words} | {w[:n] for n in STEMS for w in words if len(w) >= n}


def telling_stems(sample: DataFrame) -> list[str]:
    """Stems found in more of the toxic documents than chance explains, the most telling first; copies count once."""
    sample = sample.distinct()
    whole = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    cut = [F.expr(f"transform(filter(whole, w -> length(w) >= {n}), w -> left(w, {n}))") for n in STEMS]
    words = F.explode(F.array_distinct(F.concat(F.transform("whole", lambda w: F.concat(w, F.lit(" "))), *cut))).alias("word")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return []
    counts = sample.select("label", whole.alias("whole")).select("label", words).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    share = F.col("all") / n
    evidence = (F.col("toxic") - share * toxic) / F.sqrt(share * (1 - share) * toxic * (n - toxic) / n + 1e-9)
    best = counts.where(F.col("toxic") >= MIN_DOCUMENTS).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
    return [r["word"] for r in best.orderBy(F.desc("evidence"), F.desc(F.length("word")), "word").limit(WORDS).collect()]


class SentenceModel:
    """Logistic sentence scores, trained through the noisy-or of each document."""

    def __init__(self, words: list[str]):
        self.place = {w: i for i, w in enumerate(words)}
        self.short = {w[:4].strip() for w in words}  # a quick first look
        self.weights, self.bias = np.full(len(words), 1.0), -5.0

    def sentences(self, text: str | None) -> tuple[int, list[tuple[int, list[int]]]]:
        """How many sentences have words, and the number and telling words of those that have any."""
        n, found, place = 0, [], self.place
        for i, sentence in enumerate(_SENTENCE_END.split((text or "").lower())):
            words = set(_WORD.findall(sentence))
            if words:
                n += 1
                if not self.short.isdisjoint([w[:4] for w in words]):
                    told = [place[s] for s in stems(words) if s in place]
                    if told:
                        found.append((i, told))
        return n, found

    def fit(self, bags: list[tuple[int, list[list[int]], int]], steps: int = 800, rate: float = 0.05, penalty: float = 1e-5) -> SentenceModel:
        """Adam on the likelihood of the documents' labels; a bag has its sentences, the telling ones' words, and its label."""
        if not bags or not self.place:
            return self
        y = np.array([b[2] for b in bags], float)
        plain = np.array([b[0] - len(b[1]) for b in bags], float)
        owner = np.repeat(np.arange(len(bags)), [len(b[1]) for b in bags])
        told = [s for b in bags for s in b[1]]
        sentence, word = np.repeat(np.arange(len(told)), [len(s) for s in told]), np.array([w for s in told for w in s], int)
        theta, m, v = np.append(self.weights, self.bias), 0.0, 0.0
        for step in range(1, steps + 1):
            odds = theta[-1] + np.bincount(sentence, theta[word], len(told))
            chance, base = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(-theta[-1]))
            # The chance that no sentence is toxic is exp(-none).
            none = plain * np.logaddexp(0, theta[-1]) + np.bincount(owner, np.logaddexp(0, odds), len(bags)) + 1e-9
            slope = ((1 - y) - y / np.expm1(none)) / len(bags)
            by_sentence = slope[owner] * chance
            g = np.append(np.bincount(word, by_sentence[sentence], len(self.weights)), by_sentence.sum() + (slope * plain).sum() * base) + penalty * np.append(theta[:-1], 0)
            m, v = m + 0.1 * (g - m), v + 0.001 * (g * g - v)
            theta = theta - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.weights, self.bias = theta[:-1], float(theta[-1])
        return self

    def judge(self, text: str | None) -> tuple[float, list[int]]:
        """A document's chance of being toxic, and the numbers of its sentences that are likelier toxic than not."""
        n, found = self.sentences(text)
        odds = [self.bias + sum(self.weights[w] for w in words) for _, words in found]
        none = (n - len(found)) * np.logaddexp(0, self.bias) + sum(np.logaddexp(0, x) for x in odds)
        return float(-np.expm1(-none)), [i for (i, _), x in zip(found, odds) if x > 0]


def with_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", verdict_column: str = "toxicity", labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with a struct of ``score`` (0 to 1) and ``sentences``, the places of the offending ones.

    Sentences end at full stops, question and exclamation marks and line breaks, and count from 0. The model
    learns from at most ``labelled_rows`` rows of ``labels`` (``doc_id``, ``label``). Null and empty texts
    score 0. A column named ``verdict_column`` is replaced; all others, and repeated rows, stay.
    """
    sample = labelled_sample(docs, labels, labelled_rows, id_column, text_column)
    model = SentenceModel(telling_stems(sample))

    @F.pandas_udf("n int, words array<array<int>>")
    def bags(texts: pd.Series) -> pd.DataFrame:
        rows = [model.sentences(t) for t in texts]
        return pd.DataFrame({"n": [n for n, _ in rows], "words": [[w for _, w in found] for _, found in rows]})

    rows = sample.select(bags("text").alias("b"), "label").select("b.n", "b.words", "label").collect()
    model.fit([(r["n"], r["words"], r["label"]) for r in rows])

    @F.pandas_udf("score double, sentences array<int>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.judge(t) for t in texts], columns=["score", "sentences"])

    return docs.withColumn(verdict_column, judged(F.col(text_column)))
