"""Quality rules for documents: counts over the words and lines, then a labelling of the lines.

A linear-chain conditional random field over a text's lines knows how lines of running prose and of
boilerplate look and how they follow one another; Viterbi decoding marks each line, and a document stays
if enough of its text is content. The field is trained on the marked lines of ``marked_lines.txt``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
BOILERPLATE, CONTENT = 0, 1
#: Phrases of notices, menus and forms, in lower case.
NOTICES = [
    "licensed under", "released under", "all rights reserved", "copyright", "©", "cookies", "privacy policy", "terms of service", "terms of use",
    "subscribe", "newsletter", "sign in", "sign up", "log in", "click here", "read more", "follow us", "back to top", "advertisement", "javascript",
]
#: One such phrase marks a line of up to this many words; in longer ones it takes more of them.
WORDS_PER_NOTICE = 25
FEATURES = ["bias", "short", "long", "ends", "symbols", "many_symbols", "capitals", "shouts", "repeats", "seen", "notice", "links"]


def line_features(line: str, seen: bool) -> list[bool]:
    """What ``FEATURES`` name, for a line with at least one word."""
    words = line.split()
    n = len(words) or 1
    marks = sum(map(line.count, SYMBOLS))
    lower = line.lower()
    return [
        True,
        n < 4,
        n >= 12,
        line.rstrip()[-1:] in ".?!:;\"'”»…",
        marks > 0.1 * n,
        marks > 0.5 * n,
        line.isupper(),
        line.count("!") > 0.3 * n,
        n >= 6 and len(set(words)) < 0.4 * n,
        seen,
        n <= WORDS_PER_NOTICE * sum(x in lower for x in NOTICES),
        "http" in line or "www." in line,
    ]


class LineField:
    """Linear-chain conditional random field with two labels over binary line features."""

    def __init__(self):
        self.weights = np.zeros((2, len(FEATURES)))
        self.moves = np.zeros((2, 2))

    def fit(self, texts: list[tuple[np.ndarray, np.ndarray]], steps: int = 400, rate: float = 1.0, penalty: float = 0.003) -> LineField:
        """Gradient ascent on the mean log-likelihood of (features, labels) sequences."""
        n = sum(len(y) for _, y in texts)
        for _ in range(steps):
            up_w, up_m = -penalty * self.weights, -penalty * self.moves
            for x, y in texts:
                single, pair = self._marginals(x @ self.weights.T)
                np.add.at(single, (np.arange(len(y)), y), -1)
                up_w = up_w - single.T @ x / n
                np.add.at(pair, (y[:-1], y[1:]), -1)
                up_m = up_m - pair / n
            self.weights += rate * up_w
            self.moves += rate * up_m
        return self

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: label probabilities of each line, and expected counts of label pairs."""
        n = len(scores)
        ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.moves, axis=0)
        for i in range(n - 2, -1, -1):
            back[i] = np.logaddexp.reduce(self.moves + scores[i + 1] + back[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        pairs = ahead[:-1, :, None] + self.moves + (scores[1:] + back[1:])[:, None, :] - total
        return np.exp(ahead + back - total), np.exp(pairs).sum(axis=0)

    def label(self, features: np.ndarray) -> list[int]:
        """Viterbi decoding: the likeliest labels of a text's lines."""
        (bb, bc), (cb, cc) = self.moves.tolist()
        came, b, c = [], 0.0, 0.0
        for sb, sc in (features @ self.weights.T).tolist():
            from_b, from_c = (b + bb >= c + cb), (b + bc > c + cc)
            came.append((from_b, from_c))
            b, c = sb + (b + bb if from_b else c + cb), sc + (b + bc if from_c else c + cc)
        labels, now = [], BOILERPLATE if b > c else CONTENT
        for from_b, from_c in reversed(came):
            labels.append(now)
            now = BOILERPLATE if (from_b if now == BOILERPLATE else from_c) else CONTENT
        return labels[::-1]


def _lines(text: str) -> tuple[list[str], list[bool]]:
    """A text's lines that hold a word, and whether each equals an earlier one."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    seen: set[str] = set()
    again = []
    for x in lines:
        again.append(x in seen)
        seen.add(x)
    return lines, again


@lru_cache(maxsize=1)
def trained_field() -> LineField:
    """The field fitted to ``marked_lines.txt``: texts split by blank lines, each line after ``+`` (content) or ``-``."""
    texts = []
    for block in Path(__file__).with_name("marked_lines.txt").read_text(encoding="utf-8").strip().split("\n\n"):
        marks, lines = zip(*((x[0], x[2:]) for x in block.split("\n")))
        _, again = _lines("\n".join(lines))
        texts.append((np.array([line_features(x, a) for x, a in zip(lines, again)], float), np.array([m == "+" for m in marks], int)))
    return LineField().fit(texts)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three words that the text has twice or more."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    if len(number) == len(words):
        return 0
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    found = times[run] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(found)] |= found
    return int(covered.sum())


def judge(text: str | None, field: LineField) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, content_share, kept)."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines, again = _lines(text)
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    share = 0.0
    if lines:
        labels = field.label(np.array([line_features(x, a) for x, a in zip(lines, again)], float))
        share = sum(len(x) for x, label in zip(lines, labels) if label == CONTENT) / sum(map(len, lines))
    chars = len(text) - sum(map(text.count, SPACES))
    return len(words), chars, sum(map(text.count, SYMBOLS)), sum(again), repeated, failed, share, not failed and share >= MIN_CONTENT_SHARE


def with_quality_rules(docs: DataFrame, text_column: str = "text", verdict_column: str = "rules") -> DataFrame:
    """``docs`` with a struct of the counts, ``base_failed``, ``content_share`` and ``kept``.

    Words are runs of characters other than ASCII white space. Texts with under 50 words, or with over half
    of their words in repeated runs of three, fail; null and empty texts so do too. Other columns and
    repeated rows stay as they are; a column with the verdict's name is replaced.
    """
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"]
    weights = trained_field()

    @F.pandas_udf("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, content_share double, kept boolean")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([judge(t, weights) for t in batch], columns=fields)

    return docs.withColumn(verdict_column, judged(F.col(text_column)))


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with their columns unchanged."""
    verdict = "_rules_" + "_".join(docs.columns)[:40]
    return with_quality_rules(docs, text_column, verdict).where(F.col(verdict)["kept"]).drop(verdict)
