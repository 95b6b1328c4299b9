"""Token counts of documents without their ids.

Within each task, a text's words are counted, every distinct word is split into pieces once, and the two
are joined and summed. Only the texts' own rows pass through; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.llm.tokens import load_tokenizer


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_column: str = "text", count_column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; a null or empty text has none.

    A column that already has the name ``count_column`` is replaced; all others, and repeated rows, stay.
    """

    @F.pandas_udf("bigint")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in texts:
            yield pd.Series([tokenizer.count(t) if t else 0 for t in batch], dtype="int64")

    return docs.withColumn(count_column, counted(F.col(text_column)))
