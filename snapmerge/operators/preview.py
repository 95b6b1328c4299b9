"""Repeatable previews of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order, as a DataFrame.

    Rows are ordered by ``order_by`` and then by every remaining column, each ascending with NULLs
    last; strings compare by code point. ``orderBy`` followed by ``limit`` plans as a top-k
    (``TakeOrderedAndProject``): each task keeps only its best ``n`` rows, so nothing is fully sorted.
    """
    first = list(order_by or [])
    rest = [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in first + rest]).limit(n)


def show_preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """Print the preview untruncated and return it."""
    rows = preview(df, n, order_by)
    rows.show(n, truncate=False)
    return rows
