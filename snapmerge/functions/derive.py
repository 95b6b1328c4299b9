"""Derived columns from an ordered list of named SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Field = tuple[str, str]


def normalize_fields(fields: Iterable[Field] | Sequence[Mapping[str, str]] | None) -> list[Field]:
    """Accept ``(name, expression)`` pairs or ``{"name": ..., "expression": ...}`` mappings."""
    out: list[Field] = []
    for f in fields or ():
        if isinstance(f, Mapping):
            name, expr = f.get("name"), f.get("expression", f.get("expr"))
        else:
            name, expr = f
        if not name or not expr:
            raise ValueError(f"a derived field needs a name and an expression, got {f!r}")
        out.append((str(name), str(expr)))
    return out


def derive_columns(df: DataFrame, fields: Iterable[Field] | Sequence[Mapping[str, str]] | None) -> DataFrame:
    """Apply the fields in order, each as ``withColumn(name, expr(sql))``.

    Later expressions see earlier results; an existing name is replaced in place and a new name is
    appended. This is deliberately a chain of ``withColumn`` calls and not one ``withColumns``:
    ``withColumns`` evaluates every expression against the input, so ``x = x + 1, y = x * 10`` would
    read the old ``x``. Catalyst collapses the chain into one projection, so the expressions still run
    in a single code-generated stage. An empty list returns ``df`` unchanged.
    """
    for name, expr in normalize_fields(fields):
        df = df.withColumn(name, F.expr(expr))
    return df
