"""Delimited-text helpers that run as built-in Spark expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_carriage_return(col: Column) -> Column:
    """Drop one trailing carriage return, which ends a line of a CRLF file and is not data."""
    return F.regexp_replace(col, r"\r\z", "")


def field_count(col: Column, sep: str = "|", quote: str = '"') -> Column:
    """Number of fields in a delimited line, counting separators outside quotes only.

    Each quote character toggles the quoted state, so a doubled quote inside a quoted field is a
    close and a reopen and changes nothing. Every quoted stretch (up to its closing quote, or to the
    end of the line when it is never closed) is removed, and the separators left are counted.
    """
    q, s = re.escape(quote), re.escape(sep)
    unquoted = F.regexp_replace(col, f"{q}[^{q}]*({q}|$)", "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, s, "")) + F.lit(1)).cast("int")
