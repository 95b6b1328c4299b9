"""Load-date text checks.

Load dates are stored as text and compared as text. A value is an ISO load date only when it is a
real calendar date written exactly ``yyyy-MM-dd``: ``2024.03.12``, ``2024-3-12`` and ``2024-02-30``
are not.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_iso_date(col: Column | str) -> Column:
    """Boolean column: the text is a real calendar date written ``yyyy-MM-dd``; NULL gives false.

    The text must have the exact shape and must format back to itself after parsing, which rejects
    impossible days such as February 30 without relying on the parser's leniency.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.coalesce(
        c.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == c),
        F.lit(False),
    )


def check_load_date(date: str) -> str:
    """Return ``date`` if it is a real ``yyyy-MM-dd`` date, else raise ``ValueError``.

    Python's own parsers are lenient (``fromisoformat`` accepts ``20200324``), so the parsed date
    must also format back to the given text.
    """
    if not isinstance(date, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
        raise ValueError(f"load date must be written yyyy-MM-dd, got {date!r}")
    try:
        parsed = _dt.date.fromisoformat(date)
    except ValueError as exc:
        raise ValueError(f"load date {date!r} is not a calendar date") from exc
    if parsed.isoformat() != date:
        raise ValueError(f"load date {date!r} is not a calendar date")
    return date


def is_load_date(text: str) -> bool:
    """Whether ``check_load_date`` accepts the text."""
    try:
        check_load_date(text)
    except ValueError:
        return False
    return True


def date_from_compact(col: Column) -> Column:
    """``yyyyMMdd`` text to ``yyyy-MM-dd`` text; anything else gives NULL."""
    return F.when(
        col.rlike(r"^[0-9]{8}$"),
        F.concat_ws("-", F.substring(col, 1, 4), F.substring(col, 5, 2), F.substring(col, 7, 2)),
    )
