"""Column-level building blocks: schema alignment, derived fields, date and text checks."""

from snapmerge.functions.dates import check_load_date, date_from_compact, is_iso_date
from snapmerge.functions.derive import derive_columns, normalize_fields
from snapmerge.functions.schema import (
    align,
    case_sensitive,
    evolve_added_columns,
    evolve_missing_columns,
    merged_columns,
    null_padding,
    resolve_column,
)
from snapmerge.functions.text import field_count, strip_carriage_return

__all__ = [
    "align",
    "case_sensitive",
    "check_load_date",
    "date_from_compact",
    "derive_columns",
    "evolve_added_columns",
    "evolve_missing_columns",
    "field_count",
    "is_iso_date",
    "merged_columns",
    "normalize_fields",
    "null_padding",
    "resolve_column",
    "strip_carriage_return",
]
