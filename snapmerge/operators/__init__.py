"""Table-level operators: delta selection, anti-join retain, upsert, union, reports, previews."""

from snapmerge.operators.compare import equals_as_multiset, multiset_difference, same_columns
from snapmerge.operators.merge import (
    DEFAULT_DATE_COL,
    DEFAULT_KEYS,
    delta_for,
    load_date_rows,
    retain_unmatched,
    union_by_name,
    upsert,
)
from snapmerge.operators.preview import preview, show_preview
from snapmerge.operators.reports import approx_changed_keys, key_collisions, key_profile, landing_partition_inventory, merge_outcome_counts

__all__ = [
    "DEFAULT_DATE_COL",
    "DEFAULT_KEYS",
    "approx_changed_keys",
    "delta_for",
    "equals_as_multiset",
    "key_collisions",
    "key_profile",
    "landing_partition_inventory",
    "load_date_rows",
    "merge_outcome_counts",
    "multiset_difference",
    "preview",
    "retain_unmatched",
    "same_columns",
    "show_preview",
    "union_by_name",
    "upsert",
]
