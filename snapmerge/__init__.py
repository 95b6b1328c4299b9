"""snapmerge: keep data-lake tables up to date from daily change sets, on Spark.

Landing tables receive full row images partitioned by a load date. A merge upserts one date into
each table's current snapshot by key (tolerating added and missing columns) and stages the result; a
commit publishes staging over current. Configured pipelines read a source, derive columns from SQL
expressions and write a sink. Everything is built from the public DataFrame, SQL and catalog APIs.
"""

from snapmerge.functions import align, derive_columns, is_iso_date
from snapmerge.operators import delta_for, load_date_rows, preview, retain_unmatched, union_by_name, upsert
from snapmerge.plans import (
    commit_staged,
    merge_databases,
    replay_dates,
    run_cycle,
    run_pipeline,
)
from snapmerge.sources import read_source, write_sink

__all__ = [
    "align",
    "commit_staged",
    "delta_for",
    "derive_columns",
    "is_iso_date",
    "load_date_rows",
    "merge_databases",
    "preview",
    "read_source",
    "replay_dates",
    "retain_unmatched",
    "run_cycle",
    "run_pipeline",
    "union_by_name",
    "upsert",
    "write_sink",
]
