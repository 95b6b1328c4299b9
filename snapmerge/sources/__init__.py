"""Sources and sinks: configured readers and writers, delimited text, catalog tables."""

from snapmerge.sources.extracts import ingest_extract_files, malformed_file_lines
from snapmerge.sources.readers import (
    REGISTER_COLUMNS,
    csv_options,
    read_csv_raw,
    read_csv_typed,
    read_extract_files,
    read_source,
)
from snapmerge.sources.specs import parse_schema
from snapmerge.sources.writers import append_table, ingest_table, overwrite_table, save_table, write_sink

__all__ = [
    "REGISTER_COLUMNS",
    "append_table",
    "ingest_extract_files",
    "malformed_file_lines",
    "csv_options",
    "ingest_table",
    "overwrite_table",
    "parse_schema",
    "read_csv_raw",
    "read_csv_typed",
    "read_extract_files",
    "read_source",
    "save_table",
    "write_sink",
]
