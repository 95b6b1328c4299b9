"""Structured Streaming jobs: file ingestion, configured pipelines and date-by-date upserts."""

from snapmerge.streaming.files import extract_file_stream, start_extract_ingest, start_pipeline_stream
from snapmerge.streaming.landing import apply_dates, start_landing_upsert

__all__ = ["apply_dates", "extract_file_stream", "start_extract_ingest", "start_landing_upsert", "start_pipeline_stream"]
