"""Catalog zones, table discovery and the register's batch jobs."""
from snapmerge.plans.extract_loads import load_extract_files
from snapmerge.plans.jobs import (
    MissingCurrentTable,
    commit_staged,
    merge_databases,
    plan_merge,
    replay_dates,
    run_cycle,
    run_pipeline,
)

__all__ = [
    "MissingCurrentTable",
    "commit_staged",
    "load_extract_files",
    "merge_databases",
    "plan_merge",
    "replay_dates",
    "run_cycle",
    "run_pipeline",
]
