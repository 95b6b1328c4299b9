"""The register queries against SQL stating their expected results, run by DuckDB over the same Parquet tables."""

import collections
import datetime as dt
import glob
import os

import duckdb
import pytest

from snapmerge.plans import file_formats, firm_register, landing_reports, register_zones

QUERIES = {
    "upsert_by_key": firm_register.upsert_by_key,
    "retain_unmatched": firm_register.retain_unmatched_rows,
    "load_date_rows": firm_register.feed_rows_for_date,
    "delta_without_load_date": firm_register.delta_without_load_date,
    "merge_into_empty_current": firm_register.merge_into_empty_current,
    "evolve_added_columns": firm_register.evolve_added_columns,
    "evolve_missing_columns": firm_register.evolve_missing_columns,
    "upsert_changed_feed": firm_register.upsert_changed_feed,
    "derive_columns": firm_register.derive_firm_columns,
    "predicate_flag": firm_register.majority_flag,
    "audit_timestamp": firm_register.audit_stamp_summary,
    "preview_rows": firm_register.preview_firms,
    "merge_outcome_counts": landing_reports.march_merge_outcomes,
    "landing_partition_inventory": landing_reports.landing_inventory,
    "extract_malformed_lines": landing_reports.extract_malformed_lines,
    "merge_key_collisions": landing_reports.firm_key_collisions,
    "merge_landing_to_staging": register_zones.merge_landing_to_staging,
    "commit_staged_to_current": register_zones.commit_staged_to_current,
    "commit_selected_tables": register_zones.commit_selected_tables,
    "load_one_date": register_zones.load_one_date,
    "merge_twice_before_commit": register_zones.merge_twice_before_commit,
    "repeat_load_date": register_zones.repeat_load_date,
    "admin_snapshot_upsert": register_zones.admin_snapshot_upsert,
    "two_cycle_with_schema_change": register_zones.two_cycle_with_schema_change,
    "scan_table_zones": register_zones.scan_table_zones,
    "pending_tables": register_zones.pending_tables_report,
    "staged_tables": register_zones.staged_tables_report,
    "empty_partition_merge": register_zones.empty_partition_merge,
    "read_source_formats": file_formats.read_source_formats,
    "read_csv_raw": file_formats.read_csv_raw_round_trip,
    "overwrite_table": file_formats.overwrite_table_round_trip,
    "ingest_landing_partitioned": file_formats.ingest_landing_partitioned,
    "write_sink_overwrite": file_formats.write_sink_overwrite,
}
SLOW = {
    "replay_month_in_date_order": register_zones.replay_month_in_date_order,
    "backfill_late_dates": register_zones.backfill_late_dates,
}
SQL = {**firm_register.EXPECTED_SQL, **landing_reports.EXPECTED_SQL, **register_zones.EXPECTED_SQL, **file_formats.EXPECTED_SQL}


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def check(spark, folder, name, fn):
    df = fn(spark, folder)
    cols, expected = duck(folder, SQL[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = collections.Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert got == collections.Counter(tuple(norm(v) for v in r) for r in expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_expected_sql(spark, sf001, name):
    check(spark, sf001, name, QUERIES[name])


ODD_ROW_QUERIES = [
    "upsert_by_key",
    "merge_key_collisions",
    "merge_outcome_counts",
    "merge_landing_to_staging",
    "commit_staged_to_current",
    "two_cycle_with_schema_change",
    "derive_columns",
    "preview_rows",
    "empty_partition_merge",
    "landing_partition_inventory",
    "extract_malformed_lines",
    "upsert_changed_feed",
    "read_csv_raw",
]


@pytest.mark.parametrize("name", ODD_ROW_QUERIES)
def test_query_on_odd_rows(spark, data_root, name):
    check(spark, os.path.join(data_root, "odd"), name, QUERIES[name])


@pytest.mark.parametrize("name", sorted(SLOW))
def test_replays_match_expected_sql(spark, data_root, name):
    check(spark, os.path.join(data_root, "sf0.001"), name, SLOW[name])


def test_approx_keys_within_bounds(spark, sf001):
    got = {r.TECHNICAL_DATE: r.approx_keys for r in landing_reports.approx_changed_keys_per_date(spark, sf001).collect()}
    _, exact = duck(sf001, "SELECT TECHNICAL_DATE, count(DISTINCT ID) FROM firm_landing GROUP BY 1")
    for date, n in exact:
        assert abs(got[date] - n) <= max(2 if n < 40 else 0, 0.05 * n)


def test_merge_without_current_table_fails(spark, sf001):
    row = register_zones.merge_without_current_table(spark, sf001).collect()[0]
    assert row.failed and not row.staging_written
