"""Register jobs run against catalog zones: staging merges, commits, daily cycles and replays.

Each function loads the register extracts into a fresh set of catalog databases (uniquely prefixed,
under the session's shared checkpoint folder), runs the job with the library's public entry points
and returns what it reads back. The output names databases by their logical names.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.operators.compare import equals_as_multiset
from snapmerge.operators.reports import key_profile
from snapmerge.plans.bucketed import BucketedSnapshot, publish_dates
from snapmerge.plans.catalog import (
    LogicalDatabase,
    Resource,
    create_zones,
    landed_dates,
    pending_tables,
    quote,
    scan_table,
    staged_tables,
)
from snapmerge.plans.jobs import (
    DEFAULT_TABLE_PARALLELISM,
    MissingCurrentTable,
    commit_staged,
    merge_databases,
    replay_dates,
    run_cycle,
)
from snapmerge.plans.tables import REGISTER_LAYOUT, load_register, read_table
from snapmerge.sources.writers import ingest_table, overwrite_table
from snapmerge.workspace import scratch_folder, unique_tag

DATABASES = ("rc", "common")
STAGING_DATE = "2024-03-18"


class Register:
    """A freshly loaded register in its own catalog namespace and folder.

    ``layered`` keeps its snapshots in layers, for jobs that publish many dates.
    """

    def __init__(self, spark: SparkSession, folder: str, layout=REGISTER_LAYOUT, label: str = "register", layered: bool = False):
        self.spark = spark
        self.prefix = f"r{unique_tag()}_"
        self.location = scratch_folder(spark, label)
        self.resources = load_register(spark, folder, self.location, self.prefix, layout, layered=layered)

    def resource(self, database: str, table: str) -> Resource:
        return Resource(LogicalDatabase(database, self.prefix), table)

    def table(self, database: str, table: str, zone: str) -> DataFrame:
        return self.spark.table(self.resource(database, table).qualified(zone))


def _union_all(frames: Sequence[DataFrame], spark: SparkSession | None = None, schema: str | None = None) -> DataFrame:
    """UNION ALL of report pieces; an empty list gives an empty frame of ``schema``."""
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_profile_report(reg: Register, resources: Sequence[Resource], zone: str) -> DataFrame:
    """Per table of one zone: row_count, key_count (distinct non-NULL IDs) and null_key_rows.

    Each table contributes a one-row aggregate; the union stays lazy and runs as one job.
    """
    frames = [
        key_profile(reg.spark.table(r.qualified(zone))).select(
            F.lit(r.db.name).alias("database"), F.lit(r.table).alias("table_name"), "row_count", "key_count", "null_key_rows"
        )
        for r in resources
    ]
    return _union_all(frames, reg.spark, "database string, table_name string, row_count bigint, key_count bigint, null_key_rows bigint")


def equality_report(reg: Register, resources: Sequence[Resource], with_columns: bool) -> DataFrame:
    """Per table: current's row count and whether current equals staging (columns and multiset).

    The comparisons run as distributed jobs; only one count and one flag per table reach the
    driver, where they form the small report.
    """
    def check(r: Resource) -> tuple:
        cur, stg = reg.spark.table(r.current), reg.spark.table(r.staging)
        result = equals_as_multiset(cur, stg).first()
        row = [r.db.name, r.table, int(result["rows_a"])]
        if with_columns:
            row.append(len(cur.columns))
        return (*row, bool(result["equal"]))

    with ThreadPoolExecutor(max_workers=max(1, min(DEFAULT_TABLE_PARALLELISM, len(resources)))) as pool:
        rows = list(pool.map(check, resources))
    schema = "database string, table_name string, row_count bigint, " + ("column_count int, " if with_columns else "") + "equals_staging boolean"
    return reg.spark.createDataFrame(rows, schema)


def merge_landing_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the 2024-03-18 upsert of every landing table holding that date; profile staging."""
    reg = Register(spark, folder, label="merge-to-staging")
    staged = merge_databases(spark, DATABASES, STAGING_DATE, ["ID"], prefix=reg.prefix)
    return key_profile_report(reg, staged, "staging")


def commit_staged_to_current(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2024-03-18, commit both databases, and check that current now equals staging."""
    reg = Register(spark, folder, label="commit")
    merge_databases(spark, DATABASES, STAGING_DATE, ["ID"], prefix=reg.prefix)
    committed = commit_staged(spark, DATABASES, prefix=reg.prefix)
    return equality_report(reg, committed, with_columns=True)


def commit_selected_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2024-03-18 everywhere but commit only the tables named ``firma``."""
    reg = Register(spark, folder, label="commit-selected")
    merge_databases(spark, DATABASES, STAGING_DATE, ["ID"], prefix=reg.prefix)
    commit_staged(spark, DATABASES, tables=["firma"], prefix=reg.prefix)
    return equality_report(reg, reg.resources, with_columns=False)


FIRM_ONLY = (REGISTER_LAYOUT[0],)
ADMIN_ONLY = (REGISTER_LAYOUT[1],)


def load_one_date(spark: SparkSession, folder: str, date: str = "2024-03-12") -> DataFrame:
    """Daily cycle: merge one date of the firm feed, publish, return the published snapshot."""
    reg = Register(spark, folder, FIRM_ONLY, label="load-one-date")
    run_cycle(spark, "rc", "firma", date, ["ID"], prefix=reg.prefix)
    return reg.table("rc", "firma", "current")


def _dates_between(reg: Register, first: str, last: str) -> list[str]:
    """Load dates of the firm feed within ``[first, last]``."""
    return [d for d in landed_dates(reg.spark, reg.resource("rc", "firma"), "TECHNICAL_DATE") if first <= d <= last]


def replay_month_in_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and publish every March load date in ascending order; return the final snapshot."""
    reg = Register(spark, folder, FIRM_ONLY, label="replay-month", layered=True)
    dates = _dates_between(reg, "2024-03-01", "2024-03-28")
    replay_dates(spark, "rc", "firma", dates, ["ID"], progress_path=f"{reg.location}/progress", prefix=reg.prefix)
    return reg.table("rc", "firma", "current")


def backfill_late_dates(spark: SparkSession, folder: str) -> DataFrame:
    """After the March replay, run the late February dates; the last run wins for each key."""
    reg = Register(spark, folder, FIRM_ONLY, label="backfill", layered=True)
    progress = f"{reg.location}/progress"
    replay_dates(spark, "rc", "firma", _dates_between(reg, "2024-03-01", "2024-03-31"), ["ID"], progress, prefix=reg.prefix)
    late = _dates_between(reg, "2024-02-19", "2024-02-28")
    replay_dates(spark, "rc", "firma", late, ["ID"], f"{reg.location}/progress-backfill", prefix=reg.prefix)
    return reg.table("rc", "firma", "current")


def publish_changed_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and publish every load date, writing only to the buckets of the firm snapshot that it changes.

    Returns the log: one row per date and bucket written.
    """
    db, location = LogicalDatabase("rc", f"r{unique_tag()}_"), scratch_folder(spark, "changed-buckets")
    create_zones(spark, db, location)
    firma = Resource(db, "firma")
    ingest_table(spark, read_table(spark, folder, "firm_landing"), firma.landing, "TECHNICAL_DATE")
    BucketedSnapshot(spark, firma, f"{location}/log").create(read_table(spark, folder, "firm_current"))
    dates = landed_dates(spark, firma, "TECHNICAL_DATE")
    return publish_dates(spark, "rc", "firma", dates, f"{location}/log", prefix=db.prefix).written("TECHNICAL_DATE")


def repeat_load_date(spark: SparkSession, folder: str, date: str = "2024-03-12") -> DataFrame:
    """Run the same date's cycle twice: keyed rows end as after one run, NULL-key rows twice."""
    reg = Register(spark, folder, FIRM_ONLY, label="repeat-date")
    run_cycle(spark, "rc", "firma", date, ["ID"], prefix=reg.prefix)
    run_cycle(spark, "rc", "firma", date, ["ID"], prefix=reg.prefix)
    return reg.table("rc", "firma", "current")


def merge_twice_before_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Stage 2024-03-12 and then 2024-03-13 without a commit: staging holds only the second date."""
    reg = Register(spark, folder, FIRM_ONLY, label="merge-twice")
    merge_databases(spark, ["rc"], "2024-03-12", ["ID"], prefix=reg.prefix, tables=["firma"])
    merge_databases(spark, ["rc"], "2024-03-13", ["ID"], prefix=reg.prefix, tables=["firma"])
    return reg.table("rc", "firma", "staging")


def admin_snapshot_upsert(spark: SparkSession, folder: str, date: str = STAGING_DATE) -> DataFrame:
    """Daily cycle for the administrators table: merge one date by record ID and publish."""
    reg = Register(spark, folder, ADMIN_ONLY, label="admin-cycle")
    run_cycle(spark, "rc", "administratori", date, ["ID"], prefix=reg.prefix)
    return reg.table("rc", "administratori", "current")


def two_cycle_with_schema_change(spark: SparkSession, folder: str) -> DataFrame:
    """Publish 2024-03-14 of the old feed, then switch the landing table to the newer feed format
    and publish its 2024-03-15: the snapshot gains the new columns and keeps all old ones."""
    reg = Register(spark, folder, FIRM_ONLY, label="schema-change")
    run_cycle(spark, "rc", "firma", "2024-03-14", ["ID"], prefix=reg.prefix)
    res = reg.resource("rc", "firma")
    ingest_table(spark, read_table(spark, folder, "firm_landing_v2"), res.landing, "TECHNICAL_DATE")
    run_cycle(spark, "rc", "firma", "2024-03-15", ["ID"], prefix=reg.prefix)
    return reg.table("rc", "firma", "current")


def scan_table_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of one register table in each zone, read by database and table name."""
    reg = Register(spark, folder, FIRM_ONLY, label="zones")
    merge_databases(spark, ["rc"], "2024-03-12", ["ID"], prefix=reg.prefix)
    frames = []
    for zone in ("landing", "current", "staging"):
        df = scan_table(spark, "rc", "firma", zone, prefix=reg.prefix)
        frames.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(zone).alias("zone"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
        )
    return _union_all(frames)


def pending_tables_report(spark: SparkSession, folder: str, date: str = "2024-03-08") -> DataFrame:
    """Discover the landing tables holding a date's partition, next to a view, an unpartitioned
    table and an empty database that must be skipped; count the rows of each found partition."""
    reg = Register(spark, folder, label="pending")
    rc = LogicalDatabase("rc", reg.prefix)
    spark.sql(f"CREATE VIEW {quote(rc.landing)}.firma_view AS SELECT * FROM {reg.resource('rc', 'firma').landing}")
    overwrite_table(read_table(spark, folder, "admin_current"), f"{quote(rc.landing)}.extra")
    create_zones(spark, LogicalDatabase("empty", reg.prefix), reg.location)
    found = pending_tables(spark, ["rc", "common", "empty"], date, prefix=reg.prefix)
    frames = [
        spark.table(r.landing)
        .where(F.col("TECHNICAL_DATE") == date)
        .agg(F.count(F.lit(1)).cast("bigint").alias("partition_rows"))
        .select(F.lit(r.db.name).alias("database"), F.lit(r.table).alias("table_name"), "partition_rows")
        for r in found
    ]
    return _union_all(frames, spark, "database string, table_name string, partition_rows bigint")


def staged_tables_report(spark: SparkSession, folder: str) -> DataFrame:
    """List the staging tables of rc and common (views and temporary views excluded) with row counts."""
    reg = Register(spark, folder, label="staged")
    merge_databases(spark, DATABASES, STAGING_DATE, ["ID"], prefix=reg.prefix)
    rc = LogicalDatabase("rc", reg.prefix)
    spark.sql(f"CREATE VIEW {quote(rc.staging)}.firma_view AS SELECT * FROM {reg.resource('rc', 'firma').staging}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {reg.prefix}staged_temp AS SELECT 1 AS x")
    found = staged_tables(spark, DATABASES, prefix=reg.prefix)
    frames = [
        spark.table(r.staging)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(r.db.name).alias("database"), F.lit(r.table).alias("table_name"), "row_count")
        for r in found
    ]
    return _union_all(frames, spark, "database string, table_name string, row_count bigint")


def empty_partition_merge(spark: SparkSession, folder: str, date: str = "2024-03-08") -> DataFrame:
    """A registered but empty partition is found and merged; staging equals the snapshot."""
    reg = Register(spark, folder, ADMIN_ONLY, label="empty-partition")
    res = reg.resource("rc", "administratori")
    spark.sql(f"ALTER TABLE {res.landing} ADD IF NOT EXISTS PARTITION (TECHNICAL_DATE = :d)", args={"d": date})
    merge_databases(spark, ["rc"], date, ["ID"], prefix=reg.prefix)
    return reg.table("rc", "administratori", "staging")


def merge_without_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merging a landing table whose current table is missing fails before staging anything."""
    reg = Register(spark, folder, FIRM_ONLY, label="missing-current")
    res = reg.resource("rc", "firma")
    spark.sql(f"DROP TABLE {res.current}")
    error = None
    try:
        merge_databases(spark, ["rc"], "2024-03-12", ["ID"], prefix=reg.prefix)
    except MissingCurrentTable as exc:
        error = str(exc)
    staged = spark.catalog.tableExists(res.staging)
    return spark.createDataFrame(
        [("rc", "firma", error is not None, staged, error)],
        "database string, table_name string, failed boolean, staging_written boolean, error string",
    )


# ---- SQL stating each expected result (DuckDB, tables as views under their names) ---------

_F = "ID, COD_INMATRICULARE, DENUMIRE, DATA_INMATRICULARE, EUID, CUI, ID_FORMA_JURIDICA, ID_TIP_SOCIETATE, ID_MOD_ADMIN"
_ISO = "(regexp_full_match(TECHNICAL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(TECHNICAL_DATE, '%Y-%m-%d') IS NOT NULL)"


def _upsert_sql(current: str, landing: str, date: str, columns: str) -> str:
    return f"""
SELECT c.* FROM {current} c
WHERE c.ID IS NULL OR NOT EXISTS (SELECT 1 FROM {landing} d WHERE d.TECHNICAL_DATE = '{date}' AND d.ID = c.ID)
UNION ALL SELECT {columns} FROM {landing} WHERE TECHNICAL_DATE = '{date}'"""


_ADMIN = "ID, FIRMA_ID, NUME, FUNCTIE, DATA_NUMIRE, COTA_PARTICIPARE, CETATENIE"
_V2_AS_FIRM = (
    "ID, COD_INMATRICULARE, Denumire, DATA_INMATRICULARE, CAST(NULL AS VARCHAR), CUI, "
    "CAST(ID_FORMA_JURIDICA AS INTEGER), ID_TIP_SOCIETATE, ID_MOD_ADMIN, COD_CAEN, STARE"
)

STAGED_TABLES_CTE = f"""
WITH rc_firma AS ({_upsert_sql('firm_current', 'firm_landing', STAGING_DATE, _F)}),
rc_admin AS ({_upsert_sql('admin_current', 'admin_landing', STAGING_DATE, _ADMIN)}),
common_firma AS ({_upsert_sql("(SELECT *, CAST(NULL AS VARCHAR) AS COD_CAEN, CAST(NULL AS VARCHAR) AS STARE FROM firm_current)", 'firm_landing_v2', STAGING_DATE, _V2_AS_FIRM)})
"""

STAGING_PROFILE_SQL = STAGED_TABLES_CTE + """
SELECT 'rc' AS database, 'firma' AS table_name, count(*) AS row_count, count(DISTINCT ID) AS key_count, count(*) FILTER (WHERE ID IS NULL) AS null_key_rows FROM rc_firma
UNION ALL SELECT 'rc', 'administratori', count(*), count(DISTINCT ID), count(*) FILTER (WHERE ID IS NULL) FROM rc_admin
UNION ALL SELECT 'common', 'firma', count(*), count(DISTINCT ID), count(*) FILTER (WHERE ID IS NULL) FROM common_firma
"""

COMMITTED_TABLES_SQL = STAGED_TABLES_CTE + """
SELECT 'rc' AS database, 'firma' AS table_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count, true AS equals_staging FROM rc_firma
UNION ALL SELECT 'rc', 'administratori', count(*), CAST(7 AS INTEGER), true FROM rc_admin
UNION ALL SELECT 'common', 'firma', count(*), CAST(11 AS INTEGER), true FROM common_firma
"""

SELECTED_COMMIT_SQL = STAGED_TABLES_CTE + """
SELECT 'rc' AS database, 'firma' AS table_name, count(*) AS row_count, true AS equals_staging FROM rc_firma
UNION ALL SELECT 'rc', 'administratori', (SELECT count(*) FROM admin_current), false
UNION ALL SELECT 'common', 'firma', count(*), true FROM common_firma
"""

ONE_DATE_SNAPSHOT_SQL = _upsert_sql("firm_current", "firm_landing", "2024-03-12", _F)

SECOND_DATE_STAGING_SQL = _upsert_sql("firm_current", "firm_landing", "2024-03-13", _F)

REPEATED_DATE_SNAPSHOT_SQL = ONE_DATE_SNAPSHOT_SQL + f"""
UNION ALL SELECT {_F} FROM firm_landing WHERE TECHNICAL_DATE = '2024-03-12' AND ID IS NULL"""

ADMIN_SNAPSHOT_SQL = _upsert_sql("admin_current", "admin_landing", STAGING_DATE, _ADMIN)

MARCH_REPLAY_SQL = f"""
WITH m AS (SELECT * FROM firm_landing WHERE TECHNICAL_DATE LIKE '2024-03-%' AND {_ISO}),
last AS (SELECT ID, max(TECHNICAL_DATE) AS d FROM m WHERE ID IS NOT NULL GROUP BY ID)
SELECT {_F} FROM firm_current c WHERE c.ID IS NULL OR NOT EXISTS (SELECT 1 FROM last WHERE last.ID = c.ID)
UNION ALL SELECT {_F} FROM m WHERE ID IS NULL
UNION ALL SELECT m.ID, COD_INMATRICULARE, DENUMIRE, DATA_INMATRICULARE, EUID, CUI, ID_FORMA_JURIDICA, ID_TIP_SOCIETATE, ID_MOD_ADMIN
  FROM m JOIN last ON m.ID = last.ID AND m.TECHNICAL_DATE = last.d
"""

BACKFILL_SQL = f"""
WITH m AS (SELECT * FROM firm_landing WHERE TECHNICAL_DATE LIKE '2024-03-%' AND {_ISO}),
f AS (SELECT * FROM firm_landing WHERE TECHNICAL_DATE BETWEEN '2024-02-19' AND '2024-02-28' AND {_ISO}),
last_f AS (SELECT ID, max(TECHNICAL_DATE) AS d FROM f WHERE ID IS NOT NULL GROUP BY ID),
last_m AS (SELECT ID, max(TECHNICAL_DATE) AS d FROM m WHERE ID IS NOT NULL AND ID NOT IN (SELECT ID FROM last_f) GROUP BY ID)
SELECT {_F} FROM firm_current c
  WHERE c.ID IS NULL OR NOT EXISTS (SELECT 1 FROM last_m WHERE last_m.ID = c.ID UNION ALL SELECT 1 FROM last_f WHERE last_f.ID = c.ID)
UNION ALL SELECT {_F} FROM m WHERE ID IS NULL
UNION ALL SELECT {_F} FROM f WHERE ID IS NULL
UNION ALL SELECT m.ID, COD_INMATRICULARE, DENUMIRE, DATA_INMATRICULARE, EUID, CUI, ID_FORMA_JURIDICA, ID_TIP_SOCIETATE, ID_MOD_ADMIN
  FROM m JOIN last_m ON m.ID = last_m.ID AND m.TECHNICAL_DATE = last_m.d
UNION ALL SELECT f.ID, COD_INMATRICULARE, DENUMIRE, DATA_INMATRICULARE, EUID, CUI, ID_FORMA_JURIDICA, ID_TIP_SOCIETATE, ID_MOD_ADMIN
  FROM f JOIN last_f ON f.ID = last_f.ID AND f.TECHNICAL_DATE = last_f.d
"""

SCHEMA_CHANGE_CYCLES_SQL = f"""
WITH s1 AS ({_upsert_sql('firm_current', 'firm_landing', '2024-03-14', _F)})
SELECT s1.*, CAST(NULL AS VARCHAR) AS COD_CAEN, CAST(NULL AS VARCHAR) AS STARE FROM s1
WHERE s1.ID IS NULL OR NOT EXISTS (SELECT 1 FROM firm_landing_v2 d WHERE d.TECHNICAL_DATE = '2024-03-15' AND d.ID = s1.ID)
UNION ALL SELECT {_V2_AS_FIRM} FROM firm_landing_v2 WHERE TECHNICAL_DATE = '2024-03-15'
"""

ZONE_COUNTS_SQL = f"""
SELECT 'landing' AS zone, count(*) AS row_count, CAST(10 AS INTEGER) AS column_count FROM firm_landing
UNION ALL SELECT 'current', count(*), CAST(9 AS INTEGER) FROM firm_current
UNION ALL SELECT 'staging', count(*), CAST(9 AS INTEGER) FROM ({ONE_DATE_SNAPSHOT_SQL})
"""

PENDING_PARTITIONS_SQL = """
SELECT * FROM (
  SELECT 'rc' AS database, 'firma' AS table_name, count(*) AS partition_rows FROM firm_landing WHERE TECHNICAL_DATE = '2024-03-08'
  UNION ALL SELECT 'rc', 'administratori', count(*) FROM admin_landing WHERE TECHNICAL_DATE = '2024-03-08'
  UNION ALL SELECT 'common', 'firma', count(*) FROM firm_landing_v2 WHERE TECHNICAL_DATE = '2024-03-08')
WHERE partition_rows > 0
"""

STAGED_COUNTS_SQL = STAGED_TABLES_CTE + """
SELECT 'rc' AS database, 'firma' AS table_name, count(*) AS row_count FROM rc_firma
UNION ALL SELECT 'rc', 'administratori', count(*) FROM rc_admin
UNION ALL SELECT 'common', 'firma', count(*) FROM common_firma
"""

EXPECTED_SQL = {
    "merge_landing_to_staging": STAGING_PROFILE_SQL,
    "commit_staged_to_current": COMMITTED_TABLES_SQL,
    "commit_selected_tables": SELECTED_COMMIT_SQL,
    "load_one_date": ONE_DATE_SNAPSHOT_SQL,
    "merge_twice_before_commit": SECOND_DATE_STAGING_SQL,
    "repeat_load_date": REPEATED_DATE_SNAPSHOT_SQL,
    "admin_snapshot_upsert": ADMIN_SNAPSHOT_SQL,
    "replay_month_in_date_order": MARCH_REPLAY_SQL,
    "backfill_late_dates": BACKFILL_SQL,
    "two_cycle_with_schema_change": SCHEMA_CHANGE_CYCLES_SQL,
    "scan_table_zones": ZONE_COUNTS_SQL,
    "pending_tables": PENDING_PARTITIONS_SQL,
    "staged_tables": STAGED_COUNTS_SQL,
    "empty_partition_merge": "SELECT * FROM admin_current",
}
