"""Upserts and column jobs over the firm and administrator extracts of the company register.

Each function takes the session and the folder holding the extracts (``<name>.parquet``) and returns
a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.functions.derive import derive_columns
from snapmerge.functions.schema import align
from snapmerge.operators.merge import delta_for, load_date_rows, retain_unmatched, upsert
from snapmerge.operators.preview import preview
from snapmerge.plans.tables import read_table

# Load dates used by the register's daily examples.
SAMPLE_DATE = "2024-03-12"
V2_SAMPLE_DATE = "2024-03-18"


def _firm(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "firm_current"), read_table(spark, folder, "firm_landing")


def upsert_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One load date of the firm feed upserted into the firm snapshot by ID."""
    current, landing = _firm(spark, folder)
    return upsert(current, delta_for(landing, SAMPLE_DATE), ["ID"])


def retain_unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows whose ID occurs in no row of one date's delta: what an upsert keeps."""
    current, landing = _firm(spark, folder)
    return retain_unmatched(current, delta_for(landing, SAMPLE_DATE), ["ID"])


def feed_rows_for_date(spark: SparkSession, folder: str) -> DataFrame:
    """The firm feed's rows of exactly one load-date text, all columns."""
    return load_date_rows(read_table(spark, folder, "firm_landing"), SAMPLE_DATE)


def delta_without_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """The firm feed's rows of one load date without the load-date column."""
    return delta_for(read_table(spark, folder, "firm_landing"), SAMPLE_DATE)


def merge_into_empty_current(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert into an empty snapshot with the firm schema: the result is the delta itself."""
    current, landing = _firm(spark, folder)
    empty = current.where(F.lit(False))
    return upsert(empty, delta_for(landing, SAMPLE_DATE), ["ID"])


def _v2_delta(spark: SparkSession, folder: str) -> DataFrame:
    return delta_for(read_table(spark, folder, "firm_landing_v2"), V2_SAMPLE_DATE)


def evolve_added_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The firm snapshot widened with the newer feed's extra columns (as NULL, at the end)."""
    current = read_table(spark, folder, "firm_current")
    return align(current, _v2_delta(spark, folder))[0]


def evolve_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The newer feed's delta on the snapshot's schema: missing columns NULL, shared ones retyped."""
    current = read_table(spark, folder, "firm_current")
    return align(current, _v2_delta(spark, folder))[1]


def upsert_changed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a date of the newer-format feed (one column missing, two added, one retyped)."""
    current = read_table(spark, folder, "firm_current")
    return upsert(current, _v2_delta(spark, folder), ["ID"])


def admin_delta_upsert(spark: SparkSession, folder: str, date: str = V2_SAMPLE_DATE) -> DataFrame:
    """Upsert one load date of the administrator feed into its snapshot by record ID."""
    current = read_table(spark, folder, "admin_current")
    return upsert(current, delta_for(read_table(spark, folder, "admin_landing"), date), ["ID"])


# Derived fields of the firm name clean-up job, applied in order.
FIRM_NAME_FIELDS = [
    ("DENUMIRE", "btrim(DENUMIRE, ' ')"),
    ("NAME_LEN", "char_length(DENUMIRE)"),
    ("ID_MOD_ADMIN", "coalesce(ID_MOD_ADMIN, 0)"),
]


def derive_firm_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Firm snapshot with the name trimmed of spaces, its length, and a default admin mode."""
    return derive_columns(read_table(spark, folder, "firm_current"), FIRM_NAME_FIELDS)


def majority_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Administrators with a boolean ``majority`` = share of at least 50%; NULL share gives NULL."""
    admins = read_table(spark, folder, "admin_current")
    return derive_columns(admins, [("majority", "COTA_PARTICIPARE >= 50")]).select(
        "ID", "FIRMA_ID", "COTA_PARTICIPARE", "majority"
    )


def audit_stamp_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp every feed row with the job's start time and summarise the stamps in one row.

    ``current_timestamp()`` is fixed once per query, so all rows share one value; the summary
    checks that it lies between the times taken just before and just after the job.
    """
    started = _dt.datetime.now()
    stamped = derive_columns(read_table(spark, folder, "firm_landing"), [("audit_date", "current_timestamp()")])
    summary = stamped.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("audit_date").alias("stamped"),
        F.countDistinct("audit_date").alias("distinct_stamps"),
        F.min("audit_date").alias("first"),
        F.max("audit_date").alias("last"),
    ).collect()[0]
    ended = _dt.datetime.now()
    in_window = summary["first"] is not None and started <= summary["first"] and summary["last"] <= ended
    return spark.createDataFrame(
        [(summary["row_count"], summary["stamped"], summary["distinct_stamps"], bool(in_window))],
        "row_count bigint, stamped bigint, distinct_stamps bigint, in_window boolean",
    )


def preview_firms(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 firm snapshot rows by ID (NULLs last), ties broken by the other columns."""
    return preview(read_table(spark, folder, "firm_current"), 20, ["ID"])


# ---- SQL stating each expected result (DuckDB, tables as views under their names) ---------

FIRM_COLUMNS = "ID, COD_INMATRICULARE, DENUMIRE, DATA_INMATRICULARE, EUID, CUI, ID_FORMA_JURIDICA, ID_TIP_SOCIETATE, ID_MOD_ADMIN"

FEED_ROWS_FOR_DATE_SQL = "SELECT * FROM firm_landing WHERE TECHNICAL_DATE = '2024-03-12'"

DELTA_WITHOUT_LOAD_DATE_SQL = f"SELECT {FIRM_COLUMNS} FROM firm_landing WHERE TECHNICAL_DATE = '2024-03-12'"

RETAINED_FIRMS_SQL = f"""
SELECT c.* FROM firm_current c
WHERE c.ID IS NULL OR NOT EXISTS (
  SELECT 1 FROM firm_landing d WHERE d.TECHNICAL_DATE = '2024-03-12' AND d.ID = c.ID)
"""

UPSERTED_FIRMS_SQL = RETAINED_FIRMS_SQL + f"UNION ALL {DELTA_WITHOUT_LOAD_DATE_SQL}"

V2_DELTA_ON_FIRM_SCHEMA_SQL = """
SELECT ID, COD_INMATRICULARE, Denumire AS DENUMIRE, DATA_INMATRICULARE, CAST(NULL AS VARCHAR) AS EUID, CUI,
       CAST(ID_FORMA_JURIDICA AS INTEGER) AS ID_FORMA_JURIDICA, ID_TIP_SOCIETATE, ID_MOD_ADMIN, COD_CAEN, STARE
FROM firm_landing_v2 WHERE TECHNICAL_DATE = '2024-03-18'
"""

WIDENED_FIRMS_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS COD_CAEN, CAST(NULL AS VARCHAR) AS STARE FROM firm_current"

UPSERTED_V2_FIRMS_SQL = f"""
SELECT c.*, CAST(NULL AS VARCHAR) AS COD_CAEN, CAST(NULL AS VARCHAR) AS STARE FROM firm_current c
WHERE c.ID IS NULL OR NOT EXISTS (
  SELECT 1 FROM firm_landing_v2 d WHERE d.TECHNICAL_DATE = '2024-03-18' AND d.ID = c.ID)
UNION ALL {V2_DELTA_ON_FIRM_SCHEMA_SQL}
"""

DERIVED_FIRM_COLUMNS_SQL = """
SELECT ID, COD_INMATRICULARE, trim(DENUMIRE, ' ') AS DENUMIRE, DATA_INMATRICULARE, EUID, CUI, ID_FORMA_JURIDICA,
       ID_TIP_SOCIETATE, coalesce(ID_MOD_ADMIN, 0) AS ID_MOD_ADMIN, CAST(length(trim(DENUMIRE, ' ')) AS INTEGER) AS NAME_LEN
FROM firm_current
"""

MAJORITY_FLAG_SQL = "SELECT ID, FIRMA_ID, COTA_PARTICIPARE, COTA_PARTICIPARE >= 50 AS majority FROM admin_current"

AUDIT_STAMP_SUMMARY_SQL = """
SELECT count(*) AS row_count, count(*) AS stamped, CAST(1 AS BIGINT) AS distinct_stamps, true AS in_window FROM firm_landing
"""

FIRM_PREVIEW_SQL = """
SELECT * FROM firm_current
ORDER BY ID NULLS LAST, COD_INMATRICULARE NULLS LAST, DENUMIRE NULLS LAST, DATA_INMATRICULARE NULLS LAST,
         EUID NULLS LAST, CUI NULLS LAST, ID_FORMA_JURIDICA NULLS LAST, ID_TIP_SOCIETATE NULLS LAST, ID_MOD_ADMIN NULLS LAST
LIMIT 20
"""

EXPECTED_SQL = {
    "upsert_by_key": UPSERTED_FIRMS_SQL,
    "retain_unmatched": RETAINED_FIRMS_SQL,
    "load_date_rows": FEED_ROWS_FOR_DATE_SQL,
    "delta_without_load_date": DELTA_WITHOUT_LOAD_DATE_SQL,
    "merge_into_empty_current": DELTA_WITHOUT_LOAD_DATE_SQL,
    "evolve_added_columns": WIDENED_FIRMS_SQL,
    "evolve_missing_columns": V2_DELTA_ON_FIRM_SCHEMA_SQL,
    "upsert_changed_feed": UPSERTED_V2_FIRMS_SQL,
    "derive_columns": DERIVED_FIRM_COLUMNS_SQL,
    "predicate_flag": MAJORITY_FLAG_SQL,
    "audit_timestamp": AUDIT_STAMP_SUMMARY_SQL,
    "preview_rows": FIRM_PREVIEW_SQL,
}
