"""Reports over the landing feeds and raw extract lines, for planning and validating loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmerge.functions.dates import is_iso_date
from snapmerge.functions.text import field_count, strip_carriage_return
from snapmerge.operators.reports import approx_changed_keys, key_collisions, landing_partition_inventory, merge_outcome_counts
from snapmerge.plans.tables import read_table

LANDING_FEEDS = ("firm_landing", "firm_landing_v2", "admin_landing")
REGISTER_FIELD_COUNT = 9


def march_merge_outcomes(spark: SparkSession, folder: str, month: str = "2024-03") -> DataFrame:
    """Per ISO load date of one month: rows an upsert into the firm snapshot keeps, replaces, inserts."""
    landing = read_table(spark, folder, "firm_landing")
    in_month = is_iso_date("TECHNICAL_DATE") & F.col("TECHNICAL_DATE").startswith(month + "-")
    return merge_outcome_counts(read_table(spark, folder, "firm_current"), landing, ["ID"], date_filter=in_month)


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULL keys and distinct keys per load-date value of every landing feed."""
    return landing_partition_inventory({name: read_table(spark, folder, name) for name in LANDING_FEEDS})


def approx_changed_keys_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct changed firm IDs per load-date value, from fixed-size sketches."""
    return approx_changed_keys(read_table(spark, folder, "firm_landing"))


def firm_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per load-date value of the firm feed: firm IDs sent more than once, with their distinct images."""
    return key_collisions(read_table(spark, folder, "firm_landing"), ["ID"])


def malformed_lines(lines: DataFrame, expected_fields: int = REGISTER_FIELD_COUNT) -> DataFrame:
    """Data lines of delimited files that do not hold exactly ``expected_fields`` fields.

    ``lines`` has FILE_NAME, LINE_NO and LINE. Line 1 of each file is its header and is skipped, as
    are lines that are empty once a trailing carriage return is dropped. A quoted field counts once
    even when it holds the separator.
    """
    text = strip_carriage_return(F.col("LINE"))
    return (
        lines.where(F.col("LINE_NO") > 1)
        .select("FILE_NAME", "LINE_NO", text.alias("LINE"))
        .where(F.col("LINE") != "")
        .select("FILE_NAME", "LINE_NO", field_count(F.col("LINE")).alias("field_count"), "LINE")
        .where(F.col("field_count") != expected_fields)
    )


def extract_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Extract lines with a field count other than nine, for review before loading."""
    return malformed_lines(read_table(spark, folder, "extract_lines"))


# ---- SQL stating each expected result (DuckDB, tables as views under their names) ---------


def _iso_sql(col: str) -> str:
    return f"(regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL)"


MARCH_MERGE_OUTCOMES_SQL = f"""
WITH delta AS (
  SELECT TECHNICAL_DATE AS d, ID FROM firm_landing
  WHERE TECHNICAL_DATE LIKE '2024-03-%' AND {_iso_sql('TECHNICAL_DATE')}),
cur_n AS (SELECT count(*) AS n FROM firm_current),
cur_keys AS (SELECT ID, count(*) AS m FROM firm_current WHERE ID IS NOT NULL GROUP BY ID),
per AS (SELECT d, count(*) AS delta_rows, count(*) FILTER (WHERE ID IS NULL) AS null_key_delta_rows FROM delta GROUP BY d),
keys AS (
  SELECT dk.d, sum(coalesce(ck.m, 0)) AS replaced_rows, count(ck.m) AS updated_keys,
         count(*) FILTER (WHERE ck.m IS NULL) AS inserted_keys
  FROM (SELECT DISTINCT d, ID FROM delta WHERE ID IS NOT NULL) dk LEFT JOIN cur_keys ck ON dk.ID = ck.ID GROUP BY dk.d)
SELECT per.d AS TECHNICAL_DATE, CAST(delta_rows AS BIGINT) AS delta_rows, CAST(n AS BIGINT) AS current_rows,
       CAST(n - coalesce(replaced_rows, 0) AS BIGINT) AS retained_rows, CAST(coalesce(replaced_rows, 0) AS BIGINT) AS replaced_rows,
       CAST(coalesce(updated_keys, 0) AS BIGINT) AS updated_keys, CAST(coalesce(inserted_keys, 0) AS BIGINT) AS inserted_keys,
       CAST(null_key_delta_rows AS BIGINT) AS null_key_delta_rows,
       CAST(n - coalesce(replaced_rows, 0) + delta_rows AS BIGINT) AS result_rows
FROM per LEFT JOIN keys ON per.d = keys.d CROSS JOIN cur_n
"""

LANDING_INVENTORY_SQL = f"""
WITH rows AS (
  SELECT 'firm_landing' AS table_name, TECHNICAL_DATE, ID FROM firm_landing
  UNION ALL SELECT 'firm_landing_v2', TECHNICAL_DATE, ID FROM firm_landing_v2
  UNION ALL SELECT 'admin_landing', TECHNICAL_DATE, ID FROM admin_landing)
SELECT table_name, TECHNICAL_DATE, count(*) AS row_count, count(*) FILTER (WHERE ID IS NULL) AS null_key_rows,
       count(DISTINCT ID) AS distinct_keys, coalesce({_iso_sql('TECHNICAL_DATE')}, false) AS is_iso_date
FROM rows GROUP BY table_name, TECHNICAL_DATE
"""

MALFORMED_EXTRACT_LINES_SQL = """
WITH l AS (SELECT FILE_NAME, LINE_NO, regexp_replace(LINE, '\\r$', '') AS LINE FROM extract_lines WHERE LINE_NO > 1),
c AS (SELECT *, regexp_replace(LINE, '"[^"]*("|$)', '', 'g') AS bare FROM l WHERE LINE <> '')
SELECT FILE_NAME, LINE_NO, CAST(length(bare) - length(replace(bare, '|', '')) + 1 AS INTEGER) AS field_count, LINE
FROM c WHERE length(bare) - length(replace(bare, '|', '')) + 1 <> 9
"""

FIRM_KEY_COLLISIONS_SQL = """
SELECT TECHNICAL_DATE, ID, count(*) AS copies,
       count(DISTINCT (COD_INMATRICULARE, DENUMIRE, DATA_INMATRICULARE, EUID, CUI, ID_FORMA_JURIDICA, ID_TIP_SOCIETATE, ID_MOD_ADMIN)) AS distinct_images
FROM firm_landing WHERE ID IS NOT NULL
GROUP BY TECHNICAL_DATE, ID HAVING count(*) > 1
"""

EXPECTED_SQL = {
    "merge_key_collisions": FIRM_KEY_COLLISIONS_SQL,
    "merge_outcome_counts": MARCH_MERGE_OUTCOMES_SQL,
    "landing_partition_inventory": LANDING_INVENTORY_SQL,
    "extract_malformed_lines": MALFORMED_EXTRACT_LINES_SQL,
}
