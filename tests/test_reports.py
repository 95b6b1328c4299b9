"""Reports on small hand-built rows (NULL keys, duplicates, odd date texts) against plain Python."""

from collections import Counter

from pyspark.sql import functions as F

from snapmerge.functions.dates import is_iso_date
from snapmerge.operators.reports import key_collisions, landing_partition_inventory, merge_outcome_counts

LANDING = [
    (1, "a", "2024-03-01"),
    (1, "a", "2024-03-01"),
    (1, "b", "2024-03-01"),
    (2, "c", "2024-03-01"),
    (None, "n", "2024-03-01"),
    (5, "e", "2024-03-02"),
    (2, "x", "2024.03.02"),
    (3, "y", "2024-02-30"),
]
CURRENT = [(1, "old"), (1, "old2"), (2, "c0"), (3, "d0"), (None, "z")]


def frames(spark):
    landing = spark.createDataFrame(LANDING, "ID long, v string, TECHNICAL_DATE string")
    current = spark.createDataFrame(CURRENT, "ID long, v string")
    return current, landing


def test_merge_outcome_counts_match_plain_python(spark):
    current, landing = frames(spark)
    got = {r.TECHNICAL_DATE: r.asDict() for r in merge_outcome_counts(current, landing, ["ID"], date_filter=is_iso_date("TECHNICAL_DATE")).collect()}
    cur_keys = Counter(k for k, _ in CURRENT if k is not None)
    for date in ("2024-03-01", "2024-03-02"):
        rows = [r for r in LANDING if r[2] == date]
        keys = {r[0] for r in rows if r[0] is not None}
        replaced = sum(cur_keys[k] for k in keys)
        expected = {
            "TECHNICAL_DATE": date,
            "delta_rows": len(rows),
            "current_rows": len(CURRENT),
            "retained_rows": len(CURRENT) - replaced,
            "replaced_rows": replaced,
            "updated_keys": len(keys & set(cur_keys)),
            "inserted_keys": len(keys - set(cur_keys)),
            "null_key_delta_rows": sum(1 for r in rows if r[0] is None),
            "result_rows": len(CURRENT) - replaced + len(rows),
        }
        assert got[date] == expected
    assert set(got) == {"2024-03-01", "2024-03-02"}


def test_landing_inventory_matches_plain_python(spark):
    _, landing = frames(spark)
    got = {(r.table_name, r.TECHNICAL_DATE): tuple(r)[2:] for r in landing_partition_inventory({"t": landing}).collect()}
    for date in {r[2] for r in LANDING}:
        rows = [r for r in LANDING if r[2] == date]
        iso = date in ("2024-03-01", "2024-03-02")
        expected = (len(rows), sum(r[0] is None for r in rows), len({r[0] for r in rows if r[0] is not None}), iso)
        assert got[("t", date)] == expected


def test_key_collisions_match_plain_python(spark):
    _, landing = frames(spark)
    got = sorted(tuple(r) for r in key_collisions(landing, ["ID"]).collect())
    groups = {}
    for k, v, d in LANDING:
        if k is not None:
            groups.setdefault((d, k), []).append(v)
    expected = sorted((d, k, len(vs), len(set(vs))) for (d, k), vs in groups.items() if len(vs) > 1)
    assert got == expected == [("2024-03-01", 1, 3, 2)]


def test_key_collisions_spread_a_hot_key_before_counting(spark):
    # A hot key with many distinct images and exact copies.
    rows = [(7, f"v{i % 50}", "2024-03-01") for i in range(1000)] + [(8, "only", "2024-03-01")]
    landing = spark.createDataFrame(rows, "ID long, v string, TECHNICAL_DATE string").repartition(8)
    out = key_collisions(landing, ["ID"]).where(F.col("ID") == 7).collect()
    assert [(r.copies, r.distinct_images) for r in out] == [(1000, 50)]
