"""Reviews of the register that compare, link or search rows, against plain versions over small rows."""

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from snapmerge.operators import reviews
from snapmerge.operators.keys import candidate_keys
from snapmerge.operators.linked import linked_groups
from snapmerge.operators.reviews import backfill_differences, feed_differences, rows_as_of
from tests.conftest import plan_text, rows


def merged(snapshot, landing, dates):
    for date in dates:
        delta = [r[:-1] for r in landing if r[-1] == date]
        ids = {r[0] for r in delta}
        snapshot = [r for r in snapshot if r[0] is None or r[0] not in ids] + delta
    return snapshot


def feed(spark):
    rng = np.random.default_rng(11)
    ids = [None, *range(1, 9)]
    dates = ["2024-02-20", "2024-02-27", "2024-03-01", "2024-03-02", "2024-03-05", "2024.03.04"]
    current = [(ids[rng.integers(0, 9)], f"c{rng.integers(0, 3)}") for _ in range(14)]
    landing = [(ids[rng.integers(0, 9)], f"d{rng.integers(0, 3)}", dates[rng.integers(0, 6)]) for _ in range(40)]
    return current, landing, spark.createDataFrame(current, "ID bigint, NAME string"), spark.createDataFrame(landing, "ID bigint, NAME string, TECHNICAL_DATE string")


def test_backfill_differences_equal_replayed_merges(spark):
    current, landing, snapshot, changes = feed(spark)
    before = merged(current, landing, ["2024-03-01", "2024-03-02", "2024-03-05"])
    after = merged(before, landing, ["2024-02-20", "2024-02-27"])
    counts = [Counter(before), Counter(after)]
    expected = {(*r, counts[0][r], counts[1][r]) for r in {*before, *after} if counts[0][r] != counts[1][r]}
    found = backfill_differences(snapshot, changes, "2024-03-01").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_rows_as_of_equal_replayed_snapshots(spark):
    current, landing, snapshot, changes = feed(spark)
    dates = sorted({r[-1] for r in landing if "-" in r[-1]})
    asked = [(i, day) for i in (None, 1, 2, 5, 8, 99) for day in ("2024-02-19", "2024-02-27", "2024-03-04", "2024-03-09")]
    expected = {(day, *r) for i, day in asked for r in merged(current, landing, [d for d in dates if d <= day]) if i is not None and r[0] == i}
    found = rows_as_of(snapshot, changes, spark.createDataFrame(asked, "ID bigint, day string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_linked_groups_equal_a_plain_search(spark):
    rng = np.random.default_rng(12)
    ties = [(int(a), int(b)) for a, b in rng.integers(0, 60, (55, 2))] + [(i, 1000 + i) for i in range(100, 130)] + [(i + 1, 1000 + i) for i in range(100, 130)]
    ties += [(None, 5), (500, None), (501, None), (501, None)]
    group = {a: a for a, _ in ties if a is not None}
    for _ in group:
        for via in {b for _, b in ties if b is not None}:
            members = [a for a, b in ties if b == via and a is not None]
            for a in members:
                group[a] = min(group[m] for m in members)
    sizes = Counter(group.values())
    found = linked_groups(spark.createDataFrame(ties, "firm bigint, person bigint"), "firm", "person")
    assert rows(found) == sorted((a, g, sizes[g]) for a, g in group.items())


def test_candidate_keys_equal_a_full_search(spark):
    rng = np.random.default_rng(14)
    for values in (2, 4):
        data = [(*(None if v == 0 else int(v) for v in rng.integers(0, values, 4)), f"d{rng.integers(0, 3)}") for _ in range(14)]
        distinct = set(data)
        keys = []
        for size in range(1, 5):
            for s in combinations(range(4), size):
                if not any(set(k) <= set(s) for k in keys) and len({(r[4], *(r[i] for i in s)) for r in distinct}) == len(distinct):
                    keys.append(s)
        expected = {(",".join("abcd"[i] for i in s), sum(any(r[i] is None for i in s) for r in distinct)) for s in keys}
        found = candidate_keys(spark.createDataFrame(data, "a int, b int, c int, d int, TECHNICAL_DATE string"))
        assert {tuple(r) for r in found.collect()} == expected


def test_candidate_keys_tell_apart_where_a_null_stands(spark):
    data = [(None, "x", 1, "d"), ("x", None, 1, "d")]
    found = candidate_keys(spark.createDataFrame(data, "a string, b string, c int, TECHNICAL_DATE string"))
    assert rows(found) == [("a", 1), ("b", 1)]


def test_candidate_keys_shuffle_no_values(spark):
    data = [(i, f"name {i // 2}", i % 3, "d") for i in range(12)]
    found = candidate_keys(spark.createDataFrame(data, "ID int, NAME string, KIND int, TECHNICAL_DATE string"))
    shuffled = [part for part in plan_text(found).split("\n\n") if ") Exchange" in part]
    assert shuffled and not any("NAME#" in part for part in shuffled)
    assert rows(found) == [("ID", 0), ("NAME,KIND", 0)]


def test_feed_differences_by_date_and_key(spark):
    old = [(1, "A", 3, "2024-03-15"), (1, "B", 3, "2024-03-15"), (2, "A", None, "2024-03-15"), (3, "A", 1, "2024-03-15"), (None, "A", 1, "2024-03-15"), (9, "A", 1, "2024-03-14")]
    new = [(1, "B", "3", "2024-03-15"), (1, "A", "3", "2024-03-15"), (2, "a", "03", "2024-03-15"), (4, "A", "1", "2024-03-15")]
    found = feed_differences(
        spark.createDataFrame(old, "ID bigint, NAME string, FORM int, TECHNICAL_DATE string"), spark.createDataFrame(new, "ID bigint, Name string, FORM string, TECHNICAL_DATE string")
    )
    day = "2024-03-15"
    assert rows(found) == [(day, 2, "differs", "NAME,FORM"), (day, 3, "old_only", None), (day, 4, "new_only", None)]


def largest_partition(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_comparisons_use_more_partitions_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(reviews, "ROWS_PER_PARTITION", 100)
    days = "concat('2024-0', 2 + id % 2, '-1', id % 10) AS TECHNICAL_DATE"
    landing = spark.range(4000).selectExpr("id % 1000 AS ID", "concat('n', id) AS NAME", days)
    snapshot = spark.range(1000).selectExpr("id AS ID", "concat('c', id) AS NAME")
    for found in (backfill_differences(snapshot, landing, "2024-03-01"), feed_differences(landing, landing.withColumn("NAME", F.lit("x")))):
        assert found.count() >= 1000 and largest_partition(found) < 150
