from snapmerge.operators.merge import upsert
from snapmerge.operators.reviews import column_changes, image_history, rows_without_parent, schema_drift
from tests.conftest import rows


def test_schema_drift_by_date(spark):
    current = spark.createDataFrame([], "ID long, Name string, n int, gone int")
    landing = spark.createDataFrame([(1, "a", "2", 1.5, d) for d in ("2024-03-01", "2024-03-01", "2024.03.02")], "ID long, NAME string, n string, more double, TECHNICAL_DATE string")
    assert rows(schema_drift(current, landing)) == [
        ("2024-03-01", "gone", "missing", "int", None), ("2024-03-01", "more", "added", None, "double"), ("2024-03-01", "n", "retyped", "int", "string"),
    ]
    assert schema_drift(current, current.selectExpr("*", "'2024-03-01' as TECHNICAL_DATE")).count() == 0


def test_column_changes_compare_sets_of_values(spark):
    before = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "x")], "ID long, v string")
    after = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "n"), (3, None), (4, "e"), (5, "f")], "ID long, v string")
    assert rows(column_changes(before, after)) == [("v", 4, 1, 1, 1)]


def test_image_history_equals_replayed_snapshots(spark):
    current = [(1, "a"), (2, "b"), (2, "b"), (None, "n")]
    loads = {"2024-03-01": [(1, "a"), (1, "a2"), (3, "c")], "2024-03-02": [(1, "a"), (None, "m")], "2024-03-04": [(1, "x"), (3, "c")], "2024-03-05": [(1, "a")]}
    landing = spark.createDataFrame([(*r, d) for d, rs in {**loads, "2024.03.06": [(2, "no")]}.items() for r in rs], "ID long, v string, TECHNICAL_DATE string")
    snapshot, seen = spark.createDataFrame(current, "ID long, v string"), [(None, set(current))]
    for date, delta in loads.items():
        snapshot = upsert(snapshot, spark.createDataFrame(delta, "ID long, v string"))
        seen.append((date, {tuple(r) for r in snapshot.collect()}))
    expected = []
    for image in set().union(*(held for _, held in seen)):
        start = None
        for k, (date, held) in enumerate(seen):
            if image in held and (k == 0 or image not in seen[k - 1][1]):
                start = date
            if image not in held and k and image in seen[k - 1][1]:
                expected.append((*image, start, date))
        if image in seen[-1][1]:
            expected.append((*image, start, None))
    found = image_history(spark.createDataFrame(current, "ID long, v string"), landing)
    assert sorted(map(str, rows(found))) == sorted(map(str, expected))


def test_rows_without_parent(spark):
    children = spark.createDataFrame([(1, 10), (2, 11), (3, None), (2, 11)], "ID long, FIRMA_ID long")
    parents = spark.createDataFrame([(10,), (None,)], "ID long")
    assert rows(rows_without_parent(children, parents, "FIRMA_ID")) == [(2, 11), (2, 11)]
