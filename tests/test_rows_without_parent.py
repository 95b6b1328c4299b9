"""Rows whose parent is missing, after each load date."""

from conftest import rows

from snapmerge.operators.reviews import rows_without_parent_by_date


def test_rows_without_parent_are_found_for_every_date(spark):
    parents = spark.createDataFrame([(1, ""), (None, ""), (2, "2024-03-02")], "ID long, since string")
    held = [(10, 1, ""), (11, 2, ""), (12, 9, ""), (12, 9, ""), (12, 1, "2024-03-03"), (None, 8, "2024-03-02"), (13, None, "")]
    found = rows_without_parent_by_date(spark.createDataFrame(held, "ID long, p long, since string"), parents, ["2024-03-01", "2024-03-02", "2024-03-03"], "p")
    assert rows(found) == sorted(
        [("2024-03-01", 11, 2), *[("2024-03-01", 12, 9)] * 2, ("2024-03-02", None, 8), *[("2024-03-02", 12, 9)] * 2, ("2024-03-03", None, 8)],
        key=lambda r: (r[0], r[1] or 0),
    )
