"""Snapshots in layers: each load date adds its rows, and nothing published before is written again."""

import pytest
from conftest import rows
from snapmerge.plans.layers import layers_table
from snapmerge.streaming import landing

FEED = "ID long, v string, TECHNICAL_DATE string"


def files(spark, resource):
    return {r[0] for r in spark.table(layers_table(resource)).select("_metadata.file_path").distinct().collect()}


def staged_dates(spark, resource):
    return {r[0][7:] for r in spark.table(resource.staging).select("snapshot_layer").distinct().collect()}


def test_large_batches_are_staged_in_lots():
    counts = {"2024-03-02": 50, "2024-03-01": 40, "2024-03-03": 500, "2024-03-04": 10, "2024-03-05": 90}
    assert landing._lots(counts, 100) == [["2024-03-01", "2024-03-02"], ["2024-03-03"], ["2024-03-04", "2024-03-05"]]
    assert landing._lots({}, 100) == []
