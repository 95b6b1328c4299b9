"""Snapshots in buckets, changes in any order, compaction and comparison by checksums, against plain versions."""

import os
import re
from collections import Counter

import pytest
from conftest import rows
from pyspark.sql import functions as F

from snapmerge.functions.dates import is_iso_date
from snapmerge.operators.compare import row_differences, table_differences
from snapmerge.plans import compaction
from snapmerge.plans.register_zones import publish_changed_buckets
from snapmerge.plans.tables import read_table

FEED = "ID long, v string, TECHNICAL_DATE string"


def data_files(table):
    return set(table.select("_metadata.file_path", "key_bucket").distinct().toPandas().itertuples(index=False, name=None))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_bucket_log_equals_whole_merges(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    held = [r.ID for r in read_table(spark, folder, "firm_current").select("ID").collect()]
    changes = {}
    valid = read_table(spark, folder, "firm_landing").where(is_iso_date(F.col("TECHNICAL_DATE"))).select("TECHNICAL_DATE", "ID")
    for date, i in valid.collect():
        changes.setdefault(date, []).append(i)
    bucket = lambda i: -1 if i is None else i % 200
    expected = []
    for date in sorted(changes):
        new = changes[date]
        replaced = {i for i in new if i is not None}
        held = [i for i in held if i not in replaced] + new
        sizes, sent, keys = Counter(map(bucket, held)), Counter(map(bucket, new)), Counter(map(bucket, {i for i in held if i is not None}))
        expected += [(date, b, sent[b], sizes[b], keys[b]) for b in sent]
    assert expected and rows(publish_changed_buckets(spark, folder)) == sorted(expected)


def test_checksums_find_every_difference(spark):
    before = spark.range(500).selectExpr("nullif(id % 300, 7) as ID", "cast(id % 300 as string) as v")
    extra = spark.createDataFrame([(4, "4"), (None, "new"), (900, None)], "ID long, v string")
    after = before.where("ID is null or ID <> 20").union(extra)
    found = rows(table_differences(before, after, buckets=50))
    assert found == rows(row_differences(before, after))
    assert found == [(None, "new", 0, 1), (4, "4", 2, 3), (20, "20", 2, 0), (900, None, 0, 1)]
    assert table_differences(before, before.repartition(3)).isEmpty()
