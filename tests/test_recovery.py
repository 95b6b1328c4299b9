import pytest
from pyspark.sql import functions as F

from snapmerge.functions.schema import align
from snapmerge.functions.text import strip_carriage_return
from snapmerge.workspace import _temporary_folder


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_retyped_columns_convert_exactly_or_fail(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for value, given, wanted, result in [
            (1.7, "double", "int", None), (2.0, "double", "int", 2), ("12x", "string", "int", None), ("007", "string", "int", 7), (None, "string", "int", None), (3_000_000_000, "long", "int", None),
        ]:
            current = spark.createDataFrame([], f"ID long, v {wanted}")
            delta = align(current, spark.createDataFrame([(1, value)], f"ID long, v {given}"))[1]
            if result is None and value is not None:
                with pytest.raises(Exception, match="cannot convert exactly"):
                    delta.collect()
            else:
                assert delta.first().v == result
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_one_carriage_return_is_dropped(spark):
    lines = spark.createDataFrame([("a\r\r",), ("a\r",), ("a",)], "line string")
    assert [r[0] for r in lines.select(strip_carriage_return(F.col("line"))).collect()] == ["a\r", "a", "a"]


def test_clusters_need_a_shared_scratch_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        _temporary_folder("spark://host:7077")


def leave_files_of_a_killed_write(spark, resource, zone):
    """What a driver leaves that was killed while it wrote a table: some of its files, and no table."""
    name = resource.qualified(zone)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    folder = f"{spark.catalog.getDatabase(resource.db.zone(zone)).locationUri}/{resource.table}"
    spark.createDataFrame([(99, "half written")], "ID long, v string").write.mode("append").parquet(folder)
