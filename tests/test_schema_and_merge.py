from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapmerge.functions.schema import align
from snapmerge.operators.merge import delta_for, retain_unmatched, union_by_name, upsert
from tests.conftest import plan_text, rows


def test_rows_replaced_whole_missing_column_becomes_null(spark):
    cur = spark.createDataFrame([(1, "a", "x")], "ID long, v string, w string")
    delta = spark.createDataFrame([(1, None)], "ID long, v string")
    assert rows(upsert(cur, delta)) == [(1, None, None)]


def test_keys_absent_from_delta_survive(spark):
    cur = spark.createDataFrame([(1, "a")], "ID long, v string")
    delta = spark.createDataFrame([], "ID long, v string")
    assert rows(upsert(cur, delta)) == [(1, "a")]


def test_duplicates_are_kept_and_replaced_as_a_group(spark):
    cur = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c")], "ID long, v string")
    delta = spark.createDataFrame([(1, "x"), (1, "y")], "ID long, v string")
    assert rows(upsert(cur, delta)) == [(1, "x"), (1, "y"), (2, "c"), (2, "c")]


def test_null_keys_never_match(spark):
    cur = spark.createDataFrame([(None, "n")], "ID long, v string")
    delta = spark.createDataFrame([(None, "m")], "ID long, v string")
    assert rows(upsert(cur, delta)) == [(None, "m"), (None, "n")]


def test_column_order_is_current_then_delta_only(spark):
    cur = spark.createDataFrame([("a", 1)], "v string, ID long")
    delta = spark.createDataFrame([("z", 2, "b")], "z string, ID long, v string")
    out = upsert(cur, delta)
    assert out.columns == ["v", "ID", "z"]
    assert rows(out) == [("a", 1, None), ("b", 2, "z")]


def test_new_column_keeps_delta_type_or_becomes_string(spark):
    cur = spark.createDataFrame([(1,)], "ID long")
    delta = spark.createDataFrame([(2, 7)], "ID long, n int")
    assert dict(upsert(cur, delta).dtypes)["n"] == "int"
    as_text = upsert(cur, delta, new_columns_as_string=True)
    assert dict(as_text.dtypes)["n"] == "string"
    assert rows(as_text) == [(1, None), (2, "7")]


def test_shared_column_takes_current_type(spark):
    cur = spark.createDataFrame([(1, "007")], "ID long, v string")
    delta = spark.createDataFrame([(2, 5)], "ID long, v int")
    out = upsert(cur, delta)
    assert dict(out.dtypes)["v"] == "string"
    assert rows(out) == [(1, "007"), (2, "5")]


def test_names_match_ignoring_case_keeping_current_spelling(spark):
    cur = spark.createDataFrame([(1, "a")], "ID long, Name string")
    delta = spark.createDataFrame([(2, "b")], "id long, NAME string")
    out = upsert(cur, delta)
    assert out.columns == ["ID", "Name"]
    assert rows(out) == [(1, "a"), (2, "b")]


def test_malformed_retyped_value_fails_under_ansi(spark):
    cur = spark.createDataFrame([(1, 3)], "ID long, v int")
    delta = spark.createDataFrame([(2, "x3")], "ID long, v string")
    with pytest.raises(Exception):
        upsert(cur, delta).collect()


def test_nested_drift_is_rejected(spark):
    cur = spark.createDataFrame([(1, (1, "a"))], "ID long, s struct<a:int,b:string>")
    delta = spark.createDataFrame([(1, ("a", 1))], "ID long, s struct<b:string,a:int>")
    with pytest.raises(ValueError):
        align(cur, delta)


def test_empty_current_yields_delta(spark):
    cur = spark.createDataFrame([], "ID long, v string")
    delta = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "ID long, v string")
    assert rows(upsert(cur, delta)) == rows(delta)


def test_retain_keeps_column_order(spark):
    cur = spark.createDataFrame([("a", 1), ("b", 2)], "v string, ID long")
    delta = spark.createDataFrame([(2,)], "ID long")
    out = retain_unmatched(cur, delta)
    assert out.columns == ["v", "ID"]
    assert rows(out) == [("a", 1)]


def test_delta_for_compares_text_exactly(spark):
    landing = spark.createDataFrame(
        [(1, "2024-03-12"), (2, "2024.03.12"), (3, "2024-03-13")], "ID long, TECHNICAL_DATE string"
    )
    out = delta_for(landing, "2024-03-12")
    assert out.columns == ["ID"]
    assert rows(out) == [(1,)]


def test_union_by_name_matches_names_not_positions(spark):
    a = spark.createDataFrame([(1, "007")], "ID long, v string")
    b = spark.createDataFrame([(5, 2)], "v int, ID long")
    out = union_by_name(a, b)
    assert out.columns == ["ID", "v"]
    assert rows(out) == [(1, "007"), (2, "5")]


def test_multi_column_keys(spark):
    cur = spark.createDataFrame([(1, 1, "a"), (1, 2, "b")], "k1 long, k2 long, v string")
    delta = spark.createDataFrame([(1, 2, "z")], "k1 long, k2 long, v string")
    assert rows(upsert(cur, delta, ["k1", "k2"])) == [(1, 1, "a"), (1, 2, "z")]


def brute_force_upsert(cur, delta):
    delta_keys = {k for k, _ in delta if k is not None}
    return [r for r in cur if r[0] is None or r[0] not in delta_keys] + list(delta)


bag = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", "c"])), max_size=12)


@settings(max_examples=25, deadline=None)
@given(bag, bag)
def test_upsert_matches_brute_force(spark, cur_rows, delta_rows):
    cur = spark.createDataFrame(cur_rows, "ID long, v string")
    delta = spark.createDataFrame(delta_rows, "ID long, v string")
    out = upsert(cur, delta)
    assert Counter(tuple(r) for r in out.collect()) == Counter(brute_force_upsert(cur_rows, delta_rows))
    # An empty delta changes nothing; re-merging the same delta is idempotent for non-NULL keys.
    assert Counter(tuple(r) for r in upsert(cur, delta.limit(0)).collect()) == Counter(cur_rows)
    twice = [tuple(r) for r in upsert(out, delta).collect() if r[0] is not None]
    once = [tuple(r) for r in out.collect() if r[0] is not None]
    assert Counter(twice) == Counter(once)


def test_merge_plan_prunes_and_stays_in_the_jvm(spark, tmp_dir):
    landing = spark.createDataFrame(
        [(i % 7, f"n{i}", "2024-03-1" + str(i % 3)) for i in range(60)], "ID long, name string, TECHNICAL_DATE string"
    )
    landing.write.partitionBy("TECHNICAL_DATE").parquet(f"{tmp_dir}/landing")
    spark.createDataFrame([(i, f"c{i}") for i in range(10)], "ID long, name string").write.parquet(f"{tmp_dir}/current")
    cur = spark.read.parquet(f"{tmp_dir}/current")
    out = upsert(cur, delta_for(spark.read.parquet(f"{tmp_dir}/landing"), "2024-03-11"))
    plan = plan_text(out)
    assert "PartitionFilters: [isnotnull(TECHNICAL_DATE" in plan and "= 2024-03-11" in plan
    assert "ReadSchema: struct<ID:bigint>" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert out.where(F.col("ID").isNull()).count() == 0


def test_sort_merge_and_skew_split_paths_give_the_same_rows(spark):
    # A hot key holding a third of the snapshot and of the delta, plus NULL keys and duplicates.
    cur_rows = [(7, f"c{i}") for i in range(300)] + [(i, f"c{i}") for i in range(600)] + [(None, "n")] * 5
    delta_rows = [(7, f"d{i}") for i in range(200)] + [(i, "d") for i in range(0, 1200, 3)] + [(None, "m")] * 3
    cur = spark.createDataFrame(cur_rows, "ID long, v string").repartition(6)
    delta = spark.createDataFrame(delta_rows, "ID long, v string").repartition(6)
    expected = Counter(brute_force_upsert(cur_rows, delta_rows))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = upsert(cur, delta)
        assert Counter(tuple(r) for r in out.collect()) == expected
        plan = plan_text(out)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert "skew=true" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert Counter(tuple(r) for r in upsert(cur, delta).collect()) == expected


def test_case_sensitive_sessions_treat_other_spellings_as_new_columns(spark):
    cur = spark.createDataFrame([(1, "a")], "ID long, Name string")
    delta = spark.createDataFrame([(1, "b")], "ID long, NAME string")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        out = upsert(cur, delta)
        assert out.columns == ["ID", "Name", "NAME"]
        assert rows(out) == [(1, None, "b")]
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
