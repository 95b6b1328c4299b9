import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapmerge.functions.dates import check_load_date, date_from_compact, is_iso_date
from snapmerge.functions.derive import derive_columns
from snapmerge.functions.text import field_count, strip_carriage_return


def test_fields_apply_in_sequence(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = derive_columns(df, [("x", "x + 1"), ("y", "x * 10")])
    assert out.columns == ["x", "y"]
    assert out.collect()[0] == (2, 20)


def test_existing_name_is_replaced_in_place(spark):
    df = spark.createDataFrame([(1, "a", 3)], "a int, b string, c int")
    assert derive_columns(df, [("b", "upper(b)")]).columns == ["a", "b", "c"]


def test_empty_field_list_returns_input(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert derive_columns(df, []) is df
    assert derive_columns(df, None) is df


def test_fields_accept_mappings_and_reject_incomplete(spark):
    df = spark.createDataFrame([(17.0,), (None,)], "Age double")
    out = derive_columns(df, [{"name": "minor", "expression": "Age < 18"}])
    assert [r.minor for r in out.collect()] == [True, None]
    with pytest.raises(ValueError):
        derive_columns(df, [{"name": "minor"}])


def test_is_iso_date(spark):
    values = ["2024-03-12", "2024.03.12", "2024-02-30", "2024-3-12", "20240312", None, "2024-02-29", " 2024-03-12"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(is_iso_date("d")).collect()]
    assert got == [True, False, False, False, False, False, True, False]


def test_check_load_date():
    assert check_load_date("2020-03-24") == "2020-03-24"
    for bad in ["20200324", "2020-3-4", "2020-02-30", "", None, "2020.03.24"]:
        with pytest.raises(ValueError):
            check_load_date(bad)


def test_date_from_compact(spark):
    df = spark.createDataFrame([("20240301",), ("2024031",), (None,)], "c string")
    assert [r[0] for r in df.select(date_from_compact(F.col("c"))).collect()] == ["2024-03-01", None, None]


def count_fields(line, sep="|", quote='"'):
    """Plain state machine: separators outside quotes, each quote toggling the quoted state."""
    inside, n = False, 1
    for ch in line:
        if ch == quote:
            inside = not inside
        elif ch == sep and not inside:
            n += 1
    return n


def test_field_count_examples(spark):
    lines = ['a|b|c', 'a|"b|c"|d', '"a""b"|c', 'junk', 'a|"open|quote', 'a|b|', '""|""']
    df = spark.createDataFrame([(line,) for line in lines], "l string")
    assert [r[0] for r in df.select(field_count(F.col("l"))).collect()] == [3, 3, 2, 1, 2, 3, 2]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab|" ', max_size=12), min_size=1, max_size=8))
def test_field_count_matches_state_machine(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "l string")
    assert [r[0] for r in df.select(field_count(F.col("l"))).collect()] == [count_fields(line) for line in lines]


def test_strip_carriage_return(spark):
    df = spark.createDataFrame([("a|b\r",), ("a\rb",)], "l string")
    assert [r[0] for r in df.select(strip_carriage_return(F.col("l"))).collect()] == ["a|b", "a\rb"]


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    from snapmerge.workspace import checkpoint_root, scratch_folder

    root = checkpoint_root(spark)
    a, b = scratch_folder(spark, "x y"), scratch_folder(spark, "x y")
    assert a.startswith(root + "/snapmerge/x_y-") and a != b
