import os

from pyspark.sql import functions as F

from snapmerge.operators.preview import preview, show_preview
from snapmerge.plans.jobs import run_pipeline
from tests.conftest import plan_text


def test_typed_csv_to_derived_columns_to_json(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in")
    # Made-up person rows.
    with open(f"{tmp_dir}/in/people.csv", "w", encoding="utf-8") as f:
        f.write("Name;Age;Height;Born\nAna;17.5;160;2007-01-02 00:00:00\nDan;40;180;1984-05-06\n")
    spec = {
        "input": {"format": "csv", "path": f"{tmp_dir}/in", "options": {"header": True, "sep": ";"},
                  "schema": "Name string, Age double, Height int, Born date"},
        "transform": {"fields": [("audit_date", "current_timestamp()"), ("minor", "Age < 18")]},
        "output": {"format": "json", "path": f"{tmp_dir}/out", "mode": "overwrite"},
    }
    out = run_pipeline(spark, spec, transform=lambda df: df.withColumn("tall", F.col("Height") > 170), show_rows=5)
    assert out.columns == ["Name", "Age", "Height", "Born", "audit_date", "minor", "tall"]
    back = spark.read.schema(out.schema).json(f"{tmp_dir}/out")
    assert sorted((r.Name, r.minor, r.tall) for r in back.collect()) == [("Ana", True, False), ("Dan", False, True)]
    assert back.select("audit_date").distinct().count() == 1


def test_preview_order_is_repeatable_with_nulls_last(spark, capsys):
    df = spark.createDataFrame([(None, "z"), (2, "b"), (1, "c"), (1, "a")], "ID long, v string")
    got = [tuple(r) for r in preview(df, 3, ["ID"]).collect()]
    assert got == [(1, "a"), (1, "c"), (2, "b")]
    plan = plan_text(preview(df, 3, ["ID"]))
    assert "TakeOrderedAndProject" in plan
    show_preview(df.withColumn("v", F.lit("x" * 40)), 2, ["ID"])
    assert "x" * 40 in capsys.readouterr().out


def test_spec_with_options_beside_format_and_unknown_type(spark, tmp_dir):
    import pytest

    os.makedirs(f"{tmp_dir}/in")
    # Made-up person rows.
    with open(f"{tmp_dir}/in/people.csv", "w", encoding="utf-8") as f:
        f.write("Name;Age;Height;Born\nAna;12;150;2012-01-02 00:00:00\n")
    fields = [
        {"name": "Name", "type": "string", "nullable": False},
        {"name": "Age", "type": "double", "nullable": True},
        {"name": "Height", "type": "integer", "nullable": True},
        {"name": "Born", "type": "date", "nullable": True},
    ]
    spec = {
        "input": {"format": "csv", "header": True, "delimiter": ";", "path": f"{tmp_dir}/in", "schema": {"type": "struct", "fields": fields}},
        "transform": {"fields": [{"name": "audit_date", "expr": "current_timestamp()"}, {"name": "minor", "expr": "Age < 18"}]},
        "output": {"format": "json", "mode": "overwrite", "path": f"{tmp_dir}/out"},
    }
    out = run_pipeline(spark, spec, show_rows=0)
    assert [(r.Name, r.Age, r.minor) for r in out.collect()] == [("Ana", 12.0, True)]
    spec["input"]["schema"]["fields"][1]["type"] = "duble"
    with pytest.raises(ValueError):
        run_pipeline(spark, spec, show_rows=0)


def test_command_line_runs_a_pipeline_spec_file(spark, tmp_dir):
    import json

    from snapmerge.__main__ import main

    os.makedirs(f"{tmp_dir}/in")
    # Made-up person rows.
    with open(f"{tmp_dir}/in/people.csv", "w", encoding="utf-8") as f:
        f.write("Name;Age\nAna;12\nDan;40\n")
    spec = {
        "input": {"format": "csv", "header": True, "delimiter": ";", "path": f"{tmp_dir}/in", "schema": "Name string, Age double"},
        "transform": {"fields": [{"name": "minor", "expr": "Age < 18"}]},
        "output": {"format": "json", "mode": "overwrite", "path": f"{tmp_dir}/out"},
    }
    with open(f"{tmp_dir}/job.json", "w", encoding="utf-8") as f:
        json.dump(spec, f)
    assert main(["pipeline", "--spec", f"{tmp_dir}/job.json", "--show", "0"], spark) == ["Name", "Age", "minor"]
    back = spark.read.schema("Name string, Age double, minor boolean").json(f"{tmp_dir}/out")
    assert sorted((r.Name, r.minor) for r in back.collect()) == [("Ana", True), ("Dan", False)]
