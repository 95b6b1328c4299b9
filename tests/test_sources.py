import datetime as dt
import os

import pytest

from snapmerge.sources import (
    append_table,
    ingest_extract_files,
    ingest_table,
    overwrite_table,
    parse_schema,
    read_csv_raw,
    read_csv_typed,
    read_extract_files,
    read_source,
    save_table,
    write_sink,
)
from tests.conftest import rows


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_parse_schema_forms(spark):
    js = '{"type":"struct","fields":[{"name":"Name","type":"string","nullable":false},{"name":"Age","type":"double"}]}'
    assert [f.name for f in parse_schema(js).fields] == ["Name", "Age"]
    assert parse_schema("a int, b string").simpleString() == "struct<a:int,b:string>"
    with pytest.raises(ValueError):
        parse_schema('{"type":"struct","fields":[{"name":"Age","type":"duble"}]}')


def test_read_csv_raw_strings_nulls_and_surplus_fields(spark, tmp_dir):
    write_text(f"{tmp_dir}/a.csv", 'ID|NAME|CODE\n1|  x |7\n2||\n3|"a|b"|9|extra\n4\n')
    df = read_csv_raw(spark, f"{tmp_dir}/a.csv")
    assert df.dtypes == [("ID", "string"), ("NAME", "string"), ("CODE", "string")]
    assert rows(df) == [("1", "  x ", "7"), ("2", None, None), ("3", "a|b", "9"), ("4", None, None)]


def test_read_csv_raw_header_only_is_empty(spark, tmp_dir):
    write_text(f"{tmp_dir}/h.csv", "ID|NAME\n")
    df = read_csv_raw(spark, f"{tmp_dir}/h.csv")
    assert df.columns == ["ID", "NAME"] and df.count() == 0


def test_read_csv_typed_keeps_row_when_a_field_is_bad(spark, tmp_dir):
    # Made-up person rows for the test.
    write_text(
        f"{tmp_dir}/p.csv",
        "Name;Age;Height;Born\nAna; 48.0 ;172;1975-10-14 00:00:00\n ;n/a;1.72;1980-01-02\nDan;;tall;02/03/1990\n",
    )
    schema = "Name string, Age double, Height int, Born date"
    got = rows(read_csv_typed(spark, f"{tmp_dir}/p.csv", schema))
    assert got == [
        (" ", None, None, dt.date(1980, 1, 2)),
        ("Ana", 48.0, 172, dt.date(1975, 10, 14)),
        ("Dan", None, None, None),
    ]


def test_sink_overwrite_replaces_folder(spark, tmp_dir):
    a = spark.createDataFrame([(1, "a")], "id long, v string")
    b = spark.createDataFrame([(2, "b"), (2, "b")], "id long, v string")
    for df in (a, b):
        write_sink(df, {"format": "json", "path": f"{tmp_dir}/out", "mode": "overwrite"})
    back = read_source(spark, {"format": "json", "path": f"{tmp_dir}/out", "schema": "id long, v string"})
    assert rows(back) == [(2, "b"), (2, "b")]
    with pytest.raises(ValueError):
        write_sink(a, {"format": "json", "path": f"{tmp_dir}/x", "mode": "upsert"})


@pytest.mark.parametrize("fmt", ["json", "orc", "parquet", "csv"])
def test_round_trip_keeps_values(spark, tmp_dir, fmt):
    # Odd text on purpose: blanks, tabs, quotes, separators, non-ASCII letters, a long value.
    data = [(1, "  ȘȚ name\t", None), (2, 'a "q" | b', "x" * 5000), (None, "", "y")]
    df = spark.createDataFrame(data, "id long, a string, b string")
    opts = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    write_sink(df, {"format": fmt, "path": f"{tmp_dir}/{fmt}", "mode": "overwrite", "options": opts if fmt == "csv" else {}})
    back = read_source(spark, {"format": fmt, "path": f"{tmp_dir}/{fmt}", "schema": df.schema, "options": opts if fmt == "csv" else {}})
    expected = data if fmt != "csv" else [(1, "  ȘȚ name\t", None), (2, 'a "q" | b', "x" * 5000), (None, None, "y")]
    assert rows(back) == sorted(expected, key=lambda t: tuple((v is not None, v) for v in t))


def test_tables_overwrite_append_and_partitioned_ingest(spark, tmp_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_io LOCATION '{tmp_dir}/db'")
    save_table(spark.createDataFrame([(1, "a")], "ID long, v string"), "t_io.x")
    append_table(spark, spark.createDataFrame([("b", 2)], "v string, ID long"), "t_io.x")
    assert rows(spark.table("t_io.x")) == [(1, "a"), (2, "b")]
    overwrite_table(spark.createDataFrame([("z",)], "w string"), "t_io.x")
    assert spark.table("t_io.x").columns == ["w"]
    landing = spark.createDataFrame([(1, "2024-03-01"), (2, "2024.03.01"), (3, "2024-03-01")], "ID long, TECHNICAL_DATE string")
    ingest_table(spark, landing, "t_io.landing", "TECHNICAL_DATE")
    parts = sorted(r[0] for r in spark.sql("SHOW PARTITIONS t_io.landing").collect())
    assert parts == ["TECHNICAL_DATE=2024-03-01", "TECHNICAL_DATE=2024.03.01"]
    assert rows(spark.table("t_io.landing")) == [(1, "2024-03-01"), (2, "2024.03.01"), (3, "2024-03-01")]
    spark.sql("DROP DATABASE t_io CASCADE")


HEADER = "ID|COD_INMATRICULARE|DENUMIRE|DATA_INMATRICULARE|EUID|CUI|ID_FORMA_JURIDICA|ID_TIP_SOCIETATE|ID_MOD_ADMIN"


def parse_line(line):
    """Brute-force reading of one extract line: quoted fields, "" as a quote, empty as NULL."""
    fields, cur, inside, quoted = [], "", False, False
    i = 0
    while i < len(line):
        ch = line[i]
        if inside:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur += '"'
                i += 1
            elif ch == '"':
                inside = False
            else:
                cur += ch
        elif ch == '"' and cur == "":
            inside, quoted = True, True
        elif ch == "|":
            fields.append(cur if cur or quoted else None)
            cur, quoted = "", False
        else:
            cur += ch
        i += 1
    fields.append(cur if cur or quoted else None)
    return (fields + [None] * 9)[:9]


def test_extract_files_match_brute_force(spark, tmp_dir):
    # Made-up register lines: CRLF endings, a quoted name with the separator, a surplus field,
    # a short line, a blank line and a junk line.
    files = {
        "rc_firma_20240301_0000.csv": [HEADER, "1|J1/1/2001|ALFA SRL|2001-01-01 00:00:00.0|ROONRC.J1/1/2001|123|3|1|2", "", "<html>"],
        "rc_firma_20240302_0001.csv": [HEADER, '2|J2/2/2002|"BETA | SUCURSALA"|2002-02-02|E|RO45|3|2|1|', "3|J3/3/2003|GAMMA"],
    }
    crlf = {"rc_firma_20240302_0001.csv"}
    for name, lines in files.items():
        end = "\r\n" if name in crlf else "\n"
        write_text(f"{tmp_dir}/in/{name}", end.join(lines) + end)
    got = read_extract_files(spark, f"{tmp_dir}/in")
    expected = []
    for name, lines in files.items():
        date = f"{name[9:13]}-{name[13:15]}-{name[15:17]}"
        expected += [tuple(parse_line(line)) + (date,) for line in lines[1:] if line != ""]
    assert rows(got) == sorted(expected, key=lambda t: tuple((v is not None, v) for v in t))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_ext LOCATION '{tmp_dir}/db'")
    report = ingest_extract_files(spark, f"{tmp_dir}/in", "t_ext.firma")
    assert spark.table("t_ext.firma").count() == len(expected)
    assert sorted((r.FILE_NAME, r.field_count) for r in report.collect()) == [
        ("rc_firma_20240301_0000.csv", 1),
        ("rc_firma_20240302_0001.csv", 3),
        ("rc_firma_20240302_0001.csv", 10),
    ]
    spark.sql("DROP DATABASE t_ext CASCADE")



def test_partitioned_sink_and_text_source(spark, tmp_dir):
    df = spark.createDataFrame([(1, "2024-03-01"), (2, "2024.03.01"), (3, "2024-03-01")], "ID long, TECHNICAL_DATE string")
    write_sink(df, {"format": "parquet", "path": f"{tmp_dir}/p", "mode": "overwrite", "partition_by": "TECHNICAL_DATE"})
    parts = sorted(d for d in os.listdir(f"{tmp_dir}/p") if d.startswith("TECHNICAL_DATE="))
    assert parts == ["TECHNICAL_DATE=2024-03-01", "TECHNICAL_DATE=2024.03.01"]
    back = read_source(spark, {"format": "parquet", "path": f"{tmp_dir}/p", "schema": "ID long, TECHNICAL_DATE string"})
    assert rows(back) == [(1, "2024-03-01"), (2, "2024.03.01"), (3, "2024-03-01")]
    write_text(f"{tmp_dir}/t/a.txt", "one\n\ntwo\n")
    assert [r.value for r in read_source(spark, {"format": "text", "path": f"{tmp_dir}/t"}).collect()] == ["one", "", "two"]


def test_append_pads_missing_columns_and_rejects_new_ones(spark, tmp_dir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_app LOCATION '{tmp_dir}/db'")
    save_table(spark.createDataFrame([(1, "a", 3)], "ID long, v string, n int"), "t_app.x")
    append_table(spark, spark.createDataFrame([("b", 2)], "V string, id long"), "t_app.x")
    assert rows(spark.table("t_app.x")) == [(1, "a", 3), (2, "b", None)]
    with pytest.raises(ValueError):
        append_table(spark, spark.createDataFrame([(3, "c", 1, "new")], "ID long, v string, n int, extra string"), "t_app.x")
    assert spark.table("t_app.x").count() == 2
    spark.sql("DROP DATABASE t_app CASCADE")


def test_typed_text_takes_only_the_declared_forms(spark, tmp_dir):
    # Made-up person rows: each line has one odd form for age, height and birth date.
    from snapmerge.sources.readers import read_csv_typed

    odd = [("12d", "1.72", "1990"), ("0x1p3", "170 ", "1990-05"), ("NaN", "tall", "1990-1-2"), ("Infinity", "", "1990-05-12 junk"), ("n/a", "9999999999", "1990-02-30"), ("", "1e2", "12/05/1990")]
    good = [(" 34.5 ", "170", "1990-05-12"), (".5", "-1", "1990-05-12 10:30:00")]
    with open(f"{tmp_dir}/people.csv", "w") as f:
        f.write("Name;Age;Height;Born\n" + "".join(f" x ;{';'.join(r)}\n" for r in odd + good))
    people = read_csv_typed(spark, f"{tmp_dir}/people.csv", "Name string, Age double, Height int, Born date").collect()
    assert {tuple(r) for r in people[:6]} == {(" x ", None, None, None)}
    assert [(r.Age, r.Height, str(r.Born)) for r in people[6:]] == [(34.5, 170, "1990-05-12"), (0.5, -1, "1990-05-12")]
