import os

from pyspark.sql import functions as F
from snapmerge.streaming import start_extract_ingest, start_pipeline_stream
from snapmerge.workspace import unique_tag

HEADER = "ID|COD_INMATRICULARE|DENUMIRE|DATA_INMATRICULARE|EUID|CUI|ID_FORMA_JURIDICA|ID_TIP_SOCIETATE|ID_MOD_ADMIN"


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_extract_stream_restart_loses_and_repeats_nothing(spark, tmp_dir):
    db = f"s{unique_tag()}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_dir}/db'")
    table = f"{db}.firma"
    # Made-up register lines.
    write_text(f"{tmp_dir}/in/rc_firma_20240301_0000.csv", f"{HEADER}\n1|J1|A|d|e|c|3|1|1\n2|J2|\"B | C\"\n")
    q = start_extract_ingest(spark, f"{tmp_dir}/in", table, f"{tmp_dir}/ckpt")
    q.awaitTermination()
    write_text(f"{tmp_dir}/in/rc_firma_20240302_0000.csv", f"{HEADER}\r\n3|J3|D|d|e|c|3|1|1|\r\n\r\n")
    q = start_extract_ingest(spark, f"{tmp_dir}/in", table, f"{tmp_dir}/ckpt")
    q.awaitTermination()
    got = [(r.ID, r.DENUMIRE, r.ID_MOD_ADMIN, r.TECHNICAL_DATE) for r in spark.table(table).collect()]
    assert sorted(got) == [("1", "A", "1", "2024-03-01"), ("2", "B | C", None, "2024-03-01"), ("3", "D", "1", "2024-03-02")]


def test_pipeline_stream_appends_each_row_once(spark, tmp_dir):
    # Made-up person rows.
    spec = {"format": "csv", "path": f"{tmp_dir}/in", "options": {"header": "true", "sep": ";"}, "schema": "Name string, Age double"}
    fields = [("audit_date", "current_timestamp()"), ("minor", "Age < 18")]
    write_text(f"{tmp_dir}/in/a.csv", "Name;Age\nAna;17\nDan;\n")
    start_pipeline_stream(spark, spec, fields, f"{tmp_dir}/out", f"{tmp_dir}/ckpt").awaitTermination()
    write_text(f"{tmp_dir}/in/b.csv", "Name;Age\nIon;40\n")
    start_pipeline_stream(spark, spec, fields, f"{tmp_dir}/out", f"{tmp_dir}/ckpt").awaitTermination()
    back = spark.read.schema("Name string, Age double, audit_date timestamp, minor boolean").json(f"{tmp_dir}/out")
    assert sorted((r.Name, r.minor) for r in back.collect()) == [("Ana", True), ("Dan", None), ("Ion", False)]
    assert back.where(F.col("audit_date").isNull()).count() == 0


def test_replayed_extract_batch_repeats_nothing(spark, tmp_dir):
    from snapmerge.sources.readers import read_extract_files
    from snapmerge.streaming.files import FILE_COL, load_extract_batch

    db = f"s{unique_tag()}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_dir}/db'")
    table = f"{db}.firma"
    # Made-up register lines; the second day arrives in two files over two batches.
    write_text(f"{tmp_dir}/in/rc_firma_20240301_0000.csv", f"{HEADER}\n1|J1|A\n2|J2|B\n")
    write_text(f"{tmp_dir}/in/rc_firma_20240302_0000.csv", f"{HEADER}\n3|J3|C\n")
    write_text(f"{tmp_dir}/in/rc_firma_20240302_0001.csv", f"{HEADER}\n4|J4|D\n")
    log = f"{tmp_dir}/log"
    first = read_extract_files(spark, [f"{tmp_dir}/in/rc_firma_20240301_0000.csv", f"{tmp_dir}/in/rc_firma_20240302_0000.csv"], file_col=FILE_COL)
    second = read_extract_files(spark, [f"{tmp_dir}/in/rc_firma_20240302_0001.csv"], file_col=FILE_COL)
    load_extract_batch(spark, first, table, log, 0)
    load_extract_batch(spark, first, table, log, 0)
    spark.sql(f"INSERT INTO {table} (ID, TECHNICAL_DATE) VALUES ('9', '2024-03-02')")  # another job's row
    os.rename(f"{tmp_dir}/in/rc_firma_20240302_0000.csv", f"{tmp_dir}/archived.csv")
    load_extract_batch(spark, second, table, log, 1)
    expected = [("1", "2024-03-01"), ("2", "2024-03-01"), ("3", "2024-03-02"), ("4", "2024-03-02"), ("9", "2024-03-02")]
    assert sorted((r.ID, r.TECHNICAL_DATE) for r in spark.table(table).collect()) == expected


def test_interrupted_extract_batch_is_restored(spark, tmp_dir, monkeypatch):
    import pytest

    from snapmerge.sources.readers import read_extract_files
    from snapmerge.streaming import files

    db = f"s{unique_tag()}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_dir}/db'")
    table, log = f"{db}.firma", f"{tmp_dir}/log"
    # Made-up register lines.
    write_text(f"{tmp_dir}/in/rc_firma_20240301_0000.csv", f"{HEADER}\n1|J1|A\n")
    write_text(f"{tmp_dir}/in/rc_firma_20240301_0001.csv", f"{HEADER}\n2|J2|B\n")
    batches = [read_extract_files(spark, [f"{tmp_dir}/in/rc_firma_20240301_000{i}.csv"], file_col=files.FILE_COL) for i in (0, 1)]
    record = files.record_done

    def stop_before_done(spark, path, scope, items):
        if items[0].endswith("done"):
            raise RuntimeError("stopped")
        record(spark, path, scope, items)

    for i, batch in enumerate(batches):
        monkeypatch.setattr(files, "record_done", stop_before_done)
        with pytest.raises(RuntimeError):
            files.load_extract_batch(spark, batch, table, log, i)
        monkeypatch.setattr(files, "record_done", record)
        files.load_extract_batch(spark, batch, table, log, i)
        assert sorted(r.ID for r in spark.table(table).collect()) == ["1", "2"][: i + 1]
