"""Readers: configured sources, delimited text, register extract files and catalog tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from snapmerge.functions.dates import date_from_compact
from snapmerge.sources.specs import check_source_spec, parse_schema

REGISTER_COLUMNS: tuple[str, ...] = (
    # Header of the company register extract files, in file order.
    "ID",
    "COD_INMATRICULARE",
    "DENUMIRE",
    "DATA_INMATRICULARE",
    "EUID",
    "CUI",
    "ID_FORMA_JURIDICA",
    "ID_TIP_SOCIETATE",
    "ID_MOD_ADMIN",
)

# Register extract file names carry their load date: rc_firma_yyyyMMdd_bbbb.csv.
EXTRACT_DATE_PATTERN = r"_([0-9]{8})_[0-9]+\.[A-Za-z]+$"


# What text counts as a value of a type; everything else is NULL.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
DATE_OR_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def typed_text(text: Column, kind: T.DataType) -> Column:
    """A text field as a declared type, or NULL if it is not written as one.

    Whole numbers have digits only, decimal ones may have surrounding blanks, and dates and times are
    written ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.
    """
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(kind))
    if isinstance(kind, (T.FractionalType, T.DecimalType)):
        return F.when(text.rlike(DECIMAL_NUMBER), F.trim(text).try_cast(kind))
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.when(text.rlike(DATE_OR_TIME), text.try_cast("timestamp_ntz").try_cast(kind))
    return text.try_cast(kind)


def load_spec(reader: DataFrameReader | DataStreamReader, spec: Mapping[str, Any]) -> DataFrame:
    """Load a checked spec with a batch or streaming reader.

    Delimited text is read as text and converted by ``typed_text``, the same way for files and streams.
    Specs with a parsing mode other than the permissive one, or with date formats of their own, keep
    Spark's parser.
    """
    options, schema = {k.lower(): v for k, v in spec["options"].items()}, spec["schema"]
    reader = reader.format(spec["format"]).options(**spec["options"])
    own_parser = options.get("mode", "permissive").lower() != "permissive" or any(k.endswith("format") for k in options)
    as_text = schema is not None and spec["format"].lower() == "csv" and not own_parser
    if schema is not None:
        reader = reader.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema]) if as_text else schema)
    path = spec.get("path")
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*(typed_text(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema)) if as_text else df


def read_source(spark: SparkSession, spec: Mapping[str, Any]) -> DataFrame:
    """Read a source described by ``{format, path, options, schema}``.

    With a declared schema nothing is inferred, so the scan needs no extra pass over the files.
    """
    return load_spec(spark.read, check_source_spec(spec))


def csv_options(sep: str, header: bool = True, **extra: Any) -> dict[str, str]:
    """Options for delimited text read exactly: no trimming, ``""`` inside quotes is one quote,
    an empty field is NULL, a malformed field is NULL while the row's other fields stay."""
    opts = {
        "header": str(header).lower(),
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    opts.update({k: str(v) for k, v in extra.items()})
    return opts


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: Any,
    sep: str = ";",
    header: bool = True,
    **options: Any,
) -> DataFrame:
    """Delimited text with a header and a declared schema (``StructType``, JSON form or DDL).

    Fields that are not written as their type are NULL; see ``typed_text``.
    """
    return read_source(
        spark,
        {"format": "csv", "path": path, "options": csv_options(sep, header, **options), "schema": parse_schema(schema)},
    )


def read_csv_raw(spark: SparkSession, path: str, sep: str = "|", **options: Any) -> DataFrame:
    """Delimited text with names from the header and every value a nullable string.

    Empty fields are NULL, surplus fields are ignored, missing trailing fields are NULL and a
    header-only file is an empty table.
    """
    opts = csv_options(sep, True, inferSchema="false", **options)
    return spark.read.options(**opts).csv(path)


def read_extract_files(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] = REGISTER_COLUMNS,
    sep: str = "|",
    date_col: str = "TECHNICAL_DATE",
    date_pattern: str = EXTRACT_DATE_PATTERN,
    file_col: str | None = None,
) -> DataFrame:
    """Register extract files as string columns plus the load date taken from each file name.

    Every file's first line is its header. Lines may end in CRLF. The file name's ``yyyyMMdd`` becomes
    ``yyyy-MM-dd`` text in ``date_col``; a file whose name does not match gets NULL there. With
    ``file_col`` the path of each row's file is added under that name.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = spark.read.options(**csv_options(sep, True)).schema(schema).csv(path)
    return extract_columns(df, columns, date_col, date_pattern, file_col)


def extract_columns(
    df: DataFrame,
    columns: Sequence[str],
    date_col: str,
    date_pattern: str = EXTRACT_DATE_PATTERN,
    file_col: str | None = None,
) -> DataFrame:
    """Project parsed extract rows: the register columns, the load date from the file name and,
    optionally, the file path (used by batch and streaming readers alike)."""
    compact = F.regexp_extract(F.col("_metadata.file_name"), date_pattern, 1)
    cols = [F.col(f"`{c}`") for c in columns] + [date_from_compact(compact).alias(date_col)]
    if file_col:
        cols.append(F.col("_metadata.file_path").alias(file_col))
    return df.select(*cols)

