"""Staged daily close CSV files.

Each staged object is one row ``(file_name, landed_at, content)``. A file's
content is split into lines at CRLF, LF or CR; the first line is the header and
fields bind to ``company``, ``date`` and ``close_price`` by exact header name,
so reordered columns and extra columns are harmless and a header that lacks one
of the three rejects the whole file.

Validation looks only at the header inside the file's own row. Data lines are
exploded into rows first and parsed with plain column expressions, so the
per-line work runs in whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.coerce import add_timestamp, add_whole_number, fence
from pricelake.functions.partitions import spread
from pricelake.functions.text import CSV_FIELD, csv_fields, split_lines, unquote

REQUIRED_COLUMNS = ["company", "date", "close_price"]

ACCEPTED = "accepted"
EMPTY = "empty"
REJECTED = "rejected"


def with_lines(files: DataFrame) -> DataFrame:
    """Adds ``header`` (array of names, null for a zero-byte file), ``data_lines``
    and the validation columns ``verdict``, ``data_rows`` and ``extra_columns``."""
    lines = split_lines("content")
    lacks_required = F.lit(False)
    for name in REQUIRED_COLUMNS:
        lacks_required = lacks_required | ~F.array_contains(F.col("header"), F.lit(name))
    required = F.array(*[F.lit(n) for n in REQUIRED_COLUMNS])
    return (
        spread(files)
        .withColumn("__lines", lines)
        .withColumn("header", F.when(F.size("__lines") > 0, csv_fields(F.element_at("__lines", 1))))
        .withColumn(
            "data_lines",
            F.when(F.size("__lines") > 1, F.slice("__lines", 2, F.size("__lines") - 1)).otherwise(
                F.array().cast("array<string>")
            ),
        )
        .drop("__lines")
        .withColumn("data_rows", F.size("data_lines").cast("bigint"))
        .withColumn(
            "verdict",
            F.when(F.col("header").isNotNull() & lacks_required, F.lit(REJECTED))
            .when(F.col("data_rows") == 0, F.lit(EMPTY))
            .otherwise(F.lit(ACCEPTED)),
        )
        .withColumn(
            "extra_columns",
            F.coalesce(
                F.filter("header", lambda x: ~F.array_contains(required, x)),
                F.array().cast("array<string>"),
            ),
        )
    )


def validate_daily_files(files: DataFrame) -> DataFrame:
    """One row per staged file: ``file_name, verdict, data_rows, extra_columns``."""
    return with_lines(files).select("file_name", "verdict", "data_rows", "extra_columns")


def file_lines(files: DataFrame, keep_all_files: bool = False) -> DataFrame:
    """One row per data line of each accepted file: ``file_name, landed_at,
    verdict, data_rows, line_no, company, date, close_price``.

    With ``keep_all_files`` every file also appears once with null line columns
    when it has no parsed line (empty and rejected files), for per-file counts.
    Fields are split once per line, then picked by header position, unquoted
    and emptied to null in separate projections so no split is repeated.
    """
    v = with_lines(files).drop("content")
    lines = F.when(F.col("verdict") == ACCEPTED, F.col("data_lines")).otherwise(F.array().cast("array<string>"))
    gen = F.posexplode_outer(lines) if keep_all_files else F.posexplode(lines)
    x = v.select("file_name", "landed_at", "verdict", "data_rows", "header", gen.alias("pos", "line"))
    x = x.withColumn("__fields", F.regexp_extract_all(F.col("line"), F.lit(CSV_FIELD), 1))
    for name in REQUIRED_COLUMNS:
        idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
        x = x.withColumn(f"__raw_{name}", F.try_element_at(F.col("__fields"), idx))
    for name in REQUIRED_COLUMNS:
        x = x.withColumn(f"__unq_{name}", unquote(F.col(f"__raw_{name}")))
    return x.select(
        "file_name",
        "landed_at",
        "verdict",
        "data_rows",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        *[
            F.when(F.col(f"__unq_{n}") == "", F.lit(None).cast("string")).otherwise(F.col(f"__unq_{n}")).alias(n)
            for n in REQUIRED_COLUMNS
        ],
    )


def typed_rows(files: DataFrame, keep_all_files: bool = False) -> DataFrame:
    """Data lines with the raw field text and the typed ``whole_price`` and
    ``close_date`` (null when bad)."""
    rows = file_lines(files, keep_all_files)
    typed = add_timestamp(add_whole_number(rows, "close_price", "whole_price"), "date", "close_date", as_date=True)
    return fence(typed)


def scan_daily_files(files: DataFrame) -> DataFrame:
    """Raw text rows of every accepted file, bound by header name:
    ``file_name, line_no, company, date, close_price`` (empty fields are null)."""
    return file_lines(files).select("file_name", "line_no", "company", "date", "close_price")


def register_daily_csv(spark: SparkSession, files: DataFrame, name: str = "daily_csv") -> DataFrame:
    """Expose the raw rows of the staged files to Spark SQL as ``name``."""
    scan_daily_files(files).createOrReplaceTempView(name)
    return spark.table(name)


def read_staged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged text files below ``folder`` (a path or glob) as ``file_name,
    landed_at, content`` rows, one per file, content unchanged; ``landed_at``
    is the file's modification time."""
    t = spark.read.text(folder, wholetext=True)
    return t.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("content"),
        *[c for c in t.columns if c != "value"],
    )


def register_staged_csv_folder(spark: SparkSession, folder: str, name: str = "staged_daily_csv") -> DataFrame:
    """Expose staged CSV files in place (a folder or glob) to Spark SQL as
    ``name``: their raw text rows bound by header name, re-read on every query."""
    return register_daily_csv(spark, read_staged_texts(spark, folder), name)
