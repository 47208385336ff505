"""Typing, cleaning and per-file counts of daily close rows.

A row is bad when its price is not a whole number (WHOLE is null), or when it
has a price but no valid ISO close date; each bad row counts once, under the
first reason. Per-file counts are one aggregation by file name, combined on
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.sources.daily_files import ACCEPTED, EMPTY, typed_rows

CLOSE_COLUMNS = ["file_name", "line_no", "company", "close_date", "close_price", "p_year"]


def coerce_prices(files: DataFrame) -> DataFrame:
    """``file_name, line_no, close_price, whole_price`` for every data row."""
    return typed_rows(files).select("file_name", "line_no", "close_price", "whole_price")


def coerce_dates(files: DataFrame) -> DataFrame:
    """``file_name, line_no, date, close_date`` for every data row."""
    return typed_rows(files).select("file_name", "line_no", "date", "close_date")


def clean_closes(files: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Rows with both a whole price and a valid date, typed for the close table.

    The company text is kept unchanged (null included). With ``keep_landing``
    the file's ``landed_at`` is kept for load ordering.
    """
    rows = typed_rows(files).filter(F.col("whole_price").isNotNull() & F.col("close_date").isNotNull())
    out = rows.select(
        "file_name",
        "line_no",
        "company",
        "close_date",
        F.col("whole_price").alias("close_price"),
        F.year("close_date").cast("int").alias("p_year"),
        "landed_at",
    )
    return out if keep_landing else out.drop("landed_at")


def file_counts(files: DataFrame) -> DataFrame:
    """Per staged file: ``file_name, landed_at, verdict, data_rows,
    bad_price_rows, bad_date_rows`` (one small aggregation by file)."""
    return counts_of_typed(typed_rows(files, keep_all_files=True))


def clean_of_typed(t: DataFrame) -> DataFrame:
    """Clean close rows (with ``landed_at``) from typed lines."""
    ok = F.col("line_no").isNotNull() & F.col("whole_price").isNotNull() & F.col("close_date").isNotNull()
    return t.filter(ok).select(
        "file_name",
        "line_no",
        "company",
        "close_date",
        F.col("whole_price").alias("close_price"),
        F.year("close_date").cast("int").alias("p_year"),
        "landed_at",
    )


def counts_of_typed(t: DataFrame) -> DataFrame:
    """Per-file counts from typed lines that keep one null line for files
    without parsed lines (see ``typed_rows(keep_all_files=True)``)."""
    has_line = F.col("line_no").isNotNull()
    return t.groupBy("file_name").agg(
        F.first("landed_at").alias("landed_at"),
        F.first("verdict").alias("verdict"),
        F.first("data_rows").alias("data_rows"),
        F.count_if(has_line & F.col("whole_price").isNull()).alias("bad_price_rows"),
        F.count_if(has_line & F.col("whole_price").isNotNull() & F.col("close_date").isNull()).alias("bad_date_rows"),
    )


def bad_row_counts(files: DataFrame) -> DataFrame:
    """Per accepted or empty file: ``source_rows, bad_price_rows, bad_date_rows,
    clean_rows``."""
    c = file_counts(files).filter(F.col("verdict").isin(ACCEPTED, EMPTY))
    return c.select(
        "file_name",
        F.col("data_rows").alias("source_rows"),
        "bad_price_rows",
        "bad_date_rows",
        (F.col("data_rows") - F.col("bad_price_rows") - F.col("bad_date_rows")).alias("clean_rows"),
    )


def strict_close_casts(files: DataFrame) -> DataFrame:
    """Early all-or-nothing typing: an accepted file fails as a whole when any
    row has a bad price or date. ``file_name, failed, first_bad_line, typed_rows``."""
    t = typed_rows(files)
    bad = F.col("whole_price").isNull() | F.col("close_date").isNull()
    g = t.groupBy("file_name").agg(
        F.first("data_rows").alias("data_rows"), F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line")
    )
    failed = F.col("first_bad_line").isNotNull()
    return g.select(
        "file_name",
        failed.alias("failed"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("data_rows")).alias("typed_rows"),
    )


def require_clean(files: DataFrame) -> DataFrame:
    """Strict typing as an assertion: fails the job (``raise_error``) when any
    row of an accepted file has a bad price or date, else returns clean rows."""
    rows = typed_rows(files)
    bad = F.col("whole_price").isNull() | F.col("close_date").isNull()
    message = F.concat(F.lit("bad close row in "), F.col("file_name"), F.lit(" line "), F.col("line_no").cast("string"))
    # The check sits in a filter condition, which column pruning never removes.
    checked = rows.filter(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return checked.select(
        "file_name",
        "line_no",
        "company",
        "close_date",
        F.col("whole_price").alias("close_price"),
        F.year("close_date").cast("int").alias("p_year"),
    )
