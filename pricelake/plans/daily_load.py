"""The daily close load.

Staged CSV files are loaded in landing order (``landed_at`` then
``file_name``), each as one run: clean rows whose ``(company, close_date)`` is
not stored yet are appended to the year-partitioned close table (first write
wins; a null company is one key value), and each run gets a report.

Running files one by one gives exactly the rows of one set-based pass in which
each key goes to the first file holding it, so a catch-up over many landed
files is one Spark job (``first_write_wins``) instead of a driver loop; the
streaming variant (``streaming.daily_stream``) runs the same code per file.

Appended rows are first written to a staging folder and read back: the staged
copy fixes the result before the target changes (re-evaluating the anti-join
after the append would see the new rows) and cuts the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.closes import CLOSE_COLUMNS, clean_closes, clean_of_typed, counts_of_typed, file_counts
from pricelake.operators.incremental import first_write_wins, not_stored
from pricelake.plans.storage import (
    CLOSE_SCHEMA,
    append_partitioned,
    exists,
    read_or_empty,
    refresh_table,
    single_writer,
)
from pricelake.sources.daily_files import REJECTED, typed_rows

SUCCESS = "success"
WARNING = "success with warning"
FAILED = "failed"
FILE_ORDER = ["landed_at", "file_name"]


@dataclass
class DailyLoadResult:
    appended: DataFrame
    reports: DataFrame


def batch_date_filter(clean: DataFrame) -> Column | None:
    """A ``close_date`` range filter covering the years of the batch.

    Only the stored rows of those years can block a batch row, and a range on
    ``close_date`` is pushed into the Parquet scan, which skips row groups by
    their statistics. (Filtering on the ``p_year`` folder instead would miss
    rows filed under the wrong year.) The years are a handful of values.
    """
    years = sorted(r[0] for r in clean.select(F.year("close_date").alias("y")).distinct().collect() if r[0] is not None)
    if not years:
        return None
    ranges = []
    start = prev = years[0]
    for y in years[1:] + [None]:
        if y is not None and y == prev + 1:
            prev = y
            continue
        ranges.append((start, prev))
        if y is not None:
            start = prev = y
    cond = None
    for lo, hi in ranges:
        c = (F.col("close_date") >= F.make_date(F.lit(lo), F.lit(1), F.lit(1))) & (
            F.col("close_date") < F.make_date(F.lit(hi + 1), F.lit(1), F.lit(1))
        )
        cond = c if cond is None else (cond | c)
    return cond


def appended_rows(files: DataFrame, stored: DataFrame, prune: bool = True) -> DataFrame:
    """Rows a file-by-file load appends (first file per key wins). Only stored
    rows of the batch's years are read (see :func:`batch_date_filter`)."""
    clean = clean_closes(files, keep_landing=True)
    date_filter = batch_date_filter(clean) if prune else None
    return first_write_wins(clean, stored, FILE_ORDER, date_filter).select(*CLOSE_COLUMNS)


def run_reports(files: DataFrame, appended: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One report per file: ``file_name, status, source_rows, bad_rows,
    stored_rows, records_appended`` (``counts`` from ``file_counts`` when
    already computed)."""
    counts = counts if counts is not None else file_counts(files)
    per_file = appended.groupBy("file_name").agg(F.count("*").alias("records_appended"))
    j = counts.join(per_file, "file_name", "left").fillna(0, ["records_appended"])
    rejected = F.col("verdict") == REJECTED
    source = F.when(rejected, F.lit(0).cast("bigint")).otherwise(F.col("data_rows"))
    bad = F.when(rejected, F.lit(0).cast("bigint")).otherwise(F.col("bad_price_rows") + F.col("bad_date_rows"))
    j = j.select(
        "file_name",
        F.col("verdict"),
        source.alias("source_rows"),
        bad.alias("bad_rows"),
        F.col("records_appended").cast("bigint").alias("records_appended"),
    )
    status = (
        F.when(F.col("verdict") == REJECTED, F.lit(FAILED))
        .when((F.col("records_appended") == F.col("source_rows")) & (F.col("source_rows") > 0), F.lit(SUCCESS))
        .otherwise(F.lit(WARNING))
    )
    return j.select(
        "file_name",
        status.alias("status"),
        "source_rows",
        "bad_rows",
        (F.col("source_rows") - F.col("bad_rows") - F.col("records_appended")).alias("stored_rows"),
        "records_appended",
    )


def load_daily_files(
    spark: SparkSession,
    files: DataFrame,
    target_path: str,
    staging_path: str,
    table: str | None = None,
    retried: bool = False,
) -> DailyLoadResult:
    """Load staged files into the close table at ``target_path``, file by file
    in landing order; returns the appended rows and one report per file.

    Rejected files load nothing and report ``failed``. The append holds an
    exclusive writer lock on the target and refreshes ``table``'s partitions.
    Re-running a load whose append already happened appends nothing, because
    its keys are stored by then. The files are parsed once: typed lines are
    written to ``staging_path/typed`` and both the appended rows
    (``staging_path/appended``) and the reports are derived from them.

    ``retried`` is for runs that start again with the same ``files`` and
    ``staging_path`` after a crash: rows that the run had already chosen stay its
    rows, and only those that didn't reach the target are appended.
    """
    chosen = retried and exists(spark, f"{staging_path}/appended/_SUCCESS")
    mode = "overwrite" if retried else "errorifexists"
    if not chosen:
        typed_rows(files, keep_all_files=True).select(
            "file_name", "landed_at", "verdict", "data_rows", "line_no", "company", "whole_price", "close_date"
        ).write.mode(mode).parquet(f"{staging_path}/typed")
    typed = spark.read.parquet(f"{staging_path}/typed")
    with single_writer(spark, target_path, staging_path if retried else ""):
        stored = read_or_empty(spark, target_path, CLOSE_SCHEMA)
        if not chosen:
            clean = clean_of_typed(typed)
            rows = first_write_wins(clean, stored, FILE_ORDER, batch_date_filter(clean)).select(*CLOSE_COLUMNS)
            rows.write.mode(mode).parquet(f"{staging_path}/appended")
        staged = spark.read.parquet(f"{staging_path}/appended")
        new = staged.select(*CLOSE_SCHEMA.fieldNames())
        if chosen:
            # These keys were new to the target, so equal rows there come from this run.
            new = new.exceptAll(stored.select(*new.columns))
        append_partitioned(new, target_path)
        refresh_table(spark, table)
    return DailyLoadResult(appended=staged, reports=run_reports(files, staged, counts_of_typed(typed)))


def batch_rows(files: DataFrame, stored: DataFrame, prune: bool = True) -> DataFrame:
    """All files as one batch: every clean row whose key is not stored; rows of
    the batch never block each other."""
    clean = clean_closes(files)
    date_filter = batch_date_filter(clean) if prune else None
    return not_stored(clean, stored, date_filter).select(*CLOSE_COLUMNS)


def batch_report(spark: SparkSession, counts: DataFrame, appended: DataFrame) -> DataFrame:
    """The one report of a batch load, from per-file ``counts`` (see
    ``file_counts``); rejected files count no rows."""
    totals = counts.filter(F.col("verdict") != REJECTED).agg(
        F.coalesce(F.sum("data_rows"), F.lit(0)).cast("bigint").alias("source"),
        F.coalesce(F.sum(F.col("bad_price_rows") + F.col("bad_date_rows")), F.lit(0)).cast("bigint").alias("bad"),
    ).first()
    source, bad, added = int(totals["source"]), int(totals["bad"]), appended.count()
    status = SUCCESS if added == source and source > 0 else WARNING
    return spark.createDataFrame(
        [(status, source, bad, source - bad - added, added)],
        "status string, source_rows bigint, bad_rows bigint, stored_rows bigint, records_appended bigint",
    )


def load_daily_batch(
    spark: SparkSession,
    files: DataFrame,
    target_path: str,
    staging_path: str,
    table: str | None = None,
) -> DailyLoadResult:
    """Backfill: load every staged file as one batch against the stored closes,
    keeping in-batch repeats; one report for the batch. The files are parsed
    once: typed lines are written to ``staging_path/typed``; the batch years,
    the new rows (``staging_path/appended``) and the report come from them."""
    typed_rows(files, keep_all_files=True).select(
        "file_name", "landed_at", "verdict", "data_rows", "line_no", "company", "whole_price", "close_date"
    ).write.mode("errorifexists").parquet(f"{staging_path}/typed")
    typed = spark.read.parquet(f"{staging_path}/typed")
    clean = clean_of_typed(typed).drop("landed_at")
    with single_writer(spark, target_path):
        stored = read_or_empty(spark, target_path, CLOSE_SCHEMA)
        rows = not_stored(clean, stored, batch_date_filter(clean)).select(*CLOSE_COLUMNS)
        rows.write.mode("errorifexists").parquet(f"{staging_path}/appended")
        staged = spark.read.parquet(f"{staging_path}/appended")
        append_partitioned(staged.select("company", "close_date", "close_price", "p_year"), target_path)
        refresh_table(spark, table)
    return DailyLoadResult(appended=staged, reports=batch_report(spark, counts_of_typed(typed), staged))
