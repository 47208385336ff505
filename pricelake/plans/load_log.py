"""A stored log of load runs: one row per run with its report, start, end and run time.

Runs only add rows to the log. A load that takes many files or objects in one pass
logs one row for each, all with the times of the pass.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.coerce import ntz_literal
from pricelake.plans.daily_load import FAILED

COUNTS = ["source_rows", "bad_rows", "stored_rows", "records_appended", "missing_objects"]


def log_load(spark: SparkSession, log_path: str, load_name: str, load: Callable[[], DataFrame], source: str | None = None) -> None:
    """Runs ``load`` and appends the reports that it returns to the log.

    ``source`` is the reports' column that names what a run loaded. Counts that a
    report lacks are null. If the load raises an error, a ``failed`` row without
    counts is logged and the error goes on to the caller.
    """
    started = datetime.now()
    try:
        reports = load()
    except Exception:
        _append(spark.createDataFrame([(FAILED,)], "status string"), log_path, load_name, None, started)
        raise
    _append(reports, log_path, load_name, source, started)


def _append(reports: DataFrame, log_path: str, load_name: str, source: str | None, started: datetime) -> None:
    finished = datetime.now()
    counts = [(F.col(c) if c in reports.columns else F.lit(None)).cast("bigint").alias(c) for c in COUNTS]
    reports.select(
        F.lit(load_name).alias("load_name"),
        (F.col(source) if source else F.lit(None).cast("string")).alias("source"),
        "status",
        *counts,
        ntz_literal(started).alias("started_at"),
        ntz_literal(finished).alias("finished_at"),
        # round() takes halves to the even number.
        F.lit(round((finished - started).total_seconds())).cast("bigint").alias("duration_seconds"),
    ).write.mode("append").parquet(log_path)
