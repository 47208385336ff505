"""Streaming daily close load: one run per staged CSV file as it lands.

Staged files are read whole (``wholetext``) by a file stream in landing order.
A micro-batch takes the files that landed since the last one and computes their
runs in one pass (``plans.daily_load.load_daily_files``): each file still loads
only what neither the target nor an earlier file holds, and has its own report.
So many small files don't take as many rounds of jobs. The stream's
checkpoint records which files were taken, so a restart resumes after the last
finished micro-batch. One that crashed is retried: it takes over its own lock, keeps
the rows it had chosen, and appends those that are missing. Its appended
rows and reports are written under ``runs/batch=<id>`` (``appended``,
``reports``, and the typed lines that it parsed).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.plans.daily_load import load_daily_files
from pricelake.streaming.files import landed_files

FILE_SCHEMA = "file_name string, landed_at timestamp_ntz, content string"
#: Files that a micro-batch takes at most.
FILES_PER_TRIGGER = 1_000


def staged_file_stream(spark: SparkSession, pattern: str, root_name: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Staged files matching the glob ``pattern`` as ``file_name, landed_at,
    content`` rows; ``file_name`` is the path below the folder ``root_name``."""
    stream = landed_files(spark, files_per_trigger=files_per_trigger).text(pattern, wholetext=True)
    marker = "/" + root_name + "/"
    return stream.select(
        F.element_at(F.split(F.col("_metadata.file_path"), re.escape(marker)), -1).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("value").alias("content"),
    )


def start_daily_stream(
    spark: SparkSession,
    files: DataFrame,
    target_path: str,
    runs_path: str,
    checkpoint: str,
    table: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the continuous daily load (see module doc) over a stream of files: that of
    :func:`staged_file_stream`, or any other with its columns."""

    def run(batch: DataFrame, batch_id: int) -> None:
        out = f"{runs_path}/batch={batch_id}"
        result = load_daily_files(spark, batch, target_path, out, table, retried=True)
        result.reports.write.mode("overwrite").parquet(f"{out}/reports")

    writer = files.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
