"""Buffered landing of the keyed tick stream as JSON-lines files.

Each micro-batch of records (one per ``(shard_id, seq_no)``) is written as
text files under ``batch=<id>``: one line per record, its text with one final
line feed removed and exactly one written back, so records sent without a line
end no longer run together. Files follow each other by shard and ``seq_no``, and so do
the records inside each; a busy shard takes as many files as its records need. Writing a batch overwrites its own folder, so a
batch retried after a crash lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.sources.tick_records import record_text
from pricelake.streaming.seen import remember_records, unseen_records
from pricelake.streaming.ticks import read_records


def start_landing(
    spark: SparkSession,
    source: str,
    staging_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    seen = f"{checkpoint}/seen"

    def land(batch: DataFrame, batch_id: int) -> None:
        (
            unseen_records(spark, batch, seen, batch_id)
            .select("shard_id", "seq_no", record_text().alias("line"))
            .repartitionByRange("shard_id", "seq_no")
            .sortWithinPartitions("shard_id", "seq_no")
            .select("line")
            .write.mode("overwrite")
            .option("lineSep", "\n")
            .text(f"{staging_path}/batch={batch_id}")
        )
        remember_records(batch, seen, batch_id)

    records = read_records(spark, source, files_per_trigger)
    writer = records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_landed(spark: SparkSession, staging_path: str) -> DataFrame:
    """Landed lines: ``file_name, line`` (LF-separated, CR kept)."""
    t = spark.read.option("lineSep", "\n").text(f"{staging_path}/batch=*")
    return t.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
