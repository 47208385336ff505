"""Early snapshot variant: the latest-price table is the clean ticks of the last
staged object processed, as they are.

Staged objects (``object_key, landed_at, content``) stream in landing order, and
each replaces the snapshot in turn. A micro-batch writes the snapshots of all its
objects at once, so thousands of small objects don't take thousands of jobs; readers
take the newest one, or the one that a given object left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.partitions import spread
from pricelake.operators.ticks import typed_scan
from pricelake.sources.tick_records import parse_object_lines, text_lines
from pricelake.streaming.files import landed_files

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)


def clean_object_ticks(objects: DataFrame) -> DataFrame:
    """Clean rows of staged object text: ``object_key, symbol, price, produced_at``."""
    typed = typed_scan(parse_object_lines(text_lines(spread(objects))))
    return typed.filter(~F.col("bad")).select(
        "object_key", "symbol", F.col("whole_price").alias("price"), F.col("ts").alias("produced_at")
    )


def start_object_snapshots(
    spark: SparkSession,
    source: str,
    snapshot_root: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of objects under ``source`` (see module doc)."""
    objects = landed_files(spark, OBJECT_SCHEMA, files_per_trigger).parquet(source)

    def replace(batch: DataFrame, batch_id: int) -> None:
        clean_object_ticks(batch).write.mode("overwrite").parquet(f"{snapshot_root}/rows/batch={batch_id}")
        # Objects are listed last, so a listed one has all its rows.
        batch.select("object_key", "landed_at").write.mode("overwrite").parquet(f"{snapshot_root}/objects/batch={batch_id}")

    writer = objects.writeStream.foreachBatch(replace).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()


def read_object_snapshot(spark: SparkSession, snapshot_root: str, object_key: str | None = None) -> DataFrame:
    """The snapshot after the last object, or after ``object_key``: ``symbol, price,
    produced_at``."""
    objects = spark.read.parquet(f"{snapshot_root}/objects")
    if object_key is not None:
        objects = objects.where(F.col("object_key") == object_key)
    last = objects.agg(F.max(F.struct("batch", "landed_at", "object_key")).alias("last")).first()["last"]
    rows = spark.read.parquet(f"{snapshot_root}/rows")
    own = (F.col("batch") == last["batch"]) & (F.col("object_key") == last["object_key"]) if last else F.lit(False)
    return rows.where(own).select("symbol", "price", "produced_at")
