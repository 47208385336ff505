"""Streaming tick load: records → year-partitioned history → latest prices.

Three queries, each with its own checkpoint:

1. **History.** Stream records, keep one row per ``(shard_id, seq_no)``, however late
   it or its copy lands (``streaming.seen``), type them and add each micro-batch's clean
   ticks to the history as one load (``plans.committed``), which counts once, wherever an
   earlier attempt died.
2. **Snapshot.** Stream the history's files, keep the newest ``(produced_at, price)`` per
   symbol as streaming state (one packed ordering key per symbol, never expired), and after
   each micro-batch publish the merge of that state with the latest prices of the stored
   history as a complete new snapshot version. A late tick can never displace a newer price,
   and the result does not depend on arrival order or on micro-batch boundaries. Files of a
   load that died hold the same ticks as those of its repetition, so they change nothing.
3. **Counts.** Stream records and store, per micro-batch, how many were read, were
   bad and why, and became ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.coerce import ntz_literal
from pricelake.operators.latest import filed_correctly, from_newest_key, latest_per_symbol, newest_key
from pricelake.operators.ticks import BAD_PRICE, BAD_TIME, MALFORMED, type_record_rows
from pricelake.plans.committed import append_load
from pricelake.plans.storage import HISTORY_SCHEMA, next_version, publish_snapshot, single_writer
from pricelake.session import new_work_dir
from pricelake.sources.tick_records import RECORD_SCHEMA
from pricelake.streaming.files import landed_files
from pricelake.streaming.seen import remember_records, unseen_records

COUNT_COLUMNS = ["source_records", "malformed", "bad_price", "bad_time", "appended"]


def read_records(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of staged record files (Parquet) under ``source``."""
    return landed_files(spark, RECORD_SCHEMA, files_per_trigger).parquet(source)


def history_rows(records: DataFrame) -> DataFrame:
    """Typed clean ticks as history rows stamped per micro-batch."""
    typed = type_record_rows(records.select("shard_id", "seq_no", "data"))
    return typed.filter(F.col("reason").isNull()).select(
        "symbol",
        "price",
        "produced_at",
        F.current_timestamp().cast("timestamp_ntz").alias("etl_loading_ts"),
        F.year("produced_at").cast("int").alias("p_year"),
    )


def start_history(
    spark: SparkSession,
    source: str,
    history_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the history query (see module doc)."""
    seen = f"{checkpoint}/seen"

    def add(batch: DataFrame, batch_id: int) -> None:
        load = f"{checkpoint} {batch_id}"
        with single_writer(spark, history_path, load):
            append_load(spark, history_path, history_rows(unseen_records(spark, batch, seen, batch_id)), load)
        remember_records(batch, seen, batch_id)

    writer = read_records(spark, source, files_per_trigger).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def merge_latest(stored_latest: DataFrame, streamed: DataFrame) -> DataFrame:
    """Newest price per symbol over stored and streamed latest rows, with the
    greatest load stamp seen so far on every row."""
    both = stored_latest.select("symbol", "price", "produced_at", "etl_loading_ts").unionByName(
        streamed.select("symbol", "price", "produced_at", "etl_loading_ts")
    )
    latest = latest_per_symbol(both.select("symbol", "price", "produced_at"))
    stamp = both.agg(F.max("etl_loading_ts")).first()[0]
    return latest.withColumn("etl_loading_ts", ntz_literal(stamp))


def start_snapshot(
    spark: SparkSession,
    history_path: str,
    stored_history: DataFrame,
    snapshot_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the snapshot query over the history written by :func:`start_history`."""
    stream = spark.readStream.schema(HISTORY_SCHEMA).parquet(f"{history_path}/data")
    state = stream.groupBy("symbol").agg(F.max(newest_key()).alias("k"), F.max("etl_loading_ts").alias("etl_loading_ts"))
    stored = filed_correctly(stored_history)
    stored_stamp = stored.agg(F.max("etl_loading_ts")).first()[0]
    # Ranked once; each micro-batch reads the small result.
    small = new_work_dir(spark, "stored-latest")
    latest_per_symbol(stored.select("symbol", "price", "produced_at")).withColumn(
        "etl_loading_ts", ntz_literal(stored_stamp)
    ).write.parquet(small)
    stored_latest = spark.read.parquet(small)

    def publish(batch: DataFrame, batch_id: int) -> None:
        price, produced = from_newest_key(F.col("k"))
        streamed = batch.select("symbol", price.alias("price"), produced.alias("produced_at"), "etl_loading_ts")
        publish_snapshot(spark, merge_latest(stored_latest, streamed), snapshot_root, next_version(spark, snapshot_root))

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_counts(
    spark: SparkSession,
    source: str,
    counts_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the count query: per micro-batch, how many records were new, how many were
    bad and why, and how many ticks the history takes. Each micro-batch writes its counts
    under its own number, so a retry replaces them and a restart keeps the earlier ones."""
    seen = f"{checkpoint}/seen"

    def count(batch: DataFrame, batch_id: int) -> None:
        reasons = {"malformed": MALFORMED, "bad_price": BAD_PRICE, "bad_time": BAD_TIME}
        typed = type_record_rows(unseen_records(spark, batch, seen, batch_id).select("shard_id", "seq_no", "data"))
        typed.agg(
            F.count(F.lit(1)).alias("source_records"),
            *(F.count_if(F.col("reason") == reason).alias(name) for name, reason in reasons.items()),
            F.count_if(F.col("reason").isNull()).alias("appended"),
        ).write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
        remember_records(batch, seen, batch_id)

    writer = read_records(spark, source, files_per_trigger).writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def total_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts of all micro-batches so far, added up."""
    counts = spark.read.parquet(counts_path)
    return counts.agg(*(F.sum(c).alias(c) for c in COUNT_COLUMNS))
