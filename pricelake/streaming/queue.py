"""Production tick path: queued object notifications drive the tick load.

Queue messages stream in; each micro-batch is one load run. An index tells which
files hold which staged objects (``sources.object_index``), so a run reads only the
files of its announced objects. Those that were never loaded before (the ``loaded``
table lists every object a run took, with the run's batch id) are read once, clean
ticks are added to the history as one load with the run's stamp, the snapshot is
refreshed and published as a new version, and a report is written. Redelivered or
repeated messages add nothing. A run whose batch is retried after a crash ignores its
own earlier ``loaded`` entries and reuses its load stamp; its load counts once,
wherever the first attempt died.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.coerce import ntz_literal
from pricelake.operators.ticks import typed_scan
from pricelake.plans.committed import newest_commit
from pricelake.plans.storage import exists, read_or_empty, single_writer
from pricelake.plans.tick_load import NO_MESSAGES, SUCCESS, WARNING, check_destinations, clean_ticks, store_ticks
from pricelake.sources.object_index import read_objects, update_object_index
from pricelake.sources.queue import queue_paths
from pricelake.sources.tick_records import scan_tick_objects
from pricelake.streaming.files import landed_files

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("receive_count", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
LOADED_SCHEMA = T.StructType([T.StructField("object_key", T.StringType()), T.StructField("batch_id", T.LongType())])
REPORT_SCHEMA = "batch_id bigint, status string, source_rows bigint, bad_rows bigint, records_appended bigint, missing_objects bigint"


def _run_stamp(spark: SparkSession, run_dir: str) -> datetime:
    """The load stamp of a run, kept in the run's folder so a retry reuses it."""
    path = f"{run_dir}/stamp"
    if exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).first()["stamp"]
    stamp = datetime.now().replace(microsecond=0)
    spark.createDataFrame([(stamp.strftime("%Y-%m-%d %H:%M:%S"),)], "stamp string").select(
        F.col("stamp").cast("timestamp_ntz").alias("stamp")
    ).write.mode("overwrite").parquet(path)
    return stamp


def run_queue_batch(
    spark: SparkSession,
    messages: DataFrame,
    records_path: str,
    batch_id: int,
    history_path: str,
    snapshot_root: str,
    state_path: str,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> None:
    """One load run over a batch of queue messages (see module doc)."""
    check_destinations(spark, history_path, snapshot_root)
    run_dir = f"{state_path}/runs/batch={batch_id}"
    index = update_object_index(spark, records_path, f"{state_path}/objects")
    queue_paths(messages, index).write.mode("overwrite").parquet(f"{run_dir}/paths")
    paths = spark.read.parquet(f"{run_dir}/paths")
    stats = paths.agg(F.count("*").alias("n"), F.count_if(~F.col("found")).alias("missing")).first()
    if stats["n"] == 0:
        spark.createDataFrame([(batch_id, NO_MESSAGES, 0, 0, 0, 0)], REPORT_SCHEMA).write.mode("overwrite").parquet(f"{run_dir}/report")
        return
    loaded = read_or_empty(spark, f"{state_path}/loaded", LOADED_SCHEMA).filter(F.col("batch_id") != batch_id)
    new_objects = paths.filter("found").select("object_key").distinct().join(loaded, "object_key", "left_anti")
    new_objects.write.mode("overwrite").parquet(f"{state_path}/loaded/batch_id={batch_id}")
    taken = spark.read.parquet(f"{state_path}/loaded/batch_id={batch_id}").select("object_key")
    stamp = _run_stamp(spark, run_dir)
    typed = typed_scan(scan_tick_objects(read_objects(spark, index, taken)))
    counts = F.count(F.lit(1)).alias("s"), F.count_if("bad").alias("b")
    observed = Observation(f"queue_run_{batch_id}")
    rows = clean_ticks(typed.observe(observed, *counts), ntz_literal(stamp))
    with single_writer(spark, history_path, run_dir):
        stored_before = run_dir in newest_commit(spark, history_path).folders
        store_ticks(spark, rows, history_path, snapshot_root, run_dir, stamp, history_table, latest_table)
    c = typed.agg(*counts).first() if stored_before else observed.get
    status = WARNING if c["s"] == 0 or c["b"] > 0 else SUCCESS
    spark.createDataFrame(
        [(batch_id, status, c["s"], c["b"], c["s"] - c["b"], stats["missing"])], REPORT_SCHEMA
    ).write.mode("overwrite").parquet(f"{run_dir}/report")


def start_queue_load(
    spark: SparkSession,
    source: str,
    records_path: str,
    history_path: str,
    snapshot_root: str,
    state_path: str,
    checkpoint: str,
    files_per_trigger: int | None = 1,
    available_now: bool = True,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> StreamingQuery:
    """Start the queue-driven load over staged message files under ``source``. Each run
    adds the record files that landed since to its index of ``records_path``."""
    messages = landed_files(spark, MESSAGE_SCHEMA, files_per_trigger).parquet(source)

    def run(batch: DataFrame, batch_id: int) -> None:
        run_queue_batch(spark, batch, records_path, batch_id, history_path, snapshot_root, state_path, history_table, latest_table)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
