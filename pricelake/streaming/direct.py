"""Direct tick load: staged objects are loaded as they land, without a queue.

Every object is a run of its own, in landing order: its clean ticks are appended to
the history, stamped with its landing time, and a change log tells how the run moved
the latest prices. A micro-batch takes all objects that landed since the last one and
computes their runs in one pass; the snapshot is published after it. The changes up to
a run, laid over the starting snapshot, give the latest prices after that run
(:func:`read_run_snapshot`).

A micro-batch that is retried after a crash keeps the changes that it had written and
does not append its ticks twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelake.functions.partitions import spread
from pricelake.operators.latest import from_newest_key, latest_per_symbol, latest_prices, newest_key
from pricelake.operators.ticks import typed_scan
from pricelake.plans.committed import newest_commit, read_committed
from pricelake.plans.storage import (
    HISTORY_SCHEMA,
    covered_commit,
    exists,
    mark_covered,
    next_version,
    publish_snapshot,
    read_snapshot,
    single_writer,
)
from pricelake.plans.tick_load import check_destinations, landed_ticks, object_runs, store_ticks
from pricelake.sources.tick_records import parse_object_lines, text_lines
from pricelake.streaming.files import landed_files
from pricelake.streaming.objects import OBJECT_SCHEMA


def price_changes(ticks: DataFrame, before: DataFrame) -> DataFrame:
    """How each object moved the latest prices: ``object_key, symbol, price,
    produced_at, previous_price, previous_produced_at``.

    ``ticks`` are the clean ticks of the objects with their ``landed_at``, ``before`` is
    the snapshot before the first of them. A symbol (null is one) changes only to a newer
    tick, or to a higher price of the same time. Each object's newest tick per symbol is
    taken first, so the running maximum sees one row per object and symbol.
    """
    newest = ticks.groupBy("object_key", "landed_at", "symbol").agg(F.max(newest_key()).alias("k"))
    earlier = Window.partitionBy("symbol").orderBy("landed_at", "object_key").rowsBetween(Window.unboundedPreceding, -1)
    stored = before.select(F.col("symbol").alias("stored_symbol"), newest_key().alias("stored"))
    runs = newest.withColumn("earlier", F.max("k").over(earlier)).join(
        stored, F.col("symbol").eqNullSafe(F.col("stored_symbol")), "left"
    )
    runs = runs.withColumn("previous", F.greatest("earlier", "stored"))
    price, produced_at = from_newest_key(F.col("k"))
    previous_price, previous_produced_at = from_newest_key(F.col("previous"))
    return runs.where(F.col("previous").isNull() | (F.col("k") > F.col("previous"))).select(
        "object_key",
        "symbol",
        price.alias("price"),
        produced_at.alias("produced_at"),
        previous_price.alias("previous_price"),
        previous_produced_at.alias("previous_produced_at"),
    )


def load_landed_objects(
    spark: SparkSession,
    objects: DataFrame,
    history_path: str,
    snapshot_root: str,
    run_dir: str,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> None:
    """Loads staged objects (``object_key, landed_at, content``). Their changes are written
    to ``run_dir/changes``, their reports to ``run_dir/reports``, and the snapshot before the
    first of them to ``run_dir/before``."""
    check_destinations(spark, history_path, snapshot_root)
    typed_scan(parse_object_lines(text_lines(spread(objects)))).select("object_key", "bad", "symbol", "whole_price", "ts").write.mode(
        "overwrite"
    ).parquet(f"{run_dir}/typed")
    typed = spark.read.parquet(f"{run_dir}/typed")
    landing = objects.select("object_key", "landed_at")
    ticks = landed_ticks(typed, landing)
    with single_writer(spark, history_path, run_dir):
        if not exists(spark, f"{run_dir}/changes/_SUCCESS"):
            number = newest_commit(spark, history_path).number
            if covered_commit(spark, snapshot_root) != number:
                history = latest_prices(read_committed(spark, history_path, HISTORY_SCHEMA), datetime.now())
                mark_covered(spark, publish_snapshot(spark, history, snapshot_root, next_version(spark, snapshot_root)), number)
            read_snapshot(spark, snapshot_root).write.mode("overwrite").parquet(f"{run_dir}/before")
            before = spark.read.parquet(f"{run_dir}/before")
            changes = price_changes(ticks.withColumn("landed_at", F.col("etl_loading_ts")), before)
            changes.write.mode("overwrite").parquet(f"{run_dir}/changes")
        last_stamp = landing.agg(F.max("landed_at")).first()[0]
        store_ticks(spark, ticks, history_path, snapshot_root, run_dir, last_stamp, history_table, latest_table)
    object_runs(landing, typed).write.mode("overwrite").parquet(f"{run_dir}/reports")


def read_run_snapshot(spark: SparkSession, runs_path: str, object_key: str) -> DataFrame:
    """The latest prices as the run of ``object_key`` left them: ``symbol, price, produced_at``.

    They are the snapshot before the run's micro-batch, overlaid with the changes up to the
    run. An object that was never loaded is an error."""
    reports = spark.read.parquet(f"{runs_path}/*/reports").select("object_key", "landed_at", F.col("_metadata.file_path").alias("file"))
    own = reports.where(F.col("object_key") == object_key).first()
    if own is None:
        raise KeyError(object_key)
    run_dir = own["file"].rsplit("/reports/", 1)[0]
    upto = reports.where((F.col("file").startswith(f"{run_dir}/")) & (
        F.struct("landed_at", "object_key") <= F.struct(F.lit(own["landed_at"]).cast("timestamp_ntz"), F.lit(object_key))))
    changed = spark.read.parquet(f"{run_dir}/changes").join(upto, "object_key", "left_semi").select("symbol", "price", "produced_at")
    # A change is always to a newer tick, so each symbol's newest row is its last.
    return latest_per_symbol(spark.read.parquet(f"{run_dir}/before").select(*changed.columns).unionByName(changed))


def start_direct_load(
    spark: SparkSession,
    source: str,
    history_path: str,
    snapshot_root: str,
    runs_path: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> StreamingQuery:
    """Start the direct load of objects under ``source`` (see module doc)."""
    objects = landed_files(spark, OBJECT_SCHEMA, files_per_trigger).parquet(source)

    def run(batch: DataFrame, batch_id: int) -> None:
        load_landed_objects(spark, batch, history_path, snapshot_root, f"{runs_path}/batch={batch_id}", history_table, latest_table)

    writer = objects.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="60 seconds")
    return writer.start()
