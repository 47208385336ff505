"""The one-shot tick load driven by queued object notifications.

Queue messages are decoded into announced object paths; each announced object
that exists is read once (however often it was announced), its JSON lines are
typed, clean ticks are added to the history as one load (``plans.committed``)
with the run's load stamp, and the latest-price snapshot is published as a new
complete version. Both destinations are checked first. Given their names, the
SQL tables of both follow every load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.coerce import ntz_literal
from pricelake.functions.partitions import broadcast_small, task_count
from pricelake.operators.latest import SNAPSHOT_COLUMNS, filed_correctly, latest_per_symbol, latest_prices
from pricelake.operators.ticks import typed_scan
from pricelake.plans.committed import (
    Commit,
    append_load,
    missing_rows,
    newest_commit,
    read_commit,
    read_committed,
    remove_rows,
    show_committed,
    show_snapshot,
)
from pricelake.plans.storage import (
    HISTORY_SCHEMA,
    covered_commit,
    current_snapshot_path,
    mark_covered,
    next_version,
    publish_snapshot,
    read_snapshot,
    single_writer,
)
from pricelake.sources.queue import queue_paths, unannounced_objects
from pricelake.sources.tick_records import object_landing, scan_tick_objects

SUCCESS = "success"
WARNING = "success with warning"
NO_MESSAGES = "no_messages"

HISTORY_COLUMNS = ["symbol", "price", "produced_at", "etl_loading_ts", "p_year"]


@dataclass
class TickLoadResult:
    snapshot: DataFrame
    report: DataFrame
    appended: DataFrame | None = None


def preflight(spark: SparkSession, history_path: str, snapshot_root: str) -> DataFrame:
    """``table_name, readable, rows`` for both destinations. A destination that
    does not exist yet reads as empty; one that exists but cannot be read
    raises, failing the run."""
    history = read_committed(spark, history_path, HISTORY_SCHEMA)
    snapshot = read_snapshot(spark, snapshot_root)
    # Without columns to read, Spark counts rows by the files' footers.
    rows = [
        ("stream_prices_history", True, history.count()),
        ("latest_prices", True, snapshot.count()),
    ]
    return spark.createDataFrame(rows, "table_name string, readable boolean, rows bigint")


def check_destinations(spark: SparkSession, history_path: str, snapshot_root: str) -> None:
    """Cheap form of :func:`preflight` for the loads: reading one row of each
    destination proves it can be read without scanning the whole history."""
    read_committed(spark, history_path, HISTORY_SCHEMA).limit(1).collect()
    read_snapshot(spark, snapshot_root).limit(1).collect()


def refresh_snapshot(spark: SparkSession, history_path: str, snapshot_root: str, load: str, load_ts) -> None:
    """Publish the latest price per symbol after ``load``, as a new version. Call it while
    holding the history's writer lock.

    If the load is all that the history gained since the current snapshot, the new one is the
    newest of that snapshot and the load's rows (these are always filed under their own year),
    so a load reads only what it added. Otherwise the whole history is ranked.
    """
    commit = newest_commit(spark, history_path)
    covered = covered_commit(spark, snapshot_root)
    if covered == commit.number:
        return
    before = read_commit(spark, history_path, covered) if covered else Commit()
    if covered is not None and commit.folders.keys() - before.folders.keys() == {load} and before.folders.keys() < commit.folders.keys():
        previous = read_snapshot(spark, snapshot_root).select("symbol", "price", "produced_at")
        added = filed_correctly(read_committed(spark, history_path, HISTORY_SCHEMA, [load], commit)).select("symbol", "price", "produced_at")
        rows = latest_per_symbol(previous.unionByName(added)).withColumn("etl_loading_ts", ntz_literal(load_ts))
    else:
        rows = latest_prices(read_committed(spark, history_path, HISTORY_SCHEMA, commit=commit), load_ts)
    published = publish_snapshot(spark, rows.select(*SNAPSHOT_COLUMNS), snapshot_root, next_version(spark, snapshot_root))
    mark_covered(spark, published, commit.number)


def store_ticks(
    spark: SparkSession,
    rows: DataFrame,
    history_path: str,
    snapshot_root: str,
    load: str,
    load_ts,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> DataFrame:
    """Adds clean ticks to the history as ``load`` and publishes the latest prices; the SQL
    tables named follow. Returns the load's rows as stored. Call it while holding the
    history's writer lock; repeated after a crash, it does what is left to do."""
    append_load(spark, history_path, rows.select(*HISTORY_COLUMNS), load)
    refresh_snapshot(spark, history_path, snapshot_root, load, load_ts)
    _show(spark, history_path, snapshot_root, history_table, latest_table)
    return read_committed(spark, history_path, HISTORY_SCHEMA, [load])


def withdraw_loads(
    spark: SparkSession,
    history_path: str,
    snapshot_root: str,
    withdrawn: Column,
    name: str,
    load_ts,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> None:
    """Takes all rows that fit ``withdrawn`` (a condition on the load stamp, for instance) out of
    the history and publishes the latest prices of what remains. Both switch as a whole. ``name``
    names the removal; a repeated one does what is left to do."""
    with single_writer(spark, history_path, name):
        remove_rows(spark, history_path, HISTORY_SCHEMA, withdrawn, name)
        refresh_snapshot(spark, history_path, snapshot_root, name, load_ts)
        _show(spark, history_path, snapshot_root, history_table, latest_table)


def _show(spark: SparkSession, history_path: str, snapshot_root: str, history_table: str | None, latest_table: str | None) -> None:
    if history_table:
        show_committed(spark, history_table, history_path, HISTORY_SCHEMA)
    if latest_table:
        show_snapshot(spark, latest_table, current_snapshot_path(spark, snapshot_root))


def clean_ticks(typed: DataFrame, stamp: Column) -> DataFrame:
    """The good rows of typed objects as history rows: ``object_key`` and the history's columns."""
    return typed.filter(~F.col("bad")).select(
        "object_key",
        "symbol",
        F.col("whole_price").alias("price"),
        F.col("ts").alias("produced_at"),
        stamp.alias("etl_loading_ts"),
        F.year("ts").cast("int").alias("p_year"),
    )


def load_ticks_from_queue(
    spark: SparkSession,
    messages: DataFrame,
    records: DataFrame,
    history_path: str,
    snapshot_root: str,
    staging_path: str,
    load_ts: datetime,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> TickLoadResult:
    """Run one tick load over a batch of queue messages; see the module doc.

    Rows that the history already holds under ``load_ts`` count as this load's, stored by an
    attempt that died; only the others are added. ``staging_path`` must be new for every attempt.
    """
    check_destinations(spark, history_path, snapshot_root)
    # Both the counts and the scan need the paths, so they are worked out once.
    queue_paths(messages, records).write.parquet(f"{staging_path}/paths")
    paths = spark.read.parquet(f"{staging_path}/paths")
    stats = paths.agg(
        F.count("*").alias("n_paths"), F.count_if(~F.col("found")).alias("missing")
    ).first()
    report_schema = "status string, source_rows bigint, bad_rows bigint, records_appended bigint, missing_objects bigint"
    if stats["n_paths"] == 0:
        report = spark.createDataFrame([(NO_MESSAGES, 0, 0, 0, 0)], report_schema)
        return TickLoadResult(snapshot=read_snapshot(spark, snapshot_root), report=report)
    objects = broadcast_small(paths.filter("found").select("object_key"))
    typed = typed_scan(scan_tick_objects(records.join(objects, "object_key", "left_semi")))
    # Source and bad rows are counted while the clean rows are stored, so the
    # objects are parsed once.
    observed = Observation("tick_load")
    typed = typed.observe(observed, F.count(F.lit(1)).alias("source_rows"), F.count_if("bad").alias("bad_rows"))
    load = f"ticks {load_ts} {uuid.uuid4().hex}"
    with single_writer(spark, history_path, f"ticks {load_ts}"):
        stored = read_committed(spark, history_path, HISTORY_SCHEMA).where(F.col("etl_loading_ts") == ntz_literal(load_ts))
        rows = clean_ticks(typed, ntz_literal(load_ts)).select(*HISTORY_COLUMNS)
        if not stored.isEmpty():
            rows = missing_rows(rows, stored, task_count(records))
        appended = store_ticks(spark, rows, history_path, snapshot_root, load, load_ts, history_table, latest_table)
    counts = observed.get
    source, bad = int(counts["source_rows"]), int(counts["bad_rows"])
    status = WARNING if source == 0 or bad > 0 else SUCCESS
    report = spark.createDataFrame([(status, source, bad, appended.count(), stats["missing"])], report_schema)
    return TickLoadResult(snapshot=read_snapshot(spark, snapshot_root), report=report, appended=appended)


def object_runs(landing: DataFrame, typed: DataFrame) -> DataFrame:
    """Per staged object: ``object_key, landed_at, status, source_rows, bad_rows,
    records_appended``, from its landing time and typed rows."""
    per = typed.groupBy("object_key").agg(
        F.count("*").alias("source_rows"), F.count_if("bad").alias("bad_rows")
    )
    j = landing.join(per, "object_key", "left").fillna(0, ["source_rows", "bad_rows"])
    status = F.when((F.col("bad_rows") == 0) & (F.col("source_rows") > 0), F.lit(SUCCESS)).otherwise(F.lit(WARNING))
    return j.select(
        "object_key",
        "landed_at",
        status.alias("status"),
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        (F.col("source_rows") - F.col("bad_rows")).cast("bigint").alias("records_appended"),
    )


def landed_ticks(typed: DataFrame, landing: DataFrame) -> DataFrame:
    """Clean history rows of typed objects, each stamped with its object's landing time."""
    return clean_ticks(typed.join(landing, "object_key"), F.col("landed_at"))


def load_objects_on_landing(
    spark: SparkSession,
    records: DataFrame,
    history_path: str,
    snapshot_root: str,
    staging_path: str,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> TickLoadResult:
    """Direct load without a queue: every staged object is one run, stamped
    with its landing time, in landing order.

    Runs only append, so the history after all of them is the stored history
    plus every object's clean rows with its own stamp, and the snapshot after
    the last run is the latest price over all of it; both are computed in one
    pass here. Returns the per-object reports and the final snapshot.
    """
    check_destinations(spark, history_path, snapshot_root)
    # Typed rows and landing times are written once; the appended rows and the reports read both.
    typed_scan(scan_tick_objects(records)).select("object_key", "bad", "symbol", "whole_price", "ts").write.mode(
        "errorifexists"
    ).parquet(f"{staging_path}/typed")
    typed = spark.read.parquet(f"{staging_path}/typed")
    object_landing(records).write.parquet(f"{staging_path}/landing")
    landing = spark.read.parquet(f"{staging_path}/landing")
    last_stamp = landing.agg(F.max("landed_at")).first()[0]
    appended = None
    if last_stamp is not None:
        with single_writer(spark, history_path, staging_path):
            rows = landed_ticks(typed, broadcast_small(landing))
            appended = store_ticks(spark, rows, history_path, snapshot_root, staging_path, last_stamp, history_table, latest_table)
    return TickLoadResult(
        snapshot=read_snapshot(spark, snapshot_root), report=object_runs(landing, typed), appended=appended
    )


def load_missed_objects(
    spark: SparkSession,
    messages: DataFrame,
    records: DataFrame,
    history_path: str,
    snapshot_root: str,
    staging_path: str,
    history_table: str | None = None,
    latest_table: str | None = None,
) -> TickLoadResult:
    """Loads the staged objects that no readable notification announced, each as its own
    run, by :func:`load_objects_on_landing`. If there are none, history stays as it is."""
    unannounced_objects(messages, records).write.mode("errorifexists").parquet(f"{staging_path}/missed")
    missed = spark.read.parquet(f"{staging_path}/missed")
    return load_objects_on_landing(
        spark, records.join(missed, "object_key", "left_semi"), history_path, snapshot_root, staging_path, history_table, latest_table
    )
