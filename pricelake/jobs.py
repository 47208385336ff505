"""Runnable jobs over a folder of stored tables.

Each job takes a session and a folder holding the tables as
``<name>.parquet`` (``daily_files``, ``price_by_date``, ``tick_records``,
``queue_messages``, ``stream_prices_history``, ``base_prices``) and returns a
DataFrame. Jobs that load or export write below a fresh folder under the
session's ``spark.checkpoint.dir`` and never touch the input folder.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.coerce import ntz_literal
from pricelake.operators import closes, incremental, latest, quality, reports, synth, ticks
from pricelake.operators.encode import wire_records
from pricelake.plans import committed, daily_load, exports, load_log, storage, tick_load
from pricelake.session import new_work_dir
from pricelake.sources import daily_files as daily_src
from pricelake.sources import queue as queue_src
from pricelake.sources import tick_records as tick_src
from pricelake.sources.tables import read_table

# Default parameters of the jobs that take them.
LOAD_TS = datetime(2025, 7, 1, 0, 0, 0)
SEED = 42
BATCHES = 24
T0 = datetime(2025, 4, 25, 9, 30, 0)
STEP_SECONDS = 60
DATE_START = date(2022, 1, 1)
DATE_END = date(2024, 12, 31)
PEEK_N = 10


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _database(work: str) -> str:
    """The SQL database of one job run, so that no run takes over a user's tables."""
    return f"stock_market_{work.rsplit('-', 1)[1]}"


def _copy_closes(spark: SparkSession, data_dir: str, work: str) -> str:
    """A writable copy of the stored closes, partitioned by year and registered
    as ``price_by_date``."""
    target = f"{work}/price_by_date"
    storage.append_partitioned(_t(spark, data_dir, "price_by_date").select("company", "close_date", "close_price", "p_year"), target)
    storage.register_partitioned(spark, "price_by_date", target, storage.CLOSE_SCHEMA, _database(work))
    return target


def _copy_history(spark: SparkSession, data_dir: str, work: str) -> str:
    """A year-partitioned copy of the stored tick history, registered as
    ``stream_prices_history``."""
    target = f"{work}/stream_prices_history"
    storage.append_partitioned(_t(spark, data_dir, "stream_prices_history").select(*tick_load.HISTORY_COLUMNS), target)
    storage.register_partitioned(spark, "stream_prices_history", target, storage.HISTORY_SCHEMA, _database(work))
    return target


def _history(spark: SparkSession, data_dir: str, work: str) -> str:
    """A tick history that begins with the stored one, which is read where it lies; SQL table
    ``stream_prices_history`` follows it."""
    root = f"{work}/stream_prices_history"
    committed.adopt_table(spark, root, f"{data_dir.rstrip('/')}/stream_prices_history.parquet")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_database(work)}")
    committed.show_committed(spark, _history_table(work), root, storage.HISTORY_SCHEMA)
    return root


def _close_table(work: str) -> str:
    return f"{_database(work)}.price_by_date"


def _history_table(work: str) -> str:
    return f"{_database(work)}.stream_prices_history"


def _latest_table(work: str) -> str:
    return f"{_database(work)}.latest_prices"


def _publish_latest(spark: SparkSession, history: str, work: str) -> None:
    """The latest prices of a tick history, as SQL table ``latest_prices`` beside the other two."""
    tick_load.refresh_snapshot(spark, history, f"{work}/latest_prices", "", LOAD_TS)
    committed.show_snapshot(spark, _latest_table(work), storage.current_snapshot_path(spark, f"{work}/latest_prices"))


# --- daily closes ---------------------------------------------------------------


def daily_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text rows of every accepted staged CSV, queryable as ``daily_csv``."""
    return daily_src.register_daily_csv(spark, _t(spark, data_dir, "daily_files"), "daily_csv")


def daily_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, empty or rejected verdict per staged file."""
    return daily_src.validate_daily_files(_t(spark, data_dir, "daily_files"))


def coerce_whole_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.coerce_prices(_t(spark, data_dir, "daily_files"))


def coerce_close_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.coerce_dates(_t(spark, data_dir, "daily_files"))


def clean_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.clean_closes(_t(spark, data_dir, "daily_files"))


def bad_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.bad_row_counts(_t(spark, data_dir, "daily_files"))


def strict_close_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    return closes.strict_close_casts(_t(spark, data_dir, "daily_files"))


def match_stored_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = closes.clean_closes(_t(spark, data_dir, "daily_files"))
    m = incremental.match_stored(clean, _t(spark, data_dir, "price_by_date"))
    return m.select("file_name", "line_no", "company", "close_date", "close_price", "stored_price", "stored_p_year")


def new_closes_sql_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = closes.clean_closes(_t(spark, data_dir, "daily_files"))
    return incremental.not_stored_sql_nulls(clean, _t(spark, data_dir, "price_by_date")).select(*closes.CLOSE_COLUMNS)


def close_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = daily_load.batch_rows(_t(spark, data_dir, "daily_files"), _t(spark, data_dir, "price_by_date"))
    return incremental.dedupe_highest(rows)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = closes.clean_closes(_t(spark, data_dir, "daily_files"))
    return incremental.ignored_corrections(clean, _t(spark, data_dir, "price_by_date"))


def stored_close_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.stored_conflicts(_t(spark, data_dir, "price_by_date"))


def daily_close_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staged files as one batch appended to a copy of the close table."""
    work = new_work_dir(spark, "backfill")
    target = _copy_closes(spark, data_dir, work)
    result = daily_load.load_daily_batch(spark, _t(spark, data_dir, "daily_files"), target, f"{work}/staged", _close_table(work))
    return result.appended


def _daily_load(spark: SparkSession, data_dir: str) -> tuple[daily_load.DailyLoadResult, str, str]:
    work = new_work_dir(spark, "daily-load")
    target = _copy_closes(spark, data_dir, work)
    result = daily_load.load_daily_files(spark, _t(spark, data_dir, "daily_files"), target, f"{work}/staged-1", _close_table(work))
    return result, target, work


def daily_close_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files loaded one run per file, in landing order, into a copy of
    the close table; the rows each run appended."""
    result, _, _ = _daily_load(spark, data_dir)
    return result.appended.select(*closes.CLOSE_COLUMNS)


def daily_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    result, _, _ = _daily_load(spark, data_dir)
    return result.reports


def daily_close_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every file, then load them all again: the second pass appends nothing."""
    _, target, work = _daily_load(spark, data_dir)
    files = _t(spark, data_dir, "daily_files")
    again = daily_load.load_daily_files(spark, files, target, f"{work}/staged-2", _close_table(work))
    return again.reports.select("file_name", "status", "records_appended")


def partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rows appended to a year-partitioned copy; rows per year."""
    work = new_work_dir(spark, "append")
    before = _t(spark, data_dir, "price_by_date")
    target = _copy_closes(spark, data_dir, work)
    result = daily_load.load_daily_batch(spark, _t(spark, data_dir, "daily_files"), target, f"{work}/staged", _close_table(work))
    after = spark.table(_close_table(work))
    return exports.rows_per_year(before, result.appended, after)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored closes written as staged-layout CSV files and scanned back."""
    work = new_work_dir(spark, "csv-export")
    return exports.export_closes_csv(spark, _t(spark, data_dir, "price_by_date"), work, stamp=LOAD_TS)


# --- ticks ------------------------------------------------------------------


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.latest_prices(_t(spark, data_dir, "stream_prices_history"), LOAD_TS)


def daily_tick_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close and tick count per symbol and day of history."""
    return latest.daily_tick_summary(_t(spark, data_dir, "stream_prices_history"))


def rank_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.rank_ticks(_t(spark, data_dir, "stream_prices_history"))


def misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.misfiled_rows(_t(spark, data_dir, "price_by_date"), _t(spark, data_dir, "stream_prices_history"))


def duplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ticks(_t(spark, data_dir, "stream_prices_history"))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed ticks older than a price already known for their symbol. The
    typed ticks are written once to a scratch table, since the search reads
    them twice (bucket maxima and the per-tick pass)."""
    work = new_work_dir(spark, "late-ticks")
    ticks.clean_ticks_arrival(_t(spark, data_dir, "tick_records")).write.parquet(f"{work}/clean_ticks")
    clean = spark.read.parquet(f"{work}/clean_ticks")
    return quality.late_ticks(clean, _t(spark, data_dir, "stream_prices_history"))


def stream_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stream_peek(_t(spark, data_dir, "tick_records"), PEEK_N)


def coerce_tick_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.coerce_tick_time(_t(spark, data_dir, "tick_records"))


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.clean_ticks(_t(spark, data_dir, "tick_records"))


def tick_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped records with their first reason, written to a quarantine table."""
    work = new_work_dir(spark, "quarantine")
    ticks.tick_bad_rows(_t(spark, data_dir, "tick_records")).write.parquet(f"{work}/tick_quarantine")
    return spark.read.parquet(f"{work}/tick_quarantine")


def tick_jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_src.scan_tick_objects(_t(spark, data_dir, "tick_records"))


def strict_tick_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.strict_tick_casts(tick_src.scan_tick_objects(_t(spark, data_dir, "tick_records")))


def jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "jsonl-export")
    return exports.export_ticks_jsonl(spark, _t(spark, data_dir, "stream_prices_history"), work)


def encode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ticks as records of a keyed stream, written to the partition of their key."""
    stream = f"{new_work_dir(spark, 'wire')}/stream"
    return exports.route_records(spark, wire_records(_t(spark, data_dir, "stream_prices_history")), stream).select("key", "value")


# --- queue ------------------------------------------------------------------


def notification_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_src.notification_paths(_t(spark, data_dir, "queue_messages"))


def queue_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_src.queue_paths(_t(spark, data_dir, "queue_messages"), _t(spark, data_dir, "tick_records"))


def queue_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue_src.redelivered_messages(_t(spark, data_dir, "queue_messages"))


def _tick_load(spark: SparkSession, data_dir: str) -> tick_load.TickLoadResult:
    work = new_work_dir(spark, "tick-load")
    return load_announced_ticks(spark, data_dir, _history(spark, data_dir, work), work)


def load_announced_ticks(spark: SparkSession, data_dir: str, history: str, work: str, load_ts: datetime = LOAD_TS) -> tick_load.TickLoadResult:
    """One tick load over all queued notifications into ``history``; snapshots and scratch files
    go below ``work``, whose SQL tables follow."""
    return tick_load.load_ticks_from_queue(
        spark,
        _t(spark, data_dir, "queue_messages"),
        _t(spark, data_dir, "tick_records"),
        history,
        f"{work}/latest_prices",
        new_work_dir(spark, "announced"),
        load_ts,
        _history_table(work),
        _latest_table(work),
    )


def tick_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tick load over all queued notifications; the published snapshot."""
    return _tick_load(spark, data_dir).snapshot


def tick_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tick_load(spark, data_dir).report


def tick_direct_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run per staged object in landing order, loaded on top of the stored
    history: the run reports."""
    work = new_work_dir(spark, "direct-load")
    history = _history(spark, data_dir, work)
    result = tick_load.load_objects_on_landing(
        spark, _t(spark, data_dir, "tick_records"), history, f"{work}/latest_prices", f"{work}/staged", _history_table(work), _latest_table(work)
    )
    return result.report.drop("landed_at")


def missed_object_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged objects that no notification announced, loaded on top of the stored history:
    the report of each."""
    work = new_work_dir(spark, "missed-objects")
    history = _history(spark, data_dir, work)
    messages, records = _t(spark, data_dir, "queue_messages"), _t(spark, data_dir, "tick_records")
    return tick_load.load_missed_objects(
        spark, messages, records, history, f"{work}/latest_prices", f"{work}/staged", _history_table(work), _latest_table(work)
    ).report


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of a daily load, a direct tick load and a queued tick load, each on its own
    copy of the stored tables."""
    log = f"{new_work_dir(spark, 'load-log')}/load_history"
    load_log.log_load(spark, log, "daily_close_load", lambda: daily_load_reports(spark, data_dir), "file_name")
    load_log.log_load(spark, log, "tick_direct_load", lambda: tick_direct_load(spark, data_dir), "object_key")
    load_log.log_load(spark, log, "tick_file_load", lambda: tick_load_reports(spark, data_dir))
    return spark.read.parquet(log)


def lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All that is staged loaded into the close and tick tables, and the snapshot rebuilt; rows
    before, added and after as SQL users of the three tables see them. The run's reports are kept
    in a load log."""
    work = new_work_dir(spark, "refresh")
    target, history = _copy_closes(spark, data_dir, work), _history(spark, data_dir, work)
    added = {}

    def load_closes() -> DataFrame:
        result = daily_load.load_daily_files(spark, _t(spark, data_dir, "daily_files"), target, f"{work}/staged-closes", _close_table(work))
        added["price_by_date"] = result.appended
        return result.reports

    def load_ticks() -> DataFrame:
        result = load_announced_ticks(spark, data_dir, history, work)
        added["stream_prices_history"] = result.appended
        return result.report

    load_log.log_load(spark, f"{work}/load_history", "daily_close_load", load_closes, "file_name")
    load_log.log_load(spark, f"{work}/load_history", "tick_file_load", load_ticks)
    if storage.current_snapshot_path(spark, f"{work}/latest_prices") is None:
        _publish_latest(spark, history, work)
    latest_rows = spark.table(_latest_table(work)).withColumn("p_year", F.lit(None).cast("int"))
    counts = []
    for name, rows in added.items():
        before = _t(spark, data_dir, name)
        counts.append((name, before, before.limit(0) if rows is None else rows, spark.table(f"{_database(work)}.{name}")))
    counts.append(("latest_prices", latest_rows.limit(0), latest_rows, latest_rows))
    return reduce(DataFrame.unionByName, (exports.rows_per_year(*t).select(F.lit(name).alias("table_name"), "*") for name, *t in counts))


def destination_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tick destinations checked before a load: history stored, no snapshot yet."""
    work = new_work_dir(spark, "preflight")
    history = _history(spark, data_dir, work)
    return tick_load.preflight(spark, history, f"{work}/latest_prices")


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prices published as a new snapshot version after earlier ones."""
    work = new_work_dir(spark, "snapshot")
    root = f"{work}/latest_prices"
    history = _t(spark, data_dir, "stream_prices_history")
    earlier = latest.latest_prices(history.filter(F.col("p_year") < 2023), datetime(2024, 1, 1))
    storage.publish_snapshot(spark, earlier, root, 1)
    rows = latest.latest_prices(history, LOAD_TS)
    storage.publish_snapshot(spark, rows, root, 2)
    storage.publish_snapshot(spark, rows, root, 2)
    return storage.read_snapshot(spark, root)


def catalog_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored tables registered as year-partitioned SQL tables; rows per partition."""
    work = new_work_dir(spark, "catalog")
    _copy_closes(spark, data_dir, work)
    _copy_history(spark, data_dir, work)
    return spark.sql(
        f"SELECT 'price_by_date' AS table_name, p_year, count(*) AS rows FROM {_close_table(work)} GROUP BY p_year "
        "UNION ALL "
        "SELECT 'stream_prices_history' AS table_name, p_year, count(*) AS rows "
        f"FROM {_history_table(work)} GROUP BY p_year"
    )


# Ad hoc report users run over the registered tables: per year, how many
# closes are stored and how many symbols ticked, with the newest tick time.
CATALOG_REPORT_SQL = """
SELECT coalesce(c.p_year, t.p_year) AS p_year,
       coalesce(c.closes, 0)        AS closes,
       coalesce(t.ticks, 0)         AS ticks,
       coalesce(t.symbols, 0)       AS symbols,
       t.newest_tick,
       coalesce(l.latest, 0)        AS latest_prices
FROM (SELECT p_year, count(*) AS closes FROM {database}.price_by_date GROUP BY p_year) c
FULL OUTER JOIN (
      SELECT p_year, count(*) AS ticks, count(DISTINCT symbol) AS symbols, max(produced_at) AS newest_tick
      FROM {database}.stream_prices_history
      WHERE p_year = year(produced_at)
      GROUP BY p_year) t
ON c.p_year = t.p_year
LEFT JOIN (SELECT year(produced_at) AS p_year, count(*) AS latest FROM {database}.latest_prices GROUP BY ALL) l
ON l.p_year = coalesce(c.p_year, t.p_year)
"""


def catalog_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' SQL over the registered close, history and snapshot tables."""
    work = new_work_dir(spark, "catalog-sql")
    _copy_closes(spark, data_dir, work)
    _publish_latest(spark, _history(spark, data_dir, work), work)
    return spark.sql(CATALOG_REPORT_SQL.format(database=_database(work)))


# --- synthetic stand-in data ------------------------------------------------


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.price_bands(_t(spark, data_dir, "base_prices"))


def jitter_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.jitter_prices(spark, _t(spark, data_dir, "base_prices"), SEED, BATCHES)


def sample_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.sample_per_batch(spark, _t(spark, data_dir, "base_prices"), SEED, BATCHES)


def synth_tick_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.synth_tick_batches(spark, _t(spark, data_dir, "base_prices"), SEED, BATCHES, T0, STEP_SECONDS)


def synth_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded daily CSV files written one per batch, read back as text rows."""
    work = new_work_dir(spark, "synth-daily")
    rows = synth.synth_daily_rows(spark, _t(spark, data_dir, "base_prices"), SEED, BATCHES, DATE_START, DATE_END)
    return exports.write_batch_csv_files(spark, rows, work, LOAD_TS)


def tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded tick batches published as keyed wire records; counts per batch."""
    work = new_work_dir(spark, "publish")
    batches = synth.synth_tick_batches(spark, _t(spark, data_dir, "base_prices"), SEED, BATCHES, T0, STEP_SECONDS)
    return exports.publish_batches(spark, batches, f"{work}/stream")


# --- reports and upkeep -------------------------------------------------------


def close_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a stored close, per company."""
    return reports.close_gaps(_t(spark, data_dir, "price_by_date"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both stores hold of each listed symbol."""
    return reports.symbol_coverage(*(_t(spark, data_dir, t) for t in ("base_prices", "price_by_date", "stream_prices_history")))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's close against its last tick."""
    return reports.feed_reconciliation(_t(spark, data_dir, "price_by_date"), _t(spark, data_dir, "stream_prices_history"))


def close_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes, averages and ranges of the stored closes."""
    return reports.close_trends(_t(spark, data_dir, "price_by_date"))


def corrected_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All closes with later files' corrections applied, written by year and read back."""
    files = _t(spark, data_dir, "daily_files")
    path = f"{new_work_dir(spark, 'corrected')}/price_by_date"
    storage.append_partitioned(reports.corrected_closes(closes.clean_closes(files), files, _t(spark, data_dir, "price_by_date")), path)
    return spark.read.parquet(path).select("company", "close_date", "close_price", "p_year", "file_name")


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tick history rewritten without copies. Its readers, by path or by SQL name, find the
    old rows until the new ones are complete."""
    work = new_work_dir(spark, "compaction")
    history = _history(spark, data_dir, work)
    with storage.single_writer(spark, history):
        rows = reports.compact_ticks(committed.read_committed(spark, history, storage.HISTORY_SCHEMA))
        committed.replace_loads(spark, history, rows, "compacted")
        committed.show_committed(spark, _history_table(work), history, storage.HISTORY_SCHEMA)
    return spark.table(_history_table(work)).select("symbol", "price", "produced_at", "etl_loading_ts", "p_year")


#: The load runs that the rollback withdraws.
FAULTY_FROM, FAULTY_TO = datetime(2023, 12, 1), datetime(2024, 1, 1)


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows that the runs of December 2023 stored, taken out of the tick history; per symbol,
    the rows removed and kept, and the latest price before and after."""
    work = new_work_dir(spark, "rollback")
    history, snapshots = _history(spark, data_dir, work), f"{work}/latest_prices"
    _publish_latest(spark, history, work)
    before = storage.read_snapshot(spark, snapshots)
    stored = committed.read_committed(spark, history, storage.HISTORY_SCHEMA)
    stamp = F.col("etl_loading_ts")
    faulty = (stamp >= ntz_literal(FAULTY_FROM)) & (stamp < ntz_literal(FAULTY_TO))
    tick_load.withdraw_loads(spark, history, snapshots, faulty, "without December 2023", LOAD_TS, _history_table(work), _latest_table(work))
    return reports.rollback_report(stored, spark.table(_history_table(work)), before, spark.table(_latest_table(work)))


def snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of the latest prices, stored as SQL table ``snapshot_versions``."""
    work = new_work_dir(spark, "versions")
    latest.snapshot_versions(_t(spark, data_dir, "stream_prices_history")).write.parquet(f"{work}/snapshot_versions")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_database(work)}")
    committed.show_snapshot(spark, f"{_database(work)}.snapshot_versions", f"{work}/snapshot_versions")
    return spark.table(f"{_database(work)}.snapshot_versions")


def tick_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's records were delivered, announced, rejected or doubled."""
    return quality.tick_delivery_audit(_t(spark, data_dir, "tick_records"), _t(spark, data_dir, "queue_messages"))


def unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that no listed symbol has, in the stored tables and in what is staged."""
    files, records = _t(spark, data_dir, "daily_files"), _t(spark, data_dir, "tick_records")
    return quality.unlisted_names(
        _t(spark, data_dir, "base_prices"), [_t(spark, data_dir, "price_by_date"), closes.clean_closes(files)],
        [_t(spark, data_dir, "stream_prices_history"), ticks.clean_ticks(records)])


def price_vs_last_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest prices against the last close before their day, in SQL over the tables."""
    work = new_work_dir(spark, "last-close")
    _copy_closes(spark, data_dir, work)
    _publish_latest(spark, _history(spark, data_dir, work), work)
    return spark.sql(reports.PRICE_VS_LAST_CLOSE_SQL.format(database=_database(work)))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, volatility and deepest fall per company and year."""
    return reports.yearly_performance(_t(spark, data_dir, "price_by_date"))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index over all companies' closes."""
    return reports.market_index(_t(spark, data_dir, "price_by_date"))
