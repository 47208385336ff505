"""Load logs, the refresh of all tables, missed objects and the direct load of landed
objects. Ticks given in full are made up for these tests."""

import datetime as dt
from collections import Counter

import brute_force as bf
import pytest
from helpers import as_sorted, collected, rows_of

from pricelake import jobs
from pricelake.plans import committed, storage, tick_load
from pricelake.plans.load_log import log_load
from pricelake.session import new_work_dir
from pricelake.streaming import direct
from pricelake.streaming.objects import OBJECT_SCHEMA

REPORT = ["status", "source_rows", "bad_rows", "records_appended"]


def test_missed_objects(spark, data_dir):
    staged = {r["object_key"] for r in rows_of(data_dir, "tick_records")} - {None}
    missed = staged - {key for *_, key, _ in bf.notification_paths(rows_of(data_dir, "queue_messages"))}
    every = {r["object_key"]: tuple(r[c] for c in REPORT) for r in jobs.tick_direct_load(spark, data_dir).collect()}
    got = {r["object_key"]: tuple(r[c] for c in REPORT) for r in jobs.missed_object_load(spark, data_dir).collect()}
    assert got == {k: every[k] for k in missed}


def test_load_history(spark, data_dir):
    log = jobs.load_history(spark, data_dir).collect()
    want = [("daily_close_load", r["file_name"], *(r[c] for c in REPORT)) for r in jobs.daily_load_reports(spark, data_dir).collect()]
    want += [("tick_direct_load", r["object_key"], *(r[c] for c in REPORT)) for r in jobs.tick_direct_load(spark, data_dir).collect()]
    want += [("tick_file_load", None, *(r[c] for c in REPORT)) for r in jobs.tick_load_reports(spark, data_dir).collect()]
    assert as_sorted([(r["load_name"], r["source"], *(r[c] for c in REPORT)) for r in log]) == as_sorted(want)
    assert all(r["duration_seconds"] == round((r["finished_at"] - r["started_at"]).total_seconds()) for r in log)


def test_failed_loads_are_logged_and_earlier_rows_stay(spark):
    log = new_work_dir(spark, "log")
    log_load(spark, log, "good", lambda: spark.createDataFrame([("success", 3)], "status string, source_rows long"))

    def broken():
        raise OSError("destination cannot be read")

    with pytest.raises(OSError):
        log_load(spark, log, "broken", broken)
    rows = {(r["load_name"], r["status"], r["source_rows"], r["bad_rows"]) for r in spark.read.parquet(log).collect()}
    assert rows == {("good", "success", 3, None), ("broken", "failed", None, None)}


def test_lake_refresh(spark, data_dir):
    want = {}
    added = {"price_by_date": jobs.daily_close_load(spark, data_dir), "stream_prices_history": jobs._tick_load(spark, data_dir).appended}
    for table, rows in added.items():
        old = Counter(r["p_year"] for r in rows_of(data_dir, table))
        new = Counter(r["p_year"] for r in rows.select("p_year").collect()) if rows is not None else Counter()
        want |= {(table, y): (old[y], new[y], old[y] + new[y]) for y in old | new}
    latest = jobs.tick_file_load(spark, data_dir).count()
    want["latest_prices", None] = (0, latest, latest)
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.lake_refresh(spark, data_dir).collect()}
    assert got == want


def _objects(spark, *objects):
    """Objects of ticks (symbol, price, hour), landed an hour apart."""
    rows = []
    for number, ticks in objects:
        lines = [f'{{"symbol": "{s}", "price": {p}, "produced_at": "2024-05-02 {h:02}:00:00"}}\n' for s, p, h in ticks]
        rows.append((f"o{number}", dt.datetime(2024, 5, 3, number), "".join(lines)))
    return spark.createDataFrame(rows, OBJECT_SCHEMA)


def _changes(spark, runs):
    rows = spark.read.parquet(f"{runs}/*/changes").collect()
    return sorted((r["object_key"], r["symbol"], r["price"], r["previous_price"]) for r in rows)


def test_direct_load_logs_changes_and_survives_crashes(spark, monkeypatch):
    work = new_work_dir(spark, "direct")
    source, history, runs = f"{work}/in", f"{work}/history", f"{work}/runs"

    def run():
        direct.start_direct_load(spark, source, history, f"{work}/latest", runs, f"{work}/checkpoint").awaitTermination()

    _objects(spark, (1, [("A", 5, 9), ("B", 7, 9)]), (2, [("A", 4, 8), ("A", 6, 9)])).write.parquet(source)
    run()
    first = [("o1", "A", 5, None), ("o1", "B", 7, None), ("o2", "A", 6, 5)]
    assert _changes(spark, runs) == first

    _objects(spark, (3, [("A", 1, 12), ("A", 1, 12)]), (4, [("C", 2, 1)])).write.mode("append").parquet(source)
    for step in ("append_load", "refresh_snapshot"):    # before the ticks are stored, and after
        def crash(*_):
            raise OSError("executor lost")

        with monkeypatch.context() as patch:
            patch.setattr(tick_load, step, crash)
            with pytest.raises(Exception, match="executor lost"):
                run()
    run()
    assert _changes(spark, runs) == sorted(first + [("o3", "A", 1, 6), ("o4", "C", 2, None)])
    assert committed.read_committed(spark, history, storage.HISTORY_SCHEMA).count() == 7
    after = {o: collected(direct.read_run_snapshot(spark, runs, o), ["symbol", "price"]) for o in ("o1", "o2", "o3", "o4")}
    assert after == {"o1": [("A", 5), ("B", 7)], "o2": [("A", 6), ("B", 7)], "o3": [("A", 1), ("B", 7)], "o4": [("A", 1), ("B", 7), ("C", 2)]}
    assert collected(storage.read_snapshot(spark, f"{work}/latest"), ["symbol", "price"]) == [("A", 1), ("B", 7), ("C", 2)]
