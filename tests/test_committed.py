"""Tables whose loads count as a whole, the SQL names that follow them, and the index of staged
objects, on rows made up for these tests."""

import datetime as dt

import pytest
from helpers import collected
from pyspark.sql import DataFrameWriter

from pricelake.functions.coerce import ntz_literal
from pricelake.operators.latest import snapshot_versions
from pricelake.plans import committed, exports, storage, tick_load
from pricelake.session import new_work_dir
from pricelake.sources.object_index import read_objects, update_object_index
from pricelake.sources.tick_records import RECORD_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12)


def ticks(spark, *rows, load_ts=T0):
    """Ticks of ``symbol, price, year``."""
    return spark.createDataFrame([(s, p, dt.datetime(y, 5, 1), load_ts, y) for s, p, y in rows], storage.HISTORY_SCHEMA)


def prices(spark, root, **kw):
    return sorted(r.price for r in committed.read_committed(spark, root, storage.HISTORY_SCHEMA, **kw).collect())


def test_years_are_written_side_by_side(spark, monkeypatch):
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a: seen.append(int(spark.conf.get(setting))) or write(self, *a))
    years = range(2000, 2003 + storage.OPEN_YEARS)  # more than a task keeps open
    root = f"{new_work_dir(spark, 'years')}/history"
    committed.append_load(spark, root, ticks(spark, *[("A", y, y) for y in years for _ in range(2)]), "all")
    assert seen == [storage.OPEN_YEARS] and spark.conf.get(setting) == before
    assert prices(spark, root) == [y for y in years for _ in range(2)]
    stored = committed.read_committed(spark, root, storage.HISTORY_SCHEMA)
    assert stored.where("p_year = price AND year(produced_at) = price").count() == 2 * len(years)


def test_missing_rows_are_counted_after_the_shuffle(spark):
    rows = ticks(spark, *[("A", 1, 2023)] * 3, (None, 2, 2024), (None, 2, 2024), ("B", 3, 2024))
    stored = ticks(spark, ("A", 1, 2023), (None, 2, 2024), ("B", 3, 2024), ("B", 3, 2024), ("C", 4, 2024))
    missing = committed.missing_rows(rows, stored, 3)
    assert sorted((r.price, r.symbol) for r in missing.collect()) == [(1, "A"), (1, "A"), (2, None)]
    plan = missing._jdf.queryExecution().sparkPlan().toString()
    assert missing.columns == rows.columns and "Aggregate" in plan
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_a_load_counts_as_a_whole(spark, monkeypatch):
    root = f"{new_work_dir(spark, 'committed')}/history"
    assert prices(spark, root) == []
    committed.append_load(spark, root, ticks(spark, ("A", 1, 2023), (None, 2, 2024)), "one")

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(committed, "_commit", die)  # all rows are written, and none counts
        committed.append_load(spark, root, ticks(spark, ("B", 3, 2024)), "two")
    assert prices(spark, root) == [1, 2]
    for _ in range(2):
        committed.append_load(spark, root, ticks(spark, ("B", 3, 2024), ("B", 3, 2024)), "two")
        assert prices(spark, root) == [1, 2, 3, 3] and prices(spark, root, loads=["two"]) == [3, 3]
    committed.append_load(spark, root, ticks(spark), "nothing")
    first = committed.read_commit(spark, root, 1)
    committed.replace_loads(spark, root, ticks(spark, ("C", 9, 2022)), "all")
    assert prices(spark, root) == [9] and prices(spark, root, commit=first) == [1, 2]
    with pytest.raises(RuntimeError):
        committed._commit(spark, root, first, {})


def test_removal_leaves_other_loads_alone(spark):
    work = new_work_dir(spark, "removal")
    stored, root = f"{work}/stored.parquet", f"{work}/history"
    ticks(spark, ("A", 1, 2023), ("A", 2, 2023)).write.parquet(stored)
    committed.adopt_table(spark, root, stored)
    committed.append_load(spark, root, ticks(spark, ("A", 3, 2024)), "good")
    committed.append_load(spark, root, ticks(spark, ("A", 4, 2024), (None, 5, 2024), ("A", 2, 2024)), "bad")
    before = committed.newest_commit(spark, root)
    after = committed.remove_rows(spark, root, storage.HISTORY_SCHEMA, committed.F.col("price") == 4, "repair")
    assert prices(spark, root) == [1, 2, 2, 3, 5] and list(after.folders) == ["stored", "good", "repair"]
    assert after.folders["good"] == before.folders["good"]
    assert committed.remove_rows(spark, root, storage.HISTORY_SCHEMA, committed.F.col("price") == 4, "again") == after


def test_sql_names_follow_loads_and_snapshots(spark):
    work = new_work_dir(spark, "names")
    root, latest, db = f"{work}/history", f"{work}/latest", f"names_{work[-12:]}"
    spark.sql(f"CREATE DATABASE {db}")

    def store(load, load_ts, *rows):
        with storage.single_writer(spark, root, load):
            tick_load.store_ticks(spark, ticks(spark, *rows, load_ts=load_ts), root, latest, load, load_ts, f"{db}.history", f"{db}.latest")

    def seen():
        return collected(spark.sql(f"SELECT symbol, price FROM {db}.history")), collected(spark.sql(f"SELECT symbol, price FROM {db}.latest"))

    store("one", T0, ("A", 1, 2023), ("B", 5, 2024))
    old = spark.table(f"{db}.latest")
    assert seen() == ([("A", 1), ("B", 5)], [("A", 1), ("B", 5)])
    store("two", T0 + dt.timedelta(1), ("A", 2, 2024), ("B", 4, 2022))
    assert seen() == ([("A", 1), ("A", 2), ("B", 4), ("B", 5)], [("A", 2), ("B", 5)])
    assert collected(old, ["price"]) == [(1,), (5,)]  # a reader that began before still finds its rows
    committed.append_load(spark, root, ticks(spark, ("D", 8, 2024)), "not shown yet")
    assert seen()[0] == [("A", 1), ("A", 2), ("B", 4), ("B", 5)]
    faulty = committed.F.col("etl_loading_ts") == ntz_literal(T0 + dt.timedelta(1))
    tick_load.withdraw_loads(spark, root, latest, faulty, "without two", T0, f"{db}.history", f"{db}.latest")
    assert seen() == ([("A", 1), ("B", 5), ("D", 8)], [("A", 1), ("B", 5), ("D", 8)])


def test_a_table_is_not_moved_under_its_readers(spark):
    work = new_work_dir(spark, "register")
    db = f"register_{work[-12:]}"
    for name in ("a", "b"):
        storage.append_partitioned(ticks(spark, ("A", 1, 2023)), f"{work}/{name}")
    storage.register_partitioned(spark, "t", f"{work}/a", storage.HISTORY_SCHEMA, db)
    storage.append_partitioned(ticks(spark, ("A", 1, 2024)), f"{work}/a")
    storage.register_partitioned(spark, "t", f"{work}/a", storage.HISTORY_SCHEMA, db)
    assert spark.table(f"{db}.t").count() == 2
    with pytest.raises(ValueError):
        storage.register_partitioned(spark, "t", f"{work}/b", storage.HISTORY_SCHEMA, db)


def test_only_files_of_the_asked_objects_are_read(spark):
    work = new_work_dir(spark, "index")

    def land(*keys):
        rows = [(i, 0, None, b"x", T0 + dt.timedelta(hours=i), k) for i, k in enumerate(keys)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/records")

    land("a", "a", None)
    land("b", "a")
    land(None)
    assert update_object_index(spark, f"{work}/records", f"{work}/index").count() == 5
    land("c")
    index = update_object_index(spark, f"{work}/records", f"{work}/index")
    assert index.count() == 6 and index.where("object_key = 'a'").count() == 2
    commit = committed.newest_commit(spark, f"{work}/index")
    update_object_index(spark, f"{work}/records", f"{work}/index")
    assert committed.newest_commit(spark, f"{work}/index") == commit
    asked = spark.createDataFrame([("b",), ("c",), ("gone",)], "object_key string")
    records = read_objects(spark, index, asked)
    assert len(records.inputFiles()) == 2 and sorted(r.object_key for r in records.collect()) == ["b", "c"]
    assert read_objects(spark, index, asked.where("object_key = 'gone'")).count() == 0


def test_snapshot_versions_are_the_snapshots_after_each_load(spark):
    rows = [("A", 5, 2023, 1), ("A", 4, 2022, 2), ("A", 5, 2023, 3), ("A", 6, 2023, 3), (None, 1, 2024, 2), ("B", 3, 2021, 4)]
    history = spark.createDataFrame([(s, p, dt.datetime(y, 1, 1), dt.datetime(2025, 1, n), y) for s, p, y, n in rows], storage.HISTORY_SCHEMA)
    got = sorted(((r.symbol or "", r.price, r.valid_from.day, r.valid_to and r.valid_to.day) for r in snapshot_versions(history).collect()))
    assert got == [("", 1, 2, None), ("A", 5, 1, 3), ("A", 6, 3, None), ("B", 3, 4, None)]


def test_a_key_keeps_its_stream_partition(spark):
    stream = f"{new_work_dir(spark, 'stream')}/records"
    nothing = spark.createDataFrame([], "key string, value binary")
    assert exports.route_records(spark, nothing, stream).count() == 0
    for run in range(2):
        records = spark.createDataFrame([(k, b"x") for k in ("A", "B", None, "A", "")], "key string, value binary")
        written = exports.route_records(spark, records.repartition(3 + run), stream)
    rows = written.groupBy("key").agg({"stream_partition": "min", "value": "count"}).join(
        written.groupBy("key").agg({"stream_partition": "max"}), "key").collect()
    assert written.count() == 10 and all(r["min(stream_partition)"] == r["max(stream_partition)"] for r in rows)
