"""Hand-built inputs for the load rules, including odd rows. Prices, symbols
and object names below are made up for the tests."""

import datetime as dt
import uuid

import pytest

from pricelake.functions import add_timestamp, add_whole_number
from pricelake.operators import closes, encode, latest, synth
from pricelake.plans import committed, daily_load, storage, tick_load
from pricelake.sources import daily_files, queue, tick_records

T0 = dt.datetime(2024, 3, 2, 8, 0, 0)


def _files(spark, *contents):
    rows = [(f"daily/2024/f{i}.csv", T0 + dt.timedelta(hours=i), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, content string")


def _work(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/case-{uuid.uuid4().hex[:8]}"


DAILY = (
    "company,date,close_price\n"
    "QRX,2024-03-01,143\nZIB,2024-03-01,812\nKOMA,2023-12-29,71.9\nLUTE,2024-03-01,abc\n"
    "VEY,2023-02-29,518\nDRUM,nope,\nHAZ,2024-03-01,36\nHAZ,2024-03-01,37\n,2024-03-01,51\n"
)


def _stored(spark, path):
    rows = [("ZIB", dt.date(2024, 3, 1), 220, 2024), (None, dt.date(2024, 3, 1), 50, 2024)]
    storage.append_partitioned(spark.createDataFrame(rows, storage.CLOSE_SCHEMA), path)


def test_daily_load_rules(spark):
    work = _work(spark)
    target = f"{work}/price_by_date"
    _stored(spark, target)
    files = _files(spark, DAILY)
    result = daily_load.load_daily_files(spark, files, target, f"{work}/s1")
    got = sorted((r.company, str(r.close_date), r.close_price, r.p_year) for r in result.appended.collect())
    assert got == [
        ("HAZ", "2024-03-01", 36, 2024),
        ("HAZ", "2024-03-01", 37, 2024),
        ("KOMA", "2023-12-29", 71, 2023),
        ("QRX", "2024-03-01", 143, 2024),
    ]
    report = result.reports.first()
    assert (report.status, report.source_rows, report.bad_rows, report.stored_rows, report.records_appended) == (
        "success with warning", 9, 3, 2, 4
    )
    assert spark.read.parquet(target).count() == 6
    again = daily_load.load_daily_files(spark, files, target, f"{work}/s2")
    assert again.appended.count() == 0
    assert spark.read.parquet(target).count() == 6


def test_daily_file_shapes(spark):
    files = _files(
        spark,
        "",
        "company,date,close_price\r",
        "date,company,close_price\r2024-03-01,QRX,143\r",
        "company,date,close_price,volume\r\nQRX,2024-03-01,\"1,043.50\",7\r\n",
        "company,close_price\nQRX,143\n",
        "company,date,close_price\nQRX,2024-03-01,143",
    )
    v = {r.file_name: (r.verdict, r.data_rows, list(r.extra_columns)) for r in daily_files.validate_daily_files(files).collect()}
    assert [v[f"daily/2024/f{i}.csv"] for i in range(6)] == [
        ("empty", 0, []),
        ("empty", 0, []),
        ("accepted", 1, []),
        ("accepted", 1, ["volume"]),
        ("rejected", 1, []),
        ("accepted", 1, []),
    ]
    rows = {r.file_name: (r.company, str(r.close_date), r.close_price) for r in closes.clean_closes(files).collect()}
    assert rows["daily/2024/f2.csv"] == ("QRX", "2024-03-01", 143)
    assert "daily/2024/f3.csv" not in rows
    scanned = {r.file_name: r.close_price for r in daily_files.scan_daily_files(files).collect()}
    assert scanned["daily/2024/f3.csv"] == "1,043.50"
    assert rows["daily/2024/f5.csv"] == ("QRX", "2024-03-01", 143)
    strict = {r.file_name: r.failed for r in closes.strict_close_casts(files).collect()}
    assert strict == {"daily/2024/f2.csv": False, "daily/2024/f3.csv": True, "daily/2024/f5.csv": False}


def test_single_clean_file_is_success(spark):
    work = _work(spark)
    target = f"{work}/price_by_date"
    _stored(spark, target)
    result = daily_load.load_daily_files(spark, _files(spark, "company,date,close_price\nQRX,2024-03-01,143\n"), target, f"{work}/s")
    assert result.reports.first().status == "success"


def test_coercion_examples(spark):
    numbers = {"143.9": 143, "-1.9": -1, "1e2": 100, "0": 0, " 12 ": 12, "9007199254740993": 9007199254740993}
    nulls = ["", "abc", "NaN", "inf", "1e30", "12d", "1,000", "true", None]
    df = spark.createDataFrame([(k,) for k in list(numbers) + nulls], "s string")
    got = {r.s: r.w for r in add_whole_number(df, "s", "w").collect()}
    assert all(got[k] == v for k, v in numbers.items())
    assert all(got[k] is None for k in nulls)
    times = {
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2024-1-5": dt.datetime(2024, 1, 5),
        "2024-01-05T10:00:00+02:00": dt.datetime(2024, 1, 5, 10),
    }
    bad = ["2023-02-29", "2024", "202401", "01/05/2024", "2024-01-05 junk", "10:00:00", "now"]
    df = spark.createDataFrame([(k,) for k in list(times) + bad], "s string")
    got = {r.s: r.t for r in add_timestamp(df, "s", "t").collect()}
    assert all(got[k] == v for k, v in times.items())
    assert all(got[k] is None for k in bad)
    alt = spark.createDataFrame([("05-01-2024",), ("2024-01-05",), ("31-02-2024",)], "s string")
    got = {r.s: r.t for r in add_timestamp(alt, "s", "t", as_date=True, extra_formats=("dd-MM-yyyy",)).collect()}
    assert got == {"05-01-2024": dt.date(2024, 1, 5), "2024-01-05": dt.date(2024, 1, 5), "31-02-2024": None}


def _records(spark, key, lines, start):
    rows = [
        (i + 1, 0 if key == "f1" else 1, None, line.encode(), start + dt.timedelta(seconds=i), key)
        for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "seq_no bigint, shard_id int, partition_key string, data binary, arrived_at timestamp_ntz, object_key string")


def _message(spark, mid, key):
    body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}]}' % key
    return spark.createDataFrame([(mid, T0, 1, body)], "message_id string, sent_at timestamp_ntz, receive_count int, body string")


def test_tick_load_runs(spark):
    work = _work(spark)
    first = [
        '{"symbol":"QRX","price":143,"produced_at":"2025-04-26 17:21:05"}\n',
        '{"symbol":"ZIB","price":"223.7","produced_at":"2025-04-26 17:21:05"}\n',
        '{"symbol":"KOMA","price":"n/a","produced_at":"2025-04-26 17:21:05"}\n',
        '{"symbol":"LUTE","price":234}\n',
    ]
    second = [
        '{"symbol":"QRX","price":150,"produced_at":"2024-12-31 23:59:59"}\n',
        '{"symbol":"ZIB","price":225,"produced_at":"2025-04-26 17:21:05"}\n',
        '{"symbol":"V","price":330,"produced_at":"2025-04-26 17:22:00"}\n',
    ]
    records = _records(spark, "f1", first, T0).unionByName(_records(spark, "f2", second, T0 + dt.timedelta(hours=1)))
    history, snap = f"{work}/history", f"{work}/latest"
    r1 = tick_load.load_ticks_from_queue(spark, _message(spark, "m1", "f1"), records, history, snap, f"{work}/s1", T0)
    assert tuple(r1.report.first())[:4] == ("success with warning", 4, 2, 2)
    assert {r.symbol: r.price for r in r1.snapshot.collect()} == {"ZIB": 223, "QRX": 143}
    r2 = tick_load.load_ticks_from_queue(spark, _message(spark, "m2", "f2"), records, history, snap, f"{work}/s2", T0)
    assert tuple(r2.report.first())[:4] == ("success", 3, 0, 3)
    assert {r.symbol: r.price for r in r2.snapshot.collect()} == {"ZIB": 225, "QRX": 143, "V": 330}
    years = sorted(r.p_year for r in committed.read_committed(spark, history, storage.HISTORY_SCHEMA).collect())
    assert years == [2024, 2025, 2025, 2025, 2025]


def test_objects_written_back_to_back(spark):
    lines = ['{"symbol":"A","price":1,"produced_at":"2025-01-01 00:00:00"}', '{"symbol":"B","price":2,"produced_at":"2025-01-01 00:00:00"}\n', '{"symbol":"C","pri', '{"symbol":"D","price":4}\n', "\n"]
    scan = tick_records.scan_tick_objects(_records(spark, "f1", lines, T0))
    got = sorted((r.line_no, r.obj_no, r.malformed, r.symbol) for r in scan.collect())
    assert got == [(1, 1, False, "A"), (1, 2, False, "B"), (2, 1, True, None)]


def test_queue_bodies(spark):
    bodies = [
        ("m1", '{"Event":"s3:TestEvent"}'),
        ("m2", '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"a+b%3D1.json"}}},{"s3":{"bucket":{"name":"b"},"object":{"key":"c.json"}}}]}'),
        ("m3", '{"Records":[{"s3":{"bucket":'),
    ]
    msgs = spark.createDataFrame([(m, T0, 1, b) for m, b in bodies], "message_id string, sent_at timestamp_ntz, receive_count int, body string")
    assert sorted(r.path for r in queue.notification_paths(msgs).collect()) == ["s3://b/a b=1.json", "s3://b/c.json"]


def test_bands_and_draws(spark):
    base = spark.createDataFrame([("QRX", 143), ("NFLX", 978), ("HAZ", 95), ("ZERO", 0)], "symbol string, base_price bigint")
    bands = {r.symbol: (r.min_price, r.max_price) for r in synth.price_bands(base).collect()}
    assert bands == {"QRX": (128, 157), "NFLX": (880, 1075), "HAZ": (85, 104), "ZERO": (0, 0)}
    draws = synth.jitter_prices(spark, base, 7, 50).collect()
    assert all(bands[r.symbol][0] <= r.price < max(bands[r.symbol][1], bands[r.symbol][0] + 1) for r in draws)
    again = synth.jitter_prices(spark, base.repartition(3), 7, 50).collect()
    assert sorted(map(tuple, draws)) == sorted(map(tuple, again))
    sizes = synth.sample_per_batch(spark, base, 7, 20).groupBy("batch_id").count().collect()
    assert all(r["count"] == 4 for r in sizes)


def test_wire_encoding(spark):
    ticks = spark.createDataFrame(
        [("Zü", 5, dt.datetime(2024, 1, 2, 3, 4, 5)), (None, 0, dt.datetime(2024, 1, 2, 3, 4, 5))],
        "symbol string, price bigint, produced_at timestamp_ntz",
    )
    got = sorted((r.key or "", bytes(r.value)) for r in encode.wire_records(ticks).collect())
    assert got == [
        ("", b'{"symbol": null, "price": 0, "produced_at": "2024-01-02 03:04:05"}\n'),
        ("Zü", b'{"symbol": "Z\\u00fc", "price": 5, "produced_at": "2024-01-02 03:04:05"}\n'),
    ]


def test_latest_ignores_misfiled_and_breaks_ties(spark):
    t = dt.datetime(2025, 1, 1, 12)
    rows = [("A", 10, t, t, 2025), ("A", 12, t, t, 2025), ("A", 99, t, t, 2024), (None, 5, t, t, 2025)]
    hist = spark.createDataFrame(rows, storage.HISTORY_SCHEMA)
    got = {r.symbol: r.price for r in latest.latest_prices(hist, t).collect()}
    assert got == {"A": 12, None: 5}


def test_strict_close_typing_fails_the_job(spark):
    import pytest
    from pyspark.errors import PySparkException

    good = _files(spark, "company,date,close_price\nQRX,2024-03-01,143\n")
    assert [tuple(r)[2:] for r in closes.require_clean(good).collect()] == [("QRX", dt.date(2024, 3, 1), 143, 2024)]
    bad = _files(spark, "company,date,close_price\nQRX,2024-03-01,143\nLUTE,2024-03-01,abc\n")
    with pytest.raises(PySparkException, match="bad close row"):
        closes.require_clean(bad).collect()


def test_csv_export_with_cr_line_ends(spark):
    from pricelake.plans import exports

    closes_df = spark.createDataFrame(
        [("QRX", dt.date(2024, 3, 1), 143, 2024), (None, dt.date(2023, 1, 2), -5, 2023), ("A,B", dt.date(2022, 5, 6), 0, 2022)],
        storage.CLOSE_SCHEMA,
    )
    work = _work(spark)
    got = exports.export_closes_csv(spark, closes_df, work, stamp=T0, line_end=exports.CR)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [("QRX", "2024-03-01", "143"), (None, "2023-01-02", "-5"), ("A,B", "2022-05-06", "0")], key=repr
    )
    texts = exports.read_staged_texts(spark, f"{work}/daily").collect()
    assert all("\n" not in t.content and t.content.startswith("company,date,close_price\r") for t in texts)
    assert all(t.file_name.rsplit("/", 1)[1].startswith(T0.strftime("%Y%m%d%H%M%S")) for t in texts)


def test_strict_tick_typing_fails_the_job(spark):
    import pytest
    from pyspark.errors import PySparkException

    from pricelake.operators import ticks

    ok = ['{"symbol":"A","price":1,"produced_at":"2025-01-01 00:00:00"}\n']
    assert ticks.require_clean_objects(tick_records.scan_tick_objects(_records(spark, "f1", ok, T0))).count() == 1
    bad = ok + ['{"symbol":"B","price":"n/a","produced_at":"2025-01-01 00:00:00"}\n']
    with pytest.raises(PySparkException, match="bad tick line"):
        ticks.require_clean_objects(tick_records.scan_tick_objects(_records(spark, "f1", bad, T0))).collect()


def test_staged_csv_folder_as_sql_table(spark):
    from pricelake.plans import exports

    work = _work(spark)
    closes_df = spark.createDataFrame([("QRX", dt.date(2024, 3, 1), 143, 2024)], storage.CLOSE_SCHEMA)
    exports.write_closes_csv(closes_df, f"{work}/daily")
    daily_files.register_staged_csv_folder(spark, f"{work}/daily/*.csv", "staged_case_csv")
    assert spark.sql("select company, date, close_price from staged_case_csv").collect()[0][:] == ("QRX", "2024-03-01", "143")


def test_stamps_keep_their_wall_clock_in_any_session_zone(spark):
    t = dt.datetime(2025, 1, 1, 12)
    hist = spark.createDataFrame([("A", 10, t, t, 2025)], storage.HISTORY_SCHEMA)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = latest.latest_prices(hist, dt.datetime(2025, 7, 1)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.price, row.produced_at, row.etl_loading_ts) == (10, t, dt.datetime(2025, 7, 1))


@pytest.mark.parametrize("step", ["append_load", "refresh_snapshot", "_show"])
def test_retried_queue_run_appends_once(spark, monkeypatch, step):
    from pricelake.streaming.queue import run_queue_batch

    work = _work(spark)
    lines = ['{"symbol":"QRX","price":143,"produced_at":"2025-04-26 17:21:05"}\n']
    _records(spark, "f1", lines, T0).write.parquet(f"{work}/records")
    args = (f"{work}/records", 0, f"{work}/history", f"{work}/latest", f"{work}/state")

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(tick_load, step, die)
        run_queue_batch(spark, _message(spark, "m1", "f1"), *args)
    for _ in range(2):
        run_queue_batch(spark, _message(spark, "m1", "f1"), *args)
        assert committed.read_committed(spark, f"{work}/history", storage.HISTORY_SCHEMA).count() == 1
        report = spark.read.parquet(f"{work}/state/runs/batch=0/report").first()
        assert (report.status, report.source_rows, report.records_appended) == ("success", 1, 1)
        assert [r.price for r in storage.read_snapshot(spark, f"{work}/latest").collect()] == [143]


def test_batch_load_report(spark):
    work = _work(spark)
    target = f"{work}/price_by_date"
    _stored(spark, target)
    files = _files(spark, DAILY, "company,close_price\nQRX,1\n", "")
    result = daily_load.load_daily_batch(spark, files, target, f"{work}/batch")
    assert tuple(result.reports.first()) == ("success with warning", 9, 3, 2, 4)
    assert spark.read.parquet(target).count() == 6


@pytest.mark.parametrize("step", ["append_partitioned", "refresh_table"])
def test_crashed_daily_run_ends_as_if_it_had_not(spark, monkeypatch, step):
    work = _work(spark)
    files = _files(spark, DAILY)
    for name in ("whole", "crashed"):
        _stored(spark, f"{work}/{name}")
    whole = daily_load.load_daily_files(spark, files, f"{work}/whole", f"{work}/run-0")

    def die(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(daily_load, step, die)
        daily_load.load_daily_files(spark, files, f"{work}/crashed", f"{work}/run-1", retried=True)
    left = storage.single_writer(spark, f"{work}/crashed", f"{work}/run-1")
    left.__enter__()  # a lock that nobody released
    with pytest.raises(RuntimeError):
        daily_load.load_daily_files(spark, files, f"{work}/crashed", f"{work}/run-2")
    again = daily_load.load_daily_files(spark, files, f"{work}/crashed", f"{work}/run-1", retried=True)
    assert whole.appended.count() > 0
    for a, b in [(whole.appended, again.appended), (whole.reports, again.reports),
                 (spark.read.parquet(f"{work}/whole"), spark.read.parquet(f"{work}/crashed"))]:
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_snapshot_has_the_ticks_of_a_load_that_died_before_it(spark, monkeypatch):
    work = _work(spark)
    run = {s: (_message(spark, s, s), _records(spark, s, [f'{{"symbol":"{s}","price":1,"produced_at":"2025-04-26 17:21:05"}}\n'], T0))
           for s in "ABC"}

    def load(s):
        return tick_load.load_ticks_from_queue(spark, *run[s], f"{work}/history", f"{work}/latest", f"{work}/run-{s}", T0)

    def die(*_):
        raise KeyboardInterrupt

    load("A")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(tick_load, "refresh_snapshot", die)
        load("B")
    assert {r.symbol for r in load("C").snapshot.collect()} == {"A", "B", "C"}


def test_each_object_replaces_the_snapshot(spark):
    from pricelake.streaming import objects

    work = _work(spark)
    tick = '{"symbol":"%s","price":%d,"produced_at":"2025-04-26 17:21:05"}\n'
    rows = [("b", T0, tick % ("X", 1) + tick % ("X", 1)), ("a", T0, tick % ("Y", 2)), ("c", T0, "none\n")]
    spark.createDataFrame(rows, objects.OBJECT_SCHEMA).coalesce(1).write.parquet(f"{work}/in")
    objects.start_object_snapshots(spark, f"{work}/in", f"{work}/latest", f"{work}/checkpoint").awaitTermination()
    prices = {k: [r.price for r in objects.read_object_snapshot(spark, f"{work}/latest", k).collect()] for k in ("a", "b", "c", None)}
    assert prices == {"a": [2], "b": [1, 1], "c": [], None: []}


def test_plain_texts_are_typed_like_all_others(spark):
    """A space before the text changes nothing but the way it is read."""
    times = ["2024-03-01", "2024-03-01 10:11:12", "2024-03-01T10:11:12Z", "2024-03-01 10:11:12+02:00", "2024-02-30 10:00:00",
             "2023-02-29", "2024-03-01 24:00:00", "2024-03-01 10:60:00", "2024-03-01 10:00:60", "2024-13-01", "9999-12-31 23:59:59"]
    df = spark.createDataFrame([(t,) for t in times], "s string").selectExpr("s", "' ' || s AS spaced")
    rows = add_timestamp(add_timestamp(df, "s", "t"), "spaced", "u").collect()
    assert all(r.t == r.u for r in rows) and sum(r.t is not None for r in rows) >= 5
    df = spark.createDataFrame([(n,) for n in ["0", "007", "143", "9" * 18, "9" * 19]], "s string").selectExpr("s", "' ' || s AS spaced")
    rows = add_whole_number(add_whole_number(df, "s", "n"), "spaced", "m").collect()
    assert all(r.n == r.m for r in rows) and [r.n for r in rows[:3]] == [0, 7, 143]
