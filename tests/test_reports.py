"""Reports compared with plain Python over the stored tables, and texts that the
parsers must judge exactly (all made up for these tests)."""

import datetime as dt
from collections import Counter

import brute_force as bf
import pytest
from helpers import rows_of

from pricelake import jobs
from pricelake.functions.coerce import add_timestamp, add_whole_number
from pricelake.operators.encode import json_string
from pricelake.plans.exports import export_closes_csv
from pricelake.session import new_work_dir
from pricelake.sources.queue import notification_paths


def _daily(data_dir):
    best = {}
    for r in rows_of(data_dir, "price_by_date"):
        k = (r["company"], r["close_date"])
        best[k] = max(best.get(k, r["close_price"]), r["close_price"])
    return best


def test_close_trends(spark, data_dir):
    best, by = _daily(data_dir), {}
    for (c, d), p in sorted(best.items(), key=lambda x: x[0][1]):
        by.setdefault(c, []).append((d, p))
    got = jobs.close_trends(spark, data_dir).collect()
    assert len(got) == len(best)
    for r in got:
        own = by[r.company]
        i = own.index((r.close_date, r.close_price))
        last = own[i - 1][1] if i else None
        year = [p for d, p in own[:i + 1] if (r.close_date - d).days <= 364]
        assert (r.previous_close, r.high_52w, r.low_52w) == (last, max(year), min(year))
        assert r.change_pct == (pytest.approx(100 * (r.close_price - last) / last) if last else None)
        some = [p for _, p in own[max(0, i - 19):i + 1]]
        assert r.average_20 == pytest.approx(sum(some) / len(some))


def test_price_vs_last_close(spark, data_dir):
    best = _daily(data_dir)
    latest = {r.symbol: r for r in jobs.latest_prices(spark, data_dir).collect()}
    got = jobs.price_vs_last_close(spark, data_dir).collect()
    assert {r.symbol for r in got} == set(latest) and len(got) == len(latest)
    for r in got:
        day = r.produced_at.date()
        before = [d for c, d in best if c == r.symbol and c is not None and d < day]
        want = (max(before), best[r.symbol, max(before)]) if before else (None, None)
        assert (r.close_date, r.close_price) == want
        assert r.change == (r.price - want[1] if before else None)


def test_corrected_closes(spark, data_dir):
    landed = {r["file_name"]: r["landed_at"] for r in rows_of(data_dir, "daily_files")}
    want = {k: (p, None) for k, p in _daily(data_dir).items()}
    clean = jobs.clean_closes(spark, data_dir).collect()
    for r in sorted(clean, key=lambda r: (landed[r.file_name], r.file_name, r.line_no)):
        want[r.company, r.close_date] = (r.close_price, r.file_name)
    got = jobs.corrected_closes(spark, data_dir).collect()
    assert {(r.company, r.close_date): (r.close_price, r.file_name) for r in got} == want and len(got) == len(want)


def test_exact_texts(spark):
    huge = "1e9223372036854775807"
    df = spark.createDataFrame([(huge,), ("12\u2028",), ("7e2",)], "t string")
    assert [r.v for r in add_whole_number(df, "t", "v").orderBy("t").collect()] == [None, None, 700]
    df = spark.createDataFrame([("2024-01-05\u0085",), ("2024-01-05\u2028",), ("2024-01-05 10:00:00\n",)], "t string")
    assert {r.v for r in add_timestamp(df, "t", "v").collect()} == {None, dt.datetime(2024, 1, 5, 10)}
    assert spark.createDataFrame([("AB\n",)], "t string").select(json_string("t").alias("v")).first().v == '"AB\\n"'


def test_queue_bodies_are_one_json_value(spark):
    body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"a+b"}}}]%s}'
    good, again = body % "", body % ',"x":1,"x":2'
    rows = [("good", good), ("junk", good + " junk"), ("twice", good + good), ("list", f"{good},{good}"), ("again", again)]
    df = spark.createDataFrame([(i, b, 1, dt.datetime(2024, 1, 1)) for i, b in rows],
                               "message_id string, body string, receive_count int, sent_at timestamp_ntz")
    assert {(r.message_id, r.object_key) for r in notification_paths(df).collect()} == {("good", "a b"), ("again", "a b")}


def test_names_survive_csv(spark):
    names = [" ABC ", 'A"B', 'P,"Q"', "XYZ"]
    closes = spark.createDataFrame([(n, dt.date(2024, 1, 2), 5) for n in names], "company string, close_date date, close_price bigint")
    got = export_closes_csv(spark, closes, new_work_dir(spark, "csv"), dt.datetime(2024, 1, 3))
    assert sorted(r.company for r in got.collect()) == sorted(names)


SPACE, LOWER, UPPER = " \t\r\n", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def test_unlisted_names(spark, data_dir):
    def folded(name):
        return name.strip(SPACE).translate(str.maketrans(LOWER, UPPER))

    listed = {r["symbol"] for r in rows_of(data_dir, "base_prices")}
    closes = Counter(r["company"] for r in rows_of(data_dir, "price_by_date")) + Counter(r.company for r in jobs.clean_closes(spark, data_dir).collect())
    ticks = Counter(r["symbol"] for r in rows_of(data_dir, "stream_prices_history")) + Counter(r.symbol for r in jobs.clean_ticks(spark, data_dir).collect())
    want = set()
    for name in (closes | ticks).keys() - listed - {None}:
        alike = [s for s in listed if s is not None and folded(s) == folded(name)]
        want.add((name, alike[0] if len(alike) == 1 else None, closes[name], ticks[name]))
    got = [tuple(r) for r in jobs.unlisted_names(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_tick_delivery_audit(spark, data_dir):
    announced = {key for *_, key, _ in bf.notification_paths(rows_of(data_dir, "queue_messages"))}
    clean = {(r.shard_id, r.seq_no) for r in jobs.clean_ticks(spark, data_dir).collect()}
    places, arrived = {}, {}
    for r in rows_of(data_dir, "tick_records"):
        k = (r["shard_id"], r["seq_no"])
        places.setdefault(k, set()).add(r["object_key"])
        arrived[k] = min(arrived.get(k, r["arrived_at"]), r["arrived_at"])
    want = {}
    for k, objects in places.items():
        named = len((objects - {None}) & announced)
        fate = 0 if objects == {None} else 1 if not named else 2 if k not in clean else 3
        row = want.setdefault(arrived[k].date(), [0] * 6)
        row[0] += 1
        row[1 + fate] += 1
        row[5] += fate == 3 and named > 1
    assert {r[0]: list(r[1:]) for r in jobs.tick_delivery_audit(spark, data_dir).collect()} == want
