"""Tick and queue jobs against plain-Python versions over the stored tables."""

from collections import Counter, defaultdict
from datetime import datetime

import brute_force as bf
from helpers import as_sorted, collected, rows_of
from pyspark.sql import functions as F

from pricelake import jobs
from pricelake.functions import partitions
from pricelake.sources.tick_records import object_lines, object_texts
from pricelake.streaming.direct import load_landed_objects
from pricelake.streaming.objects import clean_object_ticks


def test_record_typing(spark, data_dir):
    typed = bf.typed_records(rows_of(data_dir, "tick_records"))
    clean = [(k[0], k[1], v["symbol"], v["price"], v["produced_at"], v["produced_at"].year) for k, v in typed.items() if v["reason"] is None]
    bad = [(k[0], k[1], v["reason"], v["text"]) for k, v in typed.items() if v["reason"] is not None]
    times = [(k[0], k[1], v["raw_time"], bf.ts(v["raw_time"])) for k, v in typed.items()]
    assert collected(jobs.clean_ticks(spark, data_dir)) == as_sorted(clean)
    assert collected(jobs.tick_bad_rows(spark, data_dir)) == as_sorted(bad)
    assert collected(jobs.coerce_tick_time(spark, data_dir)) == as_sorted(times)


def test_object_scan(spark, data_dir):
    expect = bf.object_scan(rows_of(data_dir, "tick_records"))
    assert collected(jobs.tick_jsonl_scan(spark, data_dir)) == as_sorted(expect)
    per = defaultdict(list)
    for key, line_no, _, malformed, _, price, produced in expect:
        bad = malformed or bf.whole(price) is None or bf.ts(produced) is None
        per[key].append((line_no, bad))
    strict = []
    for key, rows in per.items():
        bad = [ln for ln, b in rows if b]
        strict.append((key, bool(bad), min(bad) if bad else None, 0 if bad else len(rows)))
    assert collected(jobs.strict_tick_casts(spark, data_dir)) == as_sorted(strict)


def _filed(history):
    return [h for h in history if h["p_year"] == h["produced_at"].year]


def test_latest_and_rank(spark, data_dir):
    history = rows_of(data_dir, "stream_prices_history")
    best = {}
    for h in _filed(history):
        cur = best.get(h["symbol"])
        if cur is None or (h["produced_at"], h["price"]) > cur:
            best[h["symbol"]] = (h["produced_at"], h["price"])
    expect = [(s, p, t, jobs.LOAD_TS) for s, (t, p) in best.items()]
    assert collected(jobs.latest_prices(spark, data_dir), ["symbol", "price", "produced_at", "etl_loading_ts"]) == as_sorted(expect)
    by_sym = defaultdict(list)
    for h in _filed(history):
        by_sym[h["symbol"]].append((h["produced_at"], h["price"]))
    expect_rank = []
    for s, rows in by_sym.items():
        for i, (t, p) in enumerate(sorted(rows, reverse=True), start=1):
            expect_rank.append((s, p, t, i))
    assert collected(jobs.rank_ticks(spark, data_dir), ["symbol", "price", "produced_at", "ranking"]) == as_sorted(expect_rank)


def test_history_reports(spark, data_dir):
    history = rows_of(data_dir, "stream_prices_history")
    closes = rows_of(data_dir, "price_by_date")
    mis = Counter()
    for c in closes:
        if c["p_year"] != c["close_date"].year:
            mis[("price_by_date", c["p_year"], c["close_date"].year)] += 1
    for h in history:
        if h["p_year"] != h["produced_at"].year:
            mis[("stream_prices_history", h["p_year"], h["produced_at"].year)] += 1
    assert collected(jobs.misfiled_rows(spark, data_dir)) == as_sorted([k + (n,) for k, n in mis.items()])
    groups = defaultdict(list)
    for h in history:
        groups[(h["symbol"], h["price"], h["produced_at"])].append(h["etl_loading_ts"])
    dup = [k + (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2]
    assert collected(jobs.duplicate_ticks(spark, data_dir)) == as_sorted(dup)


def test_late_ticks(spark, data_dir):
    history = rows_of(data_dir, "stream_prices_history")
    typed = bf.typed_records(rows_of(data_dir, "tick_records"))
    newest = {}
    for h in _filed(history):
        newest[h["symbol"]] = max(newest.get(h["symbol"], h["produced_at"]), h["produced_at"])
    order = sorted(((v["arrived_at"], k[0], k[1], v) for k, v in typed.items() if v["reason"] is None), key=lambda x: x[:3])
    expect = []
    for _, shard, seq, v in order:
        before = newest.get(v["symbol"])
        if before is not None and v["produced_at"] < before:
            expect.append((shard, seq, v["symbol"], v["produced_at"], before, int((before - v["produced_at"]).total_seconds())))
        newest[v["symbol"]] = max(before, v["produced_at"]) if before is not None else v["produced_at"]
    assert collected(jobs.late_ticks(spark, data_dir)) == as_sorted(expect)


def test_stream_peek(spark, data_dir):
    recs = {}
    for r in rows_of(data_dir, "tick_records"):
        recs[(r["shard_id"], r["seq_no"])] = r
    by_shard = defaultdict(list)
    for (shard, seq), r in recs.items():
        by_shard[shard].append(seq)
    expect = []
    for shard, seqs in by_shard.items():
        for seq in sorted(seqs)[: jobs.PEEK_N]:
            r = recs[(shard, seq)]
            expect.append((shard, seq, r["partition_key"], r["data"].decode("utf-8", errors="replace")))
    assert collected(jobs.stream_peek(spark, data_dir)) == as_sorted(expect)


def test_queue(spark, data_dir):
    messages = rows_of(data_dir, "queue_messages")
    records = rows_of(data_dir, "tick_records")
    paths = bf.notification_paths(messages)
    assert collected(jobs.notification_paths(spark, data_dir)) == as_sorted(paths)
    keys = {r["object_key"] for r in records if r["object_key"] is not None}
    per = defaultdict(set)
    okey = {}
    for mid, _, _, _, key, path in paths:
        per[path].add(mid)
        okey[path] = key
    expect = [(p, okey[p], len(m), okey[p] in keys) for p, m in per.items()]
    assert collected(jobs.queue_paths(spark, data_dir)) == as_sorted(expect)
    g = defaultdict(list)
    for m in messages:
        g[m["message_id"]].append(m)
    red = [(k, len(v), max(m["receive_count"] for m in v), len({m["body"] for m in v}) == 1) for k, v in g.items() if len(v) >= 2]
    assert collected(jobs.queue_redelivery(spark, data_dir)) == as_sorted(red)


def test_tick_file_load(spark, data_dir):
    messages = rows_of(data_dir, "queue_messages")
    records = rows_of(data_dir, "tick_records")
    history = rows_of(data_dir, "stream_prices_history")
    paths = bf.notification_paths(messages)
    keys = {r["object_key"] for r in records if r["object_key"] is not None}
    announced = {key for *_, key, _ in paths}
    distinct_paths = {(key, path) for *_, key, path in paths}
    missing = sum(1 for key, _ in distinct_paths if key not in keys)
    loaded = announced & keys
    scan = [r for r in bf.object_scan(records) if r[0] in loaded]
    clean = [r for r in scan if not r[3] and bf.whole(r[5]) is not None and bf.ts(r[6]) is not None]
    bad = len(scan) - len(clean)
    status = "no_messages" if not distinct_paths else ("success with warning" if not scan or bad else "success")
    report = collected(jobs.tick_load_reports(spark, data_dir))
    assert report == [(status, len(scan), bad, len(scan) - bad, missing)]
    best = {}
    rows = [(h["symbol"], h["price"], h["produced_at"]) for h in _filed(history)]
    rows += [(r[4], bf.whole(r[5]), bf.ts(r[6])) for r in clean]
    for s, p, t in rows:
        if s not in best or (t, p) > best[s]:
            best[s] = (t, p)
    expect = [(s, p, t) for s, (t, p) in best.items()]
    assert collected(jobs.tick_file_load(spark, data_dir), ["symbol", "price", "produced_at"]) == as_sorted(expect)


def test_direct_load_reports(spark, data_dir):
    scan = bf.object_scan(rows_of(data_dir, "tick_records"))
    per = defaultdict(lambda: [0, 0])
    for key, _, _, malformed, _, price, produced in scan:
        per[key][0] += 1
        per[key][1] += int(malformed or bf.whole(price) is None or bf.ts(produced) is None)
    keys = {r["object_key"] for r in rows_of(data_dir, "tick_records") if r["object_key"] is not None}
    expect = []
    for k in keys:
        n, bad = per.get(k, [0, 0])
        expect.append((k, "success" if bad == 0 and n > 0 else "success with warning", n, bad, n - bad))
    assert collected(jobs.tick_direct_load(spark, data_dir)) == as_sorted(expect)


def test_synthetic_batches(spark, data_dir):
    batches = jobs.synth_tick_batches(spark, data_dir).collect()
    per = Counter(r.batch_id for r in batches)
    n_symbols = len(rows_of(data_dir, "base_prices"))
    assert set(per) == set(range(1, jobs.BATCHES + 1))
    assert all(min(5, n_symbols) <= n <= 15 for n in per.values())
    published = {r.batch_id: (r.success_count, r.failed_count) for r in jobs.tick_publish(spark, data_dir).collect()}
    assert published == {b: (n, 0) for b, n in per.items()}
    bands = {r.symbol: (r.min_price, r.max_price) for r in jobs.price_bands(spark, data_dir).collect()}
    for r in batches:
        lo, hi = bands[r.symbol]
        assert lo <= r.price < hi or (lo == hi and r.price == lo)
        assert bf.ts(r.produced_at) is not None
    daily = jobs.synth_daily_files(spark, data_dir).collect()
    assert Counter(r.batch_id for r in daily) == Counter({b: n_symbols for b in range(1, jobs.BATCHES + 1)})
    assert all(bf.whole(r.close_price) is not None and bf.ts(r.date) is not None for r in daily)


def test_object_records_are_dealt_by_their_number(spark, monkeypatch):
    """However well records compress, no task sorts many more of them than it was meant to."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    rows = spark.range(2000).select(
        F.col("id").alias("seq_no"), F.lit(1).alias("shard_id"), F.lit(b"{}\n").alias("data"),
        F.lit("2024-01-01").cast("timestamp_ntz").alias("arrived_at"), F.concat(F.lit("o"), F.col("id") % 500).alias("object_key"))
    per_task = object_lines(rows).groupBy(F.spark_partition_id()).count().collect()
    # Each object has four lines and, after its last line feed, an empty one.
    assert sum(r["count"] for r in per_task) == 2500 and max(r["count"] for r in per_task) < 200


def test_object_text_is_joined_from_sorted_records(spark):
    """Made-up records of three objects: a copy, texts without line ends, copies of keyless records,
    and an object longer than one batch. No aggregate or window holds the records."""
    t = [datetime(2024, 1, 1, 10, 0, s) for s in range(60)]
    rows = [("b", 1, 2, b"2\n3", t[2]), ("b", 1, 1, b"1\n", t[1]), ("b", 1, 1, b"1\n", t[1]), ("b", 2, 1, b"4\r\n", t[2]),
            ("a", None, 1, b"x", t[5]), ("a", None, 1, b"x", t[5]), (None, 1, 9, b"lost", t[9])]
    rows += [("c", 1, n, f"{n},".encode(), t[n]) for n in range(50)]
    records = spark.createDataFrame(rows, "object_key string, shard_id int, seq_no bigint, data binary, arrived_at timestamp_ntz")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        texts = {r.object_key: (r.landed_at, r.content) for r in object_texts(records).collect()}
        lines = object_lines(records)
        plan = lines._jdf.queryExecution().executedPlan().toString()
        found = sorted((r.object_key, r.line_no, r.line) for r in lines.where("object_key = 'b'").collect())
    finally:
        spark.conf.set(size, before)
    assert texts == {"a": (t[5], "xx"), "b": (t[2], "1\n2\n34\r\n"), "c": (t[49], "".join(f"{n}," for n in range(50)))}
    assert found == [("b", 1, "1"), ("b", 2, "2"), ("b", 3, "34"), ("b", 4, "")]
    assert "Aggregate" not in plan and "Window" not in plan


def test_landed_objects_are_parsed_on_all_cores(spark):
    """A micro-batch's few files hold many objects (made up here); they are dealt to every core."""
    text = '{"symbol": "A", "price": 1, "produced_at": "2024-01-01 10:00:00"}\n'
    objects = spark.range(40).select(
        F.concat(F.lit("o"), "id").alias("object_key"), F.lit("2024-01-01").cast("timestamp_ntz").alias("landed_at"), F.lit(text).alias("content"))
    ticks = clean_object_ticks(objects.coalesce(1))
    assert ticks.count() == 40
    assert ticks.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism


def test_direct_load_parses_on_all_cores(spark, tmp_path):
    """As above, for objects (made up here) that are loaded as they land."""
    text = '{"symbol": "A", "price": 1, "produced_at": "2024-01-01 10:00:00"}\n'
    objects = spark.range(40).select(
        F.concat(F.lit("o"), "id").alias("object_key"), F.lit("2024-01-01").cast("timestamp_ntz").alias("landed_at"), F.lit(text).alias("content"))
    load_landed_objects(spark, objects.coalesce(1), f"{tmp_path}/history", f"{tmp_path}/latest", f"{tmp_path}/run")
    typed = spark.read.parquet(f"{tmp_path}/run/typed")
    assert typed.count() == 40
    assert typed.select("_metadata.file_path").distinct().count() == spark.sparkContext.defaultParallelism
