"""Catalog, preflight, snapshot and export jobs against plain-Python versions."""

import json
from collections import Counter

from helpers import as_sorted, collected, rows_of
from pyspark.sql import functions as F

from pricelake import jobs
from pricelake.functions import partitions
from pricelake.plans.exports import route_records


def test_catalog_registration_counts(spark, data_dir):
    expect = Counter()
    for t in ("price_by_date", "stream_prices_history"):
        for r in rows_of(data_dir, t):
            expect[(t, r["p_year"])] += 1
    got = collected(jobs.catalog_registration(spark, data_dir))
    assert got == as_sorted([k + (n,) for k, n in expect.items()])


def test_preflight_and_snapshot(spark, data_dir):
    n = len(rows_of(data_dir, "stream_prices_history"))
    got = collected(jobs.destination_preflight(spark, data_dir))
    assert got == as_sorted([("stream_prices_history", True, n), ("latest_prices", True, 0)])
    assert collected(jobs.snapshot_publish(spark, data_dir)) == collected(jobs.latest_prices(spark, data_dir))


def _wire(r, compact):
    sep = (",", ":") if compact else (", ", ": ")
    obj = {"symbol": r["symbol"], "price": r["price"], "produced_at": r["produced_at"].strftime("%Y-%m-%d %H:%M:%S")}
    return json.dumps(obj, separators=sep)


def test_text_layouts(spark, data_dir):
    history = rows_of(data_dir, "stream_prices_history")
    lines = Counter(r["line"] for r in jobs.jsonl_export(spark, data_dir).collect())
    assert lines == Counter(_wire(r, True) for r in history)
    wire = Counter((r["key"], bytes(r["value"])) for r in jobs.encode_wire_records(spark, data_dir).collect())
    assert wire == Counter((r["symbol"], (_wire(r, False) + "\n").encode("utf-8")) for r in history)


def test_stream_of_one_key_is_written_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    records = spark.range(4000).select(F.lit("A").alias("key"), F.col("id").cast("string").cast("binary").alias("value"))
    stream = route_records(spark, records, f"{tmp_path}/stream")
    per_file = [r["count"] for r in stream.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 4000 and max(per_file) < 1600
    assert stream.select("stream_partition").distinct().count() == 1
