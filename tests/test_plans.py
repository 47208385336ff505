"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

from pricelake import jobs
from pricelake.operators import ticks
from pricelake.plans import daily_load
from pricelake.sources.tick_records import scan_tick_objects
from pricelake.streaming.ticks import history_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_close_path_stays_on_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (jobs.clean_closes, jobs.bad_row_counts, jobs.match_stored_closes, jobs.close_dedupe):
        assert "Python" not in _plan(job(spark, d))


def test_batch_load_reads_only_the_batch_years(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    files = spark.read.parquet(f"{d}/daily_files.parquet")
    stored = spark.read.parquet(f"{d}/price_by_date.parquet")
    plan = _plan(daily_load.batch_rows(files, stored))
    scans = [line for line in plan.split("\n") if "price_by_date" in line and "FileScan" in line]
    assert scans and all("close_date#" in s and ">= " in s for s in scans)
    assert all("close_price" not in s.split("ReadSchema")[-1] for s in scans if "ReadSchema" in s)


def test_peek_limits_each_shard_before_the_shuffle(spark, data_root):
    assert "WindowGroupLimit" in _plan(jobs.stream_peek(spark, os.path.join(data_root, "sf0.001")))


def test_latest_prices_is_a_hash_aggregation(spark, data_root):
    plan = _plan(jobs.latest_prices(spark, os.path.join(data_root, "sf0.001")))
    assert "HashAggregate" in plan
    assert "SortAggregate" not in plan and "Window" not in plan


def test_tick_typing_sends_only_unusual_text_to_python(spark, data_root):
    plan = _plan(jobs.clean_ticks(spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" in plan
    assert "CASE WHEN NOT __flat_" in plan


def test_tick_typing_is_compiled(spark, data_root, capsys):
    """The JVM interprets methods of more than 8000 bytes of bytecode."""
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "tick_records.parquet"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for typed in (history_rows(records), ticks.clean_ticks_arrival(records), ticks.typed_scan(scan_tick_objects(records))):
            typed.explain("codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) <= 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
