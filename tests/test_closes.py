"""Daily close jobs against plain-Python versions over the stored tables."""

import os
from collections import Counter, defaultdict

import brute_force as bf
from helpers import as_sorted, collected, rows_of

from pricelake import jobs
from pricelake.streaming.daily import staged_file_stream, start_daily_stream


def test_validation_and_scan(spark, data_dir):
    files = rows_of(data_dir, "daily_files")
    expect_v, expect_scan = [], []
    for f in files:
        verdict, n, extra, rows = bf.parse_file(f["content"])
        expect_v.append((f["file_name"], verdict, n, tuple(extra)))
        expect_scan += [(f["file_name"], r["line_no"], r["company"], r["date"], r["close_price"]) for r in rows]
    assert collected(jobs.daily_file_validation(spark, data_dir)) == as_sorted(expect_v)
    assert collected(jobs.daily_csv_scan(spark, data_dir)) == as_sorted(expect_scan)
    assert spark.sql("select count(*) from daily_csv").first()[0] == len(expect_scan)


def test_coercions(spark, data_dir):
    files = rows_of(data_dir, "daily_files")
    prices, dates = [], []
    for f in files:
        for r in bf.parse_file(f["content"])[3]:
            prices.append((f["file_name"], r["line_no"], r["close_price"], bf.whole(r["close_price"])))
            d = bf.ts(r["date"])
            dates.append((f["file_name"], r["line_no"], r["date"], d.date() if d else None))
    assert collected(jobs.coerce_whole_price(spark, data_dir)) == as_sorted(prices)
    assert collected(jobs.coerce_close_date(spark, data_dir)) == as_sorted(dates)


def test_clean_and_counts(spark, data_dir):
    files = rows_of(data_dir, "daily_files")
    clean = bf.clean_rows(files)
    cols = ["file_name", "line_no", "company", "close_date", "close_price", "p_year"]
    assert collected(jobs.clean_closes(spark, data_dir)) == as_sorted([tuple(r[c] for c in cols) for r in clean])
    counts, strict = [], []
    for f in files:
        verdict, n, _, rows = bf.parse_file(f["content"])
        if verdict == "rejected":
            continue
        bp = sum(1 for r in rows if bf.whole(r["close_price"]) is None)
        bd = sum(1 for r in rows if bf.whole(r["close_price"]) is not None and bf.ts(r["date"]) is None)
        counts.append((f["file_name"], n, bp, bd, n - bp - bd))
        if verdict == "accepted":
            bad = [r["line_no"] for r in rows if bf.whole(r["close_price"]) is None or bf.ts(r["date"]) is None]
            strict.append((f["file_name"], bool(bad), min(bad) if bad else None, 0 if bad else n))
    assert collected(jobs.bad_row_counts(spark, data_dir)) == as_sorted(counts)
    assert collected(jobs.strict_close_casts(spark, data_dir)) == as_sorted(strict)


def test_sequential_load_and_reports(spark, data_dir):
    files = rows_of(data_dir, "daily_files")
    stored = rows_of(data_dir, "price_by_date")
    appended, reports = bf.daily_load(files, stored)
    cols = ["file_name", "line_no", "company", "close_date", "close_price", "p_year"]
    assert collected(jobs.daily_close_load(spark, data_dir)) == as_sorted([tuple(r[c] for c in cols) for r in appended])
    rcols = ["file_name", "status", "source_rows", "bad_rows", "stored_rows", "records_appended"]
    assert collected(jobs.daily_load_reports(spark, data_dir)) == as_sorted([tuple(r[c] for c in rcols) for r in reports])


def test_replay_appends_nothing(spark, data_dir):
    files = rows_of(data_dir, "daily_files")
    got = collected(jobs.daily_close_replay(spark, data_dir))
    expect = []
    for f in files:
        verdict = bf.parse_file(f["content"])[0]
        expect.append((f["file_name"], "failed" if verdict == "rejected" else "success with warning", 0))
    assert got == as_sorted(expect)


def test_batch_variants(spark, data_dir):
    files = rows_of(data_dir, "daily_files")
    stored = rows_of(data_dir, "price_by_date")
    clean = bf.clean_rows(files)
    keys = {(s["company"], s["close_date"]) for s in stored}
    cols = ["file_name", "line_no", "company", "close_date", "close_price", "p_year"]
    backfill = [r for r in clean if (r["company"], r["close_date"]) not in keys]
    assert collected(jobs.daily_close_backfill(spark, data_dir)) == as_sorted([tuple(r[c] for c in cols) for r in backfill])
    sql_nulls = [r for r in clean if r["company"] is None or (r["company"], r["close_date"]) not in keys]
    assert collected(jobs.new_closes_sql_nulls(spark, data_dir)) == as_sorted([tuple(r[c] for c in cols) for r in sql_nulls])
    best = {}
    for r in backfill:
        k = (r["company"], r["close_date"])
        best[k] = max(best.get(k, r["close_price"]), r["close_price"])
    assert collected(jobs.close_dedupe(spark, data_dir)) == as_sorted([(k[0], k[1], p, k[1].year) for k, p in best.items()])


def test_matching_reports(spark, data_dir):
    files = rows_of(data_dir, "daily_files")
    stored = rows_of(data_dir, "price_by_date")
    clean = bf.clean_rows(files)
    by_key = defaultdict(list)
    for s in stored:
        by_key[(s["company"], s["close_date"])].append(s)
    pairs, ignored = [], []
    for r in clean:
        k = (r["company"], r["close_date"])
        base = (r["file_name"], r["line_no"], r["company"], r["close_date"], r["close_price"])
        if k in by_key:
            pairs += [base + (s["close_price"], s["p_year"]) for s in by_key[k]]
            prices = sorted({s["close_price"] for s in by_key[k]})
            if r["close_price"] not in prices:
                ignored.append(base + (tuple(prices),))
        else:
            pairs.append(base + (None, None))
    assert collected(jobs.match_stored_closes(spark, data_dir)) == as_sorted(pairs)
    assert collected(jobs.ignored_corrections(spark, data_dir)) == as_sorted(ignored)
    conflicts = []
    for k, rows in by_key.items():
        if len(rows) >= 2:
            ps = [s["close_price"] for s in rows]
            conflicts.append((k[0], k[1], len(rows), len(set(ps)), min(ps), max(ps)))
    assert collected(jobs.stored_close_conflicts(spark, data_dir)) == as_sorted(conflicts)


def test_partitioned_append_counts(spark, data_dir):
    got = {r["p_year"]: r for r in jobs.partitioned_append(spark, data_dir).collect()}
    stored = Counter(s["p_year"] for s in rows_of(data_dir, "price_by_date"))
    for y, n in stored.items():
        assert got[y]["rows_before"] == n
    for r in got.values():
        assert r["rows_after"] == r["rows_before"] + r["rows_added"]


def test_csv_export_round_trip(spark, data_dir):
    stored = rows_of(data_dir, "price_by_date")
    got = collected(jobs.csv_export(spark, data_dir))
    expect = [(s["company"], s["close_date"].isoformat(), str(s["close_price"])) for s in stored]
    assert got == as_sorted(expect)


def test_stream_loads_landed_files_together(spark, tmp_path):
    """Files that landed together take one micro-batch, and each is still a run of its own."""
    (tmp_path / "daily").mkdir()
    for i in range(5):
        file = tmp_path / "daily" / f"{i}.csv"
        file.write_text(f"company,date,close_price\nA,2024-01-0{1 + i // 2},{i}\nB{i},2024-01-01,{i}\nC,never,1\n")
        os.utime(file, (1_700_000_000 + i,) * 2)

    def run():
        files = staged_file_stream(spark, f"{tmp_path}/daily/*.csv", "daily")
        start_daily_stream(spark, files, f"{tmp_path}/closes", f"{tmp_path}/runs", f"{tmp_path}/ckpt").awaitTermination()

    run()
    assert len(list((tmp_path / "runs").glob("batch=*"))) == 1
    reports = collected(spark.read.parquet(f"{tmp_path}/runs/*/reports"))
    assert reports == [(f"{i}.csv", "success with warning", 3, 1, i % 2, 2 - i % 2) for i in range(5)]
    late = tmp_path / "daily" / "late.csv"
    late.write_text("company,date,close_price\nA,2024-01-01,9\nD,2024-01-01,9\n")
    run()
    stored = collected(spark.read.parquet(f"{tmp_path}/closes").select("company", "close_price"))
    assert stored == as_sorted([("A", 0), ("A", 2), ("A", 4), ("D", 9), *((f"B{i}", i) for i in range(5))])
