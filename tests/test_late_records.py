"""Stream records that land long after newer ones. The ticks are made up for this test."""

import datetime as dt

from pricelake.plans.committed import read_committed
from pricelake.plans.storage import HISTORY_SCHEMA
from pricelake.session import new_work_dir
from pricelake.streaming import seen
from pricelake.streaming.ticks import RECORD_SCHEMA, start_history


def _land(spark, folder, rows):
    records = [(seq, shard, "AAA", f'{{"symbol": "AAA", "price": {seq}, "produced_at": "{at}"}}\n'.encode(), at, None)
               for shard, seq, at in rows]
    spark.createDataFrame(records, RECORD_SCHEMA).write.mode("append").parquet(folder)


def test_late_records_are_kept_and_their_copies_are_not(spark):
    work = new_work_dir(spark, "late")
    new, old = dt.datetime(2024, 5, 20, 12), dt.datetime(2024, 5, 2, 12)
    for landed in ([(1, 1, new)], [(2, 7, old), (1, 1, new)], [(2, 7, old), (2, 8, old)]):
        _land(spark, f"{work}/in", landed)
        start_history(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint").awaitTermination()
    assert sorted(r.price for r in read_committed(spark, f"{work}/out", HISTORY_SCHEMA).collect()) == [1, 7, 8]


def test_a_batch_looks_only_at_its_own_days(spark):
    work = new_work_dir(spark, "seen")
    day = [dt.datetime(2024, 5, d, 12) for d in (1, 2, 3)]

    def batch(*rows):
        return spark.createDataFrame([(seq, 0, None, b"", at, None) for seq, at in rows], RECORD_SCHEMA)

    seen.remember_records(batch((1, day[0]), (2, day[1]), (2, day[1]), (3, None)), work, 0)
    again = batch((2, day[1]), (2, day[1]), (4, day[2]), (3, None))
    new = seen.unseen_records(spark, again, work, 1)
    assert [r.seq_no for r in new.collect()] == [4] and not any("2024-05-01" in f for f in new.inputFiles())
    assert seen.unseen_records(spark, again, work, 0).count() == 3  # a repeated batch doesn't hide its own records
    seen.remember_records(again, work, 1)
    assert seen.unseen_records(spark, again, work, 2).count() == 0


def test_keys_of_a_day_lie_in_one_file(spark):
    work = new_work_dir(spark, "seen-files")
    rows = [(seq, 0, None, b"", dt.datetime(2024, 5, 1 + seq % 2, 12), None) for seq in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        seen.remember_records(spark.createDataFrame(rows, RECORD_SCHEMA), work, 0)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spark.read.parquet(work).inputFiles()) == 2 and spark.read.parquet(work).count() == 200
