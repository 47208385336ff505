"""Records that a stream has taken before, kept by the day on which they arrived.

A record and its copies arrived at the same time, whenever they are read. So a micro-batch looks
for its records only among those of its own days: however long the stream runs, it reads no more
than that, and a copy that turns up after a year is still found. Each micro-batch keeps its keys
under its own number, so a repeated one finds only what others took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.plans.storage import exists
from pricelake.sources.tick_records import RECORD_KEY

def _day() -> Column:
    return F.coalesce(F.to_date("arrived_at").cast("string"), F.lit("none"))


def unseen_records(spark: SparkSession, batch: DataFrame, seen_path: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that no other one has taken, once each."""
    records = batch.dropDuplicates(RECORD_KEY)
    # One value per day; a micro-batch spans a few, late records add theirs.
    days = [r.day for r in batch.select(_day().alias("day")).distinct().collect()]
    held = [path for day in days if exists(spark, path := f"{seen_path}/arrived_on={day}")]
    if not held:
        return records
    keys = "seq_no bigint, shard_id int, arrived_on string, batch bigint"
    seen = spark.read.schema(keys).option("basePath", seen_path).parquet(*held).where(F.col("batch") != batch_id)
    return records.join(seen.select(*RECORD_KEY), RECORD_KEY, "left_anti")


def remember_records(batch: DataFrame, seen_path: str, batch_id: int) -> None:
    """Keeps the keys of a micro-batch, each day's in as few files as they fill. Call it once the
    batch's own work is stored."""
    keys = batch.select(*RECORD_KEY, _day().alias("arrived_on"), F.lit(batch_id).cast("bigint").alias("batch")).distinct()
    (keys.hint("rebalance", "arrived_on").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrived_on", "batch").parquet(seen_path))
