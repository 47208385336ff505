"""Seeded stand-in data from a table of symbols and base prices.

Each draw is a hash of the seed, a salt naming the draw and the row's keys
(``functions.seeded``), so output is the same whatever the partitioning. Each
symbol row is expanded into its batches by a generator on the symbol's own
task, so the work spreads with the symbol table and nothing is joined.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.coerce import ntz_literal
from pricelake.functions.seeded import draw_in_range, seeded_int


# Ninety and one hundred ten percent of each base price, truncated toward zero.
PRICE_BANDS_SQL = """
SELECT symbol, base_price, CAST(trunc(base_price * 0.9) AS BIGINT) AS min_price,
       CAST(trunc(base_price * 1.1) AS BIGINT) AS max_price
FROM base_prices
"""


def price_bands(base: DataFrame) -> DataFrame:
    """``symbol, base_price, min_price, max_price``: 90% and 110% of the base
    price, computed in double precision and truncated toward zero."""
    return base.select(
        "symbol",
        "base_price",
        (F.col("base_price").cast("double") * 0.9).cast("bigint").alias("min_price"),
        (F.col("base_price").cast("double") * 1.1).cast("bigint").alias("max_price"),
    )


def batches(spark: SparkSession, n_batches: int) -> DataFrame:
    """Batch ids 1..n as a DataFrame."""
    return spark.range(1, n_batches + 1).select(F.col("id").cast("int").alias("batch_id"))


def _batch_symbols(spark: SparkSession, base: DataFrame, n_batches: int) -> DataFrame:
    """Each symbol row repeated for batches 1..n by a generator (no join)."""
    return base.withColumn("batch_id", F.explode(F.sequence(F.lit(1), F.lit(n_batches))))


def jitter_prices(spark: SparkSession, base: DataFrame, seed: int, n_batches: int) -> DataFrame:
    """``batch_id, symbol, price``: an independent seeded whole price in each
    symbol's band for every batch (``min_price`` when the band is empty)."""
    b = _batch_symbols(spark, price_bands(base), n_batches)
    u = seeded_int(seed, "jitter", "batch_id", "symbol")
    return b.select("batch_id", "symbol", draw_in_range(u, F.col("min_price"), F.col("max_price")).alias("price"))


def batch_sizes(spark: SparkSession, seed: int, n_batches: int, low: int = 5, high: int = 16) -> DataFrame:
    """``batch_id, k``: a seeded size in ``[low, high)`` per batch."""
    u = seeded_int(seed, "size", "batch_id")
    return batches(spark, n_batches).withColumn("k", draw_in_range(u, F.lit(low).cast("bigint"), F.lit(high).cast("bigint")))


def sample_per_batch(spark: SparkSession, base: DataFrame, seed: int, n_batches: int) -> DataFrame:
    """``batch_id, symbol``: ``min(k, symbols)`` distinct seeded symbols per batch."""
    b = _batch_symbols(spark, base.select("symbol"), n_batches)
    b = b.withColumn("__u", seeded_int(seed, "sample", "batch_id", "symbol"))
    w = Window.partitionBy("batch_id").orderBy("__u", "symbol")
    ranked = b.withColumn("__r", F.row_number().over(w)).join(batch_sizes(spark, seed, n_batches), "batch_id")
    return ranked.filter(F.col("__r") <= F.col("k")).select("batch_id", "symbol")


def draw_batch_dates(spark: SparkSession, seed: int, n_batches: int, start: date, end: date) -> DataFrame:
    """``batch_id, close_date``: one seeded date in ``[start, end)`` per batch."""
    days = (end - start).days
    u = seeded_int(seed, "date", "batch_id")
    offset = F.pmod(u, F.lit(max(days, 1))).cast("int")
    return batches(spark, n_batches).withColumn("close_date", F.date_add(F.lit(start), offset))


def synth_tick_batches(
    spark: SparkSession, base: DataFrame, seed: int, n_batches: int, t0: datetime, step_seconds: int
) -> DataFrame:
    """``batch_id, symbol, price, produced_at``: sampled symbols with jittered
    prices and one timestamp per batch (``t0 + (b-1)*step``), as text."""
    s = sample_per_batch(spark, base, seed, n_batches)
    p = jitter_prices(spark, base, seed, n_batches)
    ts = F.timestamp_add("SECOND", ((F.col("batch_id") - 1) * step_seconds).cast("bigint"), ntz_literal(t0))
    return s.join(p, ["batch_id", "symbol"]).select(
        "batch_id", "symbol", "price", F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("produced_at")
    )


def synth_daily_rows(
    spark: SparkSession, base: DataFrame, seed: int, n_batches: int, start: date, end: date
) -> DataFrame:
    """``batch_id, company, date, close_price`` text rows: every symbol once per
    batch on the batch's date with its jittered price."""
    p = jitter_prices(spark, base, seed, n_batches)
    d = draw_batch_dates(spark, seed, n_batches, start, end)
    return p.join(d, "batch_id").select(
        "batch_id",
        F.col("symbol").alias("company"),
        F.date_format("close_date", "yyyy-MM-dd").alias("date"),
        F.col("price").cast("string").alias("close_price"),
    )
