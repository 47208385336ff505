"""Latest price per symbol and the newest-first ranking of stored ticks.

Only rows filed under the year of their own ``produced_at`` are considered;
misfiled rows are hidden. Ties on ``produced_at`` go to the higher price. The
latest price is a max over ``struct(produced_at, price)``, which aggregates
partially on every task, so a symbol holding a large share of the ticks costs
no more than any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.coerce import ntz_literal
from pricelake.operators.ordering import row_number_within

SNAPSHOT_COLUMNS = ["symbol", "price", "produced_at", "etl_loading_ts"]


# Newest correctly filed tick per symbol (higher price on equal times), stamped
# with the load time the job uses by default.
LATEST_PRICES_SQL = """
SELECT symbol, price, produced_at, TIMESTAMP '2025-07-01 00:00:00' AS etl_loading_ts
FROM stream_prices_history
WHERE p_year = year(produced_at)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY produced_at DESC, price DESC) = 1
"""


def filed_correctly(history: DataFrame) -> DataFrame:
    return history.filter(F.col("p_year") == F.year("produced_at"))


# Newest-first ordering key: (produced_at, price) packed into one decimal(38,0)
# as (microseconds since 1970 + 10^17) * 10^20 + (price + 2^63). Both parts are
# non-negative and the price part is below 10^20, so comparing keys compares
# time first and price second, for every timestamp and every bigint price.
_EPOCH = datetime(1970, 1, 1)
_TIME_SHIFT = 10**17
_PRICE_SHIFT = 2**63
_SCALE = 10**20


def newest_key(produced_at: str = "produced_at", price: str = "price") -> Column:
    """One number that orders ticks by time, then price. Max of a number is
    a hash aggregation with partial results on every task; max of a struct
    would sort every task's input."""
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), F.col(produced_at))
    time_part = (micros + F.lit(_TIME_SHIFT)).cast("decimal(18,0)") * F.lit(str(_SCALE)).cast("decimal(21,0)")
    return (time_part + (F.col(price).cast("decimal(20,0)") + F.lit(str(_PRICE_SHIFT)).cast("decimal(20,0)"))).cast(
        "decimal(38,0)"
    )


def from_newest_key(key: Column) -> tuple[Column, Column]:
    """``(price, produced_at)`` back from :func:`newest_key`."""
    price = (F.pmod(key, F.lit(str(_SCALE)).cast("decimal(21,0)")) - F.lit(str(_PRICE_SHIFT)).cast("decimal(20,0)")).cast("bigint")
    micros = (F.floor(key / F.lit(str(_SCALE)).cast("decimal(21,0)")) - F.lit(_TIME_SHIFT)).cast("bigint")
    produced = F.timestamp_add("MICROSECOND", micros, ntz_literal(_EPOCH))
    return price, produced


def latest_per_symbol(ticks: DataFrame) -> DataFrame:
    """``symbol, price, produced_at`` of the newest tick of each symbol (null is
    one symbol); higher price first on equal times."""
    g = ticks.groupBy("symbol").agg(F.max(newest_key()).alias("k"))
    price, produced = from_newest_key(F.col("k"))
    return g.select("symbol", price.alias("price"), produced.alias("produced_at"))


def latest_prices(history: DataFrame, load_ts: datetime | str) -> DataFrame:
    """The snapshot table: newest correctly filed tick per symbol, stamped with
    the load time on every row."""
    latest = latest_per_symbol(filed_correctly(history).select("symbol", "price", "produced_at"))
    return latest.withColumn("etl_loading_ts", ntz_literal(load_ts)).select(*SNAPSHOT_COLUMNS)


def rank_ticks(history: DataFrame) -> DataFrame:
    """Every correctly filed tick numbered per symbol, newest first, higher
    price first on equal times. Computed hour by hour (see ``ordering``) so a
    hot symbol is spread over many tasks."""
    h = filed_correctly(history).select("symbol", "price", "produced_at", "etl_loading_ts")
    ranked = row_number_within(
        h,
        keys=["symbol"],
        bucket=-F.date_format("produced_at", "yyyyMMddHH").cast("bigint"),
        order=[F.desc("produced_at"), F.desc("price"), F.asc("etl_loading_ts")],
        out="ranking",
    )
    return ranked.select("symbol", "price", "produced_at", "etl_loading_ts", "ranking")


# Each symbol's price after every load that changed it, with the stamps of that load and of the next.
SNAPSHOT_VERSIONS_SQL = """
WITH loads AS (
    SELECT symbol, etl_loading_ts AS valid_from, max((produced_at, price)) AS newest
    FROM stream_prices_history WHERE p_year = year(produced_at) GROUP BY ALL),
states AS (
    SELECT *, max(newest) OVER (PARTITION BY symbol ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM loads)
SELECT symbol, newest[2] AS price, newest[1] AS produced_at, valid_from,
       lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to
FROM states WHERE earlier IS NULL OR newest > earlier
"""


def snapshot_versions(history: DataFrame) -> DataFrame:
    """Every past state of the latest prices: ``symbol, price, produced_at, valid_from,
    valid_to``. The rows valid at a time are the snapshot as it stood then.

    A load's newest tick per symbol is found first, so the windows see one row per symbol and
    load, however many ticks a symbol has."""
    loads = filed_correctly(history).groupBy("symbol", F.col("etl_loading_ts").alias("valid_from")).agg(F.max(newest_key()).alias("k"))
    own = Window.partitionBy("symbol").orderBy("valid_from")
    earlier = F.max("k").over(own.rowsBetween(Window.unboundedPreceding, -1))
    states = loads.withColumn("earlier", earlier).where("earlier IS NULL OR k > earlier")
    price, produced_at = from_newest_key(F.col("k"))
    return states.select(
        "symbol", price.alias("price"), produced_at.alias("produced_at"), "valid_from", F.lead("valid_from").over(own).alias("valid_to"))


# Per symbol and day of correctly filed history: tick count, first, highest,
# lowest and last price (first and last by time, then price).
DAILY_TICK_SUMMARY_SQL = """
SELECT symbol, CAST(produced_at AS DATE) AS trade_date, count(*) AS ticks,
       arg_min(price, (produced_at, price)) AS open_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, (produced_at, price)) AS close_price
FROM stream_prices_history
WHERE p_year = year(produced_at)
GROUP BY symbol, CAST(produced_at AS DATE)
"""


def daily_tick_summary(history: DataFrame) -> DataFrame:
    """Open, high, low and close price per symbol and day of the correctly
    filed history, with the number of ticks. One hash aggregation: the first
    and last tick of a day are the min and max of the packed time-then-price
    key, so no day is sorted."""
    h = filed_correctly(history).select("symbol", "price", "produced_at")
    g = h.groupBy("symbol", F.col("produced_at").cast("date").alias("trade_date")).agg(
        F.count("*").alias("ticks"),
        F.min(newest_key()).alias("first_key"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(newest_key()).alias("last_key"),
    )
    open_price, _ = from_newest_key(F.col("first_key"))
    close_price, _ = from_newest_key(F.col("last_key"))
    return g.select(
        "symbol",
        "trade_date",
        "ticks",
        open_price.alias("open_price"),
        "high_price",
        "low_price",
        close_price.alias("close_price"),
    )
