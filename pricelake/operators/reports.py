"""Reports over stored closes and ticks: gaps, coverage, trends, and where the two
feeds disagree. Names compare exactly; a null name is one name of its own."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def close_gaps(closes: DataFrame) -> DataFrame:
    """Unbroken runs of days without a close between a company's first and last one,
    and how many of those days no company at all has a close."""
    dates = closes.select("close_date").distinct()
    # One row per calendar day at most, so a single ordered pass is small.
    numbered = dates.withColumn("rank", F.row_number().over(Window.orderBy("close_date")))
    own = Window.partitionBy("company").orderBy("close_date")
    runs = (closes.select("company", "close_date").distinct().join(numbered, "close_date")
            .withColumn("next_date", F.lead("close_date").over(own)).withColumn("next_rank", F.lead("rank").over(own))
            .withColumn("missing_days", F.datediff("next_date", "close_date") - 1).where("missing_days > 0"))
    return runs.select(
        "company", F.date_add("close_date", 1).alias("first_missing"), F.date_sub("next_date", 1).alias("last_missing"),
        F.col("missing_days").cast("bigint").alias("missing_days"),
        (F.col("missing_days") - (F.col("next_rank") - F.col("rank") - 1)).cast("bigint").alias("days_without_any"))


CLOSE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT company, close_date FROM price_by_date),
     n AS (SELECT company, close_date AS a, lead(close_date) OVER (PARTITION BY company ORDER BY close_date) AS b FROM d)
SELECT company, (a + 1)::DATE AS first_missing, (b - 1)::DATE AS last_missing, (b - a - 1)::BIGINT AS missing_days,
       (b - a - 1 - (SELECT count(DISTINCT close_date) FROM price_by_date p WHERE p.close_date > n.a AND p.close_date < n.b))::BIGINT
         AS days_without_any
FROM n WHERE b - a > 1
"""


def symbol_coverage(listed: DataFrame, closes: DataFrame, ticks: DataFrame) -> DataFrame:
    """First and last stored close and tick of every listed symbol."""
    c = closes.groupBy(F.col("company").alias("symbol")).agg(
        F.min("close_date").alias("first_close"), F.max("close_date").alias("last_close"))
    t = ticks.groupBy("symbol").agg(F.min("produced_at").alias("first_tick"), F.max("produced_at").alias("last_tick"))
    return (listed.select("symbol").join(c, "symbol", "left").join(t, "symbol", "left")
            .select("symbol", "first_close", "last_close", "first_tick", "last_tick",
                    F.isnull("first_close").alias("missing_closes"), F.isnull("first_tick").alias("missing_ticks")))


SYMBOL_COVERAGE_SQL = """
SELECT symbol,
       (SELECT min(close_date) FROM price_by_date WHERE company = symbol) AS first_close,
       (SELECT max(close_date) FROM price_by_date WHERE company = symbol) AS last_close,
       (SELECT min(produced_at) FROM stream_prices_history h WHERE h.symbol = b.symbol) AS first_tick,
       (SELECT max(produced_at) FROM stream_prices_history h WHERE h.symbol = b.symbol) AS last_tick,
       symbol NOT IN (SELECT company FROM price_by_date WHERE company IS NOT NULL) AS missing_closes,
       symbol NOT IN (SELECT symbol FROM stream_prices_history WHERE symbol IS NOT NULL) AS missing_ticks
FROM base_prices b
"""


def feed_reconciliation(closes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each day's stored close beside the day's last tick. Both feeds go through one
    aggregation, which needs no join and treats null names alike."""
    nothing = F.lit(None)
    tick = F.struct(F.col("produced_at").alias("last_tick"), F.col("price").alias("last_price"))
    c = closes.select(F.col("company").alias("symbol"), F.col("close_date").alias("day"), "close_price",
                      nothing.cast("struct<last_tick:timestamp_ntz,last_price:bigint>").alias("tick"))
    t = (ticks.where(F.col("p_year") == F.year("produced_at"))
         .select("symbol", F.to_date("produced_at").alias("day"), nothing.cast("bigint").alias("close_price"), tick.alias("tick")))
    both = c.unionByName(t).groupBy("symbol", "day").agg(F.max("close_price").alias("close_price"), F.max("tick").alias("tick"))
    price = F.col("tick.last_price")
    return both.select(
        "symbol", "day", "close_price", price.alias("last_price"), F.col("tick.last_tick").alias("last_tick"),
        F.when(F.isnull("close_price"), "no_close").when(F.isnull("tick"), "no_tick")
        .when(F.col("close_price") == price, "equal").otherwise("different").alias("status"))


FEED_RECONCILIATION_SQL = """
WITH c AS (SELECT company AS symbol, close_date AS day, max(close_price) AS close_price FROM price_by_date GROUP BY ALL),
     r AS (SELECT symbol, produced_at::DATE AS day, price, produced_at,
                  row_number() OVER (PARTITION BY symbol, produced_at::DATE ORDER BY produced_at DESC, price DESC) AS n
           FROM stream_prices_history WHERE p_year = year(produced_at))
SELECT coalesce(c.symbol, r.symbol) AS symbol, coalesce(c.day, r.day) AS day, close_price, r.price AS last_price,
       r.produced_at AS last_tick,
       CASE WHEN c.day IS NULL THEN 'no_close' WHEN r.day IS NULL THEN 'no_tick'
            WHEN close_price = r.price THEN 'equal' ELSE 'different' END AS status
FROM c FULL JOIN (SELECT * FROM r WHERE n = 1) r ON c.symbol IS NOT DISTINCT FROM r.symbol AND c.day = r.day
"""


def close_trends(closes: DataFrame) -> DataFrame:
    """Change since the previous close, average of the last 20 closes and 52-week range,
    over one close per company and date (the highest). A company has one row per day
    at most, which bounds its window."""
    daily = closes.groupBy("company", "close_date").agg(F.max("close_price").alias("close_price"))
    own = Window.partitionBy("company").orderBy("close_date")
    year = Window.partitionBy("company").orderBy("day").rangeBetween(-364, 0)
    previous = F.col("previous_close")
    return (daily.withColumn("day", F.unix_date("close_date"))
            .withColumn("previous_close", F.lag("close_price").over(own))
            .select("company", "close_date", "close_price", "previous_close",
                    F.when(previous != 0, 100 * (F.col("close_price").cast("double") - previous) / previous).alias("change_pct"),
                    F.avg("close_price").over(own.rowsBetween(-19, 0)).alias("average_20"),
                    F.max("close_price").over(year).alias("high_52w"), F.min("close_price").over(year).alias("low_52w")))


def compact_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick with its earliest load stamp, filed under its own year."""
    return (ticks.groupBy("symbol", "price", "produced_at").agg(F.min("etl_loading_ts").alias("etl_loading_ts"))
            .withColumn("p_year", F.year("produced_at").cast("int")))


COMPACT_TICKS_SQL = """
SELECT symbol, price, produced_at, min(etl_loading_ts) AS etl_loading_ts, year(produced_at)::INTEGER AS p_year
FROM stream_prices_history GROUP BY symbol, price, produced_at
"""


def corrected_closes(clean: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """One close per company and date: the price from the file that landed last, or the
    highest stored price where no file has the key."""
    landed = clean.join(files.select("file_name", "landed_at"), "file_name").select(
        "company", "close_date", F.struct("landed_at", "file_name", "line_no", "close_price").alias("offer"),
        F.lit(None).cast("bigint").alias("stored_price"))
    known = stored.select("company", "close_date", F.lit(None).cast(landed.schema["offer"].dataType).alias("offer"),
                          F.col("close_price").alias("stored_price"))
    best = landed.unionByName(known).groupBy("company", "close_date").agg(
        F.max("offer").alias("offer"), F.max("stored_price").alias("stored_price"))
    return best.select("company", "close_date", F.coalesce("offer.close_price", "stored_price").alias("close_price"),
                       F.year("close_date").cast("int").alias("p_year"), F.col("offer.file_name").alias("file_name"))


PRICE_VS_LAST_CLOSE_SQL = """
WITH before AS (
  SELECT l.symbol, max(struct(c.close_date, c.close_price)) AS last
  FROM {database}.latest_prices l JOIN {database}.price_by_date c
    ON c.company = l.symbol AND c.close_date < to_date(l.produced_at)
  GROUP BY l.symbol)
SELECT l.symbol, l.price, l.produced_at, b.last.close_date, b.last.close_price,
       try_subtract(l.price, b.last.close_price) AS change,
       100 * (cast(l.price AS double) - b.last.close_price) / nullif(b.last.close_price, 0) AS change_pct
FROM {database}.latest_prices l LEFT JOIN before b ON b.symbol = l.symbol
"""


def rollback_report(before: DataFrame, after: DataFrame, latest_before: DataFrame, latest_after: DataFrame) -> DataFrame:
    """What a removal of loads did to each symbol: ``symbol, removed_rows, kept_rows``, and its
    latest price before (``previous_``) and after. All four tables go through one aggregation,
    which treats null as a symbol like any other."""
    price = "struct<price:bigint,produced_at:timestamp_ntz>"
    sides = []
    for side, (rows, latest) in enumerate(((before, latest_before), (after, latest_after))):
        counts = rows.groupBy("symbol").count().select("symbol", F.lit(side).alias("side"), "count", F.lit(None).cast(price).alias("latest"))
        prices = latest.select("symbol", F.lit(side).alias("side"), F.lit(0).cast("bigint").alias("count"), F.struct("price", "produced_at").alias("latest"))
        sides += [counts, prices]
    both = reduce(DataFrame.unionByName, sides)

    def of(side: int, column: str) -> Column:
        return F.when(F.col("side") == side, F.col(column))

    both = both.groupBy("symbol").agg(
        F.coalesce(F.sum(of(0, "count")), F.lit(0)).alias("rows"), F.coalesce(F.sum(of(1, "count")), F.lit(0)).alias("kept_rows"),
        F.max(of(0, "latest")).alias("previous"), F.max(of(1, "latest")).alias("now"))
    return both.select(
        "symbol", (F.col("rows") - F.col("kept_rows")).alias("removed_rows"), "kept_rows", F.col("previous.price").alias("previous_price"),
        F.col("previous.produced_at").alias("previous_produced_at"), F.col("now.price").alias("price"), F.col("now.produced_at").alias("produced_at"))


def _daily_moves(closes: DataFrame) -> DataFrame:
    """``company, close_date, close, previous``: each company's close per day (the highest, if
    above 0) and its nearest earlier one. A company's window holds one row per day at most."""
    daily = closes.groupBy("company", "close_date").agg(F.max("close_price").alias("close")).where("close > 0")
    return daily.withColumn("previous", F.lag("close").over(Window.partitionBy("company").orderBy("close_date")))


def yearly_performance(closes: DataFrame) -> DataFrame:
    """Return, volatility and deepest fall of each company's closes per year."""
    moves = _daily_moves(closes).withColumn("year", F.year("close_date"))
    so_far = Window.partitionBy("company", "year").orderBy("close_date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max("close").over(so_far)
    per = moves.withColumn("fall", 100 * (peak - F.col("close")) / peak).groupBy("company", "year").agg(
        F.count("*").alias("closes"),
        F.coalesce(F.min_by("previous", "close_date"), F.min_by("close", "close_date")).alias("start_close"),
        F.max_by("close", "close_date").alias("last_close"),
        F.stddev_samp(100 * (F.col("close") - F.col("previous")) / F.col("previous")).alias("volatility_pct"),
        F.max("fall").alias("max_fall_pct"))
    return per.select("company", "year", "closes", "start_close", "last_close",
                      (100 * (F.col("last_close") - F.col("start_close")) / F.col("start_close")).alias("return_pct"),
                      "volatility_pct", "max_fall_pct")


YEARLY_PERFORMANCE_SQL = """
WITH d AS (SELECT company, close_date, max(close_price) AS close FROM price_by_date GROUP BY ALL HAVING max(close_price) > 0),
     m AS (SELECT *, year(close_date)::INTEGER AS year, lag(close) OVER (PARTITION BY company ORDER BY close_date) AS previous FROM d),
     y AS (SELECT company, year, count(*) AS closes, min(close_date) AS first_date, arg_max(close, close_date) AS last_close,
                  stddev_samp(100.0 * (close - previous) / previous) AS volatility_pct FROM m GROUP BY ALL),
     s AS (SELECT y.*, coalesce(m.previous, m.close) AS start_close FROM y JOIN m
           ON m.company IS NOT DISTINCT FROM y.company AND m.close_date = y.first_date)
SELECT company, year, closes, start_close, last_close, 100.0 * (last_close - start_close) / start_close AS return_pct, volatility_pct,
       (SELECT max(greatest(100.0 * (a.close - b.close) / a.close, 0)) FROM m a JOIN m b
        ON a.company IS NOT DISTINCT FROM b.company AND a.year = b.year AND a.close_date <= b.close_date
        WHERE a.company IS NOT DISTINCT FROM s.company AND a.year = s.year) AS max_fall_pct
FROM s
"""


def market_index(closes: DataFrame) -> DataFrame:
    """One index over all companies' closes: 100 on the first day, then moved by the geometric
    mean of the day's moves, each company weighing the same."""
    close, previous = F.col("close"), F.col("previous")
    days = _daily_moves(closes).groupBy("close_date").agg(
        F.count("*").alias("companies"), F.count_if(close > previous).alias("risen"), F.count_if(close < previous).alias("fallen"),
        F.count_if(close == previous).alias("unchanged"), F.coalesce(F.avg(F.log(close / previous)), F.lit(0.0)).alias("move"))
    # One row per calendar day, so a single ordered pass is small.
    level = 100 * F.exp(F.sum("move").over(Window.orderBy("close_date").rowsBetween(Window.unboundedPreceding, 0)))
    return days.select("close_date", "companies", "risen", "fallen", "unchanged", level.alias("index_level"))


MARKET_INDEX_SQL = """
WITH d AS (SELECT company, close_date, max(close_price) AS close FROM price_by_date GROUP BY ALL HAVING max(close_price) > 0),
     m AS (SELECT *, lag(close) OVER (PARTITION BY company ORDER BY close_date) AS previous FROM d)
SELECT close_date, count(*) AS companies, count(*) FILTER (close > previous) AS risen, count(*) FILTER (close < previous) AS fallen,
       count(*) FILTER (close = previous) AS unchanged,
       100 * exp(sum(coalesce(avg(ln(close / previous)), 0)) OVER (ORDER BY close_date)) AS index_level
FROM m GROUP BY close_date
"""

# What the removal of the runs of December 2023 does to each symbol.
ROLLBACK_SQL = """
WITH h AS (SELECT *, etl_loading_ts >= TIMESTAMP '2023-12-01' AND etl_loading_ts < TIMESTAMP '2024-01-01' AS faulty,
                  p_year = year(produced_at) AS filed, (produced_at, price) AS tick FROM stream_prices_history),
     s AS (SELECT symbol, count(*) FILTER (faulty) AS removed_rows, count(*) FILTER (NOT faulty) AS kept_rows,
                  max(tick) FILTER (filed) AS old, max(tick) FILTER (filed AND NOT faulty) AS new FROM h GROUP BY symbol)
SELECT symbol, removed_rows, kept_rows, old[2], old[1], new[2], new[1] FROM s
"""
