"""Data-quality reports over the stored tables and the tick stream."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.operators.latest import filed_correctly
from pricelake.operators.ordering import _null_safe_keys
from pricelake.operators.ticks import typed_records
from pricelake.sources.queue import notification_paths
from pricelake.sources.tick_records import RECORD_KEY

# Rows filed under another year than their own date, counted per table and year pair.
MISFILED_ROWS_SQL = """
SELECT 'price_by_date' AS table_name, p_year, CAST(year(close_date) AS INTEGER) AS actual_year, count(*) AS rows
FROM price_by_date WHERE p_year IS DISTINCT FROM CAST(year(close_date) AS INTEGER)
GROUP BY p_year, year(close_date)
UNION ALL
SELECT 'stream_prices_history', p_year, CAST(year(produced_at) AS INTEGER), count(*)
FROM stream_prices_history WHERE p_year IS DISTINCT FROM CAST(year(produced_at) AS INTEGER)
GROUP BY p_year, year(produced_at)
"""

# Ticks held by two or more history rows, with the number of loads that wrote them.
DUPLICATE_TICKS_SQL = """
SELECT symbol, price, produced_at, count(*) AS copies, count(DISTINCT etl_loading_ts) AS loads
FROM stream_prices_history
GROUP BY symbol, price, produced_at
HAVING count(*) >= 2
"""

# The oldest records of every shard, text decoded unchanged.
STREAM_PEEK_SQL = """
SELECT shard_id, seq_no, partition_key, decode(data) AS text
FROM (SELECT DISTINCT shard_id, seq_no, partition_key, data FROM tick_records)
QUALIFY row_number() OVER (PARTITION BY shard_id ORDER BY seq_no) <= 10
"""


def misfiled_rows(price_by_date: DataFrame, history: DataFrame) -> DataFrame:
    """Rows filed under a ``p_year`` other than the year of their own date:
    ``table_name, p_year, actual_year, rows``."""
    closes = price_by_date.select(
        F.lit("price_by_date").alias("table_name"), "p_year", F.year("close_date").cast("int").alias("actual_year")
    )
    ticks = history.select(
        F.lit("stream_prices_history").alias("table_name"), "p_year", F.year("produced_at").cast("int").alias("actual_year")
    )
    both = closes.unionByName(ticks).filter(~F.col("p_year").eqNullSafe(F.col("actual_year")))
    return both.groupBy("table_name", "p_year", "actual_year").agg(F.count("*").alias("rows"))


def duplicate_ticks(history: DataFrame) -> DataFrame:
    """Ticks stored more than once: ``symbol, price, produced_at, copies, loads``."""
    g = history.groupBy("symbol", "price", "produced_at").agg(
        F.count("*").alias("copies"), F.count_distinct("etl_loading_ts").alias("loads")
    )
    return g.filter(F.col("copies") >= 2)


def late_ticks(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Clean streamed ticks older than a price already known for their symbol.

    ``clean`` holds ``shard_id, seq_no, arrived_at, symbol, produced_at``. The
    newest time known before a record is the max over correctly filed history
    of its symbol and over the clean records that arrived earlier (order
    ``arrived_at, shard_id, seq_no``). The running max is computed per arrival
    hour: bucket maxima, a per-symbol window over the small bucket table, then
    a window inside each (symbol, hour).
    """
    stored = filed_correctly(history).groupBy("symbol").agg(F.max("produced_at").alias("stored_max"))
    stored, _ = _null_safe_keys(stored, ["symbol"])
    c = clean.withColumn("__bucket", F.date_format("arrived_at", "yyyyMMddHH").cast("bigint"))
    c, kcols = _null_safe_keys(c, ["symbol"])
    # One exchange by (symbol, hour) serves the bucket maxima, the join and the
    # window, so the ticks upstream are typed once.
    c = c.repartition(*kcols, "__bucket")
    bucket_max = c.groupBy(*kcols, "__bucket").agg(F.max("produced_at").alias("__bmax"))
    wb = Window.partitionBy(*kcols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_max = bucket_max.withColumn("__before_bucket", F.max("__bmax").over(wb)).drop("__bmax")
    # the stored maximum joins the small bucket table, not every tick
    bucket_max = bucket_max.join(stored.drop("symbol"), on=kcols, how="left").select(
        *kcols, "__bucket", F.greatest("__before_bucket", "stored_max").alias("__before_bucket")
    )
    j = c.join(bucket_max, on=[*kcols, "__bucket"])
    wr = (
        Window.partitionBy(*kcols, "__bucket")
        .orderBy("arrived_at", "shard_id", "seq_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    j = j.withColumn("__in_bucket", F.max("produced_at").over(wr))
    j = j.withColumn("newest_before", F.greatest("__before_bucket", "__in_bucket"))
    j = j.filter(F.col("produced_at") < F.col("newest_before"))
    return j.select(
        "shard_id",
        "seq_no",
        "symbol",
        "produced_at",
        "newest_before",
        F.timestamp_diff("SECOND", F.col("produced_at"), F.col("newest_before")).cast("bigint").alias("lag_seconds"),
    )


def stream_peek(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` oldest records (smallest ``seq_no``) of every shard:
    ``shard_id, seq_no, partition_key, text`` with the text unchanged.

    ``dense_rank() <= n`` over raw rows lets Spark cut each shard to ``n``
    sequence numbers on every task before the shuffle (WindowGroupLimit), so the
    final window sees at most ``n`` numbers per shard per task; copies of a
    record are then folded.
    """
    w = Window.partitionBy("shard_id").orderBy("seq_no")
    top = records.select("shard_id", "seq_no", "partition_key", "data").withColumn("__r", F.dense_rank().over(w))
    top = top.filter(F.col("__r") <= n)
    g = top.groupBy(*RECORD_KEY).agg(F.first("partition_key").alias("partition_key"), F.first("data").alias("data"))
    return g.select("shard_id", "seq_no", "partition_key", F.decode("data", "UTF-8").alias("text"))


def tick_delivery_audit(records: DataFrame, messages: DataFrame) -> DataFrame:
    """What became of the records that arrived on each day: ``day, records, undelivered,
    unannounced, rejected, loadable, doubled``.

    A record falls under the first that fits: no object holds it, no readable notification names
    one of its objects, it isn't a clean tick, or it can be loaded. ``doubled`` are the loadable
    ones in two announced objects or more, which a load stores more than once."""
    announced = notification_paths(messages).where("object_key IS NOT NULL").select("object_key").distinct().withColumn("announced", F.lit(True))
    places = records.select(*RECORD_KEY, "object_key").distinct().join(announced, "object_key", "left")
    places = places.groupBy(*RECORD_KEY).agg(F.count("object_key").alias("objects"), F.count("announced").alias("announced"))
    typed = typed_records(records, ("arrived_at",)).select(*RECORD_KEY, F.to_date("arrived_at").alias("day"), F.isnull("reason").alias("clean"))
    fate = (F.when(F.col("objects") == 0, "undelivered").when(F.col("announced") == 0, "unannounced")
            .when(~F.col("clean"), "rejected").otherwise("loadable"))
    judged = typed.join(places, RECORD_KEY).withColumn("fate", fate)
    return judged.groupBy("day").agg(
        F.count("*").alias("records"), *(F.count_if(F.col("fate") == f).alias(f) for f in ("undelivered", "unannounced", "rejected", "loadable")),
        F.count_if((F.col("fate") == "loadable") & (F.col("announced") > 1)).alias("doubled"))


def unlisted_names(listed: DataFrame, closes: list[DataFrame], ticks: list[DataFrame]) -> DataFrame:
    """Names in stores and feeds that no listed symbol has: ``name, listed_symbol, closes, ticks``.

    ``closes`` and ``ticks`` hold the names as ``company`` and ``symbol``. ``listed_symbol`` is the
    one symbol that is the same but for white space at the ends and the case of a to z."""
    def counted(tables: list[DataFrame], column: str, as_closes: bool) -> list[DataFrame]:
        per = (t.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("name")).count() for t in tables)
        return [t.select("name", *(F.when(F.lit(as_closes == c), F.col("count")).otherwise(0).alias(n)
                                   for n, c in (("closes", True), ("ticks", False)))) for t in per]

    def folded(name: str) -> Column:
        return F.translate(F.btrim(name, F.lit(" \t\r\n")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    counts = counted(closes, "company", True) + counted(ticks, "symbol", False)
    names = reduce(DataFrame.unionByName, counts).groupBy("name").agg(F.sum("closes").alias("closes"), F.sum("ticks").alias("ticks"))
    alike = listed.where("symbol IS NOT NULL").groupBy(folded("symbol").alias("folded")).agg(
        F.when(F.count_distinct("symbol") == 1, F.min("symbol")).alias("listed_symbol"))
    return (names.join(listed.select(F.col("symbol").alias("name")), "name", "left_anti").withColumn("folded", folded("name"))
            .join(alike, "folded", "left").select("name", "listed_symbol", "closes", "ticks"))
