"""Matching incoming closes against stored ones (first write wins).

A close is keyed by ``(company, close_date)``. In the default, null-safe form a
null company is one key value, so replaying a file with null companies stays a
no-op; in the SQL form a null company never matches. The stored price plays no
part: any stored row with the key blocks the incoming row.

Joins are written on explicit key columns (a null flag and a coalesced value)
so the exchange built for one step is reused by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

KEY_COLUMNS = ["__company_isnull", "__company_value", "close_date"]


def with_close_key(df: DataFrame) -> DataFrame:
    """Adds the null-safe key columns of ``(company, close_date)``."""
    return df.withColumn("__company_isnull", F.col("company").isNull()).withColumn(
        "__company_value", F.coalesce(F.col("company"), F.lit(""))
    )


def drop_close_key(df: DataFrame) -> DataFrame:
    return df.drop("__company_isnull", "__company_value")


def stored_keys(stored: DataFrame, date_filter: Column | None = None) -> DataFrame:
    """Distinct null-safe keys of the stored closes, optionally restricted by a
    filter on ``close_date`` (pushed into the Parquet scan)."""
    s = stored.select("company", "close_date")
    if date_filter is not None:
        s = s.filter(date_filter)
    return with_close_key(s).select(*KEY_COLUMNS).distinct()


def not_stored(clean: DataFrame, stored: DataFrame, date_filter: Column | None = None) -> DataFrame:
    """Incoming rows whose key is not stored (null companies match each other).
    Rows of the batch never block each other."""
    keys = stored_keys(stored, date_filter)
    return drop_close_key(with_close_key(clean).join(keys, on=KEY_COLUMNS, how="left_anti"))


def not_stored_sql_nulls(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """SQL form of :func:`not_stored`: a null company never equals anything, so
    every incoming row with a null company is kept."""
    keys = stored.filter(F.col("company").isNotNull()).select("company", "close_date").distinct()
    return clean.join(keys, on=["company", "close_date"], how="left_anti")


def match_stored(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Left pairing of incoming rows with every stored row of the same key:
    adds ``stored_price`` and ``stored_p_year`` (null when there is no match)."""
    s = with_close_key(
        stored.select("company", "close_date", F.col("close_price").alias("stored_price"), F.col("p_year").alias("stored_p_year"))
    ).drop("company")
    return drop_close_key(with_close_key(clean).join(s, on=KEY_COLUMNS, how="left"))


def first_write_wins(
    clean: DataFrame, stored: DataFrame, order: list[str], date_filter: Column | None = None
) -> DataFrame:
    """The rows a file-by-file load appends, computed in one pass.

    Files are loaded one at a time in ``order`` (columns of ``clean`` that order
    the files). A row is appended when its key is not stored and no earlier file
    holds the key; every row of the first file holding a key is appended,
    repeats inside that file included. This equals running the loads one after
    another, without a driver-side loop over files.
    """
    fresh = with_close_key(clean).join(stored_keys(stored, date_filter), on=KEY_COLUMNS, how="left_anti")
    first = fresh.groupBy(*KEY_COLUMNS).agg(F.min(F.struct(*order)).alias("__first"))
    winners = fresh.join(first, on=KEY_COLUMNS).filter(F.col("__first") == F.struct(*order))
    return drop_close_key(winners.drop("__first"))


def dedupe_highest(rows: DataFrame) -> DataFrame:
    """One row per ``(company, close_date)`` (null company is one value) with the
    highest ``close_price``; partial aggregation keeps hot keys cheap."""
    g = with_close_key(rows).groupBy(*KEY_COLUMNS).agg(
        F.first("company").alias("company"), F.max("close_price").alias("close_price")
    )
    return g.select(
        "company", "close_date", "close_price", F.year("close_date").cast("int").alias("p_year")
    )


def ignored_corrections(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose key is stored but whose price equals none of the
    stored prices: ``file_name, line_no, company, close_date, offered_price,
    stored_prices`` (distinct stored prices, ascending)."""
    prices = with_close_key(stored.select("company", "close_date", "close_price")).groupBy(*KEY_COLUMNS).agg(
        F.array_sort(F.collect_set("close_price")).alias("stored_prices")
    )
    j = with_close_key(clean).join(prices, on=KEY_COLUMNS, how="inner")
    j = j.filter(~F.array_contains("stored_prices", F.col("close_price")))
    return j.select(
        "file_name",
        "line_no",
        "company",
        "close_date",
        F.col("close_price").alias("offered_price"),
        "stored_prices",
    )


# Stored keys held by two or more rows, with their price spread.
STORED_CONFLICTS_SQL = """
SELECT company, close_date, count(*) AS n_rows, count(DISTINCT close_price) AS n_prices,
       min(close_price) AS min_price, max(close_price) AS max_price
FROM price_by_date
GROUP BY company, close_date
HAVING count(*) >= 2
"""


def stored_conflicts(stored: DataFrame) -> DataFrame:
    """Stored keys held by two or more rows, with their price spread."""
    g = with_close_key(stored).groupBy(*KEY_COLUMNS).agg(
        F.first("company").alias("company"),
        F.count("*").alias("n_rows"),
        F.count_distinct("close_price").alias("n_prices"),
        F.min("close_price").alias("min_price"),
        F.max("close_price").alias("max_price"),
    )
    return g.filter(F.col("n_rows") >= 2).select(
        "company", "close_date", "n_rows", "n_prices", "min_price", "max_price"
    )
