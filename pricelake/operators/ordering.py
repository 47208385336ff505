"""Skew-safe running totals and rankings within a key.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one task.
When one symbol or one staged object holds a large share of all rows, that task
sorts a large share of the data alone. These helpers split each key's rows into
buckets that follow the sort order (for example the arrival minute), compute the
total of every bucket with a partial aggregation, run the small per-key window
over bucket totals, and finish with a window per ``(key, bucket)`` - so no task
ever holds more than one bucket of one key.

Keys may be null: a null key is one key value. Join and partition columns are
built null-safely (a null flag plus a coalesced value) so the exchange made for
the join is reused by the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    cols = []
    for k in keys:
        flag, val = f"__{k}_isnull", f"__{k}_value"
        df = df.withColumn(flag, F.col(k).isNull()).withColumn(val, F.coalesce(F.col(k).cast("string"), F.lit("")))
        cols += [flag, val]
    return df, cols


def running_sum_before(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: Column,
    out: str,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same key that come
    strictly before this row in ``order``. ``bucket`` must be non-decreasing along
    ``order`` (ties in ``order`` must fall in one bucket)."""
    df = df.withColumn("__bucket", bucket).withColumn("__value", value)
    df, kcols = _null_safe_keys(df, keys)
    totals = df.groupBy(*kcols, "__bucket").agg(F.sum("__value").alias("__bucket_total"))
    w_buckets = Window.partitionBy(*kcols).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn(
        "__bucket_offset", F.coalesce(F.sum("__bucket_total").over(w_buckets), F.lit(0))
    ).drop("__bucket_total")
    joined = df.join(offsets, on=[*kcols, "__bucket"], how="inner")
    w_rows = Window.partitionBy(*kcols, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    result = joined.withColumn(
        out, F.col("__bucket_offset") + F.coalesce(F.sum("__value").over(w_rows), F.lit(0))
    )
    return result.drop("__bucket", "__value", "__bucket_offset", *kcols)


def row_number_within(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    out: str,
) -> DataFrame:
    """Adds ``out``: 1, 2, 3 ... along ``order`` within each key, like
    ``row_number()``, computed bucket by bucket (see :func:`running_sum_before`)."""
    before = running_sum_before(df, keys, bucket, order, F.lit(1).cast("bigint"), "__before")
    return before.withColumn(out, (F.col("__before") + 1).cast("int")).drop("__before")
