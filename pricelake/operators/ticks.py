"""Typing and cleaning of tick records, plus quarantine of the records dropped.

A record is clean when its text is exactly one JSON object whose price text is
a whole number and whose ``produced_at`` is a valid ISO timestamp. Everything
else is dropped with the first reason it fails: ``malformed``, ``bad_price``
or ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.coerce import add_timestamp, add_whole_number, fence
from pricelake.functions.jsontext import add_json_objects
from pricelake.sources.tick_records import distinct_records, record_text

MALFORMED = "malformed"
BAD_PRICE = "bad_price"
BAD_TIME = "bad_time"


def typed_records(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records with raw fields, typed ``price`` and ``produced_at`` and
    a ``reason`` (null when clean). Only the record key, the data and the
    ``extra`` columns (``arrived_at``, ``partition_key``) are read."""
    return type_record_rows(distinct_records(records.select("shard_id", "seq_no", "data", *extra)))


def type_record_rows(recs: DataFrame) -> DataFrame:
    """Type records that are already one row per ``(shard_id, seq_no)`` (works
    on a stream too): ``shard_id, seq_no, arrived_at, partition_key, text,
    symbol, raw_price, raw_time, price, produced_at, reason``."""
    p = add_json_objects(recs.withColumn("text", record_text()), "text", "objs")
    p = p.withColumn("one_object", F.coalesce(F.size("objs") == 1, F.lit(False)))
    o = F.when(F.col("one_object"), F.col("objs")[0])
    passed = [c for c in ("arrived_at", "partition_key") if c in recs.columns]
    p = p.select(
        "shard_id",
        "seq_no",
        *passed,
        "text",
        "one_object",
        o["symbol"].alias("symbol"),
        o["price"].alias("raw_price"),
        o["produced_at"].alias("raw_time"),
    )
    p = add_timestamp(add_whole_number(p, "raw_price", "price"), "raw_time", "produced_at")
    reason = (
        F.when(~F.col("one_object"), F.lit(MALFORMED))
        .when(F.col("price").isNull(), F.lit(BAD_PRICE))
        .when(F.col("produced_at").isNull(), F.lit(BAD_TIME))
    )
    return fence(p.withColumn("reason", reason).drop("one_object"))


def clean_ticks(records: DataFrame) -> DataFrame:
    """``shard_id, seq_no, symbol, price, produced_at, p_year`` of clean records."""
    t = typed_records(records).filter(F.col("reason").isNull())
    return t.select(
        "shard_id", "seq_no", "symbol", "price", "produced_at", F.year("produced_at").cast("int").alias("p_year")
    )


def clean_ticks_arrival(records: DataFrame) -> DataFrame:
    """Clean ticks with their ``arrived_at``, for arrival-ordered work."""
    t = typed_records(records, ("arrived_at",)).filter(F.col("reason").isNull())
    return t.select(
        "shard_id", "seq_no", "arrived_at", "symbol", "price", "produced_at", F.year("produced_at").cast("int").alias("p_year")
    )


def tick_bad_rows(records: DataFrame) -> DataFrame:
    """Quarantine rows: ``shard_id, seq_no, reason, raw``."""
    t = typed_records(records).filter(F.col("reason").isNotNull())
    return t.select("shard_id", "seq_no", "reason", F.col("text").alias("raw"))


def coerce_tick_time(records: DataFrame) -> DataFrame:
    """``shard_id, seq_no, raw_time, produced_at`` for every distinct record."""
    return typed_records(records).select("shard_id", "seq_no", "raw_time", "produced_at")


def typed_scan(scan: DataFrame) -> DataFrame:
    """Adds typed ``whole_price``, ``ts`` and ``bad`` to raw object rows."""
    s = add_timestamp(add_whole_number(scan, "price", "whole_price"), "produced_at", "ts")
    return fence(s.withColumn("bad", F.col("malformed") | F.col("whole_price").isNull() | F.col("ts").isNull()))


def strict_tick_casts(scan: DataFrame) -> DataFrame:
    """Early all-or-nothing typing per staged object:
    ``object_key, failed, first_bad_line, typed_rows``."""
    t = typed_scan(scan)
    g = t.groupBy("object_key").agg(
        F.count("*").alias("n_rows"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    failed = F.col("first_bad_line").isNotNull()
    return g.select(
        "object_key",
        failed.alias("failed"),
        F.col("first_bad_line").cast("int").alias("first_bad_line"),
        F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("n_rows")).alias("typed_rows"),
    )


def require_clean_objects(scan: DataFrame) -> DataFrame:
    """Strict typing as an assertion: fails the job (``raise_error``) when any
    row of a staged object is malformed or has a bad price or time, else
    returns the typed rows ``object_key, line_no, obj_no, symbol, price,
    produced_at``."""
    t = typed_scan(scan)
    message = F.concat(F.lit("bad tick line in "), F.col("object_key"), F.lit(" line "), F.col("line_no").cast("string"))
    # The check sits in a filter condition, which column pruning never removes.
    checked = t.filter(F.when(F.col("bad"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return checked.select(
        "object_key",
        "line_no",
        "obj_no",
        "symbol",
        F.col("whole_price").alias("price"),
        F.col("ts").alias("produced_at"),
    )
