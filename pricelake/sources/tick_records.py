"""Keyed tick records and the staged JSON-lines objects they were delivered in.

A record is identified by ``(shard_id, seq_no)``; repeated reads and repeated
deliveries carry the same data, so record-level work keeps one row per pair.
A staged object is the concatenation of its records in arrival order; records
sent without a final line feed run together with the next one on one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.jsontext import add_json_objects
from pricelake.functions.partitions import spread, task_count
from pricelake.functions.recordtext import join_record_texts

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("seq_no", T.LongType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("object_key", T.StringType()),
    ]
)
RECORD_KEY = ["shard_id", "seq_no"]
ARRIVAL_ORDER = ["arrived_at", "shard_id", "seq_no"]


def record_text(data: str = "data"):
    """Record bytes as UTF-8 text with one final LF (and a CR before it) removed."""
    return F.regexp_replace(F.decode(F.col(data), "UTF-8"), r"\r?\n\z", "")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(shard_id, seq_no)`` with its data, and its routing key and
    first arrival when ``records`` has those columns; copies are folded on each
    task before the shuffle."""
    aggs = [F.first("data").alias("data")]
    if "arrived_at" in records.columns:
        aggs.append(F.min("arrived_at").alias("arrived_at"))
    if "partition_key" in records.columns:
        aggs.append(F.first("partition_key").alias("partition_key"))
    return spread(records).groupBy(*RECORD_KEY).agg(*aggs)


def object_texts(records: DataFrame) -> DataFrame:
    """Text of every staged object: ``object_key, landed_at, content``, its records end to end in
    arrival order, each once, and the latest arrival among them.

    One shuffle, by object, to as many tasks as can sort their records in memory; the sorted
    texts are then joined as they stream by. An object is one delivered file, bounded by the
    delivery buffer, so a task never holds more than one file besides its sort.
    """
    staged = records.select(
        "object_key", "arrived_at", "shard_id", "seq_no", F.decode("data", "UTF-8").alias("raw")
    ).where("object_key IS NOT NULL AND raw IS NOT NULL")
    dealt = staged.repartition(task_count(records), "object_key").sortWithinPartitions("object_key", *ARRIVAL_ORDER)
    return dealt.mapInArrow(join_record_texts, "object_key string, landed_at timestamp_ntz, content string")


def object_lines(records: DataFrame) -> DataFrame:
    """Lines of every staged object: ``object_key, line_no, line``."""
    return text_lines(object_texts(records))


def scan_tick_objects(records: DataFrame) -> DataFrame:
    """Raw tick rows of every staged object: ``object_key, line_no, obj_no,
    malformed, symbol, price, produced_at``.

    Blank lines give no row. A line of one or more complete JSON objects gives
    one row per object; any other line gives one malformed row with null fields.
    Fields other than symbol, price and produced_at are dropped.
    """
    return parse_object_lines(object_lines(records))


def text_lines(objects: DataFrame) -> DataFrame:
    """Lines of staged object text: ``object_key, line_no, line`` from
    ``object_key, content`` rows (split at LF, a CR before LF dropped)."""
    pieces = objects.select("object_key", F.posexplode(F.split("content", "\n", -1)).alias("pos", "line"))
    return pieces.select(
        "object_key", (F.col("pos") + 1).cast("int").alias("line_no"), F.regexp_replace("line", r"\r\z", "").alias("line")
    )


def parse_object_lines(lines: DataFrame) -> DataFrame:
    """Raw tick rows from object lines (see :func:`scan_tick_objects`)."""
    lines = lines.filter(~F.col("line").rlike(r"^[ \t\r\n]*\z"))
    parsed = add_json_objects(lines, "line", "objs")
    malformed_row = F.array(
        F.struct(
            F.lit(None).cast("string").alias("symbol"),
            F.lit(None).cast("string").alias("price"),
            F.lit(None).cast("string").alias("produced_at"),
        )
    )
    rows = parsed.select(
        "object_key",
        "line_no",
        F.col("objs").isNull().alias("malformed"),
        F.posexplode(F.coalesce("objs", malformed_row)).alias("pos", "o"),
    )
    return rows.select(
        "object_key",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("obj_no"),
        "malformed",
        "o.symbol",
        "o.price",
        "o.produced_at",
    )


def object_landing(records: DataFrame) -> DataFrame:
    """Landing time of each staged object: the latest arrival among its records."""
    return (
        records.filter(F.col("object_key").isNotNull())
        .groupBy("object_key")
        .agg(F.max("arrived_at").alias("landed_at"))
    )
