"""Exports to the staging layouts and the keyed-stream publish.

Written files are read back through the same readers the loads use, so an
export is checked to round-trip. Files are renamed to the staging naming scheme
(``yyyyMMddHHmmss`` stamps) after Spark's commit; only files this module just
wrote are renamed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.partitions import task_count
from pricelake.operators.encode import close_csv_columns, jsonl_lines, wire_records, stream_partition
from pricelake.sources.daily_files import read_staged_texts, scan_daily_files

LF = "\n"
CR = "\r"
# Upper bound on rows per written file, so a reader that takes a file whole
# (the CSV round trip reads each file as one text value) never gets an
# unbounded one.
MAX_ROWS_PER_FILE = 200_000
#: A stream partition is written in one piece for this many tasks.
PIECES_SHARE = 8


def _rename_parts(spark: SparkSession, folder: str, suffix: str, stamp: datetime) -> list[str]:
    """Rename Spark's ``part-*`` files in ``folder`` to ``<stamp>_<n><suffix>``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if str(s.getPath().getName()).startswith("part-"))
    out = []
    for i, name in enumerate(names):
        new = f"{stamp.strftime('%Y%m%d%H%M%S')}_{i:05d}{suffix}"
        fs.rename(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), jvm.org.apache.hadoop.fs.Path(f"{folder}/{new}"))
        out.append(new)
    return out


def write_closes_csv(closes: DataFrame, folder: str, line_end: str = LF) -> None:
    """Headed ``company,date,close_price`` CSV files; null company is empty."""
    (
        close_csv_columns(closes)
        .write.option("header", True)
        .option("lineSep", line_end)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .csv(folder)
    )


def export_closes_csv(spark: SparkSession, closes: DataFrame, work: str, stamp: datetime, line_end: str = LF) -> DataFrame:
    """Write stored closes as staged CSV files and scan them back as text rows."""
    folder = f"{work}/daily"
    write_closes_csv(closes, folder, line_end)
    _rename_parts(spark, folder, ".csv", stamp)
    return scan_daily_files(read_staged_texts(spark, folder)).select("company", "date", "close_price")


def export_ticks_jsonl(spark: SparkSession, history: DataFrame, work: str) -> DataFrame:
    """Write stored ticks as JSON-lines files and read the lines back."""
    folder = f"{work}/ticks"
    jsonl_lines(history).write.option("lineSep", LF).text(folder)
    return spark.read.option("lineSep", LF).text(folder).select(F.col("value").alias("line"))


def write_batch_csv_files(spark: SparkSession, rows: DataFrame, work: str, stamp: datetime) -> DataFrame:
    """One headed CSV file per ``batch_id`` named ``<stamp + batch seconds>.csv``;
    returns the written lines read back as ``batch_id, company, date, close_price``."""
    root = f"{work}/daily"
    (
        rows.repartition("batch_id")
        .write.partitionBy("batch_id")
        .option("header", True)
        .option("lineSep", LF)
        .csv(root)
    )
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(p):
        name = str(status.getPath().getName())
        if name.startswith("batch_id="):
            b = int(name.split("=", 1)[1])
            _rename_parts(spark, f"{root}/{name}", ".csv", stamp + timedelta(seconds=b))
    staged = read_staged_texts(spark, root)
    scanned = scan_daily_files(staged.drop("batch_id"))
    batch_of = staged.select("file_name", F.col("batch_id").cast("int").alias("batch_id"))
    return scanned.join(batch_of, "file_name").select("batch_id", "company", "date", "close_price")


def route_records(spark: SparkSession, records: DataFrame, stream_path: str) -> DataFrame:
    """Appends keyed records to the stream at ``stream_path``, one folder per stream partition,
    and returns the stream. All runs send a key to the same partition; with many records, each
    partition is written in pieces by several tasks, none of which sorts more than fits in memory."""
    routed = records.withColumn("stream_partition", stream_partition())
    tasks = task_count(records)
    piece = F.pmod(F.xxhash64("value"), F.lit(-(-tasks // PIECES_SHARE)))
    routed.repartition(tasks, "stream_partition", piece).write.mode("append").partitionBy("stream_partition").parquet(stream_path)
    return spark.read.schema(routed.schema).parquet(stream_path)


def publish_batches(spark: SparkSession, batches: DataFrame, stream_path: str) -> DataFrame:
    """Encode tick batches as keyed wire records and write them to a keyed
    stream folder (:func:`route_records`). A failed write raises;
    the report counts the records actually written per batch."""
    typed = batches.select(
        "batch_id",
        "symbol",
        "price",
        F.to_timestamp_ntz("produced_at").alias("produced_at"),
    )
    records = wire_records(typed, keep=["batch_id"])
    written = route_records(spark, records, stream_path)
    return written.groupBy("batch_id").agg(
        F.count("*").alias("success_count"), F.lit(0).cast("bigint").alias("failed_count")
    )


def rows_per_year(before: DataFrame, added: DataFrame, after: DataFrame) -> DataFrame:
    """``p_year, rows_before, rows_added, rows_after`` over every year present."""
    tables = {"rows_before": before, "rows_added": added, "rows_after": after}
    parts = [rows.groupBy("p_year").count().withColumn("part", F.lit(name)) for name, rows in tables.items()]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(F.col("p_year").cast("int").alias("p_year"))
    return counts.agg(
        *(F.coalesce(F.sum(F.when(F.col("part") == name, F.col("count"))), F.lit(0)).alias(name) for name in tables)
    )
