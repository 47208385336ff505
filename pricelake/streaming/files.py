"""Streams of landed files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader


def landed_files(spark: SparkSession, schema: T.StructType | None = None, files_per_trigger: int | None = None) -> DataStreamReader:
    """A reader that takes files oldest first, and late ones however old their time
    stamp is (by default Spark skips files a week older than the newest one seen)."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader
