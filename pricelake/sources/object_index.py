"""An index of the files that hold each staged object, so that a load reads only its objects.

Records of one object can lie in any of the files below a folder that keeps growing. The index
lists, per object and file, when the object's last record arrived. It is brought up to date from
the files that it lacks, of which only two columns are read.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.partitions import broadcast_small
from pricelake.plans.committed import append_load, read_committed
from pricelake.plans.storage import single_writer
from pricelake.sources.tick_records import RECORD_SCHEMA

INDEX_SCHEMA = T.StructType([T.StructField("object_key", T.StringType()), T.StructField("landed_at", T.TimestampNTZType()),
                             T.StructField("file", T.StringType())])


def update_object_index(spark: SparkSession, records_path: str, index_path: str) -> DataFrame:
    """``object_key, landed_at, file`` for all record files below ``records_path``. A file that
    holds undelivered records has a row for them too, with a null ``object_key``."""
    # Spark's own plan holds the same list of files. It writes local ones as file:/ or file:///.
    files = {re.sub("^file:/+", "file:/", f) for f in spark.read.schema(RECORD_SCHEMA).parquet(records_path).inputFiles()}
    with single_writer(spark, index_path, "index"):
        known = {r.file for r in read_committed(spark, index_path, INDEX_SCHEMA).select("file").distinct().collect()}
        if new := sorted(files - known):
            file = F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")
            found = spark.read.schema(RECORD_SCHEMA).parquet(*new).groupBy("object_key", file.alias("file"))
            append_load(spark, index_path, found.agg(F.max("arrived_at").alias("landed_at")), uuid.uuid4().hex)
    return read_committed(spark, index_path, INDEX_SCHEMA)


def read_objects(spark: SparkSession, index: DataFrame, objects: DataFrame) -> DataFrame:
    """The records of ``objects`` (one row per ``object_key``), from the files that hold them."""
    chosen = broadcast_small(objects.select("object_key"))
    files = [r.file for r in index.join(chosen, "object_key", "left_semi").select("file").distinct().collect()]
    if not files:
        return spark.createDataFrame([], RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).parquet(*files).join(chosen, "object_key", "left_semi")
