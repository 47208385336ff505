"""Object-created notifications delivered through a queue.

A message body is JSON: either a test event (``{"Event": "s3:TestEvent"}``) or
``{"Records": [{"s3": {"bucket": {"name": ..}, "object": {"key": ..}}}, ..]}``
with URL-encoded keys. Bodies are parsed on the JVM as VARIANT, so unparsable
bodies are simply null and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_EVENT = "s3:TestEvent"
RECORDS_TYPE = "array<struct<s3:struct<bucket:struct<name:string>,object:struct<key:string>>>>"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id``, taking the body of its first delivery."""
    return messages.groupBy("message_id").agg(
        F.min_by("body", F.struct("receive_count", "sent_at")).alias("body"),
        F.min("sent_at").alias("sent_at"),
    )


def notification_paths(messages: DataFrame) -> DataFrame:
    """Object paths announced by each message:
    ``message_id, record_no, bucket, raw_key, object_key, path``.

    Repeated deliveries of a message count once; test events and unparsable
    bodies give no rows; keys are URL-decoded (``+`` is a space).
    """
    # Wrapped in a list and in an object, one JSON value stays one item; text after it,
    # or a second value, does not.
    one_item = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    one_field = F.size(F.json_object_keys(F.concat(F.lit('{"b":'), "body", F.lit("}")))) == 1
    m = distinct_messages(messages).filter(one_item & one_field)
    m = m.withColumn("v", F.from_json("body", f"Event string, Records {RECORDS_TYPE}"))
    m = m.filter(~F.col("v.Event").eqNullSafe(TEST_EVENT))
    recs = F.col("v.Records")
    exploded = m.select("message_id", F.posexplode(recs).alias("pos", "r"))
    key = F.col("r.s3.object.key")
    decoded = F.try_url_decode(key)
    return exploded.select(
        "message_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        F.col("r.s3.bucket.name").alias("bucket"),
        key.alias("raw_key"),
        decoded.alias("object_key"),
        F.concat(F.lit("s3://"), F.col("r.s3.bucket.name"), F.lit("/"), decoded).alias("path"),
    )


def queue_paths(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Distinct announced paths with the number of messages naming each and
    whether the object exists among the delivered tick records."""
    paths = notification_paths(messages).filter(F.col("path").isNotNull())
    per_path = paths.groupBy("path").agg(
        F.first("object_key").alias("object_key"),
        F.count_distinct("message_id").alias("messages"),
    )
    existing = (
        records.filter(F.col("object_key").isNotNull())
        .select(F.col("object_key").alias("existing_key"))
        .distinct()
    )
    joined = per_path.join(existing, per_path.object_key == existing.existing_key, "left")
    return joined.select(
        "path", "object_key", "messages", F.col("existing_key").isNotNull().alias("found")
    )


def unannounced_objects(messages: DataFrame, records: DataFrame) -> DataFrame:
    """``object_key`` of the staged objects that no readable notification names."""
    staged = records.filter(F.col("object_key").isNotNull()).select("object_key").distinct()
    return staged.join(notification_paths(messages).select("object_key").distinct(), "object_key", "left_anti")


# Messages delivered more than once, with their highest receive count.
REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS deliveries, max(receive_count) AS max_receive_count,
       count(DISTINCT body) <= 1 AS same_body
FROM queue_messages
GROUP BY message_id
HAVING count(*) >= 2
"""


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once:
    ``message_id, deliveries, max_receive_count, same_body``."""
    g = messages.groupBy("message_id").agg(
        F.count("*").alias("deliveries"),
        F.max("receive_count").alias("max_receive_count"),
        (F.count_distinct("body") <= 1).alias("same_body"),
    )
    return g.filter(F.col("deliveries") >= 2)
