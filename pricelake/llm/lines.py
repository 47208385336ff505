"""Removes lines that many documents repeat, such as menus, notices and footers.

Lines are compared by a key: the line without white space at its ends, A to Z read as a to z.
A key of some length that enough documents hold loses its lines everywhere but in the last of
these documents.

Only digests of the long lines travel. They are range-partitioned by digest and document, so
a line that a third of all documents hold is spread over as many tasks as its rows need, and
each part is sorted by digest, then document. The result is a bitmap per document, coded as
runs of dropped lines; it is laid over the texts at the end. SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import new_work_dir

#: White space that ends of lines lose.
SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """The key of every line."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.transform(_lines(F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))), lambda line: F.btrim(line, F.lit(SPACE)))


def repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The bitmaps of all documents that lose lines: ``key``, ``version`` (a hash of the text)
    and ``dropped``, the runs of lines to drop, as an array of ``first`` and ``last`` (from 0).
    Other documents keep all lines.

    Equal rows count as one document. Rows that share a key but not a text count one by one,
    and keep a line together when theirs is the last document. Rows without a key stay as they are.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "lines")
    document = ["doc", "version"]
    marks = docs.where(F.col(key).isNotNull() & (F.char_length(text) >= min_chars)).select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(line_keys(F.col(text))).alias("line", "content"))
    marks = marks.where(F.char_length("content") >= min_chars).select(F.unhex(F.md5(F.col("content").cast("binary"))).alias("digest"), *document, "line")
    # Grouping keeps the range partitioning: equal digests of a document already share a task.
    (marks.repartitionByRange("digest", "doc").groupBy("digest", *document).agg(F.collect_set("line").alias("lines"))
     .withColumn("part", F.spark_partition_id()).sortWithinPartitions("digest", "doc").write.parquet(f"{work}/marks"))
    marks = spark.read.parquet(f"{work}/marks")
    # A digest lies in one part, or in several that follow each other. Each part gets its own
    # copy of the verdict, so a frequent line is looked up by all its parts side by side.
    common = marks.groupBy("digest").agg(
        F.count("*").alias("documents"), F.max("doc").alias("keeper"), F.min("part").alias("low"), F.max("part").alias("high"))
    common = common.where(F.col("documents") >= min_documents).select("digest", "keeper", F.explode(F.sequence("low", "high")).alias("part"))
    lost = marks.join(common, ["digest", "part"]).where(F.col("doc") != F.col("keeper"))
    lost.groupBy(*document).agg(F.array_sort(F.flatten(F.collect_list("lines"))).alias("lines")).select(
        F.col("doc").alias(key), "version", _runs("lines").alias("dropped")).write.parquet(f"{work}/dropped")
    return spark.read.parquet(f"{work}/dropped")


def _runs(lines: str) -> Column:
    """Sorted line numbers as runs of neighbours."""
    firsts = F.filter(lines, lambda x, i: F.coalesce(F.get(lines, i - 1) != x - 1, F.lit(True)))
    lasts = F.filter(lines, lambda x, i: F.coalesce(F.get(lines, i + 1) != x + 1, F.lit(True)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last")))


def drop_lines(docs: DataFrame, dropped: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` names; also ``n_lines`` (before)
    and ``n_dropped``, which replace columns of these names. Null texts become empty."""
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    bitmaps = dropped.select(F.col(key).alias("of"), F.col("version").alias("text_hash"), F.col("dropped").alias("runs"))
    rows = docs.select(F.struct(*names).alias("doc"), _lines(F.col(text)).alias("lines"))
    rows = rows.join(bitmaps, (F.col(f"doc.{key}") == F.col("of")) & (F.xxhash64(f"doc.{text}") == F.col("text_hash")), "left")

    def between(i: Column) -> Column:
        """The lines between a run and the one before."""
        first = F.coalesce(F.get("runs", i - 1)["last"] + 1, F.lit(0))
        return F.slice("lines", first + 1, F.coalesce(F.get("runs", i)["first"], F.size("lines")) - first)

    left = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("runs")), between)), "\n")
    clean = F.when(F.col("runs").isNull(), F.coalesce(F.col(f"doc.{text}"), F.lit(""))).otherwise(left)
    lost = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return rows.select(
        *(clean.alias(c) if c == text else F.col(f"doc.{c}") for c in names),
        F.size("lines").cast("bigint").alias("n_lines"), F.coalesce(lost, F.lit(0)).cast("bigint").alias("n_dropped"))
