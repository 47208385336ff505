"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.session import new_work_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that
    has a link to another one. ``links`` has two bigint columns.

    Every round hangs each node's neighbours below their smallest one, first the
    larger neighbours, then the smaller ones, until all hang directly below the
    smallest of their component. A node of any degree is handled by aggregation and
    joins, never gathered. Each round is written to the shared work folder, so lost
    tasks restart from the round before.
    """
    work = new_work_dir(spark, "components")
    a, b = links.columns

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.distinct().write.parquet(f"{work}/{name}")
        kept = spark.read.parquet(f"{work}/{name}")
        marks = kept.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return kept, tuple(marks)

    # u > v always: v is nearer to the component's smallest node.
    now, marks = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")), "start")
    for turn in range(1, 1000):
        if not marks[0]:
            break
        # v's larger neighbours move below v's smallest neighbour.
        below = now.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
        large = now.join(below, "v", "left").select("u", F.coalesce("m", "v").alias("v"))
        # u's smaller neighbours, and u itself, move below the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        now, after = stored(small, f"round{turn}")
        if after == marks:
            break
        marks = after
    return (now.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key from batches that are sorted by the keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for k in keys:
            values = batch.column(k).to_numpy(zero_copy_only=False)
            changed[1:] |= values[1:] != values[:-1]
            if held and held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py():
                changed[0] = True
        cuts = np.flatnonzero(changed).tolist()
        last = 0
        for cut in cuts:
            if cut > last:
                held.append(batch.slice(last, cut - last))
            if held:
                yield pa.Table.from_batches(held)
            held, last = [], cut
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)
