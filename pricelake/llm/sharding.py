"""Jump consistent hashing: stable keys to shards, in SQL functions only.

A key's shard for ``n`` shards is the last stop below ``n`` of a chain of jumps
that the key alone decides. Adding a shard can only make that shard the new last
stop, so rows move into it and nowhere else, about one in ``n + 1`` of them. The
jumps come from a 64-bit linear congruential generator; SQL has no wrapping
multiplication, so its state is kept as two 32-bit halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The generator's multiplier, as published with the algorithm.
MULTIPLIER = 2862933555777941757
_LOW = 0xFFFFFFFF
#: Jumps computed in the first pass; chains that need more (fewer than one key in a
#: trillion for a thousand shards) take the full pass.
_USUAL_JUMPS = 32
#: Parts of a shard that are numbered side by side.
_SLOT_PARTS = 1024


def _step(high: Column, low: Column) -> tuple[Column, Column]:
    """``state * MULTIPLIER + 1`` modulo 2**64. Every product stays below 2**49."""
    m_high, m_low = MULTIPLIER >> 32, MULTIPLIER & _LOW
    low0, low1 = low.bitwiseAND(0xFFFF), F.shiftrightunsigned(low, 16)
    cross = low1 * m_low
    low_sum = low0 * m_low + F.shiftleft(cross.bitwiseAND(0xFFFF), 16) + 1

    def times(a: Column, b: int) -> Column:
        a0, a1 = a.bitwiseAND(0xFFFF), F.shiftrightunsigned(a, 16)
        return a0 * b + F.shiftleft((a1 * b).bitwiseAND(0xFFFF), 16)

    high_sum = F.shiftrightunsigned(low_sum, 32) + F.shiftrightunsigned(cross, 16) + times(high, m_low) + times(low, m_high)
    return high_sum.bitwiseAND(_LOW), low_sum.bitwiseAND(_LOW)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of a bigint key. A null key counts as 0."""
    key = F.coalesce(key.cast("bigint"), F.lit(0).cast("bigint"))
    start = F.struct(
        F.shiftrightunsigned(key, 32).alias("high"), key.bitwiseAND(_LOW).alias("low"),
        F.lit(-1).cast("bigint").alias("at"), F.lit(0).cast("bigint").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        high, low = _step(state["high"], state["low"])
        # The top 31 bits of the new state decide how far the key jumps.
        far = (state["next"] + 1).cast("double") * (F.lit(2.0**31) / (F.shiftrightunsigned(high, 1) + 1).cast("double"))
        moved = F.struct(high.alias("high"), low.alias("low"), state["next"].alias("at"),
                         F.least(far, F.lit(2.0**40)).cast("bigint").alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    def chain(jumps: int, finish) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, jump, finish)

    if shards <= _USUAL_JUMPS:
        return chain(shards, lambda s: s["at"]).cast("int")
    usual = chain(_USUAL_JUMPS, lambda s: F.when(s["next"] >= shards, s["at"]))
    return F.coalesce(usual, chain(shards, lambda s: s["at"])).cast("int")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deals all rows into ``shards`` by key and numbers each shard's rows.

    Returns ``key``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``law`` (``key``: key and shard count alone decide), ``shard``, ``slot`` (gapless
    from 0 inside the shard) and ``grown_shard``, the shard if there were one more.
    Null texts count as empty; equal keys share a shard, in any order. A shard is
    numbered in parts, so no task holds a whole shard.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    part = F.pmod(F.xxhash64(key), F.lit(_SLOT_PARTS)).cast("int")
    rows = docs.select(
        key, (F.octet_length(body) + 8).cast("bigint").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(F.col(key), shards).alias("shard"), part.alias("_part"))
    counts = (docs.select(jump_shard(F.col(key), shards).alias("shard"), part.alias("_part"))
              .groupBy("shard", "_part").agg(F.count("*").alias("_rows")))
    before = F.coalesce(F.sum("_rows").over(
        Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # At most `shards` times _SLOT_PARTS rows, whatever the input.
    offsets = counts.select("shard", "_part", before.alias("_before"))
    own = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key)) - 1
    return (rows.withColumn("_own", own).join(F.broadcast(offsets), ["shard", "_part"])
            .select(key, "size", "text_crc32", "law", "shard", (F.col("_before") + F.col("_own")).alias("slot"),
                    jump_shard(F.col(key), shards + 1).alias("grown_shard")))
