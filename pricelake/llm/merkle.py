"""A Merkle manifest: digests by which anyone can prove that a row is part of a table.

Every row has a leaf digest. The leaves of a group, in the order of their key, are hashed
in runs of 16 until one digest remains, the group's subroot; the subroots, in the order of
their group, are hashed in the same way to the table's root. A row's siblings are the other
digests of its runs, from its leaf up to the root: whoever holds a row, its siblings and the
root can check the row without the rest of the table (:func:`folded`).

The work is done in aligned blocks of 4,096 leaves. A block keeps each level as one string of
digests, 64 characters each, so parents and siblings are cut out of it by position. The
blocks' own digests are the leaves of the next round, and the subroots those of the last.

Digests are SHA-256 in lower-case hex, of hex text where digests are hashed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import new_work_dir

FANOUT = 16
DIGEST_CHARS = 64
RUN_CHARS = FANOUT * DIGEST_CHARS
#: Levels that a block of FANOUT ** BLOCK_LEVELS leaves covers.
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS


def row_digest(*values: Column) -> Column:
    """The digest of a row's values. Each counts with its length in UTF-8 bytes, so values
    can't run into each other, and a null differs from an empty text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _placed(items: DataFrame, folder: str) -> DataFrame:
    """``items`` with their ``place`` in their tree, from 0, and the tree's ``total``.

    They are written in order of tree and key. A tree's place is then the row's place in its
    partition plus the tree's rows in the partitions before, so no task holds a whole tree."""
    order = ["tree", "key", "node"]
    (items.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    stored = items.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("at", 33))
    pieces = stored.groupBy(F.col("tree").alias("of"), F.col("part").alias("piece")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("of")
    before = F.coalesce(F.sum("rows").over(own.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("of", "piece", (before - F.col("first")).alias("shift"), F.sum("rows").over(own).alias("total"))
    return stored.join(pieces, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("piece"))).select(
        "tree", "node", "carried", (F.col("at") + F.col("shift")).alias("place"), "total")


def _parents(level: Column) -> Column:
    """The level above: the digest of each run of 16 digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / RUN_CHARS).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN_CHARS + 1, F.lit(RUN_CHARS)), 256)), "").cast("binary")


def _siblings(level: Column, depth: int, leaf: Column) -> Column:
    """What stands left and right of a leaf's ancestor in its run of ``level``."""
    node = F.shiftright(leaf, 4 * depth)
    run = F.substring(level, F.shiftright(node, 4) * RUN_CHARS + 1, F.lit(RUN_CHARS))
    at = node.bitwiseAND(FANOUT - 1) * DIGEST_CHARS
    return F.struct(F.substring(run, F.lit(1), at).alias("left"), F.substring(run, at + DIGEST_CHARS + 1, F.lit(RUN_CHARS)).alias("right"))


def _climb(items: DataFrame, work: str, crown: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Hashes each tree of ``items`` (``tree, key, node, carried``) to its top. Returns
    ``tree, carried, siblings, subroot, root`` for every item.

    ``crown`` takes the tops, one row per tree, and returns the siblings and the root above them."""
    placed = _placed(items, f"{work}/leaves")
    block = F.shiftright("place", 4 * BLOCK_LEVELS).alias("block")
    rows = F.array_sort(F.collect_list(F.struct("place", "node", "carried")))
    blocks = placed.groupBy("tree", "total", block).agg(rows.alias("rows")).select(
        "tree", "total", "block", F.transform("rows", lambda r: r["carried"]).alias("rows"),
        F.array_join(F.transform("rows", lambda r: r["node"]), "").cast("binary").alias("level0"))
    for depth in range(BLOCK_LEVELS):
        level = F.col(f"level{depth}")
        above = F.when(F.col("total") > FANOUT**depth, _parents(level)).otherwise(level)
        blocks = blocks.withColumn(f"level{depth + 1}", above)
    blocks.write.parquet(f"{work}/blocks")
    blocks = items.sparkSession.read.parquet(f"{work}/blocks")

    tops = blocks.select("tree", "block", F.col(f"level{BLOCK_LEVELS}").cast("string").alias("node"))
    if not blocks.where(F.col("total") > BLOCK).isEmpty():
        upper = _climb(tops.select("tree", F.col("block").alias("key"), "node", F.struct("block").alias("carried")), f"{work}/up", crown)
        upper = upper.select("tree", F.col("carried.block").alias("block"), "siblings", "subroot", "root")
    elif crown is not None:
        upper = crown(tops)
    else:
        none = F.array().cast("array<struct<left:binary,right:binary>>")
        upper = tops.select("tree", "block", none.alias("siblings"), F.col("node").alias("subroot"), F.col("node").alias("root"))

    def own(leaf: Column) -> Column:
        levels = [F.when(F.col("total") > FANOUT**d, _siblings(F.col(f"level{d}"), d, leaf)) for d in range(BLOCK_LEVELS)]
        return F.filter(F.array(*levels), lambda s: s.isNotNull())

    upper = upper.select(F.col("tree").alias("of"), F.col("block").alias("piece"), F.col("siblings").alias("higher"), "subroot", "root")
    found = blocks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("piece"))).select(
        "tree", "higher", "subroot", "root",
        F.explode(F.transform("rows", lambda r, i: F.struct(r.alias("carried"), own(i).alias("siblings")))).alias("row"))
    return found.select("tree", "row.carried", F.concat("row.siblings", "higher").alias("siblings"), "subroot", "root")


def prove_rows(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``siblings`` (``left`` and
    ``right``, one entry per level from the leaf up).

    A null group is a group and comes first. Rows with equal keys, null keys included, are
    ordered by leaf. An empty table gives no rows. Columns named like the three new ones are
    replaced. Texts should be digested before; all columns given here travel with the row.
    """
    names = [c for c in rows.columns if c not in ("subroot", "root", "siblings")]
    work = new_work_dir(rows.sparkSession, "manifest")

    def crown(tops: DataFrame) -> DataFrame:
        groups = tops.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", "block", "node").alias("carried"))
        done = _climb(groups, f"{work}/groups")
        return done.select("carried.tree", "carried.block", "siblings", F.col("carried.node").alias("subroot"), "root")

    items = rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct(*names).alias("carried"))
    return _climb(items, work, crown).select("carried.*", "subroot", "root", "siblings")


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda h, s: F.sha2(F.concat(s["left"], h.cast("binary"), s["right"]), 256))


def siblings_digest(siblings: Column) -> Column:
    """One digest of all siblings, lower levels first, each from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"]).cast("string")), "").cast("binary"), 256)
