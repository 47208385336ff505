"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with cosine ``c`` lie ``2 - 2c`` apart, squared. After a rotation
that spreads the distance evenly, the coordinates are split into blocks; a linked
pair stays within its share of the squared distance in at least one block. Each
block is joined by range on its own. Vectors are dealt into grid cells over the
block's leading coordinates, with copies where a cell border is near; labels with
more vectors get a grid over more coordinates. Inside a cell, halving along one
coordinate after another leaves out pairs that a border keeps too far apart. A pair is
handled in the first block that admits it, where its exact cosine decides, so no
pair is counted twice and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.partitions import broadcast_small
from pricelake.llm.components import connected_components, whole_groups
from pricelake.session import new_work_dir

BLOCK_DIMS = 16
#: Coordinates of each block that make its grid, at least.
GRID_DIMS = 2
#: Vectors of a cell that one task holds from each of two parts.
PART_VECTORS = 8192
#: Pairs that are compared at once.
LEAF_PAIRS = 1 << 15
#: More than the rounding of rotated coordinates.
_SLACK = 1e-9


@lru_cache(8)
def _rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.Generator(np.random.PCG64(dims)).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _turned(units: np.ndarray) -> np.ndarray:
    """Rotated rows. Unlike a matrix product, this rounds a row alike whatever rows are beside it,
    so that all tasks agree on the block that handles a pair."""
    return np.einsum("ij,jk->ik", units, _rotation(units.shape[1]), optimize=False)


def _shares(dims: int, distance: float) -> tuple[np.ndarray, np.ndarray]:
    """First coordinates of the blocks, and each block's share of the squared distance."""
    first = np.arange(0, dims, BLOCK_DIMS)
    return first, distance * np.diff(first, append=dims) / dims + _SLACK


def _unit_rows(column: pa.Array, dims: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _apart(x: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Squared distances between rows."""
    gap = x[i] - x[j]
    return (gap * gap).sum(axis=1)


def close_pairs(
    x: np.ndarray, most: float, a: np.ndarray, b: np.ndarray | None = None,
    lost_a: np.ndarray | None = None, lost_b: np.ndarray | None = None, axis: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``a`` and one of ``b`` (None: pairs within ``a``) that lie at most
    ``most`` apart, squared; each pair once, in lots of :data:`LEAF_PAIRS` or fewer.

    ``a`` and ``b`` are row numbers of ``x``. Both are halved along one coordinate after another.
    Rows from different sides of a border meet only if they are near it: ``lost_a`` and ``lost_b``
    are the squared distances that rows already lie away from such borders."""
    within, b = b is None, a if b is None else b
    if not len(a) or not len(b):
        return
    if len(a) * len(b) <= LEAF_PAIRS or axis == x.shape[1]:
        step = max(1, LEAF_PAIRS // len(b))
        for k in range(0, len(a), step):
            rows = a[k:k + step]
            square = (x[rows] * x[rows]).sum(axis=1)[:, None] + (x[b] * x[b]).sum(axis=1)
            i, j = np.nonzero(square - 2 * (x[rows] @ x[b].T) <= most + _SLACK)
            i, j = rows[i], b[j]
            if within:
                i, j = i[i < j], j[i < j]
            near = _apart(x, i, j) <= most
            if near.any():
                yield i[near], j[near]
        return
    lost_a = np.zeros(len(a)) if lost_a is None else lost_a
    lost_b = lost_a if within else np.zeros(len(b)) if lost_b is None else lost_b
    at_a, at_b = x[a, axis], x[b, axis]
    border = np.median(at_a if within else np.concatenate([at_a, at_b]))
    up_a, up_b = at_a > border, at_b > border
    for side_a, side_b in ((up_a, up_b), (~up_a, ~up_b)):
        if within:
            yield from close_pairs(x, most, a[side_a], axis=axis + 1)
        else:
            yield from close_pairs(x, most, a[side_a], b[side_b], lost_a[side_a], lost_b[side_b], axis + 1)
    far_a, far_b = lost_a + (at_a - border) ** 2, lost_b + (at_b - border) ** 2
    for side_a, side_b in ((up_a, ~up_b), (~up_a, up_b))[:1 if within else 2]:
        side_a = side_a & (far_a <= most + _SLACK - far_b.min(where=side_b, initial=most))
        side_b = side_b & (far_b <= most + _SLACK - far_a.min(where=side_a, initial=most))
        yield from close_pairs(x, most, a[side_a], b[side_b], far_a[side_a], far_b[side_b], axis + 1)


def _count_links(group: pa.Table, distance: float, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links per vector of one cell (or pair of parts of a cell), and links that join
    the same vectors into components."""
    dims, block = group.column("dims")[0].as_py(), group.column("block")[0].as_py()
    cell, parts = np.array(group.column("cell")[0].as_py()), (group.column("i")[0].as_py(), group.column("j")[0].as_py())
    home = np.stack(group.column("home").to_pylist())
    part = group.column("part").to_numpy()
    units = _unit_rows(group.column("vector").combine_chunks(), dims)
    first, share = _shares(dims, distance)
    turned = np.split(_turned(units), first[1:], axis=1)
    copies = group.column("copies").to_numpy()
    degree, root = np.zeros(len(units), np.int64), np.arange(len(units))
    ends = [np.flatnonzero(part == p) for p in dict.fromkeys(parts)]
    for p, q in close_pairs(turned[block], share[block], *ends):
        ok = (np.maximum(home[p], home[q]) == cell).all(axis=1)
        for b in range(block):  # an earlier block that admits a pair has handled it
            p, q = p[ok], q[ok]
            ok = _apart(turned[b], p, q) > share[b]
        p, q = p[ok], q[ok]
        ok = (units[p] * units[q]).sum(axis=1) >= cosine
        p, q = p[ok], q[ok]
        np.add.at(degree, p, copies[q])
        np.add.at(degree, q, copies[p])
        while len(p):  # hang the larger root below the smaller one until both ends agree
            low, high = np.minimum(root[p], root[q]), np.maximum(root[p], root[q])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            apart = root[p] != root[q]
            p, q = p[apart], q[apart]
    return degree, root


def near_vectors(
    spark: SparkSession, vectors: DataFrame, cosine: float = 0.98,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Links vectors of equal label whose cosine is ``cosine`` or more, in doubles.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (whether it
    is that one). Null labels, and vectors that are null, empty, zero or hold null,
    NaN or infinite components, link with nothing; so do vectors of different length.
    ``key`` is an integer that names one vector. Equal vectors are compared as one.
    """
    work = new_work_dir(spark, "near-vectors")
    values = F.col(vector)
    usable = (F.col(label).isNotNull() & (F.size(values) > 0)
              & F.forall(values, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
              & F.exists(values, lambda v: v != 0))
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).alias("label"), values.alias("vector"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    same = ["label", "hash_a", "hash_b"]
    rows = rows.withColumns({"hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(1), "vector")})
    classes = (rows.where("usable").groupBy(*same)
               .agg(F.min("id").alias("leader"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    classes.write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")

    # Twice the vectors need a grid over one more coordinate for cells of the same size.
    (classes.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > PART_VECTORS)
     .select("label", (F.ceil(F.log2(F.col("n") / PART_VECTORS)) + GRID_DIMS).cast("int").alias("grid"))
     .write.parquet(f"{work}/large"))
    large = broadcast_small(spark.read.parquet(f"{work}/large"))

    distance = 2 - 2 * cosine
    kinds = {f.name: f.dataType.simpleString() for f in classes.schema}
    schema = (f"label {kinds['label']}, id bigint, copies bigint, vector {kinds['vector']}, dims int, block int, "
              "cell array<int>, home array<int>")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = np.stack([batch.column(3).value_lengths().to_numpy(zero_copy_only=False), batch.column(4).to_numpy()])
            for dims, grid in np.unique(kind, axis=1).T.tolist():
                own = batch.filter(pa.array((kind == [[dims], [grid]]).all(axis=0)))
                turned = _turned(_unit_rows(own.column(3), dims))
                first, share = _shares(dims, distance)
                for block, (a, most) in enumerate(zip(first.tolist(), share.tolist())):
                    place = turned[:, a:min(a + grid, a + BLOCK_DIMS, dims)]
                    width = 4 * np.sqrt(most)
                    home = np.floor(place / width).astype(np.int32)
                    gap = ((home + 1) * width - place) ** 2
                    # A copy goes to each following cell that lies within reach.
                    row, cell, lost = np.arange(len(home)), home, np.zeros(len(home))
                    for d in range(home.shape[1]):
                        far = lost + gap[row, d]
                        near = far <= most + _SLACK
                        up = cell[near]
                        up[:, d] += 1
                        row, cell, lost = (np.concatenate(c) for c in ((row, row[near]), (cell, up), (lost, far[near])))
                    for k in range(0, len(row), 8192):
                        some = row[k:k + 8192]
                        ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * home.shape[1])
                        yield pa.RecordBatch.from_arrays(
                            [*own.take(pa.array(some)).columns[:4], pa.array(np.full(len(some), dims, np.int32)),
                             pa.array(np.full(len(some), block, np.int32)),
                             pa.ListArray.from_arrays(ends, pa.array(cell[k:k + 8192].ravel())),
                             pa.ListArray.from_arrays(ends, pa.array(home[some].ravel()))],
                            names=["label", "id", "copies", "vector", "dims", "block", "cell", "home"])

    (classes.where("leader IS NOT NULL").join(large, "label", "left")
     .select("label", F.col("leader").alias("id"), "copies", "vector", F.coalesce("grid", F.lit(GRID_DIMS)).alias("grid"))
     .mapInArrow(deal, schema).withColumn("place", F.xxhash64("label", "dims", "block", "cell"))
     .write.parquet(f"{work}/cells"))
    cells = spark.read.parquet(f"{work}/cells")
    # A cell with too many vectors is cut into parts, and each two parts meet in a task.
    parts = cells.groupBy("place").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    cells = cells.join(parts.where("parts > 1"), "place", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    cells = cells.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("i"), F.greatest("part", other).alias("j")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["place", "i", "j"]):
            if group.num_rows > 1:
                degree, root = _count_links(group, distance, cosine)
                some, ids = np.flatnonzero(degree), group.column("id").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[some]), pa.array(degree[some]), pa.array(ids[root[some]])], names=["id", "links", "root"])

    keys = ["place", "i", "j"]
    (cells.withColumn("pair", F.explode(pairs)).drop("parts", "label").select("*", "pair.i", "pair.j").drop("pair")
     .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id bigint, links bigint, root bigint")
     .write.parquet(f"{work}/links"))
    links = spark.read.parquet(f"{work}/links")
    found = connected_components(spark, links.select("id", "root"))
    grouped = (classes.select(*same, "leader", "copies")
               .join(links.groupBy(F.col("id").alias("leader")).agg(F.sum("links").alias("links")), "leader", "left")
               .join(found.withColumnRenamed("node", "leader"), "leader", "left")
               .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "leader").alias("component")))
    component = F.coalesce(F.when(F.col("usable"), F.col("component")), F.col("id"))
    return (rows.select("id", "usable", *same).join(grouped, same, "left")
            .select(F.col("id").alias(key), F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(F.col("id") == component, component.isNull()).alias("kept")))
