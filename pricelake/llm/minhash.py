"""Near-duplicate documents by SuperMinHash signatures, exact on whole word sets.

A document is the set of its distinct word shingles. Its signature has 252 slots;
every shingle visits the slots in an order of its own and leaves a rank there, and
a slot keeps the lowest. Visits go round by round, so a document stops as soon as
all its slots are taken: later ranks can only be higher. Documents that agree in a
whole band of slots are candidates; candidates' full sets are then compared.

Documents with equal sets are one from the start, and candidates are gathered into
clusters before their sets are read again, so each set moves once, however many
bands it shares. Clusters of any size are cut into blocks that tasks compare two by
two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.bytetext import byte_hasher, list_array, mix64, ragged_take, text_chunks
from pricelake.llm.components import connected_components, whole_groups
from pricelake.session import new_work_dir

#: Slots of a band, and bands. Two documents at similarity 0.8 share no band once in
#: 350,000 pairs; at 0.3 they share one in 3 % of pairs.
BAND_SLOTS, BANDS = 6, 42
SLOTS = 256
#: Shingles of a cluster that one task holds from each of two blocks.
BLOCK_SHINGLES = 1_500_000
_U64 = np.uint64
_EMPTY = _U64(2**64 - 1)


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.Generator(np.random.PCG64(11))
    orders = np.argsort(rng.random((4096, SLOTS)), axis=1).astype(np.uint8)  # the order of visits, by shingle hash
    odd = rng.integers(1, 1 << 63, 64, dtype=np.uint64) * _U64(2) + _U64(1)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return np.ascontiguousarray(orders.T), odd, lower, space


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted and end to end, and their number.

    Words end at ASCII white space; A-Z count as a-z. A text with fewer words than a
    shingle has one shingle, all its words; one without words has none."""
    _, odd, lower, space = _tables()
    data = lower[data]
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = space[data]  # gap[i]: byte i-1 ends a word
    inner = gap[:-1].copy()
    starts_at = offsets[:-1][offsets[:-1] < offsets[1:]]
    inner[starts_at] = True
    start = np.flatnonzero(inner & ~gap[1:])
    stop = np.ones(len(data) + 1, bool)
    stop[:-1] = gap[1:]
    stop[starts_at] = True
    ends = np.flatnonzero(stop)
    end = ends[np.searchsorted(ends, start, "right")]
    [h] = byte_hasher().hash_ranges(data, (start, end))
    per_text = np.diff(np.searchsorted(start, offsets))
    first = np.cumsum(per_text) - per_text
    shingle = np.zeros(len(h), np.uint64)
    for k in range(min(words, len(h))):
        shingle[:len(h) - k] += h[k:] * odd[k]
    shingle = mix64(shingle)
    found, count = [], np.zeros(len(per_text), np.int64)
    for i, (a, n) in enumerate(zip(first.tolist(), per_text.tolist())):
        if n >= words:
            found.append(np.unique(shingle[a:a + n - words + 1]))
        elif n:
            found.append(mix64((h[a:a + n] * odd[32:32 + n]).sum(keepdims=True)))
        else:
            continue
        count[i] = len(found[-1])
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), count


def super_minhash(shingles: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The signature, one row of :data:`SLOTS` ranks, of each set."""
    orders = _tables()[0]
    flat = np.full(len(count) * SLOTS, _EMPTY)
    signature = flat.reshape(-1, SLOTS)
    of = np.repeat(np.arange(len(count)), count)
    for turn in range(SLOTS):
        rank = mix64(shingles + _U64(turn * 0x9E3779B97F4A7C15 % 2**64)) >> _U64(8) | _U64(turn << 56)
        slot = orders[turn][(shingles & _U64(4095)).astype(np.int64)]
        np.minimum.at(flat, of * SLOTS + slot, rank)
        if turn % 4 == 3 or turn < 4:
            open_sets = (signature == _EMPTY).any(axis=1)
            left = open_sets[of]
            if not left.any():
                break
            if not left.all():
                shingles, of = shingles[left], of[left]
    return signature


def sign_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_a`` and ``set_b`` (a 128-bit digest of the
    set) and ``bands``, hashes of the signature's bands; no bands for an empty set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd = _tables()[1]
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1), 1 << 20):
                shingles, count = shingle_sets(data, offsets, words)
                before = np.concatenate([[0], np.cumsum(count)])

                def digest(values: np.ndarray) -> np.ndarray:
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(values))])
                    return (total[before[1:]] - total[before[:-1]]).view(np.int64)

                parts = super_minhash(shingles, count)[:, :BANDS * BAND_SLOTS].reshape(-1, BANDS, BAND_SLOTS)
                bands = mix64((parts * odd[:BAND_SLOTS]).sum(axis=2) + np.arange(BANDS, dtype=np.uint64) * odd[10])
                some = count > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(count)), pa.array(count), pa.array(digest(shingles)),
                     pa.array(digest(shingles ^ odd[20])),
                     list_array(bands[some].ravel().view(np.int64), np.where(some, BANDS, 0), pa.int64())],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all sets whose similarity is ``percent`` or more into their
    components: one link for each set reached. Each reached set is compared with all
    that are still unreached."""
    size = np.array([len(s) for s in sets])
    dense = np.unique(np.concatenate(sets), return_inverse=True)[1]
    at = np.cumsum(size) - size
    mark = np.zeros(int(dense.max()) + 1, np.int64)
    left = np.arange(len(sets))
    flat, flat_size = dense, size
    while len(left) > 1:
        frontier = [left[0]]
        left, flat, flat_size = left[1:], flat[flat_size[0]:], flat_size[1:]
        while frontier and len(left):
            x = frontier.pop()
            own = dense[at[x]:at[x] + size[x]]
            mark[own] = 1
            common = np.add.reduceat(mark[flat], np.cumsum(flat_size) - flat_size)
            mark[own] = 0
            hit = 100 * common >= percent * (size[x] + flat_size - common)
            if hit.any():
                for y in left[hit]:
                    yield int(ids[x]), int(ids[y])
                    frontier.append(y)
                left, flat, flat_size = left[~hit], flat[np.repeat(~hit, flat_size)], flat_size[~hit]


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links, itself included) and ``kept`` (whether it is that one).
    Documents without words are linked with nothing. ``doc_id`` is an integer that
    names one document; a row without one joins the group of its equals and is kept
    only when nothing else is. ``docs`` is read twice.
    """
    work = new_work_dir(spark, "near-duplicates")
    sign_documents(docs, words).write.parquet(f"{work}/signed")
    signed = spark.read.parquet(f"{work}/signed")
    full = signed.where("n_shingles > 0")
    classes = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("leader"), F.max("n_shingles").alias("n"))
    leaders = classes.where("leader IS NOT NULL").select(F.col("leader").alias("doc_id"), "set_a", "set_b")
    banded = (full.join(leaders, ["doc_id", "set_a", "set_b"], "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    clusters = connected_components(spark, banded.join(hubs, "band").where("doc_id > hub").select("doc_id", "hub"))

    member = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    sized = member.join(signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), "doc_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    member = member.join(blocks, "cluster").select("doc_id", "cluster", "blocks")

    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("text IS NOT NULL").join(
        member.hint("shuffle_hash"), "doc_id")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column("text")):
                shingles, count = shingle_sets(data, offsets, words)
                ends = np.concatenate([[0], np.cumsum(count) * 8]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(shingles)])
                part = batch.slice(row, len(count))
                yield pa.RecordBatch.from_arrays(
                    [part.column("cluster"), part.column("blocks"), part.column("doc_id"), packed],
                    names=["cluster", "blocks", "doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, ["cluster", "i", "j"]):
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            links = list(linked_sets(group.column("doc_id").to_numpy(), sets, percent))
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    keys = ["cluster", "i", "j"]
    links = (texts.mapInArrow(to_sets, "cluster bigint, blocks int, doc_id bigint, shingles binary")
             .withColumn("pair", F.explode(pairs)).select("cluster", "pair.i", "pair.j", "doc_id", "shingles")
             .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint"))
    found = connected_components(spark, links).withColumnRenamed("node", "leader")
    grouped = (classes.join(found, "leader", "left")
               .select("set_a", "set_b", F.coalesce("component", "leader").alias("component")))
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc_id"))
    return (signed.join(grouped, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept")))
