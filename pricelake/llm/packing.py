"""Best-fit packing of documents into fixed-length training sequences.

Documents are tokenised and cut into pieces of at most the sequence length.
Pieces are dealt at random into groups of bounded size, each group is packed on
its own, and only lengths travel. Inside a group, best fit by falling length gives
a start, and a local search then moves documents between underfull bins (one for
none, one for one, one for two), each step increasing the sum of squared fills,
until bins run empty or nothing improves.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.bpe import Vocabulary, codec
from pricelake.session import new_work_dir

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces packed together by one task. A group wastes less than a sequence or so.
GROUP_PIECES = 16_384


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut into pieces.

    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit, as binary).
    Only documents longer than ``capacity`` are cut; their first piece takes the
    remainder, the others are full. A null or empty text is the end id alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            row = 0
            for ids, per_text, _, _ in own.encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(per_text), end_id).astype("<u4")
                total = per_text + 1
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(len(total)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = total - (pieces - 1) * capacity
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
                flat = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), flat], names=["doc_id", "piece", "start", "length", "ids"])
                row += len(total)

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins (lists of item numbers): longest item first, each into the fullest bin that holds it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[item]
        at = bisect_left(rooms, size)
        if at == len(rooms):
            bins.append([item])
            into, room = len(bins) - 1, capacity - size
        else:
            room = rooms[at]
            into = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            bins[into].append(item)
            room -= size
        if room:
            if room not in by_room:
                by_room[room] = []
                insort(rooms, room)
            by_room[room].append(into)
    return bins


def _exchange(source: list[int], target: list[int], lengths: list[int], room: int, least: int) -> tuple[list[int], list[int]] | None:
    """The exchange that moves most tokens (over ``least``, at most ``room``) from
    source to target: one document for none, for one or for two of the target's."""
    best, found = least, None
    singles = [((), 0)] + [((b,), lengths[b]) for b in target]
    pairs = [((b, c), lengths[b] + lengths[c]) for i, b in enumerate(target) for c in target[i + 1:]]
    for a in source:
        for back, size in singles + pairs:
            if best < lengths[a] - size <= room:
                best, found = lengths[a] - size, ([a], list(back))
    for i, a in enumerate(source):
        for c in source[i + 1:]:
            for back, size in singles[1:]:
                if best < lengths[a] + lengths[c] - size <= room:
                    best, found = lengths[a] + lengths[c] - size, ([a, c], list(back))
    return found


def local_search(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empties bins by exchanges that each raise the sum of squared fills. Every underfull bin
    gives to the fuller ones in turn, the emptiest first. Stops at the least possible number of
    bins, or when no exchange is left."""
    fewest = -(-sum(lengths) // capacity)
    fill = [sum(lengths[i] for i in b) for b in bins]
    n, moved = len(bins), True
    while n > fewest and moved:
        moved = False
        for source in sorted((k for k in range(len(bins)) if 0 < fill[k] < capacity), key=fill.__getitem__):
            targets = sorted((k for k in range(len(bins)) if fill[source] <= fill[k] < capacity and k != source), key=lambda k: -fill[k])
            for target in targets:
                # Moving t tokens raises the squares when the target ends up fuller than the source was.
                while bins[source] and (step := _exchange(
                        bins[source], bins[target], lengths, capacity - fill[target], max(0, fill[source] - fill[target]))):
                    out, back = step
                    tokens = sum(lengths[i] for i in out) - sum(lengths[i] for i in back)
                    bins[source] = [i for i in bins[source] if i not in out] + back
                    bins[target] = [i for i in bins[target] if i not in back] + out
                    fill[source] -= tokens
                    fill[target] += tokens
                    moved = True
                if not bins[source]:
                    n -= 1
                    break
            if n <= fewest:
                break
    return [b for b in bins if b]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and
    ``length`` (1 to ``capacity``). Pieces of a sequence lie end to end from offset 0.

    ``pieces`` is read twice, to count it and to pack it, so pass a stored table.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(local_search(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        return rows.assign(sequence_id=rows["pack_group"].astype(np.int64) * (1 << 32) + sequence, offset=offset)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return (grouped.groupBy("pack_group")
            .applyInPandas(pack, f"{schema}, pack_group bigint, sequence_id bigint, offset bigint").drop("pack_group"))


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Packs all documents and returns where each piece lies: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32`` of its ids, ``sequence_id`` and ``offset``.

    Texts are tokenised once; piece lengths and checksums are kept in the shared
    work folder, from which lost tasks start again."""
    stored = new_work_dir(spark, "pieces")
    (token_pieces(docs, vocabulary)
     .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
     .write.parquet(stored))
    return pack_pieces(spark.read.parquet(stored))
