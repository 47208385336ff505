"""The texts of delivered objects, put together from their sorted records.

Collecting an object's records in an aggregate would hold every row several times over. Here
Spark deals and sorts the records, and this small helper joins their texts as they stream by.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

_SAME_RECORD = ("object_key", "shard_id", "seq_no")


def _changes(column: pa.Array) -> pa.Array:
    """For each row but the first, whether its value differs from the one before (null differs)."""
    return pc.fill_null(pc.not_equal(column[1:], column[:-1]), True)


def _joined(rows: pa.Table) -> pa.RecordBatch:
    """``object_key, landed_at, content`` of whole objects."""
    rows = rows.combine_chunks()
    changed = [_changes(rows[c].combine_chunks()) for c in _SAME_RECORD]
    first = pa.concat_arrays([pa.array([True]), pc.or_(pc.or_(*changed[:2]), changed[2])])
    rows = rows.filter(first).combine_chunks()
    keys = rows["object_key"].combine_chunks()
    starts = pc.add(pc.indices_nonzero(_changes(keys)), pa.scalar(1, pa.uint64())).to_pylist()
    bounds = pa.array([0, *starts, len(keys)], pa.int64())
    # Records of an object are sorted by arrival.
    return pa.RecordBatch.from_arrays(
        [
            keys.take(bounds[:-1]),
            rows["arrived_at"].combine_chunks().take(pc.subtract(bounds[1:], 1)),
            pc.binary_join(pa.LargeListArray.from_arrays(bounds, rows["raw"].combine_chunks()), ""),
        ],
        names=["object_key", "landed_at", "content"],
    )


def join_record_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``object_key, landed_at, content`` per object: the texts of its records end to end, each
    record once, and its latest arrival. The records (``object_key, arrived_at, shard_id, seq_no,
    raw``) come sorted by these columns, so copies are neighbours; key and text are never null."""
    held: list[pa.RecordBatch] = []  # the records of the last object so far
    for batch in batches:
        if batch.num_rows == 0:
            continue
        keys = batch.column("object_key")
        if held and keys[0].as_py() != held[0].column("object_key")[0].as_py():
            yield _joined(pa.Table.from_batches(held))
            held = []
        last = pc.index(keys, keys[-1]).as_py()
        if last > 0:
            yield _joined(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield _joined(pa.Table.from_batches(held))


# Ship this helper to Python workers by value, so they need no installed copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
