"""Token counts of the documents in flat token files without an index.

A file is a run of fixed-width token ids; a separator id ends each document. Files are
cut into blocks that tasks read and search on their own. A document that crosses a block
border is put together afterwards: a running maximum over the blocks of a file carries
the last separator forward, and a running sum numbers the documents. Only two numbers a
block take part in that, so files of any length are counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.session import new_work_dir

BLOCK_BYTES = 4 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def count_document_tokens(files: DataFrame, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Finds every document of the given files.

    ``files`` has ``path`` and ``length`` (bytes), as Spark's ``binaryFile`` source lists
    them; ids are little-endian and unsigned, ``width`` bytes each. Returns ``path``,
    ``document`` (from 0 in its file), ``start`` (its first token's place in the file) and
    ``n_tokens``, the separator not counted. Tokens after the last separator are a
    document too. Empty files give no rows; a file that ends inside an id is an error.
    """
    block_bytes -= block_bytes % width
    blocks = (files.where("length > 0")
              .select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1,
                                                             F.lit(block_bytes).cast("bigint"))).alias("at"))
              .repartition("path", "at"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, at in zip(*(c.to_pylist() for c in batch.columns)):
                if length % width:
                    raise ValueError(f"{path} ends inside a token id")
                store, inner = open_store(path)
                with store.open_input_file(inner) as f:
                    ids = np.frombuffer(f.read_at(min(block_bytes, length - at), at), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + at // width
                if at + block_bytes >= length and (not len(ends) or ends[-1] != length // width - 1):
                    ends = np.append(ends, length // width)  # the last document has no separator
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([at]), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    names=["path", "at", "ends"])

    work = new_work_dir(files.sparkSession, "separators")
    blocks.mapInArrow(search, "path string, at bigint, ends array<bigint>").write.parquet(f"{work}/blocks")
    found = files.sparkSession.read.parquet(f"{work}/blocks").where(F.size("ends") > 0)
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    borders = (found.select("path", "at", F.element_at("ends", -1).alias("last"), F.size("ends").cast("bigint").alias("n"))
               .select("path", "at", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carried"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number")))
    found = found.join(borders, ["path", "at"])
    starts = F.concat(F.array("carried"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0))))
    # A last document without tokens of its own isn't one.
    return (found
            .select("path", "number", F.posexplode(F.arrays_zip(starts.alias("last"), F.col("ends").alias("end"))).alias("i", "d"))
            .select("path", (F.col("number") + F.col("i")).alias("document"), (F.col("d.last") + 1).alias("start"),
                    (F.col("d.end") - F.col("d.last") - 1).alias("n_tokens")))
