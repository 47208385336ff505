"""A small gradient-boosted tree classifier that learns from any number of rows.

All nodes of a level ask the same question, so a tree is a list of (feature,
threshold) and a table of leaf values, and scoring a batch takes a few array
operations without any library on the workers.

To fit one, every feature is cut at its quantiles, and rows that fall between the
same cuts are counted together. Each level of a tree is then one pass over these
counts, from which every task returns sums per cut and node only."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct rows that a task takes in a pass.
ROWS_PER_PASS = 200_000
CUTS = 16


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    features: np.ndarray  # trees x depth
    thresholds: np.ndarray
    leaves: np.ndarray  # trees x 2**depth

    def probability(self, x: np.ndarray) -> np.ndarray:
        logit = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            logit += leaf[((x[:, feature] > threshold) << np.arange(len(feature))).sum(axis=1)]
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _count_between_cuts(rows: DataFrame, cuts: list[np.ndarray], path: str) -> DataFrame:
    """``bins`` (a byte per feature: the cuts below its value), ``positive`` and how many rows
    have both, stored at ``path``."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
            bins = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in bins], pa.binary()), batch.column(1)], names=["bins", "positive"])

    binned = rows.select("features", "positive").mapInArrow(bin_rows, "bins binary, positive boolean")
    binned.groupBy("bins", "positive").count().write.parquet(f"{path}/counts")
    counts = rows.sparkSession.read.parquet(f"{path}/counts")
    counts.repartition(-(-counts.count() // ROWS_PER_PASS)).write.parquet(f"{path}/dealt")
    return rows.sparkSession.read.parquet(f"{path}/dealt")


def fit_boosted_trees(rows: DataFrame, path: str, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
    """Fits logistic loss by Newton leaf values to all ``rows``: ``features`` (an array of
    doubles, equally long in all rows) and ``positive``. Keeps its counts below ``path``."""
    width = rows.select(F.size("features")).first()[0]
    grid = np.linspace(0, 1, CUTS + 1).tolist()
    mean, *quantiles = rows.agg(
        F.avg(F.col("positive").cast("int")), *(F.percentile(F.col("features")[f], grid) for f in range(width))).first()
    cuts = [np.unique([c for c in q if c < q[-1]]) for q in quantiles]
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    base = float(np.log(mean / (1 - mean)))
    found: list[tuple[list[int], list[int], np.ndarray]] = []
    counts = _count_between_cuts(rows, cuts, path)

    def level_sums(chosen: list[tuple[int, int]]) -> np.ndarray:
        """Slope and curvature of the loss per feature, bin and node of the tree begun with ``chosen``."""
        nodes = 1 << len(chosen)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((2, width, (CUTS + 1) * nodes))
            for batch in batches:
                bins = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(-1, width)
                y, n = (batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in (1, 2))
                logit = np.full(len(y), base)
                for features, at, leaf in found:
                    logit += leaf[((bins[:, features] > at) << np.arange(depth)).sum(axis=1)]
                p = 1 / (1 + np.exp(-logit))
                node = np.zeros(len(y), np.int64)
                for level, (feature, cut) in enumerate(chosen):
                    node += (bins[:, feature] > cut).astype(np.int64) << level
                for f in range(width):
                    place = bins[:, f] * np.int64(nodes) + node
                    for k, value in enumerate((n * (y - p), n * p * (1 - p))):
                        sums[k, f] += np.bincount(place, value, sums.shape[2])
            yield pa.RecordBatch.from_arrays([pa.array([sums.ravel()], pa.list_(pa.float64()))], names=["sums"])

        parts = counts.mapInArrow(add_up, "sums array<double>").collect()
        return np.sum([r.sums for r in parts], axis=0).reshape(2, width, CUTS + 1, nodes)

    for _ in range(trees if any(map(len, cuts)) else 0):
        chosen: list[tuple[int, int]] = []
        for _ in range(depth):
            below = level_sums(chosen).cumsum(axis=2)
            every = below[:, :, -1:]
            above = every - below
            gain = (above[0] ** 2 / (above[1] + 1) + below[0] ** 2 / (below[1] + 1)).sum(axis=2)
            feature, cut = max(((f, c) for f in range(width) for c in range(len(cuts[f]))), key=lambda at: gain[at])
            chosen.append((feature, cut))
        slope, curve = np.concatenate([below[:, feature, cut], above[:, feature, cut]], axis=1)
        found.append(([f for f, _ in chosen], [c for _, c in chosen], rate * slope / (curve + 1)))
    shape = (len(found), depth)
    return BoostedTrees(base, np.array([f[0] for f in found], np.int64).reshape(shape),
                        np.array([[cuts[f][c] for f, c in zip(*t[:2])] for t in found]).reshape(shape),
                        np.array([f[2] for f in found]).reshape(len(found), 1 << depth))
