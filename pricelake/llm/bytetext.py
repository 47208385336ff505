"""Vectorised scans over the UTF-8 buffers of Arrow string columns.

An Arrow string column is one byte buffer plus offsets, so numpy can look at
all texts of a batch at once. :func:`text_chunks` cuts a column into chunks of
bounded size, :class:`ByteHasher` gives 64-bit hashes of any byte ranges of a
chunk from running sums, and :func:`ragged_take` gathers many short slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_U64 = np.uint64


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``(first_row, bytes, offsets)`` for runs of whole texts of about
    ``chunk_bytes``; a longer text comes alone. Nulls are empty texts. ``offsets``
    has one entry more than the chunk has texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return
    _, offset_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offset_buf, np.int64, n + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data_buf, np.uint8) if data_buf is not None and data_buf.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit words (the finaliser of splitmix64)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_PRIME = _U64(2**31 - 1)


def _fold(x: np.ndarray) -> np.ndarray:
    """Replaces ``x`` by a smaller number of the same residue modulo 2**31 - 1: below 2**33, or
    below 2**32 when ``x`` was below 2**62."""
    high = x >> _U64(31)
    x &= _PRIME
    x += high
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**31 - 1 for i below ``n``."""
    out = np.ones(n, np.uint64)
    k = 1
    while k < n:
        out[k:2 * k] = out[:min(k, n - k)] * _U64(pow(base, k, int(_PRIME))) % _PRIME
        k *= 2
    return out


class ByteHasher:
    """Hashes of byte ranges that depend on the bytes alone, not on their place.

    A range's bytes are the digits of two numbers with different secret bases, taken modulo a
    prime. Two different ranges of ``n`` bytes share both with a chance of ``(n / 2**31) ** 2``."""

    def __init__(self, seed: int = 7):
        rng = np.random.Generator(np.random.PCG64(seed))
        self._byte = rng.integers(1, int(_PRIME), (2, 256), dtype=np.uint64)
        self._bases = [int(b) for b in rng.integers(1 << 20, int(_PRIME) - 1, 2)]
        self._kept = self._make(CHUNK_BYTES + (1 << 12))

    def _make(self, n: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        inverse = [pow(b, -1, int(_PRIME)) for b in self._bases]
        return [_powers(b, n) for b in self._bases], [_powers(b, n) for b in inverse]

    def _tables(self, n: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Powers and inverse powers. Those for a very long text aren't kept."""
        return self._kept if n <= len(self._kept[0][0]) else self._make(n)

    def hash_ranges(self, data: np.ndarray, *ranges: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """A 64-bit hash, never 0, of each range ``[start, end)`` of ``data``, for each pair of
        arrays ``start, end``."""
        powers, inverse = self._tables(len(data) + 1)
        residues: list[list[np.ndarray]] = [[] for _ in ranges]
        running = np.zeros(len(data) + 1, np.uint64)
        for byte, power, back in zip(self._byte, powers, inverse):
            digits = byte[data]
            digits *= power[:len(data)]
            np.cumsum(_fold(digits), out=running[1:])
            for (start, end), found in zip(ranges, residues):
                found.append(_fold(_fold(running[end] - running[start])) * back[start] % _PRIME)
        out = []
        for (start, end), (one, two) in zip(ranges, residues):
            h = mix64(mix64(one << _U64(31) | two) + (end - start).astype(np.uint64) * _U64(0x9E3779B97F4A7C15))
            out.append(np.where(h == 0, _U64(1), h))
        return out


@lru_cache(1)
def byte_hasher() -> ByteHasher:
    """The hasher that all steps in a Python worker share."""
    return ByteHasher()


def ragged_index(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i], starts[i]+1, ...`` (``counts[i]`` of each), end to end."""
    total = int(counts.sum())
    ends = np.cumsum(counts)
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def ragged_take(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The slices ``flat[starts[i]:starts[i]+counts[i]]``, end to end."""
    return flat[ragged_index(starts, counts)]


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
