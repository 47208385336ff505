"""Document fingerprints: invertible Bloom lookup sketches of a text's passages.

A passage is a line, cut after sentence ends and, where it is long, at places that the
bytes around them decide, so an edit changes only the passages near it. Its digest is added to one cell in each
of three tables; a cell keeps a count and the exclusive or of its digests. Two sketches
subtract cell by cell, which cancels all common passages; cells left with a single
digest give it away, and removing it frees others, until the differing digests are
known. If that stalls, both sketches are listed and rebuilt at twice the size.

A sketch is as large as it takes to list all its own digests, so comparisons are exact
and need no text. Tables have power-of-two sizes: a larger one folds onto a smaller.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.llm.bytetext import byte_hasher, mix64, ragged_index, text_chunks

_U64 = np.uint64
_CHECK = _U64(0xFFFF)
#: Listing takes some twenty rounds. A mix of digests that passes for one could go in and
#: out forever; then the sketch counts as stalled.
_LIST_ROUNDS = 200
#: Bytes on either side that decide on a cut inside a passage, and from its start to the first such cut.
REACH, FIRST_CUT = 32, 64
#: Bytes of a passage at most; only text that repeats itself gets there.
LONGEST = 1024


def _keys(raw: np.ndarray) -> np.ndarray:
    """Digests whose low 16 bits check the others, so that a mix of several shows."""
    high = raw & ~_CHECK
    return high | (mix64(high) & _CHECK)


def _inner_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Cuts inside passages: places whose four bytes before hash lower than at all others in reach."""
    long = ends - starts > FIRST_CUT
    starts, ends = starts[long], ends[long]
    if not len(starts):
        return starts
    size = ends - starts
    first = np.cumsum(size) - size
    low = data[ragged_index(starts, size)].astype(np.uint32)
    word = low.copy()
    for k in (1, 2, 3):
        word[k:] |= low[:-k] << np.uint32(8 * k)
    word = (word ^ (word >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    word = (word ^ (word >> np.uint32(12))) * np.uint32(0x297A2D39)
    word ^= word >> np.uint32(15)
    least, reach = word, 1  # the least of so many places from each on
    while reach < REACH:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    at = np.arange(REACH, len(word) - REACH)
    at = at[(word[at] < least[at - REACH]) & (word[at] < least[at + 1])]
    of = np.searchsorted(first, at, "right") - 1
    inside = at - first[of]
    near = (inside >= FIRST_CUT - 1) & (inside < size[of] - REACH)
    return starts[of[near]] + inside[near] + 1


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and digest of every passage. A repeated passage gets a new digest
    each time, so repeats count. Empty lines are no passages."""
    n = len(data)
    last = np.zeros(n, bool)
    if n:
        last[:] = data == 0x0A
        sentence = np.isin(data[:-1], [0x2E, 0x21, 0x3F]) & (data[1:] == 0x20)
        last[:-1] |= sentence
    ends = np.unique(np.concatenate([np.flatnonzero(last) + 1, offsets[1:]]))
    ends = ends[ends > 0]
    if n:
        ends = np.union1d(ends, _inner_cuts(data, np.concatenate([[0], ends[:-1]]), ends))
        starts = np.concatenate([[0], ends[:-1]])
        more = (ends - starts - 1) // LONGEST
        ends = np.union1d(ends, np.repeat(starts, more) + LONGEST * ragged_index(np.ones(len(more), np.int64), more))
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    keep = (ends > starts) & ~((ends - starts == 1) & (data[starts.clip(max=max(n - 1, 0))] == 0x0A)) if n else np.zeros(len(ends), bool)
    starts, ends = starts[keep], ends[keep]
    text = np.searchsorted(offsets, starts, "right") - 1
    # The line break isn't part of a passage, so a last line is the same with and without one.
    [h] = byte_hasher().hash_ranges(data, (starts, ends - (data[ends - 1] == 0x0A)))
    order = np.lexsort([h, text])
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    at = np.arange(len(h))
    times = at - np.maximum.accumulate(np.where(new, at, 0))
    return text, _keys(mix64(h + times.astype(np.uint64) * _U64(0x9E3779B97F4A7C15)))


class Sketches:
    """Sketches of several texts: flat cells, three tables of ``size`` cells per text."""

    def __init__(self, size: np.ndarray):
        self.size = size.astype(np.int64)
        self.first = np.cumsum(3 * self.size) - 3 * self.size
        total = int(3 * self.size.sum())
        self.count, self.key = np.zeros(total, np.int32), np.zeros(total, np.uint64)

    def add(self, text: np.ndarray, key: np.ndarray, sign: np.ndarray | int) -> None:
        for table in range(3):
            cell = self._cells(text, key, np.uint64(table))
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.key, cell, key)

    def _cells(self, text: np.ndarray, key: np.ndarray, table: np.ndarray | np.uint64) -> np.ndarray:
        """The cell of each digest in the given table of its text."""
        slot = (mix64(key + table) >> _U64(20)) & (self.size[text] - 1).astype(np.uint64)
        return self.first[text] + (table * self.size[text].astype(np.uint64) + slot).astype(np.int64)

    def folded(self, size: np.ndarray) -> Sketches:
        """The same sketches in smaller tables."""
        out = Sketches(size)
        table = np.repeat(np.arange(3 * len(self.size)) % 3, np.repeat(self.size, 3))
        text = np.repeat(np.arange(len(self.size)), 3 * self.size)
        slot = np.arange(len(self.count)) - self.first[text] - table * self.size[text]
        cell = out.first[text] + table * size[text] + (slot & (size[text] - 1))
        np.add.at(out.count, cell, self.count)
        np.bitwise_xor.at(out.key, cell, self.key)
        return out

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Takes out every digest that can be told; gives text and digest of each, and
        whether each sketch came out empty."""
        owner = np.repeat(np.arange(len(self.size)), 3 * self.size)
        texts, keys = [], []
        for _ in range(_LIST_ROUNDS):
            single = np.flatnonzero(np.abs(self.count) == 1)
            single = single[_keys(self.key[single]) == self.key[single]]
            table = (single - self.first[owner[single]]) // self.size[owner[single]]
            single = single[self._cells(owner[single], self.key[single], table.astype(np.uint64)) == single]
            if not len(single):
                break
            pair = np.lexsort([self.key[single], owner[single]])
            single = single[pair]
            new = np.ones(len(single), bool)
            new[1:] = (self.key[single][1:] != self.key[single][:-1]) | (owner[single][1:] != owner[single][:-1])
            single = single[new]
            text, key, sign = owner[single], self.key[single].copy(), self.count[single].copy()
            texts.append(text)
            keys.append(key)
            self.add(text, key, -sign)
        left = np.bincount(owner, (self.count != 0) | (self.key != 0), len(self.size)) if len(owner) else np.zeros(len(self.size))
        empty = (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        return (*((np.concatenate(texts), np.concatenate(keys)) if texts else empty), left == 0)

    def copy(self) -> Sketches:
        out = Sketches(self.size)
        out.count, out.key = self.count.copy(), self.key.copy()
        return out

    def chosen(self, texts: np.ndarray) -> Sketches:
        out = Sketches(self.size[texts])
        cells = ragged_index(self.first[texts], 3 * self.size[texts])
        out.count, out.key = self.count[cells], self.key[cells]
        return out

    def strings(self) -> list[str]:
        cells = np.empty(len(self.count), [("count", "<u2"), ("key", "<u8")])
        cells["count"], cells["key"] = self.count, self.key
        raw = cells.tobytes()
        return [base64.b64encode(raw[10 * a:10 * (a + 3 * n)]).decode() for a, n in zip(self.first.tolist(), self.size.tolist())]

    @classmethod
    def parsed(cls, strings: list[str]) -> Sketches:
        raw = [base64.b64decode(s) for s in strings]
        out = cls(np.array([len(r) // 30 for r in raw], np.int64))
        cells = np.frombuffer(b"".join(raw), [("count", "<u2"), ("key", "<u8")])
        out.count, out.key = cells["count"].astype(np.int32), cells["key"].copy()
        return out


def sketch(text: np.ndarray, key: np.ndarray, n: int) -> Sketches:
    """Sketches of ``n`` texts, each doubled until its own digests can be listed."""
    held = np.bincount(text, minlength=n)
    size = (1 << np.ceil(np.log2(np.maximum(held, 4) / 2)).astype(np.int64))
    while True:
        out = Sketches(size)
        out.add(text, key, 1)
        done = out.copy().listed()[2]
        if done.all():
            return out
        size = np.where(done, size, size * 2)


def likenesses(a: Sketches, b: Sketches) -> np.ndarray:
    """Twice the common passages over all passages of both texts; 1 if both have none."""
    n = len(a.size)
    held = [np.add.reduceat(s.count, s.first) // 3 if n else np.zeros(0) for s in (a, b)]
    size = np.minimum(a.size, b.size)
    apart = a.folded(size)
    other = b.folded(size)
    apart.count -= other.count
    apart.key ^= other.key
    text, _, done = apart.listed()
    differ = np.bincount(text, minlength=n)
    left, size = np.flatnonzero(~done), 2 * np.maximum(a.size, b.size)
    if len(left):
        lists = [s.chosen(left).listed()[:2] for s in (a, b)]
        while len(left):
            apart = Sketches(size[left])
            for sign, (of, key) in zip((1, -1), lists):
                apart.add(of, key, sign)
            text, _, done = apart.listed()
            differ[left[done]] = np.bincount(text, minlength=len(left))[done]
            place = np.cumsum(~done) - 1
            lists = [(place[of[~done[of]]], key[~done[of]]) for of, key in lists]
            left = left[~done]
            size = 2 * size
    total = held[0] + held[1]
    return np.where(total > 0, (total - differ) / np.maximum(total, 1), 1.0)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text as base64. Equal texts have equal fingerprints;
    a null text counts as empty."""
    out: list[str] = []
    for _, data, offsets in text_chunks(texts):
        out += sketch(*passages(data, offsets), len(offsets) - 1).strings()
    return pa.array(out, pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """How much two fingerprints share, from 0 to 1."""
    out = [np.zeros(0)]
    for first in range(0, len(left), 512):
        a, b = (Sketches.parsed(x.slice(first, 512).to_pylist()) for x in (left, right))
        out.append(likenesses(a, b))
    return pa.array(np.concatenate(out))
