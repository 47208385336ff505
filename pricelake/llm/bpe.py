"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

Byte-level BPE treats every match of a split pattern on its own, so a text's ids
are the ids of its matches end to end. :class:`BpeCodec` finds the matches of a
whole Arrow batch with numpy, encodes each distinct one once with ``tokenizers``
and keeps its ids for the next batches of the same worker. The tokenizer sees
bytes as printable characters (each of the 256 bytes has one); decoding reverses
that table, so ids that split a character join back into its bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from pricelake.llm.bytetext import byte_hasher, list_array, ragged_take, text_chunks

#: Splits off English contractions, words, numbers, other marks and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE, _LETTER, _NUMBER, _OTHER = 0, 1, 2, 3
#: A worker forgets its cache beyond this many distinct matches.
_CACHE_WORDS = 1_000_000


@lru_cache(1)
def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the rest for characters from U+0100 on."""
    kept = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    moved = [b for b in range(256) if b not in kept]
    return {b: chr(b) for b in kept} | {b: chr(256 + i) for i, b in enumerate(moved)}


@lru_cache(1)
def _character_classes() -> np.ndarray:
    """White space, letter, number or other for every code point, as the pattern
    engine of ``tiktoken`` sees them."""
    import tiktoken

    every = "".join(map(chr, (c for c in range(0x110000) if not 0xD800 <= c < 0xE000)))
    classes = np.full(0x110000, _OTHER, np.uint8)
    for pattern, kind in ((r"\s", _SPACE), (r"\p{L}", _LETTER), (r"\p{N}", _NUMBER)):
        single = tiktoken.Encoding("c", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)},
                                   special_tokens={})
        found = bytes(single.encode_ordinary(every)).decode()
        classes[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return classes


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary in a form that is cheap to send to tasks: the ``tokenizers``
    definition, and the character classes as runs (first code points, classes)."""

    spec: str
    class_starts: bytes
    class_kinds: bytes


def split_starts(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which a match of :data:`SPLIT_PATTERN` starts, and the byte
    position of every character, for texts that lie end to end in ``data``."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = classes[points]
    first = np.zeros(len(chars) + 4, bool)  # of a text; padded so that looking ahead needs no bounds
    starts_at = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[np.searchsorted(chars, starts_at)] = True
    first[len(chars):] = True
    m = len(chars)
    run = first[:m].copy()
    run[1:] |= kind[1:] != kind[:-1]
    start = np.concatenate([run, np.ones(4, bool)])
    # A space before a word, number or mark belongs to it; other white space there stands alone.
    after_space = np.flatnonzero(run[1:] & ~first[1:m] & (kind[:-1] == _SPACE) & (kind[1:] != _SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 0x20]] = False
    # Contractions: an apostrophe alone, right before letters.
    marks = np.flatnonzero(points == 0x27)
    marks = marks[start[marks] & run[marks]]
    marks = marks[marks + 1 < m]
    marks = marks[run[marks + 1] & ~first[marks + 1] & (kind[marks + 1] == _LETTER)]
    if len(marks):
        padded = np.concatenate([points, np.zeros(4, np.uint32)])
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        same_text = ~first[marks + 2]
        long = np.zeros(len(marks), bool)
        for pair in ("re", "ve", "ll"):
            long |= (one == ord(pair[0])) & (two == ord(pair[1])) & same_text
        start[marks[short | long] + 1] = False
        start[marks[short] + 2] = True
        start[marks[long] + 3] = True
    return chars[start[:m]], chars


class _Words:
    """Ids of the distinct matches seen so far, in an open-addressing table of numpy arrays."""

    def __init__(self):
        self.size, self.used = 1 << 16, 0
        self.keys = np.zeros(self.size, np.uint64)
        self.at = np.zeros(self.size, np.int64)
        self.count = np.zeros(self.size, np.int32)
        self.ids, self.n_ids = np.zeros(1 << 18, np.int32), 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        mask = np.uint64(self.size - 1)
        slot = (keys & mask).astype(np.int64)
        held = self.keys[slot]
        out = np.where(held == keys, slot, -1)
        left = np.flatnonzero((held != keys) & (held != 0))
        while len(left):
            slot[left] = (slot[left] + 1) & (self.size - 1)
            held = self.keys[slot[left]]
            hit = held == keys[left]
            out[left[hit]] = slot[left[hit]]
            left = left[~hit & (held != 0)]
        return out

    def _place(self, keys: np.ndarray, at: np.ndarray, count: np.ndarray) -> None:
        slot = (keys & np.uint64(self.size - 1)).astype(np.int64)
        left = np.arange(len(keys))
        while len(left):
            free = left[self.keys[slot[left]] == 0]
            self.keys[slot[free]] = keys[free]
            won = free[self.keys[slot[free]] == keys[free]]
            self.at[slot[won]], self.count[slot[won]] = at[won], count[won]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = (slot[left] + 1) & (self.size - 1)

    def add(self, keys: np.ndarray, ids: np.ndarray, count: np.ndarray) -> None:
        """Stores distinct new keys with their ids, given end to end."""
        if (self.used + len(keys)) * 2 > self.size:
            old = np.flatnonzero(self.keys)
            kept = self.keys[old], self.at[old], self.count[old]
            while (self.used + len(keys)) * 2 > self.size:
                self.size *= 2
            self.keys = np.zeros(self.size, np.uint64)
            self.at, self.count = np.zeros(self.size, np.int64), np.zeros(self.size, np.int32)
            self._place(*kept)
        if self.n_ids + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.n_ids], np.zeros(self.n_ids + 2 * len(ids), np.int32)])
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self._place(keys, self.n_ids + np.cumsum(count) - count, count)
        self.n_ids += len(ids)
        self.used += len(keys)


class BpeCodec:
    """Encodes texts to ids and ids to bytes with one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.spec)
        self.tokenizer.encode_special_tokens = True
        starts = np.frombuffer(vocabulary.class_starts, np.int32)
        self.classes = np.repeat(np.frombuffer(vocabulary.class_kinds, np.uint8), np.diff(starts, append=0x110000))
        self.words = _Words()
        back = {c: b for b, c in byte_characters().items()}
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        pieces = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            pieces[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_len = np.array([len(p) for p in pieces], np.int64)
        self.piece_at = np.cumsum(self.piece_len) - self.piece_len

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, end to end, and the number of ids of each."""
        done = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        of = np.array(done.word_ids, np.int64)
        return np.array(done.ids, np.int32), np.bincount(of, minlength=len(words)).astype(np.int32)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yields per chunk of texts: all ids end to end, the number of ids of each
        text, the chunk's bytes and the byte offsets of its texts."""
        for _, data, offsets in text_chunks(column):
            start, _ = split_starts(data, offsets, self.classes)
            end = np.append(start[1:], len(data))
            [keys] = byte_hasher().hash_ranges(data, (start, end))
            slot = self.words.find(keys)
            new = np.flatnonzero(slot < 0)
            if len(new):
                if self.words.used > _CACHE_WORDS:
                    self.words = _Words()
                    new = np.arange(len(keys))
                new = new[np.unique(keys[new], return_index=True)[1]]
                raw = data.tobytes()
                ids, count = self._encode_words([raw[a:b].decode() for a, b in zip(start[new].tolist(), end[new].tolist())])
                self.words.add(keys[new], ids, count)
                slot = self.words.find(keys)
            count = self.words.count[slot].astype(np.int64)
            ids = ragged_take(self.words.ids, self.words.at[slot], count)
            before = np.concatenate([[0], np.cumsum(count)])
            per_text = np.diff(before[np.searchsorted(start, offsets)])
            yield ids, per_text, data, offsets

    def character_starts(self, ids: np.ndarray, per_text: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each id the index, in its text, of the character that its first byte
        belongs to. Ids inside one character share its index."""
        length = self.piece_len[ids]
        at = np.cumsum(length) - length
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        first = np.concatenate([character, [character[-1] + 1 if len(character) else 0]])[offsets[:-1]]
        return (character[at] if len(at) else at) - np.repeat(first, per_text)

    def decode(self, ids: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids end to end, and the number of bytes of each text."""
        length = self.piece_len[ids]
        before = np.concatenate([[0], np.cumsum(length)])
        ends = np.cumsum(per_text)
        return ragged_take(self.piece_bytes, self.piece_at[ids], length), before[ends] - before[ends - per_text]


def spec_from_ranks(ranks: dict[bytes, int]) -> str:
    """A ``tokenizers`` definition that merges as the ranks say: two neighbours merge
    when their bytes together have a rank, the lowest rank first."""
    names = byte_characters()
    name = {token: "".join(names[b] for b in token) for token in ranks}
    merges = []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = token[:cut], token[cut:]
            if left in ranks and right in ranks:
                merges.append((rank, ranks[left], ranks[right], name[left], name[right]))
    merges.sort()
    model = models.BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=[m[3:] for m in merges], ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer.to_str()


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a byte-level vocabulary: a ``.json`` file of ``tokenizers``, or a
    ``.tiktoken`` file of ranks."""
    with open(path, "rb") as f:
        content = f.read()
    if path.endswith(".json"):
        spec = content.decode()
    else:
        spec = spec_from_ranks({base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())})
    classes = _character_classes()
    starts = np.flatnonzero(np.diff(classes, prepend=np.uint8(255))).astype(np.int32)
    return Vocabulary(spec, starts.tobytes(), classes[starts].tobytes())


@lru_cache(2)
def codec(vocabulary: Vocabulary) -> BpeCodec:
    """The codec of this Python worker; its cache serves all later batches and tasks."""
    return BpeCodec(vocabulary)


BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _encoder(vocabulary: Vocabulary, key: str) -> BatchStep:
    """Turns batches of keys and texts into keys, ids and character starts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            row = 0
            for ids, per_text, data, offsets in own.encode(batch.column(1)):
                starts = own.character_starts(ids, per_text, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(per_text)), list_array(ids, per_text, pa.int32()),
                     list_array(starts.astype(np.int32), per_text, pa.int32())],
                    names=[key, "ids", "char_starts"])
                row += len(per_text)

    return encode


def _decoder(vocabulary: Vocabulary, rest: list[str], ids: str, out: str) -> BatchStep:
    """Adds the bytes of column ``ids`` as column ``out`` to batches of columns ``rest``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                lists = part.column(rest.index(ids))
                per_text = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                flat, lengths = own.decode(lists.flatten().to_numpy(zero_copy_only=False), per_text)
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                valid = None if not lists.null_count else lists.is_valid().to_numpy(zero_copy_only=False)
                decoded = pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None if valid is None else pa.py_buffer(np.packbits(valid, bitorder="little").tobytes()),
                    pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*rest, out])

    return decode


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text. Returns ``key``, ``ids array<int>`` and
    ``char_starts array<int>``: for each id the index of the character in which it
    starts, so ids that share a character have equal starts.

    Null and empty texts give empty arrays. Strings that look like special tokens
    are ordinary text. One row per input row; other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        _encoder(vocabulary, key), f"`{key}` {kind}, ids array<int>, char_starts array<int>")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds the bytes that ``ids`` stand for as binary column ``out``, replacing a
    column of that name. Null ids give null. Cast ``out`` to string for whole texts;
    a list that ends inside a character gives the first bytes of that character."""
    rest = [c for c in encoded.columns if c != out]
    schema = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in rest)
    return encoded.select(*rest).mapInArrow(_decoder(vocabulary, rest, ids, out), f"{schema}, `{out}` binary")


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encodes and decodes ``documents`` and returns, per row, digests that another
    encoder's output can be compared with: ``n_tokens``, ``ids_sha256`` over the
    decimal ids joined by commas, ``decoded_sha256`` over the decoded bytes, and
    ``last_token_start``, the character in which the last id starts."""
    encode, decode = _encoder(vocabulary, "doc_id"), _decoder(vocabulary, ["doc_id", "ids", "char_starts"], "ids", "decoded")
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Both steps run in one Python worker, which holds one codec and sends the ids once.
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decode(encode(batches)),
        f"doc_id {kind}, ids array<int>, char_starts array<int>, decoded binary",
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.try_element_at("char_starts", F.lit(-1)).alias("last_token_start"),
    )
