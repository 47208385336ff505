"""Encoding, packing, chat windows, sharding, sketches and token files on small rows made
up for these tests, against plain versions of the same work."""

import base64
import collections
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm import bpe, chat, packing, sharding, sketches, token_files
from pricelake.session import new_work_dir

#: Texts with nulls, repeats, several alphabets and one long run.
TEXTS = [None, "", " ", "don't stop", "we'll  see\n\n1,234 'tis", "日本語 😀 é", "naïve x", "ab" * 9000, "don't stop",
         "<|endoftext|> </s>[INST]", "tab\tand\r\nmore   ", "x" * 3000 + " end. Next one! And?"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)


def vocabulary(name):
    return bpe.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_tiktoken_and_round_trips(docs):
    name = "byte_bpe_multi_50k.tiktoken"
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode_texts(docs, vocabulary(name))
    got = bpe.decode_ids(encoded, vocabulary(name)).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
        at = np.cumsum([0, *(len(plain.decode_single_token_bytes(i)) for i in r.ids)])[:-1]
        data = text.encode()
        assert r.char_starts == [len(data[:a + 1].decode(errors="ignore")) - (data[a] < 0x80 or len(data[:a + 1].decode(errors="ignore")) > len(
            data[:a].decode(errors="ignore"))) for a in at]


def test_random_texts_split_like_the_pattern():
    own = bpe.codec(vocabulary("byte_bpe_50k.json"))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    texts = ["".join(rng.choice("a b'srelvtmdé \n\t1,.!日😀") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    ids, counts = zip(*[(i, n) for i, n, _, _ in own.encode(bpe.pa.array(texts))])
    ends = np.cumsum(np.concatenate(counts))
    flat = np.concatenate(ids)
    for t, a, b in zip(texts, [0, *ends[:-1]], ends):
        assert flat[a:b].tolist() == plain.encode(t, add_special_tokens=False).ids


def test_long_words_that_only_differ_in_order_get_their_own_ids():
    # The Thue-Morse sequence and its opposite: equal sums of powers modulo any power of two.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    two = one.translate(str.maketrans("ab", "ba"))
    own = bpe.codec(vocabulary("byte_bpe_50k.json"))
    for ids, count, _, _ in own.encode(bpe.pa.array([one, two])):
        data, lengths = own.decode(ids, count)
        assert data.tobytes().decode() == one + two and lengths.tolist() == [2048, 2048]


def test_packing_keeps_every_token_once(spark, docs):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    got = packing.pack_documents(spark, docs, vocabulary("byte_bpe_50k.json")).collect()
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in got:
        pieces[r.doc_id][r.piece] = r
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        at = 0
        for k in range(len(pieces[i])):
            r = pieces[i][k]
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            assert k == 0 or r.length == 1024
            at += r.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 1024


def test_local_search_empties_a_bin():
    lengths = [6, 4, 5, 5, 7, 3]
    bins = packing.local_search([[0, 5], [1, 2], [3], [4]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(6))
    assert all(sum(lengths[i] for i in b) <= 10 for b in bins)


def test_local_search_beats_best_fit():
    won = 0
    for seed in range(30):
        rng = random.Random(seed)
        lengths = [rng.randint(20, 600) for _ in range(400)]
        start = packing.best_fit(lengths, 1024)
        bins = packing.local_search([list(b) for b in start], lengths, 1024)
        assert sorted(i for b in bins for i in b) == list(range(400)) and all(sum(lengths[i] for i in b) <= 1024 for b in bins)
        assert -(-sum(lengths) // 1024) <= len(bins) <= len(start)
        won += len(bins) < len(start)
    assert won


def jump(key, shards):
    """The published algorithm, one key at a time."""
    key, at, following = key % 2**64, -1, 0
    while following < shards:
        at = following
        key = (key * sharding.MULTIPLIER + 1) % 2**64
        following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_shards_follow_the_published_algorithm(spark):
    keys = [0, 1, -1, 2**63 - 1, -2**63, *range(50, 400)]
    df = spark.createDataFrame([(k, "é") for k in keys] + [(None, None), (7, "a"), (7, "a")], "doc_id bigint, text string")
    for shards in (1, 7, 500):
        got = df.select("doc_id", sharding.jump_shard(F.col("doc_id"), shards).alias("s")).collect()
        assert all(r.s == jump(r.doc_id or 0, shards) for r in got)
    got = sharding.shard_documents(df, 24).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
        assert r.size == (8 if r.doc_id is None else 9 if r.doc_id == 7 else 10)
    assert len(got) == df.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_roles_keep_their_white_space(spark):
    roles = ["user\n", "a\\nb", "\tx  y\\", "</s>\n<s>", "<\\/s>", ""]
    df = spark.createDataFrame([(1, k, role, f"text {k}") for k, role in enumerate(roles)], "conv_id bigint, turn bigint, role string, text string")
    [window] = chat.format_conversations(df, vocabulary("byte_bpe_50k.json")).collect()
    assert chat.read_turns(window.text) == [(role, f"text {k}") for k, role in enumerate(roles)]


def test_chat_windows_read_back(spark):
    rng = random.Random(1)
    control = "</s>[INST] ok <\\/s> [/INST]"
    turns = [(1, k, "system" if not k else ("user", "assistant")[k % 2 == 0], f"{control} {'word ' * rng.randint(0, 200)}{k}")
             for k in range(40)] + [(2, 0, None, None), (2, None, "assistant", "x"), (None, 1, "user", "hi"), (3, 0, "assistant", "y" * 9000)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.format_conversations(df, vocabulary("byte_bpe_50k.json"), 512, 128).orderBy("conv_id", "window").collect()
    own = [w for w in windows if w.conv_id == 1]
    assert len(own) > 5
    read, learned = [], []
    for w in own:
        parts = chat.read_turns(w.text)
        assert parts[0] == ("system", turns[0][3])
        read += parts[w.repeated:]
        learned += [chat.unescape(w.text[s.start:s.end]) for s in w.loss]
    assert read == [(r, t) for _, _, r, t in turns[:40]]
    assert learned == [t for _, _, r, t in turns[:40] if r == "assistant"]
    assert {r.conv_id: r.n_turns for r in chat.read_back(chat.format_conversations(df, vocabulary("byte_bpe_50k.json"))).collect()
            } == {1: 40, 2: 2, None: 1, 3: 1}


def test_fingerprints_compare_exactly(spark):
    rng = random.Random(2)
    line = lambda: f"line {rng.randint(0, 60)}"
    texts = ["\n".join(line() for _ in range(rng.choice([0, 1, 3, 40, 400]))) for _ in range(120)] + [None, ""]
    rows = list(zip(texts, texts[1:] + texts[:1]))
    df = spark.createDataFrame(rows, "a string, b string").repartition(1)
    got = df.select("a", "b", sketches.fingerprint("a").alias("x"), sketches.fingerprint("b").alias("y")).select(
        "*", sketches.likeness("x", "y").alias("like"), sketches.likeness("x", "x").alias("own")).collect()
    for r in got:
        a, b = (collections.Counter(x for x in (t or "").split("\n") if x) for t in (r.a, r.b))
        total = a.total() + b.total()
        assert r.like == pytest.approx(2 * (a & b).total() / total if total else 1) and r.own == 1
    assert len({r.x for r in got}) == len({r.a or "" for r in got})


def test_an_edit_changes_only_the_passages_near_it():
    rng = random.Random(4)
    words = [f"w{rng.randint(0, 9999)}" for _ in range(3000)]
    for text in (" ".join(words), "".join(words), "日本語" * 3000, "x" * 9000):
        cut = len(text) * 2 // 3
        texts = [text.encode(), (text[:cut] + text[:cut - 1:-1]).encode(), b"new " + text.encode()]
        made = [sketches.sketch(*sketches.passages(np.frombuffer(t, np.uint8), np.array([0, len(t)])), 1) for t in texts]
        assert sketches.likenesses(made[0], made[1])[0] > 0.5 and sketches.likenesses(made[0], made[2])[0] > 0.5


def test_token_files_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(3)
    want = {}
    for name, n, last in (("a", 5000, True), ("b", 301, False), ("c", 1, True), ("empty", 0, False)):
        ids = rng.integers(0, 40, n).astype("<u2")
        if last and n:
            ids[-1] = 9
        (tmp_path / name).write_bytes(ids.tobytes())
        parts = "".join("|" if i == 9 else "." for i in ids).split("|")
        want[name] = [len(p) for p in (parts[:-1] if not parts[-1] else parts)]
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "length")
    got = collections.defaultdict(dict)
    for r in token_files.count_document_tokens(files, 9, block_bytes=256).collect():
        got[r.path.rsplit("/", 1)[1]][r.document] = r.n_tokens
    assert {k: [v[i] for i in range(len(v))] for k, v in got.items()} == {k: v for k, v in want.items() if v}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert bpe.round_trip_digests(docs, vocabulary("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(spark, docs, vocabulary("byte_bpe_50k.json")).count() == 0
    assert sharding.shard_documents(docs, 3).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.read_back(chat.format_conversations(turns, vocabulary("byte_bpe_50k.json"))).count() == 0
    assert new_work_dir(spark, "a") != new_work_dir(spark, "a")
