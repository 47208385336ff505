"""Near duplicates, toxicity and personal data on small rows made up for these tests."""

import random
import re
import zlib

import numpy as np

from pricelake.llm import boosting, embeddings, minhash, pii, toxicity
from pricelake.session import new_work_dir


def components(links, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_near_documents(spark):
    rng = random.Random(5)
    base = [f"w{rng.randint(0, 500)}" for _ in range(150)]
    texts = [None, "", " \t", "one two", "ONE  two", "one two three four five six"]
    for k in range(60):  # copies of one text with more and more words changed
        words = list(base)
        for _ in range(k // 6):
            words[rng.randrange(150)] = f"n{rng.random()}"
        texts.append(" ".join(words))
    texts += ["é " * 300, " ".join(base).upper()]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n int").repartition(4)
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^ \t\n]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(links, sets)
    got = minhash.near_duplicates(spark, df).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    words = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join([*words[:50], f"x{i}"])) for i in range(40)]
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 300)
    got = minhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centre = rng.standard_normal((5, 24))
    vectors = np.concatenate([c + rng.standard_normal((30, 24)) * s for c in centre for s in (0.05, 0.15, 0.25)])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], None), (1002, None, 0), (1003, [0.0] * 24, 0), (1004, [float("nan")] * 24, 0),
             (1005, [None] * 24, 0), (1006, [1.0, 2.0], 0), (1007, [2.0, 4.0], 0), (1008, [], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(3)
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(a, b) for a, (x, k) in usable.items() for b, (y, m) in usable.items()
             if a < b and k == m and len(x) == len(y) and x @ y >= 0.98]
    want, degree = components(links, [r[0] for r in rows]), np.bincount(np.array(links).ravel(), minlength=1009)
    assert len(links) > 100
    for part in (8192, 10):  # whole cells, then cells cut into parts
        monkeypatch.setattr(embeddings, "PART_VECTORS", part)
        got = embeddings.near_vectors(spark, df).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (degree[i], want[i]) for i in want}


def test_close_pairs_leaves_out_far_ones(monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((4000, 16))
    x[:60] = x[0] + rng.standard_normal((60, 16)) * 0.1
    compared, find = [], np.nonzero
    monkeypatch.setattr(np, "nonzero", lambda near: compared.append(near.size) or find(near))
    monkeypatch.setattr(embeddings, "LEAF_PAIRS", 1024)
    square = (x * x).sum(axis=1)
    i, j = find(np.triu(square[:, None] + square - 2 * x @ x.T <= 0.64, 1))
    for parts in ([np.arange(4000)], [np.arange(0, 4000, 2), np.arange(1, 4000, 2)]):
        compared.clear()
        got = [tuple(sorted(pair)) for p, q in embeddings.close_pairs(x, 0.64, *parts) for pair in zip(p.tolist(), q.tolist())]
        want = [(a, b) for a, b in zip(i.tolist(), j.tolist()) if len(parts) == 1 or (a + b) % 2]
        assert sorted(got) == want and len(want) > 100
        assert sum(compared) < 4000 * 4000 / 2 / 5


def test_toxicity_on_held_out_rows(spark):
    """The insults are invented words, made up for this test."""
    rng = random.Random(7)
    rows = []
    for i in range(900):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randint(0, 300)}" for _ in range(rng.randint(5, 80))]
        if i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(["grumbolt", "Zarfle", "snodwick"])
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(df.where("doc_id < 600"))
    odd = spark.createDataFrame([(-1, None), (-2, "")], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(df.select("doc_id", "text").unionByName(odd), model).collect()}
    held = [(got[i] >= 0.3) == bool(t) for i, _, t in rows if i >= 600]
    assert np.mean(held) > 0.98 and got[-1] == got[-2] < 0.3
    assert toxicity.keep_clean(df, model, 0.3).columns == df.columns
    assert toxicity.learn_toxicity(df.where("toxic = 0")).bias < -20


def test_toxicity_learns_from_all_texts_that_share_common_words(spark):
    """The insult is an invented word, made up for this test."""
    rng = random.Random(9)
    common = "the of and to in a is that it was for on are as with his they at be this".split()
    rows = []
    for i in range(400):
        words = common + [f"w{rng.randint(0, 5000)}" for _ in range(20)] + ["grumbolt"] * (i % 5 == 0)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000 + i, rows[1][1] + " grumbolt", 1) for i in range(50)]  # near copies of one text
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    first, again = (toxicity.learn_toxicity(d) for d in (df, df.repartition(7)))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(df, first).collect()}
    assert all((got[i] >= 0.3) == bool(t) for i, _, t in rows[:400])
    assert first.entries.tolist() == again.entries.tolist() and np.allclose(first.weights, again.weights, atol=1e-3)


def test_personal_data(spark):
    """Names, numbers and addresses are made up for this test."""
    rng = random.Random(8)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = []
    for i in range(600):
        fact = rng.choice([f"please call +1 ({number(3)}) 555-{number(4)} today", f"mail to a{number(2)}.b@host{number(1)}.example.com now",
                           f"release {number(1)}.{number(2)}.{number(3)} of 2024 pages", f"order id {number(4)}{number(4)} shipped"])
        rows.append((i, f"some words {fact} and more {i}"))
    rows += [(1000, None), (1001, ""), (1002, "please call (212) 555-0199 today"), (1003, "write to jo (at) site (dot) org now")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = pii.learn_personal_data(df.where("doc_id < 600"))
    got = {r.doc_id: r.spans for r in pii.find_personal_data(df, model).collect()}
    for i, text in rows[:600]:
        assert bool(got[i]) == ("+1" in text or "@" in text), text
    assert got[1000] == got[1001] == [] and [s.kind for s in got[1002]] == ["phone"] and not got[1002][0].standard
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(df, model).collect()}
    assert clean[1002] == "please call [PHONE] today" and clean[1000] is None and clean[1001] == ""


def test_loose_spellings_are_found_in_small_tables(spark):
    """Names, numbers and addresses are made up for this test."""
    rows = [(0, "please call (212) 555-0199 today"), (1, "write to jo (at) site (dot) org now"), (2, "only words"),
            (3, "reach me at +1 (541) 555-3219 or a.b@host.example.com")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    for known in (df, df.where("doc_id = 2")):
        clean = {r.doc_id: r.text for r in pii.redact_personal_data(df, pii.learn_personal_data(known)).collect()}
        assert clean == {0: "please call [PHONE] today", 1: "write to [EMAIL] now", 2: "only words", 3: "reach me at [PHONE] or [EMAIL]"}


def test_numbers_in_a_row_are_found_one_by_one(spark):
    """Numbers are made up for this test."""
    rng = random.Random(10)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = [(i, f"some words, call +1 ({number(3)}) 555-{number(4)} or {i}") for i in range(200)]
    want = {"call (212) 555-0199 (212) 555-0142 now": "call [PHONE] [PHONE] now", "the 12 (212) 555-0199 now": "the 12 [PHONE] now",
            "call +1 (541) 555-3219 (212) 555-0199 now": "call [PHONE] [PHONE] now"}
    asked = spark.createDataFrame([(i, text) for i, text in enumerate(want)], "doc_id bigint, text string")
    model = pii.learn_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r.text for r in pii.redact_personal_data(asked, model).orderBy("doc_id").collect()] == list(want.values())


def test_loose_spellings_are_found_where_they_are_common(spark):
    """Names, numbers and addresses are made up for this test."""
    rng = random.Random(11)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    rows = []
    for i in range(600):
        rows.append((i, rng.choice([f"please call +1 ({number(3)}) 555-{number(4)} today", f"please call ({number(3)}) 555-{number(4)} today",
                                    f"mail to a{number(2)}@host{number(1)}.example.com now", f"mail to a{number(2)} (at) host (dot) org now",
                                    f"since 2024-05-1{number(1)} 12 of them", f"order id {number(8)} shipped"])))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    clean = {r.doc_id: r.text for r in pii.redact_personal_data(df, pii.learn_personal_data(df)).collect()}
    for i, text in rows:
        want = "please call [PHONE] today" if "call" in text else "mail to [EMAIL] now" if "mail" in text else text
        assert clean[i] == want, text


def test_standard_spans():
    text = "x@y.zz 10.0.0.256 10.0.0.25, 4111-1111 1111 1111 a@b +1 234 567 89"
    found, _ = pii.standard_spans(text)
    assert [(pii.KINDS[k], text[a:b]) for k, a, b in found] == [
        ("email", "x@y.zz"), ("ip", "10.0.0.25"), ("card", "4111-1111 1111 1111"), ("phone", "+1 234 567 89")]


def test_personal_data_in_odd_and_long_texts():
    zeros = "0" * 5000 + ".1.2.3"
    found, runs = pii.standard_spans(zeros)
    assert found == [(1, 0, len(zeros))] and not list(pii.proposals(zeros, found, runs))
    numbers = " ".join(str(1234567 + i) for i in range(100_000))
    found, runs = pii.standard_spans(numbers)
    assert sum(1 for _ in pii.proposals(numbers, found, runs)) >= 100_000


def test_personal_data_is_learned_from_every_document(spark, monkeypatch):
    # The addresses are made up for the test.
    df = spark.range(6000).selectExpr("id AS doc_id", "concat('write to user', id, '@example.org today') AS text")
    seen = []

    def fit(rows, path):
        seen.append(rows.where("positive AND features[0] = 1").count())
        return boosting.fit_boosted_trees(rows, path, trees=1)

    monkeypatch.setattr(pii, "fit_boosted_trees", fit)
    pii.learn_personal_data(df)
    learned = sum(zlib.crc32(f"write to user{i}@example.org today".encode()) % 3 != 0 for i in range(6000))
    assert seen[0] >= 2 * learned  # as written, and spelled loosely


def test_boosted_trees_learn_a_rule(spark):
    rows = spark.range(3000).selectExpr("array(double(id % 7), double(id % 11), double(id % 2)) AS features", "id % 7 > 3 AND id % 11 < 5 AS positive")
    trees = boosting.fit_boosted_trees(rows, new_work_dir(spark, "trees"), trees=10)
    x = np.array([r.features for r in rows.collect()])
    assert ((trees.probability(x) > 0.5) == ((x[:, 0] > 3) & (x[:, 1] < 5))).all()
