"""Manifests, repeated lines and the filter audit on small rows made up for these tests,
against plain versions of the same work."""

import collections
import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from pricelake.llm import filter_audit, lines, merkle

SPACE = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The top of a list of digests, and the siblings of each."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 16 * 16:k // 16 * 16 + 16]
            paths[i] += "".join(run[:k % 16] + run[k % 16 + 1:])
        at = [k // 16 for k in at]
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [[1], [0], [16, 17, 1], [4097, 3, 256, 257], [2] * 20])
def test_manifest_equals_plain_tree(spark, sizes):
    names = [None, "", "é", "a", "B", *(f"s{i}" for i in range(30))]
    rows = [(i * 7 % 10007, names[g], sha(f"{g} {i}")) for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").withColumn("tree", F.lit("x")).repartition(5)
    got = merkle.prove_rows(df, "source", "doc_id", "leaf").select(
        "doc_id", "source", "leaf", "tree", "subroot", "root", merkle.siblings_digest(F.col("siblings")).alias("proof"),
        merkle.folded(F.col("leaf"), F.col("siblings")).alias("folded"), merkle.folded(F.lit("0"), F.col("siblings")).alias("wrong")).collect()
    assert len(got) == len(rows)
    trees = collections.defaultdict(list)
    for key, group, leaf in sorted(rows, key=lambda r: (r[0], r[2])):
        trees[group].append(leaf)
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: climb(trees[g]) for g in order}
    if rows:
        root, above = climb([tops[g][0] for g in order])
    for r in got:
        subroot, paths = tops[r.source]
        path = paths[trees[r.source].index(r.leaf)] + above[order.index(r.source)]
        assert (r.subroot, r.root, r.proof, r.folded, r.tree) == (subroot, root, sha(path), root, "x") and r.wrong != root


def test_manifest_of_nulls_and_repeats(spark):
    df = spark.createDataFrame([(None, None, None), (None, None, None), (3, "a", ""), (3, "a", "x")], "doc_id bigint, source string, text string")
    leaves = df.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    got = merkle.prove_rows(leaves, "source", "doc_id", "leaf").select("text", "leaf", "root", merkle.folded(F.col("leaf"), F.col("siblings")).alias("f")).collect()
    assert {r.text: r.leaf for r in got} == {None: sha("--"), "": sha("1:30:"), "x": sha("1:31:x")}
    assert len(got) == 4 and all(r.f == r.root for r in got)


def plain_lines(docs):
    """What is left of each row, and the numbers of its lines before and dropped."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    held = collections.defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40 and i is not None:
                held[key(line)].add((i, text))
    out = []
    for i, text in docs:
        every = (text or "").split("\n")
        kept = [x for x in every if i is None or len(held[key(x)]) < 5 or i == max(held[key(x)])[0]]
        out.append((i, "\n".join(kept), len(every), len(every) - len(kept)))
    return out


def test_repeated_lines(spark):
    rng = random.Random(3)
    common = [f"{'This LINE is on many pages of the site, É' if i % 3 else 'straße ' * 8} {i}" for i in range(12)]
    odd = ["", " ", "short", "x" * 39, "y" * 40, "\t" + "Y" * 40 + " \r", " " + "y" * 40]
    texts = ["\n".join(rng.choice(common + odd) for _ in range(rng.randint(1, 30))) for _ in range(80)] + ["y" * 40 + "\n" + "y" * 40] * 3
    docs = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(500, None), (501, ""), (None, texts[0]), (7, texts[5]), (7, texts[5]), (7, texts[6])]
    docs += [(i, "\n".join(common)) for i in range(600, 640)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("lines", F.lit(1)).withColumn("runs", F.lit("r")).repartition(4)
    clean = lines.drop_lines(df, lines.repeated_lines(df))
    assert clean.columns == ["doc_id", "text", "lines", "runs", "n_lines", "n_dropped"]
    got = collections.Counter(tuple(r) for r in clean.select("doc_id", "text", "n_lines", "n_dropped").collect())
    assert got == collections.Counter(plain_lines(docs))
    assert lines.drop_lines(df.limit(0), lines.repeated_lines(df.limit(0))).count() == 0


def plain_audit(docs, labels):
    """Applies the filters one after another, in every order."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    failing = []
    for i, text, lang in docs:
        text = text or ""
        words = [w for w in "".join(" " if c in SPACE else c for c in text).split(" ") if w]
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": i is not None and first[text] < i}
        failing.append((lang or "", {f for f in fails if fails[f]}, labels.get(i, (0, 0))))
    out = {}
    for part in {f[0] for f in failing}:
        own, shares = [f for f in failing if f[0] == part], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shares[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in d[1] for d in own) - len(gone), sum(d[1] == {f} for d in own),
                                                   sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit(spark):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(150)]

    def text():
        n = rng.choice([0, 20, 99, 100, 120])
        body = " ".join(rng.sample(words, n) if rng.random() < 0.6 else rng.choices(words[:60], k=n))
        return rng.choice(["", "", "A" * (n * 2), "#"]) + body

    texts = [text() for _ in range(60)] + [None, "", "\t\n"]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(300)] + [(None, texts[0], "en"), (None, texts[0], "xx"), (5, texts[1], "de"), (5, texts[1], "de")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)}
    df = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").withColumn("failed", F.lit("x"))
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.text_failures(df, known)).collect()
    assert len(got) == len({r.part for r in got}) * 600
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == plain_audit(docs, labels)
    assert filter_audit.audit_filters(filter_audit.text_failures(df.limit(0), known)).count() == 0


def test_shapley_weights_are_shares_over_all_orders():
    for n in (2, 3, 5):
        for i, row in enumerate(filter_audit.shapley_weights(n)):
            want = [0] * (1 << n)
            for order in itertools.permutations(range(n)):
                before = sum(1 << j for j in order[:order.index(i)])
                want[before | 1 << i] += 1
                want[before] -= 1
            assert row[1:] == want[1:]
