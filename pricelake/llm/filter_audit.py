"""Shows how the filters of a corpus interact: what each removes in every order.

Filters that are applied one after another hide each other's work. The audit counts the
documents that each set of filters (a coalition) removes together, 32 sets for five filters.
Differences between these counts give every step of every order. A filter's fair share of the
removals, its Shapley value, is the solution of a least-squares fit: one number per filter,
such that the sums over all sets come as close to their removals as they can under the Shapley
kernel's weights, and the sum over all filters is met exactly. The normal equations are solved
in fractions, once for all parts, since the solution is linear in the counts.

A document's failures are the bits of an integer, the first filter being bit 0.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
_BLANK = "[\\x20\\x09-\\x0D]+"


def shapley_weights(n: int) -> list[list[int]]:
    """For each filter, the factor of each coalition's removals (by bit mask) in its Shapley
    value times ``n!``."""
    size = [s.bit_count() for s in range(1 << n)]
    kernel = [Fraction(n - 1, comb(n, k) * k * (n - k)) if 0 < k < n else Fraction(0) for k in size]
    member = [[s >> i & 1 for s in range(1 << n)] for i in range(n)]
    # One row per filter, then the row that fixes the sum; the last column is its multiplier.
    # To the right stand the sides for every coalition's removals.
    rows = [[sum(w * a * b for w, a, b in zip(kernel, member[i], member[j])) for j in range(n)] + [Fraction(1)]
            + [w * a for w, a in zip(kernel, member[i])] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(k == n)) for k in size])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [[int(x * factorial(n)) for x in row[n + 1:]] for row in rows[:n]]


def text_failures(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts of documents by ``part`` and ``failed``: ``documents``, ``good`` and ``toxic``.

    The filters are A: under 100 words; B: under 80 % of the words are distinct; C: over 10 % of
    the characters are capitals A to Z; D: holds one of ``#$%&*|``; E: an earlier document (by
    ``doc_id``) has the same text. A null text is empty, a null part is the empty one. Documents
    without an id are never copies nor have any; a document that several labels name is good, or
    toxic, if one of them says so.

    Copies of a text share the first four results, so they are added up before the search for
    the first of them. A text with very many copies is then a few rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, _BLANK, -1), lambda w: w != "")
    rows = docs.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), text.alias("text"), words.alias("words"))
    failures = (
        F.size("words") < 100,
        100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 10 * F.char_length("text"),
        F.col("text").rlike("[#$%&*|]"))
    failed = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)), F.lit(0))
    rows = rows.select("doc_id", "part", "digest", failed.alias("failed"))
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    group = ["digest", "part", "failed"]
    by_id = rows.join(known, "doc_id", "left").groupBy("doc_id", *group).agg(*counts)

    first = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "documents", "good", "toxic"))
    without_id = F.col("doc_id").isNull()
    names = ("documents", "good", "toxic")
    texts = by_id.groupBy(*group).agg(
        F.min(first).alias("first"), *(F.sum(n).alias(n) for n in names), *(F.sum(F.when(without_id, F.col(n)).otherwise(0)).alias(f"{n}_free") for n in names))
    earliest = texts.groupBy("digest").agg(F.min("first.doc_id").alias("earliest"))
    texts = texts.join(earliest, "digest").withColumn("leads", F.coalesce(F.col("first.doc_id") == F.col("earliest"), F.lit(False)))
    passing = {n: F.col(f"{n}_free") + F.when(F.col("leads"), F.col(f"first.{n}")).otherwise(0) for n in names}
    copy = 1 << len(failures)
    split = texts.select("part", F.explode(F.array(
        F.struct("failed", *(p.alias(n) for n, p in passing.items())),
        F.struct((F.col("failed") + copy).alias("failed"), *((F.col(n) - p).alias(n) for n, p in passing.items())))).alias("c"))
    return split.groupBy("part", "c.failed").agg(*(F.sum(f"c.{n}").cast("bigint").alias(n) for n in names))


_STEP = "array<struct<filter_order:string,step:int,filter:int,own:int,before:int,after:int>>"


def _steps(filters: str) -> list[dict]:
    """Every step of every order, with the coalitions before and after it."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            steps.append({"filter_order": "".join(filters[j] for j in order), "step": step, "filter": i, "own": 1 << i, "before": before, "after": after})
            before = after
    return steps


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order, per part of the corpus.

    ``counts`` holds ``part``, ``failed``, ``documents``, ``good`` and ``toxic``. Returns per
    ``part``, ``filter_order`` and ``step`` (from 1): ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail this filter, but were removed before), ``unique_fails`` (fail only this
    one), ``good_lost``, ``toxic_lost``, and ``shapley``, the filter's removals added up over all
    orders. No counts, no rows.
    """
    n, names = len(filters), ("documents", "good", "toxic")
    entries = F.map_from_entries(F.collect_list(F.struct("failed", F.struct(*names))))
    tables = counts.groupBy("part").agg(F.sum("documents").alias("total"), entries.alias("of"))

    def removed(name: str) -> Column:
        """Documents that fail a filter of the coalition, for every coalition by bit mask."""
        return F.transform(F.sequence(F.lit(0), F.lit((1 << n) - 1)), lambda s: F.aggregate(
            F.map_entries("of"), F.lit(0).cast("bigint"),
            lambda total, e: total + F.when(e["key"].bitwiseAND(s) != 0, e["value"][name]).otherwise(0)))

    def share(weights: list[int]) -> Column:
        terms = F.zip_with("documents", F.lit(weights), lambda v, w: v * w)
        return F.aggregate(terms, F.lit(0).cast("bigint"), lambda a, b: a + b)

    tables = tables.select("part", "total", *(removed(c).alias(c) for c in names))
    tables = tables.withColumn("shares", F.array(*map(share, shapley_weights(n))))
    rows = tables.select("*", F.inline(F.from_json(F.lit(json.dumps(_steps(filters))), _STEP)))
    everyone = (1 << n) - 1
    lost = {c: F.get(c, "after") - F.get(c, "before") for c in names}
    return rows.select(
        "part", "filter_order", "step", (F.col("total") - F.get("documents", "after")).alias("kept"), lost["documents"].alias("removed"),
        (F.get("documents", "own") - lost["documents"]).alias("redundant"),
        (F.get("documents", F.lit(everyone)) - F.get("documents", F.lit(everyone) - F.col("own"))).alias("unique_fails"),
        lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"), F.get("shares", "filter").alias("shapley"))
