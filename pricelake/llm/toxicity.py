"""Toxicity scores by weak supervision.

1. Words and word beginnings that stand out in toxic training documents make a
   lexicon; each entry is a voter that says "toxic" where it occurs and abstains
   elsewhere. Patterns of emphasis (shouted words, runs of marks) vote as well.
2. A generative model estimates, without labels, how often each voter speaks in
   toxic and in clean documents. Voters that tend to speak together within a class
   share their vote, by the correlations that the model leaves over.
3. A linear classifier over lexicon entries learns from the model's posterior
   labels and scores every text.

Learning reads at most ``sample`` labelled rows; scoring reads whole texts only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm import minhash
from pricelake.llm.bytetext import byte_hasher, text_chunks
from pricelake.session import new_work_dir

#: Labelled rows used for learning, at most.
TRAINING_ROWS = 20_000
#: Lexicon entries kept, the clearest first.
LEXICON_SIZE = 1024
#: Share of toxic rows among the training rows in which a voter speaks, at least.
PRECISION = 0.7
#: Bytes of a word's beginning that count as an entry of their own.
BEGINNINGS = (4, 5, 6)
PATTERNS = ("shouted words", "runs of marks")


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted entry hashes with their weights; the last weights are the patterns'."""

    entries: np.ndarray
    weights: np.ndarray
    bias: float


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter = np.zeros(256, bool)
    letter[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True  # bytes of other alphabets too
    return lower, letter


def _entries(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash of every word, then of every word beginning, A-Z as a-z."""
    lower, letter = _tables()
    low = lower[data]
    inside = np.zeros(len(low) + 1, bool)
    inside[:-1] = letter[low]
    start_flag = inside[:-1].copy()
    start_flag[1:] &= ~inside[:-2]
    cut = offsets[1:-1][offsets[1:-1] < len(low)]
    start_flag[cut] = inside[cut]
    start = np.flatnonzero(start_flag)
    stop = ~inside
    stop[cut] = True
    ends = np.flatnonzero(stop)
    end = ends[np.searchsorted(ends, start, "right")] if len(start) else start
    of = np.searchsorted(offsets, start, "right") - 1
    longer = [end - start > k for k in BEGINNINGS]
    whole, *beginnings = byte_hasher().hash_ranges(low, (start, end), *((start[m], start[m] + k) for k, m in zip(BEGINNINGS, longer)))
    yield of, whole
    for k, m, h in zip(BEGINNINGS, longer, beginnings):
        yield of[m], h ^ np.uint64(k)


def _patterns(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text shouts (three capital words of four letters or more) and
    whether it has runs of three exclamation or question marks."""
    upper = (data >= 65) & (data <= 90)
    four = np.zeros(len(data) + 1, np.int64)
    if len(data) > 3:
        whole = upper[3:] & upper[2:-1] & upper[1:-2] & upper[:-3]
        four[1:len(whole)] = whole[1:] & ~upper[:len(whole) - 1]
    mark = (data == 0x21) | (data == 0x3F)
    runs = np.zeros(len(data) + 1, np.int64)
    if len(data) > 2:
        runs[:len(data) - 2] = mark[2:] & mark[1:-1] & mark[:-2]
    total = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(np.stack([four, runs], 1), axis=0)])
    return (total[offsets[1:]] - total[offsets[:-1]]) >= [3, 1]


def _lexicon(sample: DataFrame, work: str) -> np.ndarray:
    """Entries that toxic sample documents hold more often than chance explains."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_chunks(batch.column(0)):
                pairs = [np.stack([of.astype(np.uint64), h]) for of, h in _entries(data, offsets)]
                of, h = np.unique(np.concatenate(pairs, axis=1), axis=1) if data.size else np.zeros((2, 0), np.uint64)
                bad = toxic[row + of.astype(np.int64)] == 1
                entry, where = np.unique(h, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entry.view(np.int64)), pa.array(np.bincount(where, bad, len(entry)).astype(np.int64)),
                     pa.array(np.bincount(where, ~bad, len(entry)).astype(np.int64))], names=["entry", "toxic", "clean"])

    totals = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not totals[0] or not totals[1]:
        return np.zeros(0, np.uint64)
    share = totals[0] / (totals[0] + totals[1])
    counts = (sample.select("text", "toxic").mapInArrow(count, "entry bigint, toxic bigint, clean bigint")
              .groupBy("entry").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")))
    seen = F.col("t") + F.col("c")
    part = F.col("t") / seen
    evidence = 2 * (F.col("t") * F.log(part / share)
                    + F.when(F.col("c") > 0, F.col("c") * F.log((1 - part) / (1 - share))).otherwise(0.0))
    counts.where(F.col("t") > 2).select("entry", evidence.alias("evidence"), (part >= PRECISION).alias("over")
                                         ).write.parquet(f"{work}/entries")
    tested = sample.sparkSession.read.parquet(f"{work}/entries")
    # Of n entries without any meaning, one reaches a log-likelihood ratio of 2 log n by chance.
    least = 2 * np.log(max(1, tested.count())) + 2
    found = (tested.where(F.col("over") & (F.col("evidence") > float(least)))
             .orderBy(F.desc("evidence"), "entry").limit(LEXICON_SIZE).select("entry").collect())
    return np.sort(np.array([r.entry for r in found], np.int64).view(np.uint64))


def _votes(data: np.ndarray, offsets: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, voter) pairs of a chunk; patterns come after the entries."""
    gate = np.zeros(1 << 16, bool)
    gate[(entries & np.uint64(0xFFFF)).astype(np.int64)] = True
    pairs = [np.stack(np.nonzero(_patterns(data, offsets)), 0) + [[0], [len(entries)]]]
    for of, h in _entries(data, offsets) if len(entries) else ():
        maybe = np.flatnonzero(gate[(h & np.uint64(0xFFFF)).astype(np.int64)])
        of, h = of[maybe], h[maybe]
        at = np.minimum(np.searchsorted(entries, h), len(entries) - 1)
        hit = entries[at] == h
        pairs.append(np.stack([of[hit], at[hit]]))
    text, voter = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return text, voter


def label_posteriors(votes: np.ndarray, share: float, rounds: int = 30) -> np.ndarray:
    """The generative model: P(toxic) of each document (row) from its votes (columns),
    by expectation maximisation from the start that any vote may be right."""
    n = len(votes)
    silent = ~votes.any(axis=1)
    belief = np.where(silent, share * 0.1, 0.9)
    votes = votes.astype(np.float32, copy=False)
    weight = np.ones(votes.shape[1])
    for turn in range(rounds):
        classes = np.stack([belief, 1 - belief])
        spoken = (classes.astype(np.float32) @ votes).astype(float)
        speaks_toxic = (spoken[0] + 0.1) / (belief.sum() + 1)
        speaks_clean = (spoken[1] + 0.01) / ((1 - belief).sum() + 1)
        if turn == 5 and votes.shape[1] > 1:
            # What voters share beyond their class: each group of k alike voters counts once, not k times.
            # The products of what is left over, multiplied out so that no second matrix of all votes is made.
            expected = np.stack([speaks_toxic, speaks_clean])
            cross = spoken.T @ expected
            left = (votes.T @ votes).astype(float) - cross - cross.T + expected.T @ (classes @ classes.T) @ expected
            spread = np.sqrt(np.maximum(np.diag(left), 0)) + 1e-6
            alike = left / np.outer(spread, spread)
            weight = 1 / np.maximum(1, np.where(alike > 0.5, alike, 0).sum(axis=1))
        # A voter that abstains says nothing; that all abstain counts as one more vote.
        hush = np.log((belief[silent].sum() + 0.01) / (belief.sum() + 1)) - np.log(
            ((1 - belief[silent]).sum() + 0.1) / ((1 - belief).sum() + 1))
        logit = np.log(share / (1 - share)) + votes @ (weight * np.log(speaks_toxic / speaks_clean)).astype(np.float32) + np.where(silent, hush, 0)
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief if n else np.zeros(0)


def _linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    w = np.zeros(x.shape[1] + 1)
    penalty = np.append(np.full(x.shape[1], ridge), 1e-3)
    for _ in range(12):
        curve, slope = np.diag(penalty + 1e-6), penalty * w
        for row in range(0, len(x), 4096):
            part = np.column_stack([x[row:row + 4096], np.ones(len(x[row:row + 4096]))])
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            curve += (part * (p * (1 - p))[:, None]).T @ part
            slope += part.T @ (p - y[row:row + 4096])
        w = w - np.linalg.solve(curve, slope)
    return w[:-1], float(w[-1])


def learn_toxicity(labelled: DataFrame, sample: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from rows with ``doc_id`` (an integer), ``text`` and ``toxic`` (0 or 1; others are left out).

    Takes at most ``sample`` rows, spread by a hash of the id. Of near copies, which share
    80 % of their runs of five words, the one with the smallest id counts. Without a toxic
    and a clean row every score is 0.
    """
    rows = labelled.where("toxic IN (0, 1) AND text IS NOT NULL")
    every = max(1, -(-rows.count() // sample))
    spark, work = labelled.sparkSession, new_work_dir(labelled.sparkSession, "toxicity")
    (rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
     .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).write.parquet(f"{work}/rows"))
    rows = spark.read.parquet(f"{work}/rows")
    copies = minhash.near_duplicates(spark, rows, words=5, percent=80).where(~F.col("kept")).select("doc_id")
    rows.join(copies, "doc_id", "left_anti").select("text", "toxic").write.parquet(f"{work}/sample")
    distinct = spark.read.parquet(f"{work}/sample")
    entries = _lexicon(distinct, work)
    voters = len(entries) + len(PATTERNS)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1)
            for row, data, offsets in text_chunks(batch.column(0)):
                text, voter = _votes(data, offsets, entries)
                ends = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [toxic.slice(row, len(offsets) - 1),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(voter.astype(np.int32)))], names=["toxic", "voters"])

    seen = distinct.mapInArrow(vote, "toxic int, voters array<int>").toPandas()
    share = float(seen["toxic"].mean()) if len(seen) else 0.0
    if not 0 < share < 1 or not len(entries):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(len(PATTERNS)), -30.0)
    votes = np.zeros((len(seen), voters), np.float32)
    counts = seen["voters"].map(len).to_numpy()
    votes[np.repeat(np.arange(len(seen)), counts), np.array([v for own in seen["voters"] for v in own], np.int64)] = 1
    # A pattern votes only if the training labels clearly bear it out.
    toxic = seen["toxic"].to_numpy() == 1
    for k in range(len(entries), voters):
        t, c = votes[toxic, k].sum(), votes[~toxic, k].sum()
        if t < 5 or t / (t + c) < PRECISION:
            votes[:, k] = 0
    weights, bias = _linear(votes, label_posteriors(votes, share))
    return ToxicityModel(entries, weights, bias)


def _scores(data: np.ndarray, offsets: np.ndarray, model: ToxicityModel) -> np.ndarray:
    text, voter = _votes(data, offsets, model.entries)
    logit = model.bias + np.bincount(text, model.weights[voter], len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text.
    Null and empty texts get the score of a text without any lexicon entry."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(1)):
                scores = _scores(data, offsets, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(scores)), pa.array(scores)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, reject_from: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores below ``reject_from``."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch.column(at)):
                yield batch.slice(row, len(offsets) - 1).filter(pa.array(_scores(data, offsets, model) < reject_from))

    return docs.mapInArrow(keep, docs.schema)
