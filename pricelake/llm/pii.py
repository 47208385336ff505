"""Personal data in texts: fixed formats plus candidates that boosted trees accept.

E-mail addresses, IP addresses, payment cards and phone numbers in their standard
formats are always found. Beyond them, generators propose anything that could be
one in a looser spelling (``name (at) host (dot) org``, a phone number without its
plus sign), and boosted trees judge each proposal by its format and the text around
it. They learn from the standard finds, the same finds rewritten loosely, and proposals
that can't be personal data by their form; these are never accepted. Doubtful ones
teach nothing, as they may well be real. Each kind's threshold is the lowest that keeps the
wanted precision on held-out proposals, or an even chance where too few are held out.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.llm.boosting import BoostedTrees, fit_boosted_trees
from pricelake.session import new_work_dir

KINDS = ("email", "ip", "card", "phone")
PRECISION = 0.98
#: Held-out scores are counted in steps of this fineness.
SCORE_STEPS = 10_000
#: Held-out positives that it takes to set a kind's threshold by precision; with fewer it is EVEN_CHANCE.
LEAST_HELD_OUT = 20
EVEN_CHANCE = 0.5
#: Invented data that are always learned from, so that a kind which the documents lack is known too.
_KNOWN = (
    "please call +1 (212) 555-0142 today", "phone: +44 (20) 555-0958, or write", "mail to jo.doe@mail.example.org now",
    "contact ann@example.com.", "paid by card 4111 1111 1111 1111 today", "the card 5500005555555559 is", "from host 192.0.2.17 at noon",
    "the card 4111111111111112 is", "token = \"bc0a5302762f3769\" here", "since 2024-05-17 12 of them", "version 10.22.3.4567 of it")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Runs that hold every ip and card match whole; possessive, so long runs stay linear.
_DIGITS = re.compile(r"[0-9](?:[ ().-]{0,3}+[0-9])*+")
_GROUP = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}")
_EXTENSION = re.compile(r"x ?[0-9]|ext", re.I)
_DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([.-])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
                   r"|(?:0?[1-9]|[12][0-9]|3[01])([.-])(?:0?[1-9]|1[0-2])\2(?:19|20)[0-9]{2})(?![0-9])")
#: Numbers with dots and a single digit behind one of them.
_VERSION = re.compile(r"[0-9]+(?:\.[0-9]+)*\.[0-9](?:\.[0-9]+)*")
#: Ranges of pages or years.
_RANGE = re.compile(r"(?<![0-9])(?:[0-9]{1,2} - [0-9]{1,2}|(?:1[89]|20)[0-9]{2} ?- ?(?:1[89]|20)[0-9]{2})(?![0-9])")
_NAMED = re.compile(r"\b(?:id|order|invoice|version|release|build|page|section|isbn|serial|item)[ :#=]{1,3}$", re.I)
_CUES = tuple(re.compile(c, re.I) for c in (
    r"mail|contact|write", r"tel|phone|call|fax|mobil", r"card|visa|pay", r"\bip\b|host|server|address",
    r"version|licen[sc]e|\bno\b|number|\bid\b|page|section"))

Span = tuple[int, int, int]  # kind, start, end


def _byte_part(part: str) -> bool:
    """Whether a part of an IP address is at most 255, however many zeros lead it."""
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def standard_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans in the standard formats, and the digit runs that were looked at."""
    found: list[Span] = []
    runs: list[Span] = []
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((0, start, last))
        at = text.find("@", max(at + 1, last))
    for run in _DIGITS.finditer(text):
        a, b = run.span()
        if b - a < 7:
            continue
        runs.append((3, a, b))
        for m in _IP.finditer(text, a, b):
            if all(map(_byte_part, m[0].split("."))):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text, a, b):
            if m.end() - m.start() < 40 and 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0])), runs


def _clash(span: Span, taken: list[tuple[int, int]]) -> bool:
    """Whether a span overlaps with one of ``taken``, which are sorted and apart."""
    at = bisect_left(taken, (span[2],))
    return at > 0 and taken[at - 1][1] > span[1]


def _number_rows(text: str, runs: list[Span]) -> Iterator[Span]:
    """Every row of whole digit groups, under each kind that its length allows."""
    for _, first, last in runs:
        groups = [m.span() for m in _GROUP.finditer(text, first, last)]
        for i, (a, _) in enumerate(groups):
            if i and text[groups[i - 1][0] - 1:groups[i - 1][0]] == "+" and groups[i - 1][1] - groups[i - 1][0] < 4:
                continue  # the rest of a number after its country code
            start, n = a, 0
            while start and text[start - 1] in "(+" and a - start < 2:
                start -= 1
            for k in range(i, len(groups)):
                c, b = groups[k]
                n += b - c
                if n > 19:
                    break
                if n >= 7 and _IP.fullmatch(text, a, b):
                    yield 1, a, b
                if 7 <= n <= 15:
                    yield 3, start, b
                if n >= 12:
                    yield 2, a, b


def proposals(text: str, found: list[Span], runs: list[Span]) -> Iterator[Span]:
    """Spans outside the standard finds that could be personal data. They may overlap."""
    taken: list[tuple[int, int]] = []
    for _, a, b in found:
        if taken and a < taken[-1][1]:
            taken[-1] = (taken[-1][0], max(b, taken[-1][1]))
        else:
            taken.append((a, b))
    spelled = ((0, *m.span()) for m in _SPELLED.finditer(text)) if "at)" in text or "at]" in text else ()
    return (s for s in chain(_number_rows(text, runs), spelled) if not _clash(s, taken))


def impossible(kind: int, before: str, body: str, after: str) -> bool:
    """Whether a proposal can't be personal data: a failed check, a part of a longer word or
    number, a date, a range, a version, or a number that the text names as something else."""
    if kind == 0:
        return not re.search(r"[A-Za-z]{2,}$", body)
    if before[-1:].isalnum() or (after[:1].isalnum() and not _EXTENSION.match(after)):
        return True
    if kind == 1:
        return not all(map(_byte_part, body.split(".")))
    if kind == 2:
        return not passes_luhn(_digits(body))
    return bool(_DATE.search(body) or _RANGE.search(body) or _VERSION.fullmatch(body) or _NAMED.search(before))


def features(kind: int, before: str, body: str, after: str) -> list[float]:
    """Format of a candidate and the 32 characters on either side of it."""
    digits = _digits(body)
    groups = [len(g) for g in re.findall(r"[0-9]+", body)] or [0]
    edge = [float(c.isalnum()) + 2 * (not c.isspace() and not c.isalnum()) for c in (before[-1:] or " ", after[:1] or " ")]
    return [
        *(float(kind == k) for k in range(4)), len(body), len(digits), len(groups), max(groups), min(groups),
        body.count(" "), body.count("-"), body.count("."), body.count("("), body.count("+"),
        float(len(digits) >= 12 and passes_luhn(digits)), *edge,
        *(float(bool(cue.search(before))) for cue in _CUES),
        sum(c.isdigit() for c in before), sum(c.isdigit() for c in after)]


def loosely(kind: int, body: str) -> str:
    """The same datum as people also write it."""
    if kind == 0:
        return body.replace("@", " (at) ").replace(".", " (dot) ")
    return re.sub(r"^\+[0-9]{1,3} ?(?=.*[0-9]{3})", "", body) if kind == 3 else body


@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees
    thresholds: tuple[float, ...]


def _around(text: str, a: int, b: int) -> tuple[str, str, str]:
    return text[max(0, a - 32):a], text[a:b], text[b:b + 32]


def _examples(text: str, held_out: bool) -> list[tuple[bool, bool, list[float]]]:
    """Whether an example is held out, whether it is personal data, and its features."""
    rows = []
    found, runs = standard_spans(text)
    for kind, a, b in found:
        before, body, after = _around(text, a, b)
        for spelling in sorted({body, loosely(kind, body)}):
            rows.append((held_out, True, features(kind, before, spelling, after)))
        for spelling in sorted({body, loosely(kind, body)}) if kind > 1 else ():
            # In a list of numbers only the whole ones are right, not what overlaps with them.
            other = str(10**9 + zlib.crc32(body.encode()))[-2 - len(before) % 3:]
            first = len(before) + len(other) + 1
            second = first + len(spelling) + 1
            line = f"{before}{other} {spelling} {spelling}{after}"
            right = {(kind, at, at + len(spelling)) for at in (first, second)}
            rows += [(held_out, s in right, features(s[0], *_around(line, *s[1:]))) for s in proposals(line, [], standard_spans(line)[1])
                     if s[1] < second + len(spelling) and s[2] > first]
    rows += [(held_out, False, features(kind, *around)) for kind, a, b in proposals(text, found, runs)
             if impossible(kind, *(around := _around(text, a, b)))]
    return rows


def learn_personal_data(docs: DataFrame) -> PersonalDataModel:
    """Learns from all documents, equal texts once; a third of them, chosen by a hash of the
    text, set the thresholds."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "personal-data")
    schema = "held_out boolean, positive boolean, features array<double>"

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                if rows := _examples(text, zlib.crc32(text.encode()) % 3 == 0):
                    a, b, c = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a), pa.array(b), pa.array(c, pa.list_(pa.float64()))], names=["held_out", "positive", "features"])

    telling = docs.where(F.col("text").rlike(r"@|[0-9][ ().0-9-]{5}")).select("text").distinct()
    known = [(a, b, [float(v) for v in c]) for text in _KNOWN for a, b, c in _examples(text, False)] * 10
    telling.mapInArrow(examples, schema).unionByName(spark.createDataFrame(known, schema)).write.parquet(f"{work}/examples")
    rows = spark.read.parquet(f"{work}/examples")
    trees = fit_boosted_trees(rows.where("NOT held_out"), f"{work}/fit")
    return PersonalDataModel(trees, _thresholds(rows.where("held_out"), trees))


def _thresholds(held: DataFrame, trees: BoostedTrees) -> tuple[float, ...]:
    """Each kind's threshold, from the number of held-out examples at every score."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(0).to_pylist())
                steps = np.floor(trees.probability(x) * SCORE_STEPS).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[:, :len(KINDS)].argmax(axis=1).astype(np.int32)), pa.array(steps), batch.column(1)], names=["kind", "step", "positive"])

    judged = held.select("features", "positive").mapInArrow(judge, "kind int, step int, positive boolean")
    counts = judged.groupBy("kind", "step").agg(F.count("*").alias("n"), F.count_if("positive").alias("right")).toPandas()
    thresholds = []
    for kind in range(len(KINDS)):
        own = counts[counts["kind"] == kind].sort_values("step", ascending=False)
        good = np.flatnonzero(own["right"].cumsum() >= PRECISION * own["n"].cumsum())
        if own["right"].sum() >= LEAST_HELD_OUT and len(good):  # halfway to the next lower score, and never below an even chance
            ranked = np.append(own["step"] / SCORE_STEPS, 0.0)
            thresholds.append(max(EVEN_CHANCE, float(ranked[good[-1]:good[-1] + 2].mean())))
        else:
            thresholds.append(EVEN_CHANCE)
    return tuple(thresholds)


def personal_spans(text: str, model: PersonalDataModel) -> tuple[list[Span], list[Span]]:
    """Standard spans, and accepted proposals; these overlap with nothing."""
    found, runs = standard_spans(text)
    accepted: list[tuple[float, Span]] = []
    maybe = (s for s in proposals(text, found, runs) if not impossible(s[0], *_around(text, *s[1:])))
    while part := list(islice(maybe, 4096)):
        score = model.trees.probability(np.array([features(k, *_around(text, a, b)) for k, a, b in part]))
        accepted += [(-x, s) for x, s in zip(score.tolist(), part) if x >= model.thresholds[s[0]]]
    more: list[Span] = []
    taken: list[tuple[int, int]] = []
    for _, s in sorted(accepted, key=itemgetter(0)):
        if not _clash(s, taken):
            more.append(s)
            insort(taken, s[1:])
    return found, more


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (code points, end exclusive) and
    whether the format is standard, by start, then kind. Null texts count as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("standard", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for text in batch.column(1):
                found, more = personal_spans(text.as_py() or "", model)
                every = sorted([(a, k, b, True) for k, a, b in found] + [(a, k, b, False) for k, a, b in more])
                spans.append([{"kind": KINDS[k], "start": a, "end": b, "standard": s} for a, k, b, s in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(item))], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,standard:boolean>>")


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``[EMAIL]``.
    Spans that overlap become one, named for the first. Null texts stay null."""
    names, at = docs.columns, docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        found, more = personal_spans(text, model)
        out, last = [], 0
        for kind, a, b in sorted(found + more, key=lambda s: (s[1], s[0])):
            if a >= last:
                out += [text[last:a], f"[{KINDS[kind].upper()}]"]
            last = max(last, b)
        return "".join([*out, text[last:]]) if out else text

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], texts, *batch.columns[at + 1:]], names=names)

    return docs.mapInArrow(redact, docs.schema)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """Per document the number of standard spans of each kind, a digest of them, and
    all spans as text."""
    standard = F.filter("spans", lambda s: s["standard"])
    kinds = F.transform(standard, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(standard).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
