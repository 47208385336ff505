"""Plain-Python versions of the jobs, written straight from their definitions
with loops over rows. The tests compare the Spark jobs against them."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
import urllib.parse
from collections import defaultdict
from decimal import Decimal, InvalidOperation

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TS = re.compile(
    r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
REQUIRED = ["company", "date", "close_price"]


def whole(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\x0b\x0c")
    if not NUM.fullmatch(t):
        return None
    try:
        v = int(Decimal(t))
    except (InvalidOperation, OverflowError, ValueError):
        return None
    return v if -(2**63) <= v < 2**63 else None


def ts(text):
    if text is None:
        return None
    m = TS.fullmatch(text.strip(" \t\n\r\x0b\x0c"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "")[:6].ljust(6, "0"))
        )
    except ValueError:
        return None


def lines_of(content):
    if content == "":
        return []
    parts = re.split(r"\r\n|\r|\n", content)
    if content.endswith(("\n", "\r")):
        parts = parts[:-1]
    return parts


def fields_of(line):
    return next(csv.reader([line])) if line != "" else [""]


def parse_file(content):
    """(verdict, data_rows, extra, rows) with rows as dicts of raw text."""
    lines = lines_of(content)
    if not lines:
        return "empty", 0, [], []
    header = fields_of(lines[0])
    data = lines[1:]
    extra = [h for h in header if h not in REQUIRED]
    if any(r not in header for r in REQUIRED):
        return "rejected", len(data), extra, []
    if not data:
        return "empty", 0, extra, []
    rows = []
    for i, line in enumerate(data, start=1):
        f = fields_of(line)

        def get(name):
            idx = header.index(name)
            v = f[idx] if idx < len(f) else None
            return None if v == "" else v

        rows.append({"line_no": i, "company": get("company"), "date": get("date"), "close_price": get("close_price")})
    return "accepted", len(data), extra, rows


def clean_rows(files):
    """clean close rows of every accepted file, with landing order."""
    out = []
    for f in files:
        verdict, _, _, rows = parse_file(f["content"])
        for r in rows:
            p, d = whole(r["close_price"]), ts(r["date"])
            if p is not None and d is not None:
                out.append(
                    {
                        "file_name": f["file_name"],
                        "landed_at": f["landed_at"],
                        "line_no": r["line_no"],
                        "company": r["company"],
                        "close_date": d.date(),
                        "close_price": p,
                        "p_year": d.year,
                    }
                )
    return out


def daily_load(files, stored):
    """Literal file-by-file load: returns (appended rows, reports)."""
    keys = {(s["company"], s["close_date"]) for s in stored}
    appended, reports = [], []
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_name"])):
        verdict, n, _, rows = parse_file(f["content"])
        if verdict == "rejected":
            reports.append({"file_name": f["file_name"], "status": "failed", "source_rows": 0, "bad_rows": 0, "stored_rows": 0, "records_appended": 0})
            continue
        bad, new = 0, []
        for r in rows:
            p, d = whole(r["close_price"]), ts(r["date"])
            if p is None or d is None:
                bad += 1
                continue
            if (r["company"], d.date()) in keys:
                continue
            new.append({"file_name": f["file_name"], "line_no": r["line_no"], "company": r["company"], "close_date": d.date(), "close_price": p, "p_year": d.year})
        for r in new:
            keys.add((r["company"], r["close_date"]))
        appended += new
        status = "success" if len(new) == n and n > 0 else "success with warning"
        reports.append({"file_name": f["file_name"], "status": status, "source_rows": n, "bad_rows": bad, "stored_rows": n - bad - len(new), "records_appended": len(new)})
    return appended, reports


# --- ticks -------------------------------------------------------------------


class Num(str):
    pass


def _reject(name):
    raise ValueError(name)


DEC = json.JSONDecoder(parse_float=Num, parse_int=Num, parse_constant=_reject)
WS = re.compile(r"[ \t\n\r]*")


def objects(text):
    pos = WS.match(text, 0).end()
    if pos == len(text):
        return None
    out = []
    try:
        while pos < len(text):
            o, pos = DEC.raw_decode(text, pos)
            if not isinstance(o, dict):
                return None
            out.append(o)
            pos = WS.match(text, pos).end()
    except ValueError:
        return None
    return out


def fields(o):
    s, p, t = o.get("symbol"), o.get("price"), o.get("produced_at")
    return (s if type(s) is str else None, str(p) if isinstance(p, str) else None, t if type(t) is str else None)


def record_text(data: bytes) -> str:
    t = data.decode("utf-8", errors="replace")
    return re.sub(r"\r?\n\Z", "", t)


def typed_records(records):
    """{(shard, seq): dict(reason, symbol, price, produced_at, text, arrived_at)}"""
    seen = {}
    for r in records:
        k = (r["shard_id"], r["seq_no"])
        if k in seen:
            seen[k]["arrived_at"] = min(seen[k]["arrived_at"], r["arrived_at"])
            continue
        text = record_text(r["data"])
        objs = objects(text)
        one = objs is not None and len(objs) == 1
        sym, raw_p, raw_t = fields(objs[0]) if one else (None, None, None)
        p, t = whole(raw_p), ts(raw_t)
        reason = None if (one and p is not None and t is not None) else ("malformed" if not one else ("bad_price" if p is None else "bad_time"))
        seen[k] = {"reason": reason, "symbol": sym, "price": p, "produced_at": t, "raw_time": raw_t, "text": text, "arrived_at": r["arrived_at"]}
    return seen


def object_scan(records):
    """tick_jsonl_scan rows as tuples."""
    by_obj = defaultdict(dict)
    for r in records:
        if r["object_key"] is None:
            continue
        k = (r["shard_id"], r["seq_no"])
        cur = by_obj[r["object_key"]].get(k)
        if cur is None or r["arrived_at"] < cur[0]:
            by_obj[r["object_key"]][k] = (r["arrived_at"], r["data"])
    out = []
    for key, recs in by_obj.items():
        order = sorted(recs.items(), key=lambda kv: (kv[1][0], kv[0][0], kv[0][1]))
        content = "".join(v[1].decode("utf-8", errors="replace") for _, v in order)
        for i, line in enumerate(content.split("\n"), start=1):
            if line.endswith("\r"):
                line = line[:-1]
            if line.strip(" \t\r\n") == "":
                continue
            objs = objects(line)
            if objs is None:
                out.append((key, i, 1, True, None, None, None))
            else:
                for j, o in enumerate(objs, start=1):
                    out.append((key, i, j, False, *fields(o)))
    return out


def notification_paths(messages):
    first = {}
    for m in sorted(messages, key=lambda m: (m["receive_count"], m["sent_at"])):
        first.setdefault(m["message_id"], m["body"])
    out = []
    for mid, body in first.items():
        try:
            v = json.loads(body)
        except ValueError:
            continue
        if not isinstance(v, dict) or v.get("Event") == "s3:TestEvent":
            continue
        recs = v.get("Records")
        if not isinstance(recs, list):
            continue
        for i, rec in enumerate(recs, start=1):
            bucket = rec["s3"]["bucket"]["name"]
            raw = rec["s3"]["object"]["key"]
            key = urllib.parse.unquote_plus(raw, errors="strict")
            out.append((mid, i, bucket, raw, key, f"s3://{bucket}/{key}"))
    return out
