"""Text encodings of stored rows: wire records, JSON lines and CSV lines.

JSON text is assembled with column expressions so the exact layout (field
order, spacing, ``\\uXXXX`` escapes for non-ASCII, as Python's ``json.dumps``
writes them) is under our control and stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short escapes JSON writers use for these ASCII characters.
_SHORT_ESCAPES = {0x22: '\\"', 0x5C: "\\\\", 0x0A: "\\n", 0x0D: "\\r", 0x09: "\\t", 0x08: "\\b", 0x0C: "\\f"}


def _escape_unit(hex4: Column) -> Column:
    code = F.conv(hex4, 16, 10).cast("int")
    out = F.when(code >= 0x80, F.concat(F.lit("\\u"), F.lower(hex4)))
    for cp, esc in _SHORT_ESCAPES.items():
        out = out.when(code == cp, F.lit(esc))
    out = out.when(code < 0x20, F.concat(F.lit("\\u"), F.lower(hex4)))
    return out.otherwise(F.chr(code))


def json_string(c: Column | str) -> Column:
    """JSON string literal of ``c`` with non-ASCII as ``\\uXXXX`` (UTF-16 units,
    lower-case hex); the text ``null`` when ``c`` is null."""
    col = F.col(c) if isinstance(c, str) else c
    units = F.regexp_extract_all(F.hex(F.encode(col, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    escaped = F.array_join(F.transform(units, _escape_unit), "")
    # Printable ASCII without quote or backslash needs no escaping: skip the
    # per-character path for the common case.
    plain = col.rlike(r'^[ !#-\[\]-~]*\z')
    body = F.when(plain, col).otherwise(escaped)
    return F.when(col.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def tick_json(symbol: str = "symbol", price: str = "price", produced_at: str = "produced_at", spaced: bool = True) -> Column:
    """``{"symbol": S, "price": P, "produced_at": "T"}``; with ``spaced=False``
    no space follows colons and commas."""
    colon, comma = (": ", ", ") if spaced else (":", ",")
    ts = F.date_format(F.col(produced_at), "yyyy-MM-dd HH:mm:ss")
    return F.concat(
        F.lit('{"symbol"' + colon),
        json_string(symbol),
        F.lit(comma + '"price"' + colon),
        F.coalesce(F.col(price).cast("string"), F.lit("null")),
        F.lit(comma + '"produced_at"' + colon),
        F.when(ts.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), ts, F.lit('"'))),
        F.lit("}"),
    )


def wire_records(ticks: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """``key, value``: the symbol as routing key and the spaced JSON tick plus
    one line feed as UTF-8 bytes (``keep`` names columns passed through)."""
    return ticks.select(
        *keep,
        F.col("symbol").alias("key"),
        F.encode(F.concat(tick_json(spaced=True), F.lit("\n")), "UTF-8").alias("value"),
    )


#: Partitions of a keyed stream.
STREAM_PARTITIONS = 64


def stream_partition(key: Column | str = "key", partitions: int = STREAM_PARTITIONS) -> Column:
    """The stream partition of a routing key: the same one in every run, since the key alone
    decides. Null is a key."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def jsonl_lines(ticks: DataFrame) -> DataFrame:
    """``line``: compact JSON tick per row (the JSON-lines export layout)."""
    return ticks.select(tick_json(spaced=False).alias("line"))


def close_csv_columns(closes: DataFrame) -> DataFrame:
    """Stored closes as the staging text columns ``company, date, close_price``."""
    return closes.select(
        F.col("company").alias("company"),
        F.date_format("close_date", "yyyy-MM-dd").alias("date"),
        F.col("close_price").cast("string").alias("close_price"),
    )
