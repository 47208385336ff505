"""Exact tokenising of JSON tick text.

Spark's JSON readers keep the first object of ``{..}{..}`` and drop the rest
without error, and both ``from_json`` and ``parse_json`` rewrite number text
(``101.60`` becomes ``101.6``). Tick lines need neither: a line is valid only
when it is made of complete JSON objects, and a price keeps its literal text.
This module holds the one small per-value helper that does that, run through an
Arrow-batched pandas UDF; ordering, line splitting, typing and every join stay
in Spark.
"""

from __future__ import annotations

import json
import re
import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TICK_FIELDS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("produced_at", T.StringType()),
    ]
)
OBJECTS_TYPE = T.ArrayType(TICK_FIELDS)

_WS = re.compile(r"[ \t\n\r]*")


class _Number(str):
    """Literal text of a JSON number, kept apart from JSON strings."""


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def make_decoder() -> json.JSONDecoder:
    """A strict decoder that keeps number text and rejects NaN and Infinity."""
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _fields(obj: dict) -> dict:
    symbol = obj.get("symbol")
    price = obj.get("price")
    produced = obj.get("produced_at")
    return {
        "symbol": symbol if type(symbol) is str else None,
        "price": str(price) if isinstance(price, str) else None,
        "produced_at": produced if type(produced) is str else None,
    }


def split_objects(text: str | None, decoder: json.JSONDecoder | None = None) -> list[dict] | None:
    """Tick fields of each JSON object in ``text``, or None when ``text`` is not
    one or more complete objects separated only by white space."""
    if text is None:
        return None
    decoder = decoder or make_decoder()
    out = []
    pos = _WS.match(text, 0).end()
    end = len(text)
    if pos == end:
        return None
    try:
        while pos < end:
            obj, pos = decoder.raw_decode(text, pos)
            if not isinstance(obj, dict):
                return None
            out.append(_fields(obj))
            pos = _WS.match(text, pos).end()
    except ValueError:
        return None
    return out


# Ship this helper to Python workers by value, so they need no installed copy
# of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(OBJECTS_TYPE)
def _json_objects_udf(texts: pd.Series) -> pd.Series:
    decoder = make_decoder()
    return texts.map(lambda t: split_objects(t, decoder))


# The producer's usual record: one flat object with exactly the keys symbol,
# price and produced_at in that order, scalar values and no escapes in strings.
# Such text is decoded on the JVM; anything else goes to the Python helper.
_WS_RE = r"[ \t\n\r]*"
_STR_RE = r'"[^"\\\x00-\x1f]*"'
_NUM_RE = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_OTHER_RE = r"(?:null|true|false)"


def _member(key: str, last: bool) -> str:
    value = f"(?:({_STR_RE})|({_NUM_RE})|{_OTHER_RE})"
    sep = "" if last else f"{_WS_RE},"
    return f'{_WS_RE}"{key}"{_WS_RE}:{_WS_RE}{value}{sep}'


FLAT_TICK_PATTERN = (
    "^" + _WS_RE + r"\{" + _member("symbol", False) + _member("price", False) + _member("produced_at", True)
    + _WS_RE + r"\}" + _WS_RE + r"\z"
)


def add_json_objects(df: DataFrame, src: str, out: str) -> DataFrame:
    """Adds ``out``: ``array<struct<symbol, price, produced_at>>`` of the JSON
    objects in the text column ``src``, null when the text is malformed.
    ``price`` is a number's literal text or a string's value; any other JSON
    type gives null for that field.

    Text in the producer's usual flat shape is decoded on the JVM: one pass of
    the regex, in a projection of its own, puts a mark and the captured groups
    in place of text that matches and leaves other text as it is. The Python
    helper receives only the rest; rows already decoded reach it as nulls.
    """
    k = uuid.uuid4().hex[:8]
    flat, flag, groups = f"__text_{k}", f"__flat_{k}", f"__groups_{k}"
    mark = "\u0001"
    template = mark + mark.join(f"${i}" for i in range(1, 7))
    df = df.withColumn(flat, F.regexp_replace(F.col(src), FLAT_TICK_PATTERN, template))
    # Text that matches begins with white space or a brace, never with the mark.
    df = df.withColumn(flag, F.coalesce(F.col(flat).startswith(mark) & ~F.col(src).startswith(mark), F.lit(False)))
    df = df.withColumn(groups, F.when(F.col(flag), F.split(F.substring(flat, 2, 2**31 - 1), mark, -1)))
    g = F.col(groups)

    def unquoted(i: int) -> Column:
        v = F.get(g, i)
        return F.when(v != "", F.substring(v, F.lit(2), F.length(v) - 2))

    price = F.when(F.get(g, 2) != "", unquoted(2)).when(F.get(g, 3) != "", F.get(g, 3))
    decoded = F.array(F.struct(unquoted(0).alias("symbol"), price.alias("price"), unquoted(4).alias("produced_at")))
    slow = _json_objects_udf(F.when(~F.col(flag), F.col(src)))
    return df.withColumn(out, F.when(F.col(flag), decoded).otherwise(slow)).drop(flat, flag, groups)
