"""Lenient number and timestamp parsing, written as JVM-side column expressions.

ANSI casts throw on bad text, and plain ``try_cast`` is both too lenient
(``12d`` is a double, ``202401`` a year) and too strict (``143.9`` is not a
bigint). These helpers state the accepted text exactly with a regular
expression and then build the value from the matched parts, so every row is
judged on its own and nothing leaves the JVM.

The value is built in a few small projections, each naming the columns of the
one before, so no sub-expression is copied into another and every generated
method stays small: the JVM never compiles one of more than 8000 bytes of
bytecode, but interprets it, many times slower. A final ``fence`` keeps later filters on the result from
being pushed below the parse (which would inline and re-run it).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted number text after trimming: optional sign, digits with an optional
# fraction (or a bare fraction), optional decimal exponent. ASCII digits only.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMBER_GROUPS = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"

# Accepted timestamp text after trimming: Y-M-D with a four-digit year, then an
# optional ' ' or 'T' and hh:mm[:ss[.fraction]], then an optional Z or +hh:mm.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

# The usual texts, which need no parts: a short row of digits, and a date or a date with a full
# time in fixed places. Everything else takes the general way.
PLAIN_NUMBER_PATTERN = r"^[0-9]{1,18}\z"
PLAIN_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

_TRIM = r"^\s+|\s+\z"
_BIG_EXPONENT = 10**12
_SEP = "\u0001"


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line ends), not only blanks."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _TRIM, "")


def _groups(t: Column, pattern: str, n: int) -> Column:
    """All capture groups of an anchored ``pattern`` as one array (one regex
    pass); unmatched optional groups are empty strings."""
    template = _SEP.join(f"${i}" for i in range(1, n + 1))
    return F.split(F.regexp_replace(t, pattern, template), _SEP, -1)


def fence(df: DataFrame) -> DataFrame:
    """Re-emit every row through a generator. Filters written after this point
    are not pushed into the projections before it, so values computed there
    are computed once."""
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*cols))))


def _run_stages(df: DataFrame, stages: list[dict[str, Column]], out: str) -> DataFrame:
    names: list[str] = []
    for stage in stages:
        for name, expr in stage.items():
            df = df.withColumn(name, expr)
            names.append(name)
    return df.withColumnRenamed(names[-1], out).drop(*names[:-1])


def add_whole_number(df: DataFrame, src: str, out: str) -> DataFrame:
    """Adds ``out``: the exact decimal value of the text in ``src``, truncated
    toward zero, as bigint.

    Null when the text is null, does not match :data:`NUMBER_PATTERN` after
    trimming, or the truncated value does not fit in a signed 64-bit integer.
    The value is built from the digit string and the exponent rather than
    through ``double``, so ``9007199254740993`` stays exact and ``1e30`` is out
    of range, not rounded.
    """
    k = uuid.uuid4().hex[:8]

    def c(name: str) -> Column:
        return F.col(f"__{name}_{k}")

    def n(name: str) -> str:
        return f"__{name}_{k}"

    parts = c("parts")
    stages = [
        {n("plain"): F.coalesce(F.col(src).rlike(PLAIN_NUMBER_PATTERN), F.lit(False))},
        # Null for plain text, so that the next stages cost it nothing.
        {n("t"): strip_spaces(F.when(~c("plain"), F.col(src)))},
        {n("ok"): F.coalesce(c("t").rlike(NUMBER_PATTERN), F.lit(False)), n("parts"): _groups(c("t"), _NUMBER_GROUPS, 4)},
        {
            n("neg"): F.get(parts, 0) == "-",
            n("ip"): F.get(parts, 1),
            n("digits"): F.concat(F.get(parts, 1), F.get(parts, 2)),
            # An exponent too long for a bigint counts as a big one of its sign.
            n("power"): F.when(F.get(parts, 3) == "", F.lit(0).cast("bigint")).otherwise(
                F.coalesce(F.get(parts, 3).try_cast("bigint"), F.when(F.get(parts, 3).startswith("-"), F.lit(-_BIG_EXPONENT)).otherwise(F.lit(_BIG_EXPONENT)))
            ),
        },
        {
            n("exp"): F.greatest(F.lit(-_BIG_EXPONENT), F.least(F.lit(_BIG_EXPONENT), c("power"))),
            n("sig"): F.regexp_replace(c("digits"), r"^0+", ""),
        },
        # digits left of the decimal point once leading zeros are gone
        {n("len"): F.length(c("ip")).cast("bigint") + c("exp") - (F.length(c("digits")) - F.length(c("sig")))},
        {n("keep"): F.least(F.greatest(c("len"), F.lit(0)), F.lit(20)).cast("int")},
        {
            n("value"): F.concat(
                F.when(c("neg"), F.lit("-")).otherwise(F.lit("")),
                c("sig").substr(F.lit(1), c("keep")),
                F.repeat(F.lit("0"), F.greatest(c("keep") - F.length(c("sig")), F.lit(0))),
            ).try_cast("bigint")
        },
        {
            n("result"): F.when(c("plain"), F.col(src).try_cast("bigint"))
            .when(~c("ok"), F.lit(None).cast("bigint"))
            .when((c("sig") == "") | (c("len") <= 0), F.lit(0).cast("bigint"))
            .when(c("len") > 19, F.lit(None).cast("bigint"))
            .otherwise(c("value"))
        },
    ]
    return _run_stages(df, stages, out)


def add_timestamp(
    df: DataFrame, src: str, out: str, as_date: bool = False, extra_formats: tuple[str, ...] = ()
) -> DataFrame:
    """Adds ``out``: the zone-less timestamp (or its date) of the text in
    ``src``, or null.

    Accepts :data:`TIMESTAMP_PATTERN` after trimming. The date must exist in
    the calendar and the time must be a real clock time. A trailing ``Z`` or
    offset is dropped and the wall clock kept; a date alone gives midnight. A
    fraction is kept to microseconds (further digits are cut off).
    ``extra_formats`` (Spark datetime patterns such as ``dd-MM-yyyy``) are
    tried in order, strictly, only for text that is not ISO.
    """
    k = uuid.uuid4().hex[:8]

    def c(name: str) -> Column:
        return F.col(f"__{name}_{k}")

    def n(name: str) -> str:
        return f"__{name}_{k}"

    parts = c("parts")

    def num(i: int) -> Column:
        return F.coalesce(F.get(parts, i).try_cast("int"), F.lit(0))

    other = F.coalesce(c("t"), F.col(src))
    stages = [
        {n("plain"): F.coalesce(F.col(src).rlike(PLAIN_TIMESTAMP_PATTERN), F.lit(False))},
        {n("t"): strip_spaces(F.when(~c("plain"), F.col(src)))},
        {n("ok"): F.coalesce(c("t").rlike(TIMESTAMP_PATTERN), F.lit(False)), n("parts"): _groups(c("t"), TIMESTAMP_PATTERN, 7)},
        {
            n("y"): num(0),
            n("mo"): num(1),
            n("d"): num(2),
            n("h"): num(3),
            n("mi"): num(4),
            n("s"): num(5),
            n("frac"): F.rpad(F.substring(F.get(parts, 6), 1, 6), 6, "0"),
        },
        {
            n("ts"): F.try_make_timestamp_ntz(
                c("y"), c("mo"), c("d"), c("h"), c("mi"),
                F.concat(c("s").cast("string"), F.lit("."), c("frac")).try_cast("decimal(8,6)"),
            )
        },
        {
            n("iso"): F.when(c("plain"), F.substring(src, 1, 19).try_cast("timestamp_ntz"))
            .when(c("ok") & (c("h") < 24) & (c("mi") < 60) & (c("s") < 60), c("ts")),
        },
        {
            n("result"): (
                F.coalesce(c("iso"), *[F.try_to_timestamp(other, F.lit(f)).cast("timestamp_ntz") for f in extra_formats])
                if extra_formats
                else c("iso")
            ).cast("date" if as_date else "timestamp_ntz")
        },
    ]
    return _run_stages(df, stages, out)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime`` or its text.

    Built from text, so the wall clock is kept whatever the session or process
    time zone (``lit(datetime)`` would first become an instant in local time).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")
