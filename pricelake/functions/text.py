"""Line and CSV field splitting as column expressions (no per-row Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
# One CSV field: a double-quoted field that ends at a comma or the line end, or
# any run of non-comma characters. The look-behind anchors each field at the
# line start or just after a comma, so empty fields are kept in place.
CSV_FIELD = r'(?<=^|,)("(?:[^"]|"")*"(?=,|\z)|[^,]*)'
_QUOTED = r'^"((?:[^"]|"")*)"\z'


def split_lines(content: Column | str) -> Column:
    """Split text into lines at CRLF, LF or CR. A final line end adds no line,
    and empty text has no lines at all."""
    c = F.col(content) if isinstance(content, str) else content
    parts = F.split(c, LINE_BREAK, -1)
    ends_with_break = c.rlike(r"(\r|\n)\z")
    trimmed = F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(trimmed)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted & field.rlike(_QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """Fields of one CSV line as ``array<string>``, unquoted; empty fields stay ''."""
    c = F.col(line) if isinstance(line, str) else line
    return F.transform(F.regexp_extract_all(c, F.lit(CSV_FIELD), 1), unquote)
