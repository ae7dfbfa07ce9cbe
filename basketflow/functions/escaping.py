"""Backslash-escaped, comma-separated event line fields.

Event lines have no quoting and no header. A backslash escapes the next
character: ``\\,`` is a comma inside a field and ``\\\\`` is one backslash. A field
written exactly ``\\N`` is NULL. Spark's CSV reader cannot read this format (it
drops rows holding ``\\,`` as malformed), so lines are read as text and split
with one regular expression per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its separator: runs of plain characters or escape pairs.
# Possessive quantifiers keep the match linear on long fields.
FIELD_RE = r"(?s)((?:[^,\\]++|\\.)*+),"
NULL_MARKER = "\\N"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_lone_trailing_backslash(line: str | Column) -> Column:
    """TRUE when the line ends in an odd run of backslashes (counted without a regex)."""
    line = _col(line)
    trailing = F.length(line) - F.length(F.rtrim(line, F.lit("\\")))
    return line.endswith("\\") & (trailing % 2 == 1)


def split_escaped(line: str | Column) -> Column:
    """Array of the raw (still escaped) fields of a line.

    A lone trailing backslash is dropped before splitting. The array has one
    element per unescaped comma plus one.
    """
    line = _col(line)
    body = F.when(has_lone_trailing_backslash(line), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    escaped = F.regexp_extract_all(F.concat(body, F.lit(",")), F.lit(FIELD_RE), 1)
    # Lines without a backslash (nearly all) split on every comma, without a regex.
    return F.when(F.instr(line, "\\") > 0, escaped).otherwise(F.split(line, ",", -1))


def unescape_field(raw: Column) -> Column:
    """Text of a raw field: ``\\N`` is NULL, every ``\\x`` becomes ``x``."""
    unescaped = F.when(F.instr(raw, "\\") > 0, F.regexp_replace(raw, r"(?s)\\(.)", "$1")).otherwise(raw)
    return F.when(raw == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(unescaped)


def escape_field(text: str | Column) -> Column:
    """Escaped form of a text field: ``\\`` -> ``\\\\``, ``,`` -> ``\\,``, NULL -> ``\\N``."""
    text = _col(text)
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(","), F.lit("\\,"))
    return F.coalesce(escaped, F.lit(NULL_MARKER))


def strip_escaped_commas(line: str | Column) -> Column:
    """Delete every backslash-comma pair, left to right, escaped or not."""
    return F.replace(_col(line), F.lit("\\,"), F.lit(""))
