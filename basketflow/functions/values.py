"""Price and time expressions for purchase fields.

Prices are exact decimals with two places; text prices are truncated toward
zero to whole cents, never rounded. Times have no zone: they are
``TIMESTAMP_NTZ`` and are never shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_DIGITS = "0123456789"


def is_price_text(text: str | Column) -> Column:
    """TRUE when the text is digits with an optional fraction, e.g. ``99.5`` (``[0-9]+(\\.[0-9]+)?``).

    Checked with character translation rather than a regex: stripping the
    digits must leave nothing or one point, and the text must not start or end
    with the point.
    """
    text = _col(text)
    rest = F.translate(text, _DIGITS, "")
    ok = (
        (F.length(text) > 0)
        & ((rest == "") | (rest == "."))
        & (F.left(text, F.lit(1)) != ".")
        & (F.right(text, F.lit(1)) != ".")
    )
    return F.coalesce(ok, F.lit(False))


def price_digits(text: str | Column) -> Column:
    """DECIMAL(18,2) of a text already known to be a price, truncated toward zero to cents."""
    text = _col(text)
    whole = F.split_part(text, F.lit("."), F.lit(1))
    cents = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 2, "0")
    return F.concat(whole, F.lit("."), cents).try_cast(PRICE_TYPE)


def price_from_text(text: str | Column) -> Column:
    """DECIMAL(18,2) of a price text, truncated toward zero to cents; NULL if not a price."""
    return F.when(is_price_text(text), price_digits(text))


def has_time_shape(text: str | Column) -> Column:
    """TRUE when the text is ``dddd-dd-dd dd:dd:dd`` with ASCII digits (no regex)."""
    text = _col(text)
    return (F.length(text) == 19) & (F.translate(text, _DIGITS, "0000000000") == "0000-00-00 00:00:00")


def time_from_text(text: str | Column) -> Column:
    """TIMESTAMP_NTZ of an exact ``yyyy-MM-dd HH:mm:ss`` text naming a real time, else NULL."""
    text = _col(text)
    return F.when(has_time_shape(text), text.try_cast("timestamp_ntz"))


def price_text(price: str | Column) -> Column:
    """Decimal text without trailing zeros or a trailing point: 100, 99.5, 100.25."""
    s = _col(price).cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")


def time_text(ts: str | Column) -> Column:
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def price_cents(price: str | Column) -> Column:
    """Whole cents of a two-place decimal price (exact)."""
    return (_col(price) * 100).cast("bigint")


def price_from_cents(cents: str | Column) -> Column:
    return (_col(cents).cast("decimal(20,0)") / 100).cast(PRICE_TYPE)


def day_tag(ts: str | Column) -> Column:
    """Calendar day of a timestamp as ``yyyy-MM-dd``, no zone shift."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def day_dir(ts: str | Column) -> Column:
    """Calendar day of a timestamp as the directory path ``yyyy/MM/dd``."""
    return F.date_format(_col(ts), "yyyy/MM/dd")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero (negative if end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return ((micros - micros % 1000000) / 1000000).cast("bigint")
