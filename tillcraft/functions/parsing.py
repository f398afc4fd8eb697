"""Strict, JVM-side parsers for the raw text fields of the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second; four-digit year, one or two digits for
# the other fields, a single space between date and time.
SALE_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"

# optional sign, digits, optional point followed by digits.
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of raw text fields.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_sale_time(c: str | Column) -> Column:
    """Parse a sale time strictly; anything else becomes NULL.

    The trimmed text must be ``yyyy-M-d H:m:s`` with a real calendar date and
    a time of day within 00:00:00..23:59:59. ISO ``T`` separators, fractional
    seconds, day-first dates and date-only values are rejected rather than
    guessed. The pattern test fixes the layout; the cast to a wall-clock
    timestamp then rejects impossible dates and times. Both are cheap enough
    to run twice when the optimizer moves the test into a filter.
    """
    text = strip_ws(c)
    return F.when(text.rlike(SALE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_price(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """Read a typed price as a decimal; unreadable text becomes NULL.

    Every ``$`` is removed and surrounding white space trimmed; what remains
    must be a plain decimal number. Thousands separators, empty text and junk
    are unreadable. Values are rounded half up to ``scale`` digits.
    """
    text = strip_ws(F.replace(_col(c), F.lit("$"), F.lit("")))
    return F.when(text.rlike(PRICE_PATTERN),
                  text.try_cast(f"decimal({precision},{scale})"))
