"""Lenient text handling of the export: blanks, numbers and order dates.

The export is text through and through.  The load types it the way a
forgiving SQL cast does: a number is read from the longest numeric prefix,
text without one counts as 0, and only a true NULL stays NULL.  Dates come
as ``M/d/yyyy H:mm`` and anything else parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric prefixes: optional leading spaces, then an integer or a decimal
# number with optional fraction and exponent.
INT_PREFIX = r"^ *([+-]?[0-9]+)"
REAL_PREFIX = r"^ *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)"
# Whole-value forms, used to count text that is not a clean number.
INT_WHOLE = r"^ *[+-]?[0-9]+ *\z"
REAL_WHOLE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# Order and ship dates: month/day/year with an optional hour:minute.
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}))?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string; a single space is not blank."""
    c = _col(c)
    return c.isNull() | (c == "")


def not_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & (c != "")


def _once(value: Column, then) -> Column:
    """``then(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _prefix_cast(c: Column, pattern: str, target: str, plain: Column) -> Column:
    # No prefix, or one too long for the type, reads as 0; NULL stays NULL.
    # A plain cast reads clean numbers alike at a fraction of the cost, so only
    # other text is searched for its prefix.  The search stands in a function of
    # its own, which keeps the code of wide selections small enough to compile.
    starts_like_number = (c >= "+") & (c < ":")
    searched = _once(c, lambda text: F.coalesce(
        F.regexp_extract(text, pattern, 1).try_cast(target), F.lit(0).cast(target)))
    return F.when(c.isNotNull(), F.coalesce(F.when(starts_like_number, plain), searched))


def lenient_int(c: str | Column) -> Column:
    """64-bit integer of the numeric prefix: '3.9' -> 3, '12abc' -> 12, 'abc' -> 0, '' -> 0."""
    c = _col(c)
    return _prefix_cast(c, INT_PREFIX, "bigint", c.try_cast("bigint"))


def lenient_real(c: str | Column) -> Column:
    """Double of the numeric prefix: '2.5x' -> 2.5, 'n/a' -> 0.0, '' -> 0.0."""
    c = _col(c)
    # The cast would also read hexadecimal numbers, signed names such as -Infinity and NaN.
    decimal = ~(c.contains("x") | c.contains("X") | c.contains("n") | c.contains("N"))
    return _prefix_cast(c, REAL_PREFIX, "double", F.when(decimal, c.try_cast("double")))


def is_int_text(c: str | Column) -> Column:
    """True when the whole value, spaces aside, is an integer."""
    return _col(c).rlike(INT_WHOLE)


def is_real_text(c: str | Column) -> Column:
    """True when the whole value, spaces aside, is a decimal number."""
    return _col(c).rlike(REAL_WHOLE)


def parse_order_ts(c: str | Column) -> Column:
    """Local timestamp of an ``M/d/yyyy[ H:mm]`` text; NULL for any other text or an impossible date."""
    c = _col(c)

    def timestamp(parts: Column) -> Column:
        month, day, year, hour, minute = [F.get(parts, F.lit(i)).cast("int") for i in range(5)]
        return F.try_make_timestamp_ntz(
            year, month, day, F.coalesce(hour, F.lit(0)), F.coalesce(minute, F.lit(0)), F.lit(0).cast("decimal(16,6)"))

    return _once(F.when(c.rlike(DATE_PATTERN), F.split(F.translate(c, " :", "//"), "/")), timestamp)


def year_month(ts: Column) -> Column:
    """Sortable ``yyyy-MM`` key of a timestamp (NULL stays NULL)."""
    return _once(ts, lambda ts: F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
    ))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds between two local times, whatever the session's time zone."""
    of_day = lambda ts: F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.date_diff(end, start).cast("bigint") * 86400 + of_day(end) - of_day(start)
