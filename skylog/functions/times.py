"""Strict parsing of the feeds' UTC time texts and elapsed-time arithmetic.

Stored times are text such as ``2020-01-10T12:00:00.000Z``. Parsing is strict: a non-NULL
text in any other form fails the job instead of turning into NULL, whatever the ANSI
setting of the session. Results never depend on the session time zone: instants are
parsed with the ``Z`` read as a zero offset, elapsed times are differences of epoch
microseconds, and the calendar year is read from the validated text itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of every stored event time: date, 'T', time, '.', 3 fraction digits, 'Z'.
UTC_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

MICROS_PER_HOUR = 3_600_000_000


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_text(c: Column | str) -> Column:
    """Parse UTC time text into a timestamp; NULL stays NULL, other text raises."""
    text = _as_column(c)
    parsed = F.try_to_timestamp(text, F.lit(UTC_TEXT_FORMAT))
    bad = text.isNotNull() & (parsed.isNull() | ~text.rlike(UTC_TEXT_PATTERN))
    return F.when(bad, F.raise_error(F.concat(F.lit("invalid UTC time text: "), text))).otherwise(parsed)


def utc_year(c: Column | str) -> Column:
    """Calendar year (UTC) of a time text, as bigint; NULL for NULL, raises on bad text."""
    text = _as_column(c)
    return F.when(parse_utc_text(text).isNotNull(), F.substring(text, 1, 4).cast("bigint"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (both time texts); NULL if either is NULL.
    Bad text raises also where the other time is NULL."""
    first, last = F.unix_micros(parse_utc_text(start)), F.unix_micros(parse_utc_text(end))
    # A difference stops at its first NULL; greatest reads both texts.
    return F.when(F.greatest(first, last).isNotNull(), last - first)


def whole_hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed elapsed hours truncated toward zero: 0.5 h gives 0 and -1.5 h gives -1."""
    return F.call_function("div", elapsed_micros(start, end), F.lit(MICROS_PER_HOUR))


def fractional_hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed elapsed hours with the fraction kept."""
    return elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def whole_percent(part: Column, whole: Column) -> Column:
    """``part * 100`` divided by ``whole`` as bigint, truncated toward zero (2 of 3 gives 66)."""
    return F.call_function("div", part.cast("bigint") * F.lit(100), whole.cast("bigint"))


def is_true(c: Column | str) -> Column:
    """True only for a true flag; NULL and false both give false."""
    return _as_column(c).eqNullSafe(F.lit(True))


def count_true(c: Column | str) -> Column:
    """Number of rows whose flag is true (NULL for an empty group, like SUM)."""
    return F.sum(F.when(is_true(c), F.lit(1)).otherwise(F.lit(0))).cast("bigint")
