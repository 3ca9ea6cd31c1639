"""Column expressions that turn raw observation text into typed values.

Every function here takes and returns a ``Column`` built only from Spark
built-ins, so the expressions stay inside whole-stage code generation and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point and digits), and an optional exponent.
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# The three styles of a reading time.
TIME_TEXT = r"^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d\d-\d\d-\d\d \d\d:\d\d:\d\d|\d{14})\z"

# Characters removed around temperature text (Java's \s class).
WHITE_SPACE = " \t\n\r\f\u000b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _century(year: Column, base_year: int) -> Column:
    """First two digits of a year written with its last two, which lies in the
    hundred years from ``base_year``."""
    first, rest = divmod(base_year, 100)
    if rest == 0:
        return F.lit(f"{first:02d}")
    return F.when(year >= f"{rest:02d}", f"{first:02d}").otherwise(f"{first + 1:02d}")


def iso_time_text(dtg: Column | str, base_year: int = 2000) -> Column:
    """The reading time rewritten as ``yyyy-MM-dd HH:mm:ss``, or null when the
    text matches none of the three styles, tried in this order:
    ``yyyy-MM-dd HH:mm:ss``, ``yy-MM-dd HH:mm:ss`` (a year from ``base_year``
    to 99 years later) and ``yyyyMMddHHmmss``. Each field has exactly its digits and the whole text
    must match.

    One regular expression tests the text, which takes a fraction of the time
    of testing its characters with string functions. The length then tells
    the style.
    """
    s = _col(dtg)
    n = F.length(s)
    compact_iso = F.concat(
        F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2), F.lit("-"), F.substring(s, 7, 2), F.lit(" "),
        F.substring(s, 9, 2), F.lit(":"), F.substring(s, 11, 2), F.lit(":"), F.substring(s, 13, 2),
    )
    iso = F.when(n == 19, s).when(n == 17, F.concat(_century(F.substring(s, 1, 2), base_year), s)).otherwise(compact_iso)
    return F.when(s.rlike(TIME_TEXT), iso)


def parse_reading_time(dtg: Column | str, base_year: int = 2000) -> Column:
    """Parse a reading time into ``timestamp_ntz``; null when no style matches,
    when a field is out of range (hour 24, minute or second 60) or when the
    date does not exist. The text is read as written, so no time zone ever
    shifts it."""
    return iso_time_text(dtg, base_year).try_cast("timestamp_ntz")


def strip_white_space(text: Column | str) -> Column:
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def parse_temperature(text: Column | str) -> Column:
    """Temperature text to double: null for empty, malformed and non-finite
    values (``NaN``, ``Infinity``, numbers beyond the double range).
    Values are never scaled or range-checked.

    Only sign, digit, point and exponent characters are allowed, which
    leaves the cast exactly the plain decimal form (optional sign, digits
    with an optional point and fraction or a point and digits, optional
    exponent); ``NaN``, ``Infinity``, type suffixes and hex forms cannot pass.
    """
    t = strip_white_space(text)
    value = t.try_cast("double")
    plain = F.translate(t, "0123456789+-.eE", "") == F.lit("")
    finite = value * F.lit(0.0) == F.lit(0.0)
    return F.when(plain & finite, value)


def is_missing_text(text: Column | str) -> Column:
    """True for null, empty or white-space-only text: a missing value."""
    t = _col(text)
    return t.isNull() | (strip_white_space(t) == F.lit(""))


def is_unreadable_text(text: Column | str) -> Column:
    """True for text that is present but does not give a number."""
    return ~is_missing_text(text) & parse_temperature(text).isNull()


# Spellings of non-finite numbers, compared after trimming and lower-casing.
NON_FINITE_WORDS = ("nan", "inf", "infinity", "+inf", "-inf", "+infinity", "-infinity")


def is_non_finite_text(text: Column | str) -> Column:
    """True when the text names a non-finite number: a NaN or infinity
    spelling, or a well-formed number too large for a double."""
    t = F.lower(strip_white_space(text))
    overflow = t.rlike(NUMBER_TEXT) & F.isnan(F.lit(0.0) * t.try_cast("double"))
    return F.coalesce(t.isin(*NON_FINITE_WORDS) | overflow, F.lit(False))


def station_code(location: Column | str) -> Column:
    """Station code: the location with surrounding spaces removed; null when
    nothing remains. Case is kept, so codes match case-sensitively."""
    return F.nullif(F.trim(_col(location)), F.lit(""))


def month_code(year: Column | str, month: Column | str) -> Column:
    """``YYYYMM`` text with a zero-padded month."""
    return F.format_string("%04d%02d", _col(year), _col(month))
