"""Lenient parsing of the raw text columns into typed values.

The raw log arrives as text typed by hand or by several order systems.  These
expressions turn it into dates, doubles and integers, returning NULL for any
value that does not read cleanly, and never raising.  They are plain Catalyst
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import OUTER_BLANKS

# Day text after '.' has become '-': four-digit year first, or day first.
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_DAY_FIRST = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent; or NaN / Infinity.  Outer spaces and
# tabs are allowed.  Thousands separators, currency signs, type suffixes such
# as '12d' and words do not match.
_NUMBER = (
    r"^[ \t]*[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))[ \t]*$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove outer spaces, tabs and no-break spaces."""
    return F.btrim(_col(c), F.lit(OUTER_BLANKS))


def normalised_day_text(c: Column | str) -> Column:
    """Day text with every '.' turned into '-' and outer blanks removed."""
    return strip_blanks(F.replace(_col(c).cast("string"), F.lit("."), F.lit("-")))


def year_first_date(c: Column | str) -> Column:
    """The day read as year-month-day, or NULL.

    The regex fixes the shape (four-digit year, one- or two-digit month and
    day); the strict datetime parser then rejects impossible days.
    """
    x = normalised_day_text(c)
    return F.when(x.rlike(_YEAR_FIRST), F.try_to_date(x, "yyyy-M-d"))


def day_first_date(c: Column | str) -> Column:
    """The day read as day-month-year, or NULL."""
    x = normalised_day_text(c)
    return F.when(x.rlike(_DAY_FIRST), F.try_to_date(x, "d-M-yyyy"))


def parse_mixed_date(c: Column | str) -> Column:
    """Parse day text in year-first or day-first form into a DATE.

    '.' and '-' separate the parts, the year has four digits, month and day one
    or two.  Month-first text, slashes, two-digit years, time suffixes and
    impossible days give NULL.
    """
    return F.coalesce(year_first_date(c), day_first_date(c))


def day_text(d: Column | str) -> Column:
    """A DATE written as zero-padded dd-MM-yyyy."""
    return F.date_format(_col(d), "dd-MM-yyyy")


def month_key_from_day_text(c: Column | str) -> Column:
    """'yyyy-MM' from a dd-MM-yyyy day text, by slicing (no re-parse)."""
    c = _col(c)
    return F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2))


def lenient_double(c: Column | str) -> Column:
    """Text read as a decimal number, else NULL.  'NaN' and 'Infinity' read.

    Text made only of digits, signs, points, exponent marks and blanks goes
    straight to the cast, whose parser rejects bad arrangements; only other
    text (words, currency signs, commas) is checked against the full pattern.
    """
    text = _col(c).cast("string")
    plain = F.translate(text, "0123456789+-.eE \t", "") == F.lit("")
    return F.when(plain | text.rlike(_NUMBER), text.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Text read as a number and rounded half away from zero to an INT."""
    return F.round(lenient_double(c)).try_cast("int")


def clean_tier_text(c: Column | str) -> Column:
    """Trim outer blanks and lower-case."""
    return F.lower(strip_blanks(c))


def typo_lookup_key(c: Column | str) -> Column:
    """The value with only its first character outside a-z removed."""
    return F.regexp_replace(_col(c), r"^([a-z]*)[^a-z]", "$1")


def repair_typos(c: Column | str, typos: Mapping[str, str]) -> Column:
    """Map a value whose lookup key is a known typo to its tier, else keep it.

    The key drops one character, so only values at most one character longer
    than the longest typo can match; longer text (free-form notes) skips the
    regex.  The lookup itself is one map access.
    """
    c = _col(c)
    if not typos:
        return c
    longest = max(len(t) for t in typos)
    table = F.create_map(*[F.lit(x) for pair in typos.items() for x in pair])
    repaired = F.element_at(table, typo_lookup_key(c))
    return F.when(F.length(c) <= longest + 1, F.coalesce(repaired, c)).otherwise(c)
