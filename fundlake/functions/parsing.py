"""Strict, non-throwing text parsers for dates, months and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of text: the ASCII controls \t \n \v \f
# \r and every Unicode space, line and paragraph separator (category Z).
WHITESPACE = (
    "\t\n\u000b\f\r "
    "\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. No thousands separators, currency or percent signs.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
DAY_MONTH_YEAR = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove white space, Unicode spaces included, from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def parse_iso_date(c: Column | str, trim: bool = True) -> Column:
    """A real calendar date written exactly ``yyyy-MM-dd``, else NULL."""
    s = strip_text(c) if trim else _col(c)
    return F.when(s.rlike(ISO_DATE), s.try_cast("date"))


def parse_iso_date_or_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd`` optionally followed by one space and ``HH:mm:ss``.

    The whole text must be valid; the date part is returned.
    """
    s = strip_text(c)
    # The guard fixes the layout; the cast rejects impossible dates and times.
    return F.when(s.rlike(ISO_DATE_TIME), s.try_cast("timestamp_ntz").cast("date"))


def parse_day_month_year(c: Column | str) -> Column:
    """A real date written exactly ``dd-MM-yyyy`` (feed layout), else NULL."""
    s = _col(c)
    iso = F.concat(F.substring(s, 7, 4), F.lit("-"), F.substring(s, 4, 2), F.lit("-"), F.substring(s, 1, 2))
    return F.when(s.rlike(DAY_MONTH_YEAR), iso.try_cast("date"))


def parse_month(c: Column | str) -> Column:
    """``yyyy-MM`` text as the first day of that month, else NULL."""
    s = _col(c)
    return F.when(s.rlike(YEAR_MONTH), F.concat(s, F.lit("-01")).try_cast("date"))


def parse_plain_number(c: Column | str, trim: bool = True) -> Column:
    """A plain decimal number as double, else NULL (``NaN`` text is not a number)."""
    s = strip_text(c) if trim else _col(c)
    return F.when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def parse_thousands_number(c: Column | str) -> Column:
    """A number that may carry thousands separators, such as ``24,013.55``."""
    return parse_plain_number(F.regexp_replace(_col(c), ",", ""))
