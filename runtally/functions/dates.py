"""Column expressions for the text dates that counter series are keyed by.

Observation dates are stored as ``yyyy-MM-dd`` text.  Once a value is known to
be a valid date in exactly that form, text order equals date order, so filters
on the raw column push down into Parquet scans and never need a parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# English three-letter month abbreviations, January to December, lower case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_date(c: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and names a real calendar day.

    Never null: a null input gives false.  Spaces, time parts, single-digit
    months or days and impossible days (``2021-02-30``) all give false.
    """
    c = _col(c)
    return F.coalesce(c.rlike(DATE_SHAPE) & F.try_to_date(c, DATE_FORMAT).isNotNull(),
                      F.lit(False))


def to_date(c: Column | str) -> Column:
    """Parse validated date text; invalid text gives null instead of an error."""
    return F.try_to_date(_col(c), DATE_FORMAT)


def date_text(c: Column | str) -> Column:
    """Format a date column back to ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), DATE_FORMAT)


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` of a validated ``yyyy-MM-dd`` text date (no parsing needed)."""
    return F.substring(_col(c), 1, 7)


def week_start(c: Column | str) -> Column:
    """The Monday on or before a validated date, as ``yyyy-MM-dd`` text."""
    return date_text(F.trunc(to_date(c), "week"))


def day_number(c: Column | str) -> Column:
    """Days since 1970-01-01 for a validated date, for range-frame windows."""
    return F.unix_date(to_date(c))


def shift_days(c: Column | str, days: int | Column) -> Column:
    """Text date moved by a number of days."""
    return date_text(F.date_add(to_date(c), days))


def month_name_to_key(year: Column | str, month_name: Column | str) -> Column:
    """``yyyy-MM`` from a four-digit year and an English month abbreviation.

    The abbreviation compares without regard to case (``mar``, ``Mar``, ``MAR``);
    full names, padded text, other text and nulls give null.
    """
    year, month_name = _col(year), _col(month_name)
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    position = F.array_position(months, F.lower(month_name))
    return F.when(year.rlike(r"^[0-9]{4}$") & (position > 0),
                  F.concat(year, F.lit("-"), F.lpad(position.cast("string"), 2, "0")))
