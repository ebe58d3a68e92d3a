"""Column expressions for years, months and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.numeric import as_column

# Month labels use ``yyyy-MM``, which supports only four-digit years.
YEAR_RANGE = (1000, 9999)
MONTH_RANGE = (1, 12)

_ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_calendar_month(year: Column | str, month: Column | str) -> Column:
    """Check whether ``year`` has four digits and ``month`` is a valid month number."""
    return as_column(year).between(*YEAR_RANGE) & as_column(month).between(*MONTH_RANGE)


def before_year(date: Column | str, year: int) -> Column:
    """Check whether a date precedes ``year``. Avoids ``year(date)`` to allow predicate pushdown."""
    return as_column(date) < month_start(F.lit(year), F.lit(1))


def within_years(date: Column | str, start_year: int, end_year: int) -> Column:
    """Check whether a date falls between ``start_year`` and ``end_year``, inclusive."""
    return ~before_year(date, start_year) & before_year(date, end_year + 1)


def month_start(year: Column | str, month: Column | str) -> Column:
    """Return the first day of the month."""
    return F.make_date(year, month, F.lit(1))


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", year, month)


def quarter_of(month: Column | str) -> Column:
    """Return the calendar quarter (1 to 4) for a month number."""
    return F.ceil(as_column(month) / 3).cast("int")
