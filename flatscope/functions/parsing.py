"""Parse numbers and dates from strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_MONTH_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_YEAR_PATTERN = "(?!0000)[0-9]{4}"


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects ``NaN``, ``Infinity``, ``1d`` and hexadecimal."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def is_month(text: Column) -> Column:
    """Return whether the text matches ``YYYY-MM`` exactly; false for null."""
    return text.isNotNull() & text.rlike(_MONTH_PATTERN)


def month_start(text: Column) -> Column:
    """Parse ``YYYY-MM`` as the first day of the month."""
    return text.try_cast("date")


def format_month(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(date_col.cast("string"), 1, 7)


def named_month(text: Column) -> Column:
    """Parse a month such as ``2024 Jan`` (case-insensitive) as the first day of that month."""
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN} [A-Za-z]{{3}}\z"),
        F.try_to_date(text, "yyyy MMM"),
    )


def written_date(text: Column) -> Column:
    """Parse a date such as ``9 March 1994``."""
    return F.when(
        text.rlike(rf"\A[0-9]{{1,2}} [A-Za-z]+ {_YEAR_PATTERN}\z"),
        F.try_to_date(text, "d MMMM yyyy"),
    )


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")
