"""Cleaning of scraped chart-table text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .calendar import MONTH_NAMES

# A day number, one space and a full month name, e.g. "4 January" or "31 June".
DAY_MONTH_PATTERN = r"^[0-9]{1,2} (" + "|".join(MONTH_NAMES) + r")$"
# Leading or trailing white space (Unicode-aware).
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# An optional sign and decimal digits: the only text that reads as an integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def is_day_month(text: Column) -> Column:
    """True when the trimmed text is a day number, a space and a month name."""
    return F.coalesce(strip_space(text).rlike(DAY_MONTH_PATTERN), F.lit(False))


def cell_role(text: Column) -> Column:
    """``date``, ``sales`` (text ends in a newline) or ``name``."""
    return (F.when(is_day_month(text), F.lit("date"))
            .when(F.coalesce(text.endswith("\n"), F.lit(False)), F.lit("sales"))
            .otherwise(F.lit("name")))


def to_int32(text: Column) -> Column:
    """Text of an optional sign and digits within the 32-bit range as int, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def clean_number(text: Column) -> Column:
    """Scraped sales such as ``"120,450\\n"`` to an int: drop outer newlines and all commas."""
    stripped = F.regexp_replace(F.regexp_replace(text, r"^\n+|\n+$", ""), ",", "")
    return to_int32(stripped)


def strip_quotes(text: Column) -> Column:
    """Remove every double-quote character."""
    return F.translate(text, '"', "")


def parse_day_month(text: Column, year: Column) -> Column:
    """``"5 June"`` plus a year to a date; impossible days and other text give null."""
    trimmed = strip_space(text)
    return F.when(
        trimmed.rlike(DAY_MONTH_PATTERN),
        F.try_to_date(F.concat_ws(" ", trimmed, year.cast("string")), "d MMMM yyyy"),
    )


def is_single_word(text: Column) -> Column:
    """Not null and without any U+0020 space."""
    return text.isNotNull() & ~text.contains(" ")
