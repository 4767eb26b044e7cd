"""Calendar labels for weekly chart dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order; the labels of the monthly reports.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def month_name(date: Column, missing: str = "December") -> Column:
    """Full English month name of ``date``; a null date gets ``missing``."""
    return F.coalesce(F.date_format(date, "MMMM"), F.lit(missing))


def quarter_label(date: Column, missing: int = 4) -> Column:
    """``Q1`` .. ``Q4`` from the month of ``date``; a null date gets quarter ``missing``."""
    return F.concat(F.lit("Q"), F.coalesce(F.quarter(date), F.lit(missing)).cast("string"))
