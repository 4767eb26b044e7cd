"""Numeric helpers: missing values, percentages, bins and ordinal codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(col: Column, is_float: bool = True) -> Column:
    """Null, or NaN for a floating column: both count as missing."""
    return (col.isNull() | F.isnan(col)) if is_float else col.isNull()


def nan_to_null(col: Column) -> Column:
    """NaN becomes null so aggregates skip it as they skip null."""
    return F.when(~F.isnan(col), col)


def percent(part: Column, whole: Column, places: int, half_even: bool = False) -> Column:
    """``part / whole * 100`` rounded to ``places``; null when ``whole`` is 0."""
    value = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    return F.bround(value, places) if half_even else F.round(value, places)


# Danceability bins, closed on the right: (lower, upper, label, code).
DANCE_BINS = [(0.0, 0.333, "Low", 1), (0.333, 0.666, "Medium", 2), (0.666, 0.999, "High", 3)]


def bin_values(col: Column, bins=DANCE_BINS) -> Column:
    """Label of the right-closed bin holding ``col``; the first bin also holds its lower edge."""
    expr = None
    for i, (lo, hi, label, _code) in enumerate(bins):
        inside = (col >= F.lit(lo)) if i == 0 else (col > F.lit(lo))
        cond = ~F.isnan(col) & inside & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def encode_ordinal(label: Column, bins=DANCE_BINS) -> Column:
    """Ordinal code of a bin label (Low 1, Medium 2, High 3); unknown gives null."""
    pairs = []
    for _lo, _hi, name, code in bins:
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), label)
