"""Scalar expressions over ratings and engagement counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The star ratings a review may validly carry.
VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(rating: Column | str = "rating", threshold: float = 4.0) -> Column:
    """True when ``rating >= threshold``; NaN is false; null stays null."""
    r = _col(rating)
    return F.when(r.isNull(), F.lit(None).cast("boolean")).when(F.isnan(r), F.lit(False)).otherwise(r >= threshold)


def is_valid_rating(rating: Column | str = "rating") -> Column:
    """True for exactly 1, 2, 3, 4 or 5 stars; false for null, NaN and the rest."""
    return F.coalesce(_col(rating).isin(list(VALID_RATINGS)), F.lit(False))


def is_blank(text: Column | str, no_break_space: bool = False) -> Column:
    """True for null text and text made only of characters up to U+0020
    (and, if asked, no-break spaces)."""
    pattern = r"^[\x00-\x20\xa0]*\z" if no_break_space else r"^[\x00-\x20]*\z"
    t = _col(text)
    return t.isNull() | t.rlike(pattern)


def popularity(*counts: Column | str) -> Column:
    """Sum of engagement counts as a 64-bit integer; null if any is null."""
    total = None
    for c in counts:
        term = _col(c).cast("long")
        total = term if total is None else total + term
    return total
