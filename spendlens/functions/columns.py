"""Reusable column expressions: calendar numbering, clipping, grading, text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Categories counted as essential spend (exact, case-sensitive names).
ESSENTIAL_CATEGORIES = ("Groceries", "Housing and Utilities", "Medical/Dental")

# Two-sided 80% normal interval half-width in standard deviations (z at 0.9).
Z_80 = 1.2815515655446004


# Money is summed exactly in fixed-point units of 1/10000 of the currency unit
# (64-bit integers, so sums stay exact up to about 9 x 10^14 units), then
# returned as double: totals do not depend on the order in which tasks add
# them up, and equal totals stay equal.
MONEY_SCALE = 10000.0


def _units(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col * MONEY_SCALE + 0.5)


def money_sum(c: Column | str) -> Column:
    """Exact sum of an amount column (fixed-point integer arithmetic), as double."""
    return F.sum(_units(c)) / MONEY_SCALE


def money_window_sum(c: Column | str, w) -> Column:
    """Exact windowed sum of an amount column, as double."""
    return F.sum(_units(c)).over(w) / MONEY_SCALE


def month_start(date: Column) -> Column:
    return F.trunc(date, "MM")


def month_index(date: Column) -> Column:
    """Whole-month number (year * 12 + month) so month gaps are plain differences."""
    return F.year(date) * 12 + F.month(date)


def day_index(date: Column) -> Column:
    """Days since 1970-01-01, so calendar windows are integer ranges."""
    return F.unix_date(date)


def clip(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def health_grade(score: Column) -> Column:
    """Letter grade bands: A >= 80, B >= 65, C >= 50, D >= 35, else F."""
    return (
        F.when(score >= 80, "A")
        .when(score >= 65, "B")
        .when(score >= 50, "C")
        .when(score >= 35, "D")
        .otherwise("F")
    )


def health_label(score: Column) -> Column:
    """Label for the same bands as :func:`health_grade`."""
    return (
        F.when(score >= 80, "Excellent")
        .when(score >= 65, "Good")
        .when(score >= 50, "Fair")
        .when(score >= 35, "Needs Attention")
        .otherwise("At Risk")
    )


def fixed(c: Column, decimals: int) -> Column:
    """Non-negative number as text with ``decimals`` places, rounded like printf.

    printf rounds the exact binary value: 2.45 (stored just above 2.45) gives
    "2.5", while an exact half such as 2.25 goes to the even digit ("2.2").
    Decimal rounding of the shortest text form cannot tell these apart, so a
    decimal tie is settled from the binary value itself: the value is split
    into two halves whose products with 2 x 10^d are exact, which gives the
    exact sign of its distance from the tie point.
    """
    scale = 10**decimals
    k2 = 2.0 * scale
    p = c * k2
    n = F.rint(p)
    tie = (F.abs(p - n) < 1e-6) & (F.pmod(n, F.lit(2.0)) == 1)
    t = c * 134217729.0
    hi = t - (t - c)
    lo = c - hi
    diff = (hi * k2 - n) + lo * k2
    below = (n - 1) / 2
    up = F.when(diff > 0, F.lit(True)).when(diff < 0, F.lit(False)).otherwise(F.pmod(below, F.lit(2.0)) == 1)
    rounded = F.when(tie, F.when(up, below + 1).otherwise(below) / scale).otherwise(F.round(c, decimals))
    if decimals == 0:
        return F.format_string("%d", rounded.cast("long"))
    return F.format_string(f"%.{decimals}f", rounded)


def sentence_case(text: Column) -> Column:
    """First character upper-cased, all others lower-cased."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def stripped(text: Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r"))
