"""Deterministic decimal rounding of doubles.

SQL reports round half away from zero; the pandas-style reports round the
scaled value half to even.  Both are written as plain arithmetic so that the
result is the same on every engine and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int) -> Column:
    """Round half away from zero: sign(x) * floor(|x| * 10^d + 0.5) / 10^d."""
    scale = float(10 ** digits)
    y = F.abs(x) * scale + 0.5
    # floor of a non-negative double without leaving the double type
    return F.signum(x) * (y - y % 1.0) / scale


def round_half_even(x: Column, digits: int) -> Column:
    """Round the scaled value half to even: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(x * scale) / scale
