"""Sums of money that don't depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(amount: Column) -> Column:
    """Sum of a double column, as a double; NULL without any amount.

    Amounts of ordinary size are added in decimal, exactly.  Amounts that
    a decimal can't hold next to them (below a millionth, or a trillion and
    more) are added as doubles beside it, so none is lost or fails the sum.
    """
    size = F.abs(amount)
    ordinary = (amount == 0) | ((size >= 1e-6) & (size < 1e12))
    exact = F.sum(F.when(ordinary, amount).cast("decimal(38,16)")).cast("double")
    rest = F.sum(F.when(~ordinary, amount))
    return F.when(F.count(amount) > 0, F.coalesce(exact, F.lit(0.0)) + F.coalesce(rest, F.lit(0.0)))
