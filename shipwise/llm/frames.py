"""Helpers for joins with small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.session import cut_lineage

# Up to this many rows of a few values each are sent to every executor.
SMALL_ROWS = 20_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, stored once, and broadcast in joins if its rows are counted as
    few; otherwise Spark shuffles it and splits skewed keys."""
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= SMALL_ROWS else stored


# A key is hot when it holds more than one in this many rows, so there are
# never more hot keys than this.
HOT_KEYS = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with what was found for their ``key``, one row of ``groups``
    per key.  ``size`` names the number of rows of each key; it is dropped.

    The few hot keys are broadcast, so their rows stay where they are.  All
    others are small enough to meet in one task.  Rows without a group drop out,
    or stay with nulls if ``how`` is "left".
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * HOT_KEYS > total
    common = F.broadcast(groups.where(hot).drop(size))
    rest = rows.join(common.select(key), key, "left_anti").join(groups.where(~hot).drop(size), key, how)
    return rows.join(common, key).unionByName(rest)
