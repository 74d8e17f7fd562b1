"""Detection and removal of incompletely recorded months.

From some point the export recorded only one line per order while the
number of orders kept rising: a recording fault, not a drop in demand.
Such a month shows as a lines-per-order figure far below the typical one.
Its orders are removed together with their lines and shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import parse_order_ts, year_month


def add_order_month(df: DataFrame, col: str = "order_date", ts_col: str = "order_ts", ym_col: str = "ym") -> DataFrame:
    """Add the parsed local timestamp and the ``yyyy-MM`` key of a date text."""
    ts = parse_order_ts(col)
    return df.withColumn(ts_col, ts).withColumn(ym_col, year_month(F.col(ts_col)))


def order_month_keys(staged: DataFrame) -> DataFrame:
    """One row per distinct non-NULL order date text with its timestamp and month."""
    dates = staged.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    return add_order_month(dates)


def order_months(orders: DataFrame) -> DataFrame:
    """``order_id, ym`` of orders.  Their date texts are only read where the
    orders don't hold their month ``ym`` already."""
    dated = orders if "ym" in orders.columns else add_order_month(orders.select("id", "order_date"))
    return dated.select(F.col("id").alias("order_id"), "ym")


def monthly_items_per_order(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Lines, orders and lines per order for each order month.

    Lines are counted per order before the join, so the join carries one
    row per order and no distinct count is needed.  Orders without lines
    and orders without a month are left out.
    """
    lines = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"))
    months = order_months(orders).where(F.col("ym").isNotNull())
    joined = months.join(lines, "order_id")
    return joined.groupBy("ym").agg(
        F.sum("n_lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
    ).withColumn("items_per_order", F.col("lines").cast("double") / F.col("orders"))


def typical_items_per_order(stats: DataFrame) -> DataFrame:
    """The middle-pair value months are judged against.

    With the n monthly values sorted and k = max(n div 2 - 1, 0), it is the
    mean of the values at 0-based positions k and k + 1 (only k when n = 1).
    For an odd n this is not the true median.  The window runs over one row
    per month only.
    """
    w = Window.orderBy("items_per_order", "ym")
    ranked = stats.select(
        "items_per_order",
        (F.row_number().over(w) - 1).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
    )
    k = F.greatest(F.floor(F.col("n") / 2) - 1, F.lit(0))
    middle = ranked.where((F.col("pos") >= k) & (F.col("pos") <= k + 1))
    return middle.agg(
        F.avg("items_per_order").alias("med"),
        F.max("n").cast("bigint").alias("n_months"),
    ).where(F.col("n_months").isNotNull())


def incomplete_months(stats: DataFrame, typical: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Months whose lines per order are strictly below ``med * threshold``."""
    return (
        stats.crossJoin(F.broadcast(typical.select("med")))
        .where(F.col("items_per_order") < F.col("med") * F.lit(threshold))
        .select("ym", "items_per_order", "med")
    )


def incomplete_month_orders(orders: DataFrame, months: DataFrame) -> DataFrame:
    """Every order placed in a flagged month, with or without lines.

    ``months`` holds one row per calendar month at most, which bounds the
    broadcast side of the semi-join.
    """
    return order_months(orders).join(F.broadcast(months.select("ym").distinct()), "ym", "left_semi").select("order_id", "ym")


def cascade_delete_orders(tables: dict[str, DataFrame], months: DataFrame) -> dict[str, DataFrame]:
    """Remove the orders of flagged months from orders, order_items and
    shipping; the four dimension tables are untouched.

    Lines and shipments are removed by the short list of removed orders, so
    those of all other orders stay where they are.  A line or shipment without
    an order row belongs to no flagged month and stays.
    """
    return remove_orders(tables, incomplete_month_orders(tables["orders"], months))


def remove_orders(tables: dict[str, DataFrame], removed: DataFrame) -> dict[str, DataFrame]:
    """The tables without the orders listed by ``order_id``, their lines and shipments."""
    removed = removed.select("order_id")
    out = dict(tables)
    for name, key in [("orders", "id"), ("order_items", "order_id"), ("shipping", "order_id")]:
        out[name] = tables[name].join(removed.withColumnRenamed("order_id", key), key, "left_anti").select(
            *tables[name].columns)
    return out
