"""Service questions over the warehouse tables: punctuality by region, the
backlog of open orders, and how customers fare with late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import parse_order_ts, round_half_away, seconds_between
from shipwise.operators.delivery import order_shipments
from shipwise.schemas import LATE_STATUS, ON_TIME_STATUSES

Tables = dict[str, DataFrame]


def _orders(t: Tables, *cols: str) -> DataFrame:
    """Orders with a valid date, as ``order_ts``."""
    orders = t["orders"].select(F.col("id").alias("order_id"), parse_order_ts("order_date").alias("order_ts"), *cols)
    return orders.where(F.col("order_ts").isNotNull())


def daily_on_time_by_region(t: Tables) -> DataFrame:
    """Share of shipments on time (or early) per order region and order day."""
    joined = _orders(t, "order_region").join(t["shipping"].select("order_id", "delivery_status"), "order_id")
    per = joined.groupBy("order_region", F.to_date("order_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("delivery_status").isin(ON_TIME_STATUSES)).alias("on_time"),
        F.count_if(F.col("delivery_status") == LATE_STATUS).alias("late"),
    )
    return per.withColumn("on_time_share", F.col("on_time") / F.col("shipments"))


def open_orders_by_region_day(t: Tables) -> DataFrame:
    """Orders placed, shipped and still open at the end of each day, per region.

    Every order adds one on the day it is placed and takes it back on the day
    it ships; the running total goes over one row per region and day.
    """
    shipped = t["shipping"].select("order_id", parse_order_ts("ship_date").alias("ship_ts"))
    dates = _orders(t, "order_region").join(shipped.where(F.col("ship_ts").isNotNull()), "order_id").select(
        "order_region", F.to_date("order_ts").alias("placed_on"), F.to_date("ship_ts").alias("shipped_on"))
    waits = (F.col("shipped_on") > F.col("placed_on")).cast("int")
    event = lambda day, placed, shipped, change: F.struct(
        F.col(day).alias("day"), F.lit(placed).alias("placed"), F.lit(shipped).alias("shipped"), change.alias("change"))
    events = F.array(event("placed_on", 1, 0, waits), event("shipped_on", 0, 1, -waits))
    per_day = dates.select("order_region", F.inline(events)).groupBy("order_region", "day").agg(
        F.sum("placed").alias("placed"), F.sum("shipped").alias("shipped"), F.sum("change").alias("change"))
    up_to = Window.partitionBy("order_region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("order_region", "day", "placed", "shipped", F.sum("change").over(up_to).alias("open_orders"))


def reorder_after_late_delivery(t: Tables, days: int = 90) -> DataFrame:
    """Per delivery status, how many orders the customer followed with another
    one within ``days`` days.  Orders too recent to have been watched that
    long are left out."""
    orders = _orders(t, "customer_id")
    latest = orders.agg(F.max("order_ts").alias("latest"))
    times = orders.select("customer_id", "order_ts").distinct()
    by_time = Window.partitionBy("customer_id").orderBy("order_ts")
    following = times.withColumn("next_ts", F.lead("order_ts").over(by_time))
    followed = (
        orders.join(t["shipping"].select("order_id", "delivery_status"), "order_id")
        .crossJoin(F.broadcast(latest))
        .where(seconds_between(F.col("order_ts"), F.col("latest")) >= days * 86400)
        .join(following, ["customer_id", "order_ts"])
    )
    again = seconds_between(F.col("order_ts"), F.col("next_ts")) <= days * 86400
    per = followed.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("orders"), F.count_if(again).alias("reordered"))
    return per.withColumn("reorder_rate", F.col("reordered") / F.col("orders"))


def repeat_customer_late_exposure(t: Tables, min_run: int = 3) -> DataFrame:
    """Customers with at least ``min_run`` late orders in a row.

    The number of orders so far that weren't late is the same for all orders
    of a run, so it names the run; the run of a customer's last order has the
    highest such number.
    """
    joined = _orders(t, "customer_id").join(t["shipping"].select("order_id", "delivery_status"), "order_id")
    late = F.coalesce(F.col("delivery_status") == LATE_STATUS, F.lit(False))
    so_far = Window.partitionBy("customer_id").orderBy("order_ts", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        joined.withColumn("late", late).withColumn("run", F.count_if(~F.col("late")).over(so_far))
        .groupBy("customer_id", "run")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if("late").alias("late_orders"),
             F.max(F.when(F.col("late"), F.col("order_ts"))).alias("last_late_ts"))
    )
    return runs.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders"),
        F.max("late_orders").alias("longest_run"), F.max_by("late_orders", "run").alias("current_run"),
        F.max("last_late_ts").alias("last_late_ts"),
    ).where(F.col("longest_run") >= min_run)


def scheduled_vs_actual_by_market(t: Tables) -> DataFrame:
    """Actual against scheduled delivery days per destination market and mode."""
    per = order_shipments(t).groupBy("market", "shipping_mode").agg(
        F.sum("days_actual").cast("double").alias("total_days_actual"),
        F.sum("days_scheduled").cast("double").alias("total_days_scheduled"))
    scheduled = F.when(F.col("total_days_scheduled") != 0, F.col("total_days_scheduled"))
    ratio = round_half_away(F.try_divide(F.col("total_days_actual"), scheduled), 4)
    return per.withColumn("actual_vs_scheduled_ratio", ratio)


def inconsistent_line_amounts(t: Tables, tolerance: float = 0.005) -> DataFrame:
    """Lines whose sales aren't price times quantity, or whose total isn't
    sales less discount."""
    differs = lambda a, b: F.coalesce(F.abs(a - b) > tolerance, F.lit(False))
    tested = t["order_items"].select(
        F.col("id").alias("item_id"), "order_id", "product_id", "quantity", "item_price", "discount", "sales",
        "order_item_total",
        differs(F.col("sales"), F.col("item_price") * F.col("quantity")).alias("sales_wrong"),
        differs(F.col("order_item_total"), F.col("sales") - F.col("discount")).alias("total_wrong"))
    return tested.where(F.col("sales_wrong") | F.col("total_wrong"))
