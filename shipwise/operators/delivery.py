"""Delivery-performance analyses over the warehouse tables.

``t`` is the dict of the seven tables.  The joins follow the grain of each
question: order-level measures join orders to shipping (1:1 on the order
id); line-level measures add order_items, which weights by line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import (
    exact_sum, parse_order_ts, round_half_away, round_half_even, seconds_between, year_month,
)
from shipwise.schemas import LATE_STATUS, STANDARD_MODES

Tables = dict[str, DataFrame]


def _ratio(num, den):
    """num / den as a double, NULL when den is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def order_shipments(t: Tables, require_customer: bool = True) -> DataFrame:
    """One row per order that has a shipping row, with the shipping columns.
    Reads the stored join where ``t`` holds one (see :func:`shared_results`)."""
    joined = t.get("order_shipments")
    if joined is not None:
        return joined.where("has_customer") if require_customer else joined
    orders = t["orders"]
    if require_customer:  # a semi-join: customers adds no column
        orders = orders.join(t["customers"].select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    ship = t["shipping"].withColumnRenamed("id", "shipping_id")
    return orders.withColumnRenamed("id", "order_id").join(ship, "order_id")


def shared_results(t: Tables) -> Tables:
    """What several analyses start from, to be stored and added to ``t``: orders
    with their shipments, and the delays per category and region."""
    known = t["customers"].select(F.col("id").alias("customer_id"), F.lit(True).alias("has_customer"))
    return {
        "order_shipments": order_shipments(t, False).join(known, "customer_id", "left").fillna(False, "has_customer"),
        "category_region_groups": _category_region_groups(t),
    }


def top_quantity_items(t: Tables, k: int = 10) -> DataFrame:
    """The k order lines with the largest quantities, with the actual over
    scheduled delivery days as a percentage (a duration ratio that can
    exceed 100).  Ties: lower late flag first, then lower item id."""
    lines = order_shipments(t).join(
        t["order_items"].select(F.col("id").alias("item_id"), "order_id", "quantity"), "order_id")
    top = lines.orderBy(F.col("quantity").desc_nulls_last(), F.col("late_delivery_risk").asc_nulls_first(),
                        F.col("item_id").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("quantity").desc_nulls_last(), F.col("late_delivery_risk").asc_nulls_first(),
                       F.col("item_id").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "item_id", "order_id", "quantity",
        "days_scheduled", "days_actual",
        (_ratio(F.col("days_actual"), F.col("days_scheduled")) * 100).alias("late_risk_rate"),
    )


def avg_late_risk_rate(t: Tables) -> DataFrame:
    """Mean over orders of actual / scheduled days, x 100, rounded half away
    from zero to 2 decimals.  Orders with 0 scheduled days drop out."""
    ratio = _ratio(F.col("days_actual"), F.col("days_scheduled"))
    return order_shipments(t).agg(round_half_away(F.avg(ratio) * 100, 2).alias("avg_late_risk_rate"))


def shipping_mode_performance(t: Tables) -> DataFrame:
    """Total actual and scheduled days per shipping mode and their ratio
    (rounded half away from zero to 4 decimals; NULL for a zero schedule),
    highest ratio first."""
    per_mode = order_shipments(t).groupBy("shipping_mode").agg(
        F.sum("days_actual").alias("total_days_actual"),
        F.sum("days_scheduled").alias("total_days_scheduled"),
    )
    ratio = round_half_away(_ratio(F.col("total_days_actual"), F.col("total_days_scheduled")), 4)
    return per_mode.withColumn("actual_vs_scheduled_ratio", ratio).orderBy(
        F.col("actual_vs_scheduled_ratio").desc_nulls_last(), F.col("shipping_mode").asc_nulls_last())


def shipping_mode_comparison(t: Tables) -> DataFrame:
    """Chart data: modes with a ratio, the larger of the two totals and a
    label such as '2.00×' (ratio rounded half to even to 2 decimals)."""
    perf = shipping_mode_performance(t).where(F.col("actual_vs_scheduled_ratio").isNotNull())
    label = F.concat(F.format_string("%.2f", round_half_even(F.col("actual_vs_scheduled_ratio"), 2)), F.lit("×"))
    return perf.select(
        "*", F.greatest("total_days_actual", "total_days_scheduled").alias("max_days"), label.alias("ratio_label"),
    ).orderBy(F.col("actual_vs_scheduled_ratio").desc_nulls_last(), F.col("shipping_mode").asc_nulls_last())


def monthly_late_risk(t: Tables) -> DataFrame:
    """Per order month: orders flagged late, all orders, and their share
    (rounded half away from zero to 2 decimals).  Unparseable dates form
    one NULL month."""
    per_month = order_shipments(t, False).groupBy(year_month(parse_order_ts("order_date")).alias("year_month")).agg(
        F.sum("late_delivery_risk").cast("bigint").alias("late_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return late_share(per_month).orderBy(F.col("year_month").asc_nulls_first())


def late_share(counts: DataFrame) -> DataFrame:
    """Add ``late_risk``, the share of ``late_orders`` in ``total_orders``."""
    return counts.withColumn(
        "late_risk", round_half_away(F.col("late_orders").cast("double") / F.col("total_orders"), 2))


def product_categories(t: Tables) -> DataFrame:
    """product_id -> category_name, joined at product grain (small) so the
    line-level rows need one join for both."""
    return t["products"].select(F.col("id").alias("product_id"), "category_id").join(
        t["categories"].select(F.col("id").alias("category_id"), "category_name"), "category_id"
    ).select("product_id", "category_name")


def _category_region_groups(t: Tables) -> DataFrame:
    if "category_region_groups" in t:
        return t["category_region_groups"]
    # order-level join first (1:1 on the order id), then the lines, then the
    # product's category: line rows are shuffled twice, by order and by product
    per_order = order_shipments(t, False).select(
        "order_id", F.col("order_region").alias("region"), "days_actual", "days_scheduled")
    lines = (
        per_order.join(t["order_items"].select("order_id", "product_id"), "order_id")
        .join(product_categories(t), "product_id")
    )
    return lines.groupBy("category_name", "region").agg(
        F.avg(F.col("days_actual") - F.col("days_scheduled")).alias("avg_delay"),
        F.countDistinct("order_id").alias("number_of_orders"),
    )


def _category_region_order():
    return [F.col("avg_delay").desc_nulls_last(), F.col("category_name").asc_nulls_last(),
            F.col("region").asc_nulls_last()]


def category_region_delay(t: Tables, min_orders: int = 10) -> DataFrame:
    """Mean line delay (actual - scheduled days) per category name and
    order region for groups with at least ``min_orders`` distinct orders,
    longest first, rounded half to even to 2 decimals after sorting."""
    groups = _category_region_groups(t).where(F.col("number_of_orders") >= min_orders)
    return groups.orderBy(*_category_region_order()).select(
        "category_name", "region", round_half_even(F.col("avg_delay"), 2).alias("avg_delay"), "number_of_orders")


def worst_category_regions(t: Tables, k: int = 15, min_orders: int = 10) -> DataFrame:
    """The first k rows of :func:`category_region_delay` with a chart label."""
    groups = _category_region_groups(t).where(F.col("number_of_orders") >= min_orders)
    top = groups.orderBy(*_category_region_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_category_region_order())).cast("bigint").alias("rank"),
        "category_name", "region", round_half_even(F.col("avg_delay"), 2).alias("avg_delay"), "number_of_orders",
        F.concat(F.col("category_name"), F.lit(" - "), F.col("region")).alias("combo"),
    )


def late_rate_by_mode(t: Tables, modes: list[str] | None = None) -> DataFrame:
    """Percentage of shipments whose status is exactly 'Late delivery', for
    each listed mode that has shipments, in the listed order (one pass)."""
    modes = modes or STANDARD_MODES
    order = F.array_position(F.array(*[F.lit(m) for m in modes]), F.col("shipping_mode"))
    per_mode = t["shipping"].where(F.col("shipping_mode").isin(modes)).groupBy("shipping_mode").agg(
        F.count_if(F.col("delivery_status") == LATE_STATUS).alias("late"), F.count(F.lit(1)).alias("n"))
    return per_mode.orderBy(order).select(
        "shipping_mode", (F.col("late").cast("double") * 100.0 / F.col("n")).alias("late_rate"))


def _lead_seconds(t: Tables) -> DataFrame:
    joined = t["shipping"].select("order_id", "shipping_mode", "days_actual", "ship_date").join(
        t["orders"].select(F.col("id").alias("order_id"), "order_date"), "order_id")
    return joined.select(
        "order_id", "shipping_mode", "days_actual",
        parse_order_ts("order_date").alias("order_ts"), parse_order_ts("ship_date").alias("ship_ts"),
    ).withColumn("lead_seconds", seconds_between(F.col("order_ts"), F.col("ship_ts")))


def order_lead_time(t: Tables) -> DataFrame:
    """Hours from placing each shipped order to shipping it, from the
    stored date texts; negative lead times are kept."""
    return _lead_seconds(t).select(
        "order_id", "shipping_mode", "days_actual", "order_ts", "ship_ts",
        (F.col("lead_seconds").cast("double") / 3600.0).alias("lead_hours"))


def lead_time_by_mode(t: Tables) -> DataFrame:
    """Lead-time statistics per shipping mode.  Averages are taken over
    whole seconds, so they do not depend on the order of the rows."""
    secs = F.col("lead_seconds")
    return _lead_seconds(t).groupBy("shipping_mode").agg(
        F.count(secs).alias("orders"),
        (F.avg(secs) / 3600.0).alias("avg_lead_hours"),
        (F.min(secs).cast("double") / 3600.0).alias("min_lead_hours"),
        (F.max(secs).cast("double") / 3600.0).alias("max_lead_hours"),
        F.count_if(secs < 0).alias("negative_leads"),
    )


def late_rate_by_month_mode(t: Tables) -> DataFrame:
    """Per order month and shipping mode: late by the flag and late by the
    status text, side by side.  Orders without a month are left out."""
    joined = t["orders"].select(F.col("id").alias("order_id"), "order_date").join(
        t["shipping"].select("order_id", "shipping_mode", "delivery_status", "late_delivery_risk"), "order_id")
    ym = year_month(parse_order_ts("order_date"))
    per = joined.withColumn("ym", ym).where(F.col("ym").isNotNull()).groupBy("ym", "shipping_mode").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("late_delivery_risk").cast("bigint").alias("late_flagged"),
        F.count_if(F.col("delivery_status") == LATE_STATUS).alias("late_status"),
    )
    return per.select(
        "*", (F.col("late_flagged") / F.col("orders")).alias("flag_rate"),
        (F.col("late_status") / F.col("orders")).alias("status_rate"))


def late_risk_by_customer_segment(t: Tables) -> DataFrame:
    """Share of orders flagged late per customer segment."""
    joined = (
        t["orders"].select(F.col("id").alias("order_id"), "customer_id")
        .join(t["customers"].select(F.col("id").alias("customer_id"), "segment"), "customer_id")
        .join(t["shipping"].select("order_id", "late_delivery_risk"), "order_id")
    )
    per = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("late_delivery_risk").cast("bigint").alias("late_orders"))
    return per.withColumn("late_rate", F.col("late_orders") / F.col("orders"))


def loss_making_orders_by_market(t: Tables) -> DataFrame:
    """Per destination market: orders, loss-making orders and their total loss."""
    loss = F.col("profit_per_order") < 0
    per = t["orders"].groupBy("market").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(loss).alias("loss_orders"),
        F.coalesce(exact_sum(F.when(loss, F.col("profit_per_order"))), F.lit(0.0)).alias("total_loss"),
    )
    return per.withColumn("loss_share", F.col("loss_orders") / F.col("orders"))


def delivery_status_mix(t: Tables) -> DataFrame:
    """Share of each delivery status within each shipping mode."""
    per = t["shipping"].groupBy("shipping_mode", "delivery_status").agg(F.count(F.lit(1)).alias("shipments"))
    mode_total = F.sum("shipments").over(Window.partitionBy("shipping_mode"))
    return per.withColumn("share", F.col("shipments") / mode_total)


def late_rate_by_product(t: Tables) -> DataFrame:
    """Per product: its lines, the lines of orders flagged late, and the share."""
    per = t["order_items"].select("order_id", "product_id").join(
        t["shipping"].select("order_id", "late_delivery_risk"), "order_id"
    ).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("late_delivery_risk") == 1).alias("late_lines"))
    names = t["products"].select(F.col("id").alias("product_id"), "product_name")
    per = per.join(names, "product_id").select("product_id", "product_name", "lines", "late_lines")
    return per.withColumn("late_rate", F.col("late_lines") / F.col("lines"))


def late_rate_by_region(t: Tables) -> DataFrame:
    """Per order region: shipped orders, orders flagged late, orders whose
    status is 'Late delivery', both shares, and the mean delay in days
    (actual - scheduled) over orders with both day counts."""
    per_order = t["orders"].select(F.col("id").alias("order_id"), "order_region").join(
        t["shipping"].select("order_id", "late_delivery_risk", "delivery_status", "days_actual", "days_scheduled"),
        "order_id")
    per = per_order.groupBy("order_region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("late_delivery_risk") == 1).alias("late_flagged"),
        F.count_if(F.col("delivery_status") == LATE_STATUS).alias("late_status"),
        F.avg(F.col("days_actual") - F.col("days_scheduled")).alias("avg_delay"),
    )
    return per.select(
        "order_region", "orders", "late_flagged", "late_status",
        (F.col("late_flagged") / F.col("orders")).alias("flag_rate"),
        (F.col("late_status") / F.col("orders")).alias("status_rate"),
        round_half_even(F.col("avg_delay"), 4).alias("avg_delay"),
    )
