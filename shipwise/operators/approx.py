"""Sketch-based summaries for very large warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions import parse_order_ts, year_month

Tables = dict[str, DataFrame]


def approx_distinct_customers_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per month
    (relative standard deviation ``rsd``; 1% keeps estimates well inside 5%)."""
    orders = t["orders"].select("customer_id", year_month(parse_order_ts("order_date")).alias("ym"))
    return orders.where(F.col("ym").isNotNull()).groupBy("ym").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))


def approx_delay_percentiles_by_mode(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of delivery delay per
    mode (rank error at most 1 / ``accuracy`` of the rows), with the exact
    number of delays."""
    delay = (F.col("days_actual") - F.col("days_scheduled")).alias("delay")
    rows = t["shipping"].select("shipping_mode", delay).where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("shipping_mode").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per.select("shipping_mode", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_top_products_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    """The k products with the highest list-price revenue.

    Quantities are summed per product before the price is joined (one row
    per product and partition crosses the shuffle), so the figures are exact,
    which is inside any stated error; the top k is a bounded
    ``TakeOrderedAndProject``.
    """
    sold = t["order_items"].groupBy("product_id").agg(F.sum(F.col("quantity").cast("decimal(38,0)")).alias("quantity"))
    per = sold.join(t["products"].select(F.col("id").alias("product_id"), "product_price"), "product_id").select(
        "product_id", (F.col("product_price") * F.col("quantity").cast("double")).alias("approx_revenue"))
    return per.orderBy(F.col("approx_revenue").desc(), F.col("product_id")).limit(k)
