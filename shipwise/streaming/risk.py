"""Monthly late risk as running state: every line's effect can be taken back.

The state is three logs of signed counts, to which each micro-batch adds what it
changes: lines with what they tell about customers and orders, complete lines per
customer, and dates and late flags per order.  A micro-batch looks its own items,
customers and orders up there and adds up the figures of the orders it affects,
as they were and as they are now.  The stored lines are read by a few columns and
never built again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.functions import lenient_int, not_blank
from shipwise.functions.text import parse_order_ts, year_month
from shipwise.operators.merge import BATCH, item_number

MICRO = "micro_batch"

# What the figures depend on: a customer's complete lines, an order's header
# (with the customer it names), and an order's shipment.
LINE = ["customer", "order_id", "owner", "order_date", "shipped", "late"]
LOGS = {
    "lines": f"item string, {BATCH} bigint, customer bigint, order_id bigint, owner bigint, order_date string, "
             "shipped bigint, late bigint, n bigint",
    "customers": "customer bigint, n bigint",
    # a header has an owner and a date, a shipment a late flag
    "orders": "order_id bigint, owner bigint, order_date string, late bigint, n bigint",
}


def _when_filled(columns: list[str], value: F.Column) -> F.Column:
    filled = F.lit(True)
    for c in columns:
        filled = filled & not_blank(c)
    return F.when(filled, value)


def line_facts(staged: DataFrame) -> DataFrame:
    """Each line's item, batch and ``LINE`` values; a value is NULL where the line
    lacks a field that its customer, order or shipment needs.  Lines without an
    item id are never replaced, so each stands under a name of its own."""
    customer = ["customer_id", "customer_segment", "customer_city", "customer_state", "customer_country", "market"]
    header = ["order_id", "order_customer_id", "order_date", "order_status"]
    shipment = ["order_id", "shipping_mode", "days_for_shipment_scheduled", "days_for_shipping_real",
                "delivery_status", "late_delivery_risk"]
    facts = staged.select(
        item_number().alias("item"), BATCH,
        _when_filled(customer, lenient_int("customer_id")).alias("customer"),
        _when_filled(header, lenient_int("order_id")).alias("order_id"),
        lenient_int("order_customer_id").alias("owner"), "order_date",
        _when_filled(shipment, lenient_int("order_id")).alias("shipped"),
        lenient_int("late_delivery_risk").alias("late"),
    )
    unnamed = F.concat(F.lit("line "), F.xxhash64(*LINE))
    return facts.select(
        F.coalesce(F.col("item").cast("string"), unnamed).alias("item"),
        F.when(F.col("item").isNotNull(), F.col(BATCH)).otherwise(0).alias(BATCH), *LINE)


def _add_up(rows: DataFrame) -> DataFrame:
    """One row for equal rows, with their counts added; none where nothing is left."""
    return rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n")).where("n != 0")


def _among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, keys.columns, "left_semi")


def changed_lines(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """What new lines add to the stored ones and, as negative counts, replace:
    of each item, the lines of its latest batch count."""
    fresh = _add_up(fresh.withColumn("n", F.lit(1).cast("bigint")))
    earlier = _add_up(_among(stored, fresh.select("item")))
    lines = fresh.unionByName(earlier)
    latest = lines.groupBy("item").agg(F.max(BATCH).alias("latest"))
    now = lines.join(latest, "item").where(F.col(BATCH) == F.col("latest")).drop("latest")
    return _add_up(now.unionByName(earlier.withColumn("n", -F.col("n"))))


def changed_customers(lines: DataFrame) -> DataFrame:
    return _add_up(lines.where("customer IS NOT NULL").select("customer", "n"))


def changed_orders(lines: DataFrame) -> DataFrame:
    nothing = F.lit(None)
    headers = lines.where("order_id IS NOT NULL").select(
        "order_id", "owner", "order_date", nothing.cast("bigint").alias("late"), "n")
    shipments = lines.where("shipped IS NOT NULL").select(
        F.col("shipped").alias("order_id"), nothing.cast("bigint").alias("owner"),
        nothing.cast("string").alias("order_date"), "late", "n")
    return _add_up(headers.unionByName(shipments))


def order_figures(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The smallest date text and late flag of every order that has both; dates
    count while their customer has a complete line."""
    known = _add_up(customers).select(F.col("customer").alias("owner"))
    rows = _add_up(orders)
    dates = _among(rows.where("late IS NULL"), known).groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    flags = rows.where("late IS NOT NULL").groupBy("order_id").agg(F.min("late").alias("late"))
    return dates.join(flags, "order_id")


def month_changes(spark: SparkSession, staged: DataFrame, batch_id: int, root: str) -> DataFrame:
    """Add a micro-batch of export lines to the state under ``root``; returns the
    orders and late orders that each month gains, or loses, by it."""
    def stored(name: str) -> DataFrame:
        schema = f"{LOGS[name]}, {MICRO} bigint"
        if not batch_id:
            return spark.createDataFrame([], LOGS[name])
        return spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col(MICRO) < batch_id).drop(MICRO)

    def add(name: str, rows: DataFrame) -> DataFrame:
        path = f"{root}/{name}/{MICRO}={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(LOGS[name]).parquet(path)

    lines = add("lines", changed_lines(line_facts(staged), stored("lines")))
    customers, orders = add("customers", changed_customers(lines)), add("orders", changed_orders(lines))
    if not batch_id:
        return _per_month(order_figures(orders, customers).withColumn("n", F.lit(1)))

    # Orders are affected by their own lines and by customers that appear or vanish.
    had = _add_up(_among(stored("customers"), customers.select("customer"))).withColumnRenamed("n", "had")
    turned = customers.join(had, "customer", "left").where("had IS NULL OR had + n = 0")
    waiting = _among(stored("orders"), turned.select(F.col("customer").alias("owner")))
    affected = orders.select("order_id").union(waiting.select("order_id")).distinct()
    before = _among(stored("orders"), affected)
    after = before.unionByName(orders)
    owners = after.select(F.col("owner").alias("customer")).distinct()
    known = _among(stored("customers"), owners)
    return _per_month(
        order_figures(before, known).withColumn("n", F.lit(-1)).unionByName(
            order_figures(after, known.unionByName(customers)).withColumn("n", F.lit(1))))


def _per_month(figures: DataFrame) -> DataFrame:
    return figures.groupBy(year_month(parse_order_ts("order_date")).alias("year_month")).agg(
        F.sum(F.col("late") * F.col("n")).alias("late_orders"), F.sum("n").alias("total_orders"))
