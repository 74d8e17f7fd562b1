"""Normalisation of the staged export into the seven warehouse tables.

Every builder takes the staged rows (header copies removed, 53 text
columns).  A row reaches a table only when the fields that table requires
are non-blank (NULL or ''; a single space is not blank).  Keys are cast
before grouping, so '0933' and '933' are one key, and each attribute is the
minimum of its column over the qualifying rows, column by column: the result
may mix values from different lines, exactly as the load has always done.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions import lenient_int, lenient_real, not_blank
from shipwise.operators.ids import assign_dense_ids
from shipwise.schemas import NUMERIC_COLUMNS, INT_COLUMNS


def require_non_blank(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows where every listed column is neither NULL nor ''."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & not_blank(c)
    return df.where(cond)


def distinct_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """The different complete rows of some columns.

    Customers and products are repeated on many lines.  Equal texts are
    dropped by hash before anything is typed or compared, so minima of texts,
    which Spark finds by sorting, are taken over few rows.
    """
    rows = require_non_blank(df, required).groupBy(*required).agg(F.count(F.lit(1)).alias("n_lines"))
    # The count, always above 0, keeps Spark from leaving this step out before a minimum.
    return rows.where("n_lines > 0").drop("n_lines")


def cast_export_numbers(staged: DataFrame) -> DataFrame:
    """The 22 numeric export columns typed leniently (integers as bigint,
    the rest as double), one row per staged row."""
    return staged.select(*[
        (lenient_int(c) if c in INT_COLUMNS else lenient_real(c)).alias(c) for c in NUMERIC_COLUMNS
    ])


def catalog_rows(staged: DataFrame) -> DataFrame:
    """The different texts of categories, departments and products.

    Lines repeat them for every sale, so the three builders below find the same
    rows here as in all lines, in one pass over these.
    """
    return staged.select("category_id", "category_name", "department_id", "department_name", "product_card_id",
                         "product_category_id", "product_name", "product_price").distinct()


def build_categories(staged: DataFrame) -> DataFrame:
    """Distinct (id, name) pairs; one id may carry several names."""
    rows = distinct_rows(staged, ["category_id", "category_name"])
    return rows.select(lenient_int("category_id").alias("id"), F.col("category_name")).distinct()


def build_departments(staged: DataFrame) -> DataFrame:
    """One row per department id with its smallest name."""
    rows = distinct_rows(staged, ["department_id", "department_name"])
    return rows.groupBy(lenient_int("department_id").alias("id")).agg(
        F.min("department_name").alias("department_name"))


def build_customers(staged: DataFrame) -> DataFrame:
    """One row per customer id from its complete rows."""
    req = ["customer_id", "customer_segment", "customer_city", "customer_state", "customer_country", "market"]
    rows = distinct_rows(staged, req)
    return rows.groupBy(lenient_int("customer_id").alias("id")).agg(
        F.min("customer_segment").alias("segment"),
        F.min("customer_city").alias("city"),
        F.min("customer_state").alias("state"),
        F.min("customer_country").alias("country"),
        F.min("market").alias("market"),
    )


def build_products(staged: DataFrame) -> DataFrame:
    """One row per product card id from complete rows priced at 0 or more."""
    req = ["product_card_id", "product_category_id", "department_id", "product_name", "product_price"]
    rows = distinct_rows(staged, req).where(lenient_real("product_price") >= 0)
    return rows.groupBy(lenient_int("product_card_id").alias("id")).agg(
        F.min(lenient_int("product_category_id")).alias("category_id"),
        F.min(lenient_int("department_id")).alias("department_id"),
        F.min("product_name").alias("product_name"),
        F.min(lenient_real("product_price")).alias("product_price"),
    )


_ORDER_FIELDS = ["order_date", "order_status", "order_region", "order_country", "market"]


def build_orders(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order id whose customer exists.

    Lines with the same header texts are first collapsed, so that a customer
    with a large share of all lines reaches the customer semi-join as a handful
    of rows per order; minima compose, so the result is unchanged.
    """
    header = ["order_id", "order_customer_id", *_ORDER_FIELDS]
    rows = require_non_blank(staged, ["order_id", "order_customer_id", "order_date", "order_status"])
    per_header = rows.select(*header, lenient_real("order_profit_per_order").alias("profit_per_order")).groupBy(*header).agg(
        F.min("profit_per_order").alias("profit_per_order"))
    typed = per_header.select(lenient_int("order_id").alias("id"), lenient_int("order_customer_id").alias("customer_id"),
                              *_ORDER_FIELDS, "profit_per_order")
    known = typed.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return known.groupBy("id").agg(
        F.min("customer_id").alias("customer_id"),
        *[F.min(c).alias(c) for c in _ORDER_FIELDS],
        F.min("profit_per_order").alias("profit_per_order"),
    )


_ITEM_VALUES = [
    ("item_price", "order_item_product_price"),
    ("discount", "order_item_discount"),
    ("discount_rate", "order_item_discount_rate"),
    ("sales", "sales"),
    ("item_profit", "benefit_per_order"),
    ("profit_ratio", "order_item_profit_ratio"),
    ("order_item_total", "order_item_total"),
]


def order_item_rows(staged: DataFrame, checked: bool = True, keep: dict[str, str] | None = None,
                    extra: dict | None = None) -> DataFrame:
    """Typed order lines that pass the line rules, before the order check.

    With ``checked=False`` the rules are not applied (the rejected-lines
    report applies them itself); ``keep`` carries raw columns under new
    names and ``extra`` adds computed columns.
    """
    rows = staged
    if checked:
        rows = require_non_blank(rows, ["order_item_id", "order_id", "order_item_cardprod_id", "order_item_quantity"])
        rows = rows.where(lenient_int("order_item_quantity") > 0)
    return rows.select(
        *[F.col(src).alias(name) for name, src in (keep or {}).items()],
        *[expr.alias(name) for name, expr in (extra or {}).items()],
        lenient_int("order_item_id").alias("id"),
        lenient_int("order_id").alias("order_id"),
        lenient_int("order_item_cardprod_id").alias("product_id"),
        lenient_int("order_item_quantity").alias("quantity"),
        *[lenient_real(src).alias(name) for name, src in _ITEM_VALUES],
    )


ITEM_COLUMNS = ["id", "order_id", "product_id", "quantity"] + [n for n, _ in _ITEM_VALUES]


def build_order_items(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """One typed row per qualifying line of an existing order; repeated
    rows and repeated ids all stay, and the product need not exist."""
    lines = order_item_rows(staged)
    return lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select(*ITEM_COLUMNS)


def build_shipping(staged: DataFrame, orders: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """One row per order with its mode, day counts, status and late flag,
    numbered 1..n by ascending order id."""
    return number_shipments(shipments(staged, orders), n_buckets)


def number_shipments(rows: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Shipments with their ``id``, counted by ascending order id."""
    return assign_dense_ids(rows, "order_id", "id", n_buckets).select("id", *SHIPMENT_COLUMNS)


SHIPMENT_COLUMNS = ["order_id", "shipping_mode", "ship_date", "days_scheduled", "days_actual", "delivery_status",
                    "late_delivery_risk"]


def shipments(staged: DataFrame, orders: DataFrame) -> DataFrame:
    """The shipment of every order that has one, not yet numbered.

    The lines are aggregated per order first and only then semi-joined to
    ``orders``: the filter is on the grouping key, so the order does not
    matter for the result, and the join sees one row per order.
    """
    req = ["order_id", "shipping_mode", "days_for_shipment_scheduled", "days_for_shipping_real",
           "delivery_status", "late_delivery_risk"]
    rows = require_non_blank(staged, req)
    per_order = rows.groupBy(lenient_int("order_id").alias("order_id")).agg(
        F.min("shipping_mode").alias("shipping_mode"),
        F.min("shipping_date").alias("ship_date"),
        F.min(lenient_real("days_for_shipment_scheduled")).alias("days_scheduled"),
        F.min(lenient_real("days_for_shipping_real")).alias("days_actual"),
        F.min("delivery_status").alias("delivery_status"),
        F.min(lenient_int("late_delivery_risk")).alias("late_delivery_risk"),
    )
    return per_order.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi").select(*SHIPMENT_COLUMNS)


def resolve_categories(categories: DataFrame) -> DataFrame:
    """Load rule: an id with several names keeps the smallest name."""
    return categories.groupBy("id").agg(F.min("category_name").alias("category_name"))


def item_id_groups(items: DataFrame) -> DataFrame:
    """One row per item id: its smallest values, its row count and whether its rows
    differ.  They are all equal exactly when each column's smallest and largest
    value agree and the same columns are NULL in all of them, so this one
    aggregation serves both load rules below.  It keeps numbers only, which Spark
    aggregates by hash; rows compared as a whole would be sorted first.
    """
    values = ITEM_COLUMNS[1:]
    nulls = reduce(Column.__add__, [F.col(c).isNull().cast("bigint") * 2**i for i, c in enumerate(values)])
    groups = items.select(*ITEM_COLUMNS, nulls.alias("nulls")).groupBy("id").agg(
        *[F.min(c).alias(c) for c in values], F.min("nulls").alias("nulls"),
        *[F.max(c).alias(f"max_{c}") for c in [*values, "nulls"]], F.count(F.lit(1)).alias("n_rows"))
    equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"max_{c}")) for c in [*values, "nulls"]])
    return groups.select("id", *values, "n_rows", (~equal).alias("conflicting"))


def resolve_order_items(items: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Load rule: rows equal in all eleven columns count once, and an item
    id whose rows differ in any column is left out with all its rows."""
    groups = item_id_groups(items) if groups is None else groups
    return groups.where("NOT conflicting").select(*ITEM_COLUMNS)


def conflicting_item_ids(items: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Item ids whose rows differ in some column (left out by the load)."""
    groups = item_id_groups(items) if groups is None else groups
    return groups.where("conflicting").select("id", "n_rows")
