"""Column lists and table schemas of the export and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The 53 fields of the wide order-line export, in export order, as
# (column name, header text of the export file).
EXPORT_FIELDS: list[tuple[str, str]] = [
    ("type", "Type"),
    ("days_for_shipping_real", "Days for shipping (real)"),
    ("days_for_shipment_scheduled", "Days for shipment (scheduled)"),
    ("benefit_per_order", "Benefit per order"),
    ("sales_per_customer", "Sales per customer"),
    ("delivery_status", "Delivery Status"),
    ("late_delivery_risk", "Late_delivery_risk"),
    ("category_id", "Category Id"),
    ("category_name", "Category Name"),
    ("customer_city", "Customer City"),
    ("customer_country", "Customer Country"),
    ("customer_email", "Customer Email"),
    ("customer_fname", "Customer Fname"),
    ("customer_id", "Customer Id"),
    ("customer_lname", "Customer Lname"),
    ("customer_password", "Customer Password"),
    ("customer_segment", "Customer Segment"),
    ("customer_state", "Customer State"),
    ("customer_street", "Customer Street"),
    ("customer_zipcode", "Customer Zipcode"),
    ("department_id", "Department Id"),
    ("department_name", "Department Name"),
    ("latitude", "Latitude"),
    ("longitude", "Longitude"),
    ("market", "Market"),
    ("order_city", "Order City"),
    ("order_country", "Order Country"),
    ("order_customer_id", "Order Customer Id"),
    ("order_date", "order date (DateOrders)"),
    ("order_id", "Order Id"),
    ("order_item_cardprod_id", "Order Item Cardprod Id"),
    ("order_item_discount", "Order Item Discount"),
    ("order_item_discount_rate", "Order Item Discount Rate"),
    ("order_item_id", "Order Item Id"),
    ("order_item_product_price", "Order Item Product Price"),
    ("order_item_profit_ratio", "Order Item Profit Ratio"),
    ("order_item_quantity", "Order Item Quantity"),
    ("sales", "Sales"),
    ("order_item_total", "Order Item Total"),
    ("order_profit_per_order", "Order Profit Per Order"),
    ("order_region", "Order Region"),
    ("order_state", "Order State"),
    ("order_status", "Order Status"),
    ("order_zipcode", "Order Zipcode"),
    ("product_card_id", "Product Card Id"),
    ("product_category_id", "Product Category Id"),
    ("product_description", "Product Description"),
    ("product_image", "Product Image"),
    ("product_name", "Product Name"),
    ("product_price", "Product Price"),
    ("product_status", "Product Status"),
    ("shipping_date", "shipping date (DateOrders)"),
    ("shipping_mode", "Shipping Mode"),
]

EXPORT_COLUMNS: list[str] = [name for name, _ in EXPORT_FIELDS]
HEADER_TEXT: dict[str, str] = dict(EXPORT_FIELDS)

EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS])

# Numeric export columns and the type the load gives them: integers are
# 64-bit, everything else is a double.
INT_COLUMNS: list[str] = [
    "late_delivery_risk", "category_id", "customer_id", "department_id",
    "order_customer_id", "order_id", "order_item_cardprod_id", "order_item_id",
    "order_item_quantity", "product_card_id", "product_category_id",
]
REAL_COLUMNS: list[str] = [
    "days_for_shipping_real", "days_for_shipment_scheduled", "benefit_per_order",
    "order_item_discount", "order_item_discount_rate", "order_item_product_price",
    "order_item_profit_ratio", "sales", "order_item_total", "order_profit_per_order",
    "product_price",
]
# The typed columns in export order.
NUMERIC_COLUMNS: list[str] = [c for c in EXPORT_COLUMNS if c in INT_COLUMNS or c in REAL_COLUMNS]


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


L, D, S = T.LongType(), T.DoubleType(), T.StringType()

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("id", L, True), ("category_name", S, True)),
    "departments": _schema(("id", L, True), ("department_name", S, True)),
    "customers": _schema(
        ("id", L, True), ("segment", S, True), ("city", S, True), ("state", S, True),
        ("country", S, True), ("market", S, True),
    ),
    "products": _schema(
        ("id", L, True), ("category_id", L, True), ("department_id", L, True),
        ("product_name", S, True), ("product_price", D, True),
    ),
    "orders": _schema(
        ("id", L, True), ("customer_id", L, True), ("order_date", S, True),
        ("order_status", S, True), ("order_region", S, True), ("order_country", S, True),
        ("market", S, True), ("profit_per_order", D, True),
    ),
    "order_items": _schema(
        ("id", L, True), ("order_id", L, True), ("product_id", L, True), ("quantity", L, True),
        ("item_price", D, True), ("discount", D, True), ("discount_rate", D, True),
        ("sales", D, True), ("item_profit", D, True), ("profit_ratio", D, True),
        ("order_item_total", D, True),
    ),
    "shipping": _schema(
        ("id", L, True), ("order_id", L, True), ("shipping_mode", S, True), ("ship_date", S, True),
        ("days_scheduled", D, True), ("days_actual", D, True), ("delivery_status", S, True),
        ("late_delivery_risk", L, True),
    ),
}

TABLE_NAMES: list[str] = list(TABLE_SCHEMAS)

# Columns each table declares NOT NULL.
NOT_NULL_COLUMNS: dict[str, list[str]] = {
    "categories": ["category_name"],
    "departments": ["department_name"],
    "customers": ["segment", "city", "state", "country", "market"],
    "products": ["category_id", "department_id", "product_name", "product_price"],
    "orders": ["customer_id", "order_date", "order_status"],
    "order_items": ["order_id", "product_id", "quantity"],
    "shipping": ["order_id", "shipping_mode", "delivery_status", "late_delivery_risk"],
}

# The four standard shipping modes in report order, and the delivery status
# text that marks a late shipment.
STANDARD_MODES: list[str] = ["First Class", "Same Day", "Second Class", "Standard Class"]
LATE_STATUS = "Late delivery"
ON_TIME_STATUSES = ["Shipping on time", "Advance shipping"]
