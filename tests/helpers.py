"""Small builders for hand-made export rows used by the tests."""

from __future__ import annotations

import datetime
import decimal
import math

from pyspark.sql import DataFrame, SparkSession

from shipwise.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA

# Defaults for a complete, valid export line (made up for the tests); each
# test overrides the fields it is about.
DEFAULT_LINE = {
    "type": "DEBIT", "days_for_shipping_real": "4", "days_for_shipment_scheduled": "4",
    "benefit_per_order": "1.0", "sales_per_customer": "", "delivery_status": "Shipping on time",
    "late_delivery_risk": "0", "category_id": "1", "category_name": "Shoes", "customer_city": "Town",
    "customer_country": "Land", "customer_email": "", "customer_fname": "", "customer_id": "1",
    "customer_lname": "", "customer_password": "", "customer_segment": "Consumer", "customer_state": "ST",
    "customer_street": "", "customer_zipcode": "", "department_id": "1", "department_name": "Outdoor",
    "latitude": "", "longitude": "", "market": "Europe", "order_city": "", "order_country": "Land",
    "order_customer_id": "1", "order_date": "1/5/2017 9:00", "order_id": "1", "order_item_cardprod_id": "1",
    "order_item_discount": "0", "order_item_discount_rate": "0", "order_item_id": "1",
    "order_item_product_price": "10.0", "order_item_profit_ratio": "0.1", "order_item_quantity": "1",
    "sales": "10.0", "order_item_total": "10.0", "order_profit_per_order": "1.0", "order_region": "West",
    "order_state": "", "order_status": "COMPLETE", "order_zipcode": "", "product_card_id": "1",
    "product_category_id": "1", "product_description": "", "product_image": "", "product_name": "P",
    "product_price": "10.0", "product_status": "0", "shipping_date": "1/9/2017 9:00",
    "shipping_mode": "Standard Class",
}


def export_frame(spark: SparkSession, lines: list[dict]) -> DataFrame:
    rows = [tuple({**DEFAULT_LINE, **line}.get(c) for c in EXPORT_COLUMNS) for line in lines]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


def norm(v):
    """Comparable form of a result value: floats to 9 significant digits."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
