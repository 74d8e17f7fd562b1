"""A five-order example worked out by hand.

Product P (category Shoes, 10.0) and product Q (category Tents, 50.0);
order 5 falls in a month recorded with one line per order and is removed.
"""

import pytest
from pyspark.sql import functions as F

from shipwise.operators import completeness as D
from shipwise.operators import delivery as A
from shipwise.operators import revenue as R
from shipwise.plans.load import build_warehouse, tables_before_month_removal
from shipwise.sources.export import drop_header_rows
from tests.helpers import export_frame

P = {"order_item_cardprod_id": "1", "product_card_id": "1", "product_category_id": "1", "category_id": "1",
     "category_name": "Shoes", "product_name": "P", "product_price": "10.0"}
Q = {"order_item_cardprod_id": "2", "product_card_id": "2", "product_category_id": "2", "category_id": "2",
     "category_name": "Tents", "product_name": "Q", "product_price": "50.0"}
ORDERS = [
    (1, "1/5/2017 9:00", "West", "Standard Class", 4, 6, 1, [(P, 1), (Q, 2), (P, 3)]),
    (2, "1/20/2017 14:30", "East", "Same Day", 0, 0, 0, [(P, 2), (Q, 1), (Q, 1)]),
    (3, "2/3/2017 8:15", "West", "First Class", 1, 2, 1, [(Q, 5), (P, 1), (P, 1)]),
    (4, "4/10/2017 23:59", "West", "Standard Class", 4, 3, 0, [(Q, 4), (Q, 2), (P, 4)]),
    (5, "10/1/2017 0:00", "East", "Second Class", 2, 5, 1, [(P, 1)]),
]


def _lines():
    item = 0
    for oid, date, region, mode, sched, actual, flag, lines in ORDERS:
        for product, qty in lines:
            item += 1
            yield {**product, "order_id": str(oid), "order_item_id": str(item), "order_date": date,
                   "order_region": region, "shipping_mode": mode, "days_for_shipment_scheduled": str(sched),
                   "days_for_shipping_real": str(actual), "late_delivery_risk": str(flag),
                   "delivery_status": "Late delivery" if flag else "Shipping on time",
                   "order_item_quantity": str(qty)}


@pytest.fixture(scope="module")
def raw(spark):
    return export_frame(spark, list(_lines()))


@pytest.fixture(scope="module")
def w(raw):
    return {k: v.cache() for k, v in build_warehouse(drop_header_rows(raw)).items()}


def test_month_removal(raw):
    t = tables_before_month_removal(drop_header_rows(raw))
    stats = D.monthly_items_per_order(t["orders"], t["order_items"])
    assert sorted((r.ym, r.items_per_order) for r in stats.collect()) == [
        ("2017-01", 3.0), ("2017-02", 3.0), ("2017-04", 3.0), ("2017-10", 1.0)]
    typical = D.typical_items_per_order(stats)
    assert typical.first().med == 3.0
    assert [r.ym for r in D.incomplete_months(stats, typical).collect()] == ["2017-10"]
    flagged = D.incomplete_months(stats, typical)
    assert [r.order_id for r in D.incomplete_month_orders(t["orders"], flagged).collect()] == [5]


def test_order_five_is_removed(w):
    assert sorted(r.id for r in w["orders"].collect()) == [1, 2, 3, 4]
    assert w["order_items"].where(F.col("order_id") == 5).count() == 0
    assert w["shipping"].where(F.col("order_id") == 5).count() == 0


def test_top_quantity_items(w):
    rows = A.top_quantity_items(w, k=3).collect()
    assert [(r.quantity, r.days_scheduled, r.days_actual, r.late_risk_rate) for r in rows] == [
        (5, 1.0, 2.0, 200.0), (4, 4.0, 3.0, 75.0), (4, 4.0, 3.0, 75.0)]
    assert [r.rank for r in rows] == [1, 2, 3]


def test_avg_late_risk_rate(w):
    assert A.avg_late_risk_rate(w).first().avg_late_risk_rate == 141.67


def test_shipping_mode_performance(w):
    rows = A.shipping_mode_performance(w).collect()
    assert [(r.shipping_mode, r.actual_vs_scheduled_ratio) for r in rows] == [
        ("First Class", 2.0), ("Standard Class", 1.125), ("Same Day", None)]
    labels = [r.ratio_label for r in A.shipping_mode_comparison(w).collect()]
    assert labels == ["2.00×", "1.12×"]


def test_monthly_late_risk(w):
    rows = A.monthly_late_risk(w).collect()
    assert [tuple(r) for r in rows] == [("2017-01", 1, 2, 0.5), ("2017-02", 1, 1, 1.0), ("2017-04", 0, 1, 0.0)]


def test_category_region_delay(w):
    rows = A.category_region_delay(w, min_orders=2).collect()
    assert [tuple(r) for r in rows] == [("Shoes", "West", 1.0, 3), ("Tents", "West", 0.25, 3)]
    top = A.worst_category_regions(w, k=1, min_orders=2).collect()
    assert [(r.rank, r.combo) for r in top] == [(1, "Shoes - West")]


def test_late_rate_by_mode(w):
    rows = A.late_rate_by_mode(w).collect()
    assert [tuple(r) for r in rows] == [("First Class", 100.0), ("Same Day", 0.0), ("Standard Class", 50.0)]


def test_revenue_and_forecast(w):
    risk = R.revenue_at_risk(w)
    assert tuple(risk.first()) == (870.0, 410.0, 47.13)
    monthly = R.monthly_revenue(w)
    assert [tuple(r) for r in monthly.orderBy("month_index").collect()] == [
        ("2017-01", 260.0, 140.0, 0), ("2017-02", 270.0, 270.0, 1), ("2017-04", 340.0, 0.0, 2)]
    fit = R.fit_revenue_trend(monthly).first()
    assert fit.slope == pytest.approx(40.0) and fit.intercept == pytest.approx(250.0)
    assert fit.r2 == pytest.approx(0.842105, abs=1e-6) and fit.n_months == 3
    fit_df = R.fit_revenue_trend(monthly)
    first = R.forecast_revenue_at_risk(fit_df, risk).orderBy("month_index").first()
    assert first.month_index == 3 and first.forecast_revenue == pytest.approx(370.0)
    assert first.forecast_at_risk == pytest.approx(174.381)
    summary = R.forecast_summary(fit_df, risk).first()
    assert summary.projected_at_risk == pytest.approx(3336.804) and summary.late_rate == 47.13
    series = R.revenue_risk_series(monthly, fit_df, risk).orderBy("month_index").collect()
    assert len(series) == 15 and series[2].revenue_at_risk == 0.0 and series[3].revenue_at_risk is None
    assert [r.is_forecast for r in series[:4]] == [False, False, False, True]
