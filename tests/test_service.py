"""Service analyses against plain Python over small made-up tables."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from shipwise.operators import revenue as R
from shipwise.operators import service as SV

STATUSES = ["Late delivery", "Shipping on time", "Advance shipping", "Shipping canceled", None]


def _text(ts):
    return None if ts is None else f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02d}"


@pytest.fixture(scope="module")
def orders():
    """(id, customer, region, placed, status, shipped); some lack a date or a shipment."""
    draw, rows = random.Random(5), []
    for i in range(400):
        placed = dt.datetime(2017, 3, 1) + dt.timedelta(minutes=draw.randrange(200_000))
        shipped = placed + dt.timedelta(hours=draw.randrange(-30, 200))
        rows.append((i, draw.randrange(25), draw.choice(["North", "north", "", None]),
                     placed if i % 17 else None, draw.choice(STATUSES), shipped if i % 13 else None))
    return rows


@pytest.fixture(scope="module")
def tables(spark, orders):
    return {
        "orders": spark.createDataFrame([(i, c, r, _text(p)) for i, c, r, p, _, _ in orders],
                                        "id long, customer_id long, order_region string, order_date string"),
        "shipping": spark.createDataFrame([(i, s, _text(d)) for i, _, _, _, s, d in orders if i % 11],
                                          "order_id long, delivery_status string, ship_date string"),
    }


def test_daily_on_time(tables, orders):
    seen = defaultdict(list)
    for i, _, region, placed, status, _ in orders:
        if i % 11 and placed:
            seen[region, placed.date()].append(status)
    expected = {
        k: (len(v), sum(s in STATUSES[1:3] for s in v), v.count(STATUSES[0])) for k, v in seen.items()}
    found = SV.daily_on_time_by_region(tables).collect()
    assert {(r.order_region, r.day): (r.shipments, r.on_time, r.late) for r in found} == expected
    assert all(r.on_time_share == r.on_time / r.shipments for r in found)


def test_open_orders(tables, orders):
    joined = [(r, p.date(), s.date()) for i, _, r, p, _, s in orders if i % 11 and p and s]
    expected = {}
    for region, day in {(r, d) for r, p, s in joined for d in (p, s)}:
        own = [(p, s) for r, p, s in joined if r == region]
        expected[region, day] = (sum(p == day for p, _ in own), sum(s == day for _, s in own),
                                 sum(p <= day < s for p, s in own))
    found = SV.open_orders_by_region_day(tables).collect()
    assert {(r.order_region, r.day): (r.placed, r.shipped, r.open_orders) for r in found} == expected


def test_reorders(tables, orders):
    days = dt.timedelta(days=20)
    dated = [o for o in orders if o[3]]
    latest, seen = max(o[3] for o in dated), defaultdict(list)
    for i, customer, _, placed, status, _ in dated:
        if i % 11 and placed + days <= latest:
            seen[status].append(any(c == customer and placed < p <= placed + days for _, c, _, p, _, _ in dated))
    found = SV.reorder_after_late_delivery(tables, 20).collect()
    assert {r.delivery_status: (r.orders, r.reordered) for r in found} == {k: (len(v), sum(v)) for k, v in seen.items()}


def test_late_runs(tables, orders):
    by_customer = defaultdict(list)
    for i, customer, _, placed, status, _ in orders:
        if i % 11 and placed:
            by_customer[customer].append((placed, i, status == STATUSES[0]))
    expected = {}
    for customer, own in by_customer.items():
        longest = run = 0
        for _, _, late in sorted(own):
            run = run + 1 if late else 0
            longest = max(longest, run)
        if longest >= 2:
            late = [p for p, _, is_late in own if is_late]
            expected[customer] = (len(own), len(late), longest, run, max(late))
    found = SV.repeat_customer_late_exposure(tables, 2).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and expected


def test_line_amounts(spark):
    lines = spark.createDataFrame(
        [(1, 9.99, 2, 19.98, 1.0, 18.98), (2, 9.99, 2, 9.99, 0.0, 9.99), (3, 5.0, 1, 5.0, 1.0, 5.0), (4, None, 1, 5.0, 0.0, 5.0)],
        "id long, item_price double, quantity long, sales double, discount double, order_item_total double",
    ).selectExpr("*", "7L as order_id", "8L as product_id")
    found = SV.inconsistent_line_amounts({"order_items": lines}).collect()
    assert {(r.item_id, r.sales_wrong, r.total_wrong) for r in found} == {(2, True, False), (3, False, True)}


def test_backtest_knows_only_the_months_before(spark):
    draw = random.Random(3)
    rows = [(i, draw.uniform(1e5, 2e5), draw.uniform(1e4, 9e4)) for i in range(9)]
    frame = lambda rows: spark.createDataFrame(rows, "month_index long, total_revenue double, revenue_at_risk double")
    found = {(r.origin, r.month_index): r for r in R.backtest_revenue_forecast(frame(rows), 3).collect()}
    assert set(found) == {(n, m) for n in range(2, 9) for m in range(n, min(n + 3, 9))}
    for n in range(2, 9):
        fit = R.fit_revenue_trend(frame(rows[:n])).first()
        share = round(sum(r[2] for r in rows[:n]) / sum(r[1] for r in rows[:n]) * 100, 2)
        row = found[n, n]
        assert row.forecast_revenue == pytest.approx(fit.intercept + fit.slope * n)
        assert row.forecast_at_risk == pytest.approx(row.forecast_revenue * share / 100)
        assert (row.actual_revenue, row.actual_at_risk) == rows[n][1:]
    assert R.backtest_revenue_forecast(frame(rows[:2]), 3).collect() == []
