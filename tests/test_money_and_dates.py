"""Amounts of any size, dates across a clock change, and empty histories."""

import pytest
from pyspark.sql import functions as F

from shipwise.functions import exact_sum, is_int_text, parse_order_ts, seconds_between, year_month
from shipwise.operators import revenue as R
from shipwise.operators.approx import approx_top_products_by_revenue
from shipwise.operators.delivery import loss_making_orders_by_market


def _sum(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double").agg(exact_sum(F.col("x"))).first()[0]


def test_no_amount_is_lost(spark):
    assert _sum(spark, [1e35, 1.0]) == 1e35
    assert _sum(spark, [0.0000004, 0.0000004]) == 0.0000008
    assert _sum(spark, [0.1] * 10) == 1.0
    assert _sum(spark, [None]) is None and _sum(spark, []) is None
    values = [0.1 * i for i in range(1000)] + [1e11 / 3]
    assert _sum(spark, values) == _sum(spark, values[::-1])


def _tables(spark, prices):
    n = len(prices)
    rows = lambda values, schema: spark.createDataFrame(values, schema)
    return {
        "products": rows([(i, p, 1) for i, p in enumerate(prices)], "id long, product_price double, category_id long"),
        "categories": rows([(1, "Shoes")], "id long, category_name string"),
        "orders": rows([(i, "1/5/2017 9:00", "West", -p) for i, p in enumerate(prices)],
                       "id long, order_date string, market string, profit_per_order double"),
        "shipping": rows([(i, i % 2) for i in range(n)], "order_id long, late_delivery_risk long"),
        "order_items": rows([(i, i, i, 2) for i in range(n)], "id long, order_id long, product_id long, quantity long"),
    }


def test_extreme_prices_count_in_every_revenue(spark):
    for prices, total, late in [([1e35, 5.0], 2e35, 10.0), ([0.0000004, 0.0000001], 0.000001, 0.0000002)]:
        t = _tables(spark, prices)
        for found in (R.revenue_at_risk(t), R.revenue_at_risk_by_category(t), R.revenue_at_risk_by_market(t), R.monthly_revenue(t)):
            row = found.first()
            assert (row.total_revenue, row.revenue_at_risk) == (pytest.approx(total), pytest.approx(late))
        assert approx_top_products_by_revenue(t, 1).first().approx_revenue == pytest.approx(2 * prices[0])
        assert loss_making_orders_by_market(t).first().total_loss == pytest.approx(-sum(prices))


def test_trend_and_forecast_without_months(spark):
    none = spark.createDataFrame([], "month_index long, total_revenue double, revenue_at_risk double")
    fit = R.fit_revenue_trend(none)
    assert tuple(fit.first()) == (None, None, None, 0)


def test_no_horizon_no_forecast(spark):
    monthly = spark.createDataFrame([(i, 100.0 + i, 9.0) for i in range(4)],
                                    "month_index long, total_revenue double, revenue_at_risk double")
    fit, risk = R.fit_revenue_trend(monthly), spark.createDataFrame([(10.0,)], "pct_at_risk double")
    assert R.forecast_revenue_at_risk(fit, risk, 0).collect() == []
    assert R.forecast_summary(fit, risk, 0).first().projected_at_risk == 0
    assert R.revenue_risk_series(monthly, fit, risk, 0).count() == 4


def test_lead_time_has_no_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([("3/12/2017 1:30", "3/12/2017 4:30"), ("3/13/2017 0:00", "3/12/2017 2:30")], "a string, b string")
        found = frame.select(seconds_between(parse_order_ts("a"), parse_order_ts("b"))).collect()
        assert [r[0] for r in found] == [3 * 3600, -(21 * 3600 + 1800)]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_a_line_break_is_no_part_of_a_date_or_number(spark):
    frame = spark.createDataFrame([("1/5/2017 9:00\n", "12\n"), ("1/5/2017 9:00", "12")], "d string, n string")
    found = frame.select(parse_order_ts("d").isNull(), is_int_text("n")).collect()
    assert [tuple(r) for r in found] == [(True, False), (False, True)]


def test_a_date_text_is_read_once_for_its_month(spark):
    rows = spark.createDataFrame([("12/31/2016 23:59",), ("2/29/2017",), ("1/1/0001",)], "t string")
    months = rows.select(year_month(parse_order_ts("t")).alias("ym")).where("ym IS NULL OR ym != ''")
    assert [r.ym for r in months.collect()] == ["2016-12", None, "0001-01"]
    one = rows.select(year_month(parse_order_ts("t")).alias("ym"))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert one.count("rlike") + one.count("regexp_extract") == 1
