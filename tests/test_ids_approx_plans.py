"""Dense ids, the approximate summaries' stated error, and plan shape."""

import os

import pytest
from pyspark.sql import functions as F

from shipwise import jobs
from shipwise.operators import approx as X
from shipwise.operators.ids import assign_dense_ids
from shipwise.plans.load import warehouse_tables


def test_dense_ids_follow_key_order(spark):
    keys = [5, 1, 10_000_000, 7, 3, 999, 42, 1_000_001, 2]
    df = spark.createDataFrame([(k,) for k in keys], "order_id long").repartition(3)
    got = {r.order_id: r.id for r in assign_dense_ids(df, "order_id", n_buckets=4).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
    # clustered keys with one far outlier still spread over several ranges
    keys = list(range(1, 2001)) + [10**15]
    df = spark.createDataFrame([(k,) for k in keys], "order_id long").repartition(4)
    out = assign_dense_ids(df, "order_id", n_buckets=8)
    assert sorted((r.order_id, r.id) for r in out.collect()) == [(k, i + 1) for i, k in enumerate(sorted(keys))]


@pytest.fixture(scope="module")
def w(spark, data_root):
    return warehouse_tables(spark, os.path.join(data_root, "sf0.01", "order_export.parquet"))


def test_distinct_customers_within_five_percent(w):
    from shipwise.functions import parse_order_ts, year_month
    exact = {r.ym: r.n for r in w["orders"].select(
        "customer_id", year_month(parse_order_ts("order_date")).alias("ym")).where("ym IS NOT NULL")
        .groupBy("ym").agg(F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r.ym: r.approx_customers for r in X.approx_distinct_customers_by_month(w).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_delay_percentiles_rank_error(w):
    rows = X.approx_delay_percentiles_by_mode(w).collect()
    ship = w["shipping"].select("shipping_mode", (F.col("days_actual") - F.col("days_scheduled")).alias("d"))
    for r in rows:
        delays = sorted(x.d for x in ship.where(F.col("shipping_mode") == r.shipping_mode).collect() if x.d is not None)
        n = len(delays)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in delays
            assert sum(d <= v for d in delays) >= (q - 0.01) * n
            assert sum(d < v for d in delays) <= (q + 0.01) * n


def test_top_products(w):
    top = X.approx_top_products_by_revenue(w, k=5).collect()
    lines = w["order_items"].join(w["products"].withColumnRenamed("id", "product_id"), "product_id")
    exact = sorted((r.rev for r in lines.groupBy("product_id").agg(
        F.sum(F.col("product_price") * F.col("quantity")).alias("rev")).collect()), reverse=True)
    assert len(top) == 5 and min(r.approx_revenue for r in top) >= exact[4] - 0.001 * sum(exact)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_plans_have_no_python_udfs_and_push_filters(spark, data_root, capsys):
    folder = os.path.join(data_root, "sf0.001")
    for name in ["build_orders", "shipping_mode_performance", "category_region_delay", "profile_order_export",
                 "revenue_at_risk", "late_delivery_features"]:
        plan = _plan(getattr(jobs, name)(spark, folder), capsys)
        assert "PythonUDF" not in plan and "EvalPython" not in plan
    plan = _plan(jobs.build_customers(spark, folder), capsys)
    assert "PushedFilters: [IsNotNull(customer_id)" in plan
    scan = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "product_description" not in scan and "customer_segment" in scan
