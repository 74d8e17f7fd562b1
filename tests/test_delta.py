"""Weekly re-exports: streaming ingestion with a restart, the merge applied
batch by batch, and the per-batch quality counts."""

import os
import time

import duckdb
from pyspark.sql import functions as F

from shipwise.operators.delivery import monthly_late_risk
from shipwise.operators.merge import BATCH, latest_lines
from shipwise.operators.normalize import build_customers, build_orders, shipments
from shipwise.sources.export import read_order_export
from shipwise.streaming import delta as ST
from tests.helpers import as_bag, export_frame
from tests.test_current import EXPORT, STEPS, line


def _land(delta, folder, batches):
    """Write each export batch as its own file, as a weekly drop would."""
    for b in batches:
        delta.where(F.col(BATCH) == b).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={b:03d}")


def _duck(folder):
    con = duckdb.connect()
    for t in ["order_export", "order_export_delta"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_figures_are_taken_back(spark, scratch):
    # customers appear and vanish, lines change their order, month and flag
    steps = [EXPORT, *STEPS, [line(10, 1, 1, late_delivery_risk="1"), line(900, 90, 2)]]
    for n, lines in enumerate(steps):
        rows = export_frame(spark, lines).withColumn(BATCH, F.lit(n).cast("bigint")).withColumn(
            "exported_at", F.lit(None).cast("timestamp_ntz"))
        rows.coalesce(1).write.parquet(f"{scratch}/landing/batch={n}")
        found = ST.stream_monthly_late_risk(spark, f"{scratch}/landing/*", f"{scratch}/monthly", base_path=f"{scratch}/landing")
        merged = latest_lines(spark.read.parquet(f"{scratch}/landing").drop("batch"))
        orders = build_orders(merged, build_customers(merged))
        expected = monthly_late_risk({"orders": orders, "shipping": shipments(merged, orders)})
        assert as_bag(found.collect()) == as_bag(expected.collect()), n


def test_many_lines_arrive_at_once(spark, scratch):
    # a line, order and customer per id, two months in turn, every fifth order late
    n = F.col("n")
    rows = export_frame(spark, [{}]).crossJoin(spark.range(200_000).withColumnRenamed("id", "n")).withColumns(
        {c: n.cast("string") for c in ("order_item_id", "order_id", "customer_id", "order_customer_id")}
        | {"late_delivery_risk": F.when(n % 5 == 0, "1").otherwise("0"),
           "order_date": F.when(n % 2 == 0, "1/5/2017 9:00").otherwise("2/5/2017 9:00"),
           BATCH: F.lit(1).cast("bigint"), "exported_at": F.lit(None).cast("timestamp_ntz")})
    rows.drop("n").coalesce(1).write.parquet(f"{scratch}/landing/batch=1")
    start = time.monotonic()
    found = ST.stream_monthly_late_risk(spark, f"{scratch}/landing/*", f"{scratch}/monthly", base_path=f"{scratch}/landing")
    assert as_bag(found.collect()) == [("2017-01", 20_000, 100_000, 0.2), ("2017-02", 20_000, 100_000, 0.2)]
    assert time.monotonic() - start < 60


def test_batch_quality_counts(spark, data_root):
    delta = spark.read.parquet(os.path.join(data_root, "odd", "order_export_delta.parquet"))
    q = ST.stream_batch_quality(delta)
    totals = q.agg(F.sum("batch_rows"), F.sum("repeats")).first()
    distinct_rows = delta.drop(BATCH, "exported_at").distinct().count()
    assert totals[0] == delta.count()
    assert totals[0] - totals[1] == distinct_rows
