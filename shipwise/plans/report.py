"""The delivery-performance report: eight result tables written together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import delivery as A
from shipwise.sources import warehouse as WH

REPORTS = {
    "top_quantity_items": A.top_quantity_items,
    "avg_late_risk_rate": A.avg_late_risk_rate,
    "shipping_mode_performance": A.shipping_mode_performance,
    "shipping_mode_comparison": A.shipping_mode_comparison,
    "monthly_late_risk": A.monthly_late_risk,
    "category_region_delay": A.category_region_delay,
    "worst_category_regions": A.worst_category_regions,
    "late_rate_by_mode": A.late_rate_by_mode,
}


def delivery_performance_report(spark: SparkSession, t: dict[str, DataFrame], root: str) -> DataFrame:
    """Run the eight delivery analyses with their default parameters, write
    each as a table of a new run under ``root`` and commit the run, so a
    rerun replaces the set whole; returns the row count written per report.
    Joins that several analyses need run once and are stored with them."""
    run_id = WH.new_run_id()
    out_dir = WH.run_dir(root, run_id)
    shared = A.shared_results(t)
    WH.write_tables(shared, f"{out_dir}/_shared")
    t = t | WH.read_tables(spark, f"{out_dir}/_shared", list(shared))
    counts = []
    for name, fn in REPORTS.items():
        path = f"{out_dir}/{name}"
        fn(t).write.mode("overwrite").parquet(path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("report_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    WH.commit_run(spark, root, run_id, "", kind="delivery_report")
    return out
