"""Revenue at risk, its monthly trend and a forecast, written as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators import revenue as R
from shipwise.sources import warehouse as WH


def revenue_risk_forecast(spark: SparkSession, t: dict[str, DataFrame], root: str,
                          horizon: int = 12) -> DataFrame:
    """Measure revenue at risk, fit the monthly trend, forecast ``horizon``
    months and write the summary, the monthly series, the trend, the
    forecast and its summary as a new committed run under ``root``.  Each
    stage is read back from what was written, so later stages never
    recompute the joins.  Returns the combined history-and-forecast series."""
    run_id = WH.new_run_id()
    out_dir = WH.run_dir(root, run_id)
    R.revenue_at_risk(t).write.mode("overwrite").parquet(f"{out_dir}/revenue_at_risk")
    R.monthly_revenue(t).write.mode("overwrite").parquet(f"{out_dir}/monthly_revenue")
    risk = spark.read.parquet(f"{out_dir}/revenue_at_risk")
    monthly = spark.read.parquet(f"{out_dir}/monthly_revenue")
    R.fit_revenue_trend(monthly).write.mode("overwrite").parquet(f"{out_dir}/revenue_trend")
    fit = spark.read.parquet(f"{out_dir}/revenue_trend")
    R.forecast_revenue_at_risk(fit, risk, horizon).write.mode("overwrite").parquet(f"{out_dir}/forecast")
    R.forecast_summary(fit, risk, horizon).write.mode("overwrite").parquet(f"{out_dir}/forecast_summary")
    R.revenue_risk_series(monthly, fit, risk, horizon).write.mode("overwrite").parquet(f"{out_dir}/revenue_risk_series")
    WH.commit_run(spark, root, run_id, "", kind="revenue_forecast")
    return spark.read.parquet(f"{out_dir}/revenue_risk_series")
