"""Each order's status over the weekly re-exports, kept as dated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipwise.functions import lenient_int, not_blank
from shipwise.operators.merge import BATCH, as_batch
from shipwise.sources import warehouse as WH
from shipwise.sources.export import drop_header_rows


def status_versions(rows: DataFrame) -> DataFrame:
    """A version per order and change of state; ``valid_to`` is the batch at
    which the next version begins.

    An order's state in a batch is the smallest order status and delivery
    status of its lines there, so repeated rows and their order don't matter.
    """
    known = rows.where(not_blank("order_id") & not_blank("order_status") & not_blank("delivery_status"))
    states = known.groupBy(lenient_int("order_id").alias("order_id"), BATCH).agg(
        F.min("order_status").alias("order_status"), F.min("delivery_status").alias("delivery_status"))
    by_batch = Window.partitionBy("order_id").orderBy(BATCH)
    state = F.struct("order_status", "delivery_status")
    starts = states.withColumn("_before", F.lag(state).over(by_batch)).where(
        F.col("_before").isNull() | (F.col("_before") != state))
    return starts.select(
        "order_id", "order_status", "delivery_status", F.col(BATCH).alias("valid_from"),
        F.lead(BATCH).over(by_batch).alias("valid_to"))


def order_status_history(spark: SparkSession, export_raw: DataFrame, delta_raw: DataFrame, root: str) -> DataFrame:
    """Write the history of all batches as a new committed run under ``root``
    and return it.  Applying the same batches again writes the same rows."""
    columns = ["order_id", "order_status", "delivery_status", BATCH]
    rows = as_batch(drop_header_rows(export_raw), 0).select(*columns).unionByName(
        drop_header_rows(delta_raw).select(*columns))
    run_id = WH.new_run_id()
    path = f"{WH.run_dir(root, run_id)}/order_status_history"
    status_versions(rows).write.parquet(path)
    WH.commit_run(spark, root, run_id, "", kind="order_status_history")
    return spark.read.parquet(path)
