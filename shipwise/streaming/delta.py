"""Streaming ingestion of the weekly re-exports.

The re-exports land as Parquet files (one or more export batches each)
in a folder, or as one Parquet file (then ``base_path`` names its folder).
Both jobs read them with ``readStream`` and a fixed schema and do their
work in ``foreachBatch``.  Each micro-batch writes its output under its own
batch id and then commits it, so a replayed micro-batch after a restart
overwrites its own output instead of adding to it; the stream checkpoint
records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.functions import is_blank, lenient_int, parse_order_ts
from shipwise.operators.delivery import late_share
from shipwise.operators.merge import BATCH
from shipwise.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA
from shipwise.sources import warehouse as WH
from shipwise.sources.export import drop_header_rows, is_header_row
from shipwise.streaming.risk import MICRO, month_changes

DELTA_SCHEMA = T.StructType(EXPORT_SCHEMA.fields + [
    T.StructField(BATCH, T.LongType(), True),
    T.StructField("exported_at", T.TimestampNTZType(), True),
])


def _version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _run(spark: SparkSession, source: str, checkpoint: str, process, max_files: int | None,
         base_path: str | None) -> None:
    reader = spark.readStream.schema(DELTA_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if base_path:
        reader = reader.option("basePath", base_path)
    query = (reader.parquet(source).writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _row_key() -> F.Column:
    return F.xxhash64(*[F.col(c) for c in EXPORT_COLUMNS]).alias("_row_key")


def first_occurrences(rows: DataFrame) -> DataFrame:
    """One row per distinct 53-column row with the batch and export time
    of its first occurrence (smallest batch, then earliest time)."""
    first = F.min(F.struct(F.col(BATCH), F.col("exported_at"))).alias("_first")
    return rows.groupBy(*EXPORT_COLUMNS).agg(first).select(*EXPORT_COLUMNS, "_first.*")


def stream_export_delta(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                        base_path: str | None = None) -> DataFrame:
    """Ingest re-exports into the staging table ``root/staging``: header
    copies are dropped, and a row equal in all 53 columns (NULL equal to
    NULL) to a row already ingested, in this or an earlier batch, is
    dropped.  Returns the staging table after all available files."""
    staging = f"{root}/staging"

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = first_occurrences(drop_header_rows(batch)).withColumn("_row_key", _row_key())
        if WH.latest_run(spark, root, kind="staging") is not None:
            # Earlier rows are looked up by their stored 64-bit row hash
            # first, reading one column of the staging table; only rows whose
            # hash was seen are compared column by column.
            seen = spark.read.parquet(staging).where(F.col(MICRO) < batch_id)
            maybe = fresh.join(seen.select("_row_key"), "_row_key", "left_semi")
            candidates = seen.join(maybe.select("_row_key"), "_row_key", "left_semi").select("_row_key", *EXPORT_COLUMNS)
            same = [maybe["_row_key"] == candidates["_row_key"]] + [
                maybe[c].eqNullSafe(candidates[c]) for c in EXPORT_COLUMNS]
            repeated = maybe.join(candidates, same, "left_semi").select("_row_key", *EXPORT_COLUMNS)
            again = [fresh["_row_key"] == repeated["_row_key"]] + [
                fresh[c].eqNullSafe(repeated[c]) for c in EXPORT_COLUMNS]
            fresh = fresh.join(repeated, again, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{staging}/{MICRO}={batch_id}")
        WH.commit_run(spark, root, _version(batch_id), "", kind="staging")

    _run(spark, source, f"{root}/checkpoint", process, max_files, base_path)
    if WH.latest_run(spark, root, kind="staging") is None:
        return spark.createDataFrame([], DELTA_SCHEMA)
    return spark.read.parquet(staging).select(*EXPORT_COLUMNS, BATCH, "exported_at")


def stream_monthly_late_risk(spark: SparkSession, source: str, root: str, max_files: int | None = None,
                             base_path: str | None = None) -> DataFrame:
    """Keep the monthly late-risk figures current as re-exports arrive.

    The state of lines, customers and orders lives under ``root/state`` (see
    ``risk``).  A micro-batch adds what it changes to the state and figures of those
    before and writes both under its own id, so a replayed one counts once.
    Returns the figures after the last batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        own = _version(batch_id)
        counts = month_changes(spark, drop_header_rows(batch), batch_id, f"{root}/state")
        if before := [v for v in _committed(spark, root) if v < own]:
            counts = counts.unionByName(spark.read.parquet(f"{root}/monthly/{before[-1]}").drop("late_risk"))
        counts = counts.groupBy("year_month").agg(
            F.sum("late_orders").alias("late_orders"), F.sum("total_orders").alias("total_orders")).where("total_orders > 0")
        late_share(counts).coalesce(1).write.mode("overwrite").parquet(f"{root}/monthly/{own}")
        WH.commit_run(spark, root, own, "", kind="monthly")

    _run(spark, source, f"{root}/checkpoint", process, max_files, base_path)
    versions = _committed(spark, root)
    if not versions:
        return spark.createDataFrame([], "year_month string, late_orders bigint, total_orders bigint, late_risk double")
    return spark.read.parquet(f"{root}/monthly/{versions[-1]}")


def _committed(spark: SparkSession, root: str) -> list[str]:
    log = WH.read_if_exists(spark, f"{root}/{WH.COMMIT_LOG}")
    rows = [] if log is None else log.where(F.col("kind") == "monthly").select("run_id").distinct().collect()
    return sorted(r["run_id"] for r in rows)


def stream_batch_quality(delta_raw: DataFrame) -> DataFrame:
    """Per export batch: rows, header copies, repeats (equal in all 53
    columns to a row of an earlier batch or an earlier copy in the same
    batch), rejected lines (failing the order-line rules) and late-arriving
    rows (placed more than 14 days before the export).

    Repeats come from one aggregation over distinct rows: a row's first
    batch is the smallest batch it appears in, so a batch's repeats are its
    rows less the distinct rows that first appear in it.
    """
    first = delta_raw.groupBy(*EXPORT_COLUMNS).agg(F.min(BATCH).alias(BATCH))
    new_rows = first.groupBy(BATCH).agg(F.count(F.lit(1)).alias("_new"))
    header = is_header_row()
    blank = (is_blank("order_item_id") | is_blank("order_id") | is_blank("order_item_cardprod_id")
             | is_blank("order_item_quantity"))
    rejected = ~header & (blank | (lenient_int("order_item_quantity") <= 0))
    late = parse_order_ts("order_date") < F.col("exported_at") - F.expr("INTERVAL 14 DAYS")
    per = delta_raw.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(header).alias("header_copies"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )
    return per.join(new_rows, BATCH, "left").select(
        BATCH, "batch_rows", "header_copies",
        (F.col("batch_rows") - F.coalesce(F.col("_new"), F.lit(0))).alias("repeats"),
        "rejected", "late_rows")
