"""Dense surrogate ids 1..n in key order without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.session import cut_lineage


def assign_dense_ids(df: DataFrame, key: str, id_col: str = "id", n_buckets: int | None = None) -> DataFrame:
    """Number the rows 1..n by ascending ``key`` (a unique column).

    Rows are range-partitioned by ``key`` (Spark samples the keys, so the
    ranges hold similar row counts even when the key values cluster), and
    the range each row landed in is stored with it in a checkpoint, which
    fixes the assignment for every later pass.  Rows are numbered within
    their range by a window partitioned by range, and each range adds the
    number of rows of all lower ranges; that table has one row per range,
    which bounds what is broadcast.  ``n_buckets`` defaults to the session's
    shuffle partitions (adaptive execution may merge neighbouring ranges,
    which keeps their order).
    """
    ranged = df.repartitionByRange(n_buckets, key) if n_buckets else df.repartitionByRange(key)
    ranged = cut_lineage(ranged.withColumn("_bucket", F.spark_partition_id()))

    counts = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    in_bucket = Window.partitionBy("_bucket").orderBy(key)
    return (
        ranged.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(in_bucket)).cast("bigint"))
        .drop("_bucket", "_offset")
    )
