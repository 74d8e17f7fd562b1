"""Merging weekly re-exports: the latest batch of each order line wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.functions import is_blank, lenient_int
from shipwise.schemas import EXPORT_COLUMNS
from shipwise.session import cut_lineage

BATCH = "export_batch"


def as_batch(staged: DataFrame, batch: int = 0) -> DataFrame:
    """Staged export rows tagged with an export batch number."""
    return staged.select(*EXPORT_COLUMNS, F.lit(batch).cast("bigint").alias(BATCH))


def item_number(column: str = "order_item_id") -> Column:
    """The item id that tells versions of a line apart; NULL where it is blank."""
    return F.when(~is_blank(column), lenient_int(column))


def resent_items(rows: DataFrame) -> DataFrame:
    """Item ids that several batches carry, with the latest of these batches."""
    batches = rows.select(item_number().alias("item"), BATCH).where("item IS NOT NULL").groupBy("item").agg(
        F.min(BATCH).alias("first"), F.max(BATCH).alias("latest"))
    return batches.where("first < latest").select("item", "latest")


def drop_superseded(rows: DataFrame, resent: DataFrame) -> DataFrame:
    """``rows`` without those that a later batch has sent again."""
    keyed = rows.withColumn("_item", item_number())
    superseded = (F.col("_item") == F.col("item")) & (F.col(BATCH) < F.col("latest"))
    return keyed.join(resent, superseded, "left_anti").drop("_item")


def latest_lines(rows: DataFrame) -> DataFrame:
    """For each item id (lenient integer of a non-blank ``order_item_id``)
    keep only the rows of the highest batch carrying it; rows with a blank
    item id are kept from every batch.

    Only ids that several batches carry can have superseded rows.  They are
    listed once, with their highest batch, and every reader of the result
    leaves out the older rows by that short list.
    """
    return drop_superseded(rows, cut_lineage(resent_items(rows)))
