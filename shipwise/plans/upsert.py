"""Applying weekly re-exports to the warehouse.

Every application writes the rows of its own new batches and commits them
with the batch numbers, so it writes in proportion to what is new.  The
merged rows are the export and all committed batches, of which the latest
batch of each line wins on reading.  The tables follow by the keys that the new
batches affect (see ``current``).  A stopped run leaves nothing behind that
counts: no batch is lost or applied twice, and applying batches one at a time
or all at once gives the same rows.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import normalize as N
from shipwise.operators.merge import BATCH, as_batch, latest_lines
from shipwise.plans.current import changes_since, current_tables, load_changes, load_fully, union
from shipwise.schemas import EXPORT_COLUMNS
from shipwise.sources import warehouse as WH
from shipwise.sources.export import drop_header_rows

# Kinds of committed runs: stored batches, and full or partial versions of the tables.
KEPT, FULL, CHANGES = "kept", "tables", "table_changes"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed applications under ``root``, oldest first."""
    log = WH.read_if_exists(spark, f"{root}/{WH.COMMIT_LOG}")
    rows = [] if log is None else log.where(F.col("kind") == KEPT).select("run_id").distinct().collect()
    return sorted(r["run_id"] for r in rows)


def applied_batches(spark: SparkSession, root: str) -> list[int]:
    """The batch numbers that all committed applications include."""
    versions = committed_versions(spark, root)
    if not versions:
        return []
    rows = spark.read.parquet(*[f"{WH.run_dir(root, v)}/batches" for v in versions]).distinct().collect()
    return sorted(r[BATCH] for r in rows)


def apply_export_delta(spark: SparkSession, delta_raw: DataFrame, root: str) -> list[int]:
    """Store every batch of ``delta_raw`` not yet applied; returns their numbers."""
    delta = drop_header_rows(delta_raw)
    done = set(applied_batches(spark, root))
    pending = sorted(r[BATCH] for r in delta.select(BATCH).distinct().collect() if r[BATCH] not in done)
    if pending:
        version = WH.new_run_id()
        out = WH.run_dir(root, version)
        delta.where(F.col(BATCH).isin(pending)).select(*EXPORT_COLUMNS, BATCH).write.parquet(f"{out}/rows")
        spark.createDataFrame([(b,) for b in pending], f"{BATCH} bigint").coalesce(1).write.parquet(f"{out}/batches")
        WH.commit_run(spark, root, version, "", kind=KEPT)
    return pending


def stored_rows(spark: SparkSession, root: str, versions: list[str]) -> list[DataFrame]:
    """The rows of some applications, in the export's columns and with their batch."""
    return [spark.read.parquet(*[f"{WH.run_dir(root, v)}/rows" for v in versions])] if versions else []


def merged_rows(spark: SparkSession, export_raw: DataFrame, root: str) -> DataFrame:
    """The export with all applied batches merged in."""
    rows = stored_rows(spark, root, committed_versions(spark, root))
    return latest_lines(union([as_batch(drop_header_rows(export_raw), 0), *rows]))


def update_tables(spark: SparkSession, export_raw: DataFrame, root: str, full_after: int = 20) -> list[str]:
    """Bring the seven tables up to the batches applied; returns the folders of
    their versions, of which the first is a full load.

    The first version builds everything.  Each later one stores only what its
    new batches change; after ``full_after`` of them everything is built again,
    so that reading stays cheap.
    """
    applied = committed_versions(spark, root)
    log = WH.read_if_exists(spark, f"{root}/{WH.COMMIT_LOG}")
    built = [] if log is None else sorted(
        tuple(r) for r in log.where(F.col("kind").isin(FULL, CHANGES)).select("run_id", "fingerprint", "kind").collect())
    start = max((i for i, (_, _, kind) in enumerate(built) if kind == FULL), default=0)
    built = built[start:]
    pending = [v for v in applied if not built or v > built[-1][1]]
    folders = [f"{WH.run_dir(root, run_id)}/tables" for run_id, _, _ in built]
    if built and not pending:
        return folders
    kind = CHANGES if 0 < len(built) <= full_after else FULL
    version = WH.new_run_id()
    out = f"{WH.run_dir(root, version)}/tables"
    export = as_batch(drop_header_rows(export_raw), 0)
    if kind == FULL:
        load_fully(spark, union([export, *stored_rows(spark, root, applied)]), out)
        folders = []
    else:
        rows = union([export, *stored_rows(spark, root, [v for v in applied if v not in pending])])
        load_changes(spark, rows, union(stored_rows(spark, root, pending)), folders, out)
    WH.commit_run(spark, root, version, max(applied, default=""), kind=kind)
    return [*folders, out]


def upsert_export_delta(spark: SparkSession, export_raw: DataFrame, delta_raw: DataFrame, root: str) -> DataFrame:
    """Apply the re-exports, bring the seven tables up to date (month removal
    included) and return one row per order with its status and shipping figures."""
    apply_export_delta(spark, delta_raw, root)
    t = current_tables(spark, update_tables(spark, export_raw, root))
    return orders_with_shipping(t["orders"], t["shipping"])


def warehouse_changes(spark: SparkSession, export_raw: DataFrame, delta_raw: DataFrame, root: str,
                      since: int = 0) -> DataFrame:
    """What the batches after ``since`` change in the seven tables, so that a copy
    can be updated without a full reload.  The changes are written with the new
    rows' values to a new committed run under ``root`` and returned."""
    apply_export_delta(spark, delta_raw.where(F.col(BATCH) <= since), root)
    update_tables(spark, export_raw, root, full_after=sys.maxsize)
    apply_export_delta(spark, delta_raw, root)
    versions = update_tables(spark, export_raw, root, full_after=sys.maxsize)
    run_id = WH.new_run_id()
    path = f"{WH.run_dir(root, run_id)}/changes"
    changes_since(spark, versions).write.parquet(path)
    WH.commit_run(spark, root, run_id, "", kind="warehouse_changes")
    return spark.read.parquet(path)


def orders_with_shipping(orders: DataFrame, shipping: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), "order_status").join(
        shipping.select("order_id", "shipping_mode", "delivery_status", "days_actual", "late_delivery_risk"),
        "order_id", "left")


def order_status_changes(export_raw: DataFrame, delta_raw: DataFrame) -> DataFrame:
    """Orders present before and after the merge whose status, delivery
    status, actual days or late flag changed (NULL-safe), with both values."""
    before_rows = drop_header_rows(export_raw)
    after_rows = latest_lines(as_batch(before_rows, 0).unionByName(
        drop_header_rows(delta_raw).select(*EXPORT_COLUMNS, BATCH))).select(*EXPORT_COLUMNS)

    def snapshot(rows: DataFrame) -> DataFrame:
        customers = N.build_customers(rows)
        orders = N.build_orders(rows, customers)
        return orders_with_shipping(orders, N.build_shipping(rows, orders)).drop("shipping_mode")

    before, after = snapshot(before_rows), snapshot(after_rows)
    pairs = [("order_status", "status"), ("delivery_status", "delivery"), ("days_actual", "days_actual"),
             ("late_delivery_risk", "late")]
    joined = before.select("order_id", *[F.col(c).alias(f"{n}_before") for c, n in pairs]).join(
        after.select("order_id", *[F.col(c).alias(f"{n}_after") for c, n in pairs]), "order_id")
    changed = F.lit(False)
    for _, n in pairs:
        changed = changed | ~F.col(f"{n}_before").eqNullSafe(F.col(f"{n}_after"))
    return joined.where(changed).select(
        "order_id", "status_before", "status_after", "delivery_before", "delivery_after",
        "days_actual_before", "days_actual_after", "late_before", "late_after")
