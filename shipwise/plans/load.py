"""The warehouse load: raw export to seven validated tables.

Order of work: drop header copies, build the four dimension tables, then
orders (whose customer must exist), their lines and shipments, apply the two
load rules (one copy of repeated lines, no conflicting item ids; one name
per category id), find incompletely recorded months and remove their
orders.  Every stage that later stages read is written first, which cuts
the lineage: a lost executor recomputes from the last written table, not
from the raw export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import completeness as D
from shipwise.operators import normalize as N
from shipwise.session import cut_lineage, input_fingerprint, state_dir
from shipwise.sources import warehouse as WH
from shipwise.sources.export import drop_header_rows, read_order_export

STAGE = "_stage"
REPORTS = "_reports"


def first_built_tables(staged: DataFrame) -> dict[str, DataFrame]:
    """The seven tables exactly as the builders return them, before the
    load rules and the month removal (lazy)."""
    customers = N.build_customers(staged)
    orders = N.build_orders(staged, customers)
    return {
        "categories": N.build_categories(staged),
        "departments": N.build_departments(staged),
        "customers": customers,
        "products": N.build_products(staged),
        "orders": orders,
        "order_items": N.build_order_items(staged, orders),
        "shipping": N.build_shipping(staged, orders),
    }


def tables_before_month_removal(staged: DataFrame) -> dict[str, DataFrame]:
    """The seven tables with the load rules applied, months not yet removed (lazy)."""
    t = first_built_tables(staged)
    t["categories"] = N.resolve_categories(t["categories"])
    t["order_items"] = N.resolve_order_items(t["order_items"])
    return t


def build_warehouse(staged: DataFrame, threshold: float = 0.6) -> dict[str, DataFrame]:
    """The whole load as one lazy plan (small inputs and tests); the
    production path is :func:`load_order_export`, which writes each stage."""
    t = tables_before_month_removal(staged)
    stats = D.monthly_items_per_order(t["orders"], t["order_items"])
    flagged = D.incomplete_months(stats, D.typical_items_per_order(stats), threshold)
    return D.cascade_delete_orders(t, flagged)


def load_order_export(spark: SparkSession, raw: DataFrame, root: str, fingerprint: str = "",
                      threshold: float = 0.6) -> DataFrame:
    """Load the raw export into a new run under ``root`` and commit it.
    Returns one row per written table with its row count."""
    run_id = WH.new_run_id()
    out = WH.run_dir(root, run_id)
    write_warehouse(spark, drop_header_rows(raw), out, threshold)
    WH.commit_run(spark, root, run_id, fingerprint)
    return written_counts(spark, out)


def write_warehouse(spark: SparkSession, staged: DataFrame, out: str, threshold: float = 0.6) -> None:
    """Write the tables of the staged rows to ``out``.

    Beside the seven tables it keeps, under ``_stage``, the order tables before
    month removal and, under ``_reports``, the monthly figures, the flagged
    months with their orders, and the conflicting item ids.
    """

    catalog = cut_lineage(N.catalog_rows(staged))
    WH.write_tables({
        "categories": N.resolve_categories(N.build_categories(catalog)),
        "departments": N.build_departments(catalog),
        "customers": N.build_customers(staged),
        "products": N.build_products(catalog),
    }, out)
    customers = spark.read.parquet(f"{out}/customers")

    # the month is kept beside the orders, so their dates are read once
    WH.write_tables({"orders": D.add_order_month(N.build_orders(staged, customers)).drop("order_ts")}, f"{out}/{STAGE}")
    orders_all = spark.read.parquet(f"{out}/{STAGE}/orders")
    # one aggregation per item id feeds both the kept lines and the report
    WH.write_tables({"item_id_groups": N.item_id_groups(N.build_order_items(staged, orders_all))}, f"{out}/{STAGE}")
    groups = spark.read.parquet(f"{out}/{STAGE}/item_id_groups")
    WH.write_tables({"shipping": N.build_shipping(staged, orders_all)}, f"{out}/{STAGE}")
    WH.write_tables({"conflicting_item_ids": N.conflicting_item_ids(None, groups)}, f"{out}/{REPORTS}")
    stage = facts_of_all_months(spark, out)

    # the monthly figures are read twice (typical value, comparison): write them once
    WH.write_tables({"monthly_items_per_order": D.monthly_items_per_order(orders_all, stage["order_items"])},
                    f"{out}/{REPORTS}")
    stats = spark.read.parquet(f"{out}/{REPORTS}/monthly_items_per_order")
    WH.write_tables({"incomplete_months": D.incomplete_months(stats, D.typical_items_per_order(stats), threshold)},
                    f"{out}/{REPORTS}")
    flagged = spark.read.parquet(f"{out}/{REPORTS}/incomplete_months")
    WH.write_tables({"removed_orders": D.incomplete_month_orders(orders_all, flagged)}, f"{out}/{REPORTS}")
    final = D.remove_orders(stage, spark.read.parquet(f"{out}/{REPORTS}/removed_orders"))
    WH.write_tables({k: final[k] for k in ("orders", "order_items", "shipping")}, out)


def facts_of_all_months(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Orders, lines and shipments of a load before the month removal.  The
    lines are those of the stored item ids that have no conflict."""
    stage = WH.read_tables(spark, f"{folder}/{STAGE}", ["orders", "item_id_groups", "shipping"])
    return {"orders": stage["orders"].drop("ym"), "order_items": N.resolve_order_items(None, stage["item_id_groups"]),
            "shipping": stage["shipping"]}


def written_counts(spark: SparkSession, folder: str) -> DataFrame:
    tables = WH.read_tables(spark, folder)
    counts = None
    for name, df in tables.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Warehouse folders found before, by Spark application and warehouse root.
# The root names the input's fingerprint, which every job computes anew, so a
# changed input is never answered from an old load.
_RESOLVED: dict[tuple[str, str], str] = {}


def warehouse_root(spark: SparkSession, export_path: str) -> tuple[str, str]:
    """The warehouse folder for one export input (below the shared
    checkpoint folder) and the input's fingerprint."""
    fp = input_fingerprint(spark, export_path)
    return state_dir(spark, "warehouse", fp), fp


def load_key(fingerprint: str, threshold: float = 0.6) -> str:
    """What a load depends on: its input and the threshold for months."""
    return f"{fingerprint} threshold={threshold}"


def ensure_warehouse(spark: SparkSession, export_path: str) -> tuple[str, str]:
    """Load the export at ``export_path`` unless a committed load of the
    same input exists; returns the run folder and the root."""
    root, fp = warehouse_root(spark, export_path)
    key = (spark.sparkContext.applicationId, root)
    if key in _RESOLVED:
        return _RESOLVED[key], root
    load = load_key(fp)
    run_id = WH.latest_run(spark, root, load)
    if run_id is None:
        load_order_export(spark, read_order_export(spark, export_path), root, load)
        run_id = WH.latest_run(spark, root, load)
    _RESOLVED[key] = WH.run_dir(root, run_id)
    return _RESOLVED[key], root


def forget_resolved(spark: SparkSession, root: str) -> None:
    """Drop the remembered folder so the next lookup finds the newest run."""
    _RESOLVED.pop((spark.sparkContext.applicationId, root), None)


def warehouse_tables(spark: SparkSession, export_path: str) -> dict[str, DataFrame]:
    """The seven written tables (after month removal) for an export input."""
    folder, _ = ensure_warehouse(spark, export_path)
    return WH.read_tables(spark, folder)


def stage_tables(spark: SparkSession, export_path: str) -> dict[str, DataFrame]:
    """The written tables with orders, lines and shipments as they were
    before the month removal (load rules applied)."""
    folder, _ = ensure_warehouse(spark, export_path)
    t = WH.read_tables(spark, folder)
    return t | facts_of_all_months(spark, folder)


def report_path(spark: SparkSession, export_path: str, name: str) -> str:
    folder, _ = ensure_warehouse(spark, export_path)
    return f"{folder}/{REPORTS}/{name}"
