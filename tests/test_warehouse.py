"""The stored warehouse: full refresh with a commit log, so a load that
stops half way leaves the previous tables current; repeated loads of the
same input write the same tables."""

import os

from shipwise.plans.load import facts_of_all_months, load_order_export, write_warehouse
from shipwise.sources import warehouse as WH
from shipwise.sources.export import read_order_export
from tests.helpers import as_bag, export_frame


def test_stopped_load_leaves_previous_tables(spark, data_root, scratch):
    raw = read_order_export(spark, os.path.join(data_root, "sf0.001", "order_export.parquet"))
    root = f"{scratch}/wh"
    counts = {r.table_name: r.row_count for r in load_order_export(spark, raw, root, "fp").collect()}
    first = WH.latest_run(spark, root, "fp")
    # a second load that stops after writing two tables: never committed
    partial = WH.run_dir(root, WH.new_run_id())
    WH.write_tables({"orders": spark.range(3).withColumnRenamed("id", "x"),
                     "customers": spark.range(1)}, partial)
    assert WH.latest_run(spark, root, "fp") == first
    t = WH.read_warehouse(spark, root, "fp")
    assert {k: v.count() for k, v in t.items()} == counts
    # a complete rerun on the same input writes the same tables
    load_order_export(spark, raw, root, "fp")
    second = WH.latest_run(spark, root, "fp")
    assert second != first
    again = WH.read_warehouse(spark, root, "fp")
    for name in t:
        assert as_bag(again[name].collect()) == as_bag(t[name].collect())


def test_written_tables_have_declared_columns(spark, data_root):
    from shipwise.plans.load import warehouse_tables
    from shipwise.schemas import TABLE_SCHEMAS
    t = warehouse_tables(spark, os.path.join(data_root, "sf0.001", "order_export.parquet"))
    for name, schema in TABLE_SCHEMAS.items():
        got = [(f.name, f.dataType.simpleString()) for f in t[name].schema.fields]
        assert got == [(f.name, f.dataType.simpleString()) for f in schema.fields], name


def test_lines_are_stored_once_before_the_month_removal(spark, scratch):
    lines = [{"order_item_id": i, "sales": sales} for i, sales in (("1", "1"), ("2", "1"), ("2", "2"), ("3", "1"), ("3", "1"))]
    write_warehouse(spark, export_frame(spark, lines), scratch)
    assert set(os.listdir(f"{scratch}/_stage")) == {"orders", "item_id_groups", "shipping"}
    assert sorted(r.id for r in facts_of_all_months(spark, scratch)["order_items"].collect()) == [1, 3]
    conflicts = spark.read.parquet(f"{scratch}/_reports/conflicting_item_ids")
    assert [tuple(r) for r in conflicts.collect()] == [(2, 2)]
