"""Tables kept current by affected keys equal those of a full load."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.operators.merge import BATCH
from shipwise.plans.current import KEYS, current_tables
from shipwise.plans.upsert import apply_export_delta, update_tables, warehouse_changes
from tests.helpers import as_bag, export_frame


def line(item, order, customer="1", **fields):
    return {"order_item_id": str(item), "order_id": str(order), "customer_id": str(customer),
            "order_customer_id": str(customer), **fields}


# Three months of two orders with two lines each.
EXPORT = [line(10 * o + i, o, o % 3, order_date=f"{o % 3 + 1}/5/2017 9:00") for o in range(1, 7) for i in range(2)]
# Customer 8 never has a complete line, so order 50 waits for one.
EXPORT += [line(500, 50, 8, customer_segment="", order_date="1/9/2017 8:00")]

STEPS = [
    [
        line(900, 90, 2),
        # sent again, with its customer's smallest city, another status and month
        line(10, 1, 1, customer_city="Aa", order_status="CANCELED", order_date="2/5/2017 9:00"),
        # moves to another order and leaves its own without lines
        line(500, 4, 1, order_date="2/5/2017 9:00"),
        # a customer's first complete line brings an order that waited for one
        line(910, 91, 8),
        *[line(920 + i, 920 + i, 1, order_date="2/7/2017 9:00") for i in range(6)],  # February turns incomplete
    ],
    [
        # a customer loses its only complete lines
        *[line(10 * o + i, o, 2, customer_state="", order_date="3/5/2017 9:00") for o in (2, 5) for i in range(2)],
        line(900, 90, 2, customer_state=""),
        *[line(920 + i, 920, 1, order_date="3/7/2017 9:00") for i in range(6)],  # February is complete again
        # conflicting and repeated lines, and blank ids
        line(11, 1, 1, sales="1"), line(11, 1, 1, sales="2"), line("", 1, 1, product_name="A"), line("", "", ""),
        line(930, 93, 1, category_id="7"), line(930, 93, 1, category_id="7"),
    ],
]


def batches(spark, first, last):
    return reduce(DataFrame.unionByName, [
        export_frame(spark, STEPS[n - 1]).withColumn(BATCH, F.lit(n).cast("bigint")) for n in range(first, last + 1)])


def rows_of(tables):
    return {name: as_bag(table.select(sorted(table.columns)).collect()) for name, table in tables.items()}


def test_each_step_equals_a_full_load(spark, scratch):
    export = export_frame(spark, EXPORT)
    update_tables(spark, export, f"{scratch}/steps")
    states = []
    for n in (1, 2):
        apply_export_delta(spark, batches(spark, n, n), f"{scratch}/steps")
        versions = update_tables(spark, export, f"{scratch}/steps")
        apply_export_delta(spark, batches(spark, 1, n), f"{scratch}/full")
        full = update_tables(spark, export, f"{scratch}/full", full_after=0)
        assert (len(versions), len(full)) == (n + 1, 1)
        states.append(rows_of(current_tables(spark, versions, numbered=True)))
        assert states[-1] == rows_of(current_tables(spark, full, numbered=True))
    assert all(states[0][name] != states[1][name] for name in KEYS if name != "departments")
    assert update_tables(spark, export, f"{scratch}/steps") == versions


def test_a_version_stores_what_a_batch_affects(spark, scratch):
    export = export_frame(spark, EXPORT)
    update_tables(spark, export, scratch)
    apply_export_delta(spark, batches(spark, 1, 1).where("order_id = 90"), scratch)
    version = update_tables(spark, export, scratch)[-1]
    stored = {name: spark.read.parquet(f"{version}/changed/{name}").count() for name in KEYS}
    assert stored == dict.fromkeys(KEYS, 1)


def test_a_copy_is_updated_by_the_changes_alone(spark, scratch):
    export = export_frame(spark, EXPORT)
    changes = warehouse_changes(spark, export, batches(spark, 1, 2), scratch, since=1).cache()
    versions = update_tables(spark, export, scratch)
    old, new = current_tables(spark, versions[:1]), current_tables(spark, versions)
    for name, key in KEYS.items():
        mine = changes.where(F.col("table_name") == name)
        rows = mine.select(F.from_json("new_row", new[name].schema).alias("row")).where("row IS NOT NULL").select("row.*")
        copy = old[name].join(mine.select(F.col("row_id").alias(key)), key, "left_anti")
        assert rows_of({name: copy.unionByName(rows)}) == rows_of({name: new[name]}), name
    assert set(changes.select("change").distinct().toPandas()["change"]) == {"added", "changed", "removed"}
