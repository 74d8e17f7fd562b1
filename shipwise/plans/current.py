"""Keeping the seven tables current by the keys that new batches affect.

A new line can change its customer's, product's or order's smallest attributes,
make a customer appear (and with it orders that waited for one), or move an
order to another month.  So a batch is followed along these paths: from its
lines, and the lines they replace, to customers, to orders, to order lines and
shipments, and to the monthly figures.  Only what lies on the way is built
again, from all current lines of those keys, and stored as changed rows.

A table is its last full load and the latest changed row of every key since.
Orders of incomplete months are stored too and left out on reading, so a month
that becomes complete, or no longer is, rewrites nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.functions import lenient_int, not_blank
from shipwise.operators import completeness as D
from shipwise.operators import normalize as N
from shipwise.operators.merge import drop_superseded, item_number, resent_items
from shipwise.plans import load as L
from shipwise.schemas import EXPORT_COLUMNS, TABLE_NAMES
from shipwise.session import cut_lineage
from shipwise.sources import warehouse as WH

Tables = dict[str, DataFrame]

# The column that tells a table's rows apart, and the export column it comes from.
KEYS = {name: "id" for name in TABLE_NAMES} | {"shipping": "order_id"}
EXPORT_KEYS = {
    "categories": "category_id", "departments": "department_id", "customers": "customer_id",
    "products": "product_card_id", "orders": "order_id", "order_items": "order_item_id", "shipping": "order_id",
}
FACTS = ["orders", "order_items", "shipping"]


def union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _ids(rows: DataFrame, column: str) -> DataFrame:
    """The ids that a text column of export rows holds."""
    return rows.where(not_blank(column)).select(lenient_int(column).alias("id"))


def _with_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The export rows whose ``column`` holds one of the ``ids``."""
    keyed = rows.withColumn("_id", item_number(column))
    return keyed.join(ids.select(F.col("id").alias("_id")), "_id", "left_semi").drop("_id")


def _among(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    return table.join(ids.select(F.col("id").alias(key)), key, "left_semi")


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


def _replaced(table: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """The table with its changed rows in the place of the old ones."""
    return table.join(changed.select(key), key, "left_anti").unionByName(
        changed.where("NOT _removed").select(*table.columns))


def load_fully(spark: SparkSession, rows: DataFrame, out: str) -> None:
    """Build all tables from export rows with their batch, as a first version."""
    resent = _stored(spark, resent_items(rows), f"{out}/resent")
    L.write_warehouse(spark, drop_superseded(rows, resent).select(*EXPORT_COLUMNS), out)


def _all_months(spark: SparkSession, versions: list[str]) -> Tables:
    """The tables of some versions, a full load and its successors, with the
    orders of every month."""
    first, *later = versions
    tables = WH.read_tables(spark, first) | L.facts_of_all_months(spark, first)
    tables["shipping"] = tables["shipping"].drop("id")
    for name, key in KEYS.items() if later else ():
        changes = spark.read.parquet(*[f"{v}/changed/{name}" for v in later])
        latest = changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), "_version").alias("row"))
        tables[name] = _replaced(tables[name], latest.select("row.*"), key)
    return tables


def current_tables(spark: SparkSession, versions: list[str], numbered: bool = False) -> Tables:
    """The seven tables after some versions, without incomplete months.

    Shipments only get their generated ``id`` if ``numbered``: one new order
    shifts the numbers of all that follow it.
    """
    if len(versions) == 1:  # a full load has written them
        tables = WH.read_tables(spark, versions[0])
        return tables if numbered else tables | {"shipping": tables["shipping"].drop("id")}
    tables = _all_months(spark, versions)
    if numbered:
        tables["shipping"] = N.number_shipments(tables["shipping"])
    # three tables read the list, so it is made once
    return D.remove_orders(tables, cut_lineage(D.incomplete_month_orders(tables["orders"], _incomplete_months(spark, versions))))


def _incomplete_months(spark: SparkSession, versions: list[str]) -> DataFrame:
    return spark.read.parquet(f"{versions[-1]}/{L.REPORTS}/incomplete_months")


def _month_counts(tables: Tables, orders: DataFrame, sign: int) -> DataFrame:
    """What some orders add to (or take from) the lines and orders of their months."""
    counts = D.monthly_items_per_order(_among(tables["orders"], "id", orders),
                                       _among(tables["order_items"], "order_id", orders))
    return counts.select("ym", (sign * F.col("lines")).alias("lines"), (sign * F.col("orders")).alias("orders"))


def load_changes(spark: SparkSession, rows: DataFrame, fresh: DataFrame, versions: list[str], out: str) -> None:
    """Follow the ``fresh`` lines through the tables and store what they change.

    ``rows`` are all export rows before them, with their batch, and ``versions`` the
    tables' versions so far.  Only ids are looked up in whole tables; every
    list of affected ids is stored, so Spark knows its size and sends it to the
    executors while it is small.
    """
    items = _stored(spark, _ids(fresh, "order_item_id").distinct(), f"{out}/affected/items")
    touched = _stored(spark, _with_ids(rows, "order_item_id", items).unionByName(fresh), f"{out}/touched")
    resent_items(touched).write.parquet(f"{out}/resent")
    resent = spark.read.parquet(*[f"{v}/resent" for v in [*versions, out]])
    now = drop_superseded(rows.unionByName(fresh), resent.groupBy("item").agg(F.max("latest").alias("latest")))
    before = _all_months(spark, versions)

    def affected(name: str, more: list[DataFrame] = ()) -> DataFrame:
        ids = union([_ids(touched, EXPORT_KEYS[name]), *more]).distinct()
        return _stored(spark, ids, f"{out}/affected/{name}")

    def change(name: str, ids: DataFrame, built: DataFrame) -> DataFrame:
        """Store the rows built for the affected ids, and mark those that are gone."""
        key = KEYS[name]
        rows = ids.withColumnRenamed("id", key).join(built.withColumn("_removed", F.lit(False)), key, "left")
        rows = rows.fillna(True, "_removed").withColumn("_version", F.lit(len(versions)))
        return _stored(spark, rows, f"{out}/changed/{name}")

    def flipped(name: str, ids: DataFrame, changed: DataFrame) -> DataFrame:
        """Affected ids that exist now but didn't before, or the reverse."""
        had = _among(before[name], "id", ids).select("id", F.lit(True).alias("_had"))
        return changed.join(had, "id", "left").where(F.col("_removed") == F.col("_had").isNotNull()).select("id")

    builders = {"categories": lambda r: N.resolve_categories(N.build_categories(r)),
                "departments": N.build_departments, "products": N.build_products}
    for name, build in builders.items():
        ids = affected(name)
        change(name, ids, build(_with_ids(now, EXPORT_KEYS[name], ids)))

    customers = affected("customers")
    built = change("customers", customers, N.build_customers(_with_ids(now, "customer_id", customers)))
    changed = _stored(spark, flipped("customers", customers, built), f"{out}/affected/flipped_customers")

    orders = affected("orders", [_ids(_with_ids(now, "order_customer_id", changed), "order_id")])
    lines = _stored(spark, _with_ids(now, "order_id", orders), f"{out}/lines")
    known = _among(_replaced(before["customers"], built, "id"), "id", _ids(lines, "order_customer_id").distinct())
    built = change("orders", orders, N.build_orders(lines, known))
    change("shipping", orders, N.shipments(lines, built.where("NOT _removed")))
    after = {"orders": _replaced(before["orders"], built, "id")}

    changed = flipped("orders", orders, built)
    order_items = affected("order_items", [_ids(_with_ids(lines, "order_id", changed), "order_item_id")])
    lines = _with_ids(now, "order_item_id", order_items)
    known = _among(after["orders"], "id", _ids(lines, "order_id").distinct())
    built = change("order_items", order_items, N.resolve_order_items(N.build_order_items(lines, known)))
    after["order_items"] = _replaced(before["order_items"], built, "id")

    # Months gain what the affected orders are now and lose what they were.
    lost = _among(before["order_items"], "id", order_items).select(F.col("order_id").alias("id"))
    gained = built.where("NOT _removed").select(F.col("order_id").alias("id"))
    moved = _stored(spark, union([orders, lost, gained]).distinct(), f"{out}/affected/months")
    stats = spark.read.parquet(f"{versions[-1]}/{L.REPORTS}/monthly_items_per_order").select("ym", "lines", "orders")
    stats = union([stats, _month_counts(before, moved, -1), _month_counts(after, moved, 1)])
    stats = stats.groupBy("ym").agg(F.sum("lines").alias("lines"), F.sum("orders").alias("orders")).where("orders > 0")
    stats = _stored(spark, stats.withColumn("items_per_order", F.col("lines") / F.col("orders")),
                    f"{out}/{L.REPORTS}/monthly_items_per_order")
    D.incomplete_months(stats, D.typical_items_per_order(stats)).write.parquet(f"{out}/{L.REPORTS}/incomplete_months")


def changes_since(spark: SparkSession, versions: list[str]) -> DataFrame:
    """How the tables of the last version differ from those of the first.

    Returns ``table_name, row_id, change`` ('added', 'removed' or 'changed'), the
    ascending names of the ``changed_columns``, and ``new_row``, the row's values as
    JSON (null if removed).  Only rows that some version stored, and orders of
    months that became complete or incomplete, are compared.
    """
    first, later = versions[:1], versions[1:]
    old, new = current_tables(spark, first), current_tables(spark, versions)
    # one row per month at most, so the lists are compared here
    was, now = [{r.ym for r in _incomplete_months(spark, v).select("ym").collect()} for v in (first, versions)]
    turned = spark.createDataFrame([(ym,) for ym in was ^ now], "ym string")
    if was != now:
        orders = cut_lineage(union([D.incomplete_month_orders(_all_months(spark, v)["orders"], turned).select("order_id")
                                    for v in (first, versions)]).distinct())
    parts = []
    for name, key in KEYS.items():
        keys = [spark.read.parquet(*[f"{v}/changed/{name}" for v in later]).select(key)] if later else []
        if name in FACTS and was != now:
            by_order = orders.withColumnRenamed("order_id", "id" if name == "orders" else "order_id")
            keys += [t[name].join(by_order, by_order.columns, "left_semi").select(key) for t in (old, new)]
        keys = union(keys).distinct() if keys else old[name].select(key).limit(0)
        columns = sorted(c for c in new[name].columns if c != key)
        row = lambda t, side: t[name].join(keys, key, "left_semi").select(key, F.struct(*t[name].columns).alias(side))
        both = row(old, "old_row").join(row(new, "new_row"), key, "full")
        differing = F.array_compact(F.array(*[
            F.when(~F.col(f"old_row.{c}").eqNullSafe(F.col(f"new_row.{c}")), F.lit(c)) for c in columns]))
        change = F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed").otherwise("changed")
        parts.append(both.select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"), change.alias("change"),
            F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.to_json("new_row").alias("new_row"),
        ).where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))
    return union(parts)
