"""Data-quality reports on the raw export and on the tables as first built.

The load resolves drift silently (minimum per column, one copy of repeated
lines); these reports show what it resolved and what it rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions import (
    is_blank, is_int_text, is_real_text, lenient_int, not_blank, parse_order_ts, year_month,
)
from shipwise.operators.normalize import ITEM_COLUMNS, order_item_rows
from shipwise.schemas import EXPORT_COLUMNS, INT_COLUMNS, NOT_NULL_COLUMNS, REAL_COLUMNS
from shipwise.sources.export import is_header_row

Tables = dict[str, DataFrame]

_CUSTOMER_ATTRIBUTES = [
    ("segment", "customer_segment"), ("city", "customer_city"), ("state", "customer_state"),
    ("country", "customer_country"), ("market", "market"),
]


def customer_attribute_conflicts(staged: DataFrame) -> DataFrame:
    """Customers whose lines disagree on an attribute the load keeps by
    minimum: one row per customer and attribute with two or more distinct
    values ('' counts as a value), the values sorted in binary order."""
    rows = staged.where(not_blank("customer_id")).select(
        lenient_int("customer_id").alias("customer_id"),
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(c).alias("value"))
                            for a, c in _CUSTOMER_ATTRIBUTES])).alias("kv"),
    ).select("customer_id", "kv.attribute", "kv.value").where(F.col("value").isNotNull())
    # one row per distinct value first, so a very active customer adds no weight
    distinct = rows.distinct()
    per = distinct.groupBy("customer_id", "attribute").agg(
        F.count(F.lit(1)).alias("n_values"), F.array_sort(F.collect_list("value")).alias("values"))
    return per.where(F.col("n_values") >= 2)


def order_date_conflicts(staged: DataFrame) -> DataFrame:
    """Orders whose lines carry different date texts, the text the load keeps
    (the smallest) and whether the texts fall in different months."""
    dates = staged.where(not_blank("order_id") & F.col("order_date").isNotNull()).select(
        lenient_int("order_id").alias("order_id"), F.col("order_date")).distinct()
    dated = dates.withColumn("ym", year_month(parse_order_ts("order_date")))
    per = dated.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.array_sort(F.collect_list("order_date")).alias("dates"),
        F.min("ym").alias("lo"), F.max("ym").alias("hi"), F.count("ym").alias("n_ym"),
    ).where(F.col("n_dates") >= 2)
    differ = (F.col("lo") != F.col("hi")) | ((F.col("n_ym") > 0) & (F.col("n_ym") < F.col("n_dates")))
    return per.select(
        "order_id", "n_dates", "dates", F.col("dates")[0].alias("kept_date"),
        F.coalesce(differ, F.lit(False)).alias("months_differ"))


def duplicate_item_ids(staged: DataFrame) -> DataFrame:
    """Item ids on two or more staged rows, and how many distinct rows
    (over all 53 columns, NULLs equal) they span.

    Rows are told apart by a SHA-256 of their values, each with its length, so
    that 32 bytes a row are shuffled instead of its texts.
    """
    rows = staged.where(not_blank("order_item_id"))
    values = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in EXPORT_COLUMNS]
    per_row = rows.groupBy(
        lenient_int("order_item_id").alias("item_id"), F.unhex(F.sha2(F.concat(*values), 256)).alias("row")
    ).agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy("item_id").agg(
        F.sum("copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_id.where(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_distinct") > 1)


def profile_order_export(raw: DataFrame) -> DataFrame:
    """Per export column: NULLs, blanks, distinct values, and for the 22
    numeric columns the values that are not wholly a number of the column's
    kind.  Values are first counted per (column, value), so each test runs
    once per distinct value and a hot value is pre-aggregated."""
    long = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in EXPORT_COLUMNS
    ])).alias("kv")).select("kv.column_name", "kv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    name, value = F.col("column_name"), F.col("value")
    bad = (F.when(name.isin(INT_COLUMNS), ~is_int_text(value))
           .when(name.isin(REAL_COLUMNS), ~is_real_text(value)))
    checked = value.isNotNull() & (value != "")
    per_col = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(value == "", F.col("n"))), F.lit(0)).cast("bigint").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.sum(F.when(checked & bad, F.col("n")).when(name.isin(INT_COLUMNS + REAL_COLUMNS), F.lit(0)))
        .cast("bigint").alias("bad_number_count"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in EXPORT_COLUMNS]), F.col("column_name"))
    return per_col.orderBy(order)


def check_constraints(t: Tables) -> DataFrame:
    """Breaches of every declared rule of the seven tables: primary keys,
    the unique shipping order id, the two checks, the six foreign keys and
    every NOT NULL column.  One row per rule, zero counts included.

    Each table is read by one aggregation for its checks and NOT NULL
    columns, one grouping per key, and one anti-join per foreign key.
    """
    parts: list[DataFrame] = []

    def rules(table: str, counts: DataFrame, items: list[tuple[str, str, str]]) -> None:
        # counts is one row; items name (rule, column, field of counts)
        rows = F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.lit(c).alias("columns"),
                     F.coalesce(F.col(f), F.lit(0)).cast("bigint").alias("violations"))
            for r, c, f in items]))
        parts.append(counts.select(rows.alias("x")).select(
            F.lit(table).alias("table_name"), "x.rule", "x.columns", "x.violations"))

    def repeated(df: DataFrame, col: str) -> DataFrame:
        per = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
        return per.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("v"))

    checks = {"products": ("product_price", F.col("product_price") < 0),
              "order_items": ("quantity", F.col("quantity") <= 0)}
    for name in ["categories", "departments", "customers", "products", "orders", "order_items", "shipping"]:
        rules(name, repeated(t[name], "id"), [("primary_key", "id", "v")])
        if name == "shipping":
            rules(name, repeated(t[name], "order_id"), [("unique", "order_id", "v")])
        aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in NOT_NULL_COLUMNS[name]]
        items = [("not_null", c, f"nn_{c}") for c in NOT_NULL_COLUMNS[name]]
        if name in checks:
            col, failing = checks[name]
            aggs.append(F.count_if(failing).alias("ck"))
            items.insert(0, ("check", col, "ck"))
        rules(name, t[name].agg(*aggs), items)

    for child, col, parent in [("products", "category_id", "categories"), ("products", "department_id", "departments"),
                               ("orders", "customer_id", "customers"), ("order_items", "order_id", "orders"),
                               ("order_items", "product_id", "products"), ("shipping", "order_id", "orders")]:
        keys = t[parent].select(F.col("id").alias(col))
        missing = t[child].where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        rules(child, missing.agg(F.count(F.lit(1)).alias("v")), [("foreign_key", col, "v")])

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_rejected_lines(raw: DataFrame, orders_all: DataFrame, orders_kept: DataFrame,
                              conflicting_ids: DataFrame) -> DataFrame:
    """Every raw export row that does not become an order line of the
    warehouse, with the first reason that applies: header, blank_required,
    bad_quantity, no_order, conflicting_item_id, duplicate_copy (one copy of
    equal lines stays) or incomplete_month (its order was removed).

    ``orders_all`` are the orders before month removal, ``orders_kept``
    after it, and ``conflicting_ids`` the item ids whose lines differ.
    """
    blank = (is_blank("order_item_id") | is_blank("order_id") | is_blank("order_item_cardprod_id")
             | is_blank("order_item_quantity"))
    early = (F.when(is_header_row(), "header").when(blank, "blank_required")
             .when(lenient_int("order_item_quantity") <= 0, "bad_quantity"))
    rows = order_item_rows(raw, checked=False, keep={"raw_item_id": "order_item_id", "raw_order_id": "order_id"},
                           extra={"reason": early, "_row": F.monotonically_increasing_id()})
    rejected_early = rows.where(F.col("reason").isNotNull())

    orders = orders_all.select(F.col("id").alias("order_id")).join(
        orders_kept.select(F.col("id").alias("order_id"), F.lit(True).alias("_kept")), "order_id", "left")
    rest = (
        rows.where(F.col("reason").isNull()).drop("reason")
        .join(orders.withColumn("_exists", F.lit(True)), "order_id", "left")
        .join(conflicting_ids.select("id", F.lit(True).alias("_conflict")), "id", "left")
    )
    # Equal lines form a group; the copy with the smallest raw texts stays.
    # The keeper is found by aggregation and joined back, so a group holding
    # a large share of all rows is reduced map-side and its rows keep their
    # own partitions (adaptive skew-join handling splits the hot side).
    candidates = rest.where(F.col("_exists").isNotNull() & F.col("_conflict").isNull())
    keepers = candidates.groupBy(*ITEM_COLUMNS).agg(
        F.min(F.struct("raw_item_id", "raw_order_id", "_row"))["_row"].alias("_keeper"))
    keepers = keepers.select(*[F.col(c).alias(f"_k_{c}") for c in ITEM_COLUMNS], "_keeper")
    same = [rest[c].eqNullSafe(keepers[f"_k_{c}"]) for c in ITEM_COLUMNS]
    labelled = rest.join(keepers, same, "left")
    late = (F.when(F.col("_exists").isNull(), "no_order").when(F.col("_conflict"), "conflicting_item_id")
            .when(F.col("_row") != F.col("_keeper"), "duplicate_copy")
            .when(F.col("_kept").isNull(), "incomplete_month"))
    rejected_late = labelled.withColumn("reason", late).where(F.col("reason").isNotNull())
    cols = ["raw_item_id", "raw_order_id", "reason"]
    out = rejected_early.select(*cols).unionByName(rejected_late.select(*cols))
    return out.withColumnsRenamed({"raw_item_id": "order_item_id", "raw_order_id": "order_id"})
