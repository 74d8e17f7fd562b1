"""Dirty-input rules of the load, one small hand-made export per rule."""

from pyspark.sql import functions as F

from shipwise.functions import lenient_int, lenient_real, parse_order_ts, year_month
from shipwise.operators import completeness as D
from shipwise.operators import normalize as N
from shipwise.operators import quality as Q
from shipwise.operators import revenue as R
from shipwise.plans.load import build_warehouse, first_built_tables
from shipwise.sources.export import drop_header_rows
from shipwise.schemas import HEADER_TEXT
from tests.helpers import as_bag, export_frame


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("3.9",), ("12abc",), ("abc",), ("",), (None,), (" 4",), ("-2",), ("0933",)], "x string")
    got = [tuple(r) for r in df.select(lenient_int("x"), lenient_real("x")).collect()]
    assert got == [(3, 3.9), (12, 12.0), (0, 0.0), (0, 0.0), (None, None), (4, 4.0), (-2, -2.0), (933, 933.0)]


def test_texts_that_a_plain_cast_reads_otherwise(spark):
    texts = {"\t5": (0, 0.0), "\x7f5": (0, 0.0), "5\t": (5, 5.0), "0x1p3": (0, 0.0), "-0X1P3": (0, -0.0), "-Infinity": (0, 0.0),
             "+NaN": (0, 0.0), "2.5f": (2, 2.5), "-.5": (0, -0.5), "1e2": (1, 100.0), "9223372036854775808": (0, 2.0**63)}
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    assert {r.x: (r.i, r.r) for r in df.select("x", lenient_int("x").alias("i"), lenient_real("x").alias("r")).collect()} == texts


def test_repeated_lines_collapse_before_any_sort(spark):
    staged = export_frame(spark, [{"order_item_id": str(i)} for i in range(3)])
    customers = N.build_customers(staged)
    for table in (customers, N.build_products(staged), N.build_departments(staged), N.build_orders(staged, customers)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert [line for line in plan.splitlines() if "Aggregate(" in line][-1].lstrip(" +-:").startswith("HashAggregate")
        assert table.count() == 1


def test_order_dates(spark):
    texts = ["1/5/2017 9:00", "12/31/2016", "2/30/2016", "2017-01-05 09:00", "unknown", "1/5/2017 24:00", None,
             "01/05/2017 09:05", "1/5/2017 9:5", "1/5/17 9:00", "2/29/2016 23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.ym for r in df.select(year_month(parse_order_ts("d")).alias("ym")).collect()]
    assert got == ["2017-01", "2016-12", None, None, None, None, None, "2017-01", None, None, "2016-02"]


def test_header_copies_removed(spark):
    header = {c: HEADER_TEXT[c] for c in HEADER_TEXT}
    raw = export_frame(spark, [header, {"order_item_id": "1"}, header, {"order_item_id": "2"}])
    assert drop_header_rows(raw).count() == 2


def test_customer_with_blank_city_is_absent(spark):
    raw = export_frame(spark, [{"customer_id": "7", "order_customer_id": "7", "customer_city": "", "order_id": "70",
                                "order_item_id": "700"}, {}])
    w = build_warehouse(drop_header_rows(raw))
    assert [r.id for r in w["customers"].collect()] == [1]
    assert w["orders"].where(F.col("id") == 70).count() == 0
    assert w["order_items"].where(F.col("order_id") == 70).count() == 0
    assert w["shipping"].where(F.col("order_id") == 70).count() == 0


def test_negative_price_product_and_orphan_lines(spark):
    raw = export_frame(spark, [{"product_card_id": "9", "order_item_cardprod_id": "9", "product_price": "-1.0",
                                "order_item_id": "5"}, {}])
    staged = drop_header_rows(raw)
    w = build_warehouse(staged)
    assert [r.id for r in w["products"].collect()] == [1]
    assert w["order_items"].where(F.col("product_id") == 9).count() == 1
    report = Q.check_constraints(first_built_tables(staged))
    fk = report.where((F.col("rule") == "foreign_key") & (F.col("columns") == "product_id")).first()
    assert fk.violations == 1


def test_zero_quantity_line_dropped_order_kept(spark):
    raw = export_frame(spark, [{"order_item_quantity": "0", "benefit_per_order": "-5.5"}])
    w = build_warehouse(drop_header_rows(raw))
    assert w["order_items"].count() == 0
    assert w["orders"].count() == 1 and w["shipping"].count() == 1


def test_negative_profit_kept(spark):
    raw = export_frame(spark, [{"benefit_per_order": "-5.5", "order_profit_per_order": "-5.5"}])
    w = build_warehouse(drop_header_rows(raw))
    assert w["order_items"].first().item_profit == -5.5
    assert w["orders"].first().profit_per_order == -5.5


def test_order_date_minimum_is_text_order(spark):
    raw = export_frame(spark, [{"order_date": "9/1/2017 0:00", "order_item_id": "1"},
                               {"order_date": "10/1/2017 0:00", "order_item_id": "2"}])
    staged = drop_header_rows(raw)
    orders = N.build_orders(staged, N.build_customers(staged))
    assert orders.first().order_date == "10/1/2017 0:00"
    conflict = Q.order_date_conflicts(staged).first()
    assert conflict.kept_date == "10/1/2017 0:00" and conflict.months_differ is True


def test_load_rules_for_repeated_and_conflicting_lines(spark):
    raw = export_frame(spark, [
        {"order_item_id": "1"}, {"order_item_id": "1"},
        {"order_item_id": "2", "order_item_quantity": "1"}, {"order_item_id": "2", "order_item_quantity": "2"},
        {"order_item_id": "3", "category_name": "shoes "},
    ])
    w = build_warehouse(drop_header_rows(raw))
    assert sorted(r.id for r in w["order_items"].collect()) == [1, 3]
    assert [tuple(r) for r in w["categories"].collect()] == [(1, "Shoes")]


def _stats(spark, values):
    return spark.createDataFrame([(f"2017-{i + 1:02d}", float(v)) for i, v in enumerate(values)],
                                 "ym string, items_per_order double")


def test_middle_pair_rule(spark):
    stats = _stats(spark, [1, 2, 10])
    assert D.typical_items_per_order(stats).first().med == 1.5
    assert D.incomplete_months(stats, D.typical_items_per_order(stats)).count() == 0
    single = _stats(spark, [2.5])
    assert D.typical_items_per_order(single).first().med == 2.5


def test_strict_threshold(spark):
    stats = _stats(spark, [3, 5, 5, 5])
    assert D.incomplete_months(stats, D.typical_items_per_order(stats)).count() == 0


def test_order_without_lines_in_flagged_month_removed(spark):
    lines = [{"order_id": str(o), "order_item_id": str(o * 10 + i), "order_date": f"{m}/2/2017 1:00"}
             for o, m in [(1, 1), (2, 2), (3, 3)] for i in range(3)]
    lines += [{"order_id": "4", "order_item_id": "40", "order_date": "4/2/2017 1:00"},
              {"order_id": "5", "order_item_id": "50", "order_item_quantity": "0", "order_date": "4/3/2017 1:00"}]
    w = build_warehouse(drop_header_rows(export_frame(spark, lines)))
    assert sorted(r.id for r in w["orders"].collect()) == [1, 2, 3]


def test_unparseable_date_forms_null_month(spark):
    raw = export_frame(spark, [{"order_date": "unknown"}])
    t = build_warehouse(drop_header_rows(raw))
    from shipwise.operators.delivery import monthly_late_risk
    assert [r.year_month for r in monthly_late_risk(t).collect()] == [None]


def test_flag_and_status_disagree(spark):
    raw = export_frame(spark, [{"late_delivery_risk": "1", "delivery_status": "Shipping canceled"}])
    t = build_warehouse(drop_header_rows(raw))
    from shipwise.operators.delivery import late_rate_by_mode, monthly_late_risk
    assert monthly_late_risk(t).first().late_orders == 1
    assert late_rate_by_mode(t).first().late_rate == 0.0


def test_single_month_trend(spark):
    monthly = spark.createDataFrame([("2017-01", 100.0, 10.0, 0)],
                                    "order_month string, total_revenue double, revenue_at_risk double, month_index long")
    fit = R.fit_revenue_trend(monthly).first()
    assert (fit.slope, fit.intercept, fit.r2, fit.n_months) == (0.0, 100.0, None, 1)
    flat = spark.createDataFrame([("2017-01", 5.0, 1.0, 0), ("2017-02", 5.0, 1.0, 1)],
                                 "order_month string, total_revenue double, revenue_at_risk double, month_index long")
    assert R.fit_revenue_trend(flat).first().r2 == 1.0


def test_no_months_flags_nothing(spark):
    stats = spark.createDataFrame([], "ym string, items_per_order double")
    typical = D.typical_items_per_order(stats)
    assert typical.count() == 0
    assert D.incomplete_months(stats, typical).count() == 0


def test_repeated_ids_are_compared_without_shuffling_their_texts(spark):
    same = {"order_item_id": "7", "customer_fname": "a", "customer_lname": "b"}
    lines = [same, same, {**same, "order_item_id": "07"}, {"order_item_id": "8"}, {"order_item_id": "8"}, {"order_item_id": "9"}]
    # equal when joined, but not column by column
    lines += [{"order_item_id": "10", "customer_fname": a, "customer_lname": b} for a, b in (("ab", ""), ("", "ab"), ("ab", None))]
    found = Q.duplicate_item_ids(export_frame(spark, lines))
    assert as_bag(found.collect()) == as_bag([(7, 3, 2, True), (8, 2, 1, False), (10, 3, 3, True)])
    plan = found._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("days_for_shipping_real" in line for line in exchanges)


def test_lines_of_an_item_are_compared_without_sorting(spark):
    values = N.ITEM_COLUMNS[2:]
    line = lambda i, **changed: (i, 1, *[changed.get(c, 1) for c in values])
    rows = [line(1), line(2), line(2), line(3), line(3, sales=2), line(4), line(4, discount=None),
            line(5, discount=None), line(5, sales=None), line(6, discount=None), line(6, discount=None)]
    items = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in N.ITEM_COLUMNS))
    groups = N.item_id_groups(items)
    found = {r.id: (r.n_rows, r.conflicting) for r in groups.collect()}
    assert found == {1: (1, False), 2: (2, False), 3: (2, True), 4: (2, True), 5: (2, True), 6: (2, False)}
    assert {tuple(r) for r in N.resolve_order_items(None, groups).collect()} == {line(1), line(2), line(6, discount=None)}
    assert "SortAggregate" not in groups._jdf.queryExecution().toString()


def test_catalog_rows_hold_what_their_builders_need(spark):
    lines = [{"order_item_id": str(i), "product_card_id": str(i % 3), "category_name": name, "product_price": price}
             for i, (name, price) in enumerate([("b", "2"), ("a", "1"), ("", "-1"), (None, "3"), ("a", ""), ("c", "x")] * 5)]
    staged = export_frame(spark, lines)
    catalog = N.catalog_rows(staged)
    assert catalog.count() == 6
    for build in (N.build_categories, N.build_departments, N.build_products):
        assert as_bag(build(catalog).collect()) == as_bag(build(staged).collect())


def test_a_stored_month_is_not_read_from_the_date_again(spark):
    orders = spark.createDataFrame([(1, "1/5/2015 0:00", "2016-02"), (2, "1/5/2015 0:00", None)], "id bigint, order_date string, ym string")
    assert [tuple(r) for r in D.order_months(orders).collect()] == [(1, "2016-02"), (2, None)]
    assert [r.ym for r in D.order_months(orders.drop("ym")).collect()] == ["2015-01"] * 2
