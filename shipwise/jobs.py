"""Runnable jobs: one function per report, each taking a Spark session and
the folder that holds the input tables (``order_export.parquet``,
``order_export_delta.parquet``, ``export_csv_lines.parquet``).

Analyses run on the warehouse loaded from that folder's export.  The load
is written once per input (below ``spark.checkpoint.dir``) and reused by
every job until the input files change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.functions import lenient_int, not_blank
from shipwise.operators import approx as X
from shipwise.operators import classifier as M
from shipwise.operators import completeness as D
from shipwise.operators import delivery as A
from shipwise.operators import normalize as N
from shipwise.operators import quality as Q
from shipwise.operators import revenue as R
from shipwise.operators import service as SV
from shipwise.plans import classify as C
from shipwise.plans import forecast as FC
from shipwise.plans import history as H
from shipwise.plans import load as L
from shipwise.plans import report as RP
from shipwise.plans import upsert as U
from shipwise.session import path_key, source_state, state_dir
from shipwise.sources import export as S
from shipwise.sources import warehouse as WH
from shipwise.streaming import delta as ST

EXPORT = "order_export.parquet"
DELTA = "order_export_delta.parquet"
CSV_LINES = "export_csv_lines.parquet"


def _export(data_dir: str) -> str:
    return f"{data_dir}/{EXPORT}"


def _delta(data_dir: str) -> str:
    return f"{data_dir}/{DELTA}"


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.drop_header_rows(S.read_order_export(spark, _export(data_dir)))


def _w(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return L.warehouse_tables(spark, _export(data_dir))


def _stage(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return L.stage_tables(spark, _export(data_dir))


# --- sources and staging -------------------------------------------------

def read_order_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export file text stored as (line_no, text) rows, parsed into one row per CSV record.

    The parsed records and the list of short records (fewer than 53
    fields) are written below the shared state folder; short records are
    kept, padded with '', rather than failing the read."""
    return _csv_records(spark, data_dir).drop("n_fields")


def _csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{data_dir}/{CSV_LINES}"
    out = WH.run_dir(state_dir(spark, "csv_records", path_key(path)), WH.new_run_id())
    S.read_order_export_csv(spark.read.parquet(path)).write.parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    S.short_csv_records(records).write.parquet(f"{out}/short_records")
    return records


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export without header copies: the staged rows every builder starts from."""
    return _staged(spark, data_dir)


def cast_export_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 numeric export columns typed leniently, one row per staged row."""
    return N.cast_export_numbers(_staged(spark, data_dir))


def add_order_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order date text with its parsed timestamp and year-month key."""
    return D.order_month_keys(_staged(spark, data_dir))


def profile_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, blanks, distinct values and malformed numbers per export column."""
    return Q.profile_order_export(S.read_order_export(spark, _export(data_dir)))


# --- the seven tables as first built ---------------------------------------

def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories as first built: distinct (id, name) pairs."""
    return N.build_categories(_staged(spark, data_dir))


def build_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments: smallest name per id."""
    return N.build_departments(_staged(spark, data_dir))


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers: per-column minimum over each customer's complete lines."""
    return N.build_customers(_staged(spark, data_dir))


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products: complete lines priced at 0 or more, minimum per column."""
    return N.build_products(_staged(spark, data_dir))


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer exists, minimum per header column."""
    staged = _staged(spark, data_dir)
    return N.build_orders(staged, N.build_customers(staged))


def build_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines of existing orders, before the load rules."""
    staged = _staged(spark, data_dir)
    return N.build_order_items(staged, N.build_orders(staged, N.build_customers(staged)))


def build_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """One shipment per order, numbered by order id."""
    staged = _staged(spark, data_dir)
    return N.build_shipping(staged, N.build_orders(staged, N.build_customers(staged)))


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose lines disagree on an attribute the load keeps by minimum."""
    return Q.customer_attribute_conflicts(_staged(spark, data_dir))


def order_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines carry different date texts, with the text the load keeps."""
    return Q.order_date_conflicts(_staged(spark, data_dir))


def duplicate_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids on several staged lines and whether the copies differ."""
    return Q.duplicate_item_ids(_staged(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the seven tables as first built and the rule report beside
    the loaded warehouse, and returns the report."""
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    out = WH.run_dir(f"{folder}/{L.REPORTS}/constraint_check", WH.new_run_id())
    first = f"{out}/first_built"
    staged = _staged(spark, data_dir)
    stage = _stage(spark, data_dir)
    # customers, products, departments, orders and shipping as first built
    # are what the load already wrote; categories and lines are rebuilt
    # without the load rules
    WH.write_tables({"categories": N.build_categories(staged),
                     "order_items": N.build_order_items(staged, stage["orders"])}, first)
    tables = {**stage, **WH.read_tables(spark, first, ["categories", "order_items"])}
    Q.check_constraints(tables).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


# --- load and month removal --------------------------------------------------

def load_order_export(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """A fresh full-refresh load of the export (a new committed run).  Only loads
    with the default ``threshold`` serve the analyses."""
    root, fp = L.warehouse_root(spark, _export(data_dir))
    fp = L.load_key(fp, threshold)
    counts = L.load_order_export(spark, S.read_order_export(spark, _export(data_dir)), root, fp, threshold)
    L.forget_resolved(spark, root)
    return counts


def load_order_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads export files stored as text lines into their own warehouse.

    Short records are padded and listed beside the parsed ones."""
    root = state_dir(spark, "warehouse_csv", path_key(f"{data_dir}/{CSV_LINES}"))
    return L.load_order_export(spark, _csv_records(spark, data_dir).select(*S.EXPORT_COLUMNS), root)


def load_order_export_files(spark: SparkSession, path: str, encoding: str = "UTF-8",
                            multi_line: bool = True) -> DataFrame:
    """Loads CSV export files (a file, a folder or a pattern) into their own
    warehouse.  Large files are split over tasks.  Without ``multi_line`` the
    lines aren't stored in between, but no quoted field may hold a line break."""
    root = state_dir(spark, "warehouse_files", path_key(path))
    rows = (S.split_export_files(spark, path, WH.run_dir(f"{root}/parsed", WH.new_run_id()), encoding) if multi_line
            else S.read_order_export_files(spark, path, encoding))
    return L.load_order_export(spark, rows, root)


def monthly_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per order for each order month, before month removal."""
    t = _stage(spark, data_dir)
    return D.monthly_items_per_order(t["orders"], t["order_items"])


def typical_items_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The middle-pair value months are judged against."""
    return D.typical_items_per_order(monthly_items_per_order(spark, data_dir))


def incomplete_months(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Months whose lines per order fall below 60% of the typical value."""
    stats = monthly_items_per_order(spark, data_dir)
    return D.incomplete_months(stats, D.typical_items_per_order(stats), threshold)


def incomplete_month_orders(spark: SparkSession, data_dir: str, threshold: float = 0.6) -> DataFrame:
    """Every order placed in a flagged month."""
    return D.incomplete_month_orders(_stage(spark, data_dir)["orders"], incomplete_months(spark, data_dir, threshold))


def cascade_delete_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each fact table lost to the month removal (the reduced tables
    are the ones the load wrote)."""
    before, after = _stage(spark, data_dir), _w(spark, data_dir)
    parts = []
    for name in ["orders", "order_items", "shipping"]:
        b = before[name].agg(F.count(F.lit(1)).alias("rows_before"))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(b.crossJoin(a).select(
            F.lit(name).alias("table_name"), "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejected rows to the warehouse's quarantine table and returns them."""
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    stage, final = _stage(spark, data_dir), _w(spark, data_dir)
    conflicts = spark.read.parquet(f"{folder}/{L.REPORTS}/conflicting_item_ids")
    rejected = Q.quarantine_rejected_lines(S.read_order_export(spark, _export(data_dir)), stage["orders"],
                                           final["orders"], conflicts)
    path = WH.run_dir(f"{folder}/{L.REPORTS}/quarantine", WH.new_run_id())
    rejected.write.parquet(path)
    return spark.read.parquet(path)


def query_tables(spark: SparkSession, data_dir: str,
                 sql: str = "SELECT shipping_mode, COUNT(*) AS shipments, SUM(late_delivery_risk) AS late "
                            "FROM shipping GROUP BY shipping_mode") -> DataFrame:
    """An ad-hoc SQL query over the loaded tables (each a view under its name)."""
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    return WH.query_tables(spark, folder, sql)


# --- delivery analyses -------------------------------------------------------

def top_quantity_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten lines with the largest quantities and their actual/scheduled day ratio."""
    return A.top_quantity_items(_w(spark, data_dir), k)


def avg_late_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean over orders of actual/scheduled days, as a percentage."""
    return A.avg_late_risk_rate(_w(spark, data_dir))


def shipping_mode_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total actual against total scheduled days per shipping mode."""
    return A.shipping_mode_performance(_w(spark, data_dir))


def shipping_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data for the per-mode comparison, with the larger total and a label."""
    return A.shipping_mode_comparison(_w(spark, data_dir))


def monthly_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders flagged late per order month."""
    return A.monthly_late_risk(_w(spark, data_dir))


def category_region_delay(spark: SparkSession, data_dir: str, min_orders: int = 10) -> DataFrame:
    """Mean delay per category and order region, for groups of at least ten orders."""
    return A.category_region_delay(_w(spark, data_dir), min_orders)


def worst_category_regions(spark: SparkSession, data_dir: str, k: int = 15, min_orders: int = 10) -> DataFrame:
    """The fifteen category-region pairs with the longest mean delay."""
    return A.worst_category_regions(_w(spark, data_dir), k, min_orders)


def late_rate_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of shipments with status 'Late delivery' per standard mode."""
    return A.late_rate_by_mode(_w(spark, data_dir))


def delivery_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight delivery reports written beside the warehouse; rows written per report."""
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    return RP.delivery_performance_report(spark, _w(spark, data_dir), f"{folder}/delivery_report")


def order_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from placing each shipped order to shipping it."""
    return A.order_lead_time(_w(spark, data_dir))


def lead_time_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time statistics per shipping mode."""
    return A.lead_time_by_mode(_w(spark, data_dir))


def late_rate_by_month_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rates per month and mode, by the flag and by the status text."""
    return A.late_rate_by_month_mode(_w(spark, data_dir))


def late_risk_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders flagged late per customer segment."""
    return A.late_risk_by_customer_segment(_w(spark, data_dir))


def loss_making_orders_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss-making orders and their total loss per destination market."""
    return A.loss_making_orders_by_market(_w(spark, data_dir))


def delivery_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each delivery status within each shipping mode."""
    return A.delivery_status_mix(_w(spark, data_dir))


def late_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the share of its lines on orders flagged late."""
    return A.late_rate_by_product(_w(spark, data_dir))


def late_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order region, late shares by flag and by status, and the mean delay."""
    return A.late_rate_by_region(_w(spark, data_dir))


def daily_on_time_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shipments on time per order region and day."""
    return SV.daily_on_time_by_region(_w(spark, data_dir))


def open_orders_by_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders placed, shipped and still open at the end of each day, per region."""
    return SV.open_orders_by_region_day(_w(spark, data_dir))


def reorder_after_late_delivery(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How often customers order again, per delivery status of the order before."""
    return SV.reorder_after_late_delivery(_w(spark, data_dir), days)


def repeat_customer_late_exposure(spark: SparkSession, data_dir: str, min_run: int = 3) -> DataFrame:
    """Customers with several late orders in a row."""
    return SV.repeat_customer_late_exposure(_w(spark, data_dir), min_run)


def scheduled_vs_actual_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against scheduled delivery days per market and shipping mode."""
    return SV.scheduled_vs_actual_by_market(_w(spark, data_dir))


def inconsistent_line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose amounts don't add up."""
    return SV.inconsistent_line_amounts(_w(spark, data_dir))


# --- revenue at risk -----------------------------------------------------------

def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List-price revenue, the part on orders flagged late, and its percentage."""
    return R.revenue_at_risk(_w(spark, data_dir))


def revenue_at_risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and revenue at risk per category name."""
    return R.revenue_at_risk_by_category(_w(spark, data_dir))


def revenue_at_risk_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and revenue at risk per destination market."""
    return R.revenue_at_risk_by_market(_w(spark, data_dir))


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: order month, list-price revenue, late flag and revenue at risk."""
    return R.line_revenue(_w(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total and at-risk revenue with a 0-based month index."""
    return R.monthly_revenue(_w(spark, data_dir))


def fit_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of monthly revenue on the month index, with R squared."""
    return R.fit_revenue_trend(R.monthly_revenue(_w(spark, data_dir)))


def forecast_revenue_at_risk(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Trend revenue and revenue at risk for the next twelve months."""
    t = _w(spark, data_dir)
    return R.forecast_revenue_at_risk(R.fit_revenue_trend(R.monthly_revenue(t)), R.revenue_at_risk(t), horizon)


def forecast_summary(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """At-risk percentage, fit quality and the projected twelve-month risk."""
    t = _w(spark, data_dir)
    return R.forecast_summary(R.fit_revenue_trend(R.monthly_revenue(t)), R.revenue_at_risk(t), horizon)


def revenue_risk_series(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """History and forecast of revenue at risk as one chart series."""
    t = _w(spark, data_dir)
    monthly = R.monthly_revenue(t)
    return R.revenue_risk_series(monthly, R.fit_revenue_trend(monthly), R.revenue_at_risk(t), horizon)


def revenue_risk_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """The revenue-at-risk analysis end to end, written as tables."""
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    return FC.revenue_risk_forecast(spark, _w(spark, data_dir), f"{folder}/revenue_forecast", horizon)


def backtest_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """Forecasts from past months set against what those months brought."""
    return R.backtest_revenue_forecast(R.monthly_revenue(_w(spark, data_dir)), horizon)


# --- approximate summaries ------------------------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (HyperLogLog)."""
    return X.approx_distinct_customers_by_month(_w(spark, data_dir))


def approx_delay_percentiles_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per mode."""
    return X.approx_delay_percentiles_by_mode(_w(spark, data_dir))


def approx_top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten products with the highest list-price revenue."""
    return X.approx_top_products_by_revenue(_w(spark, data_dir), k)


# --- late-delivery classifier --------------------------------------------------

def late_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line with the four predictors and the late flag."""
    return M.late_delivery_features(_w(spark, data_dir))


def encode_late_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors as a numeric vector with first-level-dropped indicators."""
    return M.encode_late_delivery_features(M.late_delivery_features(_w(spark, data_dir))).drop("order_id")


def train_test_split(spark: SparkSession, data_dir: str, key: str = "item_id", test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded md5-ranked 80/20 split of the feature rows."""
    features = M.late_delivery_features(_w(spark, data_dir))
    return M.train_test_split(features.select("item_id", "order_id"), key, test_size, seed)


def _classifier(spark: SparkSession, data_dir: str) -> str:
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    return C.ensure_classifier(spark, _w(spark, data_dir), f"{folder}/classifier")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled with the training rows' mean and deviation."""
    return C.standardized_lines(spark, _classifier(spark, data_dir)).drop("order_id")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights that balance late and on-time training rows."""
    lines = spark.read.parquet(f"{_classifier(spark, data_dir)}/lines").withColumnRenamed("late_delivery_risk", "label")
    return M.balanced_class_weights(lines.where(~F.col("is_test")))


def fit_late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the stored late-delivery model."""
    return spark.read.parquet(f"{_classifier(spark, data_dir)}/model").select("feature", "coefficient")


def predict_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and predicted class for every test row."""
    return spark.read.parquet(f"{_classifier(spark, data_dir)}/predictions")


def classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test rows predicted correctly."""
    return spark.read.parquet(f"{_classifier(spark, data_dir)}/accuracy")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with averages."""
    return spark.read.parquet(f"{_classifier(spark, data_dir)}/classification_report")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per actual and predicted class."""
    return spark.read.parquet(f"{_classifier(spark, data_dir)}/confusion_matrix")


def late_delivery_classifier(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Trains, evaluates and stores a new classifier run; returns its report.
    ``settings`` are ``key``, ``test_size``, ``seed``, ``c`` and ``max_iter``.  The other
    classifier jobs use runs with default settings only."""
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    out = C.late_delivery_classifier(spark, _w(spark, data_dir), f"{folder}/classifier", **settings)
    return spark.read.parquet(f"{out}/classification_report")


def compare_classifier_settings(spark: SparkSession, data_dir: str, settings: list[dict] | None = None) -> DataFrame:
    """How far the classifier's accuracy depends on its settings: by default both
    ways to split, by line and by order, with three seeds each."""
    settings = settings or [{"key": key, "seed": seed} for key in ("item_id", "order_id") for seed in (42, 43, 44)]
    folder, _ = L.ensure_warehouse(spark, _export(data_dir))
    return C.compare_settings(spark, _w(spark, data_dir), f"{folder}/classifier", settings)


# --- weekly re-exports ------------------------------------------------------------

def upsert_export_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the weekly re-exports and rebuild the warehouse; one row per order."""
    root = source_state(spark, "upsert", _export(data_dir), _delta(data_dir))
    return U.upsert_export_delta(spark, S.read_order_export(spark, _export(data_dir)),
                                 spark.read.parquet(_delta(data_dir)), root)


def warehouse_changes(spark: SparkSession, data_dir: str, since: int = 0) -> DataFrame:
    """What the re-exports after batch ``since`` add, change and remove in the seven tables."""
    root = source_state(spark, f"changes_since_{since}", _export(data_dir), _delta(data_dir))
    return U.warehouse_changes(spark, S.read_order_export(spark, _export(data_dir)),
                               spark.read.parquet(_delta(data_dir)), root, since).drop("new_row")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's status over the weekly re-exports, one row per version."""
    root = state_dir(spark, "status_history", path_key(_export(data_dir), _delta(data_dir)))
    return H.order_status_history(spark, S.read_order_export(spark, _export(data_dir)),
                                  spark.read.parquet(_delta(data_dir)), root)


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status, delivery status, days or late flag the re-exports changed."""
    return U.order_status_changes(S.read_order_export(spark, _export(data_dir)), spark.read.parquet(_delta(data_dir)))


def _delta_stream_source(data_dir: str) -> str:
    # A file stream source takes a folder or a glob; a one-name glob reads
    # the single re-export file in place.
    return f"{data_dir}/{{{DELTA}}}"


def stream_export_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the re-exports into a staging table without header copies or repeats."""
    root = source_state(spark, "stream_staging", _delta(data_dir))
    return ST.stream_export_delta(spark, _delta_stream_source(data_dir), root, base_path=data_dir)


def stream_monthly_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly late-risk figures kept current as re-exports stream in."""
    root = source_state(spark, "stream_monthly", _delta(data_dir))
    return ST.stream_monthly_late_risk(spark, _delta_stream_source(data_dir), root, base_path=data_dir)


def stream_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export batch: rows, header copies, repeats, rejected and late-arriving rows."""
    return ST.stream_batch_quality(spark.read.parquet(_delta(data_dir)))


def score_delta_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the lines of new orders in the re-exports with the classifier
    trained on the loaded warehouse."""
    model = C.load_model(spark, _classifier(spark, data_dir))
    export_ids = _staged(spark, data_dir).where(not_blank("order_id")) \
        .select(lenient_int("order_id").alias("_oid")).distinct()
    delta = S.drop_header_rows(spark.read.parquet(_delta(data_dir)))
    fresh = delta.withColumn("_oid", lenient_int("order_id")).join(export_ids, "_oid", "left_anti").drop("_oid")
    tables = L.tables_before_month_removal(fresh.select(*S.EXPORT_COLUMNS))
    return C.score_rows(M.late_delivery_features(tables), model)
