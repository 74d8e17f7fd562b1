"""Revenue at risk from late deliveries, its monthly trend and a forecast.

Line revenue is the product's list price times the quantity (discounts and
order status are ignored).  Totals don't depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import exact_sum, parse_order_ts, round_half_even, year_month

Tables = dict[str, DataFrame]


def _shipped_lines(t: Tables, order_cols: dict[str, Column] | None = None) -> DataFrame:
    """One row per line of an order with a shipment, with the late flag."""
    named = [c.alias(name) for name, c in (order_cols or {}).items()]
    per_order = t["orders"].select(F.col("id").alias("order_id"), *named).join(
        t["shipping"].select("order_id", "late_delivery_risk"), "order_id")
    lines = t["order_items"].select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity")
    return per_order.join(lines, "order_id")


def _prices(t: Tables, *cols: str) -> DataFrame:
    return t["products"].select(F.col("id").alias("product_id"), "product_price", *cols)


def product_revenue(t: Tables, order_cols: dict[str, Column] | None = None, *product_cols: str) -> DataFrame:
    """Lines and revenue per product, late flag and ``order_cols``.

    Quantities are summed before the price is joined, so a product that is on
    most lines reaches the join as a few rows.
    """
    keys = [*(order_cols or {}), "product_id", "late_delivery_risk"]
    sold = _shipped_lines(t, order_cols).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("decimal(38,0)")).alias("quantity"))
    revenue = F.col("product_price") * F.col("quantity").cast("double")
    return sold.join(_prices(t, *product_cols), "product_id").withColumn("revenue", revenue)


def _risk_sums(df: DataFrame, *keys: str) -> DataFrame:
    late = F.col("late_delivery_risk") == 1
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    out = grouped.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        exact_sum(F.col("revenue")).alias("total_revenue"),
        F.coalesce(exact_sum(F.when(late, F.col("revenue"))), F.lit(0.0)).alias("revenue_at_risk"),
    )
    pct = F.try_divide(F.col("revenue_at_risk") * 100.0, F.when(F.col("total_revenue") != 0, F.col("total_revenue")))
    return out.withColumn("pct_at_risk", round_half_even(pct, 2))


def revenue_at_risk(t: Tables) -> DataFrame:
    """Total list-price revenue, the part on orders flagged late, and its
    percentage (rounded half to even to 2 decimals)."""
    return _risk_sums(product_revenue(t)).select("total_revenue", "revenue_at_risk", "pct_at_risk")


def revenue_at_risk_by_category(t: Tables) -> DataFrame:
    """Revenue and revenue at risk per category name (same names merge).
    Categories are joined to products first, at product grain."""
    products = t["products"].join(
        t["categories"].select(F.col("id").alias("category_id"), "category_name"), "category_id")
    return _risk_sums(product_revenue({**t, "products": products}, None, "category_name"), "category_name")


def revenue_at_risk_by_market(t: Tables) -> DataFrame:
    """Revenue and revenue at risk per order destination market."""
    return _risk_sums(product_revenue(t, {"market": F.col("market")}), "market")


def line_revenue(t: Tables) -> DataFrame:
    """Per line: order date and month, revenue, late flag and revenue at risk."""
    revenue = F.col("product_price") * F.col("quantity")
    return _shipped_lines(t, {"order_date": F.col("order_date")}).join(_prices(t), "product_id").select(
        "item_id", "order_id", "order_date",
        year_month(parse_order_ts("order_date")).alias("order_month"),
        revenue.alias("order_revenue"),
        "late_delivery_risk",
        (revenue * F.col("late_delivery_risk")).alias("at_risk_revenue"),
    )


def monthly_revenue(t: Tables) -> DataFrame:
    """Monthly total and at-risk revenue with a 0-based index over the
    months present (calendar gaps closed).  The index window runs over one
    row per month."""
    per_product = product_revenue(t, {"order_month": year_month(parse_order_ts("order_date"))})
    per = per_product.where(F.col("order_month").isNotNull()).groupBy("order_month").agg(
        exact_sum(F.col("revenue")).alias("total_revenue"),
        exact_sum(F.col("revenue") * F.col("late_delivery_risk")).alias("revenue_at_risk"),
    )
    return per.withColumn("month_index", (F.row_number().over(Window.orderBy("order_month")) - 1).cast("bigint"))


def fit_revenue_trend(monthly: DataFrame) -> DataFrame:
    """Least-squares line of monthly total revenue on the month index.

    Two passes over the monthly rows: means first, then centred sums, so
    the fit does not suffer from cancellation.  r2 = Sxy^2 / (Sxx Syy); one
    month gives slope 0, the month's total as intercept and r2 NULL; equal
    totals give r2 = 1.  Without any month there is one row with 0 months
    and no line (NULL).
    """
    x, y = F.col("month_index").cast("double"), F.col("total_revenue")
    means = monthly.agg(
        F.count(F.lit(1)).alias("n_months"), F.avg(x).alias("mx"),
        (exact_sum(y) / F.count(y)).alias("my"))
    centred = monthly.crossJoin(F.broadcast(means)).agg(
        F.count(F.lit(1)).alias("n_months"), F.first("mx").alias("mx"), F.first("my").alias("my"),
        F.sum((x - F.col("mx")) * (y - F.col("my"))).alias("sxy"),
        F.sum((x - F.col("mx")) * (x - F.col("mx"))).alias("sxx"),
        F.sum((y - F.col("my")) * (y - F.col("my"))).alias("syy"),
    )
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx")).when(F.col("n_months") > 0, F.lit(0.0))
    r2 = (F.when(F.col("n_months") < 2, F.lit(None).cast("double"))
          .when(F.col("syy") == 0, F.lit(1.0))
          .otherwise(F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))))
    return centred.select(
        slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
        r2.alias("r2"), F.col("n_months").cast("bigint").alias("n_months"))


def _months(first: Column, horizon: int) -> Column:
    """Month indexes from ``first`` to ``horizon - 1`` months after the
    observed ones; none if that ends before it begins."""
    last = F.col("n_months") + F.lit(horizon - 1)
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def forecast_revenue_at_risk(fit: DataFrame, risk: DataFrame, horizon: int = 12) -> DataFrame:
    """Trend value and at-risk share for the ``horizon`` months after the
    last observed one (month indexes n .. n + horizon - 1)."""
    base = fit.crossJoin(F.broadcast(risk.select("pct_at_risk")))
    idx = F.explode(_months(F.col("n_months"), horizon))
    rows = base.select("slope", "intercept", "pct_at_risk", idx.alias("month_index"))
    forecast = F.col("intercept") + F.col("slope") * F.col("month_index")
    return rows.select(
        F.col("month_index").cast("bigint").alias("month_index"), forecast.alias("forecast_revenue"),
        (forecast * F.col("pct_at_risk") / 100.0).alias("forecast_at_risk"))


def forecast_summary(fit: DataFrame, risk: DataFrame, horizon: int = 12) -> DataFrame:
    """The at-risk percentage, the fit's r2 and the at-risk revenue
    projected over the horizon (summed in month order)."""
    base = fit.crossJoin(F.broadcast(risk.select("pct_at_risk")))
    months = _months(F.col("n_months"), horizon)
    values = F.transform(months, lambda i: (F.col("intercept") + F.col("slope") * i) * F.col("pct_at_risk") / 100.0)
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return base.select(F.col("pct_at_risk").alias("late_rate"), "r2", total.alias("projected_at_risk"))


def revenue_risk_series(monthly: DataFrame, fit: DataFrame, risk: DataFrame, horizon: int = 12) -> DataFrame:
    """History and forecast of revenue at risk as one series: actual values
    below n (NULL after), the trend times the at-risk share everywhere."""
    base = fit.crossJoin(F.broadcast(risk.select("pct_at_risk")))
    idx = F.explode(_months(F.lit(0).cast("bigint"), horizon))
    rows = base.select("slope", "intercept", "pct_at_risk", "n_months", idx.alias("month_index"))
    actual = monthly.select("month_index", "revenue_at_risk")
    trend = (F.col("intercept") + F.col("slope") * F.col("month_index")) * F.col("pct_at_risk") / 100.0
    return rows.join(actual, "month_index", "left").select(
        F.col("month_index").cast("bigint").alias("month_index"),
        F.when(F.col("month_index") < F.col("n_months"), F.col("revenue_at_risk")).alias("revenue_at_risk"),
        trend.alias("trend_at_risk"),
        (F.col("month_index") >= F.col("n_months")).alias("is_forecast"),
    )


def backtest_revenue_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecasts as they would have been made at each past month.

    The forecast of origin n knows the months before n alone: their trend and
    their at-risk share.  Each is set against what the ``horizon`` months from
    n on really brought.  Windows and joins run over one row per month.
    """
    x, y = F.col("month_index").cast("double"), F.col("total_revenue")
    before = Window.orderBy("month_index").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.sum(c).over(before)
    n, mean_x = F.col("month_index"), (F.col("month_index") - 1) / 2.0
    # Month indexes have no gaps, so their squared deviations sum to n(n^2-1)/12.
    slope = (total(x * y) - mean_x * total(y)) / (n * (n * n - 1) / 12.0)
    origins = monthly.select(
        n.alias("origin"), slope.alias("slope"), total(y).alias("sum_y"), total(F.col("revenue_at_risk")).alias("sum_risk"),
    ).where("origin >= 2")
    share = F.try_divide(F.col("sum_risk"), F.when(F.col("sum_y") != 0, F.col("sum_y"))) * 100.0
    ahead = origins.select(
        "origin", "slope", (F.col("sum_y") / F.col("origin") - F.col("slope") * (F.col("origin") - 1) / 2.0).alias("intercept"),
        round_half_even(share, 2).alias("pct"),
        F.explode(F.slice(F.sequence(F.col("origin"), F.col("origin") + horizon), 1, horizon)).alias("month_index"))
    forecast = F.col("intercept") + F.col("slope") * F.col("month_index")
    return ahead.join(monthly, "month_index").select(
        "origin", "month_index", forecast.alias("forecast_revenue"), (forecast * F.col("pct") / 100.0).alias("forecast_at_risk"),
        F.col("total_revenue").alias("actual_revenue"), F.col("revenue_at_risk").alias("actual_at_risk"))
