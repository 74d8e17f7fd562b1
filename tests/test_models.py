"""Model jobs on the sf0.01 sample checked against NumPy and pandas
brute-force versions of the same computation."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shipwise import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_encoding_matches_get_dummies(spark, folder):
    feats = jobs.late_delivery_features(spark, folder).orderBy("item_id").toPandas()
    enc = jobs.encode_late_delivery_features(spark, folder).orderBy("item_id").toPandas()
    dummies = pd.get_dummies(feats[["shipping_mode", "days_scheduled", "region", "category_name"]],
                             drop_first=True).astype(float)
    ordered = ["days_scheduled"] + [c for c in dummies.columns if c != "days_scheduled"]
    want = dummies[ordered].to_numpy()
    got = np.vstack(enc["features"].to_numpy())
    assert got.shape == want.shape and np.array_equal(got, want)
    assert (enc["label"].to_numpy() == feats["late_delivery_risk"].to_numpy()).all()


def test_standardised_features_use_training_rows(spark, folder):
    scaled = jobs.standardize_features(spark, folder).orderBy("item_id").toPandas()
    enc = jobs.encode_late_delivery_features(spark, folder).orderBy("item_id").toPandas()
    x = np.vstack(enc["features"].to_numpy())
    train = ~scaled["is_test"].to_numpy()
    mean, sd = x[train].mean(axis=0), x[train].std(axis=0)
    want = (x - mean) / np.where(sd == 0, 1.0, sd)
    assert np.allclose(np.vstack(scaled["features"].to_numpy()), want, atol=1e-9)
    assert train.sum() == len(train) - int(np.ceil(0.2 * len(train)))


def test_held_out_accuracy_and_metric_consistency(spark, folder):
    pred = jobs.predict_late_delivery(spark, folder).toPandas()
    majority = max(pred["label"].mean(), 1 - pred["label"].mean())
    acc = jobs.classifier_accuracy(spark, folder).first()
    assert acc.n_test == len(pred) and acc.accuracy > majority
    cells = {(r.label, r.prediction): r.n for r in jobs.confusion_matrix(spark, folder).collect()}
    assert sum(cells.values()) == len(pred)
    report = {r.label: r for r in jobs.classification_report(spark, folder).collect()}
    assert report["accuracy"].f1 == pytest.approx(acc.accuracy)
    assert report["1"].recall == pytest.approx(cells[(1, 1)] / (cells[(1, 0)] + cells[(1, 1)]))


def test_trend_matches_polyfit(spark, folder):
    monthly = jobs.monthly_revenue(spark, folder).orderBy("month_index").toPandas()
    fit = jobs.fit_revenue_trend(spark, folder).first()
    x, y = monthly["month_index"].to_numpy(float), monthly["total_revenue"].to_numpy()
    slope, intercept = np.polyfit(x, y, 1)
    r2 = 1 - ((y - (intercept + slope * x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert fit.slope == pytest.approx(slope, rel=1e-9) and fit.intercept == pytest.approx(intercept, rel=1e-9)
    assert fit.r2 == pytest.approx(r2, rel=1e-6) and fit.n_months == len(x)
    pct = jobs.revenue_at_risk(spark, folder).first().pct_at_risk
    forecast = jobs.forecast_revenue_at_risk(spark, folder).orderBy("month_index").toPandas()
    idx = np.arange(len(x), len(x) + 12)
    assert np.allclose(forecast["forecast_at_risk"].to_numpy(), (intercept + slope * idx) * pct / 100, rtol=1e-9)
    summary = jobs.forecast_summary(spark, folder).first()
    assert summary.projected_at_risk == pytest.approx(forecast["forecast_at_risk"].sum(), rel=1e-12)


def test_scoring_new_orders(spark, folder):
    scored = jobs.score_delta_orders(spark, folder)
    rows = scored.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    export_ids = jobs.drop_header_rows(spark, folder).select("order_id").distinct()
    assert scored.join(export_ids.select(F.col("order_id").cast("long").alias("order_id")), "order_id").count() == 0


def test_ad_hoc_sql(spark, folder):
    got = jobs.query_tables(spark, folder, "SELECT count(*) AS n FROM orders o JOIN shipping s ON o.id = s.order_id")
    t = jobs._w(spark, folder)
    assert got.columns == ["n"] and got.first().n == t["orders"].join(
        t["shipping"].withColumnRenamed("id", "sid"), F.col("id") == F.col("order_id")).count()


def test_class_weights_and_forecast_series(spark, folder):
    scaled = jobs.standardize_features(spark, folder).toPandas()
    train = scaled[~scaled["is_test"]]
    counts = train["label"].value_counts()
    weights = {r.label: r for r in jobs.balanced_class_weights(spark, folder).collect()}
    for label, n in counts.items():
        assert weights[label].train_rows == n
        assert weights[label].weight == pytest.approx(len(train) / (len(counts) * n))
    series = jobs.revenue_risk_series(spark, folder).orderBy("month_index").toPandas()
    monthly = jobs.monthly_revenue(spark, folder).orderBy("month_index").toPandas()
    fit = jobs.fit_revenue_trend(spark, folder).first()
    pct = jobs.revenue_at_risk(spark, folder).first().pct_at_risk
    n = len(monthly)
    assert len(series) == n + 12 and series["is_forecast"].sum() == 12
    assert np.allclose(series["revenue_at_risk"].to_numpy()[:n], monthly["revenue_at_risk"].to_numpy())
    idx = series["month_index"].to_numpy()
    assert np.allclose(series["trend_at_risk"].to_numpy(), (fit.intercept + fit.slope * idx) * pct / 100)
    written = jobs.revenue_risk_forecast(spark, folder).orderBy("month_index").toPandas()
    assert written.equals(series)
