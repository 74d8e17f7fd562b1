"""Classifier pieces: split, scaling, weights, fit and metrics."""

import numpy as np
import pytest

from shipwise import jobs
from tests.helpers import as_bag, export_frame, norm


def _scored(spark, labels, preds):
    rows = [(i, l, 0.5, p) for i, (l, p) in enumerate(zip(labels, preds))]
    return spark.createDataFrame(rows, "item_id long, label long, probability double, prediction long")


def _newton(x, y, w, c=1.0, iters=100):
    """Reference optimum of 0.5|b|^2 + C sum w (log(1+e^z) - y z), z = b0 + x.b."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = c * xa.T @ (w * (p - y)) + pen @ beta
        hess = c * (xa * (w * p * (1 - p))[:, None]).T @ xa + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_other_settings_change_no_stored_result(spark, scratch):
    lines = [{"order_item_id": str(i), "order_id": str(i // 2), "order_date": f"{i % 3 + 1}/5/2017 9:00",
              "late_delivery_risk": str(int(i % 7 > 2)), "shipping_mode": ["First Class", "Same Day"][i % 5 > 2],
              "days_for_shipment_scheduled": str(i % 4)} for i in range(120)]
    export_frame(spark, lines).write.parquet(f"{scratch}/order_export.parquet")
    results = lambda: [as_bag(job(spark, scratch).collect()) for job in (
        jobs.classifier_accuracy, jobs.fit_late_delivery_model, jobs.standardize_features, jobs.revenue_at_risk)]
    before = results()
    jobs.late_delivery_classifier(spark, scratch, test_size=0.5)
    jobs.load_order_export(spark, scratch, threshold=1.01)
    settings = [{"test_size": 0.5}, {}, {"c": 1}]  # the last two are the same
    found = {r.test_size: r for r in jobs.compare_classifier_settings(spark, scratch, settings).collect()}
    assert results() == before and sorted(found) == [0.2, 0.5]
    assert (found[0.2].n_test, found[0.5].n_test) == (24, 60) and before[0] == [(norm(found[0.2].accuracy), 24)]
