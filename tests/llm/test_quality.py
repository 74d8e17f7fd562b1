import random

import numpy as np

from shipwise.llm.quality import (
    fit_positive_unlabelled, good_share, held_out, keep_good_documents, risk_and_slopes, score_documents,
)
from tests.llm.rows import documents, odd_rows, words


def _corpus(spark):
    """Good texts have sentences; bad ones repeat a word or are menus."""
    draw, rows, labels = random.Random(6), [], []
    for i in range(800):
        good = i % 5 > 0
        text = words(draw, 60) if good else draw.choice([" | ".join(words(draw, 9).split()), f"w{i} " * 50])
        rows.append((i, text.capitalize() + ".", "s"))
        if i % 2 or i % 5 == 0:
            labels.append((i, int(good)))
    return rows, spark.createDataFrame(labels, "doc_id bigint, quality int")


def test_held_out_accuracy(spark):
    rows, labels = _corpus(spark)
    found = score_documents(documents(spark, rows), labels).where("held_out").collect()
    assert 150 < len(found) < 250
    right = sum(r.predicted == (r.doc_id % 5 > 0) for r in found)
    assert right / len(found) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_held_out_labels_have_no_influence(spark):
    rows, labels = _corpus(spark)
    docs = documents(spark, rows)
    turned = labels.selectExpr("doc_id", "quality", "1 - quality as other").select(
        "doc_id", held_out(labels.doc_id).alias("held"), "quality", "other"
    ).selectExpr("doc_id", "if(held, other, quality) as quality")
    assert sorted(score_documents(docs, labels).collect()) == sorted(score_documents(docs, turned).collect())


def test_odd_rows_and_missing_labels(spark):
    docs, none = documents(spark, odd_rows()), spark.createDataFrame([], "doc_id bigint, quality int")
    assert {r.score for r in score_documents(docs, none).collect()} == {1.0}
    assert keep_good_documents(docs, none).count() == len(odd_rows())
    rows, labels = _corpus(spark)
    scored = score_documents(documents(spark, rows + odd_rows()), labels).collect()
    assert len(scored) == len(rows) + len(odd_rows()) and all(r.score is not None for r in scored)
    assert score_documents(documents(spark, []), labels).collect() == []


def test_labels_of_good_texts_are_enough(spark):
    rows, labels = _corpus(spark)
    found = score_documents(documents(spark, rows), labels.where("quality = 1")).where("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 5 > 0) for r in found) / len(found) > 0.95


def test_order_of_rows_has_no_influence(spark):
    rows, labels = _corpus(spark)
    docs = documents(spark, rows)
    turned = docs.repartition(7, "text").orderBy("text")
    assert sorted(score_documents(docs, labels).collect()) == sorted(score_documents(turned, labels.repartition(3)).collect())


def test_share_of_good_texts():
    draw = np.random.default_rng(4)
    good = draw.normal(0, 1, (1500, 5))
    for share in (0.3, 0.6, 0.9):
        n = int(3000 * share)
        mixed = np.concatenate([draw.normal(0, 1, (n, 5)), draw.normal(3, 1, (3000 - n, 5))])
        assert abs(good_share(good, draw.permutation(mixed)) - share) < 0.06


def test_slopes_equal_finite_differences():
    draw = np.random.default_rng(5)
    good, mixed = draw.normal(0, 1, (40, 6)), draw.normal(0.5, 1, (50, 6))
    for prior in (None, 0.4):
        net = fit_positive_unlabelled(good, mixed, prior, steps=3)
        slopes = risk_and_slopes(net, good, mixed, prior)[1]
        for weights, slope in zip((net.hidden, net.hidden_bias, net.output, net.output_bias), slopes):
            at = tuple(0 for _ in weights.shape)
            before, risks = weights[at], []
            for change in (1e-5, -1e-5):
                weights[at] = before + change
                risks.append(risk_and_slopes(net, good, mixed, prior)[0])
            weights[at] = before
            assert abs((risks[0] - risks[1]) / 2e-5 - slope[at]) < 1e-6
